"""Generate a small extract dominated by edge cases.

Values are sampled from short lists, so ties, duplicates, nulls, hot keys and boundary timestamps are common. All
names, numbers and chat payloads are synthetic, and many are deliberately malformed.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

from tests.support import parse_datetime, append_to_extract
from wardflow.sources.schemas import SCHEMAS

SAMPLE_DATES = [
    "2024-12-30",
    "2025-01-01",
    "2025-02-28",
    "2025-03-01",
    "2025-03-09",
    "2025-03-25",
    "2025-03-31",
    "2025-04-01",
]
FUTURE_DATES = ["2025-04-02", "2025-04-08", "2025-04-09"]
TIMES_OF_DAY = [
    "00:00",
    "02:30",
    "08:00",
    "08:15",
    "08:30",
    "09:00",
    "09:00:00.000001",
    "12:00",
    "23:45",
    "23:59:59.5",
]
NAMES = [
    "Ana Conceição",
    "ANA CONCEICAO",
    " Anna Conceisao ",
    "Bo",
    "B",
    "Ana <b>&amp;</b>",
    "Conceição",
    "--",
    "",
]
PHONES = [
    "(11) 98888-7777",
    "+55 11 98888-7777",
    "551133334444",
    "5500900000001",
    "5533334444",
    "123",
    "sem",
    "",
]
TAX_NUMBERS = [
    "000.000.000-00",
    "123",
    "",
    *(f"{n:03}.456.789-00" for n in range(12)),
    "00145678900",
    '1"\\\n\x1f',
]
EMAIL_LISTS = [
    "a@x.test",
    " A@x.test ; b@x.test;;a@x.test ",
    ";",
    "",
    "a b@x.test;@x;a@;a@b@c",
    "\tc@x.test",
]
RULE_TABLES = [
    "avisos",
    "AVISOS",
    "Só E-mail",
    "fones",
    "vazia",
    "sem_colunas",
    "desconhecida",
    "",
]
DATE_STRINGS = [
    *["09/03/2025", "2025-03-09", "01/01/2025"] * 4,
    "29/02/2025",
    "9/3/2025",
    "09/03/2025 ",
    "2025-03-09\n",
]
TIME_STRINGS = ["02:30:00", "24:00:00", "8:00"]
BLOOD_COMPONENTS = [
    "Plaquetas",
    "hemacia lavada",
    "Hemácias",
    "HEMACIA e PLAQUETA",
    "Plasma",
    "",
]
IMAGING_METHOD_NAMES = [
    "TC crânio",
    "RM ",
    "RX",
    "USG abdome",
    "MMG",
    "tc tórax",
    "",
    "RX " + "é" * 400,
]
LOOKUP_BASE_CODES = {
    "METODO": 100,
    "CLASSIFICACAO": 200,
    "GRUPO": 300,
    "SETOR": 400,
    "MARCA": 500,
    "EQUIPAMENTO": 600,
}


class _TableGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, values, nulls: float = 0.1):
        return None if self.random.random() < nulls else self.random.choice(values)

    def some(self, make_item, max_length: int = 3):
        return self.pick(
            [[make_item() for _ in range(self.random.randint(0, max_length))]]
        )

    def time(
        self, nulls: float = 0.1, days=SAMPLE_DATES + FUTURE_DATES
    ) -> datetime | None:
        return self.pick(
            [parse_datetime(f"{self.pick(days, 0)} {self.pick(TIMES_OF_DAY, 0)}")],
            nulls,
        )

    def person(self):
        return self.pick(
            [
                str(
                    self.pick(
                        [1, self.random.randrange(70), self.random.randrange(70)], 0
                    )
                )
            ],
            0.05,
        )

    def code(self, lookup_table: str, num_codes: int = 8):
        base_code = LOOKUP_BASE_CODES[lookup_table]
        return self.pick(
            [*range(base_code, base_code + num_codes)] * 3 + [base_code + 100]
        )

    def cadastro(self):
        rows = [
            {
                "nr_sequencia": base_code + offset,
                "nm_tabela": lookup_table,
                "ds_nome": self.pick(IMAGING_METHOD_NAMES),
                "ds_proc_exame": self.pick(IMAGING_METHOD_NAMES),
                "cd_grupo": self.code("GRUPO"),
                "ie_remoto": self.pick("SNs"),
                "nr_min_antecedencia": self.pick([0, 15, 600], 0.4),
                "ds_endereco": self.pick(["Rua A", ""]),
                "ds_endereco_tratamento": self.pick(["Rua B", ""], 0.4),
            }
            for lookup_table, base_code in LOOKUP_BASE_CODES.items()
            for offset in range(8)
        ]
        columns = [
            ("Avisos", "DS_EMAIL"),
            ("AVISOS", "ds_email"),
            ("avisos", "nr_celular"),
            ("SÓ E-MAIL", "Ds_Email"),
        ]
        columns += [
            ("fones", "NR_CELULAR"),
            ("vazia", "ds_email"),
            ("sem_colunas", None),
            (None, "ds_email"),
        ]
        extra_entries = [("COLUNA", table, name) for table, name in columns]
        extra_entries += [("PROJETO", table, None) for table in [*RULE_TABLES, None]]
        extra_entries += [("SEXO", None, name) for name in ["M", "F", "F", "", None]]
        extra_entries += [
            ("PERMISSAO_OBITO", None, name) for name in ["ana", "ana", None]
        ]
        for row_id, (lookup_table, table, name) in enumerate(extra_entries, start=1000):
            row = {
                "nr_sequencia": row_id,
                "nm_tabela": lookup_table,
                "nm_tabela_regra": table,
                "ds_nome": name,
            }
            rows.append(row | {"ds_mensagem": self.pick(["Aviso", ""])})
        return rows

    def pessoa(self):
        return [
            {
                "cd_pessoa": str(person_id),
                "nm_pessoa": self.pick(NAMES),
                "dt_nascimento": self.time(days=["2025-03-09", "2025-01-01"]),
                "ie_sexo": self.pick("MF"),
                "nr_prontuario": self.pick([person_id]),
                "nr_pront_dv": self.pick(["X", ""], 0.3),
                "dt_obito": self.time(nulls=0.85),
                "nr_cliente": self.pick(["", "0", "1", "2", "3", "4"]),
                "nr_cliente_dv": self.pick(["", "0"], 0.3),
                "identificador_dw": self.pick([0, 0, 7, 8, 9, 1000 + person_id], 0.5),
                "nr_cns": self.pick(range(-1, 40), 0.2),
                "cpf": self.pick(TAX_NUMBERS, 0.2),
                "nr_celular": self.pick(PHONES),
                "ds_email": self.pick(EMAIL_LISTS),
            }
            for person_id in range(60)
        ]

    def identificacao(self):
        return [
            (
                self.pick(["", "0", "00", "1", "10", "2", "2 ", "30"]),
                self.pick([0, 7, 7, 8]),
            )
            for _ in range(24)
        ]

    def agenda_cliente(self):
        return [
            {
                "nr_sequencia": row_id,
                "cd_pessoa": self.person(),
                "nr_ficha": self.pick([1] * 40 + [*range(160)], 0.5),
                "nr_seq_local": self.pick([1, 1, 2, 3, 4, 5, 9]),
                "dt_agenda": self.time(),
                "nr_minuto_duracao": self.pick([-5, 0, *[15, 30] * 8, 1440]),
                "ie_status_agenda": self.pick(["N", "N", "N", "CN", "E", "C", "c"]),
                "tp_agenda": self.pick(["EXAME", "TRATAMENTO", ""]),
                "cd_classificacao": self.code("CLASSIFICACAO"),
                "cd_setor": self.code("SETOR", 3),
                "nr_seq_proc_interno": self.code("METODO"),
                "nr_seq_proc_adic": self.some(lambda: self.code("METODO")),
                "dt_agendamento": self.time(),
                "dt_chegadas": self.some(self.time),
                "nr_seq_origem": self.pick(
                    [*[row_id - 1] * 30, row_id, row_id + 1, 5, -1], 0.05
                ),
                "nr_seq_whatsapp": self.pick(range(14), 0.5),
            }
            for row_id in range(500)
        ]

    def agenda_turno(self):
        rows = []
        for _ in range(90):
            start = self.time(nulls=0)
            end = start + timedelta(minutes=self.pick([-60, 0, 0.5, 30, 240, 1500], 0))
            location = self.pick(range(1, 7), 0), self.pick(
                ["Sala", "sala", "Ótica"], 0.5
            )
            rows.append(
                (
                    *location,
                    self.pick([start.date()]),
                    self.pick([start]),
                    self.pick([end]),
                )
            )
        return rows + rows[:10]

    def atendimento(self):
        def make_movement():
            return self.pick(
                [
                    {
                        "ds_setor": self.pick(["UTI", "uti", "Ala"]),
                        "dt_entrada_setor": self.time(),
                    }
                ]
            )

        def make_request():
            item_type = self.pick(["EXAME", "CONSULTA", "exame", "TRANSPORTE"])
            return self.pick(
                [
                    {
                        "tp_item": item_type,
                        "dt_solicitacao": self.time(),
                        "dt_conclusao": self.time(0.4),
                    }
                ]
            )

        return [
            {
                "nr_ficha": encounter_id,
                "cd_pessoa": self.person(),
                "ie_tipo": self.pick("IIIIAi"),
                "dt_entrada": (admitted_at := self.time()),
                "dt_alta": self.pick([admitted_at, self.time(), self.time()], 0.2),
                "dt_prev_alta": self.time(),
                "dt_pedido_alta": self.time(0.5),
                "ds_cid": self.pick(["A00", "B00"]),
                "ds_clinica": self.pick(["Geral", ""]),
                "movimentos": self.some(make_movement, 6),
                "solicitacoes": self.some(make_request),
            }
            for encounter_id in range(150)
        ]

    def _document(self, sent: bool):
        def make_leaf(*candidates):
            return self.pick(
                [
                    *candidates * (30 // len(candidates)),
                    "",
                    7,
                    True,
                    [candidates[0]],
                    {"a": candidates[0]},
                ],
                0.03,
            )

        def make_array(make_item):
            return self.pick(
                [
                    *[[make_item()]] * 20,
                    *[[make_item(), make_item()]] * 3,
                    [1, make_item()],
                    make_item(),
                    [],
                    "x",
                ],
                0.02,
            )

        def make_message():
            return {
                "id": make_leaf(*(f"in.{n}" for n in range(30))),
                "from": make_leaf("5511988887777"),
                "type": make_leaf("text", "button"),
                "timestamp": make_leaf(
                    "1741487400",
                    1741487400,
                    "9999999999",
                    "17414874000",
                    "-5",
                    "1741487400\n",
                ),
                "text": self.pick(
                    [
                        *[
                            {
                                "body": make_leaf(
                                    " Oi ", "não vou 🙏", "{x", "ligue 011988887777"
                                )
                            }
                        ]
                        * 5,
                        "oi",
                    ],
                    0.3,
                ),
                "button": self.pick(
                    [
                        {
                            "payload": make_leaf(
                                "CONFIRMAR", "CANCELAR", "REMARCAR", "ATENDENTE"
                            )
                        }
                    ],
                    0.3,
                ),
                "context": {"id": make_leaf(*request_ids)},
            }

        def make_change():
            contacts = make_array(lambda: {"wa_id": make_leaf(*phones)})
            receipts = {
                "statuses": make_array(
                    lambda: {
                        "status": make_leaf(
                            "delivered", "read", "failed", "failed", "READ"
                        )
                    }
                )
            }
            return {
                "value": self.pick(
                    [
                        receipts,
                        *[{"contacts": contacts, "messages": make_array(make_message)}]
                        * 3,
                    ],
                    0.02,
                )
            }

        phones = ("5500900000001", "5511988887777")
        request_ids = [f"out.{n}" for n in range(15)]
        payload, other_payload = (
            {"entry": make_array(lambda: {"changes": make_array(make_change)})}
            for _ in range(2)
        )
        received = self.pick(
            [
                payload,
                payload,
                payload,
                {"body": payload},
                other_payload | {"body": payload},
                payload | {"body": "x"},
            ],
            0,
        )
        document = (
            {"id": make_leaf(*request_ids), "to": make_leaf(*phones)}
            if sent
            else received
        )
        text = json.dumps(
            document,
            indent=self.pick([1], 0.8),
            ensure_ascii=self.pick([True, False], 0),
        )
        return self.pick(
            [
                *[text] * 50,
                text[:-9],
                text + " x",
                text + "]",
                f"[{text}]",
                "{}",
                "12",
                " ",
                "",
            ],
            0.02,
        )

    def tbl_whatsapp_log(self):
        directions = [self.pick("EEERRRRRRr", 0.03) for _ in range(400)]
        documents = [
            (self._document(sent=direction == "E"), direction)
            for direction in directions
        ]
        documents += [documents[0]] * 40 + self.random.sample(documents, 40)
        days = ["2025-02-28", "2025-03-01", "2025-03-09"]
        return [
            (row_id, text, self.time(days=days), direction, self.pick(range(60), 0.4))
            for row_id, (text, direction) in enumerate(documents)
        ]

    def _staged(self, row_id: int):
        return {
            "nr_sequencia": row_id,
            "id_age_consulta_hor": self.pick([1] * 20 + [*range(120)]),
            "cd_cliente": self.pick([1] * 10 + [*range(25)]),
            "id_motivo": self.pick([1, 2, -999, 1000, -(2**31)], 0.3),
            "cd_unidade_solicitante": self.pick([1, 2]),
            "nm_usuario_solicitante": self.pick(["ana", "Ana", 'jo"ão\\\t😀', ""]),
            "dt_ultima_atualiz": self.pick(
                [f"{self.pick(DATE_STRINGS, 0)} {self.pick(TIME_STRINGS)}"]
            ),
            "dt_atualizacao": self.time(
                days=["2025-03-09", "2025-03-10", "2025-03-31"]
            ),
        }

    def tbl_agendamento_consulta(self):
        return [
            self._staged(row_id)
            | {
                "dt_agenda": self.pick(DATE_STRINGS),
                "hr_ini": self.pick(
                    [*["02:30", "08:00:00"] * 5, "8:00", "08:60", "09:00"], 0.05
                ),
                "hr_fim": self.pick(
                    [*["09:00", "23:59:59"] * 5, "08:00", "24:00", "09:00\n"], 0.05
                ),
                "nm_cliente": self.pick([*NAMES, "  ", "é" * 60, "😀" * 61]),
                "dt_nasc": self.pick(DATE_STRINGS),
                "nr_cns": self.pick(range(-1, 60), 0.3),
                "cpf": self.pick(TAX_NUMBERS, 0.4),
                "ds_endereco": self.pick(
                    [
                        'a;"b"',
                        '"',
                        "\\",
                        "a\r\nb\rc\n",
                        "\\N",
                        "null",
                        "#",
                        "\0",
                        '""',
                        " ",
                        "",
                    ]
                ),
                "nr_cep": self.pick(["01234-000", "0123", "01.234-0000"]),
                "tel_celular_ddd": self.pick(["11", "(11)", "011"]),
                "tel_celular": self.pick(["98888-7777", "8888-7777", "777"]),
                "tel_res_ddd": self.pick(["21", ""]),
                "tel_res": self.pick(["33334444", "3333444455"]),
            }
            for row_id in range(250)
        ]

    def tbl_cancel_consulta(self):
        return [self._staged(row_id) for row_id in range(120)]

    def oc_item(self):
        return [
            {
                "nr_pedido": row_id // 3,
                "nr_item_oci": row_id % 3,
                "cd_equipamento": self.code("EQUIPAMENTO", 2),
                "nr_seq_marca": self.code("MARCA", 5),
                "vl_item": self.pick([Decimal("-1.05"), Decimal("9999999999.99")]),
                "pedido": self.pick(
                    [{"dt_pedido": self.time(), "dt_baixa": self.time(0.7)}], 0.2
                ),
                "dt_prevista_entrega": self.some(self.time, 4),
            }
            for row_id in range(240)
        ]

    def log_alteracao(self):
        def make_row_image():
            fields = {
                "dt_obito": self.time(0.5),
                "ie_sexo": self.pick([*"MFMFMFm", "M ", ""]),
                "nr_celular": self.pick(PHONES),
                "nr_seq_status_aval": self.pick([1, 1, 2, 2, 3]),
                "cd_referencia": self.pick(["R1", ""]),
                "ds_hemocomponente": self.pick(BLOOD_COMPONENTS),
                "qt_volume": self.pick(
                    ["250 mL", "2 5 0", "0250ML", "0", "12345", "25.5", "ml", "250\n"]
                ),
                "nr_seq_reserva": self.pick([1, 2], 0.5),
            }
            return self.pick([fields], 0.05)

        key_factories = {
            "PESSOA": lambda: {"cd_pessoa": self.person()},
            "MAT_MARCA": lambda: {
                "nr_seq_marca": self.code("MARCA", 6),
                "cd_equipamento": self.code("EQUIPAMENTO", 2),
            },
            "HEMOCOMPONENTE": lambda: {"nr_seq_registro": self.pick(range(20))},
            "LAUDO": lambda: {"nr_seq_registro": self.pick(range(20))},
        }
        rows = [
            {
                "nr_alteracao": change_id,
                "dt_alteracao": self.time(nulls=0),
                "nm_tabela": (
                    table := self.pick([*key_factories, "PESSOA", "MAT_MARCA"], 0)
                ),
                "ie_operacao": self.pick(
                    [*["UPDATE"] * 6, "INSERT", "INSERT", "DELETE", "update"], 0
                ),
                "nm_usuario": self.pick(["ana", "ana", "ANA"]),
                "antes": make_row_image(),
                "depois": make_row_image(),
                **key_factories[table](),
            }
            for change_id in range(600)
        ]
        return rows + self.random.sample(rows, 100) + rows[:1] * 50

    def regra_envio(self):
        tables = [table for table in RULE_TABLES if table != "vazia"]
        return [
            (
                n,
                self.pick(tables),
                self.pick(["Título"]),
                "Equipe",
                self.pick(EMAIL_LISTS),
                self.pick(PHONES),
            )
            for n in range(60)
        ]

    def arquivo_cancelamento(self):
        return [
            (file_id, None, text)
            for file_id, text in enumerate([None, "", "\ufeff", 'sem,"cabeçalho\n'])
        ]

    def lineitem(self):
        days = ["1998-05-31", "1998-06-01", "1998-06-02"]
        return [
            (
                self.pick(range(30), 0),
                self.pick(range(6)),
                self.pick(range(4)),
                self.pick([1, 2]),
                self.time(days=days),
            )
            for _ in range(200)
        ]

    def orders(self):
        return [(order_key, self.pick("FOOf")) for order_key in range(24)]

    def part(self):
        return [(0, "A"), (1, "A"), (2, "a"), (3, None), (4, None)]

    def supplier(self):
        return [(0, "Fornecedor"), (1, "Fornecedor"), (2, None)]


def write_edge_case_extract(extract_dir: str, seed: int) -> str:
    """Write every source table to `extract_dir` and return that path."""
    generator = _TableGenerator(seed)
    return append_to_extract(
        extract_dir, **{name: getattr(generator, name)() for name in SCHEMAS}
    )
