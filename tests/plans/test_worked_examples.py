"""Report tests with small inputs and hand-computed expected results. All people and messages are synthetic."""

import json
from datetime import date
from decimal import Decimal

import pytest

from tests.support import (
    parse_datetime,
    make_change_row,
    append_to_extract,
    collect_sorted_rows,
    make_sent_message,
)
from wardflow.jobs import JOBS

MARCH = date(2025, 3, 1)
APRIL = date(2025, 4, 1)
DAY = date(2025, 3, 3)


@pytest.fixture
def report(spark, extract):
    return lambda job_name, **tables: collect_sorted_rows(
        JOBS[job_name](spark, append_to_extract(extract, **tables))
    )


def parse_test_time(time_str: str):
    """Parse `hh:mm` as a time on `DAY`, or `mm-dd [hh:mm]` as a datetime in 2025."""
    return parse_datetime(
        f"2025-{time_str}" if "-" in time_str else f"{DAY} {time_str}"
    )


def table(columns: str, *rows: tuple, **common_fields) -> list[dict]:
    return [
        dict(zip(columns.split(), row, strict=True)) | common_fields for row in rows
    ]


def make_numbered_rows(columns: str, *rows: tuple, **common_fields) -> list[dict]:
    return [
        row | {"nr_sequencia": row_number}
        for row_number, row in enumerate(table(columns, *rows, **common_fields), 1)
    ]


def make_slots(*rows: tuple) -> list[dict]:
    columns = "nr_seq_local dt_agenda nr_minuto_duracao ie_status_agenda"
    return make_numbered_rows(
        columns,
        *(
            (location_id, parse_test_time(start), minutes, status)
            for location_id, start, minutes, status in rows
        ),
    )


def make_shift(location_id: int, start: str, end: str) -> tuple:
    return (
        location_id,
        None,
        parse_test_time(start).date(),
        parse_test_time(start),
        parse_test_time(end),
    )


def make_lookup_rows(table_name: str, **ids_by_name: int) -> list[dict]:
    return table("ds_nome nr_sequencia", *ids_by_name.items(), nm_tabela=table_name)


def make_evaluation_change(
    change_id: int,
    brand: int,
    status: int,
    changed_at: str = "01-01",
    operation: str = "UPDATE",
) -> dict:
    columns = {
        "nr_seq_marca": brand,
        "cd_equipamento": 9,
        "dt_alteracao": parse_test_time(changed_at),
    }
    return make_change_row(
        change_id,
        "MAT_MARCA",
        operation,
        after={"nr_seq_status_aval": status},
        **columns,
    )


def make_ward_visits(*visits: tuple) -> list[dict]:
    return [
        {"ds_setor": ward, "dt_entrada_setor": parse_test_time(entered_at)}
        for ward, entered_at in visits
    ]


def test_daily_attendance_sheets(report):
    appointments = make_numbered_rows(
        "cd_pessoa dt_agenda nr_ficha ie_status_agenda",
        ("1", parse_test_time("14:00"), 7, "E"),
        ("2", parse_test_time("08:05"), 8, None),
        ("1", parse_test_time("09:00"), None, "C"),
        ("9", parse_test_time("09:00"), None, "N"),
        ("1", parse_test_time("04-01"), None, "N"),
        nr_seq_local=1,
    )
    patients = table("cd_pessoa nm_pessoa", ("1", "A&<b>"), ("2", None))
    assert report(
        "daily_attendance_sheets", agenda_cliente=appointments, pessoa=patients
    ) == [(1, DAY, 2, 0, "08:05 <br>14:00 A&amp;&lt;b&gt;<br>", None)]


def test_occupancy_dashboard(report):
    shifts = [
        *[make_shift(1, "08:00", "09:00")] * 2,
        make_shift(1, "03-04", "03-04 00:40"),
        make_shift(2, "04-01", "04-01 01:40"),
    ]
    appointments = make_slots(
        (1, "08:00", 90, "N"),
        (1, "03-04", 10, None),
        (1, "03-04", 30, "C"),
        (1, "03-05", 30, "N"),
    )
    assert report(
        "occupancy_dashboard", agenda_cliente=appointments, agenda_turno=shifts
    ) == [
        ("LOCAL", MARCH, 1, 100, 100, 30, 1, 1.0),
        ("LOCAL", APRIL, 2, 100, 0, 100, 0, 0.0),
        ("MES", MARCH, None, 100, 100, 30, 1, 1.0),
        ("MES", APRIL, None, 100, 0, 100, 0, 0.0),
        ("TOTAL", None, None, 200, 100, 130, 1, 0.5),
    ]


def test_vacant_intervals(report):
    shifts = [make_shift(1, "08:00", "10:00"), make_shift(1, "10:00", "12:00")]
    appointments = make_slots(
        (1, "03-02 23:00", 570, "N"),
        (1, "11:00", 15, None),
        (1, "09:00", 30, "C"),
        (2, "09:00", 30, "N"),
    )
    assert report(
        "vacant_intervals", agenda_cliente=appointments, agenda_turno=shifts
    ) == [
        (1, parse_test_time("08:30"), parse_test_time("11:00"), 150),
        (1, parse_test_time("11:15"), parse_test_time("12:00"), 45),
    ]


def test_double_bookings(report):
    appointments = make_slots(
        (1, "08:00", 60, "N"),
        (1, "08:30", 30, "N"),
        (1, "09:00", 30, "N"),
        (None, "08:00", 90, "N"),
    )
    appointments = [
        row | {"cd_pessoa": patient_id}
        for row, patient_id in zip(appointments, ["1", "1", None, "1"])
    ]
    assert report("double_bookings", agenda_cliente=appointments) == [
        (1, 1, 2),
        (2, 1, 2),
        (4, 0, 2),
    ]


def test_bookings_outside_shifts(report):
    shifts = [
        make_shift(1, "08:00", "10:00"),
        make_shift(1, "10:00", "12:00"),
        make_shift(2, "12:00", "08:00"),
    ]
    appointments = make_slots(
        (1, "09:30", 30, "N"),
        (1, "09:45", 30, "N"),
        (1, "12:00", -5, "N"),
        (2, "09:00", 5, None),
    )
    assert report(
        "bookings_outside_shifts", agenda_cliente=appointments, agenda_turno=shifts
    ) == [
        (2, 1, parse_test_time("09:45"), "FORA_DO_TURNO"),
        (4, 2, parse_test_time("09:00"), "SEM_TURNO"),
    ]


def test_no_show_rates(report):
    rows = (
        (parse_test_time("02-24 23:00"), None, "N"),
        (parse_test_time("03-03"), 1, "E"),
        (parse_test_time("02-23"), None, "C"),
    )
    appointments = make_numbered_rows(
        "dt_agendamento nr_ficha ie_status_agenda",
        *rows,
        dt_agenda=parse_test_time("08:00"),
        tp_agenda="EXAME",
    )
    assert report("no_show_rates", agenda_cliente=appointments) == [
        ("FAIXA", None, "0-7", 2, 0, 1, 0.5),
        ("FAIXA", None, "8-30", 1, 1, 0, None),
        ("TIPO", "EXAME", None, 3, 1, 1, 0.5),
        ("TIPO_FAIXA", "EXAME", "0-7", 2, 0, 1, 0.5),
        ("TIPO_FAIXA", "EXAME", "8-30", 1, 1, 0, None),
        ("TOTAL", None, None, 3, 1, 1, 0.5),
    ]


def test_arrival_delay_by_sector(report):
    arrivals = (
        [parse_test_time("08:10"), None, parse_test_time("07:59")],
        [parse_test_time("08:00")],
        [parse_test_time("08:00:00.5")],
        [parse_test_time("08:05")],
        [None],
    )
    appointments = make_numbered_rows(
        "dt_chegadas", *zip(arrivals), dt_agenda=parse_test_time("08:00"), cd_setor=4
    )
    assert report(
        "arrival_delay_by_sector",
        agenda_cliente=appointments,
        cadastro=make_lookup_rows("SETOR", Raio=4),
    ) == [(4, MARCH, "Raio", 4, 0.5, 0, 300)]


def test_patient_attendance_record(report):
    visits = [
        (None, None),
        (None, None),
        (1, [parse_test_time("03-03")]),
        (2, [parse_test_time("03-04 00:01")]),
        (None, [parse_test_time("03-01")]),
    ]
    rows = [
        (parse_test_time(f"03-0{day}"), *visit) for day, visit in enumerate(visits, 1)
    ]
    appointments = make_numbered_rows(
        "dt_agenda nr_ficha dt_chegadas",
        *rows,
        (parse_test_time("04-01"), None, None),
        cd_pessoa="1",
    )
    assert report("patient_attendance_record", agenda_cliente=appointments) == [
        ("1", 2, 3, 1, 2, 1, parse_test_time("03-04"))
    ]


def test_top_methods_by_sector(report):
    method_ids = (6, [6, 6, 5, 99]), (5, [4, 3, 2, 1])
    appointments = make_numbered_rows(
        "nr_seq_proc_interno nr_seq_proc_adic",
        *method_ids,
        dt_agenda=parse_test_time("08:00"),
        cd_setor=7,
    )
    methods = make_lookup_rows("METODO", a=1, b=2, c=3, d=4, e=5, f=6)
    ranking = [
        (1, 6, "f", 1, 2),
        (2, 5, "e", 1, 1),
        (3, 1, "a", 0, 1),
        (4, 2, "b", 0, 1),
        (5, 3, "c", 0, 1),
    ]
    assert report(
        "top_methods_by_sector", agenda_cliente=appointments, cadastro=methods
    ) == [(7, MARCH, *r) for r in ranking]


def test_deceased_open_commitments(report):
    patients = table(
        "cd_pessoa dt_obito",
        ("1", parse_test_time("02-01")),
        ("2", parse_test_time("02-02")),
        ("3", parse_test_time("02-03")),
        ("4", None),
    )
    appointments = make_slots(
        (1, "04-01 12:00", -5, "N"),
        (1, "04-09", 20, None),
        (1, "04-01", 9, "N"),
        (1, "04-02", 9, "C"),
    )
    service_records = table(
        "nr_ficha cd_pessoa dt_alta",
        (1, "2", None),
        (2, "3", parse_test_time("02-03")),
        (3, "4", None),
    )
    appointments = [row | {"cd_pessoa": "1"} for row in appointments]
    assert report(
        "deceased_open_commitments",
        pessoa=patients,
        agenda_cliente=appointments,
        atendimento=service_records,
    ) == [
        ("1", parse_test_time("02-01"), 2, 20, parse_test_time("04-01 12:00"), 0),
        ("2", parse_test_time("02-02"), 0, 0, None, 1),
    ]


def test_reschedule_chains(report):
    rows = (
        (99, parse_test_time("03-01 23:00")),
        (1, None),
        (2, parse_test_time("03-11")),
        (5, None),
        (4, None),
        (5, None),
    )
    assert report(
        "reschedule_chains",
        agenda_cliente=make_numbered_rows("nr_seq_origem dt_agenda", *rows),
    ) == [
        (1, 1, 0, 0, "N"),
        (2, 1, 1, None, "N"),
        (3, 1, 2, 10, "N"),
        *((appointment_id, None, None, None, "S") for appointment_id in (4, 5, 6)),
    ]


def test_pending_orders_by_brand(report):
    items = table(
        "nr_pedido nr_item_oci vl_item pedido dt_prevista_entrega",
        (
            1,
            1,
            Decimal("1.10"),
            {},
            [
                parse_test_time("04-01 23:00"),
                parse_test_time("04-05"),
                parse_test_time("04-09"),
            ],
        ),
        (1, 2, None, {}, [parse_test_time("04-07")]),
        (2, 1, Decimal("2.05"), None, [parse_test_time("04-07")]),
        (
            3,
            1,
            Decimal(9),
            {"dt_baixa": parse_test_time("03-01")},
            [parse_test_time("04-02")],
        ),
        (4, 1, Decimal(9), {}, [parse_test_time("04-01 23:00")]),
        nr_seq_marca=1,
        cd_equipamento=9,
    )
    lookup_rows = make_lookup_rows("MARCA", Alfa=1) + make_lookup_rows(
        "EQUIPAMENTO", Bomba=9
    )
    assert report("pending_orders_by_brand", oc_item=items, cadastro=lookup_rows) == [
        (1, 9, "Alfa", "Bomba", 3, 1, 1, Decimal("3.15"), date(2025, 4, 5))
    ]


def test_orders_placed_while_rejected(report):
    change_log = [
        make_evaluation_change(1, 1, 1, "02-01"),
        *[make_evaluation_change(2, 1, 2, "02-01")] * 2,
        make_evaluation_change(3, 1, 2, "03-01", "DELETE"),
    ]
    orders = [
        (order_id, {"dt_pedido": parse_test_time(day)})
        for order_id, day in enumerate(["01-31", "02-01", "03-01"])
    ]
    items = table(
        "nr_pedido pedido", *orders, nr_item_oci=1, nr_seq_marca=1, cd_equipamento=9
    )
    assert report(
        "orders_placed_while_rejected", oc_item=items, log_alteracao=change_log
    ) == [(1, 1, 1, 9, parse_test_time("02-01"), None, 2, parse_test_time("02-01"))]


def test_rejected_item_substitutes(report):
    change_log = [
        make_evaluation_change(1, 1, 2),
        *(make_evaluation_change(brand, brand, 1) for brand in (2, 3, 4)),
        make_evaluation_change(5, 4, 3),
    ]
    rows = (
        (1, 1, [parse_test_time("04-01"), parse_test_time("04-03")]),
        (2, 3, None),
        (3, 4, None),
        (4, 4, None),
        (5, 1, [parse_test_time("04-01")]),
    )
    items = table(
        "nr_pedido nr_seq_marca dt_prevista_entrega",
        *rows,
        nr_item_oci=1,
        cd_equipamento=9,
    )
    assert report(
        "rejected_item_substitutes", oc_item=items, log_alteracao=change_log
    ) == [(1, 1, 1, 9, date(2025, 4, 3), 3)]


def test_identity_conflicts(report):
    rows = (
        ("a", "1", 10),
        ("b", "2", 99),
        ("c", "3", 30),
        ("d", "0", 40),
        ("e", None, 40),
        ("f", "3", 0),
    )
    identity_index = [
        ("1", 10),
        ("1", 10),
        ("1", 0),
        ("2", 20),
        ("3", 30),
        ("3", 31),
        ("0", 5),
    ]
    patients = table("cd_pessoa nr_cliente identificador_dw", *rows)
    assert report(
        "identity_conflicts", pessoa=patients, identificacao=identity_index
    ) == [
        ("b", 99, 1, "S", 1),
        ("c", 30, 2, "N", 1),
        ("d", 40, 0, "N", 2),
        ("e", 40, 0, "N", 2),
    ]


CHAINED_IDENTITY_ROWS = table(
    "cd_pessoa nr_cns cpf identificador_dw",
    ("5", 1, None, 70),
    ("6", 1, "111.111.111-11", None),
    ("7", 2, "11111111111", 0),
    ("8", 2, "22222222222", None),
    ("10", 0, "22222222222", 80),
    ("2", 0, "00000000000", None),
)


def test_duplicate_patient_clusters(report):
    expected = [
        ("10", "10", 5),
        ("2", "2", 1),
        *((patient_id, "10", 5) for patient_id in "5678"),
    ]
    assert (
        report("duplicate_patient_clusters", pessoa=CHAINED_IDENTITY_ROWS) == expected
    )


def test_inherit_identity_from_duplicates(report):
    expected = [("6", 1, 1, 70), ("7", 2, 2, None), ("8", 1, 1, 80)]
    assert (
        report("inherit_identity_from_duplicates", pessoa=CHAINED_IDENTITY_ROWS)
        == expected
    )


def test_match_patients_by_name(report):
    names = (
        ("9", "JOAO SILVA", None),
        ("10", "Joao Silva", 7),
        ("3", "Joan Silvia", None),
        ("4", "Jo Sil", None),
    )
    patients = table(
        "cd_pessoa nm_pessoa nr_cns", *names, dt_nascimento=parse_test_time("08:00")
    )
    staged_rows = make_numbered_rows(
        "dt_nasc nr_cns",
        ("03/03/2025", 0),
        ("2025-03-04", 8),
        (None, 7),
        nm_cliente="João-Silva",
    )
    expected = [(1, "10", 0, 3), (2, None, None, 0)]
    assert (
        report(
            "match_patients_by_name",
            tbl_agendamento_consulta=staged_rows,
            pessoa=patients,
        )
        == expected
    )


def test_rebooking_after_cancellation(report):
    columns = "id_age_consulta_hor cd_cliente dt_atualizacao"
    cancellations = make_numbered_rows(
        columns,
        (1, 5, parse_test_time("23:00")),
        (1, 5, parse_test_time("03-01")),
        (9, 6, parse_test_time("03-01")),
    )
    bookings = make_numbered_rows(
        columns,
        (1, 5, parse_test_time("23:30")),
        (2, 5, parse_test_time("23:00")),
        (4, 5, parse_test_time("03-05")),
        (3, 5, parse_test_time("03-05")),
    )
    assert report(
        "rebooking_after_cancellation",
        tbl_cancel_consulta=cancellations,
        tbl_agendamento_consulta=bookings,
    ) == [
        (1, 5, parse_test_time("23:00"), 4, 2),
        (9, 6, parse_test_time("03-01"), None, None),
    ]


def test_classify_blood_components(report):
    components = enumerate(["de plaquetas", "de plaquetas", "Hemácias", "", None])
    change_log = [
        make_change_row(
            change_id,
            "HEMOCOMPONENTE",
            "INSERT",
            after={"ds_hemocomponente": component},
        )
        for change_id, component in components
    ]
    assert report(
        "classify_blood_components",
        log_alteracao=[
            *change_log,
            *change_log,
            make_change_row(9, "HEMOCOMPONENTE", "DELETE"),
        ],
    ) == [
        (None, "N", 1),
        ("", "N", 1),
        ("Hemácias", "N", 1),
        ("de plaquetas", "S", 2),
    ]


def test_changed_fields_audit(report):
    after = {"ie_sexo": "F", "nr_celular": "", "dt_obito": parse_test_time("14:05:09")}
    update = make_change_row(
        1,
        "PESSOA",
        "UPDATE",
        {"ie_sexo": "F", "nr_seq_reserva": -7},
        after,
        nm_usuario="ana",
    )
    change_log = [
        update,
        update,
        make_change_row(2, "PESSOA", "UPDATE", None, {}),
        make_change_row(3, "PESSOA", "INSERT", None, after),
    ]
    assert report("changed_fields_audit", log_alteracao=change_log) == [
        (1, "dt_obito", "PESSOA", "ana", None, "2025-03-03 14:05:09"),
        (1, "nr_celular", "PESSOA", "ana", None, ""),
        (1, "nr_seq_reserva", "PESSOA", "ana", "-7", None),
    ]


def test_message_search_by_patient(report):
    patients = table(
        "cd_pessoa nr_celular",
        ("1", "+55 (11) 98888-7777"),
        ("2", "11900000000"),
        ("3", "1133334444"),
    )
    messages = (
        ("x551198888777700 11988887777", parse_test_time("03-02")),
        ("{11988887777", parse_test_time("03-01")),
        ("11 988887777", parse_test_time("03-09")),
    )
    log = make_numbered_rows("ds_json dt_registro", *messages)
    assert report(
        "message_search_by_patient", pessoa=patients, tbl_whatsapp_log=log
    ) == [
        ("1", "11988887777", 2, parse_test_time("03-01"), parse_test_time("03-02")),
        ("2", "11900000000", 0, None, None),
    ]


def test_message_delivery_funnel(report):
    statuses = [
        (1, "read"),
        (1, "read"),
        (2, "failed"),
        (2, "delivered"),
        (3, "failed"),
        (4, "READ"),
        (5, "read"),
    ]
    log = [
        make_sent_message(request_id, "2025-03-03 08:00", request=request_id)
        for request_id in (1, 2, 3, 4)
    ]
    for message_id, (request_id, status) in enumerate(statuses, 10):
        payload = {
            "body": {
                "entry": [{"changes": [{"value": {"statuses": [{"status": status}]}}]}]
            }
        }
        log.append(
            (message_id, json.dumps(payload), parse_test_time("03-09"), "R", request_id)
        )
    resent_message = make_sent_message(9, "2025-03-04", request=1)
    assert report(
        "message_delivery_funnel", tbl_whatsapp_log=[*log, resent_message]
    ) == [(DAY, 4, 2, 1, 1)]


def test_email_address_directory(report):
    rules = make_numbered_rows(
        "nm_tabela_regra ds_email",
        ("B", " A@x.test;;a@x.test "),
        ("a", "a@x.test"),
        ("", "b c@x.test;"),
    )
    expected = [("a@x.test", 3, 2, "a,b", "S"), ("b c@x.test", 1, 1, None, "N")]
    assert report("email_address_directory", regra_envio=rules) == expected


def test_discharge_blockers_dashboard(report):
    service_records = table(
        "nr_ficha dt_entrada dt_prev_alta dt_pedido_alta solicitacoes",
        (
            1,
            parse_test_time("03-30 23:00"),
            parse_test_time("03-31"),
            parse_test_time("03-31"),
            [{"tp_item": "EXAME"}],
        ),
        (
            2,
            parse_test_time("03-27"),
            parse_test_time("04-01"),
            parse_test_time("03-31"),
            [{"tp_item": "exame"}],
        ),
        (3, None, None, None, [{"tp_item": "CONSULTA"}]),
        ie_tipo="I",
        ds_clinica="Geral",
        movimentos=make_ward_visits(
            ("Ala", "03-31"), ("UTI", "03-30"), (None, "04-01")
        ),
    )
    assert report("discharge_blockers_dashboard", atendimento=service_records) == [
        ("Geral", "Ala", 3, 2, 2, 1, 1, 3.5)
    ]


def test_ward_transfer_flows(report):
    round_trip_visits = make_ward_visits(
        ("Ala", "10:00"),
        ("UTI", "08:00"),
        ("UTI", "09:00"),
        ("UTI", "10:30"),
        ("Ala", "11:30"),
    )
    service_records = table(
        "nr_ficha ie_tipo movimentos",
        (1, "I", round_trip_visits),
        (2, "A", round_trip_visits),
        (3, "I", []),
    )
    assert report("ward_transfer_flows", atendimento=service_records) == [
        ("Ala", "UTI", 1, 1, 0.5),
        ("UTI", "Ala", 2, 1, 1.5),
    ]


def test_service_record_inconsistencies(report):
    service_records = table(
        "nr_ficha cd_pessoa dt_entrada dt_alta solicitacoes",
        (
            1,
            "1",
            parse_test_time("03-01"),
            parse_test_time("03-02"),
            [{"tp_item": "EXAME"}],
        ),
        (2, "1", parse_test_time("03-02"), None, [{"tp_item": "EXAME"}]),
        (3, "1", parse_test_time("03-20"), parse_test_time("03-21"), None),
        (4, "1", parse_test_time("03-05"), parse_test_time("03-04"), None),
        (5, "9", None, None, None),
        ie_tipo="I",
    )
    patients = table("cd_pessoa dt_obito", ("1", parse_test_time("03-10")))
    assert report(
        "service_record_inconsistencies", atendimento=service_records, pessoa=patients
    ) == [
        (1, "ALTA_COM_PENDENCIA"),
        (2, "INTERNACAO_SOBREPOSTA"),
        (3, "ENTRADA_APOS_OBITO"),
        (3, "INTERNACAO_SOBREPOSTA"),
        (4, "ALTA_ANTES_DA_ENTRADA"),
        (5, "SEM_ENTRADA"),
        (5, "SEM_PACIENTE"),
    ]
