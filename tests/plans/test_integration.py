import json
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    parse_datetime,
    append_to_extract,
    make_df,
    collect_sorted_rows,
)
from wardflow.plans.integration.bookings import integrate_appointments
from wardflow.plans.integration.cancellations import BOOKED_SLOTS, apply_cancellations
from wardflow.plans.integration.errors import INTEGRATION_ERRORS
from wardflow.plans.integration.intake import (
    BOOKING_FILES,
    STORED_CANCELLATION_FILES,
    stored_cancellation_intake,
    take_in_booking_files,
    take_in_cancellation_files,
)
from wardflow.plans.integration.lookups import (
    lookup_requests,
    queue_lookup,
    send_lookups,
)
from wardflow.plans.integration.matching import write_back_matched_patients
from wardflow.plans.integration.numbering import assign_appointment_numbers
from wardflow.plans.integration.patients import OUTSIDE_PATIENTS, integrate_patients
from wardflow.plans.integration.reconciliation import integration_reconciliation
from wardflow.plans.integration.staging import STORED_BOOKINGS
from wardflow.sources.delimited import CORRUPT_RECORD_COLUMN, write_delimited
from wardflow.sources.schemas import STAGED_BOOKING_COLUMNS

# All patients, users and documents in this file are synthetic test data.

BOOKINGS_TABLE = "tbl_agendamento_consulta"
HEADER = ";".join(name for name, _, _ in STAGED_BOOKING_COLUMNS)


def make_booking(booking_id: int, slot_id: int | None = 1, **overrides) -> dict:
    defaults = {
        "dt_agenda": "02/04/2025",
        "hr_ini": "08:00",
        "hr_fim": "08:30",
        "nr_cns": 700,
    }
    return (
        {"nr_sequencia": booking_id, "id_age_consulta_hor": slot_id}
        | defaults
        | overrides
    )


def make_cancellation(
    cancellation_id: int, slot_id: int | None, reason: int | None = None
) -> dict:
    return {
        "nr_sequencia": cancellation_id,
        "id_age_consulta_hor": slot_id,
        "id_motivo": reason,
    }


def test_csv_round_trip_preserves_all_values(spark, tmp_path, warehouse):
    tokens = [
        "",
        " ",
        '"',
        "\\",
        ";",
        ",",
        "\n",
        "\r",
        "\0",
        "#",
        "ç😀",
        "007",
        "\\N",
        "null",
        "\ufeff",
    ]
    texts = [None, *(a + b + c for a in tokens for b in tokens for c in tokens[:8])]
    rows = [
        make_booking(
            n,
            nm_cliente=text,
            cd_pessoa_sis=text,
            dt_atualizacao=parse_datetime("2025-03-09 02:30:00.000001"),
        )
        for n, text in enumerate(texts)
    ]
    source_df = make_df(spark, BOOKINGS_TABLE, rows)
    write_delimited(source_df, str(tmp_path / "in"))
    take_in_booking_files(spark, str(tmp_path / "in"), warehouse.path)
    assert collect_sorted_rows(
        warehouse.read(BOOKING_FILES.staged), *source_df.columns
    ) == collect_sorted_rows(source_df)


def test_invalid_records_are_quarantined_and_files_are_ingested_once(
    spark, tmp_path, warehouse
):
    input_dir = Path(tmp_path, "in")
    input_dir.mkdir()
    # The second and third lines are intentionally malformed.
    lines = ["1" + ";" * 57, "dois" + ";" * 57, "3;curta", "4;" + "x" * 101 + ";" * 56]
    (input_dir / "a.csv").write_text("\n".join([HEADER, *lines, ""]))
    take_in_booking_files(spark, str(input_dir), warehouse.path)
    (input_dir / "b.csv").write_text(f"{HEADER}\n5{';' * 57}\n")
    take_in_booking_files(spark, str(input_dir), warehouse.path)
    assert collect_sorted_rows(
        warehouse.read(BOOKING_FILES.staged), "nr_sequencia", "nm_arquivo"
    ) == [(1, "a.csv"), (5, "b.csv")]
    quarantined = collect_sorted_rows(
        warehouse.read(BOOKING_FILES.quarantined),
        "ds_motivo",
        "ds_colunas_longas",
        CORRUPT_RECORD_COLUMN,
    )
    assert [
        (reason, columns, text and text.strip())
        for reason, columns, text in quarantined
    ] == [
        ("LINHA_ILEGIVEL", None, lines[2]),
        ("LINHA_ILEGIVEL", None, lines[1]),
        ("VALOR_LONGO", "tp_consulta", None),
    ]


def test_file_with_invalid_header_is_quarantined_without_blocking_other_files(
    spark, tmp_path, warehouse
):
    input_dir = Path(tmp_path, "in")
    input_dir.mkdir()
    headers = ["\ufeff" + HEADER + "\n", HEADER.replace("rg;cpf", "cpf;rg") + "\n", ""]
    for index, header in enumerate(headers):
        (input_dir / f"{index}.csv").write_text(
            f"{header}{index}{';' * 57}\n", encoding="utf-8"
        )
    validation_df = take_in_booking_files(spark, str(input_dir), warehouse.path)
    assert collect_sorted_rows(validation_df, "nr_sequencia", "ie_aceito") == [
        (None, "N"),
        (0, "S"),
        (1, "N"),
        (2, "N"),
    ]
    assert (
        collect_sorted_rows(warehouse.read(BOOKING_FILES.quarantined), "ds_motivo")
        == [("CABECALHO_INVALIDO",)] * 3
    )


def test_malformed_line_does_not_affect_other_records(spark, tmp_path, warehouse):
    input_dir = Path(tmp_path, "in")
    input_dir.mkdir()
    # These lines are intentionally malformed.
    malformed = {
        1: '1;"aberta' + ";" * 56,
        300: ";" * 21_000,
        600: '600;a"b' + ";" * 56,
        900: '900;"sem fim',
    }
    lines = [
        malformed.get(
            n, f'{n};"duas\nlinhas"{";" * 56}' if n == 500 else f"{n}{';' * 57}"
        )
        for n in range(1002)
    ]
    (input_dir / "a.csv").write_text("\n".join([HEADER, *lines, ""]))
    take_in_booking_files(spark, str(input_dir), warehouse.path)
    quarantined = collect_sorted_rows(
        warehouse.read(BOOKING_FILES.quarantined), "nr_registro", CORRUPT_RECORD_COLUMN
    )
    assert quarantined == [(index + 1, line) for index, line in malformed.items()]
    assert collect_sorted_rows(
        warehouse.read(BOOKING_FILES.staged), "nr_sequencia"
    ) == [(n,) for n in range(1002) if n not in malformed]


def test_stored_cancellation_files_are_validated_and_ingested_exactly_once(
    spark, extract, warehouse, stop_before_commit
):
    def make_csv_line(slot_id: str, reason: str = "1", unit: str = "UBS") -> str:
        return f"CONSULTA,1,{slot_id},1,C,{reason},1,{unit},,ana,"

    header = ",".join(name for name, _, _ in STORED_CANCELLATION_FILES.layout)
    # Several of these files are intentionally malformed.
    file_contents = [
        None,
        header,
        f"\ufeff{header}\r\n{make_csv_line('007')}\r\n\r\n"
        + make_csv_line('"8"', "", '"a,\r\n""b"" \\"'),
        "\n".join(
            [
                header,
                make_csv_line(" 9"),
                make_csv_line("9" * 20),
                make_csv_line("10", "100"),
                "a;b",
                make_csv_line("11")[:-6],
            ]
        ),
        make_csv_line("12") + "\n",
    ]
    append_to_extract(
        extract,
        arquivo_cancelamento=[
            (file_id, None, text) for file_id, text in enumerate(file_contents)
        ],
    )
    stop_before_commit(STORED_CANCELLATION_FILES.quarantined)
    with pytest.raises(StreamingQueryException):
        stored_cancellation_intake(spark, extract, warehouse.path)
    assert collect_sorted_rows(
        stored_cancellation_intake(spark, extract, warehouse.path)
    ) == [
        (2, 1, "S", None, None, 7, 1),
        (2, 2, "S", None, None, 8, None),
        (3, 1, "N", "LINHA_ILEGIVEL", None, None, 1),
        (3, 2, "N", "LINHA_ILEGIVEL", None, None, 1),
        (3, 3, "N", "VALOR_LONGO", "id_motivo", 10, 100),
        (3, 4, "N", "LINHA_ILEGIVEL", None, None, None),
        (3, 5, "N", "LINHA_ILEGIVEL", None, None, None),
        (4, 1, "N", "CABECALHO_INVALIDO", None, 12, 1),
    ]
    staged_df = warehouse.read(STORED_CANCELLATION_FILES.staged)
    assert collect_sorted_rows(
        staged_df, "nm_unidade_solicitante", "dt_ultima_atualiz"
    ) == [("UBS", None), ('a,\r\n"b" \\', None)]


def test_cancellation_files_use_their_own_column_length_limits(spark, tmp_path):
    rows = [
        make_cancellation(1, 1, reason=-99),
        make_cancellation(2, 10**11, reason=100),
    ]
    write_delimited(make_df(spark, "tbl_cancel_consulta", rows), str(tmp_path / "in"))
    validation_df = take_in_cancellation_files(spark, str(tmp_path / "in"))
    assert collect_sorted_rows(validation_df, "ie_aceito", "ds_colunas_longas") == [
        ("N", "id_age_consulta_hor,id_motivo"),
        ("S", None),
    ]


def test_appointment_load_recovers_from_failure_and_is_idempotent(
    spark, extract, warehouse, stop_before_commit
):
    append_to_extract(
        extract,
        tbl_agendamento_consulta=[
            make_booking(1),
            make_booking(2, hr_ini="08:10"),
            make_booking(3, hr_fim="07:00"),
            make_booking(4, 2),
        ],
        tbl_cancel_consulta=[
            make_cancellation(1, 2, reason=5),
            make_cancellation(3, 9),
            make_cancellation(4, None),
        ],
        pessoa=[{"cd_pessoa": "1", "nr_cns": 700}],
    )
    stop_before_commit(INTEGRATION_ERRORS)
    with pytest.raises(RuntimeError):
        integrate_appointments(spark, extract, warehouse.path)
    for _ in range(2):
        appointments_df = integrate_appointments(
            spark, extract, warehouse.path, parse_datetime("2025-04-02")
        )
        assert collect_sorted_rows(
            appointments_df, "nr_sequencia", "ie_status_agenda", "id_motivo"
        ) == [(2, "N", None), (4, "C", 5)]
    errors_df = warehouse.read(INTEGRATION_ERRORS)
    assert collect_sorted_rows(errors_df, "nr_sequencia", "ds_fase") == [
        (3, "DESCONHECIDO"),
        (3, "HORA"),
        (4, "SEM_CHAVE"),
    ]
    assert set(collect_sorted_rows(errors_df, "nm_rotina", "dt_log")) == {
        ("integrate_appointments", parse_datetime("2025-04-02"))
    }


def test_cancellations_update_matching_slot_or_are_logged_as_errors(
    spark, extract, warehouse
):
    cancellations = [
        make_cancellation(1, 1, reason=5),
        make_cancellation(2, 1, reason=6),
        make_cancellation(3, 9),
    ]
    append_to_extract(
        extract,
        tbl_agendamento_consulta=[make_booking(1), make_booking(2, 2)],
        tbl_cancel_consulta=cancellations,
    )
    apply_cancellations(spark, extract, warehouse.path)
    slots = collect_sorted_rows(
        warehouse.read(BOOKED_SLOTS),
        "id_age_consulta_hor",
        "ie_status_agenda",
        "id_motivo",
    )
    assert slots == [(1, "C", 6), (2, "N", None)]
    assert collect_sorted_rows(
        warehouse.read(INTEGRATION_ERRORS), "nr_sequencia", "tp_registro"
    ) == [(3, "CANCELAMENTO")]


def test_patient_details_are_independent_of_batch_boundaries(
    spark, extract, warehouse, stop_before_commit
):
    append_to_extract(
        extract,
        tbl_agendamento_consulta=[
            make_booking(3, cd_cliente=1, nm_cliente=" Nova ", nr_cep="?")
        ],
    )
    stop_before_commit(OUTSIDE_PATIENTS)
    with pytest.raises(RuntimeError):
        integrate_patients(spark, extract, warehouse.path)
    append_to_extract(
        extract,
        tbl_agendamento_consulta=[
            make_booking(1, cd_cliente=1, nm_cliente="Velha", nr_cep="01234-000")
        ],
    )
    for _ in range(2):
        patients_df = integrate_patients(spark, extract, warehouse.path)
        assert collect_sorted_rows(
            patients_df, "nm_cliente", "nr_cep", "qt_registros"
        ) == [("Nova", "01234000", 2)]


def test_incremental_run_continues_sequence_without_renumbering(
    spark, extract, warehouse
):
    first_batch = [
        make_booking(5, 30, nr_seq_agend_sis=99),
        make_booking(6, 20),
        make_booking(7, None),
    ]
    append_to_extract(extract, tbl_agendamento_consulta=first_batch, agenda_cliente=[])
    assign_appointment_numbers(spark, extract, warehouse.path)
    append_to_extract(
        extract, tbl_agendamento_consulta=[make_booking(1, 10), make_booking(2, 20)]
    )
    numbered_df = assign_appointment_numbers(spark, extract, warehouse.path)
    assert collect_sorted_rows(numbered_df) == [
        (1, 10, 3),
        (2, 20, 2),
        (5, 30, 1),
        (6, 20, 2),
        (7, None, None),
    ]
    assert (
        collect_sorted_rows(warehouse.read(STORED_BOOKINGS), "hr_ini")
        == [("08:00",)] * 5
    )


def test_run_filtered_by_user_replaces_only_their_requests(spark, extract, warehouse):
    def append_bookings(start_id: int, cpf: str) -> None:
        rows = [
            make_booking(n, nm_usuario_solicitante=user, cpf=cpf)
            for n, user in enumerate(["ana", "bia"], start=start_id)
        ]
        append_to_extract(extract, tbl_agendamento_consulta=rows)

    append_bookings(1, "old")
    lookup_requests(spark, extract, warehouse.path)
    append_bookings(3, '"\\\n\x1fé')
    assert collect_sorted_rows(
        lookup_requests(spark, extract, warehouse.path, users=["bia"]), "payload"
    ) == [
        ('{"nm_login":"ana","cpf":"old"}',),
        (r'{"nm_login":"bia","cpf":"\"\\\n\u001Fé"}',),
    ]


def test_failed_lookup_is_recorded_and_only_failures_are_retried(
    spark, extract, warehouse
):
    def fail_for_bia(key: str, body: bytes) -> int:
        if json.loads(body)["nm_login"] == "bia":
            raise ConnectionError("refused")
        return 200

    rows = [
        make_booking(n, nm_usuario_solicitante=user)
        for n, user in enumerate(["ana", "bia"])
    ]
    append_to_extract(extract, tbl_agendamento_consulta=rows)
    columns = "nm_usuario", "ie_enviado", "ds_erro"
    first_run_df = send_lookups(
        spark, extract, fail_for_bia, warehouse.path, pause_seconds=0
    )
    assert collect_sorted_rows(first_run_df, *columns) == [
        ("ana", "S", None),
        ("bia", "N", "ConnectionError: refused"),
    ]
    retry_df = send_lookups(spark, extract, lambda key, body: 200, warehouse.path)
    assert collect_sorted_rows(retry_df, *columns) == [("bia", "S", None)]


def test_manual_lookup_is_upserted_by_user_and_sent_once(spark, extract, warehouse):
    def send_pending() -> list:
        return collect_sorted_rows(
            send_lookups(spark, extract, lambda key, body: 200, warehouse.path),
            "nm_usuario",
        )

    def get_queued_cpf_by_user() -> dict:
        outbox = collect_sorted_rows(
            lookup_requests(spark, extract, warehouse.path), "nm_usuario", "payload"
        )
        return {user: json.loads(payload)["cpf"] for user, payload in outbox}

    # The logins and tax IDs (CPF) are synthetic.
    rows = [
        make_booking(n, nm_usuario_solicitante=user, cpf="1")
        for n, user in enumerate(["ana", "bia"])
    ]
    append_to_extract(extract, tbl_agendamento_consulta=rows)
    assert send_pending() == [("ana",), ("bia",)]
    queue_lookup(spark, warehouse.path, "bia", "2")
    queue_lookup(spark, warehouse.path, "eva", None)
    assert get_queued_cpf_by_user() == {"ana": "1", "bia": "2", "eva": ""}
    assert send_pending() == [("bia",), ("eva",)]
    append_to_extract(
        extract,
        tbl_agendamento_consulta=[
            make_booking(2, nm_usuario_solicitante="bia", cpf="3")
        ],
    )
    assert send_pending() == [("bia",)]
    assert get_queued_cpf_by_user() == {"ana": "1", "bia": "3", "eva": ""}


def test_row_is_late_only_after_more_than_24_hours(spark, extract):
    arrival_times = [
        parse_datetime("2025-03-02 08:00:00"),
        parse_datetime("2025-03-02 08:00:00.000001"),
    ]
    rows = [
        make_booking(n, dt_ultima_atualiz="01/03/2025 08:00:00", dt_atualizacao=time)
        for n, time in enumerate(arrival_times)
    ]
    totals_df = integration_reconciliation(
        spark,
        append_to_extract(
            extract, tbl_agendamento_consulta=rows, tbl_cancel_consulta=[]
        ),
    )
    assert collect_sorted_rows(
        totals_df, "qt_agendamentos", "qt_reenvios", "qt_atrasados"
    ) == [(2, 1, 1)]


def test_patient_match_and_numbering_write_backs_preserve_each_other(
    spark, tmp_path, warehouse, stop_before_commit
):
    bookings = [
        make_booking(1, cd_pessoa_sis="velho"),
        make_booking(2, 2, nr_cns=0, cpf="123.456.789-00", cd_pessoa_sis="velho"),
    ]
    patients = [{"cd_pessoa": "9", "nr_cns": 700}, {"cd_pessoa": "10", "nr_cns": 700}]
    first_extract = append_to_extract(
        str(tmp_path / "first"),
        tbl_agendamento_consulta=bookings,
        pessoa=patients,
        agenda_cliente=[],
    )
    match_columns = "nr_sequencia", "cd_pessoa_sis", "ds_criterio", "qt_candidatos"
    matched_df = write_back_matched_patients(spark, first_extract, warehouse.path)
    assert collect_sorted_rows(matched_df, *match_columns) == [
        (1, "10", "CNS", 2),
        (2, None, None, 0),
    ]
    assign_appointment_numbers(spark, first_extract, warehouse.path)

    patients.append({"cd_pessoa": "1", "nr_cns": 700, "cpf": "12345678900"})
    second_extract = append_to_extract(
        str(tmp_path / "second"),
        tbl_agendamento_consulta=[*bookings, make_booking(3, None)],
        pessoa=patients,
    )
    stop_before_commit(STORED_BOOKINGS)
    with pytest.raises(RuntimeError):
        write_back_matched_patients(spark, second_extract, warehouse.path)
    for _ in range(2):
        write_back_matched_patients(spark, second_extract, warehouse.path)
        assert collect_sorted_rows(
            warehouse.read(STORED_BOOKINGS),
            *match_columns,
            "nr_seq_agend_sis",
            "hr_ini",
        ) == [
            (1, "10", "CNS", 2, 1, "08:00"),
            (2, "1", "CPF", 1, 2, "08:00"),
            (3, "1", "CNS", 3, None, "08:00"),
        ]
