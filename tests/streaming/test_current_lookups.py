"""Tests that a running stream picks up rows appended to its lookup tables. All data is synthetic."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.support import (
    parse_datetime,
    make_change_row,
    append_to_extract,
    collect_sorted_rows,
)
from wardflow.streaming import changes, outreach, scheduling
from wardflow.streaming.lookups import current_lookup
from wardflow.streaming.runner import MicroBatch, StreamTrigger, run_stream


@pytest.fixture
def run_with_additions(spark, extract, warehouse, monkeypatch):
    """Run a job once with one file per micro-batch, appending rows to other tables after the first batch."""

    def run_job(job, **new_rows_by_table):
        def patched_run_stream(stream, target, name, process_batch, *args, **kwargs):
            def process_batch_and_append(batch: MicroBatch) -> None:
                process_batch(batch)
                if batch.number == 0:
                    append_to_extract(extract, **new_rows_by_table)

            run_stream(stream, target, name, process_batch_and_append, *args, **kwargs)

        monkeypatch.setattr(f"{job.__module__}.run_stream", patched_run_stream)
        return job(
            spark, extract, warehouse.path, pace=StreamTrigger(files_per_batch=1)
        )

    return run_job


def make_lookup_row(number: int, table_name: str, name: str, **columns) -> dict:
    return {"nr_sequencia": number, "nm_tabela": table_name, "ds_nome": name, **columns}


def test_lookup_is_materialized_once_per_version_and_stale_copies_are_deleted(
    spark, extract
):
    def get_data_dir(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path).parent

    append_to_extract(extract, pessoa=[{"cd_pessoa": "1"}])
    with current_lookup(
        spark, extract, "pessoa", lambda patients_df: patients_df.select("cd_pessoa")
    ) as get_patient_ids:
        first_dir = get_data_dir(get_patient_ids())
        assert get_data_dir(get_patient_ids()) == first_dir
        append_to_extract(extract, pessoa=[{"cd_pessoa": "2"}])
        assert collect_sorted_rows(get_patient_ids()) == [("1",), ("2",)]
        second_dir = get_data_dir(get_patient_ids())
        assert second_dir.exists() and not first_dir.exists()
    assert not second_dir.exists()


def test_patient_added_mid_stream_can_be_booked(extract, run_with_additions):
    booking = {
        "dt_agenda": "2025-05-09",
        "hr_ini": "08:00",
        "hr_fim": "08:30",
        "nr_cns": 700,
    }
    append_to_extract(extract, pessoa=[], tbl_cancel_consulta=[])
    for booking_id in (1, 2):
        append_to_extract(
            extract,
            tbl_agendamento_consulta=[
                booking
                | {"nr_sequencia": booking_id, "id_age_consulta_hor": booking_id}
            ],
        )
    appointments_df = run_with_additions(
        scheduling.stream_integrate_appointments,
        pessoa=[{"cd_pessoa": "7", "nr_cns": 700}],
    )
    assert collect_sorted_rows(appointments_df, "cd_pessoa") == [("7",)]


def test_shift_added_mid_stream_counts_toward_capacity(extract, run_with_additions):
    start = parse_datetime("2025-05-09 08:00")
    shift = {
        "nr_seq_local": 1,
        "dt_agenda": start.date(),
        "hr_ini": start,
        "hr_fim": parse_datetime("2025-05-09 12:00"),
    }
    appointment = {"nr_seq_local": 1, "dt_agenda": start, "nr_minuto_duracao": 30}
    for appointment_id in (1, 2):
        append_to_extract(
            extract,
            agenda_turno=[],
            agenda_cliente=[appointment | {"nr_sequencia": appointment_id}],
        )
    occupancy_df = run_with_additions(
        scheduling.stream_place_occupancy, agenda_turno=[shift]
    )
    assert collect_sorted_rows(
        occupancy_df, "qt_min_ocupados", "qt_min_turno", "qt_min_vagos"
    ) == [(60, 240, 180)]


def test_allowed_value_added_mid_stream_is_accepted_in_later_batches(
    extract, run_with_additions
):
    append_to_extract(
        extract, atendimento=[], cadastro=[make_lookup_row(1, "SEXO", "F")]
    )
    for change_id in (1, 2):
        append_to_extract(
            extract,
            log_alteracao=[
                make_change_row(change_id, "PESSOA", "INSERT", None, {"ie_sexo": "I"})
            ],
        )
    decisions_df = run_with_additions(
        changes.stream_change_guards, cadastro=[make_lookup_row(2, "SEXO", "I")]
    )
    assert collect_sorted_rows(decisions_df, "ie_aceito", "ds_motivo") == [
        ("N", "VALOR_INVALIDO"),
        ("S", None),
    ]


def test_order_added_mid_stream_appears_in_next_alert(extract, run_with_additions):
    join_keys = {"nr_seq_marca": 5, "cd_equipamento": 6}
    item = {
        "nr_item_oci": 1,
        "pedido": {},
        "dt_prevista_entrega": [parse_datetime("2025-06-01")],
        **join_keys,
    }
    lookup_rows = [
        make_lookup_row(5, "MARCA", "Alfa"),
        make_lookup_row(6, "EQUIPAMENTO", "Bomba"),
    ]
    append_to_extract(extract, cadastro=lookup_rows, oc_item=[item | {"nr_pedido": 7}])
    for change_id in (1, 2):
        append_to_extract(
            extract,
            log_alteracao=[
                make_change_row(
                    change_id,
                    "MAT_MARCA",
                    "UPDATE",
                    {},
                    {"nr_seq_status_aval": 2},
                    **join_keys,
                )
            ],
        )
    alerts_df = run_with_additions(
        changes.stream_rejected_brand_alerts, oc_item=[item | {"nr_pedido": 8}]
    )
    assert collect_sorted_rows(alerts_df, "ds_pedidos") == [("7 ",), ("8; 7 ",)]


def test_project_added_mid_stream_is_routed_to_next_recipient(
    extract, run_with_additions
):
    rule_table = {"nm_tabela_regra": "REGRA"}
    append_to_extract(
        extract, cadastro=[make_lookup_row(1, "COLUNA", "DS_EMAIL", **rule_table)]
    )
    for rule_id in (1, 2):
        append_to_extract(
            extract,
            regra_envio=[
                {
                    "nr_sequencia": rule_id,
                    "ds_email": "ana@hospital.example",
                    **rule_table,
                }
            ],
        )
    project = make_lookup_row(2, "PROJETO", "Vacina", ds_mensagem="Olá", **rule_table)
    assert collect_sorted_rows(
        run_with_additions(outreach.stream_route_messages, cadastro=[project]),
        "ds_mensagem",
    ) == [("Olá",)]
