"""Tests for patient enrolment. All patients and document numbers are synthetic."""

import pytest

from tests.support import parse_datetime, append_to_extract, collect_sorted_rows
from wardflow.plans.identity.register import PATIENTS
from wardflow.plans.integration.enrolment import enrol_referred_patients
from wardflow.plans.integration.errors import INTEGRATION_ERRORS
from wardflow.plans.integration.matching import write_back_matched_patients


def staged(sequence_id: int, client_id: int | None, **columns) -> dict:
    return {"nr_sequencia": sequence_id, "cd_cliente": client_id} | columns


def test_unmatched_patients_are_enrolled_once_across_retries_and_later_extracts(
    spark, extract, warehouse, stop_before_commit
):
    bookings = [
        staged(1, 50, nm_cliente=" Ana ", dt_nasc="01/02/1980"),
        staged(2, 50, nr_cns=700, nm_cliente=" ", dt_nasc="30/02/1980"),
        staged(3, None, nr_cns=700, cpf="123.456.789-00"),
        staged(4, 51, nr_cns=800),
        staged(5, 51, nr_cns=801),
        staged(6, 52, nr_cns=0, cpf="000.000.000-00"),
        staged(7, None),
        staged(8, 700, cpf="22222222222"),
    ]
    patients = [
        {"cd_pessoa": "099", "nr_cns": 800},
        {"cd_pessoa": "9" * 19},
        {"cd_pessoa": "500\n"},
    ]
    append_to_extract(extract, tbl_agendamento_consulta=bookings, pessoa=patients)
    stop_before_commit(PATIENTS)
    with pytest.raises(RuntimeError):
        enrol_referred_patients(spark, extract, warehouse.path)

    late_bookings = [
        staged(0, 53, nr_cns=900),
        staged(9, 50),
        staged(10, 52, nr_cns=901),
    ]
    append_to_extract(extract, tbl_agendamento_consulta=late_bookings)
    expected = [
        ("100", 1, 3, "Ana", parse_datetime("1980-02-01"), 700, "12345678900"),
        ("101", 8, 1, None, None, None, "22222222222"),
        ("102", 0, 1, None, None, 900, None),
        ("103", 6, 2, None, None, 901, None),
    ]
    assert (
        collect_sorted_rows(enrol_referred_patients(spark, extract, warehouse.path))
        == expected
    )

    append_to_extract(extract, pessoa=[{"cd_pessoa": "5"}])
    assert (
        collect_sorted_rows(enrol_referred_patients(spark, extract, warehouse.path))
        == expected
    )
    cns_by_patient = dict(
        collect_sorted_rows(warehouse.read(PATIENTS), "cd_pessoa", "nr_cns")
    )
    assert cns_by_patient == {"099": 800, "5": None, "500\n": None, "9" * 19: None} | {
        row[0]: row[5] for row in expected
    }
    booking_matches = collect_sorted_rows(
        write_back_matched_patients(spark, extract, warehouse.path),
        "nr_sequencia",
        "cd_pessoa_sis",
    )
    assert [patient_id for _, patient_id in booking_matches] == [
        "102",
        "100",
        "100",
        "100",
        "099",
        None,
        "103",
        None,
        "101",
        "100",
        "103",
    ]
    logged_errors = collect_sorted_rows(
        warehouse.read(INTEGRATION_ERRORS), "nr_sequencia", "ds_fase"
    )
    assert logged_errors == [(6, "DOCUMENTO"), (7, "DOCUMENTO")]
