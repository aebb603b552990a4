from datetime import timedelta
from pathlib import Path

import pytest

from tests.support import (
    parse_datetime,
    make_change_row,
    append_to_extract,
    get_final_plan,
    make_df,
    collect_sorted_rows,
)
from wardflow.plans.changes.deaths import register_deaths
from wardflow.plans.changes.persons import apply_person_changes
from wardflow.plans.identity import merging
from wardflow.plans.identity.register import (
    PATIENTS,
    UNBUCKETED_PATIENTS,
    PatientRegister,
)
from wardflow.plans.identity.report import write_html_reports
from wardflow.plans.identity.resolution import apply_outcomes
from wardflow.plans.identity.routine import (
    IDENTITY_LOG,
    IdentityRoutine,
    identity_register_update,
    identity_report_archive,
    identity_run_report,
    identity_scheduled_runs,
    resolve_missing_identity,
)
from wardflow.plans.outreach.outboxes import EMAIL_OUTBOX
from wardflow.sources.warehouse import Warehouse


def patient(patient_id: str, name: str, client_id: str | None) -> dict:
    """Build a synthetic patient row without a master identity."""
    birth_date = parse_datetime("1980-02-01")
    return {
        "cd_pessoa": patient_id,
        "nm_pessoa": name,
        "dt_nascimento": birth_date,
        "nr_prontuario": 7,
        "nr_cliente": client_id,
    }


def make_appointment(sequence_id: int, patient_id: str) -> dict:
    return {
        "nr_sequencia": sequence_id,
        "cd_pessoa": patient_id,
        "ie_status_agenda": "N",
        "dt_agenda": parse_datetime("2025-04-20"),
    }


@pytest.fixture
def hospital(extract):
    return append_to_extract(
        extract,
        pessoa=[
            patient("10", "Ana", "1"),
            patient("9", "João", "2"),
            patient("3", "Bia", None),
        ],
        agenda_cliente=[
            make_appointment(sequence_id, patient_id)
            for sequence_id, patient_id in enumerate(["10", "9", "3", "4"])
        ],
        identificacao=[("1", 100), ("2", 200)],
    )


def read_queued_reports(warehouse) -> list[str]:
    queued_emails = collect_sorted_rows(
        warehouse.read(EMAIL_OUTBOX), "cd_chave", "ds_anexo"
    )
    return [
        Path(attachment_path).read_text(encoding="utf-8")
        for _, attachment_path in queued_emails
    ]


def test_report_is_single_document_with_updated_patients_first(
    spark, hospital, warehouse
):
    for _ in range(2):
        identity_run_report(spark, hospital, warehouse.path)
    (report,) = read_queued_reports(warehouse)
    expected = [
        "<h1>1 - EXECUÇÃO",
        "Data: 01/04/2025",
        "Pacientes atualizados",
        "João - Dta. nasc.: 01/02/1980 - COD CLIENTE: 7<br>",
        "Ana - ",
        "Pacientes não atualizados",
        "Bia - Dta. nasc.: 01/02/1980 - COD CLIENTE: 7<br>Motivo: <i>Paciente sem COD_IDENT no sistema</i><br>",
        "<footer>",
    ]
    positions = [report.index(text) for text in expected]
    assert positions == sorted(positions)
    assert "Sem atualizações" not in report


def test_run_without_candidates_reports_no_updates(spark, hospital, warehouse):
    totals_df = identity_scheduled_runs(
        spark, hospital, warehouse.path, [parse_datetime("2026-01-01")]
    )
    assert collect_sorted_rows(totals_df) == [(1, parse_datetime("2026-01-01"), 0, 0)]
    (report,) = read_queued_reports(warehouse)
    assert "Sem atualizações" in report
    assert "Pacientes" not in report


@pytest.mark.parametrize("numbers", [[1], [1, 2, 30]], ids=["one run", "three runs"])
def test_report_preserves_line_order_across_partitions_and_omits_empty_section(
    spark, settings, tmp_path, numbers
):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.files.maxRecordsPerFile": "100",
        }
    )
    run_number_expr = "1L" if numbers == [1] else "explode(array(1L, 2L, 30L, 31L))"
    columns = (
        f"{run_number_expr} as nr_processamento",
        "string(id) as cd_pessoa",
        "1 as section",
        "'n' || id as ds_linha",
    )
    runs_df = make_df(
        spark,
        "nr_processamento bigint, dt_execucao timestamp_ntz",
        [(n, parse_datetime("2025-04-01")) for n in numbers],
    )
    write_html_reports(runs_df, spark.range(5000).selectExpr(*columns), str(tmp_path))
    reports = {
        path.name: path.read_text(encoding="utf-8") for path in tmp_path.glob("[!.]*")
    }
    assert set(reports) == {f"identity-run-{run_number}.html" for run_number in numbers}
    for report in reports.values():
        written_lines = [line for line in report.splitlines() if line.startswith("n")]
        assert written_lines == sorted(
            (f"n{patient_id}" for patient_id in range(5000)), reverse=True
        )
        assert "Pacientes atualizados" not in report
        assert report.startswith("<!DOCTYPE html>") and report.endswith("</html>\n")


def read_published_reports(warehouse) -> dict[str, str]:
    return {
        path.name: path.read_text(encoding="utf-8")
        for path in Path(warehouse.path).glob("reports/*.html")
    }


def test_backfill_matches_sequential_runs(spark, awkward_extract, warehouse, tmp_path):
    run_times = [
        parse_datetime("2025-03-01 08:00") + timedelta(days=24 * i) for i in range(3)
    ]
    sequential_warehouse = Warehouse(spark, str(tmp_path / "one-by-one"))
    identity_scheduled_runs(
        spark, awkward_extract, sequential_warehouse.path, run_times
    )
    lines_df = identity_report_archive(
        spark, awkward_extract, warehouse.path, run_times[0], runs=3, every_days=24
    )
    for table in (IDENTITY_LOG, PATIENTS):
        assert collect_sorted_rows(warehouse.read(table)) == collect_sorted_rows(
            sequential_warehouse.read(table)
        )
    reports = read_published_reports(warehouse)
    assert reports == read_published_reports(sequential_warehouse)
    assert all(
        text in reports["identity-run-3.html"]
        for text in ("Sem atualizações", "Data: 18/04/2025")
    )
    written_lines = [
        line
        for line in reports["identity-run-2.html"].splitlines()
        if line.endswith("<br>")
    ]
    assert (
        written_lines
        == [
            line
            for _, line in collect_sorted_rows(
                lines_df.filter("nr_processamento = 2"), "nr_linha", "ds_linha"
            )
        ]
        != []
    )


def test_archive_is_idempotent_when_retried_or_extended(
    spark, hospital, warehouse, stop_before_commit
):
    stop_before_commit(PATIENTS)
    with pytest.raises(RuntimeError):
        identity_report_archive(spark, hospital, warehouse.path, runs=2)
    expected = [
        (1, "10", 100, 2),
        (1, "3", None, 3),
        (1, "9", 200, 1),
        (2, "3", None, 1),
        (3, "3", None, 1),
    ]
    assert (
        collect_sorted_rows(
            identity_report_archive(spark, hospital, warehouse.path, runs=3).drop(
                "ds_linha"
            )
        )
        == expected
    )
    mtimes = {path: path.stat().st_mtime_ns for path in Path(warehouse.path).rglob("*")}
    assert (
        collect_sorted_rows(
            identity_report_archive(spark, hospital, warehouse.path, runs=3).drop(
                "ds_linha"
            )
        )
        == expected
    )
    assert {
        path: path.stat().st_mtime_ns for path in Path(warehouse.path).rglob("*")
    } == mtimes
    assert len(read_published_reports(warehouse)) == 3


def test_update_writes_only_changed_patients_without_shuffling_register(
    spark, hospital, warehouse, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    identity_register_update(spark, hospital, warehouse.path)
    snapshot_dir, update_dir = sorted(Path(warehouse.path, PATIENTS.name).glob("0*"))
    assert [
        len(collect_sorted_rows(spark.read.parquet(str(directory))))
        for directory in (snapshot_dir, update_dir)
    ] == [3, 2]

    settings({"spark.sql.shuffle.partitions": "7"})
    patients_df = PatientRegister(warehouse, hospital).patients()
    assert "Exchange" not in get_final_plan(patients_df)
    plan = get_final_plan(apply_outcomes(patients_df, warehouse.read(IDENTITY_LOG)))
    assert plan.count("Exchange") == 1 and plan.index(
        "SelectedBucketsCount"
    ) < plan.index("Exchange")
    assert "SelectedBucketsCount: 1 out of 4" in get_final_plan(
        patients_df.filter("cd_pessoa = '9'")
    )


def test_legacy_unbucketed_register_is_migrated(spark, hospital, warehouse):
    resolved_patient = {
        "cd_pessoa": "3",
        "identificador_dw": 300,
        "nr_processamento": 1,
    }
    warehouse.replace(
        UNBUCKETED_PATIENTS, make_df(spark, PATIENTS.schema, [resolved_patient])
    )
    updated_df = identity_register_update(spark, hospital, warehouse.path)
    assert collect_sorted_rows(updated_df, "cd_pessoa", "identificador_dw") == [
        ("10", 100),
        ("3", 300),
        ("9", 200),
    ]


@pytest.mark.parametrize(
    "first_date",
    [parse_datetime("2025-03-01"), None],
    ids=["mistake still there", "mistake gone"],
)
def test_cleared_death_date_does_not_mask_later_death_date(
    spark, tmp_path, warehouse, first_date
):
    def make_extract(name: str, death_date) -> str:
        return append_to_extract(
            str(tmp_path / name),
            pessoa=[patient("1", "Ana", "1") | {"dt_obito": death_date}],
            log_alteracao=[
                make_change_row(
                    1,
                    "PESSOA",
                    "UPDATE",
                    {"dt_obito": parse_datetime("2025-03-01")},
                    {},
                    cd_pessoa="1",
                )
            ],
            agenda_cliente=[make_appointment(1, "1")],
            identificacao=[("1", 100)],
            atendimento=[],
            cadastro=[],
        )

    register_deaths(spark, make_extract("first", first_date), warehouse.path)
    assert collect_sorted_rows(
        PatientRegister(warehouse, make_extract("same again", first_date)).patients(),
        "dt_obito",
    ) == [(None,)]
    assert (
        collect_sorted_rows(
            resolve_missing_identity(
                spark,
                make_extract("second", parse_datetime("2025-03-30")),
                warehouse.path,
            )
        )
        == []
    )


def test_later_run_skips_resolved_patients_and_adds_new_patients(
    spark, hospital, warehouse
):
    identity_register_update(spark, hospital, warehouse.path)
    rows_before = collect_sorted_rows(warehouse.read(PATIENTS))
    append_to_extract(hospital, pessoa=[patient("4", "Caio", "1")])
    second_run_df = identity_register_update(
        spark, hospital, warehouse.path, parse_datetime("2025-04-08")
    )
    assert collect_sorted_rows(
        second_run_df.filter("ie_atualizado = 'S'"), "cd_pessoa", "identificador_dw"
    ) == [("4", 100)]
    assert (
        collect_sorted_rows(warehouse.read(PATIENTS).filter("cd_pessoa != '4'"))
        == rows_before
    )


def test_log_only_runs_skip_resolved_patients(spark, hospital, warehouse):
    resolve_missing_identity(spark, hospital, warehouse.path)
    second_run_df = resolve_missing_identity(
        spark, hospital, warehouse.path, parse_datetime("2025-04-08")
    )
    assert collect_sorted_rows(
        second_run_df, "nr_processamento", "cd_pessoa", "id_ident_atual"
    ) == [(2, "3", "N")]


@pytest.mark.parametrize(
    "step", [IDENTITY_LOG, PATIENTS, EMAIL_OUTBOX], ids=lambda table: table.name
)
def test_failed_run_resumes_without_data_loss_or_duplicates(
    spark, hospital, warehouse, stop_before_commit, step
):
    run_times = [parse_datetime("2025-04-01"), parse_datetime("2025-04-08")]
    stop_before_commit(step)
    with pytest.raises(RuntimeError):
        identity_scheduled_runs(spark, hospital, warehouse.path, run_times)
    totals_df = identity_scheduled_runs(spark, hospital, warehouse.path, run_times)
    assert collect_sorted_rows(totals_df) == [
        (1, run_times[0], 2, 1),
        (2, run_times[1], 0, 1),
    ]
    assert collect_sorted_rows(warehouse.read(IDENTITY_LOG), *IDENTITY_LOG.key) == [
        (1, "10"),
        (1, "3"),
        (1, "9"),
        (2, "3"),
    ]
    assert collect_sorted_rows(
        warehouse.read(PATIENTS), "cd_pessoa", "identificador_dw"
    ) == [("10", 100), ("3", None), ("9", 200)]
    assert ["Ana" in report for report in read_queued_reports(warehouse)] == [
        True,
        False,
    ]


def test_later_extract_refreshes_register_and_preserves_job_updates(
    spark, tmp_path, warehouse
):
    def make_extract(name: str, patients: list[dict], changes: list[dict]) -> str:
        return append_to_extract(
            str(tmp_path / name),
            pessoa=patients,
            agenda_cliente=[
                make_appointment(int(patient_id), patient_id) for patient_id in "123"
            ],
            identificacao=[("1", 100), ("2", 200), ("3", 300)],
            log_alteracao=changes,
            cadastro=[{"nr_sequencia": 1, "nm_tabela": "SEXO", "ds_nome": "F"}],
        )

    changes = [
        make_change_row(
            n, "PESSOA", "UPDATE", after={"ie_sexo": "F"}, cd_pessoa=patient_id
        )
        for n, patient_id in enumerate("17")
    ]
    patients = [
        patient("1", "Ana", None),
        patient("2", "Bia", None),
        patient("3", "Eva", "3"),
    ]
    first_extract = make_extract("first", patients, changes)
    identity_register_update(spark, first_extract, warehouse.path)
    apply_person_changes(spark, first_extract, warehouse.path)

    deceased_patient = patient("2", "Bia", "2") | {
        "dt_obito": parse_datetime("2025-04-03")
    }
    second_extract = make_extract(
        "second",
        [patient("1", "Ana Lima", "1"), deceased_patient, patient("3", "Eva", None)],
        [],
    )
    assert collect_sorted_rows(
        apply_person_changes(spark, second_extract, warehouse.path),
        "cd_pessoa",
        "nm_pessoa",
        "ie_sexo",
    ) == [
        ("1", "Ana Lima", "F"),
        ("2", "Bia", None),
        ("3", "Eva", None),
        ("7", None, "F"),
    ]
    updated_df = identity_register_update(
        spark, second_extract, warehouse.path, parse_datetime("2025-04-08")
    )
    assert collect_sorted_rows(
        updated_df, "cd_pessoa", "identificador_dw", "ie_atualizado"
    ) == [
        ("1", 100, "S"),
        ("2", None, "N"),
        ("3", 300, "N"),
        ("7", None, "N"),
    ]


def test_run_numbering_continues_from_explicit_run_number(spark, hospital, warehouse):
    first_run_df = resolve_missing_identity(
        spark, hospital, warehouse.path, nr_processamento=40
    )
    second_run_df = resolve_missing_identity(
        spark, hospital, warehouse.path, parse_datetime("2025-04-08")
    )
    assert collect_sorted_rows(
        first_run_df.union(second_run_df), "nr_processamento"
    ) == [(40,), (40,), (40,), (41,)]
    with pytest.raises(ValueError, match="above 41"):
        resolve_missing_identity(
            spark,
            hospital,
            warehouse.path,
            parse_datetime("2025-04-15"),
            nr_processamento=7,
        )


def test_run_totals_use_explicit_run_number(spark, hospital, warehouse):
    run_times = [parse_datetime("2025-04-01"), parse_datetime("2025-04-08")]
    resolve_missing_identity(
        spark, hospital, warehouse.path, run_times[0], nr_processamento=40
    )
    totals_df = identity_scheduled_runs(spark, hospital, warehouse.path, run_times)
    assert collect_sorted_rows(totals_df) == [
        (40, run_times[0], 2, 1),
        (41, run_times[1], 0, 1),
    ]


def test_change_applied_mid_run_is_not_overwritten(spark, hospital, warehouse):
    append_to_extract(
        hospital,
        log_alteracao=[
            make_change_row(
                1, "PESSOA", "UPDATE", after={"ie_sexo": "F"}, cd_pessoa="10"
            )
        ],
        cadastro=[{"nr_sequencia": 1, "nm_tabela": "SEXO", "ds_nome": "F"}],
    )
    routine = IdentityRoutine(spark, hospital, warehouse.path)
    run = routine.resolve(parse_datetime("2025-04-01"))
    apply_person_changes(spark, hospital, warehouse.path)
    routine.update_register(run)
    assert collect_sorted_rows(
        warehouse.read(PATIENTS).filter("cd_pessoa = '10'"),
        "identificador_dw",
        "ie_sexo",
    ) == [(100, "F")]


def test_duplicates_are_merged_unless_their_identities_conflict(
    spark, extract, warehouse, stop_before_commit
):
    patients = [
        {
            "cd_pessoa": "10",
            "nm_pessoa": "",
            "nr_cns": 1,
            "identificador_dw": 0,
            "nr_prontuario": 5,
        },
        {
            "cd_pessoa": "2",
            "nm_pessoa": "Ana",
            "nr_cns": 1,
            "cpf": "123.456.789-00",
            "nr_pront_dv": "X",
        },
        {
            "cd_pessoa": "3",
            "nm_pessoa": "Anna",
            "cpf": "12345678900",
            "identificador_dw": 7,
        },
        {"cd_pessoa": "4", "nr_cns": 2, "identificador_dw": 8},
        {"cd_pessoa": "5", "nr_cns": 2, "identificador_dw": 9},
        {"cd_pessoa": "6", "nm_pessoa": "", "identificador_dw": 0},
    ]
    appointments = [
        make_appointment(sequence_id, patient_id)
        for sequence_id, patient_id in enumerate(["10", "3", "5", "99", None])
    ]
    append_to_extract(
        extract,
        pessoa=patients,
        agenda_cliente=appointments,
        atendimento=[{"nr_ficha": 1, "cd_pessoa": "2"}],
    )
    stop_before_commit(merging.MERGED_RECORDS)
    with pytest.raises(RuntimeError):
        merging.merge_duplicate_patients(spark, extract, warehouse.path)
    merged_df = merging.merge_duplicate_patients(spark, extract, warehouse.path)
    assert collect_sorted_rows(
        merged_df.drop("dt_nascimento", "dt_obito", "nr_celular")
    ) == [
        ("10", "UNIFICADO", "Ana", 7, 3, 2, 1),
        ("4", "CONFLITO", None, 8, 1, 0, 0),
        ("5", "CONFLITO", None, 9, 1, 1, 0),
        ("6", "UNICO", "", 0, 1, 0, 0),
    ]
    assert collect_sorted_rows(
        warehouse.read(merging.MERGED_PATIENTS), "nr_prontuario", "nr_pront_dv"
    )[-1] == (5, None)
    assert collect_sorted_rows(warehouse.read(merging.REPLACED_PATIENTS)) == [
        ("2", "10"),
        ("3", "10"),
    ]
    assert collect_sorted_rows(
        warehouse.read(merging.PATIENTS_TO_REVIEW), "cd_pessoa"
    ) == [("4",), ("5",)]
    remapped_appointments = collect_sorted_rows(
        warehouse.read(merging.MERGED_APPOINTMENTS), "nr_sequencia", "cd_pessoa"
    )
    assert remapped_appointments == [
        (0, "10"),
        (1, "10"),
        (2, "5"),
        (3, "99"),
        (4, None),
    ]
