"""Tests for the SQL functions. All patient data is synthetic."""

from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException

from tests.support import (
    parse_datetime,
    append_to_extract,
    get_final_plan,
    collect_sorted_rows,
)
from wardflow.plans.identity.resolution import resolve_identities
from wardflow.plans.inpatients.discharge import inpatient_discharge_view
from wardflow.plans.reporting.boards import (
    sql_daily_board,
    sql_reception_list,
    sql_service_record_summary,
)
from wardflow.plans.reporting.functions import (
    INPATIENTS_ON,
    MASTER_IDENTITY,
    register_sql_functions,
)
from wardflow.plans.scheduling.arrivals import punctuality
from wardflow.plans.scheduling.guidance import attendance_guidance
from wardflow.plans.scheduling.methods import appointment_methods
from wardflow.plans.scheduling.occupancy import schedule_occupancy
from wardflow.sources.extract import read_tables

STAY = {
    "nr_ficha": 1,
    "cd_pessoa": "7",
    "ie_tipo": "I",
    "dt_entrada": parse_datetime("2025-03-01 12:00"),
    "dt_pedido_alta": parse_datetime("2025-03-03 09:00"),
    "dt_prev_alta": parse_datetime("2025-03-02"),
    "dt_alta": parse_datetime("2025-03-05 12:00"),
    "movimentos": [
        {"ds_setor": "Ala", "dt_entrada_setor": parse_datetime("2025-03-02 18:00")},
        {"ds_setor": "UTI", "dt_entrada_setor": parse_datetime("2025-03-01 12:00")},
    ],
    "solicitacoes": [
        {
            "tp_item": "EXAME",
            "dt_solicitacao": parse_datetime("2025-03-02"),
            "dt_conclusao": parse_datetime("2025-03-04 12:00"),
        }
    ],
}


@pytest.fixture
def sql(spark, awkward_extract, settings):
    """Register all SQL functions on the edge-case extract and return `spark.sql`."""
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    register_sql_functions(spark, awkward_extract)
    return spark.sql


def test_inpatients_on_returns_daily_snapshot_as_of_noon(spark, extract):
    patient = {
        "cd_pessoa": "7",
        "nm_pessoa": "Ana",
        "nr_prontuario": 12,
        "nr_pront_dv": "X",
    }
    register_sql_functions(
        spark,
        append_to_extract(extract, atendimento=[STAY], pessoa=[patient]),
        INPATIENTS_ON,
    )
    snapshots_df = spark.sql(
        """select day(noon), nr_registro, ds_prim_setor, ds_setor_atual, qt_dias_inter, qt_dias_prev_alta,
                  ie_pedido_alta_med, ie_entrave_alta
        from explode(sequence(date '2025-02-28', date '2025-03-06')) days(noon), lateral inpatients_on(noon)"""
    )
    assert collect_sorted_rows(snapshots_df) == [
        (1, "12X", "UTI", "UTI", 0, "1", "N", "N"),
        (2, "12X", "UTI", "UTI", 1, "0", "N", "S"),
        (3, "12X", "UTI", "Ala", 2, "-1", "S", "S"),
        (4, "12X", "UTI", "Ala", 3, "-2", "S", "N"),
    ]

    open_stays = [
        STAY | {"nr_ficha": 2, "dt_alta": None},
        STAY | {"nr_ficha": 3, "dt_alta": None, "cd_pessoa": None},
    ]
    expected_df = inpatient_discharge_view(
        spark, append_to_extract(extract, atendimento=open_stays)
    )
    actual_df = spark.sql("select * from inpatients_on(date '2025-04-01')")
    assert actual_df.dtypes == expected_df.dtypes
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df) != []


def test_occupancy_as_of_matches_batch_job(spark, sql, awkward_extract):
    actual_df = sql("select * from occupancy_as_of(date '2025-03-09')")
    expected_df = schedule_occupancy(spark, awkward_extract, date(2025, 3, 9))
    assert actual_df.dtypes == expected_df.dtypes
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_scalar_lookups_match_batch_jobs(spark, sql, awkward_extract):
    methods_df = sql(
        """select nr_ficha, record_methods(nr_ficha, 'P'), record_methods(nr_ficha, 'A'), record_methods(nr_ficha, both)
        from (select distinct nr_ficha, if(nr_ficha < 0, 'X', 'T') as both from agenda_cliente where nr_ficha >= 0)"""
    )
    assert collect_sorted_rows(methods_df) == collect_sorted_rows(
        appointment_methods(spark, awkward_extract)
    )
    identities_df = sql(
        "select cd_pessoa, master_identity(concat_ws('', nr_cliente, nr_cliente_dv)) from pessoa"
    )
    expected_df = resolve_identities(
        *read_tables(spark, awkward_extract, "pessoa", "identificacao")
    )
    assert collect_sorted_rows(identities_df) == collect_sorted_rows(
        expected_df, "cd_pessoa", "id_ident"
    )


def test_guidance_and_punctuality_functions_match_batch_jobs(
    spark, sql, awkward_extract
):
    guidance_df = sql(
        "select nr_sequencia, guidance_for(cd_classificacao, cd_setor, tp_agenda) from agenda_cliente"
    )
    assert collect_sorted_rows(guidance_df) == collect_sorted_rows(
        attendance_guidance(spark, awkward_extract), "nr_sequencia", "ds_orientacao"
    )
    for sql_expr, tolerance_minutes in (
        ("arrived_on_time(nr_sequencia)", 0),
        ("arrived_on_time(nr_sequencia, 20)", 20),
    ):
        expected = collect_sorted_rows(
            punctuality(spark, awkward_extract, tolerance_minutes),
            "nr_sequencia",
            "ie_pontual",
        )
        assert (
            collect_sorted_rows(
                sql(f"select nr_sequencia, {sql_expr} from agenda_cliente")
            )
            == expected
        )
    assert sql("select arrived_on_time(-1), arrived_on_time(null)").first() == (
        "N",
        "N",
    )
    plan = get_final_plan(guidance_df)
    assert plan.count("agenda_cliente.parquet") == 1
    assert not any(
        operator in plan
        for operator in ("Python", "Cartesian", "NestedLoop", "SortMergeJoin")
    )


def test_reception_list_reports_punctuality_of_latest_checked_in_visit(spark, extract):
    def appointment(
        appointment_id: int,
        patient_id: str | None,
        start: str,
        *arrivals: str,
        **columns,
    ) -> dict:
        timestamps = {
            "dt_agenda": parse_datetime(start),
            "dt_chegadas": list(map(parse_datetime, arrivals)),
        }
        return {
            "nr_sequencia": appointment_id,
            "cd_pessoa": patient_id,
            **timestamps,
            **columns,
        }

    appointments = [
        appointment(1, "7", "2025-03-01 09:00", "2025-03-01 08:50"),
        appointment(2, "7", "2025-03-02 09:00", "2025-03-02 09:30", "2025-03-02 09:10"),
        appointment(3, "7", "2025-03-03 09:00"),
        appointment(4, None, "2025-03-03 09:00", "2025-03-03 09:00"),
        appointment(5, "7", "2025-04-01 00:00", cd_setor=1, tp_agenda="TRATAMENTO"),
        appointment(6, "7", "2025-04-02 09:00", ie_status_agenda="C"),
        appointment(7, None, "2025-04-02 09:00"),
    ]
    sector = {
        "nr_sequencia": 1,
        "nm_tabela": "SETOR",
        "ds_endereco": "Rua A",
        "ds_endereco_tratamento": "Rua B",
    }
    append_to_extract(extract, agenda_cliente=appointments, cadastro=[sector])
    columns = "nr_sequencia", "ds_orientacao", "nr_seq_ultima_visita", "ie_pontual"
    assert collect_sorted_rows(sql_reception_list(spark, extract), *columns) == [
        (
            5,
            "Atendimento presencial: compareça ao endereço Rua B no horário marcado.",
            2,
            "N",
        ),
        (
            7,
            "Atendimento presencial: compareça à unidade no horário marcado.",
            None,
            None,
        ),
    ]
    assert collect_sorted_rows(
        sql_reception_list(spark, extract, tolerance_minutes=10), "ie_pontual"
    ) == [(None,), ("S",)]


def test_record_methods_rejects_invalid_option_and_returns_null_for_unknown_record(sql):
    assert sql("select record_methods(-1, 'T'), record_methods(null, 'P')").first() == (
        None,
        None,
    )
    for option in ("'t'", "null"):
        with pytest.raises(SparkRuntimeException, match="Opção inválida!"):
            sql(f"select record_methods(1, {option})").collect()


def test_record_methods_preserves_order_across_id_ranges(spark, extract):
    method_names = enumerate(["TC crânio", "USG abdome", "Outro"], 1)
    appointment_rows = [(10**9, 1, [3, 2]), (-70_000, 2, None), (5, 9, [1])]
    columns = "nr_sequencia", "nr_seq_proc_interno", "nr_seq_proc_adic"
    append_to_extract(
        extract,
        cadastro=[
            {
                "nr_sequencia": method_id,
                "nm_tabela": "METODO",
                "ds_nome": name,
                "ds_proc_exame": name,
            }
            for method_id, name in method_names
        ],
        agenda_cliente=[
            dict(zip(columns, row), nr_ficha=1) for row in appointment_rows
        ],
        atendimento=[STAY, {"nr_ficha": 2}],
        pessoa=[{"cd_pessoa": "7", "nr_cliente": "4", "nr_cliente_dv": "2"}],
        identificacao=[("42", 900), ("42", 0), ("", 5)],
    )
    principal = "ULTRASSONOGRAFIA abdome, TOMOGRAFIA COMPUTADORIZADA crânio, "
    additional = "TOMOGRAFIA COMPUTADORIZADA crânio, Outro, ULTRASSONOGRAFIA abdome, "
    expected = [(1, "7", principal + additional, 900), (2, None, None, None)]
    assert collect_sorted_rows(sql_service_record_summary(spark, extract)) == expected


def test_lookup_reads_latest_data_at_query_time(spark, extract):
    register_sql_functions(
        spark, append_to_extract(extract, identificacao=[("1", 100)]), MASTER_IDENTITY
    )
    query = "select master_identity('1'), master_identity('2')"
    assert spark.sql(query).first() == (100, None)
    append_to_extract(extract, identificacao=[("1", 101), ("2", 200)])
    assert spark.sql(query).first() == (None, 200)


def test_date_and_caller_filters_are_pushed_down(sql):
    plan = get_final_plan(
        sql(
            "select nr_ficha from inpatients_on(date '2025-03-01') where ds_clinica = 'Geral'"
        )
    )
    assert (
        "LessThanOrEqual(dt_entrada,2025-03-01T12:00)" in plan
        and "EqualTo(ds_clinica,Geral)" in plan
    )
    assert "pessoa.parquet" not in plan and "solicitacoes" not in plan
    plan = get_final_plan(
        sql("select * from occupancy_as_of(date '2025-03-01') where nr_seq_local = 2")
    )
    assert plan.count("EqualTo(nr_seq_local,2)") == plan.count("FileScan") == 3


def test_per_day_and_per_row_calls_scan_each_table_once_without_python_udfs(
    spark, awkward_extract
):
    board_plan, summary_plan = (
        get_final_plan(job(spark, awkward_extract))
        for job in (sql_daily_board, sql_service_record_summary)
    )
    assert (board_plan.count("FileScan"), summary_plan.count("FileScan")) == (3, 5)
    assert not any(
        operator in board_plan + summary_plan
        for operator in ("Python", "Cartesian", "Subquery")
    )
    assert "NestedLoop" not in summary_plan
