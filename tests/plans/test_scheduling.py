import pytest

from tests.support import (
    parse_datetime,
    append_to_extract,
    get_final_plan,
    collect_sorted_rows,
    sample_extract_path,
)
from wardflow.plans.inpatients.discharge import inpatient_discharge_view
from wardflow.plans.scheduling.arrivals import punctuality
from wardflow.plans.scheduling.guidance import attendance_guidance
from wardflow.plans.scheduling.methods import appointment_methods
from wardflow.plans.scheduling.occupancy import schedule_occupancy

PRINCIPAL = "RAIO-X tórax, "
ADDITIONAL = "ULTRASSONOGRAFIA abdome, TOMOGRAFIA COMPUTADORIZADA tórax, "


@pytest.mark.parametrize(
    ("option", "text"),
    [("P", PRINCIPAL), ("A", ADDITIONAL), ("T", PRINCIPAL + ADDITIONAL)],
)
def test_appointment_methods_selects_list_by_option(spark, extract, option, text):
    methods = [
        {
            "nr_sequencia": 1,
            "nm_tabela": "METODO",
            "ds_nome": "RX simples",
            "ds_proc_exame": "TC tórax",
        },
        {"nr_sequencia": 2, "nm_tabela": "METODO", "ds_proc_exame": "USG abdome"},
    ]
    appointment = {
        "nr_sequencia": 1,
        "nr_ficha": 7,
        "nr_seq_proc_interno": 1,
        "nr_seq_proc_adic": [2, None, 9, 1],
    }
    append_to_extract(extract, cadastro=methods, agenda_cliente=[appointment])
    assert collect_sorted_rows(appointment_methods(spark, extract, option)) == [
        (7, text)
    ]


@pytest.mark.parametrize("option", ["X", "p", ""])
def test_appointment_methods_rejects_invalid_option(spark, extract, option):
    with pytest.raises(ValueError, match="Opção inválida!"):
        appointment_methods(spark, extract, option)


@pytest.mark.parametrize(
    ("job", "key"),
    [(schedule_occupancy, "nr_seq_local"), (inpatient_discharge_view, "nr_ficha")],
)
def test_view_is_queryable_by_name_with_filter_pushdown(spark, settings, job, key):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    result_df = job(spark, sample_extract_path("sf0.001"))
    value = result_df.first()[key]
    filtered_df = spark.sql(f"select * from {job.__name__} where {key} = {value}")
    assert f"EqualTo({key},{value})" in get_final_plan(filtered_df)
    assert collect_sorted_rows(filtered_df) == [
        row
        for row in collect_sorted_rows(result_df)
        if row[result_df.columns.index(key)] == value
    ]


@pytest.mark.parametrize(("tolerance", "flags"), [(0, "SNNNNNN"), (10, "SSSNNNN")])
def test_punctuality_cutoff_is_inclusive(spark, extract, tolerance, flags):
    start = parse_datetime("2025-03-01 08:00")
    cutoff = parse_datetime("2025-03-01 08:10")
    just_after = [timestamp.replace(microsecond=1) for timestamp in (start, cutoff)]
    arrivals = [
        [cutoff, None, start],
        just_after,
        [cutoff],
        just_after[1:],
        [None],
        None,
    ]
    appointments = [
        {"nr_sequencia": appointment_id, "dt_agenda": start, "dt_chegadas": timestamps}
        for appointment_id, timestamps in enumerate(arrivals)
    ]
    append_to_extract(
        extract,
        agenda_cliente=[*appointments, {"nr_sequencia": 6, "dt_chegadas": [start]}],
    )
    earliest_arrivals = [start, just_after[0], cutoff, just_after[1], None, None, start]
    assert collect_sorted_rows(punctuality(spark, extract, tolerance)) == list(
        zip(range(7), earliest_arrivals, flags, strict=True)
    )


def test_guidance_prefers_classification_lead_time_and_treatment_address(
    spark, extract
):
    def entry(code: int, table_name: str, **columns) -> dict:
        return {"nr_sequencia": code, "nm_tabela": table_name} | columns

    lookup_entries = [
        entry(1, "GRUPO", ie_remoto="s", nr_min_antecedencia=45),
        entry(2, "GRUPO", ie_remoto="S", nr_min_antecedencia=45),
        entry(3, "CLASSIFICACAO", cd_grupo=1, nr_min_antecedencia=0),
        entry(4, "CLASSIFICACAO", cd_grupo=1),
        entry(5, "CLASSIFICACAO", cd_grupo=2, nr_min_antecedencia=5),
        entry(6, "SETOR", ds_endereco="Rua A", ds_endereco_tratamento="Rua B"),
        entry(7, "SETOR", ds_endereco="Rua C"),
    ]
    appointment_rows = [
        (1, 3, 6, "TRATAMENTO"),
        (2, 4, 6, "EXAME"),
        (3, 4, 7, "TRATAMENTO"),
        (4, 5, 6, "EXAME"),
        (5, 1, 3, None),
    ]
    appointments = [
        dict(zip(["nr_sequencia", "cd_classificacao", "cd_setor", "tp_agenda"], row))
        for row in appointment_rows
    ]
    guidance_rows = collect_sorted_rows(
        attendance_guidance(
            spark,
            append_to_extract(
                extract, agenda_cliente=appointments, cadastro=lookup_entries
            ),
        )
    )
    assert [row[1:4] for row in guidance_rows] == [
        ("N", 0, "Rua B"),
        ("N", 45, "Rua A"),
        ("N", 45, "Rua C"),
        ("S", None, None),
        ("N", None, None),
    ]
    assert all(
        str(value) in row[4]
        for row in guidance_rows
        for value in row[2:4]
        if value is not None
    )
    assert guidance_rows[3][4] != guidance_rows[4][4] != ""


def test_appointment_methods_for_single_record_matches_unfiltered_result(spark):
    extract = sample_extract_path("sf0.001")
    row = collect_sorted_rows(appointment_methods(spark, extract))[0]
    assert collect_sorted_rows(appointment_methods(spark, extract, record=row[0])) == [
        row
    ]
