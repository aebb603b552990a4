"""Check that sketch estimates stay within their documented error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from tests.support import (
    connect_duckdb,
    make_received_message,
    collect_sorted_rows,
    sample_extract_path,
)
from wardflow.plans.chat.received import approx_frequent_texts, find_frequent_texts
from wardflow.plans.scheduling import estimates


@pytest.fixture(params=["sample", "awkward"])
def tables(request, awkward_extract):
    return (
        sample_extract_path("sf0.1") if request.param == "sample" else awkward_extract
    )


def test_distinct_patient_estimates_are_within_three_percent_and_match_stored_sketches(
    spark, tables, warehouse
):
    exact_result = connect_duckdb(tables).sql(
        """select cd_setor, date_trunc('month', dt_agenda)::date as month, count(*), count(distinct cd_pessoa)
        from agenda_cliente where cd_pessoa is not null and cd_setor is not null and dt_agenda is not null
        group by rollup (cd_setor, month) order by 1 nulls first, 2 nulls first"""
    )
    result_df = estimates.approx_distinct_patients(spark, tables, warehouse.path)
    estimated_rows = collect_sorted_rows(result_df.drop("ds_nivel"))
    for (*group, estimate), (*exact_group, exact_count) in zip(
        estimated_rows, exact_result.fetchall(), strict=True
    ):
        assert group == exact_group
        assert abs(estimate - exact_count) <= max(0.03 * exact_count, 2)
    assert collect_sorted_rows(
        estimates.estimate_distinct_patients(warehouse.read(estimates.PATIENT_SKETCHES))
    ) == collect_sorted_rows(result_df)


def test_waiting_time_percentile_rank_error_is_within_half_a_percent(spark, tables):
    exact_result = connect_duckdb(tables).sql(
        """select cd_setor, tp_agenda, list_sort(list(date_sub('minute', dt_agendamento, dt_agenda)))
        from agenda_cliente where dt_agendamento <= dt_agenda and ie_status_agenda is distinct from 'C'
        group by all order by 1 nulls first, 2 nulls first"""
    )
    estimated_rows = collect_sorted_rows(
        estimates.approx_waiting_time_percentiles(spark, tables)
    )
    for (sector, appointment_type, count, *percentiles), (*group, wait_times) in zip(
        estimated_rows, exact_result.fetchall(), strict=True
    ):
        assert [sector, appointment_type, count] == [*group, len(wait_times)]
        assert (
            wait_times[0]
            <= percentiles[0]
            <= percentiles[1]
            <= percentiles[2]
            <= wait_times[-1]
        )
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            assert bisect_left(wait_times, value) <= (quantile + 0.005) * count + 1
            assert bisect_right(wait_times, value) >= (quantile - 0.005) * count - 1


def test_finds_all_frequent_texts_and_excludes_rare_texts(spark, tables):
    exact_result = connect_duckdb(tables).sql("""with texts as (
            select if(json_valid(ds_json), ds_json, null)::json as doc,
                   if(json_type(doc, 'body') = 'OBJECT', doc -> 'body', doc)
                       -> '$.entry[0].changes[0].value.messages[0].text.body' as body
            from tbl_whatsapp_log where ie_envio_retorno = 'R'
        )
        select lower(trim(body ->> '$', ' ')) as text, count(*) from texts
        where json_type(body) = 'VARCHAR' and text <> '' group by all""")
    exact_counts = dict(exact_result.fetchall())
    estimated_counts = dict(collect_sorted_rows(approx_frequent_texts(spark, tables)))
    total = sum(exact_counts.values())
    assert estimated_counts.keys() >= {
        text for text, count in exact_counts.items() if count >= 0.005 * total
    }
    for text, estimate in estimated_counts.items():
        assert exact_counts[text] >= 0.004 * total
        assert abs(estimate - exact_counts[text]) <= 0.001 * total


def test_finds_frequent_texts_when_cardinality_far_exceeds_sketch_size(spark):
    # Synthetic messages: 0.5% are "frequent", 0.39% are "rare", and the rest are unique.
    text_expr = "case when id % 10000 < 50 then 'frequent' when id % 10000 < 89 then 'rare' else string(id) end"
    json_template = make_received_message(1, "2025-03-01", text={"body": "TEXT"})[1]
    json_expr = f"replace('{json_template}', 'TEXT', {text_expr})"
    log_df = spark.range(200_000).selectExpr(
        f"{json_expr} as ds_json", "'R' as ie_envio_retorno"
    )
    ((frequent_text, estimate),) = collect_sorted_rows(
        find_frequent_texts(log_df, least_share=0.005)
    )
    assert frequent_text == "frequent"
    assert abs(estimate - 1000) <= 200
