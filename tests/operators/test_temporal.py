from tests.support import make_df, collect_sorted_rows
from wardflow.operators.temporal import (
    asof_join,
    join_next_other_event,
    count_overlaps,
    subtract_periods,
    add_max_interval_end,
)

POINTS_SCHEMA = "key int, time int, id int"
PERIODS_SCHEMA = "key int, start int, end int"
AT, SPAN = ("time", "id"), ("start", "end")


def test_asof_join_includes_exact_matches_and_breaks_ties_by_id(spark):
    events_df = make_df(
        spark,
        POINTS_SCHEMA,
        [(1, 5, 10), (1, 5, 11), (1, 9, 12), (None, 1, 13), (1, None, 14)],
    )
    probes_df = make_df(
        spark,
        POINTS_SCHEMA,
        [(1, 4, 1), (1, 5, 2), (1, 99, 3), (2, 9, 4), (None, 9, 5)],
    )
    joined_df = asof_join(probes_df, events_df, ["key"], AT, AT)
    assert collect_sorted_rows(joined_df, "id", "event.id") == [
        (1, None),
        (2, 11),
        (3, 12),
        (4, None),
        (5, None),
    ]


def test_join_next_other_event_skips_same_subject(spark):
    events_df = make_df(
        spark, POINTS_SCHEMA, [(1, 5, 1), (1, 5, 2), (1, 6, 3), (1, 7, 4)]
    )
    probes_df = make_df(
        spark, POINTS_SCHEMA, [(1, 5, 1), (1, 5, 2), (1, 5, 3), (1, 7, 4)]
    )

    def collect_matches(strictly_later: bool):
        return collect_sorted_rows(
            join_next_other_event(
                probes_df, events_df, ["key"], AT, AT, "id", strictly_later
            ),
            "id",
            "event.id",
        )

    assert collect_matches(strictly_later=False) == [(1, 2), (2, 1), (3, 1), (4, None)]
    assert collect_matches(strictly_later=True) == [(1, 3), (2, 3), (3, 4), (4, None)]


def test_max_interval_end_considers_all_started_periods_not_just_latest(spark):
    periods_df = make_df(spark, PERIODS_SCHEMA, [(1, 1, 20), (1, 2, 3), (1, 8, 30)])
    probes_df = make_df(spark, POINTS_SCHEMA, [(1, 0, 1), (1, 5, 2), (1, 8, 3)])
    assert collect_sorted_rows(
        add_max_interval_end(probes_df, periods_df, ["key"], AT, SPAN), "id", "reach"
    ) == [(1, None), (2, 20), (3, 30)]


def test_count_overlaps_excludes_adjacent_and_includes_identical_periods(spark):
    periods_df = make_df(
        spark,
        f"id int, {PERIODS_SCHEMA}",
        [(1, 1, 0, 5), (2, 1, 5, 9), (3, 1, 5, 9), (4, 1, 6, 7), (5, 2, 0, 9)],
    )
    overlaps_df = count_overlaps(periods_df, ["key"], "id", SPAN)
    assert collect_sorted_rows(overlaps_df, "id", "overlaps") == [
        (1, 0),
        (2, 2),
        (3, 2),
        (4, 2),
        (5, 0),
    ]


def test_count_overlaps_avoids_pairwise_comparison(spark):
    overlapping_df = spark.range(200_000).selectExpr(
        "id", "1 as key", "0 as start", "1 as end"
    )
    assert collect_sorted_rows(
        count_overlaps(overlapping_df, ["key"], "id", SPAN).groupBy("overlaps").count()
    ) == [(199_999, 200_000)]


def test_subtract_periods_merges_periods_before_subtracting(spark):
    periods_df = make_df(
        spark,
        PERIODS_SCHEMA,
        [(1, 0, 10), (1, 10, 20), (1, 5, 12), (1, 30, 40), (2, 0, 5)],
    )
    exclusions_df = make_df(
        spark, PERIODS_SCHEMA, [(1, 2, 4), (1, 4, 6), (1, 18, 31), (2, 0, 5), (3, 0, 5)]
    )
    assert collect_sorted_rows(
        subtract_periods(periods_df, exclusions_df, ["key"], SPAN)
    ) == [(1, 0, 2), (1, 6, 18), (1, 31, 40)]
