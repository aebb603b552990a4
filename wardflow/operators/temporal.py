"""As-of joins and interval operations.

Each operator builds one timeline per key and runs a sweep line over it with `add_running_measures`. This avoids
pairwise joins, so the cost grows with the row count instead of quadratically with the rows per key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from wardflow.operators.ordered import highest, nearest, add_running_measures, total
from wardflow.sources.scratch import materialize

# Tie-breakers that sort a probe row before or after events with the same timestamp.
_AHEAD_OF_EVENTS, _EVENT, _BEHIND_EVENTS = 0, 1, 2
_TIMELINE_ORDER = ["_time", "_side", "_id"]


def asof_join(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    probe_at: tuple[str, str],
    event_at: tuple[str, str],
) -> DataFrame:
    """Add an `event` struct to each probe row: the latest event with the same key at or before its time, or null.

    `probe_at` and `event_at` name each side's time and id columns. Ties on time resolve to the highest event id.
    """
    timeline = _build_timeline(probes, events, keys, probe_at, event_at, _BEHIND_EVENTS)
    with_event = add_running_measures(
        timeline, keys, _TIMELINE_ORDER, before={"event": nearest("_event")}
    )
    return with_event.filter("_probe is not null").select(*keys, "_probe.*", "event")


def join_next_other_event(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    probe_at: tuple[str, str],
    event_at: tuple[str, str],
    subject: str,
    strictly_later: bool,
) -> DataFrame:
    """Add an `event` struct to each probe row: the next event with the same key and a different subject.

    Events at the probe's own time match unless `strictly_later` is set. The `subject` column must exist in both
    inputs and be unique within each. Ties on time resolve to the lowest event id.
    """
    probe_side = _BEHIND_EVENTS if strictly_later else _AHEAD_OF_EVENTS
    timeline = _build_timeline(probes, events, keys, probe_at, event_at, probe_side)
    with_next = add_running_measures(
        timeline, keys, _TIMELINE_ORDER, after={"_next": nearest("_event")}
    )
    # If the next event has the same subject as the probe, use the event after it instead.
    by_subject = with_next.groupBy(
        *keys, coalesce(f"_probe.{subject}", f"_event.{subject}")
    ).agg(
        expr("any_value(_probe, true) as _probe"),
        expr("any_value(if(_probe is not null, _next, null), true) as _after_probe"),
        expr("any_value(if(_probe is null, _next, null), true) as _after_own"),
    )
    event_expr = f"if(_after_probe.{subject} = _probe.{subject}, _after_own, _after_probe) as event"
    return by_subject.filter("_probe is not null").selectExpr(
        *keys, "_probe.*", event_expr
    )


def add_max_interval_end(
    probes: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    probe_at: tuple[str, str],
    bounds: tuple[str, str],
) -> DataFrame:
    """Add `reach` to each probe row: the maximum end of same-key intervals that start at or before its time.

    A single interval covers the range from the probe's time to a given end if and only if `reach` is at least that
    end. `bounds` names the intervals' start and end columns.
    """
    start, end = bounds
    max_ends = intervals.groupBy(*keys, start).agg(F.max(end).alias(end))
    timeline = _build_timeline(
        probes, max_ends, keys, probe_at, (start, "null"), _BEHIND_EVENTS
    )
    with_max_end = add_running_measures(
        timeline, keys, _TIMELINE_ORDER, before={"reach": highest(f"_event.{end}")}
    )
    return with_max_end.filter("_probe is not null").select(*keys, "_probe.*", "reach")


def count_overlaps(
    intervals: DataFrame, keys: Sequence[str], id_col: str, bounds: tuple[str, str]
) -> DataFrame:
    """Count the other same-key intervals that each non-empty interval overlaps, as the column `overlaps`.

    The count is the number of intervals that start before it ends, minus itself and those that end at or before its
    start. Adjacent intervals do not overlap.
    """
    start, end = bounds
    endpoints = intervals.selectExpr(
        *keys, id_col, f"stack(2, {start}, 1, {end}, 0) as (_time, _opens)"
    )
    measures = {"_started": total("_opens"), "_ended": total(expr("1 - _opens"))}
    with_counts = add_running_measures(
        endpoints, keys, ["_time", "_opens", id_col], before=measures
    )
    return with_counts.groupBy(*keys, id_col).agg(
        expr("sum(if(_opens = 1, -_ended, _started - 1)) as overlaps")
    )


def subtract_periods(
    included: DataFrame,
    excluded: DataFrame,
    keys: Sequence[str],
    bounds: tuple[str, str],
) -> DataFrame:
    """Return the maximal intervals per key that are covered by `included` periods and by no `excluded` period.

    Periods are non-empty and half-open: [start, end). `bounds` names the start and end columns of the inputs and
    the result.
    """
    start, end = bounds
    aliases = "(_time, _kept, _removed)"
    endpoints = included.selectExpr(
        *keys, f"stack(2, {start}, 1, 0, {end}, -1, 0) as {aliases}"
    ).unionByName(
        excluded.selectExpr(
            *keys, f"stack(2, {start}, 0, 1, {end}, 0, -1) as {aliases}"
        )
    )
    deltas = endpoints.groupBy(*keys, "_time").agg(
        expr("sum(_kept) as _kept"), expr("sum(_removed) as _removed")
    )
    measures = {"_in_kept": total("_kept"), "_in_removed": total("_removed")}
    with_counts = add_running_measures(
        materialize(deltas), keys, ["_time"], before=measures
    )
    transitions = with_counts.selectExpr(
        *keys,
        "_time",
        "_in_kept > 0 and _in_removed = 0 as _was_inside",
        "_in_kept + _kept > 0 and _in_removed + _removed = 0 as _inside",
    ).filter("_inside != _was_inside")
    intervals = add_running_measures(
        materialize(transitions.drop("_was_inside")),
        keys,
        ["_time"],
        after={end: nearest("_time")},
    )
    return intervals.filter("_inside").selectExpr(*keys, f"_time as {start}", end)


def _build_timeline(
    probes, events, keys, probe_at, event_at, probe_side: int
) -> DataFrame:
    def to_timeline_rows(
        df: DataFrame, order_cols: tuple[str, str], side: int, struct_name: str
    ) -> DataFrame:
        fields = ", ".join(column for column in df.columns if column not in keys)
        order_exprs = (
            f"{order_cols[0]} as _time",
            f"{side} as _side",
            f"{order_cols[1]} as _id",
        )
        return df.selectExpr(*keys, *order_exprs, f"struct({fields}) as {struct_name}")

    return to_timeline_rows(probes, probe_at, probe_side, "_probe").unionByName(
        to_timeline_rows(
            events.dropna(subset=[*keys, event_at[0]]), event_at, _EVENT, "_event"
        ),
        allowMissingColumns=True,
    )
