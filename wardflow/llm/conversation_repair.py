"""Repair chat transcripts so that each is an optional system turn followed by complete exchanges.

Conversations are split into blocks of turns, which are parsed in parallel (see `role_repair`). Only a small summary
of each block is sent to a single task to select the minimum-cost route, and the texts are joined to their edits per
turn. This tolerates arbitrary skew in conversation size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    create_map,
    expr,
    lit,
    rpad,
    rtrim,
    sha2,
    struct,
    substring,
    try_sum,
    unhex,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from wardflow.llm.batches import make_sliced_udf
from wardflow.llm.frames import text_or_empty, workspace
from wardflow.llm.pieces import Batches, assemble_texts
from wardflow.llm.role_repair import RepairPolicy, Route, cross_block
from wardflow.operators.ordered import (
    ordered_string_agg,
    nearest,
    add_running_measures,
    total,
)
from wardflow.sources.scratch import materialize

BLOCK_TURNS = 256
COUNT_COLUMNS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

_WHITESPACE = " \t\n\x0b\x0c\r"
_SENTENCE_TERMINATORS = [".", "!", "?"]
# Ties on turn and role are broken by a text prefix of this length, then by digest, to bound the sort key size.
_SORT_PREFIX_CHARS = 256
_BLOCK_KEY = ["conversation", "block"]
_TRANSITIONS_SCHEMA = "array<struct<entry int, exit int, rank int, cost long, audit string, roles string>>"
_ROUTE_BATCH_ROWS = 4096


@dataclass(frozen=True)
class RepairResult:
    """The repaired `turns`, and a `report` with one row per conversation.

    Each turn has a zero-based `position` and an `edit` code: K (kept), R (role reassigned) or I (inserted). Inserted
    turns have empty text, and nulls in `turn` and the pass-through columns.

    The report counts missing turn numbers between the first and last turn (`gaps`), turns by their first failed check
    (`blank`, `duplicate`, `truncated`) and adjacent role pairs that violate the grammar (`illegal`). `audit` lists
    the edit codes in order, with D for a deleted turn, and `cost` is their total cost.
    """

    turns: DataFrame
    report: DataFrame

    def with_transcripts(self, keep_text: bool = False) -> DataFrame:
        """Return the report with `repaired_sha256`, the hash of the `role:text` lines, and `repaired` if `keep_text`.

        Hashing is order-dependent, so each conversation is streamed through a single task, one turn at a time.
        """
        line_expr = "concat(if(position > 0, '\\n', ''), role, ':', text) as piece"
        lines = self.turns.selectExpr("conv_id", "position", line_expr)
        sentinels = self.report.selectExpr(
            "conv_id",
            f"stack(2, -1L, '', null, {2**63 - 1}L, null, struct(*)) as (position, piece, report)",
        )
        pieces = sentinels.unionByName(lines, allowMissingColumns=True).repartition(
            "conv_id"
        )
        transcripts = assemble_texts(
            pieces.sortWithinPartitions("conv_id", "position").drop("conv_id"),
            "repaired",
            keep_text,
        )
        return transcripts.select("report.*", *transcripts.columns[1:])


def repair_conversations(
    turns: DataFrame,
    policy: RepairPolicy = RepairPolicy(),
    expected: DataFrame | None = None,
    block_turns: int = BLOCK_TURNS,
) -> RepairResult:
    """Repair the conversations in `turns` (conv_id, turn, role, text) at minimum cost, breaking ties by lowest `audit`.

    Blank turns (whitespace only) and duplicates (same role and text as an earlier turn) are deleted. Truncated turns
    (not ending in '.', '!' or '?') incur a penalty if kept. `expected` optionally lists conv_ids to report even if
    they have no turns, with zero counts and an empty audit. `block_turns` does not affect the result.

    Turns are ordered by number (nulls first), then by role and text. Null or empty text counts as blank, and a turn
    with a null or empty role is either assigned a role or deleted. Rows with a null conv_id form one conversation.
    Among identical rows, all but one are duplicates. Texts are read in full regardless of length, and empty input
    gives empty results. Other columns pass through, except `position` and `edit`, which are overwritten.
    """
    with workspace(turns.sparkSession) as persist:
        annotated = materialize(_annotate_turns(turns, policy))
        blocks = materialize(
            _parse_blocks(
                _group_into_blocks(annotated, block_turns), policy, block_turns
            )
        )
        routed = blocks.join(_select_routes(blocks), _BLOCK_KEY).withColumn(
            "way", expr("crossings[choice]")
        )
        block_repairs = persist(
            routed.select(
                *_BLOCK_KEY,
                *COUNT_COLUMNS[:-1],
                "first_position",
                "way.cost",
                "way.audit",
                "way.roles",
            )
        )
        return RepairResult(
            persist(_apply_edits(annotated, block_repairs, policy, block_turns)),
            _build_report(block_repairs, expected),
        )


def _annotate_turns(turns: DataFrame, policy: RepairPolicy) -> DataFrame:
    """Add each turn's zero-based index (`place`), numbering gap, and blank, truncated and illegal-transition flags."""
    trimmed_text = rtrim(text_or_empty(), lit(_WHITESPACE))
    role = coalesce(col("role").cast("string"), lit(""))
    normalized = turns.select(
        # Wrap the id in a struct to make the join key null-safe.
        struct("conv_id").alias("conversation"),
        col("turn").cast("long").alias("turn"),
        role.alias("role"),
        rpad(role, 1, " ").alias("initial"),
        text_or_empty().alias("text"),
        substring(text_or_empty(), 1, _SORT_PREFIX_CHARS).alias("opening"),
        unhex(sha2(text_or_empty(), 256)).alias("digest"),
        substring(trimmed_text, -1, 1).alias("ending"),
        struct(turns.drop("conv_id", "role", "text", "position", "edit")["*"]).alias(
            "others"
        ),
    )
    measures = {
        "place": total(lit(1)),
        "previous_turn": nearest("turn"),
        "previous_initial": nearest("initial"),
    }
    return add_running_measures(
        normalized, ["conversation"], ["turn", "role", "opening", "digest"], measures
    ).select(
        *("conversation", "place", "role", "initial", "text", "digest", "others"),
        expr("greatest(try_subtract(turn, previous_turn) - 1, 0) as gap"),
        (col("ending") == "").alias("is_blank"),
        (~col("ending").isin(_SENTENCE_TERMINATORS)).alias("is_truncated"),
        (~concat("previous_initial", "initial").isin(policy.legal_pairs())).alias(
            "is_illegal"
        ),
    )


def _group_into_blocks(annotated: DataFrame, block_turns: int) -> DataFrame:
    """Aggregate each block's `size`, defect counts and `usable` (non-blank, deduplicated) turns."""
    turn_expr = f"struct(place % {block_turns} as offset, initial, is_truncated)"
    deduplicated = (
        annotated.where("not is_blank")
        .groupBy("conversation", "role", "digest", "initial", "is_truncated")
        .agg(F.min("place").alias("place"))
        .selectExpr("conversation", "place", f"{turn_expr} as usable")
    )
    return (
        annotated.select("conversation", "place", "gap", "is_blank", "is_illegal")
        .unionByName(deduplicated, allowMissingColumns=True)
        .groupBy("conversation", expr(f"place div {block_turns} as block"))
        .agg(
            expr("count(is_blank) as size"),
            expr("try_sum(gap) as gaps"),
            expr("count_if(is_blank) as blank"),
            expr("count_if(not is_blank) - count(usable) as duplicate"),
            expr("count_if(usable.is_truncated) as truncated"),
            expr("count_if(is_illegal) as illegal"),
            expr("collect_list(usable) as usable"),
        )
    )


def _parse_blocks(
    blocks: DataFrame, policy: RepairPolicy, block_turns: int
) -> DataFrame:
    """Add `crossings`, the candidate state transitions for each block."""
    arrow_type = to_arrow_type(DataType.fromDDL(_TRANSITIONS_SCHEMA))

    def parse_block(usable_turns: list[dict], size: int, block_idx: int) -> list:
        turns_by_offset = {
            turn["offset"]: (turn["initial"], turn["is_truncated"])
            for turn in usable_turns
        }
        return cross_block(
            policy,
            tuple(map(turns_by_offset.get, range(size))),
            block_idx == 0,
            size < block_turns,
        )

    def parse_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(map(parse_block, *(column.to_pylist() for column in columns))),
            arrow_type,
        )

    return blocks.withColumn(
        "crossings",
        make_sliced_udf(parse_batch, _TRANSITIONS_SCHEMA, "usable", "size", "block"),
    ).drop("usable")


def _select_routes(blocks: DataFrame) -> DataFrame:
    """Return each block's selected transition index (`choice`) and the position of its first output turn."""
    schema = blocks.selectExpr(
        *_BLOCK_KEY, "0 as choice", "0L as first_position"
    ).schema
    arrow_schema = to_arrow_schema(schema)

    def select_transitions(summaries: Iterator[dict]) -> Iterator[dict]:
        for conversation, conversation_blocks in groupby(
            summaries, itemgetter("conversation")
        ):
            route, position = Route(), 0
            for summary in conversation_blocks:
                route.extend(summary["lengths"], summary["weights"])
            for block_idx, (lengths, choice) in enumerate(route.choices()):
                yield {
                    "conversation": conversation,
                    "block": block_idx,
                    "choice": choice,
                    "first_position": position,
                }
                position += lengths[choice]

    def process_partition(batches: Batches) -> Batches:
        selections = select_transitions(
            summary for batch in batches for summary in batch.to_pylist()
        )
        while rows := list(islice(selections, _ROUTE_BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    summaries = blocks.selectExpr(
        *_BLOCK_KEY,
        "transform(crossings, way -> array(way.entry, way.exit, way.rank, way.cost)) as weights",
        "transform(crossings, way -> length(way.roles)) as lengths",
    )
    return (
        summaries.repartition("conversation")
        .sortWithinPartitions(*_BLOCK_KEY)
        .mapInArrow(process_partition, schema)
    )


def _apply_edits(
    annotated: DataFrame,
    block_repairs: DataFrame,
    policy: RepairPolicy,
    block_turns: int,
) -> DataFrame:
    """Apply the selected edits and return the repaired turns."""
    edits = (
        block_repairs.selectExpr("*", "posexplode(split(audit, '')) as (step, edit)")
        .where("edit != 'D'")
        .selectExpr(
            "conversation",
            "edit",
            f"block * {block_turns} + length(replace(left(audit, step), 'I')) as place",
            "length(replace(left(audit, step), 'D')) as given",
            "first_position + given as position",
            "substring(roles, given + 1, 1) as new_initial",
        )
    )
    role_by_initial = create_map(
        *(lit(value) for role in policy.assignable for value in (role[0], role))
    )
    is_inserted = col("edit") == "I"
    return (
        edits.join(annotated, ["conversation", "place"], "left")
        .withColumn("others", when(~is_inserted, col("others")))
        .select(
            "conversation.conv_id",
            "position",
            when(col("edit") == "K", col("role"))
            .otherwise(role_by_initial[col("new_initial")])
            .alias("role"),
            when(is_inserted, "").otherwise(col("text")).alias("text"),
            "edit",
            "others.*",
        )
    )


def _build_report(block_repairs: DataFrame, expected: DataFrame | None) -> DataFrame:
    blocks = block_repairs.select(
        "conversation.conv_id", "block", *COUNT_COLUMNS, "audit"
    )
    if expected is not None:
        blocks = blocks.unionByName(
            expected.select("conv_id"), allowMissingColumns=True
        )
    totals = (zeroifnull(try_sum(name)).alias(name) for name in COUNT_COLUMNS)
    return blocks.groupBy("conv_id").agg(
        *totals,
        coalesce(ordered_string_agg("audit", ["block"], ""), lit("")).alias("audit"),
    )
