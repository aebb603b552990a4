import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tests.support import make_df, sort_nulls_first, collect_sorted_rows
from wardflow.operators import ordered
from wardflow.operators.ordered import (
    concat_in_order,
    highest,
    nearest,
    add_row_number,
    add_running_measures,
    total,
)

SCHEMA = "key string, time int, id int, value int"


@pytest.fixture(params=["whole groups", "blocks"])
def rows(request):
    if request.param == "blocks":
        request.getfixturevalue("tiny_blocks")
    draw = random.Random(7).choice
    keys = ["hot"] * 12 + [None] * 6 + list("abcdefghij")
    values = [None] * 30 + [-3, 1, 5]
    return [
        (draw(keys), draw([None, *range(9)]), number, draw(values))
        for number in range(400)
    ]


def sorted_rows_for_key(rows, key):
    return sort_nulls_first(row for row in rows if row[0] == key)


def test_running_measures_match_a_loop(spark, rows):
    def measures(values):
        known = [value for value in values if value is not None]
        return sum(known), max(known, default=None), known[-1] if known else None

    expected = []
    for key in {row[0] for row in rows}:
        group = sorted_rows_for_key(rows, key)
        values = [row[3] for row in group]
        expected += [
            (*row, *measures(values[:i]), *measures(values[:i:-1]))
            for i, row in enumerate(group)
        ]
    before, after = (
        {side + kind.__name__: kind("value") for kind in (total, highest, nearest)}
        for side in "ba"
    )
    assert collect_sorted_rows(
        add_running_measures(
            make_df(spark, SCHEMA, rows), ["key"], ["time", "id"], before, after
        )
    ) == sort_nulls_first(expected)


def test_all_rows_can_be_numbered_as_one_group(spark, rows):
    result = add_row_number(
        make_df(spark, SCHEMA, rows), [], ["id"], "place", descending=True
    )
    assert collect_sorted_rows(result, "id", "place") == [
        (number, 400 - number) for number in range(400)
    ]


@pytest.mark.parametrize("descending", [False, True])
def test_concatenation_skips_nulls_and_keeps_empty_texts(spark, rows, descending):
    expected = []
    for key in {row[0] for row in rows}:
        group = sorted_rows_for_key(rows, key)[:: -1 if descending else 1]
        texts = [
            "" if value < 0 else str(number)
            for _, _, number, value in group
            if value is not None
        ]
        expected.append((key, ";".join(texts) if texts else None, len(group)))
    texts = {
        "text": expr("case when value < 0 then '' when value > 0 then string(id) end")
    }
    counts = {"rows": (F.sum, lit(1))}
    result = concat_in_order(
        make_df(spark, SCHEMA, rows),
        ["key"],
        ["time", "id"],
        texts,
        ";",
        descending,
        counts,
    )
    assert collect_sorted_rows(result) == sort_nulls_first(expected)


def test_no_rows_give_no_rows(spark):
    assert (
        add_row_number(make_df(spark, SCHEMA, []), ["key"], ["id"], "place").collect()
        == []
    )


def test_a_key_with_a_third_of_the_rows_is_split_even_if_all_share_one_instant(spark):
    rows = spark.range(1_500_000).selectExpr(
        "if(id % 3 = 0, -1, id div 10) as key", "0 as time", "id"
    )
    keys, order = ["key"], ["time", "id"]
    blocks = ordered._assign_blocks(
        rows, keys, order, ordered._compute_split_points(rows, keys, order), "left"
    )
    sizes = blocks.groupBy("key", "_block").count()
    largest, ordinary_keys_cut = sizes.selectExpr(
        "max(count)", "count_if(key >= 0 and _block > 0)"
    ).first()
    assert largest < 1_500_000 / 12
    assert ordinary_keys_cut == 0
