import random
from itertools import product

import pytest

from tests.support import make_df, collect_sorted_rows
from wardflow.operators import fuzzy
from wardflow.operators.fuzzy import fuzzy_join


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, start=1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize(
    ("limit", "crowd"),
    [(0, 1000), (1, 1000), (2, 1000), (3, 10_000), (2, 8), (2, 0), (3, 0)],
)
def test_fuzzy_join_matches_brute_force(spark, monkeypatch, limit, crowd):
    monkeypatch.setattr(fuzzy, "PROBES_PER_SIGNATURE", crowd)
    rng = random.Random(limit)

    def add_typos(text: str) -> str:
        for _ in range(rng.randrange(4)):
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + rng.choice(["", "A", "Z"])
                + text[position + rng.randrange(2) :]
            )
        return text

    texts = {
        "".join(letters)
        for length in range(1, 5)
        for letters in product("AB", repeat=length)
    }
    texts |= {
        add_typos("MARIADASDORESSILVA"[:length])
        for length in (5, 7, 10, 13, 18)
        for _ in range(25)
    }
    pairs = [(a, b, edit_distance(a, b)) for a, b in product(texts, texts)]
    result_df = fuzzy_join(
        make_df(
            spark,
            "key int, probe string",
            [(key, text) for text in texts for key in (1, 2)],
        ),
        make_df(spark, "key int, known string", [(1, text) for text in texts]),
        ["key"],
        limit,
    )
    assert collect_sorted_rows(result_df, "probe", "known", "distance") == sorted(
        pair for pair in pairs if pair[2] <= limit
    )


def test_fuzzy_join_avoids_pairwise_comparison_of_placeholder_names(spark):
    # Synthetic names; a cross join would require 400 million comparisons.
    names_df = spark.range(20_000).selectExpr(
        "1 as key", "'RECEMNASCIDO' || left(md5(string(id)), 12) as known"
    )
    matches_df = fuzzy_join(
        names_df.selectExpr("key", "known || 'X' as probe"), names_df, ["key"], 1
    )
    assert collect_sorted_rows(matches_df.groupBy("distance").count()) == [(1, 20_000)]
