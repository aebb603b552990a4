"""Helpers for building small test corpora. All texts are synthetic, and many rows are deliberate edge cases."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

Row = tuple[int | None, str | None]

SYLLABLES = ["ba", "ke", "li", "mo", "nu", "pá", "re", "si", "tö", "vu", "xa", "zen"]
# Column names that the operators also use internally.
CONFLICTING_COLUMN_NAMES = [
    "id",
    "version",
    "_passing",
    "_rare",
    "_packed",
    "count",
    "words",
    "start",
    "node",
    "row",
    "a.b",
]


def random_words(seed: int, num_words: int) -> list[str]:
    """Generate random words. Different seeds are very unlikely to share a word sequence."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]


def text(*word_lists: list[str]) -> str:
    """Join the words from all lists with single spaces."""
    return " ".join(word for words in word_lists for word in words)


EDGE_CASE_ROWS: list[Row] = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c "),
    (903, "One"),
    (
        904,
        "  ÉCOLE école ΟΔΟΣ İi é ́x y   z\x00\x1f😀 it's 12,5%\n\n<|endoftext|>end <|EndOfText|> ",
    ),
    (905, text(random_words(905, 70))),
    (905, text(random_words(905, 70))),
    (906, text(random_words(906, 60))),
    (906, text(random_words(907, 60))),
    (None, text(random_words(908, 60))),
    (None, None),
    (-5, "la " * 300),
    (909, text(random_words(909, 30_000))),
    (910, "x" * 50_000),
]


def documents(spark: SparkSession, rows: list[Row], *extra_columns: str) -> DataFrame:
    """Build a multi-partition documents DataFrame with pass-through columns set to "own"."""
    docs = make_df(spark, "doc_id bigint, text string", rows).repartition(2)
    return docs.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMN_NAMES, *extra_columns], lit("own"))
    )


def collect_and_check_rows(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, asserting that column names are unique and pass-through columns are unchanged."""
    assert len(df.columns) == len(set(df.columns))
    rows = df.toArrow().to_pylist()
    assert all(row[name] == "own" for row in rows for name in CONFLICTING_COLUMN_NAMES)
    return rows


def words_of(content: str | None) -> list[str]:
    """Split the text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", content or "")


def ascii_lower(content: str | None) -> str:
    """Lowercase A-Z and leave all other characters unchanged."""
    return (content or "").encode().lower().decode()


def id_sort_key(doc_id: int | None) -> float:
    """Return a sort key that orders null ids last."""
    return float("inf") if doc_id is None else doc_id
