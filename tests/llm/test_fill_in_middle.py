import hashlib
import re
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    random_words,
    collect_and_check_rows,
)
from tests.support import get_final_plan, make_df, collect_sorted_rows
from wardflow.llm.fill_in_middle import (
    UNIT_PATTERNS,
    InfillingConfig,
    fill_in_middle,
    restore_texts,
    round_trip,
)

ROWS = [
    *EDGE_CASE_ROWS,
    *(
        (doc_id, "\n".join(random_words(doc_id, doc_id)) + "\n" * (doc_id % 2))
        for doc_id in range(1, 40)
    ),
    (41, "\n".join(random_words(41, 20_000))),
    (41, "\n".join(random_words(41, 20_000))),
    (42, "\n\n\n"),
    (43, "a\r\nb c\x85\n😀\n"),
    (44, "one\n<M>\nthree\n"),
    (45, "<P>"),
    (46, "<\nP>\n<S\n<"),
]
COLUMNS = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]


def reference_fill_in_middle(
    doc_id: int | None, text: str | None, config: InfillingConfig
) -> tuple:
    text = text or ""
    units = re.findall(UNIT_PATTERNS[config.unit], text, re.ASCII)
    digest = hashlib.sha256(
        f"{config.seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    draws = [int(digest[start : start + 8], 16) for start in range(0, 32, 8)]
    if (
        not text
        or any(sentinel in text for sentinel in config.sentinels)
        or draws[2] % 100 >= config.percent
    ):
        return doc_id, len(units), "plain", None, None, text
    low, high = sorted(draw % (len(units) + 1) for draw in draws[:2])
    sections = ["".join(part) for part in (units[:low], units[low:high], units[high:])]
    prefix, middle, suffix = (
        sentinel + section for sentinel, section in zip(config.sentinels, sections)
    )
    form = "spm" if draws[3] % 100 < config.spm_percent else "psm"
    output = suffix + prefix + middle if form == "spm" else prefix + suffix + middle
    return doc_id, len(units), form, len(sections[0]), len(sections[1]), output


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(autouse=True)
def texts_span_batches(settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})


@pytest.mark.parametrize(
    "rule",
    [
        InfillingConfig(),
        InfillingConfig(
            3,
            percent=60,
            spm_percent=30,
            unit="word",
            sentinels=("[pre]", "[mid]", "[suf]"),
            chunk_units=7,
        ),
        InfillingConfig(unit="character", chunk_units=500),
    ],
)
def test_outputs_match_reference_and_restore_from_parquet(spark, tmp_path, rule):
    docs = documents(
        spark,
        ROWS,
        "n",
        "form",
        "output",
        "piece",
        "position",
        "section",
        "lane",
        "restored",
    )
    fill_in_middle(docs, rule).write.parquet(str(tmp_path / "outputs"))
    stored_df = spark.read.parquet(str(tmp_path / "outputs"))
    actual = collect_and_check_rows(stored_df)
    assert Counter(tuple(row[name] for name in COLUMNS) for row in actual) == Counter(
        reference_fill_in_middle(*r, rule) for r in ROWS
    )
    assert {row["form"] for row in actual} == {"plain", "psm", "spm"}
    assert all(
        row["output_sha256"] == sha256(row["output"]) and row["piece"] == "own"
        for row in actual
    )

    restored = Counter(
        (row["doc_id"], row["restored"])
        for row in collect_and_check_rows(restore_texts(stored_df, rule))
    )
    assert restored == Counter((doc_id, text or "") for doc_id, text in ROWS)


def test_round_trip_hashes_output_and_restored_text_with_one_shuffle(spark):
    result_df = round_trip(
        make_df(spark, "doc_id bigint, text string", ROWS),
        InfillingConfig(chunk_units=3),
    )
    expected = [
        (
            doc_id,
            sha256(reference_fill_in_middle(doc_id, text, InfillingConfig())[-1]),
            sha256(text or ""),
        )
        for doc_id, text in ROWS
    ]
    assert Counter(
        collect_sorted_rows(result_df, "doc_id", "output_sha256", "restored_sha256")
    ) == Counter(expected)
    assert result_df.columns == [*COLUMNS[:-1], "output_sha256", "restored_sha256"]
    assert get_final_plan(result_df).count("Exchange") == 1


def test_restore_texts_uses_form_column(spark):
    outputs = [
        (1, "psm", "<P>a<S>c<M>b"),
        (1, "plain", "<P>a<S>c<M>b"),
        (2, "spm", "<S><P><M>"),
        (3, None, None),
    ]
    restored_df = restore_texts(
        make_df(spark, "doc_id bigint, form string, output string", outputs)
    )
    assert collect_sorted_rows(restored_df, "doc_id", "restored") == [
        (1, "<P>a<S>c<M>b"),
        (1, "abc"),
        (2, ""),
        (3, ""),
    ]


def test_skewed_key_is_spread_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    skewed_df = spark.range(3200, numPartitions=32).selectExpr(
        "5L as doc_id", "'a\\nb\\nc' as text"
    )
    partition_sizes = [
        size
        for _, size in round_trip(skewed_df)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 3200 and max(partition_sizes) <= 1600


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_and_check_rows(round_trip(documents(spark, []), keep_texts=True)) == []
    )


@pytest.mark.parametrize(
    "sentinels", ["<P>,<P>,<S>", "|P|,|M|,|S|", ",<M>,<S>", "a,ab,c"]
)
def test_rejects_ambiguous_sentinels(sentinels):
    with pytest.raises(ValueError, match="sentinels"):
        InfillingConfig(sentinels=tuple(sentinels.split(",")))
