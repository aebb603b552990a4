"""Tests for chat log search. All payloads are synthetic, and most are not valid JSON."""

import random

import pytest

from tests.support import (
    parse_datetime,
    connect_duckdb,
    append_to_extract,
    get_final_plan,
    make_df,
    make_received_message,
    collect_sorted_rows,
)
from wardflow.operators.text_index import find_candidate_keys, build_key_range_filter
from wardflow.plans.chat.search import (
    INDEXED_LOG,
    LOG_TRIGRAMS,
    SEARCH_RESULTS,
    message_search_by_pattern,
    search_log,
)


def test_pattern_search_matches_sql_like(spark, extract):
    rng = random.Random(1)
    alphabet = [*"aaaabbbã👍\\\n%_.["]
    keys = [*range(-70, 200), 2**63 - 1, -(2**63), 10**12]
    texts = [
        None,
        "",
        "a" * 200_000 + "b",
        *("".join(rng.choices(alphabet, k=rng.randrange(30))) for _ in keys[3:]),
    ]
    append_to_extract(
        extract,
        tbl_whatsapp_log=[
            (key, text, None, "R", None) for key, text in zip(keys, texts, strict=True)
        ],
    )
    patterns = {
        "".join(rng.choices([*alphabet, "%", "_"], k=rng.randint(1, 7)))
        for _ in range(60)
    }
    patterns |= {"", "%", "_", "👍", "\\%", "aab%aab", "never there"}
    expected_matches = connect_duckdb(extract).sql(
        """select pattern, nr_sequencia from unnest(?) patterns(pattern), tbl_whatsapp_log
        where ds_json <> '' and regexp_replace(ds_json, 'a{40,}', repeat('a', 40)) like '%' || pattern || '%'""",
        params=[list(patterns)],
    )
    matches_df = message_search_by_pattern(
        spark, extract, patterns=sorted(patterns) * 2
    )
    assert collect_sorted_rows(matches_df, "ds_padrao", "nr_sequencia") == sorted(
        expected_matches.fetchall()
    )


def test_search_indexes_incrementally_and_overwrites_results(
    spark, extract, warehouse, stop_before_commit
):
    def make_text_message(message_id: int, day: int, text: str) -> tuple:
        return make_received_message(
            message_id, f"2025-03-{day:02}", text={"body": text}
        )

    def run_search(*patterns: str) -> list[tuple]:
        matches_df = message_search_by_pattern(spark, extract, warehouse.path, patterns)
        return [(row.ds_padrao, row.nr_sequencia) for row in matches_df.collect()]

    append_to_extract(
        extract,
        tbl_whatsapp_log=[
            make_text_message(5, 2, "quero remarcar"),
            make_text_message(7, 1, "remarcar hoje"),
            make_text_message(8, 1, "oi"),
        ],
    )
    assert run_search("remarcar") == [("remarcar", 7), ("remarcar", 5)]
    assert run_search("h_je", "Remarcar") == [("h_je", 7)]
    assert warehouse.labels(INDEXED_LOG) == warehouse.labels(LOG_TRIGRAMS) == ["1"]

    append_to_extract(
        extract, tbl_whatsapp_log=[make_text_message(6, 3, "posso remarcar?")]
    )
    stop_before_commit(LOG_TRIGRAMS)
    with pytest.raises(RuntimeError):
        run_search("remarcar")
    assert run_search("posso%car") == [("posso%car", 6)]
    assert collect_sorted_rows(
        warehouse.read(INDEXED_LOG), "nr_sequencia", "nr_lote"
    ) == [(5, 1), (6, 2), (7, 1), (8, 1)]
    stored_results = collect_sorted_rows(
        warehouse.read(SEARCH_RESULTS).drop("dt_registro")
    )
    assert stored_results == [
        (
            "posso%car",
            6,
            "5511900000000",
            parse_datetime("2025-03-03"),
            "posso remarcar?",
        )
    ]
    assert run_search() == []


def test_selective_search_fetches_candidates_by_key_and_drops_false_positives(
    spark, extract, warehouse, settings
):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    texts = {300: "abcd", 4000: "bcd abc"}
    append_to_extract(
        extract,
        tbl_whatsapp_log=[
            (key, texts.get(key, f"abc {key}"), None, "R", None) for key in range(5000)
        ],
    )
    assert collect_sorted_rows(
        message_search_by_pattern(spark, extract, warehouse.path, ["abcd"]),
        "nr_sequencia",
    ) == [(300,)]
    candidates_df = find_candidate_keys(warehouse.read(LOG_TRIGRAMS), ["abcd"], "key")
    assert collect_sorted_rows(candidates_df, "key") == [(300,), (4000,)]
    assert "In(gram" in get_final_plan(candidates_df)
    assert "LessThanOrEqual(nr_sequencia,300)" in get_final_plan(
        search_log(warehouse, ["abcd"])
    )


def test_key_range_filter_covers_all_keys_with_bounded_range_count(spark):
    keys_df = make_df(spark, "key bigint", [(i**3,) for i in range(-500, 500)])
    range_filter = build_key_range_filter(keys_df, "key")
    assert keys_df.filter(range_filter).count() == 1000
    assert str(range_filter).count(">=") <= 65
