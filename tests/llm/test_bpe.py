import pytest
from tokenizers import Tokenizer, models

from tests.llm.corpus import EDGE_CASE_ROWS, documents, collect_and_check_rows
from tests.support import make_df
from wardflow.llm import bpe
from wardflow.llm.batches import SLICE_BYTES
from wardflow.llm.vocabulary import FREQUENT_WORD_BYTES, resolve_tokenizer_path


@pytest.mark.parametrize(
    ("file", "broadcast_bytes"),
    [(bpe.DEFAULT_TOKENIZER, size) for size in (FREQUENT_WORD_BYTES, 5000, 0)]
    + [("byte_bpe_50k.json", 5000)],
)
def test_output_matches_reference_tokenizer_for_any_broadcast_size(
    spark, file, broadcast_bytes
):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(file))
    rows = collect_and_check_rows(
        bpe.encode(
            documents(spark, EDGE_CASE_ROWS, "token_ids"), file, True, broadcast_bytes
        )
    )
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        assert (
            row["token_ids"]
            == tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        )
        assert row["decoded"] == tokenizer.decode(
            row["token_ids"], skip_special_tokens=False
        )
        assert file == bpe.DEFAULT_TOKENIZER or row["decoded"] == (row["text"] or "")


def test_tokenizer_broadcast_is_not_needed_after_encoding_distinct_words(
    spark, monkeypatch
):
    original_broadcast = spark.sparkContext.broadcast
    broadcasts = []

    def record_broadcast(value):
        broadcasts.append(original_broadcast(value))
        return broadcasts[-1]

    monkeypatch.setattr(spark.sparkContext, "broadcast", record_broadcast)
    encoded = bpe.encode(documents(spark, [(1, "Hello")]), decoded=True)
    (tokenizer_broadcast,) = [
        broadcast for broadcast in broadcasts if hasattr(broadcast.value, "definition")
    ]
    tokenizer_broadcast.destroy()
    assert [row["decoded"] for row in collect_and_check_rows(encoded)] == ["hello</w>"]


def test_highly_compressible_texts_are_assembled_in_bounded_slices(spark, monkeypatch):
    content = "la " * 20_000
    original_in_position = bpe._in_position

    def in_position_with_size_check(packed, *args):
        if len(packed) * len(content) > SLICE_BYTES:
            raise ValueError(f"{len(packed)} texts at once")
        return original_in_position(packed, *args)

    monkeypatch.setattr(bpe, "_in_position", in_position_with_size_check)
    encoded = bpe.encode(documents(spark, [(n, content) for n in range(100)], "_size"))
    assert (
        encoded.selectExpr("size(token_ids)", "_size").collect()
        == [(20_000, "own")] * 100
    )


@pytest.mark.parametrize("file", [bpe.DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def test_text_bytes_do_not_collide_with_word_delimiter(spark, file):
    # Synthetic data: the first text is deliberately invalid UTF-8.
    texts = [b"a\xffb \xff c", "aÿb ÿ \x00 c".encode()]
    docs = make_df(
        spark,
        "doc_id bigint, text string",
        [(n, raw.hex()) for n, raw in enumerate(texts)],
    )
    encoded = bpe.encode(
        docs.selectExpr("doc_id", "string(unhex(text)) as text"), file
    ).select("doc_id", "token_ids")
    encode = Tokenizer.from_file(resolve_tokenizer_path(file)).encode
    expected = [
        encode(raw.decode(errors="replace"), add_special_tokens=False).ids
        for raw in texts
    ]
    assert [ids for _, ids in sorted(encoded.collect())] == expected


def test_decode_skips_null_and_unknown_ids(spark):
    df = make_df(
        spark,
        "token_ids array<int>",
        [([3306, None, -1, 10**6, 49407],), ([],), (None,)],
    )
    assert [row.decoded for row in bpe.decode(df).collect()] == [
        "hello</w> <|endoftext|>",
        "",
        "",
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_corpus_without_words_produces_no_tokens(spark, rows):
    assert [
        row["token_ids"]
        for row in collect_and_check_rows(bpe.encode(documents(spark, rows)))
    ] == [[]] * len(rows)


def test_rejects_tokenizer_that_can_merge_across_word_boundaries(spark, tmp_path):
    Tokenizer(models.BPE()).save(str(tmp_path / "plain.json"))
    with pytest.raises(ValueError, match="neither"):
        bpe.encode(documents(spark, []), str(tmp_path / "plain.json"))
