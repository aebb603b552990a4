from functools import cache
from itertools import accumulate, product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import settings as search
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    id_sort_key,
    random_words,
    collect_and_check_rows,
    text,
)
from tests.support import get_final_plan, collect_sorted_rows
from wardflow.llm.encoder import Encoder
from wardflow.llm.token_files import (
    DEFAULT_TOKENIZER,
    FileLayout,
    TokenFiles,
    write_token_files,
)
from wardflow.llm.vocabulary import resolve_tokenizer_path

ORDINARY_ROWS = [
    (number * 37 % 900, text(random_words(number, 20 + number % 50)))
    for number in range(900)
]
SMALL_PARQUET_OPTIONS = {
    "row_group_bytes": 64 << 10,
    "page_bytes": 16 << 10,
    "page_rows": 16,
}
FRAGMENTS = [
    *" \n\t\x1c\x85\xa0᠎ 　aé1.'😀世",
    " ",
    " ",
    "'s",
    ",",
    "the",
    "<|endoftext|>",
    "<|end",
]


@cache
def library(file: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(file))


@cache
def forgetful_encoder() -> Encoder:
    return Encoder(resolve_tokenizer_path(DEFAULT_TOKENIZER), memo_bytes=3000)


def ids_of(content: str | None, file: str = DEFAULT_TOKENIZER) -> list[int]:
    return library(file).encode(content or "", add_special_tokens=False).ids


def count_scanned_rows(df) -> int:
    """Return the token file scan's output row count after row group and page pruning."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return max(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )


@search(max_examples=1500, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join),
        min_size=1,
        max_size=3,
    )
)
def test_cached_encoding_matches_reference_tokenizer(texts):
    assert forgetful_encoder().encode(pa.array(texts), None).to_pylist() == list(
        map(ids_of, texts)
    )


@pytest.fixture
def asked(monkeypatch) -> list[str]:
    """Record the text passed to each `Tokenizer.encode_batch_fast` call."""
    calls = []
    original_encode = Tokenizer.encode_batch_fast

    def record_call(tokenizer, inputs, **options):
        calls.append("".join(map("".join, inputs)))
        return original_encode(tokenizer, inputs, **options)

    monkeypatch.setattr(Tokenizer, "encode_batch_fast", record_call)
    return calls


def test_cache_of_100_bytes_per_word_avoids_most_reencoding(asked):
    words = list(map("".join, product(SYLLABLES, repeat=4)))
    encoder = Encoder(
        resolve_tokenizer_path(DEFAULT_TOKENIZER), memo_bytes=100 * len(words)
    )
    content = text(words)
    encoder.encode(pa.array([content]), None)
    assert sum(map(len, asked)) == len(content)
    asked.clear()
    assert encoder.encode(pa.array([content]), None).to_pylist() == [ids_of(content)]
    assert sum(map(len, asked)) < len(content) / 5


@pytest.mark.parametrize("separator", [" ", "\n"])
def test_cache_misses_are_deduplicated_and_batched_regardless_of_delimiters(
    asked, separator
):
    words = [f"{separator}{''.join(parts)}é" for parts in product(SYLLABLES, repeat=3)]
    content = "".join(
        word + punctuation for punctuation in ["", ",", ".", "!"] for word in words
    )
    assert Encoder(resolve_tokenizer_path(DEFAULT_TOKENIZER)).encode(
        pa.array([content]), None
    ).to_pylist() == [ids_of(content)]
    assert (
        sum(map(len, asked)) == len("".join(words) + ",.!")
        and len(asked) < len(words) / 50
    )


@pytest.mark.parametrize("memo_bytes", [0, 1 << 24])
def test_similar_words_do_not_collide_in_cache(memo_bytes):
    # Synthetic inputs: words that differ in one position or by trailing null bytes, and unusual characters at word boundaries.
    similar_words = [
        f" {'a' * left}b{'a' * right}{chr(0) * zeros}"
        for left, right, zeros in product(range(20), repeat=3)
    ]
    boundary_cases = [
        f" {char}'s a{char} {char}.\n{char}\n\n{char}  b"
        for char in map(chr, range(0x3100))
    ]
    encoder = Encoder(resolve_tokenizer_path(DEFAULT_TOKENIZER), memo_bytes)
    for texts in (
        [],
        ["", ""],
        similar_words,
        boundary_cases,
        ["".join(2 * boundary_cases + similar_words)],
    ):
        assert encoder.encode(pa.array(["x", *texts])[1:], 0).to_pylist() == [
            [*ids_of(content), 0] for content in texts
        ]


@pytest.mark.parametrize(
    ("merges", "added", "ignore_merges"),
    [([("b", "Ġ")], [], False), ([], ["ab"], False), ([], [], True)],
)
def test_boundary_sensitive_vocabulary_encodes_words_separately(
    tmp_path, merges, added, ignore_merges
):
    vocab = {
        token: token_id
        for token_id, token in enumerate(
            [*pre_tokenizers.ByteLevel.alphabet(), "bĠ", "Ġab"]
        )
    }
    tokenizer = Tokenizer(models.BPE(vocab, merges, ignore_merges=ignore_merges))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.add_tokens(added)
    tokenizer.save(file := str(tmp_path / "tokenizer.json"))
    assert Encoder(file).encode(pa.array([" ab cab b"]), None).to_pylist() == [
        ids_of(" ab cab b", file)
    ]


@pytest.mark.parametrize(
    ("file", "end_id"), [(DEFAULT_TOKENIZER, 0), ("word_bpe_49k.json", 49407)]
)
def test_token_files_store_all_documents_in_id_order(spark, tmp_path, file, end_id):
    rows = EDGE_CASE_ROWS + ORDINARY_ROWS[:100]
    docs_df = documents(spark, rows, "shard", "offset", "token_ids", "_metadata")
    token_files = write_token_files(
        docs_df, str(tmp_path / "corpus"), file, end_id, shards=3
    )
    actual = sorted(
        token_files.documents().toArrow().to_pylist(), key=lambda row: row["start"]
    )
    expected = sorted(
        (id_sort_key(doc_id), [*ids_of(content, file), end_id])
        for doc_id, content in rows
    )
    assert (
        sorted((id_sort_key(row["doc_id"]), row["token_ids"]) for row in actual)
        == expected
    )
    assert [id_sort_key(row["doc_id"]) for row in actual] == [
        doc_id for doc_id, _ in expected
    ]
    assert [row["start"] for row in actual] == [
        0,
        *accumulate(len(row["token_ids"]) for row in actual[:-1]),
    ]
    assert all(
        row["n_tokens"] == len(row["token_ids"]) and row["a.b"] == row["row"] == "own"
        for row in actual
    )

    files = sorted(tmp_path.glob("corpus/tokens/*.parquet"))
    ids_in_file_order = [
        ids for path in files for ids in pq.read_table(path)["token_ids"].to_pylist()
    ]
    assert len(files) == 3 and ids_in_file_order == [row["token_ids"] for row in actual]
    assert collect_sorted_rows(token_files.manifest(), "file") == [
        (path.name,) for path in files
    ]


@pytest.mark.parametrize(
    ("encoding", "name"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_layout_sets_encodings_row_groups_and_page_indexes(
    spark, tmp_path, encoding, name
):
    layout = FileLayout(encoding, **SMALL_PARQUET_OPTIONS)
    token_files = write_token_files(
        documents(spark, ORDINARY_ROWS),
        str(tmp_path / "corpus"),
        layout=layout,
        shards=1,
    )
    assert collect_sorted_rows(
        token_files.documents(), "doc_id", "token_ids"
    ) == sorted((doc_id, [*ids_of(content), 0]) for doc_id, content in ORDINARY_ROWS)
    (path,) = tmp_path.glob("corpus/tokens/*.parquet")
    footer = pq.read_metadata(path)
    assert footer.num_row_groups > 1
    for row_group in map(footer.row_group, range(footer.num_row_groups)):
        columns = {
            column.path_in_schema: column
            for column in map(row_group.column, range(row_group.num_columns))
        }
        token_column = columns["token_ids.list.element"]
        assert (
            name in token_column.encodings
            and "DELTA_BINARY_PACKED" in columns["doc_id"].encodings
        )
        assert token_column.total_compressed_size <= 1.1 * layout.row_group_bytes
        assert (
            token_column.has_offset_index
            and columns["doc_id"].has_column_index
            and columns["offset"].has_column_index
        )


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> TokenFiles:
    path = str(tmp_path_factory.mktemp("tokens") / "corpus")
    write_token_files(
        documents(spark, ORDINARY_ROWS),
        path,
        layout=FileLayout(**SMALL_PARQUET_OPTIONS),
        shards=3,
    )
    return TokenFiles(spark, path)


def test_token_range_reads_arbitrary_slices(corpus):
    stream = [
        token for _, content in sorted(ORDINARY_ROWS) for token in [*ids_of(content), 0]
    ]
    boundary = collect_sorted_rows(corpus.manifest(), "start")[1][0]
    for start, stop in [
        (0, 1),
        (boundary - 3, boundary + 500),
        (boundary, boundary),
        (7, len(stream) + 9),
        (len(stream), 10**12),
    ]:
        segments = collect_sorted_rows(
            corpus.token_range(start, stop), "start", "n_tokens", "token_ids"
        )
        assert [token for _, _, ids in segments for token in ids] == stream[start:stop]
        assert all(
            stream[offset : offset + length] == ids for offset, length, ids in segments
        )


def test_selective_reads_prune_pages_and_columns(corpus, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    assert (
        count_scanned_rows(corpus.documents().filter("doc_id = 450"))
        <= SMALL_PARQUET_OPTIONS["page_rows"]
    )
    assert (
        count_scanned_rows(corpus.token_range(50_000, 50_100))
        <= 2 * SMALL_PARQUET_OPTIONS["page_rows"]
    )
    assert "token_ids" not in get_final_plan(
        corpus.documents().select("doc_id", "start", "n_tokens")
    )


def test_write_fails_if_corpus_already_exists(spark, corpus):
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(documents(spark, ORDINARY_ROWS[:1]), corpus.path)


def test_empty_input_writes_empty_corpus(spark, tmp_path):
    token_files = write_token_files(documents(spark, []), str(tmp_path / "corpus"))
    assert (
        collect_and_check_rows(token_files.documents())
        == collect_and_check_rows(token_files.token_range(0, 10))
        == []
    )
