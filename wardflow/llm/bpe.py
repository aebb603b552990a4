"""BPE encoding with a lookup table of distinct words, and decoding with a lookup table of token pieces.

Merges never cross whitespace, so a text's token ids are the concatenation of its words' ids. Spark splits the corpus
into words, each distinct word is tokenised once, and the ids are joined back by position: frequent words through a
broadcast lookup, rare words through a shuffle join.

Every Python worker holds its own copy of a broadcast, so each pass receives only what it needs: the tokenizer, the
frequent words, or their ids and the piece table.
"""

import json
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    explode_outer,
    expr,
    lit,
    make_valid_utf8,
    octet_length,
)
from tokenizers import Tokenizer

from wardflow.llm.batches import (
    LARGE_SLICE_BYTES,
    SLICE_BYTES,
    to_list_array,
    lengths_to_offsets,
    map_slices,
    make_sliced_udf,
    release_memory,
)
from wardflow.llm.frames import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    join_on_document_key,
    select_key_and_text,
    unique_column_name,
    text_or_empty,
    with_struct_fields,
    workspace,
)
from wardflow.llm.vocabulary import (
    FREQUENT_WORD_BYTES,
    collect_frequent_words,
    resolve_tokenizer_path,
)
from wardflow.llm.words import TokenizedTexts
from wardflow.sources.scratch import materialize

DEFAULT_TOKENIZER = "word_bpe_49k.json"
# Bytes of text per assembly slice. The ids, pieces and intermediate arrays take many times this much memory.
_ASSEMBLY_SLICE_BYTES = SLICE_BYTES // 8
# This byte never occurs in valid UTF-8.
_WORD_SEPARATOR = b"\xff"


def encode(
    docs: DataFrame,
    file: str = DEFAULT_TOKENIZER,
    decoded: bool = False,
    broadcast_bytes: int = FREQUENT_WORD_BYTES,
) -> DataFrame:
    """Add `token_ids` using the tokenizer in `file`, without special tokens, truncation or padding.

    The tokenizer must either drop whitespace and use an end-of-word suffix, or be plain byte-level BPE. A text without
    words has no ids. If `decoded` is true, the same pass also adds the output of `decode`. `broadcast_bytes` limits
    the broadcast part of the word table and does not affect the result.
    """
    spark = docs.sparkSession
    local_model = _Model.read(file)
    model_bc = spark.sparkContext.broadcast(local_model)
    pieces_bc = spark.sparkContext.broadcast(local_model.pieces()) if decoded else None
    words = local_model.split(make_valid_utf8(text_or_empty()))
    doc_words = select_key_and_text(docs).select(*KEY_COLUMNS, words.alias("words"))
    size_col, packed_col, rare_col = (
        unique_column_name(docs, name) for name in ("_size", "_packed", "_rare")
    )
    with workspace(spark) as persist:
        word_table = materialize(_build_word_table(doc_words, model_bc))
        frequent_words_bc, frequent_ids_bc = _broadcast_words_and_ids(
            word_table, broadcast_bytes
        )
        release_memory()
        rare_ids_by_doc = persist(
            _lookup_rare_word_ids(
                doc_words, word_table, frequent_words_bc
            ).withColumnRenamed("ids", rare_col)
        )

    def assemble_tokens(
        _sizes: pa.Array, packed: pa.Array, rare_ids: pa.Array
    ) -> pa.Array:
        ids = _in_position(packed, rare_ids, frequent_ids_bc.value)
        columns = {"token_ids": ids} | (
            {"decoded": pieces_bc.value.decode(ids)} if decoded else {}
        )
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    # Slice by original text size: even a long text compresses to a few bytes if its words are rare or repeated.
    temp_columns = {
        size_col: octet_length(text_or_empty()),
        packed_col: _pack_word_indices(words, frequent_words_bc),
    }
    joined = join_on_document_key(docs.withColumns(temp_columns), rare_ids_by_doc)
    schema = "token_ids array<int>" + (", decoded string" if decoded else "")
    result = make_sliced_udf(
        assemble_tokens,
        schema,
        size_col,
        packed_col,
        rare_col,
        slice_bytes=_ASSEMBLY_SLICE_BYTES,
    )
    return with_struct_fields(joined, result).drop(size_col, packed_col, rare_col)


def decode(rows: DataFrame, file: str = DEFAULT_TOKENIZER) -> DataFrame:
    """Decode `token_ids` into a `decoded` column, keeping special tokens and skipping null or unknown ids.

    Each task looks up the ids in a broadcast piece table, which preserves their order and avoids a shuffle.
    """
    pieces_bc = rows.sparkSession.sparkContext.broadcast(_Model.read(file).pieces())
    ids = coalesce(col("token_ids"), array())
    return rows.withColumn(
        "decoded",
        make_sliced_udf(
            lambda id_lists: pieces_bc.value.decode(id_lists), "string", ids
        ),
    )


@dataclass(frozen=True)
class _PieceTable:
    """An (id, piece) lookup table of each token's decoded bytes, and the separator used to join pieces."""

    table: pa.RecordBatch
    separator: bytes

    def decode(self, ids: pa.ListArray) -> pa.Array:
        piece_idx = pc.index_in(ids.flatten(), self.table["id"])
        is_known = piece_idx.is_valid().to_numpy(zero_copy_only=False)
        offsets = lengths_to_offsets(is_known)[
            lengths_to_offsets(ids.value_lengths().to_numpy())
        ]
        joined = pc.binary_join(
            to_list_array(self.table["piece"].take(piece_idx.drop_null()), offsets),
            self.separator,
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


@dataclass(frozen=True)
class _Model:
    """A tokenizer definition, compiled once in each worker that encodes words."""

    definition: str
    keeps_spaces: bool

    @classmethod
    def read(cls, file: str) -> "_Model":
        definition = Path(resolve_tokenizer_path(file)).read_text(encoding="utf-8")
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        if config["model"].get("end_of_word_suffix") and not config["decoder"]:
            return cls(definition, keeps_spaces=False)
        if (
            pre_tokenizer.get("use_regex")
            and not pre_tokenizer["add_prefix_space"]
            and not config["normalizer"]
        ):
            return cls(definition, keeps_spaces=True)
        raise ValueError(
            f"{file} is neither a word-level nor a plain byte-level BPE tokenizer"
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def pieces(self) -> _PieceTable:
        """Build the decoding lookup table, which uses far less memory than a compiled tokenizer."""
        vocab = Tokenizer.from_str(self.definition).get_vocab()
        # Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to code points from 256 up.
        printable_bytes = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte_decoder = dict(
            enumerate(sorted(set(range(256)) - set(printable_bytes)), 256)
        )
        pieces = [
            (
                token.translate(byte_decoder).encode("latin-1")
                if self.keeps_spaces
                else token.encode()
            )
            for token in vocab
        ]
        return _PieceTable(
            pa.record_batch({"id": list(vocab.values()), "piece": pieces}),
            b"" if self.keeps_spaces else b" ",
        )

    def split(self, text: Column) -> Column:
        """Split text into words, only at boundaries that no token can span."""
        if self.keeps_spaces:
            return F.split(text, r"(?U)(?= \S)|(?<=\S)(?=\n)")
        return F.split(F.replace(text, lit("\n"), lit(" ")), " ")

    def encode(self, words: pa.Array) -> pa.Array:
        ids = [
            self._tokenizer.encode(word, add_special_tokens=False).ids
            for word in words.to_pylist()
        ]
        return pa.array(ids, pa.list_(pa.int32()))


def _build_word_table(doc_words: DataFrame, model_bc: Broadcast) -> DataFrame:
    """Return each distinct word with its count and token ids."""
    counts = (
        doc_words.select(explode_outer("words").alias("word"))
        .filter("word != ''")
        .groupBy("word")
        .count()
    )
    return counts.withColumn(
        "ids",
        make_sliced_udf(
            lambda words: model_bc.value.encode(words), "array<int>", "word"
        ),
    )


def _broadcast_words_and_ids(
    table: DataFrame, max_bytes: int
) -> tuple[Broadcast, Broadcast]:
    """Broadcast a `FrequentWords` with only its word column and, separately, the token ids for each of its rows."""
    frequent_words = collect_frequent_words(
        table, expr("octet_length(word) + 4 * size(ids) + 16"), max_bytes
    )
    words = replace(frequent_words, table=frequent_words.table.select(["word"]))
    ids = frequent_words.table["ids"].combine_chunks()
    return table.sparkSession.sparkContext.broadcast(
        words
    ), table.sparkSession.sparkContext.broadcast(ids)


def _lookup_rare_word_ids(
    doc_words: DataFrame, table: DataFrame, frequent_words_bc: Broadcast
) -> DataFrame:
    """Return each document's token ids for words missing from the broadcast, in text order."""

    def extract_rare_words(batch: pa.RecordBatch) -> list:
        words = TokenizedTexts.from_lists(batch["words"])
        rare_idx = np.flatnonzero(frequent_words_bc.value.rows(words) < 0)
        doc_idx = words.owners[rare_idx]
        word_strings = words.vocabulary.take(words.codes[rare_idx])
        return [
            *batch.select(KEY_COLUMNS).take(doc_idx).columns,
            rare_idx - words.bounds[doc_idx],
            word_strings,
        ]

    rare_words = map_slices(
        doc_words,
        extract_rare_words,
        f"{KEY_SCHEMA}, position int, word string",
        "words",
        LARGE_SLICE_BYTES,
    )
    # Materialize so that the shuffle by word is released before the shuffle by document starts.
    encoded = materialize(
        rare_words.join(table, "word").select(*KEY_COLUMNS, "position", "ids")
    )
    return encoded.groupBy(*KEY_COLUMNS).agg(
        expr("sort_array(collect_set(struct(position, ids))).ids as ids")
    )


def _pack_word_indices(words: Column, frequent_words_bc: Broadcast) -> Column:
    """Encode words as compressed indices into the broadcast table, so the shuffle is a third of the text's size."""

    def pack(texts: pa.Array) -> pa.Array:
        word_lists = pc.split_pattern(texts.cast(pa.binary()), _WORD_SEPARATOR).view(
            pa.list_(pa.string())
        )
        tokenized = TokenizedTexts.from_lists(word_lists)
        compress = zstandard.ZstdCompressor(level=1).compress
        index_bytes = (
            frequent_words_bc.value.rows(tokenized)
            .astype("<i4")
            .view(np.uint8)
            .reshape(-1, 4)
        )
        # Transpose into byte planes for better compression, since the high-order bytes are mostly zero.
        return pa.array(
            [
                compress(index_bytes[start:end].T.tobytes())
                for start, end in pairwise(tokenized.bounds)
            ],
            pa.binary(),
        )

    # Pass a delimited string: the caller's batch size applies here, and lists would take nearly twice the memory.
    joined = call_function("array_join", words, lit(_WORD_SEPARATOR).cast("string"))
    return make_sliced_udf(pack, "binary", joined.cast("binary"))


def _in_position(
    packed: pa.Array, rare_ids: pa.ListArray, frequent_ids: pa.ListArray
) -> pa.ListArray:
    """Unpack each document's word indices and merge the token ids of its frequent and rare words in text order."""
    decompress = zstandard.ZstdDecompressor().decompress
    planes = [
        np.frombuffer(decompress(blob), np.uint8).reshape(4, -1)
        for blob in packed.to_pylist()
    ]
    word_idx = np.hstack(planes).T.copy().view("<i4").ravel()
    is_rare = word_idx < 0
    rare = rare_ids.flatten()
    frequent = frequent_ids.take(word_idx[~is_rare])
    lengths = _interleave(is_rare, rare.value_lengths(), frequent.value_lengths())
    ids = _interleave(np.repeat(is_rare, lengths), rare.flatten(), frequent.flatten())
    return to_list_array(
        ids,
        lengths_to_offsets(lengths)[
            lengths_to_offsets([plane.shape[1] for plane in planes])
        ],
    )


def _interleave(is_rare: np.ndarray, rare: pa.Array, frequent: pa.Array) -> np.ndarray:
    values = np.empty(len(is_rare), np.int32)
    values[is_rare], values[~is_rare] = rare.to_numpy(), frequent.to_numpy()
    return values
