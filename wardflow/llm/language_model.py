"""Scoring texts with an n-gram model whose counts are kept in a log-frequency Bloom filter.

Tokens are the words between ASCII white space, with A-Z in lower case, and then one end token. Every n-gram of every
training document is counted; none is pruned.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)

from wardflow.llm.batches import (
    LARGE_SLICE_BYTES,
    to_list_array,
    lengths_to_offsets,
    map_slices,
    make_sliced_udf,
    concat_ranges,
)
from wardflow.llm.bloom import (
    LogFrequencyFilter,
    build_shards,
    pack_by_shard,
    probe_shards,
    levels_to_counts,
)
from wardflow.llm.frames import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    join_on_document_key,
    select_key_and_text,
    text_or_empty,
    workspace,
)
from wardflow.llm.vocabulary import FREQUENT_WORD_BYTES, broadcast_frequent_words
from wardflow.llm.words import GOLDEN_RATIO_64, TokenizedTexts, chain
from wardflow.sources.scratch import materialize

NGRAM_ORDER = 2
# Dirichlet smoothing: a context's own counts weigh as much as the next shorter context's after this many sightings.
PRIOR_WEIGHT = 1000.0
NGRAMS_PER_SHARD = 1_000_000
# The filter is broadcast up to this size. Beyond it, the probes travel to the shards. Every Python worker holds a copy
# outside the heap, and an executor may keep three workers per core.
BROADCAST_BYTES = 128 << 20

# Stands before and after every text: the context of its first word, and its end token.
_BOUNDARY_HASH = GOLDEN_RATIO_64


@dataclass(frozen=True)
class Smoothing:
    """Turns n-gram counts into probabilities. `tokens` and `distinct` count the training tokens, ends included."""

    order: int
    prior_weight: float
    tokens: int
    distinct: int

    @property
    def unigram_mass(self) -> float:
        """The sum of the counts after adding a half to each known token and to the unknown one."""
        return self.tokens + 0.5 * (self.distinct + 1)

    def log10_probabilities(
        self, texts: pa.Array, levels_of: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Score texts, given a way to look up the filter's levels."""
        places, keys = _hash_ngrams(texts, self.order)
        counts = levels_to_counts(_lookup_levels(levels_of, keys[0]))
        chances = (counts + 0.5) / self.unigram_mass
        for reach in range(1, self.order):
            contexts = np.where(places >= reach, np.roll(counts, 1), 0)
            # No n-gram is commoner than its two parts, which spares probes and corrects many of the filter's errors.
            counts = np.minimum(counts, contexts)
            possible = np.flatnonzero(counts)
            found = levels_to_counts(_lookup_levels(levels_of, keys[reach][possible]))
            counts[possible] = np.minimum(counts[possible], found)
            chances = (counts + self.prior_weight * chances) / (
                contexts + self.prior_weight
            )
        return np.add.reduceat(
            np.where(places > 0, np.log10(chances), 0), np.flatnonzero(places == 0)
        )


@dataclass(frozen=True)
class LanguageModel:
    """The stored filter shards and exact word counts. They last as long as the application."""

    smoothing: Smoothing
    shard_count: int
    shards: DataFrame
    word_counts: DataFrame


def train_language_model(
    docs: DataFrame, order: int = NGRAM_ORDER, prior_weight: float = PRIOR_WEIGHT
) -> LanguageModel:
    """Count the n-grams of 1 to `order` tokens in all rows, repeated ones included."""
    texts = docs.select(text_or_empty().alias("text"))
    with workspace(docs.sparkSession) as keep:
        partial = map_slices(
            texts,
            _count_words,
            "word string, count long",
            slice_bytes=LARGE_SLICE_BYTES,
        )
        word_counts = keep(
            partial.filter("count > 0")
            .groupBy("word")
            .agg(F.sum("count").alias("count"))
        )
        tokens, distinct = word_counts.agg(
            zeroifnull(F.sum("count")), count("*")
        ).first()
        shard_count = tokens * order // NGRAMS_PER_SHARD + 1

        def count_ngrams(batch: pa.RecordBatch) -> list:
            return pack_by_shard(
                shard_count, *_count_distinct_ngrams(batch["text"], order)
            )

        schema = "shard long, keys array<long>, counts array<int>"
        shards = keep(
            build_shards(
                map_slices(texts, count_ngrams, schema, slice_bytes=LARGE_SLICE_BYTES),
                shard_count,
            )
        )
    return LanguageModel(
        Smoothing(order, prior_weight, tokens, distinct),
        shard_count,
        shards,
        word_counts,
    )


def score_texts(
    docs: DataFrame, model: LanguageModel, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Add `score`, the model's log10 probability of the text with its end; for an empty text, of the end alone.

    Counts are rounded to powers of two, so probabilities sum to about 1 rather than exactly. `broadcast_bytes` decides
    how the filter is reached and does not change the result.
    """
    if 8 * model.shards.agg(zeroifnull(F.sum("size"))).first()[0] > broadcast_bytes:
        return join_on_document_key(docs, _score_by_shuffle(docs, model))
    smoothing = model.smoothing
    whole = docs.sparkSession.sparkContext.broadcast(
        LogFrequencyFilter.collect(model.shards, model.shard_count)
    )

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(smoothing.log10_probabilities(texts, whole.value.levels))

    return docs.withColumn("score", make_sliced_udf(score, "double", text_or_empty()))


def with_unigram_baseline(
    docs: DataFrame, model: LanguageModel, broadcast_bytes: int = FREQUENT_WORD_BYTES
) -> DataFrame:
    """Add `n_tokens`, `n_known` (those seen in training) and `base_score`, from exact counts of single tokens.

    `base_score` is the log10 probability under add-a-half smoothing: the yardstick for what longer n-grams gain.
    """
    with workspace(docs.sparkSession) as keep:
        frequent = broadcast_frequent_words(
            model.word_counts, octet_length("word") + 48, broadcast_bytes
        )

        def sum_frequent(batch: pa.RecordBatch) -> list:
            tokens = _append_end_tokens(_split_words(batch["text"]))
            rows = frequent.value.rows(tokens)
            logs = np.append(
                np.log10(frequent.value.table["count"].to_numpy() + 0.5), 0
            )
            is_rare = rows < 0
            rare = to_list_array(
                tokens.vocabulary.take(tokens.codes[is_rare]),
                lengths_to_offsets(is_rare)[tokens.bounds],
            )
            return [
                *batch.select(KEY_COLUMNS).columns,
                tokens.lengths,
                tokens.total(logs[rows]),
                rare,
            ]

        schema = (
            f"{KEY_SCHEMA}, n_tokens long, frequent_logs double, rare array<string>"
        )
        sums = map_slices(
            select_key_and_text(docs),
            sum_frequent,
            schema,
            slice_bytes=LARGE_SLICE_BYTES,
        )
        sums = materialize(sums.withColumn("row", monotonically_increasing_id()))
        rare_sums = (
            sums.select("row", explode("rare").alias("word"))
            .join(model.word_counts, "word", "left")
            .groupBy("row")
            .agg(
                expr("sum(log10(nvl(count, 0) + 0.5D)) as rare_logs"),
                expr("count_if(count is null) as unseen"),
            )
        )
        logs = col("frequent_logs") + zeroifnull("rare_logs")
        facts = sums.join(rare_sums, "row", "left").select(
            *KEY_COLUMNS,
            "n_tokens",
            expr("n_tokens - nvl(unseen, 0) as n_known"),
            (
                logs - col("n_tokens") * float(np.log10(model.smoothing.unigram_mass))
            ).alias("base_score"),
        )
        return join_on_document_key(docs, keep(facts.dropDuplicates(KEY_COLUMNS)))


def _score_by_shuffle(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Deal the texts into blocks of a slice's size; each asks the shards once for each of its distinct n-grams."""
    smoothing = model.smoothing
    shard_count = model.shard_count

    def ask(block: pa.Table) -> pa.Table:
        shards, keys = pack_by_shard(
            shard_count,
            _count_distinct_ngrams(block["text"].combine_chunks(), smoothing.order)[0],
        )
        return pa.table(
            {
                "asker": pa.repeat(block["asker"][0], len(shards)),
                "shard": shards,
                "keys": keys,
            }
        )

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        keys, levels = (
            pc.list_flatten(answers[name]).to_numpy() for name in ("keys", "levels")
        )
        order = np.argsort(keys)

        def levels_of(wanted: np.ndarray) -> np.ndarray:
            return levels[
                order[np.searchsorted(keys, wanted.view(np.int64), sorter=order)]
            ]

        scores = smoothing.log10_probabilities(
            block["text"].combine_chunks(), levels_of
        )
        return block.select(KEY_COLUMNS).append_column("score", pa.array(scores))

    with workspace(docs.sparkSession) as keep:
        blocks = (
            select_key_and_text(docs)
            .agg(zeroifnull(F.sum(octet_length("text"))))
            .first()[0]
            // LARGE_SLICE_BYTES
            + 1
        )
        texts = select_key_and_text(docs).withColumn(
            "asker", pmod(xxhash64(*KEY_COLUMNS), lit(blocks))
        )
        texts = materialize(texts.dropDuplicates(KEY_COLUMNS)).groupBy("asker")
        requests = texts.applyInArrow(ask, "asker long, shard long, keys array<long>")
        answers = materialize(probe_shards(model.shards, shard_count, requests))
        return keep(
            texts.cogroup(answers.groupBy("asker")).applyInArrow(
                score, f"{KEY_SCHEMA}, score double"
            )
        )


def _split_words(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts.of(pc.ascii_lower(texts))


def _append_end_tokens(words: TokenizedTexts) -> TokenizedTexts:
    """Close each text with the end token, spelt as a space because no word can be."""
    vocabulary = pa.concat_arrays(
        [words.vocabulary, pa.array([" "], words.vocabulary.type)]
    )
    codes = np.insert(words.codes, words.bounds[1:], len(vocabulary) - 1)
    return TokenizedTexts(vocabulary, codes, lengths_to_offsets(words.lengths + 1))


def _count_words(batch: pa.RecordBatch) -> list:
    tokens = _append_end_tokens(_split_words(batch["text"]))
    return [tokens.vocabulary, np.bincount(tokens.codes)]


def _hash_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Each token's place in its text, the opening boundary being 0, and per length the n-gram that ends there."""
    words = _split_words(texts)
    keys = [np.insert(words.hashes, np.repeat(words.bounds, 2)[1:-1], _BOUNDARY_HASH)]
    while len(keys) < order:
        keys.append(chain(np.roll(keys[-1], 1), keys[0]))
    return concat_ranges(np.zeros_like(words.lengths), words.lengths + 2), keys


def _count_distinct_ngrams(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray]:
    places, keys = _hash_ngrams(texts, order)
    return np.unique_counts(
        np.concatenate([keys[reach][places >= max(reach, 1)] for reach in range(order)])
    )


def _lookup_levels(
    levels_of: Callable[[np.ndarray], np.ndarray], keys: np.ndarray
) -> np.ndarray:
    encoded = pa.array(keys).dictionary_encode()
    return levels_of(encoded.dictionary.to_numpy())[encoded.indices.to_numpy()]
