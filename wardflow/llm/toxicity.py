"""Compression-based toxicity scoring: a text is toxic if a toxic dictionary compresses it better than a non-toxic one.

A toxic word saves only a few bytes per window, so two measures reduce noise. First, compression is word-based: each
word is encoded as a fixed-width hash, so "moron" in a dictionary cannot match part of "oxymoron". Second, the two
zstandard dictionaries end with the same common words and differ only in the discriminative words of their class.
"""

import string
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    least,
    log,
    make_valid_utf8,
    posexplode,
    zeroifnull,
)

from wardflow.llm.additive_model import sigmoid
from wardflow.llm.batches import LARGE_SLICE_BYTES, map_slices, make_sliced_udf
from wardflow.llm.frames import broadcast_if_small, text_or_empty, workspace
from wardflow.llm.labelled import SAMPLE_SIZE, sample_labelled_docs
from wardflow.llm.probminhash import compute_signature
from wardflow.llm.words import TokenizedTexts, shingle_hashes
from wardflow.sources.scratch import materialize

WINDOW_WORDS = 32
# Default dictionary capacity for class-specific words and for words common to both classes.
DISCRIMINATIVE_WORDS = 4096
COMMON_WORDS = 512
# Minimum ratio of a discriminative word's frequency in its own class to its frequency in the other class.
MIN_LIFT = 8
# Candidate thresholds for the bytes saved per window. Calibration selects one of them.
THRESHOLDS = (1, 2, 3, 4, 6, 9, 13)

# Weights are fixed-point integers, so sums do not depend on the order of addition. This value represents 1.
_WEIGHT_SCALE = 1 << 30
# Number of shingles sampled per text to estimate its near-duplicate count.
_PROBES = 32
_PUNCTUATION = string.punctuation + "«»“”„‘’¿¡…–—"
# Zstandard stores a window uncompressed unless compression saves enough. This padding ensures that it does.
_PADDING = bytes(64)


@dataclass(frozen=True)
class Dictionaries:
    """Raw contents of the toxic and non-toxic compression dictionaries."""

    toxic: bytes
    ordinary: bytes

    def savings(self, texts: pa.Array) -> np.ndarray:
        """Return each text's window count and, for each of `THRESHOLDS`, the bytes saved in windows that meet it."""
        compress_toxic, compress_ordinary = (
            _build_compressor(content).compress
            for content in (self.toxic, self.ordinary)
        )
        words = _normalize_words(texts)
        result = np.zeros((len(texts), 1 + len(THRESHOLDS)))
        for row, (start, end) in enumerate(pairwise(words.bounds)):
            encoded, window_bytes = (
                words.hashes[start:end].tobytes(),
                WINDOW_WORDS * words.hashes.itemsize,
            )
            windows = (
                encoded[offset : offset + window_bytes] + _PADDING
                for offset in range(0, len(encoded), window_bytes)
            )
            bytes_saved = np.array(
                [
                    len(compress_ordinary(window)) - len(compress_toxic(window))
                    for window in windows
                ]
            )
            result[row] = len(bytes_saved), *(
                np.less_equal.outer(THRESHOLDS, bytes_saved) @ bytes_saved
            )
        return result


@dataclass(frozen=True)
class ToxicityModel:
    """Compression dictionaries, per-window savings threshold in bytes, and logistic regression coefficients."""

    dictionaries: Dictionaries
    threshold: int
    weights: np.ndarray

    def probability(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return sigmoid(
            _build_features(self.dictionaries.savings(texts), self.threshold)
            @ self.weights
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = SAMPLE_SIZE,
    favoured_words: int = DISCRIMINATIVE_WORDS,
    common_words: int = COMMON_WORDS,
) -> ToxicityModel:
    """Train a toxicity model on up to `sample_size` documents labelled 0 or 1 in `labels` (doc_id, toxic).

    Each dictionary holds up to `favoured_words` of its class's most discriminative words and up to `common_words` words
    shared by both classes, at eight bytes each. The texts stay in Spark; only the dictionaries and a few numbers per
    document are collected to the driver. If there are no toxic training documents, every score is 0.
    """
    with workspace(docs.sparkSession):
        sample = _add_duplicate_weights(
            materialize(sample_labelled_docs(docs, labels, "toxic", sample_size))
        )
        dictionaries = _train_dictionaries(sample, favoured_words, common_words)
        savings_col = make_sliced_udf(
            lambda texts: pa.array(list(dictionaries.savings(texts))),
            "array<double>",
            "text",
        )
        rows = (
            sample.select("doc_id", "label", "weight", savings_col.alias("savings"))
            .toArrow()
            .sort_by("doc_id")
        )
    savings = (
        pc.list_flatten(rows["savings"]).to_numpy().reshape(-1, 1 + len(THRESHOLDS))
    )
    labels_and_weights = (
        rows["label"].to_numpy(),
        rows["weight"].to_numpy() / _WEIGHT_SCALE,
    )
    fits = {
        threshold: _fit_logistic_regression(
            _build_features(savings, threshold), *labels_and_weights
        )
        for threshold in THRESHOLDS
    }
    best_threshold = min(fits, key=lambda threshold: fits[threshold][0])
    return ToxicityModel(dictionaries, best_threshold, fits[best_threshold][1])


def toxicity_score(model: ToxicityModel) -> Column:
    """Return the probability (0 to 1) that `text` is toxic. Null or empty text is scored as having zero savings."""
    return make_sliced_udf(
        lambda texts: pa.array(model.probability(texts)),
        "double",
        make_valid_utf8(text_or_empty()),
    )


def _normalize_words(texts: pa.Array) -> TokenizedTexts:
    words = TokenizedTexts.of(texts)
    return replace(
        words, vocabulary=pc.utf8_trim(pc.utf8_lower(words.vocabulary), _PUNCTUATION)
    )


def _add_duplicate_weights(sample: DataFrame) -> DataFrame:
    """Add a `weight` that discounts near-duplicates, so a repeated toxic text does not make all its words look toxic.

    A text counts as one of n duplicates, weighted 1/n, if over three quarters of its shingles each occur in n texts with
    the same label. Texts that share only a footer or a passage keep their full weight, and no text is dropped.
    """

    def sample_shingles(texts: pa.Array) -> pa.Array:
        signatures = (
            compute_signature(np.unique_counts(shingles), _PROBES)
            for shingles in shingle_hashes(TokenizedTexts.of(texts), 3)
        )
        return pa.array([signature.view(np.int64) for signature in signatures])

    probes = posexplode(make_sliced_udf(sample_shingles, "array<long>", "text")).alias(
        "probe", "shingle"
    )
    weights = (
        sample.select("doc_id", "label", probes)
        .withColumn(
            "holders",
            F.count("*").over(Window.partitionBy("shingle", "probe", "label")),
        )
        .groupBy("doc_id")
        .agg(
            expr(
                f"{_WEIGHT_SCALE} div sort_array(collect_list(holders))[{_PROBES // 4 - 1}] as weight"
            )
        )
    )
    return sample.join(broadcast_if_small(materialize(weights)), "doc_id")


def _train_dictionaries(
    sample: DataFrame, favoured_words: int, common_words: int
) -> Dictionaries:
    counts = map_slices(
        sample,
        _weighted_document_frequencies,
        "code long, toxic long, ordinary long",
        slice_bytes=LARGE_SLICE_BYTES,
    )
    totals = (
        (F.sum(class_name) / _WEIGHT_SCALE).alias(class_name)
        for class_name in ("toxic", "ordinary")
    )
    counts = materialize(counts.groupBy("code").agg(*totals))
    total_count = col("toxic") + col("ordinary")
    toxic_prior, num_tested = counts.agg(
        (F.sum("toxic") + 1) / (F.sum(total_count) + 2), count_if(total_count > 2)
    ).first()

    def encode_top_words(words: DataFrame, score: Column, capacity: int) -> bytes:
        # Put the top-scoring words last, where matches are cheapest. Padding aligns the offsets of both dictionaries.
        codes = (
            words.orderBy(score.desc(), "code")
            .limit(capacity)
            .toArrow()["code"]
            .to_numpy()
        )
        return codes[::-1].tobytes().rjust(capacity * codes.itemsize, b"\xff")

    def encode_discriminative_words(
        class_name: str, other_class: str, prior: float
    ) -> bytes:
        counts_and_priors = [(col(class_name), prior), (col(other_class), 1 - prior)]
        log_likelihood_ratio = sum(
            zeroifnull(count * log(count / total_count / expected))
            for count, expected in counts_and_priors
        )
        # Correct for multiple testing, so the number of false positives stays about the same at any sample size.
        is_significant = log_likelihood_ratio > max(np.log(max(num_tested, 1) / 12), 3)
        meets_min_lift = col(class_name) / prior >= MIN_LIFT * col(other_class) / (
            1 - prior
        )
        return encode_top_words(
            counts.filter(is_significant & meets_min_lift),
            log_likelihood_ratio,
            favoured_words,
        )

    common = encode_top_words(counts, least("toxic", "ordinary"), common_words)
    prior = toxic_prior or 0.5
    toxic = encode_discriminative_words("toxic", "ordinary", prior)
    ordinary = encode_discriminative_words("ordinary", "toxic", 1 - prior)
    codes = np.frombuffer(common, np.int64)
    common = codes[~np.isin(codes, np.frombuffer(toxic + ordinary, np.int64))].tobytes()
    return Dictionaries(toxic + common, ordinary + common)


def _weighted_document_frequencies(batch: pa.RecordBatch) -> list[np.ndarray]:
    """Return each word's hash and its weighted document frequencies in the batch's toxic and non-toxic texts."""
    words = _normalize_words(batch["text"])
    codes, word_indices = np.unique(words.hashes, return_inverse=True)
    doc_word_pairs = np.unique_counts(words.owners << 32 | word_indices).values
    is_toxic, weights = (
        batch[name].to_numpy()[doc_word_pairs >> 32] for name in ("label", "weight")
    )
    frequencies = (
        np.bincount(doc_word_pairs & 0xFFFFFFFF, weights * class_mask, len(codes))
        for class_mask in (is_toxic, 1 - is_toxic)
    )
    return [codes.view(np.int64), *(total.astype(np.int64) for total in frequencies)]


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    bits = max(len(content).bit_length() + 1, 17)
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=6,
        window_log=bits,
        hash_log=bits,
        chain_log=16,
        search_log=4,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _build_features(savings: np.ndarray, threshold: int) -> np.ndarray:
    """Build the feature matrix: intercept, log bytes saved, and log window count (0 if nothing was saved)."""
    num_windows = savings[:, 0]
    bytes_saved = savings[:, 1 + THRESHOLDS.index(threshold)]
    return np.column_stack(
        [
            np.ones(len(savings)),
            np.log1p(bytes_saved),
            (bytes_saved > 0) * np.log1p(num_windows),
        ]
    )


def _fit_logistic_regression(
    features: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    l2_penalty: float = 0.1,
) -> tuple[float, np.ndarray]:
    """Fit a weighted, L2-regularized logistic regression by Newton's method and return the loss and coefficients."""
    coefficients = np.zeros(features.shape[1])
    if not labels.any():
        return 0.0, np.array([-np.inf, *coefficients[1:]])
    for _ in range(25):
        probs = sigmoid(features @ coefficients)
        hessian = features.T * (
            sample_weights * probs * (1 - probs)
        ) @ features + l2_penalty * np.eye(len(coefficients))
        coefficients += np.linalg.solve(
            hessian,
            features.T @ (sample_weights * (labels - probs))
            - l2_penalty * coefficients,
        )
    return (
        sample_weights @ np.logaddexp(0, (1 - 2 * labels) * (features @ coefficients)),
        coefficients,
    )
