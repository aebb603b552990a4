"""A quality classifier: an additive model over language-independent statistics of the whole text."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import make_valid_utf8

from wardflow.llm.additive_model import AdditiveModel
from wardflow.llm.batches import to_list_array, make_sliced_udf
from wardflow.llm.frames import text_or_empty, workspace
from wardflow.llm.labelled import SAMPLE_SIZE, sample_labelled_docs
from wardflow.llm.words import TokenizedTexts, rolling_reduce

_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "stops_and_commas": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "line_ends": b"\n",
    "non_ascii": bytes(range(128, 256)),
}
FEATURE_NAMES = (
    *_BYTE_CLASSES,
    "words",
    "word_length",
    "short_words",
    "long_words",
    "letterless_words",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "repeated_phrases",
)
_PHRASE_WORDS = 4


def train_quality(
    docs: DataFrame, labels: DataFrame, sample_size: int = SAMPLE_SIZE
) -> AdditiveModel:
    """Train the classifier on up to `sample_size` documents labelled 0 or 1 in `labels` (doc_id, quality).

    Features are computed in Spark, so no text is collected to the driver. If the sample has no negative examples
    (label 0), the model scores every text as 1.
    """

    def extract_feature_vectors(texts: pa.Array) -> pa.Array:
        return to_list_array(
            extract_text_features(texts).ravel(),
            np.arange(len(texts) + 1) * len(FEATURE_NAMES),
        )

    with workspace(docs.sparkSession):
        sample = sample_labelled_docs(docs, labels, "quality", sample_size)
        training_data = sample.select(
            "doc_id",
            "label",
            make_sliced_udf(extract_feature_vectors, "array<double>", "text").alias(
                "features"
            ),
        ).toArrow()
    training_data = training_data.sort_by("doc_id")
    features = (
        pc.list_flatten(training_data["features"])
        .to_numpy()
        .reshape(-1, len(FEATURE_NAMES))
    )
    return AdditiveModel.fit(features, training_data["label"].to_numpy())


def quality_score(model: AdditiveModel) -> Column:
    """Return the probability, from 0 to 1, that `text` is high quality. All features of a null or empty text are 0."""
    text = make_valid_utf8(text_or_empty())
    return make_sliced_udf(
        lambda texts: pa.array(model.probability(extract_text_features(texts))),
        "double",
        text,
    )


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row per text in `FEATURE_NAMES` order. All features except the word count are per byte or per word."""
    text_bytes = texts.cast(pa.large_binary()).to_pylist()
    byte_counts = np.stack(
        [
            np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            for text in text_bytes
        ]
    )
    byte_lengths = np.maximum(byte_counts.sum(1), 1)
    byte_ratios = [
        byte_counts[:, list(byte_class)].sum(1) / byte_lengths
        for byte_class in _BYTE_CLASSES.values()
    ]

    tokens = TokenizedTexts.of(texts)
    word_lengths = pc.utf8_length(tokens.vocabulary).to_numpy()[tokens.codes]
    has_letter = pc.match_substring_regex(tokens.vocabulary, r"\pL").to_numpy(
        zero_copy_only=False
    )[tokens.codes]
    bigram_starts = tokens.run_starts(2)
    phrase_starts = tokens.run_starts(_PHRASE_WORDS)
    distinct_words, max_word_frequency = _count_distinct_and_max_frequency(
        tokens.owners, tokens.codes, len(texts)
    )
    phrase_hashes = rolling_reduce(tokens.hashes, _PHRASE_WORDS)[phrase_starts]
    distinct_phrases, _ = _count_distinct_and_max_frequency(
        tokens.owners[phrase_starts], phrase_hashes >> 32, len(texts)
    )
    word_stats = [
        tokens.total(word_lengths),
        tokens.total(word_lengths <= 3),
        tokens.total(word_lengths > 20),
        tokens.total(~has_letter),
        distinct_words,
        max_word_frequency,
        np.bincount(
            tokens.owners[bigram_starts],
            tokens.codes[bigram_starts] == tokens.codes[bigram_starts + 1],
            len(texts),
        ),
        np.maximum(tokens.lengths - _PHRASE_WORDS + 1, 0) - distinct_phrases,
    ]
    return np.column_stack(
        [
            *byte_ratios,
            tokens.lengths,
            *(values / np.maximum(tokens.lengths, 1) for values in word_stats),
        ]
    )


def _count_distinct_and_max_frequency(
    text_indices: np.ndarray, values: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's number of distinct 32-bit values and the frequency of its most common value."""
    packed_keys, counts = np.unique(
        text_indices << 32 | values.astype(np.int64), return_counts=True
    )
    max_frequency = np.zeros(num_texts, np.int64)
    np.maximum.at(max_frequency, packed_keys >> 32, counts)
    return np.bincount(packed_keys >> 32, minlength=num_texts), max_frequency
