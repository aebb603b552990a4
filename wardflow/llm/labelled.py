"""Fold assignment and size-limited training samples for the classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, make_valid_utf8, pmod, xxhash64

from wardflow.llm.frames import broadcast_if_small, text_or_empty
from wardflow.sources.scratch import materialize

# Default maximum number of labelled documents used to train a classifier.
SAMPLE_SIZE = 50_000


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC32 of `doc_id` as a string, modulo `num_folds`, equals `fold`. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sample_labelled_docs(
    docs: DataFrame, labels_df: DataFrame, label_column: str, sample_size: int
) -> DataFrame:
    """Return up to `sample_size` rows of (doc_id, label, text), sampled deterministically by a hash of the id.

    Null labels and null ids are dropped. Rows are deduplicated by id, keeping the maximum label and the minimum text.
    """
    valid_df = labels_df.select(
        "doc_id", (col(label_column).cast("int") > 0).cast("int").alias("label")
    ).dropna()
    valid_df = materialize(
        valid_df.groupBy("doc_id").agg(F.max("label").alias("label"))
    )
    sample_key = pmod(xxhash64("doc_id"), lit(2**52)) / 2**52
    # Pre-filter so that the final top-k task does not read `sample_size` rows from every partition.
    candidates_df = valid_df.filter(
        sample_key < 2 * sample_size / max(valid_df.count(), 1)
    )
    sampled_df = materialize(
        candidates_df.orderBy(sample_key, "doc_id").limit(sample_size)
    )
    texts_df = docs.select("doc_id", make_valid_utf8(text_or_empty()).alias("text"))
    return (
        texts_df.join(broadcast_if_small(sampled_df), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
    )
