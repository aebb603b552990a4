"""Corpus jobs. Each applies one operator, with production settings, to a full table of an extract."""

import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
)

from wardflow.llm import bpe, token_files
from wardflow.llm.additive_model import AdditiveModel
from wardflow.llm.batches import lengths_to_offsets, map_slices
from wardflow.llm.conversation_repair import repair_conversations
from wardflow.llm.decontamination import find_contamination
from wardflow.llm.fill_in_middle import InfillingConfig, round_trip
from wardflow.llm.frames import text_or_empty
from wardflow.llm.labelled import in_fold
from wardflow.llm.language_model import (
    score_texts,
    train_language_model,
    with_unigram_baseline,
)
from wardflow.llm.near_duplicates import group_near_duplicates
from wardflow.llm.neighbours import nearest_neighbours
from wardflow.llm.quality import quality_score, train_quality
from wardflow.llm.suffix_array import dedup_by_suffix_array
from wardflow.llm.suffix_tree import dedup_by_suffix_tree
from wardflow.llm.tables import read_corpus_table
from wardflow.llm.token_counts import DEFAULT_RANKS_FILE, count_tokens
from wardflow.llm.toxicity import toxicity_score, train_toxicity
from wardflow.sources.scratch import new_scratch_path

# Minimum scores for classifying a document as high quality or as toxic.
QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.5
# (number of folds, holdout fold) for each model. The holdout fold is excluded from training to allow evaluation.
QUALITY_HOLDOUT_FOLD = 4, 2
TOXICITY_HOLDOUT_FOLD = 5, 0
LANGUAGE_MODEL_HOLDOUT_FOLD = 5, 1


def sentence_token_counts(
    spark: SparkSession, data_dir: str, ranks_file: str = DEFAULT_RANKS_FILE
) -> DataFrame:
    """Count the tokens in each document, with a per-sentence breakdown."""
    return count_tokens(_read_texts(spark, data_dir), ranks_file=ranks_file).drop(
        "text"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per document, the number of words that overlap a benchmark passage and the number of items matched."""
    contamination_df = find_contamination(
        _read_texts(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        _sha256(
            array_join(sort_array(col("item_ids").cast("array<string>")), ",")
        ).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a toxicity classifier trained on the labels outside the holdout fold."""
    docs = _read_texts(spark, data_dir)
    is_holdout = in_fold(*TOXICITY_HOLDOUT_FOLD)
    model = train_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_holdout)
    )
    return _predict_holdout(docs, is_holdout, toxicity_score(model), TOXICITY_THRESHOLD)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with an n-gram model and a unigram baseline, both trained without the holdout fold."""
    docs = _read_texts(spark, data_dir).withColumn(
        "held_out", in_fold(*LANGUAGE_MODEL_HOLDOUT_FOLD)
    )
    model = train_language_model(docs.filter("not held_out"))
    train_tokens = lit(model.smoothing.tokens).cast("long").alias("train_tokens")
    scored_df = with_unigram_baseline(score_texts(docs, model), model)
    return scored_df.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> AdditiveModel:
    """Train the quality classifier on the labels outside the holdout fold."""
    labels_df = read_corpus_table(spark, data_dir, "labels").filter(
        ~in_fold(*QUALITY_HOLDOUT_FOLD)
    )
    return train_quality(_read_texts(spark, data_dir), labels_df)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality."""
    score = quality_score(train_quality_model(spark, data_dir))
    return _predict_holdout(
        _read_texts(spark, data_dir),
        in_fold(*QUALITY_HOLDOUT_FOLD),
        score,
        QUALITY_THRESHOLD,
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return group_near_duplicates(_read_texts(spark, data_dir)).drop("text")


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document, and report what was removed."""
    deduplicated_df = dedup_by_suffix_array(_read_texts(spark, data_dir))
    return deduplicated_df.select("doc_id", "n_words", "n_removed", "removed", "text")


def repeated_substring_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 50-word spans duplicated from an earlier one, and hash the remaining text."""
    normalized_text = trim(
        regexp_replace(text_or_empty(), r"[ \t-\r]{2,}|[\t-\r]", " ")
    )
    deduplicated_df = dedup_by_suffix_tree(_read_texts(spark, data_dir))
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", _sha256(normalized_text).alias("kept_sha256")
    )


def similar_embeddings(
    spark: SparkSession, data_dir: str, every: int = 50, k: int = 5
) -> DataFrame:
    """Search the full table for the `k` nearest neighbours of each embedding whose id is divisible by `every`."""
    return nearest_neighbours(
        read_corpus_table(spark, data_dir, "embeddings"), col("vec_id") % every == 0, k
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, file: str = bpe.DEFAULT_TOKENIZER
) -> DataFrame:
    """Encode and decode every document, returning digests for comparing runs or tokenizers."""
    return bpe.encode(_read_texts(spark, data_dir), file, decoded=True).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        _sha256(array_join(col("token_ids").cast("array<string>"), " ")).alias(
            "ids_sha256"
        ),
        _sha256(col("decoded")).alias("decoded_sha256"),
    )


def infilling_round_trip(
    spark: SparkSession, data_dir: str, seed: int = 7, keep_texts: bool = False
) -> DataFrame:
    """Apply the fill-in-the-middle transform to every document, returning digests of the output and restored text."""
    return round_trip(_read_texts(spark, data_dir), InfillingConfig(seed), keep_texts)


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's turns after the minimum-cost edits that make user and assistant alternate."""
    return repair_conversations(
        read_corpus_table(spark, data_dir, "conversations")
    ).turns


def token_file_checksums(
    spark: SparkSession,
    data_dir: str,
    tokens_dir: str | None = None,
    file: str = token_files.DEFAULT_TOKENIZER,
) -> DataFrame:
    """Write token ids to the new directory `tokens_dir`, read them back, and return per-document offsets and CRCs."""
    token_store = token_files.write_token_files(
        _read_texts(spark, data_dir), tokens_dir or new_scratch_path(spark), file
    )
    df = token_store.documents().select("doc_id", "start", "n_tokens", "token_ids")
    schema = f"{df.drop('token_ids').schema.toDDL()}, ids_crc32 long"
    # With a scalar UDF, Spark would also buffer a copy of each row's ids until its checksum is returned.
    return map_slices(
        df,
        lambda batch: [*batch.columns[:-1], _crc32_of_ids(batch["token_ids"])],
        schema,
        "token_ids",
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _predict_holdout(
    docs: DataFrame, is_holdout: Column, score: Column, threshold: float
) -> DataFrame:
    scored_df = docs.select(
        "doc_id", is_holdout.alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _sha256(text: Column) -> Column:
    return sha2(text, 256)


def _crc32_of_ids(id_lists: pa.ListArray) -> pa.Array:
    ids = id_lists.flatten().to_numpy().astype("<u4")
    offsets = lengths_to_offsets(id_lists.value_lengths().to_numpy()).tolist()
    return pa.array(
        [zlib.crc32(ids[start:end]) for start, end in pairwise(offsets)], pa.int64()
    )
