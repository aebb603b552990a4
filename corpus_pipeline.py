"""Prepare raw documents for training: quality filtering, deduplication, decontamination and tokenization.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the extract containing the labels and the benchmark. Every
stage except the last preserves the input columns. Null text is treated as empty, null ids sort last, and empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, struct, when

from wardflow.llm import bpe
from wardflow.llm.decontamination import drop_contaminated
from wardflow.llm.jobs import QUALITY_THRESHOLD, train_quality_model
from wardflow.llm.near_duplicates import drop_near_duplicates
from wardflow.llm.quality import quality_score
from wardflow.llm.suffix_array import dedup_by_suffix_array
from wardflow.llm.tables import read_corpus_table
from wardflow.sources.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the extract's labels. Keep all rows if there are no labels.

    The score depends only on a row's full text, so duplicates are kept or dropped together. Columns are unchanged.
    """
    return docs.filter(
        quality_score(train_quality_model(spark, sf_dir)) >= QUALITY_THRESHOLD
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Documents with no words are always kept.

    Texts are compared without truncation. Exact duplicates collapse to one row, and ties on id are broken by the
    smallest xxhash64 of the text. All columns pass through unchanged, regardless of name.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document, update `n_chars`, and drop documents that lose all their words.

    Texts are searched without truncation. Rows with the same id, including exact duplicates, are not deduplicated
    against each other. Only `text` and `n_chars` change; other columns pass through regardless of name.
    """
    deduped = dedup_by_suffix_array(
        docs.select("doc_id", "text", struct(docs.drop("text")["*"]).alias("others"))
    )
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = when(col("n_removed") > 0, length).otherwise(col("others.n_chars"))
        deduped = deduped.withColumn(
            "others", col("others").withField("n_chars", n_chars)
        )
    return (
        deduped.filter("n_removed = 0 or n_removed < n_words")
        .select("others.*", "text")
        .to(docs.schema.toNullable())
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the extract's benchmark anywhere in their full text.

    Duplicate rows are kept or dropped together. All columns pass through unchanged, regardless of name.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids`, `n_tokens` (the token count) and `decoded` (the ids decoded back to text).

    Texts are not truncated, and duplicate rows are all encoded. Existing columns with these names are overwritten.
    """
    return (
        bpe.encode(docs, decoded=True)
        .drop("text")
        .withColumn("n_tokens", size("token_ids").cast("long"))
    )


STAGES = [
    ("quality", keep_good_documents),
    ("near_dedup", keep_one_of_each_class),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the extract's documents, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
