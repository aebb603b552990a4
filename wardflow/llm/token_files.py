"""Store a tokenised corpus as Parquet files, so that a trainer can read only the tokens or metadata it needs.

`tokens/` has one file per shard, sorted by `doc_id`, with one row per document and its token ids in a list column. Row
groups and pages are small and indexed, so filters on `doc_id` or `offset` (the document's token offset in its shard)
skip the rest of a file. `manifest/` has one row per file and is written last, so it also acts as the commit marker.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from wardflow.llm.batches import lengths_to_offsets
from wardflow.llm.encoder import Encoder
from wardflow.llm.frames import broadcast_if_small, text_or_empty, workspace
from wardflow.llm.pieces import Batches
from wardflow.llm.vocabulary import resolve_tokenizer_path
from wardflow.session import ship_library

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_TOKEN_SCHEMA = "offset long, n_tokens long, token_ids array<int>"
_RESERVED_COLUMNS = ["shard", "offset", "n_tokens", "token_ids", "start"]


@dataclass(frozen=True)
class FileLayout:
    """Parquet encoding, compression and sizing options for the token files.

    For token ids, 'dictionary' `encoding` bit-packs them to the width the vocabulary needs, while 'delta' avoids
    reading a dictionary page first. All other integer columns are delta-encoded. Readers skip by row group and then by
    page. Pages are limited by `page_bytes` and `page_rows`; a document is never split across pages.
    """

    encoding: str = "dictionary"
    row_group_bytes: int = 16 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 128
    compression: str = "zstd"

    def __post_init__(self) -> None:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"Ids are stored by 'dictionary' or 'delta' encoding, not {self.encoding!r}"
            )

    def writer_options(self) -> dict[str, str | int | bool]:
        """Return the Spark Parquet writer options for this layout."""
        return {
            "compression": self.compression,
            "maxRecordsPerFile": 0,
            # Parquet v2 enables delta encoding for integer columns without a dictionary.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#token_ids.list.element": self.encoding
            == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # Document lengths vary too much for the writer to estimate when to next check the page size.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 8,
        }


@dataclass(frozen=True)
class TokenFiles:
    """Reader for the tokenised corpus stored at `path`."""

    spark: SparkSession
    path: str

    def manifest(self) -> DataFrame:
        """Read each file's name, `shard`, `doc_id` range, `n_documents`, `n_tokens` and global token offset `start`."""
        return self.spark.read.parquet(f"{self.path}/manifest")

    def documents(self) -> DataFrame:
        """Read every document's metadata, `token_ids`, `n_tokens` and global token offset `start`.

        Predicate pushdown and column pruning apply, so only the required pages and columns are read.
        """
        return self._located(
            self.spark.read.parquet(f"{self.path}/tokens"), self.manifest()
        )

    def token_range(self, start: int, stop: int) -> DataFrame:
        """Return the rows of `documents` that overlap the global token range [start, stop), sliced to that range."""
        overlaps = greatest("start", lit(start)) < least(
            expr("start + n_tokens"), lit(stop)
        )
        manifest = self.manifest().filter(overlaps)
        files = sorted(manifest.select("start", "shard", "longest", "file").collect())
        if not files:
            return self.documents().limit(0)
        first, last = files[0], files[-1]
        df = self.spark.read.parquet(
            *(f"{self.path}/tokens/{entry.file}" for entry in files)
        )
        df = df.filter(
            (col("shard") > first.shard)
            | (col("offset") > start - first.start - first.longest)
        )
        df = df.filter(
            (col("shard") < last.shard) | (col("offset") < stop - last.start)
        )
        slice_start = greatest("start", lit(start))
        slice_end = least(expr("start + n_tokens"), lit(stop))
        token_ids = F.slice(
            "token_ids",
            (slice_start - col("start") + 1).cast("int"),
            (slice_end - slice_start).cast("int"),
        )
        sliced_columns = {
            "token_ids": token_ids,
            "n_tokens": slice_end - slice_start,
            "start": slice_start,
        }
        return self._located(df, manifest).filter(overlaps).withColumns(sliced_columns)

    @staticmethod
    def _located(df: DataFrame, manifest: DataFrame) -> DataFrame:
        joined = df.join(broadcast_if_small(manifest.select("shard", "start")), "shard")
        return joined.withColumn("start", expr("start + offset")).drop(
            "shard", "offset"
        )


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str = DEFAULT_TOKENIZER,
    end_id: int | None = 0,
    layout: FileLayout = FileLayout(),
    shards: int | None = None,
) -> TokenFiles:
    """Tokenise each text with `tokenizer_file`, append `end_id`, and write the token ids to the new directory `path`.

    Texts are range-partitioned into `shards` sorted files (chosen by adaptive query execution if unset) and tokenised
    during the write. Other columns are stored as metadata, except that those with reserved names are replaced.

    A null or empty text yields only `end_id`. Null document ids sort last, ties are broken by text hash, and duplicate
    rows are kept. Each text stays in one row regardless of length. An empty input produces an empty corpus.
    """
    spark = docs.sparkSession
    sort_keys = [col("doc_id").asc_nulls_last(), xxhash64("text")]
    texts = docs.drop(*_RESERVED_COLUMNS).withColumn("text", text_or_empty())
    partitioned = (
        texts.repartitionByRange(shards, *sort_keys)
        if shards
        else texts.repartitionByRange(*sort_keys)
    )
    sorted_shards = partitioned.sortWithinPartitions(*sort_keys).withColumn(
        "shard", spark_partition_id()
    )
    with workspace(spark):
        _tokenize_shards(sorted_shards, tokenizer_file, end_id).write.options(
            **layout.writer_options()
        ).parquet(f"{path}/tokens")
        _build_manifest(spark.read.parquet(f"{path}/tokens")).write.parquet(
            f"{path}/manifest"
        )
    return TokenFiles(spark, path)


def _tokenize_shards(
    shards: DataFrame, tokenizer_file: str, end_id: int | None
) -> DataFrame:
    """Replace each text with its token ids, token count and token offset within the partition."""
    sc = shards.sparkSession.sparkContext
    encoder = sc.broadcast(Encoder(resolve_tokenizer_path(tokenizer_file)))
    packed = shards.select(struct(shards.drop("text")["*"]).alias("row"), "text")
    token_schema = StructType.fromDDL(_TOKEN_SCHEMA)

    def encode_shard(batches: Batches) -> Batches:
        batch_offset = 0
        for batch in batches:
            token_ids = encoder.value.encode(batch["text"], end_id)
            lengths = token_ids.value_lengths().cast(pa.int64())
            offsets = batch_offset + lengths_to_offsets(lengths.to_numpy())
            yield pa.record_batch(
                [batch["row"], offsets[:-1], lengths, token_ids],
                names=["row", *token_schema.names],
            )
            batch_offset = offsets[-1]
            pa.default_memory_pool().release_unused()

    ship_library(sc)
    return packed.mapInArrow(
        encode_shard, StructType([packed.schema["row"], *token_schema])
    ).select("row.*", *token_schema.names)


def _build_manifest(tokens_df: DataFrame) -> DataFrame:
    """Aggregate per-file statistics from the metadata columns. The unpartitioned window only has one row per file."""
    file_stats = tokens_df.groupBy(
        "shard", tokens_df.metadataColumn("_metadata")["file_name"].alias("file")
    ).agg(
        expr("min(doc_id) as first_doc_id"),
        expr("max(doc_id) as last_doc_id"),
        expr("count(*) as n_documents"),
        expr("sum(n_tokens) as n_tokens"),
        expr("max(n_tokens) as longest"),
    )
    return file_stats.withColumn(
        "start", F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    )
