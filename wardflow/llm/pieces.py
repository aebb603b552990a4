"""Represent texts as sorted streams of chunks, so that a text of any length can be hashed in constant memory.

A stream has the columns `position` and `piece` (the chunk), and is sorted within partitions so that each text's chunks
are contiguous. Every text has at least one chunk, followed by a terminator row whose `piece` is null and whose other
columns identify the text. Duplicates of a text may be interleaved: consecutive chunks with the same position are
counted once, and every terminator row receives the result.
"""

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from wardflow.session import ship_library

Batches = Iterator[pa.RecordBatch]


def assemble_texts(
    stream: DataFrame, text_column: str, keep_text: bool = False
) -> DataFrame:
    """Return the terminator rows with each text's `<text_column>_sha256` and, if `keep_text`, the text in `text_column`."""

    def assemble_partition(batches: Batches) -> Batches:
        return (
            batch.filter(batch["piece"].is_null())
            for batch in digest_batches(batches, text_column, keep_text)
        )

    ship_library(stream.sparkSession.sparkContext)
    return stream.mapInArrow(
        assemble_partition, get_digest_schema(stream, text_column, keep_text)
    ).drop("position", "piece")


def digest_batches(batches: Batches, text_column: str, keep_text: bool) -> Batches:
    """Yield a stream partition's batches with the `assemble_texts` columns appended and populated on terminator rows."""
    hasher = hashlib.sha256()
    chunks = []
    previous_position = None
    for batch in batches:
        digests = [None] * len(batch)
        texts = [None] * len(batch)
        batch_chunks = batch["piece"].cast(pa.binary()).to_numpy(zero_copy_only=False)
        for row_index, (position, chunk) in enumerate(
            zip(batch["position"].to_numpy().tolist(), batch_chunks, strict=True)
        ):
            if chunk is None:
                digests[row_index], texts[row_index], previous_position = (
                    hasher.hexdigest(),
                    b"".join(chunks),
                    None,
                )
            elif position != previous_position:
                if previous_position is None:
                    hasher, chunks = hashlib.sha256(), []
                hasher.update(chunk)
                if keep_text:
                    chunks.append(chunk)
                previous_position = position
        batch = batch.append_column(
            f"{text_column}_sha256", pa.array(digests, pa.string())
        )
        yield (
            batch.append_column(text_column, pa.array(texts, pa.string()))
            if keep_text
            else batch
        )
        pa.default_memory_pool().release_unused()


def get_digest_schema(
    stream: DataFrame, text_column: str, keep_text: bool
) -> StructType:
    """Return the output schema of `digest_batches`."""
    schema = StructType(list(stream.schema)).add(f"{text_column}_sha256", "string")
    return schema.add(text_column, "string") if keep_text else schema
