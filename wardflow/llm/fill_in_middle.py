"""Fill-in-the-middle (FIM): move a span of each text to its end so that a left-to-right model learns infilling.

Texts are assembled with a secondary sort. Each is split into chunks of a few units, which are keyed by document and
output position, partitioned by document and sorted within partitions. A single pass over that stream produces the
output or just its digest. Re-sorting the same partitions by section, as marked by the sentinels, restores the input.
"""

import re
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    greatest,
    isnull,
    least,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    spark_partition_id,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from wardflow.llm.frames import text_or_empty
from wardflow.llm.pieces import (
    Batches,
    assemble_texts,
    get_digest_schema,
    digest_batches,
)
from wardflow.session import ship_library

# Regex for each unit a text can be split into. Each pattern's matches cover the whole text.
UNIT_PATTERNS = {
    "line": r"[^\n]*\n|[^\n]+",
    "word": r"\S*\s|\S+",
    "character": r"(?s).",
}

_METADATA_COLUMNS = ["n", "form", "prefix_chars", "middle_chars"]
_DOCUMENT_KEY = ["version", "id"]


@dataclass(frozen=True)
class InfillingConfig:
    """Configuration for the FIM transform.

    `percent` of the texts are transformed, and `spm_percent` of those start with the suffix. All sampling is derived
    from the SHA-256 of `<seed>:<doc_id>`, so reruns are deterministic. `sentinels` mark the start of the prefix, middle
    and suffix. `chunk_units` is the number of units per sorted chunk and does not affect results.
    """

    seed: int = 7
    percent: int = 100
    spm_percent: int = 50
    unit: str = "line"
    sentinels: tuple[str, str, str] = ("<P>", "<M>", "<S>")
    chunk_units: int = 64

    def __post_init__(self) -> None:
        if self.unit not in UNIT_PATTERNS or self.chunk_units < 1:
            raise ValueError(
                f"A chunk is one or more of a unit in {list(UNIT_PATTERNS)}"
            )
        # Overlapping sentinels could form a spurious match at the boundary between the text and another sentinel.
        suffixes = [
            sentinel[start:]
            for sentinel in self.sentinels
            for start in range(len(sentinel))
        ]
        overlaps = sum(
            suffix.startswith(sentinel) or sentinel.startswith(suffix)
            for suffix in suffixes
            for sentinel in self.sentinels
        )
        if overlaps != 3 or not all(self.sentinels):
            raise ValueError(
                "Three sentinels are needed, none of which overlaps itself or another"
            )


def fill_in_middle(
    docs: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Replace the `text` column with its FIM-transformed `output`.

    Also adds `output_sha256`, the unit count `n`, `form`, and the prefix and middle lengths in code points,
    `prefix_chars` and `middle_chars`. Form 'psm' is ordered prefix, suffix, middle, each preceded by its sentinel;
    'spm' starts with the suffix. A text is 'plain' (unchanged, with null lengths) if it is not sampled, is empty or
    null, or already contains a sentinel.

    A null id is hashed as an empty string. Rows with the same id get the same random values. All rows are returned,
    including duplicates.
    """
    return _select_result_columns(
        assemble_texts(_build_output_stream(docs, config), "output", keep_text=True)
    )


def restore_texts(
    df: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Replace the `output` column with `restored`, the original text reconstructed from only `output` and `form`.

    Also adds `restored_sha256`. A null output is treated as empty, and a null form as 'plain'.
    """
    sentinel_pattern = "|".join(map(re.escape, config.sentinels))
    pieces = split(
        coalesce("output", lit("")), f"(?={sentinel_pattern})|(?<={sentinel_pattern})"
    )
    pieces_df = df.select(
        *_document_key_columns("output", "form"),
        "form",
        _pack_row(df.drop("output")),
        pieces.alias("pieces"),
    )
    return _select_result_columns(
        _restore_stream(
            _explode_pieces(pieces_df), config, keep_output=False, keep_restored=True
        ).drop("output_sha256")
    )


def round_trip(
    docs: DataFrame,
    config: InfillingConfig = InfillingConfig(),
    keep_texts: bool = False,
) -> DataFrame:
    """Apply `fill_in_middle` then `restore_texts` in one shuffle. Builds only the two digests unless `keep_texts`."""
    return _select_result_columns(
        _restore_stream(
            _build_output_stream(docs, config), config, keep_texts, keep_texts
        )
    )


def _build_output_stream(docs: DataFrame, config: InfillingConfig) -> DataFrame:
    def build_chunks(start: Column, end: Column) -> Column:
        def build_chunk(offset: Column) -> Column:
            return array_join(
                F.slice(
                    "units", offset + 1, least(lit(config.chunk_units), end - offset)
                ),
                "",
            )

        return transform(sequence(start, end, lit(config.chunk_units)), build_chunk)

    def count_chars(section: str) -> Column:
        total = aggregate(
            section, lit(0).cast("long"), lambda acc, chunk: acc + length(chunk)
        )
        return when(col("form") != "plain", total)

    offsets = [
        lit(0),
        least("cut", "other_cut"),
        greatest("cut", "other_cut"),
        size("units"),
    ]
    sections = {
        name: build_chunks(*offsets[i : i + 2])
        for i, name in enumerate(["prefix", "middle", "suffix"])
    }
    prefix, middle, suffix = map(array_prepend, sections, config.sentinels)
    pieces = (
        when(col("form") == "psm", concat(prefix, suffix, middle))
        .when(col("form") == "spm", concat(suffix, prefix, middle))
        .otherwise(concat(*sections))
    )
    pieces_df = (
        _sample_split_points(docs, config)
        .withColumns(sections)
        .withColumns(
            {
                "prefix_chars": count_chars("prefix"),
                "middle_chars": count_chars("middle"),
            }
        )
        .select(
            *_DOCUMENT_KEY,
            "form",
            struct("row.*", *_METADATA_COLUMNS).alias("row"),
            pieces.alias("pieces"),
        )
    )
    # Salt the key with the source partition id: this reduces skew from duplicate rows and is stable on task retry.
    partitioned_df = (
        _explode_pieces(pieces_df)
        .withColumn("lane", F.hash("version", spark_partition_id()))
        .repartition("lane")
    )
    return partitioned_df.sortWithinPartitions(*_DOCUMENT_KEY, "position").drop("lane")


def _sample_split_points(docs: DataFrame, config: InfillingConfig) -> DataFrame:
    """Split each text into `units`, add their count `n`, and sample its `form` and two split points."""
    digest = sha2(
        concat_ws("", lit(f"{config.seed}:"), col("doc_id").cast("string")), 256
    )
    texts_df = docs.select(
        *_document_key_columns("text"),
        _pack_row(docs.drop("text", *_METADATA_COLUMNS)),
        text_or_empty().alias("text"),
        regexp_extract_all(text_or_empty(), lit(UNIT_PATTERNS[config.unit]), 0).alias(
            "units"
        ),
        digest.alias("digest"),
    )
    random_values = [
        conv(substring("digest", 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)
    ]
    is_plain = (col("text") == "") | (random_values[2] % 100 >= config.percent)
    for sentinel in config.sentinels:
        is_plain |= col("text").contains(sentinel)
    return texts_df.withColumns(
        {
            "n": size("units").cast("long"),
            "form": when(is_plain, "plain")
            .when(random_values[3] % 100 < config.spm_percent, "spm")
            .otherwise("psm"),
            "cut": (random_values[0] % (size("units") + 1)).cast("int"),
            "other_cut": (random_values[1] % (size("units") + 1)).cast("int"),
        }
    )


def _explode_pieces(df: DataFrame) -> DataFrame:
    """Explode to one row per piece plus a terminator row. Only the terminator carries the input columns."""
    pieces = posexplode(array_append("pieces", lit(None).cast("string"))).alias(
        "position", "piece"
    )
    return df.select(*_DOCUMENT_KEY, "form", "row", pieces).withColumn(
        "row", when(isnull("piece"), col("row"))
    )


def _restore_stream(
    pieces_df: DataFrame,
    config: InfillingConfig,
    keep_output: bool,
    keep_restored: bool,
) -> DataFrame:
    """Hash the outputs while labelling sections by sentinel, then sort back into source order and hash again."""
    sentinels = pa.array(config.sentinels)

    def label_sections(batches: Batches) -> Batches:
        section = 0
        for batch in digest_batches(batches, "output", keep_output):
            sentinel_indices = pc.index_in(batch["piece"], sentinels).to_pylist()
            sections = []
            for form, is_terminator, sentinel_index in zip(
                batch["form"].to_pylist(),
                batch["piece"].is_null().to_pylist(),
                sentinel_indices,
            ):
                if is_terminator:
                    sections.append(len(sentinels))
                    section = 0
                elif sentinel_index is not None and form in ("psm", "spm"):
                    sections.append(None)
                    section = sentinel_index
                else:
                    sections.append(section)
            yield batch.append_column("section", pa.array(sections, pa.int32()))

    ship_library(pieces_df.sparkSession.sparkContext)
    schema = get_digest_schema(pieces_df, "output", keep_output).add(
        "section", "integer"
    )
    labelled_df = pieces_df.mapInArrow(label_sections, schema)
    # Replace sentinels with empty strings so that an output made up only of sentinels still has a piece.
    stripped_df = labelled_df.withColumn(
        "piece", when(isnull("section"), "").otherwise(col("piece"))
    )
    sorted_df = stripped_df.sortWithinPartitions(
        *_DOCUMENT_KEY, "section", "position"
    ).drop("section")
    return assemble_texts(sorted_df, "restored", keep_restored)


def _document_key_columns(*content_columns: str) -> list[Column]:
    """Return the key columns: a content hash that distinguishes rows with the same id, and the id itself."""
    return [
        xxhash64("doc_id", *content_columns).alias("version"),
        col("doc_id").alias("id"),
    ]


def _pack_row(df: DataFrame) -> Column:
    return struct(df["*"]).alias("row")


def _select_result_columns(assembled_df: DataFrame) -> DataFrame:
    """Select the input columns, followed by the columns added while processing the stream."""
    added_columns = [
        name
        for name in assembled_df.columns
        if name not in (*_DOCUMENT_KEY, "form", "row")
    ]
    return assembled_df.withColumn("row", col("row").dropFields(*added_columns)).select(
        "row.*", *added_columns
    )
