"""Detect benchmark contamination in a corpus with a prefix-filtered set join, using only built-in functions.

Each window of a benchmark item is represented as a set of (shingle, offset) pairs. It matches a document that
contains all of those shingles at the same relative offsets. With shingles ordered by ascending corpus frequency,
matching all n requires a prefix of length n - n + 1 = 1, so only each window's rarest shingle is joined.
Candidates that pass the position and length filters are then verified against the remaining shingles.

Shingles are compared as text, not as hashes. The corpus is tokenised once, and only its matches are shuffled.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    split,
    translate,
    zeroifnull,
)

from wardflow.llm.frames import (
    KEY_COLUMNS,
    join_on_document_key,
    broadcast_if_small,
    select_key_and_text,
    text_or_empty,
    workspace,
)
from wardflow.operators.keyed import earliest_per_key, lookup_join
from wardflow.sources.scratch import materialize

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
# Broadcast the benchmark shingles if their hash table fits in this size; otherwise use a shuffle join.
BROADCAST_BYTES = 64 << 20
_BYTES_PER_ENTRY = 80

# All ASCII characters except digits and lowercase letters.
_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Add `n_words`, `hit_words` (sorted zero-based positions) and `item_ids` (sorted) to each document.

    `benchmark` has `item_id` and `text`. Words are runs of letters, digits and non-ASCII characters, with A-Z
    lowercased. A window is `window_words` consecutive words of an item, or the whole of a shorter non-empty item. A
    word is a hit if it lies within a matched window. Duplicate items count once; items with a null id produce hits
    but are omitted from `item_ids`. Both arrays are empty for an uncontaminated document.
    """
    with workspace(docs.sparkSession) as persist:
        windows, postings, occurrences = _find_window_matches(
            docs, benchmark, window_words
        )
        occurrences = materialize(occurrences)
        hit_positions = occurrences.selectExpr(
            *KEY_COLUMNS, "explode(sequence(start, start + length - 1)) as word"
        )
        matched_items = (
            occurrences.select(*KEY_COLUMNS, "window")
            .distinct()
            .join(windows.select("window", "item_ids"), "window")
        )
        doc_stats = persist(
            postings.filter("position = 0")
            .select(*KEY_COLUMNS, "n_words")
            .distinct()
            .join(_collect_sorted_sets(hit_positions, "hit_words"), KEY_COLUMNS, "left")
            .join(
                _collect_sorted_sets(
                    matched_items.select(*KEY_COLUMNS, explode("item_ids")), "item_ids"
                ),
                KEY_COLUMNS,
                "left",
            )
        )
    defaults = {
        "n_words": lit(0).cast("long"),
        "hit_words": array(),
        "item_ids": array(),
    }
    return join_on_document_key(docs, doc_stats).withColumns(
        {name: coalesce(name, value) for name, value in defaults.items()}
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the documents that `find_contamination` would flag and return the rest unchanged."""
    with workspace(docs.sparkSession) as persist:
        _, _, occurrences = _find_window_matches(docs, benchmark, window_words)
        contaminated_keys = persist(occurrences.select(*KEY_COLUMNS).distinct())
    return join_on_document_key(
        docs, broadcast_if_small(contaminated_keys), "left_anti"
    )


def _find_window_matches(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the distinct windows, the corpus postings, and all window occurrences (key, window, start, length)."""
    windows = materialize(_distinct_windows(benchmark, window_words))
    exploded = windows.withColumn(
        "size", least("length", lit(SHINGLE_WORDS))
    ).selectExpr(
        "window",
        "length",
        "size",
        "posexplode(transform(sequence(1, length - size + 1), i -> array_join(slice(words, i, size), ' ')))"
        " as (offset, spelling)",
    )
    shingles = materialize(
        exploded.select("spelling", "size")
        .distinct()
        .withColumn("shingle", _unique_row_id())
    )
    window_shingles = lookup_join(exploded, shingles.drop("size"), "spelling", "inner")
    window_shingles = materialize(
        window_shingles.selectExpr(
            "window", "length", "length - size + 1 as required", "offset", "shingle"
        )
    )
    postings = materialize(_build_postings(docs, shingles))
    matches = postings.filter("shingle is not null")
    return (
        windows,
        postings,
        _verified(_find_candidates(matches, window_shingles), matches, window_shingles),
    )


def _distinct_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Deduplicate windows and collect their item ids, so a template shared by many items is searched only once."""
    items = benchmark.select(
        "item_id", _split_words(text_or_empty()).alias("words")
    ).filter("size(words) > 0")
    starts_expr = f"sequence(1, greatest(size(words) - {window_words} + 1, 1))"
    return (
        items.selectExpr(
            "item_id",
            f"explode(transform({starts_expr}, i -> slice(words, i, {window_words}))) as words",
        )
        .groupBy("words")
        .agg(collect_set("item_id").alias("item_ids"))
        .withColumns({"window": _unique_row_id(), "length": F.size("words")})
    )


def _build_postings(docs: DataFrame, shingles: DataFrame) -> DataFrame:
    """Return the corpus positions of benchmark shingles. Position 0 is always included to carry `n_words`."""
    table_bytes = zeroifnull(F.sum(octet_length("spelling") + _BYTES_PER_ENTRY))
    sizes, can_broadcast = shingles.agg(
        collect_set("size"), table_bytes <= BROADCAST_BYTES
    ).first()
    field_names = [f"word_{offset}" for offset in range(SHINGLE_WORDS)]
    shifted = [
        F.slice("words", offset + 1, F.size("words")).alias(name)
        for offset, name in enumerate(field_names)
    ]
    # A shingle that extends past the end of the text is null and never matches.
    shingle_exprs = [
        " || ' ' || ".join(f"run.{name}" for name in field_names[:size])
        for size in sizes or [1]
    ]
    shingle_lookup = shingles.select("spelling", "shingle")
    return (
        select_key_and_text(docs)
        .select(*KEY_COLUMNS, _split_words(col("text")).alias("words"))
        .select(
            *KEY_COLUMNS,
            F.size("words").cast("long").alias("n_words"),
            arrays_zip(*shifted).alias("runs"),
        )
        # An inner explode would make Spark infer a filter that tokenises every text again.
        .selectExpr(
            *KEY_COLUMNS, "n_words", "posexplode_outer(runs) as (position, run)"
        )
        .selectExpr(
            *KEY_COLUMNS,
            "n_words",
            "position",
            f"stack({len(shingle_exprs)}, {', '.join(shingle_exprs)}) as spelling",
        )
        .join(
            broadcast(shingle_lookup) if can_broadcast else shingle_lookup,
            "spelling",
            "left",
        )
        .filter("shingle is not null or position = 0")
        .drop("spelling")
    )


def _find_candidates(matches: DataFrame, window_shingles: DataFrame) -> DataFrame:
    """Find start positions where a window's rarest shingle matches and the window fits within the document."""
    frequencies = lookup_join(
        window_shingles, matches.groupBy("shingle").count(), "shingle"
    ).fillna(0, "count")
    prefixes = earliest_per_key(frequencies, ["window"], ["count", "offset"]).filter(
        "count > 0"
    )
    return (
        lookup_join(matches, prefixes, "shingle", "inner")
        .withColumn("start", expr("position - offset"))
        .filter("start >= 0 and start + length <= n_words")
        .select(*KEY_COLUMNS, "window", "start")
    )


def _verified(
    candidates: DataFrame, matches: DataFrame, window_shingles: DataFrame
) -> DataFrame:
    """Keep candidates for which every shingle of the window matches at its expected offset."""
    return (
        candidates.join(window_shingles, "window")
        .withColumn("position", expr("start + offset"))
        .join(matches, [*KEY_COLUMNS, "position", "shingle"], "left_semi")
        .groupBy(*KEY_COLUMNS, "window", "start", "length", "required")
        .agg(F.size(collect_set("offset")).alias("found"))
        .filter("found = required")
        .select(*KEY_COLUMNS, "window", "start", "length")
    )


def _split_words(text: Column) -> Column:
    return array_remove(
        split(translate(text, ascii_uppercase, ascii_lowercase), _SEPARATOR_PATTERN), ""
    )


def _collect_sorted_sets(rows: DataFrame, name: str) -> DataFrame:
    return rows.groupBy(*KEY_COLUMNS).agg(
        sort_array(collect_set(rows.columns[-1])).alias(name)
    )


def _unique_row_id() -> Column:
    """Return a unique id per row. Materialize it before use so that task retries cannot change it."""
    return monotonically_increasing_id()
