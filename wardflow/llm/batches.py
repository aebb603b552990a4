"""Apply vectorised functions to Arrow batches in small slices to bound worker memory."""

import ctypes
import sys
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardflow.session import ship_library

# Target bytes of text per slice. Documents are never split, so a longer one produces a larger slice.
SLICE_BYTES = 2 << 20
# For operations whose cost or output scales with distinct words per slice; larger slices reduce the total.
LARGE_SLICE_BYTES = 6 << 20

Columns = Sequence[np.ndarray | pa.Array | list]

# malloc_trim is only available in glibc.
_malloc_trim = (
    getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
)


def map_slices(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], Columns],
    schema: str,
    sized_by: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Map each slice of `rows` to any number of output rows. `function` must return columns in schema order."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _iter_with_memory_release(batches):
            for row_slice in _slice_by_bytes(batch[sized_by], slice_bytes):
                yield pa.record_batch(
                    list(function(batch[row_slice])), schema=arrow_schema
                )

    ship_library(rows.sparkSession.sparkContext)
    return rows.mapInArrow(process_batches, schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Map each group to any number of output rows. The caller must bound the group size."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(group: pa.Table) -> pa.Table:
        result = pa.table(list(function(group)), schema=arrow_schema)
        release_memory()
        return result

    ship_library(rows.sparkSession.sparkContext)
    return rows.groupBy(*keys).applyInArrow(process_group, schema)


def make_sliced_udf(
    function: Callable[..., pa.Array],
    return_type: str,
    *columns: Column | str,
    slice_bytes: int = SLICE_BYTES
) -> Column:
    """Apply `function` to slices of the columns as a scalar Arrow UDF, returning one value per row.

    The first column determines the slice size. It must hold text, lists, or each row's size in bytes.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in _iter_with_memory_release(batches):
            arrays = batch if isinstance(batch, tuple) else [batch]
            for row_slice in _slice_by_bytes(arrays[0], slice_bytes):
                yield function(*(array[row_slice] for array in arrays))

    ship_library(SparkSession.active().sparkContext)
    return arrow_udf(process_batches, return_type)(*columns)


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and list offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def release_memory() -> None:
    """Return unused memory to the OS from the Arrow pool and the C heap (used by NumPy and tokenizers)."""
    pa.default_memory_pool().release_unused()
    if _malloc_trim:
        _malloc_trim(ctypes.c_size_t(0))


def _iter_with_memory_release(batches: Iterator) -> Iterator:
    """Release memory up front and after each batch. Workers are reused and would otherwise stay at peak usage."""
    release_memory()
    for batch in batches:
        yield batch
        release_memory()


def _slice_by_bytes(column: pa.Array, slice_bytes: int) -> list[slice]:
    is_list = pa.types.is_list(column.type)
    sizes = column
    if not pa.types.is_integer(column.type):
        sizes = pc.list_value_length(column) if is_list else pc.binary_length(column)
    slice_ids = (
        lengths_to_offsets(sizes.fill_null(0).to_numpy())[:-1]
        * (8 if is_list else 1)
        // slice_bytes
    )
    return [
        slice(*bounds)
        for bounds in pairwise(
            [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(column)]
        )
    ]
