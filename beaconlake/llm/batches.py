"""Apply NumPy and Arrow functions to columns in slices of bounded byte size."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 2 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

SliceFunction = Callable[[pa.Array], pa.Array]


def limit_batch_bytes() -> None:
    """Limit Arrow batches to about `SLICE_BYTES`, unless the session already sets a limit.

    The default 64 MB batch is buffered several times in each task, outside the executor's heap.
    """
    conf = SparkSession.active().conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, SLICE_BYTES)


def iter_slices(values: pa.Array) -> Iterator[slice]:
    """Yield slices of strings or lists, each at most `SLICE_BYTES` excluding its last value."""
    if pa.types.is_nested(values.type):
        sizes = (
            pc.list_value_length(values).fill_null(0).to_numpy().astype(np.int64) * 8
        )
    else:
        sizes = pc.binary_length(values).fill_null(0).to_numpy()
    slice_ids = (np.cumsum(sizes) - sizes) // SLICE_BYTES
    starts = np.flatnonzero(run_starts(slice_ids)).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(values)]))


def map_slices(values: Column, result_type: str, function: SliceFunction) -> Column:
    """Apply `function` to consecutive slices of `values` as an Arrow UDF."""
    return map_slices_with_init(values, result_type, lambda: function)


def map_slices_with_init(
    values: Column, result_type: str, initializer: Callable[[], SliceFunction]
) -> Column:
    """Like `map_slices`, but create the function once per task, e.g. so it can keep a cache."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        function = initializer()
        for batch in batches:
            for batch_slice in iter_slices(batch):
                yield function(batch[batch_slice])
        pa.default_memory_pool().release_unused()

    limit_batch_bytes()
    return F.arrow_udf(process_batches, result_type)(values)


def as_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def as_matrix(
    lists: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a NumPy matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().astype(dtype).reshape(len(lists), -1)


def as_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a NumPy matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def as_struct(**fields: pa.Array | np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and every row where any key differs from the previous."""
    is_start = np.ones(len(keys[0]), dtype=bool)
    is_start[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return is_start


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given the run lengths."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
