"""Helpers for running NumPy and Python code inside Spark tasks with bounded memory."""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

ROWS_PER_SLICE = 2_048
BYTES_PER_SLICE = 2 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python to 1 MB, unless the session already sets a limit.

    With Spark's default of 64 MB, each Python worker and its buffers use about 100 MB more memory.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, "1m")


def make_arrow_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to each row; ``return_type`` is a DDL type string."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(*columns: pa.Array) -> pa.Array:
        results = [
            pa.array(
                list(map(func, *(column[row_slice].to_pylist() for column in columns))),
                arrow_type,
            )
            for row_slice in slice_by_size(pc.binary_length(columns[0]))
        ]
        return pa.concat_arrays(results) if results else pa.array([], arrow_type)

    return arrow_udf(apply, return_type)


def slice_by_size(
    sizes: pa.Array, target_size: int = BYTES_PER_SLICE
) -> Iterator[slice]:
    """Yield slices of consecutive rows whose sizes total about ``target_size``. Oversized rows are never split."""
    if len(sizes):
        cumulative_sizes = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64)
        boundaries = [
            0,
            *(np.flatnonzero(np.diff(cumulative_sizes // target_size)) + 1).tolist(),
            len(sizes),
        ]
        yield from map(slice, boundaries, boundaries[1:])


def to_matrix(list_array: pa.Array) -> np.ndarray:
    """Convert a non-empty array of equal-length numeric lists to a matrix with one row per list."""
    return (
        list_array.flatten().to_numpy().astype(np.float64).reshape(len(list_array), -1)
    )


def sum_over_rows(
    df: DataFrame,
    batch_func: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply ``batch_func`` to all rows in batches and sum the resulting arrays.

    Each task computes a partial sum for its partition and Spark aggregates those, so the data
    collected to the driver is bounded by ``shape`` regardless of the number of tasks.
    """

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = np.zeros(shape)
        for batch in batches:
            for start in range(0, len(batch), ROWS_PER_SLICE):
                partial_sum += batch_func(batch.slice(start, ROWS_PER_SLICE))
        nonzero_indices = np.flatnonzero(partial_sum)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": partial_sum.ravel()[nonzero_indices]}
        )

    sums = (
        df.mapInArrow(sum_partition, "cell bigint, value double")
        .groupBy("cell")
        .agg(F.sum("value"))
        .toArrow()
    )
    total = np.zeros(math.prod(shape))
    total[sums[0].to_numpy()] = sums[1].to_numpy()
    return total.reshape(shape)
