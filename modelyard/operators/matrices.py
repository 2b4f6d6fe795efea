"""Dense matrix helpers for array columns: Arrow/NumPy conversion and tree aggregation."""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Maximum number of partial results summed by a single task or the driver.
FAN_IN = 16


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a matrix with one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.astype(dtype, copy=False).reshape(len(vectors), -1)


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow column with one list per row."""
    num_rows, num_cols = matrix.shape
    offsets = np.arange(num_rows + 1, dtype=np.int32) * num_cols
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel()))


def sum_over_partitions(
    df: DataFrame,
    aggregate: Callable[[Iterator[pa.RecordBatch]], tuple],
    to_driver: int = FAN_IN,
) -> tuple:
    """Run ``aggregate`` on each partition and sum the resulting tuples of arrays element-wise.

    Uses tree aggregation, so the driver receives at most ``to_driver`` partial sums regardless of
    the partition count. Returns an empty tuple for a DataFrame with no partitions.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"partial": [pickle.dumps(aggregate(batches))]})

    partials = df.mapInArrow(aggregate_partition, "partial binary")
    return _tree_sum(partials, df.rdd.getNumPartitions(), to_driver)


def sum_partials(df: DataFrame) -> tuple:
    """Sum any number of pickled tuples in a materialized ``partial`` column by tree aggregation."""
    partials = df.mapInArrow(_sum_partition, "partial binary")
    return _tree_sum(partials, df.rdd.getNumPartitions())


def _sum_pickled(payloads: Iterable[bytes]) -> tuple:
    total = ()
    for partial in map(pickle.loads, payloads):
        total = tuple(a + b for a, b in zip(total, partial)) if total else partial
    return total


def _sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if total := _sum_pickled(
        payload.as_py() for batch in batches for payload in batch["partial"]
    ):
        yield pa.record_batch({"partial": [pickle.dumps(total)]})


def _tree_sum(
    partials: DataFrame, num_partitions: int, to_driver: int = FAN_IN
) -> tuple:
    while num_partitions > to_driver:
        num_partitions = math.ceil(num_partitions / FAN_IN)
        partials = partials.repartition(num_partitions).mapInArrow(
            _sum_partition, "partial binary"
        )
    return _sum_pickled(row.partial for row in partials.collect())
