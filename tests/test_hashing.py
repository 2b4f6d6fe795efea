"""Test partition pruning and search results for the persisted hyperplane LSH index."""

import numpy as np
import pyarrow as pa
import pytest

from modelyard.operators.hashing import (
    hyperplane_buckets,
    search_buckets,
    write_buckets,
)
from modelyard.operators.matrices import as_lists
from modelyard.storage import ensure_checkpoint_dir

PLANES = np.random.default_rng(0).normal(size=(3, 6, 8))
VECTORS = np.random.default_rng(1).normal(size=(3000, 8))
# Skew the data by repeating one vector in a third of the rows.
VECTORS[::3] = VECTORS[0]
QUERY_VECTORS = np.random.default_rng(2).normal(size=(60, 8))


def table(spark, key_column, vectors):
    return spark.createDataFrame(
        pa.table({key_column: range(len(vectors)), "vector": as_lists(vectors)})
    )


@pytest.fixture
def stored(spark, tmp_path):
    ensure_checkpoint_dir(spark)
    index_df = table(spark, "item_id", VECTORS).withColumn(
        "buckets", hyperplane_buckets(PLANES)
    )
    write_buckets(index_df.checkpoint(), PLANES, str(tmp_path), shelf_entries=1)
    return tmp_path


def test_vectors_are_stored_once_regardless_of_hash_table_count(spark, stored):
    tables = [spark.read.parquet(str(folder)) for folder in stored.iterdir()]
    assert sum(df.count() for df in tables if "vector" in df.columns) == len(VECTORS)


def test_search_reads_only_probed_buckets(spark, stored, without_broadcasts):
    query_df = table(spark, "query_id", QUERY_VECTORS[:1])
    expected = search_buckets(query_df, PLANES, str(stored), 3, 0).collect()
    query_buckets = (PLANES @ QUERY_VECTORS[0] >= 0) @ 2 ** np.arange(
        6
    ) + 64 * np.arange(3)
    # Corrupt all other buckets so that the search fails if it reads any of them.
    files = stored.glob("entries/*/*.parquet")
    corrupt_files = [
        file
        for file in files
        if int(file.parent.name.removeprefix("shelf=")) not in query_buckets
    ]
    for file in corrupt_files:
        file.write_bytes(b"not Parquet")
    assert len(corrupt_files) > 150 and len(expected) == 3
    assert sorted(
        search_buckets(query_df, PLANES, str(stored), 3, 0).collect()
    ) == sorted(expected)


def test_search_reads_only_vector_partitions_containing_candidates(spark, stored):
    query_df = table(spark, "query_id", QUERY_VECTORS[:1])
    expected = search_buckets(query_df, PLANES, str(stored), 3, 0).collect()
    projections = np.tensordot(np.vstack([QUERY_VECTORS[:1], VECTORS]), PLANES, (1, 2))
    buckets = (projections >= 0) @ 2 ** np.arange(6)
    candidate_partitions = buckets[1:][(buckets[1:] == buckets[0]).any(axis=1), 0]
    files = stored.glob("vectors/*/*.parquet")
    corrupt_files = [
        file
        for file in files
        if int(file.parent.name.removeprefix("shelf=")) not in candidate_partitions
    ]
    # Corrupt all other partitions so that the search fails if it reads any of them.
    for file in corrupt_files:
        file.write_bytes(b"not Parquet")
    assert corrupt_files and len(expected) == 3
    assert sorted(
        search_buckets(query_df, PLANES, str(stored), 3, 0).collect()
    ) == sorted(expected)
