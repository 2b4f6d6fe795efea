"""A random-hyperplane LSH index for cosine similarity, stored so searches read only probed buckets.

A ``cell`` identifies one bucket of one hash table. Each vector is stored once, in its cell of the
first table; its entries in all tables reference that cell as ``home``. A search reads the entries
of the probed cells, then the vectors in the referenced home cells. Small adjacent cells share a
shard, a directory partitioned by ``shelf``. Shards are skipped by partition pruning, and cells
within a shard by the sorted files' statistics. In a large index, each cell has its own shard.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelyard.operators.joins import join_lookup
from modelyard.operators.matrices import as_lists, as_matrix
from modelyard.operators.neighbours import unit_rows

ENTRY_SCHEMA = "cell int, item_id bigint, home int, shelf int"
VECTOR_SCHEMA = "cell int, item_id bigint, vector array<double>, shelf int"
ENTRIES_PER_SHARD = 100_000


def hyperplane_buckets(planes: np.ndarray) -> Column:
    """Hash ``vector`` to a bucket in each hash table, using one sign bit per hyperplane.

    ``planes`` has shape (tables, planes, dimensions). Two vectors differ on a bit with probability
    equal to the angle between them divided by pi (Charikar, 2002).
    """

    @F.arrow_udf("array<int>")
    def compute_buckets(vectors: pa.Array) -> pa.Array:
        sign_bits = np.tensordot(as_matrix(vectors), planes, axes=(1, 2)) >= 0
        return as_lists(sign_bits @ 2 ** np.arange(planes.shape[1], dtype=np.int32))

    return compute_buckets("vector")


def multiprobe_cells(planes: np.ndarray, extra_probes: int) -> Column:
    """Return the cells to probe for ``vector``: its bucket plus ``extra_probes`` more per table.

    The extra probes flip the bits of the closest hyperplanes, giving the buckets most likely to
    contain its neighbours (Lv et al., 2007).
    """
    num_tables, bits, _ = planes.shape

    @F.arrow_udf("array<int>")
    def compute_probe_cells(vectors: pa.Array) -> pa.Array:
        margins = np.tensordot(as_matrix(vectors), planes, axes=(1, 2))
        base = (
            (margins >= 0) @ 2 ** np.arange(bits) + (np.arange(num_tables) << bits)
        )[..., None]
        closest = np.argsort(np.abs(margins) / np.linalg.norm(planes, axis=2))[
            ..., :extra_probes
        ]
        probe_cells = np.concatenate([base, base ^ (1 << closest)], axis=2)
        return as_lists(probe_cells.reshape(len(vectors), -1).astype(np.int32))

    return compute_probe_cells("vector")


def write_buckets(
    index: DataFrame,
    planes: np.ndarray,
    path: str,
    shelf_entries: int = ENTRIES_PER_SHARD,
) -> None:
    """Write materialized ``item_id``, ``vector`` and ``buckets`` rows to a new directory, by cell.

    Zero vectors have no direction and are excluded. A skewed cell is written by multiple tasks.
    """
    bits = planes.shape[1]
    entries_per_cell = max(index.count(), 1) / 2**bits
    cells_per_shard = 2 ** int(
        np.clip(math.log2(shelf_entries / entries_per_cell), 0, bits)
    )
    cell = (F.col("table_no") * 2**bits + F.col("bucket")).cast("int")
    items = index.filter(F.exists("vector", lambda component: component != 0))
    items = items.withColumn("home", F.col("buckets")[0].cast("int"))
    entries = items.select(
        "item_id", "home", F.posexplode("buckets").alias("table_no", "bucket")
    )
    vector = F.col("vector").cast("array<double>")
    tables = {
        "entries": entries.select(cell.alias("cell"), "item_id", "home"),
        "vectors": items.select(F.col("home").alias("cell"), "item_id", vector),
    }
    for name, df in tables.items():
        (
            df.withColumn("shelf", F.floor(F.col("cell") / cells_per_shard).cast("int"))
            .repartitionByRange("cell", "item_id")
            .sortWithinPartitions("shelf", "cell", "item_id")
            .write.partitionBy("shelf")
            .parquet(f"{path}/{name}")
        )
    layout = index.sparkSession.range(1).select(
        F.lit(cells_per_shard).alias("cells_per_shelf")
    )
    layout.write.parquet(f"{path}/layout")


def search_buckets(
    queries: DataFrame, planes: np.ndarray, path: str, top_k: int, extra_probes: int
) -> DataFrame:
    """Rank the items in the probed buckets for each ``query_id`` and ``vector``.

    Returns up to ``top_k`` rows per query with ``place`` (the rank), ``item_id`` and the exact
    ``cosine`` similarity. Ties are broken by ascending id. Zero-vector queries return no rows.
    """
    spark = queries.sparkSession
    probes = (
        queries.filter(F.exists("vector", lambda component: component != 0))
        .select(
            "query_id",
            F.col("vector").alias("wanted"),
            multiprobe_cells(planes, extra_probes),
        )
        .toDF("query_id", "wanted", "cells")
        .checkpoint()
    )
    cells_per_shard = spark.read.parquet(f"{path}/layout").first()[0]

    def read_cells(table_name: str, schema: str, cells_df: DataFrame) -> DataFrame:
        # The collected set is bounded by the total number of buckets, regardless of query count.
        cells = sorted(cells_df.agg(F.collect_set("cell")).first()[0]) or [-1]
        shards = sorted({cell // cells_per_shard for cell in cells})
        return (
            spark.read.schema(schema)
            .parquet(f"{path}/{table_name}")
            .filter(f"shelf IN ({str(shards)[1:-1]}) AND cell IN ({str(cells)[1:-1]})")
        )

    query_cells = probes.select("query_id", F.explode("cells").alias("cell"))
    # Collect each item's queries into one row so its vector is fetched only once.
    candidates = (
        join_lookup(
            read_cells("entries", ENTRY_SCHEMA, query_cells),
            query_cells,
            ["cell"],
            "inner",
            stored=True,
        )
        .groupBy(F.col("home").alias("cell"), "item_id")
        .agg(F.array_distinct(F.collect_list(F.struct("query_id"))).alias("askers"))
        .checkpoint()
    )
    vectors = read_cells("vectors", VECTOR_SCHEMA, candidates)
    pairs = join_lookup(vectors, candidates, ["cell", "item_id"], "inner", stored=True)
    pairs = pairs.select("item_id", "vector", F.inline("askers"))

    @F.arrow_udf("double")
    def cosine_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            (unit_rows(as_matrix(left)) * unit_rows(as_matrix(right))).sum(axis=1)
        )

    rank_window = Window.partitionBy("query_id").orderBy(
        F.round("cosine", 9).desc(), "item_id"
    )
    return (
        join_lookup(pairs, probes.drop("cells"), ["query_id"], "inner", stored=True)
        .select(
            "query_id", "item_id", cosine_similarity("vector", "wanted").alias("cosine")
        )
        .withColumn("place", F.dense_rank().over(rank_window))
        .filter(F.col("place") <= top_k)
        .groupBy("query_id", "place", "item_id")
        .agg(F.max("cosine").alias("cosine"))
    )
