"""A lookup join that handles data skew by broadcasting the lookup or salting hot keys."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, NumericType, StringType

from modelyard.storage import ensure_checkpoint_dir

BROADCAST_THRESHOLD_KEY = "spark.modelyard.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str = "left",
    stored: bool = False,
    lookup_bytes: int | None = None,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Join ``lookup`` to ``df`` on ``keys`` using null-safe equality.

    Unless ``lookup_bytes`` is given, the lookup is checkpointed (if not already ``stored``) and its
    size is estimated. It is broadcast if it fits in ``spark.modelyard.broadcastBytes``. Otherwise
    both sides are shuffled, and any key that would fill more than half a partition is salted: its
    rows are spread over as many partitions as needed, and its lookup row is replicated to each.
    The salt is a hash of the row, which should include an id. ``how`` is ``left`` or ``inner``.
    Pass ``key_source`` to count keys on a cheaper table with the same key frequencies as ``df``.

    ``df`` may be a streaming DataFrame. Its keys cannot be counted up front, so it relies on the
    micro-batch size and Spark's skew join optimization instead of salting.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    lookup_keys = [f"_lookup_{key}" for key in keys]
    lookup = lookup.withColumnsRenamed(dict(zip(keys, lookup_keys)))
    if lookup_bytes is None:
        lookup = lookup if stored else lookup.checkpoint()
        lookup_bytes = estimate_size_bytes(lookup)
    conditions = [
        F.col(left).eqNullSafe(F.col(right)) for left, right in zip(keys, lookup_keys)
    ]

    if lookup_bytes <= int(
        spark.conf.get(BROADCAST_THRESHOLD_KEY, str(DEFAULT_BROADCAST_BYTES))
    ):
        return df.join(F.broadcast(lookup), conditions, how).drop(*lookup_keys)
    if df.isStreaming:
        return df.join(lookup.hint("merge"), conditions, how).drop(*lookup_keys)

    keys_df = df if key_source is None else key_source
    key_counts = keys_df.groupBy(F.struct(*keys).alias("_hot_key")).count().checkpoint()
    row_count = key_counts.agg(F.sum("count")).first()[0] or 1
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows_per_salt = math.ceil(row_count / (2 * num_partitions))
    # Safe to broadcast: there are at most 2 * num_partitions hot keys, regardless of row count.
    hot_keys = F.broadcast(
        key_counts.filter(F.col("count") > rows_per_salt).select(
            "_hot_key", F.ceil(F.col("count") / rows_per_salt).alias("_salts")
        )
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    # Spark cannot hash maps or variants, so cast them to strings.
    hash_columns = [
        F.col(name).cast("string") if "map<" in dtype or "variant" in dtype else name
        for name, dtype in df.dtypes
    ]
    salted_df = (
        df.join(hot_keys, F.struct(*keys) == F.col("_hot_key"), "left")
        .withColumn("_salt", F.pmod(F.xxhash64(*hash_columns), num_salts))
        .drop("_hot_key", "_salts")
    )
    salted_lookup = (
        lookup.join(hot_keys, F.struct(*lookup_keys) == F.col("_hot_key"), "left")
        .withColumn("_copy", F.explode(F.sequence(F.lit(0), num_salts - 1)))
        .drop("_hot_key", "_salts")
        .hint("merge")
    )
    joined = salted_df.join(
        salted_lookup, [*conditions, F.col("_salt") == F.col("_copy")], how
    )
    return joined.drop(*lookup_keys, "_salt", "_copy")


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate a DataFrame's size: eight bytes per field plus the length of non-numeric values."""
    row_bytes = F.lit(8 * len(df.columns)).cast("long")
    for field in df.schema:
        dtype = field.dataType
        if isinstance(dtype, NumericType):
            continue
        if isinstance(dtype, (StringType, BinaryType)):
            length = F.octet_length(field.name)
        elif isinstance(dtype, ArrayType) and isinstance(
            dtype.elementType, NumericType
        ):
            length = 8 * F.array_size(field.name)
        else:
            length = F.octet_length(F.col(field.name).cast("string"))
        row_bytes += F.coalesce(length, F.lit(0))
    return df.agg(F.sum(row_bytes)).first()[0] or 0
