"""Running totals, ranks and exact quantiles for groups of any size.

A window that is unpartitioned, or partitioned by a class label, sorts an entire group in one task.
To avoid this, the ordered rows are split into slices. Each slice's cumulative sum is computed
independently, then offset by the total of the preceding slices.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelyard.functions.draws import uniform
from modelyard.storage import ensure_checkpoint_dir


def add_running_totals(
    df: DataFrame,
    group_cols: list[str],
    order_by: list[Column | str],
    measures: dict[str, Column],
    slice_no: Column | None = None,
) -> DataFrame:
    """Add each measure's inclusive running sum ``<name>_so_far`` and ``<name>_total`` per group.

    ``order_by`` must be unique within a group. Slices are range partitions unless the caller
    provides ``slice_no``, which must increase with the sort order and distribute rows evenly.
    """
    if slice_no is None:
        ensure_checkpoint_dir(df.sparkSession)
        # Range boundaries are sampled, so checkpoint to keep the slices identical for both uses.
        sliced = (
            df.repartitionByRange(*group_cols, *order_by)
            .withColumn("_slice", F.spark_partition_id())
            .checkpoint()
        )
    else:
        sliced = df.withColumn("_slice", slice_no)
    # Use a struct as the join key so that null group values match.
    sliced = sliced.withColumn("_part", F.struct(*group_cols, "_slice")).drop("_slice")

    group_window = Window.partitionBy(*[F.col("_part")[name] for name in group_cols])
    preceding = group_window.orderBy("_part._slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        sliced.groupBy("_part")
        .agg(*[F.sum(measure).alias(name) for name, measure in measures.items()])
        .select(
            "_part",
            *[
                F.zeroifnull(F.sum(name).over(preceding)).alias(f"_{name}_before")
                for name in measures
            ],
            *[
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in measures
            ],
        )
    )

    window = (
        Window.partitionBy("_part")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"{name}_so_far": F.col(f"_{name}_before") + F.sum(measure).over(window)
        for name, measure in measures.items()
    }
    return (
        sliced.join(offsets, "_part", "left")
        .withColumns(running_totals)
        .drop("_part", *[f"_{name}_before" for name in measures])
    )


def shuffle_groups(
    df: DataFrame, group_cols: list[str], key: str, seed: int
) -> DataFrame:
    """Rank each group in seeded random order, adding a zero-based ``position`` and ``group_size``.

    Use the position to build exact-size samples and balanced folds. It depends only on the seed
    and the keys in the group.
    """
    num_slices = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranked = add_running_totals(
        df.withColumn("_draw", uniform(seed, "shuffle", *group_cols, key)),
        group_cols,
        ["_draw", key],
        {"rows": F.lit(1)},
        slice_no=F.floor(F.col("_draw") * num_slices),
    )
    return ranked.select(
        *df.columns,
        (F.col("rows_so_far") - 1).alias("position"),
        F.col("rows_total").alias("group_size"),
    )


def exact_quantiles(
    df: DataFrame, group_cols: list[str], value_col: str, quantiles: dict[str, float]
) -> DataFrame:
    """Return one row per group that has a non-null value, with a column for each named quantile.

    Quantile p is linearly interpolated at position p * (n - 1) of the sorted values. This matches
    ``percentile`` but avoids holding all of a group's distinct values in one task.
    """
    value_counts = (
        df.filter(F.col(value_col).isNotNull()).groupBy(*group_cols, value_col).count()
    )
    ranked = add_running_totals(
        value_counts, group_cols, [value_col], {"values": F.col("count")}
    )

    value = F.col(value_col).cast("double")
    quantile_cols = []
    for name, probability in quantiles.items():
        position = probability * (F.col("values_total") - 1)
        lower = F.min(F.when(F.col("values_so_far") > F.floor(position), value))
        upper = F.min(F.when(F.col("values_so_far") > F.ceil(position), value))
        fraction = F.max(position - F.floor(position))
        quantile_cols.append((lower + fraction * (upper - lower)).alias(name))
    return ranked.groupBy(*group_cols).agg(*quantile_cols)
