"""Binary classification metrics, grouped by model or split, and feature correlations."""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.operators.ranking import add_running_totals


def confusion_metrics(
    scored_df: DataFrame,
    group_cols: list[str],
    predicted_positive: Column,
    weight: Column | int = 1,
) -> DataFrame:
    """Compute the confusion matrix and derived classification metrics for each group.

    ``scored_df`` has a ``label`` of 0 or 1, and ``predicted_positive`` is true where class 1 was
    predicted. Metrics with a zero denominator are 0. ``weight`` is an integer sample weight.
    """
    actual_positive = F.col("label") == 1

    def weighted_count(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, weight)), F.lit(0))

    counts_df = scored_df.groupBy(*group_cols).agg(
        weighted_count(predicted_positive & actual_positive).alias("tp"),
        weighted_count(predicted_positive & ~actual_positive).alias("fp"),
        weighted_count(~predicted_positive & actual_positive).alias("fn"),
        weighted_count(~predicted_positive & ~actual_positive).alias("tn"),
    )
    tp = F.col("tp")
    fp = F.col("fp")
    fn = F.col("fn")
    tn = F.col("tn")
    metrics = {
        "accuracy": F.try_divide(tp + tn, tp + fp + fn + tn),
        "precision": F.try_divide(tp, tp + fp),
        "recall": F.try_divide(tp, tp + fn),
        "f1": F.try_divide(2 * tp, 2 * tp + fp + fn),
        "tnr": F.try_divide(tn, tn + fp),
        "fpr": F.try_divide(fp, tn + fp),
    }
    return counts_df.withColumns(metrics).fillna(0.0, list(metrics))


def threshold_counts(scored_df: DataFrame, group_cols: list[str]) -> DataFrame:
    """Return class counts and running totals for each group and distinct ``score``.

    ``positives`` and ``negatives`` count the rows with exactly this score. Their ``_so_far``
    columns count rows at or above it, and ``points_so_far`` counts distinct scores at or above it.
    """
    counts_df = scored_df.groupBy(*group_cols, "score").agg(
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(F.col("label") == 0).alias("negatives"),
    )
    sum_exprs = {
        "positives": F.col("positives"),
        "negatives": F.col("negatives"),
        "points": F.lit(1),
    }
    return add_running_totals(counts_df, group_cols, [F.desc("score")], sum_exprs)


def area_under_roc(scored_df: DataFrame, group_cols: list[str]) -> DataFrame:
    """Return ``positives``, ``negatives`` and exact ``auc`` (null if a class is absent) per group.

    AUC is the probability that a positive scores higher than a negative, with ties counting half.
    Running totals give the number of positives above each negative, so no pairs are materialized.
    """
    concordant_pairs = F.col("negatives") * (
        F.col("positives_so_far") - F.col("positives") / 2
    )
    total_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return (
        threshold_counts(scored_df, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum("positives").alias("positives"),
            F.sum("negatives").alias("negatives"),
            F.try_divide(F.sum(concordant_pairs), total_pairs).alias("auc"),
        )
    )


def pairwise_correlations(df: DataFrame, columns: list[str]) -> DataFrame:
    """Compute Pearson correlations for all column pairs in one pass, using pairwise-complete rows.

    Returns null for a constant column, where ``corr`` would raise a division-by-zero error.
    """
    pairs = [list(pair) for pair in itertools.combinations(sorted(columns), 2)]
    pairs_df = df.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(F.lit(pairs))
    )
    # One small aggregate over a row per pair compiles far better than one with hundreds of fields.
    numeric_df = df.select(*[F.col(name).cast("double") for name in columns])
    pair_values = F.array(
        *[F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in pairs]
    )
    stddev_product = F.stddev_pop("a") * F.stddev_pop("b")
    correlations_df = (
        numeric_df.select(F.posexplode_outer(pair_values))
        .select("pos", "col.*")
        .dropna()
        .groupBy("pos")
        .agg(
            F.count("*").alias("n"),
            F.try_divide(F.covar_pop("a", "b"), stddev_product).alias("r"),
        )
    )
    return pairs_df.join(correlations_df, "pos", "left").select(
        F.col("col")[0].alias("column_a"),
        F.col("col")[1].alias("column_b"),
        F.zeroifnull("n").alias("pair_count"),
        F.col("r").alias("correlation"),
    )
