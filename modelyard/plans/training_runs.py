"""Evaluate training runs from the network outputs logged per example and epoch.

A logged row can be delivered more than once, so every job deduplicates its input.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modelyard.operators.evaluation import (
    area_under_roc,
    confusion_metrics,
    threshold_counts,
)
from modelyard.sources.schemas import EPOCH_OUTPUTS

PHASE_KEYS = ["run_id", "epoch", "phase"]
EXAMPLE_KEYS = [*PHASE_KEYS, "example_id"]

# Clip probabilities so that a confidently wrong prediction has a large but finite loss.
MIN_PROBABILITY = 1e-15


def compute_predictions_and_loss(outputs: DataFrame) -> DataFrame:
    """Return deduplicated examples with ``label``, ``predicted`` class and cross-entropy ``loss``.

    ``score`` is the binary probability of class 1; ``logits`` holds one softmax input per class.
    Rows with no output or an out-of-range label are dropped. Supports streaming DataFrames.
    """
    score = F.col("score")
    logits = F.col("logits")
    label = F.col("label")
    num_classes = F.when(score.isNotNull(), 2).otherwise(F.array_size(logits))

    # Shifting the logits by their maximum keeps the exponentials from overflowing.
    max_logit = F.col("largest").cast("double")
    sum_exp = F.aggregate(logits, F.lit(0.0), lambda acc, x: acc + F.exp(x - max_logit))
    probability = (
        F.when(score.isNull(), F.exp(F.get(logits, label) - max_logit) / sum_exp)
        .when(label == 1, score)
        .otherwise(1 - score)
    )
    top_class = F.array_position(logits, F.col("largest")) - 1
    predicted = F.coalesce((score > 0.5).cast("int"), top_class)
    return (
        outputs.filter((label >= 0) & (label < num_classes))
        .withColumn("largest", F.array_max(logits))
        .select(
            *EXAMPLE_KEYS,
            "label",
            predicted.cast("int").alias("predicted"),
            (0 - F.log(F.greatest(probability, F.lit(MIN_PROBABILITY)))).alias("loss"),
        )
        .dropDuplicates(EXAMPLE_KEYS)
    )


def summarise_phases(predictions: DataFrame) -> DataFrame:
    """Compute example count, mean loss and accuracy by run, epoch and phase. Supports streaming."""
    return predictions.groupBy(*PHASE_KEYS).agg(
        F.count("*").alias("examples"),
        F.avg("loss").alias("loss"),
        F.avg((F.col("predicted") == F.col("label")).cast("int")).alias("accuracy"),
    )


def training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's learning curves and flag the epoch with the lowest validation loss."""
    outputs = spark.read.schema(EPOCH_OUTPUTS).parquet(
        f"{data_dir}/epoch_outputs.parquet"
    )
    loss_window = Window.partitionBy("run_id", "phase").orderBy(
        F.round("loss", 9), "epoch"
    )
    is_best = (F.col("phase") == "validation") & (F.row_number().over(loss_window) == 1)
    return summarise_phases(compute_predictions_and_loss(outputs)).withColumn(
        "best", is_best
    )


def run_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation confusion matrices; the normalised diagonals give recall and precision."""
    outputs = spark.read.schema(EPOCH_OUTPUTS).parquet(
        f"{data_dir}/epoch_outputs.parquet"
    )
    matrix = (
        compute_predictions_and_loss(outputs.filter(F.col("phase") == "validation"))
        .groupBy("run_id", "epoch", F.col("label").alias("actual"), "predicted")
        .agg(F.count("*").alias("examples"))
    )
    for axis in ("actual", "predicted"):
        marginal_total = F.sum("examples").over(
            Window.partitionBy("run_id", "epoch", axis)
        )
        matrix = matrix.withColumn(
            f"share_of_{axis}", F.col("examples") / marginal_total
        )
    return matrix


def run_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute binary validation metrics at thresholds from 0.1 to 0.8, for threshold tuning."""
    scored = (
        spark.read.schema(EPOCH_OUTPUTS)
        .parquet(f"{data_dir}/epoch_outputs.parquet")
        .filter(F.col("phase") == "validation")
        .filter(F.col("score").isNotNull() & F.col("label").isin(0, 1))
        .dropDuplicates(EXAMPLE_KEYS)
        .withColumn("cutoff_tenths", F.explode(F.sequence(F.lit(1), F.lit(8))))
    )
    predicted_positive = F.col("score") > F.col("cutoff_tenths") / 10
    return confusion_metrics(
        scored, ["run_id", "epoch", "cutoff_tenths"], predicted_positive
    )


def run_roc_pr_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC and precision-recall curves, with one point per distinct validation score."""
    scored = (
        spark.read.schema(EPOCH_OUTPUTS)
        .parquet(f"{data_dir}/epoch_outputs.parquet")
        .filter(F.col("phase") == "validation")
        .filter(F.col("score").isNotNull() & F.col("label").isin(0, 1))
        .dropDuplicates(EXAMPLE_KEYS)
    )
    tp = F.col("positives_so_far")
    fp = F.col("negatives_so_far")
    return threshold_counts(scored, ["run_id", "epoch"]).select(
        "run_id",
        "epoch",
        F.col("points_so_far").alias("point_no"),
        F.col("score").alias("threshold"),
        tp.alias("tp"),
        fp.alias("fp"),
        F.zeroifnull(F.try_divide(tp, "positives_total")).alias("recall"),
        F.zeroifnull(F.try_divide(fp, "negatives_total")).alias("fpr"),
        (tp / (tp + fp)).alias("precision"),
    )


def run_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for every binary classification run, epoch and phase."""
    scored = (
        spark.read.schema(EPOCH_OUTPUTS)
        .parquet(f"{data_dir}/epoch_outputs.parquet")
        .filter(F.col("score").isNotNull() & F.col("label").isin(0, 1))
        .dropDuplicates(EXAMPLE_KEYS)
    )
    return area_under_roc(scored, PHASE_KEYS)


# DuckDB reference queries; the tests compare the jobs' output against them.

PREDICTIONS_AND_LOSS_SQL = """
SELECT run_id, epoch, phase, label,
       if(score IS NULL, list_transform(logits, lambda x: exp(x::DOUBLE - list_max(logits))),
          [1 - score, score]) AS odds,
       (if(score IS NULL, list_position(logits, list_max(logits)) - 1, score > 0.5))::INT
           AS predicted,
       -ln(greatest(odds[label + 1] / list_sum(odds), 1e-15)) AS loss
FROM (SELECT DISTINCT * FROM epoch_outputs) WHERE label >= 0 AND label < len(odds)
"""

PHASE_SUMMARY_SQL = f"""
SELECT run_id, epoch, phase, count(*) AS examples, avg(loss) AS loss,
       avg((predicted = label)::INT) AS accuracy
FROM ({PREDICTIONS_AND_LOSS_SQL}) GROUP BY ALL
"""

TRAINING_HISTORY_SQL = f"""
SELECT *, phase = 'validation' AND row_number() OVER (
              PARTITION BY run_id, phase ORDER BY round(loss, 9), epoch) = 1 AS best
FROM ({PHASE_SUMMARY_SQL})
"""

RUN_CONFUSION_MATRIX_SQL = f"""
SELECT run_id, epoch, label AS actual, predicted, count(*) AS examples,
       examples / sum(examples) OVER (PARTITION BY run_id, epoch, label) AS share_of_actual,
       examples / sum(examples) OVER (PARTITION BY run_id, epoch, predicted) AS share_of_predicted
FROM ({PREDICTIONS_AND_LOSS_SQL}) WHERE phase = 'validation' GROUP BY run_id, epoch, label, predicted
"""

SCORED_OUTPUTS_SQL = """
SELECT DISTINCT * FROM epoch_outputs WHERE score IS NOT NULL AND label IN (0, 1)
"""

RUN_THRESHOLD_SWEEP_SQL = f"""
SELECT run_id, epoch, tenths::INT AS cutoff_tenths,
       count(*) FILTER (score > tenths / 10 AND label = 1) AS tp,
       count(*) FILTER (score > tenths / 10 AND label = 0) AS fp,
       count(*) FILTER (label = 1) - tp AS fn, count(*) FILTER (label = 0) - fp AS tn,
       (tp + tn) / count(*) AS accuracy, tp / greatest(tp + fp, 1) AS precision,
       tp / greatest(tp + fn, 1) AS recall, 2 * tp / greatest(2 * tp + fp + fn, 1) AS f1,
       tn / greatest(tn + fp, 1) AS tnr, fp / greatest(tn + fp, 1) AS fpr
FROM ({SCORED_OUTPUTS_SQL}), range(1, 9) cutoffs(tenths)
WHERE phase = 'validation' GROUP BY run_id, epoch, tenths
"""

RUN_ROC_PR_CURVES_SQL = f"""
SELECT run_id, epoch, row_number() OVER falling AS point_no, score AS threshold,
       (sum(sum(label)) OVER falling)::BIGINT AS tp,
       (sum(sum(1 - label)) OVER falling)::BIGINT AS fp,
       tp / greatest(sum(sum(label)) OVER whole, 1) AS recall,
       fp / greatest(sum(sum(1 - label)) OVER whole, 1) AS fpr, tp / (tp + fp) AS precision
FROM ({SCORED_OUTPUTS_SQL}) WHERE phase = 'validation' GROUP BY run_id, epoch, score
WINDOW whole AS (PARTITION BY run_id, epoch), falling AS (whole ORDER BY score DESC)
"""

RUN_AUC_SQL = f"""
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY run_id, epoch, phase ORDER BY score)
              + (count(*) OVER (PARTITION BY run_id, epoch, phase, score) - 1) / 2 AS midrank
    FROM ({SCORED_OUTPUTS_SQL})
)
SELECT run_id, epoch, phase, count(*) FILTER (label = 1) AS positives,
       count(*) FILTER (label = 0) AS negatives,
       (sum(midrank * label) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0)
           AS auc
FROM ranked GROUP BY run_id, epoch, phase
"""
