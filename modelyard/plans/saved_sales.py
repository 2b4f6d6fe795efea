"""Fit and save a sales model pipeline, then use it for batch and streaming scoring of raw rows."""

from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.draws import SEED
from modelyard.operators.boosting import Boosting
from modelyard.plans.outlets import fit_boosted_sales, fit_cleaning, training_rows
from modelyard.sources.schemas import OUTLET_SALES
from modelyard.storage import new_run_path
from modelyard.streaming.scoring import (
    FILES_PER_BATCH,
    UNTIL_CAUGHT_UP,
    score_arrivals,
    score_rows,
)

# Scoring never reads the sales label, which is the table's last column.
UNLABELLED_SALES_SCHEMA = OUTLET_SALES.rpartition(",")[0]
SCORE_COLUMNS = ["row_id", "weight", "visibility", "prediction"]


def fit_sales_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    trees: int = 100,
    learning_rate: float = 0.1,
    seed: int = SEED,
) -> DataFrame:
    """Fit and save a pipeline of cleaning, category encoding and GBT stages on all labelled sales.

    ``model_dir`` must not exist yet. The saved pipeline can be read with ``PipelineModel.load``.
    Returns ``train_rows`` and ``train_rmse``, which are also written to ``model_dir/metrics``.
    """
    sales = spark.read.schema(OUTLET_SALES).parquet(f"{data_dir}/outlet_sales.parquet")
    labelled = sales.dropna(subset="item_outlet_sales")
    cleaning_model = fit_cleaning(labelled)
    train = training_rows(cleaning_model.transform(labelled), rows_per_task=10_000)
    gbt_model = fit_boosted_sales(
        train, Boosting(learning_rate, max_depth=3, trees=trees), seed
    )
    PipelineModel([*cleaning_model.stages, *gbt_model.stages]).save(model_dir)

    metrics = gbt_model.transform(train).agg(
        F.count("*").alias("train_rows"),
        F.sqrt(F.avg((F.col("label") - F.col("prediction")) ** 2)).alias("train_rmse"),
    )
    metrics.write.parquet(f"{model_dir}/metrics")
    return spark.read.parquet(f"{model_dir}/metrics")


def score_sales(
    spark: SparkSession, data_dir: str, model_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Batch-score raw outlet rows with a saved pipeline and write a new ``predictions`` table.

    Missing weight and visibility are imputed with the item's saved means, and stay null if it has
    none. Predictions are finite even for null attributes and unseen items or levels.
    """
    output_dir = output_dir or new_run_path(spark, "score_sales")
    sales = spark.read.schema(UNLABELLED_SALES_SCHEMA).parquet(
        f"{data_dir}/outlet_sales.parquet"
    )
    score_rows(sales, model_dir, SCORE_COLUMNS).write.parquet(
        f"{output_dir}/predictions"
    )
    return spark.read.parquet(f"{output_dir}/predictions")


def score_sales_stream(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    output_dir: str | None = None,
    source_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    trigger: Mapping = UNTIL_CAUGHT_UP,
) -> DataFrame:
    """Score a stream of rows as ``score_sales`` would, appending the results to ``predictions``.

    ``source_dir`` is a directory of Parquet files and defaults to the ``outlet_sales`` table. Rerun
    with the same ``output_dir`` to resume.
    """
    output_dir = output_dir or new_run_path(spark, "score_sales_stream")
    source_dir = source_dir or f"{data_dir}/{{outlet_sales.parquet}}"
    return score_arrivals(
        spark,
        model_dir,
        source_dir,
        UNLABELLED_SALES_SCHEMA,
        output_dir,
        SCORE_COLUMNS,
        files_per_batch,
        trigger,
    )


def outlet_saved_model_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score every raw row in both batch and streaming mode, using only a saved model.

    If ``model_dir`` is omitted, a ``model`` is fitted and saved first, or an empty result is
    returned if there are no labelled rows. Writes the predictions under ``batch`` and ``stream``.
    """
    output_dir = output_dir or new_run_path(spark, "outlet_saved_model_scoring")
    if model_dir is None:
        sales = spark.read.schema(OUTLET_SALES).parquet(
            f"{data_dir}/outlet_sales.parquet"
        )
        if sales.dropna(subset="item_outlet_sales").isEmpty():
            fields = [
                f"{name} double" for name in [*SCORE_COLUMNS[1:], "streamed_prediction"]
            ]
            return spark.createDataFrame([], ", ".join(["row_id bigint", *fields]))
        model_dir = f"{output_dir}/model"
        fit_sales_model(spark, data_dir, model_dir)

    batch_scores = score_sales(spark, data_dir, model_dir, f"{output_dir}/batch")
    stream_scores = score_sales_stream(
        spark, data_dir, model_dir, f"{output_dir}/stream"
    )
    stream_scores = stream_scores.select(
        "row_id", F.col("prediction").alias("streamed_prediction")
    )
    return batch_scores.join(stream_scores, "row_id", "left")
