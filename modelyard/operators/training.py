"""Utilities for preparing MLlib and neural network training data and inspecting fitted trees."""

import math
import time
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.ml import Estimator
from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.operators.matrices import as_lists, as_matrix
from modelyard.operators.stages import fit_tree_encoder
from modelyard.storage import ensure_checkpoint_dir

MAX_PARALLEL_FITS = 16
# MLlib's maximum supported tree depth, used as the depth limit for unpruned trees.
MAX_TREE_DEPTH = 30
# Training scales out to this many tasks before partitions start to grow.
TRAINING_TASKS = 8
# Limit on one-hot indicators, since each is an input of a model that every task holds in memory.
MAX_INDICATORS = 10_000
# Bins per feature and approximate sample size for computing bin edges, matching MLlib.
TREE_BINS, EDGE_ROWS = 32, 10_000
# Minimum training set size at which aggregating identical rows is worth the overhead.
MIN_ROWS_FOR_POOLING = 50_000
# Rows per chunk, chosen so that their kernel features fit in the CPU cache.
MAX_CACHED_FREQUENCIES = 256


def partition_for_training(
    df: DataFrame,
    key: str,
    rows_per_task: int,
    row_count: int | None = None,
    most_rows: int | None = None,
) -> DataFrame:
    """Repartition and checkpoint examples for iterative training.

    ``rows_per_task`` is the smallest partition size worth a separate task. The target maximum is
    100 times that; ``most_rows`` overrides it for rows that will become much wider. Partitioning
    depends only on the keys and row count, so a seed produces the same model regardless of input
    layout or cluster size. Passing a known ``row_count`` ensures the data is checkpointed only
    once.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    initial_partitions = None

    def repartition_and_checkpoint(
        input_df: DataFrame, num_partitions: int
    ) -> DataFrame:
        return (
            input_df.repartition(num_partitions, key)
            .sortWithinPartitions(F.xxhash64(key))
            .checkpoint()
        )

    if row_count is None:
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        initial_partitions = max(
            spark.sparkContext.defaultParallelism, shuffle_partitions
        )
        df = repartition_and_checkpoint(df, initial_partitions)
        row_count = df.count()

    max_partitions = math.ceil(row_count / rows_per_task)
    min_partitions = math.ceil(row_count / (most_rows or 100 * rows_per_task))
    target_partitions = max(1, min(max_partitions, TRAINING_TASKS), min_partitions)
    return (
        df
        if target_partitions == initial_partitions
        else repartition_and_checkpoint(df, target_partitions)
    )


def fit_in_parallel(
    spark: SparkSession,
    fit: Callable,
    fit_args: Iterable[tuple],
    deadline: float = math.inf,
) -> list:
    """Call ``fit`` concurrently with each argument tuple and return the results in input order.

    A tree fit is a sequence of short stages that leaves most of a cluster idle. Each thread
    inherits a copy of the caller's job properties, so cancelling the caller's jobs stops the fits.

    At ``deadline``, a ``time.monotonic`` timestamp, unfinished fits have their jobs cancelled and
    their results are None. If a fit fails, the others are cancelled too and the error is re-raised.
    """
    sc = spark.sparkContext
    job_tag = f"fits-{uuid.uuid4().hex}"

    def run_tagged_fit(*args: object) -> object:
        if time.monotonic() >= deadline:
            return None
        sc.addJobTag(job_tag)
        return fit(*args)

    with ThreadPoolExecutor(MAX_PARALLEL_FITS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_tagged_fit), *args)
            for args in fit_args
        ]
        try:
            timeout = (
                None if deadline == math.inf else max(0, deadline - time.monotonic())
            )
            finished, _ = wait(futures, timeout, FIRST_EXCEPTION)
            return [
                future.result() if future in finished else None for future in futures
            ]
        finally:
            # Cancel repeatedly, because a fit that is between jobs will submit another one.
            while unfinished := [
                future for future in futures if not (future.cancel() or future.done())
            ]:
                sc.cancelJobsWithTag(job_tag)
                wait(unfinished, timeout=0.02)


def collect_category_levels(
    train_df: DataFrame, columns: list[str]
) -> dict[str, list[str]]:
    """Return each column's distinct non-null values as sorted strings, for one-hot encoding."""
    if not columns:
        return {}
    levels = (
        train_df.select(*[F.col(name).cast("string") for name in columns])
        .unpivot([], columns, "column_name", "level")
        .dropna()
        .distinct()
        .take(MAX_INDICATORS + 1)
    )
    if len(levels) > MAX_INDICATORS:
        raise ValueError(
            f"{', '.join(columns)} have more than {MAX_INDICATORS:,} levels in all."
        )
    return {
        name: sorted(row.level for row in levels if row.column_name == name)
        for name in columns
    }


def encode_splits(
    df: DataFrame,
    key: str,
    categories: list[str],
    numeric_cols: list[str],
    holdouts: list[Column],
) -> list[DataFrame]:
    """Checkpoint ``held_out``, ``label`` and tree ``features`` for each split in ``holdouts``.

    Encodings and imputed values are fitted only on each split's training rows to prevent leakage.
    """

    def encode_split(is_holdout: Column) -> DataFrame:
        encoder = fit_tree_encoder(
            df.filter(~is_holdout), key, categories, numeric_cols
        )
        encoded_df = encoder(df, learning=~is_holdout)
        return encoded_df.select(
            is_holdout.alias("held_out"), "label", "features"
        ).checkpoint()

    return fit_in_parallel(df.sparkSession, encode_split, zip(holdouts))


def pool_examples(
    df: DataFrame, is_train: Column, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Return all rows with binned ``features``, and the training rows aggregated with a ``weight``.

    A tree cannot distinguish rows in the same bins, so one weighted row per label and bin
    combination carries the same information. The number of such rows is bounded regardless of
    input size. Models fitted on them must be applied to the binned examples.
    """
    array_df = df.withColumn("_values", vector_to_array("features"))
    train_df = array_df.filter(is_train).select("_values")
    sample = train_df.sample(
        fraction=min(1.0, EDGE_ROWS / train_df.count()), seed=seed
    ).toArrow()
    feature_cols = []
    for feature_index, sample_values in enumerate(as_matrix(sample["_values"]).T):
        feature = F.col("_values")[feature_index]
        if len(np.unique(sample_values)) > TREE_BINS:
            edges = np.quantile(
                sample_values, np.arange(1, TREE_BINS) / TREE_BINS, method="lower"
            )
            feature = sum(
                (feature > edge).cast("double") for edge in np.unique(edges).tolist()
            )
        feature_cols.append(feature)

    binned_df = array_df.withColumn("_values", F.array(*feature_cols))
    counts_df = (
        binned_df.filter(is_train)
        .groupBy("_values", "label")
        .agg(F.count("*").alias("weight"))
    )
    counts_df = counts_df.checkpoint()
    weighted_df = counts_df.repartition(
        math.ceil(counts_df.count() / MIN_ROWS_FOR_POOLING), "_values"
    )
    vector = array_to_vector("_values").alias(
        "features", metadata=array_df.schema["features"].metadata
    )
    return (
        binned_df.select(*df.drop("features").columns, vector),
        weighted_df.sortWithinPartitions("_values", "label").select(
            vector, "label", "weight"
        ),
    )


def adapt_to_pooled_rows(estimator: Estimator, row_count: int) -> Estimator:
    """Copy a tree estimator, converting its minimum leaf size to the equivalent weight fraction."""
    min_weight_fraction = (estimator.getMinInstancesPerNode() - 0.5) / row_count
    return estimator.copy().setParams(
        weightCol="weight",
        minInstancesPerNode=1,
        minWeightFractionPerNode=min_weight_fraction,
    )


def standardise(train_df: DataFrame, predictors: list[Column]) -> list[Column]:
    """Scale each predictor to zero mean and unit variance on the training set.

    Nulls are imputed with the mean. A predictor that is constant in training is 0 for every row.
    """
    means, stddevs = train_df.agg(
        F.array(*[F.avg(predictor) for predictor in predictors]),
        F.array(*[F.stddev_pop(predictor) for predictor in predictors]),
    ).first()
    return [
        F.coalesce((predictor - mean) / stddev, F.lit(0.0)) if stddev else F.lit(0.0)
        for predictor, mean, stddev in zip(predictors, means, stddevs)
    ]


def gaussian_kernel_map(
    width: int, gamma: float, frequencies: int, seed: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a feature map whose dot products approximate exp(-gamma * squared distance).

    Uses random Fourier features (Rahimi and Recht, 2007). A linear model on these features
    approximates a kernel model without computing the pairwise kernel matrix.
    """
    rng = np.random.default_rng(seed)
    projection = rng.normal(0, math.sqrt(2 * gamma), (width, frequencies))

    def transform(points: np.ndarray) -> np.ndarray:
        features = np.empty((len(points), 2 * frequencies))
        scale = frequencies**-0.5
        for start in range(0, len(points), MAX_CACHED_FREQUENCIES):
            chunk = slice(start, start + MAX_CACHED_FREQUENCIES)
            # The tangent half-angle identities give both cosine and sine from one trig call.
            tangents = np.tan(points[chunk] @ projection / 2)
            factors = 2 * scale / (1 + tangents * tangents)
            np.subtract(factors, scale, out=features[chunk, :frequencies])
            np.multiply(factors, tangents, out=features[chunk, frequencies:])
        return features

    return transform


def gaussian_kernel_features(
    predictors: list[Column], gamma: float, frequencies: int, seed: int
) -> Column:
    """Apply ``gaussian_kernel_map`` to the predictors and return a vector column."""
    feature_map = gaussian_kernel_map(len(predictors), gamma, frequencies, seed)

    @F.arrow_udf("array<double>")
    def compute_fourier_features(points: pa.Array) -> pa.Array:
        return as_lists(feature_map(as_matrix(points)))

    return array_to_vector(compute_fourier_features(F.array(*predictors)))


def extract_leaf_paths(
    tree: DecisionTreeClassificationModel | DecisionTreeRegressionModel,
) -> list[list[str]]:
    """Return the split conditions from the root to each leaf, in ``leafCol`` index order.

    PySpark exposes a tree's structure only as a debug string, indented by one space per level.
    """
    paths, conditions = [], []
    for line in tree.toDebugString.splitlines()[1:]:
        text = line.lstrip()
        del conditions[len(line) - len(text) - 2 :]
        if text.startswith("Predict"):
            paths.append(list(conditions))
        else:
            conditions.append(text[text.index("(") + 1 : -1])
    return paths
