"""Imbalanced income classification on census records with gradient boosting and naive Bayes."""

import itertools
import random
from collections.abc import Iterable

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from modelyard.functions.draws import SEED
from modelyard.operators.evaluation import confusion_metrics
from modelyard.operators.ranking import shuffle_groups
from modelyard.operators.training import (
    fit_in_parallel,
    collect_category_levels,
    partition_for_training,
)
from modelyard.plans.census import (
    ANSWERS,
    CATEGORIES,
    CENSUS_FEATURES_SQL,
    band_numbers,
    conform_records,
    prepare_records,
    screen_columns,
    synthesise_records,
)
from modelyard.sources.delimited import read_train_and_test
from modelyard.sources.schemas import CENSUS_RECORDS
from modelyard.storage import new_run_path

# Numeric columns that are neither binned nor converted to flags.
RAW_NUMERIC_COLUMNS = ["weeks_worked", "employer_size", "survey_year"]

RESAMPLING_STRATEGIES = ["none", "under", "over", "smote"]


# Gradient-boosted trees


def fit_boosting_encoder(records: DataFrame) -> DataFrame:
    """Return the ordered feature list: one row per categorical ``level`` or numeric column.

    The encoder is fitted on the train split. Sparse and constant columns are dropped, as is the
    more redundant of each correlated pair. Numeric features include the ``mean`` for imputation.
    """
    train = conform_records(records).filter(F.col("split") == "train")
    dropped_cols = {
        name for name, _, status in screen_columns(train) if status != "keep"
    }
    categorical_cols = [name for name in CATEGORIES if name not in dropped_cols]
    numeric_cols = [name for name in RAW_NUMERIC_COLUMNS if name not in dropped_cols]

    levels = collect_category_levels(prepare_records(train), categorical_cols)
    means = train.agg(F.array(*map(F.avg, numeric_cols))).first()[0]
    feature_specs = [
        (name, level, None) for name in categorical_cols for level in levels[name]
    ]
    feature_specs += [
        (name, None, mean or 0.0) for name, mean in zip(numeric_cols, means)
    ]
    return records.sparkSession.createDataFrame(
        [(index, *spec) for index, spec in enumerate(feature_specs)],
        "place int, column_name string, level string, mean double",
    )


def encode_boosting_features(records: DataFrame, encoder: DataFrame) -> DataFrame:
    """Encode raw records as ``features`` vectors using a fitted or saved encoder."""
    feature_specs = sorted(encoder.collect())
    features = []
    for _, name, level, mean in feature_specs:
        value = F.col(name)
        if name in ANSWERS:
            answer = F.coalesce(value, F.lit("Unavailable"))
            known_levels = [
                row.level for row in feature_specs if row.column_name == name
            ]
            value = F.when(answer.isin(known_levels), answer).otherwise("Other")
        feature = (
            F.coalesce(value, F.lit(mean)) if level is None else value.eqNullSafe(level)
        )
        features.append(feature.cast("double"))
    vector = array_to_vector(F.array(*features)).alias("features")
    return band_numbers(conform_records(records)).select(
        "row_id", "split", "label", vector
    )


def income_class_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source_format: str = "parquet",
    rounds: int = 150,
    seed: int = SEED,
) -> DataFrame:
    """Classify the test records with gradient-boosted trees at thresholds of 50%, 40% and 30%.

    Minority-class probabilities rarely reach 50%, so the lower thresholds trade precision for
    recall. Reads the ``census_records`` table or, with ``source_format="csv"``, train.csv and
    test.csv. Writes ``predictions`` and a ``report`` of confusion counts and rates per threshold.
    """
    output_dir = output_dir or new_run_path(spark, "income_class_predictions")
    if source_format == "csv":
        records = read_train_and_test(spark, data_dir, CENSUS_RECORDS)
    else:
        records = spark.read.schema(CENSUS_RECORDS).parquet(
            f"{data_dir}/census_records.parquet"
        )

    encoded = encode_boosting_features(records, fit_boosting_encoder(records))
    train = encoded.filter(F.col("split") == "train")
    train = partition_for_training(train, "row_id", rows_per_task=10_000)
    classifier = GBTClassifier(
        maxIter=rounds, maxDepth=2, minInstancesPerNode=10, seed=seed
    )
    model = classifier.fit(train)

    percents = [50, 40, 30]
    class_cols = {
        f"class_at_{p}": (F.col("probability") > p / 100).cast("int") for p in percents
    }
    scored = (
        model.transform(encoded.filter(F.col("split") == "test"))
        .select(
            "row_id", "label", vector_to_array("probability")[1].alias("probability")
        )
        .withColumns(class_cols)
    )
    scored.write.parquet(f"{output_dir}/predictions")
    predictions = spark.read.parquet(f"{output_dir}/predictions")

    by_threshold = predictions.withColumn(
        "cutoff", F.explode(F.lit([p / 100 for p in percents]))
    )
    report = confusion_metrics(
        by_threshold, ["cutoff"], F.col("probability") > F.col("cutoff")
    )
    report.write.parquet(f"{output_dir}/report")
    return predictions


def income_random_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trials: int = 5,
    folds: int = 5,
    rounds: int = 150,
    seed: int = SEED,
) -> DataFrame:
    """Cross-validate random GBT hyperparameters on shared folds and rank the trials by accuracy.

    The best configuration is refitted on the full train split and saved as ``model``, alongside
    its ``encoder``.
    """
    output_dir = output_dir or new_run_path(spark, "income_random_search")
    records = spark.read.schema(CENSUS_RECORDS).parquet(
        f"{data_dir}/census_records.parquet"
    )
    encoder = fit_boosting_encoder(records)
    encoder.write.parquet(f"{output_dir}/encoder")
    train = encode_boosting_features(records, encoder).filter(F.col("split") == "train")
    examples = shuffle_groups(train, ["label"], "row_id", seed).select(
        "row_id", "features", "label", (F.col("position") % folds).alias("fold")
    )
    examples = partition_for_training(examples, "row_id", rows_per_task=50_000)

    rng = random.Random(seed)
    params = {
        trial: (
            rng.randint(3, 10),
            rng.uniform(0.01, 0.5),
            rng.uniform(0.5, 1),
            rng.uniform(0.5, 0.8),
            rng.randint(2, 10),
        )
        for trial in range(1, trials + 1)
    }

    def build_classifier(trial: int) -> GBTClassifier:
        max_depth, learning_rate, subsampling_rate, feature_fraction, min_leaf_size = (
            params[trial]
        )
        return GBTClassifier(
            maxIter=rounds,
            maxDepth=max_depth,
            stepSize=learning_rate,
            subsamplingRate=subsampling_rate,
            featureSubsetStrategy=str(feature_fraction),
            minInstancesPerNode=min_leaf_size,
            # Each tree level runs as a separate job, and short lineages reduce launch overhead.
            checkpointInterval=2,
            seed=seed,
        )

    train_sets = [
        examples.filter(F.col("fold") != fold).select("features", "label").checkpoint()
        for fold in range(folds)
    ]

    def score_fold(trial: int, fold: int) -> Row:
        model = build_classifier(trial).fit(train_sets[fold])
        scored = model.transform(examples.filter(F.col("fold") == fold))
        metrics = confusion_metrics(scored, [], F.col("prediction") == 1)
        return metrics.select("accuracy", "recall", "tnr").first()

    cv_scores, refitted_models = {}, {}

    def rank_trials(trial_ids: Iterable[int]) -> list[int]:
        return sorted(trial_ids, key=lambda trial: (-cv_scores[trial][0], trial))

    def cross_validate(trial: int) -> None:
        fold_scores = fit_in_parallel(
            spark, score_fold, [(trial, fold) for fold in range(folds)]
        )
        cv_scores[trial] = np.mean(fold_scores, axis=0).round(12).tolist()

    def run_trials(trial_ids: list[int], refit_best: bool) -> None:
        fit_in_parallel(spark, cross_validate, [(trial,) for trial in trial_ids])
        for best_trial in rank_trials(trial_ids)[:1] if refit_best else []:
            refitted_models[best_trial] = build_classifier(best_trial).fit(examples)

    # The trial with the deepest trees finishes last, so refit the best other trial while it runs.
    deepest_trial, *other_trials = sorted(params, key=params.get, reverse=True)
    fit_in_parallel(spark, run_trials, [([deepest_trial], False), (other_trials, True)])
    ranking = rank_trials(params)
    model = refitted_models.get(ranking[0]) or build_classifier(ranking[0]).fit(
        examples
    )
    model.save(f"{output_dir}/model")
    return spark.createDataFrame(
        [
            (trial, *params[trial], *cv_scores[trial], rank)
            for rank, trial in enumerate(ranking, 1)
        ],
        """trial int, max_depth int, learning_rate double, row_share double, column_share double,
        min_leaf int, accuracy double, tpr double, tnr double, place int""",
    )


# Naive Bayes


def count_category_levels(prepared: DataFrame, keys: list[str]) -> DataFrame:
    """Count rows per key, class and level, with the count, sum and sum of squares of weeks worked.

    These statistics are additive, so per-fold results can be combined into any training set. The
    constant feature ``everyone`` has a single level and provides the class totals.
    """
    weeks = F.col("weeks_worked").cast("double")
    return (
        prepared.withColumn("everyone", F.lit(""))
        .unpivot(
            [*keys, "label", "weeks_worked"],
            [*CATEGORIES, "everyone"],
            "feature",
            "level",
        )
        .filter(F.col("level").isNotNull())
        .groupBy(*keys, "label", "feature", "level")
        .agg(
            F.count("*").alias("rows"),
            F.count(weeks).alias("n"),
            F.sum(weeks).alias("total"),
            F.sum(weeks * weeks).alias("squares"),
        )
    )


def fit_naive_bayes(level_stats: DataFrame, keys: list[str]) -> DataFrame:
    """Fit one naive Bayes ``model`` per key from level statistics weighted by ``weight``.

    A model holds the log prior odds, a Gaussian for weeks worked per class, and the smoothed log
    likelihood ratio of every level. It stays small because rare levels are merged upstream.
    """
    stat_cols = ["rows", "n", "total", "squares"]
    class_sums = []
    for label, name in itertools.product((0, 1), stat_cols):
        weighted = F.when(
            F.col("label") == label, F.col("weight") * F.col(name)
        ).otherwise(0)
        class_sums.append(F.sum(weighted).alias(f"{name}_{label}"))
    aggregated = level_stats.groupBy(*keys, "feature", "level").agg(*class_sums)

    feature_window = Window.partitionBy(*keys, "feature")
    likelihoods, gaussians = [], []
    for label in (0, 1):
        row_count, n, total, sum_squares = (
            F.col(f"{name}_{label}") for name in stat_cols
        )
        likelihoods.append((row_count + 1) / F.sum(row_count + 1).over(feature_window))
        mean = F.try_divide(total, n)
        variance = F.try_divide(sum_squares - total * mean, n - 1)
        gaussians.append(F.struct(mean.alias("mean"), variance.alias("variance")))

    is_class_total = F.col("feature") == "everyone"
    entries = {
        name: F.collect_list(
            F.when(F.col("feature") == name, F.struct("level", "log_ratio"))
        )
        for name in CATEGORIES
    }
    model = F.struct(
        F.max(F.when(is_class_total, F.log(F.try_divide("rows_1", "rows_0")))).alias(
            "log_prior"
        ),
        F.max(F.when(is_class_total, F.array(*gaussians))).alias("curves"),
        *[F.map_from_entries(entries[name]).alias(name) for name in CATEGORIES],
    )
    return (
        aggregated.withColumn("log_ratio", F.log(likelihoods[1] / likelihoods[0]))
        .groupBy(*keys)
        .agg(model.alias("model"))
    )


def naive_bayes_log_odds(model: Column) -> Column:
    """Compute the log odds of class 1 for a prepared record, ignoring missing or unseen values."""
    log_densities = []
    for label in (0, 1):
        mean = model["curves"][label]["mean"]
        variance = model["curves"][label]["variance"]
        z_squared = F.try_divide((F.col("weeks_worked") - mean) ** 2, variance)
        log_densities.append(-(F.log(variance) + z_squared) / 2)

    log_odds = model["log_prior"] + F.zeroifnull(log_densities[1] - log_densities[0])
    for name in CATEGORIES:
        log_odds += F.zeroifnull(model[name][F.col(name)])
    return log_odds


def income_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the test records with naive Bayes on the categorical features and weeks worked."""
    records = spark.read.schema(CENSUS_RECORDS).parquet(
        f"{data_dir}/census_records.parquet"
    )
    prepared = prepare_records(conform_records(records))
    level_stats = count_category_levels(prepared.filter(F.col("split") == "train"), [])
    model = fit_naive_bayes(level_stats.withColumn("weight", F.lit(1)), [])
    return (
        prepared.filter(F.col("split") == "test")
        .withColumn("model", model.scalar())
        .select(
            "row_id", "label", naive_bayes_log_odds(F.col("model")).alias("log_odds")
        )
        .withColumn("prediction", (F.col("log_odds") > 0).cast("int"))
    )


def income_resampling_comparison(
    spark: SparkSession, data_dir: str, folds: int = 10, seed: int = SEED
) -> DataFrame:
    """Cross-validate naive Bayes with no resampling, undersampling, oversampling and SMOTE.

    Resampling happens within each training set, so held-out records are never duplicated or used
    as SMOTE inputs. All models (40 by default) are fitted from one table of per-fold statistics.
    """
    records = spark.read.schema(CENSUS_RECORDS).parquet(
        f"{data_dir}/census_records.parquet"
    )
    train = prepare_records(conform_records(records)).filter(F.col("split") == "train")
    # Assign folds round-robin; undersampling keeps every tenth majority-class record per fold.
    train = shuffle_groups(train, ["label"], "row_id", seed).withColumns(
        {
            "fold": F.col("position") % folds,
            "sampled": F.col("position") % (10 * folds) < folds,
        }
    )
    train = partition_for_training(train, "row_id", rows_per_task=10_000)
    minority_label = train.agg(F.when(F.avg("label") > 0.5, 0).otherwise(1)).first()[0]
    is_minority = F.col("label") == minority_label

    # "pool" identifies a training set: pool k contains every fold except fold k.
    pool_ids = F.explode(F.array_remove(F.lit(list(range(folds))), F.col("fold")))
    weight = (
        F.when((F.col("scheme") == "over") & is_minority, 15)
        .when((F.col("scheme") == "under") & ~is_minority & ~F.col("sampled"), 0)
        .otherwise(1)
    )
    observed_stats = (
        count_category_levels(train, ["fold", "sampled"])
        .withColumn("pool", pool_ids)
        .withColumn("scheme", F.explode(F.lit(RESAMPLING_STRATEGIES)))
        .withColumn("weight", weight)
        .filter(F.col("weight") > 0)
        .drop("fold", "sampled")
    )
    synthetic = synthesise_records(
        train.filter(is_minority).withColumn("pool", pool_ids), ANSWERS, seed
    )
    synthetic = band_numbers(synthetic).withColumn("label", F.lit(minority_label))
    synthetic_stats = count_category_levels(synthetic, ["pool"]).withColumns(
        {"scheme": F.lit("smote"), "weight": F.lit(1)}
    )
    models = fit_naive_bayes(
        observed_stats.unionByName(synthetic_stats), ["scheme", "pool"]
    )

    log_odds = naive_bayes_log_odds(F.col("model"))
    scored = train.join(F.broadcast(models), F.col("fold") == F.col("pool")).select(
        "scheme", "label", (F.zeroifnull(log_odds) > 0).alias("predicted")
    )
    return confusion_metrics(scored, ["scheme"], F.col("predicted")).select(
        "scheme",
        (F.col("tp") + F.col("fn")).alias("positives"),
        (F.col("fp") + F.col("tn")).alias("negatives"),
        "tp",
        "fp",
        "fn",
        "tn",
        "accuracy",
        F.col("recall").alias("tpr"),
        "tnr",
    )


# DuckDB reference query; the tests compare the job's output against it.

INCOME_NAIVE_BAYES_SQL = f"""
WITH prepared AS (
    SELECT f.*, weeks_worked FROM ({CENSUS_FEATURES_SQL}) f JOIN census_records USING (row_id)
), levels AS (
    SELECT row_id, split, label, feature, level
    FROM prepared UNPIVOT (level FOR feature IN ({", ".join(CATEGORIES)}))
), ratios AS (
    SELECT feature, level, sum(label) + 1 AS high, sum(1 - label) + 1 AS low,
           ln(high / sum(high) OVER (PARTITION BY feature))
               - ln(low / sum(low) OVER (PARTITION BY feature)) AS log_ratio
    FROM levels WHERE split = 'train' GROUP BY feature, level
), evidence AS (
    SELECT row_id, sum(log_ratio) AS evidence
    FROM levels JOIN ratios USING (feature, level) GROUP BY row_id
), classes AS (
    SELECT ln(nullif(sum(label), 0) / nullif(sum(1 - label), 0)) AS prior,
           avg(weeks_worked) FILTER (label = 0) AS m0, avg(weeks_worked) FILTER (label = 1) AS m1,
           nullif(var_samp(weeks_worked) FILTER (label = 0), 0) AS v0,
           nullif(var_samp(weeks_worked) FILTER (label = 1), 0) AS v1
    FROM prepared WHERE split = 'train'
)
SELECT row_id, label,
       prior + coalesce(evidence, 0) + coalesce((ln(v0 / v1) + pow(weeks_worked - m0, 2) / v0
                                                - pow(weeks_worked - m1, 2) / v1) / 2, 0)
           AS log_odds,
       (log_odds > 0)::INT AS prediction
FROM classes, prepared LEFT JOIN evidence USING (row_id) WHERE split = 'test'
"""
