"""Tests for the shared operators against single-machine reference implementations."""

import time
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import functions as F

from modelyard.functions.draws import standard_normal, uniform
from modelyard.operators import networks, training
from modelyard.operators.evaluation import area_under_roc
from modelyard.operators.joins import join_lookup
from modelyard.operators.matrices import FAN_IN, as_lists, sum_over_partitions
from modelyard.operators.ranking import (
    exact_quantiles,
    add_running_totals,
    shuffle_groups,
)
from modelyard.operators.stages import fit_tree_encoder
from modelyard.storage import new_run_path, is_table_committed


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share a hot key and a sixth have a null key."""
    key = F.when(F.col("id") % 3 == 0, -1).when(F.col("id") % 6 != 1, F.col("id") % 500)
    return spark.range(6000).select(
        "id", key.alias("key"), (F.col("id") * 37 % 101).alias("value")
    )


def test_random_draws_have_expected_moments_and_are_uncorrelated(spark):
    samples_df = spark.range(20_000).select(
        uniform(1, "a", "id"),
        uniform(1, "b", "id"),
        uniform(2, "a", "id"),
        standard_normal(1, "a", "id"),
    )
    values = samples_df.toPandas().to_numpy()
    assert values[:, :3].min() >= 0 and values[:, :3].max() < 1
    assert values.mean(axis=0) == pytest.approx([0.5, 0.5, 0.5, 0], abs=0.02)
    assert values.std(axis=0) == pytest.approx([12**-0.5] * 3 + [1], abs=0.02)
    assert np.corrcoef(values.T) == pytest.approx(np.eye(4), abs=0.03)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_preserves_rows_and_spreads_hot_keys(
    spark, skewed, without_broadcasts, how
):
    lookup_df = skewed.where(~F.col("key").eqNullSafe(2)).groupBy("key").count()
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined_df = join_lookup(skewed, lookup_df, ["key"], how)
        result = (
            joined_df.withColumn("task", F.spark_partition_id())
            .toPandas()
            .sort_values("id")
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    expected = (
        skewed.toPandas().merge(lookup_df.toPandas(), how, on="key").sort_values("id")
    )
    np.testing.assert_array_equal(result.drop(columns="task"), expected)
    assert result.task.value_counts(normalize=True).max() < 0.3


def test_running_totals_accumulate_across_partitions(skewed):
    totals_df = add_running_totals(
        skewed, ["key"], [F.desc("id")], {"value": F.col("value")}
    )
    result = totals_df.toPandas().sort_values("id", ascending=False)
    groups = result.groupby("key", dropna=False).value
    assert result.value_so_far.tolist() == groups.cumsum().tolist()
    assert result.value_total.tolist() == groups.transform("sum").tolist()


def test_group_shuffle_is_a_permutation_independent_of_partitioning(spark, skewed):
    baseline = shuffle_groups(skewed, ["key"], "id", 1).toPandas().sort_values("id")
    for _, group in baseline.groupby("key", dropna=False):
        assert sorted(group.position) == list(range(len(group)))
        assert set(group.group_size) == {len(group)}

    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        rerun = (
            shuffle_groups(skewed.repartition(5), ["key"], "id", 1)
            .toPandas()
            .sort_values("id")
        )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    reseeded = shuffle_groups(skewed, ["key"], "id", 2).toPandas().sort_values("id")
    assert (
        baseline.position.tolist()
        == rerun.position.tolist()
        != reseeded.position.tolist()
    )


def test_quantiles_interpolate_like_numpy(skewed):
    quantiles = {"low": 0.0, "third": 1 / 3, "median": 0.5, "high": 1.0}
    result = exact_quantiles(skewed, ["key"], "value", quantiles).toPandas()
    result = result.set_index("key").sort_index()
    groups = skewed.toPandas().groupby("key", dropna=False).value
    for name, quantile in quantiles.items():
        np.testing.assert_allclose(result[name], groups.quantile(quantile))


def test_auc_gives_half_credit_to_tied_scores(spark):
    scored_df = spark.createDataFrame(
        [(1, 0.9), (1, 0.5), (0, 0.5), (0, 0.1)], ["label", "score"]
    )
    assert area_under_roc(scored_df, []).first().auc == 0.875


def test_partition_sums_are_tree_aggregated(spark):
    def summarise_partition(batches):
        ids = np.concatenate([np.empty(0), *(batch["id"] for batch in batches)])
        return len(ids), np.array([ids.sum(), (ids**2).sum()])

    count, sums = sum_over_partitions(
        spark.range(50, numPartitions=2 * FAN_IN + 1), summarise_partition
    )
    assert (count, *sums) == (50, 1225, 40425)


@pytest.mark.parametrize("classifies", [True, False])
@pytest.mark.parametrize("tuned_words", [0, 10])
@pytest.mark.parametrize("activation", ["relu", "tanh"])
@pytest.mark.parametrize("dropout", [0.0, 0.4])
def test_backpropagation_matches_finite_differences(
    classifies, tuned_words, activation, dropout
):
    rng = np.random.default_rng(2)
    layer_sizes = [3, 5, 4, 3 if classifies else 1]
    network = networks.init_network(layer_sizes, 0, classifies, 0.5, 2.0, activation)
    network = replace(network, tuned_words=tuned_words)
    weights = rng.normal(size=len(network.weights) + 3 * tuned_words)
    dropout_mask = (rng.random((4, 5)) >= dropout) / (1 - dropout)
    target = np.array([0, 2, 1, 1])
    inputs = as_lists(rng.normal(size=(4, 3)))
    ids = [[0, 0, 3], [], [9, 1], [3]]
    batch = pa.record_batch({"inputs": inputs, "ids": ids, "target": target})

    def loss_fn(candidate_weights):
        outputs = networks._compute_activations(
            network, candidate_weights, batch, dropout_mask
        )[-1]
        if classifies:
            return -networks._log_softmax(outputs)[np.arange(4), target].mean()
        return ((outputs[:, 0] - target) ** 2).mean()

    grad_indices, grad_values = networks._compute_gradient(
        network, weights, batch, dropout_mask
    )
    gradient = np.zeros_like(weights)
    gradient[grad_indices] = grad_values
    deltas = 1e-6 * np.eye(len(weights))
    expected = [
        (loss_fn(weights + delta) - loss_fn(weights - delta)) / 2e-6 for delta in deltas
    ]
    np.testing.assert_allclose(gradient, expected, atol=1e-6)


def test_max_norm_constraint_holds_for_every_unit():
    points = np.random.default_rng(3).normal(size=(500, 4))
    data = {
        "role": ["train"] * 500,
        "target": 50 * points[:, 0],
        "inputs": as_lists(points),
    }
    max_squared_norms = []
    for limit in (np.inf, 2.0):
        initial = networks.init_network(
            [4, 6, 1], 0, False, activation="tanh", weight_limit=limit
        )
        _, trained = networks.train_on_batches(
            initial, 0.1, 10, [0], [pa.record_batch(data)]
        )
        layers, _ = networks._unpack_layers(trained, trained.weights)
        max_squared_norms.append(
            max((matrix**2).sum(axis=0).max() for matrix, _ in layers)
        )
    assert max_squared_norms[0] > 10 and max_squared_norms[1] == pytest.approx(
        2, rel=1e-5
    )


def test_network_trains_across_partitions_and_resumes_from_checkpoint(spark, tmp_path):
    points = np.random.default_rng(3).normal(size=(2000, 2))
    labels = (points[:, 0] * points[:, 1] > 0).astype(int)
    roles = ["train", "train", "train", "holdout"] * 500
    table = pa.table({"role": roles, "target": labels, "inputs": as_lists(points)})
    examples_df = spark.createDataFrame(table).repartition(4).cache()

    initial = networks.init_network([2, 16, 2], seed=0)
    history = list(networks.train_epochs(examples_df, initial, 5, 0.03, 16, seed=0))
    trained, (train_metrics, holdout_metrics) = history[-1]
    assert (train_metrics.epoch, train_metrics.examples, holdout_metrics.examples) == (
        4,
        1500,
        500,
    )
    assert holdout_metrics.accuracy > 0.9
    target_prob = F.get(networks.network_outputs(trained), "target")
    expected_loss = (
        examples_df.where(F.col("role") == "holdout")
        .select(-F.log(target_prob))
        .toPandas()
        .mean()
        .item()
    )
    assert holdout_metrics.loss == pytest.approx(expected_loss, rel=1e-4)

    networks.save_network(spark, history[1][0], str(tmp_path))
    checkpoint = networks.load_network(spark.read.parquet(str(tmp_path)))
    *_, (resumed, _) = networks.train_epochs(
        examples_df, checkpoint, 5, 0.03, 16, seed=0
    )
    np.testing.assert_array_equal(resumed.weights, trained.weights)
    with pytest.raises(ValueError, match="no train examples"):
        next(
            networks.train_epochs(
                examples_df.limit(0), replace(initial), 1, 0.1, 16, seed=0
            )
        )


def test_leaf_paths_match_mllib_leaf_assignments(spark):
    df = spark.range(200).select(
        (F.col("id") % 4).alias("kind"), F.col("id").alias("amount")
    )
    df = df.withColumn(
        "label", F.sin("amount") + F.col("kind") % 2 * F.col("amount") / 50
    )
    examples_df = fit_tree_encoder(df, "amount", ["kind"], ["amount"])(df)
    tree = DecisionTreeRegressor(maxDepth=4, leafCol="leaf").fit(examples_df)
    paths = training.extract_leaf_paths(tree)

    for row in tree.transform(examples_df).collect():
        for condition in paths[int(row.leaf)]:
            _, feature_index, *operator_tokens, operand = condition.split(" ")
            value = row.features[int(feature_index)]
            split_values = list(map(float, operand.strip("{}").split(",")))
            is_left = (
                value in split_values
                if "in" in operator_tokens
                else value <= split_values[0]
            )
            assert is_left == (operator_tokens in (["in"], ["<="]))


def test_parallel_fit_cancels_timed_out_fits_and_keeps_completed_results(spark):
    def fit(num_rows, num_jobs):
        df = spark.range(num_rows, numPartitions=1)
        return sum(
            len(df.agg(F.max(F.xxhash64("id"))).collect()) for _ in range(num_jobs)
        )

    assert fit(1, 1) == 1
    start_time = time.monotonic()
    param_sets = [(1, 2), (10**13, 1), (10, 10**6)]
    assert training.fit_in_parallel(spark, fit, param_sets, start_time + 8) == [
        2,
        None,
        None,
    ]
    assert time.monotonic() - start_time < 20


def test_parallel_fit_cancels_remaining_fits_on_failure(spark):
    def fit(divisor):
        return spark.range(10**13 // divisor).agg(F.max(F.xxhash64("id"))).first()

    with pytest.raises(ZeroDivisionError):
        training.fit_in_parallel(spark, fit, [(1,), (0,)])


def test_training_partitioning_is_independent_of_cluster_size(
    spark, skewed, monkeypatch
):
    partition_assignments = []
    for cores in (2, 40):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        partitioned_df = training.partition_for_training(
            skewed, "id", rows_per_task=100
        )
        partition_assignments.append(
            partitioned_df.select("id", F.spark_partition_id()).collect()
        )
    assert partition_assignments[0] == partition_assignments[1]


def test_kernel_features_approximate_gaussian_kernel(spark):
    rff_col = training.gaussian_kernel_features(
        [F.col("id") / 2], 0.3, frequencies=4000, seed=0
    )
    features = np.array(
        [row[0] for row in spark.range(6).select(vector_to_array(rff_col)).collect()]
    )
    pairwise_diffs = np.subtract.outer(np.arange(6), np.arange(6)) / 2
    np.testing.assert_allclose(
        features @ features.T, np.exp(-0.3 * pairwise_diffs**2), atol=0.04
    )


def test_run_paths_are_unique_and_under_checkpoint_dir(spark):
    run_path = new_run_path(spark, "job")
    assert run_path.startswith(spark.sparkContext.getCheckpointDir())
    assert run_path != new_run_path(spark, "job") and not is_table_committed(
        spark, run_path
    )
    spark.range(1).write.parquet(run_path)
    assert is_table_committed(spark, run_path)
