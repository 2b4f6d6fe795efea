"""Tests that networks trained in shared data passes match networks trained separately."""

import math

import numpy as np
from pyspark.sql import functions as F

from modelyard.functions.draws import uniform
from modelyard.operators import matrices, networks


def test_networks_share_data_passes_and_match_separate_training(spark, monkeypatch):
    x1 = uniform(0, "first", "id")
    x2 = uniform(0, "second", "id")
    examples_df = spark.range(0, 2000, 1, 2).select(
        F.lit("train").alias("role"),
        F.array(x1, x2).cast("array<float>").alias("inputs"),
        (x1 * x2 + uniform(0, "noise", "id")).alias("target"),
    )
    initial_networks = [
        networks.init_network(
            [2, 5, 1], 0, False, activation="tanh", dropout=0.2, weight_limit=1.0
        ),
        networks.init_network([2, 8, 8, 1], 0, False),
    ]
    expected = []
    for initial in initial_networks:
        prev_loss = math.inf
        for network, (metrics,) in networks.train_epochs(
            examples_df, initial, 4, 0.01, 32, 0
        ):
            if metrics.loss > 0.98 * prev_loss:
                break
            prev_loss = metrics.loss
        expected.append(network)

    passes = []

    def record_pass(*args):
        passes.append(1)
        return matrices.sum_over_partitions(*args)

    monkeypatch.setattr(networks, "sum_over_partitions", record_pass)
    actual = networks.train_until_converged(
        examples_df, initial_networks, 4, 0.01, 32, 0, min_progress=0.02
    )
    assert len(passes) == 1 + max(network.epochs_done for network in expected)
    for actual_network, expected_network in zip(actual, expected, strict=True):
        np.testing.assert_array_equal(actual_network.weights, expected_network.weights)
