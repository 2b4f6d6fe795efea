"""Tests for approximate purchase profiling and purchase amount models."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from modelyard.operators.groups import GroupAggregator, aggregate_groups
from tests.tables import rmse


@pytest.fixture
def table(data_dir):
    return pd.read_parquet(f"{data_dir}/purchases.parquet")


def relative_holdout_error(result, column="prediction"):
    """Return the holdout RMSE relative to a baseline that predicts the training mean."""
    train = result[result.role == "train"]
    holdout = result[result.role == "holdout"]
    assert np.isfinite(result[column]).all()
    assert 0.2 <= len(holdout) / (len(train) + len(holdout)) <= 0.3
    return rmse(holdout.purchase - holdout[column]) / rmse(
        holdout.purchase - train.purchase.mean()
    )


def test_custom_aggregator_handles_small_and_large_groups(spark):
    small_df = spark.createDataFrame(
        [(1, 2), (1, 2), (1, 8), (None, 5)], "key int, value bigint"
    )
    df = small_df.union(spark.range(200_000).select(F.lit(7), "id"))

    def compute_sum_and_count(value_counts):
        counts = value_counts["count"].to_numpy()
        return np.array([value_counts["value"].to_numpy() @ counts, counts.sum()])

    mean_agg = GroupAggregator(
        compute_sum_and_count, np.add, lambda acc: (acc[0] / acc[1],), "mean double"
    )
    means_df = aggregate_groups(df, ["key"], ["value"], mean_agg)
    assert dict(means_df.collect()) == {1: 4, None: 5, 7: 99_999.5}
