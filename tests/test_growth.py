"""Scalability tests for steps whose row, task or file counts must stay small as input grows."""

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from modelyard.functions.draws import uniform
from modelyard.operators import matrices, networks, training
from modelyard.storage import ensure_checkpoint_dir


@pytest.mark.parametrize("trees", [GBTClassifier, DecisionTreeClassifier])
def test_trees_trained_on_pooled_rows_match_unpooled_predictions(spark, trees):
    ensure_checkpoint_dir(spark)
    amount = uniform(0, "amount", "id")
    category = (F.col("id") % 3).cast("double")
    label = (uniform(0, "label", "id") < amount * (1 + category) / 3).cast("int")
    df = spark.range(3000, numPartitions=2).select(
        "id",
        label.alias("label"),
        array_to_vector(F.array(amount, category)).alias("features"),
    )
    is_train = F.col("id") < 2500
    binned_df, pooled_df = training.pool_examples(df, is_train, seed=0)
    assert pooled_df.count() <= training.TREE_BINS * 3 * 2
    assert pooled_df.agg(F.sum("weight")).first()[0] == 2500

    estimator = trees(maxDepth=4, minInstancesPerNode=200, seed=0)
    if trees is GBTClassifier:
        estimator.setMaxIter(3)
    models = estimator.fit(binned_df.filter(is_train)), training.adapt_to_pooled_rows(
        estimator, 2500
    ).fit(pooled_df)
    expected, actual = (
        model.transform(binned_df)
        .orderBy("id")
        .select(vector_to_array("probability")[1])
        .collect()
        for model in models
    )
    assert len(set(expected)) >= 4
    np.testing.assert_allclose(actual, expected, atol=1e-9)


def test_scoring_multiple_networks_uses_one_python_eval_node(spark, capsys):
    models = [networks.init_network([2, 3, 2], seed) for seed in range(3)]
    df = spark.range(20, numPartitions=1).select(
        F.array("id", F.lit(1)).alias("inputs")
    )
    combined_df = df.select(networks.predict_class_probabilities(models, target=1))
    per_model_df = df.select(
        F.array(*[networks.network_outputs(model)[1] for model in models])
    )
    assert combined_df.collect() == per_model_df.collect()
    df.select(networks.predict_class_probabilities(models, target=1)).explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1


def test_large_partial_sums_are_merged_before_collecting_to_driver(spark, monkeypatch):
    dataframe_cls = type(spark.range(0))
    collected_rows = []
    collect = dataframe_cls.collect
    monkeypatch.setattr(
        dataframe_cls,
        "collect",
        lambda df: collected_rows.extend(collect(df)) or collected_rows,
    )

    def count_rows(batches):
        return (sum(map(len, batches)),)

    df = spark.range(100, numPartitions=5)
    assert matrices.sum_over_partitions(df, count_rows, to_driver=1) == (100,)
    assert len(collected_rows) == 1
