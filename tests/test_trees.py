"""Tests for target encoding, mean-initialised boosting and bagging against reference results."""

import itertools

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import functions as F

from modelyard.functions.draws import standard_normal, uniform
from modelyard.operators import stages
from modelyard.operators.stages import fit_group_figures, fit_tree_encoder
from modelyard.operators.training import encode_splits


def with_features(df, *columns):
    metadata = {"ml_attr": {"num_attrs": len(columns)}}
    vector = array_to_vector(F.array(*columns).cast("array<double>"))
    return df.withColumn("features", vector).withMetadata("features", metadata)


def collect_feature_vectors(encoded_df):
    return [
        row.features.toArray().tolist() for row in encoded_df.orderBy("id").collect()
    ]


def test_tree_learns_rare_category_in_high_cardinality_column(spark):
    category = F.when(F.col("id") < 3, 100).otherwise(F.col("id") % 199 * 2 + 1)
    df = spark.range(2000).select(
        "id", F.format_string("L%03d", category).alias("kind")
    )
    df = df.withColumn("label", (F.col("kind") == "L100").cast("double"))
    encoder = fit_tree_encoder(df, "id", ["kind"], [])
    tree = DecisionTreeRegressor(maxDepth=1).fit(encoder(df))
    assert all(
        row.prediction == row.label for row in tree.transform(encoder(df)).collect()
    )


@pytest.mark.parametrize("inline_levels", [0, 256])
def test_saved_encoder_output_matches_for_inline_and_joined_lookups(
    spark, tmp_path, monkeypatch, without_broadcasts, inline_levels
):
    monkeypatch.setattr(stages, "INLINE_LEVELS", inline_levels)
    schema = "id int, kind string, amount int, label double"
    train_rows = [
        (1, "a", 2, 9.0),
        (2, "a", 4, 6.0),
        (3, "", None, 1.0),
        (4, None, 9, 0.0),
    ]
    encoder = fit_tree_encoder(
        spark.createDataFrame(train_rows, schema), "id", ["kind"], ["amount"]
    )
    PipelineModel([encoder]).save(str(tmp_path / "model"))

    test_rows = [
        (1, "a", 1, None),
        (2, "", 1, None),
        (3, None, None, None),
        (4, "new", 7, None),
    ]
    loaded_model = PipelineModel.load(str(tmp_path / "model"))
    encoded_df = loaded_model.transform(spark.createDataFrame(test_rows, schema))
    assert collect_feature_vectors(encoded_df) == [
        [19 / 3, 1],
        [2.5, 1],
        [2, 5],
        [4, 7],
    ]


def test_target_encoding_of_unique_ids_does_not_leak_labels(spark):
    df = spark.range(12_000).withColumns(
        {"kind": F.col("id"), "label": F.col("id") % 2}
    )
    encoder = fit_tree_encoder(df, "id", ["kind"], [])
    assert np.unique(collect_feature_vectors(encoder(df, learning=True))).tolist() == [
        0.5
    ]
    assert np.unique(collect_feature_vectors(encoder(df))).tolist() == [0.25, 0.75]


def test_low_cardinality_encoding_uses_literal_instead_of_join(spark, capsys):
    df = spark.range(50).withColumns({"kind": F.col("id") % 3, "label": F.col("id")})
    fit_tree_encoder(df, "id", ["kind"], [])(df).explain()
    plan = capsys.readouterr().out
    assert "Join" not in plan and "json" not in plan.lower()


def test_holdout_labels_do_not_affect_target_encoding(spark):
    is_holdout, encodings = F.col("id") % 4 == 0, []
    for shift in (0, 1000):
        label = F.col("id") % 7 + F.when(is_holdout, shift).otherwise(0)
        df = spark.range(200).withColumns({"kind": F.col("id") % 3, "label": label})
        (encoded_df,) = encode_splits(df, "id", ["kind"], [], [is_holdout])
        encodings.append(sorted(row.features[0] for row in encoded_df.collect()))
    assert encodings[0] == encodings[1]


def test_group_aggregates_impute_nulls_and_fall_back_to_defaults(spark):
    schema = "id int, key string, value double"
    train_df = spark.createDataFrame(
        [(1, "a", 1.0), (2, "a", 2.0), (3, None, 7.0)], schema
    )
    aggs = {"value": F.avg("value"), "rows": F.count("*")}
    stage = fit_group_figures(
        train_df, ["key"], aggs, fills=("value",), defaults={"rows": 0}
    )
    test_rows = [(1, "a", None), (2, "a", 5.0), (3, None, None), (4, "b", None)]
    actual = (
        stage.transform(spark.createDataFrame(test_rows, schema))
        .orderBy("id")
        .collect()
    )
    assert [row[2:] for row in actual] == [(1.5, 2), (5.0, 2), (7.0, 1), (None, 0)]


@pytest.fixture
def wavy(spark):
    df = spark.range(3000).withColumns(
        {f"x{n}": uniform(n, "x", "id") for n in range(4)}
    )
    label = (
        5000 + 1000 * F.sin(9 * F.col("x0")) + 300 * standard_normal(0, "noise", "id")
    )
    return with_features(
        df.withColumn("label", label), "x0", "x1", "x2", "x3"
    ).coalesce(2)


def reference_tree_predictions(pdf, weights, max_depth):
    """Fit a sample-weighted Gini tree on columns a and b and return its prediction for each row."""
    predictions = pd.Series(0, pdf.index)

    def impurity(node):
        total = weights[node.index].sum()
        positives = weights[node.index] @ node.label
        return positives * (total - positives) / total if total else np.inf

    def grow_tree(node, remaining_depth):
        splits = [
            (node[node[col] <= threshold], node[node[col] > threshold])
            for col in "ab"
            for threshold in (0, 1)
        ]
        best_split = min(splits, key=lambda children: sum(map(impurity, children)))
        if remaining_depth and sum(map(impurity, best_split)) < impurity(node) - 1e-9:
            for child in best_split:
                grow_tree(child, remaining_depth - 1)
        else:
            predictions[node.index] = int(
                np.average(node.label, weights=weights[node.index]) > 0.5
            )

    grow_tree(pdf, max_depth)
    return predictions
