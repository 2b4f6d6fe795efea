"""Tests for review subword and vector features, sentiment models and spelling correction."""

import itertools
import json
import string
import unicodedata

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from modelyard.plans import spelling
from tests.tables import write_tables


def join_sentiment_labels(predictions_df, data_dir):
    reviews = pd.read_parquet(f"{data_dir}/reviews.parquet")
    merged = predictions_df.toPandas().merge(reviews)
    assert set(merged.review_id) == set(reviews.review_id)
    assert merged.probability.between(0, 1).all()
    assert (merged.prediction == (merged.probability > 0.5)).all()
    assert ((merged.role == "test") == ~merged.sentiment.isin([0, 1])).all()
    return merged.assign(correct=merged.prediction == merged.sentiment).set_index(
        "review_id"
    )


def assert_minimises_penalised_log_loss(features, result):
    """Fit L2-regularised logistic regression by Newton's method and compare the probabilities."""
    x = features.reindex(result.index).fillna(0).assign(_intercept=1).to_numpy(float)
    is_train = (result.role == "train").to_numpy()
    weights = np.zeros(x.shape[1])
    penalty = np.diag([1.0] * (x.shape[1] - 1) + [0.0])
    for _ in range(12):
        p = 1 / (1 + np.exp(-x[is_train] @ weights))
        gradient = x[is_train].T @ (p - result.sentiment[is_train]) + penalty @ weights
        weights -= np.linalg.solve(
            x[is_train].T * (p * (1 - p)) @ x[is_train] + penalty, gradient
        )
    np.testing.assert_allclose(
        result.probability, 1 / (1 + np.exp(-x @ weights)), atol=1e-4
    )


def generate_single_edits(word, alphabet):
    splits = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return (
        {a + b[1:] for a, b in splits}
        | {a + b[1] + b[0] + b[2:] for a, b in splits if len(b) > 1}
        | {
            a + letter + b[skip:]
            for a, b in splits
            for letter in alphabet
            for skip in (0, 1)
        }
    )


def weighted_edit_distance(
    source, target, insert_cost=1, delete_cost=1, replace_cost=2
):
    costs = [j * insert_cost for j in range(len(target) + 1)]
    for i, source_char in enumerate(source, start=1):
        prev_costs, costs = costs, [i * delete_cost]
        for j, target_char in enumerate(target, start=1):
            diagonal_cost = prev_costs[j - 1] + replace_cost * (
                source_char != target_char
            )
            costs.append(
                min(prev_costs[j] + delete_cost, costs[-1] + insert_cost, diagonal_cost)
            )
    return costs[-1]


def test_weighted_edit_distance_matches_reference_for_custom_costs(spark):
    words = [
        "".join(word)
        for n in range(1, 6)
        for word in itertools.product("abc", repeat=n)
    ]
    pairs = {
        (word, candidate)
        for word in [*words, "abcdef", "abababab"]
        for edit in generate_single_edits(word, "abc")
        for candidate in generate_single_edits(edit, "abc") - {word, ""}
    }
    pairs = spark.createDataFrame(sorted(pairs), "word string, suggestion string")
    scored_df = spelling.filter_by_edit_distance(pairs)
    cost_configs = [
        (2, 3, 4),
        (1, 1, 1),
        (9, 7, 1),
        (1, 2, 9),
        (3, 2, 3),
        (0, 5, 2),
        (4, 4, 0),
    ]
    for i, costs in enumerate([*cost_configs, (0.5, 1.25, 0.75)]):
        scored_df = spelling.add_weighted_edit_distance(
            scored_df, *costs
        ).withColumnRenamed("price", f"at_{i}")
    rows = scored_df.drop("edits", "cost").collect()
    assert len(rows) == pairs.count()
    for word, candidate, *distances, fractional_distance in rows:
        assert distances == [
            weighted_edit_distance(word, candidate, *costs) for costs in cost_configs
        ], (word, candidate)
        assert fractional_distance == weighted_edit_distance(
            word, candidate, 0.5, 1.25, 0.75
        )
    with pytest.raises(ValueError, match="negative"):
        spelling.add_weighted_edit_distance(scored_df, 1, -1, 1)


def test_edit_costs_are_asymmetric_and_cover_only_out_of_vocabulary_words(
    spark, tmp_path
):
    long_word = "xy" * 5_000
    texts = ["ab abc abcd ab", f"{long_word}z qqqqqq b4", None]
    data_dir = write_tables(
        tmp_path,
        reviews=[{"review_id": n, "review": f"ABC ba {long_word}"} for n in (1, 2)],
        posts=[
            {"post_id": n, "payload": json.dumps({"text": x})}
            for n, x in enumerate(texts)
        ],
        word_lists=[],
    )
    result = spelling.word_pair_edit_costs(spark, data_dir)
    assert [dtype for _, dtype in result.dtypes] == [
        "string",
        "string",
        "int",
        "int",
        "int",
    ]
    assert sorted(result.collect()) == [
        ("ab", "abc", 1, 1, 2),
        ("ab", "ba", 1, 2, 5),
        ("abcd", "abc", 1, 1, 3),
        (f"{long_word}z", long_word, 1, 1, 3),
    ]


@pytest.mark.parametrize("start", ["", string.ascii_lowercase[4:], "xy" * 19])
def test_suggests_all_words_within_two_edits_with_correct_costs(spark, start):
    words = [
        "".join(letters)
        for n in range(1, 6)
        for letters in itertools.product("abc", repeat=n)
    ]
    vocab = set(words[3::2])
    expected = {}
    for word in set(words) - vocab:
        single_edits = generate_single_edits(word, "abc")
        for candidate in vocab & set().union(
            *(generate_single_edits(edit, "abc") for edit in single_edits)
        ):
            expected[start + word, start + candidate] = (
                1 if candidate in single_edits else 2,
                weighted_edit_distance(word, candidate),
            )
    expected |= {(start + term, start + term): (0, 0) for term in vocab}

    corpus_df = spark.createDataFrame(
        [(f"{start}{term} " * 2,) for term in vocab], "text string"
    )
    words_df = spark.createDataFrame([(start + word,) for word in words], "word string")
    result = spelling.suggest_spellings(corpus_df, words_df, runners_up=len(words))
    rows = result.select(
        F.struct("word", "suggestion"), F.struct("edits", "cost")
    ).collect()
    assert {tuple(pair): tuple(distances) for pair, distances in rows} == expected


def test_long_words_are_matched_without_truncation(spark):
    corpus_df = spark.createDataFrame(
        [(f"{'ab' * 10_000} {'z' * 300} " * 2,)], "text string"
    )
    words_df = spark.createDataFrame(
        [("z" * 299 + "y",), ("q" * 9_000,)], "word string"
    )
    (row,) = spelling.suggest_spellings(corpus_df, words_df).collect()
    assert (row.suggestion, row.edits, row.cost) == ("z" * 300, 1, 2)


def test_long_words_of_equal_length_match_only_within_two_edits(spark):
    term = "".join(np.random.default_rng(0).choice(list("abcdefg"), 20_000))
    corpus_df = spark.createDataFrame(
        [(f"{term} {'ha' * 10_000} " * 2,)], "text string"
    )
    typos = [
        term[:9_999] + "z" + term[10_000:],
        "z" + term[:15_000] + "z" + term[15_000:],
    ]
    words = [(word,) for word in (*typos, "lo" * 10_000, "zzz" + term[3:])]
    result = spelling.suggest_spellings(
        corpus_df, spark.createDataFrame(words, "word string")
    )
    assert sorted(result.select("edits", "cost", "word", "suggestion").collect()) == [
        (1, 2, typos[0], term),
        (2, 2, typos[1], term),
    ]
