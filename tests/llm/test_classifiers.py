"""Test the language and quality models on held-out documents and edge cases."""

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from modelyard.llm import languages
from modelyard.llm.languages import (
    document_languages,
    fit_language_model,
    identify_languages,
    sample_examples,
)
from modelyard.llm.quality import (
    SCORE_STEP,
    document_quality,
    fit_quality_model,
    fit_isotonic_curve,
    add_text_statistics,
    score_quality,
    compute_text_statistics,
)
from tests.llm.corpus import documents, make_edge_case_rows
from tests.tables import auc


def assign_folds(pdf, num_folds):
    return pdf.doc_id.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % num_folds)


def to_sorted_pandas(df):
    return df.toPandas().sort_values("doc_id", ignore_index=True)


def test_predicts_held_out_languages_without_label_leakage(spark, data_dir, tmp_path):
    docs = pd.read_parquet(f"{data_dir}/documents.parquet")
    result = to_sorted_pandas(document_languages(spark, data_dir))
    held_out = result[result.held_out].merge(docs)
    assert (
        len(result) == len(docs)
        and (result.held_out == (assign_folds(result, 3) == 1)).all()
    )
    accuracy = (held_out.lang_pred == held_out.lang).mean()
    assert accuracy > 0.97 and held_out.score.mean() == pytest.approx(
        accuracy, abs=0.02
    )
    assert held_out.rejected.mean() < 0.02

    docs.loc[assign_folds(docs, 3) == 1, "lang"] = "leaked"
    docs[::-1].to_parquet(tmp_path / "documents.parquet", index=False)
    pd.testing.assert_frame_equal(
        to_sorted_pandas(document_languages(spark, str(tmp_path))), result
    )


def test_language_id_handles_edge_cases_and_uses_full_text(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    longest_by_lang = dict(
        docs.groupBy("lang").agg(F.max_by("text", "n_chars")).collect()
    )
    rows = make_edge_case_rows() + [
        (20, "12 + 3 = 15"),
        (21, "ოთხი ენა არ არის ეს " * 5),
    ]
    rows += [
        (22, longest_by_lang["fr"] + longest_by_lang["de"] * 20),
        (23, longest_by_lang["es"].upper()),
    ]
    model = fit_language_model(docs)
    predictions = identify_languages(documents(spark, rows), model).collect()
    by_id = {
        row.doc_id: (row.lang_pred, row.score, row.rejected) for row in predictions
    }
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert [by_id[doc_id] for doc_id in (1, 2, 3, 20)] == [("und", 0, True)] * 4
    assert by_id[21][0] in model.languages and by_id[21][2]
    assert (by_id[22][0], by_id[23][0]) == ("de", "es")


@pytest.mark.parametrize(
    "known", ["en es fr", "de es fr", "de en fr", "de en es", "de en", "es"]
)
def test_rejects_languages_unseen_in_training(spark, data_dir, known):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").where(
        F.col("text").rlike(r"\p{L}")
    )
    is_known = F.col("lang").isin(known.split())
    held_out = F.col("doc_id") % 2 == 1
    model = fit_language_model(docs.where(is_known & ~held_out))
    predictions = identify_languages(docs.where(held_out), model)
    rejection_rates = dict(
        predictions.groupBy(is_known)
        .agg(F.avg(F.col("rejected").cast("int")))
        .collect()
    )
    assert rejection_rates[False] >= 0.9 and rejection_rates[True] <= 0.02


def reference_language_scores(model, text):
    """Compute reference scores by averaging subword embeddings and counting common subwords."""
    letters = (f"   {text.lower()} ").encode().translate(languages.LETTERS_ONLY)
    size, padded = len(letters), letters + b"   "

    def hash_subword(start, length):
        return (
            int.from_bytes(padded[start : start + length], "little")
            * 0x9E3779B1
            % 2**32
            >> 15
        )

    buckets = [
        hash_subword(start, length) for start in range(size) for length in (2, 3, 4)
    ]
    logits = model.embeddings[:, buckets].astype(float).mean(axis=1) @ model.output
    exp_logits = np.exp(logits * model.sharpness * size / (size + model.half_length))
    in_word_buckets = [
        hash_subword(start, 4)
        for start in range(size)
        if b" " not in padded[start + 1 : start + 3]
    ]
    is_common, threshold, steepness, half_count = model.familiarity
    margin = (is_common[in_word_buckets].sum() - threshold * len(in_word_buckets)) / (
        len(in_word_buckets) + half_count
    )
    return (
        exp_logits
        / exp_logits.sum()
        / (1 + np.exp(-steepness * margin) / languages.KNOWN_LANGUAGE_ODDS)
    )


def test_language_scores_match_reference_and_ties_pick_first_language(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").where(
        F.col("text").rlike(r"\p{L}")
    )
    model = fit_language_model(docs)
    excerpts = docs.withColumn(
        "text", F.concat(F.lit("a"), F.left("text", F.col("doc_id") % 90))
    )
    for row in identify_languages(docs.union(excerpts), model).collect():
        scores = reference_language_scores(model, row.text)
        assert row.score == pytest.approx(scores.max(), abs=1e-4)
        assert row.lang_pred == model.languages[scores.argmax()]

    uniform_model = model._replace(output=0 * model.output)
    assert {
        row.lang_pred for row in identify_languages(docs, uniform_model).collect()
    } == {"de"}


def test_sample_is_bounded_and_keeps_rare_languages(spark):
    rows = [(f"common text {n}", "aa") for n in range(3000)] + [
        ("rare", "bb"),
        ("x", None),
    ] * 50
    sample = sample_examples(
        spark.createDataFrame(rows, ["text", "lang"]), 100, 2**20, seed=1
    )
    sampled_langs = sample["lang"].to_pylist()
    assert (
        25 < len(sample) <= 100
        and sampled_langs.count("bb") == 1
        and None not in sampled_langs
    )


def test_language_id_handles_empty_training_set(spark):
    empty_df = documents(spark, []).withColumn("lang", F.lit("en"))
    model = fit_language_model(empty_df)
    assert identify_languages(empty_df, model).count() == 0
    row = identify_languages(documents(spark, [(1, "some words")]), model).first()
    assert (row.lang_pred, row.score, row.rejected) == ("und", 0, True)


def test_predicts_held_out_quality_without_label_leakage(spark, data_dir, tmp_path):
    labels = pd.read_parquet(f"{data_dir}/labels.parquet")
    result = to_sorted_pandas(document_quality(spark, data_dir))
    held_out = result[result.held_out].merge(labels)
    assert (
        result.held_out == (assign_folds(result, 5) == 0)
    ).all() and result.score.between(0, 1).all()
    assert (result.predicted == (result.score >= 0.3)).all()
    assert auc(held_out.quality, held_out.score) > 0.9
    assert (
        (held_out.score - held_out.quality) ** 2
    ).mean() < held_out.quality.var() / 3

    labels.loc[assign_folds(labels, 5) == 0, "quality"] = 0
    null_labels = labels.assign(quality=pd.array([None] * len(labels), "Int32"))
    pd.concat([labels, labels, null_labels]).to_parquet(
        tmp_path / "labels.parquet", index=False
    )
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    pd.testing.assert_frame_equal(
        to_sorted_pandas(document_quality(spark, str(tmp_path))), result
    )


def test_kernel_model_learns_ring_boundary_regardless_of_partitioning(spark):
    points = np.random.default_rng(0).normal(size=(45_000, 2))
    in_ring = np.abs(np.hypot(*points.T) - 1.2) < 0.4
    examples = spark.createDataFrame(
        pa.table({"statistics": list(points), "label": in_ring})
    )
    models = [
        fit_quality_model(examples.repartition(num_partitions), waves=64)
        for num_partitions in (1, 5)
    ]
    phases = (points - points.mean(axis=0)) @ models[0].frequencies
    x = np.column_stack([np.cos(phases) / 8, np.sin(phases) / 8, np.ones(len(points))])
    weights = np.linalg.solve(x.T @ x + 0.1 * np.eye(129), x.T @ in_ring)
    for model in models:
        np.testing.assert_allclose(model.weights, weights, atol=1e-5)
    scored = score_quality(examples, models[1]).toArrow().to_pandas()
    # A linear classifier cannot beat an AUC of 0.5 on a ring.
    assert auc(scored.label.astype(int), scored.score) > 0.8
    assert scored.score.mean() == pytest.approx(in_ring.mean(), abs=0.005)


def test_calibration_curve_uses_leave_one_out_scores(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(60, 2))
    labels = (points[:, 0] + rng.normal(size=60) > 0).astype(float)
    examples = spark.createDataFrame(
        pa.table({"statistics": list(points), "label": labels})
    )
    model = fit_quality_model(examples, waves=16)
    phases = (points - points.mean(axis=0)) @ model.frequencies
    x = np.column_stack([np.cos(phases) / 4, np.sin(phases) / 4, np.ones(60)])

    def fit_ridge(rows):
        return np.linalg.solve(
            x[rows].T @ x[rows] + 0.1 * np.eye(33), x[rows].T @ labels[rows]
        )

    loo_scores = np.array(
        [x[row] @ fit_ridge(np.arange(60) != row) for row in range(60)]
    )
    calibration_data = pd.DataFrame({"rows": 1, "score": loo_scores, "label": labels})
    knots, probs = fit_isotonic_curve(
        calibration_data.groupby(loo_scores // SCORE_STEP).sum().to_numpy()
    )
    scores = x @ fit_ridge(np.arange(60))
    expected = 0.999 * np.interp(scores, knots, probs) + 0.001 * (scores + 1) / 3
    actual = score_quality(examples, model).toArrow()["score"]
    np.testing.assert_allclose(actual, expected, atol=1e-6)


def test_isotonic_curve_pools_violators():
    knots, probs = fit_isotonic_curve(
        [(2, 0.2, 0), (1, 0.3, 1), (3, 1.5, 1), (2, 1.8, 2)]
    )
    assert knots == pytest.approx([0.1, 0.45, 0.9]) and probs == pytest.approx(
        [0, 0.5, 1]
    )


def test_text_statistics_are_independent_of_batching():
    texts = ["a a", "a a b\na a b", None, "", "b", "B! 12 ###"]
    unbatched = [
        compute_text_statistics(pa.array([text], pa.string()))[0] for text in texts
    ]
    np.testing.assert_allclose(compute_text_statistics(pa.array(texts)), unbatched)


def test_quality_handles_edge_cases_with_one_class_or_no_labels(spark):
    features_df = add_text_statistics(documents(spark, make_edge_case_rows()))
    model = fit_quality_model(features_df.withColumn("label", F.lit(1)))
    scores = score_quality(features_df, model).toPandas().score
    assert len(scores) == len(make_edge_case_rows()) and scores.between(0.99, 1).all()

    empty_df = add_text_statistics(documents(spark, [])).withColumn("label", F.lit(1))
    assert (
        fit_quality_model(empty_df) is None
        and score_quality(empty_df, model).count() == 0
    )
    assert score_quality(features_df, None).first().score == 0.5
