"""Tests for similarity search, PCA, translation and trained embeddings against NumPy references."""

import numpy as np
import pandas as pd
import pytest
from modelyard.plans import embeddings
from modelyard.sources.ingest import ingest_word_vector_files
from tests.tables import write_tables


def reference_pca(matrix):
    _, singular_values, axes = np.linalg.svd(
        matrix - matrix.mean(axis=0), full_matrices=False
    )
    components = [axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes[:2]]
    return singular_values[:2] ** 2 / (len(matrix) - 1), np.array(components)


def test_pca_skips_incomplete_vectors(spark, any_dir):
    vectors = pd.read_parquet(f"{any_dir}/embeddings.parquet").embedding.dropna()
    matrix = np.array(
        [v for v in vectors if len(v) == 64 and np.isfinite(v).all()], float
    )
    variances, components = reference_pca(matrix)

    result = embeddings.embedding_principal_axes(spark, any_dir).toPandas()
    result = result.sort_values(["axis", "dim"])
    np.testing.assert_allclose(result.loading, components.ravel(), atol=1e-9)
    np.testing.assert_allclose(result.explained_variance, variances.repeat(64))
    np.testing.assert_allclose(result.dim_mean, np.tile(matrix.mean(axis=0), 2))


def test_cooccurrences_are_counted_symmetrically_within_each_document(spark):
    docs = [(["a", "b", "a", "c"],), (["c"],), ([],), (["b", "a"],)]
    counts_df = embeddings.count_cooccurrences(
        spark.createDataFrame(docs, "tokens array<string>"), 2
    )
    expected = {"aa": 2, "ab": 3, "ba": 3, "ac": 1, "ca": 1, "bc": 1, "cb": 1}
    assert sorted((a + b, n) for a, b, n in counts_df.collect()) == sorted(
        expected.items()
    )


def test_trained_vectors_cover_frequent_words_and_load_as_pretrained(spark, tmp_path):
    data_dir = write_tables(tmp_path, word_lists=[])
    texts = [
        "Red <b>café</b> green",
        "blue café green",
        "alone",
        None,
        "<br />",
    ] * 3 + ["red rare"]
    reviews = pd.DataFrame(
        {"review_id": range(len(texts)), "review": texts, "sentiment": None}
    )
    reviews.to_csv(tmp_path / "reviews.tsv", sep="\t", index=False)
    result = embeddings.review_word_vector_training(
        spark, data_dir, data_dir, "tsv", passes=3
    ).toPandas()
    expected_counts = {"red": 4, "blue": 3, "café": 6, "green": 6, "alone": 3}
    assert (
        dict(zip(result.word, result.word_count)) == expected_counts
        and len(result) == 5 * 50
    )

    vectors = result.pivot(index="dim", columns="word", values="component")
    assert (
        vectors.red @ vectors.blue == pytest.approx(1)
        and vectors.red @ vectors.green < 0.9
    )
    assert (vectors.alone == 0).all()
    loaded = (
        ingest_word_vector_files(spark, f"{data_dir}/vectors")
        .toPandas()
        .sort_values("word")
    )
    assert set(loaded.lang) == {"src"}
    np.testing.assert_allclose(np.stack(loaded.vector), vectors.T, atol=1e-6)


def test_empty_reviews_table_produces_no_vectors(spark, empty_dir):
    assert embeddings.review_word_vector_training(spark, empty_dir).count() == 0
