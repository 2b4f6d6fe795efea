"""Test product quantisation against brute-force k-means over all subvector-centroid pairs."""

import hashlib
import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from modelyard.llm import vector_codes
from modelyard.llm.vector_codes import decode_vector, encode_vectors, fit_codebooks

SCHEMA = "vec_id bigint, embedding array<float>, label int, code string, error string, tree int"


def reference_nearest_centroids(points, codebook):
    distances = ((points[:, None].astype(np.int64) - codebook[None]) ** 2).sum(axis=2)
    return distances.argmin(axis=1), distances.min(axis=1)


def reference_quantise(vectors, entries=256, iterations=4):
    """Return the codebooks and each vector's code and error. Vectors must be sorted by ID."""
    integers = np.floor(np.array(vectors, np.float32).astype(float) * 1024).astype(
        np.int64
    )
    codebooks, codes, errors = [], [], 0
    for points in np.hsplit(integers, 4):
        codebook = points[:entries].copy()
        for _ in range(iterations):
            assignments, _ = reference_nearest_centroids(points, codebook)
            for entry in set(assignments):
                codebook[entry] = (
                    points[assignments == entry].sum(axis=0)
                    // (assignments == entry).sum()
                )
        assignments, distances = reference_nearest_centroids(points, codebook)
        codebooks, codes, errors = (
            [*codebooks, codebook],
            [*codes, assignments],
            errors + distances,
        )
    return (
        np.array(codebooks),
        [bytes(code) for code in np.array(codes).T.tolist()],
        errors.tolist(),
    )


def table(spark, rows):
    return spark.createDataFrame(
        [(*row, None, "x", "y", 1) for row in rows], SCHEMA
    ).repartition(3)


def make_clustered_vectors(seed, count, width=8):
    rng = np.random.default_rng(seed)
    centres = rng.integers(-5000, 5000, (12, width))
    return centres[rng.integers(12, size=count)] + rng.integers(-9, 9, (count, width))


@pytest.mark.parametrize("spread", [2, 50, 2**27])
def test_tree_assignments_and_totals_match_brute_force(spread):
    rng = np.random.default_rng(spread)
    points = rng.integers(-spread, spread, (3000, 3)).astype(np.int32)
    codebook = points[:40].astype(np.int64)
    tree = vector_codes.build_tree(points, leaf_points=8)
    expected, _ = reference_nearest_centroids(points, codebook)
    assert (vector_codes.assign_points(tree, codebook) == expected).all()

    sums = np.zeros_like(codebook)
    counts = np.zeros(40, np.int64)
    vector_codes.accumulate_cluster_totals(tree, codebook, sums, counts)
    assert (counts == np.bincount(expected, minlength=40)).all()
    assert (
        sums == [points[expected == entry].sum(axis=0) for entry in range(40)]
    ).all()


def test_ball_tree_bounds_points_and_prunes_to_one_centroid_per_cluster():
    points = make_clustered_vectors(1, 5000).astype(np.int32)
    tree = vector_codes.build_tree(points)
    for start, count, total, radius in zip(
        tree.firsts, tree.counts, tree.sums, tree.radii
    ):
        node_points = tree.points[start : start + count]
        assert (node_points.sum(axis=0) == total).all()
        assert (
            np.linalg.norm(node_points - total / count, axis=1).max() <= radius + 1e-9
        )

    centroids = points[
        np.unique(vector_codes.choose_anchors(points * 1.0, 12), True)[1]
    ]
    ball_candidates = list(
        vector_codes.iter_ball_candidates(tree, centroids.astype(np.int64))
    )
    assert [len(candidates) for _, candidates in ball_candidates] == [1] * 12


def test_job_matches_reference_k_means(spark, data_dir):
    expected = (
        pq.read_table(f"{data_dir}/embeddings.parquet").sort_by("vec_id").to_pandas()
    )
    codebooks, codes, expected["error"] = reference_quantise(
        expected.embedding.tolist()
    )
    actual = (
        vector_codes.embedding_codes(spark, data_dir).toPandas().sort_values("vec_id")
    )
    assert actual.code.tolist() == [code.hex() for code in codes]
    assert actual.error.tolist() == expected.error.tolist()
    assert (
        actual.label_error.tolist()
        == expected.groupby("label").error.transform("sum").tolist()
    )
    serialised = ",".join(str(value) for value in codebooks.ravel())
    assert set(actual.codebooks_sha256) == {
        hashlib.sha256(serialised.encode()).hexdigest()
    }


def test_skewed_vectors_with_distance_ties_match_reference(spark):
    vectors = (np.random.default_rng(2).integers(-2, 2, (3000, 8)) / 1024).tolist()
    vectors[::3] = [vectors[0]] * 1000
    expected_codebooks, codes, errors = reference_quantise(vectors, entries=16)
    df = table(spark, enumerate(vectors))
    codebooks = fit_codebooks(df, entries=16)
    actual = encode_vectors(df, codebooks).orderBy("vec_id").collect()
    assert (codebooks.entries == expected_codebooks).all()
    assert [(row.code, row.error) for row in actual] == list(zip(codes, errors))


def test_drops_invalid_vectors_and_pads_short_vectors(spark):
    invalid_vectors = [
        None,
        [1.0, None, 2.0, 3.0],
        [math.nan] * 4,
        [0.0, 0.0, 0.0, -math.inf],
    ]
    valid_rows = [
        (1, [-0.0001, 0.5, 0.25]),
        (2, []),
        (2, [9.0] * 4),
        (2, [9.0] * 4),
        (None, [1.0] * 4),
    ]
    df = table(spark, [*((0, vector) for vector in invalid_vectors), *valid_rows])
    codebooks = fit_codebooks(df)
    assert codebooks.entries[0].ravel().tolist() == [-1, 0, 9216, 9216, 1024]

    encoded_df = encode_vectors(df, codebooks).withColumn(
        "back", decode_vector("code", codebooks)
    )
    assert encoded_df.columns == [*df.columns, "back"]
    assert sorted(
        (row.code.hex(), row.error, row.back) for row in encoded_df.collect()
    ) == [
        ("00000000", 0, [-1 / 1024, 0.5, 0.25, 0.0]),
        ("01010100", 0, [0.0] * 4),
        *[("02020202", 0, [9.0] * 4)] * 2,
        ("04040404", 0, [1.0] * 4),
    ]


def test_high_dimensional_vectors_match_reference(spark):
    vectors = (make_clustered_vectors(3, 20, width=20_000) / 4096).tolist()
    df = table(spark, enumerate(vectors))
    actual = (
        encode_vectors(df, fit_codebooks(df, entries=5)).orderBy("vec_id").collect()
    )
    assert [row.code for row in actual] == reference_quantise(vectors, entries=5)[1]


def test_input_without_valid_vectors_returns_no_rows(spark):
    df = table(spark, [(1, None)])
    assert encode_vectors(df, fit_codebooks(df)).count() == 0
    empty_df = df.limit(0)
    assert encode_vectors(empty_df, fit_codebooks(empty_df)).count() == 0


def test_rejects_components_too_large_for_exact_distances(spark):
    with pytest.raises(ValueError, match="smaller scale"):
        fit_codebooks(table(spark, [(1, [1e30] * 4)]))
