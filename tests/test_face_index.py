"""Test indexed face matching against a brute-force search of the gallery."""

import numpy as np
import pyarrow as pa

from modelyard.operators.matrices import as_lists
from modelyard.plans import faces
from tests.tables import run_sql

FACE_KEYS = ["path", *faces.BOX_COLUMNS]


def join_approximate_and_exact_results(spark, folder):
    approximate = faces.face_recognition_indexed(spark, folder).toPandas()
    exact = run_sql(folder, faces.FACE_RECOGNITION_SQL).to_pandas()
    assert list(approximate) == list(exact) and len(approximate) == len(exact)
    return approximate.merge(exact, on=FACE_KEYS, suffixes=("", "_exact"))


def test_recall_for_known_faces_is_at_least_90_percent(spark, samples):
    approximate = faces.face_recognition_indexed(spark, f"{samples}/sf0.1").toPandas()
    exact = faces.face_recognition(spark, f"{samples}/sf0.1").toPandas()
    joined = approximate.merge(exact, on=FACE_KEYS, suffixes=("", "_exact"))
    is_known = joined.distance_exact <= 180
    matches_exact = joined.gallery_path == joined.gallery_path_exact
    assert (
        len(joined) == len(exact)
        and is_known.mean() > 0.5
        and matches_exact[is_known].mean() >= 0.9
    )
    assert joined.person[~is_known].isna().all()
    np.testing.assert_allclose(
        joined.distance[matches_exact], joined.distance_exact[matches_exact]
    )


def test_handles_edge_case_and_empty_tables(spark, odd_dir, empty_dir):
    joined = join_approximate_and_exact_results(spark, odd_dir).dropna()
    assert (joined.distance >= joined.distance_exact - 1e-6).all()
    assert join_approximate_and_exact_results(spark, empty_dir).empty


def test_index_compares_under_one_percent_of_probe_gallery_pairs(spark, monkeypatch):
    comparison_count = spark.sparkContext.accumulator(0)
    chi_square = faces.chi_square

    def chi_square_spy(gallery_vectors):
        def compute_distances(probes):
            comparison_count.add(len(probes) * len(gallery_vectors))
            return chi_square(gallery_vectors)(probes)

        return compute_distances

    # Synthetic LBP codes, four pixels per cell. Each probe is a gallery image with about a third
    # of its codes replaced.
    rng = np.random.default_rng(0)
    cell_offsets = faces.NUM_LBP_CODES * np.arange(64).repeat(4)
    codes = rng.integers(faces.NUM_LBP_CODES, size=(8000, 256))
    probe_codes = np.where(rng.random((100, 256)) < 1 / 3, codes[-100:], codes[:100])
    probes, gallery = (
        spark.createDataFrame(
            pa.table(
                {
                    key: range(len(lbp_codes)),
                    "vector": as_lists(lbp_codes + cell_offsets),
                }
            )
        )
        for key, lbp_codes in (("query_id", probe_codes), ("item_id", codes[:-100]))
    )
    monkeypatch.setattr(faces, "chi_square", chi_square_spy)
    matches = faces.match_by_index(
        probes, gallery, keys=64, bins_per_key=3, seed=0
    ).collect()
    assert sorted((row.query_id, row.item_id) for row in matches) == [
        (n, n) for n in range(100)
    ]
    assert comparison_count.value < 100 * 7900 / 100
