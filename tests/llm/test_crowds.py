"""Test near-duplicate search on templated texts and connected components on long chains."""

import random

import pytest
from pyspark.sql import functions as F

from modelyard.llm import near_duplicates
from modelyard.llm.texts import document_key
from modelyard.storage import ensure_checkpoint_dir
from tests.llm.corpus import documents, generate_text, split_words


def make_templated_texts(num_texts, num_duplicates=10):
    """Build texts that are half shared template, plus near duplicates of the first `num_duplicates`."""
    rows = [
        (doc_id, f"{generate_text(0, 60)} {generate_text(doc_id + 1, 60)}")
        for doc_id in range(num_texts)
    ]
    return rows + [
        (-1 - doc_id, f"{text} more") for doc_id, text in rows[:num_duplicates]
    ]


def reference_neighbours(rows):
    """Map each document ID to its near duplicates using all-pairs Jaccard similarity."""
    shingles_by_id = {
        doc_id: {tuple(words[start : start + 5]) for start in range(len(words) - 4)}
        for doc_id, words in ((doc_id, split_words(text)) for doc_id, text in rows)
    }
    return {
        doc_id: [
            other_id
            for other_id, other_shingles in shingles_by_id.items()
            if other_id != doc_id
            and len(shingles & other_shingles) / len(shingles | other_shingles) >= 0.8
        ]
        for doc_id, shingles in shingles_by_id.items()
    }


def test_link_counts_in_oversized_buckets_match_reference(
    spark, monkeypatch, without_broadcasts
):
    monkeypatch.setattr(near_duplicates, "CROWD_TEXTS", 3)
    # With 14 extra words, exactly 80% of a text's shingles come from the template.
    rows = make_templated_texts(120) + [(500, generate_text(0, 60))]
    rows += [
        (500 + extra, f"{generate_text(0, 60)} {generate_text(900 + extra, extra)}")
        for extra in range(1, 17)
    ]
    expected = {
        doc_id: len(neighbours)
        for doc_id, neighbours in reference_neighbours(rows).items()
    }
    actual = near_duplicates.find_near_duplicates(documents(spark, rows)).select(
        "doc_id", "n_links"
    )
    assert dict(actual.collect()) == expected and (expected[514], expected[515]) == (
        1,
        0,
    )


def test_links_do_not_cross_candidate_components(spark):
    ensure_checkpoint_dir(spark)
    # Each template has two texts of 45 shingles, sharing 40 (at the threshold) or 39 (below it).
    rows = []
    for template in range(60):
        suffix_length = 5 + template % 2
        for variant in range(2):
            text = f"{generate_text(template, 49 - suffix_length)} {generate_text(1000 + len(rows), suffix_length)}"
            rows.append((2 * template + variant, text))
    # Random slices of one text cover the full range of overlap ratios.
    words = generate_text(7000, 400).split()
    rng = random.Random(0)
    for slice_id in range(200, 400):
        start = rng.randrange(340)
        rows.append((slice_id, " ".join(words[start : start + rng.randrange(10, 60)])))

    texts = documents(spark, rows).select(document_key().alias("document"), "text")
    components = near_duplicates.find_candidate_components(texts, 5, 0.8).select(
        "document.id", "root.id"
    )
    root_by_id = {doc_id: doc_id for doc_id, _ in rows} | dict(components.collect())
    links = [
        (doc_id, other_id)
        for doc_id, neighbours in reference_neighbours(rows).items()
        for other_id in neighbours
    ]
    assert len(links) > 150 and all(
        root_by_id[doc_id] == root_by_id[other_id] for doc_id, other_id in links
    )
    assert [root_by_id[doc_id] for doc_id in range(4)] == [0, 0, 2, 3]


@pytest.mark.parametrize(
    "count, copied", [(1000, 10), (4000, 10), (1000, 1000), (4000, 4000)]
)
def test_candidate_pairs_grow_at_most_linearly(spark, monkeypatch, count, copied):
    monkeypatch.setattr(near_duplicates, "CROWD_TEXTS", 16)
    fill_buckets = near_duplicates.fill_buckets
    pair_counts = []

    def count_pairs(*args):
        buckets = fill_buckets(*args)
        sizes = buckets.groupBy("band", "bucket").count()
        pair_counts.append(
            sizes.agg(F.sum(F.col("count") * (F.col("count") - 1) / 2)).first()[0]
        )
        return buckets

    monkeypatch.setattr(near_duplicates, "fill_buckets", count_pairs)
    actual = near_duplicates.find_near_duplicates(
        documents(spark, make_templated_texts(count, copied))
    )
    # A text collides with its near duplicate in up to 40 bands, and with unrelated texts in
    # buckets that are not oversized.
    pair_limit = count if copied < count else 50 * copied
    assert (
        actual.filter(~F.col("kept")).count() == copied and pair_counts[0] < pair_limit
    )


def test_oversized_bucket_of_near_duplicates_skips_pruning(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CROWD_TEXTS", 16)
    monkeypatch.delattr(near_duplicates, "find_loners")
    rows = [
        (doc_id, f"{generate_text(0, 100)} {generate_text(doc_id + 1, 3)}")
        for doc_id in range(200)
    ]
    actual = near_duplicates.find_near_duplicates(documents(spark, rows))
    assert actual.groupBy("class_id", "n_links").count().collect() == [(0, 199, 200)]


def test_long_chain_forms_single_component(spark):
    ensure_checkpoint_dir(spark)
    edges = spark.range(1, 3000).select("id", F.col("id") - 1).toDF("document", "root")
    components = near_duplicates.connected_components(edges)
    assert components.groupBy("root").count().collect() == [(0, 2999)]
