"""Test exact and near-duplicate detection against brute-force reference implementations."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from modelyard.llm import near_duplicates
from modelyard.llm.exact_duplicates import (
    split_into_chunks,
    drop_duplicates,
    find_exact_duplicates,
)
from modelyard.llm.near_duplicates import (
    connected_components,
    find_near_duplicates,
    near_duplicate_classes,
    compute_required_matches,
)
from modelyard.llm.texts import texts_to_bytes
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_documents,
    split_words,
)


def nulls_last(doc_id):
    return doc_id is None, doc_id or 0


def reference_exact_duplicate_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: nulls_last(row[0])):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return Counter(
        (doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for rank, doc_id in enumerate(ids)
    )


def reference_near_duplicate_clusters(rows):
    shingle_sets = []
    for words in (split_words(text) for _, text in rows):
        shingle_sets.append(
            {" ".join(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
        )
    adjacency = [[] for _ in rows]
    for i, left in enumerate(shingle_sets):
        for j, right in enumerate(shingle_sets[:i]):
            if 9 * len(left & right) >= 4 * (len(left) + len(right)):
                adjacency[i].append(j)
                adjacency[j].append(i)
    labels, prev_labels = [doc_id for doc_id, _ in rows], None
    while labels != prev_labels:
        prev_labels = labels
        candidate_labels = (
            [prev_labels[k] for k in (i, *neighbours)]
            for i, neighbours in enumerate(adjacency)
        )
        labels = [min(ids, key=nulls_last) for ids in candidate_labels]
    return Counter(
        (row[0], root, len(neighbours))
        for row, root, neighbours in zip(rows, labels, adjacency)
    )


@pytest.mark.parametrize("fingerprint_bits", [64, 2])
def test_exact_dedup_handles_edge_cases_and_fingerprint_collisions(
    spark, fingerprint_bits
):
    blocks = [generate_text(seed, 200) for seed in range(2)]
    rows = make_edge_case_rows() + [(20, "".join(blocks)), (21, "".join(blocks[::-1]))]
    rows += [(30 + n, "ab" * (3000 + n % 3)) for n in range(9)]
    actual = find_exact_duplicates(documents(spark, rows), 64, fingerprint_bits).drop(
        "document"
    )
    assert Counter(map(tuple, actual.collect())) == reference_exact_duplicate_groups(
        rows
    )


def test_chunk_boundaries_are_content_defined():
    text = generate_text(0, 20_000)
    chunks, *_ = split_into_chunks(*texts_to_bytes(pa.array([text])), 256).tolist()
    batch = pa.array(["abc", "", text, "x" + text])
    *_, batched_chunks, shifted_chunks = split_into_chunks(
        *texts_to_bytes(batch), 256
    ).tolist()
    assert b"".join(chunks).decode() == text and max(map(len, chunks)) <= 2048
    assert batched_chunks == chunks and len(
        set(shifted_chunks) - set(chunks)
    ) <= 2 < len(chunks)


def test_drop_duplicates_keeps_one_full_row_per_group(spark, without_broadcasts):
    rows = make_edge_case_rows() + [(100 + n, "a hot copy") for n in range(200)]
    docs = documents(spark, rows).withColumn("tags", F.create_map(F.lit("a"), F.lit(1)))
    deduplicated_df = drop_duplicates(docs, find_exact_duplicates(docs))
    assert deduplicated_df.columns == docs.columns
    expected = Counter(
        (row[0], "extra")
        for row in reference_exact_duplicate_groups(rows).elements()
        if row[3]
    )
    assert (
        Counter(map(tuple, deduplicated_df.select("doc_id", "document").collect()))
        == expected
    )


@pytest.mark.parametrize("operator", [find_exact_duplicates, find_near_duplicates])
def test_handles_empty_input_and_all_null_texts(spark, operator):
    assert operator(documents(spark, [])).count() == 0
    actual = operator(documents(spark, [(1, None), (2, None)]))
    assert sorted(actual.select("doc_id", "kept").collect()) == [(1, True), (2, False)]


def test_near_dedup_matches_reference_on_sample_documents(spark, data_dir):
    actual = near_duplicate_classes(spark, data_dir).collect()
    assert Counter(row[:3] for row in actual) == reference_near_duplicate_clusters(
        read_documents(data_dir)
    )
    assert all(row.kept == (row.doc_id == row.class_id) for row in actual)


def test_near_dedup_handles_edge_cases_chains_and_multi_block_components(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 16)
    rng = random.Random(0)
    rows = make_edge_case_rows()
    for n in range(150):
        words = generate_text(10, 150).split()
        for position in rng.sample(range(150), n % 4):
            words[position] = f"edit{n}"
        rows.append((100 + n, " ".join(words)))
    # Only nearby texts in the chain are similar. The last three rows test similarity at exactly
    # 80% and just below.
    chain = generate_text(11, 400).split()
    ids = rng.sample(range(300, 340), 40)
    rows += [
        (doc_id, " ".join(chain[7 * n : 7 * n + 100])) for n, doc_id in enumerate(ids)
    ]
    rows += [
        (400 + n_words, " ".join(generate_text(12, 104).split()[:n_words]))
        for n_words in (104, 84, 83)
    ]
    actual = find_near_duplicates(documents(spark, rows)).select(
        "doc_id", "class_id", "n_links"
    )
    assert Counter(map(tuple, actual.collect())) == reference_near_duplicate_clusters(
        rows
    )


def test_pruning_bound_is_where_the_posterior_crosses_the_tolerance():
    def compute_posterior_tail(matches):
        density = [
            step**matches * (10_000 - step) ** (32 - matches) for step in range(10_000)
        ]
        return sum(density[8000:]) / sum(density)

    min_matches = compute_required_matches(32, 0.8, 1e-5)
    assert (
        compute_posterior_tail(min_matches - 1)
        < 1e-5
        <= compute_posterior_tail(min_matches)
    )


def test_connected_components_merges_roots_with_shared_child(spark):
    edges = spark.createDataFrame(
        [(9, 1), (9, 2), (8, 2), (8, 3), (5, 4)], ["document", "root"]
    )
    assert dict(connected_components(edges).collect()) == {9: 1, 8: 1, 3: 1, 2: 1, 5: 4}
