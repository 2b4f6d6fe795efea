"""Test SimHash components against bit-by-bit fingerprints and an all-pairs comparison."""

import random
import string

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from modelyard.llm import simhash
from modelyard.llm.exact_duplicates import drop_duplicates
from modelyard.llm.texts import iter_text_blocks
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_documents,
    split_words,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_fingerprint(text):
    words = split_words((text or "").translate(ASCII_LOWERCASE_TABLE))
    shingles = [
        words[i : i + 3] for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(fingerprints, max_distance=3):
    """Return the smallest index in each fingerprint's connected component."""
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    labels = np.arange(len(values))
    previous_labels = None
    while not np.array_equal(labels, previous_labels):
        labels, previous_labels = (
            np.where(adjacency, labels, len(values)).min(axis=1),
            labels,
        )
    return labels.tolist()


def reference_simhash_clusters(rows):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    labels = reference_connected_components(fingerprints)
    return [
        (row[0], value, rows[label][0])
        for row, value, label in zip(rows, fingerprints, labels)
    ]


def test_job_matches_all_pairs_reference(spark, data_dir):
    actual = simhash.simhash_components(spark, data_dir).orderBy("doc_id").collect()
    expected = reference_simhash_clusters(read_documents(data_dir))
    assert [row[:3] for row in actual] == [
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in expected
    ]
    assert 0 < sum(not row.kept for row in actual) < len(actual) / 2


def test_edge_case_rows_match_all_pairs_reference(spark):
    rows = [
        *make_edge_case_rows(),
        (20, "TWO Words"),
        (21, "É"),
        (22, "é"),
        (23, "a b c d"),
        (24, "a " * 9),
    ]
    docs = documents(spark, rows)
    result_df = simhash.find_similar_fingerprints(docs).checkpoint()
    actual = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id)
        for row in result_df.collect()
    ]
    assert sorted(actual, key=str) == sorted(reference_simhash_clusters(rows), key=str)
    components = set(reference_connected_components([value for _, value, _ in actual]))
    assert drop_duplicates(docs, result_df).count() == len(components)


@pytest.mark.parametrize(
    "distance, block_size", [(3, 1024), (3, 8), (1, 1024), (4, 1024)]
)
def test_components_match_reference_for_chains_and_hot_buckets(
    spark, distance, block_size
):
    rng = random.Random(distance)
    fingerprints = {0, 7, 2**64 - 1, 2**63, 1, 2**32}
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(10):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
            fingerprints.add(value)
    # Create a hot bucket of fingerprints that share their upper 32 bits.
    fingerprints |= {(0xABCDEF12 << 32) | rng.getrandbits(18) for _ in range(300)}
    signed = np.sort(np.array(list(fingerprints), np.uint64).view(np.int64))

    distinct_df = spark.createDataFrame(pa.table({"fingerprint": signed})).checkpoint()
    actual = dict(
        simhash.connect_fingerprints(distinct_df, distance, block_size).collect()
    )
    expected = signed[reference_connected_components(signed.view(np.uint64), distance)]
    assert [actual.get(value, value) for value in signed.tolist()] == expected.tolist()


def test_covering_code_has_one_error_pattern_per_syndrome():
    table = simhash.build_syndrome_table(simhash.COVERING_RADIUS)
    assert table == [[0], *([1 << bit] for bit in range(31))]


def test_skewed_near_duplicate_cluster_matches_reference(spark, without_broadcasts):
    template = generate_text(1, 150)
    rows = [(number, f"{template} {generate_text(number, 3)}") for number in range(300)]
    rows += [(number, generate_text(number, 20)) for number in range(300, 900)]
    result_df = simhash.find_similar_fingerprints(documents(spark, rows), block_size=32)
    actual = sorted((row.doc_id, row.component_id) for row in result_df.collect())
    assert actual == [
        (doc_id, component_id)
        for doc_id, _, component_id in reference_simhash_clusters(rows)
    ]


@pytest.mark.parametrize(
    "text", [generate_text(1, 400), "a " * 900, "x" * 999, " " * 99 + "a b", "é" * 99]
)
def test_text_blocks_contain_every_ngram_exactly_once(text):
    texts = pa.array(["first", text, None, "last"])
    for by_words, units in ((True, text.encode().split()), (False, text.encode())):
        ngrams = []
        for rows, blocks, offset in iter_text_blocks(texts, 2, by_words, limit=64):
            if rows.start <= 1 < rows.stop:
                data = blocks.cast(pa.large_binary())[1 - rows.start].as_py()
                block_units = data.split() if by_words else data
                ngrams += [
                    (offset + i, block_units[i : i + 3])
                    for i in range(len(block_units) - 2)
                ]
        assert ngrams == [(i, units[i : i + 3]) for i in range(len(units) - 2)]


def test_empty_input_returns_no_rows(spark):
    assert simhash.find_similar_fingerprints(documents(spark, [])).count() == 0
