"""Test decontamination against brute-force n-gram matching, using synthetic benchmark items."""

import pickle
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from modelyard.llm.decontamination import build_matcher, find_contamination, scan_texts
from tests.llm.corpus import documents, make_edge_case_rows, generate_text


def tokenize(text):
    lowered = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def reference_contamination(rows, items):
    ngram_index = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(1, len(words) - 9) if words else 0):
            item_key = "" if item_id is None else str(item_id)
            ngram_index.setdefault(tuple(words[start : start + 10]), set()).add(
                item_key
            )
    for doc_id, text in rows:
        words = tokenize(text)
        hit_positions = set()
        matched_items = set()
        for width in set(map(len, ngram_index)):
            for start in range(len(words) - width + 1):
                if item_keys := ngram_index.get(tuple(words[start : start + width])):
                    hit_positions.update(range(start, start + width))
                    matched_items |= item_keys
        yield doc_id, len(words), len(hit_positions), ",".join(
            sorted(matched_items)
        ), bool(hit_positions)


phrases = st.lists(st.sampled_from("aab"), max_size=14).map(" ".join)


@given(
    st.lists(phrases, min_size=1, max_size=6),
    st.lists(phrases, min_size=1, max_size=20),
)
def test_matcher_finds_all_overlapping_ngrams(items, parts):
    texts = [" ".join(parts), *parts[:3], " x ".join(parts)]
    matcher = build_matcher(
        pa.table({"item_id": list("uvwxyz")[: len(items)], "text": items}), 10
    )
    actual = scan_texts(matcher, pa.array(texts))
    expected = reference_contamination(enumerate(texts), zip("uvwxyz", items))
    for result, (_, n_words, n_hit, item_ids, _) in zip(actual, expected):
        n_covered = sum(span[1] - span[0] for span in result["spans"])
        assert (result["n_words"], n_covered, ",".join(result["item_ids"])) == (
            n_words,
            n_hit,
            item_ids,
        )


def test_20_mib_benchmark_uses_compact_matcher_and_single_scan(spark):
    rng = np.random.default_rng(0)
    vocabulary = np.array(generate_text(0, 50_000).split())
    word_ids = rng.zipf(1.1, (40_000, 100)) % len(vocabulary)
    items = pa.table(
        {"item_id": range(40_000), "text": list(map(" ".join, vocabulary[word_ids]))}
    )
    assert items["text"].nbytes > 20 * 2**20
    matcher = build_matcher(
        items.cast(pa.schema({"item_id": "string", "text": "string"})), 10
    )
    assert len(pickle.dumps(matcher)) < 150 * 2**20

    rows_read = spark.sparkContext.accumulator(0)

    def count_reads(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    rows = [
        (n, "zz " + " ".join(vocabulary[word_ids[n * 3999, 40 : 45 + n]]))
        for n in range(10)
    ]
    docs = documents(spark, rows, clashing=False)
    docs = docs.mapInArrow(count_reads, docs.schema)
    actual = find_contamination(docs, spark.createDataFrame(items)).collect()
    assert sorted((row.n_hit, row.item_ids) for row in actual) == [
        *[(0, [])] * 5,
        *[(5 + n, [str(n * 3999)]) for n in range(5, 10)],
    ]
    assert rows_read.value == len(rows)


def test_rejects_oversized_benchmark(spark):
    benchmark = spark.createDataFrame([(1, "a b c")], "item_id int, text string")
    with pytest.raises(ValueError, match="6 bytes"):
        find_contamination(documents(spark, []), benchmark, max_benchmark_bytes=5)


def test_edge_cases_match_reference(spark):
    rng = random.Random(0)
    passage = generate_text(1, 60)
    items = [
        (2, passage),
        (10, passage.upper()),
        (3, "Two-words"),
        (3, "漢字 😀"),
        (4, "?!"),
    ]
    items += [(5, None), (None, "x y"), (6, "x y y x"), (7, "y " * 11)]
    rows = make_edge_case_rows() + [
        (20, " ".join(passage.split()[:9])),
        (21, "atwo words, two wordsmiths"),
    ]
    rows += [(30 + n, ", ".join(rng.choices("xYYYY", k=25))) for n in range(30)]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    docs = documents(spark, rows)
    actual = find_contamination(docs, benchmark).collect()
    assert {(row.row, row.found, row.earlier) for row in actual} == {("extra",) * 3}
    assert Counter(
        (row.doc_id, row.n_words, row.n_hit, ",".join(row.item_ids), row.contaminated)
        for row in actual
    ) == Counter(reference_contamination(rows, items))


def test_question_and_answer_spans_index_into_original_text(spark):
    text = "Größe 😀 -- WHAT is,  the größe?! so so so Forty\ntwo."
    benchmark = spark.createDataFrame(
        [(1, "What is the größe?", "forty-two")], ["item_id", "question", "answer"]
    )
    docs = documents(spark, [(1, text)])
    row = find_contamination(docs, benchmark, ["question", "answer"]).first()
    matched_texts = [text[span.start : span.end] for span in row.spans]
    assert matched_texts == ["WHAT is,  the größe", "Forty\ntwo"]
    assert [span[:2] for span in row.spans] == [(2, 6), (9, 11)]


def test_empty_tables(spark):
    benchmark = spark.createDataFrame([(1, "a b")], "item_id int, text string")
    assert find_contamination(documents(spark, []), benchmark).count() == 0
    row = find_contamination(documents(spark, [(1, "a b")]), benchmark.limit(0)).first()
    assert (row.n_words, row.n_hit, row.contaminated) == (2, 0, False)
