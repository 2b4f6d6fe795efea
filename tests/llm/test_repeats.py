"""Test repeated word and byte removal against a brute-force lookup of all windows."""

import hashlib
import random
import re
import tracemalloc
from collections import Counter, defaultdict
from itertools import compress

import numpy as np
import pyarrow as pa
import pytest

from modelyard.llm import anchors
from modelyard.llm.repeats import (
    list_repeats,
    remove_repeated_bytes,
    remove_repeated_words,
    repeated_byte_removal,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_documents,
    split_words,
)


def find_removed_spans(keep_mask):
    return tuple((run.start(), len(run[0])) for run in re.finditer(b"\0+", keep_mask))


def reference_remove_repeated_words(rows, window):
    texts = [
        (doc_id, split_words(text))
        for doc_id, text in {(i, text or "") for i, text in rows}
    ]
    counts = Counter(
        hash(tuple(words[i : i + window]))
        for _, words in texts
        for i in range(len(words))
    )
    for doc_id, words in texts:
        keep_mask = bytearray([1] * len(words))
        for i in range(len(words) - window + 1):
            if counts[hash(tuple(words[i : i + window]))] > 1:
                keep_mask[i : i + window] = bytes(window)
        yield doc_id, len(words), keep_mask.count(0), find_removed_spans(
            keep_mask
        ), " ".join(compress(words, keep_mask))


def reference_remove_repeated_bytes(rows, window):
    seen = set()
    texts = {(doc_id, (text or "").encode()) for doc_id, text in rows}
    for doc_id, data in sorted(texts, key=lambda row: (row[0] is None, row[0] or 0)):
        keep_mask = bytearray([1] * len(data))
        for i in range(len(data) - window + 1):
            if data[i : i + window] in seen:
                keep_mask[i : i + window] = bytes(window)
            seen.add(data[i : i + window])
        yield doc_id, len(data), keep_mask.count(0), find_removed_spans(
            keep_mask
        ), bytes(compress(data, keep_mask))


def collect_results(result_df):
    return Counter(
        (*row[:3], tuple(map(tuple, row.spans)), row[4]) for row in result_df.collect()
    )


def make_repetitive_rows(units, count=120):
    """Generate small-alphabet texts with shared substrings, periodic runs and a common passage."""
    rng = random.Random(0)
    texts = []
    common_passage = rng.choices(units, k=30)
    for _ in range(count):
        text = rng.choices(units, k=rng.randrange(40))
        source = rng.choice([*texts, common_passage, text[:3] * 20])
        start = rng.randrange(len(source) + 1)
        text += source[
            start : start + rng.randrange(50)
        ] + common_passage * rng.randrange(2)
        texts.append(text + rng.choices(units, k=rng.randrange(20)))
    texts += [units[:1] * 90, units[:2] * 50]
    return list(zip(rng.sample(range(1000), len(texts)), map("".join, texts)))


@pytest.fixture(params=["no anchor is crowded", "most anchors are crowded"])
def crowding(request, spark, monkeypatch):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    monkeypatch.setattr(
        anchors, "MIN_CROWD", 10**9 if request.param.startswith("no") else 3
    )
    spark.conf.set("spark.sql.shuffle.partitions", 32)
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.mark.parametrize(("window", "seed"), [(8, 3), (13, 6)])
def test_word_removal_matches_reference_on_overlapping_repeats(
    spark, crowding, window, seed
):
    rows = make_repetitive_rows(["a ", "A\n", "é  "])
    result_df = remove_repeated_words(documents(spark, rows), window, seed)
    assert collect_results(result_df) == Counter(
        reference_remove_repeated_words(rows, window)
    )


@pytest.mark.parametrize(("window", "seed"), [(10, 3), (20, 8)])
def test_byte_removal_matches_reference_on_overlapping_repeats(
    spark, crowding, window, seed
):
    rows = make_repetitive_rows(["a", "\0", "é"])
    result_df = remove_repeated_bytes(documents(spark, rows), window, seed)
    assert collect_results(result_df) == Counter(
        reference_remove_repeated_bytes(rows, window)
    )


def test_removal_matches_reference_when_texts_exceed_block_size(spark, monkeypatch):
    monkeypatch.setattr(anchors, "BLOCK_BYTES", 40)
    rows = make_repetitive_rows(["a ", "b\n", "é  "])
    rows += [
        (2000, rows[-1][1]),
        (2001, f"{generate_text(0, 12)} {generate_text(1, 30)} {generate_text(0, 12)}"),
    ]
    docs = documents(spark, rows)
    assert collect_results(remove_repeated_words(docs, 8, 3)) == Counter(
        reference_remove_repeated_words(rows, 8)
    )
    assert collect_results(remove_repeated_bytes(docs, 20, 8)) == Counter(
        reference_remove_repeated_bytes(rows, 20)
    )


@pytest.mark.parametrize("by_words", [True, False])
@pytest.mark.parametrize("period", ["0 ", "to and fro "])
def test_task_memory_is_bounded_for_periodic_text(by_words, period):
    texts = pa.array([period * (6_000_000 // len(period))])
    winnowing = anchors.WinnowingConfig(
        by_words, *((35, 12) if by_words else (100, 32))
    )
    tracemalloc.start()
    counts = [
        len(segments.starts)
        for _, segments, _ in anchors.segments_by_block(texts, winnowing)
    ]
    remaining_texts = anchors.extract_text_outside_spans(
        texts, by_words, np.array([0]), np.array([[1, 2**30]])
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert max(counts) <= 5 and peak_bytes < 80 * 2**20
    assert remaining_texts.tolist() == [
        (period.split()[0] if by_words else period[0]).encode()
    ]


def test_periodic_texts_keep_one_period_by_bytes_and_no_repeats_by_words(spark):
    periods = ["=", "0 ", "to and fro "]
    rows = [
        (n, "<" * n + period * (3_000_000 // len(period)))
        for n, period in enumerate(periods)
    ]
    docs = documents(spark, rows)
    remaining_texts = dict(
        remove_repeated_bytes(docs).select("doc_id", "text").collect()
    )
    assert remaining_texts == {n: "<" * n + period for n, period in enumerate(periods)}
    remaining_texts = dict(
        remove_repeated_words(docs).select("doc_id", "text").collect()
    )
    assert remaining_texts == {0: rows[0][1], 1: "<0", 2: "<<to"}


def test_list_repeats_covers_every_repeated_window_without_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(anchors, "BLOCK_BYTES", 64)
    texts = {
        doc_id: text.encode()
        for doc_id, text in make_repetitive_rows(["a", "b", "c"], count=40)
    }
    windows = defaultdict(set)
    for doc_id, data in texts.items():
        for start in range(len(data) - 11):
            windows[data[start : start + 12]].add((doc_id, start))

    groups, covered = defaultdict(list), set()
    docs = documents(spark, [(doc_id, data.decode()) for doc_id, data in texts.items()])
    for row in list_repeats(docs, 12, 4).collect():
        groups[row.repeat_id, row.occurrences].append(
            texts[row.doc_id][row.start :][: row.length]
        )
        covered |= {
            (row.doc_id, row.start + offset) for offset in range(row.length - 11)
        }
    assert all(
        len(set(passages)) == 1 < len(passages) == count
        for (_, count), passages in groups.items()
    )
    assert covered == {
        position
        for positions in windows.values()
        if len(positions) > 1
        for position in positions
    }


def test_word_removal_handles_edge_cases_and_length_threshold(spark):
    rows = make_edge_case_rows() + [
        (50 + n, f"x{n} {generate_text(20 + n // 2, 34 + n // 2)} y{n}")
        for n in range(4)
    ]
    actual = collect_results(remove_repeated_words(documents(spark, rows)))
    assert actual == Counter(reference_remove_repeated_words(rows, 35))
    removed_counts = {row[0]: row[2] for row in actual}
    assert [removed_counts[doc_id] for doc_id in range(50, 54)] == [0, 0, 35, 35]


def test_byte_removal_handles_edge_cases_and_length_threshold(spark):
    rows = [row for row in make_edge_case_rows() if row[0] != 6]
    rows += [
        (50 + n, f"{n}{generate_text(20 + n // 2, 40)[: 99 + n // 2]}{n}")
        for n in range(4)
    ]
    actual = collect_results(remove_repeated_bytes(documents(spark, rows)))
    assert actual == Counter(reference_remove_repeated_bytes(rows, 100))
    removed_counts = {row[0]: row[2] for row in actual}
    assert [removed_counts[doc_id] for doc_id in range(50, 54)] == [0, 0, 0, 100]


def test_texts_with_same_doc_id_keep_one_copy_of_shared_passage(spark):
    passage = generate_text(0, 40)
    result_df = remove_repeated_bytes(
        documents(spark, [(1, passage + "!"), (1, passage + "?")])
    )
    assert sorted(row.n_removed for row in result_df.collect()) == [0, len(passage)]


def test_byte_removal_job_matches_reference_and_reuses_shuffle(spark, data_dir, capsys):
    expected = {
        (*row[:3], len(row[3]), hashlib.sha256(row[4]).hexdigest())
        for row in reference_remove_repeated_bytes(read_documents(data_dir), 100)
    }
    result_df = repeated_byte_removal(spark, data_dir)
    assert Counter(map(tuple, result_df.collect())) == Counter(expected)
    result_df.explain()
    assert "ReusedExchange" in capsys.readouterr().out


@pytest.mark.parametrize("operator", [remove_repeated_words, remove_repeated_bytes])
def test_handles_empty_input_and_null_text(spark, operator):
    assert operator(documents(spark, [])).count() == 0
    assert operator(documents(spark, [(1, None)])).first()[:4] == (1, 0, 0, [])


def test_long_repeats_are_listed_in_full_with_all_occurrences(spark):
    long_text = generate_text(0, 300)
    short_text = generate_text(1, 30)
    rows = [(n, "<" * n + f"{n}{long_text}{n}") for n in range(5)] + [
        (7, f"{short_text}+{short_text}")
    ]
    groups = defaultdict(set)
    for row in list_repeats(documents(spark, rows)).collect():
        groups[row.length, row.occurrences].add((row.doc_id, row.start))
    assert groups == {
        (len(long_text), 5): {(n, n + 1) for n in range(5)},
        (len(short_text), 2): {(7, 0), (7, len(short_text) + 1)},
    }


def test_list_repeats_does_not_checkpoint_text(spark, monkeypatch, without_broadcasts):
    dataframe_cls = type(spark.range(0))
    checkpointed_schemas = []
    checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: checkpointed_schemas.append(str(df.schema)) or checkpoint(df),
    )
    # The passage is synthetic test data.
    passage = " ".join(str(number**2) for number in range(60))
    rows = [(1, f"a{passage}b"), (2, f"cc{passage}d")]
    repeats_df = list_repeats(spark.createDataFrame(rows, "doc_id bigint, text string"))
    spans = sorted(repeats_df.select("doc_id", "start", "length").collect())
    assert spans == [(1, 1, len(passage)), (2, 2, len(passage))]
    assert checkpointed_schemas and not any(
        "content" in schema for schema in checkpointed_schemas
    )
