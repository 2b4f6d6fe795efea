"""Test WARC round trips and check the index against a reference sort, using synthetic pages."""

import base64
import gzip
import hashlib
import random
from collections import Counter
from datetime import UTC, datetime, timedelta
from itertools import accumulate

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from modelyard.llm.archives import (
    index_captures,
    merge_sorted_runs,
    page_archive_index,
    read_archives,
    write_archives,
)
from tests.llm.corpus import CONFLICTING_COLUMNS

PAGES = "page_id bigint, url string, html string"


def get_size_and_digest(html):
    payload = (html or "").encode()
    return len(payload), hashlib.sha1(payload).hexdigest()


def test_sample_pages_round_trip(spark, small_dir):
    pages = pd.read_parquet(f"{small_dir}/pages.parquet")
    actual = Counter(row[:3] for row in page_archive_index(spark, small_dir).collect())
    assert actual == Counter(
        (page.page_id, *get_size_and_digest(page.html)) for page in pages.itertuples()
    )


def test_edge_case_pages_round_trip_with_revisits(spark, tmp_path, without_broadcasts):
    nested = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00é\r\n"
    large = "é" * 500
    small = "x" * 999
    long = "line\r\n\r\n\r" * 200_000
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "a\r\nWARC-Type: revisit", nested),
        (4, "u", "\r"),
    ]
    rows += [(5, "u", small), (6, "u", small), (7, "u", long), (8, "u", "\r\n\r")] * 2
    rows += [
        (page_id, "http://a.example/", large) for page_id in (None, *range(10, 60))
    ]
    pages = spark.createDataFrame(rows, PAGES).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit(0))
    )
    write_archives(pages, str(tmp_path / "warc"), records_per_file=4)

    expected = Counter()
    for page_id, _, html in rows:
        is_revisit = html == large and page_id != 59
        stored = (
            ("revisit", 59, None)
            if is_revisit
            else ("response", None, (html or "").encode())
        )
        expected[page_id, *get_size_and_digest(html), *stored] += 1
    records = read_archives(spark, str(tmp_path / "warc"))
    columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    ]
    assert Counter(map(tuple, records.select(*columns).collect())) == expected
    for row in records.collect():
        with gzip.open(row.file.removeprefix("file:")) as file:
            file.seek(row.offset)
            header = f"WARC/1.1\r\nWARC-Type: {row.record_type}\r\nWARC-Record-ID: {row.record_id}"
            assert file.read(len(header)).decode() == header


def test_captures_are_globally_ordered_across_shards(spark, tmp_path):
    rng = random.Random(0)
    start = datetime(1969, 12, 1, tzinfo=UTC)
    urls = ["http://Hot.example/a", "https://www.hot.example:443/a#top"] * 10 + [None]
    urls += [f"http://site{n}.example/p?q={n}" for n in range(30)]
    rows = [
        (n, rng.choice(urls), str(n), start + timedelta(days=rng.randrange(60)))
        for n in range(600)
    ]
    pages = spark.createDataFrame(rows, f"{PAGES}, fetched timestamp")
    write_archives(pages, str(tmp_path / "warc"), captured_at="fetched")
    index = index_captures(
        read_archives(spark, str(tmp_path / "warc")), captures_per_task=40
    )
    index = index.toArrow().to_pandas().sort_values(["shard", "position"])

    sort_keys = list(zip(index.url_key, index.captured_at, index.record_id))
    assert sort_keys == sorted(sort_keys)
    assert sorted(zip(index.page_id, index.captured_at)) == [
        (row[0], row[3]) for row in rows
    ]
    assert (index.capture_no == index.groupby("url_key").cumcount() + 1).all()
    assert index[index.url_key == "example,hot)/a"].shard.nunique() > 3


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.text(max_size=2).map(str.encode)).map(sorted), min_size=1))
def test_loser_tree_merges_sorted_runs(runs):
    keys = sum(runs, [])
    order = merge_sorted_runs(keys, [0, *accumulate(map(len, runs))])
    assert [keys[i] for i in order] == sorted(keys) and len(set(order)) == len(keys)


def test_reads_third_party_archives_and_rejects_truncated_records(spark, tmp_path):
    digest = base64.b32encode(hashlib.sha1(b"hi").digest())
    header = b"WARC/1.0\r\nWARC-Type: %b\r\nWARC-Payload-Digest: sha1:%b\r\ncontent-length: %d"
    blocks = {b"warcinfo": b"a: b", b"response": b"HTTP\r\n\r\nhi", b"revisit": b""}
    records = [
        b"\r\n\r\n".join([header % (record_type, digest, len(block)), block, b""])
        for record_type, block in blocks.items()
    ]
    (tmp_path / "whole.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    actual = read_archives(spark, str(tmp_path)).collect()
    assert [row.payload for row in actual] == [b"hi", None]
    assert {row.payload_digest for row in actual} == {get_size_and_digest("hi")[1]}

    # This record is deliberately truncated.
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(records[1][:-8]))
    with pytest.raises(PythonException, match="cut short"):
        read_archives(spark, str(tmp_path)).collect()


def test_empty_input_returns_empty_index(spark, tmp_path):
    spark.createDataFrame([], PAGES).write.parquet(str(tmp_path / "pages.parquet"))
    assert page_archive_index(spark, str(tmp_path)).count() == 0
