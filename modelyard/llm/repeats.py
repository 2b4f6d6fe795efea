"""Deduplicate passages in a corpus at word level (seed and extend) or byte level (suffix arrays).

Both methods compare the candidate segments from ``anchors`` exactly, so anchors affect only how the
work is partitioned, never what is removed. Texts with the same SHA-256 do not need to be compared
with each other.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modelyard.llm.anchors import (
    WinnowingConfig,
    find_skewed_anchors,
    remove_spans,
    find_candidate_segments,
    find_duplicate_document_spans,
)
from modelyard.llm.texts import (
    DOCUMENT_KEY,
    NO_ID,
    lengths_to_offsets,
    document_key,
    split_words,
    spread,
    texts_to_bytes,
    rebatch_by_group,
)
from modelyard.operators.joins import join_lookup

SPAN_SCHEMA = f"document {DOCUMENT_KEY}, start int, length int"
SUFFIXES_PER_SORT = 2**15


def to_document_spans(
    segments: pa.RecordBatch, rows: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
) -> pa.RecordBatch:
    """Convert segment-relative ranges to document spans matching ``SPAN_SCHEMA``."""
    starts = segments["start"].to_numpy()[rows] + offsets
    columns = [
        segments["document"].take(rows),
        starts.astype(np.int32),
        lengths.astype(np.int32),
    ]
    return pa.record_batch(columns, ["document", "start", "length"])


# Word-level deduplication: seed and extend


def extend_seeds(
    segments: pa.RecordBatch, window: int, seed_length: int
) -> pa.RecordBatch:
    """Return the maximal exact matches of at least ``window`` words.

    Segments are aligned on their seeds and sorted by the words from the seed onwards, so each
    segment's longest rightward match is with an adjacent row. Extending left by one word is a
    stable sort on that word, which preserves this invariant and avoids an all-pairs comparison.
    """
    words = split_words(segments["content"])
    segment_idx, positions = spread(np.diff(words.bounds))
    max_extension = window - seed_length
    left_pad = 1 + max_extension - segments["seed"].to_numpy()
    # Pad each segment with its own negative sentinel so that padding never matches.
    grid = np.repeat(
        -1 - np.arange(len(segments), dtype=np.int32)[:, None],
        max_extension + window + 2,
        1,
    )
    grid[segment_idx, left_pad[segment_idx] + positions] = (
        words.values.dictionary_encode().indices.to_numpy()
    )

    order = np.lexsort(grid[:, :max_extension:-1].T)
    matches = []
    for column in range(max_extension + 1, 0, -1):
        aligned = grid[order, column - 1 :]
        is_equal = aligned[1:] == aligned[:-1]
        lengths = is_equal[:, 1:].argmin(axis=1)
        maximal = np.flatnonzero((lengths >= window) & ~is_equal[:, 0])
        for rows in (order[maximal], order[maximal + 1]):
            matches.append(
                np.column_stack([rows, column - left_pad[rows], lengths[maximal]])
            )
        order = order[aligned[:, 0] >= 0]
        order = order[np.argsort(grid[order, column - 1], kind="stable")]
    return to_document_spans(segments, *np.unique(np.vstack(matches), axis=0).T)


def remove_repeated_words(
    docs: DataFrame, min_words: int = 35, seed_words: int = 12
) -> DataFrame:
    """Remove every word covered by an n-gram of ``min_words`` words that repeats in the corpus.

    Words are split on ASCII whitespace. All occurrences are removed, including the first, even if
    they overlap or are in the same document. Returns one row per document: ``doc_id``, ``n_words``,
    ``n_removed``, the maximal repeated ``spans`` (zero-based word offsets) and the remaining
    ``text``, joined by single spaces. ``seed_words`` affects only performance.

    Null text is treated as empty, and texts may have any length. Rows are deduplicated on
    ``doc_id`` and text; null and non-unique ids are allowed. Other columns are ignored, and empty
    input returns no rows.
    """
    winnowing = WinnowingConfig(
        by_words=True, window=min_words, seed=min(seed_words, min_words)
    )
    texts = docs.select(
        document_key().alias("document"), F.coalesce("text", F.lit("")).alias("text")
    )

    def find_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segments, _ in rebatch_by_group(batches, ["route"]):
            duplicates = segments.filter(segments["content"].is_null())
            yield duplicates.select(["document", "start", "length"])
            yield extend_seeds(segments.drop_null(), winnowing.window, winnowing.seed)

    matches = (
        find_candidate_segments(texts, winnowing, find_skewed_anchors(texts, winnowing))
        .repartition("route")
        .sortWithinPartitions("route")
        .mapInArrow(find_matches, SPAN_SCHEMA)
    )
    spans = matches.unionByName(find_duplicate_document_spans(texts).drop("first"))
    return remove_spans(texts, spans, winnowing).select(
        "doc_id",
        F.col("n_units").alias("n_words"),
        "n_removed",
        "spans",
        F.col("kept").cast("string").alias("text"),
    )


def repeated_word_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in repeated 35-grams, and hash the remaining text."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return remove_repeated_words(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


# Byte-level deduplication: the LCP interval tree of a suffix array


def build_enhanced_suffix_array(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of the suffixes and their longest common prefix (LCP) array."""
    width = lengths.max() + 1
    suffixes = sliding_window_view(np.pad(data, (0, width)), width)[starts]
    suffixes *= np.arange(width, dtype=np.int32) < lengths.astype(np.int32)[:, None]
    order = np.lexsort([lengths, suffixes.view(f"S{width}").ravel()])

    suffixes = suffixes[order]
    lengths = lengths[order]
    mismatches = suffixes[1:] != suffixes[:-1]
    mismatches[:, -1] = True
    lcp = np.minimum(mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1]))
    return order, np.append(0, lcp)


def find_left_diverse_intervals(
    lcp: np.ndarray, prev_bytes: np.ndarray, min_length: int
) -> np.ndarray:
    """Traverse the LCP interval tree bottom-up with a stack (Abouelhoda et al., 2004).

    An interval contains all suffixes that share a right-maximal prefix. That prefix is a maximal
    repeat if it is also left-diverse, i.e. the suffixes' ``prev_bytes`` are not all equal. Returns
    the length, start rank and exclusive end rank of each maximal repeat of at least ``min_length``.
    """
    lcp = np.where(lcp >= min_length, lcp, 0)
    mismatches = (prev_bytes != np.roll(prev_bytes, 1)) & (lcp > 0)
    # Skip subtrees whose suffixes all follow the same byte, as they contain no maximal repeat.
    subtree_ids = np.cumsum(lcp == 0)
    ranks = np.flatnonzero(np.bincount(subtree_ids, mismatches)[subtree_ids])
    cumulative_mismatches = np.cumsum(mismatches[ranks]).tolist()

    intervals, stack = [], [(0, 0)]
    for i, depth in enumerate([*lcp[ranks].tolist(), 0]):
        left = i - 1
        while depth < stack[-1][0]:
            length, left = stack.pop()
            if cumulative_mismatches[i - 1] > cumulative_mismatches[left]:
                intervals.append((length, left, i - 1))
        if depth > stack[-1][0]:
            stack.append((depth, left))
    lengths, left_bounds, right_bounds = np.array(intervals, np.int64).reshape(-1, 3).T
    return np.array([lengths, ranks[left_bounds], ranks[right_bounds] + 1])


def iter_maximal_repeats(
    segments: pa.RecordBatch, window: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of the maximal repeats in ``segments``, with occurrences grouped by repeat.

    Each batch contains the row, offset and length of every occurrence, plus the group boundaries.
    """
    data, bounds = texts_to_bytes(segments["content"])
    sizes = np.diff(bounds)
    # Duplicate segments have the same suffixes, so expand only the first and index the rest whole.
    content_ids = segments["content"].dictionary_encode().indices.to_numpy()
    is_first = np.diff(np.maximum.accumulate(content_ids), prepend=-1) > 0
    routes = segments["route"].dictionary_encode().indices.to_numpy()
    has_variants = np.bincount(routes, is_first)[routes] > 1
    all_rows, all_offsets = spread(
        np.where(is_first & has_variants, sizes - window + 1, 1)
    )

    # Suffixes that share a window are equally far from their seed, so bucket by that distance.
    n_buckets = len(all_rows) // SUFFIXES_PER_SORT + 1
    buckets = (
        segments["seed"].to_numpy()[all_rows] - all_offsets + routes[all_rows]
    ) % n_buckets
    for bucket in np.flatnonzero(np.bincount(buckets)):
        rows = all_rows[buckets == bucket]
        offsets = all_offsets[buckets == bucket]
        order, lcp = build_enhanced_suffix_array(
            data, bounds[rows] + offsets, sizes[rows] - offsets
        )
        rows, offsets = rows[order], offsets[order]
        prev_bytes = np.where(offsets > 0, data[bounds[rows] + offsets - 1], -1 - rows)
        lengths, starts, ends = find_left_diverse_intervals(lcp, prev_bytes, window)
        groups, positions = spread(ends - starts)
        ranks = starts[groups] + positions
        yield rows[ranks], offsets[ranks], lengths[groups], lengths_to_offsets(
            ends - starts
        )


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 100, seed_bytes: int = 32
) -> DataFrame:
    """Remove every substring of ``min_bytes`` UTF-8 bytes that also occurs earlier in the corpus.

    For each maximal repeat, the occurrence with the smallest ``doc_id`` and start is kept. Returns
    one row per document: ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed ``spans``
    (zero-based), the ``kept`` bytes, and their decoded ``text``, in which truncated characters
    become U+FFFD. ``seed_bytes`` affects only performance.

    Null text is treated as empty, and texts may have any length. Rows are deduplicated on
    ``doc_id`` and text. Null ids sort last, and different texts with the same id are ordered by
    hash. Other columns are ignored, and empty input returns no rows.
    """
    winnowing = WinnowingConfig(
        by_words=False, window=min_bytes, seed=min(seed_bytes, min_bytes)
    )
    texts = docs.select(
        document_key().alias("document"), F.coalesce("text", F.lit("")).alias("text")
    )

    def find_later_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for segments, _ in rebatch_by_group(batches, ["route"]):
            duplicates = segments.filter(segments["content"].is_null())
            yield duplicates.select(["document", "start", "length"])
            segments = segments.drop_null()
            for rows, offsets, lengths, bounds in iter_maximal_repeats(
                segments, min_bytes
            ):
                # Each route is sorted in corpus order, so the lowest row is the first occurrence.
                is_later = rows > np.repeat(
                    np.minimum.reduceat(rows, bounds[:-1]), np.diff(bounds)
                )
                yield to_document_spans(
                    segments, rows[is_later], offsets[is_later], lengths[is_later]
                )

    later_occurrences = (
        find_candidate_segments(texts, winnowing, find_skewed_anchors(texts, winnowing))
        .repartition("route")
        .sortWithinPartitions("route", "document", "start")
        .mapInArrow(find_later_occurrences, SPAN_SCHEMA)
    )
    duplicate_doc_spans = (
        find_duplicate_document_spans(texts).filter(~F.col("first")).drop("first")
    )
    return (
        remove_spans(
            texts, later_occurrences.unionByName(duplicate_doc_spans), winnowing
        )
        .withColumnRenamed("n_units", "n_bytes")
        .withColumn("text", F.make_valid_utf8(F.col("kept").cast("string")))
    )


def list_repeats(
    docs: DataFrame, min_bytes: int = 100, seed_bytes: int = 32
) -> DataFrame:
    """List the repeats that ``remove_repeated_bytes`` detects, with one row per occurrence.

    Returns ``repeat_id``, ``length``, the number of ``occurrences``, ``doc_id`` and ``start``. Long
    repeats are detected one segment at a time, so overlapping groups with the same occurrences are
    merged. A repeat is split only where part of it also occurs elsewhere. Nulls, duplicates and
    other edge cases are handled as in ``remove_repeated_bytes``.
    """
    winnowing = WinnowingConfig(
        by_words=False, window=min_bytes, seed=min(seed_bytes, min_bytes)
    )
    texts = docs.select(
        document_key().alias("document"), F.coalesce("text", F.lit("")).alias("text")
    )
    skewed_anchors = find_skewed_anchors(texts, winnowing)

    def find_repeat_groups(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for segments, _ in rebatch_by_group(batches, ["route"]):
            for rows, offsets, lengths, bounds in iter_maximal_repeats(
                segments, min_bytes
            ):
                contents = segments["content"].take(rows)
                substrings = (
                    contents[i].as_py()[offsets[i] :][: lengths[i]] for i in bounds[:-1]
                )
                group_ids = pa.array(
                    map(xxhash.xxh3_128_digest, substrings), pa.binary()
                )
                columns = [
                    contents,
                    offsets,
                    lengths,
                    group_ids.take(spread(np.diff(bounds))[0]),
                ]
                yield pa.record_batch(columns, ["content", "offset", "length", "group"])

    # Use 128 bits of each segment's SHA-256 as the join key, so its text is shuffled only once.
    digest = F.unhex(F.substring(F.sha2("content", 256), 1, 32)).alias("digest")
    group_members = (
        find_candidate_segments(texts, winnowing, skewed_anchors)
        .filter(F.col("content").isNotNull())
        .repartition("route")
        .sortWithinPartitions("route")
        .mapInArrow(
            find_repeat_groups,
            "content binary, offset bigint, length bigint, group binary",
        )
        .select(digest, "offset", "length", "group")
        .distinct()
    )
    segments = find_candidate_segments(
        texts, winnowing, skewed_anchors, fold_copies=False
    )
    segments = segments.select("document", "start", digest).checkpoint()
    location = F.struct("document", (F.col("start") + F.col("offset")).alias("start"))
    occurrences = (
        join_lookup(segments, group_members, ["digest"], "inner")
        .select("group", "length", location.alias("place"))
        .checkpoint()
    )

    # Groups have the same pattern if their occurrences differ by a constant offset.
    first_starts = occurrences.groupBy("group").agg(
        F.min("place")["start"].alias("first")
    )
    offset_hash = F.xxhash64("place.document", F.col("place.start") - F.col("first"))
    pattern_window = Window.partitionBy("pattern", "occurrences").orderBy(
        "first", "group"
    )
    end = F.col("first") + F.col("length")
    prev_max_end = F.max(end).over(
        pattern_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    repeats = (
        join_lookup(occurrences, first_starts, ["group"])
        .groupBy("group", "first", "length")
        .agg(F.bit_xor(offset_hash).alias("pattern"), F.count("*").alias("occurrences"))
        .withColumn("gap", F.col("first") > prev_max_end)
        .withColumn("chain", F.count_if("gap").over(pattern_window))
        .groupBy("pattern", "occurrences", "chain")
        .agg(
            F.min(F.struct("first", "group"))["group"].alias("group"),
            (F.max(end) - F.min("first")).alias("length"),
        )
        .select("group", "length", "occurrences")
    )
    return join_lookup(occurrences.drop("length"), repeats, ["group"], "inner").select(
        F.hex("group").alias("repeat_id"),
        "length",
        "occurrences",
        F.nullif(F.col("place.document.id"), F.lit(NO_ID)).alias("doc_id"),
        "place.start",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every occurrence of each repeated passage of at least 100 bytes."""
    return list_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in previously seen 100-byte substrings, and hash the rest."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return remove_repeated_bytes(docs).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


# DuckDB reference query that the tests compare with the Spark job's output.

REPEATED_WORD_REMOVAL_SQL = r"""
WITH texts AS (
    SELECT doc_id, row_number() OVER (ORDER BY doc_id, text) AS row_no,
           regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words
    FROM (SELECT DISTINCT doc_id, coalesce(text, '') AS text FROM documents)
), phrases AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS phrase, count(*) OVER ahead AS width
    FROM (SELECT row_no, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts)
    WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), judged AS (
    SELECT row_no, place, word,
           bool_or(repeats) OVER (PARTITION BY row_no ORDER BY place ROWS 34 PRECEDING) AS removed
    FROM (SELECT *, width = 35 AND count(*) OVER (PARTITION BY phrase) > 1 AS repeats FROM phrases)
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM (SELECT doc_id, row_no FROM texts) LEFT JOIN judged USING (row_no) GROUP BY row_no, doc_id
"""
