"""Detect benchmark contamination: passages of benchmark questions and answers in a corpus.

All word n-grams of the normalised benchmark are indexed in one automaton (Aho and Corasick, 1975),
which finds their occurrences in a single scan of each normalised document. The corpus is never
shuffled, and matches are mapped back to offsets in the original text.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from modelyard.llm.automaton import (
    GAP,
    Automaton,
    build_automaton,
    scan,
    get_window_patterns,
)
from modelyard.llm.texts import (
    merge_spans,
    split_words,
    spread,
    texts_to_bytes,
    iter_text_slices,
    hash_words,
)

# After lower-casing, every non-alphanumeric ASCII character is a word separator.
SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

SPAN_TYPE = pa.struct(
    {name: pa.int64() for name in ("first_word", "end_word", "start", "end")}
)
SCAN_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "spans": pa.list_(SPAN_TYPE),
        "item_ids": pa.list_(pa.string()),
    }
)


class BenchmarkMatcher(NamedTuple):
    """A benchmark's automaton and lookup tables, with ``vocabulary`` sorted by word ``hashes``.

    ``patterns`` holds the sorted state numbers of the n-grams, one per occurrence. ``owners`` holds
    each occurrence's index into the sorted ``item_ids``, and ``lengths`` the distinct n-gram sizes.
    """

    automaton: Automaton
    vocabulary: pa.LargeBinaryArray
    hashes: np.ndarray
    patterns: np.ndarray
    owners: np.ndarray
    item_ids: pa.StringArray
    lengths: list[int]


def build_matcher(items: pa.Table, window: int) -> BenchmarkMatcher:
    """Index all n-grams of ``window`` words in each ``text``; shorter texts are indexed whole."""
    words, bounds, _ = split_words(
        pc.ascii_lower(items["text"].combine_chunks()), SEPARATORS
    )
    words = words.dictionary_encode()
    hashes = hash_words(words.dictionary)
    hash_order = np.argsort(hashes)
    word_ids = (np.argsort(hash_order).astype(np.int32) + 1)[words.indices.to_numpy()]
    automaton = build_automaton(word_ids, bounds, window)

    item_ids = pc.unique(items["item_id"]).sort()
    text_indices, patterns = get_window_patterns(automaton, bounds)
    pattern_order = np.argsort(patterns)
    item_indices = pc.index_in(items["item_id"], item_ids).to_numpy()[
        text_indices[pattern_order]
    ]
    lengths = sorted(set(np.minimum(np.diff(bounds), window).tolist()) - {0})
    vocabulary = words.dictionary.take(hash_order)
    patterns = patterns[pattern_order]
    return BenchmarkMatcher(
        automaton,
        vocabulary,
        hashes[hash_order],
        patterns,
        item_indices,
        item_ids,
        lengths,
    )


def encode_words(matcher: BenchmarkMatcher, words: pa.LargeBinaryArray) -> np.ndarray:
    """Map each word to its benchmark vocabulary id, or ``GAP`` if it is out of vocabulary."""
    if not matcher.lengths:
        return np.full(len(words), GAP)
    encoded = words.dictionary_encode()
    vocab_indices = np.searchsorted(matcher.hashes[:-1], hash_words(encoded.dictionary))
    is_known = pc.equal(matcher.vocabulary.take(vocab_indices), encoded.dictionary)
    return np.where(is_known, vocab_indices + 1, GAP)[encoded.indices.to_numpy()]


def scan_texts(matcher: BenchmarkMatcher, texts: pa.Array) -> list[dict]:
    """Scan for benchmark matches and return one ``SCAN_RESULT_TYPE`` record per text."""
    words = split_words(pc.ascii_lower(texts), SEPARATORS)
    word_ids = np.insert(encode_words(matcher, words.values), words.bounds[1:], GAP)
    text_starts = words.bounds + np.arange(len(words.bounds))
    matches = [np.empty((4, 0), np.int64)]
    for length, last_indices, states in scan(
        matcher.automaton, word_ids, matcher.lengths
    ):
        is_match = (
            matcher.patterns[np.searchsorted(matcher.patterns[:-1], states)] == states
        )
        rows = np.searchsorted(text_starts, last_indices[is_match], side="right") - 1
        ends = last_indices[is_match] - text_starts[rows] + 1
        matches.append([rows, ends - length, ends, states[is_match]])
    rows, starts, ends, states = np.hstack(matches)

    results = [
        {"n_words": count, "spans": [], "item_ids": []}
        for count in np.diff(words.bounds)
    ]
    data, byte_bounds = texts_to_bytes(texts)
    word_ends = words.starts + pc.binary_length(words.values).to_numpy()
    row_order = np.argsort(rows)
    for match_indices in np.split(
        row_order, np.flatnonzero(np.diff(rows[row_order], prepend=-1))
    )[1:]:
        row, matched_patterns = rows[match_indices[0]], np.unique(states[match_indices])
        low, high = (
            np.searchsorted(matcher.patterns, matched_patterns, side)
            for side in ("left", "right")
        )
        pattern_indices, offsets = spread(high - low)
        item_indices = np.unique(matcher.owners[low[pattern_indices] + offsets])
        results[row]["item_ids"] = matcher.item_ids.take(item_indices).tolist()

        _, span_starts, span_ends = merge_spans(
            rows[match_indices], starts[match_indices], ends[match_indices]
        )
        byte_offsets = [
            words.starts[words.bounds[row] + span_starts],
            word_ends[words.bounds[row] + span_ends - 1],
        ]
        # Every byte other than a UTF-8 continuation byte starts a character.
        char_starts = np.flatnonzero(
            data[byte_bounds[row] : byte_bounds[row + 1]] >> 6 != 2
        )
        char_offsets = np.searchsorted(
            char_starts, np.array(byte_offsets) - byte_bounds[row]
        )
        results[row]["spans"] = list(zip(span_starts, span_ends, *char_offsets))
    return results


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = 10,
    max_benchmark_bytes: int = 2**27,
) -> DataFrame:
    """Flag the words in each ``text`` that are covered by a benchmark n-gram of ``window`` words.

    Words are sequences of letters, digits and non-ASCII characters, with A-Z lower-cased.
    ``fields`` lists the benchmark's text columns, such as question and answer; a value shorter than
    ``window`` words must match in full. Adds ``n_words``, the matched word count ``n_hit``, the
    matched ``item_ids`` (sorted as strings), a ``contaminated`` flag, and ``spans`` with
    zero-based, end-exclusive word and character offsets.

    Uses one automaton and one scan regardless of benchmark size. Every task holds the automaton in
    memory, at about six times the size of the benchmark text, so the benchmark is limited to
    ``max_benchmark_bytes``. For larger collections, search one benchmark at a time.

    Null text has no words, an item without words matches nothing, and a null ``item_id`` is treated
    as an empty string. All items that share a matched n-gram are listed, once each. Every row,
    including duplicates, is scanned independently and in full. Empty input produces empty output,
    and an empty benchmark matches nothing. Existing columns with the output names are replaced.
    """
    items = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
        F.explode(F.array(*fields)).alias("text"),
    ).where(F.col("text") != "")
    size_bytes = (
        items.agg(F.sum(F.octet_length("text") + F.octet_length("item_id"))).first()[0]
        or 0
    )
    if size_bytes > max_benchmark_bytes:
        raise ValueError(
            f"The benchmark has {size_bytes:,} bytes, more than max_benchmark_bytes."
        )
    matcher = docs.sparkSession.sparkContext.broadcast(
        build_matcher(items.toArrow(), window)
    )

    @F.arrow_udf(from_arrow_type(SCAN_RESULT_TYPE))
    def find_matches(texts: pa.Array) -> pa.Array:
        result_batches = (
            scan_texts(matcher.value, texts[row_slice])
            for row_slice in iter_text_slices(texts)
        )
        return pa.array(
            [result for batch in result_batches for result in batch], SCAN_RESULT_TYPE
        )

    span_lengths = F.transform(
        "found.spans", lambda span: span["end_word"] - span["first_word"]
    )
    new_columns = {
        "n_words": F.col("found.n_words"),
        "n_hit": F.aggregate(
            span_lengths, F.lit(0).cast("long"), lambda acc, x: acc + x
        ),
        "item_ids": F.col("found.item_ids"),
        "spans": F.col("found.spans"),
        "contaminated": F.size("found.spans") > 0,
    }
    # Nest the input columns in a struct to avoid name collisions with the temporary column.
    return docs.select(
        F.struct("*").alias("row"), find_matches("text").alias("found")
    ).select(
        *[
            F.col("row")[name].alias(name)
            for name in docs.columns
            if name.lower() not in new_columns
        ],
        *[column.alias(name) for name, column in new_columns.items()],
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the contaminated words and matched benchmark items in each document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


# DuckDB reference query that the tests compare the job's output against.

BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row_no, doc_id, item_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                        'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, NULL AS item_id, text FROM documents
          UNION ALL SELECT NULL, coalesce(item_id::VARCHAR, ''), text FROM benchmark)
), windows AS (
    SELECT item_id, width, array_to_string(words[place:place + width - 1], ' ') AS phrase
    FROM (SELECT *, least(len(words), 10) AS width,
                 unnest(range(1, greatest(len(words) - 8, 2))) AS place
          FROM texts WHERE item_id IS NOT NULL AND len(words) > 0)
), phrases AS (
    SELECT row_no, unnest(range(1, len(words) - width + 2)) AS place,
           unnest(list_transform(range(1, len(words) - width + 2),
                                 lambda i: array_to_string(words[i:i + width - 1], ' '))) AS phrase
    FROM texts, (SELECT DISTINCT width FROM windows) WHERE item_id IS NULL
), hits AS (
    SELECT row_no, count(DISTINCT word_no) AS n_hit, list_sort(list(DISTINCT item_id)) AS items
    FROM (SELECT row_no, item_id, unnest(range(place, place + width)) AS word_no
          FROM phrases JOIN windows USING (phrase))
    GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       items IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (row_no) WHERE item_id IS NULL
"""
