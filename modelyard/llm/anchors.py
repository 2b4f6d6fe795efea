"""Find candidate duplicate substrings in a corpus and remove duplicate spans.

Texts are sequences of units: words or bytes. In each sliding window, the seed (a short n-gram) with
the smallest hash is the window's anchor (winnowing; Schleimer et al., 2003). Identical windows have
the same anchor, as do most adjacent windows. A run of windows with the same anchor is a segment.
The corpus is joined on a few anchors instead of on all windows, so only segments whose anchor
occurs more than once are shuffled for comparison, and no duplicate window is missed.

Long texts are processed in overlapping blocks, and periodic spans such as padding are collapsed
before any data is copied, so task memory usage does not depend on the content of the texts.
"""

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from modelyard.llm.texts import (
    DOCUMENT_KEY,
    NO_ID,
    to_binary_array,
    lengths_to_offsets,
    join_words,
    merge_spans,
    split_words,
    spread,
    iter_text_blocks,
    texts_to_bytes,
    iter_text_slices,
    hash_windows,
    hash_words,
)
from modelyard.operators.joins import join_lookup
from modelyard.storage import ensure_checkpoint_dir

SEGMENT_SCHEMA = f"route bigint, document {DOCUMENT_KEY}, start int, length int, seed int, content binary"

HASH_BLOCK_SIZE = 2**15
# In the worst case every byte starts a segment, so limit how many bytes are segmented at a time.
BLOCK_BYTES = 2**18
# Minimum skew threshold: anchors with fewer segments are not worth splitting.
MIN_CROWD = 256
# Size limit of the per-task cache used to detect duplicate segments.
MAX_CACHED_SEGMENTS = 2**17


class WinnowingConfig(NamedTuple):
    """Winnowing parameters: unit type (words or bytes), minimum match length and seed length."""

    by_words: bool
    window: int
    seed: int


class Segments:
    """Ordered segments of a batch of texts. Positions are unit offsets into the concatenated texts.

    With ``fold``, segments identical to the previous two are omitted. The spans they cover are
    stored in ``echoes`` as text index, start and end.
    """

    def __init__(self, texts: pa.Array, config: WinnowingConfig, fold: bool = True):
        if not 0 < config.seed <= config.window:
            raise ValueError("A seed must fit into a window.")
        self.words = split_words(texts) if config.by_words else None
        if self.words:
            self.units, self.bounds = hash_words(self.words.values), self.words.bounds
        else:
            self.units, self.bounds = texts_to_bytes(texts)
        run_starts, seeds, anchors = winnow(self.units, config.window, config.seed)

        # Also split runs around windows that cross a text boundary.
        splits = np.concatenate(
            [run_starts, self.bounds, self.bounds - config.window + 1]
        )
        splits = np.unique(splits[splits >= 0])
        text_idx = np.searchsorted(self.bounds, splits[:-1], side="right") - 1
        in_bounds = splits[:-1] + config.window <= self.bounds[text_idx + 1]
        self.owners = text_idx[in_bounds]
        self.starts = splits[:-1][in_bounds]
        self.ends = splits[1:][in_bounds] + config.window - 1
        run_idx = np.searchsorted(run_starts, self.starts, side="right") - 1
        self.seeds = seeds[run_idx]
        self.anchors = anchors[run_idx]

        is_repeat = self._find_echoes() if fold else np.zeros(len(run_idx), bool)
        text_idx = self.owners[is_repeat]
        offsets = (
            pos[is_repeat] - self.bounds[text_idx] for pos in (self.starts, self.ends)
        )
        self.echoes = np.array(merge_spans(text_idx, *offsets))
        for name in ("owners", "starts", "ends", "seeds", "anchors"):
            setattr(self, name, getattr(self, name)[~is_repeat])

    def _find_echoes(self) -> np.ndarray:
        shifts = np.diff(self.starts, prepend=0)
        is_match = (np.diff(self.anchors, prepend=0) == 0) & (
            np.diff(self.owners, prepend=-1) == 0
        )
        is_match &= np.diff(self.ends, prepend=0) == shifts
        if (is_match[1:] & is_match[:-1]).any():
            units = self.units
            if self.words:
                # Compare dictionary indices because word hashes can collide.
                units = self.words.values.dictionary_encode().indices.to_numpy()
            for shift in np.unique(shifts[is_match]):
                mismatches = lengths_to_offsets(units[shift:] != units[:-shift])
                idx = np.flatnonzero(is_match & (shifts == shift))
                is_match[idx] = (
                    mismatches[self.ends[idx - 1]] == mismatches[self.starts[idx - 1]]
                )
        return is_match & np.roll(is_match, 1)

    def read(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the bytes of each range of units, joining words with single spaces."""
        if self.words:
            values = self.words.values
            data = join_words(values, np.array([0, len(values)]))[0].as_py()
            offsets = lengths_to_offsets(pc.binary_length(values).to_numpy() + 1)
            starts, ends = offsets[starts], offsets[ends] - 1
        else:
            data = self.units.tobytes()
        return [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]


def segments_by_block(
    texts: pa.Array, config: WinnowingConfig, fold: bool = True
) -> Iterator[tuple[slice, Segments, int]]:
    """Yield the row slice, segments and unit offset of each text block."""
    blocks = iter_text_blocks(texts, config.window - 1, config.by_words, BLOCK_BYTES)
    return (
        (rows, Segments(block, config, fold), offset) for rows, block, offset in blocks
    )


def winnow(units: np.ndarray, window: int, seed: int) -> np.ndarray:
    """Return the first window index, seed position and seed hash of each run sharing an anchor."""
    seeds_per_window = window - seed + 1
    position_mask = np.uint64(2**32 - 1)
    runs = [np.empty((3, 0), np.int64)]
    last_seed_position = -1
    for offset in range(0, len(units) - window + 1, HASH_BLOCK_SIZE):
        hashes = hash_windows(
            units[offset : offset + HASH_BLOCK_SIZE + window - 1], seed
        )
        # Pack the position into the low bits so the minimum also encodes its leftmost position.
        minima = (hashes & ~position_mask) | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while width < seeds_per_window:
            step = min(width, seeds_per_window - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        starts = np.append(0, np.flatnonzero(minima[1:] != minima[:-1]) + 1)
        seed_idx = (minima[starts] & position_mask).astype(np.int64)
        block_runs = np.array(
            [starts + offset, seed_idx + offset, hashes[seed_idx].view(np.int64)]
        )
        runs.append(block_runs[:, block_runs[1] != last_seed_position])
        last_seed_position = block_runs[1, -1]
    return np.hstack(runs)


def find_skewed_anchors(texts_df: DataFrame, config: WinnowingConfig) -> np.ndarray:
    """Return the sorted anchors that would fill over an eighth of an average shuffle partition.

    There are at most eight per partition. An anchor that occurs once in a batch counts only toward
    the total, so an unreported anchor can exceed the threshold by at most one segment per batch.
    """

    def count_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = segments_by_block(batch["text"], config)
            freqs = [
                np.unique(segments.anchors, return_counts=True)
                for _, segments, _ in blocks
            ]
            anchors, inverse = np.unique(
                np.hstack([ids for ids, _ in freqs]), return_inverse=True
            )
            counts = np.bincount(inverse, np.hstack([n for _, n in freqs])).astype(
                np.int64
            )
            num_singletons = np.count_nonzero(counts == 1)
            yield pa.record_batch(
                {"anchor": anchors[counts > 1], "count": counts[counts > 1]}
            )
            yield pa.record_batch(
                {"anchor": pa.nulls(1, pa.int64()), "count": [num_singletons]}
            )

    spark = texts_df.sparkSession
    ensure_checkpoint_dir(spark)
    counts_df = (
        texts_df.select("text")
        .mapInArrow(count_anchors, "anchor bigint, count bigint")
        .groupBy("anchor")
        .agg(F.sum("count").alias("count"))
        .checkpoint()
    )
    total = counts_df.agg(F.sum("count")).first()[0] or 0
    threshold = max(
        MIN_CROWD, total / (8 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    )
    skewed_df = counts_df.filter(
        F.col("anchor").isNotNull() & (F.col("count") > threshold)
    )
    return np.sort(skewed_df.toArrow()["anchor"].to_numpy())


def find_candidate_segments(
    texts_df: DataFrame,
    config: WinnowingConfig,
    hot_keys: np.ndarray,
    fold_copies: bool = True,
) -> DataFrame:
    """Return the segments that may contain duplicates, as ``SEGMENT_SCHEMA`` rows.

    Identical windows share the partition key ``route``, which is normally the anchor. Segments with
    a skewed anchor (one in ``hot_keys``) are instead split into windows and keyed by content hash.
    ``seed`` is the anchor's offset in the segment.

    With ``fold_copies``, each task emits only the first two occurrences of a segment in full. Later
    ones are known duplicates; they are merged, have null ``content`` and are keyed by document.
    Anchors shared only by identical texts are then left to ``find_duplicate_document_spans``.
    """

    def is_skewed(anchors: np.ndarray) -> np.ndarray:
        return np.searchsorted(hot_keys, anchors, side="right") > np.searchsorted(
            hot_keys, anchors
        )

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, segments, offset in segments_by_block(batch["text"], config):
                pairs = pa.table({"owner": segments.owners, "anchor": segments.anchors})
                pairs = pairs.filter(~is_skewed(segments.anchors))
                pairs = pairs.group_by(
                    ["owner", "anchor"], use_threads=False
                ).aggregate([])
                for chunk in pairs.to_batches():
                    documents = batch["document"][rows].take(chunk["owner"])
                    columns = [
                        chunk["anchor"],
                        documents,
                        np.full(len(chunk), offset, np.int32),
                    ]
                    yield pa.record_batch(columns, ["anchor", "document", "block"])

    def flag_duplicates(contents: list[bytes], seen: Counter) -> np.ndarray:
        if len(seen) > MAX_CACHED_SEGMENTS:
            seen.clear()
        occurrences = []
        for content in contents:
            seen[content] = count = seen.get(content, 0) + 1
            occurrences.append(count)
        return (np.array(occurrences) > 2) & fold_copies

    def build_batch(
        chunk, text_idx, starts, ends, keys, seeds, contents
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "route": keys,
                "document": chunk["document"].take(text_idx),
                "start": pa.array(starts, pa.int32()),
                "length": pa.array(ends - starts, pa.int32()),
                "seed": pa.array(seeds, pa.int32()),
                "content": pa.array(contents, pa.binary()),
            }
        )

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen_segments, seen_windows = Counter(), Counter()
        blocks = (
            (batch[rows], segments, offset)
            for batch in batches
            for rows, segments, offset in segments_by_block(
                batch["text"], config, fold_copies
            )
        )
        for chunk, segments, offset in blocks:
            anchors, counts = np.unique(segments.anchors, return_counts=True)
            repeated = np.append(
                anchors[counts > 1], chunk["anchors"].flatten().to_numpy()
            )
            idx = np.flatnonzero(
                np.isin(segments.anchors, repeated) | is_skewed(segments.anchors)
            )
            starts = segments.starts[idx]
            ends = segments.ends[idx]
            contents = np.array(segments.read(starts, ends), object)
            is_dup = flag_duplicates(contents, seen_segments)

            is_split = is_skewed(segments.anchors[idx]) & ~is_dup
            source_idx, shifts = spread(
                np.where(is_split, ends - starts - config.window + 1, 1)
            )
            idx = idx[source_idx]
            contents = contents[source_idx]
            is_dup = is_dup[source_idx]
            is_split = is_split[source_idx]
            starts = starts[source_idx] + shifts
            ends = np.where(is_split, starts + config.window, ends[source_idx])
            windows = segments.read(starts[is_split], ends[is_split])
            contents[is_split], is_dup[is_split] = windows, flag_duplicates(
                windows, seen_windows
            )

            text_idx = segments.owners[idx]
            keys = segments.anchors[idx]
            keys[is_split] = np.fromiter(
                map(xxhash.xxh3_64_intdigest, windows), np.uint64
            )
            seeds = segments.seeds[idx] - starts
            spans = np.array(
                [
                    text_idx,
                    starts - segments.bounds[text_idx],
                    ends - segments.bounds[text_idx],
                ]
            )
            shift = np.array([[0], [offset], [offset]])
            yield build_batch(chunk, *spans + shift, keys, seeds, contents).filter(
                ~is_dup
            )

            duplicate_spans = np.hstack([spans[:, is_dup], segments.echoes])
            text_idx, starts, ends = merge_spans(*duplicate_spans + shift)
            keys = sum(field.to_numpy() for field in chunk["document"].flatten())[
                text_idx
            ]
            nulls = [None] * len(text_idx)
            yield build_batch(chunk, text_idx, starts, ends, keys, nulls, nulls)

    # An anchor counts as shared across two blocks of one text, just as across two texts.
    block_key = F.col("document.text_hash").bitwiseXOR(F.col("block"))
    block_key = block_key if fold_copies else F.struct("document", "block")
    by_anchor = Window.partitionBy("anchor")
    shared_anchors_df = (
        texts_df.mapInArrow(
            extract_anchors, f"anchor bigint, document {DOCUMENT_KEY}, block int"
        )
        .repartition("anchor")
        .withColumn(
            "shared",
            F.min(block_key).over(by_anchor) != F.max(block_key).over(by_anchor),
        )
        .filter(F.col("shared"))
        .groupBy("document")
        .agg(F.collect_set("anchor").alias("anchors"))
    )
    return (
        texts_df.dropDuplicates(["document"])
        .join(shared_anchors_df.hint("merge"), "document", "left")
        .sortWithinPartitions("document")
        .mapInArrow(extract_segments, SEGMENT_SCHEMA)
    )


def find_duplicate_document_spans(texts_df: DataFrame) -> DataFrame:
    """Return a maximum-length span per duplicated document, flagging each group's ``first``."""
    ensure_checkpoint_dir(texts_df.sparkSession)
    digests_df = texts_df.select(
        "document", F.unhex(F.sha2("text", 256)).alias("digest")
    ).checkpoint()
    duplicates_df = (
        digests_df.groupBy("digest")
        .agg(F.min("document").alias("earliest"), F.max("document").alias("latest"))
        .filter(F.col("earliest") != F.col("latest"))
        .drop("latest")
    )
    return join_lookup(digests_df, duplicates_df, ["digest"], "inner").select(
        "document",
        F.lit(0).alias("start"),
        F.lit(2**31 - 1).alias("length"),
        (F.col("document") == F.col("earliest")).alias("first"),
    )


def iter_unit_blocks(texts: pa.Array, by_words: bool) -> Iterator[tuple]:
    """Yield the row slice, unit offset, units and text boundaries of each block."""
    for rows, block, offset in iter_text_blocks(texts, 0, by_words):
        yield rows, offset, *(
            split_words(block) if by_words else texts_to_bytes(block)
        )[:2]


def extract_text_outside_spans(
    texts: pa.Array, by_words: bool, text_idx: np.ndarray, spans: np.ndarray
) -> pa.LargeBinaryArray:
    """Return the texts with ``spans`` removed. Spans must be sorted (start, end) rows."""
    fragments, fragment_rows = [], []
    for rows, offset, units, bounds in iter_unit_blocks(texts, by_words):
        in_block = slice(*np.searchsorted(text_idx, [rows.start, rows.stop]))
        idx = text_idx[in_block] - rows.start
        edges = (spans[in_block] - offset).clip(0, np.diff(bounds)[idx, None]) + bounds[
            idx, None
        ]
        run_lengths = np.diff(edges.ravel(), prepend=0, append=len(units))
        keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        removed_counts = np.bincount(idx, run_lengths[1::2], len(bounds) - 1).astype(
            np.int64
        )
        new_bounds = bounds - lengths_to_offsets(removed_counts)
        if by_words:
            cleaned = join_words(units.filter(keep_mask), new_bounds)
        else:
            cleaned = to_binary_array(units[keep_mask], new_bounds)
        fragments.append(cleaned.filter(np.diff(new_bounds) > 0))
        fragment_rows.append(rows.start + np.flatnonzero(np.diff(new_bounds)))
    row_bounds = np.searchsorted(
        np.concatenate(fragment_rows), np.arange(len(texts) + 1)
    )
    fragments_by_text = pa.LargeListArray.from_arrays(
        row_bounds, pa.concat_arrays(fragments)
    )
    return pc.binary_join(
        fragments_by_text, pa.scalar(b" " * by_words, pa.large_binary())
    )


def remove_spans(
    texts_df: DataFrame, spans: DataFrame, config: WinnowingConfig
) -> DataFrame:
    """Remove ``spans`` (``document``, ``start``, ``length``), which may overlap, from the texts.

    Spans are clipped to the end of their text and ignored if they are then shorter than a window.
    Returns ``doc_id``, ``n_units``, ``n_removed``, the merged removed ranges as ``spans``, and the
    remaining bytes as ``kept``. When used in the same query plan as ``find_candidate_segments``,
    the texts are shuffled only once.
    """
    by_words = config.by_words

    def strip_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in iter_text_slices(batch["text"])
        ):
            unit_counts = np.zeros(len(chunk), np.int64)
            for rows, _, _, bounds in iter_unit_blocks(chunk["text"], by_words):
                unit_counts[rows] += np.diff(bounds)
            text_idx, _ = spread(chunk["spans"].value_lengths().fill_null(0).to_numpy())
            starts, lengths = (
                field.to_numpy() for field in chunk["spans"].flatten().flatten()
            )
            ends = np.minimum(starts + lengths, unit_counts[text_idx])
            valid = ends - starts >= config.window
            text_idx, starts, ends = merge_spans(
                text_idx[valid], starts[valid], ends[valid]
            )

            removed_counts = np.bincount(text_idx, ends - starts, len(chunk)).astype(
                np.int64
            )
            cleaned = extract_text_outside_spans(
                chunk["text"], by_words, text_idx, np.column_stack([starts, ends])
            )

            span_fields = [starts, (ends - starts).astype(np.int32)]
            span_bounds = np.searchsorted(text_idx, np.arange(len(chunk) + 1)).astype(
                np.int32
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["document"].field("id"),
                    "n_units": unit_counts,
                    "n_removed": removed_counts,
                    "spans": pa.ListArray.from_arrays(
                        span_bounds,
                        pa.StructArray.from_arrays(span_fields, ["start", "length"]),
                    ),
                    "kept": cleaned.cast(pa.binary()),
                }
            )

    document_spans_df = spans.groupBy("document").agg(
        F.collect_list(F.struct("start", "length")).alias("spans")
    )
    return (
        texts_df.dropDuplicates(["document"])
        .join(document_spans_df.hint("merge"), "document", "left")
        .mapInArrow(
            strip_spans,
            """doc_id bigint, n_units bigint, n_removed bigint,
            spans array<struct<start: int, length: int>>, kept binary""",
        )
        .withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))
    )
