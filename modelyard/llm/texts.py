"""Shared utilities for corpus operators: document keys and flat-array text processing.

Within a task, texts are concatenated into one array. The offsets array ``bounds`` has one more
entry than there are texts, and text ``i`` spans ``bounds[i]`` to ``bounds[i + 1]``, exclusive.
"""

import re
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

DOCUMENT_KEY = "struct<id: bigint, text_hash: bigint>"
# Sentinel for a null doc_id; sorts these documents last.
NO_ID = 2**63 - 1

WHITESPACE = b"\t\n\v\f\r "
# Approximate amount of text a task processes at a time, regardless of Spark's batch size.
SLICE_BYTES = 2**20
HASH_BASE = 0x9E3779B97F4A7C15


class TokenizedTexts(NamedTuple):
    """A flat array of words, with per-text ``bounds`` and each word's starting byte offset."""

    values: pa.LargeBinaryArray
    bounds: np.ndarray
    starts: np.ndarray


def document_key() -> Column:
    """Build a sortable document key that handles null and duplicate ``doc_id`` values.

    The key depends only on the row, so it is deterministic across scans and task retries. Rows
    with the same ``doc_id`` and ``text`` are treated as one document.
    """
    key = F.struct(
        F.coalesce("doc_id", F.lit(NO_ID)), F.xxhash64(F.coalesce("text", F.lit("")))
    )
    # Match the exact type of keys returned from Python so that joins preserve partitioning.
    return key.cast(DOCUMENT_KEY)


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into slices with total weight below ``limit``, excluding each one's first row."""
    starts = np.flatnonzero(
        np.diff(np.cumsum(weights, dtype=np.int64) // limit, prepend=-1)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(weights)])
    )


def iter_text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a column into slices of about ``limit`` bytes, keeping each text intact."""
    return slice_by_weight(pc.binary_length(texts).fill_null(0).to_numpy(), limit)


def iter_text_blocks(
    texts: pa.Array, overlap: int, by_words: bool, limit: int = SLICE_BYTES
) -> Iterator[tuple[slice, pa.Array, int]]:
    """Yield ``(row slice, texts, offset within the text)`` for blocks of about ``limit`` bytes.

    An oversized text is yielded separately, in overlapping blocks. The offset and ``overlap`` are
    in words if ``by_words`` is set, otherwise in bytes. Every window of ``overlap + 1`` units falls
    in exactly one block.
    """
    whitespace_re = re.compile(b"[" + WHITESPACE + b"]")
    for rows in iter_text_slices(texts, limit):
        first_row = slice(rows.start, rows.start + 1)
        data, _ = texts_to_bytes(texts[first_row])
        if len(data) > limit:
            rows = slice(first_row.stop, rows.stop)
            start = 0
            unit_offset = 0
            block_size = limit
            while True:
                end = start + block_size
                if by_words:
                    end = (
                        match.start()
                        if (match := whitespace_re.search(data, end))
                        else len(data)
                    )
                block = to_binary_array(
                    data[start:end], np.array([0, len(data[start:end])])
                )
                if end >= len(data):
                    yield first_row, block, unit_offset
                    break
                unit_starts = (
                    split_words(block).starts if by_words else range(block_size)
                )
                if len(unit_starts) <= overlap:
                    block_size *= 2
                    continue
                yield first_row, block, unit_offset
                start = start + int(unit_starts[-overlap]) if overlap else end
                unit_offset = unit_offset + len(unit_starts) - overlap
                block_size = limit
        if rows.start < rows.stop:
            yield rows, texts[rows], 0


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: list[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch rows sorted by ``keys`` so no group is split; yield batches with group offsets."""
    remainder = None
    for batch in batches:
        rows = batch if remainder is None else pa.concat_batches([remainder, batch])
        key_columns = [rows[key].to_numpy() for key in keys]
        key_changed = np.any(
            [column[1:] != column[:-1] for column in key_columns], axis=0
        )
        bounds = np.concatenate([[0], np.flatnonzero(key_changed) + 1])
        if len(bounds) > 1:
            yield rows[: bounds[-1]], bounds
        remainder = rows[bounds[-1] :]
    if remainder:
        yield remainder, np.array([0, len(remainder)])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to cumulative offsets, starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def spread(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs ``(i, j)`` with ``0 <= j < lengths[i]``, as two arrays."""
    parent_idx = np.repeat(np.arange(len(lengths)), lengths)
    return (
        parent_idx,
        np.arange(len(parent_idx)) - lengths_to_offsets(lengths)[parent_idx],
    )


def texts_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a text column's UTF-8 bytes and offsets, treating nulls as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.LargeBinaryArray:
    """Build an Arrow binary array from bytes and offsets; the inverse of ``texts_to_bytes``."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def byte_mask(data: np.ndarray, byte_values: bytes) -> np.ndarray:
    """Return a boolean mask marking the bytes that are in ``byte_values``."""
    table = np.zeros(256, bool)
    table[list(byte_values)] = True
    return np.frombuffer(data.tobytes().translate(table.tobytes()), bool)


def split_words(texts: pa.Array, separators: bytes = WHITESPACE) -> TokenizedTexts:
    """Tokenize each text into maximal runs of bytes that are not in ``separators``."""
    data, bounds = texts_to_bytes(texts)
    in_word = ~byte_mask(data, separators)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[bounds] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    words = to_binary_array(data[in_word], lengths_to_offsets(ends - starts))
    return TokenizedTexts(words, np.searchsorted(starts, bounds), starts)


def join_words(words: pa.LargeBinaryArray, bounds: np.ndarray) -> pa.LargeBinaryArray:
    """Join each text's words with single spaces."""
    words_per_text = pa.LargeListArray.from_arrays(bounds, words)
    return pc.binary_join(words_per_text, pa.scalar(b" ", pa.large_binary()))


def hash_words(words: pa.LargeBinaryArray) -> np.ndarray:
    """Hash words to 64 bits; each distinct word is hashed once."""
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    return hashes[encoded.indices.to_numpy()]


def hash_windows(units: np.ndarray, width: int) -> np.ndarray:
    """Compute a rolling hash of every window of ``width`` units by repeated doubling.

    The high bits are the best mixed.
    """
    hashes, current_width = units.astype(np.uint64), 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = hashes[:-step] * np.uint64(pow(HASH_BASE, step, 2**64)) + hashes[step:]
        current_width += step
    return hashes * np.uint64(HASH_BASE)


def merge_spans(
    text_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each text, and sort them by text and start."""
    text_offsets = text_idx.astype(np.int64) << 32
    order = np.argsort(text_offsets + starts)
    max_ends = np.maximum.accumulate((text_offsets + ends)[order])
    is_start = np.ones(len(order), bool)
    is_start[1:] = (text_offsets + starts)[order][1:] > max_ends[:-1]
    first = order[is_start]
    return (
        text_idx[first],
        starts[first],
        max_ends[np.roll(is_start, -1)] - text_offsets[first],
    )
