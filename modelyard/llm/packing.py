"""Tokenise documents and pack them into fixed-length training sequences.

Each task packs its partition in one streaming pass, with a bounded number of open sequences
(bounded-space best fit; Csirik and Johnson, 2001). Only the sequences that are still open when a
task ends are shuffled, to be merged with those of a few other tasks.
"""

import itertools
import os
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from modelyard.llm.texts import (
    WHITESPACE,
    to_binary_array,
    lengths_to_offsets,
    byte_mask,
    split_words,
    texts_to_bytes,
    iter_text_slices,
)
from modelyard.storage import new_run_path

ID_TYPE = np.dtype("<u4")
PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "doc_tokens": pa.int64(),
        "start": pa.int64(),
        "ids": pa.binary(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "leftover": pa.bool_(),
    }
)

# A sequence id is the partition id followed by a counter of this many bits.
COUNTER_BITS = 32
TASKS_PER_MERGE = 8
WORD_CACHE_SIZE = 2**19
# Delimiter for tokenising many words in one call, which is much cheaper than one call per word.
WORD_MARKER = "\x01"


class Piece(NamedTuple):
    """A contiguous slice of a document's token ``ids``, beginning at token offset ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        head = self._replace(ids=self.ids[:length])
        return head, self._replace(start=self.start + length, ids=self.ids[length:])


def encode_texts(tokenizer: Tokenizer, texts: list[str]) -> pa.LargeListArray:
    """Return the token ids of each text."""
    encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    return pa.array(
        [encoding.ids for encoding in encodings], pa.large_list(pa.uint32())
    )


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Normalise "Word." to "word .", giving the same token ids with far fewer distinct words."""
    data, bounds = texts_to_bytes(texts)
    data = data.copy()
    upper_idx = np.flatnonzero(byte_mask(data[1:-1], ascii_uppercase.encode())) + 1
    # Skip lowercasing where an accent could follow or the letter could be part of a special token.
    data[
        upper_idx[
            byte_mask(data[upper_idx - 1], WHITESPACE) & (data[upper_idx + 1] < 128)
        ]
    ] += 32
    punct_idx = np.flatnonzero(byte_mask(data[1:], b".,;:!?")) + 1
    punct_idx = punct_idx[byte_mask(data[punct_idx - 1], ascii_lowercase.encode())]
    return to_binary_array(
        np.insert(data, punct_idx, ord(" ")),
        bounds + np.searchsorted(punct_idx, bounds),
    )


class WordCache:
    """Caches token ids so that each distinct word is tokenised once.

    The tokenizer must ignore case, drop whitespace, and split on whitespace and punctuation.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.mark_ids = tokenizer.encode(WORD_MARKER, add_special_tokens=False).ids
        self.words = pa.array([], pa.large_binary())
        self.ids = encode_texts(tokenizer, [])

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        # When the cache is full, keep the earliest entries, which include the frequent words.
        cached_words = self.words[:WORD_CACHE_SIZE]
        cached_ids = self.ids[:WORD_CACHE_SIZE]
        words = split_words(normalize_texts(texts))
        encoded = pa.concat_arrays([cached_words, words.values]).dictionary_encode()
        new_words = np.asarray(
            encoded.dictionary[len(cached_words) :].cast(pa.large_string())
        )
        new_ids = map(self._encode_new, itertools.batched(new_words, 2048))
        self.words, self.ids = encoded.dictionary, pa.concat_arrays(
            [cached_ids, *new_ids]
        )

        per_word = self.ids.take(encoded.indices[len(cached_words) :])
        return pa.LargeListArray.from_arrays(
            per_word.offsets.take(words.bounds), per_word.values
        )

    def _encode_new(self, words: tuple[str, ...]) -> pa.LargeListArray:
        lines = [
            f" {WORD_MARKER} ".join([*chunk, ""])
            for chunk in itertools.batched(words, 32)
        ]
        ids = encode_texts(self.tokenizer, lines).values.to_numpy()
        marker_idx = (
            np.flatnonzero(ids == self.mark_ids[0]) if len(self.mark_ids) == 1 else []
        )
        if len(marker_idx) != len(words):
            return encode_texts(self.tokenizer, list(words))
        lengths = np.diff(marker_idx, prepend=-1) - 1
        return pa.LargeListArray.from_arrays(
            lengths_to_offsets(lengths), np.delete(ids, marker_idx)
        )


def pack_best_fit(
    pieces: Iterable[Piece], capacity: int, max_open_sequences: int, max_padding: int
) -> Iterator[tuple[list[Piece], bool]]:
    """Yield the pieces of each sequence, and whether it was still open at the end of the input.

    Each piece goes to the open sequence with the tightest fit. If it fits none and no more may be
    opened, the piece is split and its head fills the fullest sequence, which is then emitted.
    """
    # Entries are (free space, insertion order, pieces), so the fullest sequence sorts first.
    open_bins, counter = [], itertools.count()
    for piece in pieces:
        while len(piece.ids) > capacity:
            full_piece, piece = piece.cut(capacity)
            yield [full_piece], False

        if len(open_bins) == max_open_sequences and open_bins[-1][0] < len(piece.ids):
            free_space, _, sequence = open_bins.pop(0)
            head, piece = piece.cut(free_space)
            yield [*sequence, head], False

        best = bisect_left(open_bins, (len(piece.ids),))
        free_space, _, sequence = (
            open_bins.pop(best) if best < len(open_bins) else (capacity, 0, [])
        )
        # Copy the ids so that the source batch can be freed.
        sequence.append(piece._replace(ids=piece.ids.copy()))
        free_space -= len(piece.ids)
        if free_space <= max_padding:
            yield sequence, False
        else:
            insort(open_bins, (free_space, next(counter), sequence))
    for _, _, sequence in open_bins:
        yield sequence, True


def iter_piece_batches(
    sequences: Iterable[tuple[list[Piece], bool]], sequence_ids: Iterable[int]
) -> Iterator[pa.RecordBatch]:
    """Assign sequence ids and yield ``PIECE_SCHEMA`` batches with one row per piece."""
    for chunk in itertools.batched(zip(sequences, sequence_ids), 512):
        rows = []
        for (pieces, is_leftover), sequence_id in chunk:
            offset = 0
            for *metadata, ids in pieces:
                rows.append(
                    (*metadata, ids.tobytes(), sequence_id, offset, is_leftover)
                )
                offset += len(ids)
        yield pa.record_batch(list(zip(*rows)), schema=PIECE_SCHEMA)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    by_word: bool = False,
    capacity: int = 2048,
    max_open_sequences: int = 128,
    max_padding: int = 16,
) -> DataFrame:
    """Tokenise each ``text``, append ``end_id``, and pack into sequences of ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` within the document, ``length``, ``ids`` as
    little-endian uint32, ``doc_tokens``, ``sequence_id`` and ``offset`` within the sequence. All
    but one sequence per eight tasks need at most ``max_padding`` padding tokens. ``by_word`` is
    several times faster, but only correct for tokenizers that meet the ``WordCache`` requirements.

    A null or empty text encodes to just ``end_id``; a long text is split across sequences. Every
    row is packed, even if its ``doc_id`` is null or duplicated. Best-fit ties go to the least
    recently updated sequence. Other columns are ignored, and empty input returns no rows.
    """
    if not 0 <= max_padding < capacity or max_open_sequences < 1:
        raise ValueError("Packing needs an open sequence, and room beyond the padding.")
    spark = docs.sparkSession
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Each Python worker deserialises a broadcast once, so its successive tasks share one cache.
    broadcast_cache = spark.sparkContext.broadcast(WordCache(tokenizer))

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        # Disable tokenizer threads, since Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        cache = broadcast_cache.value
        tokenizer = cache.tokenizer
        for batch in batches:
            for rows in iter_text_slices(batch["text"], 2**21 if by_word else 2**18):
                texts = batch["text"][rows]
                tokens = (
                    cache.encode(texts)
                    if by_word
                    else encode_texts(tokenizer, texts.tolist())
                )
                ends = tokens.offsets.to_numpy()[1:]
                ids = np.insert(tokens.values.to_numpy(), ends, end_id).astype(
                    ID_TYPE, copy=False
                )
                ids_per_doc = np.split(ids, ends + np.arange(1, len(ends) + 1))
                for doc_id, token_ids in zip(
                    batch["doc_id"][rows].tolist(), ids_per_doc
                ):
                    yield Piece(doc_id, len(token_ids), 0, token_ids)
                # Arrow would otherwise retain the freed hash tables for the worker's lifetime.
                pa.default_memory_pool().release_unused()

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = pack_best_fit(
            tokenize_batches(batches), capacity, max_open_sequences, max_padding
        )
        first_id = TaskContext.get().partitionId() << COUNTER_BITS
        return iter_piece_batches(sequences, itertools.count(first_id))

    def merge_leftovers(leftovers: pa.Table) -> pa.Table:
        rows = leftovers.sort_by(
            [("sequence_id", "ascending"), ("offset", "ascending")]
        )
        records = zip(*rows.select(Piece._fields).to_pydict().values())
        pieces = (
            Piece(*metadata, np.frombuffer(ids, ID_TYPE)) for *metadata, ids in records
        )
        # Merging produces fewer, fuller sequences, so there are enough existing ids to reuse.
        sequence_ids = rows["sequence_id"].unique().tolist()
        merged = iter_piece_batches(
            pack_best_fit(pieces, capacity, 1, max_padding), sequence_ids
        )
        return pa.Table.from_batches(merged, PIECE_SCHEMA)

    schema = from_arrow_schema(PIECE_SCHEMA)
    staging_path = new_run_path(spark, "packed-pieces")
    texts = docs.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )
    texts.mapInArrow(pack_partition, schema).write.parquet(staging_path)
    packed = spark.read.schema(schema).parquet(staging_path)

    partition_id = F.shiftright("sequence_id", COUNTER_BITS)
    merged = (
        packed.where(F.col("leftover"))
        .groupBy(F.floor(partition_id / TASKS_PER_MERGE))
        .applyInArrow(merge_leftovers, schema)
    )
    length = (F.octet_length("ids") / ID_TYPE.itemsize).cast("long").alias("length")
    return (
        packed.where(~F.col("leftover"))
        .unionByName(merged)
        .select("doc_id", "start", length, "ids", "doc_tokens", "sequence_id", "offset")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each piece with its checksum.

    ``tokenizer_dir`` must contain word_bpe_49k.json and defaults to the ``TOKENIZER_DIR``
    environment variable.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    tokenizer_path = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    return pack_documents(docs, tokenizer_path, end_id=1, by_word=True).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
