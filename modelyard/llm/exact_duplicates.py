"""Find exact duplicate documents by comparing their ordered lists of chunk ids (``recipe``).

Content-defined chunking picks boundaries from a rolling hash, so identical texts produce identical
chunks (Muthitacharoen et al., 2001). Chunk contents are shuffled once to detect fingerprint
collisions. Later stages shuffle only the chunk id lists, about 1% of the size of the text.
"""

import hashlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.llm.texts import (
    NO_ID,
    WHITESPACE,
    to_binary_array,
    byte_mask,
    document_key,
    spread,
    texts_to_bytes,
    iter_text_slices,
    hash_windows,
)
from modelyard.operators.joins import join_lookup
from modelyard.storage import ensure_checkpoint_dir

ROLLING_WINDOW_BYTES = 8
HASH_BLOCK_SIZE = 2**15


def collapse_whitespace(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Collapse each run of ASCII whitespace to one space and return the bytes and text offsets."""
    data, bounds = texts_to_bytes(texts)
    is_space = byte_mask(data, WHITESPACE)
    drop_indices = np.setdiff1d(
        np.flatnonzero(is_space[1:] & is_space[:-1]) + 1, bounds
    )
    translated = data.tobytes().translate(
        bytes.maketrans(WHITESPACE, b" " * len(WHITESPACE))
    )
    collapsed = np.delete(np.frombuffer(translated, np.uint8), drop_indices)
    return collapsed, bounds - np.searchsorted(drop_indices, bounds)


def split_into_chunks(
    data: np.ndarray, bounds: np.ndarray, chunk_bytes: int
) -> pa.ListArray:
    """Split each text into content-defined chunks of about ``chunk_bytes``, capped at 8x that."""
    candidates = [np.empty(0, np.int64)]
    for start in range(0, len(data) - ROLLING_WINDOW_BYTES, HASH_BLOCK_SIZE):
        hashes = hash_windows(
            data[start : start + HASH_BLOCK_SIZE + ROLLING_WINDOW_BYTES - 1],
            ROLLING_WINDOW_BYTES,
        )
        candidates.append(
            np.flatnonzero(hashes < 2**64 // chunk_bytes) + start + ROLLING_WINDOW_BYTES
        )
    candidates = np.concatenate(candidates)
    # Discard candidate boundaries whose hash window overlaps the previous text.
    text_starts = bounds[np.searchsorted(bounds, candidates, side="right") - 1]
    candidates = np.union1d(
        candidates[candidates - text_starts >= ROLLING_WINDOW_BYTES], bounds
    )

    valid_candidates = candidates[1:][np.diff(candidates) >= chunk_bytes // 4]
    chunk_bounds = np.union1d(valid_candidates, bounds)
    max_chunk_bytes = 8 * chunk_bytes
    chunk_indices, split_indices = spread(-(-np.diff(chunk_bounds) // max_chunk_bytes))
    chunk_bounds = np.append(
        chunk_bounds[chunk_indices] + split_indices * max_chunk_bytes, len(data)
    )
    chunks = to_binary_array(data, chunk_bounds).cast(pa.binary())
    return pa.ListArray.from_arrays(
        np.searchsorted(chunk_bounds, bounds).astype(np.int32), chunks
    )


def find_exact_duplicates(
    docs: DataFrame, chunk_bytes: int = 2048, fingerprint_bits: int = 64
) -> DataFrame:
    """Group rows whose ``text`` is identical after collapsing whitespace to single spaces.

    For each input row, returns its ``document`` key and ``doc_id``, the smallest id in its group as
    ``keep_id``, the ``group_size``, a ``kept`` flag, and the ``text_sha256`` of the normalised
    text. The result is exact for any ``fingerprint_bits``, because chunks with colliding
    fingerprints are identified by their contents.

    Null text is treated as empty, and texts may have any length. Null ids sort last. Exactly one
    row per group is kept, even if rows or ids are duplicated. Other columns are ignored, and empty
    input produces empty output.
    """
    ensure_checkpoint_dir(docs.sparkSession)

    @F.arrow_udf("text_sha256 string, chunks array<binary>")
    def hash_and_chunk(texts: pa.Array) -> pa.Array:
        result_batches = []
        for row_slice in iter_text_slices(texts):
            data, bounds = collapse_whitespace(texts[row_slice])
            digests = [
                hashlib.sha256(data[start:end]).hexdigest()
                for start, end in pairwise(bounds)
            ]
            columns = [digests, split_into_chunks(data, bounds, chunk_bytes)]
            result_batches.append(
                pa.StructArray.from_arrays(columns, ["text_sha256", "chunks"])
            )
        return pa.concat_arrays(result_batches)

    # Computing the chunks twice is cheaper than persisting them.
    chunks = (
        docs.select(
            document_key().alias("document"), hash_and_chunk("text").alias("cut")
        )
        .select(
            "document",
            "cut.text_sha256",
            F.posexplode_outer("cut.chunks").alias("place", "chunk"),
        )
        .withColumn(
            "fingerprint", F.shiftright(F.xxhash64("chunk"), 64 - fingerprint_bits)
        )
    )
    collisions = (
        chunks.select("fingerprint", "chunk")
        .distinct()
        .groupBy("fingerprint")
        .agg(F.count("*").alias("meanings"))
        .filter(F.col("meanings") > 1)
    )

    chunk_id = F.concat_ws(
        ":", F.hex("fingerprint"), F.when(F.col("meanings").isNotNull(), F.hex("chunk"))
    )
    ordered_chunks = F.sort_array(F.collect_set(F.struct("place", "identifier")))
    chunk_lists = (
        join_lookup(chunks, collisions, ["fingerprint"])
        .select("document", "text_sha256", "place", chunk_id.alias("identifier"))
        .groupBy("document", "text_sha256")
        .agg(
            ordered_chunks["identifier"].alias("recipe"),
            F.count_if(F.zeroifnull("place") == 0).alias("rows"),
        )
        .checkpoint()
    )
    duplicate_groups = (
        chunk_lists.groupBy("recipe")
        .agg(F.min("document").alias("keeper"), F.sum("rows").alias("group_size"))
        .filter(F.col("group_size") > 1)
    )

    canonical_key = F.coalesce("keeper", "document")
    return (
        join_lookup(chunk_lists, duplicate_groups, ["recipe"])
        .withColumn("repeat", F.explode(F.sequence(F.lit(1), "rows")))
        .select(
            "document",
            F.nullif(F.col("document.id"), F.lit(NO_ID)).alias("doc_id"),
            F.nullif(canonical_key["id"], F.lit(NO_ID)).alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            ((F.col("document") == canonical_key) & (F.col("repeat") == 1)).alias(
                "kept"
            ),
            "text_sha256",
        )
    )


def drop_duplicates(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Keep one row, with all columns, for each ``document`` that ``decisions`` marks as ``kept``.

    Only the keys to drop or deduplicate are joined, so the texts are not shuffled as long as that
    lookup table is small.
    """
    duplicate_keys = (
        decisions.groupBy("document")
        .agg(F.bool_or("kept").alias("stays"), F.count("*").alias("rows"))
        .filter(~F.col("stays") | (F.col("rows") > 1))
        .select("document", "stays")
        .checkpoint()
    )
    # Nest the input columns in a struct to avoid name collisions with the temporary columns.
    keyed_docs = docs.select(
        document_key().alias("document"), F.struct("*").alias("row")
    )
    deduplicated = join_lookup(
        keyed_docs, duplicate_keys, ["document"], stored=True
    ).filter(F.col("stays").isNull())
    keys_to_deduplicate = duplicate_keys.filter(F.col("stays"))
    if not keys_to_deduplicate.isEmpty():
        duplicate_rows = join_lookup(
            keyed_docs, keys_to_deduplicate, ["document"], "inner", stored=True
        )
        deduplicated = deduplicated.unionByName(
            duplicate_rows.dropDuplicates(["document"])
        )
    return deduplicated.select("row.*")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return find_exact_duplicates(docs).drop("document")


# DuckDB reference query that the tests compare the job's output against.

EXACT_DUPLICATE_GROUPS_SQL = r"""
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       row_number() OVER (PARTITION BY normal ORDER BY doc_id NULLS LAST) = 1 AS kept,
       sha256(normal) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS normal
      FROM documents)
WINDOW copies AS (PARTITION BY normal)
"""
