"""Cluster near-duplicate documents with an anchor-point join on SimHash (Charikar, 2002).

The anchors are the codewords of a covering code, and a fingerprint's home anchor is the one that
covers it. Each fingerprint is replicated to every anchor within the covering radius plus the
distance threshold, so it reaches the home anchor of every similar one (Afrati et al., 2012).

A code over all 64 bits would need thousands of replicas per fingerprint. However, for any pair of
fingerprints, one half contains at most half of the differing bits. Each half is therefore covered
separately by the perfect Hamming code of length 31: 2**26 anchors, radius 1, and 16 replicas at a
distance threshold of 3.

Candidate pairs are never materialized as rows. Each task compares bounded-size tiles as arrays and
emits one edge per fingerprint, to the smallest fingerprint in its local connected component.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat
from operator import xor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.llm.near_duplicates import connected_components
from modelyard.llm.texts import (
    NO_ID,
    lengths_to_offsets,
    document_key,
    join_words,
    slice_by_weight,
    split_words,
    spread,
    iter_text_blocks,
    rebatch_by_group,
)
from modelyard.operators.joins import join_lookup
from modelyard.storage import ensure_checkpoint_dir

SHINGLE_SEED = 42
CODE_LENGTH = 31
CHECK_BITS = 5
COVERING_RADIUS = 1
# A larger distance would replicate each fingerprint to tens of thousands of anchors.
MAX_DISTANCE = 7

PAIR_BATCH_SIZE = 2**18
TILE_KEYS = ["anchor", "low", "high"]

# Row b holds the bits of byte value b, least significant first.
BYTE_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def hash_shingles(
    texts: pa.Array, shingle_size: int, whole: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and XXH64 hash of each shingle.

    If ``whole`` is set, a non-blank text shorter than ``shingle_size`` words is a single shingle.
    """
    words = split_words(texts)
    lengths = np.diff(words.bounds)
    text_idx, positions = spread(
        np.maximum(lengths - shingle_size + 1, np.minimum(lengths, int(whole)))
    )
    starts = words.bounds[text_idx] + positions
    ends = starts + np.minimum(lengths, shingle_size)[text_idx]

    # Join all words with spaces so that every shingle is a slice of one buffer.
    joined = join_words(words.values, np.array([0, len(words.values)]))[0].as_py()
    offsets = lengths_to_offsets(pc.binary_length(words.values).to_numpy() + 1)
    slices = map(slice, offsets[starts].tolist(), (offsets[ends] - 1).tolist())
    hashes = map(
        xxhash.xxh64_intdigest, map(joined.__getitem__, slices), repeat(SHINGLE_SEED)
    )
    return text_idx, np.fromiter(hashes, "<u8", len(text_idx))


def compute_fingerprints(texts: pa.Array, shingle_size: int) -> np.ndarray:
    """Compute each text's SimHash, setting the bits set in over half of its shingle hashes."""
    bit_votes = np.zeros((len(texts), 8, 8))
    for rows, blocks, word_offset in iter_text_blocks(
        pc.ascii_lower(texts), shingle_size - 1, by_words=True
    ):
        text_idx, hashes = hash_shingles(blocks, shingle_size, whole=not word_offset)
        for byte_idx, byte_values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
            counts = np.bincount(
                256 * text_idx + byte_values, minlength=256 * len(blocks)
            )
            bit_votes[rows, byte_idx] += counts.reshape(-1, 256) @ (2.0 * BYTE_BITS - 1)
    return (
        np.packbits(bit_votes > 0, axis=2, bitorder="little")
        .reshape(-1, 8)
        .view("<i8")
        .ravel()
    )


def build_syndrome_table(radius: int) -> list[list[int]]:
    """Map each syndrome to the XOR masks of at most ``radius`` bits that produce a codeword.

    The parity-check column for bit i is the binary representation of i + 1.
    """
    table = [[] for _ in range(2**CHECK_BITS)]
    for weight in range(radius + 1):
        for bits in combinations(range(CODE_LENGTH), weight):
            table[reduce(xor, (bit + 1 for bit in bits), 0)].append(
                sum(1 << bit for bit in bits)
            )
    return table


def compute_syndrome(word: Column) -> Column:
    """Return the Hamming syndrome: the 1-based position of the error bit, or 0 for a codeword."""
    syndrome = F.lit(0)
    for check_bit in range(CHECK_BITS):
        parity_mask = sum(
            1 << bit for bit in range(CODE_LENGTH) if (bit + 1) >> check_bit & 1
        )
        syndrome += F.bit_count(word.bitwiseAND(parity_mask)) % 2 * 2**check_bit
    return syndrome


def replicate_to_anchors(distinct_df: DataFrame, max_distance: int) -> DataFrame:
    """Replicate each ``fingerprint`` to every ``anchor`` in range; flag one ``home`` per half."""
    syndrome_table = build_syndrome_table(COVERING_RADIUS + max_distance // 2)
    flip_masks = F.from_json(F.lit(str(syndrome_table)), "array<array<bigint>>")
    halves = [
        F.shiftrightunsigned("fingerprint", shift) % 2**CODE_LENGTH for shift in (1, 33)
    ]
    codeword = F.col("word").bitwiseXOR(F.col("flips"))
    return (
        distinct_df.select(
            "fingerprint", F.posexplode(F.array(*halves)).alias("half", "word")
        )
        .withColumn("flips", F.explode(flip_masks[compute_syndrome(F.col("word"))]))
        .select(
            (2 * codeword + F.col("half")).alias("anchor"),
            "fingerprint",
            (F.bit_count("flips") <= COVERING_RADIUS).alias("home"),
        )
    )


def link_tiles(
    tiles: pa.RecordBatch, bounds: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Compare each ``home`` row with all rows in its tile and return edges to component roots."""
    fingerprints = tiles["fingerprint"].to_numpy()
    sizes = np.diff(bounds)
    tile_idx, _ = spread(sizes)
    home_rows = np.flatnonzero(
        tiles["home"].to_numpy(zero_copy_only=False) & (sizes[tile_idx] > 1)
    )
    uniques, nodes = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(uniques))
    for chunk in slice_by_weight(sizes[tile_idx[home_rows]], PAIR_BATCH_SIZE):
        home_idx, positions = spread(sizes[tile_idx[home_rows[chunk]]])
        left = home_rows[chunk][home_idx]
        right = bounds[tile_idx[left]] + positions
        is_match = (
            np.bitwise_count((fingerprints[left] ^ fingerprints[right]).view(np.uint64))
            <= max_distance
        )
        left = nodes[left[is_match]]
        right = nodes[right[is_match]]
        while (roots[left] != roots[right]).any():
            root_pairs = np.sort([roots[left], roots[right]], axis=0)
            np.minimum.at(roots, root_pairs[1], root_pairs[0])
            while (roots != roots[roots]).any():
                roots = roots[roots]
    edges = pa.record_batch({"document": uniques, "root": uniques[roots]})
    return edges.filter(roots != np.arange(len(uniques)))


def connect_fingerprints(
    distinct_df: DataFrame, max_distance: int, block_size: int
) -> DataFrame:
    """Map each distinct ``fingerprint`` to its ``root``, the smallest in its connected component.

    The roots themselves are omitted. To handle skew, an anchor with more than ``block_size``
    fingerprints is split into blocks, and each pair of blocks forms a tile. This distributes a hot
    anchor across many tasks.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"The distance must lie between 0 and {MAX_DISTANCE} bits.")

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles, bounds in rebatch_by_group(batches, TILE_KEYS):
            yield link_tiles(tiles, bounds, max_distance)

    replicas_df = replicate_to_anchors(distinct_df, max_distance)
    hot_anchors_df = (
        replicas_df.groupBy("anchor")
        .agg(F.ceil(F.count("*") / block_size).cast("int").alias("blocks"))
        .filter(F.col("blocks") > 1)
    )
    num_blocks = F.coalesce("blocks", F.lit(1))
    edges_df = (
        join_lookup(replicas_df, hot_anchors_df, ["anchor"])
        .withColumn("block", F.pmod(F.hash("fingerprint", "anchor"), num_blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .select(*TILE_KEYS, "fingerprint", "home")
        .repartition(*TILE_KEYS)
        .sortWithinPartitions(*TILE_KEYS)
        .mapInArrow(generate_edges, "document bigint, root bigint")
    )
    return connected_components(edges_df).withColumnRenamed("document", "fingerprint")


def find_similar_fingerprints(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    block_size: int = 1024,
) -> DataFrame:
    """Cluster documents by linking all fingerprints within Hamming distance ``max_distance``.

    The search is exact. Returns each row's ``document`` key, ``doc_id``, signed 64-bit
    ``fingerprint``, ``component_id`` (the smallest id in its connected component) and ``kept``
    (whether it is the document retained for that component). ``block_size`` only affects speed.

    Texts are split on ASCII whitespace, with A-Z lowercased. Every shingle occurrence counts, and
    tied bits are 0. A text shorter than ``shingle_words`` words is a single shingle. Null and blank
    texts have fingerprint 0 and are matched like any other. Text length is unlimited. Null ids sort
    last, and duplicate rows get the same result. Other columns are ignored, and empty input
    produces empty output.
    """
    ensure_checkpoint_dir(docs.sparkSession)

    @F.arrow_udf("bigint")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(compute_fingerprints(texts, shingle_words))

    fingerprints_df = docs.select(
        document_key().alias("document"), fingerprint_udf("text").alias("fingerprint")
    ).checkpoint()
    # Deduplicate fingerprints so each is searched once, however many texts share it.
    distinct_df = (
        fingerprints_df.groupBy("fingerprint")
        .agg(F.min("document").alias("first"), F.count("*").alias("copies"))
        .checkpoint()
    )
    roots_df = connect_fingerprints(distinct_df, max_distance, block_size)
    members_df = distinct_df.join(roots_df, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    leaders_df = (
        members_df.groupBy("root")
        .agg(F.min("first").alias("leader"), F.sum("copies").alias("size"))
        .filter(F.col("size") > 1)
    )
    leader_lookup_df = join_lookup(members_df, leaders_df, ["root"], "inner").select(
        "fingerprint", "leader"
    )

    leader = F.coalesce("leader", "document")
    return join_lookup(fingerprints_df, leader_lookup_df, ["fingerprint"]).select(
        "document",
        F.nullif(F.col("document.id"), F.lit(NO_ID)).alias("doc_id"),
        "fingerprint",
        F.nullif(leader["id"], F.lit(NO_ID)).alias("component_id"),
        (F.col("document") == leader).alias("kept"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate component."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return find_similar_fingerprints(docs).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
        "kept",
    )
