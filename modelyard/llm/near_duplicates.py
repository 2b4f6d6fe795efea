"""Find near-duplicates with a self-join on the Jaccard similarity of word shingles.

MinHash LSH generates candidate pairs from texts that match on a band. Their signatures are compared
in rounds, and a pair is pruned once it is too unlikely to reach the threshold (Satuluri and
Parthasarathy, 2012). Only the texts of the remaining pairs are fetched for exact verification.

Pairs are never materialised as rows. Each bucket is split into blocks of bounded size, and a task
compares a pair of blocks (a tile) as arrays. For each text it emits a match count and a single edge
to the smallest document connected to it within the tile. This spreads a large duplicate cluster
over many small tasks, although the total work is still proportional to the number of matches.

Texts that only share a template produce hot buckets. Before those buckets are tiled, texts with too
many unique shingles to reach the threshold are filtered out. If hot buckets remain, their texts are
partitioned into components by prefix filtering on their rarest shingles, and each component gets
its own buckets. These optimisations do not change the results.
"""

import math
from collections.abc import Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modelyard.functions.draws import SEED
from modelyard.llm.texts import (
    DOCUMENT_KEY,
    NO_ID,
    to_binary_array,
    lengths_to_offsets,
    document_key,
    slice_by_weight,
    split_words,
    spread,
    texts_to_bytes,
    iter_text_slices,
    rebatch_by_group,
    hash_windows,
    hash_words,
)
from modelyard.operators.joins import join_lookup
from modelyard.storage import ensure_checkpoint_dir, new_run_path

NUM_HASHES = 160
HASHES_PER_ROUND = 32
# Store only the low bits of each MinHash value; accidental collisions are negligible.
HASH_TYPE = np.dtype("<u2")

# A block holds about this many texts or shingles, whichever is reached first.
BLOCK_TEXTS = 1024
SHINGLES_PER_BLOCK = 2**18
PAIR_BATCH_SIZE = 2**18
# Buckets with more texts than this are treated as hot.
CROWD_TEXTS = 256
# Prevents floating-point error from pushing a ratio just below a threshold that it equals.
EPSILON = 1e-12

BUCKET_KEYS = ["band", "bucket"]
TILE_KEYS = [*BUCKET_KEYS, "low", "high"]
TILE_SCHEMA = "band int, bucket bigint, low int, high int"


def choose_band_width(threshold: float, tolerance: float) -> int:
    """Return the largest band width whose false negative rate at the threshold is within tolerance."""
    for width in range(NUM_HASHES, 0, -1):
        if (1 - threshold**width) ** (NUM_HASHES // width) <= tolerance:
            return width
    raise ValueError(
        f"{NUM_HASHES} hashes cannot find pairs as dissimilar as {threshold}."
    )


def compute_required_matches(
    num_compared: int, threshold: float, tolerance: float
) -> int:
    """Return the fewest hash matches for which P(similarity >= threshold) >= ``tolerance``.

    With a uniform prior, m matches out of n give the posterior Beta(m + 1, n - m + 1). Its mass
    above the threshold equals the CDF of Binomial(n + 1, threshold) at m.
    """
    trials = num_compared + 1
    cdf = accumulate(
        math.comb(trials, m) * threshold**m * (1 - threshold) ** (trials - m)
        for m in range(trials)
    )
    return next((m for m, prob in enumerate(cdf) if prob >= tolerance), num_compared)


def find_shingle_starts(
    words: np.ndarray, offsets: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Zero-pad texts to at least ``size`` words and return the words, shingle starts and counts."""
    pad_lengths = np.maximum(size - np.diff(offsets), 0)
    padded = np.insert(words, np.repeat(offsets[1:], pad_lengths), 0)
    counts = np.diff(offsets) + pad_lengths - size + 1
    starts = np.arange(counts.sum()) + np.repeat(
        np.arange(len(counts)) * (size - 1), counts
    )
    return padded, starts, counts


def compute_minhash_signatures(texts: pa.Array, size: int, seed: int) -> pa.StructArray:
    """Return the number of ``shingles`` and the MinHash ``signature`` of each text."""
    words = split_words(texts)
    padded, starts, counts = find_shingle_starts(
        hash_words(words.values), words.bounds, size
    )
    shingles = (hash_windows(padded, size)[starts] >> 32).astype(np.uint32)
    text_starts = lengths_to_offsets(counts)[:-1]
    factors = (
        np.random.default_rng(seed).integers(2**32, size=NUM_HASHES, dtype=np.uint32)
        | 1
    )
    minhashes = np.column_stack(
        [np.minimum.reduceat(shingles * factor, text_starts) for factor in factors]
    )
    offsets = np.arange(len(texts) + 1) * NUM_HASHES * HASH_TYPE.itemsize
    signatures = to_binary_array(minhashes.astype(HASH_TYPE), offsets).cast(pa.binary())
    return pa.StructArray.from_arrays([counts, signatures], ["shingles", "signature"])


def prune_pairs(
    tiles: pa.RecordBatch, offsets: np.ndarray, width: int, required: list[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row index pairs that need exact verification. Rows must be sorted by tile and block."""
    signatures = (
        texts_to_bytes(tiles["signature"])[0]
        .view(HASH_TYPE)
        .reshape(len(tiles), NUM_HASHES)
    )
    band_keys = np.ascontiguousarray(hash_windows(signatures.T, width)[::width])
    bands, blocks, high_blocks = (
        tiles[name].to_numpy() for name in ("band", "block", "high")
    )

    # Pair each row with the later rows in its tile; in a two-block tile, pair only across blocks.
    tile_ids, _ = spread(np.diff(offsets))
    ends = offsets[1:][tile_ids]
    high_starts = (
        ends - np.bincount(tile_ids, blocks == high_blocks).astype(int)[tile_ids]
    )
    is_diagonal = tiles["low"].to_numpy() == high_blocks
    starts = np.select(
        [is_diagonal, blocks < high_blocks],
        [np.arange(len(tiles)) + 1, high_starts],
        ends,
    )

    for rows in slice_by_weight(ends - starts, PAIR_BATCH_SIZE):
        left, right_offsets = spread((ends - starts)[rows])
        pairs = np.array([left + rows.start, starts[rows][left] + right_offsets])

        # Assign each pair to its first matching band so it is counted only once.
        assigned_pairs = []
        for band, keys in enumerate(band_keys):
            keys_match = keys[pairs[0]] == keys[pairs[1]]
            is_tile_band = bands[pairs[0]] == band
            assigned_pairs.append(pairs.compress(keys_match & is_tile_band, axis=1))
            pairs = pairs.compress(~keys_match & ~is_tile_band, axis=1)
        left, right = np.hstack(assigned_pairs).astype(np.int32)

        matches = np.zeros(len(left), np.int64)
        for i, min_matches in enumerate(required):
            values = signatures[:, i * HASHES_PER_ROUND : (i + 1) * HASHES_PER_ROUND]
            matches += (values[left] == values[right]).sum(axis=1)
            left, right, matches = (
                arr[matches >= min_matches] for arr in (left, right, matches)
            )
        yield left, right


def count_shared_shingles(texts: pa.Array, size: int) -> np.ndarray:
    """Return exact pairwise intersection sizes of shingle sets, with set sizes on the diagonal."""
    words = split_words(texts)
    word_ids = words.values.dictionary_encode().indices.to_numpy() + 1
    padded, starts, counts = find_shingle_starts(word_ids, words.bounds, size)
    windows = sliding_window_view(padded, size)[starts]
    shingles = to_binary_array(windows, np.arange(len(starts) + 1) * windows.strides[0])
    ids = shingles.dictionary_encode().indices.to_numpy().astype(np.int64)
    flat_indices = np.sort(ids * len(texts) + np.repeat(np.arange(len(texts)), counts))
    ids, doc_indices = np.divmod(
        flat_indices[np.diff(flat_indices, prepend=-1) > 0], len(texts)
    )

    is_shared = np.bincount(ids) > 1
    rows = doc_indices[is_shared[ids]]
    columns = (np.cumsum(is_shared) - 1)[ids[is_shared[ids]]]
    overlaps = np.zeros((len(texts), len(texts)))
    step = 2**21 // len(texts) + 1
    for start in range(0, is_shared.sum(), step):
        chunk = slice(*np.searchsorted(columns, [start, start + step]))
        incidence = np.zeros((len(texts), columns[chunk][-1] - start + 1), np.float32)
        incidence[rows[chunk], columns[chunk] - start] = 1
        overlaps += incidence @ incidence.T
    np.fill_diagonal(overlaps, np.bincount(doc_indices))
    return overlaps


def verify_tile(
    tile: pa.RecordBatch, size: int, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Verify a tile's candidate pairs using exact Jaccard similarity.

    Returns each row's number of matching documents and the lowest row index in its component.
    """
    slots = tile["slot"].to_numpy()
    slot_order = np.argsort(slots)
    left = np.repeat(np.arange(len(tile)), tile["partners"].value_lengths().to_numpy())
    right = slot_order[
        np.searchsorted(slots[slot_order], tile["partners"].flatten().to_numpy())
    ]

    overlaps = count_shared_shingles(tile["text"], size)
    intersection = overlaps[left, right]
    set_sizes = overlaps.diagonal()
    is_match = (
        intersection / (set_sizes[left] + set_sizes[right] - intersection) >= threshold
    )
    left, right = left[is_match], right[is_match]
    copies = tile["copies"].to_numpy()
    match_counts = np.bincount(left, copies[right], len(tile))
    match_counts += np.bincount(right, copies[left], len(tile))

    roots = np.arange(len(tile))
    while (roots[left] != roots[right]).any():
        np.minimum.at(roots, roots[left], roots[right])
        np.minimum.at(roots, roots[right], roots[left])
        roots = roots[roots]
    return match_counts.astype(np.int64), roots


def connected_components(edges: DataFrame) -> DataFrame:
    """Find each component's smallest member, given edges from ``document`` to a smaller ``root``.

    Alternates the large-star and small-star steps of Kiveris et al. (2014) until only stars remain.
    Both steps need only each node's minimum neighbour, so adjacency lists are never collected.
    """
    document, root = F.col("document"), F.col("root")
    while True:
        # Unlike a checkpoint, a Parquet round trip resets Spark's size estimate, which each join
        # would otherwise square.
        path = new_run_path(edges.sparkSession, "edges")
        edges.filter(document != root).distinct().write.parquet(path)
        edges = edges.sparkSession.read.schema(edges.schema).parquet(path)
        as_child = edges.select(
            document, F.lit(1).alias("parents"), F.lit(0).alias("children")
        )
        as_parent = edges.select(root, F.lit(0), F.lit(1))
        roles = as_child.union(as_parent).groupBy("document")
        role_counts = roles.agg((F.sum("parents") + F.max("children")).alias("roles"))
        if not role_counts.filter(F.col("roles") > 1).count():
            return edges

        min_neighbours = edges.groupBy(document.alias("root")).agg(
            F.min(root).alias("least")
        )
        large_star_edges = (
            join_lookup(edges, min_neighbours, ["root"])
            .select(document, F.coalesce("least", root).alias("root"))
            .checkpoint()
        )
        min_neighbours = large_star_edges.groupBy(document).agg(
            F.min(root).alias("least")
        )
        edges = join_lookup(large_star_edges, min_neighbours, ["document"]).select(
            F.explode(F.array(document, root)).alias("document"),
            F.col("least").alias("root"),
        )


def iter_distinct_shingles(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[tuple[pa.Array, pa.Table, np.ndarray]]:
    """Yield document keys, distinct shingle hashes and per-document shingle counts in chunks.

    Each ``shingle`` hash is paired with an ``owner``, the index of its document within the chunk.
    """
    for chunk in (
        batch[rows] for batch in batches for rows in iter_text_slices(batch["text"])
    ):
        words = split_words(chunk["text"])
        padded, starts, counts = find_shingle_starts(
            hash_words(words.values), words.bounds, size
        )
        shingles = hash_windows(padded, size)[starts].view(np.int64)
        postings = pa.table({"owner": spread(counts)[0], "shingle": shingles})
        postings = postings.group_by(["owner", "shingle"], use_threads=False).aggregate(
            []
        )
        yield chunk["document"], postings, np.bincount(postings["owner"].to_numpy())


def find_loners(texts: DataFrame, size: int, threshold: float) -> DataFrame:
    """Return each ``document`` whose fraction of shared shingles is below ``threshold``.

    These documents cannot match any other input text. Shingles are compared by 64-bit hash; at
    worst, a collision makes a unique shingle count as shared.
    """

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for documents, postings, totals in iter_distinct_shingles(batches, size):
            # Pre-aggregate: one row per shingle and chunk is enough to identify unique shingles.
            postings = postings.group_by("shingle", use_threads=False)
            for batch in postings.aggregate(
                [("owner", "min"), ([], "count_all")]
            ).to_batches():
                doc_indices = batch["owner_min"].to_numpy()
                columns = [
                    batch["shingle"],
                    batch["count_all"],
                    documents.take(doc_indices),
                ]
                names = ["shingle", "holders", "document", "total"]
                yield pa.record_batch([*columns, totals[doc_indices]], names)

    schema = f"shingle bigint, holders bigint, document {DOCUMENT_KEY}, total bigint"
    document_aggs = [F.min(name).alias(name) for name in ("id", "text_hash", "total")]
    return (
        texts.mapInArrow(count_shingles, schema)
        .select("*", "document.*")
        .groupBy("shingle")
        .agg(F.sum("holders").alias("holders"), *document_aggs)
        .filter(F.col("holders") == 1)
        .groupBy(
            F.struct("id", "text_hash").cast(DOCUMENT_KEY).alias("document"), "total"
        )
        .count()
        .filter((F.col("total") - F.col("count")) / F.col("total") < threshold)
        .select("document")
    )


def find_candidate_components(
    texts: DataFrame, size: int, threshold: float
) -> DataFrame:
    """Map each ``document`` to a component ``root`` such that no match spans two components.

    Uses prefix filtering (Xiao et al., 2008): with shingles ordered by ascending document
    frequency, matching texts must share a shingle in their prefixes, with a tighter prefix bound
    for the shorter text. Only prefix shingles connect texts, and template shingles sort last. The
    smallest document in each component has no output row. Shingles are compared by 64-bit hash.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for documents, postings, totals in iter_distinct_shingles(batches, size):
            for batch in postings.to_batches():
                doc_indices = batch["owner"].to_numpy()
                columns = [
                    documents.take(doc_indices),
                    batch["shingle"],
                    totals[doc_indices],
                ]
                yield pa.record_batch(columns, ["document", "shingle", "total"])

    # Shingles take ten times as much space as their texts, so recompute them for each use.
    postings = texts.checkpoint().mapInArrow(
        explode_shingles, f"document {DOCUMENT_KEY}, shingle bigint, total bigint"
    )
    shared_shingles = postings.groupBy("shingle").count().filter(F.col("count") > 1)
    frequency_window = Window.partitionBy("document").orderBy(
        F.desc("count"), "shingle"
    )
    # Upper bound on the fraction of a text's shingles shared with one that has none of the rarer ones.
    max_overlap = F.row_number().over(frequency_window) / F.col("total") + EPSILON
    prefixes = (
        join_lookup(postings, shared_shingles, ["shingle"], "inner")
        .select("document", "shingle", max_overlap.alias("reach"))
        .filter(F.col("reach") >= threshold)
        .checkpoint()
    )
    shingle_roots = (
        prefixes.groupBy("shingle")
        .agg(F.min("document").alias("root"), F.max("reach").alias("farthest"))
        .filter(F.col("farthest") >= 2 * threshold / (1 + threshold))
        .drop("farthest")
    )
    edges = join_lookup(prefixes, shingle_roots, ["shingle"], "inner").select(
        "document", "root"
    )
    return connected_components(edges)


def compute_bucket_sizes(banded: DataFrame) -> DataFrame:
    """Return the ``blocks`` count and hot flag ``is_crowd`` for buckets with at least two texts."""
    load = F.greatest(
        F.col("texts") / BLOCK_TEXTS, F.col("shingles") / SHINGLES_PER_BLOCK
    )
    # Checkpointing also allows Spark to apply skew join splitting to hot buckets.
    return (
        banded.groupBy("band", "bucket")
        .agg(F.count("*").alias("texts"), F.sum("shingles").alias("shingles"))
        .filter(F.col("texts") > 1)
        .select(
            "band",
            "bucket",
            F.least(F.ceil(load), "texts").cast("int").alias("blocks"),
            (F.col("texts") > CROWD_TEXTS).alias("is_crowd"),
        )
        .checkpoint()
    )


def find_low_similarity_hot_buckets(hot_rows: DataFrame, bands: int) -> DataFrame:
    """Return hot buckets whose texts are in a hot bucket in under half the ``bands``, on average.

    Near-duplicates share a bucket in most bands and are true matches, so filtering them saves no work.
    """
    return (
        hot_rows.withColumn("crowds", F.count("*").over(Window.partitionBy("document")))
        .groupBy(*BUCKET_KEYS)
        .agg(F.avg("crowds").alias("crowds"))
        .filter(F.col("crowds") < bands / 2)
        .select(*BUCKET_KEYS)
        .checkpoint()
    )


def fill_buckets(
    banded: DataFrame, bands: int, texts: DataFrame, size: int, threshold: float
) -> DataFrame:
    """Return the ``banded`` rows in non-singleton buckets, with each bucket's ``blocks`` count.

    Low-similarity hot buckets are filtered first, then split by component if any remain hot.
    """

    def get_bucket_rows(hot_buckets: DataFrame) -> DataFrame:
        return join_lookup(banded, hot_buckets, BUCKET_KEYS, "inner", stored=True)

    def get_texts(rows: DataFrame) -> DataFrame:
        members = join_lookup(
            texts, rows.select("document").distinct(), ["document"], "inner"
        )
        return members.dropDuplicates(["document"])

    buckets = compute_bucket_sizes(banded)
    hot_buckets = buckets.filter("is_crowd").select(*BUCKET_KEYS)
    if (
        hot_buckets.isEmpty()
        or (
            low_sim_buckets := find_low_similarity_hot_buckets(
                get_bucket_rows(hot_buckets), bands
            )
        ).isEmpty()
    ):
        return banded.join(buckets, BUCKET_KEYS)

    hot_rows = get_bucket_rows(low_sim_buckets).checkpoint()
    unmatchable_docs = find_loners(get_texts(hot_rows), size, threshold)
    filtered_rows = hot_rows.join(
        unmatchable_docs, "document", "left_anti"
    ).checkpoint()
    filtered_buckets = compute_bucket_sizes(filtered_rows)
    if not filtered_buckets.filter("is_crowd").isEmpty():
        filtered_rows = (
            filtered_rows.join(
                find_candidate_components(get_texts(filtered_rows), size, threshold),
                "document",
                "left",
            )
            .withColumn("bucket", F.xxhash64("bucket", F.coalesce("root", "document")))
            .drop("root")
            .checkpoint()
        )
        filtered_buckets = compute_bucket_sizes(filtered_rows)
    other_rows = banded.join(
        buckets.join(low_sim_buckets, BUCKET_KEYS, "left_anti").checkpoint(),
        BUCKET_KEYS,
    )
    return other_rows.unionByName(filtered_rows.join(filtered_buckets, BUCKET_KEYS))


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tolerance: float = 1e-9,
    seed: int = SEED,
) -> DataFrame:
    """Cluster rows whose shingle sets have a Jaccard similarity of at least ``threshold``.

    For each row, returns its ``document`` key, ``doc_id``, the smallest id in its connected
    component (``class_id``), the number of other rows it matches (``n_links``), and whether it is
    the cluster representative (``kept``). There are no false positives. For a pair exactly at the
    threshold, banding and each pruning round have a false negative rate of about ``tolerance``; the
    rate drops sharply for more similar pairs.

    Texts may be any length and are tokenised on ASCII whitespace. A text with fewer than
    ``shingle_words`` words is a single shingle, so null and blank texts form one cluster. Null ids
    sort last. Duplicate rows match each other and get the same result. Other columns are ignored,
    and empty input produces empty output.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    width = choose_band_width(threshold, tolerance)
    hash_counts = range(HASHES_PER_ROUND, NUM_HASHES + 1, HASHES_PER_ROUND)
    required = [
        compute_required_matches(count, threshold, tolerance) for count in hash_counts
    ]

    @F.arrow_udf("shingles bigint, signature binary")
    def sketch(texts: pa.Array) -> pa.Array:
        parts = [
            compute_minhash_signatures(texts[rows], shingle_words, seed)
            for rows in iter_text_slices(texts)
        ]
        return pa.concat_arrays(parts)

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles, offsets in rebatch_by_group(batches, TILE_KEYS):
            left, right = map(
                np.concatenate, zip(*prune_pairs(tiles, offsets, width, required))
            )
            slots = spread(np.diff(offsets))[1].astype(np.int32)
            counts = np.bincount(left, minlength=len(tiles))
            candidate_slots = pa.ListArray.from_arrays(
                lengths_to_offsets(counts).astype(np.int32),
                slots[right[np.argsort(left)]],
            )
            yield (
                tiles.select([*TILE_KEYS, "document", "copies"])
                .append_column("slot", pa.array(slots))
                .append_column("partners", candidate_slots)
                .filter(counts + np.bincount(right, minlength=len(tiles)) > 0)
            )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles, offsets in rebatch_by_group(batches, TILE_KEYS):
            match_counts, roots = np.zeros((2, len(tiles)), np.int64)
            for start, end in pairwise(offsets):
                match_counts[start:end], local_roots = verify_tile(
                    tiles[start:end], shingle_words, threshold
                )
                roots[start:end] = start + local_roots
            columns = [tiles["document"], tiles["document"].take(roots), match_counts]
            yield pa.record_batch(columns, ["document", "root", "links"]).filter(
                match_counts > 0
            )

    # Deduplicate identical texts before searching, weighting each by its number of copies.
    texts = docs.select(
        document_key().alias("document"), F.coalesce("text", F.lit("")).alias("text")
    )
    sketches = texts.select(
        "document",
        F.unhex(F.sha2("text", 256)).alias("digest"),
        sketch("text").alias("sketch"),
    ).checkpoint()
    distinct_sketches = (
        sketches.groupBy("digest", "sketch")
        .agg(F.min("document").alias("document"), F.count("*").alias("copies"))
        .select("digest", "document", "copies", "sketch.*")
        .checkpoint()
    )

    band_bytes = width * HASH_TYPE.itemsize
    band_hashes = [
        F.xxhash64(F.substring("signature", band * band_bytes + 1, band_bytes))
        for band in range(NUM_HASHES // width)
    ]
    banded = distinct_sketches.select(
        "document",
        "shingles",
        F.posexplode(F.array(*band_hashes)).alias("band", "bucket"),
    )
    candidates = (
        fill_buckets(banded, len(band_hashes), texts, shingle_words, threshold)
        .join(distinct_sketches.select("document", "copies", "signature"), "document")
        .withColumn("block", F.pmod(F.hash("document", "band"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .select(*TILE_KEYS, "block", "document", "copies", "signature")
        .repartition(*TILE_KEYS)
        .sortWithinPartitions(*TILE_KEYS, "block")
        .mapInArrow(
            prune,
            f"{TILE_SCHEMA}, document {DOCUMENT_KEY}, copies bigint, slot int, partners array<int>",
        )
        .checkpoint()
    )

    verified = (
        join_lookup(
            texts, candidates.select("document").distinct(), ["document"], "inner"
        )
        .dropDuplicates(["document"])
        .join(candidates, "document")
        .repartition(*TILE_KEYS)
        .sortWithinPartitions(*TILE_KEYS, "document")
        .mapInArrow(
            verify, f"document {DOCUMENT_KEY}, root {DOCUMENT_KEY}, links bigint"
        )
        .checkpoint()
    )
    match_counts = verified.groupBy("document").agg(F.sum("links").alias("links"))
    clusters = (
        distinct_sketches.select("digest", "document", "copies")
        .join(match_counts, "document", "left")
        .join(
            connected_components(verified.select("document", "root")),
            "document",
            "left",
        )
        .select(
            "digest",
            F.coalesce("root", "document").alias("root"),
            (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
        )
        .filter(F.col("n_links") > 0)
    )

    root = F.coalesce("root", "document")
    return join_lookup(sketches.drop("sketch"), clusters, ["digest"]).select(
        "document",
        F.nullif(F.col("document.id"), F.lit(NO_ID)).alias("doc_id"),
        F.nullif(root["id"], F.lit(NO_ID)).alias("class_id"),
        F.zeroifnull("n_links").alias("n_links"),
        (F.col("document") == root).alias("kept"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the near-duplicate cluster and match count for each document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return find_near_duplicates(docs).drop("document")
