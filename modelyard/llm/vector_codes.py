"""Product quantization with codebooks trained by ball-tree-accelerated k-means.

Each vector is split into subvectors (parts), and each subvector is encoded as the one-byte index of
its nearest centroid, or codebook entry (Jegou et al., 2011). Each batch of subvectors is indexed
once in an anchors hierarchy (Moore, 2000): a ball tree whose nodes cache the sum and count of their
points. Each k-means iteration traverses the trees and prunes the candidate centroids. A node with
one remaining candidate contributes its cached totals without scanning its points.

The trees stay on the executors; only per-centroid totals are collected to the driver. Components
are integers, so the result is exact and does not depend on the partitioning.
"""

import hashlib
import math
import pickle
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.llm.texts import to_binary_array, spread, texts_to_bytes
from modelyard.operators.joins import join_lookup
from modelyard.operators.matrices import as_lists, sum_over_partitions
from modelyard.storage import ensure_checkpoint_dir

# Nodes with at most this many points are compared with their candidates in one matrix operation.
LEAF_SIZE = 128
# Tolerance that prevents floating-point error in the ball bounds from pruning a valid centroid.
MARGIN = 1 + 1e-9


class Codebooks(NamedTuple):
    """Integer centroids (``entries``) of shape (parts, entries, width), in units of 1 / scale."""

    entries: np.ndarray
    scale: int


class BallTree(NamedTuple):
    """A ball tree over ``points``, stored root last. ``order`` maps points to their input rows.

    Node ``i`` covers ``counts[i]`` points starting at ``firsts[i]``, all within ``radii[i]`` of
    their mean. A leaf has -1 for both ``children``.
    """

    points: np.ndarray
    order: np.ndarray
    firsts: np.ndarray
    counts: np.ndarray
    sums: np.ndarray
    radii: np.ndarray
    children: np.ndarray


def euclidean_distances(center: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance of each point from ``center``."""
    deltas = points - center
    return np.sqrt(np.einsum("ij,ij->i", deltas, deltas))


def choose_anchors(points: np.ndarray, max_anchors: int) -> np.ndarray:
    """Select anchors by farthest-first traversal and return each point's anchor index."""
    anchors = [0]
    labels = np.zeros(len(points), np.intp)
    distances = euclidean_distances(points[0], points)
    while len(anchors) < max_anchors and distances[farthest := distances.argmax()] > 0:
        anchor_distances = euclidean_distances(points[farthest], points[anchors])
        # Triangle inequality: skip points within half the distance from their anchor to the new one.
        candidates = np.flatnonzero(2 * distances > anchor_distances[labels])
        new_distances = euclidean_distances(points[farthest], points[candidates])
        is_closer = new_distances < distances[candidates]
        labels[candidates[is_closer]], distances[candidates[is_closer]] = (
            len(anchors),
            new_distances[is_closer],
        )
        anchors.append(farthest)
    return labels


def build_tree(points: np.ndarray, leaf_points: int = LEAF_SIZE) -> BallTree:
    """Build a ball tree middle-out: split points by anchor top-down, then merge bottom-up."""
    coordinates = points.astype(np.float64)
    node_rows, sums, radii, children = [], [], [], []

    def add_node(rows: np.ndarray, child_nodes: tuple[int, int] = (-1, -1)) -> int:
        node_rows.append(rows)
        children.append(child_nodes)
        sums.append(points[rows].sum(axis=0, dtype=np.int64))
        radii.append(euclidean_distances(sums[-1] / len(rows), coordinates[rows]).max())
        return len(node_rows) - 1

    def merge_nodes(nodes: list[int]) -> int:
        """Repeatedly merge the pair with the smallest bounding ball and return the root."""
        centers = np.array([sums[node] / len(node_rows[node]) for node in nodes])
        node_radii = np.array([radii[node] for node in nodes])
        diameters = np.array(
            [euclidean_distances(center, centers) for center in centers]
        )
        diameters += node_radii + node_radii[:, None]
        np.fill_diagonal(diameters, np.inf)
        for _ in nodes[1:]:
            i, j = divmod(diameters.argmin(), len(nodes))
            pair = nodes[i], nodes[j]
            nodes[i] = add_node(
                np.concatenate([node_rows[child] for child in pair]), pair
            )
            centers[i], node_radii[[i, j]] = sums[-1] / len(node_rows[-1]), (
                radii[-1],
                np.inf,
            )
            new_diameters = (
                euclidean_distances(centers[i], centers) + node_radii + node_radii[i]
            )
            diameters[i] = diameters[:, i] = new_diameters
            diameters[j] = diameters[:, j] = diameters[i, i] = np.inf
        return len(node_rows) - 1

    def build_subtree(rows: np.ndarray) -> int:
        if len(rows) > leaf_points:
            labels = choose_anchors(coordinates[rows], math.isqrt(len(rows)) + 1)
            if labels.any():
                return merge_nodes(
                    [
                        build_subtree(rows[labels == anchor])
                        for anchor in np.unique(labels)
                    ]
                )
        return add_node(rows)

    order = node_rows[build_subtree(np.arange(len(points)))]
    starts = np.argsort(order)[[rows[0] for rows in node_rows]]
    counts = [len(rows) for rows in node_rows]
    node_arrays = map(np.array, (counts, sums, radii, children))
    return BallTree(points[order], order.astype(np.int32), starts, *node_arrays)


def iter_ball_candidates(
    tree: BallTree, entries: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield nodes that together cover all points, each with its candidate nearest centroids.

    Each yielded node either has a single candidate or is a leaf.
    """
    centers = tree.sums / tree.counts[:, None]
    # Deduplicate centroids, since ties always resolve to the lowest index.
    stack = [
        (len(centers) - 1, np.sort(np.unique(entries, axis=0, return_index=True)[1]))
    ]
    while stack:
        node, parent_candidates = stack.pop()
        distances = euclidean_distances(centers[node], entries[parent_candidates])
        candidates = parent_candidates[
            distances <= (distances.min() + 2 * tree.radii[node]) * MARGIN
        ]
        if len(candidates) == 1 or tree.children[node, 0] < 0:
            yield node, candidates
        else:
            stack += [(child, candidates) for child in tree.children[node]]


def find_nearest_centroids(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Return each point's nearest centroid index by exact distance; ties take the lowest index."""
    max_abs = int(max(np.abs(points).max(), np.abs(entries).max()))
    # float64 multiplication is much faster, and represents integers exactly up to 2**53.
    dtype = np.float64 if 3 * points.shape[1] * max_abs**2 < 2**53 else np.int64
    entries = entries.astype(dtype)
    return ((entries**2).sum(axis=1) - 2 * points.astype(dtype) @ entries.T).argmin(
        axis=1
    )


def assign_points(tree: BallTree, entries: np.ndarray) -> np.ndarray:
    """Return each point's nearest centroid index, in the original input order."""
    labels = np.empty(len(tree.points), np.uint8)
    for node, candidates in iter_ball_candidates(tree, entries):
        rows = slice(tree.firsts[node], tree.firsts[node] + tree.counts[node])
        nearest = (
            find_nearest_centroids(tree.points[rows], entries[candidates])
            if len(candidates) > 1
            else 0
        )
        labels[tree.order[rows]] = candidates[nearest]
    return labels


def accumulate_cluster_totals(
    tree: BallTree, entries: np.ndarray, sums: np.ndarray, counts: np.ndarray
) -> None:
    """Add each point to its nearest centroid's ``sums`` and ``counts``, in place."""
    for node, candidates in iter_ball_candidates(tree, entries):
        if len(candidates) == 1:
            sums[candidates] += tree.sums[node]
            counts[candidates] += tree.counts[node]
        else:
            points = tree.points[tree.firsts[node] :][: tree.counts[node]].astype(
                np.int64
            )
            labels = candidates[find_nearest_centroids(points, entries[candidates])]
            np.add.at(sums, labels, points)
            np.add.at(counts, labels, 1)


def quantize_subvectors(
    vectors: pa.Array, parts: int, width: int, scale: int
) -> np.ndarray:
    """Scale, floor and split vectors into an integer array of shape (parts, rows, width)."""
    lengths = vectors.value_lengths().to_numpy()
    values = np.floor(vectors.flatten().to_numpy().astype(np.float64) * scale)
    if lengths.max() > parts * width:
        raise ValueError(
            f"The codebooks are for vectors of at most {parts * width} components."
        )
    if 4 * parts * width * np.abs(values).max(initial=0) ** 2 >= 2**63:
        raise ValueError(
            "Squared distances would not fit into 64 bits; choose a smaller scale."
        )
    padded = np.zeros((len(vectors), parts * width), np.int32)
    padded[spread(lengths)] = values
    return padded.reshape(len(vectors), parts, width).swapaxes(0, 1)


def is_valid_vector(vector_col: str) -> Column:
    """Check that a vector is non-null and all its components are finite."""
    return F.forall(vector_col, lambda component: F.abs(component) < math.inf)


def fit_codebooks(
    vectors: DataFrame,
    parts: int = 4,
    entries: int = 256,
    num_iterations: int = 4,
    scale: int = 1024,
) -> Codebooks:
    """Train one k-means codebook per subvector on all valid ``embedding`` values.

    Each component x is quantized to floor(scale * x). Centroids are initialized from the vectors
    with the smallest ``vec_id``. Each of the ``num_iterations`` iterations assigns subvectors to
    their nearest centroid (lowest index on ties) and updates each centroid to its cluster's floored
    mean. Centroids of empty clusters are unchanged.

    Vectors that are null or contain a null, NaN or infinite component are dropped. The rest,
    including empty ones, are zero-padded to the maximum length, rounded up to a multiple of
    ``parts``. Null ids sort last, equal ids are ordered by vector, and duplicate rows all count.
    With fewer vectors than ``entries``, there is one centroid per vector, so empty input produces
    empty codebooks. Other columns are ignored.
    """
    if not 0 < entries <= 256:
        raise ValueError("A byte can number 1 to 256 entries.")
    ensure_checkpoint_dir(vectors.sparkSession)
    valid_df = vectors.filter(is_valid_vector("embedding")).select(
        "vec_id", "embedding"
    )
    max_dim = valid_df.agg(F.max(F.size("embedding"))).first()[0]
    if max_dim is None:
        return Codebooks(np.zeros((parts, 0, 1), np.int64), scale)
    quantize = partial(
        quantize_subvectors,
        parts=parts,
        width=max(1, math.ceil(max_dim / parts)),
        scale=scale,
    )
    seeds = (
        valid_df.orderBy(F.asc_nulls_last("vec_id"), "embedding")
        .limit(entries)
        .toArrow()
    )
    centroids = quantize(seeds["embedding"].combine_chunks()).astype(np.int64)

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            serialized = [
                pickle.dumps(tuple(build_tree(part)))
                for part in quantize(batch["embedding"])
            ]
            yield pa.record_batch({"part": range(parts), "tree": serialized})

    def aggregate_partition(
        centroids: np.ndarray, batches: Iterator[pa.RecordBatch]
    ) -> tuple:
        sums = np.zeros_like(centroids)
        counts = np.zeros(centroids.shape[:2], np.int64)
        for batch in batches:
            for part, serialized in zip(batch["part"].tolist(), batch["tree"]):
                tree = BallTree(*pickle.loads(serialized.as_buffer()))
                accumulate_cluster_totals(
                    tree, centroids[part], sums[part], counts[part]
                )
        return sums, counts[..., None]

    trees_df = (
        valid_df.select("embedding")
        .mapInArrow(build_trees, "part bigint, tree binary")
        .checkpoint()
    )
    for _ in range(num_iterations):
        sums, counts = sum_over_partitions(
            trees_df, partial(aggregate_partition, centroids)
        )
        centroids = np.where(counts > 0, sums // np.maximum(counts, 1), centroids)
    return Codebooks(centroids, scale)


def encode_vectors(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add each valid ``embedding``'s ``code`` (one byte per subvector) and squared ``error``.

    Vectors are preprocessed as in ``fit_codebooks``, and rows with invalid vectors are dropped. A
    vector longer than the codebooks support raises an error. Rows are encoded independently,
    including duplicates, and empty input produces empty output. Existing columns with the output
    names are overwritten.
    """
    centroids, scale = codebooks
    parts, entries, width = centroids.shape

    @F.arrow_udf("code binary, error bigint")
    def encode_udf(batch: pa.Array) -> pa.Array:
        if not entries:
            raise ValueError("These codebooks were fitted on no vectors.")
        points = quantize_subvectors(batch, parts, width, scale)
        codes = np.array(
            [
                assign_points(build_tree(part), codebook)
                for part, codebook in zip(points, centroids)
            ]
        )
        errors = ((points - centroids[np.arange(parts)[:, None], codes]) ** 2).sum(
            axis=(0, 2)
        )
        packed = to_binary_array(codes.T.ravel(), np.arange(len(batch) + 1) * parts)
        return pa.StructArray.from_arrays(
            [packed.cast(pa.binary()), errors], ["code", "error"]
        )

    encoded = encode_udf("embedding")
    return vectors.filter(is_valid_vector("embedding")).withColumns(
        {"code": encoded["code"], "error": encoded["error"]}
    )


def decode_vector(code_col: str, codebooks: Codebooks) -> Column:
    """Reconstruct approximate vectors from a column of codes produced by ``encode_vectors``."""
    centroids, scale = codebooks

    @F.arrow_udf("array<double>")
    def decode_udf(codes: pa.Array) -> pa.Array:
        centroid_idx = texts_to_bytes(codes)[0].reshape(len(codes), len(centroids))
        return as_lists(
            centroids[np.arange(len(centroids)), centroid_idx].reshape(len(codes), -1)
            / scale
        )

    return decode_udf(code_col)


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress each embedding to four bytes and report quantization error per vector and label."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    codebooks = fit_codebooks(vectors)
    serialized_codebooks = ",".join(map(str, codebooks.entries.ravel().tolist()))
    encoded_df = encode_vectors(vectors, codebooks).select(
        "vec_id", "label", "code", "error"
    )
    encoded_df = encoded_df.checkpoint()
    label_errors_df = encoded_df.groupBy("label").agg(
        F.sum("error").alias("label_error")
    )
    return join_lookup(encoded_df, label_errors_df, ["label"]).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(serialized_codebooks.encode()).hexdigest()).alias(
            "codebooks_sha256"
        ),
    )
