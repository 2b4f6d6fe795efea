"""Unpruned classification trees for large tables, trained and evaluated on the executors.

An unpruned tree grows with the row count, and MLlib sends all its nodes to every task on every
pass. Here rows with identical bins are aggregated into a cell. Nodes with many cells are split
using histograms aggregated by Spark. The cells of each smaller node are shuffled to a single task,
which grows the remaining subtree. Binning, Gini gain, depth and row and feature sampling follow
MLlib, but use different random numbers.
"""

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.operators.binned_trees import bin_numbers, find_edges
from modelyard.operators.matrices import as_lists, as_matrix, sum_over_partitions
from modelyard.operators.training import (
    MAX_TREE_DEPTH,
    TREE_BINS,
    partition_for_training,
)

# Maximum number of cells in a node whose subtree is grown by a single task.
MAX_SUBTREE_CELLS = 20_000
# A node in the top levels. ``left`` is the left child's index (0 if none); the right child is next.
NODE_DTYPE = np.dtype([("depth", int), ("feature", int), ("cut", int), ("left", int)])


def aggregate_cells(df: DataFrame, is_holdout: Column, seed: int) -> DataFrame:
    """Count ``train`` and ``holdout`` rows by label (0 or 1) for each combination of ``bins``."""
    train_df = df.filter(~is_holdout)
    edges = find_edges(train_df, train_df.count(), TREE_BINS, seed)

    @F.arrow_udf("binary")
    def pack_bins(values: pa.Array) -> pa.Array:
        buffer = pa.py_buffer(bin_numbers(values, edges).T.tobytes())
        packed = pa.Array.from_buffers(
            pa.binary(len(edges)), len(values), [None, buffer]
        )
        return packed.cast(pa.binary())

    label_counts = [
        F.array(
            *[F.count_if(mask & (F.col("label") == label)) for label in (0, 1)]
        ).alias(name)
        for name, mask in (("train", ~is_holdout), ("holdout", is_holdout))
    ]
    binned_df = df.withColumn("bins", pack_bins(vector_to_array("features")))
    cells_df = binned_df.groupBy("bins").agg(*label_counts)
    return partition_for_training(
        cells_df, "bins", rows_per_task=20_000, most_rows=200_000
    )


def _unpack_bins(packed: pa.Array) -> np.ndarray:
    """Unpack bin indices into a matrix with one row per cell."""
    offsets = np.frombuffer(packed.cast(pa.large_binary()).buffers()[1], np.int64)[
        packed.offset :
    ]
    flat_bins = np.frombuffer(packed.buffers()[2], np.uint8)[
        offsets[0] : offsets[len(packed)]
    ]
    return flat_bins.reshape(len(packed), -1)


def _build_histograms(
    bins: np.ndarray, weights: np.ndarray, node_idx: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Sum each row of ``weights`` by node, feature and bin. ``node_idx`` maps cells to nodes."""
    histograms = np.empty((len(weights), num_nodes, bins.shape[1], TREE_BINS))
    for feature, feature_bins in enumerate(bins.T):
        flat_idx = node_idx * TREE_BINS + feature_bins
        for hist, cell_weights in zip(histograms, weights):
            hist[:, feature] = np.bincount(
                flat_idx, cell_weights, num_nodes * TREE_BINS
            ).reshape(num_nodes, -1)
    return histograms


def _find_best_splits(
    histograms: np.ndarray, max_features: int, rng: np.random.Generator
) -> tuple:
    """Return each node's best feature and threshold, a positive-gain flag, and P(label = 1)."""

    def gini_impurity(counts: np.ndarray) -> np.ndarray:
        proportions = counts / counts.sum(axis=0)
        return 1 - proportions[0] ** 2 - proportions[1] ** 2

    nodes = np.arange(histograms.shape[1])
    features = np.sort(rng.random(histograms.shape[1:3]).argsort()[:, :max_features])
    left_counts = histograms[:2, nodes[:, None], features].cumsum(axis=3)
    parent_counts = left_counts[:, :, :1, -1:]
    total = parent_counts.sum(axis=0)
    with np.errstate(invalid="ignore"):
        gains, probs = (
            gini_impurity(parent_counts),
            np.nan_to_num(parent_counts[1] / total).ravel(),
        )
        for child_counts in (left_counts, parent_counts - left_counts):
            gains = gains - child_counts.sum(axis=0) / total * gini_impurity(
                child_counts
            )
    gains = np.fmax(gains, 0).reshape(len(nodes), -1)
    best_idx, thresholds = np.divmod(gains.argmax(axis=1), TREE_BINS)
    return features[nodes, best_idx], thresholds, gains.max(axis=1) > 0, probs


def _route_to_nodes(top: np.ndarray, bins: np.ndarray, root: int) -> np.ndarray:
    """Route each cell from ``root`` to its terminal node in ``top``."""
    nodes = np.full(len(bins), root)
    active = np.arange(len(bins))
    while len(active := active[top["left"][nodes[active]] > 0]):
        parents = top.take(nodes[active])
        nodes[active] = parents["left"] + (
            bins[active, parents["feature"]] > parents["cut"]
        )
    return nodes


def _build_large_node_histograms(
    top: np.ndarray, crowded: list[int], batches: Iterator[pa.RecordBatch]
) -> tuple:
    """Count sampled rows per label, and cells, by feature and bin for each node in ``crowded``."""
    node_to_idx, histograms = np.full(len(top), -1), 0
    node_to_idx[crowded] = np.arange(len(crowded))
    for batch in batches:
        bins, counts = _unpack_bins(batch["bins"]), as_matrix(batch["drawn"]).T.reshape(
            -1, 2, len(batch)
        )
        node_idx = node_to_idx[
            np.array([_route_to_nodes(top, bins, root) for root in range(len(counts))])
        ]
        roots, rows = np.nonzero(node_idx >= 0)
        weights = np.vstack([counts[roots, :, rows].T, np.ones(len(rows))])
        histograms += _build_histograms(
            bins[rows], weights, node_idx[roots, rows], len(crowded)
        )
    return (histograms,)


def _grow_top_levels(
    cells_df: DataFrame, num_trees: int, max_features: int, seed: int
) -> tuple[np.ndarray, dict]:
    """Split nodes too large for one task. Return the top levels and any leaf probabilities."""
    top = np.zeros(num_trees, NODE_DTYPE)
    leaf_probs = {}
    rng = np.random.default_rng([seed, 0])
    large_nodes = list(range(num_trees)) if cells_df.count() > MAX_SUBTREE_CELLS else []
    while large_nodes:
        (histograms,) = sum_over_partitions(
            cells_df, functools.partial(_build_large_node_histograms, top, large_nodes)
        )
        splits = zip(
            large_nodes,
            histograms[2],
            *_find_best_splits(histograms, max_features, rng),
        )
        large_nodes = []
        for node, cell_counts, feature, threshold, has_gain, prob in splits:
            depth = top["depth"][node]
            if not has_gain or depth == MAX_TREE_DEPTH:
                leaf_probs[node] = prob
                continue
            children = enumerate(
                np.split(cell_counts[feature], [threshold + 1]), start=len(top)
            )
            large_nodes += [
                child for child, counts in children if counts.sum() > MAX_SUBTREE_CELLS
            ]
            top[node] = depth, feature, threshold, len(top)
            top = np.append(top, np.array([(depth + 1, 0, 0, 0)] * 2, NODE_DTYPE))
    return top, leaf_probs


def _grow_subtree(
    bins: np.ndarray,
    counts: np.ndarray,
    depth: int,
    max_features: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Grow a subtree from a node at ``depth`` and return P(label = 1) at each cell's leaf."""
    probs = np.empty(len(bins))
    active = np.arange(len(bins))
    node_idx = np.zeros(len(bins), int)
    while len(active) and depth <= MAX_TREE_DEPTH:
        histograms = _build_histograms(
            bins[active], counts[:, active], node_idx, node_idx.max() + 1
        )
        features, thresholds, has_gain, node_probs = _find_best_splits(
            histograms, max_features, rng
        )
        probs[active] = node_probs[node_idx]
        active = active[has_gain[node_idx]]
        node_idx = node_idx[has_gain[node_idx]]
        node_idx = 2 * (has_gain.cumsum() - 1)[node_idx] + (
            bins[active, features[node_idx]] > thresholds[node_idx]
        )
        depth += 1
    return probs


def evaluate_unpruned_trees(
    cells_df: DataFrame, num_trees: int, bootstrap: bool, seed: int
) -> tuple[int, int]:
    """Fit trees on ``aggregate_cells`` output and count correct training and holdout predictions.

    With multiple trees, leaf probabilities are averaged and each split considers
    sqrt(number of features) candidate features.
    """
    seed, num_features = seed % 2**64, len(cells_df.first().bins)
    max_features = (
        num_features if num_trees == 1 else math.ceil(math.sqrt(num_features))
    )

    @F.arrow_udf("array<bigint>")
    def resample(bins: pa.Array, train_counts: pa.Array) -> pa.Array:
        # A sum of per-row Poisson samples is also Poisson, so sample the cell's total directly.
        rng = np.random.default_rng([seed, 1, *bins[0].as_py()])
        return as_lists(rng.poisson(np.tile(as_matrix(train_counts), num_trees)))

    sample_counts = (
        resample("bins", "train")
        if bootstrap
        else F.flatten(F.array_repeat("train", num_trees))
    )
    samples_df = cells_df.select("bins", sample_counts.alias("drawn")).checkpoint()
    top, leaf_probs = _grow_top_levels(samples_df, num_trees, max_features, seed)

    def assign_cells_to_nodes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = _unpack_bins(batch["bins"])
            counts = as_matrix(batch["drawn"]).T
            for root, (neg_counts, pos_counts) in enumerate(
                counts.reshape(num_trees, 2, -1)
            ):
                columns = [
                    _route_to_nodes(top, bins, root),
                    batch["bins"],
                    neg_counts,
                    pos_counts,
                ]
                yield pa.record_batch(columns, ["node", "bins", "zeros", "ones"])

    def grow_and_score_subtree(node_cells: pa.Table) -> pa.Table:
        node = node_cells["node"][0].as_py()
        bins = node_cells["bins"].combine_chunks()
        if node in leaf_probs:
            return pa.table(
                {"bins": bins, "chance": np.full(len(bins), leaf_probs[node])}
            )
        counts = np.array(
            [node_cells["zeros"].to_numpy(), node_cells["ones"].to_numpy()]
        )
        rng = np.random.default_rng([seed, 2, node])
        probs = _grow_subtree(
            _unpack_bins(bins), counts, top["depth"][node], max_features, rng
        )
        return pa.table({"bins": bins, "chance": probs})

    # Salt large leaves to avoid skew, since their cells can be scored in separate tasks.
    num_salts = math.ceil(samples_df.count() / MAX_SUBTREE_CELLS)
    salt = F.when(
        F.col("node").isin(list(leaf_probs)), F.pmod(F.xxhash64("bins"), num_salts)
    )
    predictions_df = (
        samples_df.mapInArrow(
            assign_cells_to_nodes, "node bigint, bins binary, zeros double, ones double"
        )
        .withColumn("part", salt)
        .groupBy("node", "part")
        .applyInArrow(grow_and_score_subtree, "bins binary, chance double")
        .groupBy("bins")
        # Round so that tied votes do not depend on floating-point summation order.
        .agg((F.round(F.avg("chance"), 12) > 0.5).cast("int").alias("prediction"))
    )
    correct_counts = [
        F.sum(F.get(split, "prediction")) for split in ("train", "holdout")
    ]
    return tuple(
        cells_df.join(predictions_df.hint("merge"), "bins").agg(*correct_counts).first()
    )
