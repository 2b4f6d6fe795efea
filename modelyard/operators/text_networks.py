"""Deep averaging networks (Iyyer et al., 2015) with word embeddings stored in a DataFrame.

The network's input is the mean of a text's word embeddings. In each epoch, every block of texts
runs mini-batch updates on a local copy of the dense layers and of the embeddings it uses. The
layers are then averaged as in ``networks``. Each embedding is updated by the mean of its deltas
across the blocks that trained it, weighted by the word's count in each block. Only the dense
layers are collected to the driver.

Examples have ``role``, ``target`` and ``ids`` columns; embeddings have ``id`` and ``vector``.
"""

import pickle
from collections.abc import Iterator
from dataclasses import replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from modelyard.operators.blocks import Blocks, gather_updates
from modelyard.operators.matrices import sum_partials, as_lists
from modelyard.operators.networks import (
    Network,
    finalize_epoch,
    train_on_batches,
    predict,
    weighted_state,
)

UPDATE_SCHEMA = "id bigint, uses bigint, shift array<float>, partial binary"


class TextNetwork(NamedTuple):
    """Dense layers and their input word embedding table."""

    layers: Network
    vectors: DataFrame


def _build_block_network(
    layers: Network, examples: pa.RecordBatch, rows: pa.Table
) -> tuple[Network, pa.RecordBatch]:
    """Append a block's embeddings to the dense weights, initialising their Adam moments to zero."""
    embeddings = rows["vector"].combine_chunks().flatten().to_numpy().astype(np.float32)
    state = {name: getattr(layers, name) for name in ("velocity", "energy")}
    state = {
        name: np.append(values, np.zeros_like(embeddings))
        for name, values in state.items()
    }
    state["weights"] = np.append(layers.weights, embeddings)
    zero_inputs = as_lists(np.zeros((len(examples), layers.sizes[0]), np.float32))
    block_network = replace(layers, tuned_words=len(rows), **state)
    return block_network, examples.append_column("inputs", zero_inputs)


def _train_block(
    layers: Network, settings: tuple, examples: pa.RecordBatch, rows: pa.Table
) -> pa.Table:
    """Train a block and return ``UPDATE_SCHEMA`` rows: one per trained word, one for the layers."""
    block_network, examples = _build_block_network(layers, examples, rows)
    metrics, trained = train_on_batches(block_network, *settings, [examples])
    num_dense = len(layers.weights)
    state = {
        name: getattr(trained, name)[:num_dense]
        for name in ("weights", "velocity", "energy")
    }
    pickled_state = pickle.dumps(weighted_state(metrics, replace(trained, **state)))

    train_word_ids = examples["ids"].filter(np.asarray(examples["role"]) == "train")
    counts = np.bincount(train_word_ids.flatten().to_numpy(), minlength=len(rows))
    deltas = (trained.weights - block_network.weights)[num_dense:].reshape(
        -1, layers.sizes[0]
    )
    updates = pa.table(
        {"id": rows["id"], "uses": counts, "shift": as_lists(deltas)}
    ).filter(counts > 0)
    return pa.concat_tables(
        [updates, pa.table({"partial": [pickled_state]})], promote_options="default"
    )


def train_text_epochs(
    blocks: Blocks,
    network: TextNetwork,
    epochs: int,
    learning_rate: float,
    batch_size: int,
    seed: int,
) -> Iterator[tuple[TextNetwork, list[Row]]]:
    """Train up to ``epochs``, yielding the network and its history rows after each epoch."""
    layers, embeddings_df = (
        network.layers,
        network.vectors.select("id", "vector").checkpoint(),
    )
    delta_sums = [
        F.sum(F.col("shift")[dim] * F.col("uses")) for dim in range(layers.sizes[0])
    ]
    agg_exprs = {"total": F.array(*delta_sums), "uses": F.sum("uses")}
    first_epoch = layers.epochs_done
    for epoch in range(first_epoch, epochs + 1):
        settings = learning_rate * (1 - epoch / epochs), batch_size, [seed, epoch]
        updates_df = blocks.apply(
            embeddings_df, partial(_train_block, layers, settings), UPDATE_SCHEMA
        )
        updates_df = updates_df.checkpoint()
        history, trained = finalize_epoch(
            layers, sum_partials(updates_df.select("partial").dropna())
        )
        if epoch > first_epoch:
            yield TextNetwork(layers, embeddings_df), history
        if epoch == epochs:
            return

        new_vector = F.zip_with(
            "vector", "total", lambda old, total: old + total / F.col("uses")
        )
        vector = (
            F.when(F.isnull("uses"), F.col("vector"))
            .otherwise(new_vector)
            .alias("vector")
        )
        merged_df = gather_updates(
            embeddings_df, updates_df.dropna(subset="id").drop("partial"), agg_exprs
        )
        embeddings_df = merged_df.select("id", vector.cast("array<float>")).checkpoint()
        layers = trained


def predict_text_probabilities(blocks: Blocks, network: TextNetwork) -> DataFrame:
    """Return the integer key, ``role`` and class ``probabilities`` of each example."""
    layers, key = network.layers, blocks.key

    def score_block(examples: pa.RecordBatch, rows: pa.Table) -> pa.Table:
        block_network, examples = _build_block_network(layers, examples, rows)
        probs = predict(
            block_network, block_network.weights.astype(np.float64), examples
        )
        return pa.table(
            {key: examples[key], "role": examples["role"], "probabilities": probs}
        )

    schema = f"{key} bigint, role string, probabilities array<double>"
    return blocks.apply(network.vectors, score_block, schema)
