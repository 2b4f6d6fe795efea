"""Data-parallel training of dense neural networks with ReLU or tanh activations.

MLlib's multilayer perceptron lacks these activations, regression output and per-epoch metrics.
Here each epoch is one Spark job: every partition runs mini-batch Adam from the same initial state,
and results are averaged by row count (McMahan et al., 2017). Only parameters reach the driver.

Examples have ``role``, ``target`` and an ``inputs`` array. The network is trained on the ``train``
role and evaluated on every role.

Within a ``text_networks`` task, a network also holds the embeddings of that task's
``tuned_words``. The mean embedding of an example's ``ids`` is then added to its inputs.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from modelyard.operators.matrices import as_lists, as_matrix, sum_over_partitions
from modelyard.storage import is_table_committed

ROLES = ("train", "validation", "holdout", "test")
HISTORY_SCHEMA = "epoch int, role string, examples bigint, loss double, accuracy double"

# Limit the network size because every task holds and returns a full copy.
MAX_PARAMETERS = 2**27


@dataclass(frozen=True)
class Network:
    """Layer sizes, input scaling and all state needed to resume training."""

    sizes: list[int]
    classifies: bool
    # Inputs are normalized as (input - centre) / spread.
    centre: np.ndarray
    spread: np.ndarray
    # Flattened parameters (layers, then any word embeddings) and Adam's first and second moments.
    weights: np.ndarray
    velocity: np.ndarray
    energy: np.ndarray
    steps: int = 0
    epochs_done: int = 0
    activation: str = "relu"
    # Training-time regularization: the dropout rate of the first hidden layer, and a max-norm
    # constraint on the sum of each unit's squared incoming weights.
    dropout: float = 0.0
    weight_limit: float = math.inf
    tuned_words: int = 0


def init_network(
    sizes: list[int],
    seed: int,
    is_classifier: bool = True,
    centre: float | np.ndarray = 0.0,
    spread: float | np.ndarray = 1.0,
    activation: str = "relu",
    dropout: float = 0.0,
    weight_limit: float = math.inf,
) -> Network:
    """Create a network with LeCun normal initialization to preserve activation variance."""
    if activation not in ("relu", "tanh"):
        raise ValueError("The activation is either 'relu' or 'tanh'.")
    num_params = sum((fan_in + 1) * fan_out for fan_in, fan_out in pairwise(sizes))
    if num_params > MAX_PARAMETERS:
        raise ValueError(
            f"A network of {num_params:,} parameters is too large for one task."
        )
    rng = np.random.default_rng(seed)
    layer_params = []
    for fan_in, fan_out in pairwise(sizes):
        layer_params += [
            rng.normal(0, fan_in**-0.5, fan_in * fan_out),
            np.zeros(fan_out),
        ]
    weights = np.concatenate(layer_params, dtype=np.float32)
    centre, spread = (
        np.full(sizes[0], value, np.float32) for value in (centre, spread)
    )
    initial_moment = np.zeros_like(weights)
    network = Network(
        sizes, is_classifier, centre, spread, weights, initial_moment, initial_moment
    )
    return replace(
        network, activation=activation, dropout=dropout, weight_limit=weight_limit
    )


def train_epochs(
    examples: DataFrame,
    network: Network,
    epochs: int,
    learning_rate: float,
    batch_size: int,
    seed: int,
) -> Iterator[tuple[Network, list[Row]]]:
    """Train up to ``epochs``, yielding the network and its ``HISTORY_SCHEMA`` rows after each.

    Each training pass also evaluates the previous epoch, so the data is read once per epoch.
    The loss is cross-entropy for classification and mean squared error for regression.
    """

    def train_partition(
        model: Network, settings: tuple, batches: Iterator[pa.RecordBatch]
    ) -> tuple:
        return weighted_state(*train_on_batches(model, *settings, batches))

    first_epoch = network.epochs_done
    for epoch in range(first_epoch, epochs + 1):
        settings = learning_rate * (1 - epoch / epochs), batch_size, [seed, epoch]
        totals = sum_over_partitions(
            examples, partial(train_partition, network, settings)
        )
        history, trained = finalize_epoch(network, totals)
        if epoch > first_epoch:
            yield network, history
        network = trained


def train_until_converged(
    examples: DataFrame,
    networks: list[Network],
    epochs: int,
    learning_rate: float,
    batch_size: int,
    seed: int,
    min_progress: float,
) -> list[Network]:
    """Train new networks as in ``train_epochs``, sharing one pass over the data per epoch.

    A network stops early once its relative improvement in training loss is below ``min_progress``.
    """

    def train_partition(
        models: list, settings: tuple, batches: Iterator[pa.RecordBatch]
    ) -> tuple:
        results = train_many_on_batches(models, *settings, batches)
        return tuple(value for result in results for value in weighted_state(*result))

    networks, last_losses = list(networks), dict.fromkeys(
        range(len(networks)), math.inf
    )
    for epoch in range(epochs + 1):
        settings = learning_rate * (1 - epoch / epochs), batch_size, [seed, epoch]
        active_networks = [networks[idx] for idx in last_losses]
        totals = sum_over_partitions(
            examples, partial(train_partition, active_networks, settings)
        )
        stride = len(totals) // len(active_networks)
        for i, (idx, last_loss) in enumerate(list(last_losses.items())):
            history, trained = finalize_epoch(
                networks[idx], totals[i * stride : (i + 1) * stride]
            )
            loss = history[0].loss if epoch else math.inf
            if epoch == epochs or loss > (1 - min_progress) * last_loss:
                del last_losses[idx]
            else:
                networks[idx], last_losses[idx] = trained, loss
        if not last_losses:
            break
    return networks


def weighted_state(metrics: np.ndarray, trained: Network) -> tuple:
    """Return a task's metrics, then its state weighted by training row count, for summation."""
    state = trained.weights, trained.velocity, trained.energy, trained.steps
    return metrics, *(int(metrics[0, 0]) * value for value in state)


def finalize_epoch(network: Network, totals: tuple) -> tuple[list[Row], Network]:
    """Return the history rows and updated network from one pass's summed ``weighted_state``."""
    if not totals or not totals[0][0, 0]:
        raise ValueError("There are no train examples to learn from.")
    (metrics, *state), epochs_done = totals, network.epochs_done
    history = [
        Row(
            epoch=epochs_done - 1,
            role=role,
            examples=int(n),
            loss=loss / n,
            accuracy=correct / n,
        )
        for role, (n, loss, correct) in zip(ROLES, metrics.tolist())
        if n
    ]
    weights, moment1, moment2, steps = (value / int(metrics[0, 0]) for value in state)
    network = replace(network, weights=weights, velocity=moment1, energy=moment2)
    return history, replace(network, steps=round(steps), epochs_done=epochs_done + 1)


def predict(
    network: Network, weights: np.ndarray, batch: pa.RecordBatch
) -> pa.ListArray:
    """Return each example's class probabilities or regression outputs, given float64 weights."""
    logits = _compute_raw_outputs(network, weights, batch)
    # Round to hide floating-point differences that depend on a row's position in its batch.
    return as_lists(
        (np.exp(_log_softmax(logits)) if network.classifies else logits).round(10)
    )


def network_outputs(network: Network) -> Column:
    """Apply a network to ``inputs``, returning class probabilities or regression outputs."""
    empty_state = np.empty(0)
    model = replace(network, velocity=empty_state, energy=empty_state)

    @F.arrow_udf("array<double>")
    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = model.weights.astype(np.float64)
        for inputs in batches:
            yield predict(model, weights, pa.record_batch({"inputs": inputs}))

    return predict_batches("inputs")


def predict_class_probabilities(networks: list[Network], target: int) -> Column:
    """Return each classifier's predicted probability of class ``target`` for ``inputs``.

    The networks share one Python worker per task, whereas ``network_outputs`` would start one per
    network. Regression networks return their output at index ``target`` instead.
    """
    empty_state = np.empty(0)
    models = [
        replace(network, velocity=empty_state, energy=empty_state)
        for network in networks
    ]

    @F.arrow_udf("array<double>")
    def predict_proba(inputs: pa.Array) -> pa.Array:
        batch = pa.record_batch({"inputs": inputs})
        outputs = (
            predict(model, model.weights.astype(np.float64), batch) for model in models
        )
        return as_lists(
            np.column_stack([as_matrix(output)[:, target] for output in outputs])
        )

    return predict_proba("inputs")


def save_network(
    spark: SparkSession, network: Network, path: str, **notes: object
) -> None:
    """Write a network and metadata such as its metrics to a single-row Parquet table."""
    row = pa.Table.from_pylist([{**vars(network), **notes}])
    # Allow reusing a directory with no committed table, such as one left by an interrupted write.
    spark.createDataFrame(row).write.parquet(
        path, "error" if is_table_committed(spark, path) else "append"
    )


def load_network(model_df: DataFrame) -> Network:
    """Load a network from the first row of a table written by ``save_network``."""
    row = model_df.select(*Network.__dataclass_fields__).first().asDict()
    array_fields = ("centre", "spread", "weights", "velocity", "energy")
    return Network(
        **{**row, **{name: np.array(row[name], np.float32) for name in array_fields}}
    )


def train_on_batches(
    network: Network,
    learning_rate: float,
    batch_size: int,
    seed: list[int],
    batches: Iterable,
) -> tuple[np.ndarray, Network]:
    """Return the network's per-role metrics (count, total loss, correct) and a trained copy."""
    return train_many_on_batches([network], learning_rate, batch_size, seed, batches)[0]


def train_many_on_batches(
    networks: list[Network],
    learning_rate: float,
    batch_size: int,
    seed: list[int],
    batches: Iterable,
) -> list[tuple[np.ndarray, Network]]:
    """Return the ``train_on_batches`` result for each network in one pass over the batches."""
    rngs = [np.random.default_rng(seed) for _ in networks]
    metrics = np.zeros((len(networks), len(ROLES), 3))
    fields = ("weights", "velocity", "energy")
    copies = [
        replace(net, **{name: vars(net)[name].copy() for name in fields})
        for net in networks
    ]
    for batch in batches:
        roles = pc.index_in(batch["role"], pa.array(ROLES))
        target = batch["target"].to_numpy()
        train_indices = np.flatnonzero(np.asarray(roles) == 0)
        for idx, (network, rng) in enumerate(zip(networks, rngs)):
            logits = _compute_raw_outputs(network, network.weights, batch).astype(
                np.float64
            )
            if network.classifies:
                losses = -_log_softmax(logits)[np.arange(len(logits)), target]
            else:
                losses = (logits[:, 0] - target) ** 2
            for metric_idx, values in enumerate(
                [None, losses, logits.argmax(axis=1) == target]
            ):
                metrics[idx, :, metric_idx] += np.bincount(roles, values, len(ROLES))
            if learning_rate:
                shuffled = batch.take(rng.permutation(train_indices))
                copies[idx] = _run_adam_steps(
                    copies[idx], learning_rate, batch_size, rng, shuffled
                )
    return list(zip(metrics, copies))


def _run_adam_steps(
    network: Network,
    learning_rate: float,
    batch_size: int,
    rng: np.random.Generator,
    examples: pa.RecordBatch,
) -> Network:
    """Run one Adam step per mini-batch of examples, updating the network's arrays in place."""
    weights = network.weights
    moment1 = network.velocity
    moment2 = network.energy
    steps = network.steps
    for start in range(0, len(examples), batch_size):
        mini_batch = examples.slice(start, batch_size)
        dropout_mask = 1.0
        if network.dropout:
            draws = rng.random((len(mini_batch), network.sizes[1]), np.float32)
            dropout_mask = (draws >= network.dropout) / np.float32(1 - network.dropout)
        indices, gradient = _compute_gradient(
            network, weights, mini_batch, dropout_mask
        )
        steps += 1
        # Add an epsilon so the moments of inactive units don't decay into slow subnormal floats.
        gradient += 1e-15
        moment1[indices] += 0.1 * (gradient - moment1[indices])
        moment2[indices] += 0.001 * (gradient**2 - moment2[indices])
        step_size = learning_rate * (1 - 0.999**steps) ** 0.5 / (1 - 0.9**steps)
        weights[indices] -= (
            step_size * moment1[indices] / (np.sqrt(moment2[indices]) + 1e-8)
        )
        if network.weight_limit < math.inf:
            for matrix, _ in _unpack_layers(network, weights)[0]:
                matrix /= np.sqrt(
                    np.maximum((matrix**2).sum(axis=0) / network.weight_limit, 1)
                )
    return replace(network, steps=steps)


def _unpack_layers(network: Network, weights: np.ndarray) -> tuple[list, np.ndarray]:
    """Return views of the flat weights: (matrix, bias) per layer, and the word embedding table."""
    layers = []
    for fan_in, fan_out in pairwise(network.sizes):
        block = weights[: (fan_in + 1) * fan_out]
        weights = weights[(fan_in + 1) * fan_out :]
        layers.append((block[:-fan_out].reshape(fan_in, fan_out), block[-fan_out:]))
    return layers, weights.reshape(-1, network.sizes[0])


def _compute_term_frequencies(ids: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct word ids and their relative frequencies in each document."""
    lengths = ids.value_lengths().to_numpy()
    doc_ids = np.arange(len(ids)).repeat(lengths)
    tokens = ids.flatten().to_numpy()
    word_ids, columns = np.unique(tokens, return_inverse=True)
    counts = np.bincount(
        doc_ids * len(word_ids) + columns, minlength=len(ids) * len(word_ids)
    )
    term_freqs = counts.reshape(len(ids), -1) / np.maximum(lengths, 1)[:, None]
    return word_ids, term_freqs.astype(np.float32)


def _compute_activations(
    network: Network,
    weights: np.ndarray,
    batch: pa.RecordBatch,
    kept: np.ndarray | float = 1.0,
) -> list[np.ndarray]:
    """Run a forward pass; return the inputs, pre-dropout hidden activations and raw outputs."""
    layers, embeddings = _unpack_layers(network, weights)
    inputs = as_matrix(batch["inputs"], weights.dtype) - network.centre
    if network.tuned_words:
        word_ids, term_freqs = _compute_term_frequencies(batch["ids"])
        inputs += term_freqs @ embeddings[word_ids]
    activations = [inputs / network.spread]
    for depth, (matrix, bias) in enumerate(layers):
        output = (
            activations[-1] * kept if depth == 1 else activations[-1]
        ) @ matrix + bias
        if depth < len(layers) - 1:
            output = (
                np.tanh(output)
                if network.activation == "tanh"
                else np.maximum(output, 0)
            )
        activations.append(output)
    return activations


def _compute_raw_outputs(
    network: Network, weights: np.ndarray, batch: pa.RecordBatch
) -> np.ndarray:
    chunks = [batch.slice(start, 256) for start in range(0, len(batch), 256)]
    return np.vstack(
        [_compute_activations(network, weights, chunk)[-1] for chunk in chunks]
    )


def _compute_gradient(
    network: Network,
    weights: np.ndarray,
    batch: pa.RecordBatch,
    kept: np.ndarray | float = 1.0,
) -> tuple[slice | np.ndarray, np.ndarray]:
    """Backpropagate a mini-batch and return the affected weights' indices and gradients."""
    layers, embeddings = _unpack_layers(network, weights)
    *activations, logits = _compute_activations(network, weights, batch, kept)
    target = batch["target"].to_numpy()
    if network.classifies:
        error = np.exp(_log_softmax(logits))
        error[np.arange(len(logits)), target] -= 1
    else:
        error = 2 * (logits - target[:, None].astype(logits.dtype))
    error /= len(logits)

    grads = []
    for depth in reversed(range(len(layers))):
        layer_input = activations[depth]
        masked_input = layer_input * kept if depth == 1 else layer_input
        grads = [(masked_input.T @ error).ravel(), error.sum(axis=0), *grads]
        if depth:
            derivative = (
                1 - layer_input**2 if network.activation == "tanh" else layer_input > 0
            )
            error = (error @ layers[depth][0].T) * derivative
            error *= kept if depth == 1 else 1
    if not network.tuned_words:
        return slice(None), np.concatenate(grads)

    word_ids, term_freqs = _compute_term_frequencies(batch["ids"])
    grads.append((term_freqs.T @ (error @ layers[0][0].T / network.spread)).ravel())
    dense_size = len(weights) - embeddings.size
    embedding_dim = network.sizes[0]
    embedding_indices = (
        dense_size + word_ids[:, None] * embedding_dim + np.arange(embedding_dim)
    )
    return np.concatenate(
        [np.arange(dense_size), embedding_indices.ravel()]
    ), np.concatenate(grads)


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))
