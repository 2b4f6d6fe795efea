"""Score document quality using kernel ridge regression on text statistics.

Random Fourier features approximate a Gaussian kernel (Rahimi and Recht, 2007), reducing the fit to
a small linear system aggregated across partitions. Isotonic regression then calibrates the ridge
scores into probabilities. All labelled rows are used, and only aggregates reach the driver.
"""

import math
import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.draws import SEED
from modelyard.llm.texts import (
    split_words,
    texts_to_bytes,
    iter_text_slices,
    hash_windows,
)
from modelyard.operators.matrices import as_lists, as_matrix, sum_over_partitions
from modelyard.storage import ensure_checkpoint_dir

# Byte classes for the ratio features. Two extra classes cover other ASCII and non-ASCII bytes.
CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    ".,",
    "!?",
)
EXAMPLES_PER_TASK = 20_000
# Bin width for aggregating ridge scores before fitting the isotonic curve.
SCORE_STEP = 0.001


class QualityModel(NamedTuple):
    """Feature means, Fourier frequencies, ridge weights and the isotonic calibration curve."""

    centre: np.ndarray
    frequencies: np.ndarray
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray


def compute_repetition_ratios(
    items: np.ndarray, text_idx: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's fraction of duplicate items, overall and for its most frequent item."""
    item_ids = pa.array(items).dictionary_encode().indices.to_numpy()
    pairs, counts = np.unique((text_idx << 32) + item_ids, return_counts=True)
    max_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(max_repeats, pairs >> 32, counts - 1)
    n_items = np.maximum(np.bincount(text_idx, minlength=n_texts), 1)
    return (
        np.bincount(pairs >> 32, counts - 1, n_texts) / n_items,
        max_repeats / n_items,
    )


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute size, character class, word length and repetition features for each text."""
    n_texts, rows = len(texts), np.arange(len(texts))
    data, bounds = texts_to_bytes(texts)
    byte_classes = np.where(
        np.arange(256) < 128, len(CHARACTER_CLASSES), len(CHARACTER_CLASSES) + 1
    ).astype(np.uint8)
    for class_id, chars in enumerate(CHARACTER_CLASSES):
        byte_classes[list(chars.encode())] = class_id
    n_classes = len(CHARACTER_CLASSES) + 2
    sizes = np.diff(bounds)
    bin_idx = np.repeat(rows * n_classes, sizes) + byte_classes[data]
    class_ratios = np.bincount(bin_idx, minlength=n_texts * n_classes).reshape(
        n_texts, n_classes
    ).T / np.maximum(sizes, 1)

    words = split_words(texts)
    text_idx = np.repeat(rows, np.diff(words.bounds))
    n_words = np.maximum(np.diff(words.bounds), 1)
    word_ids = words.values.dictionary_encode().indices.to_numpy()
    word_lengths = pc.binary_length(words.values).to_numpy()
    is_adjacent_repeat = (word_ids[1:] == word_ids[:-1]) & (
        text_idx[1:] == text_idx[:-1]
    )
    trigram_mask = text_idx[2:] == text_idx[:-2]

    lines = split_words(texts, b"\n")
    line_ids = lines.values.dictionary_encode().indices.to_numpy()
    ratios = [
        *class_ratios,
        np.bincount(text_idx, word_lengths == 1, n_texts) / n_words,
        np.bincount(text_idx, word_lengths <= 3, n_texts) / n_words,
        np.bincount(text_idx, word_lengths >= 15, n_texts) / n_words,
        np.bincount(text_idx[1:], is_adjacent_repeat, n_texts) / n_words,
        *compute_repetition_ratios(word_ids, text_idx, n_texts),
        compute_repetition_ratios(
            hash_windows(word_ids, 3)[trigram_mask], text_idx[2:][trigram_mask], n_texts
        )[0],
        compute_repetition_ratios(
            line_ids, np.repeat(rows, np.diff(lines.bounds)), n_texts
        )[0],
    ]
    length_stats = [
        sizes,
        np.bincount(text_idx, word_lengths, n_texts) / n_words,
        sizes / np.maximum(np.diff(lines.bounds), 1),
    ]
    # Square root and log transforms stabilise the variance of small ratios and large lengths.
    return np.vstack([np.sqrt(ratios), np.log1p(length_stats)]).T


def add_text_statistics(docs: DataFrame) -> DataFrame:
    """Add or replace a ``statistics`` column computed from each row's full ``text``.

    Null text is treated as empty and yields zeros. Duplicate rows get identical statistics, and
    empty input returns no rows.
    """

    @F.arrow_udf("array<double>")
    def statistics_udf(texts: pa.Array) -> pa.Array:
        return as_lists(
            np.vstack(
                [
                    compute_text_statistics(texts[rows])
                    for rows in iter_text_slices(texts)
                ]
            )
        )

    return docs.withColumn("statistics", statistics_udf("text"))


def fourier_features(statistics: pa.Array, mean: np.ndarray, frequencies: np.ndarray):
    """Return Fourier features whose dot products approximate the kernel, plus an intercept."""
    phases = (as_matrix(statistics) - mean) @ frequencies
    features = np.hstack([np.cos(phases), np.sin(phases)]) / math.sqrt(
        frequencies.shape[1]
    )
    return np.column_stack([features, np.ones(len(features))])


def fit_isotonic_curve(
    score_bins: list[tuple[int, float, float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators (PAVA) on sorted (row count, score sum, label sum) bins.

    Returns the mean score and mean label of each pool. Both are strictly increasing, so
    interpolation preserves the ranking of the scores.
    """
    pools = []
    for pool in np.array(score_bins, float):
        while pools and pools[-1][2] / pools[-1][0] >= pool[2] / pool[0]:
            pool = pool + pools.pop()
        pools.append(pool)
    counts, score_sums, label_sums = np.array(pools).T
    return score_sums / counts, label_sums / counts


def fit_quality_model(
    examples: DataFrame, waves: int = 256, reg_param: float = 0.1, seed: int = SEED
) -> QualityModel | None:
    """Fit a model that predicts a ``label`` in [0, 1] from ``statistics``.

    ``waves`` is the number of Fourier frequencies. Returns None if no row is labelled.

    The calibration curve is fitted to leave-one-out scores, which have a closed form for ridge
    regression. They behave like out-of-sample scores, so no holdout set is needed.
    """
    ensure_checkpoint_dir(examples.sparkSession)
    examples = (
        examples.select("statistics", F.col("label").cast("double"))
        .dropna()
        .checkpoint()
    )
    moments = (
        examples.select(F.posexplode("statistics").alias("place", "value"))
        .groupBy("place")
        .agg(F.count("*"), F.avg("value"), F.stddev_pop("value"))
        .collect()
    )
    if not moments:
        return None
    _, counts, mean, stddev = np.array(sorted(moments)).T
    # The kernel is exp(-d / 2), where d is the mean squared difference of standardised features.
    scale = np.where(stddev > 1e-9, stddev, np.inf) * math.sqrt(len(mean))
    frequencies = (
        np.random.default_rng(seed).normal(size=(len(mean), waves)) / scale[:, None]
    )
    n_features = 2 * waves + 1

    def build_normal_equations(
        batches: Iterator[pa.RecordBatch],
    ) -> tuple[np.ndarray, np.ndarray]:
        gram = np.zeros((n_features, n_features))
        rhs = np.zeros(n_features)
        for batch in batches:
            for start in range(0, len(batch), 1024):
                chunk = batch[start : start + 1024]
                features = fourier_features(chunk["statistics"], mean, frequencies)
                gram += features.T @ features
                rhs += features.T @ chunk["label"].to_numpy()
        return gram, rhs

    examples = examples.coalesce(math.ceil(counts[0] / EXAMPLES_PER_TASK))
    gram, rhs = sum_over_partitions(examples, build_normal_equations)
    inverse = np.linalg.inv(gram + reg_param * np.eye(n_features))
    weights = inverse @ rhs

    @F.arrow_udf("double")
    def leave_one_out_udf(statistics: pa.Array, labels: pa.Array) -> pa.Array:
        scores = []
        for start in range(0, len(labels), 1024):
            chunk = slice(start, start + 1024)
            features = fourier_features(statistics[chunk], mean, frequencies)
            leverage = ((features @ inverse) * features).sum(axis=1)
            scores.append(
                (features @ weights - leverage * labels[chunk]) / (1 - leverage)
            )
        return pa.array(np.concatenate(scores).clip(-1, 2))

    # Scores are clipped to [-1, 2], which bounds the number of bins collected.
    score_bins = (
        examples.select(
            "label", leave_one_out_udf("statistics", "label").alias("score")
        )
        .groupBy(F.floor(F.col("score") / SCORE_STEP))
        .agg(F.count("*"), F.sum("score"), F.sum("label"))
        .collect()
    )
    curve = fit_isotonic_curve([row[1:] for row in sorted(score_bins)])
    return QualityModel(mean, frequencies, weights, *curve)


def score_quality(doc_stats: DataFrame, model: QualityModel | None) -> DataFrame:
    """Add or replace ``score``, the probability of label 1 given only the row's ``statistics``.

    Every row is scored, including duplicates and empty texts, and identical texts get the same
    score. If ``model`` is None, the score is 0.5. Empty input returns no rows.
    """
    if model is None:
        return doc_stats.withColumn("score", F.lit(0.5))

    @F.arrow_udf("double")
    def probability_udf(statistics: pa.Array) -> pa.Array:
        chunks = [
            statistics[start : start + 1024]
            for start in range(0, len(statistics), 1024)
        ]
        features = (
            fourier_features(chunk, model.centre, model.frequencies) for chunk in chunks
        )
        scores = np.concatenate([chunk @ model.weights for chunk in features])
        calibrated = np.interp(scores, model.knots, model.probabilities)
        # Blend in a small fraction of the ridge score to break ties where the curve is flat.
        return pa.array(
            (0.999 * calibrated + 0.001 * (scores.clip(-1, 2) + 1) / 3).round(9)
        )

    return doc_stats.withColumn("score", probability_udf("statistics"))


def document_quality(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score every document's quality, holding out 20% of document ids from training.

    Null labels and labels with a null id are ignored; multiple labels for one id are averaged.
    """
    ensure_checkpoint_dir(spark)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)

    doc_stats = add_text_statistics(docs).select("doc_id", "statistics").checkpoint()
    train_labels = (
        labels.filter(~is_held_out)
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    model = fit_quality_model(doc_stats.join(train_labels, "doc_id"))
    return score_quality(doc_stats, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
