"""Identify languages with averaged embeddings of hashed subwords (Joulin et al., 2017).

Each text is represented by the mean embedding of its byte n-grams, which a linear softmax layer
maps to probabilities. The model is trained by stochastic gradient descent on a bounded sample, then
calibrated on held-out texts so that low-confidence predictions can be rejected.

A softmax cannot detect languages outside its training set, so a separate detector uses the fraction
of a text's subwords that are common in any known language. It is calibrated with
leave-one-language-out negatives: each language is scored against only the other languages' subwords.
"""

import itertools
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.draws import SEED, uniform
from modelyard.llm.texts import texts_to_bytes, iter_text_slices

UNDETERMINED = "und"
SUBWORD_BYTES = (2, 3, 4)
BUCKET_BITS = 17
MAX_LANGUAGES = 1000
# A language's common subwords are the most frequent ones that cover this fraction of its text.
COMMON_SUBWORD_COVERAGE = 0.9
# Prior odds that a text is in a known language.
KNOWN_LANGUAGE_ODDS = 20

# ASCII bytes other than lowercase letters carry no language signal, so map them to spaces.
LETTERS_ONLY = bytes(
    byte if byte >= 128 or chr(byte).islower() else 32 for byte in range(256)
)


class KnownLanguageDetector(NamedTuple):
    """Estimates whether a text is in a known language from its fraction of common subwords.

    ``common`` is a boolean mask over hash buckets. The log odds of a known language increase by
    ``steepness * (fraction - cut)``, shrunk toward the prior for texts with few subwords.
    """

    common: np.ndarray
    cut: float = 0.0
    steepness: float = 0.0
    half_count: float = 1.0

    def log_odds(
        self, common_counts: np.ndarray, total_counts: np.ndarray
    ) -> np.ndarray:
        margin = (common_counts - self.cut * total_counts) / (
            total_counts + self.half_count
        )
        return np.log(KNOWN_LANGUAGE_ODDS) + self.steepness * margin


class LanguageModel(NamedTuple):
    """Weights and calibration parameters of the language classifier.

    Logits are ``mean embedding @ output``, scaled by ``sharpness * n / (n + half_length)``, where n
    is the text length in bytes, so shorter texts get lower confidence.
    ``embeddings`` has one row per dimension and one column per hash bucket.
    """

    languages: list[str]
    embeddings: np.ndarray
    output: np.ndarray
    familiarity: KnownLanguageDetector
    sharpness: float = 1.0
    half_length: float = 0.0


class RawPredictions(NamedTuple):
    """Uncalibrated logits, byte length and subword counts for each text.

    ``counted`` is the number of within-word subwords; ``familiar`` is how many of those are common.
    """

    logits: np.ndarray
    lengths: np.ndarray
    familiar: np.ndarray
    counted: np.ndarray


def hash_subwords(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Hash the subwords starting at every byte position.

    Returns the bucket ids for each subword length, the text offsets, and a mask of the positions
    where the longest subword lies within one word, allowing a space at either end.
    """
    # Padding prevents subwords from crossing into the next text.
    padding = [pa.scalar(pad, texts.type) for pad in ("   ", " ", "")]
    lowered = pc.utf8_lower(texts.fill_null(""))
    data, offsets = texts_to_bytes(
        pc.binary_join_element_wise(padding[0], lowered, *padding[1:])
    )
    letters = data.tobytes().translate(LETTERS_ONLY) + b"   "
    four_bytes = np.ndarray(len(data), "<u4", letters, strides=1).copy()
    buckets = []
    for length in SUBWORD_BYTES:
        hashes = (four_bytes & np.uint32(256**length - 1)) * np.uint32(0x9E3779B1)
        buckets.append(hashes >> (32 - BUCKET_BITS))
    is_letter = np.frombuffer(letters, np.uint8) != 32
    return buckets, offsets, is_letter[1:-2] & is_letter[2:-1]


def predict_raw(model: LanguageModel, texts: pa.Array) -> RawPredictions:
    """Compute uncalibrated predictions without truncating the texts."""
    parts = []
    for rows in iter_text_slices(texts, 2**17):
        buckets, offsets, in_word = hash_subwords(texts[rows])
        sums = np.zeros((len(model.embeddings), len(offsets) - 1))
        lengths = np.diff(offsets)
        for ids in buckets:
            ids = ids.astype(np.intp)
            sums += [
                np.add.reduceat(row.take(ids), offsets[:-1]) for row in model.embeddings
            ]
        masks = model.familiarity.common.take(ids) & in_word, in_word
        counts = (np.add.reduceat(mask, offsets[:-1], dtype=np.int32) for mask in masks)
        parts.append(
            ((sums / (len(buckets) * lengths)).T @ model.output, lengths, *counts)
        )
    return RawPredictions(*map(np.concatenate, zip(*parts)))


def compute_log_probabilities(model: LanguageModel, raw: RawPredictions) -> np.ndarray:
    """Return calibrated log probabilities, conditional on the language being known."""
    scale = model.sharpness * raw.lengths / (raw.lengths + model.half_length)
    scaled = raw.logits * scale[:, None]
    return scaled - np.logaddexp.reduce(scaled, axis=1, keepdims=True)


def fit_known_language_detector(
    texts: list[str], targets: np.ndarray, held_out: np.ndarray
) -> KnownLanguageDetector:
    """Find each language's common subwords and calibrate the detector on held-out texts."""
    common = np.zeros((targets.max() + 1, 2**BUCKET_BITS), bool)

    def get_word_buckets(index: int) -> np.ndarray:
        buckets, _, in_word = hash_subwords(pa.array([texts[index]]))
        return buckets[-1][in_word]

    for language, mask in enumerate(common):
        indices = np.flatnonzero((targets == language) & ~held_out)
        counts = np.bincount(
            np.concatenate([*map(get_word_buckets, indices)]), minlength=len(mask)
        )
        sorted_counts = np.sort(counts)[::-1]
        min_count = sorted_counts[
            np.searchsorted(
                sorted_counts.cumsum(), COMMON_SUBWORD_COVERAGE * sorted_counts.sum()
            )
        ]
        mask[:] = counts >= max(min_count, 1)
    language_counts = common.sum(axis=0)
    text_stats = []
    for index in np.flatnonzero(held_out):
        buckets = get_word_buckets(index)
        other_counts = language_counts[buckets] - common[targets[index], buckets]
        text_stats.append(
            (
                np.count_nonzero(language_counts[buckets]),
                np.count_nonzero(other_counts),
                len(buckets),
            )
        )
    if not text_stats:
        return KnownLanguageDetector(language_counts > 0)
    positive_hits, negative_hits, totals = np.array(text_stats).T

    def loss(candidate: KnownLanguageDetector) -> float:
        positive_logits, negative_logits = (
            candidate.log_odds(hits, totals) for hits in (positive_hits, negative_hits)
        )
        return (
            KNOWN_LANGUAGE_ODDS * np.logaddexp(0, -positive_logits).sum()
            + np.logaddexp(0, negative_logits).sum()
        )

    param_grid = itertools.product(
        np.linspace(0, 0.95, 39), (5, 10, 20, 40), (1, 10, 30)
    )
    is_common = language_counts > 0
    return min(
        (KnownLanguageDetector(is_common, *params) for params in param_grid), key=loss
    )


def sample_examples(
    docs: DataFrame, max_examples: int, max_bytes: int, seed: int
) -> pa.Table:
    """Draw a stratified sample of labelled texts, splitting both limits equally across languages."""
    labelled = docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    ).select("lang", "text", uniform(seed, "language sample", "text").alias("draw"))
    stats = (
        labelled.groupBy("lang")
        .agg(
            F.approx_count_distinct("draw").alias("texts"),
            F.avg(F.octet_length("text")).alias("mean_bytes"),
        )
        .take(MAX_LANGUAGES + 1)
    )
    if len(stats) > MAX_LANGUAGES:
        raise ValueError(f"The lang column has more than {MAX_LANGUAGES} values.")
    quotas = [
        min(max_examples, max_bytes / row.mean_bytes) / len(stats) for row in stats
    ]
    sample_fraction = F.map_from_arrays(
        F.lit([row.lang for row in stats]).cast("array<string>"),
        F.lit([quota / row.texts for quota, row in zip(quotas, stats)]).cast(
            "array<double>"
        ),
    )[F.col("lang")]
    return (
        labelled.filter(F.col("draw") < sample_fraction)
        .distinct()
        .orderBy(F.col("draw") / sample_fraction, "lang")
        .limit(max_examples)
        .toArrow()
    )


def train_sgd(
    texts: list[str],
    targets: np.ndarray,
    num_classes: int,
    dimensions: int,
    epochs: int,
    seed: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Train embeddings and output weights using per-example SGD with linear learning rate decay."""
    features = []
    for text in texts:
        buckets = np.concatenate(hash_subwords(pa.array([text]))[0])
        bucket_ids, counts = np.unique(buckets, return_counts=True)
        features.append((bucket_ids, (counts / len(buckets)).astype(np.float32)))

    rng = np.random.default_rng(seed)
    # Zero-initialise the embeddings so unseen subwords do not favour any language.
    embeddings = np.zeros((2**BUCKET_BITS, dimensions), np.float32)
    output = rng.normal(0, dimensions**-0.5, (dimensions, num_classes)).astype(
        np.float32
    )
    indices = np.concatenate([rng.permutation(len(features)) for _ in range(epochs)])
    for index, lr in zip(indices, np.linspace(1, 0, len(indices), dtype=np.float32)):
        bucket_ids, freqs = features[index]
        rows = embeddings.take(bucket_ids, axis=0)
        mean = freqs @ rows
        logits = mean @ output
        error = np.exp(logits - np.logaddexp.reduce(logits))
        error[targets[index]] -= 1
        # Divide by the squared norm so the mean embedding's step is independent of text length.
        embeddings[bucket_ids] = rows - np.outer(
            freqs * (lr / (freqs @ freqs)), output @ error
        )
        output -= 0.01 * lr * np.outer(mean, error)
    return embeddings, output


def fit_language_model(
    docs: DataFrame,
    max_examples: int = 4000,
    max_bytes: int = 32 * 2**20,
    dimensions: int = 16,
    epochs: int = 3,
    seed: int = SEED,
) -> LanguageModel:
    """Fit a ``lang`` classifier on a sample capped at ``max_examples`` and about ``max_bytes``.

    Rows with a null language or no letters are dropped, and the rest are deduplicated. A fifth of
    the sample is held out for calibration. Each full text is augmented with a short excerpt so that
    training and calibration both include short texts. If there are no examples, the model predicts
    only ``und``.
    """
    sample = sample_examples(docs, max_examples, max_bytes, seed).sort_by("lang")
    if not len(sample):
        zeros = np.zeros((1, 2**BUCKET_BITS))
        return LanguageModel(
            [UNDETERMINED], zeros, np.zeros((1, 1)), KnownLanguageDetector(zeros[0] > 0)
        )
    languages, targets = np.unique(sample["lang"].to_pylist(), return_inverse=True)
    held_out = (np.arange(len(targets)) - np.searchsorted(targets, targets)) % 5 == 4

    rng = np.random.default_rng(seed)
    texts = sample["text"].to_pylist()
    excerpt_lengths = np.geomspace(16, 256, len(texts)).astype(int)
    for text, length in zip(texts.copy(), rng.permutation(excerpt_lengths)):
        start = rng.integers(max(1, len(text) - length))
        texts.append(text[start : start + length])
    targets = np.tile(targets, 2)
    held_out = np.tile(held_out, 2)

    train_texts = list(itertools.compress(texts, ~held_out))
    embeddings, output = train_sgd(
        train_texts, targets[~held_out], len(languages), dimensions, epochs, seed
    )
    # Inference only needs to average the components in the output layer's column space.
    basis, output = np.linalg.qr(output)
    detector = fit_known_language_detector(texts, targets, held_out)
    model = LanguageModel(languages.tolist(), basis.T @ embeddings.T, output, detector)
    if not held_out.any():
        return model

    raw = predict_raw(model, pa.array(itertools.compress(texts, held_out)))
    # Label smoothing keeps confidence bounded when every held-out prediction is correct.
    smoothing = 1 / (held_out.sum() + 2)
    soft_targets = np.eye(len(languages))[targets[held_out]] * (
        1 - smoothing
    ) + smoothing / len(languages)
    candidates = [
        model._replace(sharpness=sharpness, half_length=half_length)
        for sharpness in np.geomspace(0.1, 30, 25)
        for half_length in (0, 10, 30, 100, 300)
    ]
    return max(
        candidates,
        key=lambda candidate: (
            soft_targets * compute_log_probabilities(candidate, raw)
        ).sum(),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_confidence: float = 0.5
) -> DataFrame:
    """Add the predicted language ``lang_pred``, its probability ``score`` and a ``rejected`` flag.

    The probability accounts for languages unknown to the model. Texts are scored without truncation
    and rejected if the score is below ``min_confidence``. Null texts and texts with no letters are
    labelled ``und`` with score 0 and rejected. Ties are broken alphabetically. Each row, including
    duplicates, is scored independently using only ``text``. Empty input produces empty output, and
    existing columns with the same names are overwritten.
    """
    # Model size depends on the number of buckets and dimensions: at most 8 MiB with the defaults.
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("language string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        raw = predict_raw(broadcast_model.value, texts)
        log_probs = compute_log_probabilities(broadcast_model.value, raw)
        log_prob_known = -np.logaddexp(
            0, -broadcast_model.value.familiarity.log_odds(raw.familiar, raw.counted)
        )
        labels = pa.array(broadcast_model.value.languages).take(
            log_probs.argmax(axis=1)
        )
        scores = np.exp(log_probs.max(axis=1) + log_prob_known).round(9)
        return pa.StructArray.from_arrays([labels, scores], ["language", "score"])

    prediction = predict_language("text")
    language = F.when(F.col("text").rlike(r"\p{L}"), prediction["language"]).otherwise(
        UNDETERMINED
    )
    score = F.when(language != UNDETERMINED, prediction["score"]).otherwise(0.0)
    rejected = (score == 0) | (score < min_confidence)
    return docs.withColumns(
        {"lang_pred": language, "score": score, "rejected": rejected}
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, with a third of the ids held out of training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    fold = F.crc32(F.col("doc_id").cast("string")) % 3
    docs = docs.withColumn("held_out", fold.eqNullSafe(1))
    model = fit_language_model(docs.filter(~F.col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )
