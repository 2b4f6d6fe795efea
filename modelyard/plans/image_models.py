"""Image classifiers for digits, cats, objects and hand signs, plus batch inference.

Unreadable or incorrectly sized images never fail a job; training jobs write them to ``rejected``.
"""

import io
import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.draws import SEED, uniform
from modelyard.operators.evaluation import area_under_roc
from modelyard.operators.matrices import as_lists, as_matrix, sum_over_partitions
from modelyard.operators.networks import (
    HISTORY_SCHEMA,
    predict_class_probabilities,
    load_network,
    network_outputs,
    init_network,
    save_network,
    train_epochs,
)
from modelyard.operators.training import fit_in_parallel, partition_for_training
from modelyard.plans.images import (
    DIGIT_SHAPE,
    PHOTO_SHAPE,
    resolve_labels,
    compute_channel_statistics,
    image_status,
    select_object_photos,
    rotate_shift_and_flip,
)
from modelyard.sources.schemas import IMAGE_ANNOTATIONS, IMAGE_FILES
from modelyard.storage import new_run_path, is_table_committed

DIGIT_VALUES = math.prod(DIGIT_SHAPE)
PHOTO_VALUES = math.prod(PHOTO_SHAPE)

MAX_VALIDATION_IMAGES = 5000
# Every task holds the full model in memory, so limit its size and number of classes.
MAX_MODEL_BYTES = 2**30
MAX_CLASSES = 10_000


# Digits


def digit_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    epochs: int = 15,
    seed: int = SEED,
) -> DataFrame:
    """Train a network on the labelled digits with a 30% holdout, and classify all valid digits.

    Writes ``predictions``, the per-epoch ``history`` and a ``submission`` CSV for the test set.
    """
    output_dir = output_dir or new_run_path(spark, "digit_predictions")
    images = spark.read.schema(IMAGE_FILES).parquet(f"{data_dir}/image_files.parquet")
    annotations = spark.read.schema(IMAGE_ANNOTATIONS).parquet(
        f"{data_dir}/image_annotations.parquet"
    )

    is_test = F.col("path").startswith("digits/test/")
    files = images.filter(F.col("path").startswith("digits/train/") | is_test)
    files = files.withColumn("status", image_status(DIGIT_SHAPE))
    rejected = files.filter(F.col("status") != "ok").select("path", "status")
    rejected.write.parquet(f"{output_dir}/rejected")

    split = F.when(uniform(seed, "holdout", "path") < 0.3, "holdout").otherwise("train")
    role = (
        F.when(is_test, "test")
        .when(F.col("label").between(0, 9), split)
        .otherwise("unlabelled")
    )
    examples = (
        files.filter(F.col("status") == "ok")
        .join(resolve_labels(annotations, "digits/train/"), "path", "left")
        .select("path", role, "label", "pixels")
        .toDF("path", "role", "target", "inputs")
    )
    examples = partition_for_training(examples, "path", rows_per_task=1_000)

    initial = init_network([DIGIT_VALUES, 128, 10], seed, spread=255)
    labelled = examples.filter(F.col("role").isin("train", "holdout"))
    history = []
    for network, metrics in train_epochs(
        labelled, initial, epochs, 0.01, batch_size=16, seed=seed
    ):
        history += metrics
    history = spark.createDataFrame(history, HISTORY_SCHEMA)
    history.write.parquet(f"{output_dir}/history")

    predicted_digit = (
        F.array_position("chances", F.array_max("chances")).cast("int") - 1
    )
    scored = examples.withColumn("chances", network_outputs(network))
    scored = scored.select("path", "role", predicted_digit.alias("prediction"))
    scored.write.parquet(f"{output_dir}/predictions")
    predictions = spark.read.parquet(f"{output_dir}/predictions")

    submission = predictions.filter(F.col("role") == "test").select(
        F.substring_index("path", "/", -1).alias("filename"),
        F.col("prediction").alias("label"),
    )
    submission.write.csv(f"{output_dir}/submission", header=True)
    return predictions


def load_image_model(content: bytes) -> Callable[[np.ndarray], np.ndarray]:
    """Load a linear model from a NumPy .npz of ``weights`` and ``bias``, or an ONNX model."""
    if content.startswith(b"PK"):
        with np.load(io.BytesIO(content)) as archive:
            weights = archive["weights"]
            bias = archive["bias"]
        return lambda pixels: pixels @ weights + bias

    import onnxruntime

    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    session = onnxruntime.InferenceSession(content, options)
    (model_input,) = session.get_inputs()

    def predict(pixels: np.ndarray) -> np.ndarray:
        input_tensor = pixels.astype(np.float32).reshape(-1, *model_input.shape[1:])
        return session.run(None, {model_input.name: input_tensor})[0]

    return predict


def score_digits(
    spark: SparkSession,
    data_dir: str,
    model_path: str,
    load_model: Callable[
        [bytes], Callable[[np.ndarray], np.ndarray]
    ] = load_image_model,
) -> DataFrame:
    """Return a pretrained model's predicted class and probability for each valid digit image.

    ``load_model`` deserialises the model file into a function that maps rows of pixels, scaled to
    0-1, to one logit per class. It is called once per task.
    """
    images = spark.read.schema(IMAGE_FILES).parquet(f"{data_dir}/image_files.parquet")
    model_file = spark.read.format("binaryFile").load(model_path)
    if model_file.select("length").first().length > MAX_MODEL_BYTES:
        raise ValueError(f"{model_path} is too large to send to every executor.")
    broadcast_model = spark.sparkContext.broadcast(bytes(model_file.first().content))

    @F.arrow_udf("array<double>")
    def predict_logits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = load_model(broadcast_model.value)
        for pixels in batches:
            yield as_lists(np.asarray(model(as_matrix(pixels) / 255), np.float64))

    rounded = F.transform("outputs", lambda logit: F.rint(logit * 1e9))
    sum_exp = F.aggregate(
        "outputs", F.lit(0.0), lambda acc, x: acc + F.exp(x - F.col("chosen"))
    )
    return (
        images.filter(
            F.col("path").startswith("digits/") & (image_status(DIGIT_SHAPE) == "ok")
        )
        .select("path", predict_logits("pixels").alias("outputs"))
        .withColumn(
            "prediction",
            F.array_position(rounded, F.array_max(rounded)).cast("int") - 1,
        )
        .withColumn("chosen", F.get("outputs", "prediction"))
        .select("path", "prediction", (1 / sum_exp).alias("probability"))
    )


# Cats


def cat_logistic_descent(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rate_exponents: Sequence[int] = (4, 5, 6),
    steps: int = 1000,
) -> DataFrame:
    """Fit a logistic regression cat classifier and return a learning curve per learning rate.

    Uses full-batch gradient descent. Gradients are summed over the ``n`` training photos and scaled
    by ``min(1, 100 / n)``, so the same learning rates work for any dataset size. Writes the
    ``curves`` and the final ``weights`` for each learning rate.
    """
    output_dir = output_dir or new_run_path(spark, "cat_logistic_descent")
    images = spark.read.schema(IMAGE_FILES).parquet(f"{data_dir}/image_files.parquet")
    files = select_object_photos(images).filter(F.col("split").isin("train", "test"))
    files = files.withColumn("status", image_status(PHOTO_SHAPE))
    rejected = files.filter(F.col("status") != "ok").select("path", "status")
    rejected.write.parquet(f"{output_dir}/rejected")

    photos = files.filter(F.col("status") == "ok").select(
        "path",
        (F.col("split") == "train").alias("train"),
        (F.col("class_name") == "cat").alias("cat"),
        "pixels",
    )
    photos = partition_for_training(photos, "path", rows_per_task=750).drop("path")
    num_train, num_test = photos.agg(
        F.count_if("train"), F.count_if(~F.col("train"))
    ).first()

    metric_rows, weight_rows = [], []
    if num_train:
        (gram_matrix,) = sum_over_partitions(photos, _sum_pixel_products, to_driver=1)
        step_sizes = [
            (10.0**-exponent * min(1, 100 / num_train),) for exponent in rate_exponents
        ]
        fit_model = partial(
            _run_gradient_descent, photos, gram_matrix / num_train, steps
        )
        results = fit_in_parallel(spark, fit_model, step_sizes)
        for exponent, (weights, metrics) in zip(rate_exponents, results):
            weight_rows.append((exponent, weights[:-1], weights[-1]))
            metric_rows += [
                (exponent, step, *values) for step, values in enumerate(metrics)
            ]

    weights = spark.createDataFrame(
        weight_rows, "rate_exponent int, weights array<double>, bias double"
    )
    weights.write.parquet(f"{output_dir}/weights")
    schema = (
        "rate_exponent int, step int, loss double, train_hits double, test_hits double"
    )
    curves = spark.createDataFrame(metric_rows, schema).select(
        "rate_exponent",
        "step",
        F.try_divide("loss", F.lit(num_train)).alias("loss"),
        F.try_divide("train_hits", F.lit(num_train)).alias("train_accuracy"),
        F.try_divide("test_hits", F.lit(num_test)).alias("test_accuracy"),
    )
    curves.write.parquet(f"{output_dir}/curves")
    return curves


def _run_gradient_descent(
    photos: DataFrame, pixel_products: np.ndarray, steps: int, step_size: float
) -> tuple[list, list]:
    """Return the final weights and each step's total loss and correct train and test counts.

    One pass over the data per step would take a thousand passes by default. Instead, each pass
    evaluates the gradient at every point of an estimated weight trajectory. The driver then replays
    the updates, applying a first-order correction to each gradient for the deviation from the
    estimate. This refines the trajectory, and steps that have converged have used their exact
    gradients. All steps typically converge in one or two dozen passes.
    """
    # Store the trajectory in the eigenbasis of pixel_products, where corrections are element-wise.
    eigvals, eigvecs = np.linalg.eigh(pixel_products)
    trajectory = np.zeros((steps + 1, len(eigvecs)))
    metrics = np.zeros((steps + 1, 3))
    num_converged = 0
    while num_converged <= steps:
        remaining = trajectory[num_converged:]
        estimate = trajectory[num_converged:].copy()
        # Each task's partial sums are as large as the trajectory, so reduce them on the executors.
        totals = sum_over_partitions(
            photos,
            partial(_evaluate_weight_trajectory, estimate @ eigvecs.T),
            to_driver=1,
        )
        gradients, curvatures, metrics[num_converged:] = totals
        for k, gradient in enumerate(gradients[:-1] @ eigvecs):
            correction = curvatures[k] * eigvals * (remaining[k] - estimate[k])
            remaining[k + 1] = remaining[k] - step_size * (gradient + correction)
        changed = np.abs(remaining - estimate).max(axis=1) > 1e-11
        num_converged += changed.argmax() if changed.any() else len(changed)
    return (eigvecs @ trajectory[-1]).tolist(), metrics.tolist()


def _iter_photo_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield blocks of scaled pixels with a trailing bias column, labels and a training mask."""
    for batch in batches:
        for start in range(0, len(batch), 256):
            block = batch.slice(start, 256)
            x = np.hstack([as_matrix(block["pixels"]) / 255, np.ones((len(block), 1))])
            yield x, np.asarray(block["cat"])[:, None], np.asarray(block["train"])


def _sum_pixel_products(batches: Iterator[pa.RecordBatch]) -> tuple:
    return (
        sum(
            x[is_train].T @ x[is_train]
            for x, _, is_train in _iter_photo_blocks(batches)
        ),
    )


def _evaluate_weight_trajectory(
    path: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> tuple:
    """Sum gradient, curvature, loss and correct predictions for each weight vector in ``path``."""
    gradients = np.zeros_like(path)
    curvatures, losses, train_correct, test_correct = np.zeros((4, len(path)))
    for x, is_cat, is_train in _iter_photo_blocks(batches):
        logits = x @ path.T
        is_correct = (logits > 0) == is_cat
        train_correct += is_correct[is_train].sum(axis=0)
        test_correct += is_correct[~is_train].sum(axis=0)

        x = x[is_train]
        is_cat = is_cat[is_train]
        logits = logits[is_train]
        probabilities = 1 / (1 + np.exp(-logits))
        gradients += (probabilities - is_cat).T @ x
        curvatures += (probabilities * (1 - probabilities)).sum(axis=0)
        losses += (logits * ~is_cat - np.log(probabilities)).sum(axis=0)
    return gradients, curvatures, np.column_stack([losses, train_correct, test_correct])


def cat_dense_network(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    epochs: int = 20,
    seed: int = SEED,
) -> DataFrame:
    """Train a dense network as a binary cat classifier, and score the train and test photos.

    Writes ``predictions``, and the ``history`` of loss, accuracy and AUC per epoch and split.
    """
    output_dir = output_dir or new_run_path(spark, "cat_dense_network")
    images = spark.read.schema(IMAGE_FILES).parquet(f"{data_dir}/image_files.parquet")
    files = select_object_photos(images).filter(F.col("split").isin("train", "test"))
    files = files.withColumn("status", image_status(PHOTO_SHAPE))
    rejected = files.filter(F.col("status") != "ok").select("path", "status")
    rejected.write.parquet(f"{output_dir}/rejected")

    examples = (
        files.filter(F.col("status") == "ok")
        .select("path", "split", (F.col("class_name") == "cat").cast("int"), "pixels")
        .toDF("path", "role", "target", "inputs")
    )
    examples = partition_for_training(examples, "path", rows_per_task=500)

    initial = init_network([PHOTO_VALUES, 64, 2], seed, centre=127.5, spread=255)
    networks, history = [], []
    for network, metrics in train_epochs(
        examples, initial, epochs, 0.003, batch_size=16, seed=seed
    ):
        networks.append(network)
        history += metrics

    # AUC requires globally sorted scores, so score with every epoch's network in one extra pass.
    scores = predict_class_probabilities(networks, target=1)
    scored = examples.select(
        "path", "role", F.col("target").alias("label"), scores.alias("scores")
    )
    scored = scored.checkpoint()
    epoch_scores = scored.select(
        "role", "label", F.posexplode("scores").alias("epoch", "score")
    )
    history = spark.createDataFrame(history, HISTORY_SCHEMA).join(
        area_under_roc(epoch_scores, ["epoch", "role"]), ["epoch", "role"]
    )
    history.write.parquet(f"{output_dir}/history")

    probability = F.element_at("scores", -1)
    predictions = scored.select(
        "path",
        F.col("role").alias("split"),
        "label",
        probability.alias("probability"),
        (probability > 0.5).cast("int").alias("prediction"),
    )
    predictions.write.parquet(f"{output_dir}/predictions")
    return predictions


# Objects


def object_classifier_best_epoch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    epochs: int = 20,
    seed: int = SEED,
) -> DataFrame:
    """Train an object classifier on folder labels, and predict with the best epoch's network.

    10% of the training photos, up to 5,000, are held out for validation. Whenever validation loss
    improves, the network is checkpointed under ``models`` with its training state and history. If
    checkpoints exist, training resumes from the latest, provided the photos and settings match.
    After training, writes the ``history``, the ``rejected`` files and the ``predictions``.
    """
    output_dir = output_dir or new_run_path(spark, "object_classifier_best_epoch")
    images = spark.read.schema(IMAGE_FILES).parquet(f"{data_dir}/image_files.parquet")
    files = select_object_photos(images).filter(F.col("split").isin("train", "test"))
    files = files.withColumn("status", image_status(PHOTO_SHAPE))
    photos = partition_for_training(
        files.filter(F.col("status") == "ok"), "path", rows_per_task=500
    )
    train_photos = photos.filter(F.col("split") == "train")
    class_counts = dict(
        train_photos.groupBy("class_name").count().take(MAX_CLASSES + 1)
    )
    if not 0 < len(class_counts) <= MAX_CLASSES:
        raise ValueError(
            f"Expected train photos in 1 to {MAX_CLASSES:,} class folders."
        )
    classes = sorted(class_counts)

    validation = (
        train_photos.select("path", F.lit("validation").alias("set_aside"))
        .orderBy(uniform(seed, "validation", "path"), "path")
        .limit(min(MAX_VALIDATION_IMAGES, sum(class_counts.values()) // 10))
        .checkpoint()
    )
    examples = photos.join(F.broadcast(validation), "path", "left").withColumns(
        {
            "role": F.coalesce("set_aside", "split"),
            "target": F.array_position(F.lit(classes), F.col("class_name")) - 1,
            "inputs": F.col("pixels"),
        }
    )

    photo_hashes = F.xxhash64("path", "pixels").cast("decimal(38, 0)")
    fingerprint = f"{train_photos.agg(F.sum(photo_hashes)).first()[0]}/{epochs}/{seed}"
    models_dir = f"{output_dir}/models"
    if is_table_committed(spark, models_dir):
        checkpoints = spark.read.parquet(models_dir).orderBy(F.desc("epoch"))
        metadata = checkpoints.select("fingerprint", "loss", "history").first()
        if metadata.fingerprint != fingerprint:
            raise ValueError(
                f"The models in {models_dir} come from other photos or settings."
            )
        initial = load_network(checkpoints)
        best_loss = metadata.loss
        history = [row.asDict() for row in metadata.history]
    else:
        channel_stats = compute_channel_statistics(
            examples.filter(F.col("role") == "train"), []
        )
        moments = channel_stats.orderBy("channel").select("mean", "deviation").collect()
        mean, std = np.tile(255 * np.array(moments).T, PHOTO_VALUES // 3)
        layer_sizes = [PHOTO_VALUES, 128, len(classes)]
        initial = init_network(
            layer_sizes, seed, centre=mean, spread=np.maximum(std, 1)
        )
        best_loss, history = math.inf, []

    train_val = examples.filter(F.col("role") != "test").select(
        "role", "target", "inputs"
    )
    for network, metrics in train_epochs(
        train_val, initial, epochs, 0.001, batch_size=16, seed=seed
    ):
        history += [row.asDict() for row in metrics]
        # The last row holds the validation metrics, unless there are too few photos for a holdout.
        monitored = metrics[-1]
        if monitored.loss < best_loss:
            best_loss = monitored.loss
            save_network(
                spark,
                network,
                f"{models_dir}/epoch={monitored.epoch}",
                classes=classes,
                fingerprint=fingerprint,
                loss=monitored.loss,
                accuracy=monitored.accuracy,
                history=history,
            )
    history = spark.createDataFrame(history, HISTORY_SCHEMA)
    history.write.parquet(f"{output_dir}/history")
    rejected = files.filter(F.col("status") != "ok").select("path", "status")
    rejected.write.parquet(f"{output_dir}/rejected")

    best_network = load_network(spark.read.parquet(models_dir).orderBy(F.desc("epoch")))
    class_position = F.array_position("chances", F.array_max("chances")).cast("int")
    scored = examples.withColumn("chances", network_outputs(best_network)).select(
        "path",
        "class_name",
        "role",
        F.element_at(F.lit(classes), class_position).alias("predicted_class"),
        F.lit(best_network.epochs_done - 1).alias("best_epoch"),
    )
    scored.write.parquet(f"{output_dir}/predictions")
    return spark.read.parquet(f"{output_dir}/predictions")


# Hand signs


def hand_sign_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    epochs: int = 40,
    seed: int = SEED,
) -> DataFrame:
    """Train a network on the hand signs plus an augmented copy of each, and classify the test set.

    A baseline network is trained without augmentation to measure its effect. Writes a ``report`` of
    both test accuracies, the ``model`` with its metrics and the ``predictions``.
    """
    output_dir = output_dir or new_run_path(spark, "hand_sign_predictions")
    images = spark.read.schema(IMAGE_FILES).parquet(f"{data_dir}/image_files.parquet")
    annotations = spark.read.schema(IMAGE_ANNOTATIONS).parquet(
        f"{data_dir}/image_annotations.parquet"
    )

    is_train = F.col("path").startswith("signs/train/")
    files = images.filter(is_train | F.col("path").startswith("signs/test/"))
    files = files.withColumn("status", image_status(PHOTO_SHAPE))
    rejected = files.filter(F.col("status") != "ok").select("path", "status")
    rejected.write.parquet(f"{output_dir}/rejected")

    signs = files.filter(F.col("status") == "ok").join(
        resolve_labels(annotations, "signs/"), "path", "left"
    )
    originals = signs.filter(is_train & F.col("label").between(0, 5))
    augmented_signs = rotate_shift_and_flip(originals, seed, max_shift=0.0)
    examples = originals.unionByName(augmented_signs, allowMissingColumns=True).select(
        F.struct("path", "angle").alias("key"),
        F.lit("train").alias("role"),
        F.col("label").alias("target"),
        F.col("pixels").alias("inputs"),
    )
    examples = partition_for_training(examples, "key", rows_per_task=750)
    test = signs.filter(~is_train).select(
        "path", "label", F.col("pixels").alias("inputs")
    )

    def train_and_evaluate(augment: bool) -> tuple:
        train = examples if augment else examples.filter(F.col("key.angle").isNull())
        initial = init_network([PHOTO_VALUES, 100, 6], seed, centre=127.5, spread=255)
        *_, (network, (summary,)) = train_epochs(
            train.drop("key"), initial, epochs, 0.003, 16, seed
        )
        confidence = F.array_max("chances")
        scored = test.withColumn("chances", network_outputs(network)).select(
            "path",
            "label",
            (F.array_position("chances", confidence).cast("int") - 1).alias(
                "prediction"
            ),
            confidence.alias("confidence"),
        )
        accuracy = scored.agg(
            F.avg((F.col("prediction") == F.col("label")).cast("int"))
        ).first()[0]
        return network, summary, scored, accuracy

    augmented, baseline = fit_in_parallel(
        spark, train_and_evaluate, [(True,), (False,)]
    )
    network, summary, scored, accuracy = augmented
    report = spark.createDataFrame(
        [(True, accuracy), (False, baseline[-1])],
        "with_copies boolean, test_accuracy double",
    )
    report.write.parquet(f"{output_dir}/report")
    metrics = {"train_loss": summary.loss, "train_accuracy": summary.accuracy}
    test_accuracy = pa.scalar(accuracy, pa.float64())
    save_network(
        spark, network, f"{output_dir}/model", **metrics, test_accuracy=test_accuracy
    )

    scored.write.parquet(f"{output_dir}/predictions")
    return spark.read.parquet(f"{output_dir}/predictions")
