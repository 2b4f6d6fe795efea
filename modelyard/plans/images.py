"""Preprocessing for tables of decoded images: validation, labels, normalisation and augmentation.

Random augmentation parameters are columns derived from the image path, so results are reproducible
and traceable. Pixel transforms run in NumPy, on batches of images with the same shape.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.draws import SEED, uniform
from modelyard.operators.pixels import map_image_batches, gather_pixels, pixel_grid
from modelyard.sources.schemas import IMAGE_ANNOTATIONS, IMAGE_FILES
from modelyard.storage import new_run_path

# Height, width and channels that the models expect.
DIGIT_SHAPE = (16, 16, 1)
PHOTO_SHAPE = (16, 16, 3)

# Matches objects/<split>/<class>/<file>.
OBJECT_PATH_PATTERN = r"^objects/([^/]+)/([^/]+)/[^/]+$"

# The commonly used CIFAR-10 RGB normalisation constants, on a 0-1 scale.
CHANNEL_MEANS = [0.4914, 0.4822, 0.4465]
CHANNEL_STDS = [0.2023, 0.1994, 0.2010]


# Validation and labels


def image_status(shape: tuple[int, int, int] | None = None) -> Column:
    """Return a validation status column: ``unreadable``, ``wrong_size`` for ``shape``, or ``ok``.

    A readable image is greyscale or RGB, and has one value from 0 to 255 per pixel and channel.
    """
    height = F.col("height")
    width = F.col("width")
    channels = F.col("channels")
    readable = (
        (height > 0)
        & (width > 0)
        & channels.isin(1, 3)
        & (F.size("pixels") == height.cast("double") * width * channels)
        & (F.array_min("pixels") >= 0)
        & (F.array_max("pixels") <= 255)
        # Null check: for an absent value, array_contains returns null if any element is null.
        & F.array_contains("pixels", F.lit(-1).cast("smallint")).isNotNull()
    )
    shape_ok = (
        F.lit(True)
        if shape is None
        else F.array(height, width, channels) == F.lit(list(shape))
    )
    return F.when(readable, F.when(shape_ok, "ok").otherwise("wrong_size")).otherwise(
        "unreadable"
    )


def resolve_labels(annotations: DataFrame, path_prefix: str) -> DataFrame:
    """Return one ``label`` per labelled path under ``path_prefix``.

    Paths with conflicting labels get a null label and are flagged as ``disputed``.
    """
    has_conflict = F.min("label") != F.max("label")
    return (
        annotations.filter(
            F.col("path").startswith(path_prefix) & F.col("label").isNotNull()
        )
        .groupBy("path")
        .agg(
            F.when(~has_conflict, F.min("label")).alias("label"),
            has_conflict.alias("disputed"),
        )
    )


def select_object_photos(images: DataFrame) -> DataFrame:
    """Filter to object photos in class folders and parse ``split`` and ``class_name`` from paths."""
    path = F.col("path")
    return images.filter(
        path.startswith("objects/") & path.rlike(OBJECT_PATH_PATTERN)
    ).withColumns(
        {
            "split": F.regexp_extract(path, OBJECT_PATH_PATTERN, 1),
            "class_name": F.regexp_extract(path, OBJECT_PATH_PATTERN, 2),
        }
    )


def digit_training_set(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each training digit image and its label, and return its status.

    Writes the valid images to ``training_set``, with pixels scaled to 0-1 and a one-hot target,
    and the rejected paths to ``quarantine``.
    """
    output_dir = output_dir or new_run_path(spark, "digit_training_set")
    images = spark.read.schema(IMAGE_FILES).parquet(f"{data_dir}/image_files.parquet")
    annotations = spark.read.schema(IMAGE_ANNOTATIONS).parquet(
        f"{data_dir}/image_annotations.parquet"
    )

    status = (
        F.when(F.col("status") != "ok", F.col("status"))
        .when(F.col("disputed"), "disputed")
        .when(F.col("label").between(0, 9), "ok")
        .otherwise("unlabelled")
    )
    digits = (
        images.filter(F.col("path").startswith("digits/train/"))
        .withColumn("status", image_status(DIGIT_SHAPE))
        .join(resolve_labels(annotations, "digits/train/"), "path", "left")
        .select("path", status.alias("status"), "label", "pixels")
        .persist()
    )
    valid_digits = digits.filter(F.col("status") == "ok").select(
        "path",
        "label",
        F.transform("pixels", lambda value: value / 255).alias("pixels"),
        F.array(*[(F.col("label") == digit).cast("int") for digit in range(10)]).alias(
            "target"
        ),
    )
    valid_digits.write.parquet(f"{output_dir}/training_set")
    rejected = digits.filter(F.col("status") != "ok").select("path", "status")
    rejected.write.parquet(f"{output_dir}/quarantine")
    digits.unpersist()

    intensity_sum = F.aggregate("pixels", F.lit(0.0), lambda acc, x: acc + x)
    accepted = spark.read.parquet(f"{output_dir}/training_set").select(
        "path",
        F.lit("ok").alias("status"),
        "label",
        F.array_join(F.col("target").cast("array<string>"), "").alias("one_hot"),
        (intensity_sum / F.size("pixels")).alias("mean_intensity"),
    )
    quarantine = spark.read.parquet(f"{output_dir}/quarantine")
    return accepted.unionByName(quarantine, allowMissingColumns=True)


# Normalisation


def compute_channel_statistics(images: DataFrame, group_cols: list[str]) -> DataFrame:
    """Compute each group's per-channel pixel mean and standard deviation, on a 0-1 scale."""
    return (
        images.select(
            *group_cols, "channels", F.posexplode("pixels").alias("index", "value")
        )
        .groupBy(
            *group_cols,
            "channels",
            (F.col("index") % F.col("channels")).alias("channel"),
        )
        .agg(
            F.count_if(F.col("index") < F.col("channels")).alias("images"),
            F.count("*").alias("pixel_count"),
            (F.avg("value") / 255).alias("mean"),
            (F.stddev_pop("value") / 255).alias("deviation"),
        )
    )


def image_channel_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute normalisation statistics for each collection from its readable training images."""
    images = spark.read.schema(IMAGE_FILES).parquet(f"{data_dir}/image_files.parquet")
    segments = F.split("path", "/")
    train = images.filter((F.get(segments, 1) == "train") & (image_status() == "ok"))
    return compute_channel_statistics(
        train.withColumn("collection", segments[0]), ["collection"]
    )


def object_normalized_tensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale and normalise object photos, returning one row per value, indexed channel-first."""
    images = spark.read.schema(IMAGE_FILES).parquet(f"{data_dir}/image_files.parquet")
    height, width, channels = PHOTO_SHAPE
    channel = F.col("index") % channels
    pixel_index = (F.col("index") / channels).cast("int")
    centred = F.col("value") / 255 - F.lit(CHANNEL_MEANS)[channel]
    return (
        images.filter(
            F.col("path").startswith("objects/") & (image_status(PHOTO_SHAPE) == "ok")
        )
        .select("path", F.posexplode("pixels").alias("index", "value"))
        .select(
            "path",
            (channel * height * width + pixel_index).alias("position"),
            (centred / F.lit(CHANNEL_STDS)[channel]).alias("intensity"),
        )
    )


# Augmentation


def crop_and_flip(images: DataFrame, seed: int, padding: int = 4) -> DataFrame:
    """Apply a random crop with reflection padding, and a horizontal flip with probability 0.5."""

    def reflect(indices: np.ndarray, size: int) -> np.ndarray:
        return size - 1 - abs(size - 1 - abs(indices - padding))

    def crop_batch(
        batch: np.ndarray,
        offset_x: np.ndarray,
        offset_y: np.ndarray,
        flipped: np.ndarray,
    ) -> np.ndarray:
        _, height, width, _ = batch.shape
        y, x = pixel_grid(height, width)
        x = np.where(flipped, x[::-1], x)
        return gather_pixels(
            batch, reflect(y + offset_y, height), reflect(x + offset_x, width)
        )

    @F.arrow_udf("array<smallint>")
    def crop_udf(rows: pa.Array) -> pa.Array:
        return map_image_batches(rows, crop_batch)

    params = {
        "offset_x": (uniform(seed, "offset x", "path") * (2 * padding + 1)).cast("int"),
        "offset_y": (uniform(seed, "offset y", "path") * (2 * padding + 1)).cast("int"),
        "flipped": uniform(seed, "flip", "path") < 0.5,
    }
    return (
        images.filter((F.col("height") > padding) & (F.col("width") > padding))
        .withColumns(params)
        .withColumn("pixels", crop_udf(F.struct("pixels", "height", "width", *params)))
    )


def object_crop_flip_copies(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Return a randomly cropped and flipped copy of each training photo, with its parameters."""
    images = spark.read.schema(IMAGE_FILES).parquet(f"{data_dir}/image_files.parquet")
    train = select_object_photos(images).filter(
        (F.col("split") == "train") & (image_status() == "ok")
    )
    pixels = F.array_join(F.col("pixels").cast("array<string>"), " ")
    return crop_and_flip(train, seed).select(
        "path", "class_name", "offset_x", "offset_y", "flipped", pixels.alias("pixels")
    )


def rotate_shift_and_flip(
    images: DataFrame, seed: int, max_degrees: float = 20.0, max_shift: float = 0.2
) -> DataFrame:
    """Apply a random rotation and translation, and a horizontal flip with probability 0.5.

    Rotation is about the image centre, and ``max_shift`` is a fraction of the image size. Uses
    nearest-neighbour interpolation and clamps out-of-bounds coordinates to the nearest edge.
    """

    def warp_batch(
        batch: np.ndarray,
        angle: np.ndarray,
        shift_x: np.ndarray,
        shift_y: np.ndarray,
        flipped: np.ndarray,
    ) -> np.ndarray:
        _, height, width, _ = batch.shape
        centre_x = (width - 1) / 2
        centre_y = (height - 1) / 2
        y, x = pixel_grid(height, width)
        u = np.where(flipped, x[::-1], x) - centre_x - shift_x
        v = y - centre_y - shift_y
        cos = np.cos(np.radians(angle))
        sin = np.sin(np.radians(angle))
        x = np.floor(centre_x + u * cos - v * sin + 0.5).clip(0, width - 1).astype(int)
        y = np.floor(centre_y + u * sin + v * cos + 0.5).clip(0, height - 1).astype(int)
        return gather_pixels(batch, y, x)

    @F.arrow_udf("array<smallint>")
    def warp_udf(rows: pa.Array) -> pa.Array:
        return map_image_batches(rows, warp_batch)

    params = {
        "angle": (2 * uniform(seed, "angle", "path") - 1) * max_degrees,
        "shift_x": (2 * uniform(seed, "shift x", "path") - 1)
        * max_shift
        * F.col("width"),
        "shift_y": (2 * uniform(seed, "shift y", "path") - 1)
        * max_shift
        * F.col("height"),
        "flipped": uniform(seed, "flip", "path") < 0.5,
    }
    with_params = images.withColumns(params)
    return with_params.withColumn(
        "pixels", warp_udf(F.struct("pixels", "height", "width", *params))
    )


def sign_rotate_shift_copies(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Return each labelled training sign plus a randomly rotated, shifted and flipped copy."""
    images = spark.read.schema(IMAGE_FILES).parquet(f"{data_dir}/image_files.parquet")
    annotations = spark.read.schema(IMAGE_ANNOTATIONS).parquet(
        f"{data_dir}/image_annotations.parquet"
    )
    signs = images.filter(
        F.col("path").startswith("signs/train/") & (image_status() == "ok")
    ).join(
        resolve_labels(annotations, "signs/train/").filter(~F.col("disputed")), "path"
    )

    identity_params = dict.fromkeys(["angle", "shift_x", "shift_y"], F.lit(0.0))
    originals = signs.withColumns(
        {"copy_no": F.lit(0), **identity_params, "flipped": F.lit(False)}
    )
    augmented_signs = rotate_shift_and_flip(signs, seed).withColumn("copy_no", F.lit(1))
    pixels = F.array_join(F.col("pixels").cast("array<string>"), " ")
    return originals.unionByName(augmented_signs).select(
        "path", "copy_no", "label", *identity_params, "flipped", pixels.alias("pixels")
    )


# Reference DuckDB queries that the tests compare against the job outputs.

READABLE_IMAGES_SQL = """
SELECT * FROM image_files
WHERE height > 0 AND width > 0 AND channels IN (1, 3)
  AND len(pixels) = height::HUGEINT * width * channels
  AND len(pixels) = len(list_filter(pixels, lambda value: value BETWEEN 0 AND 255))
"""

DIGIT_TRAINING_SET_SQL = f"""
WITH labels AS (
    SELECT path, count(DISTINCT label) AS labels, min(label) AS digit
    FROM image_annotations GROUP BY path
), checked AS (
    SELECT *, CASE WHEN path NOT IN (SELECT path FROM ({READABLE_IMAGES_SQL})) THEN 'unreadable'
                   WHEN [height, width, channels] <> [16, 16, 1] THEN 'wrong_size'
                   WHEN labels > 1 THEN 'disputed'
                   WHEN digit BETWEEN 0 AND 9 THEN 'ok' ELSE 'unlabelled' END AS status
    FROM image_files LEFT JOIN labels USING (path) WHERE starts_with(path, 'digits/train/')
)
SELECT path, status, if(status = 'ok', digit, NULL) AS label,
       repeat('0', label) || '1' || repeat('0', 9 - label) AS one_hot,
       if(status = 'ok', list_avg(pixels) / 255, NULL) AS mean_intensity
FROM checked
"""

PIXEL_VALUES_SQL = f"""
SELECT * EXCLUDE pixels, generate_subscripts(pixels, 1) - 1 AS i, unnest(pixels) / 255 AS value
FROM ({READABLE_IMAGES_SQL})
"""

IMAGE_CHANNEL_STATISTICS_SQL = f"""
SELECT split_part(path, '/', 1) AS collection, channels, (i % channels)::INT AS channel,
       count(DISTINCT path) AS images, count(*) AS pixel_count, avg(value) AS mean,
       stddev_pop(value) AS deviation
FROM ({PIXEL_VALUES_SQL}) WHERE split_part(path, '/', 2) = 'train' GROUP BY ALL
"""

OBJECT_NORMALIZED_TENSORS_SQL = f"""
SELECT path, (i % 3 * 256 + i // 3)::INT AS position,
       (value - {CHANNEL_MEANS}[i % 3 + 1]) / {CHANNEL_STDS}[i % 3 + 1] AS intensity
FROM ({PIXEL_VALUES_SQL})
WHERE starts_with(path, 'objects/') AND [height, width, channels] = [16, 16, 3]
"""
