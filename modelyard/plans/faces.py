"""Face recognition: match faces in camera frames to the nearest gallery portrait.

Faces are detected upstream and provided as bounding boxes. Features are local binary pattern (LBP)
histograms on an 8 by 8 grid, compared by chi-square distance (Ahonen et al., 2006).
"""

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, ShortType, StructType

from modelyard.functions.draws import SEED
from modelyard.operators.matrices import as_lists
from modelyard.operators.neighbours import nearest_by_scan, nearest_in_cells
from modelyard.operators.pixels import map_image_batches, gather_pixels, pixel_grid
from modelyard.plans.images import READABLE_IMAGES_SQL, image_status
from modelyard.sources.schemas import IMAGE_ANNOTATIONS, IMAGE_FILES
from modelyard.storage import ensure_checkpoint_dir, new_run_path

BOX_COLUMNS = ["x", "y", "w", "h"]
CROP_SIZE_COLUMNS = ["crop_width", "crop_height"]
GRID_SIZE = 8
NUM_LBP_CODES = 256
# RGB-to-greyscale conversion weights, in thousandths.
GREY_WEIGHTS = (299, 587, 114)


def extract_bounding_boxes(annotations: DataFrame) -> DataFrame:
    """Drop incomplete and duplicate boxes, and set ``in_gallery`` for single-box portraits."""
    boxes = annotations.select("path", "box.*").dropna().distinct()
    portraits = (
        boxes.filter(F.col("path").startswith("faces/"))
        .groupBy("path")
        .agg(
            *[F.min(name).alias(name) for name in BOX_COLUMNS],
            (F.count("*") == 1).alias("in_gallery"),
        )
    )
    return boxes.join(portraits, ["path", *BOX_COLUMNS], "left").fillna(
        False, "in_gallery"
    )


def crop_faces(images: DataFrame, boxes: DataFrame) -> DataFrame:
    """Crop readable images to each box, clipped to the image, with greyscale pixels in ``grey``."""

    def crop_batch(
        image_batch: np.ndarray,
        left: np.ndarray,
        top: np.ndarray,
        crop_width: int,
        crop_height: int,
    ) -> np.ndarray:
        y, x = pixel_grid(crop_height, crop_width)
        crops = gather_pixels(image_batch, top + y, left + x)
        return (crops @ GREY_WEIGHTS + 500) // 1000 if crops.shape[3] == 3 else crops

    @F.arrow_udf("array<smallint>")
    def crop_udf(rows: pa.Array) -> pa.Array:
        return map_image_batches(rows, crop_batch, alike=CROP_SIZE_COLUMNS)

    left = F.greatest("x", F.lit(0))
    top = F.greatest("y", F.lit(0))
    right = F.col("x").cast("bigint") + F.col("w")
    bottom = F.col("y").cast("bigint") + F.col("h")
    crop_width = F.least(right, "width") - left
    crop_height = F.least(bottom, "height") - top
    top_left = [left.alias("left"), top.alias("top")]
    return (
        images.filter(image_status() == "ok")
        .join(boxes, "path")
        .filter((crop_width > 0) & (crop_height > 0))
        .withColumns(
            {
                "crop_width": crop_width.cast("int"),
                "crop_height": crop_height.cast("int"),
            }
        )
        .select(
            "path",
            *BOX_COLUMNS,
            *CROP_SIZE_COLUMNS,
            crop_udf(
                F.struct("pixels", "height", "width", *top_left, *CROP_SIZE_COLUMNS)
            ).alias("grey"),
            "in_gallery",
            F.when(F.col("in_gallery"), F.split("path", "/")[1]).alias("person"),
        )
    )


def face_crops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a greyscale crop of every face detected in a portrait or a camera frame."""
    images = spark.read.schema(IMAGE_FILES).parquet(f"{data_dir}/image_files.parquet")
    annotations = spark.read.schema(IMAGE_ANNOTATIONS).parquet(
        f"{data_dir}/image_annotations.parquet"
    )
    is_face_image = F.col("path").startswith("faces/") | F.col("path").startswith(
        "camera/"
    )
    return (
        crop_faces(images.filter(is_face_image), extract_bounding_boxes(annotations))
        .withColumn("grey", F.array_join(F.col("grey").cast("array<string>"), " "))
        .withColumnRenamed("grey", "pixels")
    )


def extract_lbp_features(crops: DataFrame) -> DataFrame:
    """Replace ``grey`` with an LBP feature ``vector``, dropping crops too small for the grid.

    A pixel's LBP code records which of its eight neighbours are at least as bright. The vector
    holds one histogram bin index per pixel on the grid, derived from its cell and code. This is
    much more compact than storing dense histograms.
    """

    def compute_lbp_bins(image_batch: np.ndarray) -> np.ndarray:
        grey = image_batch[..., 0]
        height, width = ((size - 2) // GRID_SIZE * GRID_SIZE for size in grey.shape[1:])
        y, x = pixel_grid(height, width)
        bins = y * GRID_SIZE // height * GRID_SIZE + x * GRID_SIZE // width
        centres = grey[:, 1 : 1 + height, 1 : 1 + width]
        for top, left in itertools.product(range(3), repeat=2):
            if (top, left) != (1, 1):
                bins = 2 * bins + (
                    grey[:, top : top + height, left : left + width] >= centres
                )
        return bins

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grey = batch.select(["grey", *CROP_SIZE_COLUMNS]).rename_columns(
                ["pixels", "width", "height"]
            )
            vectors = map_image_batches(grey.to_struct_array(), compute_lbp_bins)
            yield batch.drop_columns("grey").append_column("vector", vectors)

    schema = StructType([*crops.drop("grey").schema]).add(
        "vector", ArrayType(ShortType())
    )
    valid_crops = crops.filter(F.least("crop_width", "crop_height") >= GRID_SIZE + 2)
    return valid_crops.mapInArrow(extract_features, schema)


def chi_square(portraits: pa.ChunkedArray) -> Callable[[pa.ChunkedArray], np.ndarray]:
    """Return a function that computes chi-square distances from faces to ``portraits``.

    The distance is the sum of 2(a-b)^2 / (a+b) over bin frequencies normalised per cell. Each term
    equals 2(a+b) - 8ab / (a+b) and each cell's frequencies sum to 1, so only a face's few non-zero
    bins need to be evaluated.
    """

    def sparse_histogram(vector: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bins, counts = np.unique(vector, return_counts=True)
        return bins, counts * GRID_SIZE**2 / len(vector)

    # Inverted index of the portraits' non-zero bins; bin b spans offsets[b] to offsets[b + 1].
    bins, freqs = zip(*map(sparse_histogram, portraits.to_numpy()))
    bin_order = np.concatenate(bins).argsort()
    portrait_ids = np.arange(len(portraits)).repeat([len(bin_ids) for bin_ids in bins])[
        bin_order
    ]
    portrait_freqs = np.concatenate(freqs)[bin_order]
    offsets = np.concatenate(bins)[bin_order].searchsorted(
        np.arange(GRID_SIZE**2 * NUM_LBP_CODES + 1)
    )

    def compute_distances(faces: pa.ChunkedArray) -> np.ndarray:
        overlaps = []
        for bin_ids, face_freqs in map(sparse_histogram, faces.to_numpy()):
            sizes = offsets[bin_ids + 1] - offsets[bin_ids]
            indices = (offsets[bin_ids + 1] - sizes.cumsum()).repeat(sizes) + np.arange(
                sizes.sum()
            )
            a = face_freqs.repeat(sizes)
            b = portrait_freqs[indices]
            overlaps.append(
                np.bincount(portrait_ids[indices], a * b / (a + b), len(portraits))
            )
        return np.maximum(4.0 * GRID_SIZE**2 - 8 * np.array(overlaps), 0)

    return compute_distances


def enrol_gallery(images: DataFrame, boxes: DataFrame) -> DataFrame:
    """Extract LBP features from single-face portraits, using the folder name as ``person``."""
    portraits = images.filter(F.col("path").startswith("faces/"))
    crops = crop_faces(portraits, boxes.filter(F.col("in_gallery")))
    return extract_lbp_features(crops).select(
        F.col("path").alias("item_id"), "person", "vector"
    )


def recognise_faces(
    frames: DataFrame, boxes: DataFrame, gallery: DataFrame
) -> DataFrame:
    """Return the nearest portrait for each face in the frames, or nulls if the gallery is empty."""
    faces = extract_lbp_features(crop_faces(frames, boxes))
    if gallery.isEmpty():
        column_types = {
            "gallery_path": "string",
            "person": "string",
            "distance": "double",
        }
        null_columns = [
            F.lit(None).cast(dtype).alias(name) for name, dtype in column_types.items()
        ]
        return faces.select("path", *BOX_COLUMNS, *null_columns)

    ensure_checkpoint_dir(frames.sparkSession)
    queries = faces.select(
        F.struct("path", *BOX_COLUMNS).alias("query_id"), "vector"
    ).checkpoint()
    matches = nearest_by_scan(
        queries, gallery, 1, chi_square, decimals=6, tile_rows=1024
    )
    return matches.select(
        "query_id.*", F.col("item_id").alias("gallery_path"), "person", "distance"
    )


def texture_lsh_keys(keys: int, bins_per_key: int, seed: int) -> Column:
    """Compute LSH bucket keys for an LBP ``vector``, each from ``bins_per_key`` MinHash values.

    Each MinHash is the minimum bin index under a random permutation shared by all vectors. Two
    vectors get the same value with probability equal to the Jaccard similarity of their bin sets
    (Broder, 1997).
    """

    @F.arrow_udf("array<bigint>")
    def lsh_keys_udf(vectors: pa.Array) -> pa.Array:
        rng = np.random.default_rng(seed)
        bins = vectors.flatten().to_numpy()
        offsets = vectors.offsets.to_numpy()[:-1] - vectors.offsets[0].as_py()
        lsh_keys = np.tile(np.arange(keys), (len(vectors), 1))
        for i, _ in itertools.product(range(keys), range(bins_per_key)):
            minhash = np.minimum.reduceat(
                rng.permutation(GRID_SIZE**2 * NUM_LBP_CODES)[bins], offsets
            )
            lsh_keys[:, i] = (
                lsh_keys[:, i] * (GRID_SIZE**2 * NUM_LBP_CODES + 1) + minhash
            )
        return as_lists(lsh_keys)

    return lsh_keys_udf("vector")


def match_by_index(
    faces: DataFrame, gallery: DataFrame, keys: int, bins_per_key: int, seed: int
) -> DataFrame:
    """Return the nearest portrait that shares an LSH bucket with each ``query_id``, if any.

    Only vectors in the same bucket are compared, and skewed buckets are split into tiles.
    """
    ensure_checkpoint_dir(faces.sparkSession)
    lsh_keys = texture_lsh_keys(keys, bins_per_key, seed)
    indexed_dfs = (
        df.withColumn("cells", lsh_keys).checkpoint() for df in (faces, gallery)
    )
    return nearest_in_cells(*indexed_dfs, 1, chi_square, decimals=6, tile_rows=1024)


def face_recognition_indexed(
    spark: SparkSession,
    data_dir: str,
    max_distance: float = 180.0,
    keys: int = 128,
    bins_per_key: int = 3,
    seed: int = SEED,
) -> DataFrame:
    """Identify faces in camera frames using an LSH index instead of an all-pairs comparison.

    Distances are exact, as in ``face_recognition``, but each face is compared only with portraits
    that share an LSH key. Increasing ``keys`` improves recall, and increasing ``bins_per_key``
    reduces false candidates. Faces with no candidate within ``max_distance`` get null matches.
    """
    images = spark.read.schema(IMAGE_FILES).parquet(f"{data_dir}/image_files.parquet")
    annotations = spark.read.schema(IMAGE_ANNOTATIONS).parquet(
        f"{data_dir}/image_annotations.parquet"
    )
    ensure_checkpoint_dir(spark)
    boxes = extract_bounding_boxes(annotations)
    crops = crop_faces(images.filter(F.col("path").startswith("camera/")), boxes)
    faces = extract_lbp_features(crops).select(
        F.struct("path", *BOX_COLUMNS).alias("query_id"), "vector"
    )
    faces = faces.checkpoint()
    matches = match_by_index(
        faces, enrol_gallery(images, boxes), keys, bins_per_key, seed
    )
    accepted_matches = matches.filter(F.col("distance") <= max_distance)
    return faces.join(accepted_matches, "query_id", "left").select(
        "query_id.*", F.col("item_id").alias("gallery_path"), "person", "distance"
    )


def face_recognition(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrol the portraits and identify every face in the camera frames.

    Writes the ``gallery``, the ``matches``, and the unreadable files as ``rejected``.
    """
    output_dir = output_dir or new_run_path(spark, "face_recognition")
    images = spark.read.schema(IMAGE_FILES).parquet(f"{data_dir}/image_files.parquet")
    annotations = spark.read.schema(IMAGE_ANNOTATIONS).parquet(
        f"{data_dir}/image_annotations.parquet"
    )

    is_frame = F.col("path").startswith("camera/")
    files = images.filter(F.col("path").startswith("faces/") | is_frame)
    rejected = files.select("path", image_status().alias("status")).filter(
        F.col("status") != "ok"
    )
    rejected.write.parquet(f"{output_dir}/rejected")

    boxes = extract_bounding_boxes(annotations)
    enrol_gallery(images, boxes).write.parquet(f"{output_dir}/gallery")
    gallery = spark.read.parquet(f"{output_dir}/gallery")

    matches = recognise_faces(images.filter(is_frame), boxes, gallery)
    matches.write.parquet(f"{output_dir}/matches")
    return spark.read.parquet(f"{output_dir}/matches")


# DuckDB reference queries that the tests use to validate the job output.

FACE_CROPS_SQL = f"""
WITH boxes AS (
    SELECT *, starts_with(path, 'faces/') AND count(*) OVER (PARTITION BY path) = 1 AS in_gallery
    FROM (SELECT DISTINCT path, box.x, box.y, box.w, box.h FROM image_annotations)
    WHERE x IS NOT NULL AND y IS NOT NULL AND w IS NOT NULL AND h IS NOT NULL
), greys AS (
    SELECT path, width, if(channels = 1, pixels, list_transform(range(height * width), lambda i:
               (299 * pixels[3 * i + 1]::INT + 587 * pixels[3 * i + 2]::INT
                + 114 * pixels[3 * i + 3]::INT + 500) // 1000)) AS greys
    FROM ({READABLE_IMAGES_SQL}) WHERE regexp_matches(path, '^(faces|camera)/')
), points AS (
    SELECT path, width, generate_subscripts(greys, 1) - 1 AS i, unnest(greys) AS grey FROM greys
)
SELECT path, x, y, w, h, count(DISTINCT i % width)::INT AS crop_width,
       count(DISTINCT i // width)::INT AS crop_height, string_agg(grey, ' ' ORDER BY i) AS pixels,
       in_gallery, if(in_gallery, split_part(path, '/', 2), NULL) AS person
FROM boxes JOIN points USING (path)
WHERE i % width - x BETWEEN 0 AND w - 1 AND i // width - y BETWEEN 0 AND h - 1
GROUP BY ALL
"""

FACE_RECOGNITION_SQL = f"""
WITH crops AS (
    SELECT *, row_number() OVER (ORDER BY path, x, y, w, h) AS id,
           string_split(pixels, ' ')::INT[] AS grey,
           (crop_width - 2) // 8 AS cell_width, (crop_height - 2) // 8 AS cell_height
    FROM ({FACE_CROPS_SQL}) WHERE crop_width >= 10 AND crop_height >= 10
), patterns AS (
    SELECT id, 1 / (cell_width * cell_height) AS part,
           r // cell_height * 8 + c // cell_width AS cell,
           list_transform(range(9), lambda n: grey[(r + n // 3) * crop_width + c + n % 3 + 1]
                                              >= grey[(r + 1) * crop_width + c + 2]) AS code
    FROM (SELECT *, unnest(range(8 * cell_width)) AS c
          FROM (SELECT *, unnest(range(8 * cell_height)) AS r FROM crops))
), shares AS (SELECT id, cell, code, sum(part) AS share FROM patterns GROUP BY ALL),
pairs AS (
    SELECT face.id AS face, portrait.id AS portrait, portrait.path AS gallery_path, portrait.person
    FROM crops face, crops portrait WHERE starts_with(face.path, 'camera/') AND portrait.in_gallery
), terms AS (
    SELECT face, gallery_path, person, 2 * pow(sum(sign * share), 2) / sum(share) AS term
    FROM (SELECT *, unnest([face, portrait]) AS id, unnest([1, -1]) AS sign FROM pairs)
    JOIN shares USING (id) GROUP BY face, gallery_path, person, cell, code
), nearest AS (
    SELECT face AS id, gallery_path, person, sum(term) AS distance
    FROM terms GROUP BY face, gallery_path, person
    QUALIFY row_number() OVER (PARTITION BY face ORDER BY round(distance, 6), gallery_path) = 1
)
SELECT path, x, y, w, h, gallery_path, nearest.person, distance
FROM crops LEFT JOIN nearest USING (id) WHERE starts_with(path, 'camera/')
"""
