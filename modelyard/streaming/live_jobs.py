"""Streaming jobs that score purchases, reviews and frames, and track searches and training runs.

Each job watches ``source_dir`` for new Parquet files, defaulting to the input table itself. It
processes all available files, ``files_per_batch`` at a time, and returns its result table.
Rerun it with the same ``output_dir`` to process new files incrementally: it reuses the saved model
and resumes from the ``progress`` checkpoint. With a ``trigger`` such as
``{"processingTime": "1 minute"}`` it keeps running instead. The result is empty until the first
file arrives.

Spark retries interrupted micro-batches. Each write creates a new version that supersedes any
earlier attempt at the same batch, so no rows are lost or duplicated. Read the tables with
``sources.versions.read_latest``.
"""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.operators.joins import join_lookup
from modelyard.plans.faces import (
    BOX_COLUMNS,
    FACE_RECOGNITION_SQL,
    extract_bounding_boxes,
    enrol_gallery,
    recognise_faces,
)
from modelyard.plans.images import READABLE_IMAGES_SQL, image_status
from modelyard.plans.posts import (
    POST_SEARCH_EXACT_SQL,
    embed_searches,
    search_posts,
    token_vectors,
)
from modelyard.plans.reviews import review_lexicon, review_words
from modelyard.plans.sentiment import (
    SENTIMENT_NAIVE_BAYES_SQL,
    fit_log_prior,
    fit_word_table,
    score_words,
)
from modelyard.plans.training_runs import (
    PHASE_KEYS,
    compute_predictions_and_loss,
    summarise_phases,
)
from modelyard.sources.schemas import (
    EPOCH_OUTPUTS,
    IMAGE_ANNOTATIONS,
    IMAGE_FILES,
    POSTS,
    PURCHASES,
    REVIEWS,
    WORD_LISTS,
    WORD_VECTORS,
)
from modelyard.sources.versions import read_latest, write_version
from modelyard.storage import ensure_checkpoint_dir, new_run_path, is_table_committed
from modelyard.streaming.scoring import FILES_PER_BATCH, UNTIL_CAUGHT_UP

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


# Scoring with a pretrained model


def add_spend_means(
    purchases: DataFrame, model_dir: str, overall_mean: float | None
) -> DataFrame:
    """Join the saved mean spend per user and product, using ``overall_mean`` for unseen ids."""
    for entity in ("user", "product"):
        means = read_latest(purchases.sparkSession, f"{model_dir}/{entity}_means")
        purchases = join_lookup(
            purchases, means, [f"{entity}_id"], stored=True
        ).withColumn(
            f"{entity}_mean", F.coalesce(f"{entity}_mean", F.lit(overall_mean))
        )
    return purchases


def save_spend_model(train_df: DataFrame, model_dir: str) -> None:
    """Save mean spend per user and product, and a least-squares ``fit`` of spend on those means."""
    for entity in ("user", "product"):
        means = train_df.groupBy(f"{entity}_id").agg(
            F.avg("purchase").alias(f"{entity}_mean")
        )
        write_version(means.write.parquet, f"{model_dir}/{entity}_means")

    columns = ["user_mean", "product_mean", "purchase"]
    mean, covariances = (
        add_spend_means(train_df, model_dir, overall_mean=None)
        .agg(
            F.avg("purchase"),
            F.array(*[F.covar_pop(a, b) for a in columns for b in columns]),
        )
        .first()
    )
    fit = [None] * 5
    if mean is not None:
        cov_matrix = np.reshape(covariances, (3, 3))
        # Fall back to the product mean if either feature is constant or the two are collinear.
        weights = np.array([0.0, 1.0])
        if np.linalg.eigvalsh(cov_matrix[:2, :2])[0] > 1e-12 * cov_matrix[2, 2]:
            weights = np.linalg.solve(cov_matrix[:2, :2], cov_matrix[:2, 2])
        residual_weights = np.append(-weights, 1)
        rmse = np.sqrt(max(residual_weights @ cov_matrix @ residual_weights, 0))
        # On the training set, the mean of each of the three columns equals the overall mean.
        fit = np.array([mean, *weights, mean * residual_weights.sum(), rmse]).tolist()
    schema = """overall_mean double, user_weight double, product_weight double, intercept double,
        train_rmse double"""
    fit_df = train_df.sparkSession.createDataFrame([fit], schema)
    write_version(fit_df.repartition(1).write.parquet, f"{model_dir}/fit")


def purchase_scoring_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    trigger: Mapping = UNTIL_CAUGHT_UP,
) -> DataFrame:
    """Predict amounts for incoming unlabelled purchases and append them to ``predictions``."""
    output_dir = output_dir or new_run_path(spark, "purchase_scoring_stream")
    model_dir = f"{output_dir}/model"
    ids = ["row_id", "user_id", "product_id"]
    if not is_table_committed(spark, f"{model_dir}/fit"):
        purchases = spark.read.schema(PURCHASES).parquet(
            f"{data_dir}/purchases.parquet"
        )
        save_spend_model(
            purchases.select(*ids, "purchase").dropna(subset="purchase"), model_dir
        )
    fit = read_latest(spark, f"{model_dir}/fit").first()
    prediction = (
        F.col("user_mean") * F.lit(fit.user_weight)
        + F.col("product_mean") * F.lit(fit.product_weight)
        + F.lit(fit.intercept)
    )

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored_df = add_spend_means(batch_df, model_dir, fit.overall_mean).select(
            "row_id", "user_mean", "product_mean", prediction.alias("prediction")
        )
        write_version(
            scored_df.write.parquet, f"{output_dir}/predictions/batch_id={batch_id}"
        )

    writer = (
        spark.readStream.schema(PURCHASES)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir or f"{data_dir}/{{purchases.parquet}}")
        .filter(F.col("purchase").isNull())
        .select(*ids)
        .writeStream.foreachBatch(score_batch)
        .option("checkpointLocation", f"{output_dir}/progress")
        .trigger(**trigger)
    )
    writer.start().awaitTermination()
    if not is_table_committed(spark, f"{output_dir}/predictions"):
        schema = (
            "row_id bigint, user_mean double, product_mean double, prediction double"
        )
        return spark.createDataFrame([], schema)
    return read_latest(spark, f"{output_dir}/predictions", per=["batch_id"])


def review_sentiment_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    trigger: Mapping = UNTIL_CAUGHT_UP,
) -> DataFrame:
    """Append naive Bayes sentiment predictions for incoming unlabelled reviews to ``scores``."""
    output_dir = output_dir or new_run_path(spark, "review_sentiment_stream")
    word_lists = spark.read.schema(WORD_LISTS).parquet(f"{data_dir}/word_lists.parquet")
    lexicon = review_lexicon(word_lists)
    model_dir = f"{output_dir}/model"
    if not is_table_committed(spark, f"{model_dir}/prior"):
        reviews = spark.read.schema(REVIEWS).parquet(f"{data_dir}/reviews.parquet")
        fitted_word_table = fit_word_table(review_words(reviews, lexicon))
        write_version(fitted_word_table.write.parquet, f"{model_dir}/word_table")
        write_version(fit_log_prior(reviews).write.parquet, f"{model_dir}/prior")
    word_table = read_latest(spark, f"{model_dir}/word_table")
    log_prior = read_latest(spark, f"{model_dir}/prior").first().log_prior

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored_df = score_words(review_words(batch_df, lexicon), word_table, log_prior)
        scored_df = scored_df.select("review_id", "score", "prediction")
        write_version(
            scored_df.write.parquet, f"{output_dir}/scores/batch_id={batch_id}"
        )

    writer = (
        spark.readStream.schema(REVIEWS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir or f"{data_dir}/{{reviews.parquet}}")
        .filter(F.col("sentiment").isNull())
        .writeStream.foreachBatch(score_batch)
        .option("checkpointLocation", f"{output_dir}/progress")
        .trigger(**trigger)
    )
    writer.start().awaitTermination()
    if not is_table_committed(spark, f"{output_dir}/scores"):
        schema = "review_id bigint, score double, prediction int"
        return spark.createDataFrame([], schema)
    return read_latest(spark, f"{output_dir}/scores", per=["batch_id"])


def camera_face_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    trigger: Mapping = UNTIL_CAUGHT_UP,
) -> DataFrame:
    """Recognise faces in incoming camera frames and append one row per frame to ``sightings``."""
    output_dir = output_dir or new_run_path(spark, "camera_face_stream")
    ensure_checkpoint_dir(spark)
    annotations = spark.read.schema(IMAGE_ANNOTATIONS).parquet(
        f"{data_dir}/image_annotations.parquet"
    )
    boxes = extract_bounding_boxes(annotations).checkpoint()
    if not is_table_committed(spark, f"{output_dir}/gallery"):
        images = spark.read.schema(IMAGE_FILES).parquet(
            f"{data_dir}/image_files.parquet"
        )
        write_version(
            enrol_gallery(images, boxes).write.parquet, f"{output_dir}/gallery"
        )
    gallery = read_latest(spark, f"{output_dir}/gallery")

    def recognise_batch(frames: DataFrame, batch_id: int) -> None:
        sorted_faces = F.sort_array(F.collect_list(F.struct(*BOX_COLUMNS, "person")))
        faces_per_frame = (
            recognise_faces(frames, boxes, gallery)
            .groupBy("path")
            .agg(
                F.count("*").cast("int").alias("faces"),
                F.array_join(sorted_faces["person"], ",").alias("persons"),
                F.min("distance").alias("best_distance"),
            )
        )
        sightings = (
            frames.select("path", (image_status() == "ok").alias("readable"))
            .join(faces_per_frame, "path", "left")
            .fillna({"faces": 0, "persons": ""})
        )
        write_version(
            sightings.write.parquet, f"{output_dir}/sightings/batch_id={batch_id}"
        )

    writer = (
        spark.readStream.schema(IMAGE_FILES)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir or f"{data_dir}/{{image_files.parquet}}")
        .filter(F.col("path").startswith("camera/"))
        .writeStream.foreachBatch(recognise_batch)
        .option("checkpointLocation", f"{output_dir}/progress")
        .trigger(**trigger)
    )
    writer.start().awaitTermination()
    if not is_table_committed(spark, f"{output_dir}/sightings"):
        schema = "path string, readable boolean, faces int, persons string, best_distance double"
        return spark.createDataFrame([], schema)
    return read_latest(spark, f"{output_dir}/sightings", per=["batch_id"])


# Incrementally updated results


def post_search_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    trigger: Mapping = UNTIL_CAUGHT_UP,
) -> DataFrame:
    """Maintain ``best_matches``, the most similar post so far for each query in ``searches``.

    Each batch merges its top matches with the previous batch's and writes a new version, so a
    crash cannot lose earlier matches. A running maximum needs no per-post state and is unaffected
    by duplicate or late records.
    """
    output_dir = output_dir or new_run_path(spark, "post_search_stream")
    word_lists = spark.read.schema(WORD_LISTS).parquet(f"{data_dir}/word_lists.parquet")
    word_vectors = spark.read.schema(WORD_VECTORS).parquet(
        f"{data_dir}/word_vectors.parquet"
    )
    token_embeddings = token_vectors(word_vectors, word_lists)
    searches = embed_searches(word_lists, token_embeddings).checkpoint()

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        candidates = search_posts(batch_df, token_embeddings, searches, top=1).drop(
            "place"
        )
        if batch_id > 0:
            previous_best = read_latest(
                spark, f"{output_dir}/best_matches/batch_id={batch_id - 1}"
            )
            candidates = candidates.unionByName(previous_best)
        best = F.min_by(
            F.struct("post_id", "cosine"), F.struct(-F.round("cosine", 9), "post_id")
        )
        merged_df = candidates.groupBy("search_no").agg(best.alias("best"))
        merged_df = merged_df.select("search_no", "best.*")
        write_version(
            merged_df.write.parquet, f"{output_dir}/best_matches/batch_id={batch_id}"
        )

    writer = (
        spark.readStream.schema(POSTS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir or f"{data_dir}/{{posts.parquet}}")
        .writeStream.foreachBatch(upsert_batch)
        .option("checkpointLocation", f"{output_dir}/progress")
        .trigger(**trigger)
    )
    writer.start().awaitTermination()
    if not is_table_committed(spark, f"{output_dir}/best_matches"):
        schema = "search_no int, post_id bigint, cosine double"
        return spark.createDataFrame([], schema)
    return read_latest(spark, f"{output_dir}/best_matches")


def training_history_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    trigger: Mapping = UNTIL_CAUGHT_UP,
) -> DataFrame:
    """Upsert the loss and accuracy for each run, epoch and phase into ``history``.

    Duplicates can arrive days late and late rows must not be dropped, so there is no watermark
    and every example's key stays in state. RocksDB keeps that state on disk instead of the heap.
    """
    output_dir = output_dir or new_run_path(spark, "training_history_stream")
    epoch_outputs = (
        spark.readStream.schema(EPOCH_OUTPUTS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir or f"{data_dir}/{{epoch_outputs.parquet}}")
    )
    history = summarise_phases(compute_predictions_and_loss(epoch_outputs))

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Update mode emits only changed rows, which supersede their earlier versions.
        write_version(
            batch_df.write.parquet, f"{output_dir}/history/batch_id={batch_id}"
        )

    writer = (
        history.writeStream.outputMode("update")
        .foreachBatch(upsert_batch)
        .option("checkpointLocation", f"{output_dir}/progress")
        .trigger(**trigger)
    )
    # A query copies the session config on start, so the caller's value can be restored immediately.
    original_provider = spark.conf.get(STATE_STORE_PROVIDER_KEY)
    spark.conf.set(STATE_STORE_PROVIDER_KEY, ROCKSDB_PROVIDER)
    try:
        query = writer.start()
    finally:
        spark.conf.set(STATE_STORE_PROVIDER_KEY, original_provider)
    query.awaitTermination()
    if not is_table_committed(spark, f"{output_dir}/history"):
        return spark.createDataFrame([], history.schema)
    return read_latest(spark, f"{output_dir}/history", per=PHASE_KEYS)


# Equivalent DuckDB queries, used as the reference results in tests.

PURCHASE_SCORING_STREAM_SQL = """
WITH means AS (
    SELECT row_id, purchase AS y, avg(purchase) OVER () AS overall,
           coalesce(avg(purchase) OVER (PARTITION BY user_id), overall) AS u,
           coalesce(avg(purchase) OVER (PARTITION BY product_id), overall) AS p
    FROM purchases
), fit AS (
    SELECT var_pop(u) * var_pop(p) - pow(covar_pop(u, p), 2) AS determinant,
           determinant > 1e-12 * pow(var_pop(y), 2) AS is_unique,
           (covar_pop(u, y) * var_pop(p) - covar_pop(p, y) * covar_pop(u, p)) / determinant AS a,
           (covar_pop(p, y) * var_pop(u) - covar_pop(u, y) * covar_pop(u, p)) / determinant AS b,
           avg(y) - a * avg(u) - b * avg(p) AS intercept
    FROM means WHERE y IS NOT NULL
)
SELECT row_id, u AS user_mean, p AS product_mean,
       if(is_unique, intercept + a * u + b * p, p) AS prediction
FROM means, fit WHERE y IS NULL
"""

REVIEW_SENTIMENT_STREAM_SQL = f"""
SELECT review_id, score, prediction
FROM ({SENTIMENT_NAIVE_BAYES_SQL}) JOIN reviews USING (review_id) WHERE sentiment IS NULL
"""

CAMERA_FACE_STREAM_SQL = f"""
SELECT path, path IN (SELECT path FROM ({READABLE_IMAGES_SQL})) AS readable, count(x)::INT AS faces,
       coalesce(string_agg(person, ',' ORDER BY x, y, w, h), '') AS persons,
       min(distance) AS best_distance
FROM image_files LEFT JOIN ({FACE_RECOGNITION_SQL}) USING (path)
WHERE starts_with(path, 'camera/') GROUP BY path
"""

POST_SEARCH_STREAM_SQL = f"""
SELECT search_no, post_id, cosine FROM ({POST_SEARCH_EXACT_SQL}) WHERE place = 1
"""
