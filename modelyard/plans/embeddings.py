"""Embedding jobs: word vector training, PCA, and cross-lingual word translation.

All three need only the first and second moments of the vectors. Spark aggregates these, so the
driver only handles matrices whose size depends on the vector dimension.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.draws import SEED, standard_normal
from modelyard.operators.joins import join_lookup
from modelyard.operators.matrices import as_lists, as_matrix, sum_over_partitions
from modelyard.operators.neighbours import cosine, nearest_by_scan
from modelyard.plans.posts import embed_texts, parse_posts, token_vectors
from modelyard.plans.reviews import MIN_WORD_COUNT, review_lexicon, review_token_lists
from modelyard.sources.delimited import TSV_OPTIONS, read_delimited
from modelyard.sources.schemas import (
    POSTS,
    REVIEWS,
    WORD_LISTS,
    WORD_VECTOR_SIZE,
    WORD_VECTORS,
)
from modelyard.storage import ensure_checkpoint_dir, new_run_path


def compute_vector_moments(
    vectors: DataFrame,
) -> tuple[int, np.ndarray | None, np.ndarray | None]:
    """Return the count, mean and centred scatter matrix of the ``vector`` column."""
    first_row = vectors.select("vector").first()
    if first_row is None:
        return 0, None, None
    # Shift by one of the vectors to avoid precision loss when the data is far from the origin.
    shift = np.array(first_row.vector)

    def aggregate_partition(batches):
        count = 0
        sums = np.zeros(len(shift))
        products = np.zeros((len(shift), len(shift)))
        for batch in batches:
            shifted = as_matrix(batch["vector"]) - shift
            count += len(shifted)
            sums += shifted.sum(axis=0)
            products += shifted.T @ shifted
        return count, sums, products

    count, sums, products = sum_over_partitions(
        vectors.select("vector"), aggregate_partition
    )
    return count, shift + sums / count, products - np.outer(sums, sums) / count


def project(
    column: str, matrix: np.ndarray, centre: np.ndarray | float = 0.0
) -> Column:
    """Subtract ``centre`` from each vector in a column and multiply by a small matrix."""

    @F.arrow_udf("array<double>")
    def project_udf(vectors: pa.Array) -> pa.Array:
        return as_lists((as_matrix(vectors) - centre) @ matrix)

    return project_udf(column)


# Word vector training


def count_cooccurrences(token_lists: DataFrame, window: int) -> DataFrame:
    """Count co-occurrences of each ``word`` and ``context`` at most ``window`` tokens apart."""
    distance = F.col("distance")
    first = F.col("first")
    second = F.col("second")
    shifted_tokens = F.slice("tokens", distance + 1, F.size("tokens"))
    # Shuffle each pair in canonical order only, then emit both directions after aggregation.
    symmetric_pairs = F.array(
        F.struct(first.alias("word"), second.alias("context")),
        F.struct(second.alias("word"), first.alias("context")),
    )
    return (
        token_lists.withColumn(
            "distance", F.explode(F.sequence(F.lit(1), F.lit(window)))
        )
        .select(
            F.inline(F.arrays_zip("tokens", shifted_tokens)).alias("first", "second")
        )
        .dropna()
        .groupBy(
            F.least(first, second).alias("first"),
            F.greatest(first, second).alias("second"),
        )
        .agg(F.count("*").alias("meetings"))
        .select(
            F.inline(F.array_distinct(symmetric_pairs)),
            (F.col("meetings") * F.when(first == second, 2).otherwise(1)).alias(
                "meetings"
            ),
        )
    )


def fit_word_vectors(
    token_lists: DataFrame, size: int, window: int, passes: int, seed: int
) -> DataFrame:
    """Return the ``word_count`` and an L2-normalised ``vector`` for each frequent token.

    The co-occurrence matrix is divided by the square roots of both words' frequencies, and its rows
    are projected onto its leading singular vectors (Dhillon et al., 2015). These are found by
    randomised subspace iteration (Halko et al., 2011). Each pass is one join and one aggregation,
    so neither the vocabulary nor the vectors need to fit in a single task. Words that never
    co-occur with a frequent word get the zero vector.
    """
    if min(size, window, passes) < 1:
        raise ValueError(
            "The size, the window and the number of passes must be at least 1."
        )
    ensure_checkpoint_dir(token_lists.sparkSession)
    token_lists = token_lists.select("tokens").checkpoint()
    vocabulary = (
        token_lists.select(F.explode("tokens").alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("word_count"))
        .filter(F.col("word_count") >= MIN_WORD_COUNT)
        .checkpoint()
    )
    cooccurrences = count_cooccurrences(token_lists, window).checkpoint()

    # Smooth with the mean count so chance co-occurrences of rare words do not dominate the axes.
    mean_count = vocabulary.agg(F.avg("word_count")).first()[0]
    if mean_count is None:
        return vocabulary.withColumn("vector", F.array_repeat(F.lit(0.0), size))
    scale = 1 / F.sqrt(F.col("word_count") + mean_count)

    axes = F.transform(
        F.sequence(F.lit(1), F.lit(size)),
        lambda dim: standard_normal(seed, "first axes", F.col("word"), dim),
    )
    vectors = vocabulary
    for _ in range(passes):
        contexts = vectors.select(
            F.col("word").alias("context"), scale.alias("scale"), axes.alias("axes")
        )
        weight = F.col("meetings") * F.col("scale")
        sums = (
            join_lookup(cooccurrences, contexts, ["context"], "inner")
            .groupBy("word")
            .agg(
                F.array(*[F.sum(weight * F.col("axes")[i]) for i in range(size)]).alias(
                    "sums"
                )
            )
        )
        totals = F.coalesce("sums", F.array_repeat(F.lit(0.0), size))
        vectors = (
            vocabulary.join(sums, "word", "left")
            .select(
                "word",
                "word_count",
                F.transform(totals, lambda x: x * scale).alias("vector"),
            )
            .checkpoint()
        )

        # Orthonormalise the columns for the next pass, or all would converge to the leading axis.
        num_rows, mean, scatter = compute_vector_moments(vectors)
        eigvals, eigvecs = np.linalg.eigh(scatter + num_rows * np.outer(mean, mean))
        nonzero = eigvals > 1e-12 * eigvals.max()
        whitening = (
            eigvecs[:, nonzero] / np.sqrt(eigvals[nonzero]) @ eigvecs[:, nonzero].T
        )
        axes = project("vector", whitening)

    l2_norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x))
    norms = F.array_repeat(l2_norm, size)
    unit_vector = F.zip_with(
        "vector", norms, lambda x, norm: F.zeroifnull(F.try_divide(x, norm))
    )
    return vectors.withColumn("vector", unit_vector)


def review_word_vector_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source_format: str = "parquet",
    size: int = WORD_VECTOR_SIZE,
    window: int = 5,
    passes: int = 5,
    seed: int = SEED,
) -> DataFrame:
    """Train word vectors on the review text and return one row per word and dimension.

    Reads the ``reviews`` table or, with ``source_format="tsv"``, the files in reviews.tsv; labels
    are ignored. Writes one word and its vector per line to ``vectors/src``, so that
    ``ingest_word_vector_files`` can load ``vectors`` in place of pretrained ones.
    """
    output_dir = output_dir or new_run_path(spark, "review_word_vector_training")
    if source_format == "tsv":
        reviews = read_delimited(
            spark, f"{data_dir}/reviews.tsv", REVIEWS, **TSV_OPTIONS
        )
    else:
        reviews = spark.read.schema(REVIEWS).parquet(f"{data_dir}/reviews.parquet")
    word_lists = spark.read.schema(WORD_LISTS).parquet(f"{data_dir}/word_lists.parquet")

    lexicon = review_lexicon(word_lists, base_forms=False)
    token_lists = review_token_lists(reviews.select("review_id", "review"), lexicon)
    vectors = fit_word_vectors(token_lists, size, window, passes, seed)

    lines = vectors.select(
        F.concat_ws(" ", "word", F.col("vector").cast("array<string>"))
    )
    lines.write.text(f"{output_dir}/vectors/src")
    components = vectors.select("*", F.posexplode("vector").alias("dim", "component"))
    return components.select("word", "dim", "word_count", "component")


# Principal component analysis


def compute_principal_axes(
    covariance: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``count`` explained variances and their principal axes, one axis per row.

    Signs are chosen so that the largest-magnitude loading of each axis is positive.
    """
    variances, eigvecs = np.linalg.eigh(covariance)
    axes = eigvecs.T[::-1][:count]
    signs = np.sign(axes[np.arange(count), np.abs(axes).round(12).argmax(axis=1)])
    return variances[::-1][:count], axes * signs[:, None]


def embedding_principal_axes(
    spark: SparkSession, data_dir: str, width: int = 64, count: int = 2
) -> DataFrame:
    """Return PCA loadings and explained variances for the finite embeddings of length ``width``."""
    vectors = (
        spark.read.parquet(f"{data_dir}/embeddings.parquet")
        .select(F.col("embedding").alias("vector"))
        .filter(
            (F.size("vector") == width)
            & F.forall("vector", lambda x: F.abs(x) < float("inf"))
        )
    )
    num_rows, mean, scatter = compute_vector_moments(vectors)

    loadings = []
    if num_rows >= 2:
        variances, axes = compute_principal_axes(scatter / (num_rows - 1), count)
        loadings = [
            (axis + 1, dim, float(loading), float(variances[axis]), float(mean[dim]))
            for (axis, dim), loading in np.ndenumerate(axes)
        ]
    schema = (
        "axis int, dim int, loading double, explained_variance double, dim_mean double"
    )
    return spark.createDataFrame(loadings, schema)


def post_principal_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each post embedding onto the first two principal components."""
    raw_posts = spark.read.schema(POSTS).parquet(f"{data_dir}/posts.parquet")
    word_lists = spark.read.schema(WORD_LISTS).parquet(f"{data_dir}/word_lists.parquet")
    word_vectors = spark.read.schema(WORD_VECTORS).parquet(
        f"{data_dir}/word_vectors.parquet"
    )
    vector_lookup = token_vectors(word_vectors, word_lists)
    posts = embed_texts(parse_posts(raw_posts), "post_id", vector_lookup).checkpoint()

    num_rows, mean, scatter = compute_vector_moments(posts)
    if num_rows < 2:
        return spark.createDataFrame([], "post_id bigint, pc1 double, pc2 double")
    _, axes = compute_principal_axes(scatter / (num_rows - 1), 2)
    return posts.withColumn("scores", project("vector", axes.T, mean)).select(
        "post_id", F.col("scores")[0].alias("pc1"), F.col("scores")[1].alias("pc2")
    )


# Translation


def word_translation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    steps: int = 400,
    learning_rate: float = 0.8,
) -> DataFrame:
    """Learn a linear map between two languages' word vectors and translate the test dictionary.

    With the training pairs' vectors as the rows of X and Y, gradient descent from R = 0 minimises
    the mean squared distance between XR and Y. Each word is translated to the test target nearest
    to its mapped vector (Mikolov et al., 2013). Writes the ``losses`` at every 25th step, the
    ``translations`` and an accuracy ``report``.
    """
    output_dir = output_dir or new_run_path(spark, "word_translation")
    word_lists = spark.read.schema(WORD_LISTS).parquet(f"{data_dir}/word_lists.parquet")
    word_vectors = spark.read.schema(WORD_VECTORS).parquet(
        f"{data_dir}/word_vectors.parquet"
    )

    # Malformed lines and words without a vector are skipped.
    fields = F.split(F.trim("line"), " ")
    pairs = word_lists.filter(
        F.col("list_name").isin("pairs_train", "pairs_test") & (F.size(fields) == 2)
    ).select(
        "list_name",
        "line_no",
        F.get(fields, 0).alias("src"),
        F.get(fields, 1).alias("dst"),
    )
    for lang in ("src", "dst"):
        vectors = word_vectors.filter(F.col("lang") == lang).select(
            F.col("word").alias(lang), F.col("vector").alias(f"{lang}_vector")
        )
        pairs = join_lookup(pairs, vectors, [lang], "inner", stored=True)
    pairs = pairs.checkpoint()

    train_pairs = pairs.filter(F.col("list_name") == "pairs_train")
    num_rows, mean, scatter = compute_vector_moments(
        train_pairs.select(F.concat("src_vector", "dst_vector").alias("vector"))
    )
    if num_rows == 0:
        schema = """line_no int, source_word string, expected_word string, predicted_word string,
            cosine double, correct boolean"""
        return spark.createDataFrame([], schema)
    moments = scatter / num_rows + np.outer(mean, mean)
    size = WORD_VECTOR_SIZE
    xx = moments[:size, :size]
    xy = moments[:size, size:]
    yy = moments[size:, size:]

    weights = np.zeros((size, size))
    losses = [(0, float(np.trace(yy)))]
    for step in range(1, steps + 1):
        weights -= learning_rate * 2 * (xx @ weights - xy)
        if step % 25 == 0:
            losses.append(
                (step, float(np.trace(weights.T @ (xx @ weights - 2 * xy) + yy)))
            )
    losses = spark.createDataFrame(losses, "step int, mean_squared_distance double")
    losses.write.parquet(f"{output_dir}/losses")

    test_pairs = pairs.filter(F.col("list_name") == "pairs_test")
    queries = test_pairs.select(
        F.col("line_no").alias("query_id"),
        project("src_vector", weights).alias("vector"),
        "src",
        "dst",
    )
    targets = test_pairs.select(
        F.col("dst").alias("item_id"), F.col("dst_vector").alias("vector")
    )
    translations = nearest_by_scan(
        queries, targets.dropDuplicates(["item_id"]), 1, cosine
    ).select(
        F.col("query_id").alias("line_no"),
        F.col("src").alias("source_word"),
        F.col("dst").alias("expected_word"),
        F.col("item_id").alias("predicted_word"),
        (1 - F.col("distance")).alias("cosine"),
        (F.col("item_id") == F.col("dst")).alias("correct"),
    )
    translations.write.parquet(f"{output_dir}/translations")
    translations = spark.read.parquet(f"{output_dir}/translations")

    report = translations.agg(
        F.count("*").alias("test_pairs"),
        F.avg(F.col("correct").cast("int")).alias("accuracy"),
    )
    report.write.parquet(f"{output_dir}/report")
    return translations
