"""Ingest passenger CSVs, corpora, word lists, word vectors and image folders into tables."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.operators.ranking import add_running_totals
from modelyard.plans.reviews import LOWER_CASE_SQL
from modelyard.sources.delimited import read_train_and_test
from modelyard.sources.schemas import PASSENGERS, WORD_VECTOR_SIZE
from modelyard.storage import ensure_checkpoint_dir, new_run_path


def ingest_passenger_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    line_end: str | None = None,
) -> DataFrame:
    """Union train.csv and test.csv into a typed ``passengers`` table.

    The table is partitioned by ``split`` so each split can be read independently. Adds integer
    columns for age in whole years and all-digit tickets; values that cannot be cast become null.
    """
    output_dir = output_dir or new_run_path(spark, "ingest_passenger_files")
    passengers = read_train_and_test(
        spark, data_dir, PASSENGERS, "survived", line_end, multi_line=True
    )

    numeric_ticket = F.when(F.col("ticket").rlike(r"\A[0-9]{1,18}\z"), F.col("ticket"))
    df = passengers.withColumns(
        {
            "age_years": F.col("age").try_cast("int"),
            "ticket_number": numeric_ticket.cast("bigint"),
        }
    )
    df.write.partitionBy("split").parquet(f"{output_dir}/passengers")

    saved_df = spark.read.schema(df.schema).parquet(f"{output_dir}/passengers")
    return saved_df.select(
        "passenger_id", "split", *df.drop("passenger_id", "split").columns
    )


def corpus_word_frequencies(
    spark: SparkSession, data_dir: str, source_format: str = "parquet"
) -> DataFrame:
    """Count the words in a corpus that have two or more characters and occur at least twice.

    Reads the ``documents`` table or, with ``source_format="text"``, the text files in
    ``data_dir``. Lines are tokenised on spaces, so punctuation stays attached.
    """
    ensure_checkpoint_dir(spark)
    if source_format == "text":
        lines = spark.read.text(data_dir).toDF("line")
    else:
        documents = spark.read.parquet(f"{data_dir}/documents.parquet")
        lines = documents.select(F.explode(F.split("text", r"[\n\r]")).alias("line"))

    counts = (
        lines.select(
            F.explode(F.split(F.btrim("line", F.lit(" \t")), " ")).alias("piece")
        )
        .groupBy(F.lower("piece").alias("word"))
        .agg(F.count("*").alias("word_count"))
        .filter(F.col("word_count") >= 2)
        .checkpoint()
        .filter(F.length("word") >= 2)
    )
    total = counts.agg(F.sum("word_count")).scalar()
    return counts.withColumn("probability", F.col("word_count") / total)


def ingest_word_lists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load text files such as stop_words.txt or pairs_train.txt as the ``word_lists`` table.

    A line's number can matter, as the id of a subword does. Many tasks may read one file, so lines
    are ordered by the start of their block and by their place in it.
    """
    output_dir = output_dir or new_run_path(spark, "ingest_word_lists")
    lines = spark.read.text(data_dir, lineSep="\n").select(
        F.substring_index("_metadata.file_name", ".", 1).alias("list_name"),
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("place"),
        F.regexp_replace("value", r"\r\z", "").alias("line"),
    )
    numbered_lines = add_running_totals(
        lines,
        ["list_name"],
        ["file_path", "file_block_start", "place"],
        {"lines": F.lit(1)},
    )
    word_lists = numbered_lines.select(
        "list_name", (F.col("lines_so_far") - 1).cast("int").alias("line_no"), "line"
    )
    word_lists.write.parquet(f"{output_dir}/word_lists")
    return spark.read.parquet(f"{output_dir}/word_lists")


def ingest_word_vector_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    size: int = WORD_VECTOR_SIZE,
) -> DataFrame:
    """Load text files with one word and its vector per line, from one directory per language.

    Writes the ``word_vectors`` table. Lines without a word and exactly ``size`` finite values are
    written to ``rejected``. Directories may be named either ``en`` or ``lang=en``.
    """
    output_dir = output_dir or new_run_path(spark, "ingest_word_vector_files")
    lines = spark.read.text(data_dir, recursiveFileLookup=True)

    fields = F.split("value", " ")
    parsed_df = lines.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("value").alias("line"),
        fields[0].alias("word"),
        F.slice(fields, 2, size + 1).try_cast("array<float>").alias("vector"),
    ).persist()
    n_finite = F.size(F.filter("vector", lambda x: F.abs(x) < float("inf")))
    is_valid = (F.col("word") != "") & (F.size("vector") == size) & (n_finite == size)

    lang = F.regexp_extract("file", "/(?:lang=)?([^/]+)/[^/]+$", 1)
    valid_df = parsed_df.filter(is_valid).select("word", lang.alias("lang"), "vector")
    valid_df.write.parquet(f"{output_dir}/word_vectors")
    rejected_df = parsed_df.filter(~is_valid).select(
        "file", "line", n_finite.alias("numbers")
    )
    rejected_df.write.parquet(f"{output_dir}/rejected")
    parsed_df.unpersist()
    return spark.read.parquet(f"{output_dir}/word_vectors")


def ingest_image_folders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode images and return file counts and mean RGB for each ``<split>/<class>/`` directory.

    Class ids follow the sorted class names of the train split. Writes the decoded data to
    ``images`` and the paths of unreadable files to ``rejected``.
    """
    output_dir = output_dir or new_run_path(spark, "ingest_image_folders")
    # Paths are percent-encoded; escape literal plus signs so they are not decoded as spaces.
    path = F.url_decode(F.replace("image.origin", F.lit("+"), F.lit("%2B")))
    images = (
        spark.read.format("image")
        .load(data_dir, recursiveFileLookup=True)
        .select(
            path.alias("path"),
            F.element_at(F.split(path, "/"), -3).alias("split"),
            F.element_at(F.split(path, "/"), -2).alias("class_name"),
            "image.height",
            "image.width",
            F.col("image.nChannels").alias("channels"),
            "image.data",
        )
    )
    # Each task reads only a few dozen small files, so rebalance to avoid many small output files.
    images.hint("rebalance").write.parquet(f"{output_dir}/images")
    images = spark.read.parquet(f"{output_dir}/images")
    is_decoded = F.col("height") > 0
    images.filter(~is_decoded).select("path").write.parquet(f"{output_dir}/rejected")

    @F.arrow_udf("array<bigint>")
    def sum_rgb_channels(buffers: pa.Array, channel_counts: pa.Array) -> pa.Array:
        """Return each image's RGB channel sums. Spark decodes to greyscale or BGR(A)."""
        sums = []
        for buffer, channels in zip(buffers.to_pylist(), channel_counts.to_pylist()):
            totals = (
                np.frombuffer(buffer, np.uint8)
                .reshape(-1, max(channels, 1))
                .sum(axis=0)
            )
            sums.append(totals[[2, 1, 0] if channels >= 3 else [0, 0, 0]].tolist())
        return pa.array(sums, pa.list_(pa.int64()))

    n_pixels = F.sum(
        F.when(is_decoded, F.col("height").cast("bigint") * F.col("width"))
    )
    class_stats = (
        images.withColumn("sums", sum_rgb_channels("data", "channels"))
        .groupBy("split", "class_name")
        .agg(
            F.count("*").alias("files"),
            F.count_if(~is_decoded).alias("unreadable"),
            *[
                (F.sum(F.col("sums")[i]) / n_pixels).alias(f"mean_{colour}")
                for i, colour in enumerate(["red", "green", "blue"])
            ],
        )
    )
    class_names = (
        images.filter(F.col("split") == "train").select("class_name").distinct()
    )
    class_ids = add_running_totals(
        class_names, [], ["class_name"], {"names": F.lit(1)}
    ).select("class_name", (F.col("names_so_far") - 1).cast("int").alias("class_id"))
    stat_columns = class_stats.drop("split", "class_name").columns
    return class_stats.join(class_ids, "class_name", "left").select(
        "split", "class_name", "class_id", *stat_columns
    )


# Equivalent DuckDB query, used as the reference result in tests.

CORPUS_WORD_FREQUENCIES_SQL = rf"""
WITH lines AS (SELECT unnest(regexp_split_to_array(text, '[\n\r]')) AS line FROM documents),
pieces AS (SELECT unnest(string_split(trim(line, ' ' || chr(9)), ' ')) AS piece FROM lines)
SELECT {LOWER_CASE_SQL.format("piece")} AS word, count(*) AS word_count,
       word_count / sum(word_count) OVER () AS probability
FROM pieces GROUP BY word HAVING length(word) >= 2 AND word_count >= 2
"""
