"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. Its result is written to shared storage as
Parquet and read back, so losing an executor requires recomputing at most one stage.

Every stage handles texts of any length and empty input. It also sets ``BATCH_SETTING`` on the
session, which must stay in effect until its result is written; ``run`` restores it at the end.
"""

import os
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.llm.decontamination import find_contamination
from modelyard.llm.exact_duplicates import drop_duplicates, find_exact_duplicates
from modelyard.llm.languages import (
    UNDETERMINED,
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from modelyard.llm.near_duplicates import find_near_duplicates
from modelyard.llm.packing import pack_documents
from modelyard.storage import new_run_path

# Each Arrow batch is held off-heap in both the JVM and Python. Spark's default batch size is tuned
# for short rows and would use several hundred megabytes of executor memory overhead.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "4m"


def filter_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Drop documents that are clearly not in any language known to ``model``.

    If no model is given, one is fitted on the ``lang`` column. Rows with a null ``lang`` are still
    classified, and duplicate rows get the same result. If the column is missing or has no labels,
    language filtering is skipped with a warning. Null texts and texts without letters are always
    dropped.
    """
    spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    if model is None and "lang" in docs.columns:
        model = fit_language_model(docs)
    if model is None or model.languages == [UNDETERMINED]:
        warnings.warn(
            "No document names its language; none is dropped as foreign.", stacklevel=2
        )
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    input_df = docs.select("text", F.struct("*").alias("row"))
    return (
        identify_languages(input_df, model).filter(~F.col("rejected")).select("row.*")
    )


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring whitespace differences and keeping the smallest id.

    Null text is treated as empty, null ids sort last, and identical rows are reduced to one.
    """
    spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    return drop_duplicates(docs, find_exact_duplicates(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster rows sharing 80% of their five-word shingles and keep the smallest id per cluster.

    Null and blank texts form one cluster, null ids sort last, and identical rows are reduced to one.
    """
    spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    return drop_duplicates(docs, find_near_duplicates(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or all of a shorter item.

    Null and empty texts never match and are kept. Duplicate rows are all kept or all dropped.
    """
    spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    benchmark_df = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    input_df = docs.select("doc_id", "text", F.struct("*").alias("row"))
    return (
        find_contamination(input_df, benchmark_df)
        .filter(~F.col("contaminated"))
        .select("row.*")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences using the tokenizer in ``TOKENIZER_DIR``.

    Null or empty texts produce only the end token, long texts are split into chunks, and duplicate
    rows are each packed.
    """
    spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    tokenizer_path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    packed_df = pack_documents(docs, tokenizer_path, end_id=1, by_word=True)
    return packed_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", filter_known_languages),
    ("exact_dedup", drop_exact_duplicates),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    language_model: LanguageModel | None = None,
) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed sequence chunks.

    Each stage writes to a new directory named after it under ``output_dir``. All stages but the
    last preserve every input column, regardless of name, and empty input produces empty output.
    Pass a fitted ``language_model`` to filter an unlabeled corpus by language.
    """
    output_dir = output_dir or new_run_path(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    original_batch_bytes = spark.conf.get(BATCH_SETTING)
    try:
        for name, stage in STAGES:
            options = (
                {"model": language_model} if stage is filter_known_languages else {}
            )
            stage(spark, docs, sf_dir, **options).write.parquet(f"{output_dir}/{name}")
            docs = spark.read.parquet(f"{output_dir}/{name}")
    finally:
        spark.conf.set(BATCH_SETTING, original_batch_bytes)
    return docs
