"""Append-only versioned tables.

Each write creates a new ``version=N`` partition, and readers use the latest. An interrupted write
loses no data, and the retry supersedes any partial output. Streaming jobs store the versions of
each micro-batch under ``batch_id=N``.
"""

import itertools
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.operators.joins import join_lookup

VERSION_ORDER_COLUMNS = ["batch_id", "version"]


def write_version(write_fn: Callable[[str], None], table_dir: str) -> str:
    """Call a writer such as ``df.write.parquet`` on the first unused version path and return it."""
    for version in itertools.count():
        path = f"{table_dir}/version={version}"
        try:
            write_fn(path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_ALREADY_EXISTS":
                raise
        else:
            return path


def read_latest(
    spark: SparkSession, table_dir: str, per: Sequence[str] = ()
) -> DataFrame:
    """Read the latest batch and version of a Parquet table, grouped by the key columns ``per``.

    Keying on ``batch_id`` returns one version of every batch; keying on the record key returns
    each record's current state. Versions are detected from their rows, so an empty version does
    not supersede earlier ones.
    """
    df = spark.read.parquet(table_dir)
    order_columns = [name for name in VERSION_ORDER_COLUMNS if name in df.columns]
    latest = df.groupBy(*per).agg(F.max(F.struct(*order_columns)).alias("_newest"))
    if per:
        df = join_lookup(df, latest, list(per)).filter(
            F.struct(*order_columns) == F.col("_newest")
        )
    else:
        # Filter on literals to enable partition pruning.
        for name, value in zip(order_columns, latest.first()[0] or ()):
            df = df.filter(F.col(name) == value)
    return df.drop(*order_columns, "_newest")
