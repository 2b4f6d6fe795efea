"""Tests for versioned tables and for preserving existing data in job output directories."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from modelyard.operators.networks import init_network, save_network
from modelyard.sources.versions import read_latest, write_version


def write(spark, table_path, rows):
    df = spark.createDataFrame(rows, "key string, value int")
    return write_version(df.write.parquet, str(table_path))


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_reads_latest_version_and_retains_older_versions(spark, tmp_path):
    paths = [write(spark, tmp_path, [("a", value)]) for value in range(11)]
    assert collect_sorted_rows(read_latest(spark, str(tmp_path))) == [("a", 10)]
    assert collect_sorted_rows(spark.read.parquet(paths[0])) == [("a", 0)]


def test_retried_batch_supersedes_earlier_attempts(spark, tmp_path):
    write(spark, tmp_path / "batch_id=0", [("a", 1), ("a", 1), (None, 2), ("b", 3)])
    # Simulate a partial write, followed by a retry that commits no rows.
    write(spark, tmp_path / "batch_id=1", [("a", 4)])
    (tmp_path / "batch_id=1" / "version=1" / "_temporary").mkdir(parents=True)
    assert write(spark, tmp_path / "batch_id=1", [("a", 4), (None, 5)]).endswith(
        "version=2"
    )
    write(spark, tmp_path / "batch_id=2", [])

    appended_df = read_latest(spark, str(tmp_path), per=["batch_id"])
    assert collect_sorted_rows(appended_df) == [
        ("a", 1),
        ("a", 1),
        ("a", 4),
        ("b", 3),
        (None, 2),
        (None, 5),
    ]
    upserted_df = read_latest(spark, str(tmp_path), per=["key"])
    assert collect_sorted_rows(upserted_df) == [("a", 4), ("b", 3), (None, 5)]


def test_write_version_propagates_unexpected_errors(spark, tmp_path):
    unsupported_df = spark.range(1).select(F.array("id"))
    with pytest.raises(AnalysisException, match="UNSUPPORTED_DATA_TYPE"):
        write_version(unsupported_df.write.csv, str(tmp_path))


def test_save_network_recovers_from_failed_write_but_never_overwrites(spark, tmp_path):
    (tmp_path / "_temporary").mkdir()
    network = init_network([2, 2], 0)
    save_network(spark, network, str(tmp_path))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        save_network(spark, network, str(tmp_path))
    assert spark.read.parquet(str(tmp_path)).count() == 1
