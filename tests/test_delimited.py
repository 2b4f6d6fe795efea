"""Test schema inference and compare parsing of large quoted files with Python's csv module."""

import csv
import io
import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from modelyard.sources.delimited import load_delimited, read_delimited

TEXT_READ_OPTIONS = {"missing": [], "multi_line": True}


def parse_with_python_csv(text, separator=","):
    return [
        row
        for row in csv.reader(io.StringIO(text, newline=""), delimiter=separator)
        if row
    ]


@pytest.fixture
def small_blocks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    return session


@pytest.mark.parametrize("line_end, broadcast_bytes", [("\n", 2**20), ("\r\n", -1)])
def test_single_quoted_file_is_split_across_tasks(
    small_blocks, tmp_path, line_end, broadcast_bytes
):
    small_blocks.conf.set("spark.modelyard.broadcastBytes", str(broadcast_bytes))
    rng = random.Random(1)
    # Synthetic texts, with lines that look like records and a field that spans several blocks.
    fragments = [
        '"',
        '""',
        "\t",
        "\n",
        "\r\n",
        "\n\n",
        "7\tfake\t1\n",
        "größe 😀",
        "\ufeff",
        "\\",
        " x",
    ]
    rows = [
        [f"\ufeff{number}", "".join(rng.choices(fragments, k=rng.randrange(12))), "end"]
        for number in range(6000)
    ]
    rows[100][1] = "long\n" * 20_000
    with open(tmp_path / "a.tsv", "w", newline="") as file:
        writer = csv.writer(file, delimiter="\t", lineterminator=line_end)
        writer.writerows([["id", "a", "b"], *rows])
        file.write("tall\t5'10\"\tno line end")

    df = read_delimited(
        small_blocks, str(tmp_path), separator="\t", **TEXT_READ_OPTIONS
    )
    actual = df.withColumn("task", F.spark_partition_id()).collect()
    # After a shuffle, Spark is expected to coalesce this small dataset into a few partitions.
    assert len({row.task for row in actual}) > (10 if broadcast_bytes > 0 else 1)
    expected = parse_with_python_csv((tmp_path / "a.tsv").read_bytes().decode(), "\t")[
        1:
    ]
    assert sorted(list(row[:3]) for row in actual) == sorted(expected)


def test_skips_each_file_header_and_rejects_mismatched_headers(small_blocks, tmp_path):
    for number in range(3):
        (tmp_path / f"{number}.csv").write_text(
            '\ufeff"a\nb",c\n' + f"{number},x\n" * number
        )
    df = read_delimited(small_blocks, str(tmp_path), **TEXT_READ_OPTIONS)
    assert df.columns == ["a\nb", "c"] and sorted(row[0] for row in df.collect()) == [
        1,
        2,
        2,
    ]

    (tmp_path / "3.csv").write_text("c,d\n")
    with pytest.raises(PythonException, match="different headers"):
        read_delimited(small_blocks, str(tmp_path), **TEXT_READ_OPTIONS)


def test_rejects_unterminated_quoted_field(spark, tmp_path):
    (tmp_path / "a.csv").write_text('a,b\n1,"never closed\n2,3\n')
    with pytest.raises(ValueError, match="ends inside a quoted field"):
        read_delimited(spark, str(tmp_path), **TEXT_READ_OPTIONS)


def test_schema_inference_uses_all_values(small_blocks, tmp_path):
    columns = {
        "whole": ("+007", "-9223372036854775808", "bigint"),
        "too large": ("1", "9223372036854775808", "double"),
        "a.b": ("1", "-.5E+2", "double"),
        "padded": ("1", " 2", "string"),
        "line": ("1", "2\n", "string"),
        "suffix": ("1.5", "1d", "string"),
        "word": ("1.", "NaN", "string"),
        "none": ("NA", "?", "string"),
        "WHOLE": (" ", "4", "bigint"),
    }
    repeated_row, last_row, expected_types = zip(*columns.values())
    with open(tmp_path / "a.csv", "w", newline="") as file:
        csv.writer(file).writerows([list(columns), *[repeated_row] * 4999, last_row])

    profile = load_delimited(
        small_blocks, str(tmp_path / "a.csv"), str(tmp_path)
    ).toPandas()
    assert profile.column_name.tolist() == [*list(columns)[:-1], "WHOLE_9"]
    assert profile.inferred_type.tolist() == list(expected_types) and set(
        profile.row_count
    ) == {5000}
    assert profile.missing_count.tolist() == [0] * 7 + [5000, 4999]
    np.testing.assert_allclose(profile["mean"][[2, 3, 8]], [4949 / 5000, np.nan, 4])
    np.testing.assert_array_equal(profile.characters[[0, 3, 7]], [np.nan, 5001, 0])
    table = pd.read_parquet(tmp_path / "table")
    assert set(table.whole) == {7, -(2**63)} and set(table.line) == {"1", "2\n"}
