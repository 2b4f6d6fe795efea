"""Tests for CSV, text and image folder ingestion. All names in the test data are fictional."""

import struct

import pandas as pd
import pytest
from pyspark.sql import functions as F

from modelyard.sources import ingest
from modelyard.sources.delimited import read_train_and_test
from tests.tables import assert_matches_sql

HEADER = "PassengerId,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"


def test_passenger_ingest_preserves_values_and_parses_null_tokens(spark, tmp_path):
    train_csv = f'Survived,{HEADER}\r\n1,7,3," Dö, Mr. ""A""\\\r\nB",male,29.9,x,0,007,NA, ,?\r\n'
    (tmp_path / "train.csv").write_bytes(train_csv.encode())
    (tmp_path / "test.csv").write_bytes(
        f'{HEADER}\r\n8,1,"",na,,0,0,A/5 1,7.25,  ,S\r\n'.encode()
    )

    result = ingest.ingest_passenger_files(
        spark, str(tmp_path), str(tmp_path), line_end="\r\n"
    )
    train_row, test_row = sorted(map(tuple, result.collect()))
    assert train_row[:7] == (7, "train", 1, 3, ' Dö, Mr. "A"\\\r\nB', "male", 29.9)
    assert train_row[7:] == (None, 0, "007", None, None, None, 29, 7)
    assert test_row == (
        8,
        "test",
        None,
        1,
        None,
        "na",
        None,
        0,
        0,
        "A/5 1",
        7.25,
        "  ",
        "S",
        None,
        None,
    )
    assert pd.read_parquet(
        tmp_path / "passengers" / "split=test"
    ).passenger_id.tolist() == [8]


def test_missing_column_error_includes_column_name(spark, tmp_path):
    for filename in ("train.csv", "test.csv"):
        (tmp_path / filename).write_text(f"{HEADER}\n")
    with pytest.raises(
        ValueError, match=r"train.csv lacks the required column\(s\): survived"
    ):
        ingest.ingest_passenger_files(spark, str(tmp_path))


def test_large_csv_is_split_across_partitions_and_preserves_ids(spark, tmp_path):
    lines = "".join(f"{7 * n},{'x' * 100}\n" for n in range(120_000))
    (tmp_path / "train.csv").write_text(f"row_id,note\n{lines}")
    (tmp_path / "test.csv").write_text("row_id,note\n")
    df = read_train_and_test(spark, str(tmp_path), "row_id bigint, note string")
    result = (
        df.select("row_id", F.spark_partition_id().alias("task")).toArrow().to_pandas()
    )
    assert result.task.nunique() > 1 and sorted(result.row_id) == list(
        range(0, 840_000, 7)
    )

    (tmp_path / "test.csv").write_text("row_id,note\n,no id\n")
    with pytest.raises(ValueError, match="1 of the 120001 lines"):
        read_train_and_test(spark, str(tmp_path), "row_id bigint, note string")


def test_text_file_word_frequencies_match_reference_sql(spark, odd_dir, tmp_path):
    for i, text in enumerate(
        pd.read_parquet(f"{odd_dir}/documents.parquet").text.dropna()
    ):
        (tmp_path / f"{i}.txt").write_bytes(text.encode())
    result = ingest.corpus_word_frequencies(spark, str(tmp_path), source_format="text")
    assert_matches_sql(result, odd_dir, ingest.CORPUS_WORD_FREQUENCIES_SQL)


def test_word_list_ingest_preserves_line_numbers(spark, tmp_path):
    (tmp_path / "stop_words.txt").write_bytes(b"the\r\na\r\n")
    (tmp_path / "lemmas.txt").write_bytes(b"\n cats cat")
    assert sorted(
        map(tuple, ingest.ingest_word_lists(spark, str(tmp_path)).collect())
    ) == [
        ("lemmas", 0, ""),
        ("lemmas", 1, " cats cat"),
        ("stop_words", 0, "the"),
        ("stop_words", 1, "a"),
    ]


def test_word_list_ingest_preserves_order_across_partitions(spark, tmp_path):
    (tmp_path / "subwords.txt").write_text("".join(f"w{i}\n" for i in range(20_000)))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    assert session.read.text(str(tmp_path)).rdd.getNumPartitions() > 10
    actual = (
        ingest.ingest_word_lists(session, str(tmp_path))
        .select("line_no", "line")
        .collect()
    )
    assert sorted(actual) == [(i, f"w{i}") for i in range(20_000)]


def test_malformed_vector_lines_are_rejected(spark, tmp_path):
    malformed = [
        "short 1",
        "long 1 2 3",
        "text 1 x",
        "gap 1  2",
        "odd 1 NaN",
        " 1 2",
        "",
    ]
    for folder, lines in {
        "en": ["Café 0.1 -2e-3", *malformed],
        "lang=fr": ["Café 0 0"],
    }.items():
        (tmp_path / "files" / folder).mkdir(parents=True)
        (tmp_path / "files" / folder / "vectors.txt").write_text(
            "\n".join(lines) + "\n", "utf-8"
        )

    result = ingest.ingest_word_vector_files(
        spark, str(tmp_path / "files"), str(tmp_path), size=2
    )
    english, french = sorted(map(tuple, result.collect()))
    assert english == ("Café", "en", pytest.approx([0.1, -0.002]))
    assert french == ("Café", "fr", [0, 0])
    assert sorted(pd.read_parquet(tmp_path / "rejected").line) == sorted(malformed)


def encode_bmp(*colours):
    """Encode RGB triples as a BMP image that is one pixel wide."""
    pixel_data = b"".join(bytes([blue, green, red, 0]) for red, green, blue in colours)
    dib_header = struct.pack(
        "<IiiHHIIiiII", 40, 1, len(colours), 1, 24, 0, len(pixel_data), 0, 0, 0, 0
    )
    return (
        b"BM"
        + struct.pack("<IHHI", 54 + len(pixel_data), 0, 0, 54)
        + dib_header
        + pixel_data
    )


def test_image_ingest_reports_classes_and_channel_means(spark, tmp_path):
    files = {
        "train/cat/1.bmp": encode_bmp((10, 20, 30)),
        "train/cat/2.bmp": encode_bmp((40, 50, 60), (70, 80, 90)),
        "train/cat/3.bmp": b"deliberately not an image",
        "train/Z é+%/1.bmp": b"nor is this",
        "test/cat/1.bmp": encode_bmp((1, 2, 3)),
        "test/dog/1.bmp": encode_bmp((255, 0, 0)),
    }
    for path, content in files.items():
        (tmp_path / "files" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "files" / path).write_bytes(content)

    result = ingest.ingest_image_folders(spark, str(tmp_path / "files"), str(tmp_path))
    assert sorted(map(tuple, result.collect())) == [
        ("test", "cat", 1, 1, 0, 1, 2, 3),
        ("test", "dog", None, 1, 0, 255, 0, 0),
        ("train", "Z é+%", 0, 1, 1, None, None, None),
        ("train", "cat", 1, 3, 1, 40, 50, 60),
    ]
    assert len(pd.read_parquet(tmp_path / "rejected")) == 2
