"""Test that each pipeline stage drops exactly the rows injected for it to filter out."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from modelyard.llm.languages import fit_language_model
from tests.llm.corpus import documents, make_edge_case_rows, generate_text


def write_inputs(spark, input_dir, rows, benchmark_items):
    language = F.when(F.col("doc_id") >= 200, "bb").when(F.col("doc_id") >= 100, "aa")
    docs = documents(spark, rows).withColumn("lang", language)
    docs.write.parquet(f"{input_dir}/documents.parquet")
    benchmark = spark.createDataFrame(benchmark_items, "item_id bigint, text string")
    benchmark.write.parquet(f"{input_dir}/benchmark.parquet")
    return docs.columns


def test_injected_and_edge_case_rows_are_dropped_at_expected_stage(spark, tmp_path):
    rows = [(100 + n, generate_text(n, 200)) for n in range(30)]
    rows += [(200 + n, generate_text(n, 200, "qrstuvwxyz")) for n in range(30)]
    rows += [(None, generate_text(40, 200)), (50, generate_text(41, 200_000))]
    benchmark_text = generate_text(42, 15)
    dropped_by_stage = {
        "language_id": [(1, None), (2, ""), (3, "12 34 !!")],
        "exact_dedup": [rows[0], (150, generate_text(1, 200).replace(" ", "\n"))],
        "jaccard_join": [(151, generate_text(2, 200) + " more")],
        "decontamination": [
            (
                152,
                f"{generate_text(43, 100)} {benchmark_text.upper()} {generate_text(44, 100)}",
            )
        ],
    }
    rows += sum(dropped_by_stage.values(), [])
    columns = write_inputs(spark, tmp_path, rows, [(1, benchmark_text), (None, None)])
    packed_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/stages")

    expected = Counter(doc_id for doc_id, _ in rows)
    for stage, dropped in dropped_by_stage.items():
        expected -= Counter(doc_id for doc_id, _ in dropped)
        stage_df = spark.read.parquet(f"{tmp_path}/stages/{stage}")
        assert stage_df.columns == columns and stage_df.first().score == "extra"
        assert (
            Counter(row.doc_id for row in stage_df.select("doc_id").collect())
            == expected
        )
    assert (
        Counter(row.doc_id for row in packed_df.filter(F.col("start") == 0).collect())
        == expected
    )


def test_empty_tables_pass_through(spark, tmp_path):
    write_inputs(spark, tmp_path, [], [])
    with pytest.warns(UserWarning, match="No document names its language"):
        assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


@pytest.fixture
def own_session(spark):
    """Return an isolated session, since a stage called directly does not restore the batch size."""
    return spark.newSession()


def count_doc_ids(docs):
    return Counter(row.doc_id for row in docs.select("doc_id").collect())


def test_language_filter_handles_unlabelled_corpus_with_and_without_model(own_session):
    rows = [
        (1, generate_text(1, 200)),
        (2, generate_text(2, 200, "qrstuvwxyz")),
        (3, None),
        (4, "12"),
    ]
    docs = documents(own_session, rows)
    for unlabelled_df in (docs, docs.withColumn("lang", F.lit(None).cast("string"))):
        with pytest.warns(UserWarning, match="No document names its language"):
            filtered_df = corpus_pipeline.filter_known_languages(
                own_session, unlabelled_df, ""
            )
        assert count_doc_ids(filtered_df) == {1: 1, 2: 1}

    train_df = documents(
        own_session, [(n, generate_text(10 + n, 900)) for n in range(60)]
    )
    model = fit_language_model(train_df.withColumn("lang", F.lit("aa")))
    assert count_doc_ids(
        corpus_pipeline.filter_known_languages(own_session, docs, "", model)
    ) == {1: 1}


@pytest.mark.parametrize(
    "name, dropped",
    [
        ("exact_dedup", [2, 4, 5, None, None]),
        ("jaccard_join", [2, 3, 4, 5, None, None, 9]),
        ("decontamination", [8, 9]),
        ("packing", []),
    ],
)
def test_downstream_stages_handle_edge_cases_in_isolation(
    own_session, tmp_path, name, dropped
):
    columns = write_inputs(
        own_session, tmp_path, make_edge_case_rows(), [(1, "Two words")]
    )
    docs = own_session.read.parquet(f"{tmp_path}/documents.parquet")
    stage_df = dict(corpus_pipeline.STAGES)[name](own_session, docs, str(tmp_path))
    if name == "packing":
        stage_df = stage_df.filter(F.col("start") == 0)
    else:
        assert stage_df.columns == columns
    assert count_doc_ids(stage_df) == Counter(
        doc_id for doc_id, _ in make_edge_case_rows()
    ) - Counter(dropped)
