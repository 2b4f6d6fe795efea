"""Helpers for writing small input tables, reading output tables and comparing results with SQL."""

import functools
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from modelyard.sources import schemas

SCHEMAS = {
    "census_records": schemas.CENSUS_RECORDS,
    "documents": "doc_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
    "epoch_outputs": schemas.EPOCH_OUTPUTS,
    "image_annotations": schemas.IMAGE_ANNOTATIONS,
    "image_files": schemas.IMAGE_FILES,
    "loan_applications": schemas.LOAN_APPLICATIONS,
    "outlet_sales": schemas.OUTLET_SALES,
    "passengers": schemas.PASSENGERS,
    "posts": schemas.POSTS,
    "purchases": schemas.PURCHASES,
    "reviews": schemas.REVIEWS,
    "word_lists": schemas.WORD_LISTS,
    "word_vectors": schemas.WORD_VECTORS,
}


def write_tables(folder, **tables):
    """Write lists of dicts as named Parquet tables, filling missing columns with null."""
    Path(folder).mkdir(exist_ok=True)
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        pq.write_table(pa.Table.from_pylist(rows, schema), f"{folder}/{name}.parquet")
    return str(folder)


def make_word_list_rows(**word_lists):
    return [
        {"list_name": name, "line_no": line_no, "line": line}
        for name, lines in word_lists.items()
        for line_no, line in enumerate(lines)
    ]


def read_csv_folder(folder):
    return pd.concat(
        pd.read_csv(part_file) for part_file in sorted(Path(folder).glob("*.csv"))
    )


def write_train_and_test(table_path, folder, target):
    """Write competition-style train and test CSVs, omitting row IDs and the test set's target."""
    table = pd.read_parquet(table_path, dtype_backend="pyarrow")
    table = table.drop(columns="row_id", errors="ignore")
    is_labelled = table[target].notna()
    table[is_labelled].rename(columns=str.title).to_csv(
        folder / "train.csv", index=False
    )
    test_df = table[~is_labelled].drop(columns=target)
    test_df.rename(columns=str.title).to_csv(folder / "test.csv", index=False)
    return str(folder)


@functools.cache
def run_sql(folder, sql):
    with duckdb.connect() as connection:
        for table_path in Path(folder).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables match, ignoring row order and floating-point rounding."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    left, right = (table.sort_by(sort_keys).to_pandas() for table in (actual, expected))
    pd.testing.assert_frame_equal(left, right, rtol=1e-9, atol=2e-9)


def assert_matches_sql(result_df, folder, sql):
    assert_same_rows(result_df.toArrow(), run_sql(folder, sql))


def rmse(errors):
    return float((errors**2).mean() ** 0.5)


def auc(labels, scores):
    positives = labels.sum()
    u_statistic = scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2
    return u_statistic / (positives * (len(labels) - positives))
