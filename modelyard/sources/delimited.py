"""Read CSV and TSV files with an explicit or inferred schema."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from modelyard.sources.quoted_records import read_quoted_records
from modelyard.storage import ensure_checkpoint_dir, new_run_path

# Tokens that represent a missing value in source files.
MISSING_TOKENS = ("", " ", "?", "NA")
# Reviews can span lines, and "?" or "NA" is valid review text, so only empty fields are null.
TSV_OPTIONS = {"separator": "\t", "missing": [""], "multi_line": True}

INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def read_fields(
    spark: SparkSession,
    path: str,
    missing: Collection[str],
    separator: str,
    line_end: str | None,
    multi_line: bool,
) -> tuple[list[str], DataFrame]:
    """Return the header and string columns ``_0``, ``_1``, ... with missing tokens set to null."""
    options = {
        "sep": separator,
        "lineSep": line_end,
        "escape": '"',
        "multiLine": multi_line,
    }
    header = [name or "" for name in spark.read.csv(path, **options).first() or []]
    if not header:
        raise ValueError(f"{path} has no header.")
    if multi_line:
        raw_df = read_quoted_records(spark, path, separator, header)
    else:
        # Read fields as strings because the CSV reader supports only one nullValue.
        string_schema = StructType([StructField(name, StringType()) for name in header])
        raw_df = spark.read.csv(
            path, string_schema, header=True, enforceSchema=False, **options
        )
    raw_df = raw_df.toDF(*[f"_{i}" for i in range(len(header))])
    cleaned = {
        name: F.when(~F.col(name).isin(*missing), F.col(name))
        for name in raw_df.columns
    }
    return header, raw_df.withColumns(cleaned)


def infer_types(header: list[str], raw_df: DataFrame) -> DataFrame:
    """Cast the output of ``read_fields`` to types inferred in a single pass over all values.

    A column is ``bigint`` if every value is an optionally signed integer that fits in 64 bits,
    otherwise ``double`` if every value is a decimal number. Other columns, including all-null
    ones, are ``string``. Empty and duplicate column names are suffixed with their position.
    """

    def get_type_rank(col: Column) -> Column:
        is_integer = col.rlike(INTEGER_PATTERN) & col.try_cast("bigint").isNotNull()
        return (
            F.when(is_integer, 0)
            .when(col.rlike(DECIMAL_PATTERN), 1)
            .when(col.isNotNull(), 2)
        )

    ranks = raw_df.agg(
        *[F.max(get_type_rank(F.col(name))) for name in raw_df.columns]
    ).first()
    columns, used_names = [], {""}
    for position, (name, field, rank) in enumerate(
        zip(header, raw_df.columns, ranks), start=1
    ):
        while name.lower() in used_names:
            name = f"{name}_{position}"
        used_names.add(name.lower())
        dtype = {0: "bigint", 1: "double"}.get(rank, "string")
        columns.append(F.col(field).cast(dtype).alias(name))
    return raw_df.select(*columns)


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    optional_columns: Collection[str] = (),
    missing: Collection[str] = MISSING_TOKENS,
    separator: str = ",",
    line_end: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read delimited files with a header, applying ``schema`` or inferring one if it is omitted.

    Header matching ignores case, order and underscores, so ``PassengerId`` maps to
    ``passenger_id``. A missing column raises an error unless it is in ``optional_columns``.
    Missing tokens and values that cannot be cast become null.

    Large files are split across tasks, and line endings are detected automatically. With
    ``multi_line``, quoted fields may span lines, at the cost of copying the files to the
    checkpoint directory.
    """
    header, raw_df = read_fields(spark, path, missing, separator, line_end, multi_line)
    if schema is None:
        return infer_types(header, raw_df)
    source_columns = {
        name.lower().replace("_", ""): raw_df[i] for i, name in enumerate(header)
    }

    columns, missing_columns = [], []
    for field in StructType.fromDDL(schema):
        source_col = source_columns.get(field.name.replace("_", ""))
        if source_col is not None:
            columns.append(source_col.try_cast(field.dataType).alias(field.name))
        elif field.name in optional_columns:
            columns.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            missing_columns.append(field.name)
    if missing_columns:
        raise ValueError(
            f"{path} lacks the required column(s): {', '.join(missing_columns)}"
        )
    return raw_df.select(*columns)


def load_delimited(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    separator: str = ",",
) -> DataFrame:
    """Load a delimited file or directory with an inferred schema and profile its columns.

    Quoted fields may span lines. Empty strings, a single space, "?" and "NA" are read as null.
    Writes the typed records to a new ``table``. Returns one row per column with its 1-based
    ``position``, ``inferred_type``, row and null counts, and either the ``mean`` (numeric columns)
    or total ``characters`` (string columns).
    """
    output_dir = output_dir or new_run_path(spark, "load_delimited")
    typed_df = read_delimited(spark, data_dir, separator=separator, multi_line=True)
    typed_df.write.parquet(f"{output_dir}/table")
    saved_df = spark.read.schema(typed_df.schema).parquet(f"{output_dir}/table")

    profiles = []
    for position, (name, dtype) in enumerate(saved_df.dtypes, start=1):
        col = F.col(f"`{name.replace('`', '``')}`")
        is_string = dtype == "string"
        stats = {
            "column_name": F.lit(name),
            "position": F.lit(position),
            "inferred_type": F.lit(dtype),
            "row_count": F.count("*"),
            "missing_count": F.count("*") - F.count(col),
            "mean": F.lit(None).cast("double") if is_string else F.avg(col),
            "characters": (
                F.zeroifnull(F.sum(F.length(col))) if is_string else F.lit(None)
            ),
        }
        stats["characters"] = stats["characters"].cast("bigint")
        profiles.append(
            F.struct(*[expr.alias(stat_name) for stat_name, expr in stats.items()])
        )
    return saved_df.agg(F.array(*profiles).alias("columns")).select(F.inline("columns"))


def read_train_and_test(
    spark: SparkSession,
    data_dir: str,
    schema: str,
    target: str | None = None,
    line_end: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Union ``train.csv`` and ``test.csv``, recording each row's source in ``split``.

    The ``target`` column is optional in the test file. If the schema has a ``row_id`` that the
    files do not supply, ids are generated. Raises an error if only some rows have one.
    """
    optional = ["row_id", "split"]
    options = {"line_end": line_end, "multi_line": multi_line}
    train_df = read_delimited(
        spark, f"{data_dir}/train.csv", schema, optional, **options
    )
    test_df = read_delimited(
        spark, f"{data_dir}/test.csv", schema, [*optional, target], **options
    )
    combined_df = train_df.withColumn("split", F.lit("train")).unionByName(
        test_df.withColumn("split", F.lit("test"))
    )
    if "row_id" not in combined_df.columns:
        return combined_df
    n_rows, n_ids = combined_df.agg(F.count("*"), F.count("row_id")).first()
    if n_ids == n_rows:
        return combined_df
    if n_ids:
        raise ValueError(
            f"{n_rows - n_ids} of the {n_rows} lines in {data_dir} lack their row_id."
        )
    ensure_checkpoint_dir(spark)
    # Checkpoint to keep ids stable; a retried task could otherwise assign different ones.
    return combined_df.withColumn(
        "row_id", F.monotonically_increasing_id()
    ).checkpoint()
