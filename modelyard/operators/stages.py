"""Fitted preprocessing stages for MLlib, so one ``PipelineModel`` maps raw rows to predictions.

A stage stores its fitted state in a few settings, plus a table for state that grows with the data.
Both are saved and loaded with the pipeline. Each row is transformed independently, so the result
is the same for single-row, batch and streaming input.
"""

import json

from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.draws import SEED, uniform
from modelyard.operators.joins import join_lookup, estimate_size_bytes
from modelyard.storage import ensure_checkpoint_dir

TARGET_ENCODING_FOLDS = 5
# Weight of the global mean, in rows, when smoothing a level's mean. Stabilises rare levels.
PRIOR_WEIGHT = 1.0
# Inline up to this many levels in the query plan, and use a join above that. Results are identical.
INLINE_LEVELS = 256


class Stage(Model, MLReadable, MLWritable):
    """Base class for fitted stages with JSON-serialisable ``settings`` and an optional ``table``."""

    def __init__(self, table: DataFrame | None = None, **settings: object):
        super().__init__()
        self.table, self.settings = table, settings

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StageReader(cls)


class _StageWriter(MLWriter):
    def __init__(self, stage: Stage):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        metadata = {
            "settings": self.stage.settings,
            "has_table": self.stage.table is not None,
        }
        DefaultParamsWriter.saveMetadata(self.stage, path, self.sparkSession, metadata)
        if metadata["has_table"]:
            self.stage.table.write.parquet(f"{path}/table")


class _StageReader(MLReader):
    def __init__(self, kind: type[Stage]):
        super().__init__()
        self.kind = kind

    def load(self, path: str) -> Stage:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        table = (
            self.sparkSession.read.parquet(f"{path}/table")
            if metadata["has_table"]
            else None
        )
        return self.kind(table, **metadata["settings"])


class GroupFigures(Stage):
    """Joins the per-group aggregates computed at fit time onto each row."""

    def _transform(self, rows: DataFrame) -> DataFrame:
        keys, fills, defaults = (
            self.settings[name] for name in ("keys", "fills", "defaults")
        )
        aliases = {
            name: f"_fitted_{name}" for name in self.table.columns if name not in keys
        }
        lookup_df = self.table.withColumnsRenamed(aliases)
        output_cols = {
            name: F.coalesce(
                *[name] * (name in fills), alias, F.lit(defaults.get(name))
            )
            for name, alias in aliases.items()
        }
        joined_df = join_lookup(
            rows, lookup_df, keys, lookup_bytes=self.settings["table_bytes"]
        )
        return joined_df.withColumns(output_cols).drop(*aliases.values())


def fit_group_figures(
    rows: DataFrame,
    keys: list[str],
    aggregations: dict[str, Column],
    fills: tuple[str, ...] = (),
    defaults: dict[str, float | None] | None = None,
) -> GroupFigures:
    """Compute ``aggregations`` per group, treating a null key as a separate group.

    An aggregate listed in ``fills`` only imputes nulls in the column of the same name. Unseen
    groups and null aggregates fall back to the value in ``defaults``, or null if there is none.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    agg_exprs = [expr.alias(name) for name, expr in aggregations.items()]
    table = rows.groupBy(*keys).agg(*agg_exprs).checkpoint()
    return GroupFigures(
        table,
        keys=keys,
        fills=fills,
        defaults=defaults or {},
        table_bytes=estimate_size_bytes(table),
    )


class TreeEncoder(Stage):
    """Adds a ``features`` vector for tree models: target-encoded categories, then numeric columns.

    Each level is encoded as its mean label, so a single threshold can find the optimal subset split
    at any cardinality (Breiman et al., 1984). Null is a separate level, unseen levels get the
    global mean, and numeric nulls are imputed with the training mean.
    """

    def _transform(self, rows: DataFrame) -> DataFrame:
        return self(rows)

    def __call__(self, rows: DataFrame, learning: Column | bool = False) -> DataFrame:
        """Encode rows, using out-of-fold encodings for the training rows flagged by ``learning``.

        Including a row's own label in its encoding would leak the target through rare levels.
        """
        settings = self.settings
        encoded_df = rows
        feature_cols = []
        fold = F.lit(TARGET_ENCODING_FOLDS)
        if learning is not False:
            fold = F.when(
                F.lit(learning), _assign_encoding_fold(settings["key"])
            ).otherwise(fold)
        for col_index, name in enumerate(settings["categories"]):
            if self.table is None:
                map_json = F.lit(json.dumps(settings["inline"][col_index]))
                codes = F.from_json(map_json, "map<string, array<double>>")[
                    _level(col_index, name)
                ]
            else:
                codes = F.col(f"_codes_{col_index}")
                encoded_df = join_lookup(
                    encoded_df.withColumn("_level", _level(col_index, name)),
                    self.table.toDF("_level", f"_codes_{col_index}"),
                    ["_level"],
                    lookup_bytes=settings["table_bytes"],
                )
            feature_cols.append(
                F.coalesce(F.get(codes, fold), F.lit(settings["mean_label"]))
            )
        feature_cols += [
            F.coalesce(name, F.lit(mean)) for name, mean in settings["means"].items()
        ]

        vector = array_to_vector(F.array(*feature_cols).cast("array<double>"))
        passthrough_cols = [
            F.col(f"`{name}`") for name in rows.columns if name != "features"
        ]
        metadata = {"ml_attr": {"num_attrs": len(feature_cols)}}
        return encoded_df.select(
            *passthrough_cols, vector.alias("features", metadata=metadata)
        )


def _level(col_index: int, name: str) -> Column:
    """Build the lookup key ``<col_index>=<value>``, or just the index for a null value."""
    return F.concat_ws("=", F.lit(str(col_index)), F.col(name).cast("string"))


def _assign_encoding_fold(key: str) -> Column:
    return (uniform(SEED, "level codes", key) * TARGET_ENCODING_FOLDS).cast("int")


def fit_tree_encoder(
    train_df: DataFrame, key: str, categories: list[str], numeric_cols: list[str]
) -> TreeEncoder:
    """Compute the mean ``label`` of each category level and the mean of each numeric column."""
    ensure_checkpoint_dir(train_df.sparkSession)
    averages = train_df.agg(*map(F.avg, ["label", *numeric_cols])).first()
    mean_label, *means = (float(average or 0) for average in averages)
    means = dict(zip(numeric_cols, means))
    settings = {
        "key": key,
        "categories": categories,
        "means": means,
        "mean_label": mean_label,
    }

    levels = F.array(*[_level(*column) for column in enumerate(categories)]).cast(
        "array<string>"
    )
    # The last mask excludes a nonexistent fold, so its encoding uses all rows.
    out_of_fold_masks = [
        F.col("fold") != fold for fold in range(TARGET_ENCODING_FOLDS + 1)
    ]
    codes = [
        (F.sum(F.when(mask, F.col("label")).otherwise(0)) + PRIOR_WEIGHT * mean_label)
        / (F.count_if(mask) + PRIOR_WEIGHT)
        for mask in out_of_fold_masks
    ]
    table = (
        train_df.select(
            F.explode(levels).alias("level"),
            _assign_encoding_fold(key).alias("fold"),
            "label",
        )
        .groupBy("level")
        .agg(F.array(*codes).alias("codes"))
    )
    level_rows = table.take(INLINE_LEVELS + 1)
    if len(level_rows) > INLINE_LEVELS:
        table = table.checkpoint()
        return TreeEncoder(table, table_bytes=estimate_size_bytes(table), **settings)
    inline_maps = [{} for _ in categories]
    for level, level_codes in sorted(level_rows):
        inline_maps[int(level.partition("=")[0])][level] = level_codes
    return TreeEncoder(inline=inline_maps, **settings)
