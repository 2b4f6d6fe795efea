"""Apply user-defined aggregations, transforms and scorers to groups of any size.

The functions receive Arrow data, which distinguishes null from NaN and preserves the precision of
large integers. Null is treated as a distinct grouping key value.
"""

import functools
import itertools
import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import Any, NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from modelyard.operators.joins import join_lookup


def _serialize_group_key(keys: list[Column]) -> Column:
    """Serialize a group key to JSON so it compares consistently for any type, including nulls."""
    return F.to_json(F.array(*[key.cast("string") for key in keys]))


class GroupAggregator(NamedTuple):
    """A three-phase aggregation that never requires an entire group in one task.

    ``partial`` builds a state from a chunk of a group. It receives a frequency table: distinct
    value combinations with their row counts in ``count``. ``merge`` combines two states in any
    order, and ``finish`` converts the final state to one value per field of ``schema``.
    """

    partial: Callable[[pa.RecordBatch], Any]
    merge: Callable[[Any, Any], Any]
    finish: Callable[[Any], tuple]
    schema: str


def aggregate_groups(
    df: DataFrame, keys: list[str], columns: list[str], aggregator: GroupAggregator
) -> DataFrame:
    """Apply a user-defined aggregation to the ``columns`` of each group, regardless of its size.

    Spark counts identical rows and distributes a group's distinct values across all tasks. Each
    task merges its partial states locally, so a group's final merge gets at most one per task.
    """
    key = F.struct(*keys).alias("key")
    state_schema = df.select(key).schema.add("group", "string").add("state", "binary")
    output_schema = StructType(
        [*df.select(*keys).schema, *StructType.fromDDL(aggregator.schema)]
    )
    state_pa_schema = to_arrow_schema(state_schema)
    output_pa_schema = to_arrow_schema(output_schema)

    def merge_adjacent_states(states: Iterable[tuple]) -> Iterator[tuple]:
        for _, run in itertools.groupby(states, key=lambda entry: entry[1]):
            key_row, group, first = next(run)
            yield key_row, group, functools.reduce(
                aggregator.merge, (s for *_, s in run), first
            )

    def compute_partial_states(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            counts = batch.select([*columns, "count"])
            runs = pc.run_end_encode(batch["_group"])
            bounds = [0, *runs.run_ends.tolist()]
            groups = zip(batch["_key"].take(bounds[:-1]).tolist(), runs.values.tolist())
            for group, (start, end) in zip(groups, itertools.pairwise(bounds)):
                yield *group, aggregator.partial(counts[start:end])

    def aggregate_partial(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        merged = merge_adjacent_states(compute_partial_states(batches))
        serialized = ((*group, pickle.dumps(state)) for *group, state in merged)
        for chunk in itertools.batched(serialized, 1024):
            yield pa.record_batch(list(zip(*chunk)), schema=state_pa_schema)

    def aggregate_final(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        serialized = (row.values() for batch in batches for row in batch.to_pylist())
        merged = merge_adjacent_states(
            (*group, pickle.loads(state)) for *group, state in serialized
        )
        results = (
            (*key_row.values(), *aggregator.finish(state))
            for key_row, _, state in merged
        )
        for chunk in itertools.batched(results, 1024):
            yield pa.record_batch(list(zip(*chunk)), schema=output_pa_schema)

    return (
        df.groupBy(*keys, *columns)
        .count()
        .select(F.struct(*keys).alias("_key"), *columns, "count")
        .withColumn(
            "_group", _serialize_group_key([F.col("_key")[name] for name in keys])
        )
        .sortWithinPartitions("_group")
        .mapInArrow(aggregate_partial, state_schema)
        .repartition("group")
        .sortWithinPartitions("group")
        .mapInArrow(aggregate_final, output_schema)
    )


def transform_groups(
    df: DataFrame,
    keys: list[str],
    func: Callable[..., pa.Table],
    schema: str,
    group_stats: DataFrame | None = None,
    max_group_rows: int = 2_000_000,
) -> DataFrame:
    """Apply a user-defined function that returns one row of ``schema`` per row of a group.

    ``group_stats`` holds the keys and any group-level statistics the function needs, from
    ``groupBy().agg()`` or ``aggregate_groups``. Groups of any size then stay distributed:
    ``func(chunk, stats)`` receives a chunk of one group and its statistics as a dictionary.

    Without ``group_stats``, ``func(group)`` receives each entire group in no particular order. It
    must then fit in one task; a group over ``max_group_rows`` raises before any group is shuffled.
    """
    pa_schema = to_arrow_schema(StructType.fromDDL(schema))
    columns = df.columns

    def apply_and_validate(chunk: pa.Table, *stats: dict) -> pa.Table:
        result = pa.table(func(chunk, *stats))
        if len(result) != len(chunk):
            key = chunk.select(keys).slice(0, 1).to_pylist()[0]
            raise ValueError(
                f"The function returned {len(result)} rows for {len(chunk)} of {key}."
            )
        return result.select(pa_schema.names).cast(pa_schema)

    if group_stats is None:
        max_count = (
            df.groupBy(F.struct(*keys)).count().agg(F.max("count")).first()[0] or 0
        )
        if max_count > max_group_rows:
            raise ValueError(
                f"A group has {max_count:,} rows; pass its figures to work in parts."
            )
        return df.groupBy(*keys).applyInArrow(
            lambda group: apply_and_validate(group), schema
        )

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds = [0, *pc.run_end_encode(batch["_group"]).run_ends.tolist()]
            table, stats = pa.table(batch.select(columns)), batch["_figures"].take(
                bounds[:-1]
            )
            chunks = (table[start:end] for start, end in itertools.pairwise(bounds))
            results = pa.concat_tables(
                map(apply_and_validate, chunks, stats.to_pylist())
            )
            yield from results.combine_chunks().to_batches()

    lookup = group_stats.select(
        *keys, F.struct(*group_stats.drop(*keys).columns).alias("_figures")
    )
    return (
        join_lookup(df, lookup, keys)
        .withColumn("_group", _serialize_group_key([F.col(name) for name in keys]))
        .sortWithinPartitions("_group")
        .mapInArrow(transform_partition, schema)
    )


def score_groups(
    predictions: DataFrame, keys: list[str], scorer: Callable[[pa.Table], float]
) -> DataFrame:
    """Compute a ``score`` for each group of classifier predictions with a user-defined scorer.

    The scorer receives the group's confusion matrix as a table of observed ``label`` and
    ``prediction`` pairs with their ``count``, so its input stays small regardless of row count.
    """
    aggregator = GroupAggregator(
        lambda batch: pa.table(batch),
        lambda left, right: pa.concat_tables([left, right]),
        lambda confusion_matrix: (float(scorer(confusion_matrix)),),
        "score double",
    )
    return aggregate_groups(predictions, keys, ["label", "prediction"], aggregator)
