"""Repair conversations with minimum-cost edits so that their roles form a valid sequence.

A valid conversation is empty, or has an optional system turn followed by user/assistant pairs. A
node in the edit lattice is the number of rows consumed and the last role emitted. Bidirectional
Dijkstra searches the lattice until all minimum-cost meeting nodes are found. The audit string has
one opcode per edit: D (delete), I (insert), K (keep) or R (reassign role).

Repairs run on segments of bounded size, and nearly every conversation fits in one. For longer
conversations, each segment's repair cost is first computed for every pair of start and end states.
That small cost table then determines the states at the segment boundaries.
"""

import hashlib
import heapq
import math
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from modelyard.llm.texts import WHITESPACE, iter_text_slices
from modelyard.operators.joins import join_lookup
from modelyard.operators.ranking import add_running_totals
from modelyard.storage import ensure_checkpoint_dir, new_run_path

DELETE_COST = 4
INSERT_COST = 3
REROLE_COST = 3
TRUNCATION_COST = 3

# A state is the initial of the last emitted role, or empty at the start of a conversation.
EXPECTED_NEXT_ROLE = {"": "user", "s": "user", "u": "assistant", "a": "user"}
VALID_TRANSITIONS = {("s", "u"), ("u", "a"), ("a", "u")}
VALID_START_TRANSITIONS = {("", "s"), ("", "u")}
FINAL_STATES = ("", "a")
INSERT_EDITS = [
    (state, "I", INSERT_COST, role[0]) for state, role in EXPECTED_NEXT_ROLE.items()
]

COUNT_COLUMNS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
COUNTS_SCHEMA = ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
SORT_COLUMNS = ["turn", "role", "text"]
SEGMENT_KEYS = ["conv_id", "segment"]
# Per-row overhead added to the text size. This also caps the number of rows in a segment.
ROW_BYTES = 1024

# The row properties used by the edit search: the role initial and the defect type, if any.
RowSignature = tuple[str, str | None]


def list_candidate_edits(
    role_initial: str, defect: str | None
) -> list[tuple[str, str, int, str]]:
    """List the edits allowed for a row as (source state, opcode, cost, target state)."""
    edits = [(state, "D", DELETE_COST, state) for state in EXPECTED_NEXT_ROLE]
    if defect not in ("blank", "duplicate"):
        penalty = TRUNCATION_COST if defect else 0
        for state, role in EXPECTED_NEXT_ROLE.items():
            edits.append((state, "R", REROLE_COST + penalty, role[0]))
            if (state, role_initial) in VALID_TRANSITIONS or (
                state,
                role_initial,
            ) in VALID_START_TRANSITIONS:
                edits.append((state, "K", penalty, role_initial))
    return edits


def find_min_cost_edits(
    shapes: tuple[RowSignature, ...], start: str = "", end: str | None = None
) -> tuple[int, str] | None:
    """Return the cost and audit string of the minimum-cost path through the rows from ``start``.

    Ties go to the lexicographically smallest audit string. The path must be in state ``end``
    immediately after the last row; returns None if no such path exists. If ``end`` is None, the
    path must complete the conversation.
    """
    n_rows = len(shapes)
    edits_by_signature = {
        signature: list_candidate_edits(*signature) for signature in set(shapes)
    }

    def iter_edges(direction: int, position: int, state: str) -> Iterator[tuple]:
        row_index = position if direction > 0 else position - 1
        moves = (
            [(direction, edits_by_signature[shapes[row_index]])]
            if 0 <= row_index < n_rows
            else []
        )
        moves += [(0, INSERT_EDITS)] if position < n_rows or end is None else []
        for offset, edits in moves:
            for source, opcode, cost, target in edits:
                if state == (source if direction > 0 else target):
                    yield (
                        position + offset,
                        target if direction > 0 else source,
                    ), opcode, cost

    # Labels hold the best (cost, audit) from the start (direction 1) or to the end (-1). The heaps
    # break ties by position, so all zero-cost edges into a node are relaxed before it is expanded.
    goal_states = FINAL_STATES if end is None else (end,)
    labels = {
        1: {(0, start): (0, "")},
        -1: {(n_rows, state): (0, "") for state in goal_states},
    }
    heaps = {1: [(0, 0, start)], -1: [(0, -n_rows, state) for state in goal_states]}
    min_cost = math.inf
    while heaps[1] and heaps[-1] and heaps[1][0][0] + heaps[-1][0][0] <= min_cost:
        direction = 1 if len(labels[1]) <= len(labels[-1]) else -1
        current_labels = labels[direction]
        opposite_labels = labels[-direction]
        path_cost, signed_position, state = heapq.heappop(heaps[direction])
        node_cost, audit = current_labels[abs(signed_position), state]
        if path_cost > node_cost:
            continue
        for node, opcode, cost in iter_edges(direction, abs(signed_position), state):
            label = path_cost + cost, (
                audit + opcode if direction > 0 else opcode + audit
            )
            old_label = current_labels.get(node, (math.inf, ""))
            current_labels[node] = min(label, old_label)
            if label[0] < old_label[0]:
                heapq.heappush(
                    heaps[direction], (label[0], direction * node[0], node[1])
                )
            if node in opposite_labels:
                min_cost = min(min_cost, label[0] + opposite_labels[node][0])

    meeting_labels = (
        (labels[1][node], labels[-1][node]) for node in labels[1].keys() & labels[-1]
    )
    return min(
        ((head[0] + tail[0], head[1] + tail[1]) for head, tail in meeting_labels),
        default=None,
    )


def classify_rows(rows: list[dict]) -> tuple[RowSignature, ...]:
    """Return the role initial and first matching defect for each row in a segment."""
    signatures = []
    seen = set()
    whitespace = WHITESPACE.decode()
    for row in rows:
        dedup_key = (row["role"], row["text"])
        last_char = (row["text"] or "").rstrip(whitespace)[-1:]
        if not last_char:
            defect = "blank"
        elif dedup_key in seen or row.get("said_earlier"):
            defect = "duplicate"
        else:
            defect = None if last_char in ".!?" else "truncated"
        seen.add(dedup_key)
        signatures.append(((row["role"] or "")[:1], defect))
    return tuple(signatures)


def apply_edits(rows: list[dict], audit: str, state: str) -> list[tuple[str, str]]:
    """Apply the edits in ``audit`` and return the resulting turns as (role, text) pairs."""
    turns, row_iter = [], iter(rows)
    for opcode in audit:
        row = {"text": ""} if opcode == "I" else next(row_iter)
        if opcode != "D":
            turns.append(
                (
                    row["role"] if opcode == "K" else EXPECTED_NEXT_ROLE[state],
                    row["text"],
                )
            )
            state = turns[-1][0][0]
    return turns


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], keys: list[str], text_column: str
) -> Iterator[tuple[tuple, Iterator[dict]]]:
    """Group rows from batches sorted by ``keys``, reading in slices sized by ``text_column``."""
    slices = (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch[text_column])
    )
    return groupby(
        (row for batch_slice in slices for row in batch_slice.to_pylist()),
        itemgetter(*keys),
    )


def to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema, batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Convert rows to Arrow record batches of up to ``batch_size`` rows."""
    for batch_rows in batched(rows, batch_size):
        yield pa.record_batch(list(zip(*batch_rows)), schema=schema)


def build_keyed_schema(df: DataFrame, fields_ddl: str) -> StructType:
    """Build a schema of ``conv_id``, typed as in ``df``, followed by ``fields_ddl``."""
    return StructType([*df.select("conv_id").schema, *StructType.fromDDL(fields_ddl)])


def split_into_segments(turns: DataFrame, segment_bytes: int) -> DataFrame:
    """Assign each row of a long conversation to a ``segment`` by cumulative byte ``weight``.

    Also adds the context needed to repair segments independently: the ``start`` and ``end`` states,
    the turn and role initial of the row ``before`` the segment, and a ``said_earlier`` flag on rows
    that duplicate a row in an earlier segment.
    """
    turns_with_id = turns.withColumn(
        "copy", F.monotonically_increasing_id()
    ).checkpoint()
    segmented_turns = add_running_totals(
        turns_with_id, ["conv_id"], [*SORT_COLUMNS, "copy"], {"bytes": F.col("weight")}
    ).select(
        "conv_id",
        *SORT_COLUMNS,
        "copy",
        F.sha2("text", 256).alias("digest"),
        F.expr(f"(bytes_so_far - 1) div {segment_bytes}").alias("segment"),
        F.expr(f"(bytes_total - 1) div {segment_bytes}").alias("last_segment"),
    )
    dedup_keys = ["conv_id", "role", "digest"]
    first_segments = segmented_turns.groupBy(*dedup_keys).agg(
        F.min("segment").alias("first_segment")
    )
    flagged_turns = (
        join_lookup(segmented_turns, first_segments, dedup_keys)
        .withColumn("said_earlier", F.col("segment") > F.col("first_segment"))
        .checkpoint()
    )

    boundary_row_type = "struct<turn: bigint, initial: string>"
    paths_type = "array<struct<start: string, end: string, cost: bigint>>"
    cost_schema = build_keyed_schema(
        turns, f"segment bigint, ways {paths_type}, last_row {boundary_row_type}"
    )
    boundary_schema = build_keyed_schema(
        turns, f"segment bigint, start string, end string, before {boundary_row_type}"
    )
    cost_arrow_schema = to_arrow_schema(cost_schema)
    boundary_arrow_schema = to_arrow_schema(boundary_schema)

    def compute_path_costs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for key, (*rows,) in iter_sorted_groups(batches, SEGMENT_KEYS, "text"):
            signatures, end_states = classify_rows(rows), (
                [None] if key[1] == rows[0]["last_segment"] else EXPECTED_NEXT_ROLE
            )
            repairs = {
                (a, b): find_min_cost_edits(signatures, a, b)
                for a in EXPECTED_NEXT_ROLE
                for b in end_states
            }
            # Sort paths by audit string, so their order alone is enough to break cost ties.
            feasible_paths = sorted(
                filter(repairs.get, repairs), key=lambda path: repairs[path][1]
            )
            costs = [(*path, repairs[path][0]) for path in feasible_paths]
            yield *key, costs, (rows[-1]["turn"], signatures[-1][0])

    def select_boundary_states(table: pa.Table) -> pa.Table:
        table = table.sort_by("segment")
        suffix_costs = [{None: 0}]
        for paths in reversed(table["ways"]):
            next_costs, costs = suffix_costs[-1], dict.fromkeys(
                EXPECTED_NEXT_ROLE, math.inf
            )
            for start, end, cost in (path.values() for path in paths.as_py()):
                costs[start] = min(costs[start], cost + next_costs[end])
            suffix_costs.append(costs)
        states = [""]
        for paths, next_costs in zip(table["ways"], suffix_costs[-2::-1]):
            candidates = [path for path in paths.as_py() if path["start"] == states[-1]]
            states.append(
                min(
                    candidates, key=lambda path: path["cost"] + next_costs[path["end"]]
                )["end"]
            )
        previous_rows = [None, *table["last_row"].to_pylist()[:-1]]
        columns = [
            table["conv_id"],
            table["segment"],
            states[:-1],
            states[1:],
            previous_rows,
        ]
        return pa.table(columns, schema=boundary_arrow_schema)

    boundaries = (
        flagged_turns.repartition(*SEGMENT_KEYS)
        .sortWithinPartitions(*SEGMENT_KEYS, *SORT_COLUMNS)
        .mapInArrow(
            lambda batches: to_record_batches(
                compute_path_costs(batches), cost_arrow_schema, 256
            ),
            cost_schema,
        )
        .groupBy("conv_id")
        .applyInArrow(select_boundary_states, boundary_schema)
    )
    return join_lookup(flagged_turns, boundaries, SEGMENT_KEYS).select(
        *SEGMENT_KEYS, *SORT_COLUMNS, "said_earlier", "start", "end", "before"
    )


def repair_conversations(turns: DataFrame, segment_bytes: int = 2**21) -> DataFrame:
    """Repair conversations given as (``conv_id``, ``turn``, ``role``, ``text``) rows.

    Each row is classified by its first matching defect: ``blank`` if it is only whitespace,
    ``duplicate`` if its role and text appeared earlier, ``truncated`` if it does not end in ".",
    "!" or "?". Blank and duplicate rows must be deleted. Deleting a row costs 4, changing a role or
    inserting an empty turn costs 3, and retaining a truncated row adds 3. Ties go to the
    lexicographically smallest ``audit``.

    Returns one row per ``segment`` of about ``segment_bytes``, with ``whole`` indicating whether it
    covers the entire conversation. Each row has the repaired ``turns``, the ``audit`` and ``cost``,
    and counts of each defect, missing turn numbers (``gaps``) and ``illegal`` role transitions.
    Concatenating the segments in order gives the same repair regardless of segment size.

    Rows are ordered by turn, role and text, with nulls first. Null ids form one conversation, null
    text is blank, and a null or unknown role must be changed or deleted. Repeated rows count as
    duplicates. Texts and conversations may have any length. Other columns are ignored, and empty
    input produces empty output.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    row_size = F.zeroifnull(F.octet_length("text")).cast("long") + ROW_BYTES
    typed_turns = turns.select("conv_id", F.col("turn").cast("long"), "role", "text")
    long_conversations = (
        typed_turns.groupBy("conv_id")
        .agg((F.sum(row_size) > segment_bytes).alias("is_long"))
        .where(F.col("is_long"))
        .checkpoint()
    )
    segments = typed_turns.withColumn("segment", F.lit(0).cast("long"))
    if not long_conversations.isEmpty():
        flagged_turns = join_lookup(
            segments, long_conversations, ["conv_id"], stored=True
        )
        turns_to_split = flagged_turns.where("is_long").select(
            "conv_id", *SORT_COLUMNS, row_size.alias("weight")
        )
        segments = (
            flagged_turns.where(F.isnull("is_long"))
            .drop("is_long")
            .unionByName(
                split_into_segments(turns_to_split, segment_bytes),
                allowMissingColumns=True,
            )
        )

    schema = build_keyed_schema(
        typed_turns,
        f"""segment bigint, whole boolean, {COUNTS_SCHEMA}, audit string,
        turns array<struct<role: string, text: string>>""",
    )
    arrow_schema = to_arrow_schema(schema)

    def repair_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        # Cache the search, since most conversations share a few signature sequences.
        cached_search = lru_cache(maxsize=1024)(find_min_cost_edits)
        for key, (*rows,) in iter_sorted_groups(batches, SEGMENT_KEYS, "text"):
            start, end, previous_row = (
                rows[0].get(name) for name in ("start", "end", "before")
            )
            signatures = classify_rows(rows)
            cost, audit = cached_search(signatures, start or "", end)

            turn_roles = [tuple(previous_row.values())] if previous_row else []
            turn_roles += [
                (row["turn"], role_initial)
                for row, (role_initial, _) in zip(rows, signatures)
            ]
            turn_numbers = [turn for turn, _ in turn_roles if turn is not None]
            counts = Counter(defect for _, defect in signatures)
            counts["gaps"] = sum(
                max(next_turn - turn - 1, 0)
                for turn, next_turn in pairwise(turn_numbers)
            )
            counts["illegal"] = sum(
                (a[1], b[1]) not in VALID_TRANSITIONS for a, b in pairwise(turn_roles)
            )
            counts["cost"] = cost
            repaired = apply_edits(rows, audit, start or "")
            yield *key, start is None, *(
                counts[name] for name in COUNT_COLUMNS
            ), audit, repaired

    return (
        segments.repartition(*SEGMENT_KEYS)
        .sortWithinPartitions(*SEGMENT_KEYS, *SORT_COLUMNS)
        .mapInArrow(
            lambda batches: to_record_batches(
                repair_segments(batches), arrow_schema, 32
            ),
            schema,
        )
    )


def build_repair_report(segments: DataFrame) -> DataFrame:
    """Aggregate the segments from ``repair_conversations`` into one row per conversation.

    ``repaired_sha256`` is the hash of the repaired "role:text" lines joined by newlines. Hashing is
    sequential, so the segments of a long conversation are streamed in order through one task.
    """
    schema = build_keyed_schema(
        segments, f"{COUNTS_SCHEMA}, audit string, repaired_sha256 string"
    )
    arrow_schema = to_arrow_schema(schema)

    def aggregate_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, conv_segments in iter_sorted_groups(batches, ["conv_id"], "lines"):
            totals, audits, hasher, separator = (
                [0] * len(COUNT_COLUMNS),
                [],
                hashlib.sha256(),
                "",
            )
            for segment in conv_segments:
                totals = [
                    total + segment[name] for total, name in zip(totals, COUNT_COLUMNS)
                ]
                audits.append(segment["audit"])
                if segment["lines"]:
                    hasher.update((separator + segment["lines"]).encode())
                    separator = "\n"
            yield conv_id, *totals, "".join(audits), segment[
                "digest"
            ] or hasher.hexdigest()

    formatted_turns = F.transform(
        "turns", lambda turn: F.concat_ws(":", turn["role"], turn["text"])
    )
    lines = F.array_join(formatted_turns, "\n")
    is_whole = F.col("whole")
    return (
        segments.select(
            *SEGMENT_KEYS,
            *COUNT_COLUMNS,
            "audit",
            F.when(is_whole, F.sha2(lines, 256)).alias("digest"),
            F.when(~is_whole, lines).alias("lines"),
        )
        .repartition("conv_id")
        .sortWithinPartitions(*SEGMENT_KEYS)
        .mapInArrow(
            lambda batches: to_record_batches(
                aggregate_segments(batches), arrow_schema, 4096
            ),
            schema,
        )
    )


def conversation_repairs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the repaired turns to ``output_dir/segments`` and return a per-conversation report."""
    output_dir = output_dir or new_run_path(spark, "conversation_repairs")
    turns = spark.read.parquet(f"{data_dir}/conversations.parquet")
    repair_conversations(turns).write.parquet(f"{output_dir}/segments")
    return build_repair_report(spark.read.parquet(f"{output_dir}/segments"))
