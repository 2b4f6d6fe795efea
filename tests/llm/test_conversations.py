"""Test conversation repair against an exhaustive edit search, using synthetic chat turns."""

import itertools
import random
from collections import defaultdict

import pandas as pd
import pytest

from modelyard.__main__ import main
from modelyard.llm import conversations
from modelyard.llm.conversations import (
    find_min_cost_edits,
    repair_conversations,
    build_repair_report,
)
from tests.llm.plain_repair import reference_repair

SCHEMA = (
    "conv_id bigint, turn int, role string, text string, segment string, weight string"
)


def table(spark, rows):
    return spark.createDataFrame(
        [(*row, "x", "y") for row in rows], SCHEMA
    ).repartition(3)


def make_random_rows(seed, conv_id, num_rows):
    rng = random.Random(seed)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "", None]
    texts = [None, "", " \t\n", "Again.", "cut of", "\u00a0", "Fine! \n"]
    turns = [None, *range(2 * num_rows)]
    return [
        (conv_id, rng.choice(turns), rng.choice(roles), text)
        for i in range(num_rows)
        for text in [rng.choice([*texts, *[f"Line {i}?"] * 9])]
    ]


def assert_matches_reference_repair(spark, rows, **options):
    rows_by_conv = defaultdict(list)
    for conv_id, *row in rows:
        rows_by_conv[conv_id].append(tuple(row))
    report = build_repair_report(
        repair_conversations(table(spark, rows), **options)
    ).collect()
    assert len(report) == len(rows_by_conv)
    assert {row[0]: row[1:] for row in report} == {
        conv_id: reference_repair(conv_rows)
        for conv_id, conv_rows in rows_by_conv.items()
    }


def test_min_cost_edits_match_reference_for_all_short_conversations():
    turn_types = list(
        itertools.product(["system", "user", "assistant", "tool"], ["{}.", "{}", ""])
    )
    for length in range(4):
        for sequence in itertools.product(turn_types, repeat=length):
            rows = [
                (turn, role, text.format(turn))
                for turn, (role, text) in enumerate(sequence)
            ]
            row_classes = conversations.classify_rows(
                [{"role": r, "text": t} for _, r, t in rows]
            )
            assert find_min_cost_edits(row_classes) == reference_repair(rows)[5:7]


def test_repairs_example_conversation(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hello?"),
        (1, 1, "user", "Hello?"),
        (1, 4, "user", "Anyone"),
        (1, 5, "assistant", "Yes."),
        (1, 6, "user", "Thanks!"),
    ]
    (actual,) = repair_conversations(table(spark, rows)).collect()
    assert (actual.gaps, actual.duplicate, actual.truncated, actual.illegal) == (
        2,
        1,
        1,
        2,
    )
    assert (actual.cost, actual.audit, actual.whole) == (11, "KKDDKKI", True)
    assert [tuple(turn) for turn in actual.turns] == [
        ("system", "Be brief."),
        ("user", "Hello?"),
        ("assistant", "Yes."),
        ("user", "Thanks!"),
        ("assistant", ""),
    ]


def test_edge_cases_match_reference(spark):
    rows = [
        row for seed in range(300) for row in make_random_rows(seed, seed, seed % 12)
    ]
    rows += make_random_rows(1, None, 6) + rows[:40]
    rows += [
        (-1, 0, "user", "größe 漢字 " * 400_000 + "?"),
        (-1, 1, "assistant", "Ja."),
    ]
    assert_matches_reference_repair(spark, rows)


@pytest.mark.parametrize("segment_bytes", [1, 7000])
def test_segmented_repair_matches_reference(spark, segment_bytes):
    rows = [
        row for seed in range(60) for row in make_random_rows(seed, seed, seed % 10)
    ]
    rows += make_random_rows(7, None, 130) + [(99, 3, "user", "Same.")] * 40
    assert_matches_reference_repair(spark, rows, segment_bytes=segment_bytes)


def test_splits_skewed_conversation_into_segments(spark, without_broadcasts):
    roles = ["user", "assistant"]
    hot_key_rows = [
        (0, turn, roles[turn % 2], f"Line {turn}.")
        for turn in range(6000)
        if turn != 2500
    ]
    other_rows = [
        (1 + turn // 2, turn, roles[turn % 2], "Fine.") for turn in range(12_000)
    ]
    segments = (
        repair_conversations(table(spark, hot_key_rows + other_rows))
        .where("conv_id = 0")
        .checkpoint()
    )
    assert max(len(row.turns) for row in segments.collect()) <= 2048
    (report,) = build_repair_report(segments).collect()
    assert (report.gaps, report.illegal, report.cost) == (1, 1, 3)
    assert report.audit == "K" * 2500 + "I" + "K" * 3499


def test_empty_input_returns_empty_report(spark):
    assert build_repair_report(repair_conversations(table(spark, []))).count() == 0


def test_job_runs_from_cli(spark, small_dir, tmp_path):
    output_args = ["--output-dir", str(tmp_path), "--result", str(tmp_path / "report")]
    main(["conversation_repairs", small_dir, *output_args], packages=["modelyard.llm"])
    turns = pd.read_parquet(f"{small_dir}/conversations.parquet")
    rows_by_conv = (
        turns[["turn", "role", "text"]]
        .apply(tuple, axis=1)
        .groupby(turns.conv_id)
        .agg(list)
    )
    report = (
        pd.read_parquet(tmp_path / "report").sort_values("conv_id").set_index("conv_id")
    )
    assert list(report.itertuples(index=False)) == [
        reference_repair(conv_rows) for conv_rows in rows_by_conv
    ]
    assert len(pd.read_parquet(tmp_path / "segments")) == len(rows_by_conv)
