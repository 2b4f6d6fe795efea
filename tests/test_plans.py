"""Tests for the physical plan properties that jobs rely on at scale."""

import pytest

from modelyard.plans import images, training_runs


@pytest.fixture
def plan(spark, small_dir, capsys):
    def explain(job):
        job(spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_path_filter_is_pushed_down_to_scan(plan):
    assert "StringStartsWith(path,objects/)" in plan(images.object_normalized_tensors)


@pytest.mark.parametrize(
    "job",
    [
        training_runs.run_roc_pr_curves,
    ],
)
def test_plan_avoids_cross_joins_python_udfs_and_single_partition(plan, job):
    plan_text = plan(job)
    for node in (
        "CartesianProduct",
        "NestedLoopJoin",
        "BatchEvalPython",
        "SinglePartition",
    ):
        assert node not in plan_text
