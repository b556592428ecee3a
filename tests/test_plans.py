"""Tests for physical plan properties that determine whether a job scales to large tables."""

import os
import re

import pyarrow as pa
import pytest

from tilth.plans import advice, exploration, requirements


def capture_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def parse_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "job, shuffles",
    [
        (exploration.out_of_range_samples, 0),
        (exploration.frequent_crop_samples, 0),
        (exploration.region_generalization_check, 0),
        (requirements.suitable_crops, 1),
        (advice.excluded_crops, 2),
        (advice.explain_recommendation, 2),
        (advice.top_crops_with_costs, 2),
    ],
)
def test_job_has_expected_shuffle_count_and_no_cross_joins_or_python_udfs(
    spark, small, capsys, job, shuffles
):
    operators = parse_operators(capture_plan(job(spark, small), capsys))
    assert operators.count("Exchange") == shuffles
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"} & set(
        operators
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small, capsys):
    assert "GreaterThan(humidity,100.0)" in capture_plan(
        exploration.out_of_range_samples(spark, small), capsys
    )
    assert "ReadSchema: struct<n:double,label:string>" in capture_plan(
        requirements.crop_rotation_plan(spark, small), capsys
    )


def test_dataframe_and_rdd_tasks_share_python_workers(spark):
    def get_parent_pid(batches):
        return (pa.record_batch({"pid": [os.getppid()]}) for _ in batches)

    df = spark.range(1, numPartitions=1)
    assert (
        df.mapInArrow(get_parent_pid, "pid long").collect()
        == df.rdd.map(lambda _: (os.getppid(),)).collect()
    )
