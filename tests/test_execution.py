"""Tests for scratch directory placement, physical query plans and CLI help."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from payrisk import cli
from payrisk.queries import customers, evaluation, evidence, training
from payrisk.runtime import create_scratch_dir, get_shared_dir
from tests.support import settings


def get_physical_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


def test_scratch_dir_is_created_under_checkpoint_dir(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            assert Path(create_scratch_dir(spark, "trial")).parent == tmp_path


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_customer_aggregates_prune_columns_and_shuffle_once(spark, small_dir, capsys):
    plan = get_physical_plan(customers.customer_aggregates(spark, small_dir), capsys)
    assert "ReadSchema: struct<customer_id:string,amount:double>" in plan
    assert "partial_sum" in plan
    assert count_shuffles(plan) == 1


def test_snapshot_filter_is_pushed_down(spark, small_dir, capsys):
    assert "EqualTo(snapshot_name" in get_physical_plan(
        training.balanced_class_weights(spark, small_dir), capsys
    )


@pytest.mark.parametrize(
    "query",
    [evidence.woe_encode_ranks, training.stratified_folds, training.customer_split],
)
def test_fitted_cut_points_are_applied_without_shuffle(spark, small_dir, capsys, query):
    assert count_shuffles(get_physical_plan(query(spark, small_dir), capsys)) == 0


@pytest.mark.parametrize(
    "query", [customers.point_in_time_aggregates, evaluation.roc_curve]
)
def test_window_queries_are_partitioned_and_avoid_python_udfs(
    spark, small_dir, capsys, query
):
    plan = get_physical_plan(query(spark, small_dir), capsys)
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoop|Python|InArrow", plan
    )


@pytest.mark.parametrize("job", cli.JOBS)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job, "--help"])
    assert "positional arguments" in capsys.readouterr().out
