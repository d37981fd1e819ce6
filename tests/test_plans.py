"""Physical plans: pruned scans, pushed filters, broadcast dimension joins, no Python in hot paths."""

from __future__ import annotations

import contextlib
import io
import re
import types

import pytest

from meterflow.operators import rollups as RU
from meterflow.plans import dashboards, energy, monitoring
from meterflow.session import fresh_dir, work_root
from meterflow.sources.tables import Tables
from tests.conftest import tables_dir


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def exchanges(plan: str) -> int:
    """Number of shuffle exchanges in a formatted plan (broadcasts not counted)."""
    return len(re.findall(r"^\(\d+\) Exchange$", plan, flags=re.M))


def test_flagship_prunes_columns_and_broadcasts_registry(spark):
    plan = plan_text(energy.zone_consumption(spark, tables_dir("sf0.01")))
    assert "BroadcastHashJoin" in plan
    assert "ReadSchema: struct<time:timestamp,meter_id:string,total_kwh:double>" in plan
    assert "SortMergeJoin" not in plan


def test_range_filters_reach_the_scan(spark):
    plan = plan_text(dashboards.range_scan(spark, tables_dir("sf0.01"), "2025-03-05T00:00:00Z", "2025-03-06T00:00:00Z"))
    assert plan.count("GreaterThanOrEqual(time,2025-03-05") == 3
    plan = plan_text(dashboards.period_report(spark, tables_dir("sf0.01")))
    assert "GreaterThanOrEqual(time,2025-02-01" in plan and "LessThan(time,2025-04-01" in plan


def test_rollup_dedupes_and_aggregates_map_side(spark):
    t = Tables(spark, tables_dir("sf0.01"))
    plan = plan_text(RU.hourly_rollup(t.power_readings, "hourly_electricity"))
    # Two exchanges, each fed by a partial aggregate: copies collapse before any shuffle.
    assert exchanges(plan) == 2
    assert len(re.findall(r"^\(\d+\) HashAggregate", plan, flags=re.M)) == 4


def test_outage_runs_plan_stays_small(spark):
    plan = plan_text(monitoring.gateway_outage_runs(spark, tables_dir("sf0.01")))
    assert exchanges(plan) <= 6


def test_no_single_partition_window_over_readings(spark):
    plan = plan_text(dashboards.ordered_series(spark, tables_dir("sf0.01")))
    # The only single-partition step is the running total over per-hour counts.
    assert plan.count("Arguments: SinglePartition") == 1
    assert "rangepartitioning(seq" in plan


def test_work_folder_is_the_checkpoint_dir(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    assert work_root(spark) == root
    assert fresh_dir(spark, "x").startswith(root) and fresh_dir(spark, "x") != fresh_dir(spark, "x")


def test_cluster_without_shared_work_folder_is_refused():
    # A stand-in for a cluster session that names no checkpoint folder.
    context = types.SimpleNamespace(master="spark://cluster:7077", getCheckpointDir=lambda: None)
    session = types.SimpleNamespace(conf=types.SimpleNamespace(get=lambda key, default=None: default),
                                    sparkContext=context)
    with pytest.raises(ValueError):
        work_root(session)
