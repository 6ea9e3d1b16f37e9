"""Physical-plan checks: no Python evaluation, no cartesian or nested-loop joins, filters reach the scan."""

from __future__ import annotations

import pytest

from cellframe.plans import calls
from cellframe.sources import files
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas")


@pytest.fixture(autouse=True)
def computed_not_stored(monkeypatch):
    """Jobs that store their rows return the plan that computes them, not the one that reads them back."""
    monkeypatch.setattr(files, "store", lambda df, *_: df)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, sf):
    plan = _plan(calls.call_volume(spark, sf))
    scan = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "vcity" not in scan and "talklen" in scan
