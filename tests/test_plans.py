"""Physical plans: equi-joins only in attribution, no Python in the hot path, pruned scans."""

from __future__ import annotations

import pytest

from leadline.plans import jobs

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["lead_attribution", "check_repeated_contracts", "touch_lags",
                                  "orphan_candidates", "next_lead_after_signing"])
def test_no_quadratic_joins_or_python(spark, small_root, name):
    text = plan_text(getattr(jobs, name)(spark, small_root))
    assert not [f for f in FORBIDDEN if f in text], text


def test_scan_reads_only_needed_columns(spark, small_root):
    text = plan_text(jobs.monthly_event_counts(spark, small_root))
    lead_scan = [line for line in text.splitlines() if "lead_exports" in line and "ReadSchema" in line]
    assert lead_scan and all("email" not in line.split("ReadSchema")[1] for line in lead_scan)
