"""Publishing, approximate aggregates and the propensity model.

All values below are made up for the tests unless read from the test tables.
"""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from leadline.operators import approx, propensity
from leadline.plans import jobs


def test_approximate_aggregates_stay_within_bounds(spark, mid_root):
    i = jobs.Inputs(spark, mid_root)
    est = approx.approx_distinct_customers(i.leads)
    exact = (i.leads.where(F.col("email").isNotNull() & F.col("created_at").isNotNull())
             .groupBy(F.trunc("created_at", "month").alias("month"), "source")
             .agg(F.count_distinct("email").alias("exact")))
    rows = est.join(exact, ["month", "source"]).collect()
    assert rows and all(abs(r.customers - r.exact) <= 0.05 * r.exact for r in rows)

    q = approx.approx_premium_quartiles(i.contracts).collect()
    for r in q:
        values = sorted(x.premium for x in i.contracts.where((F.col("status") == r.status)
                                                           & F.col("premium").isNotNull()).collect())
        n = len(values)
        assert n == r["count"]
        for p, v in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            target = -(-int(p * n * 1000) // 1000)
            ranks = [k + 1 for k, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_propensity_is_calibrated_on_held_out_leads(spark, mid_root):
    mart = jobs.Inputs(spark, mid_root).mart
    features = propensity.lead_features(mart).where(F.col("settled"))
    train, test = features.randomSplit([0.7, 0.3], seed=11)
    model = propensity.fit_propensity(train)
    scored = propensity.score(model, test)
    row = scored.agg(F.avg("propensity").alias("p"), F.avg("label").alias("y"), F.count("*").alias("n")).collect()[0]
    assert row.n > 100
    assert abs(row.p - row.y) < 0.05


def test_propensity_features_are_computed_once(spark, small_root):
    files = propensity.lead_conversion_propensity(jobs.Inputs(spark, small_root).mart).inputFiles()
    assert files and all("lead_features" in f for f in files)


def test_reports_on_the_mart_do_not_store_the_staged_leads(spark, small_root):
    inputs = jobs.Inputs(spark, small_root, shared=True)
    assert not inputs.mart.isEmpty() and not {"leads", "merged"} & set(inputs._cache)
