"""Operators checked against brute force, exact round trips and hand-built cases.

All e-mail addresses, ids and values below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools
import os
import random

import pytest
from pyspark.sql import functions as F

from leadline.operators import  identity, quality, staging
from leadline.sources import csv_exports

HIST = ("conversion_id bigint, lead_id bigint, email string, premium decimal(12,2), signed_date date, "
        "status string, valid_from timestamp, valid_to timestamp")
DELIVERY = "conversion_id bigint, lead_id bigint, email string, premium decimal(12,2), signed_date date, status string"
T0, T1 = dt.datetime(2025, 1, 1, 6), dt.datetime(2025, 1, 2, 6)
DAY = dt.date(2024, 12, 1)


def test_check_severity(spark):
    df = spark.createDataFrame([(None,), (None,), (1,), (1,)], "x int")
    checks = [("no_nulls_strict", F.col("x").isNull(), quality.STRICT),
              ("no_nulls_baseline", F.col("x").isNull(), quality.Severity(0, 2)),
              ("no_nulls_tolerant", F.col("x").isNull(), quality.Severity(2, 5)),
              ("no_nulls_warn_only", F.col("x").isNull(), quality.WARN_ONLY)]
    report = quality.with_status([
        quality.row_checks(df, "t", checks),
        quality.unique_check(df, "t", "unique_x", ["x"]),
        quality.accepted_check(df, "t", "accepted_x", "x", [2]),
    ])
    got = {r.check_name: (r.failures, r.status) for r in report.collect()}
    assert got == {"no_nulls_strict": (2, "error"), "no_nulls_baseline": (2, "warn"),
                   "no_nulls_tolerant": (2, "pass"), "no_nulls_warn_only": (2, "warn"),
                   "unique_x": (1, "error"), "accepted_x": (1, "error")}


def test_identity_clusters_equal_union_find(spark):
    leads = spark.createDataFrame(
        [(1, "a@x.example"), (1, "b@x.example"), (2, "c@x.example"), (3, "d@x.example"), (4, "e@x.example"),
         (4, "a@x.example"), (5, None), (6, "z@x.example")], "lead_id bigint, email string")
    contracts = spark.createDataFrame(
        [(3, "f@x.example"), (2, "g@x.example"), (9, "h@x.example"), (None, "i@x.example")],
        "lead_id bigint, email string")
    got = {r.email: (r.cluster_id, r.cluster_size)
           for r in identity.email_identity_clusters(leads, contracts).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    lead_rows = [r for r in leads.collect() if r.email]
    for r in lead_rows:
        find(r.email)
    for a, b in itertools.combinations(lead_rows, 2):
        if a.lead_id == b.lead_id:
            union(a.email, b.email)
    for c in contracts.collect():
        find(c.email)
        for r in lead_rows:
            if r.lead_id == c.lead_id:
                union(c.email, r.email)
    comps = {}
    for e in parent:
        comps.setdefault(find(e), []).append(e)
    want = {e: (min(members), len(members)) for members in comps.values() for e in members}
    assert got == want


def test_csv_load_is_an_exact_round_trip(spark, scratch):
    # Made-up export rows with awkward text: quotes, commas, a line break, padding, tabs.
    rows = [("1", ' "quoted" ', "auto", "google", "2024-01-01", "Nord,gau"),
            ("2", "line\nbreak@x.example", None, "\tdirect", "01.02.2024", ""),
            ("2", "line\nbreak@x.example", None, "\tdirect", "01.02.2024", ""),
            (" 3", "ü@x.example ", "leben", "newsletter", "02/03/2024", None)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in
                                                ["lead_id", "email", "vertical", "source", "created_at", "region"]))
    path = os.path.join(scratch, "leads")
    (df.write.option("header", "true").option("quote", '"').option("escape", '"')
     .option("emptyValue", '""').option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false").csv(path))
    t = dt.datetime(2025, 2, 15, 5, 30)
    loaded = csv_exports.read_raw_leads(spark, path, t)
    assert sorted(tuple(r)[:-1] for r in loaded.collect()) == sorted(rows)
    assert {r._loaded_at for r in loaded.collect()} == {t}


def test_csv_with_wrong_header_fails(spark, scratch):
    path = os.path.join(scratch, "bad")
    os.makedirs(path)
    with open(os.path.join(path, "part.csv"), "w") as f:
        f.write("lead_id,mail,vertical,source,created_at,region\n1,a,b,c,d,e\n")
    with pytest.raises(Exception):
        csv_exports.read_raw_leads(spark, path, T0).collect()
    with open(os.path.join(path, "part.csv"), "w") as f:
        f.write("lead_id,email,vertical,source,created_at,region\n1,a,b,c,d\n")
    with pytest.raises(Exception):
        csv_exports.read_raw_leads(spark, path, T0).collect()


def test_staging_is_independent_of_partitioning(spark, small_root):
    from leadline.sources import tables

    raw = tables.lead_exports(spark, small_root)
    a = staging.merge_duplicate_leads(staging.stage_leads(raw))
    b = staging.merge_duplicate_leads(staging.stage_leads(raw.repartition(7, "email")))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_merging_leads_does_not_sort_the_input_before_it_is_dealt_out(spark, capsys):
    raw = spark.createDataFrame([("1", "a@x.de", "auto", "google", "2024-01-05", None)],
                                "lead_id string, email string, vertical string, source string, created_at string, region string")
    staging.merge_duplicate_leads(staging.stage_leads(raw)).explain()
    before_exchange = capsys.readouterr().out.split("Exchange", 1)[1]  # a plan is printed from its last step to its first
    assert "Sort" not in before_exchange and "Aggregate" not in before_exchange
