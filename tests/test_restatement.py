"""Figures as known at past runs against the mart rebuilt for each of them. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from leadline.operators import attribution, restatement, staging

START = dt.datetime(2024, 1, 1, 5)
LEADS = "lead_id string, email string, vertical string, source string, created_at string, region string, _loaded_at timestamp"
HISTORY = ("conversion_id bigint, lead_id bigint, email string, premium decimal(12,2), signed_date date, status string, "
           "valid_from timestamp, valid_to timestamp")
DAYS = [dt.date(2024, 1, 1) + dt.timedelta(d) for d in range(100)]


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(11)
    emails = [f" {n}@X.de" for n in "abcdef"] + ["hub@x.de"] * 3 + [None]
    leads, versions = [], []
    for i in range(150):
        day = START + dt.timedelta(rng.randint(0, 70))
        created = None if rng.random() < 0.05 else str(day.date())
        row = [str(i), rng.choice(emails), rng.choice(["auto", "leben", None]), rng.choice(["google", "direct"]), created, None]
        leads.append((*row, day + dt.timedelta(rng.choice([0, 1, 1, 9]), hours=rng.choice([0, 1, 2]))))
        if rng.random() < 0.2:
            row[rng.choice([1, 2, 3])], row[4] = rng.choice(["leben", "direct", " a@x.de"]), str(day.date() - dt.timedelta(1))
            leads.append((*row, day + dt.timedelta(rng.randint(2, 30))))
    for i in range(60):
        signed = START + dt.timedelta(rng.randint(5, 100))
        start = signed.replace(hour=6) + dt.timedelta(rng.randint(0, 3))
        lead, email = rng.choice([None, *range(160)]), rng.choice(["a@x.de", "hub@x.de", "hub@x.de", "z@x.de", None])
        for n in range(rng.randint(1, 3)):
            end = start + dt.timedelta(rng.randint(1, 20), hours=rng.choice([0, 0, 5]))
            versions.append((i, lead, email, Decimal(rng.randint(1, 99)), signed.date(), rng.choice(["active", "pending"]), start, end))
            start = end
        if rng.random() < 0.8:
            versions[-1] = (*versions[-1][:-1], None)
    return spark.createDataFrame(leads, LEADS), spark.createDataFrame(versions, HISTORY)


def mart_at(raw, history, day):
    """The mart from what was known at 06:00 on a day."""
    time = F.lit(dt.datetime.combine(day, dt.time(6))).cast("timestamp")
    known = staging.merge_duplicate_leads(staging.stage_leads(raw.where(F.col("_loaded_at") <= time)))
    force = history.where((F.col("valid_from") <= time) & (F.col("valid_to").isNull() | (F.col("valid_to") > time)))
    return attribution.attribute(known, force.drop("valid_from", "valid_to"))


def test_runs_know_of_times(spark):
    times = ["2024-02-01 06:00:00", "2024-02-01 06:00:00.000001", "2024-01-31 23:00:00", "2024-02-29 07:00:00", None]
    rows = spark.createDataFrame([(t,) for t in times], "t string").select(F.col("t").cast("timestamp").alias("t"))
    got = rows.select(restatement.daily_run(F.col("t")), restatement.monthly_run(F.col("t"))).collect()
    d = dt.date
    assert [tuple(r) for r in got] == [(d(2024, 2, 1), d(2024, 2, 1)), (d(2024, 2, 2), d(2024, 3, 1)), (d(2024, 2, 1), d(2024, 2, 1)),
                                       (d(2024, 3, 1), d(2024, 3, 1)), (None, None)]


def test_alerts_equal_a_daily_look(tables):
    raw, history = tables
    expected, judged = {}, set()
    for day in DAYS[38:60]:
        closed = mart_at(raw, history, day).where(F.date_add("lead_date", 40) < F.lit(day)).collect()
        expected |= {r.lead_id: (day, r.lead_date, r.email, r.vertical, r.source)
                     for r in closed if r.lead_id not in judged and not r.is_converted}
        judged |= {r.lead_id for r in closed}
    versions = restatement.mart_versions(raw, history, until=DAYS[59])
    got = {r.lead_id: tuple(r)[1:] for r in restatement.unsigned_leads(versions, until=DAYS[59]).collect()}
    assert got == expected


def test_an_address_with_rows_every_day_costs_no_more_than_its_rows(spark):
    days = [START + dt.timedelta(d) for d in range(60)]
    leads = [(str(i), "hub@x.de", "auto", "google", str(day.date()), None, day) for i, day in enumerate(days)]
    history = [(900, 30, "hub@x.de", Decimal(5), days[30].date(), "active", days[31], None)]
    versions = restatement.mart_versions(spark.createDataFrame(leads, LEADS), spark.createDataFrame(history, HISTORY)).collect()
    assert sum(r.run_to is None for r in versions) == 60 and sum(r.is_last_touch for r in versions) == 1
    assert len(versions) <= 2 * len(leads)


def test_alerts_that_go_on_cost_no_more_than_the_rows(spark):
    leads = [(str(i), "hub@x.de", "auto", "google", str((START + dt.timedelta(i)).date()), None, START + dt.timedelta(i)) for i in range(90)]
    versions = restatement.mart_versions(spark.createDataFrame(leads, LEADS), spark.createDataFrame([], HISTORY),
                                         after=DAYS[50], until=DAYS[89], due_after_days=40).cache()
    assert versions.count() == len(leads)
    alerts = restatement.unsigned_leads(versions, DAYS[50], DAYS[89]).collect()
    assert sorted((r.lead_id, r.alert_date) for r in alerts) == [(i, DAYS[i + 41]) for i in range(10, 49)]


def test_monthly_runs_do_not_repeat_rows_that_stay(spark):
    leads = [(str(i), "hub@x.de", "auto", "google", "2024-01-01", None, START + dt.timedelta(30 * i)) for i in range(12)]
    versions = restatement.mart_versions(spark.createDataFrame(leads, LEADS), spark.createDataFrame([], HISTORY), restatement.monthly_run)
    assert versions.count() == len(leads)


def test_empty_tables(spark):
    raw, history = spark.createDataFrame([], LEADS), spark.createDataFrame([], HISTORY)
    versions = restatement.mart_versions(raw, history)
    assert restatement.kpi_changes(versions).isEmpty() and restatement.unsigned_leads(versions).isEmpty()
    assert restatement.monthly_reports(versions, dt.date(2024, 1, 1), dt.date(2024, 3, 1)).isEmpty()


def test_days_of_leads_are_dealt_out_once_to_meet_their_contracts(spark):
    free = spark.createDataFrame([("a@x.de", "auto", dt.date(2024, 1, 1))] * 2, "email string, vertical string, lead_date date")
    linked = spark.createDataFrame(
        [("a@x.de", "auto", dt.date(2024, 1, 9), 1, 5, Decimal(1), "active", dt.date(2024, 1, 10), None)],
        "contract_email string, vertical string, signed_date date, conversion_id bigint, lead_id bigint, premium decimal(12,2), "
        "contract_status string, run_from date, run_to date")
    broadcast = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(broadcast)
    spark.conf.set(broadcast, "-1")
    try:
        found = restatement._next_contracts(free, linked, 40)
        # One for the days of leads, two for those of contracts, one for the result.
        assert found._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 4
        assert [(r.lead_date, r.spans[0].v.conversion_id) for r in found.collect()] == [(dt.date(2024, 1, 1), 1)]
    finally:
        spark.conf.set(broadcast, before)
