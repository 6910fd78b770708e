"""Contract book, channel and intake jobs on small made-up rows with answers worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from leadline.operators import channels, contract_book, intake, profiling, quality, staging

HISTORY = ("conversion_id long, lead_id long, email string, premium decimal(12,2), signed_date date, status string, "
           "valid_from timestamp, valid_to timestamp")
DELIVERY = "conversion_id long, lead_id long, email string, premium decimal(12,2), signed_date date, status string"
LEADS = "lead_id string, email string, vertical string, source string, created_at string, region string, _loaded_at timestamp"
CONTRACTS = "conversion_id string, lead_id string, email string, premium string, signed_date string, status string"
DAY = dt.date(2024, 1, 10)


def at(month: int, day: int, hour: int = 6) -> dt.datetime:
    return dt.datetime(2024, month, day, hour, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def book(spark):
    """1 is repriced and cancelled, 2 starts on a month's first instant, 3 has no premium, 4 lives within March."""
    def row(i, premium, status, start, end):
        return (i, i, f"c{i}@x.example", premium and D(premium), DAY, status, start, end)

    return spark.createDataFrame([
        row(1, "100.00", "active", at(1, 10), at(2, 10)), row(1, "130.00", "active", at(2, 10), at(4, 5)),
        row(1, "130.00", "cancelled", at(4, 5), None), row(2, "50.00", "active", at(3, 1, 0), None),
        row(3, None, "active", at(1, 20), None), row(4, "70.00", "active", at(3, 5), at(3, 20)),
        row(4, "70.00", "cancelled", at(3, 20), None)], HISTORY)


def test_premium_bridge(book):
    got = {r.month.month: tuple(int(x) for x in r[1:]) for r in contract_book.active_premium_movements(book).collect()}
    # contracts: opening, started, ended, closing; premium: opening, started, ended, repriced, closing
    assert got == {1: (0, 2, 0, 2, 0, 100, 0, 0, 100), 2: (2, 1, 0, 3, 100, 50, 0, 30, 180),
                   3: (3, 0, 0, 3, 180, 0, 0, 0, 180), 4: (3, 0, 1, 2, 180, 0, 130, 0, 50)}
    assert contract_book.active_premium_movements(book.limit(0)).count() == 0


def test_survival_counts_running_contracts(spark, book):
    mart = spark.createDataFrame([(1, True, "google"), (2, True, "google"), (4, True, "google"), (4, False, "direct")],
                                 "conversion_id long, is_last_touch boolean, source string")
    got = [tuple(r) for r in contract_book.contract_survival_by_channel(book, mart).orderBy("source", "days").collect()]
    # Both cancelled contracts were won by google; contract 2 runs on until the latest version's day, 5 April.
    assert got == [("google", 70, 3, 1, pytest.approx(2 / 3)), ("google", 86, 2, 1, pytest.approx(1 / 3))]


def test_delivery_changes(spark, book):
    delivery = spark.createDataFrame([
        (1, 1, "c1@x.example", D("130.00"), DAY, "cancelled"), (2, None, "c2@x.example", D("1250.50"), DAY, "active"),
        (3, 3, "c3@x.example", None, DAY, "active"), (3, 3, "later@x.example", None, dt.date(2024, 1, 11), "active"),
        (5, 5, "c5@x.example", None, DAY, "active"), (None, 6, "c6@x.example", None, DAY, "active")], DELIVERY)
    got = {tuple(r) for r in contract_book.contract_delivery_changes(book, delivery).collect()}
    assert got == {(2, "lead_id", "2", None), (2, "premium", "50.00", "1250.50"), (4, "withdrawn", None, None),
                   (5, "added", None, None)}


def test_lag_bins_per_channel(spark):
    mart = spark.createDataFrame([("google", 0, True), ("google", 1, True), ("google", 5, True), ("google", None, True),
                                  ("google", 9, False), ("direct", 6, True)], "source string, days_to_sign long, is_first_touch boolean")
    assert {tuple(r) for r in channels.channel_lag_distribution(mart).collect()} == {
        ("google", -4, 0, 1, 0.25), ("google", 1, 5, 2, 0.5), ("google", None, None, 1, 0.25), ("direct", 6, 10, 1, 1.0)}


def test_removal_effects(spark):
    schema = "path string, is_converted boolean, is_complete boolean"
    journeys = spark.createDataFrame([("google > direct", True, True), ("google", False, True), ("direct", True, True),
                                      ("newsletter", False, True), ("newsletter", True, False)], schema)
    got = {r.source: (r.removal_effect, r.conversions) for r in channels.markov_channel_attribution(journeys).collect()}
    # P = 1/2 * 1/2 + 1/4; without google 1/4 is left, without direct nothing, without newsletter everything.
    assert got == {"google": pytest.approx((0.5, 2 / 3)), "direct": pytest.approx((1.0, 4 / 3)), "newsletter": pytest.approx((0.0, 0.0))}
    lost = channels.markov_channel_attribution(journeys.where("not is_converted")).collect()
    assert {tuple(r) for r in lost} == {("google", 0.0, 0.0), ("newsletter", 0.0, 0.0)}
    assert channels.markov_channel_attribution(journeys.limit(0)).count() == 0


def test_weekly_quality_and_faults(spark):
    leads = spark.createDataFrame([
        ("1", "a@x.example", "auto", "google", "2024-01-02", None, at(1, 7, 23)),     # a Sunday
        (" 1", "a@x.example", " ", "google", "30.02.2024", None, at(1, 8, 1)),
        ("x7", None, "boat", "radio", " ", None, at(1, 9))], LEADS)
    weeks = {r.week: tuple(r[1:]) for r in intake.weekly_lead_quality(leads.where("lead_id != 'x7'")).collect()}
    assert weeks == {dt.date(2024, 1, 1): (1, 0.0, 0.0, 1.0), dt.date(2024, 1, 8): (1, 1.0, 1.0, 1.0)}
    contracts = spark.createDataFrame([("5", " ", "b@x.example", "n/a", "2024-01-02", "AKTIV "),
                                       ("6", "1", "b@x.example", None, "2024-01-02", "paused")], CONTRACTS)
    faults = intake.fault_list(intake.with_lead_faults(leads), intake.with_contract_faults(contracts))
    assert {tuple(r)[1:] for r in faults.collect()} == {
        (" 1", "created_at", "30.02.2024", "unreadable"), ("x7", "lead_id", "x7", "unreadable"), ("x7", "email", None, "missing"),
        ("x7", "vertical", "boat", "not accepted"), ("x7", "source", "radio", "not accepted"), ("x7", "created_at", " ", "missing"),
        ("5", "premium", "n/a", "unreadable"), ("6", "status", "paused", "not accepted")}


def test_inferred_formats_configure_staging(spark):
    days = ["2024/05/23", "2024/05/12", "7.13.2024", "5.6.2024", "01-02-2024", "2024/02/30"]
    leads = spark.createDataFrame([(str(i), "a@x.example", "auto", "google", day, None, at(1, 1)) for i, day in enumerate(days)], LEADS)
    evidence = profiling.date_format_evidence(leads, spark.createDataFrame([], CONTRACTS))
    formats = profiling.formats_by_shape(profiling.infer_date_formats(evidence))
    staged = {int(r.lead_id): r.created_at and r.created_at.isoformat() for r in staging.stage_leads(leads, formats).collect()}
    assert staged == {0: "2024-05-23", 1: "2024-05-12", 2: "2024-07-13", 3: None, 4: None, 5: None}
    assert staging.stage_leads(leads, {}).where("created_at is not null").count() == 0


def test_new_baselines_hold_known_issues_where_they_are(spark):
    leads = spark.createDataFrame([(1, "a@x.example", None, "google", DAY, "Atlantis"), (2, None, None, "google", DAY, None)],
                                  "lead_id long, email string, vertical string, source string, created_at date, region string")
    contracts = spark.createDataFrame([(1, 1, "a@x.example", None, DAY, "active")], DELIVERY)
    baselines = quality.new_baselines(quality.check_staged_tables(leads, contracts))

    def status(rows):
        return {r.check_name: r.status for r in quality.check_staged_tables(rows, contracts, baselines).collect()
                if r.table_name == "stg_leads" and r.status != "pass"}

    assert status(leads) == {"not_null_vertical": "warn", "not_null_region": "warn", "accepted_region": "warn", "not_null_email": "error"}
    assert status(leads.unionByName(leads.where("lead_id = 1")))["not_null_vertical"] == "error"
