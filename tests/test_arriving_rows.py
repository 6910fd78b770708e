"""Jobs that follow arriving lead rows give the result of one batch, however the rows arrive.

All addresses and ids are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from leadline.operators import attribution, restatement, staging
from leadline.plans import incremental
from leadline.sources.checkpoints import materialize
from leadline.sources.store import VersionedStore
from leadline.streaming import leads as streams

RAW = "lead_id string, email string, vertical string, source string, created_at string, region string, _loaded_at timestamp"


def at(day, hour=0):
    return dt.datetime(2024, 6, day, hour, tzinfo=dt.timezone.utc)


ROWS = [("1", "ana@post.example", "auto", "google", "2024-01-05", "Talgau", at(1)),
        ("2", "ana@post.example", "auto", "google", "2024-01-05", "Talgau", at(2)),
        ("3", "ben@post.example", "leben", "google", "2204-03-01", None, at(3)),
        ("1", "ana@post.example", "auto", "google", "2024-01-05", "Ostmark", at(4)),
        ("4", "ben@post.example", "leben", "direct", "05.01.2024", "Talgau", at(4)),
        ("5", "ana@post.example", "auto", "direct", "2024-01-20", "Talgau", at(5))]


def arrive(spark, source, rows, name):
    spark.createDataFrame(rows, RAW).coalesce(1).write.parquet(os.path.join(source, name))


@pytest.mark.parametrize("parts", [1, 6])
def test_streams_do_not_depend_on_batches_or_restarts(spark, scratch, parts):
    source = os.path.join(scratch, "source")
    size = len(ROWS) // parts
    files = [ROWS[i:i + size] for i in range(0, len(ROWS), size)]
    kept = {name: (os.path.join(scratch, name), os.path.join(scratch, f"{name}-progress")) for name in ("merged", "counts")}
    for half in (files[:len(files) // 2], files[len(files) // 2:]):  # the second half arrives after a restart
        for i, rows in enumerate(half):
            arrive(spark, source, rows, f"{half is files}{len(half)}-{i}-{rows[0][0]}-{rows[0][6]:%d%H}")
        if half:
            merged = streams.follow_merged_leads(spark, f"{source}/*", *kept["merged"])
            counted = streams.follow_daily_lead_counts(spark, f"{source}/*", *kept["counts"])
    counts = {(str(r.created_at), r.source): (r.lead_rows, r.lead_ids) for r in counted.collect()}
    assert counts == {("2024-01-05", "google"): (3, 2), ("2204-03-01", "google"): (1, 1),
                      ("2024-01-05", "direct"): (1, 1), ("2024-01-20", "direct"): (1, 1)}
    batch = staging.merge_duplicate_leads(staging.stage_leads(spark.createDataFrame(ROWS, RAW)))
    assert sorted(map(str, merged.collect())) == sorted(map(str, batch.collect()))
    assert streams.kept_rows(spark, kept["merged"][0]).count() == 5  # the kept table has one row per lead


def test_incremental_mart_equals_a_full_rebuild(spark, scratch, monkeypatch):
    monkeypatch.setattr(incremental, "MERGE_EVERY", 2)
    contracts = staging.stage_conversions(spark.createDataFrame(
        [("80", "2", "ana@post.example", "100", "2024-02-01", "active"), ("81", "4", "ben@post.example", "7", "2024-02-02", "active")],
        "conversion_id string, lead_id string, email string, premium string, signed_date string, status string"))
    full = attribution.lead_attribution(staging.stage_leads(spark.createDataFrame(ROWS, RAW)), contracts)
    want = sorted(map(str, full.select(*attribution.MART_COLUMNS).collect()))
    root = os.path.join(scratch, "kept")
    # One call with the first rows, one with only the new rows, and one that finds nothing new.
    for rows in (ROWS[:3], ROWS[3:], ROWS):
        got = incremental.run_incremental(spark, spark.createDataFrame(rows, RAW), contracts, root, period="day")
    assert sorted(map(str, got.collect())) == want
    # A batch writes the rows of its own customers only.
    second, = [e["path"] for e in incremental.KeptMart(spark, root).log() if e["batch_id"] == 2 and not e["merged"]]
    assert {r.lead_id for r in spark.read.parquet(second).collect()} == {3}
    whole = incremental.run_incremental(spark, spark.createDataFrame(ROWS, RAW), contracts, os.path.join(scratch, "whole"))
    assert sorted(map(str, whole.collect())) == want


def test_groups_of_customers_are_found_once_for_all_batches(spark, scratch, monkeypatch):
    calls, find = [], restatement.connected_components
    monkeypatch.setattr(restatement, "connected_components", lambda links: calls.append(1) or find(links))
    monkeypatch.setattr(incremental.KeptMart, "staged", lambda kept: pytest.fail("a first call has no earlier rows to read again"))
    # Contract 80 names a lead of another address, so the two customers are one group.
    contracts = staging.stage_conversions(spark.createDataFrame(
        [("80", "3", "ana@post.example", "100", "2024-02-01", "active")],
        "conversion_id string, lead_id string, email string, premium string, signed_date string, status string"))
    full = attribution.lead_attribution(staging.stage_leads(spark.createDataFrame(ROWS, RAW)), contracts)
    got = incremental.run_incremental(spark, spark.createDataFrame(ROWS, RAW), contracts, os.path.join(scratch, "kept"), period="day")
    assert sorted(map(str, got.collect())) == sorted(map(str, full.select(*attribution.MART_COLUMNS).collect()))
    assert len(calls) == 1


def test_a_stored_table_can_follow_from_its_last_state(spark, scratch):
    store = VersionedStore(spark, scratch)
    assert store.read_table("t") is None
    store.replace_table("t", spark.range(3))
    stored = store.replace_table("t", store.read_table("t").selectExpr("id + 1 as id"))
    assert sorted(r.id for r in store.read_table("t").collect()) == sorted(r.id for r in stored.collect()) == [1, 2, 3]


def test_small_files_are_taken_in_together(spark, scratch):
    source, kept = os.path.join(scratch, "files"), os.path.join(scratch, "kept")
    row = ("1", "a@x.example", "auto", "google", "2024-01-05", None, dt.datetime(2024, 1, 6))  # made up for the test
    spark.createDataFrame([row] * 6, streams.RAW_LEAD_SCHEMA).repartition(6).write.parquet(source)
    assert streams.follow_merged_leads(spark, source, kept, os.path.join(scratch, "progress")).count() == 1
    assert len([d for d in os.listdir(os.path.join(kept, "parts")) if d.startswith("batch_id=")]) == 1


def test_results_come_from_the_kept_table_without_merging_it_again(spark, scratch):
    source = os.path.join(scratch, "files")
    arrive(spark, source, ROWS, "all")
    merged = streams.follow_merged_leads(spark, f"{source}/*", os.path.join(scratch, "m"), os.path.join(scratch, "m-progress"))
    counted = streams.follow_daily_lead_counts(spark, f"{source}/*", os.path.join(scratch, "c"), os.path.join(scratch, "c-progress"))
    exchanges = [t._jdf.queryExecution().executedPlan().toString().count("Exchange ") for t in (merged, counted)]
    assert exchanges == [0, 1]


def test_stored_tables_are_well_compressed(spark, scratch):
    tables = [materialize(spark.range(3)), VersionedStore(spark, scratch).replace_table("t", spark.range(3)),
              VersionedStore(spark, scratch).write_table(os.path.join(scratch, "v"), "t", spark.range(3))]
    assert all(name.endswith(".zstd.parquet") for t in tables for name in t.inputFiles())
