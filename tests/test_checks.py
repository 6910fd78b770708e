"""Single checks, counts and loads with known answers. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import random

import pytest
from pyspark.sql import functions as F

from leadline.operators import quality
from leadline.sources import csv_exports

DAY = dt.date(2024, 1, 1)


def failures(*results):
    return {r.check_name: (r.failures, r.status) for r in quality.with_status(list(results)).collect()}


def test_relationship_range_and_combination_checks(spark):
    child = spark.createDataFrame([(1, 5), (2, 0), (9, 11), (9, None), (None, 3)], "key int, n int")
    parent = spark.createDataFrame([(1,), (2,), (2,), (None,)], "id int")
    good = child.where("key < 9")
    assert failures(
        quality.relationship_check(child, "key", parent, "id", "t", "orphans"),
        quality.relationship_check(good, "key", parent, "id", "t", "no_orphans"),
        quality.row_checks(child, "t", [("range", quality.out_of_range("n", 1, 10), quality.STRICT),
                                        ("wide_range", quality.out_of_range("n", 0, 11), quality.STRICT),
                                        ("lower_bound", quality.out_of_range("n", 5), quality.Severity(0, 2))]),
    ) == {"orphans": (2, "error"), "no_orphans": (0, "pass"), "range": (2, "error"), "wide_range": (0, "pass"), "lower_bound": (2, "warn")}
    grain = spark.createDataFrame([("a", 1), ("a", 2), ("b", 1), ("a", 1), ("a", 1), (None, 1), (None, 1)], "x string, y int")
    assert failures(quality.unique_check(grain, "t", "pairs", ["x", "y"]),
                    quality.unique_check(grain.distinct(), "t", "distinct_pairs", ["x", "y"])) == {
        "pairs": (2, "error"), "distinct_pairs": (0, "pass")}


def test_last_touch_and_domain_checks(spark):
    mart = spark.createDataFrame([(1, 10, False), (2, 10, True), (3, 11, True), (4, None, False)],
                                 "lead_id long, conversion_id long, is_last_touch boolean")
    contracts = spark.createDataFrame([(10, 1), (11, 3), (12, None)], "conversion_id long, lead_id long")
    assert [tuple(r) for r in quality.check_linked_is_last_touch(mart, contracts).collect()] == [(10, 1, 2)]
    customers = spark.createDataFrame([("eva@a.net",), ("eva@b.net",), ("ben@a.net",), (None,)], "customer_email string")
    assert [tuple(r) for r in quality.check_one_domain_per_name(customers).collect()] == [("eva", 2)]


def test_repeated_contracts_equal_all_pairs(spark):
    rng = random.Random(6)
    rows = [(i, rng.choice(["a@x", "b@x"]), rng.choice(["auto", "leben"]), DAY + dt.timedelta(rng.randint(0, 200)), rng.random() < 0.9)
            for i in range(120)]
    mart = spark.createDataFrame(rows, "conversion_id long, email string, vertical string, signed_date date, is_last_touch boolean")
    ordered = sorted((r for r in rows if r[4]), key=lambda r: (r[3], r[0]))
    expected = {(a[1], a[2], a[0], b[0], (b[3] - a[3]).days) for a, b in itertools.combinations(ordered, 2)
                if a[1:3] == b[1:3] and (b[3] - a[3]).days <= 40}
    got = [tuple(r) for r in quality.check_repeated_contracts(mart).collect()]
    assert len(got) == len(expected) and set(got) == expected
    assert quality.count_repeated_contracts(mart).first().failures == len(expected)


@pytest.mark.parametrize("broken", [False, True])
def test_large_exports_are_read_in_parallel_unless_a_field_holds_a_line_break(spark, scratch, broken):
    path, rows = os.path.join(scratch, "leads.csv"), 20_000
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write("lead_id,email,vertical,source,created_at,region\n")
        file.writelines(f'{i},"a ""{i}"", b@x.de",,"",2024-01-05,Talgau\n' for i in range(rows))
        if broken:
            file.write('x,"two\nlines",,,,\n')
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        table = csv_exports.read_raw_leads(spark, path, dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc))
        parts = table.select(F.spark_partition_id()).distinct().count()
        assert table.count() == rows + broken and (parts == 1 if broken else parts > 5)
        row = table.where("lead_id = '7'").first()
        assert (row.email, row.vertical, row.source) == ('a "7", b@x.de', None, "")
        assert table.where("email = 'two\nlines'").count() == broken
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
