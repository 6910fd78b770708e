"""Lags of leads before signing, and counts by day, against brute force over random made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from statistics import median

import pytest

from leadline.operators import analyses, profiling, quality

START = dt.date(2024, 1, 1)
VERTICALS = ["auto", "leben", "unknown"]


@pytest.fixture(scope="module")
def rows():
    """One address holds half of all leads; some dates and links are missing."""
    rng = random.Random(11)

    def day():
        return None if rng.random() < 0.05 else START + dt.timedelta(days=rng.randint(0, 150))

    def email():
        return rng.choice(["hot@x.example"] * 4 + ["a@x.example", "b@x.example", "c@x.example", None])

    leads = [(i, email(), day(), rng.choice(VERTICALS), rng.choice(["google", "direct"])) for i in range(150)]
    deals = [(1000 + i, rng.choice([None, 999, *range(150)]), email(), day(), "active") for i in range(60)]
    return leads, deals


@pytest.fixture(scope="module")
def tables(spark, rows):
    leads, deals = rows
    return (spark.createDataFrame(deals, "conversion_id long, lead_id long, email string, signed_date date, status string"),
            spark.createDataFrame(leads, "lead_id long, email string, lead_date date, vertical string, source string"))


def all_lags(rows):
    leads, deals = rows
    vertical = {lead[0]: lead[3] for lead in leads}
    return [(c, i, (signed - day).days, "linked" if i == link else "other")
            for c, link, mail, signed, _ in deals if vertical.get(link, "unknown") != "unknown" and mail and signed
            for i, lead_mail, day, v, _ in leads if lead_mail == mail and v == vertical[link] and day and day <= signed]


def test_lag_reports_equal_brute_force(rows, tables):
    want = all_lags(rows)
    assert sorted(tuple(r) for r in profiling.touch_lags(*tables).collect()) == sorted(want)
    counts = profiling.lag_counts(*tables).cache()
    assert {(r.label, r.lag_days): r.leads for r in counts.collect()} == Counter((label, lag) for _, _, lag, label in want)

    linked = [lag for _, _, lag, label in want if label == "linked"]
    assert profiling.infer_attribution_window(counts).first()[:] == (
        len(linked), min(linked), median(linked), max(linked), len(want) - len(linked))
    assert {(r.label, r.bin_start, r.bin_end): r.leads for r in profiling.lag_histogram(counts).collect()} == Counter(
        (label, (lag - 1) // 5 * 5 + 1, (lag - 1) // 5 * 5 + 5) for _, _, lag, label in want if 1 <= lag <= 120)
    assert {r.window_days: (r.linked, r.others) for r in profiling.window_sensitivity(counts).collect()} == {
        w: (sum(lag <= w for lag in linked), sum(lag <= w and label == "other" for _, _, lag, label in want))
        for w in (14, 28, 40, 55, 56, 70, 120)}

    own = {c: (i, lag) for c, i, lag, label in want if label == "linked"}
    assert sorted(tuple(r) for r in profiling.intervening_leads(*tables).collect()) == sorted(
        (c, own[c][0], i, lag) for c, i, lag, label in want if label == "other" and c in own and lag < own[c][1])


def test_lag_reports_of_no_contracts(tables):
    contracts, leads = tables
    counts = profiling.lag_counts(contracts.limit(0), leads)
    assert profiling.infer_attribution_window(counts).first()[:] == (0, None, None, None, 0)
    assert [r[1:] for r in profiling.window_sensitivity(counts).collect()] == [(0, 0)] * 7


def test_next_lead_and_close_contracts_equal_brute_force(rows, tables):
    leads, deals = rows
    vertical = {lead[0]: lead[3] for lead in leads}
    known = [(c, mail, vertical[link], signed) for c, link, mail, signed, _ in deals
             if vertical.get(link, "unknown") != "unknown" and mail and signed]
    gaps = [min(days) for _, mail, v, signed in known
            if (days := [(x[2] - signed).days for x in leads if x[1] == mail and x[3] == v and x[2] and x[2] > signed])]
    assert profiling.next_lead_after_signing(*tables).first()[:] == (len(gaps), min(gaps), median(gaps))
    assert sorted(tuple(r) for r in profiling.close_contract_pairs(*tables).collect()) == sorted(
        (m, v, a, b, (t - s).days) for a, m, v, s in known for b, n, w, t in known
        if a != b and (m, v) == (n, w) and 0 <= (t - s).days <= 40)


def test_orphans_count_leads_in_their_window(spark, rows, tables):
    leads, deals = rows
    taken = {i: 1000 + i % 20 for i in range(0, 150, 3)}
    mart = spark.createDataFrame([(*lead[:3], taken.get(lead[0]), lead[0] in taken) for lead in leads],
                                 "lead_id long, email string, lead_date date, conversion_id long, is_converted boolean")
    want = {}
    for c, _, mail, signed, _ in deals:
        if c not in taken.values():
            near = [lead[0] in taken for lead in leads if mail and signed and lead[1] == mail and lead[2]
                    and 0 <= (signed - lead[2]).days <= 40]
            want[c] = (len(near), sum(near))
    got = {r.conversion_id: (r.leads_in_window, r.already_touchpoints_of_another_contract)
           for r in analyses.orphan_candidates(tables[0], mart).collect()}
    assert got == want


def test_repeated_contracts_are_counted_as_listed(spark, rows):
    _, deals = rows
    mart = spark.createDataFrame([(c, mail, "auto", signed, True) for c, _, mail, signed, _ in deals],
                                 "conversion_id long, email string, vertical string, signed_date date, is_last_touch boolean")
    listed = quality.check_repeated_contracts(mart).count()
    assert listed > 0 and quality.count_repeated_contracts(mart).first().failures == listed


def test_names_with_two_domains(spark):
    leads = spark.createDataFrame([(1, "eva@x.example"), (1, "eva@x.example"), (2, "eva@y.example"), (3, "max@x.example"),
                                   (4, None), (5, "eva")], "lead_id long, email string")
    assert sorted(tuple(r) for r in profiling.multi_domain_leads(leads).collect()) == [
        (1, "eva@x.example", "eva", 3), (2, "eva@y.example", "eva", 3), (5, "eva", "eva", 3)]
