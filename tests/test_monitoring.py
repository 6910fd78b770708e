"""Address slips, customer reach, load alarms and rate explanations against direct computation. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from statistics import median

import numpy as np

from leadline.operators import intake, rate_changes, reach, spelling

DAY = dt.date(2024, 1, 1)


# Addresses -----------------------------------------------------------------------------
def one_slip(a, b):
    """Whether one insertion, deletion, replacement or swap of neighbours turns a into b."""
    if len(a) == len(b):
        differ = [i for i in range(len(a)) if a[i] != b[i]]
        return len(differ) == 1 or (len(differ) == 2 and differ[1] == differ[0] + 1 and a[differ[0]] == b[differ[1]]
                                    and a[differ[1]] == b[differ[0]])
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_slips_equal_comparing_all_pairs(spark):
    rng = random.Random(1)
    emails = {"".join(rng.choice("abü1") for _ in range(rng.randint(1, 6))) + rng.choice(["@x", "@x", "@y", ""]) for _ in range(250)}
    emails |= {"aab@x", "ab@x", "ba@x", "aaaa", "aaa", "漢字@x", "字漢@x", "a😀", "a"}
    got = [tuple(r) for r in spelling.slips(spark.createDataFrame([(e,) for e in emails], "email string")).collect()]
    expected = {(a, b) for a, b in itertools.combinations(sorted(emails), 2) if one_slip(a, b)}
    assert len(got) == len(set(got)) and set(got) == expected


def test_remainders_are_different_numbers(spark):
    rows = spelling.remainders(spark.createDataFrame([(1, "anna@x"), (2, "")], "id long, email string"))
    assert dict(rows.dtypes) == {"id": "bigint", "rest": "bigint"}
    got = [tuple(r) for r in rows.collect()]
    assert len(got) == len(set(got)) and sorted(i for i, _ in got) == [1] * 6 + [2]


def test_misspelled_emails_count_rows(spark):
    leads = spark.createDataFrame([("anna1@x",), ("anna1@x",), ("anna2@x",), ("bob@x",), (None,)], "email string")
    contracts = spark.createDataFrame([("bbo@x",), ("anna1@x",)], "email string")
    got = {tuple(r) for r in spelling.misspelled_emails(leads, contracts).collect()}
    assert got == {("anna1@x", "anna2@x", 3, 1, True), ("bbo@x", "bob@x", 1, 1, False)}


# Reach -----------------------------------------------------------------------------------
def test_reach_of_every_span(spark):
    rng = random.Random(2)
    leads = [(f"{rng.randint(0, 3000)}@x", rng.choice(["a", "a", "b", None]), DAY + dt.timedelta(rng.choice([0, 3, 50, 51, 99, 250, 420])))
             for _ in range(6000)] + [(None, "a", DAY), ("1@x", "a", None), ("1@x", "c", DAY)]
    table = spark.createDataFrame(leads, "email string, source string, created_at date")
    got = {(r.day, r.source, r.days): (r.lead_rows, r.customers) for r in reach.trailing_reach(
        reach.daily_summaries(table), (1, 5, 64, 100, 365)).collect()}
    rows = [x for x in leads if None not in (x[0], x[2])]
    expected = {}
    for day, source, n in itertools.product({r[2] for r in rows}, {r[1] for r in rows}, (1, 5, 64, 100, 365)):
        own = [e for e, s, d in rows if s == source and 0 <= (day - d).days < n]
        if own:
            expected[day, source, n] = (len(own), len(set(own)))
    assert got.keys() == expected.keys()
    for key, (n, customers) in expected.items():
        assert got[key][0] == n and abs(got[key][1] - customers) <= max(1, 0.05 * customers)


# Loads ---------------------------------------------------------------------------------
def test_unusual_loads(spark):
    counts = {}
    for week in range(14):
        for weekday, n in enumerate((90, 80, 85, 80, 95, 20, 0)):
            counts[7 * week + weekday] = n + (week * 7 + weekday) % 3 * (n > 0)
    counts[7 * 10 + 1], counts[7 * 11 + 6], counts[7 * 12 + 4] = 0, 40, 300
    rows = [(" web ", dt.datetime(2024, 1, 1, 12) + dt.timedelta(d)) for d, n in counts.items() for _ in range(n)]
    rows += [(None, dt.datetime(2024, 1, 1)), (None, dt.datetime(2024, 4, 7, 1))]
    got = intake.unusual_load_days(spark.createDataFrame(rows, "source string, _loaded_at timestamp")).collect()
    assert len(got) == 2 * 98 and sum(r.lead_rows for r in got) == len(rows)
    web = {(r.load_date - DAY).days: r for r in got if r.source == "web"}
    assert {d for d, r in web.items() if r.unusual} == {71, 83, 88} and all(web[d].unusual is None for d in range(56))
    for d in range(56, 98):
        basis = [counts[d - 7 * w] for w in range(1, 9)]
        spread = median(abs(n - median(basis)) for n in basis)
        assert web[d].expected == median(basis)
        assert np.isclose(web[d].score, (counts[d] - median(basis)) / max(1.4826 * spread, median(basis) ** 0.5, 1))


# Rates ---------------------------------------------------------------------------------
MART = ("lead_id long, conversion_id long, email string, lead_month date, vertical string, source string, region string, "
        "is_last_touch boolean, signed_date date")


def mart(spark, rows):
    return spark.createDataFrame([(i, None, *r, dt.date(2024, 12, 1)) for i, r in enumerate(rows)], MART)


def test_segments_that_moved_the_rate(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["a@x", "b@y", None, "odd"]), dt.date(2024, rng.choice([1, 2, 3, 5, 12]), 1), rng.choice(["auto", "leben"]),
             rng.choice(["google", "direct", "*"]), rng.choice(["N", "unknown"]), rng.random() < 0.3) for _ in range(400)]
    got = {(r.lead_month, r["rank"]): tuple(r)[2:] for r in rate_changes.explain_rate_changes(mart(spark, rows)).collect()}

    def rate(part):
        return sum(r[5] for r in part) / len(part)

    expected = {}
    for month in (2, 3):
        now, before = ([r for r in rows if r[1].month == m] for m in (month, month - 1))
        change, effects = rate(now) - rate(before), []
        values = [sorted({f(r) for r in now + before}) for f in (lambda r: r[2], lambda r: r[3], lambda r: r[4], domain)]
        for fixed in itertools.product(*[[None, *v] for v in values]):
            def inside(r):
                return all(f in (None, v) for f, v in zip(fixed, (r[2], r[3], r[4], domain(r))))

            left = [[r for r in part if not inside(r)] for part in (now, before)]
            if any(fixed) and all(left) and any(map(inside, now + before)):
                effect = round(change - (rate(left[0]) - rate(left[1])), 9)
                effects.append((-abs(effect), sum(f is not None for f in fixed), tuple(f or "*" for f in fixed), effect))
        for rank, (_, _, names, effect) in enumerate(sorted(effects)[:5], 1):
            expected[dt.date(2024, month, 1), rank] = (*names, effect, change)
    assert got.keys() == expected.keys()
    for key, value in expected.items():
        assert got[key][:4] == value[:4] and np.allclose(got[key][4:], value[4:], atol=2e-9)


def domain(row):
    return row[0].rsplit("@", 1)[1] if row[0] and "@" in row[0] else "unknown"


def test_rate_intervals_equal_a_plain_bootstrap(spark):
    rng = random.Random(4)
    rows = [(f"{rng.randint(0, 150)}@x" if rng.random() < 0.9 else None, DAY, "auto", rng.choice(["a", "b", "b"]), "N", rng.random() < 0.2)
            for _ in range(600)] + [("hub@x", DAY, "auto", "a", "N", i < 40) for i in range(100)]
    result, = rate_changes.channel_rate_differences(mart(spark, rows)).collect()
    customers = {}
    for i, r in enumerate(rows):
        customers.setdefault(r[0] or i, np.zeros(4))[:] += [r[3] == "a", r[3] == "a" and r[5], r[3] == "b", r[3] == "b" and r[5]]
    counts = np.array(list(customers.values()))
    total = counts.sum(axis=0)
    sums = np.random.default_rng(0).poisson(1, (40_000, len(counts))) @ counts
    differences = sums[:, 1] / sums[:, 0] - sums[:, 3] / sums[:, 2]
    assert np.isclose(result.rate_a, total[1] / total[0]) and np.isclose(result.difference, total[1] / total[0] - total[3] / total[2])
    for bound, low, high in ((result.low, 1, 4), (result.high, 96, 99)):
        assert np.percentile(differences, low) <= bound <= np.percentile(differences, high)
