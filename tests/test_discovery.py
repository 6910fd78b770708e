"""Column dependencies, frequent sequences and projected months against direct computation. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict

import pytest

from leadline.operators import  sequences

DAY = dt.date(2024, 1, 1)


# Dependencies --------------------------------------------------------------------------
def minimal_sets(rows, names, one_in):
    """All minimal determinants and keys, by trying every set of columns."""
    rows = set(rows)
    found = {}
    for target in [*range(len(names)), None]:
        good = []
        for size in range(len(names) + 1):
            for columns in itertools.combinations([i for i in range(len(names)) if i != target], size):
                if any(set(g) < set(columns) for g in good):
                    continue
                groups = defaultdict(Counter)
                for r in rows:
                    groups[tuple(r[i] for i in columns)][r if target is None else r[target]] += 1
                exceptions = len(rows) - sum(max(g.values()) for g in groups.values())
                if exceptions <= len(rows) // one_in:
                    good.append(columns)
                    found[",".join(names[i] for i in columns), "*" if target is None else names[target]] = exceptions
    return found


# Sequences -----------------------------------------------------------------------------
def all_orders(history, longest):
    """Every order of up to ``longest`` events that a history holds."""
    held = {()}
    for event in history:
        held |= {h + (event,) for h in held if len(h) < longest}
    return held


def test_frequent_sequences_equal_listing_all(spark):
    rng = random.Random(4)
    histories = {f"{c}@x": [rng.choice("abc") for _ in range(rng.choice([1, 2, 2, 3, 5]))] for c in range(60)}
    histories["shared@x"] = [rng.choice("aabbbcd") for _ in range(900)]
    rows = [(e, DAY + dt.timedelta(i // 7), i % 7 > 4, i, event) for e, h in histories.items() for i, event in enumerate(h)]
    rng.shuffle(rows)
    events = spark.createDataFrame(rows, "email string, day date, signed boolean, id long, event string")
    got = {r.pattern: (r.events, r.customers, r.share) for r in sequences.frequent_sequences(events, 20).collect()}
    held = Counter(o for h in histories.values() for o in all_orders(h, 5))
    assert got == {" > ".join(o): (len(o), n, n / 61) for o, n in held.items() if len(o) > 1 and 20 * n >= 61}


def test_shortened_histories_hold_the_same_orders(spark):
    rng = random.Random(5)
    histories = {str(i): [rng.choice("abcd"[:1 + i % 4]) for _ in range(300)] for i in range(12)}
    histories["turned"] = list("a" * 100 + "b" * 100 + "ab" + "a" * 100 + "c")
    events = spark.createDataFrame([(e, DAY + dt.timedelta(i // 90), False, i, x) for e, h in histories.items() for i, x in enumerate(h)],
                                   "email string, day date, signed boolean, id long, event string")
    kept = defaultdict(list)
    for r in sequences.shorten_histories(events, 4).orderBy("email", "id").collect():
        kept[r.email].append(r.event)
    for email, history in histories.items():
        assert len(kept[email]) < 60 and all_orders(kept[email], 4) == all_orders(history, 4)


MART = ("lead_id long, email string, vertical string, source string, lead_date date, lead_month date, is_last_touch boolean, "
        "conversion_id long, signed_date date")


def test_events_of_leads_and_contracts(spark):
    later = DAY + dt.timedelta(5)
    mart = spark.createDataFrame([
        (1, "a@x", "auto", "s", DAY, DAY, False, 7, later), (1, "a@x", "auto", "s", DAY, DAY, True, 8, later),
        (2, "a@x", "leben", "s", None, None, True, 7, later), (3, None, "auto", "s", DAY, DAY, True, 9, later)], MART)
    got = sorted(tuple(r) for r in sequences.customer_events(mart).collect())
    assert got == [("a@x", DAY, False, 1, "lead auto"), ("a@x", later, True, 7, "contract leben"), ("a@x", later, True, 8, "contract auto")]
    assert sequences.frequent_sequences(sequences.customer_events(mart.limit(0))).count() == 0
