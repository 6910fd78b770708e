"""Small hand-built scenarios for staging, attribution, journeys and customers.

All e-mail addresses, ids and values below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from leadline.operators import attribution, journeys, staging

LEAD_SCHEMA = "lead_id string, email string, vertical string, source string, created_at string, region string"
CONTRACT_SCHEMA = ("conversion_id string, lead_id string, email string, premium string, "
                   "signed_date string, status string")


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def leads_df(spark, rows):
    return spark.createDataFrame(rows, LEAD_SCHEMA)


def contracts_df(spark, rows):
    return spark.createDataFrame(rows, CONTRACT_SCHEMA)


def mart_of(spark, lead_rows, contract_rows, window=40):
    leads = staging.stage_leads(leads_df(spark, lead_rows))
    conv = staging.stage_conversions(contracts_df(spark, contract_rows))
    return attribution.lead_attribution(leads, conv, window), conv


def test_lead_cleaning(spark):
    rows = [(" 42", "  Anna.X@Example.COM\t", None, " google", "2024-01-01", "  "),
            ("43", "ÜBER@EXAMPLE.COM", "Auto", "direct", "2024-01-01", "Nordgau")]
    out = {r.lead_id: r for r in staging.stage_leads(leads_df(spark, rows)).collect()}
    assert out[42].email == "anna.x@example.com" and out[42].region is None
    assert out[42].vertical is None and out[42].source == "google"
    assert out[43].email == "über@example.com" and out[43].vertical == "Auto"


def test_bad_id_fails_the_job(spark):
    rows = [("12a", "a@x.example", "auto", "google", "2024-01-01", "R")]
    with pytest.raises(Exception):
        staging.stage_leads(leads_df(spark, rows)).collect()


def test_window_edges_and_ties(spark):
    a = "a@x.example"
    lead_rows = [("1", a, "auto", "google", "2024-06-30", "R"),   # same day as signing
                 ("2", a, "auto", "google", "2024-05-21", "R"),   # exactly W days before
                 ("3", a, "auto", "google", "2024-05-20", "R"),   # W + 1 days before
                 ("4", a, "auto", "google", "2024-06-01", "R"),
                 ("5", a, "auto", "direct", "2024-06-01", "R"),
                 ("7", a, "auto", "google", "2024-06-15", "R")]
    contract_rows = [("21", "7", a, "1", "2024-06-30", "active"), ("20", None, a, "1", "2024-06-30", "active")]
    mart, _ = mart_of(spark, lead_rows, contract_rows)
    got = {r.lead_id: (r.conversion_id, r.is_first_touch, r.is_last_touch) for r in mart.collect()}
    assert got[1] == (21, False, True)
    assert got[2] == (21, True, False)
    assert got[3] == (None, False, False)
    assert got[4][0] == 21 and got[5][0] == 21


def test_two_contracts_name_one_lead(spark):
    a = "a@x.example"
    mart, _ = mart_of(spark, [("1", a, "auto", "google", "2024-06-01", "R")],
                      [("30", "1", a, "1", "2024-06-10", "active"), ("31", "1", a, "1", "2024-06-12", "active")])
    assert sorted(r.conversion_id for r in mart.collect()) == [30, 31]


def test_linked_lead_with_unknown_vertical_is_the_only_touch(spark):
    a = "a@x.example"
    mart, _ = mart_of(spark, [("1", a, None, "google", "2024-06-01", "R"),
                              ("2", a, None, "google", "2024-06-05", "R")],
                      [("30", "1", a, "1", "2024-06-10", "active")])
    got = {r.lead_id: r.conversion_id for r in mart.collect()}
    assert got == {1: 30, 2: None}


def _mart_rows(spark, rows):
    schema = ("lead_id bigint, lead_date date, lead_month date, vertical string, source string, "
              "region string, email string, is_converted boolean, conversion_id bigint, "
              "is_first_touch boolean, is_last_touch boolean, signed_date date, contract_status string, "
              "premium decimal(12,2), days_to_sign bigint")
    out = []
    for lead_id, email, vertical, source, day, cid, first, last, signed in rows:
        ld = d(day)
        sd = d(signed) if signed else None
        out.append((lead_id, ld, ld.replace(day=1), vertical, source, "R", email, cid is not None, cid,
                    first, last, sd, "active" if cid else None, Decimal("1.00") if cid else None,
                    (sd - ld).days if sd else None))
    return spark.createDataFrame(out, schema)


def test_session_gaps_of_w_and_w_plus_one(spark):
    mart = _mart_rows(spark, [
        (1, "a", "auto", "google", "2024-01-01", None, False, False, None),
        (2, "a", "auto", "google", "2024-02-10", None, False, False, None),   # gap 40
        (3, "a", "auto", "google", "2024-03-22", None, False, False, None),   # gap 41
        (4, "a", "auto", "direct", "2024-03-22", None, False, False, None)])  # same day
    got = {r.journey_id: r.touchpoints for r in journeys.customer_journeys(mart, 40).collect()}
    assert got == {1: 2, 3: 2}
    merged = mart.select("lead_id", "email", "lead_date", "vertical", "source", "region")
    sessions = {r.lead_id: (r.session, r.gap_days) for r in journeys.sessionize_leads(merged, 40).collect()}
    assert sessions == {1: (1, None), 2: (1, 40), 3: (2, 41), 4: (2, 0)}


def test_dates_take_the_format_of_their_shape(spark):
    texts = ["2024-11-03", " 03.11.2024", "11/03/2024", "11/31/2024", "2024/11/03", "3.11.2024", "", None]
    rows = [(str(i), "p@q.example", "auto", "google", t, "Talgau") for i, t in enumerate(texts)]
    got = {r.lead_id: r.created_at for r in staging.stage_leads(leads_df(spark, rows)).collect()}
    assert got == {0: d("2024-11-03"), 1: d("2024-11-03"), 2: d("2024-11-03"), **dict.fromkeys(range(3, 8))}


def test_contracts_equal_after_cleaning_are_one_row(spark):
    rows = [("501", "31", "Nora@Shop.example ", "88,10", "05.07.2024", "aktiv"),
            ("501 ", "31", "nora@shop.example", "88.10", "2024-07-05", " ACTIVE"),
            ("502", " ", "nora@shop.example", "tbd", "07/06/2024", "pending"),
            ("502", None, "nora@shop.example", None, "2024-07-06", "cancelled")]
    got = sorted((r.conversion_id, r.lead_id, str(r.premium), r.status)
                 for r in staging.stage_conversions(contracts_df(spark, rows)).collect())
    assert got == [(501, 31, "88.10", "active"), (502, None, "None", "cancelled"), (502, None, "None", "pending")]


def test_lead_copies_agree_or_become_unknown(spark):
    copies = [("77", "kim@post.example", "leben", "direct", "2024-09-09", "Seenland"),
              ("77", " KIM@post.example", "leben", "google", "2024-09-08", None),
              ("78", "lee@post.example", "auto", "google", "2024-09-10", "Seenland")]
    got = {r.lead_id: tuple(r)[1:] for r in staging.merge_duplicate_leads(staging.stage_leads(leads_df(spark, copies))).collect()}
    assert got[77] == ("kim@post.example", d("2024-09-08"), "leben", "unknown", "Seenland")
    assert got[78] == ("lee@post.example", d("2024-09-10"), "auto", "google", "Seenland")


def test_a_lead_goes_to_its_own_contract_before_the_earliest(spark):
    """Two policies of one person: the later one names lead 203, which the earlier one would win by date."""
    kim = "kim@post.example"
    leads = [("201", kim, "leben", "google", "2024-08-02", "Talgau"), ("202", kim, "leben", "direct", "2024-09-01", "Talgau"),
             ("203", kim, "leben", "newsletter", "2024-08-20", "Talgau"), ("204", kim, "auto", "google", "2024-08-21", "Talgau")]
    contracts = [("900", "201", kim, "10", "2024-08-25", "active"), ("901", "203", kim, "10", "2024-09-05", "active")]
    mart, _ = mart_of(spark, leads, contracts)
    got = {r.lead_id: (r.conversion_id, r.is_first_touch, r.is_last_touch, r.days_to_sign) for r in mart.collect()}
    assert got == {201: (900, True, True, 23), 203: (901, True, False, 16), 202: (901, False, True, 4),
                   204: (None, False, False, None)}


def test_open_leads_form_sessions_and_contracts_form_paths(spark):
    mart = _mart_rows(spark, [
        (61, "u", "leben", "direct", "2024-04-01", None, False, False, None),
        (62, "u", "leben", "direct", "2024-05-12", None, False, False, None),
        (63, "u", "leben", "google", "2024-06-20", None, False, False, None),
        (64, "v", "auto", "newsletter", "2024-07-01", 300, True, False, "2024-07-30"),
        (65, "v", "auto", "google", "2024-07-15", 300, False, True, "2024-07-30")])
    got = {r.journey_id: (r.path, r.touchpoints, r.is_complete, r.days_to_convert)
           for r in journeys.customer_journeys(mart, 40).collect()}
    assert got == {61: ("direct", 1, True, None), 62: ("direct > google", 2, True, None),
                   64: ("newsletter > google", 2, True, 29)}


def plan_of(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_the_mart_is_not_joined_back_to_the_leads(spark, capsys):
    a = "a@x.example"
    mart, _ = mart_of(spark, [("1", a, "auto", "google", "2024-06-01", "R"), ("2", a, "auto", "google", "2024-06-05", "R")],
                      [("30", "1", a, "1", "2024-06-10", "active")])
    assert mart.count() == 2 and "Join" not in plan_of(mart, capsys)


def test_journeys_need_no_join_of_leads(spark, capsys):
    mart = _mart_rows(spark, [(1, "a", "auto", "google", "2024-01-01", None, False, False, None)])
    plan = plan_of(journeys.customer_journeys(mart, 40), capsys)
    assert plan.count("Join") == plan.count("BroadcastNestedLoopJoin") == 1  # the one-row cutoff
