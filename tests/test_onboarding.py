"""First builds on unfamiliar exports and the settings later builds take from them. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from leadline.operators import profiling, staging
from leadline.plans import onboarding
from leadline.plans.settings import BuildSettings, read_settings
from leadline.sources.store import VersionedStore

LOADED = dt.datetime(2025, 2, 15, 5, 30)
LEADS = "lead_id string, email string, vertical string, source string, created_at string, region string, _loaded_at timestamp"
CONTRACTS = ("conversion_id string, lead_id string, email string, premium string, signed_date string, status string, "
             "_loaded_at timestamp")


def exports(spark, leads, contracts):
    return (spark.createDataFrame([(*r, LOADED) for r in leads], LEADS),
            spark.createDataFrame([(*r, LOADED) for r in contracts], CONTRACTS))


def good_exports(spark):
    # Day-first slashes and letters between the parts, neither of which is a registered format.
    leads = [("1", "a@x.de", "auto", "google", "23/01/2024", "Talgau"), ("2", "b@x.de", " ", "direct", "02/03/2024", "Talgau"),
             ("3", "c@x.de", "leben", "google", "2024T05T23", None), ("3", "c@x.de", "leben", "google", "2024T05T23", None),
             ("4", "d@x.de", "boat", "google", "05/02/2024", "Talgau"), ("5", "e@x.de", "auto", None, "2024-13-45", "Talgau")]
    contracts = [("10", "1", "a@x.de", "100.00", "05/02/2024", "active"), ("11", "1", "a@x.de", "?", "05/02/2024", "active")]
    return exports(spark, leads, contracts)


@pytest.mark.parametrize("separator", list("/-.T' _[#dMy") + ["é"])
def test_dates_with_any_separator_are_read(spark, separator):
    values = [separator.join(p) for p in (("2024", "05", "23"), ("2024", "06", "07"))] + ["2024-02-30"]
    leads, contracts = exports(spark, [(str(i), "a", None, None, v, None) for i, v in enumerate(values)], [])
    formats = profiling.formats_by_shape(profiling.infer_date_formats(profiling.date_format_evidence(leads, contracts)))
    got = [r.created_at for r in staging.stage_leads(leads, formats).orderBy("lead_id").collect()]
    assert got == [dt.date(2024, 5, 23), dt.date(2024, 6, 7), None]


def test_two_formats_of_one_shape_stop_the_build(spark, scratch):
    leads, contracts = exports(spark, [("1", "a", None, None, "23/01/2024", None), ("2", "a", None, None, "01/23/2024", None)],
                               [("10", "1", "a", "1.00", "05/02/2024", "active")])
    with pytest.raises(Exception, match="several formats"):
        onboarding.onboard_exports(spark, leads, contracts, scratch)
    assert read_settings(VersionedStore(spark, scratch)) == BuildSettings()
