"""Analyses that test the assumptions behind attribution.

* how the conversion rate changes when pending contracts are left out;
* which unattributed contracts could still be matched to leads by e-mail;
* whether slash dates are month-first, judged by the signing lags each reading implies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadline import ATTRIBUTION_WINDOW_DAYS
from leadline.functions.dates import DATE_FORMATS_BY_SHAPE, DAY_FIRST_FORMATS_BY_SHAPE, parse_date_by_shape
from leadline.functions.rates import pct_1dp
from leadline.functions.text import clean
from leadline.operators.bands import band_join


def rate_without_pending(mart: DataFrame) -> DataFrame:
    """Conversion rate with all contracts and with only active and cancelled ones."""
    last = F.col("is_last_touch")
    settled = last & F.col("contract_status").isin("active", "cancelled")
    agg = mart.agg(F.count(F.lit(1)).alias("leads"), F.count_if(last).alias("conversions"),
                   F.count_if(settled).alias("conversions_without_pending"))
    return agg.select("leads", "conversions", pct_1dp("conversions", "leads").alias("conversion_rate_pct"),
                      "conversions_without_pending",
                      pct_1dp("conversions_without_pending", "leads")
                      .alias("conversion_rate_without_pending_pct"))


def orphan_candidates(contracts: DataFrame, mart: DataFrame,
                      window_days: int = ATTRIBUTION_WINDOW_DAYS) -> DataFrame:
    """Per unattributed contract: leads of its e-mail in its window, and those already taken.

    Leads are counted per e-mail and day before the window lookup, so one orphan meets at
    most one row for each day of its window; orphans without any lead keep a row with zeros.
    """
    attributed = mart.where(F.col("conversion_id").isNotNull()).select("conversion_id").distinct()
    orphans = contracts.join(attributed, "conversion_id", "left_anti")
    heads = orphans.select("conversion_id", "status").distinct()
    probes = orphans.select("conversion_id", "status", "email", "signed_date").distinct()
    leads = (mart.where(F.col("email").isNotNull()).groupBy("email", "lead_date")
             .agg(F.count(F.lit(1)).alias("leads"), F.count_if("is_converted").alias("taken")))
    pairs = band_join(probes, leads, ["email"], "signed_date", "lead_date", -window_days, 0)
    counts = (pairs.groupBy(F.col("l_conversion_id").alias("conversion_id"),
                            F.col("l_status").alias("status"))
              .agg(F.sum("r_leads").alias("leads_in_window"),
                   F.sum("r_taken").alias("already_touchpoints_of_another_contract")))
    joined = heads.alias("h").join(
        counts.alias("c"),
        (F.col("h.conversion_id") == F.col("c.conversion_id"))
        & F.col("h.status").eqNullSafe(F.col("c.status")), "left")
    return joined.select(F.col("h.conversion_id").alias("conversion_id"), F.col("h.status").alias("status"),
                         F.coalesce("c.leads_in_window", F.lit(0)).cast("long").alias("leads_in_window"),
                         F.coalesce("c.already_touchpoints_of_another_contract", F.lit(0)).cast("long")
                         .alias("already_touchpoints_of_another_contract"))


READINGS = {"month-first (staging)": DATE_FORMATS_BY_SHAPE, "day-first": DAY_FIRST_FORMATS_BY_SHAPE}


def date_convention_check(raw_leads: DataFrame, raw_contracts: DataFrame) -> DataFrame:
    """Per reading of slash dates: linked pairs, invalid dates, signed before lead, lag range."""
    leads = raw_leads.select(clean("lead_id").cast("bigint").alias("lead_id"),
                             F.col("created_at")).distinct()
    deals = (raw_contracts.where(clean("lead_id").isNotNull())
             .select(clean("lead_id").cast("bigint").alias("lead_id"), F.col("signed_date")).distinct())
    pairs = deals.join(leads, "lead_id", "inner")
    parts = []
    for name, formats in READINGS.items():
        lead_day = parse_date_by_shape("created_at", formats)
        sign_day = parse_date_by_shape("signed_date", formats)
        read = pairs.select(lead_day.alias("l"), sign_day.alias("s"))
        both = F.col("l").isNotNull() & F.col("s").isNotNull()
        lag = F.when(both, F.datediff("s", "l")).cast("long")
        parts.append(read.agg(
            F.lit(name).alias("slash_dates_read"), F.count(F.lit(1)).alias("contracts"),
            F.count_if(~both).alias("not_a_valid_date"),
            F.count_if(both & (F.col("s") < F.col("l"))).alias("signed_before_lead"),
            F.min(lag).alias("min_days_to_sign"), F.max(lag).alias("max_days_to_sign")))
    return parts[0].unionByName(parts[1])
