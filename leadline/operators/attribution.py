"""Lead attribution: credit each signed contract to earlier leads of the same person.

Rules, with W the attribution window in days:

1. A contract whose ``lead_id`` names a merged lead is *linked*; it takes that lead's
   vertical and keeps its own e-mail. Other contracts (orphans) are not attributed.
2. The linked lead is always a touch of its contract, whatever its date or e-mail.
3. Another lead is a candidate touch of a contract if e-mail and vertical match, the
   vertical is known, and ``signed_date - W <= lead_date <= signed_date``.
4. A lead that any contract names goes only to the contracts naming it. Any other
   lead goes to its candidate contract with the smallest ``(signed_date, conversion_id)``.
5. First and last touch are the smallest and largest ``(lead_date, lead_id)`` of a
   contract (undated leads order after dated ones).
6. Every lead is output once, or once per contract naming it.

Scale notes. The literal rule 3 is a range join whose cost is leads x contracts per
(e-mail, vertical); one shared agency address can hold a large share of all rows, so
that product must never be formed. Rule 4 only needs, for each unnamed lead, the
*first* contract signed on or after its day. Per (e-mail, vertical) the first contract of
each signing day therefore takes the leads of a span of days of its own, from the day
after the signing day before it, and spans never overlap. Leads look up their span by
equal (e-mail, vertical, stretch of days), so a busy address is spread over its
stretches, and each lead meets at most one contract per day of a stretch.

All columns of a lead travel with it, once to its copies and contracts by lead id and once
to its span, so nothing has to be joined back to the leads afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadline import ATTRIBUTION_WINDOW_DAYS
from leadline.sources.checkpoints import materialize
from leadline.operators.staging import UNKNOWN, merge_duplicate_leads

MART_COLUMNS = [
    "lead_id", "lead_date", "lead_month", "vertical", "source", "region", "email",
    "is_converted", "conversion_id", "is_first_touch", "is_last_touch", "signed_date",
    "contract_status", "premium", "days_to_sign",
]

LEAD_COLUMNS = ["lead_id", "lead_date", "vertical", "source", "region", "email"]
CREDIT_COLUMNS = ["conversion_id", "signed_date", "contract_status", "premium"]


def first_key(date_col: str, id_col: str) -> Column:
    """Ascending (date, id) order with undated rows last, as a comparable struct."""
    return F.struct(F.col(date_col).isNull().alias("undated"), F.col(date_col).alias("d"),
                    F.col(id_col).alias("i"))


def last_key(date_col: str, id_col: str) -> Column:
    """Descending (date, id) order with undated rows last: the maximum is the latest dated."""
    return F.struct(F.col(date_col).isNotNull().alias("dated"), F.col(date_col).alias("d"),
                    F.col(id_col).alias("i"))


def one_row_per_contract(contracts: DataFrame) -> DataFrame:
    """One staged row per conversion id.

    Deliveries should hold one row per contract; where one id carries differing rows,
    attribution uses the row with the earliest signing day, then the smallest lead id,
    e-mail, premium and status (NULLs last), so that every contract is credited once.
    """
    order = []
    for c in ("signed_date", "lead_id", "email", "premium", "status"):
        order += [F.col(c).isNull().alias(f"{c}_missing"), F.col(c).alias(c)]
    return (contracts.groupBy("conversion_id")
            .agg(F.min(F.struct(*order)).alias("r"))
            .select("conversion_id", "r.lead_id", "r.email", "r.premium", "r.signed_date", "r.status"))


def with_naming_contracts(merged_leads: DataFrame, contracts: DataFrame) -> DataFrame:
    """Every merged lead once, or once per contract naming it, with that contract's columns."""
    naming = one_row_per_contract(contracts.where(F.col("conversion_id").isNotNull())).select(
        "lead_id", "conversion_id", "signed_date", F.col("status").alias("contract_status"), "premium",
        F.col("email").alias("contract_email"))
    return merged_leads.join(naming, "lead_id", "left")


def contract_spans(linked: DataFrame, window_days: int) -> DataFrame:
    """Per (e-mail, known vertical) the days whose leads go to each contract: ``from_day`` to ``signed_date``.

    Among contracts of one day the smallest conversion id wins.
    """
    first_of_day = (linked
                    .where((F.col("vertical") != UNKNOWN) & F.col("contract_email").isNotNull()
                           & F.col("signed_date").isNotNull())
                    .groupBy(F.col("contract_email").alias("email"), "vertical", "signed_date")
                    .agg(F.min(F.struct("conversion_id", "premium", "contract_status")).alias("c")))
    before = F.lag("signed_date").over(Window.partitionBy("email", "vertical").orderBy("signed_date"))
    return first_of_day.select(
        "email", "vertical", "signed_date", "c.*",
        F.greatest(F.date_sub("signed_date", window_days), F.date_add(before, 1)).alias("from_day"))


def credit_free_leads(free: DataFrame, linked: DataFrame, window_days: int) -> DataFrame:
    """Leads that no contract names, each with the earliest contract of its window or none."""
    def stretch(day: str) -> Column:
        return F.floor(F.unix_date(day) / F.lit(window_days + 1))

    can_match = ((F.col("vertical") != UNKNOWN) & F.col("email").isNotNull() & F.col("lead_date").isNotNull()
                 & F.col("lead_id").isNotNull())
    spans = contract_spans(linked, window_days).withColumn(
        "stretch", F.explode(F.sequence(stretch("from_day"), stretch("signed_date")))).alias("s")
    leads = free.where(can_match).withColumn("stretch", stretch("lead_date")).alias("l")
    same = [F.col(f"l.{c}") == F.col(f"s.{c}") for c in ("email", "vertical", "stretch")]
    credited = leads.join(spans, [*same, F.col("lead_date").between(F.col("from_day"), F.col("signed_date"))], "left")
    others = free.where(~F.coalesce(can_match, F.lit(False)))
    return (credited.select(*[f"l.{c}" for c in LEAD_COLUMNS], *CREDIT_COLUMNS)
            .unionByName(others.select(*LEAD_COLUMNS), allowMissingColumns=True))


def mark_first_last_touch(touches: DataFrame) -> DataFrame:
    """Flags the first and last touch of every contract, whose touches lie within one window of days."""
    contract = Window.partitionBy("conversion_id")
    return (touches
            .withColumn("first", F.min(first_key("lead_date", "lead_id")).over(contract))
            .withColumn("last", F.max(last_key("lead_date", "lead_id")).over(contract))
            .withColumn("is_first_touch", F.col("lead_id") == F.col("first.i"))
            .withColumn("is_last_touch", F.col("lead_id") == F.col("last.i"))
            .drop("first", "last"))


def attribute(merged_leads: DataFrame, contracts: DataFrame,
              window_days: int = ATTRIBUTION_WINDOW_DAYS) -> DataFrame:
    """The lead mart from merged leads and staged contracts."""
    leads = materialize(with_naming_contracts(merged_leads, contracts), "named_leads")
    linked = leads.where(F.col("conversion_id").isNotNull())
    free = leads.where(F.col("conversion_id").isNull()).select(*LEAD_COLUMNS)
    credited = materialize(credit_free_leads(free, linked, window_days), "credited_leads")
    touches = mark_first_last_touch(linked.select(*LEAD_COLUMNS, *CREDIT_COLUMNS).unionByName(
        credited.where(F.col("conversion_id").isNotNull())))
    rest = credited.where(F.col("conversion_id").isNull()).withColumns(
        {"is_first_touch": F.lit(False), "is_last_touch": F.lit(False)})
    return touches.unionByName(rest).withColumns({
        "lead_month": F.trunc("lead_date", "month"), "is_converted": F.col("conversion_id").isNotNull(),
        "days_to_sign": F.datediff("signed_date", "lead_date").cast("long")}).select(*MART_COLUMNS)


def lead_attribution(staged_leads: DataFrame, staged_contracts: DataFrame,
                     window_days: int = ATTRIBUTION_WINDOW_DAYS) -> DataFrame:
    """Every lead with the contract it is credited to, touch flags and days to sign."""
    return attribute(merge_duplicate_leads(staged_leads), staged_contracts, window_days)


def attribution_cutoff(mart: DataFrame) -> DataFrame:
    """One row: the latest signing day of any attributed contract (NULL if none)."""
    return mart.agg(F.max("signed_date").alias("cutoff"))
