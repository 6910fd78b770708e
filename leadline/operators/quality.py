"""Data-quality checks: declared per table, evaluated as few Spark jobs as possible.

A check counts violations; the count is compared with two thresholds. The status is
``error`` above ``error_if``, else ``warn`` above ``warn_if``, else ``pass``; a
warn-only check never errors. What counts as one violation follows the check kind:

* not-null, range and expression checks: one per offending row;
* unique checks: one per duplicated non-NULL value (or value tuple);
* accepted-values checks: one per distinct non-NULL value outside the set;
* relationship checks: one per child row whose non-NULL key has no parent.

Row-level checks of a table are fused into one aggregation (one scan); keyed checks
each need one grouped aggregation. Results are small: one row per check.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadline import ATTRIBUTION_WINDOW_DAYS
from leadline.functions.amounts import parse_amount
from leadline.functions.shapes import has_shape
from leadline.functions.text import clean, local_part, trimmed

RESULT_COLUMNS = ["table_name", "check_name", "failures", "status"]

VERTICALS = ["auto", "haushalt", "leben"]
SOURCES = ["google", "newsletter", "direct"]
STATUSES = ["active", "cancelled", "pending"]
# The nine sales regions of the lead export.
REGIONS = ["Nordgau", "Ostmark", "Suedtal", "Westfeld", "Seenland", "Bergland",
           "Waldviertel-Ost", "Talgau", "Hochmoor"]
DATE_SHAPES = ["9999-99-99", "99.99.9999", "99/99/9999"]
UNKNOWN = "unknown"


@dataclass(frozen=True)
class Severity:
    warn_if: int = 0
    error_if: int = 0
    warn_only: bool = False


STRICT = Severity()
WARN_ONLY = Severity(warn_only=True)


def _result(df_one_row_failures: DataFrame, table: str, name: str, sev: Severity) -> DataFrame:
    return df_one_row_failures.select(
        F.lit(table).alias("table_name"), F.lit(name).alias("check_name"),
        F.coalesce(F.col("failures").cast("long"), F.lit(0).cast("long")).alias("failures"),
        F.lit(sev.warn_if).alias("warn_if"), F.lit(sev.error_if).alias("error_if"),
        F.lit(sev.warn_only).alias("warn_only"))


def row_checks(df: DataFrame, table: str,
               checks: list[tuple[str, Column, Severity]]) -> DataFrame:
    """Row-level checks, ``(name, violation predicate, severity)``, in one aggregation.

    A row violates a check where its predicate is true; NULL predicates pass.
    """
    if not checks:
        return None
    counts = df.agg(*[F.count_if(F.coalesce(pred, F.lit(False))).alias(f"c{i}")
                      for i, (_, pred, _) in enumerate(checks)])
    meta = ", ".join(
        f"'{name}', c{i}, {sev.warn_if}, {sev.error_if}, {str(sev.warn_only).lower()}"
        for i, (name, _, sev) in enumerate(checks))
    return counts.selectExpr(
        f"stack({len(checks)}, {meta}) as (check_name, failures, warn_if, error_if, warn_only)"
    ).select(F.lit(table).alias("table_name"), "check_name",
             F.col("failures").cast("long").alias("failures"), "warn_if", "error_if", "warn_only")


def not_null(c: str, where: Column | None = None) -> Column:
    pred = F.col(c).isNull()
    return pred if where is None else (where & pred)


def out_of_range(c: str, lo=None, hi=None) -> Column:
    conds = []
    if lo is not None:
        conds.append(F.col(c) < F.lit(lo))
    if hi is not None:
        conds.append(F.col(c) > F.lit(hi))
    return reduce(lambda a, b: a | b, conds)


def unique_check(df: DataFrame, table: str, name: str, cols: list[str],
                 sev: Severity = STRICT, where: Column | None = None) -> DataFrame:
    """Duplicated non-NULL values (or tuples): one violation each."""
    rows = df if where is None else df.where(where)
    if len(cols) == 1:
        rows = rows.where(F.col(cols[0]).isNotNull())
    dup = rows.groupBy(*cols).count().where(F.col("count") > 1)
    return _result(dup.agg(F.count(F.lit(1)).alias("failures")), table, name, sev)


def accepted_check(df: DataFrame, table: str, name: str, col: str, values: list[str],
                   sev: Severity = STRICT) -> DataFrame:
    """Distinct non-NULL values outside ``values``: one violation each."""
    bad = df.where(F.col(col).isNotNull() & ~F.col(col).isin(values)).select(col).distinct()
    return _result(bad.agg(F.count(F.lit(1)).alias("failures")), table, name, sev)


def relationship_check(child: DataFrame, col: str, parent: DataFrame, field: str, table: str,
                       name: str, sev: Severity = STRICT) -> DataFrame:
    """Child rows whose non-NULL key is missing from the parent."""
    keys = parent.select(F.col(field).alias(col)).where(F.col(col).isNotNull()).distinct()
    orphans = child.where(F.col(col).isNotNull()).join(keys, col, "left_anti")
    return _result(orphans.agg(F.count(F.lit(1)).alias("failures")), table, name, sev)


def count_check(violations: DataFrame, table: str, name: str, sev: Severity = STRICT) -> DataFrame:
    """A check whose violations are the rows of ``violations``."""
    return _result(violations.agg(F.count(F.lit(1)).alias("failures")), table, name, sev)


def with_status(results: list[DataFrame], baselines: DataFrame | None = None) -> DataFrame:
    """Union of check results with their status.

    ``baselines`` (``table_name, check_name, warn_if, error_if``) replaces the declared
    thresholds of the checks it names; a NULL ``error_if`` makes a check warn only.
    """
    union = reduce(lambda a, b: a.unionByName(b), [r for r in results if r is not None])
    if baselines is not None:
        kept = baselines.select("table_name", "check_name", F.struct("warn_if", "error_if").alias("new"))
        named = F.col("new").isNotNull()
        union = union.join(kept, ["table_name", "check_name"], "left").select(
            "table_name", "check_name", "failures",
            F.when(named, F.col("new.warn_if")).otherwise(F.col("warn_if")).alias("warn_if"),
            F.when(named, F.col("new.error_if")).otherwise(F.col("error_if")).alias("error_if"),
            F.when(named, F.col("new.error_if").isNull()).otherwise(F.col("warn_only")).alias("warn_only"))
    f = F.col("failures")
    status = (F.when(F.col("warn_only"), F.when(f > F.col("warn_if"), "warn").otherwise("pass"))
              .when(f > F.col("error_if"), "error")
              .when(f > F.col("warn_if"), "warn")
              .otherwise("pass"))
    return union.select("table_name", "check_name", "failures", status.alias("status"))


# Raw exports -------------------------------------------------------------------------

def raw_export_checks(raw_leads: DataFrame, raw_contracts: DataFrame,
                      date_shapes: list[str] | None = None) -> list[DataFrame]:
    def _bad_shape(c: str) -> Column:
        return clean(c).isNotNull() & ~has_shape(trimmed(c), date_shapes or DATE_SHAPES)

    leads = row_checks(raw_leads, "raw_leads", [
        ("not_null_lead_id", F.col("lead_id").isNull(), STRICT),
        ("shape_created_at", _bad_shape("created_at"), STRICT)])
    contracts = row_checks(raw_contracts, "raw_conversions", [
        ("not_null_conversion_id", F.col("conversion_id").isNull(), STRICT),
        ("parses_premium", clean("premium").isNotNull() & parse_amount("premium").isNull(), STRICT),
        ("shape_signed_date", _bad_shape("signed_date"), STRICT)])
    return [leads, contracts]


def check_raw_exports(raw_leads: DataFrame, raw_contracts: DataFrame) -> DataFrame:
    """Required ids, known date shapes and parsable premiums on the raw text."""
    return with_status(raw_export_checks(raw_leads, raw_contracts))


# Staged tables -----------------------------------------------------------------------

def staged_checks(leads: DataFrame, contracts: DataFrame) -> list[DataFrame]:
    t_l, t_c = "stg_leads", "stg_conversions"
    out = [
        row_checks(leads, t_l, [
            ("not_null_lead_id", not_null("lead_id"), STRICT),
            ("not_null_email", not_null("email"), STRICT),
            ("not_null_source", not_null("source"), STRICT),
            ("not_null_created_at", not_null("created_at"), STRICT),
            ("not_null_vertical", not_null("vertical"), Severity(0, 3)),
            ("not_null_region", not_null("region"), Severity(0, 5))]),
        unique_check(leads, t_l, "unique_lead_id", ["lead_id"], Severity(0, 4)),
        accepted_check(leads, t_l, "accepted_vertical", "vertical", VERTICALS, WARN_ONLY),
        accepted_check(leads, t_l, "accepted_source", "source", SOURCES, WARN_ONLY),
        accepted_check(leads, t_l, "accepted_region", "region", REGIONS, WARN_ONLY),
        row_checks(contracts, t_c, [
            ("not_null_conversion_id", not_null("conversion_id"), STRICT),
            ("not_null_email", not_null("email"), STRICT),
            ("not_null_signed_date", not_null("signed_date"), STRICT),
            ("not_null_status", not_null("status"), STRICT),
            ("not_null_lead_id", not_null("lead_id"), Severity(0, 3)),
            ("not_null_premium", not_null("premium"), Severity(0, 2)),
            ("nonnegative_premium", F.col("premium") < 0, Severity(0, 2))]),
        unique_check(contracts, t_c, "unique_conversion_id", ["conversion_id"]),
        relationship_check(contracts, "lead_id", leads, "lead_id", t_c, "exists_lead_id",
                           Severity(0, 6)),
        accepted_check(contracts, t_c, "accepted_status", "status", STATUSES),
    ]
    return out


def check_staged_tables(leads: DataFrame, contracts: DataFrame, baselines: DataFrame | None = None) -> DataFrame:
    """The twenty declared checks on staged leads and contracts, by default with the declared thresholds."""
    return with_status(staged_checks(leads, contracts), baselines)


# Issues the exports are known to have; all other staged checks must hold.
KNOWN_ISSUES = {
    "stg_leads": ["not_null_vertical", "not_null_region", "unique_lead_id"],
    "stg_conversions": ["not_null_lead_id", "not_null_premium", "exists_lead_id", "nonnegative_premium"],
}


def new_baselines(report: DataFrame) -> DataFrame:
    """Thresholds that let known issues stay at their extent in ``report``, but not grow."""
    known = reduce(lambda a, b: a | b, [(F.col("table_name") == t) & F.col("check_name").isin(names)
                                        for t, names in KNOWN_ISSUES.items()])
    error_if = F.when(known, F.col("failures")).when(F.col("check_name") != "accepted_region", F.lit(0))
    return report.select("table_name", "check_name", F.lit(0).cast("long").alias("warn_if"),
                         error_if.cast("long").alias("error_if"))


# Marts -------------------------------------------------------------------------------

def mart_checks(mart: DataFrame, journeys: DataFrame, monthly: DataFrame, customers: DataFrame,
                window_days: int = ATTRIBUTION_WINDOW_DAYS) -> list[DataFrame]:
    conv = F.col("is_converted")
    t_m, t_j, t_k, t_c = ("mart_lead_conversions", "agg_customer_journeys",
                          "agg_lead_conversions_monthly", "agg_customers")
    mart_rows = [(f"not_null_{c}", not_null(c), STRICT) for c in
                 ["lead_id", "lead_date", "lead_month", "vertical", "source", "region", "email",
                  "is_converted", "is_first_touch", "is_last_touch"]]
    mart_rows += [(f"not_null_{c}_where_converted", not_null(c, conv), STRICT) for c in
                  ["conversion_id", "signed_date", "contract_status", "days_to_sign"]]
    mart_rows += [("range_days_to_sign", out_of_range("days_to_sign", 0, window_days), STRICT)]
    journey_rows = [(f"not_null_{c}", not_null(c), STRICT) for c in
                    ["journey_id", "customer_email", "vertical", "first_touch_date", "journey_month",
                     "last_touch_date", "touchpoints", "path", "first_touch_source",
                     "last_touch_source", "is_converted", "is_complete"]]
    journey_rows += [(f"not_null_{c}_where_converted", not_null(c, conv), STRICT) for c in
                     ["conversion_id", "signed_date", "contract_status", "days_to_convert"]]
    journey_rows += [
        ("range_touchpoints", out_of_range("touchpoints", 1, None), STRICT),
        ("range_days_to_convert", out_of_range("days_to_convert", 0, window_days), STRICT),
        ("last_touch_not_before_first", F.col("last_touch_date") < F.col("first_touch_date"), STRICT)]
    monthly_rows = [(f"not_null_{c}", not_null(c), STRICT) for c in
                    ["vertical", "source", "lead_month", "leads", "conversions", "conversion_rate",
                     "active_premium", "first_touch_conversions", "first_touch_conversion_rate",
                     "first_touch_active_premium", "is_complete"]]
    monthly_rows += [
        ("conversions_within_leads", ~((F.col("conversions") <= F.col("leads"))
                                       & (F.col("first_touch_conversions") <= F.col("leads"))), STRICT),
        ("range_leads", out_of_range("leads", 1, None), STRICT),
        ("range_conversion_rate", out_of_range("conversion_rate", 0, 1), STRICT),
        ("range_first_touch_conversion_rate", out_of_range("first_touch_conversion_rate", 0, 1), STRICT),
        ("range_active_premium", out_of_range("active_premium", 0, None), STRICT),
        ("range_first_touch_active_premium", out_of_range("first_touch_active_premium", 0, None), STRICT)]
    customer_rows = [(f"not_null_{c}", not_null(c), STRICT) for c in
                     ["customer_email", "leads", "conversions", "has_active_contract",
                      "returned_after_contract"]]
    customer_rows += [("range_days_to_return", out_of_range("days_to_return", 1, None), STRICT)]
    return [
        row_checks(mart, t_m, mart_rows),
        unique_check(mart, t_m, "unique_lead_id", ["lead_id"]),
        unique_check(mart, t_m, "unique_conversion_id_first_touch", ["conversion_id"],
                     where=F.col("is_first_touch")),
        unique_check(mart, t_m, "unique_conversion_id_last_touch", ["conversion_id"],
                     where=F.col("is_last_touch")),
        accepted_check(mart, t_m, "accepted_vertical", "vertical", VERTICALS + [UNKNOWN]),
        accepted_check(mart, t_m, "accepted_source", "source", SOURCES + [UNKNOWN]),
        accepted_check(mart, t_m, "accepted_contract_status", "contract_status", STATUSES),
        row_checks(journeys, t_j, journey_rows),
        unique_check(journeys, t_j, "unique_journey_id", ["journey_id"]),
        unique_check(journeys, t_j, "unique_conversion_id", ["conversion_id"]),
        accepted_check(journeys, t_j, "accepted_vertical", "vertical", VERTICALS + [UNKNOWN]),
        accepted_check(journeys, t_j, "accepted_contract_status", "contract_status", STATUSES),
        row_checks(monthly, t_k, monthly_rows),
        unique_check(monthly, t_k, "unique_grain", ["vertical", "source", "lead_month"]),
        row_checks(customers, t_c, customer_rows),
        unique_check(customers, t_c, "unique_customer_email", ["customer_email"]),
        accepted_check(customers, t_c, "accepted_acquisition_source", "acquisition_source",
                       SOURCES + [UNKNOWN]),
        accepted_check(customers, t_c, "accepted_return_vertical", "return_vertical",
                       ["same", "new", UNKNOWN]),
    ]


def check_marts(mart: DataFrame, journeys: DataFrame, monthly: DataFrame,
                customers: DataFrame, window_days: int = ATTRIBUTION_WINDOW_DAYS) -> DataFrame:
    """The seventy-one declared column and table checks on the four marts."""
    return with_status(mart_checks(mart, journeys, monthly, customers, window_days))


# Cross-table checks ------------------------------------------------------------------

RECONCILE_COLUMNS = ["check_name", "left_value", "right_value"]


def reconcile_totals(mart: DataFrame, journeys: DataFrame, monthly: DataFrame,
                     customers: DataFrame, contracts: DataFrame) -> DataFrame:
    """Nine identities between layers; one row per identity that does not hold.

    Each table is reduced to one row of totals in a single aggregation, and the
    one-row results are combined, so every table is scanned once.
    """
    money = "decimal(38,2)"
    active_last = F.col("is_last_touch") & (F.col("contract_status") == "active")
    m = mart.agg(F.count(F.lit(1)).alias("mart_rows"),
                 F.count_distinct("conversion_id").alias("mart_contracts"),
                 F.sum(F.when(active_last, F.col("premium"))).alias("mart_premium"))
    j = journeys.agg(F.sum("touchpoints").alias("journey_touchpoints"),
                     F.count_if("is_converted").alias("converted_journeys"))
    k = monthly.agg(F.sum("leads").alias("monthly_leads"),
                    F.sum("conversions").alias("monthly_conversions"),
                    F.sum("first_touch_conversions").alias("monthly_first_touch_conversions"),
                    F.sum("active_premium").alias("monthly_active_premium"),
                    F.sum("first_touch_active_premium").alias("monthly_first_touch_active_premium"))
    c = customers.agg(F.sum("leads").alias("customer_leads"),
                      F.sum("conversions").alias("customer_conversions"))
    s = contracts.agg(F.count(F.lit(1)).alias("staged_contracts"))
    totals = m.crossJoin(j).crossJoin(k).crossJoin(c).crossJoin(s)
    pairs = [("journey_touchpoints", "mart_rows"), ("monthly_leads", "mart_rows"),
             ("customer_leads", "mart_rows"), ("converted_journeys", "mart_contracts"),
             ("monthly_conversions", "mart_contracts"),
             ("monthly_first_touch_conversions", "mart_contracts"),
             ("monthly_active_premium", "mart_premium"),
             ("monthly_first_touch_active_premium", "mart_premium"),
             ("customer_conversions", "staged_contracts")]
    structs = [F.struct(F.lit(name).alias("check_name"),
                        F.coalesce(F.col(left).cast(money), F.lit(0).cast(money)).alias("left_value"),
                        F.coalesce(F.col(name).cast(money), F.lit(0).cast(money)).alias("right_value"))
               for name, left in pairs]
    rows = totals.select(F.explode(F.array(*structs)).alias("r")).select("r.*")
    return rows.where(F.col("left_value") != F.col("right_value"))


def check_link_email(contracts: DataFrame, staged_leads: DataFrame) -> DataFrame:
    """Contracts whose linked staged lead row carries another e-mail."""
    leads = staged_leads.select("lead_id", F.col("email").alias("lead_email"))
    return (contracts.select("conversion_id", "email", "lead_id")
            .join(leads, "lead_id", "inner")
            .where(F.col("email") != F.col("lead_email"))
            .select("conversion_id", "email", "lead_id", "lead_email"))


def check_linked_is_last_touch(mart: DataFrame, contracts: DataFrame) -> DataFrame:
    """Attributed contracts whose last touch is not the lead they name."""
    last = mart.where(F.col("is_last_touch")).select(
        "conversion_id", F.col("lead_id").alias("last_touch_lead_id"))
    named = contracts.select("conversion_id", F.col("lead_id").alias("linked_lead_id"))
    return (last.join(named, "conversion_id", "inner")
            .where(F.col("linked_lead_id") != F.col("last_touch_lead_id"))
            .select("conversion_id", "linked_lead_id", "last_touch_lead_id"))


def check_one_domain_per_name(customers: DataFrame) -> DataFrame:
    """Local parts shared by several customer e-mails, with how many."""
    return (customers.where(F.col("customer_email").isNotNull())
            .groupBy(local_part("customer_email").alias("name"))
            .agg(F.count(F.lit(1)).alias("email_addresses"))
            .where(F.col("email_addresses") > 1))


def check_repeated_contracts(mart: DataFrame,
                             window_days: int = ATTRIBUTION_WINDOW_DAYS) -> DataFrame:
    """Pairs of attributed contracts of one customer and vertical within W days, once each."""
    from leadline.operators.bands import band_join

    last = mart.where(F.col("is_last_touch")).select("email", "vertical", "conversion_id",
                                                     "signed_date")
    pairs = band_join(last, last, ["email", "vertical"], "signed_date", "signed_date",
                      0, window_days)
    earlier = (F.col("l_signed_date") < F.col("r_signed_date")) | (
        (F.col("l_signed_date") == F.col("r_signed_date"))
        & (F.col("l_conversion_id") < F.col("r_conversion_id")))
    return pairs.where(earlier).select(
        "email", "vertical", F.col("l_conversion_id").alias("conversion_id"),
        F.col("r_conversion_id").alias("next_conversion_id"),
        F.datediff("r_signed_date", "l_signed_date").cast("long").alias("days_apart"))


def count_repeated_contracts(mart: DataFrame, window_days: int = ATTRIBUTION_WINDOW_DAYS) -> DataFrame:
    """The number of rows of ``check_repeated_contracts``, from counts per day instead of pairs."""
    person = ["email", "vertical"]
    per_day = (mart.where(F.col("is_last_touch") & F.col("signed_date").isNotNull()
                          & F.col("email").isNotNull() & F.col("vertical").isNotNull())
               .groupBy(*person, "signed_date", "conversion_id").agg(F.count(F.lit(1)).alias("n"))
               .groupBy(*person, "signed_date")
               .agg(F.sum("n").alias("contracts"), F.sum(F.col("n") * F.col("n")).alias("same")))
    later = F.sum("contracts").over(Window.partitionBy(*person).orderBy(F.unix_date("signed_date"))
                                    .rangeBetween(1, window_days))
    same_day = (F.col("contracts") * F.col("contracts") - F.col("same")) / 2
    return (per_day.select((same_day + F.col("contracts") * F.coalesce(later, F.lit(0))).alias("pairs"))
            .agg(F.sum("pairs").alias("failures")))


def cross_table_checks(mart, journeys, monthly, customers, contracts, staged_leads,
                       window_days: int = ATTRIBUTION_WINDOW_DAYS) -> list[DataFrame]:
    t = "cross_table"
    return [
        count_check(reconcile_totals(mart, journeys, monthly, customers, contracts), t,
                    "reconcile_totals"),
        count_check(check_link_email(contracts, staged_leads), t, "link_email_matches_lead"),
        count_check(check_linked_is_last_touch(mart, contracts), t, "linked_lead_is_last_touch",
                    Severity(0, 1)),
        count_check(check_one_domain_per_name(customers), t, "one_domain_per_name", WARN_ONLY),
        _result(count_repeated_contracts(mart, window_days), t, "no_repeated_contract_in_window", WARN_ONLY),
    ]


def run_checks(raw_leads, raw_contracts, leads, contracts, mart, journeys, monthly, customers,
               window_days: int = ATTRIBUTION_WINDOW_DAYS, baselines: DataFrame | None = None,
               date_shapes: list[str] | None = None) -> DataFrame:
    """The whole suite of 101 checks with failures and status per check.

    ``baselines`` and ``date_shapes`` replace the declared thresholds and date shapes.
    """
    return with_status(
        raw_export_checks(raw_leads, raw_contracts, date_shapes)
        + staged_checks(leads, contracts)
        + mart_checks(mart, journeys, monthly, customers, window_days)
        + cross_table_checks(mart, journeys, monthly, customers, contracts, leads, window_days), baselines)
