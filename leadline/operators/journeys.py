"""Sessions and customer journeys.

A journey is either the touches of one contract, or a session of unconverted leads of
one (e-mail, vertical): a gap of more than W days after the previous lead starts a new
session; a gap of exactly W stays in it, and a session has no maximum length.

Scale notes. Session boundaries depend only on the distinct lead days of a key, so
sessions are numbered on a day table (at most one row per key and calendar day) and
joined back to the leads. A key holding a large share of all rows therefore never puts
its rows into one window partition. Journeys are built from rows per day: those of one
person and vertical are numbered by session and gathered in the same step, which meets at
most one entry per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadline import ATTRIBUTION_WINDOW_DAYS
from leadline.operators.attribution import CREDIT_COLUMNS, attribution_cutoff

JOURNEY_COLUMNS = [
    "journey_id", "customer_email", "vertical", "first_touch_date", "journey_month",
    "last_touch_date", "touchpoints", "path", "first_touch_source", "last_touch_source",
    "is_converted", "conversion_id", "signed_date", "contract_status", "premium",
    "days_to_convert", "is_complete",
]

PERSON = ["email", "vertical"]
PATH_SEPARATOR = " > "


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str],
                   how: str = "inner") -> DataFrame:
    """Join on equal keys where NULL matches NULL; keeps the left key columns."""
    lhs, rhs = left.alias("_l"), right.alias("_r")
    cond = None
    for k in keys:
        c = F.col(f"_l.{k}").eqNullSafe(F.col(f"_r.{k}"))
        cond = c if cond is None else cond & c
    extra = [F.col(f"_r.{c}") for c in right.columns if c not in keys]
    return lhs.join(rhs, cond, how).select("_l.*", *extra)


def with_sessions(days: DataFrame, keys: list[str], date_col: str, gap_days: int) -> DataFrame:
    """Adds ``day_gap`` and ``session``, numbered from 1 per key, to rows of one day each."""
    w = Window.partitionBy(*keys).orderBy(date_col)
    gap = F.datediff(F.col(date_col), F.lag(date_col).over(w)).cast("long")
    starts = F.when(F.col("day_gap").isNull() | (F.col("day_gap") > gap_days), 1).otherwise(0)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.withColumn("day_gap", gap).withColumn("session", F.sum(starts).over(running).cast("int"))


def session_days(rows: DataFrame, keys: list[str], date_col: str, id_col: str,
                 gap_days: int) -> DataFrame:
    """Session number and day gap per (keys, day), from the distinct dated days.

    Columns: keys, ``date_col``, ``session`` (from 1), ``day_gap`` (days since the
    previous day of the key, NULL on the first) and ``first_id`` (smallest id of that
    day, the only lead of the day whose own gap is the day gap).
    """
    days = (rows.where(F.col(date_col).isNotNull())
            .groupBy(*keys, date_col)
            .agg(F.min(id_col).alias("first_id")))
    return with_sessions(days, keys, date_col, gap_days)


def sessionize(rows: DataFrame, keys: list[str], date_col: str, id_col: str,
               gap_days: int = ATTRIBUTION_WINDOW_DAYS) -> DataFrame:
    """Adds ``session`` and ``gap_days`` to dated rows, numbered per key in (date, id) order.

    Rows without a date are dropped; keys are compared NULL-safely.
    """
    days = session_days(rows, keys, date_col, id_col, gap_days)
    dated = rows.where(F.col(date_col).isNotNull())
    out = null_safe_join(dated, days, keys + [date_col])
    gap = F.when(F.col(id_col) == F.col("first_id"), F.col("day_gap")).otherwise(F.lit(0).cast("long"))
    return out.withColumn("gap_days", gap).drop("first_id", "day_gap")


def sessionize_leads(merged_leads: DataFrame, gap_days: int = ATTRIBUTION_WINDOW_DAYS) -> DataFrame:
    """Sessions of each person's leads per vertical (``unknown`` included)."""
    rows = merged_leads.where(F.col("email").isNotNull() & F.col("lead_date").isNotNull())
    out = sessionize(rows.select("lead_id", "email", "vertical", "lead_date"),
                     ["email", "vertical"], "lead_date", "lead_id", gap_days)
    return out.select("lead_id", "email", "vertical", "lead_date", "session", "gap_days")


def _journey_days(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key and day: its leads by id, as a path with its ends."""
    per_day = rows.groupBy(*keys, "lead_date").agg(
        F.array_sort(F.collect_list(F.struct("lead_id", "source"))).alias("leads"),
        *[F.min_by(c, "lead_id").alias(c) for c in PERSON if c not in keys])
    first, last = F.col("leads")[0], F.element_at("leads", -1)
    return per_day.select(
        *keys, "lead_date", *[c for c in PERSON if c not in keys], F.size("leads").alias("n"), first["lead_id"].alias("lead_id"),
        F.array_join("leads.source", PATH_SEPARATOR).alias("path"),
        first["source"].alias("first_source"), last["source"].alias("last_source"))


def _journeys_from_days(days: DataFrame, keys: list[str]) -> DataFrame:
    """One row per journey from its days in order, undated last."""
    day = F.struct(F.col("lead_date").isNull().alias("undated"), "lead_date", "lead_id", *PERSON, "path", "first_source", "last_source")
    journey = days.groupBy(*keys).agg(
        F.array_sort(F.collect_list(day)).alias("days"), F.sum("n").alias("touchpoints"),
        F.min("lead_date").alias("first_touch_date"), F.max("lead_date").alias("last_touch_date"))
    first, last = F.col("days")[0], F.element_at("days", -1)
    return journey.select(
        first["lead_id"].alias("journey_id"), first["email"].alias("customer_email"), first["vertical"].alias("vertical"),
        "first_touch_date", "last_touch_date", "touchpoints", F.array_join("days.path", PATH_SEPARATOR).alias("path"),
        first["first_source"].alias("first_touch_source"), last["last_source"].alias("last_touch_source"),
        *[c for c in CREDIT_COLUMNS if c in keys])


def customer_journeys(mart: DataFrame, window_days: int = ATTRIBUTION_WINDOW_DAYS) -> DataFrame:
    """Journeys from the lead mart: contract paths and sessions of unconverted leads.

    ``is_complete`` is true for converted journeys; otherwise the last touch must be at
    least W days before the cutoff, the latest signing day of any attributed contract.
    """
    # Touches are dealt out by contract once, which serves the grouping by day and that by contract.
    touches = mart.where(F.col("is_converted")).select(*CREDIT_COLUMNS, *PERSON, "lead_date", "lead_id", "source")
    converted = _journeys_from_days(_journey_days(touches.repartition("conversion_id"), CREDIT_COLUMNS), CREDIT_COLUMNS)

    unconverted = mart.where(~F.col("is_converted")).select(*PERSON, "lead_date", "lead_id", "source")
    # Few people have several leads a day, so rows are dealt out as they are, without a partial aggregation.
    days = _journey_days(unconverted.where(F.col("lead_date").isNotNull()).repartition(*PERSON, "lead_date"), PERSON)
    sessions = _journeys_from_days(with_sessions(days, PERSON, "lead_date", window_days), [*PERSON, "session"])
    # An undated unconverted lead has no gap to anything and forms a journey of its own.
    undated = unconverted.where(F.col("lead_date").isNull()).select(
        F.col("lead_id").alias("journey_id"), F.col("email").alias("customer_email"), "vertical",
        F.lit(1).cast("long").alias("touchpoints"), F.array_join(F.array("source"), PATH_SEPARATOR).alias("path"),
        F.col("source").alias("first_touch_source"), F.col("source").alias("last_touch_source"))

    journeys = converted.unionByName(sessions, allowMissingColumns=True).unionByName(undated, allowMissingColumns=True)
    is_converted = F.col("conversion_id").isNotNull()
    return journeys.crossJoin(F.broadcast(attribution_cutoff(mart))).withColumns({
        "journey_month": F.trunc("first_touch_date", "month"), "is_converted": is_converted,
        "days_to_convert": F.datediff("signed_date", "first_touch_date").cast("long"),
        "is_complete": is_converted | (F.date_add("last_touch_date", window_days) <= F.col("cutoff")),
    }).select(*JOURNEY_COLUMNS)
