"""Intake of new exports: rows to set aside, and the quality of each week's loads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadline.functions.amounts import parse_amount
from leadline.functions.dates import parse_date_by_shape, utc_day
from leadline.functions.text import clean, is_blank
from leadline.operators.quality import SOURCES, STATUSES, VERTICALS
from leadline.operators.staging import id_column, staged_status
from leadline.sources.tables import CONTRACT_EXPORTS, LEAD_EXPORTS

MISSING, UNREADABLE, NOT_ACCEPTED = "missing", "unreadable", "not accepted"


def _fault(column: str, reason: str, applies: Column) -> Column:
    return F.when(applies, F.struct(F.lit(column).alias("column_name"), F.col(column).alias("value"),
                                    F.lit(reason).alias("reason")))


def _faults(required: list[str], readings: dict[str, Column], accepted: dict[str, tuple[Column, list[str]]]) -> Column:
    """The faults of a row: blank required fields, fields without a reading, values outside a list."""
    found = [_fault(c, MISSING, is_blank(c)) for c in required]
    found += [_fault(c, UNREADABLE, ~is_blank(c) & value.isNull()) for c, value in readings.items()]
    found += [_fault(c, NOT_ACCEPTED, ~is_blank(c) & ~value.isin(values)) for c, (value, values) in accepted.items()]
    return F.array_compact(F.array(*found))


def with_lead_faults(raw: DataFrame, date_formats: dict[str, str] | None = None) -> DataFrame:
    """Raw lead rows with ``faults``, an array that is empty for rows fit for staging."""
    return raw.withColumn("faults", _faults(
        ["lead_id", "email", "source", "created_at"],
        {"lead_id": clean("lead_id").try_cast("bigint"), "created_at": parse_date_by_shape("created_at", date_formats)},
        {"vertical": (clean("vertical"), VERTICALS), "source": (clean("source"), SOURCES)}))


def with_contract_faults(raw: DataFrame, date_formats: dict[str, str] | None = None) -> DataFrame:
    """Raw contract rows with ``faults``, an array that is empty for rows fit for staging."""
    return raw.withColumn("faults", _faults(
        ["conversion_id", "email", "signed_date", "status"],
        {"conversion_id": clean("conversion_id").try_cast("bigint"), "lead_id": clean("lead_id").try_cast("bigint"),
         "signed_date": parse_date_by_shape("signed_date", date_formats), "premium": parse_amount("premium")},
        {"status": (staged_status(), STATUSES)}))


def fault_list(leads: DataFrame, contracts: DataFrame) -> DataFrame:
    """One row per exported row and faulty column, values as exported."""
    def listed(rows: DataFrame, table: str, key: str) -> DataFrame:
        return (rows.select(F.lit(table).alias("table_name"), F.col(key).alias("record_id"), F.explode("faults").alias("f"))
                .select("table_name", "record_id", "f.*"))

    return listed(leads, LEAD_EXPORTS, "lead_id").unionByName(listed(contracts, CONTRACT_EXPORTS, "conversion_id"))


def weekly_lead_quality(raw: DataFrame) -> DataFrame:
    """Per week of loading: rows, and shares with no readable day, no vertical, or a repeated id."""
    counted = (raw.groupBy(F.trunc(utc_day("_loaded_at"), "week").alias("week"), id_column("lead_id").alias("lead_id"))
               .agg(F.count(F.lit(1)).alias("rows"),
                    F.count_if(parse_date_by_shape("created_at").isNull()).alias("undated"),
                    F.count_if(is_blank("vertical")).alias("blank")))
    copies = F.sum("rows").over(Window.partitionBy("lead_id"))
    repeated = F.when(F.col("lead_id").isNotNull() & (F.col("copies") > 1), F.col("rows")).otherwise(0)
    return (counted.withColumn("copies", copies).groupBy("week")
            .agg(F.sum("rows").alias("lead_rows"),
                 (F.sum("undated") / F.sum("rows")).alias("unparsable_date_share"),
                 (F.sum("blank") / F.sum("rows")).alias("blank_vertical_share"),
                 (F.sum(repeated) / F.sum("rows")).alias("duplicate_id_share")))


def unusual_load_days(raw: DataFrame, weeks: int = 8, limit: float = 3.5) -> DataFrame:
    """Rows loaded per source and day against the same weekday of the weeks before.

    Every day from the first to the last load counts, days without rows too. ``score`` is the
    distance from the median in robust standard deviations, at least the square root of the
    median, so a steady weekly rhythm and small numbers raise no alarm. Sources have NULL
    scores for the first weeks.
    """
    loads = raw.groupBy(clean("source").alias("source"), utc_day("_loaded_at").alias("load_date")).agg(
        F.count(F.lit(1)).alias("lead_rows")).where("load_date is not null")
    days = loads.agg(F.explode(F.sequence(F.min("load_date"), F.max("load_date"))).alias("load_date"))
    # One row per source and day: both tables hold no more than the days and channels of the business.
    grid = days.join(F.broadcast(loads.select("source").distinct()), how="cross")
    counted = grid.alias("g").join(loads.alias("l"), (F.col("g.load_date") == F.col("l.load_date"))
                                   & F.col("g.source").eqNullSafe(F.col("l.source")), "left").select(
        "g.source", "g.load_date", F.coalesce("l.lead_rows", F.lit(0)).cast("long").alias("lead_rows"))
    before = Window.partitionBy("source", F.dayofweek("load_date")).orderBy("load_date").rowsBetween(-weeks, -1)
    basis = counted.withColumn("basis", F.collect_list("lead_rows").over(before))

    def median(values: Column) -> Column:
        ordered = F.array_sort(values)
        return (ordered[(weeks - 1) // 2] + ordered[weeks // 2]) / F.lit(2.0)

    expected = F.when(F.size("basis") == weeks, median(F.col("basis")))
    scored = basis.withColumn("expected", expected).withColumn(
        "spread", F.when(F.size("basis") == weeks, median(F.transform("basis", lambda n: F.abs(n - F.col("expected"))))))
    score = (F.col("lead_rows") - F.col("expected")) / F.greatest(1.4826 * F.col("spread"), F.sqrt("expected"), F.lit(1.0))
    return scored.select("source", "load_date", "lead_rows", "expected", F.when(F.col("expected").isNotNull(), score).alias("score")).withColumn(
        "unusual", F.abs("score") > limit)
