"""The contract book over time, read from contract history.

* what a new delivery changes against the kept history;
* the monthly bridge of active premium from opening to closing;
* how long contracts last before they are cancelled, per channel.

Days and months are those of UTC, whatever the session's time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadline.functions.dates import utc_day
from leadline.operators.staging import UNKNOWN

COMPARED = ["lead_id", "email", "premium", "signed_date", "status"]
MONEY_SUM = "decimal(38,2)"


def contract_delivery_changes(history: DataFrame, contracts: DataFrame) -> DataFrame:
    """One row per added or withdrawn contract and per changed value of a kept one.

    Of several open versions the latest counts; of several delivered rows the first by
    signing day, lead, e-mail, premium and status, missing values last.
    """
    old = (history.where(F.col("valid_to").isNull()).groupBy("conversion_id")
           .agg(F.max_by(F.struct(*COMPARED), "valid_from").alias("old")))
    order = ["signed_date", "lead_id", "email", "premium", "status"]
    first = F.min(F.struct(*[x for c in order for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]))
    new = (contracts.where(F.col("conversion_id").isNotNull()).groupBy("conversion_id").agg(first.alias("new")))

    def change(name: str, applies: Column, old_value=F.lit(None), new_value=F.lit(None)) -> Column:
        return F.when(applies, F.struct(F.lit(name).alias("change"), old_value.cast("string").alias("old_value"),
                                        new_value.cast("string").alias("new_value")))

    in_old, in_new = F.col("old").isNotNull(), F.col("new").isNotNull()
    changes = [change("added", ~in_old), change("withdrawn", ~in_new)]
    changes += [change(c, in_old & in_new & ~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")),
                       F.col(f"old.{c}"), F.col(f"new.{c}")) for c in COMPARED]
    return (old.join(new, "conversion_id", "full")
            .select("conversion_id", F.explode(F.array_compact(F.array(*changes))).alias("c"))
            .select("conversion_id", "c.*"))


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def _first_month_start_from(c: str) -> Column:
    """Number of the first month that starts at or after the time ``c``."""
    day = utc_day(c)
    on_start = (F.dayofmonth(day) == 1) & (F.pmod(F.unix_micros(c), F.lit(86_400_000_000)) == 0)
    return _month_number(day) + F.when(on_start, 0).otherwise(1)


def active_premium_movements(history: DataFrame) -> DataFrame:
    """Per calendar month: opening, started, ended, repriced and closing premium of active contracts.

    Each version is copied to the month starts at which it is in force; the latest version
    of a contract wins there. The work is proportional to contracts times months.
    """
    months = history.agg(F.min(_month_number(utc_day("valid_from"))).alias("m0"),
                         F.max(_month_number(utc_day("valid_from"))).alias("m1"))
    ends = F.coalesce(_first_month_start_from("valid_to") - 1, F.col("m1") + 1)
    in_force = (history.crossJoin(F.broadcast(months))
                .select("conversion_id", "valid_from", "status", "premium",
                        F.greatest(_first_month_start_from("valid_from"), "m0").alias("a"),
                        F.least(ends, F.col("m1") + 1).alias("b"))
                .where(F.col("a") <= F.col("b"))
                .withColumn("m", F.explode(F.sequence("a", "b"))))
    book = (in_force.groupBy("conversion_id", "m")
            .agg(F.max_by(F.struct("status", "premium"), "valid_from").alias("v"))
            .where(F.col("v.status") == "active")
            .select("conversion_id", "m", F.coalesce("v.premium", F.lit(0).cast("decimal(12,2)")).alias("p")))
    # The book at a month's start opens that month and closes the one before.
    none = F.lit(None).cast("decimal(12,2)")
    roles = F.array(F.struct(F.col("m"), F.col("p").alias("opening"), none.alias("closing")),
                    F.struct((F.col("m") - 1).alias("m"), none.alias("opening"), F.col("p").alias("closing")))
    sides = (book.select("conversion_id", F.explode(roles).alias("r")).groupBy("conversion_id", "r.m")
             .agg(F.max("r.opening").alias("o"), F.max("r.closing").alias("c")))
    o, c = F.col("o"), F.col("c")
    parts = {"opening": (o.isNotNull(), o), "started": (o.isNull(), c), "ended": (c.isNull(), o), "closing": (c.isNotNull(), c)}
    sums = sides.groupBy("m").agg(
        *[F.count_if(rows).alias(f"{name}_contracts") for name, (rows, _) in parts.items()],
        *[F.sum(F.when(rows, value)).alias(f"{name}_premium") for name, (rows, value) in parts.items()],
        F.sum(c - o).alias("repriced_premium"))
    calendar = months.where(F.col("m0").isNotNull()).select(F.explode(F.sequence("m0", "m1")).alias("m"))
    month = F.make_date(F.floor(F.col("m") / 12).cast("int"), F.pmod("m", F.lit(12)) + 1, F.lit(1))
    return calendar.join(sums, "m", "left").select(
        month.alias("month"),
        *[F.coalesce(f"{name}_contracts", F.lit(0)).cast("long").alias(f"{name}_contracts") for name in parts],
        *[F.coalesce(f"{name}_premium", F.lit(0)).cast(MONEY_SUM).alias(f"{name}_premium")
          for name in ("opening", "started", "ended", "repriced", "closing")])


def contract_survival_by_channel(history: DataFrame, mart: DataFrame) -> DataFrame:
    """Product-limit estimate of contracts still running, per channel of the last touch and days.

    Contracts not cancelled by the latest version's day count as at risk until then.
    """
    last_day = history.agg(F.max(utc_day("valid_from")).alias("last_day"))
    cancelled = F.min(F.when(F.col("status") == "cancelled", utc_day("valid_from")))
    lives = (history.groupBy("conversion_id")
             .agg(F.min_by("signed_date", "valid_from").alias("start"), cancelled.alias("cancelled_on"))
             .crossJoin(F.broadcast(last_day)))
    sources = mart.where(F.col("is_last_touch")).groupBy("conversion_id").agg(F.min("source").alias("source"))
    per_day = (lives.join(sources, "conversion_id", "left")
               .groupBy(F.coalesce("source", F.lit(UNKNOWN)).alias("source"),
                        F.datediff(F.coalesce("cancelled_on", "last_day"), "start").cast("long").alias("days"))
               .agg(F.count(F.lit(1)).alias("contracts"), F.count("cancelled_on").alias("cancelled"))
               .where(F.col("days").isNotNull()))
    by_source = Window.partitionBy("source")
    at_risk = F.sum("contracts").over(by_source.orderBy(F.col("days").desc()))
    running = per_day.withColumn("at_risk", at_risk).where(F.col("cancelled") > 0)
    survival = F.product(1 - F.col("cancelled") / F.col("at_risk")).over(by_source.orderBy("days"))
    return running.select("source", "days", "at_risk", "cancelled", survival.alias("survival"))
