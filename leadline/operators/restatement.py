"""The lead mart as it was known at past runs, and what changed from run to run.

A run at time T knows the lead rows loaded up to T and the contract versions in force at
T. Building the mart anew for every run would repeat almost all of its work. So every step of
attribution is done once, on rows that carry the runs between which they hold:

* A merged lead holds until a further copy of it becomes known, a contract until its version
  is replaced. A contract and the lead it names meet while both hold.
* For each address, product line and day of leads, the next contract is a function of time
  that changes only when a contract of the days behind it does. All leads of a day share it,
  so an address that gets rows every day costs no more than its rows.
* ``mart_versions`` returns every mart row with the run it appears at and the run it is
  replaced at. Adding its figures at the first and taking them back at the second gives the
  change per run (``kpi_changes``).

Later runs continue from the last one (``after``) and then evaluate only customers with
something new since. Customers that can influence each other (a contract may name a lead of
another address) form one group: connected components over the few differing addresses.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadline import ATTRIBUTION_WINDOW_DAYS
from leadline.operators import attribution, staging
from leadline.operators.components import connected_components
from leadline.operators.kpis import MONEY_SUM
from leadline.sources.checkpoints import materialize

RUN_HOUR = 6
SEGMENT = ["vertical", "source", "lead_month"]


def daily_run(time: Column) -> Column:
    """The day of the first daily run at or after a time; runs start at 06:00 UTC."""
    day = 86_400_000_000
    return F.date_from_unix_date(F.ceil((F.unix_micros(time) - RUN_HOUR * day // 24) / F.lit(day)).cast("int"))


def monthly_run(time: Column) -> Column:
    """The day of the first run on a first of a month at or after a time."""
    day = daily_run(time)
    return F.when(F.dayofmonth(day) == 1, day).otherwise(F.add_months(F.trunc(day, "month"), 1))


def _node(email: str, kind: str, key: str) -> Column:
    """What stands for a row's customer: the address, or the row's own key without one."""
    return F.coalesce(F.col(email), F.concat(F.lit(f"{kind} "), F.col(key).cast("string")))


def with_groups(leads: DataFrame, versions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Adds ``g``, equal for all leads and contracts that can influence each other.

    ``versions`` are contracts, of which an id may have several rows.
    """
    leads = leads.withColumn("node", _node("email", "lead", "lead_id"))
    versions = versions.withColumn("node", _node("email", "contract", "conversion_id"))
    keys = reduce(DataFrame.unionByName, [rows.select(F.lit(c).alias("kind"), F.col(c).alias("id"), "node") for rows, c in (
        (leads, "lead_id"), (versions, "lead_id"), (versions, "conversion_id"))]).where("id is not null")
    # Nodes are compared by hash first, since numbers are aggregated without sorting; few keys have several.
    h = F.xxhash64("node")
    shared = keys.groupBy("kind", "id").agg(F.min(h).alias("low"), F.max(h).alias("high")).where("low != high")
    lowest = F.min("node").over(Window.partitionBy("kind", "id"))
    links = keys.join(shared.select("kind", "id"), ["kind", "id"]).select(lowest.alias("a"), F.col("node").alias("b")).distinct()
    groups = materialize(connected_components(links), "customer_groups").select(F.col("v").alias("node"), "label")

    def grouped(rows: DataFrame) -> DataFrame:
        # Two groups with the same hash are evaluated together, which changes nothing.
        return rows.join(groups, "node", "left").withColumn("g", F.xxhash64(F.coalesce("label", "node"))).drop("node", "label")

    return grouped(leads), grouped(versions)


def _new_since(leads: DataFrame, versions: DataFrame, after: dt.date, until: dt.date | None,
               due_after_days: int | None) -> tuple[DataFrame, DataFrame]:
    """The rows of all customers with an event after one run and up to another."""
    leads, versions = (materialize(t, n) for t, n in zip(with_groups(leads, versions), ("grouped_leads", "grouped_versions")))
    events = leads.select("g", F.col("known").alias("run"))
    for c in ("known", "gone"):
        events = events.unionByName(versions.select("g", F.col(c).alias("run")))
    if due_after_days is not None:
        due = F.greatest("known", F.date_add("created_at", due_after_days + 1))
        events = events.unionByName(leads.where("created_at is not null").select("g", due.alias("run")))
    in_range = (F.col("run") > F.lit(after)) & (F.lit(True) if until is None else F.col("run") <= F.lit(until))
    groups = materialize(events.where(in_range).select("g").distinct(), "new_groups")
    return leads.join(groups, "g", "left_semi").drop("g"), versions.join(groups, "g", "left_semi").drop("g")


def _holds(span: Column, run: Column) -> Column:
    return (span["run_from"] <= run) & (span["run_to"].isNull() | (span["run_to"] > run))


def _over_time(rows: DataFrame, keys: list[str], value: Column, pick: Callable[[Column], Column]) -> DataFrame:
    """(keys, spans): what ``pick`` takes from the values that hold, and from when to when.

    Each span has ``run_from``, ``run_to`` and the picked value ``v``; times without a value have none.
    """
    held = rows.groupBy(*keys).agg(F.collect_set(F.struct("run_from", "run_to", value.alias("v"))).alias("held"))
    ends = F.array_sort(F.array_distinct(F.filter(F.flatten(F.transform(
        "held", lambda h: F.array(h["run_from"], h["run_to"]))), lambda run: run.isNotNull())))
    steps = held.select(*keys, F.transform(ends, lambda run: F.struct(run.alias("run"), pick(F.transform(
        F.filter("held", lambda h: _holds(h, run)), lambda h: h["v"])).alias("v"))).alias("steps"))
    changed = steps.select(*keys, F.filter("steps", lambda s, i: (i == 0) | ~s["v"].eqNullSafe(
        F.get("steps", i - 1)["v"])).alias("steps"))
    spans = F.transform("steps", lambda s, i: F.struct(
        s["run"].alias("run_from"), F.get("steps", i + 1)["run"].alias("run_to"), s["v"].alias("v")))
    return changed.select(*keys, F.filter(spans, lambda s: s["v"].isNotNull()).alias("spans"))


def _gaps(spans: str) -> Column:
    """The parts of a row's time, as (run_from, run_to), in which none of its ``spans`` holds."""
    whole = F.array(F.struct("run_from", "run_to"))
    starts = F.array_distinct(F.concat(F.array("run_from"), F.transform(spans, lambda s: s["run_to"])))
    free = F.filter(starts, lambda t: (t >= F.col("run_from")) & (F.col("run_to").isNull() | (t < F.col("run_to")))
                    & ~F.exists(spans, lambda s: _holds(s, t)))
    ends = F.concat(F.array("run_to"), F.transform(spans, lambda s: s["run_from"]))
    return F.when(F.col(spans).isNull(), whole).otherwise(F.transform(free, lambda t: F.struct(
        t.alias("run_from"), F.array_min(F.filter(ends, lambda e: e > t)).alias("run_to"))))


def _while_both_hold(rows: DataFrame, span: str) -> DataFrame:
    """Cuts each row's time to that of its column ``span``; rows that never meet it are dropped."""
    return rows.withColumns({"run_from": F.greatest("run_from", f"{span}.run_from"), "run_to": F.least("run_to", f"{span}.run_to")}).where(
        "run_to is null or run_from < run_to")


def _merged_over_time(leads: DataFrame) -> DataFrame:
    """``merge_duplicate_leads`` for every run at which a copy of a lead becomes known."""
    texts = ["vertical", "source", "region"]
    known = (leads.repartition("lead_id").groupBy("lead_id", "known")
             .agg(F.max("email").alias("email"), F.min("created_at").alias("lead_date"),
                  *[f(c).alias(f"{c}_{n}") for c in texts for n, f in (("min", F.min), ("max", F.max))]))
    by_run = Window.partitionBy("lead_id").orderBy("known")
    so_far = by_run.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def agreed(c: str) -> Column:
        low, high = F.min(f"{c}_min").over(so_far), F.max(f"{c}_max").over(so_far)
        return F.coalesce(F.when(low == high, low), F.lit(staging.UNKNOWN)).alias(c)

    return known.select("lead_id", F.max("email").over(so_far).alias("email"), F.min("lead_date").over(so_far).alias("lead_date"),
                        *[agreed(c) for c in texts], F.col("known").alias("run_from"), F.lead("known").over(by_run).alias("run_to"))


def _next_contracts(free: DataFrame, linked: DataFrame, window_days: int) -> DataFrame:
    """(email, vertical, lead_date, spans): the contract that leads of a day are credited to, over time."""
    usable = "vertical != 'unknown' and email is not null and {} is not null"
    contract = F.struct("conversion_id", "lead_id", "premium", "contract_status")
    days = _over_time(linked.withColumn("email", F.col("contract_email")).where(usable.format("signed_date")),
                      ["email", "vertical", "signed_date"], contract, F.array_min)
    # Both sides are dealt out by stretches of a window's length; days that repeat are dropped where the join finds them.
    def stretch(day: Column) -> Column:
        return F.floor(F.unix_date(day) / F.lit(window_days + 1))

    signed, place = F.col("signed_date"), ["email", "vertical", "stretch"]
    lead_days = free.where(usable.format("lead_date")).select(
        "email", "vertical", "lead_date", stretch(F.col("lead_date")).alias("stretch")).repartition(*place).distinct()
    near = days.withColumn("stretch", F.explode(F.sequence(stretch(F.date_sub(signed, window_days)), stretch(signed))))
    dated = lead_days.join(near, place).where(F.datediff("signed_date", "lead_date").between(0, window_days)).select(
        "email", "vertical", "lead_date", "signed_date", F.explode("spans").alias("s"))
    return _over_time(dated.select("*", "s.*"), ["email", "vertical", "lead_date"], F.struct("signed_date", "v.*"), F.array_min)


def _with_touch_flags(touches: DataFrame) -> DataFrame:
    """Adds ``is_first_touch`` and ``is_last_touch``; a touch is divided where the ends of its contract change."""
    ends = touches.groupBy("conversion_id", "run_from", "run_to").agg(
        F.min(attribution.first_key("lead_date", "lead_id")).alias("first"),
        F.max(attribution.last_key("lead_date", "lead_id")).alias("last"))
    over_time = _over_time(ends, ["conversion_id"], F.struct("first", "last"), lambda held: F.when(F.size(held) > 0, F.struct(
        F.array_min(F.transform(held, lambda v: v["first"]))["i"].alias("first"),
        F.array_max(F.transform(held, lambda v: v["last"]))["i"].alias("last"))))
    joined = touches.join(over_time.select("conversion_id", F.explode("spans").alias("ends")), "conversion_id")
    return _while_both_hold(joined, "ends").withColumns({
        "is_first_touch": F.col("lead_id") == F.col("ends.v.first"),
        "is_last_touch": F.col("lead_id") == F.col("ends.v.last")}).drop("ends")


def mart_versions(raw_leads: DataFrame, history: DataFrame, run_of=daily_run, after: dt.date | None = None,
                  until: dt.date | None = None, window_days: int = ATTRIBUTION_WINDOW_DAYS,
                  due_after_days: int | None = None) -> DataFrame:
    """Mart rows with ``run_from`` and ``run_to``, the runs at which they first and no longer hold.

    ``run_of`` maps a time to the run that first knows of it. With ``after``, only customers with
    something new since that run are evaluated, beginning with their state at it; the runs up
    to ``until`` are covered, and ``run_to`` is NULL for rows that still hold then. With
    ``due_after_days``, customers are evaluated too when a lead is more than that many days old.
    """
    leads = staging.stage_leads(raw_leads, None, run_of(F.col("_loaded_at")).alias("known"))
    versions = history.withColumns({"known": run_of(F.col("valid_from")), "gone": run_of(F.col("valid_to"))})
    if after is not None:
        leads, versions = _new_since(leads, versions, after, until, due_after_days)
    in_time = F.col("known").isNotNull() & (F.lit(True) if until is None else F.col("known") <= F.lit(until))
    gone = F.col("gone") if until is None else F.when(F.col("gone") <= F.lit(until), F.col("gone"))

    in_force = _over_time(
        versions.where(in_time & (F.col("gone").isNull() | (F.col("gone") > F.col("known"))))
        .withColumns({"run_from": F.col("known"), "run_to": gone}), ["conversion_id"],
        F.struct("valid_from", "lead_id", "email", "premium", "signed_date", "status"), F.array_max)
    naming = (in_force.select("conversion_id", F.explode("spans").alias("s")).where("s.v.lead_id is not null")
              .groupBy(F.col("s.v.lead_id").alias("lead_id"))
              .agg(F.collect_list(F.struct("s.run_from", "s.run_to", "conversion_id", F.col("s.v.email").alias("contract_email"),
                                           "s.v.signed_date", F.col("s.v.status").alias("contract_status"), "s.v.premium")).alias("named_by")))
    merged = materialize(_merged_over_time(leads.where(in_time)).join(naming, "lead_id", "left"), "merged_versions")
    lead = ["lead_id", "lead_date", "vertical", "source", "region", "email"]
    contract = ["conversion_id", "signed_date", "contract_status", "premium"]

    linked = materialize(_while_both_hold(merged.withColumn("by", F.explode("named_by")), "by").select(
        *lead, "run_from", "run_to", *[f"by.{c}" for c in contract], "by.contract_email"), "linked_versions")
    free = merged.select(*lead, F.explode(_gaps("named_by")).alias("gap")).select(*lead, "gap.*")
    # One pass gives both the times with a contract and those without one.
    credited = free.join(_next_contracts(free, linked, window_days), ["email", "vertical", "lead_date"], "left")
    no_contract = F.lit(None).cast(credited.schema["spans"].dataType.elementType["v"].dataType)
    parts = F.concat(F.coalesce("spans", F.array()), F.transform(_gaps("spans"), lambda g: F.struct(
        g["run_from"].alias("run_from"), g["run_to"].alias("run_to"), no_contract.alias("v"))))
    credited = materialize(_while_both_hold(credited.select(*lead, "run_from", "run_to", F.explode(parts).alias("part")), "part").select(
        *lead, "run_from", "run_to", *[f"part.v.{c}" for c in contract]), "credited_versions")

    touches = _with_touch_flags(linked.drop("contract_email").unionByName(credited.where("conversion_id is not null")))
    mart = touches.unionByName(credited.where("conversion_id is null").withColumns(
        {"is_first_touch": F.lit(False), "is_last_touch": F.lit(False)})).withColumns({
            "lead_month": F.trunc("lead_date", "month"), "is_converted": F.col("conversion_id").isNotNull(),
            "days_to_sign": F.datediff("signed_date", "lead_date").cast("long")})
    if after is not None:
        mart = mart.where(F.col("run_to").isNull() | (F.col("run_to") > F.lit(after))).withColumn(
            "run_from", F.greatest("run_from", F.lit(after)))
    return mart.select(*attribution.MART_COLUMNS, "run_from", "run_to")


def signed_changes(versions: DataFrame, keys: list[str], figures: dict[str, Column],
                   after: dt.date | None = None) -> DataFrame:
    """(run_date, keys, figures): what each run added to and took from the sums of ``figures``."""
    sums = versions.groupBy("run_from", "run_to", *keys).agg(*[F.sum(c).alias(n) for n, c in figures.items()])
    ends = F.array(F.struct(F.col("run_from").alias("run_date"), F.lit(1).alias("sign")),
                   F.struct(F.col("run_to").alias("run_date"), F.lit(-1).alias("sign")))
    signed = sums.withColumn("end", F.explode(ends)).select("end.*", *keys, *figures).where(
        F.col("run_date").isNotNull() & (F.lit(True) if after is None else F.col("run_date") > F.lit(after)))
    return signed.groupBy("run_date", *keys).agg(*[F.sum(F.col(n) * F.col("sign")).alias(n) for n in figures])


def kpi_figures() -> dict[str, Column]:
    """The additive monthly figures under last-touch credit, per mart row."""
    active = F.col("is_last_touch") & (F.col("contract_status") == "active")
    return {"leads": F.lit(1), "conversions": F.col("is_last_touch").cast("int"),
            "active_premium": F.coalesce(F.when(active, F.col("premium")), F.lit(0)).cast(MONEY_SUM)}


def kpi_changes(versions: DataFrame, after: dt.date | None = None) -> DataFrame:
    """Per run and segment the change of leads, conversions and active premium; unchanged ones are left out."""
    changes = signed_changes(versions, SEGMENT, kpi_figures(), after)
    return changes.where("leads != 0 or conversions != 0 or active_premium != 0").select(
        "run_date", *SEGMENT, F.col("leads").cast("long").alias("leads_change"),
        F.col("conversions").cast("long").alias("conversions_change"),
        F.col("active_premium").cast(MONEY_SUM).alias("active_premium_change"))


def monthly_reports(versions: DataFrame, first: dt.date, last: dt.date,
                    window_days: int = ATTRIBUTION_WINDOW_DAYS) -> DataFrame:
    """The monthly figures as known at the start of every month from ``first`` to ``last``.

    ``versions`` come from ``mart_versions`` with ``monthly_run``. A report is the sum of all
    changes up to it; so is the number of contracts per signing day, whose latest day with
    any contract decides which months are complete.
    """
    reports = versions.sparkSession.range(1).select(F.explode(F.sequence(
        F.lit(first), F.lit(last), F.expr("interval 1 month"))).alias("report_date"))

    def at_reports(changes: DataFrame, keys: list[str], figures: list[str]) -> DataFrame:
        upto = changes.join(F.broadcast(reports), F.col("run_date") <= F.col("report_date"))
        return upto.groupBy("report_date", *keys).agg(*[F.sum(c).alias(c) for c in figures])

    signed = signed_changes(versions.where("is_last_touch"), ["signed_date"], {"contracts": F.lit(1)})
    cutoff = (at_reports(signed, ["signed_date"], ["contracts"]).where("contracts > 0")
              .groupBy("report_date").agg(F.max("signed_date").alias("cutoff")))
    figures = at_reports(signed_changes(versions, ["lead_month"], kpi_figures()), ["lead_month"], list(kpi_figures()))
    return figures.where("leads > 0").join(cutoff, "report_date", "left").select(
        "report_date", "lead_month", F.col("leads").cast("long").alias("leads"),
        F.col("conversions").cast("long").alias("conversions"), F.col("active_premium").cast(MONEY_SUM).alias("active_premium"),
        (F.date_add(F.last_day("lead_month"), window_days) <= F.col("cutoff")).alias("is_complete"))


def unsigned_leads(versions: DataFrame, after: dt.date | None = None, until: dt.date | None = None,
                   window_days: int = ATTRIBUTION_WINDOW_DAYS) -> DataFrame:
    """Leads whose window closed without a contract, once each, with the run that first saw it closed.

    A lead is judged at that run only: what becomes known later neither adds nor withdraws it.
    """
    closed = F.greatest("run_from", F.date_add("lead_date", window_days + 1))
    due = versions.where("lead_date is not null").withColumn("alert_date", closed).where(
        F.col("run_to").isNull() | (F.col("alert_date") < F.col("run_to")))
    if until is not None:
        due = due.where(F.col("alert_date") <= F.lit(until))
    # Most leads have one version, so rows are dealt out as they are instead of being sorted for a partial aggregation.
    first = due.repartition("lead_id").groupBy("lead_id").agg(F.min("alert_date").alias("alert_date"), F.min_by(
        F.struct("is_converted", "lead_date", "email", "vertical", "source"), "alert_date").alias("then"))
    is_new = F.lit(True) if after is None else F.col("alert_date") > F.lit(after)
    return first.where(is_new & ~F.col("then.is_converted")).select(
        "lead_id", "alert_date", "then.lead_date", "then.email", "then.vertical", "then.source")
