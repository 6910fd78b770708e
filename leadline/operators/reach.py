"""How many different customers asked for an offer within any span of days.

Distinct counts of days do not add up, so every day and channel is summarised by a
HyperLogLog sketch, which can be united with others. The sketches are small and kept, and
every later question is answered from them without reading the leads again.

A year's span is not put together from 365 sketches: uniting the sketches of neighbouring
blocks gives blocks of 2, 4, 8 ... days, and since common days do no harm in a union, two
overlapping blocks cover any span.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadline.sources.checkpoints import materialize

#: log2 of the sketch's registers; the standard error is 1.04 / sqrt(2**13), about 1.2 %.
REGISTER_BITS = 13
SPANS = (1, 7, 30, 90, 365)


def daily_summaries(staged_leads: DataFrame) -> DataFrame:
    """(day, source, lead_rows, sketch) from leads with an address and a day."""
    dated = staged_leads.where("email is not null and created_at is not null")
    return dated.groupBy(F.col("created_at").alias("day"), "source").agg(
        F.count(F.lit(1)).alias("lead_rows"), F.hll_sketch_agg("email", REGISTER_BITS).alias("sketch"))


def _united(blocks: DataFrame, days: int) -> DataFrame:
    """Every block united with the one that ends ``days`` earlier."""
    later = blocks.withColumn("day", F.date_add("day", days))
    return blocks.unionByName(later).groupBy("day", "source").agg(F.hll_union_agg("sketch").alias("sketch"))


def trailing_reach(summaries: DataFrame, spans: Sequence[int] = SPANS) -> DataFrame:
    """(day, source, days, lead_rows, customers) for the spans that end with each day that has leads.

    ``lead_rows`` is exact, ``customers`` an estimate. A source without leads in a span has no
    row for it.
    """
    days = summaries.select("day").distinct()
    grid = days.join(F.broadcast(summaries.select("source").distinct()), how="cross")
    of_source = Window.partitionBy("source").orderBy(F.unix_date("day"))
    same = (F.col("grid.day") == F.col("own.day")) & F.col("grid.source").eqNullSafe(F.col("own.source"))
    rows = grid.alias("grid").join(summaries.alias("own"), same, "left").select("grid.day", "grid.source", "own.lead_rows")
    summed = rows.select("day", "source", *[
        F.sum("lead_rows").over(of_source.rangeBetween(1 - n, 0)).alias(f"rows_{n}") for n in spans])
    counts = summed.select("day", "source", F.explode(F.array(*[
        F.struct(F.lit(n).alias("days"), F.col(f"rows_{n}").alias("lead_rows")) for n in spans])).alias("span")).select(
        "day", "source", "span.*").where("lead_rows > 0")

    blocks, size, parts = summaries.select("day", "source", "sketch"), 1, []
    for n in sorted(spans):
        while 2 * size <= n:
            blocks, size = materialize(_united(blocks, size), "reach_blocks"), 2 * size
        whole = blocks if n == size else _united(blocks, n - size)
        parts.append(whole.join(F.broadcast(days), "day", "left_semi").select(
            "day", "source", F.lit(n).alias("days"), F.hll_sketch_estimate("sketch").alias("customers")))
    reached = parts[0]
    for part in parts[1:]:
        reached = reached.unionByName(part)
    key = [F.col(f"c.{k}").eqNullSafe(F.col(f"r.{k}")) for k in ("day", "source", "days")]
    return counts.alias("c").join(reached.alias("r"), key).select(
        "c.day", "c.source", "c.days", F.col("c.lead_rows").cast("long").alias("lead_rows"), "r.customers")
