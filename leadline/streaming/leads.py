"""Streaming jobs over arriving raw lead rows.

Both jobs read raw lead files with an explicit all-text schema, stage each row as the
batch job does, and reduce every micro-batch to partial results that are written to a
folder of their own, ``batch_id=<n>``, in overwrite mode. A micro-batch that is repeated
after a stop therefore replaces its own output instead of adding to it. Readers combine
the partial results, which is exact because counts, minima and maxima can be combined in
any order: results do not depend on batch boundaries or arrival order, no row is dropped
for being late, and a wrong date in one row affects no other day.

* ``merged_leads``: one consensus row per lead id, exactly as the batch merge computes it.
* ``daily_lead_counts``: rows and distinct lead ids per (creation day, channel).

When a stream has worked off what arrived, ``fold`` merges its new partial results into the
kept table of one row per key. The next run goes on from there: it reads new files only, and
readers see the kept table and whatever came after it.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from leadline.operators.staging import UNKNOWN, stage_leads
from leadline.sources.csv_exports import text_schema
from leadline.sources.store import VersionedStore
from leadline.sources.tables import LEAD_COLUMNS

RAW_LEAD_SCHEMA = text_schema(LEAD_COLUMNS).add("_loaded_at", "timestamp")
ATTRIBUTES = ("vertical", "source", "region")

#: Bytes of files taken into one micro-batch by default; their number would not do, since every batch has fixed costs.
BATCH_BYTES = 1 << 30


def raw_lead_stream(spark: SparkSession, source_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Raw lead rows as they arrive in ``source_dir`` (Parquet files, oldest first)."""
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_trigger is None else ("maxFilesPerTrigger", files_per_trigger)
    return spark.readStream.schema(RAW_LEAD_SCHEMA).option(*limit).parquet(source_dir)


def _start(staged: DataFrame, reduce: Callable[[DataFrame], DataFrame], kept_dir: str, progress_dir: str,
           name: str) -> StreamingQuery:
    def keep(batch: DataFrame, batch_id: int) -> None:
        reduce(batch).write.mode("overwrite").parquet(os.path.join(kept_dir, "parts", f"batch_id={batch_id}"))

    return (staged.writeStream.queryName(name).option("checkpointLocation", progress_dir)
            .foreachBatch(keep).trigger(availableNow=True).start())


# The kept table ------------------------------------------------------------------------
FOLDED = "folded"


def kept_rows(spark: SparkSession, kept_dir: str) -> DataFrame:
    """The kept table and the partial results after it, with ``batch_id``."""
    table = VersionedStore(spark, kept_dir).read_table(FOLDED)
    try:
        parts = spark.read.parquet(os.path.join(kept_dir, "parts"))
    except AnalysisException:
        if table is None:
            raise
        return table
    parts = parts.withColumn("batch_id", F.col("batch_id").cast("long"))
    if table is None:
        return parts
    last = table.agg(F.max("batch_id")).first()[0]
    return parts.where(F.col("batch_id") > F.lit(-1 if last is None else last)).unionByName(table)


def fold(spark: SparkSession, kept_dir: str, combine: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Merges everything kept into one row per key and returns it; one log entry makes the new table count."""
    rows = kept_rows(spark, kept_dir)
    last = rows.agg(F.max("batch_id")).first()[0]
    return VersionedStore(spark, kept_dir).replace_table(FOLDED, combine(rows).withColumn("batch_id", F.lit(last).cast("long")))


# Consensus rows -------------------------------------------------------------------------
def _lead_parts(source: Callable[[str, str], Column]) -> list[Column]:
    """Partial results of the merge; ``source`` names the input of each one."""
    return [F.max(source("email", "email")).alias("email"), F.min(source("created_at", "lead_date")).alias("lead_date"),
            *[f(source(c, f"{c}_{end}")).alias(f"{c}_{end}") for c in ATTRIBUTES for f, end in ((F.min, "min"), (F.max, "max"))]]


def merged_leads_query(spark: SparkSession, source_dir: str, kept_dir: str, progress_dir: str,
                       files_per_trigger: int | None = None) -> StreamingQuery:
    """Starts the stream that keeps the consensus row of every lead id up to date."""
    return _start(stage_leads(raw_lead_stream(spark, source_dir, files_per_trigger)),
                  lambda batch: batch.groupBy("lead_id").agg(*_lead_parts(lambda raw, _: F.col(raw))),
                  kept_dir, progress_dir, "merged_leads")


def combine_leads(kept: DataFrame) -> DataFrame:
    return kept.groupBy("lead_id").agg(*_lead_parts(lambda _, part: F.col(part)))


def consensus_rows(combined: DataFrame) -> DataFrame:
    """The consensus row of every lead id from its one combined row."""
    def consensus(c: str) -> Column:
        low, high = F.col(f"{c}_min"), F.col(f"{c}_max")
        return F.coalesce(F.when(low == high, low), F.lit(UNKNOWN)).alias(c)

    return combined.select("lead_id", "email", "lead_date", *[consensus(c) for c in ATTRIBUTES])


def read_merged_leads(spark: SparkSession, kept_dir: str) -> DataFrame:
    """One consensus row per lead id over everything that has arrived."""
    return consensus_rows(combine_leads(kept_rows(spark, kept_dir)))


# Daily counts ---------------------------------------------------------------------------
def daily_lead_counts_query(spark: SparkSession, source_dir: str, kept_dir: str, progress_dir: str,
                            files_per_trigger: int | None = None) -> StreamingQuery:
    """Starts the stream that counts rows per (creation day, channel, lead id)."""
    staged = stage_leads(raw_lead_stream(spark, source_dir, files_per_trigger)).where("created_at is not null")
    return _start(staged, lambda batch: batch.groupBy("created_at", "source", "lead_id").agg(F.count(F.lit(1)).alias("rows")),
                  kept_dir, progress_dir, "daily_lead_counts")


def combine_counts(kept: DataFrame) -> DataFrame:
    return kept.groupBy("created_at", "source", "lead_id").agg(F.sum("rows").alias("rows"))


def counts_per_day(combined: DataFrame) -> DataFrame:
    """Rows and distinct lead ids per (creation day, channel) from one combined row per lead id."""
    return combined.groupBy("created_at", "source").agg(
        F.sum("rows").cast("long").alias("lead_rows"), F.count("lead_id").alias("lead_ids"))


def read_daily_lead_counts(spark: SparkSession, kept_dir: str) -> DataFrame:
    """Rows and distinct lead ids per (creation day, channel) over everything that has arrived."""
    return counts_per_day(combine_counts(kept_rows(spark, kept_dir)))


def run_to_end(query: StreamingQuery) -> None:
    """Waits until an available-now query has processed everything, then stops it."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc


def follow_merged_leads(spark: SparkSession, source_dir: str, kept_dir: str, progress_dir: str) -> DataFrame:
    """Takes in what has arrived since the last call and returns the consensus rows."""
    run_to_end(merged_leads_query(spark, source_dir, kept_dir, progress_dir))
    return consensus_rows(fold(spark, kept_dir, combine_leads))


def follow_daily_lead_counts(spark: SparkSession, source_dir: str, kept_dir: str, progress_dir: str) -> DataFrame:
    """Takes in what has arrived since the last call and returns the daily counts."""
    run_to_end(daily_lead_counts_query(spark, source_dir, kept_dir, progress_dir))
    return counts_per_day(fold(spark, kept_dir, combine_counts))
