"""Keep the lead mart current as lead rows load, recomputing only affected customers.

A new lead row can change its lead's merged attributes, the touches and first/last
flags of contracts of the same e-mail, and the rows of every lead those contracts
touch. So customers that share a lead id or a contract form one group. Groups are found
once per call, over all rows kept and new, and each batch then takes the leads loaded so
far and the contracts of the groups R that it brings rows for. Attribution run on these
alone gives exactly the full mart's rows for R, and no row outside R changes.

A batch writes only the rows of R, to a folder of its own, and one log entry makes them
count. Every affected lead has at least one row there, so the rows of its latest batch are
its current ones; readers pick these. Once in ``MERGE_EVERY`` batches the current rows are
written together, so that readers never look through many batches. A run stopped half-way
leaves no entry and repeats its batch with the same result. Batches are cut by load time,
so rows that loaded at the same moment are never parted, and numbered on from the log.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from leadline import ATTRIBUTION_WINDOW_DAYS
from leadline.operators import attribution, restatement, staging
from leadline.sources.checkpoints import materialize

MERGE_EVERY = 16
LOG_SCHEMA = "batch_id bigint, last_loaded_micros bigint, path string, merged boolean, written_at timestamp"


class KeptMart:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def log(self) -> list:
        """One small row per finished batch and per merge, oldest first."""
        try:
            return (self.spark.read.schema(LOG_SCHEMA).parquet(os.path.join(self.root, "_log"))
                    .orderBy("batch_id", "merged").collect())
        except AnalysisException:
            return []

    def progress(self) -> tuple[int, int | None]:
        """(number of the next batch, last processed load time in microseconds since 1970)."""
        log = self.log()
        return (log[-1]["batch_id"] + 1, log[-1]["last_loaded_micros"]) if log else (0, None)

    def current_paths(self) -> list[str]:
        """The folders written by the last merge and the batches after it."""
        paths = []
        for entry in self.log():
            paths = [entry["path"]] if entry["merged"] else [*paths, entry["path"]]
        return paths

    def read(self) -> DataFrame | None:
        """The mart's current rows with the batch that wrote them."""
        paths = self.current_paths()
        if not paths:
            return None
        rows = self.spark.read.parquet(*paths)
        if len(paths) == 1:
            return rows
        return rows.join(rows.groupBy("lead_id").agg(F.max("_batch").alias("_batch")), ["lead_id", "_batch"], "left_semi")

    def staged(self) -> DataFrame:
        return self.spark.read.parquet(os.path.join(self.root, "staged"))

    def append_staged(self, batch_id: int, rows: DataFrame) -> None:
        rows.write.mode("overwrite").parquet(os.path.join(self.root, "staged", f"batch_id={batch_id}"))

    def write(self, batch_id: int, rows: DataFrame, last_loaded_micros: int, merged: bool = False) -> None:
        path = os.path.join(self.root, "rows", f"{batch_id}-{uuid.uuid4().hex}")
        rows.write.parquet(path)
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        (self.spark.createDataFrame([(batch_id, last_loaded_micros, path, merged, now)], LOG_SCHEMA)
         .coalesce(1).write.mode("append").parquet(os.path.join(self.root, "_log")))


def grouped_rows(kept: KeptMart, number: int, done: int | None, new: DataFrame,
                 contracts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Staged leads, kept and new, with their load time ``loaded``, and contracts, both with their group ``g``."""
    leads = staging.stage_leads(new, None, F.unix_micros("_loaded_at").alias("loaded"))
    if number:
        # A batch that was stopped half-way may have left staged rows; they come again as new ones.
        before = kept.staged().where(F.col("batch_id") < number).drop("batch_id")
        leads = leads.unionByName(before.withColumn("loaded", F.lit(done).cast("long")))
    leads, contracts = restatement.with_groups(leads.where("lead_id is not null and loaded is not null"), contracts)
    return materialize(leads, "grouped_leads"), materialize(contracts, "grouped_contracts")


def apply_batch(kept: KeptMart, batch_id: int, known: DataFrame, batch: DataFrame, contracts: DataFrame,
                last_loaded: int, window_days: int = ATTRIBUTION_WINDOW_DAYS) -> None:
    """Keeps one batch of staged lead rows and writes the new rows of affected customers.

    ``known`` are all lead rows loaded so far, those of the batch included.
    """
    kept.append_staged(batch_id, batch.select(*staging.STAGED_LEAD_COLUMNS))
    groups = materialize(batch.select("g").distinct(), "affected_groups")
    merged = staging.merge_duplicate_leads(known.join(groups, "g", "left_semi"))
    fresh = attribution.attribute(merged, contracts.join(groups, "g", "left_semi"), window_days)
    kept.write(batch_id, fresh.withColumn("_batch", F.lit(batch_id).cast("long")), last_loaded)
    if len(kept.current_paths()) > MERGE_EVERY:
        kept.write(batch_id, kept.read(), last_loaded, merged=True)


def run_incremental(spark: SparkSession, raw_leads: DataFrame, contracts: DataFrame, root: str,
                    period: str = "month", window_days: int = ATTRIBUTION_WINDOW_DAYS) -> DataFrame | None:
    """Applies all raw lead rows that loaded after the last processed load time.

    They are taken in load order, one batch per ``period`` (a unit of ``date_trunc``) of load
    times. ``raw_leads`` may hold all rows or only new ones; rows up to the last processed
    load time are passed over. A delivery must therefore be complete before it is applied.
    """
    kept = KeptMart(spark, root)
    number, done = kept.progress()
    loaded, part = F.unix_micros("_loaded_at"), F.date_trunc(period, "_loaded_at")
    new = raw_leads if done is None else raw_leads.where(loaded > done)
    ends = new.groupBy(part).agg(F.max(loaded).alias("last")).where("last is not null").orderBy("last").collect()
    if ends:
        leads, contracts = grouped_rows(kept, number, done, new, contracts)
    for number, row in enumerate(ends, number):
        known = leads.where(F.col("loaded") <= row["last"])
        batch = known if done is None else known.where(F.col("loaded") > done)
        apply_batch(kept, number, known, batch, contracts, row["last"], window_days)
        done = row["last"]
    out = kept.read()
    return out.select(*attribution.MART_COLUMNS) if out is not None else None
