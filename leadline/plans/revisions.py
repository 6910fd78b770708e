"""Jobs that go on from run to run: the log of KPI changes and the alerts on unsigned leads.

Each job keeps its results below a folder of its own. A call evaluates the runs after the
last finished one and writes their rows to new folders; one entry in a log then makes them
count. After a stop in between, the next call finds no entry and does those runs again, so
nothing is lost, counted twice or reported twice. One call at a time is assumed.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from leadline import ATTRIBUTION_WINDOW_DAYS
from leadline.operators import restatement
from leadline.operators.kpis import MONEY_SUM

LOG_SCHEMA = "table_name string, until date, path string, written_at timestamp"
CHANGES, FIGURES, ALERTS = "kpi_changes", "kpi_figures", "unsigned_leads"


class RunLog:
    """Tables that grow or are replaced run by run."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def entries(self) -> list:
        """One small row per table and finished call, oldest first."""
        try:
            return (self.spark.read.schema(LOG_SCHEMA).parquet(os.path.join(self.root, "_runs"))
                    .orderBy("until", "written_at").collect())
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []

    def last_run(self) -> dt.date | None:
        entries = self.entries()
        return entries[-1]["until"] if entries else None

    def finish(self, until: dt.date, tables: dict[str, DataFrame]) -> None:
        """Writes the tables of the runs up to ``until`` and makes them count."""
        now, rows = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), []
        for name, table in tables.items():
            rows.append((name, until, os.path.join(self.root, name, f"{until}-{uuid.uuid4().hex}"), now))
            table.write.parquet(rows[-1][2])
        (self.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1)
         .write.mode("append").parquet(os.path.join(self.root, "_runs")))

    def read(self, name: str, last_only: bool = False) -> DataFrame | None:
        """All rows ever written to a table, or only those of the last call."""
        paths = [e["path"] for e in self.entries() if e["table_name"] == name]
        return self.spark.read.parquet(*paths[-1 if last_only else 0:]) if paths else None


def _latest(*times: DataFrame) -> dt.date | None:
    """The latest day in some one-column tables."""
    return reduce(DataFrame.unionByName, [t.toDF("day") for t in times]).agg(F.max("day")).first()[0]


def log_kpi_changes(spark: SparkSession, raw_leads: DataFrame, history: DataFrame, root: str,
                    until: dt.date | None = None, window_days: int = ATTRIBUTION_WINDOW_DAYS) -> DataFrame:
    """All changes of the monthly KPIs, run by run, after evaluating the runs that are new.

    The runs go up to ``until``, by default to the first that knows of every row. The figures
    themselves are kept as the table ``kpi_figures``.
    """
    log = RunLog(spark, root)
    after = log.last_run()
    run = restatement.daily_run
    until = until or _latest(raw_leads.select(run(F.col("_loaded_at"))), history.select(run(F.col("valid_from"))),
                             history.select(run(F.col("valid_to"))))
    if until is not None and (after is None or until > after):
        versions = restatement.mart_versions(raw_leads, history, run, after, until, window_days)
        changes = restatement.materialize(restatement.kpi_changes(versions, after), "kpi_changes")
        figures = changes.select(*restatement.SEGMENT, *[F.col(f"{n}_change").alias(n) for n in restatement.kpi_figures()])
        before = log.read(FIGURES, last_only=True)
        summed = ((figures if before is None else figures.unionByName(before)).groupBy(*restatement.SEGMENT)
                  .agg(*[F.sum(n).cast(figures.schema[n].dataType).alias(n) for n in restatement.kpi_figures()])
                  .where("leads != 0"))
        log.finish(until, {CHANGES: changes, FIGURES: summed})
    done = log.read(CHANGES)
    return done if done is not None else spark.createDataFrame(
        [], "run_date date, vertical string, source string, lead_month date, leads_change bigint, conversions_change bigint, "
            f"active_premium_change {MONEY_SUM}")


def alert_unsigned_leads(spark: SparkSession, raw_leads: DataFrame, history: DataFrame, root: str,
                         until: dt.date | None = None, window_days: int = ATTRIBUTION_WINDOW_DAYS) -> DataFrame:
    """All alerts so far, after evaluating the runs that are new.

    The runs go up to ``until``, by default to the day of the latest contract version.
    """
    log = RunLog(spark, root)
    after = log.last_run()
    until = until or _latest(history.select(F.to_date("valid_from")))
    if until is not None and (after is None or until > after):
        versions = restatement.mart_versions(raw_leads, history, restatement.daily_run, after, until, window_days,
                                             due_after_days=None if after is None else window_days)
        log.finish(until, {ALERTS: restatement.unsigned_leads(versions, after, until, window_days)})
    done = log.read(ALERTS)
    return done if done is not None else spark.createDataFrame(
        [], "lead_id bigint, alert_date date, lead_date date, email string, vertical string, source string")
