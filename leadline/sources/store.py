"""A versioned table store on plain Parquet, with atomic publication and an audit log.

Layout below ``root``::

    versions/<run>/<attempt>/<table>/   every table of one attempt of a run
    _published/                         append-only log: which attempt readers see
    tables/<table>/<state>/             states of tables stored one at a time
    _current/                           append-only log: which state of those is current
    _audit/                             append-only row counts per table and attempt

A run writes all its tables into a fresh attempt folder; nothing that readers can see
is overwritten. Publishing appends one row to ``_published``; readers take the row
with the latest publication time, so a switch is a single committed append and a run
that stops half-way leaves the published state untouched. Rerunning writes a new
attempt and publishes it only if its checks pass again. One writer per store is
assumed.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from leadline.sources.checkpoints import COMPRESSION

PUBLISHED_SCHEMA = "run_id string, version_path string, published_at timestamp"
CURRENT_SCHEMA = "table_name string, path string, written_at timestamp"
AUDIT_SCHEMA = "run_id string, attempt string, table_name string, row_count bigint, recorded_at timestamp"


class VersionedStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    # Writing -----------------------------------------------------------------------
    def new_attempt(self, run_id: str) -> str:
        return os.path.join(self.root, "versions", run_id, f"attempt-{uuid.uuid4().hex}")

    def write_table(self, version_path: str, name: str, df: DataFrame) -> DataFrame:
        """Writes one table of an attempt and returns it read back from storage."""
        path = os.path.join(version_path, name)
        df.write.mode("errorifexists").parquet(path, compression=COMPRESSION)
        return self.spark.read.parquet(path)

    def replace_table(self, name: str, df: DataFrame) -> DataFrame:
        """Stores the new state of a single table and returns the stored rows.

        The rows go to a fresh folder and one log entry then makes them current, so a table
        may be computed from its own last state, and a stop half-way changes nothing.
        """
        path = os.path.join(self.root, "tables", name, uuid.uuid4().hex)
        df.write.parquet(path, compression=COMPRESSION)
        now = dt.datetime.now(dt.timezone.utc)
        (self.spark.createDataFrame([(name, path, now)], CURRENT_SCHEMA)
         .coalesce(1).write.mode("append").parquet(os.path.join(self.root, "_current")))
        return self.spark.read.schema(df.schema).parquet(path)

    def publish(self, run_id: str, version_path: str) -> None:
        row = self.spark.createDataFrame(
            [(run_id, version_path, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))],
            PUBLISHED_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(os.path.join(self.root, "_published"))

    def record_counts(self, run_id: str, attempt: str, counts: DataFrame) -> None:
        """Appends (table_name, row_count) rows of one attempt to the audit log."""
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        (counts.select(F.lit(run_id).alias("run_id"), F.lit(attempt).alias("attempt"),
                       "table_name", F.col("row_count").cast("long").alias("row_count"),
                       F.lit(now).cast("timestamp").alias("recorded_at"))
         .coalesce(1).write.mode("append").parquet(os.path.join(self.root, "_audit")))

    # Reading -----------------------------------------------------------------------
    def _log(self, name: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(os.path.join(self.root, name))
        except AnalysisException:
            return self.spark.createDataFrame([], schema)

    def published(self) -> DataFrame:
        return self._log("_published", PUBLISHED_SCHEMA)

    def audit(self) -> DataFrame:
        return self._log("_audit", AUDIT_SCHEMA)

    def read_table(self, name: str) -> DataFrame | None:
        """The current state of a table stored with ``replace_table``."""
        rows = (self._log("_current", CURRENT_SCHEMA).where(F.col("table_name") == name)
                .orderBy(F.col("written_at").desc()).limit(1).collect())
        return self.spark.read.parquet(rows[0]["path"]) if rows else None

    def current_version(self) -> str | None:
        """Path of the published attempt (one small row from the publication log)."""
        rows = self.published().orderBy(F.col("published_at").desc()).limit(1).collect()
        return rows[0]["version_path"] if rows else None

    def read_published(self, name: str) -> DataFrame | None:
        """A table of the published version, or None if nothing is published or it has no such table."""
        version = self.current_version()
        if version is None:
            return None
        try:
            return self.spark.read.parquet(os.path.join(version, name))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
