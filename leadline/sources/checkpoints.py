"""Intermediate tables that several steps of a job read.

Spark re-executes a shared sub-plan once per consumer unless an exchange can be
reused, and differently pushed filters usually prevent that. Writing the table once as
Parquet into the shared folder the cluster names in ``spark.checkpoint.dir`` cuts the
lineage: later stages, and retries after a lost executor, read the files instead of
recomputing from the raw scan, with column pruning and filter pushdown on the read.
A table is written once under a fresh name and never overwritten. Stored tables are compressed
with Zstandard, since jobs over large exports are bound by the bytes they move.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: The codec of every table that the jobs store.
COMPRESSION = "zstd"


def shared_checkpoint_dir(spark: SparkSession) -> str:
    """The configured shared folder; in local mode a scratch folder is set if none is.

    On a cluster a machine-local folder would not survive the loss of an executor, so
    there the setting must come from the deployment and a missing one is an error.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if path:
        return path
    if spark.sparkContext.master.startswith("local") and "cluster" not in spark.sparkContext.master:
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="leadline-checkpoints-"))
        return spark.sparkContext.getCheckpointDir()
    raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")


require_shared_dir = shared_checkpoint_dir


class ScratchTables:
    """The intermediate tables of one job, each in a folder of its own.

    ``write`` stores a table and reads it back; ``drop`` deletes tables that this
    object wrote and that no later step reads. Tables behind a returned result stay.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = os.path.join(shared_checkpoint_dir(spark), "leadline-tables", f"{job}-{uuid.uuid4().hex}")
        self._paths: list[tuple[DataFrame, str]] = []

    def write(self, df: DataFrame, name: str) -> DataFrame:
        path = os.path.join(self.root, f"{len(self._paths):03d}-{name}")
        df.write.parquet(path, compression=COMPRESSION)
        table = self.spark.read.schema(df.schema).parquet(path)
        self._paths.append((table, path))
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Deletes the files of tables written by this object; others are left alone."""
        for table in tables:
            for mine, path in self._paths:
                if mine is table:
                    target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
                    target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back."""
    return ScratchTables(df.sparkSession, name).write(df, name)
