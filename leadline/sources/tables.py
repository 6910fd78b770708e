"""Reading the input tables.

Inputs are Parquet tables named after their content below one root folder (for
example ``<root>/lead_exports.parquet``). Reads are lazy, so later column selections
and filters are pushed into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

LEAD_EXPORTS = "lead_exports"
CONTRACT_EXPORTS = "contract_exports"
CONTRACT_HISTORY = "contract_history"

# Columns of the raw exports, in export order (without the load time).
LEAD_COLUMNS = ["lead_id", "email", "vertical", "source", "created_at", "region"]
CONTRACT_COLUMNS = ["conversion_id", "lead_id", "email", "premium", "signed_date", "status"]


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table below ``root``."""
    return spark.read.parquet(table_path(root, name))


def lead_exports(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LEAD_EXPORTS)


def contract_exports(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CONTRACT_EXPORTS)


def contract_history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CONTRACT_HISTORY)
