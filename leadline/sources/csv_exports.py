"""Loading raw CSV exports as text.

An export is read exactly as delivered: every column as text under an explicit
schema (nothing inferred), with a pinned dialect (header, comma, double quote as
quote and escape). A record with another number of fields or a header that does not
name the expected columns fails the job. The load time is stamped on every row.

A field may hold line breaks, and then a file can only be read from its start, by one task.
Most exports have none; that is found out first by a scan in parallel, after which large
files are read by many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadline.sources.tables import CONTRACT_COLUMNS, LEAD_COLUMNS


# The parser reports an empty unquoted field as this marker, which becomes NULL; a quoted
# empty field ("") stays the empty string.
UNQUOTED_EMPTY = "\u0000"


def text_schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def has_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether any quoted field goes on in the next line: such a line has an odd number of quotes."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def read_raw_csv(spark: SparkSession, path: str, columns: list[str],
                 loaded_at: dt.datetime) -> DataFrame:
    """All fields as text, an empty unquoted field as NULL, plus ``_loaded_at``."""
    df = (spark.read
          .schema(text_schema(columns))
          .option("header", "true")
          .option("enforceSchema", "false")
          .option("sep", ",")
          .option("quote", '"')
          .option("escape", '"')
          .option("multiLine", has_line_breaks(spark, path))
          .option("mode", "FAILFAST")
          .option("nullValue", UNQUOTED_EMPTY)
          .option("emptyValue", "")
          .option("ignoreLeadingWhiteSpace", "false")
          .option("ignoreTrailingWhiteSpace", "false")
          .csv(path))
    return df.withColumn("_loaded_at", F.lit(loaded_at).cast("timestamp"))


def read_raw_leads(spark: SparkSession, path: str, loaded_at: dt.datetime) -> DataFrame:
    return read_raw_csv(spark, path, LEAD_COLUMNS, loaded_at)


def read_raw_contracts(spark: SparkSession, path: str, loaded_at: dt.datetime) -> DataFrame:
    return read_raw_csv(spark, path, CONTRACT_COLUMNS, loaded_at)
