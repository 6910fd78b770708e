"""Staging: clean and type the raw exports, and merge repeated lead ids.

Staging works row by row with native column expressions, so it runs inside one
whole-stage-codegen span right after the Parquet scan. Only collapsing equal contract
rows and merging lead copies shuffle, each with a partial (map-side) aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadline.functions.amounts import parse_amount
from leadline.functions.dates import parse_date_by_shape
from leadline.functions.text import clean, clean_lower

UNKNOWN = "unknown"

# Status synonyms of the contract export, after lower-casing.
STATUS_SYNONYMS = {"aktiv": "active"}

STAGED_LEAD_COLUMNS = ["lead_id", "email", "vertical", "source", "created_at", "region"]
STAGED_CONTRACT_COLUMNS = ["conversion_id", "lead_id", "email", "premium", "signed_date", "status"]
MERGED_LEAD_COLUMNS = ["lead_id", "email", "lead_date", "vertical", "source", "region"]


def id_column(c: str) -> Column:
    """Trimmed id text as a 64-bit integer; blank is NULL and other text fails the job."""
    return clean(c).cast("bigint")


def map_values(c: Column, synonyms: dict[str, str]) -> Column:
    """Replace listed values by their synonym; other values pass through."""
    out = None
    for value, target in synonyms.items():
        out = F.when(c == value, F.lit(target)) if out is None else out.when(c == value, F.lit(target))
    return c if out is None else out.otherwise(c)


def stage_leads(raw: DataFrame, date_formats: dict[str, str] | None = None, *more: Column) -> DataFrame:
    """One typed row per raw lead row; repeated rows and ids stay.

    E-mails are trimmed and lower-cased; vertical, source and region are trimmed with
    case kept; the creation day is parsed with the format of its shape, by default the
    registered ones. ``more`` are further columns over the raw row.
    """
    return raw.select(
        id_column("lead_id").alias("lead_id"),
        clean_lower("email").alias("email"),
        clean("vertical").alias("vertical"),
        clean("source").alias("source"),
        parse_date_by_shape("created_at", date_formats).alias("created_at"),
        clean("region").alias("region"),
        *more,
    )


def staged_status() -> Column:
    return map_values(F.lower(clean("status")), STATUS_SYNONYMS)


def clean_contracts(raw: DataFrame, date_formats: dict[str, str] | None = None) -> DataFrame:
    """Typed contract rows before equal rows are collapsed."""
    return raw.select(
        id_column("conversion_id").alias("conversion_id"),
        id_column("lead_id").alias("lead_id"),
        clean_lower("email").alias("email"),
        parse_amount("premium").alias("premium"),
        parse_date_by_shape("signed_date", date_formats).alias("signed_date"),
        staged_status().alias("status"),
    )


def stage_conversions(raw: DataFrame, date_formats: dict[str, str] | None = None) -> DataFrame:
    """Typed contracts, one row per distinct cleaned row (the load time is ignored)."""
    return clean_contracts(raw, date_formats).distinct()


def consensus(c: str) -> Column:
    """The single distinct non-NULL value of a group, else ``unknown``.

    min == max holds exactly when the group has one distinct non-NULL value, and it
    needs no distinct aggregation, which would multiply rows with an Expand.
    """
    return F.coalesce(F.when(F.min(c) == F.max(c), F.min(c)), F.lit(UNKNOWN))


def merge_duplicate_leads(staged_leads: DataFrame) -> DataFrame:
    """One consensus row per lead id.

    The e-mail is the greatest one (copies differ only in padding or case, which
    staging settled), the lead date the earliest creation day; vertical, source and
    region survive only when the copies agree, otherwise they become ``unknown``.

    Few leads have copies, so rows are dealt out by lead id as they are: aggregating texts
    before that would sort every part of the input and hardly make it smaller.
    """
    return (staged_leads
            .repartition("lead_id")
            .groupBy("lead_id")
            .agg(F.max("email").alias("email"),
                 F.min("created_at").alias("lead_date"),
                 consensus("vertical").alias("vertical"),
                 consensus("source").alias("source"),
                 consensus("region").alias("region")))
