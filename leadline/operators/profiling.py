"""Profiling of the raw exports and the links between them.

Every profile is a distributed aggregation that returns the small table behind a
printout or chart: value formats, gaps, categories, date formats, duplicates, link
classes and the lag of leads before signing, from which the date formats and the
attribution window are inferred. Wide profiles unpivot the text columns into
(column, value) rows and aggregate with map-side combining on low-cardinality keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadline.functions.amounts import parse_amount, parses_plainly
from leadline.functions.dates import date_from_parts, parse_date_by_shape
from leadline.functions.shapes import display_shape, value_shape
from leadline.functions.text import clean, clean_lower, domain_part, is_blank, local_part, trimmed
from leadline.operators.bands import band_join, earlier_pairs, range_join, spread_join
from leadline.operators.staging import UNKNOWN
from leadline.sources.checkpoints import materialize
from leadline.sources.tables import CONTRACT_COLUMNS, LEAD_COLUMNS

LEADS, CONVERSIONS = "leads", "conversions"
WINDOWS = [14, 28, 40, 55, 56, 70, 120]


def _text_columns(df: DataFrame) -> list[str]:
    return [c for c, t in df.dtypes if t == "string" and c != "_loaded_at"]


def long_values(raw_leads: DataFrame, raw_contracts: DataFrame) -> DataFrame:
    """(table_name, column_name, value) for every text cell of both exports."""
    parts = []
    for table, df, cols in ((LEADS, raw_leads, LEAD_COLUMNS), (CONVERSIONS, raw_contracts, CONTRACT_COLUMNS)):
        cols = [c for c in cols if c in df.columns]
        parts.append(df.select(*cols).unpivot([], cols, "column_name", "value")
                     .select(F.lit(table).alias("table_name"), "column_name", "value"))
    return parts[0].unionByName(parts[1])


# Tables and columns ------------------------------------------------------------------

def table_overview(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, column count and 'name type' list per table."""
    parts = []
    for name, df in tables.items():
        types = [f"{c} {t}" for c, t in df.dtypes]
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count",
            F.lit(len(types)).alias("column_count"),
            F.array(*[F.lit(t) for t in types]).alias("column_types")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def shape_profile(raw_leads: DataFrame, raw_contracts: DataFrame) -> DataFrame:
    """Rows and smallest example per (table, column, shape) on the untrimmed text."""
    cells = long_values(raw_leads, raw_contracts)
    return (cells.groupBy("table_name", "column_name", display_shape("value").alias("shape"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.coalesce(F.min("value"), F.lit("")).alias("example")))


def mixed_shape_columns(profile: DataFrame) -> DataFrame:
    """Shape rows of columns with two or more shapes, ranked by rows then shape."""
    per_column = Window.partitionBy("table_name", "column_name")
    ranked = per_column.orderBy(F.col("rows").desc(), F.col("shape").asc())
    return (profile.withColumn("shapes", F.count(F.lit(1)).over(per_column).cast("long"))
            .where(F.col("shapes") >= 2)
            .withColumn("rank", F.row_number().over(ranked)))


def missing_profile(raw_leads: DataFrame, raw_contracts: DataFrame) -> DataFrame:
    """Missing (NULL or blank) share per raw column."""
    parts = []
    for table, df in ((LEADS, raw_leads), (CONVERSIONS, raw_contracts)):
        cols = _text_columns(df)
        agg = df.agg(F.count(F.lit(1)).alias("rows"),
                     *[F.count_if(is_blank(c)).alias(c) for c in cols])
        parts.append(agg.unpivot(["rows"], cols, "column_name", "missing")
                     .select(F.lit(table).alias("table_name"), "column_name",
                             F.col("missing").cast("long").alias("missing"), "rows"))
    out = parts[0].unionByName(parts[1])
    return out.select("table_name", "column_name", "missing", "rows",
                      F.try_divide("missing", "rows").alias("missing_share"),
                      (F.col("missing") > 0).alias("has_gaps"))


def category_counts(raw_leads: DataFrame, raw_contracts: DataFrame,
                    max_categories: int = 20) -> DataFrame:
    """Value counts of every raw column with at most ``max_categories`` distinct values.

    A cheap HyperLogLog pass first rules out clearly high-cardinality columns (ids,
    e-mails), so exact counting only groups the candidate columns.
    """
    cells = long_values(raw_leads, raw_contracts).withColumn("value", clean("value"))
    estimates = (cells.groupBy("table_name", "column_name")
                 .agg(F.approx_count_distinct("value", 0.05).alias("estimate")))
    candidates = estimates.where(F.col("estimate") <= 2 * max_categories + 5).select(
        "table_name", "column_name")
    # One row per column at most; any other join would send all cells of a column to one task.
    counts = (cells.join(F.broadcast(candidates), ["table_name", "column_name"], "left_semi")
              .groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("rows")))
    per_column = Window.partitionBy("table_name", "column_name")
    distinct_values = F.count("value").over(per_column)
    return (counts.withColumn("_n", distinct_values)
            .where(F.col("_n") <= max_categories)
            .select("table_name", "column_name",
                    F.coalesce("value", F.lit("(missing)")).alias("value"), "rows"))


def email_normalization_funnel(raw_leads: DataFrame, raw_contracts: DataFrame) -> DataFrame:
    """Distinct e-mails across both exports: raw, trimmed, trimmed and lower-cased."""
    emails = raw_leads.select("email").unionByName(raw_contracts.select("email"))
    # Addresses that differ only in padding or case are dealt out together, once for all steps.
    person = emails.select("email", clean_lower("email").alias("lowered")).repartition("lowered")
    trimmed_ones = (person.where(F.col("email").isNotNull()).distinct()
                    .groupBy("lowered", clean("email").alias("trimmed")).agg(F.count(F.lit(1)).alias("raw")))
    totals = trimmed_ones.groupBy("lowered").agg(F.sum("raw").alias("raw"), F.count("trimmed").alias("trimmed")).agg(
        F.sum("raw").alias("raw"), F.sum("trimmed").alias("trimmed"), F.count("lowered").alias("lower-cased"))
    return totals.unpivot([], ["raw", "trimmed", "lower-cased"], "step", "distinct_emails").where("distinct_emails > 0")


# Dates -------------------------------------------------------------------------------

_THREE_GROUPS = r"^([0-9]+)([^0-9])([0-9]+)([^0-9])([0-9]+)$"


def date_reading(value: Column) -> Column:
    """'MM/dd/yyyy'-style pattern of the only real reading, 'ambiguous' or 'unknown'."""
    g = [F.regexp_extract(value, _THREE_GROUPS, i) for i in range(1, 6)]
    fits = value.rlike(_THREE_GROUPS) & (g[1] == g[3])
    sep = g[1]
    year_first = fits & (F.length(g[0]) == 4)
    year_last = fits & ~year_first & (F.length(g[4]) == 4)
    mf = F.when(year_first, date_from_parts(g[0], g[2], g[4])).when(year_last, date_from_parts(g[4], g[0], g[2]))
    df = F.when(year_first, date_from_parts(g[0], g[4], g[2])).when(year_last, date_from_parts(g[4], g[2], g[0]))
    mf_fmt = F.when(year_first, F.concat(F.lit("yyyy"), sep, F.lit("MM"), sep, F.lit("dd"))).otherwise(
        F.concat(F.lit("MM"), sep, F.lit("dd"), sep, F.lit("yyyy")))
    df_fmt = F.when(year_first, F.concat(F.lit("yyyy"), sep, F.lit("dd"), sep, F.lit("MM"))).otherwise(
        F.concat(F.lit("dd"), sep, F.lit("MM"), sep, F.lit("yyyy")))
    return (F.when(~(year_first | year_last), F.lit("unknown"))
            .when(mf.isNotNull() & df.isNotNull(), F.lit("ambiguous"))
            .when(mf.isNotNull(), mf_fmt)
            .when(df.isNotNull(), df_fmt)
            .otherwise(F.lit("unknown")))


def date_format_evidence(raw_leads: DataFrame, raw_contracts: DataFrame) -> DataFrame:
    """Distinct date values per (column, shape, format reading).

    Days repeat in many rows. The distinct values are written first, since Spark would move a
    later filter on the reading down to the rows and try every reading on each of them.
    """
    values = (raw_leads.select(F.lit("created_at").alias("column_name"), trimmed("created_at").alias("v"))
              .unionByName(raw_contracts.select(F.lit("signed_date").alias("column_name"),
                                                trimmed("signed_date").alias("v")))
              .where(F.col("v").isNotNull() & (F.col("v") != ""))
              .distinct())
    values = materialize(values, "date_values")
    return (values.groupBy("column_name", value_shape("v").alias("shape"),
                           date_reading(F.col("v")).alias("format"))
            .agg(F.count(F.lit(1)).alias("distinct_values")))


def infer_date_formats(evidence: DataFrame) -> DataFrame:
    """The one format of each shape from unambiguous values; fails on two formats."""
    known = evidence.where(~F.col("format").isin("ambiguous", "unknown"))
    per_format = known.groupBy("shape", "format").agg(F.sum("distinct_values").alias("distinct_values"))
    n = F.count(F.lit(1)).over(Window.partitionBy("shape"))
    checked = per_format.withColumn("_formats", n)
    fail = F.raise_error(F.concat(F.lit("date shape has several formats: "), F.col("shape")))
    # A filter runs whichever columns are read, so the job fails even when rows are only counted.
    return (checked.where(F.when(F.col("_formats") > 1, fail.cast("boolean")).otherwise(F.lit(True)))
            .select("shape", "format", F.col("distinct_values").cast("long").alias("distinct_values")))


def formats_by_shape(inferred: DataFrame) -> dict[str, str]:
    """Inferred formats as staging takes them; only a few dozen shapes can hold a date."""
    return {r["shape"]: parse_pattern(r["format"]) for r in inferred.collect()}


def parse_pattern(fmt: str) -> str:
    """The datetime pattern that reads values of an inferred format.

    Month and day are single letters, which read one or two digits, as the value has them. The
    separator is quoted, since letters and brackets mean something else in patterns.
    """
    separator = fmt[4] if fmt.startswith("yyyy") else fmt[2]
    quoted = "''" if separator == "'" else f"'{separator}'"
    parts = [fmt[:4], fmt[5:7], fmt[8:]] if fmt.startswith("yyyy") else [fmt[:2], fmt[3:5], fmt[6:]]
    return quoted.join(p if p == "yyyy" else p[0] for p in parts)


_STRICT_DATE = r"^([0-9]{4})([-./])([0-9]{2})\2([0-9]{2})$"
_YEAR_LAST = r"^([0-9]{2})([-./])([0-9]{2})\2([0-9]{4})$"


def guess_date(value: Column) -> Column:
    """Per-value guessing: year first as y-m-d, year last month-first, else day-first."""
    ymd = date_from_parts(F.regexp_extract(value, _STRICT_DATE, 1), F.regexp_extract(value, _STRICT_DATE, 3),
                          F.regexp_extract(value, _STRICT_DATE, 4))
    a, b, y = (F.regexp_extract(value, _YEAR_LAST, i) for i in (1, 3, 4))
    return (F.when(value.rlike(_STRICT_DATE), ymd)
            .when(value.rlike(_YEAR_LAST), F.coalesce(date_from_parts(y, a, b), date_from_parts(y, b, a))))


def date_parse_audit(raw_leads: DataFrame) -> DataFrame:
    """Lead dates read three ways: one fixed format, guessing, and format by shape."""
    v = trimmed("created_at")
    fixed = F.when(v.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(v, "yyyy-MM-dd"))
    rows = raw_leads.select(clean("created_at").isNotNull().alias("filled"),
                            fixed.alias("fixed"), guess_date(v).alias("guess"),
                            parse_date_by_shape("created_at").alias("by_shape"))
    methods = ["fixed", "guess", "by_shape"]
    aggs = []
    for m in methods:
        d = F.col(m)
        aggs += [F.count(d).alias(f"{m}_parsed"),
                 F.count_if(F.col("filled") & d.isNull()).alias(f"{m}_failed"),
                 F.count_if(d.isNotNull() & F.col("by_shape").isNotNull() & (d != F.col("by_shape")))
                 .alias(f"{m}_other"),
                 F.min(d).alias(f"{m}_min"), F.max(d).alias(f"{m}_max")]
    one = rows.agg(*aggs)
    structs = [F.struct(F.lit(m).alias("method"), F.col(f"{m}_parsed").alias("parsed"),
                        F.col(f"{m}_failed").alias("failed"), F.col(f"{m}_other").alias("other_day"),
                        F.col(f"{m}_min").alias("min_date"), F.col(f"{m}_max").alias("max_date"))
               for m in methods]
    return one.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def monthly_event_counts(leads: DataFrame, contracts: DataFrame) -> DataFrame:
    """Leads created and contracts signed per calendar month."""
    events = (leads.select(F.lit("lead created").alias("event"), F.col("created_at").alias("d"))
              .unionByName(contracts.select(F.lit("contract signed").alias("event"),
                                            F.col("signed_date").alias("d")))
              .where(F.col("d").isNotNull()))
    return events.groupBy("event", F.trunc("d", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("events"))


# Amounts -----------------------------------------------------------------------------

def amount_parse_audit(raw_contracts: DataFrame) -> DataFrame:
    """Non-blank premiums lost by a plain decimal cast, and still lost after the comma fix."""
    filled = clean("premium").isNotNull()
    return raw_contracts.agg(
        F.count_if(filled).alias("non_blank"),
        F.count_if(filled & ~parses_plainly("premium")).alias("lost_plain"),
        F.count_if(filled & parse_amount("premium").isNull()).alias("lost_after_fix"))


def premium_summary(contracts: DataFrame) -> DataFrame:
    """Premium distribution overall ('(all)') and per status, with exact quartiles.

    Exact percentiles keep a value-to-count map per group, bounded by the number of
    distinct amounts rather than by rows.
    """
    p = F.col("premium")
    grouped = (contracts.rollup("status")
               .agg(F.grouping("status").alias("_all"),
                    F.count(F.lit(1)).alias("contracts"),
                    F.count_if(p.isNull()).alias("missing"),
                    F.count(p).alias("count"),
                    F.avg(p.cast("double")).alias("mean"),
                    F.stddev_samp(p.cast("double")).alias("std"),
                    F.min(p).alias("min"),
                    F.percentile(p.cast("double"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q"),
                    F.max(p).alias("max")))
    return (grouped.where((F.col("_all") == 1) | F.col("status").isNotNull())
            .select(F.when(F.col("_all") == 1, F.lit("(all)")).otherwise(F.col("status")).alias("status"),
                    "contracts", "missing", "count", "mean", "std", "min",
                    F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"),
                    "max"))


# Duplicates --------------------------------------------------------------------------

def _duplicate_row(df: DataFrame, table: str, key: str) -> DataFrame:
    # Equal rows have equal keys, so both counts follow from rows dealt out once by key.
    counted = df.repartition(key).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    rows = counted.agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
                       F.sum(F.when(F.col("n") >= 2, F.col("n"))).alias("rows_in_duplicates"))
    keys = (counted.groupBy(key).agg(F.sum("n").alias("n"))
            .agg(F.count_if(F.col(key).isNotNull() & (F.col("n") >= 2)).alias("duplicated_keys"),
                 F.sum(F.when(F.col(key).isNotNull() & (F.col("n") >= 2), F.col("n"))).alias("rows_of_duplicated_keys")))
    return rows.crossJoin(keys).select(
        F.lit(table).alias("table_name"), F.col("rows").cast("long").alias("rows"),
        (F.col("rows") - F.col("distinct_rows")).cast("long").alias("surplus_rows"),
        F.coalesce("rows_in_duplicates", F.lit(0)).cast("long").alias("rows_in_duplicates"),
        F.col("duplicated_keys").cast("long").alias("duplicated_keys"),
        F.coalesce("rows_of_duplicated_keys", F.lit(0)).cast("long").alias("rows_of_duplicated_keys"))


def duplicate_profile(leads: DataFrame, cleaned_contracts: DataFrame) -> DataFrame:
    """Exact duplicate rows and duplicated keys of staged leads and cleaned contracts."""
    return (_duplicate_row(leads, LEADS, "lead_id")
            .unionByName(_duplicate_row(cleaned_contracts, CONVERSIONS, "conversion_id")))


def duplicate_conflicts(leads: DataFrame) -> DataFrame:
    """Per lead column, the share of duplicated lead ids whose copies disagree (NULL counts)."""
    cols = [c for c in leads.columns if c != "lead_id"]
    per_key = (leads.repartition("lead_id").groupBy("lead_id")
               .agg(F.count(F.lit(1)).alias("n"),
                    *[x for c in cols for x in (F.min(c).alias(f"{c}_min"), F.max(c).alias(f"{c}_max"),
                                               F.count(c).alias(f"{c}_count"))])
               .where(F.when(F.col("lead_id").isNotNull(), F.col("n") >= 2)))

    def conflict(c: str) -> Column:
        return ((F.col(f"{c}_min") != F.col(f"{c}_max"))
                | ((F.col(f"{c}_count") > 0) & (F.col(f"{c}_count") < F.col("n"))))

    agg = per_key.agg(F.count(F.lit(1)).alias("duplicated_keys"),
                      *[F.count_if(conflict(c)).alias(c) for c in cols])
    rows = agg.unpivot(["duplicated_keys"], cols, "column_name", "conflicting_keys")
    return rows.select("column_name", F.col("conflicting_keys").cast("long").alias("conflicting_keys"),
                       F.col("duplicated_keys").cast("long").alias("duplicated_keys"),
                       F.when(F.col("duplicated_keys") > 0,
                              F.col("conflicting_keys") / F.col("duplicated_keys")).alias("share"))


def leads_per_person(leads: DataFrame) -> DataFrame:
    """People by their number of distinct leads."""
    pairs = leads.where(F.col("email").isNotNull() & F.col("lead_id").isNotNull()).select(
        "email", "lead_id").distinct()
    per_person = pairs.groupBy("email").agg(F.count(F.lit(1)).alias("leads"))
    return per_person.groupBy("leads").agg(F.count(F.lit(1)).alias("people"))


def multi_domain_leads(leads: DataFrame) -> DataFrame:
    """Leads whose e-mail local part occurs with more than one domain."""
    rows = (leads.where(F.col("email").isNotNull())
            .select("lead_id", "email", local_part("email").alias("name"),
                    domain_part("email").alias("domain")))
    domains = (rows.select("name", "domain").distinct().groupBy("name")
               .agg(F.count(F.lit(1)).alias("domains")).where(F.col("domains") >= 2))
    return (spread_join(rows.select("lead_id", "email", "name").distinct(), domains, "name", "lead_id")
            .select("lead_id", "email", "name", "domains"))


# Links between contracts and leads ------------------------------------------------------

def _classified(contracts: DataFrame, leads: DataFrame) -> DataFrame:
    ids = leads.where(F.col("lead_id").isNotNull()).select(F.col("lead_id").alias("_known")).distinct()
    joined = contracts.join(ids, contracts["lead_id"] == ids["_known"], "left")
    cls = (F.when(F.col("lead_id").isNull(), F.lit("lead_id missing"))
           .when(F.col("_known").isNotNull(), F.lit("matched"))
           .otherwise(F.lit("lead_id not in leads")))
    return joined.withColumn("link_status", cls).drop("_known")


def link_status(contracts: DataFrame, leads: DataFrame) -> DataFrame:
    """Contracts per link class: matched, lead id missing, lead id not in leads."""
    return (_classified(contracts, leads).groupBy("link_status")
            .agg(F.count(F.lit(1)).alias("contracts")))


def link_id_ranges(contracts: DataFrame, leads: DataFrame) -> DataFrame:
    """Count and range of lead ids among leads and per contract link class."""
    lead_ids = (leads.where(F.col("lead_id").isNotNull()).select("lead_id").distinct()
                .agg(F.count(F.lit(1)).alias("ids"), F.min("lead_id").alias("min_id"),
                     F.max("lead_id").alias("max_id"))
                .select(F.lit("leads").alias("id_set"), "ids", "min_id", "max_id"))
    classes = (_classified(contracts, leads).where(F.col("link_status") != "lead_id missing")
               .groupBy(F.col("link_status").alias("id_set"))
               .agg(F.count("lead_id").alias("ids"), F.min("lead_id").alias("min_id"),
                    F.max("lead_id").alias("max_id")))
    return lead_ids.unionByName(classes)


def link_cardinality(contracts: DataFrame) -> DataFrame:
    """How many lead ids are named by 1, 2, ... contract rows."""
    per_lead = (contracts.where(F.col("lead_id").isNotNull()).groupBy("lead_id")
                .agg(F.count(F.lit(1)).alias("contracts_per_lead")))
    return per_lead.groupBy("contracts_per_lead").agg(F.count(F.lit(1)).alias("lead_ids"))


def linked_with_lead(contracts: DataFrame, merged: DataFrame) -> DataFrame:
    """Contract rows naming a merged lead, with that lead's e-mail, vertical and date."""
    lead = merged.select("lead_id", F.col("email").alias("lead_email"), F.col("vertical").alias("vertical"),
                         F.col("lead_date").alias("linked_lead_date"))
    return contracts.join(lead, "lead_id", "inner")


def link_consistency(contracts: DataFrame, merged: DataFrame) -> DataFrame:
    """Linked contracts, those with the lead's e-mail, those with a known vertical."""
    linked = linked_with_lead(contracts, merged)
    return linked.agg(F.count(F.lit(1)).alias("linked_contracts"),
                      F.count_if(F.col("email") == F.col("lead_email")).alias("same_email"),
                      F.count_if(F.col("vertical") != UNKNOWN).alias("known_vertical"))


# Lags of leads before signing ---------------------------------------------------------

def known_vertical_contracts(contracts: DataFrame, merged: DataFrame) -> DataFrame:
    """Contracts with their linked lead's vertical, where that vertical is known."""
    return (linked_with_lead(contracts, merged).where(F.col("vertical") != UNKNOWN)
            .select("conversion_id", "lead_id", "email", "vertical", "signed_date", "status"))


def touch_lags(contracts: DataFrame, merged: DataFrame) -> DataFrame:
    """Age at signing of every lead of the same person and vertical, linked or other."""
    deals = known_vertical_contracts(contracts, merged).select(
        "conversion_id", F.col("lead_id").alias("linked_lead_id"), "email", "vertical", "signed_date")
    leads = merged.where(F.col("email").isNotNull()).select("email", "vertical", "lead_id", "lead_date")
    pairs = earlier_pairs(deals, leads, ["email", "vertical"], "signed_date", "lead_date")
    lag = F.datediff("l_signed_date", "r_lead_date").cast("long")
    label = F.when(F.col("r_lead_id") == F.col("l_linked_lead_id"), F.lit("linked")).otherwise(F.lit("other"))
    return pairs.select(F.col("l_conversion_id").alias("conversion_id"),
                        F.col("r_lead_id").alias("lead_id"), lag.alias("lag_days"), label.alias("label"))


def lag_counts(contracts: DataFrame, merged: DataFrame) -> DataFrame:
    """Rows of ``touch_lags`` per label and lag, counted without forming them.

    Contracts and leads are first counted per (e-mail, vertical, day); pairs of days then
    multiply their counts. Work per person is bounded by calendar days, however many leads
    one shared address has. Linked leads are found by their id and taken off the total.
    """
    linked = linked_with_lead(contracts, merged).where(F.col("vertical") != UNKNOWN)
    deal_days = linked.groupBy("email", "vertical", "signed_date").agg(F.count(F.lit(1)).alias("contracts"))
    lead_days = (merged.where(F.col("email").isNotNull()).groupBy("email", "vertical", "lead_date")
                 .agg(F.count(F.lit(1)).alias("leads")))
    days = earlier_pairs(deal_days, lead_days, ["email", "vertical"], "signed_date", "lead_date")
    none = F.lit(0).cast("long")
    every = days.select(F.datediff("l_signed_date", "r_lead_date").cast("long").alias("lag_days"),
                        (F.col("l_contracts") * F.col("r_leads")).alias("all"), none.alias("linked"))
    own = (linked.where((F.col("email") == F.col("lead_email")) & (F.col("linked_lead_date") <= F.col("signed_date")))
           .select(F.datediff("signed_date", "linked_lead_date").cast("long").alias("lag_days"),
                   none.alias("all"), F.lit(1).cast("long").alias("linked")))
    per_lag = every.unionByName(own).groupBy("lag_days").agg(F.sum("linked").alias("linked"),
                                                             (F.sum("all") - F.sum("linked")).alias("other"))
    return per_lag.unpivot(["lag_days"], ["linked", "other"], "label", "leads").where(F.col("leads") > 0)


def infer_attribution_window(counts: DataFrame) -> DataFrame:
    """Count, min, exact median and max lag of linked leads, and the count of others."""
    linked = F.col("label") == "linked"
    lag = F.when(linked, F.col("lag_days"))

    def total(rows: Column) -> Column:
        return F.coalesce(F.sum(F.when(rows, F.col("leads"))), F.lit(0)).cast("long")

    return counts.agg(total(linked).alias("linked"), F.min(lag).alias("min_lag"),
                      F.percentile(lag, F.lit(0.5), F.col("leads")).cast("double").alias("median_lag"),
                      F.max(lag).alias("max_lag"), total(~linked).alias("others"))


def lag_histogram(counts: DataFrame, width: int = 5, max_lag: int = 120) -> DataFrame:
    """Leads per lag bin of ``width`` days from 1 up to ``max_lag``, per label."""
    start = (F.floor((F.col("lag_days") - 1) / width) * width + 1).cast("int")
    return (counts.where(F.col("lag_days").between(1, max_lag))
            .groupBy("label", start.alias("bin_start"))
            .agg(F.sum("leads").alias("leads"))
            .select("label", "bin_start", (F.col("bin_start") + width - 1).alias("bin_end"), "leads"))


def window_sensitivity(counts: DataFrame, windows: list[int] = WINDOWS) -> DataFrame:
    """Linked and other leads that each candidate window would take in (all windows kept)."""
    def within(label: str, w: int) -> Column:
        return F.coalesce(F.sum(F.when((F.col("label") == label) & (F.col("lag_days") <= w), F.col("leads"))), F.lit(0))

    agg = counts.agg(*[x for w in windows for x in (within("linked", w).alias(f"l{w}"), within("other", w).alias(f"o{w}"))])
    rows = F.array(*[F.struct(F.lit(w).alias("window_days"), F.col(f"l{w}").alias("linked"),
                              F.col(f"o{w}").alias("others")) for w in windows])
    return agg.select(F.explode(rows).alias("r")).select("r.*")


def intervening_leads(contracts: DataFrame, merged: DataFrame) -> DataFrame:
    """Other leads of the same person and vertical dated after a contract's linked lead and up to signing.

    Only leads inside each contract's own range of days are joined.
    """
    deals = linked_with_lead(contracts, merged).where(F.col("vertical") != UNKNOWN)
    linked = (deals.where((F.col("email") == F.col("lead_email")) & (F.col("linked_lead_date") <= F.col("signed_date")))
              .select("conversion_id", F.col("lead_id").alias("linked_lead_id"),
                      F.datediff("signed_date", "linked_lead_date").alias("linked_lag")))
    ranges = (deals.select("conversion_id", "email", "vertical", "signed_date", F.col("lead_id").alias("own_lead_id"))
              .join(linked, "conversion_id", "inner")
              .withColumn("after", F.date_sub("signed_date", F.col("linked_lag") - 1)))
    leads = merged.where(F.col("email").isNotNull()).select("email", "vertical", "lead_id", "lead_date")
    pairs = range_join(ranges, leads, ["email", "vertical"], "after", "signed_date", "lead_date")
    return (pairs.where(~F.col("r_lead_id").eqNullSafe(F.col("l_own_lead_id")))
            .select(F.col("l_conversion_id").alias("conversion_id"), F.col("l_linked_lead_id").alias("linked_lead_id"),
                    F.col("r_lead_id").alias("lead_id"),
                    F.datediff("l_signed_date", "r_lead_date").cast("long").alias("lag_days")))


def next_lead_after_signing(contracts: DataFrame, merged: DataFrame) -> DataFrame:
    """Days from signing to the next lead of the same person and vertical; one summary row.

    A forward as-of lookup on a day table: per (e-mail, vertical) the distinct lead days
    and signing days are scanned in descending order, and the last lead day seen before
    a signing day is the next one after it.
    """
    deals = known_vertical_contracts(contracts, merged).where(F.col("signed_date").isNotNull())
    deal_days = deals.select("email", "vertical", F.col("signed_date").alias("day")).distinct()
    lead_days = (merged.where(F.col("email").isNotNull() & F.col("lead_date").isNotNull())
                 .select("email", "vertical", F.col("lead_date").alias("day")).distinct())
    events = (deal_days.select("email", "vertical", "day", F.lit(0).alias("is_lead"))
              .unionByName(lead_days.select("email", "vertical", "day", F.lit(1).alias("is_lead"))))
    w = (Window.partitionBy("email", "vertical").orderBy(F.col("day").desc(), F.col("is_lead").asc())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    nxt = events.withColumn("next_day", F.last(F.when(F.col("is_lead") == 1, F.col("day")),
                                               ignorenulls=True).over(w))
    found = (nxt.where((F.col("is_lead") == 0) & F.col("next_day").isNotNull()
                       & (F.col("next_day") > F.col("day")))
             .select("email", "vertical", F.col("day").alias("signed_date"),
                     F.datediff("next_day", "day").cast("long").alias("next_days")))
    per_contract = deals.join(found, ["email", "vertical", "signed_date"], "inner")
    return per_contract.agg(F.count(F.lit(1)).alias("contracts"), F.min("next_days").alias("min_days"),
                            F.median("next_days").cast("double").alias("median_days"))


def close_contract_pairs(contracts: DataFrame, merged: DataFrame, window_days: int = 40) -> DataFrame:
    """Ordered pairs of different contracts of one person and known vertical, 0..W days apart."""
    deals = known_vertical_contracts(contracts, merged).select("email", "vertical", "conversion_id",
                                                                "signed_date")
    pairs = band_join(deals, deals, ["email", "vertical"], "signed_date", "signed_date", 0, window_days)
    return (pairs.where(F.col("l_conversion_id") != F.col("r_conversion_id"))
            .select("email", "vertical", F.col("l_conversion_id").alias("conversion_id"),
                    F.col("r_conversion_id").alias("other_conversion_id"),
                    F.datediff("r_signed_date", "l_signed_date").cast("long").alias("days_apart")))
