"""The first build on exports nobody has seen yet.

Date formats come from values that can be read in one way only, rows with a fault are set
aside with the reason, the marts are built from the others, and the extent of the known
issues becomes the baseline of later checks. Formats and baselines are kept in the store,
where every later daily build finds them. The tables are published together unless a rule
that must hold is broken or totals disagree between them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadline import ATTRIBUTION_WINDOW_DAYS
from leadline.operators import intake, profiling, quality, staging
from leadline.plans import daily
from leadline.plans.settings import store_baselines, store_date_formats
from leadline.sources import tables
from leadline.sources.store import VersionedStore

TABLE_ORDER = ["quarantined_rows", "stg_leads", "stg_conversions", "mart_lead_conversions", "agg_customer_journeys",
               "agg_lead_conversions_monthly", "agg_customers"]


def onboard_exports(spark: SparkSession, raw_leads: DataFrame, raw_contracts: DataFrame, warehouse: str,
                    window_days: int = ATTRIBUTION_WINDOW_DAYS) -> DataFrame:
    """(table_name, row_count, published) of the seven tables of a first build into ``warehouse``.

    A date shape with two formats fails the job before anything is stored.
    """
    store = VersionedStore(spark, warehouse)
    formats = profiling.formats_by_shape(profiling.infer_date_formats(
        profiling.date_format_evidence(raw_leads, raw_contracts)))
    run_id = "onboarding-" + daily.delivery_time(raw_contracts).strftime("%Y%m%dT%H%M%S")
    version = store.new_attempt(run_id)

    leads, contracts = intake.with_lead_faults(raw_leads, formats), intake.with_contract_faults(raw_contracts, formats)
    sound = F.size("faults") == 0
    aside = (leads.where(~sound).withColumn("table_name", F.lit(tables.LEAD_EXPORTS)).unionByName(
        contracts.where(~sound).withColumn("table_name", F.lit(tables.CONTRACT_EXPORTS)), allowMissingColumns=True))
    built = {"quarantined_rows": store.write_table(version, "quarantined_rows", aside),
             "stg_leads": store.write_table(version, "stg_leads", staging.stage_leads(leads.where(sound), formats)),
             "stg_conversions": store.write_table(
                 version, "stg_conversions", staging.stage_conversions(contracts.where(sound), formats))}
    built |= daily.build_marts(store, version, built["stg_leads"], built["stg_conversions"], window_days)

    report = store.write_table(version, "staged_report", quality.check_staged_tables(
        built["stg_leads"], built["stg_conversions"]))
    baselines = store_baselines(store, quality.new_baselines(report))
    store_date_formats(store, formats)
    checks = quality.check_staged_tables(built["stg_leads"], built["stg_conversions"], baselines)
    differing = quality.reconcile_totals(built["mart_lead_conversions"], built["agg_customer_journeys"],
                                         built["agg_lead_conversions_monthly"], built["agg_customers"], built["stg_conversions"])
    gate = checks.select("status").unionByName(differing.select(F.lit("error").alias("status")))
    published, _ = daily.gated_publish(store, run_id, version, gate)
    counts = spark.createDataFrame([(name, built[name].count()) for name in TABLE_ORDER], "table_name string, row_count bigint")
    store.record_counts(run_id, version.rsplit("/", 1)[-1], counts)
    return counts.withColumn("published", F.lit(published))
