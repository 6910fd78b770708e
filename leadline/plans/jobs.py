"""Jobs over a folder of input tables: each takes ``(spark, root)`` and returns a DataFrame.

``root`` holds ``lead_exports``, ``contract_exports`` and ``contract_history`` as
Parquet. Each job reads what it needs and chains the operators lazily, so Spark plans
the whole job at once and prunes unused columns at the scan.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadline import ATTRIBUTION_WINDOW_DAYS as W
from leadline.operators import (analyses, approx, attribution, channels, contract_book, customers, dependencies,
                                history, identity, intake, journeys, kpis, profiling, projection, propensity, quality,
                                rate_changes, reach, reports, restatement, sequences, spelling, staging)
from leadline.plans import daily, onboarding, revisions
from leadline.plans.settings import read_settings, store_baselines
from leadline.sources import tables
from leadline.sources.checkpoints import materialize, require_shared_dir
from leadline.sources.store import VersionedStore


class Inputs:
    """Lazily built staged inputs and marts of one root folder, shared within a job."""

    def __init__(self, spark: SparkSession, root: str, window_days: int = W, shared: bool = False):
        """``shared`` writes staged and merged tables once for jobs with many branches."""
        self.spark, self.root, self.window_days, self.shared = spark, root, window_days, shared
        self._cache: dict[str, DataFrame] = {}

    def _stage(self, name, build):
        return self._get(name, (lambda: materialize(build(), name)) if self.shared else build)

    def _get(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def raw_leads(self) -> DataFrame:
        return self._get("raw_leads", lambda: tables.lead_exports(self.spark, self.root))

    @property
    def raw_contracts(self) -> DataFrame:
        return self._get("raw_contracts", lambda: tables.contract_exports(self.spark, self.root))

    @property
    def history(self) -> DataFrame:
        return self._get("history", lambda: tables.contract_history(self.spark, self.root))

    @property
    def leads(self) -> DataFrame:
        return self._stage("leads", lambda: staging.stage_leads(self.raw_leads))

    @property
    def contracts(self) -> DataFrame:
        return self._stage("contracts", lambda: staging.stage_conversions(self.raw_contracts))

    @property
    def cleaned_contracts(self) -> DataFrame:
        return self._get("cleaned_contracts", lambda: staging.clean_contracts(self.raw_contracts))

    @property
    def merged(self) -> DataFrame:
        return self._stage("merged", lambda: staging.merge_duplicate_leads(self.leads))

    @property
    def mart(self) -> DataFrame:
        # Attribution reads the staged leads once, so they are only written if the job reads them itself.
        leads = self._cache.get("leads", staging.stage_leads(self.raw_leads))
        return self._get("mart", lambda: materialize(attribution.lead_attribution(
            leads, self.contracts, self.window_days), "lead_mart"))

    @property
    def journeys(self) -> DataFrame:
        return self._stage("journeys", lambda: journeys.customer_journeys(self.mart, self.window_days))

    @property
    def monthly(self) -> DataFrame:
        return self._stage("monthly", lambda: kpis.monthly_kpis(self.mart, self.window_days))

    @property
    def customers(self) -> DataFrame:
        return self._stage("customers", lambda: customers.customer_lifecycle(self.mart, self.contracts))


def stage_leads(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root).leads


def stage_conversions(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root).contracts


def stage_with_inferred_formats(spark: SparkSession, root: str) -> DataFrame:
    """Stages both exports with the date formats their values show; stores both, returns the leads."""
    i = Inputs(spark, root)
    formats = profiling.formats_by_shape(profiling.infer_date_formats(
        profiling.date_format_evidence(i.raw_leads, i.raw_contracts)))
    store_table(spark, root, "stg_conversions", staging.stage_conversions(i.raw_contracts, formats))
    return store_table(spark, root, "stg_leads", staging.stage_leads(i.raw_leads, formats))


def quarantine_bad_records(spark: SparkSession, root: str) -> DataFrame:
    """Stages all rows without a fault, stores faulty rows whole, and returns the list of faults."""
    i = Inputs(spark, root)
    leads, contracts = intake.with_lead_faults(i.raw_leads), intake.with_contract_faults(i.raw_contracts)
    sound = F.size("faults") == 0
    store_table(spark, root, "stg_leads", staging.stage_leads(leads.where(sound)))
    store_table(spark, root, "stg_conversions", staging.stage_conversions(contracts.where(sound)))
    return intake.fault_list(store_table(spark, root, "quarantine_leads", leads.where(~sound)),
                             store_table(spark, root, "quarantine_conversions", contracts.where(~sound)))


def weekly_lead_quality(spark: SparkSession, root: str) -> DataFrame:
    return intake.weekly_lead_quality(Inputs(spark, root).raw_leads)


def unusual_load_days(spark: SparkSession, root: str) -> DataFrame:
    return intake.unusual_load_days(Inputs(spark, root).raw_leads)


def misspelled_emails(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return spelling.misspelled_emails(i.leads, i.contracts)


def trailing_customer_reach(spark: SparkSession, root: str) -> DataFrame:
    """Stores one summary per day and channel and answers the usual spans from them."""
    return reach.trailing_reach(store_table(spark, root, "daily_reach", reach.daily_summaries(Inputs(spark, root).leads)))


def explain_rate_changes(spark: SparkSession, root: str) -> DataFrame:
    return rate_changes.explain_rate_changes(Inputs(spark, root).mart)


def channel_rate_differences(spark: SparkSession, root: str) -> DataFrame:
    return rate_changes.channel_rate_differences(Inputs(spark, root).mart)


def column_dependencies(spark: SparkSession, root: str) -> DataFrame:
    """Keys and dependencies between columns of the staged exports and of the contract history."""
    i = Inputs(spark, root)
    parts = [dependencies.column_dependencies(table).select(F.lit(name).alias("table_name"), "*") for name, table in (
        ("stg_leads", i.leads), ("stg_conversions", i.contracts), (tables.CONTRACT_HISTORY, i.history))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def cross_sell_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The orders in which at least one customer in a hundred asks for and signs product lines."""
    return sequences.frequent_sequences(sequences.customer_events(Inputs(spark, root).mart))


def merge_duplicate_leads(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root).merged


def sessionize_leads(spark: SparkSession, root: str) -> DataFrame:
    return journeys.sessionize_leads(Inputs(spark, root).merged, W)


def store_table(spark: SparkSession, root: str, name: str, table: DataFrame) -> DataFrame:
    """Stores ``table`` under its warehouse name and returns the stored rows."""
    return VersionedStore(spark, warehouse_for(spark, root)).replace_table(name, table)


def lead_attribution(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    return store_table(spark, root, "mart_lead_conversions",
                       attribution.attribute(inputs.merged, inputs.contracts, W))


def customer_journeys(spark: SparkSession, root: str) -> DataFrame:
    return store_table(spark, root, "agg_customer_journeys", Inputs(spark, root).journeys)


def monthly_kpis(spark: SparkSession, root: str) -> DataFrame:
    return store_table(spark, root, "agg_lead_conversions_monthly", Inputs(spark, root).monthly)


#: The month starts whose published figures can be restated from the tables.
FIRST_REPORT, LAST_REPORT = dt.date(2024, 2, 1), dt.date(2025, 2, 1)


def restate_monthly_kpis(spark: SparkSession, root: str) -> DataFrame:
    """The monthly figures as each month's start knew them, to show how published numbers were revised."""
    i = Inputs(spark, root)
    versions = restatement.mart_versions(i.raw_leads, i.history, restatement.monthly_run, until=LAST_REPORT)
    return restatement.monthly_reports(materialize(versions, "mart_versions"), FIRST_REPORT, LAST_REPORT, W)


def project_open_months(spark: SparkSession, root: str) -> DataFrame:
    """Projected conversions of months still open at each month's start, from the first with settled leads."""
    return projection.project_open_months(Inputs(spark, root).mart, dt.date(2024, 3, 1), LAST_REPORT, W)


def monthly_kpi_changes(spark: SparkSession, root: str) -> DataFrame:
    """What every day changed in the monthly figures; a later call goes on from the last day done."""
    i = Inputs(spark, root)
    return revisions.log_kpi_changes(spark, i.raw_leads, i.history, os.path.join(warehouse_for(spark, root), "kpi_changes"))


def unsigned_lead_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Each lead whose window closed without a contract, once; a later call goes on from the last day done."""
    i = Inputs(spark, root)
    return revisions.alert_unsigned_leads(spark, i.raw_leads, i.history,
                                          os.path.join(warehouse_for(spark, root), "unsigned_leads"))


def customer_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    return store_table(spark, root, "agg_customers", Inputs(spark, root).customers)


# Checks ------------------------------------------------------------------------------

def check_raw_exports(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return quality.check_raw_exports(i.raw_leads, i.raw_contracts)


def check_staged_tables(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root, shared=True)
    return quality.check_staged_tables(i.leads, i.contracts)


def renew_check_baselines(spark: SparkSession, root: str) -> DataFrame:
    """Stores today's extent of the known issues as thresholds and checks the staged tables by them."""
    i = Inputs(spark, root, shared=True)
    report = materialize(quality.check_staged_tables(i.leads, i.contracts), "staged_report")
    baselines = store_baselines(VersionedStore(spark, warehouse_for(spark, root)), quality.new_baselines(report))
    checked = check_against_baselines(spark, root, i)
    return (checked.join(baselines, ["table_name", "check_name"])
            .select("table_name", "check_name", "failures", "warn_if", "error_if", "status"))


def check_against_baselines(spark: SparkSession, root: str, inputs: Inputs | None = None) -> DataFrame:
    """The checks on the staged tables with the thresholds last stored, if there are any."""
    i = inputs or Inputs(spark, root, shared=True)
    return quality.check_staged_tables(
        i.leads, i.contracts, read_settings(VersionedStore(spark, warehouse_for(spark, root))).baselines)


def check_marts(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root, shared=True)
    return quality.check_marts(i.mart, i.journeys, i.monthly, i.customers, W)


def run_quality_checks(spark: SparkSession, root: str) -> DataFrame:
    """The whole suite, with the thresholds last stored by ``renew_check_baselines``, if there are any."""
    i = Inputs(spark, root, shared=True)
    settings = read_settings(VersionedStore(spark, warehouse_for(spark, root)))
    return quality.run_checks(i.raw_leads, i.raw_contracts, i.leads, i.contracts, i.mart,
                              i.journeys, i.monthly, i.customers, W, settings.baselines)


def reconcile_totals(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root, shared=True)
    return quality.reconcile_totals(i.mart, i.journeys, i.monthly, i.customers, i.contracts)


def check_link_email(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return quality.check_link_email(i.contracts, i.leads)


def check_linked_is_last_touch(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return quality.check_linked_is_last_touch(i.mart, i.contracts)


def check_one_domain_per_name(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_one_domain_per_name(Inputs(spark, root).customers)


def check_repeated_contracts(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_repeated_contracts(Inputs(spark, root).mart, W)


# Profiling ---------------------------------------------------------------------------

def table_overview(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return profiling.table_overview({tables.LEAD_EXPORTS: i.raw_leads,
                                     tables.CONTRACT_EXPORTS: i.raw_contracts,
                                     tables.CONTRACT_HISTORY: i.history})


def shape_profile(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return profiling.shape_profile(i.raw_leads, i.raw_contracts)


def mixed_shape_columns(spark: SparkSession, root: str) -> DataFrame:
    return profiling.mixed_shape_columns(shape_profile(spark, root))


def missing_profile(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return profiling.missing_profile(i.raw_leads, i.raw_contracts)


def category_counts(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return profiling.category_counts(i.raw_leads, i.raw_contracts)


def email_normalization_funnel(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return profiling.email_normalization_funnel(i.raw_leads, i.raw_contracts)


def date_format_evidence(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return profiling.date_format_evidence(i.raw_leads, i.raw_contracts)


def infer_date_formats(spark: SparkSession, root: str) -> DataFrame:
    return profiling.infer_date_formats(date_format_evidence(spark, root))


def date_parse_audit(spark: SparkSession, root: str) -> DataFrame:
    return profiling.date_parse_audit(Inputs(spark, root).raw_leads)


def monthly_event_counts(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return profiling.monthly_event_counts(i.leads, i.contracts)


def amount_parse_audit(spark: SparkSession, root: str) -> DataFrame:
    return profiling.amount_parse_audit(Inputs(spark, root).raw_contracts)


def premium_summary(spark: SparkSession, root: str) -> DataFrame:
    return profiling.premium_summary(Inputs(spark, root).contracts)


def duplicate_profile(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return profiling.duplicate_profile(i.leads, i.cleaned_contracts)


def duplicate_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return profiling.duplicate_conflicts(Inputs(spark, root).leads)


def leads_per_person(spark: SparkSession, root: str) -> DataFrame:
    return profiling.leads_per_person(Inputs(spark, root).leads)


def multi_domain_leads(spark: SparkSession, root: str) -> DataFrame:
    return profiling.multi_domain_leads(Inputs(spark, root).leads)


def link_status(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return profiling.link_status(i.contracts, i.leads)


def link_id_ranges(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return profiling.link_id_ranges(i.contracts, i.leads)


def link_cardinality(spark: SparkSession, root: str) -> DataFrame:
    return profiling.link_cardinality(Inputs(spark, root).contracts)


def link_consistency(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return profiling.link_consistency(i.contracts, i.merged)


def touch_lags(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return profiling.touch_lags(i.contracts, i.merged)


def lag_counts(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return profiling.lag_counts(i.contracts, i.merged)


def infer_attribution_window(spark: SparkSession, root: str) -> DataFrame:
    return profiling.infer_attribution_window(lag_counts(spark, root))


def lag_histogram(spark: SparkSession, root: str) -> DataFrame:
    return profiling.lag_histogram(lag_counts(spark, root))


def window_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    return profiling.window_sensitivity(lag_counts(spark, root))


def intervening_leads(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return profiling.intervening_leads(i.contracts, i.merged)


def next_lead_after_signing(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return profiling.next_lead_after_signing(i.contracts, i.merged)


def close_contract_pairs(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return profiling.close_contract_pairs(i.contracts, i.merged, W)


def profile_exports(spark: SparkSession, root: str) -> DataFrame:
    """The whole profiling run as one long table of (section, line)."""
    i = Inputs(spark, root, shared=True)
    lags = materialize(profiling.lag_counts(i.contracts, i.merged), "lag_counts")
    shapes = profiling.shape_profile(i.raw_leads, i.raw_contracts)
    evidence = profiling.date_format_evidence(i.raw_leads, i.raw_contracts)
    return reports.report_lines({
        "table_overview": table_overview(spark, root),
        "shape_profile": shapes,
        "mixed_shape_columns": profiling.mixed_shape_columns(shapes),
        "missing_profile": profiling.missing_profile(i.raw_leads, i.raw_contracts),
        "category_counts": profiling.category_counts(i.raw_leads, i.raw_contracts),
        "email_normalization_funnel": profiling.email_normalization_funnel(i.raw_leads, i.raw_contracts),
        "date_format_evidence": evidence,
        "infer_date_formats": profiling.infer_date_formats(evidence),
        "date_parse_audit": profiling.date_parse_audit(i.raw_leads),
        "monthly_event_counts": profiling.monthly_event_counts(i.leads, i.contracts),
        "amount_parse_audit": profiling.amount_parse_audit(i.raw_contracts),
        "premium_summary": profiling.premium_summary(i.contracts),
        "duplicate_profile": profiling.duplicate_profile(i.leads, i.cleaned_contracts),
        "duplicate_conflicts": profiling.duplicate_conflicts(i.leads),
        "leads_per_person": profiling.leads_per_person(i.leads),
        "multi_domain_leads": profiling.multi_domain_leads(i.leads),
        "link_status": profiling.link_status(i.contracts, i.leads),
        "link_id_ranges": profiling.link_id_ranges(i.contracts, i.leads),
        "link_cardinality": profiling.link_cardinality(i.contracts),
        "link_consistency": profiling.link_consistency(i.contracts, i.merged),
        "infer_attribution_window": profiling.infer_attribution_window(lags),
        "lag_histogram": profiling.lag_histogram(lags),
        "window_sensitivity": profiling.window_sensitivity(lags),
        "intervening_leads": profiling.intervening_leads(i.contracts, i.merged),
        "next_lead_after_signing": profiling.next_lead_after_signing(i.contracts, i.merged),
        "close_contract_pairs": profiling.close_contract_pairs(i.contracts, i.merged, W),
    })


# Analyses ----------------------------------------------------------------------------

def rate_without_pending(spark: SparkSession, root: str) -> DataFrame:
    return analyses.rate_without_pending(Inputs(spark, root).mart)


def orphan_candidates(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return analyses.orphan_candidates(i.contracts, i.mart, W)


def date_convention_check(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return analyses.date_convention_check(i.raw_leads, i.raw_contracts)


def channel_lag_distribution(spark: SparkSession, root: str) -> DataFrame:
    return channels.channel_lag_distribution(Inputs(spark, root).mart)


def markov_channel_attribution(spark: SparkSession, root: str) -> DataFrame:
    return channels.markov_channel_attribution(Inputs(spark, root).journeys)


def contract_delivery_changes(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return contract_book.contract_delivery_changes(i.history, i.contracts)


def active_premium_movements(spark: SparkSession, root: str) -> DataFrame:
    return contract_book.active_premium_movements(Inputs(spark, root).history)


def contract_survival_by_channel(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return contract_book.contract_survival_by_channel(i.history, i.mart)


# Reports -----------------------------------------------------------------------------

def preview_rows(spark: SparkSession, root: str) -> DataFrame:
    return reports.preview_rows(Inputs(spark, root).mart)


def conversion_overview(spark: SparkSession, root: str) -> DataFrame:
    return reports.conversion_overview(Inputs(spark, root).mart)


def conversion_funnel(spark: SparkSession, root: str) -> DataFrame:
    return reports.conversion_funnel(conversion_overview(spark, root))


def time_to_sign_by_channel(spark: SparkSession, root: str) -> DataFrame:
    return reports.time_to_sign_by_channel(Inputs(spark, root).mart)


def multi_touch_conversions(spark: SparkSession, root: str) -> DataFrame:
    return reports.multi_touch_conversions(Inputs(spark, root).mart)


def follow_up_leads(spark: SparkSession, root: str) -> DataFrame:
    return reports.follow_up_leads(Inputs(spark, root).mart)


def headline_kpis(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root, shared=True)
    return reports.headline_kpis(i.journeys, i.mart, i.customers)


def longest_journeys(spark: SparkSession, root: str) -> DataFrame:
    return reports.longest_journeys(Inputs(spark, root).journeys)


def conversion_paths(spark: SparkSession, root: str) -> DataFrame:
    return reports.conversion_paths(Inputs(spark, root).journeys)


def conversion_by_touch_count(spark: SparkSession, root: str) -> DataFrame:
    return reports.conversion_by_touch_count(Inputs(spark, root).customers)


def busiest_segments(spark: SparkSession, root: str) -> DataFrame:
    return reports.busiest_segments(Inputs(spark, root).monthly)


def rate_intervals(spark: SparkSession, root: str) -> DataFrame:
    return reports.rate_intervals(Inputs(spark, root).monthly)


def channel_performance(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return reports.channel_performance(i.monthly, i.mart)


def attribution_comparison(spark: SparkSession, root: str) -> DataFrame:
    return reports.attribution_comparison(channel_performance(spark, root))


def monthly_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_cohorts(Inputs(spark, root).monthly)


def channel_scorecard(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return reports.channel_scorecard(i.mart, i.monthly)


def outcome_mix(spark: SparkSession, root: str) -> DataFrame:
    return reports.outcome_mix(channel_scorecard(spark, root))


def vertical_scorecard(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return reports.vertical_scorecard(i.monthly, i.mart)


def value_concentration(spark: SparkSession, root: str) -> DataFrame:
    return reports.value_concentration(Inputs(spark, root).customers)


def top_customers(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_customers(Inputs(spark, root).customers)


def lifecycle_paths(spark: SparkSession, root: str) -> DataFrame:
    return reports.lifecycle_paths(Inputs(spark, root).customers)


def stage_flows(spark: SparkSession, root: str) -> DataFrame:
    return reports.stage_flows(lifecycle_paths(spark, root))


def stage_totals(spark: SparkSession, root: str) -> DataFrame:
    return reports.stage_totals(stage_flows(spark, root))


def return_behaviour(spark: SparkSession, root: str) -> DataFrame:
    return reports.return_behaviour(Inputs(spark, root).customers)


def conversion_report(spark: SparkSession, root: str) -> DataFrame:
    """The lead-conversion report as one run, one (section, line) row per report line."""
    mart = Inputs(spark, root, shared=True).mart
    overview = reports.conversion_overview(mart)
    return reports.report_lines({
        "overview": overview,
        "funnel": reports.conversion_funnel(overview),
        "time_to_sign_by_channel": reports.time_to_sign_by_channel(mart),
        "multi_touch_conversions": reports.multi_touch_conversions(mart),
        "follow_up_leads": reports.follow_up_leads(mart),
    })


def kpi_report(spark: SparkSession, root: str) -> DataFrame:
    """The KPI and customer report as one run, one (section, line) row per report line."""
    i = Inputs(spark, root, shared=True)
    performance = reports.channel_performance(i.monthly, i.mart)
    scorecard = reports.channel_scorecard(i.mart, i.monthly)
    paths = reports.lifecycle_paths(i.customers)
    flows = reports.stage_flows(paths)
    return reports.report_lines({
        "headline_kpis": reports.headline_kpis(i.journeys, i.mart, i.customers),
        "longest_journeys": reports.longest_journeys(i.journeys),
        "conversion_paths": reports.conversion_paths(i.journeys),
        "conversion_by_touch_count": reports.conversion_by_touch_count(i.customers),
        "busiest_segments": reports.busiest_segments(i.monthly),
        "rate_intervals": reports.rate_intervals(i.monthly),
        "channel_performance": performance,
        "attribution_comparison": reports.attribution_comparison(performance),
        "monthly_cohorts": reports.monthly_cohorts(i.monthly),
        "channel_scorecard": scorecard,
        "outcome_mix": reports.outcome_mix(scorecard),
        "vertical_scorecard": reports.vertical_scorecard(i.monthly, i.mart),
        "value_concentration": reports.value_concentration(i.customers),
        "top_customers": reports.top_customers(i.customers),
        "lifecycle_paths": paths,
        "stage_flows": flows,
        "stage_totals": reports.stage_totals(flows),
        "return_behaviour": reports.return_behaviour(i.customers),
    })


# History, publishing and the daily build ------------------------------------------------

def snapshot_contracts(spark: SparkSession, root: str) -> DataFrame:
    """The contract history after merging the staged delivery at its load time."""
    i = Inputs(spark, root)
    return store_table(spark, root, "contract_history", history.snapshot_contracts(
        i.history, i.contracts, F.lit(daily.delivery_time(i.raw_contracts))))


def warehouse_for(spark: SparkSession, root: str) -> str:
    """A store folder per input folder, below the cluster's shared checkpoint folder."""
    digest = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return os.path.join(require_shared_dir(spark), "leadline-warehouse", digest)


def daily_build(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    counts, _ = daily.daily_build(spark, i.raw_leads, i.raw_contracts, i.history,
                                  warehouse_for(spark, root), W)
    return counts


def onboard_exports(spark: SparkSession, root: str) -> DataFrame:
    """A first build into a store of its own, whose settings later daily builds there follow."""
    i = Inputs(spark, root)
    return onboarding.onboard_exports(spark, i.raw_leads, i.raw_contracts,
                                      os.path.join(warehouse_for(spark, root), "onboarding"), W)


def gated_publish(spark: SparkSession, root: str) -> DataFrame:
    """The check report of a build with the decision to publish it."""
    i = Inputs(spark, root)
    _, report = daily.daily_build(spark, i.raw_leads, i.raw_contracts, i.history,
                                  warehouse_for(spark, root), W)
    return report


def row_count_audit(spark: SparkSession, root: str) -> DataFrame:
    """Row and key counts of the input tables, appended to the store's audit log."""
    i = Inputs(spark, root)
    run_id = daily.delivery_time(i.raw_contracts)
    counts = daily.row_count_audit({tables.LEAD_EXPORTS: i.raw_leads,
                                    tables.CONTRACT_EXPORTS: i.raw_contracts,
                                    tables.CONTRACT_HISTORY: i.history}, run_id)
    store = VersionedStore(spark, warehouse_for(spark, root))
    stored = store.write_table(store.new_attempt("audit-" + run_id.strftime("%Y%m%dT%H%M%S")),
                               "input_counts", counts)
    store.record_counts(run_id.strftime("%Y%m%dT%H%M%S"), "inputs", stored)
    return stored


# Identity, approximate aggregates and propensity -----------------------------------------

def email_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return identity.email_identity_clusters(i.leads, i.contracts)


def approx_distinct_customers(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_customers(Inputs(spark, root).leads)


def approx_premium_quartiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_premium_quartiles(Inputs(spark, root).contracts)


def approx_days_to_sign_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_days_to_sign_percentiles(Inputs(spark, root).mart)


def lead_conversion_propensity(spark: SparkSession, root: str) -> DataFrame:
    return propensity.lead_conversion_propensity(Inputs(spark, root).mart, W)
