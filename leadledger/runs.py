"""Ready-to-run queries: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder holding the raw exports as Parquet tables named
``crm_calls``, ``crm_contacts``, ``crm_deals`` and ``ad_spend``. Queries that
write tables put them under the session's shared checkpoint folder
(``spark.checkpoint.dir``), in ``leadledger/<query name>``.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from leadledger.plans import (
    approximate,
    audits,
    charts,
    cleaning,
    customers,
    growth,
    jobs,
    lead_links,
    reports,
    response_time,
    timeseries,
)
from leadledger.operators.upsert import read_stored
from leadledger.schemas import CLEAN_CALLS, CLEAN_DEALS, RAW_DEALS
from leadledger.session import output_dir
from leadledger.sources import csv, tables
from leadledger.streaming import cleaners
from leadledger.plans.timeseries import MONTH_COUNTS


def _calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_calls(tables.read_raw_calls(spark, tables_dir))


def _contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_contacts(tables.read_raw_contacts(spark, tables_dir))


def _deals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_deals(tables.read_raw_deals(spark, tables_dir))


def _enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.enrich_deals(_deals(spark, tables_dir))


def _spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_spend(tables.read_raw_spend(spark, tables_dir))


def _raws(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {n: tables.read_raw(spark, tables_dir, n) for n in
            ("crm_calls", "crm_contacts", "crm_deals", "ad_spend")}


def _output(spark: SparkSession, name: str, tables_dir: str) -> str:
    """Where a job keeps its tables: one folder for each folder of exports."""
    tag = hashlib.sha1(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return output_dir(spark, name, tag)


# Cleaning (written tables)


def clean_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.clean_table_job(spark, tables_dir, "crm_calls", _output(spark, "clean_calls", tables_dir))


def clean_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.clean_table_job(spark, tables_dir, "crm_contacts",
                                _output(spark, "clean_contacts", tables_dir))


def clean_deals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.clean_table_job(spark, tables_dir, "crm_deals", _output(spark, "clean_deals", tables_dir))


def clean_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.clean_table_job(spark, tables_dir, "ad_spend", _output(spark, "clean_spend", tables_dir))


def cleaning_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.cleaning_job(spark, tables_dir, _output(spark, "cleaning_report", tables_dir))


def source_payback_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.source_payback_job(spark, tables_dir, _output(spark, "source_payback_job", tables_dir))


def enrich_deals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.enrich_deals_job(spark, tables_dir, _output(spark, "enrich_deals", tables_dir))


def deals_chronology_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.quarantine_chronology_job(spark, tables_dir,
                                          _output(spark, "deals_chronology_rejects", tables_dir))


def deal_contact_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.quarantine_orphans_job(spark, tables_dir, _output(spark, "deal_contact_orphans", tables_dir))


def full_analysis_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.full_analysis_job(spark, tables_dir, _output(spark, "full_analysis_run", tables_dir))


# Reports


def kpi_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.kpi_dashboard(_enriched(spark, tables_dir), _spend(spark, tables_dir))


def romi_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.romi_by_source(_enriched(spark, tables_dir), _spend(spark, tables_dir))


def spend_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.spend_by_source(_spend(spark, tables_dir))


def sales_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.sales_funnel(_contacts(spark, tables_dir), _enriched(spark, tables_dir))


def sales_funnel_by_owner(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.sales_funnel_by_owner(_contacts(spark, tables_dir), _enriched(spark, tables_dir))


def manager_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.manager_scorecard(_contacts(spark, tables_dir), _enriched(spark, tables_dir))


def level_value_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.level_value_score(_enriched(spark, tables_dir))


def conversion_by_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.conversion_by_stage(_enriched(spark, tables_dir))


def conversion_by_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.conversion_by_quality(_enriched(spark, tables_dir))


def conversion_by_course_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.conversion_by_course_duration(_enriched(spark, tables_dir))


def conversion_by_months_of_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.conversion_by_months_of_study(_enriched(spark, tables_dir))


def conversion_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.conversion_by_source(_enriched(spark, tables_dir))


def conversion_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.conversion_by_product(_enriched(spark, tables_dir))


def lost_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.lost_reasons(_deals(spark, tables_dir))


def lost_deals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.lost_deals(_deals(spark, tables_dir))


def deal_stage_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.deal_stage_durations(_deals(spark, tables_dir))


def geo_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.geo_report(_enriched(spark, tables_dir))


def product_unit_economics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.product_unit_economics(_enriched(spark, tables_dir), _spend(spark, tables_dir))


def call_duration_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.call_duration_segments(_calls(spark, tables_dir))


def trim_call_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.trim_call_outliers(_calls(spark, tables_dir))


def call_activity_by_owner(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.call_activity_by_owner(_calls(spark, tables_dir))


def numeric_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.numeric_profile(_deals(spark, tables_dir), _calls(spark, tables_dir),
                                   _spend(spark, tables_dir))


def field_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.deal_field_completeness(_enriched(spark, tables_dir))


def field_completeness_all_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.all_tables_completeness(_calls(spark, tables_dir), _contacts(spark, tables_dir),
                                           _deals(spark, tables_dir), _spend(spark, tables_dir))


# Time series


def monthly_deal_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.monthly_deal_counts(_deals(spark, tables_dir))


def monthly_new_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.monthly_new_contacts(_contacts(spark, tables_dir))


def monthly_call_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.monthly_call_counts(_calls(spark, tables_dir))


def monthly_conversion_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.monthly_conversion_cohort(_enriched(spark, tables_dir))


def monthly_romi(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.monthly_romi(_deals(spark, tables_dir), _spend(spark, tables_dir))


def deal_velocity_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.deal_velocity_by_month(_deals(spark, tables_dir))


# Response time


def conversion_by_response_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return response_time.conversion_by_response_time(_enriched(spark, tables_dir))


def contact_response_sla(spark: SparkSession, tables_dir: str) -> DataFrame:
    return response_time.contact_response_sla(_deals(spark, tables_dir))


def lead_handover_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lead_links.lead_handover_matrix(tables.read_raw_contacts(spark, tables_dir),
                                           _enriched(spark, tables_dir))


def contact_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.contact_history_job(spark, tables_dir, _output(spark, "contact_history", tables_dir))


def deal_call_effort(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lead_links.deal_call_effort(_enriched(spark, tables_dir), _calls(spark, tables_dir))


def response_time_chi_square(spark: SparkSession, tables_dir: str) -> DataFrame:
    return response_time.response_time_chi_square(_enriched(spark, tables_dir))


# Charts


def level_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.level_conversion(_enriched(spark, tables_dir))


def top_products_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.top_products_by_revenue(_enriched(spark, tables_dir))


def top_sources_by_romi(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.top_sources_by_romi(_enriched(spark, tables_dir), _spend(spark, tables_dir))


def top_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.top_cities(_enriched(spark, tables_dir))


def top_managers_by_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.top_managers_by_conversion(_enriched(spark, tables_dir))


def quality_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.quality_distribution(_deals(spark, tables_dir))


def cac_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.cac_by_source(_enriched(spark, tables_dir), _spend(spark, tables_dir))


def paid_vs_total_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.paid_vs_total_by_source(_enriched(spark, tables_dir))


# Audits


def raw_null_token_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.raw_null_token_audit(_raws(spark, tables_dir))


def unparseable_dates_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.unparseable_dates_audit(_raws(spark, tables_dir))


def money_text_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.money_text_audit(tables.read_raw_deals(spark, tables_dir),
                                   tables.read_raw_spend(spark, tables_dir))


def deal_hidden_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.deal_hidden_duplicates(tables.read_raw_deals(spark, tables_dir))


def call_hidden_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.call_hidden_duplicates(tables.read_raw_calls(spark, tables_dir))


# Approximate


def approx_call_duration_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approximate.approx_call_duration_segments(_calls(spark, tables_dir))


def approx_kpi_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approximate.approx_kpi_counts(_enriched(spark, tables_dir))


def approx_median_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approximate.approx_median_profile(_deals(spark, tables_dir), _calls(spark, tables_dir),
                                             _spend(spark, tables_dir))


# Streams: each runs over the exports present in ``tables_dir`` until they are
# all processed (available-now trigger); rerunning resumes from its checkpoint.


def stream_clean_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = _output(spark, "stream_clean_calls", tables_dir)
    table = os.path.join(base, "calls")
    query = cleaners.clean_calls_stream(spark, tables_dir, table, os.path.join(base, "checkpoint"))
    query.awaitTermination()
    return read_stored(spark, table, CLEAN_CALLS)


def stream_spend_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = _output(spark, "stream_spend_dedup", tables_dir)
    table = os.path.join(base, "spend")
    query = cleaners.spend_dedup_stream(spark, tables_dir, table, os.path.join(base, "checkpoint"))
    query.awaitTermination()
    return cleaners.read_spend_table(spark, table)


def stream_kpi_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = _output(spark, "stream_kpi_dashboard", tables_dir)
    query = cleaners.kpi_dashboard_stream(spark, tables_dir, base, os.path.join(base, "checkpoint"))
    query.awaitTermination()
    return spark.read.parquet(os.path.join(base, "dashboard"))


def stream_monthly_deal_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = _output(spark, "stream_monthly_deal_counts", tables_dir)
    table = os.path.join(base, "months")
    query = cleaners.monthly_deal_counts_stream(spark, tables_dir, table,
                                                os.path.join(base, "checkpoint"))
    query.awaitTermination()
    return timeseries.monthly_totals_to_calendar(read_stored(spark, table, MONTH_COUNTS))


# CSV exchange


def csv_export_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = os.path.join(_output(spark, "csv_export_round_trip", tables_dir), "deals_csv")
    csv.write_csv_folder(_deals(spark, tables_dir), path)
    return csv.read_csv_table(spark, path, CLEAN_DEALS)


def csv_null_token_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = os.path.join(_output(spark, "csv_null_token_reload", tables_dir), "raw_deals_csv")
    csv.write_csv_folder(tables.read_raw_deals(spark, tables_dir), path)
    return csv.read_csv_table(spark, path, RAW_DEALS)


# Customers, callers and managers over time


def customer_revenue_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_revenue_cohorts(_enriched(spark, tables_dir))


def call_attempts_until_reached(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.call_attempts_until_reached(_calls(spark, tables_dir))


def deal_owner_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.deal_owner_workload(_enriched(spark, tables_dir))


def allocate_spend_to_deals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.allocate_spend_job(spark, tables_dir, _output(spark, "allocate_spend_to_deals", tables_dir))


def score_open_deals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.score_open_deals_job(spark, tables_dir, _output(spark, "score_open_deals", tables_dir))


# Unit economics and growth levers


def ltv_to_cac(spark: SparkSession, tables_dir: str) -> DataFrame:
    return growth.ltv_to_cac(_enriched(spark, tables_dir), _spend(spark, tables_dir))


def growth_hypotheses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return growth.growth_hypotheses(_contacts(spark, tables_dir), _enriched(spark, tables_dir),
                                    _spend(spark, tables_dir))
