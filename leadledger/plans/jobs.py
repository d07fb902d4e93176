"""Jobs that write tables: cleaning runs, quarantines, the payback report, a full run.

Every output is written with ``mode("overwrite")`` to a location the caller
names, so a rerun (also after a stop part-way) replaces the earlier result
with the same rows. Reports are computed from the *written* cleaned tables:
the write cuts the lineage and each cleaned table is computed once.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadledger.operators import upsert
from leadledger.plans import audits, charts, cleaning, customers, deal_scores, lead_links, reports, timeseries
from leadledger.schemas import CLEAN_DEALS, DEAL_IDS, NULL_TOKENS, RAW_SCHEMAS, RAW_TABLES, TABLE_LABELS
from leadledger.sources.tables import read_raw
from leadledger.sources.workbooks import read_workbook_table

# Reports of a full run written at the same time.
REPORT_WRITERS = 4

CLEANERS = {
    "crm_calls": cleaning.clean_calls,
    "crm_contacts": cleaning.clean_contacts,
    "crm_deals": cleaning.clean_deals,
    "ad_spend": cleaning.clean_spend,
}


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing it) and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def clean_table_job(spark: SparkSession, tables_dir: str, name: str, out_dir: str) -> DataFrame:
    """Clean one raw export and write it as ``<out_dir>/<label>``."""
    cleaned = CLEANERS[name](read_raw(spark, tables_dir, name))
    return write_table(cleaned, os.path.join(out_dir, TABLE_LABELS[name]))


def cleaning_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Clean the four exports in turn, write them and the cleaning report.

    The first cleaner that fails stops the run (its exception propagates).
    """
    pairs = []
    for name in RAW_TABLES:
        written = clean_table_job(spark, tables_dir, name, out_dir)
        pairs.append((TABLE_LABELS[name], read_raw(spark, tables_dir, name), written))
    report = cleaning.cleaning_report(pairs)
    return write_table(report, os.path.join(out_dir, "cleaning_report"))


def clean_workbooks_job(spark: SparkSession, exports_dir: str, out_dir: str) -> dict[str, DataFrame]:
    """Clean a folder of spreadsheet exports into the four cleaned tables and the cleaning report.

    The workbooks of each table lie in a subfolder named like it (``crm_calls`` and so on). Cells
    that hold a null marker are null. Each workbook is decoded once. The first table that
    fails stops the run. Returns the written tables by short name.
    """
    pairs = []
    for name in RAW_TABLES:
        cells = read_workbook_table(spark, os.path.join(exports_dir, name), RAW_SCHEMAS[name],
                                    headers=cleaning.EXPORT_HEADERS[name])
        texts = [c if c == "row_seq" else F.when(~F.col(c).isin(*NULL_TOKENS), F.col(c)).alias(c)
                 for c in cells.columns]
        raw = write_table(cells.select(*texts), os.path.join(out_dir, "raw", name))
        pairs.append((TABLE_LABELS[name], raw,
                      write_table(CLEANERS[name](raw), os.path.join(out_dir, TABLE_LABELS[name]))))
    write_table(cleaning.cleaning_report(pairs), os.path.join(out_dir, "cleaning_report"))
    return {label: cleaned for label, _, cleaned in pairs}


def read_cleaned(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """The cleaned tables written by :func:`cleaning_job`, by short name."""
    return {
        TABLE_LABELS[n]: spark.read.parquet(os.path.join(out_dir, TABLE_LABELS[n]))
        for n in RAW_TABLES
    }


def source_payback_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Raw deals and spend -> cleaned tables -> ROMI per source, all written."""
    deals = clean_table_job(spark, tables_dir, "crm_deals", out_dir)
    spend = clean_table_job(spark, tables_dir, "ad_spend", out_dir)
    report = reports.romi_by_source(cleaning.enrich_deals(deals), spend)
    return write_table(report, os.path.join(out_dir, "romi_by_source"))


def quarantine_chronology_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write the raw deals rejected for closing before creation."""
    rejects = audits.deals_chronology_rejects(read_raw(spark, tables_dir, "crm_deals"))
    return write_table(rejects, os.path.join(out_dir, "deals_chronology_rejects"))


def quarantine_orphans_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write cleaned deals whose contact is missing or unknown."""
    deals = cleaning.clean_deals(read_raw(spark, tables_dir, "crm_deals"))
    contacts = cleaning.clean_contacts(read_raw(spark, tables_dir, "crm_contacts"))
    orphans = audits.deal_contact_orphans(deals, contacts)
    return write_table(orphans, os.path.join(out_dir, "deal_contact_orphans"))


def contact_history_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write one table of all leads with their calls, deals and payments."""
    calls = cleaning.clean_calls(read_raw(spark, tables_dir, "crm_calls"))
    deals = cleaning.enrich_deals(cleaning.clean_deals(read_raw(spark, tables_dir, "crm_deals")))
    history = lead_links.contact_history(read_raw(spark, tables_dir, "crm_contacts"), calls, deals)
    return write_table(history, os.path.join(out_dir, "contact_history"))


def allocate_spend_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write each deal's acquisition cost and margin, and the spend that no deal shares."""
    deals = cleaning.enrich_deals(cleaning.clean_deals(read_raw(spark, tables_dir, "crm_deals")))
    with_cost, unshared = customers.allocate_spend(deals, cleaning.clean_spend(read_raw(spark, tables_dir, "ad_spend")))
    write_table(unshared, os.path.join(out_dir, "unshared_spend"))
    return write_table(with_cost, os.path.join(out_dir, "deal_costs"))


def score_open_deals_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write the scores of open and held-out deals, and how good the forecast was on the latter."""
    deals = cleaning.enrich_deals(cleaning.clean_deals(read_raw(spark, tables_dir, "crm_deals")))
    scored, quality = deal_scores.score_deals(deals)
    write_table(quality, os.path.join(out_dir, "forecast_quality"))
    return write_table(scored, os.path.join(out_dir, "deal_scores"))


def enrich_deals_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write the enriched deal labels (paid flag, level, city, product)."""
    deals = cleaning.clean_deals(read_raw(spark, tables_dir, "crm_deals"))
    return write_table(cleaning.enriched_deals_table(deals), os.path.join(out_dir, "enriched_deals"))


def analysis_reports(calls: DataFrame, contacts: DataFrame, deals: DataFrame,
                     spend: DataFrame) -> dict[str, DataFrame]:
    """Every printed report and every chart's data, from cleaned tables."""
    enriched = cleaning.enrich_deals(deals)
    return {
        "call_duration_segments": reports.call_duration_segments(calls),
        "field_completeness": reports.deal_field_completeness(enriched),
        "kpi_dashboard": reports.kpi_dashboard(enriched, spend),
        "numeric_profile": reports.numeric_profile(deals, calls, spend),
        "manager_scorecard": reports.manager_scorecard(contacts, enriched),
        "level_value_score": reports.level_value_score(enriched),
        "conversion_by_course_duration": reports.conversion_by_course_duration(enriched),
        "conversion_by_months_of_study": reports.conversion_by_months_of_study(enriched),
        "conversion_by_stage": reports.conversion_by_stage(enriched),
        "conversion_by_quality": reports.conversion_by_quality(enriched),
        "lost_reasons": reports.lost_reasons(enriched),
        "sales_funnel": reports.sales_funnel(contacts, enriched),
        "romi_by_source": reports.romi_by_source(enriched, spend),
        "geo_report": reports.geo_report(enriched),
        "product_unit_economics": reports.product_unit_economics(enriched, spend),
        "monthly_deal_counts": timeseries.monthly_deal_counts(deals),
        "level_conversion": charts.level_conversion(enriched),
        "top_products_by_revenue": charts.top_products_by_revenue(enriched),
        "top_sources_by_romi": charts.top_sources_by_romi(enriched, spend),
        "top_cities": charts.top_cities(enriched),
        "top_managers_by_conversion": charts.top_managers_by_conversion(enriched),
        "quality_distribution": charts.quality_distribution(enriched),
        "cac_by_source": charts.cac_by_source(enriched, spend),
        "paid_vs_total_by_source": charts.paid_vs_total_by_source(enriched),
    }


def full_analysis_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Clean everything, then write every report and chart table.

    Returns one row per written report: its name, row count and location.
    """
    cleaning_job(spark, tables_dir, out_dir)
    cleaned = read_cleaned(spark, out_dir)
    outputs = analysis_reports(cleaned["calls"], cleaned["contacts"], cleaned["deals"],
                               cleaned["spend"])

    def write_report(item: tuple[str, DataFrame]) -> DataFrame:
        name, df = item
        path = os.path.join(out_dir, "reports", name)
        written = write_table(df, path)
        return written.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("report_name"), "rows", F.lit(path).alias("path")
        )

    # The reports are independent small jobs; submitting a few at once keeps
    # the executors busy between the short stages of each.
    with ThreadPoolExecutor(max_workers=REPORT_WRITERS) as pool:
        rows = list(pool.map(write_report, outputs.items()))
    index = rows[0]
    for row in rows[1:]:
        index = index.unionByName(row)
    return index


def merge_deals_export(spark: SparkSession, raw_export: DataFrame, table_path: str) -> None:
    """Merge one raw deal export into the cleaned deals table at ``table_path``.

    The table always equals a full clean of every row merged so far: the
    export is typed and chronology-filtered like the batch cleaner, then
    merged keep-first per duplicate group. Merging an export twice, or
    rerunning a merge that stopped part-way, changes nothing.

    Typing is the costly part, and an export may lie in a single file block;
    so its rows are first spread over all tasks. The chronology rule is
    applied per duplicate group: as a filter it would read both dates twice.
    """
    typed = cleaning.type_deals(raw_export.repartition("row_seq"))
    upsert.merge_rows(spark, typed, table_path, DEAL_IDS,
                      keep_group=cleaning.chronology_ok(F.col("created_time"), F.col("closing_date")))


def read_merged_deals(spark: SparkSession, table_path: str) -> DataFrame:
    """The cleaned deals kept by :func:`merge_deals_export` (empty before any merge)."""
    return upsert.read_stored(spark, table_path, CLEAN_DEALS)
