"""Reading the raw CRM exports and the cleaned tables stored as Parquet."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from leadledger.schemas import RAW_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    """Location of one table inside a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw export with its declared all-text schema (no inference)."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_raw_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_raw(spark, tables_dir, "crm_calls")


def read_raw_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_raw(spark, tables_dir, "crm_contacts")


def read_raw_deals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_raw(spark, tables_dir, "crm_deals")


def read_raw_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_raw(spark, tables_dir, "ad_spend")
