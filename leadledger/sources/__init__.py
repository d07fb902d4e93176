"""Readers and writers: raw Parquet exports, headed CSV folders, spreadsheet folders."""
