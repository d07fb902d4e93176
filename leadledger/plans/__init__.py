"""Cleaning pipelines, reports, chart rankings, audits and writing jobs."""
