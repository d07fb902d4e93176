"""leadledger: CRM export cleaning and sales/marketing analytics on Apache Spark.

Raw call, contact, deal and ad-spend exports become typed, deduplicated
DataFrames; reports (ROMI, conversion funnels, manager scorecards, unit
economics, regional rankings, data-quality audits) are DataFrame functions
over them. See ``leadledger.runs`` for ready-to-run queries.
"""

__version__ = "0.1.0"
