"""Headed CSV folders: writing cleaned tables and reading exports with null markers.

CSV is the exchange format of the analysis step: a header row, ISO dates,
an empty field for null, and RFC 4180 quoting (every field quoted, quotes
doubled) so commas, quotes, tabs and line breaks inside text survive.
Leading and trailing spaces are kept as they are.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadledger.schemas import NULL_TOKENS

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv_folder(df: DataFrame, path: str) -> None:
    """Write ``df`` as a headed CSV folder at ``path``, replacing an earlier one.

    Dates and times are written in ISO form; nulls as empty fields.
    """
    (
        df.write.mode("overwrite")
        .options(**_COMMON)
        .option("quoteAll", "true")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
        .option("dateFormat", "yyyy-MM-dd")
        .option("nullValue", "")
        .option("emptyValue", "")
        .csv(path)
    )


def read_csv_text(spark: SparkSession, path: str, columns: Iterable[str],
                  null_tokens: Iterable[str] = NULL_TOKENS) -> DataFrame:
    """Read a headed CSV folder with every column as text; null markers become null.

    A cell is null when it equals one of ``null_tokens`` exactly (case and
    spaces included); the empty string is one of the standard markers.
    """
    names = list(columns)
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in names])
    raw = spark.read.options(**_COMMON).option("multiLine", "true").schema(schema).csv(path)
    tokens = list(null_tokens)
    return raw.select(*[F.when(F.col(c).isin(*tokens), F.lit(None)).otherwise(F.col(c)).alias(c)
                        for c in names])


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType,
                   null_tokens: Iterable[str] = NULL_TOKENS) -> DataFrame:
    """Read a headed CSV folder into ``schema``: null markers first, then typed casts."""
    text = read_csv_text(spark, path, schema.fieldNames(), null_tokens)
    return text.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) if f.dataType != T.StringType()
                         else F.col(f.name) for f in schema.fields])
