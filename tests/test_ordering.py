"""Row numbers over many groups: every row once, positions dense and in order."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from leadledger.operators.ordering import number_rows

ROWS = 200_000


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_many_long_keys_are_numbered_once_and_in_order(spark, scratch_dir, adaptive):
    keys = spark.range(ROWS).select(F.concat(F.sha2(F.col("id").cast("string"), 512), F.lit("-key")).alias("key"))
    grouped = keys.union(keys.limit(1000)).groupBy("key").count()
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    try:
        number_rows(grouped, [F.col("count").desc(), F.col("key")]).write.parquet(f"{scratch_dir}/report")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    rows = spark.read.parquet(f"{scratch_dir}/report").toPandas().sort_values("position")
    assert rows["position"].tolist() == list(range(1, ROWS + 1))
    assert rows["key"].is_unique
    wanted = rows.sort_values(["count", "key"], ascending=[False, True])
    assert wanted["position"].is_monotonic_increasing
