"""How likely open deals are to be paid, learned from the deals already decided.

Only what is known when a deal comes in is used: where it came from, what is asked for, who owns it and how
soon it was answered. The latest two months of decided deals are held out to measure the forecast.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadledger.functions import is_lost
from leadledger.plans.response_time import response_bucket
from leadledger.session import stored_once

#: Columns of enriched deals that the forecast uses as labels.
KNOWN_EARLY = ("source", "campaign", "quality", "product_clean", "education_type", "city_clean", "level_clean",
               "course_duration", "deal_owner_name")
_FEATURES = 1 << 12


def _deal_roles(deals: DataFrame) -> DataFrame:
    """Each deal's ``role`` (open, holdout or training), outcome and early columns."""
    lost = is_lost(F.col("lost_reason"), F.col("stage"))
    month = F.trunc(F.to_date("created_time"), "month")
    known = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(f"known_{c}") for c in KNOWN_EARLY]
    rows = stored_once(deals.select("row_seq", "deal_id", F.col("is_paid").cast("double").alias("paid"),
                                    (F.col("is_paid") | lost).alias("decided"), month.alias("month"), *known,
                                    response_bucket(F.col("sla")).alias("known_response")))
    latest = rows.where("decided").agg(F.max("month")).first()[0]
    held_out = F.coalesce(F.col("month") >= F.add_months(F.lit(latest).cast("date"), -1), F.lit(False))
    return rows.withColumn("role", F.when(~F.col("decided"), "open").when(held_out, "holdout").otherwise("training"))


def _forecast_quality(scored: DataFrame, share: float) -> DataFrame:
    """Held-out deals, and the log loss of their scores beside that of forecasting ``share`` for each."""
    def loss(score: Column) -> Column:
        bounded = F.least(F.greatest(score, F.lit(1e-9)), F.lit(1 - 1e-9))
        return -F.avg(F.when(F.col("paid") == 1, F.log(bounded)).otherwise(F.log(1 - bounded)))

    return scored.where("role = 'holdout'").agg(
        F.count(F.lit(1)).alias("deals"), loss(F.col("score")).alias("log_loss"),
        loss(F.lit(share)).alias("constant_log_loss"))


def score_deals(deals: DataFrame, penalty: float = 0.02) -> tuple[DataFrame, DataFrame]:
    """``row_seq``, ``deal_id``, ``role`` and ``score`` of open and held-out deals, and the forecast's quality.

    ``deals`` are enriched. ``score`` is the probability of payment by a logistic regression over hashed
    labels with ``penalty`` on large weights. If the training deals don't hold both outcomes, it is their paid
    share, 0 without any. The second table compares the log loss on held-out deals with that of
    forecasting the training deals' paid share for each.
    """
    rows = _deal_roles(deals)
    training = rows.where("role = 'training'")
    share = training.agg(F.coalesce(F.avg("paid"), F.lit(0.0))).first()[0]
    scored = rows.where("role != 'training'")
    if 0 < share < 1:
        names = [c for c in rows.columns if c.startswith("known_")]
        hasher = FeatureHasher(inputCols=names, outputCol="features", numFeatures=_FEATURES)
        learned = LogisticRegression(labelCol="paid", regParam=penalty, maxIter=50, standardization=False).fit(
            hasher.transform(training))
        scored = learned.transform(hasher.transform(scored)).withColumn(
            "score", vector_to_array("probability")[1])
    else:
        scored = scored.withColumn("score", F.lit(float(share)))
    return scored.select("row_seq", "deal_id", "role", "score"), _forecast_quality(scored, share)
