"""Customers, callers and managers over time: cohorts, call attempts, workload and spend per deal.

A switchboard contact or a busy manager may hold a large part of all rows. Everything is therefore
counted per key and time first; running totals go over such counts, whose number the
calendar bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadledger.functions import pct
from leadledger.operators.aggregates import money_sum
from leadledger.schemas import MONEY
from leadledger.session import stored_once


def _month(time: str):
    return F.trunc(F.to_date(time), "month")


def customer_revenue_cohorts(deals: DataFrame) -> DataFrame:
    """Per month of customers' first deal and month since: who came back, who has paid, revenue so far.

    ``deals`` are enriched; a customer is a contact, and deals without contact or creation time are left
    out. Months in which a cohort has no deals have no row.
    """
    active = deals.where("contact_name is not null and created_time is not null").groupBy(
        "contact_name", _month("created_time").alias("month")).agg(
        F.bool_or("is_paid").alias("paid"), F.sum("initial_amount_paid").alias("revenue"))
    customer = Window.partitionBy("contact_name")
    active = active.select(
        "month", "revenue", F.min("month").over(customer).alias("cohort_month"),
        F.min(F.when(F.col("paid"), F.col("month"))).over(customer).alias("first_paid"))
    number = F.months_between("month", "cohort_month").cast("int")
    cohorts = active.groupBy("cohort_month", number.alias("month_number")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.count_if(F.col("month") == F.col("first_paid")).alias("new_paying"),
        money_sum("revenue").alias("revenue"))
    so_far = Window.partitionBy("cohort_month").orderBy("month_number")
    customers = F.first("active_customers").over(so_far)  # all of them are active in month 0
    return cohorts.select(
        "cohort_month", "month_number", customers.alias("customers"), "active_customers",
        F.sum("new_paying").over(so_far).alias("paying_customers"), "revenue",
        (F.sum("revenue").over(so_far).cast("double") / customers).alias("revenue_per_customer"))


def call_attempts_until_reached(calls: DataFrame) -> DataFrame:
    """Per number of outbound calls to a contact: how many are reached by it, and how many given up after it.

    ``calls`` are cleaned. A contact is reached by its first attended call; later ones don't count. Only how
    many contacts end after how many attempts is kept, and few different numbers can be large.
    """
    attempts = calls.where("call_type = 'Outbound' and contact_id is not null and call_start_time is not null").select(
        "contact_id", F.struct("call_start_time", "row_seq").alias("at"), (F.col("call_status") == "Attended").alias("attended"))
    reached = stored_once(attempts.where("attended").groupBy("contact_id").agg(F.min("at").alias("reached_at")))
    ends = (attempts.join(reached, "contact_id", "left").where("reached_at is null or at <= reached_at")
            .groupBy("contact_id").agg(F.count(F.lit(1)).alias("attempt"), F.bool_or("attended").alias("reached"))
            .groupBy("attempt").agg(F.count_if("reached").alias("reached"), F.count_if(~F.col("reached")).alias("given_up")))
    # One row for each number of attempts that occurs; these are at most about the root of twice the calls.
    upwards = Window.orderBy("attempt")
    onwards = Window.orderBy("attempt").rowsBetween(0, Window.unboundedFollowing)
    everyone = Window.orderBy("attempt").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ended = F.col("reached") + F.col("given_up")
    lines = ends.select(
        F.coalesce(F.lag("attempt").over(upwards), F.lit(0)).alias("before"), F.col("attempt").alias("last"), "reached",
        "given_up", F.sum(ended).over(onwards).alias("contacts"), F.sum("reached").over(upwards).alias("upto"),
        F.sum(ended).over(everyone).alias("everybody"))
    lines = lines.withColumn("attempt", F.explode(F.sequence(F.col("before") + 1, "last")))
    here = F.col("attempt") == F.col("last")
    now = lambda name: F.when(here, F.col(name)).otherwise(0)
    return lines.select(
        F.col("attempt").cast("int"), "contacts", now("reached").alias("reached"), now("given_up").alias("given_up"),
        pct(now("reached"), F.col("contacts")).alias("reach_pct"),
        pct(F.when(here, F.col("upto")).otherwise(F.col("upto") - F.col("reached")), F.col("everybody"))
        .alias("reached_so_far_pct"))


def deal_owner_workload(deals: DataFrame) -> DataFrame:
    """For every deal, how many others of its owner were open when it was created.

    ``deals`` are enriched. No deal closes before it was created, so those open are the ones created before,
    less the ones closed on a day before.
    """
    owned = deals.where("deal_owner_name is not null and created_time is not null").select(
        F.col("deal_owner_name").alias("owner"), F.col("created_time").alias("at"), F.to_date("created_time").alias("day"),
        F.to_date("closing_date").alias("closed"))
    times = stored_once(owned.groupBy("owner", "day", "at", "closed").agg(F.count(F.lit(1)).alias("deals")))
    changes = times.select("owner", "day", F.col("deals").alias("change")).union(
        times.where("closed is not null").select("owner", "closed", -F.col("deals")))
    before = Window.partitionBy("owner").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = changes.groupBy("owner", "day").agg(F.sum("change").alias("change")).select(
        "owner", "day", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("from_days_before"))
    earlier = Window.partitionBy("owner", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    open_deals = times.groupBy("owner", "day", "at").agg(F.sum("deals").alias("deals")).withColumn(
        "same_day", F.coalesce(F.sum("deals").over(earlier), F.lit(0))).join(days, ["owner", "day"]).select(
        "owner", "at", (F.col("from_days_before") + F.col("same_day")).alias("open_deals"))
    same = (F.col("deal_owner_name") == F.col("owner")) & (F.col("created_time") == F.col("at"))
    return deals.join(open_deals, same, "left").select(
        "row_seq", "deal_id", "deal_owner_name", "created_time", "is_paid", "open_deals")


def allocate_spend(deals: DataFrame, spend: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each deal with its share of the marketing spend, and the spend that no deal shares.

    ``deals`` are enriched, ``spend`` is cleaned. The spend of a source in a month is shared equally by the deals
    of the same source (exact text) created in it. The second table has what is left per source and month.
    """
    keyed = deals.withColumn("_month", _month("created_time"))
    sharing = keyed.where("source is not null and _month is not null").groupBy("source", F.col("_month").alias("month")).agg(
        F.count(F.lit(1)).alias("deals"))
    spent = spend.groupBy("source", _month("spend_date").alias("month")).agg(money_sum("spend").alias("spend"))
    both = stored_once(spent.join(sharing, ["source", "month"], "left"))
    costs = both.where("deals is not null").select(
        F.col("source").alias("of"), F.col("month").alias("in"), (F.col("spend").cast("double") / F.col("deals")).alias("cost"))
    cost = F.coalesce("cost", F.lit(0.0))
    with_cost = keyed.join(costs, (F.col("source") == F.col("of")) & (F.col("_month") == F.col("in")), "left").select(
        "row_seq", "deal_id", "source", "created_time", "is_paid", "initial_amount_paid", cost.alias("acquisition_cost"),
        (F.col("initial_amount_paid").cast("double") - cost).alias("margin"))
    return with_cost, both.where("deals is null").select("source", "month", F.col("spend").cast(MONEY).alias("spend"))
