"""Contacts, calls and deals tied together: effort spent on each lead and what came of it.

Some contacts, such as a shared switchboard, hold a large part of all calls. Calls and deals
are therefore summed per contact, or per contact and time, before anything is joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadledger.functions import pct, seconds_between
from leadledger.operators.aggregates import money_sum
from leadledger.plans.cleaning import clean_contacts, type_contacts
from leadledger.session import stored_once

_ATTENDED = "call_status = 'Attended'"
_NO_END = "9999-12-31 23:59:59.999999"


def lead_handover_matrix(raw_contacts: DataFrame, deals: DataFrame) -> DataFrame:
    """Deals, payments and conversion per owner of the lead and owner of the deal.

    ``deals`` are enriched. The lead's owner is that of the first exported row of the deal's
    contact, ``Unknown`` if that is null; it is null for deals without a known contact.
    ``lead_share_pct`` is the pair's share of all deals from the same lead owner.
    """
    owners = raw_contacts.where(F.col("contact_id").isNotNull()).groupBy("contact_id").agg(
        F.coalesce(F.min_by("contact_owner_name", "row_seq"), F.lit("Unknown")).alias("contact_owner"))
    per_contact = deals.groupBy("contact_name", F.col("deal_owner_name").alias("deal_owner")).agg(
        F.count(F.lit(1)).alias("deals"), F.count_if("is_paid").alias("paid"),
        F.sum("initial_amount_paid").alias("revenue"))
    pairs = (
        per_contact.join(owners, F.col("contact_name") == F.col("contact_id"), "left")
        .groupBy("contact_owner", "deal_owner")
        .agg(F.sum("deals").alias("deals"), F.sum("paid").alias("paid"),
             money_sum("revenue").alias("revenue"))
    )
    same_owner = F.sum("deals").over(Window.partitionBy("contact_owner"))
    return pairs.select(
        "contact_owner", "deal_owner", "deals", "paid", "revenue",
        pct(F.col("paid"), F.col("deals")).alias("conversion_pct"),
        pct(F.col("deals"), same_owner).alias("lead_share_pct"))


def _surviving_contacts(raw_contacts: DataFrame, cleaned: DataFrame) -> DataFrame:
    """``contact_id`` and the ``row_seq`` of the cleaned row that stands for it.

    An id means its first exported row; if cleaning merged that into another, the other counts.
    """
    values = ("contact_owner_name", "created_time", "modified_time")
    first = (type_contacts(raw_contacts).where(F.col("contact_id").isNotNull()).groupBy("contact_id")
             .agg(F.min_by(F.struct(*values), "row_seq").alias("row")))
    kept = cleaned.select(F.col("row_seq").alias("survivor"), F.struct(*values).alias("kept"))
    return first.join(kept, F.col("row").eqNullSafe(F.col("kept"))).select("contact_id", "survivor")


def contact_history(raw_contacts: DataFrame, calls: DataFrame, deals: DataFrame) -> DataFrame:
    """Each cleaned contact with its calls, talk time, deals and payments.

    ``calls`` are cleaned, ``deals`` enriched. What belongs to no known contact is summed in one
    more row with null contact columns, so that every call and deal counts once.
    """
    cleaned = stored_once(clean_contacts(raw_contacts))
    none = F.lit(0).cast("bigint")
    of_calls = calls.groupBy("contact_id").agg(
        F.count(F.lit(1)).alias("calls"), F.count_if(F.expr(_ATTENDED)).alias("attended_calls"),
        F.sum("duration_seconds").alias("talk_seconds"), F.min("call_start_time").alias("first_call_time"),
        none.alias("deals"), none.alias("paid_deals"), money_sum(F.lit(0)).alias("revenue"))
    of_deals = deals.groupBy(F.col("contact_name").alias("contact_id")).agg(
        F.count(F.lit(1)).alias("deals"), F.count_if("is_paid").alias("paid_deals"),
        money_sum("initial_amount_paid").alias("revenue"))
    counts = ("calls", "attended_calls", "talk_seconds", "deals", "paid_deals")
    effort = (
        of_calls.unionByName(of_deals, allowMissingColumns=True)
        .join(_surviving_contacts(raw_contacts, cleaned), "contact_id", "left")
        .groupBy("survivor")
        .agg(F.min("first_call_time").alias("first_call_time"), F.sum("revenue").alias("revenue"),
             *[F.sum(c).alias(c) for c in counts])
    )
    total = {c: F.coalesce(c, none).alias(c) for c in counts}
    return cleaned.join(effort, F.col("row_seq") == F.col("survivor"), "full").select(
        "row_seq", "contact_id", "contact_owner_name", "created_time",
        total["calls"], total["attended_calls"], total["talk_seconds"], "first_call_time",
        total["deals"], total["paid_deals"],
        F.coalesce("revenue", F.lit(0)).cast("decimal(18,2)").alias("revenue"))


def _call_totals(calls: DataFrame, times: DataFrame) -> DataFrame:
    """For each ``contact`` and time ``at`` of ``times``: sums over the calls before, and the next call.

    Calls and times are reduced to one row for each contact and second first. A contact's line
    is then as long as the calendar allows, however many calls it has.
    """
    sums = ("calls", "attended", "talk")
    called = calls.groupBy(F.col("contact_id").alias("contact"), F.col("call_start_time").alias("at")).agg(
        F.count(F.lit(1)).alias("calls"), F.count_if(F.expr(_ATTENDED)).alias("attended"),
        F.sum("duration_seconds").alias("talk"))
    line = called.unionByName(times, allowMissingColumns=True).groupBy("contact", "at").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums])
    forward = Window.partitionBy("contact").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    # Read backwards, the next call is the last one seen.
    backward = Window.partitionBy("contact").orderBy(F.desc("at")).rowsBetween(Window.unboundedPreceding, 0)
    next_call = F.last(F.when(F.col("calls") > 0, F.col("at")), ignorenulls=True).over(backward)
    return line.select("contact", "at", next_call.alias("next_call"),
                       *[F.coalesce(F.sum(c).over(forward), F.lit(0)).alias(c) for c in sums])


def deal_call_effort(deals: DataFrame, calls: DataFrame) -> DataFrame:
    """How soon each deal's contact was called, and how many calls it took until closing.

    ``deals`` are enriched, ``calls`` cleaned. Outbound calls to the deal's contact count from
    its creation to the end of its closing day, for every deal that they fit. Deals and calls
    are not paired: the counts are differences of running totals at both ends.
    """
    day_after = F.date_add(F.to_date("closing_date"), 1).cast("timestamp_ntz")
    deals = stored_once(deals.select(
        "row_seq", "deal_id", "is_paid", "contact_name", "created_time",
        F.coalesce(day_after, F.lit(_NO_END).cast("timestamp_ntz")).alias("end")))
    ends = F.explode(F.array("created_time", "end")).alias("at")
    times = deals.where("contact_name is not null and created_time is not null").select(
        F.col("contact_name").alias("contact"), ends).distinct()
    outbound = calls.where((F.col("call_type") == "Outbound") & F.col("contact_id").isNotNull()
                           & F.col("call_start_time").isNotNull())
    totals = stored_once(_call_totals(outbound, times).join(times, ["contact", "at"], "left_semi"))

    def at(name: str, time: str) -> tuple[DataFrame, Column]:
        side = totals.alias(name)
        return side, (F.col("contact_name") == F.col(f"{name}.contact")) & (F.col(time) == F.col(f"{name}.at"))

    found = deals.join(*at("a", "created_time"), "left").join(*at("b", "end"), "left")
    between = lambda c: F.coalesce(F.col(f"b.{c}") - F.col(f"a.{c}"), F.lit(0)).cast("bigint")
    first_call = F.when(F.col("a.next_call") < F.col("end"), F.col("a.next_call"))
    return found.select(
        "row_seq", "deal_id", "is_paid", between("calls").alias("calls"),
        between("attended").alias("attended_calls"), between("talk").alias("talk_seconds"),
        first_call.alias("first_call_time"),
        (seconds_between(F.col("created_time"), first_call) / 60).alias("minutes_to_first_call"))
