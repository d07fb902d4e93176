"""The printed business reports, on cleaned (and enriched) tables.

Inputs are the outputs of :mod:`leadledger.plans.cleaning`; deal reports take
enriched deals (``is_paid``, ``level_clean``, ``city_clean``,
``product_clean``). Revenue is always the sum of ``initial_amount_paid``.

Shape of every plan: scan -> partial aggregate -> shuffle by the group key ->
final aggregate -> work on the (small) aggregate. Global values such as total
spend or the 99th percentile are scalar subqueries: computed once, reused,
and inlined as a value, never joined row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadledger.functions import is_lost, owner_label, pct, round_half_even
from leadledger.operators.aggregates import (
    conversion_by,
    conversion_measures,
    distinct_deals,
    money_sum,
    per_deal_id,
    rounded_conversion,
)
from leadledger.operators.ordering import number_rows, number_small, top_k
from leadledger.operators.statistics import RankedValues, describe, value_counts
from leadledger.session import stored_once
from leadledger.schemas import (
    CITY_UNKNOWN,
    LEVEL_UNDEFINED,
    MIN_CALL_SECONDS,
    MONEY,
    CALL_QUANTILE,
)


def _rows(*structs: Column) -> Column:
    """Turn a one-row aggregate into several rows (``inline`` of structs)."""
    return F.inline(F.array(*structs))


def _row(names: tuple[str, ...], *values: Column) -> Column:
    """A struct with the given field names, so stacked rows share one type."""
    return F.struct(*[v.alias(n) for n, v in zip(names, values)])


def _double(x) -> Column:
    return (x if isinstance(x, Column) else F.lit(x)).cast("double")


# --------------------------------------------------------------------------
# Headline figures


def kpi_dashboard(deals: DataFrame, spend: DataFrame) -> DataFrame:
    """Revenue, spend, ROMI, leads, buyers, conversion, ARPU and CAC in one row.

    Leads and buyers count distinct non-null deal ids; ARPU averages the
    first payment over paid rows. Ratios are 0 when the denominator is 0.
    """
    leads, buyers = distinct_deals()
    totals = per_deal_id(deals, measures=deal_sums()).agg(
        leads.alias("leads"), buyers.alias("buyers"),
        *[F.sum(name).alias(name) for name in ("revenue", "paid_sum", "paid_rows")])
    return headline_figures(totals.withColumn("spend", spend.agg(money_sum("spend")).scalar()))


def deal_sums() -> list[Column]:
    """What the headline figures need of deals besides distinct counts; sums of parts can be added up."""
    return [
        F.sum("initial_amount_paid").alias("revenue"),
        F.sum(F.when(F.col("is_paid"), F.col("initial_amount_paid"))).alias("paid_sum"),
        F.count_if(F.col("is_paid")).alias("paid_rows"),
    ]


def headline_figures(totals: DataFrame) -> DataFrame:
    """The dashboard row from one row of totals: :func:`deal_sums`, ``leads``, ``buyers`` and ``spend``."""
    nothing = F.lit(0)
    totals = totals.select(*[F.coalesce(c, nothing).cast(MONEY).alias(c) for c in ("revenue", "spend", "paid_sum")],
                           *[F.coalesce(c, nothing).cast("bigint").alias(c) for c in ("leads", "buyers", "paid_rows")])
    revenue, buyers, total_spend = F.col("revenue"), F.col("buyers"), F.col("spend")
    return totals.select(
        "revenue",
        "spend",
        pct(revenue - total_spend, total_spend, 0.0).alias("romi_pct"),
        "leads",
        "buyers",
        pct(buyers, F.col("leads"), 0.0).alias("conversion_pct"),
        F.when(
            (buyers > 0) & (F.col("paid_rows") > 0),
            _double(F.col("paid_sum")) / _double(F.col("paid_rows")),
        ).otherwise(F.lit(0.0)).alias("arpu"),
        F.when(buyers > 0, _double(total_spend) / _double(buyers)).otherwise(F.lit(0.0)).alias("cac"),
    )


def sales_funnel(contacts: DataFrame, deals: DataFrame) -> DataFrame:
    """Contacts -> deals -> paid deals: three independent counts and step rates."""
    all_deals, paid = distinct_deals()
    counts = per_deal_id(deals).agg(all_deals.alias("deals"), paid.alias("paid")).withColumn(
        "_contacts", contacts.agg(F.count(F.lit(1))).scalar())
    v1, v2, v3 = F.col("_contacts"), F.col("deals"), F.col("paid")
    names = ("step", "step_name", "volume", "pct_of_first", "pct_of_previous")
    rows = counts.select(
        _rows(
            _row(names, F.lit(1), F.lit("contacts"), v1, F.lit(100.0), F.lit(100.0)),
            _row(names, F.lit(2), F.lit("deals"), v2, pct(v2, v1), pct(v2, v1)),
            _row(names, F.lit(3), F.lit("paid"), v3, pct(v3, v1), pct(v3, v2, 0.0)),
        )
    )
    return rows.select(
        F.col("step").cast("int"), "step_name", F.col("volume").cast("bigint"),
        "pct_of_first", "pct_of_previous",
    )


# --------------------------------------------------------------------------
# Sources and spend


def _revenue_by_source(deals: DataFrame) -> DataFrame:
    return deals.where(F.col("source").isNotNull()).groupBy("source").agg(
        money_sum("initial_amount_paid").alias("revenue"),
        F.count_if(F.col("is_paid")).alias("customers"),
    )


def _spend_by_source(spend: DataFrame) -> DataFrame:
    return spend.groupBy("source").agg(money_sum("spend").alias("spend"))


def source_money(deals: DataFrame, spend: DataFrame) -> DataFrame:
    """Revenue, paying deal rows and spend per source on either side (0 when absent).

    Both sides are aggregated before the full outer join, so the join sees one
    row per source and side.
    """
    joined = _revenue_by_source(deals).join(_spend_by_source(spend), "source", "full")
    zero = F.lit(0).cast(MONEY)
    return joined.select(
        "source",
        F.coalesce("revenue", zero).alias("revenue"),
        F.coalesce("customers", F.lit(0).cast("bigint")).alias("customers"),
        F.coalesce("spend", zero).alias("spend"),
    )


def _romi(revenue: Column, spend: Column) -> Column:
    return pct(revenue - spend, spend)


def romi_by_source(deals: DataFrame, spend: DataFrame) -> DataFrame:
    """Revenue, spend and ROMI per source, best first, plus a total row.

    ROMI is null at zero spend. Deals without a source are left out, so the
    total can be below the dashboard revenue.
    """
    detail = source_money(deals, spend).select(
        F.lit("detail").alias("row_kind"), "source", "revenue", "spend",
        _romi(F.col("revenue"), F.col("spend")).alias("romi_pct"),
    )
    total = detail.agg(
        money_sum("revenue").alias("revenue"), money_sum("spend").alias("spend")
    ).select(
        F.lit("total").alias("row_kind"), F.lit(None).cast("string").alias("source"),
        "revenue", "spend", _romi(F.col("revenue"), F.col("spend")).alias("romi_pct"),
    )
    ordered = number_rows(
        detail.unionByName(total),
        [F.col("row_kind").asc(), F.col("romi_pct").desc_nulls_last(),
         F.col("source").asc_nulls_last()],
    )
    return ordered.select("position", "row_kind", "source", "revenue", "spend", "romi_pct")


def spend_by_source(spend: DataFrame) -> DataFrame:
    """Spend lines, impressions, clicks and spend per source, largest spend first."""
    grouped = spend.groupBy("source").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("impressions"), F.lit(0)).cast("bigint").alias("impressions"),
        F.coalesce(F.sum("clicks"), F.lit(0)).cast("bigint").alias("clicks"),
        money_sum("spend").alias("spend"),
    )
    return number_rows(
        grouped, [F.col("spend").desc(), F.col("source").asc_nulls_last()]
    ).select("position", "source", "lines", "impressions", "clicks", "spend")


# --------------------------------------------------------------------------
# Conversion by one dimension


def _conversion_report(deals: DataFrame, key: str, order: list[Column], name: str | None = None,
                       with_revenue: bool = False) -> DataFrame:
    out_key = name or key
    grouped = conversion_by(deals, [F.col(key).alias(out_key)])
    cols = ["position", out_key, "deals", "paid", "conversion_pct"]
    if with_revenue:
        cols.append("revenue")
    return number_rows(grouped, order).select(*cols)


def conversion_by_stage(deals: DataFrame) -> DataFrame:
    """Deals, paid deals and conversion per pipeline stage, largest first."""
    return _conversion_report(deals, "stage", [F.col("deals").desc(), F.col("stage").asc_nulls_last()])


def conversion_by_quality(deals: DataFrame) -> DataFrame:
    """Per lead quality grade, the null grade kept as its own group."""
    return _conversion_report(deals, "quality", [F.col("deals").desc(), F.col("quality").asc_nulls_last()])


def conversion_by_course_duration(deals: DataFrame) -> DataFrame:
    """Per course length in months, shortest first, unknown length last."""
    return _conversion_report(deals, "course_duration", [F.col("course_duration").asc_nulls_last()])


def conversion_by_months_of_study(deals: DataFrame) -> DataFrame:
    """Per number of months studied, fewest first, unknown last."""
    return _conversion_report(deals, "months_of_study", [F.col("months_of_study").asc_nulls_last()])


def conversion_by_source(deals: DataFrame) -> DataFrame:
    """Per marketing source (exact text, null kept), largest first, with revenue."""
    report = _conversion_report(
        deals, "source", [F.col("deals").desc(), F.col("source").asc_nulls_last()], with_revenue=True
    )
    return report.select("position", "source", "deals", "paid", "conversion_pct", "revenue")


def conversion_by_product(deals: DataFrame) -> DataFrame:
    """Per cleaned product label, largest first, with revenue."""
    report = _conversion_report(
        deals, "product_clean", [F.col("deals").desc(), F.col("product").asc_nulls_last()],
        name="product", with_revenue=True,
    )
    return report.select("position", "product", "deals", "paid", "conversion_pct", "revenue")


# --------------------------------------------------------------------------
# Lost deals


def lost_deals(deals: DataFrame) -> DataFrame:
    """Deals with a lost reason or a stage naming a loss."""
    return deals.where(is_lost(F.col("lost_reason"), F.col("stage"))).select(
        "row_seq", "deal_id", "stage", "lost_reason", "deal_owner_name"
    )


def lost_reasons(deals: DataFrame) -> DataFrame:
    """Count and share of each lost reason among lost deals, most frequent first.

    Reasons are free text, so the number of groups grows with the data; rows
    are numbered with the distributed :func:`number_rows`.
    """
    lost = lost_deals(deals)
    grouped = lost.groupBy("lost_reason").agg(F.count(F.lit(1)).alias("deals"))
    with_total = grouped.withColumn("_lost", lost.agg(F.count(F.lit(1))).scalar())
    shared = with_total.withColumn("share_pct", round_half_even(pct(F.col("deals"), F.col("_lost")), 2))
    return number_rows(
        shared, [F.col("deals").desc(), F.col("lost_reason").asc_nulls_last()]
    ).select("position", "lost_reason", "deals", "share_pct")


# --------------------------------------------------------------------------
# Time to close


def deal_stage_durations(deals: DataFrame) -> DataFrame:
    """Per pipeline stage and deal owner: how long deals take to close, and what is still open.

    A deal is closed when it has both a creation and a closing date; its time
    to close is counted in whole calendar days. Whole days keep the exact
    median's value -> count map bounded by the number of distinct day counts
    (a few thousand), however many deals one stage or owner holds. Deals
    without a closing date are open; the oldest open creation date per group
    points at stuck deals. Stage and owner are the exact texts, nulls kept as
    their own groups.
    """
    closed = F.col("created_time").isNotNull() & F.col("closing_date").isNotNull()
    days = F.when(closed, F.datediff(F.to_date("closing_date"), F.to_date("created_time")))
    is_open = F.col("closing_date").isNull()
    return deals.groupBy("stage", F.col("deal_owner_name").alias("owner")).agg(
        F.count(F.lit(1)).alias("deals"),
        F.count(days).alias("closed_deals"),
        F.avg(days).alias("mean_days_to_close"),
        F.median(days).alias("median_days_to_close"),
        F.max(days).alias("max_days_to_close"),
        F.count(F.when(is_open, F.lit(1))).alias("open_deals"),
        F.min(F.when(is_open, F.col("created_time"))).alias("oldest_open_created"),
    )


# --------------------------------------------------------------------------
# Managers


def manager_scorecard(contacts: DataFrame, deals: DataFrame) -> DataFrame:
    """Per contact owner: contacts, sales, conversion, shares, revenue, average check.

    Deals match on the raw owner name. The total row counts all contacts, the
    sales of listed owners only and the revenue of every deal that has an
    owner, listed or not; its shares are 100.
    """
    per_owner = stored_once(contacts.groupBy(F.col("contact_owner_name").alias("owner")).agg(
        F.count(F.lit(1)).alias("contacts")
    ))
    owned = deals.where(F.col("deal_owner_name").isNotNull())
    deal_side = stored_once(owned.groupBy(F.col("deal_owner_name").alias("owner")).agg(
        F.count_if(F.col("is_paid")).alias("sales"),
        money_sum("initial_amount_paid").alias("revenue"),
    ))
    joined = per_owner.join(deal_side, "owner", "left").select(
        "owner",
        "contacts",
        F.coalesce("sales", F.lit(0).cast("bigint")).alias("sales"),
        F.coalesce("revenue", F.lit(0).cast(MONEY)).alias("revenue"),
        deal_side.agg(money_sum("revenue")).scalar().alias("_total_revenue"),
        per_owner.agg(F.coalesce(F.sum("contacts"), F.lit(0))).scalar().alias("_all_contacts"),
    )
    total_revenue = F.col("_total_revenue")
    all_contacts = F.col("_all_contacts")
    contact_share = pct(F.col("contacts"), all_contacts)
    revenue_share = pct(F.col("revenue"), total_revenue, 0.0)
    detail = joined.select(
        F.lit("detail").alias("row_kind"),
        "owner",
        owner_label(F.col("owner")).alias("owner_label"),
        "contacts",
        "sales",
        pct(F.col("sales"), F.col("contacts")).alias("conversion_pct"),
        contact_share.alias("contact_share_pct"),
        revenue_share.alias("revenue_share_pct"),
        "revenue",
        F.when(F.col("sales") > 0, _double(F.col("revenue")) / _double(F.col("sales")))
        .otherwise(F.lit(0.0)).alias("avg_check"),
        (revenue_share - contact_share).alias("efficiency"),
        "_total_revenue",
        "_all_contacts",
    )
    totals = joined.agg(
        F.coalesce(F.sum("sales"), F.lit(0)).cast("bigint").alias("sales"),
    ).select(
        "sales",
        deal_side.agg(money_sum("revenue")).scalar().alias("_total_revenue"),
        per_owner.agg(F.coalesce(F.sum("contacts"), F.lit(0))).scalar().alias("_all_contacts"),
    )
    total = totals.select(
        F.lit("total").alias("row_kind"),
        F.lit(None).cast("string").alias("owner"),
        F.lit(None).cast("string").alias("owner_label"),
        all_contacts.alias("contacts"),
        "sales",
        pct(F.col("sales"), all_contacts, 0.0).alias("conversion_pct"),
        F.lit(100.0).alias("contact_share_pct"),
        F.lit(100.0).alias("revenue_share_pct"),
        total_revenue.alias("revenue"),
        F.when(F.col("sales") > 0, _double(total_revenue) / _double(F.col("sales")))
        .otherwise(F.lit(0.0)).alias("avg_check"),
        F.lit(None).cast("double").alias("efficiency"),
    )
    ordered = number_rows(
        detail.drop("_total_revenue", "_all_contacts").unionByName(total),
        [F.col("row_kind").asc(), F.col("revenue").desc(), F.col("owner").asc_nulls_last()],
    )
    return ordered.select(
        "position", "row_kind", "owner", "owner_label", "contacts", "sales", "conversion_pct",
        "contact_share_pct", "revenue_share_pct", "revenue", "avg_check", "efficiency",
    )


def sales_funnel_by_owner(contacts: DataFrame, deals: DataFrame) -> DataFrame:
    """Contact -> deal -> payment funnel per owner name, with each step's rate."""
    contact_side = contacts.groupBy(F.col("contact_owner_name").alias("owner")).agg(
        F.count(F.lit(1)).alias("contacts")
    )
    all_deals, paid = distinct_deals()
    owned = deals.where(F.col("deal_owner_name").isNotNull())
    deal_side = per_deal_id(owned, [F.col("deal_owner_name").alias("owner")]).groupBy("owner").agg(
        all_deals.alias("deals"), paid.alias("paid"))
    zero = F.lit(0).cast("bigint")
    joined = contact_side.join(deal_side, "owner", "full").select(
        "owner",
        F.coalesce("contacts", zero).alias("contacts"),
        F.coalesce("deals", zero).alias("deals"),
        F.coalesce("paid", zero).alias("paid"),
    )
    rated = joined.select(
        "*",
        pct(F.col("deals"), F.col("contacts")).alias("deal_rate_pct"),
        pct(F.col("paid"), F.col("deals")).alias("paid_rate_pct"),
    )
    return number_rows(rated, [F.col("paid").desc(), F.col("owner").asc_nulls_last()]).select(
        "position", "owner", "contacts", "deals", "paid", "deal_rate_pct", "paid_rate_pct"
    )


# --------------------------------------------------------------------------
# German level


def level_value_score(deals: DataFrame) -> DataFrame:
    """Per level: deals, paid, conversion, lead share and value score; then a total.

    The score multiplies the rounded share and conversion and is rounded again.
    Recognised levels come first by score, then 'Undefined', then the total.
    """
    grouped = conversion_by(deals, [F.col("level_clean").alias("level")]).withColumn(
        "_all_deals", deals.agg(F.count("deal_id")).scalar()
    )
    share = round_half_even(pct(F.col("deals"), F.col("_all_deals")), 2)
    detail = grouped.select(
        F.lit("detail").alias("row_kind"), "level", "deals", "paid", "conversion_pct",
        share.alias("lead_share_pct"),
    ).withColumn(
        "value_score",
        round_half_even(F.col("lead_share_pct") * F.col("conversion_pct") / F.lit(10.0), 2),
    )
    total = deals.agg(
        F.count("deal_id").alias("deals"), F.count_if(F.col("is_paid")).alias("paid")
    ).select(
        F.lit("total").alias("row_kind"),
        F.lit(None).cast("string").alias("level"),
        "deals",
        "paid",
        pct(F.col("paid"), F.col("deals"), 0.0).alias("conversion_pct"),
        F.lit(100.0).alias("lead_share_pct"),
        F.lit(None).cast("double").alias("value_score"),
    )
    group_rank = (
        F.when(F.col("row_kind") == "total", 2)
        .when(F.col("level") == LEVEL_UNDEFINED, 1)
        .otherwise(0)
    )
    ordered = number_small(
        detail.unionByName(total),
        [group_rank, F.col("value_score").desc_nulls_last(), F.col("level").asc_nulls_last()],
    )
    return ordered.select(
        "position", "row_kind", "level", "deals", "paid", "conversion_pct", "lead_share_pct",
        "value_score",
    )


# --------------------------------------------------------------------------
# Geography


def _is_unknown_city() -> Column:
    return F.lower(F.col("city")) == F.lit(CITY_UNKNOWN.lower())


def city_conversion(deals: DataFrame) -> DataFrame:
    """Deals, paid, conversion and revenue per city label, known or not."""
    return conversion_by(deals, [F.col("city_clean").alias("city")])


def top_known_cities(cities: DataFrame, k: int) -> DataFrame:
    """The ``k`` known cities with most revenue, numbered."""
    return top_k(cities.where(~_is_unknown_city()), [F.col("revenue").desc(), F.col("city").asc_nulls_last()],
                 k, "rank")


def geo_report(deals: DataFrame, k: int = 15) -> DataFrame:
    """Top ``k`` cities by revenue, the other cities, unknown, and a total.

    Cities whose label is 'unknown' in any case form one unknown row. Every row comes
    from one stored count per city, so the deals are read once.
    """
    cities = stored_once(city_conversion(deals))
    top = stored_once(top_known_cities(cities, k))
    sums = [F.count(F.lit(1)).alias("_cities"),
            F.coalesce(F.sum("deals"), F.lit(0)).cast("bigint").alias("deals"),
            F.coalesce(F.sum("paid"), F.lit(0)).cast("bigint").alias("paid"),
            money_sum("revenue").alias("revenue")]
    cols = ["row_kind", "city", "deals", "paid", "conversion_pct", "revenue", "_order"]
    detail = top.select(
        F.lit("detail").alias("row_kind"), "city", "deals", "paid", "conversion_pct", "revenue",
        F.col("rank").alias("_order"),
    )
    rest = cities.where(~_is_unknown_city()).join(top.select("city"), "city", "left_anti").agg(*sums)
    others = rest.where(F.col("_cities") > 0).select(
        F.lit("others").alias("row_kind"), F.lit(None).cast("string").alias("city"),
        "deals", "paid", rounded_conversion("paid", "deals").alias("conversion_pct"), "revenue",
        F.lit(k + 1).alias("_order"),
    )
    unknown = cities.where(_is_unknown_city()).agg(*sums).where(F.col("_cities") > 0).select(
        F.lit("unknown").alias("row_kind"), F.lit(CITY_UNKNOWN).alias("city"),
        "deals", "paid", rounded_conversion("paid", "deals").alias("conversion_pct"), "revenue",
        F.lit(k + 2).alias("_order"),
    )
    total = cities.agg(*sums).select(
        F.lit("total").alias("row_kind"), F.lit(None).cast("string").alias("city"),
        "deals", "paid", pct(F.col("paid"), F.col("deals"), 0.0).alias("conversion_pct"),
        "revenue", F.lit(k + 3).alias("_order"),
    )
    stacked = detail.select(*cols).unionByName(others.select(*cols)).unionByName(
        unknown.select(*cols)
    ).unionByName(total.select(*cols))
    ordered = number_small(stacked, [F.col("_order")])
    return ordered.select("position", "row_kind", "city", "deals", "paid", "conversion_pct", "revenue")


# --------------------------------------------------------------------------
# Products


def product_unit_economics(deals: DataFrame, spend: DataFrame) -> DataFrame:
    """Per product among paid deals: buyers, revenue, mean payment and offer, CAC, margin.

    CAC is one global value: all spend over all buyers (0 without buyers).
    """
    paid = deals.where(F.col("is_paid"))
    all_buyers = F.col("_all_buyers")
    cac = F.when(all_buyers > 0, _double(F.col("_spend")) / _double(all_buyers)).otherwise(F.lit(0.0))

    def measures() -> list[Column]:
        return [
            F.count("deal_id").alias("buyers"),
            money_sum("initial_amount_paid").alias("revenue"),
            F.coalesce(
                _double(F.sum("initial_amount_paid")) / _double(F.count("initial_amount_paid")),
                F.lit(0.0),
            ).alias("avg_first_payment"),
            F.coalesce(
                _double(F.sum("offer_total_amount")) / _double(F.count("offer_total_amount")),
                F.lit(0.0),
            ).alias("avg_offer"),
        ]

    detail = paid.groupBy(F.col("product_clean").alias("product")).agg(*measures()).select(
        F.lit("detail").alias("row_kind"), "*"
    )
    total = paid.agg(*measures()).select(
        F.lit("total").alias("row_kind"), F.lit(None).cast("string").alias("product"), "*"
    )
    both = detail.unionByName(total).select(
        "*",
        spend.agg(money_sum("spend")).scalar().alias("_spend"),
        paid.agg(F.count("deal_id")).scalar().alias("_all_buyers"),
    ).withColumn("cac", cac)
    with_cac = both.withColumn("margin", F.col("avg_first_payment") - F.col("cac"))
    ordered = number_rows(
        with_cac,
        [F.col("row_kind").asc(), F.col("buyers").desc(), F.col("product").asc_nulls_last()],
    )
    return ordered.select(
        "position", "row_kind", "product", "buyers", "revenue", "avg_first_payment", "avg_offer",
        "cac", "margin",
    )


# --------------------------------------------------------------------------
# Calls


def call_p99(calls: DataFrame, q: float = CALL_QUANTILE) -> Column:
    """Exact ``q`` quantile of call durations (linear interpolation), as a scalar.

    ``percentile`` merges per-task value->count maps; durations are whole
    seconds, so the map is bounded by the longest call, not by the row count.
    """
    return calls.agg(F.percentile(F.col("duration_seconds"), q)).scalar()


def trim_call_outliers(calls: DataFrame, floor: int = MIN_CALL_SECONDS,
                       q: float = CALL_QUANTILE) -> DataFrame:
    """Normal calls: ``floor <= duration <= p99``, all columns unchanged.

    The calls are stored once; the cut comes from the counts of their durations.
    """
    calls = stored_once(calls)
    cut = RankedValues(value_counts(calls, {"duration_seconds": F.col("duration_seconds")})).quantile(
        "duration_seconds", q)
    return calls.where(F.col("duration_seconds").between(floor, cut))


def duration_segments(calls: DataFrame, upper: Column, floor: int = MIN_CALL_SECONDS) -> DataFrame:
    """All, short, long and normal calls around ``floor`` and the ``upper`` cut."""
    d = F.col("duration_seconds")
    calls = calls.withColumn("_upper", upper)
    upper = F.col("_upper")
    normal = (d >= floor) & (d <= upper)
    agg = calls.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(d < floor).alias("short"),
        F.count_if(d > upper).alias("long"),
        F.count_if(normal).alias("normal"),
        F.avg(F.when(normal, d.cast("double"))).alias("normal_mean"),
        F.max(upper).alias("_upper"),
    )
    upper = F.col("_upper")
    n = F.col("n")

    def share(x: Column) -> Column:
        return round_half_even(pct(x, n), 1)

    none = F.lit(None).cast("double")
    cut = upper.cast("double")
    lo = F.lit(float(floor))
    names = ("segment", "lower_bound", "upper_bound", "calls", "share_pct", "mean_duration")
    rows = agg.select(
        _rows(
            _row(names, F.lit("all"), none, none, n, F.when(n > 0, F.lit(100.0)), none),
            _row(names, F.lit("short"), none, lo, F.col("short"), share(F.col("short")), none),
            _row(names, F.lit("long"), cut, none, F.col("long"), share(F.col("long")), none),
            _row(names, F.lit("normal"), lo, cut, F.col("normal"), share(F.col("normal")),
                 round_half_even(F.col("normal_mean"), 1)),
        )
    )
    return rows.select(
        "segment", "lower_bound", "upper_bound", F.col("calls").cast("bigint"), "share_pct",
        "mean_duration",
    )


def call_duration_segments(calls: DataFrame, floor: int = MIN_CALL_SECONDS,
                           q: float = CALL_QUANTILE) -> DataFrame:
    """Segments with the exact 99th percentile as the long-call cut."""
    return duration_segments(calls, call_p99(calls, q), floor)


def call_activity_by_owner(calls: DataFrame, floor: int = MIN_CALL_SECONDS,
                           q: float = CALL_QUANTILE) -> DataFrame:
    """Per call owner: calls, attended calls, normal-length calls and talk time."""
    d = F.col("duration_seconds")
    calls = calls.withColumn("_p99", call_p99(calls, q))
    p99 = F.col("_p99")
    grouped = calls.groupBy(F.col("call_owner_name").alias("owner")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("call_status") == "Attended").alias("attended"),
        F.count_if((d >= floor) & (d <= p99)).alias("normal_calls"),
        F.coalesce(F.sum(d), F.lit(0)).cast("bigint").alias("talk_seconds"),
    ).withColumn("attended_pct", pct(F.col("attended"), F.col("calls")))
    return number_rows(grouped, [F.col("calls").desc(), F.col("owner").asc_nulls_last()]).select(
        "position", "owner", "calls", "attended", "normal_calls", "talk_seconds", "attended_pct"
    )


# --------------------------------------------------------------------------
# Descriptive statistics


def _stat_rows(stats: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """``stats`` by table and column, rounded half to even to 2 decimals; nulls for columns without values."""
    names = F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                               F.lit(f"{table}.{column}").alias("name")) for table, column in columns])
    rows = stats.sparkSession.range(1).select(F.inline(names)).join(stats, "name", "left")
    return rows.select("table_name", "column_name", *[
        round_half_even(F.col(c), 2).alias(c) for c in ("mean", "median", "mode", "value_range", "stddev")])


def _named_counts(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    return value_counts(df, {f"{table}.{c}": F.col(c) for c in columns})


def column_stats(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """Mean, median, mode (smallest on a tie), range and sample stddev per column."""
    return _stat_rows(describe(RankedValues(_named_counts(df, table, columns))), [(table, c) for c in columns])


def numeric_profile(deals: DataFrame, calls: DataFrame, spend: DataFrame, floor: int = MIN_CALL_SECONDS,
                    q: float = CALL_QUANTILE) -> DataFrame:
    """Statistics of deal amounts, normal call durations and spend traffic columns.

    Each table is read once, for the counts of its values. Which calls are normal follows from the
    counts of all durations.
    """
    columns = {"deals": (deals, ["initial_amount_paid", "offer_total_amount"]),
               "calls": (calls, ["duration_seconds"]), "spend": (spend, ["impressions", "clicks", "spend"])}
    counts = [_named_counts(df, table, names) for table, (df, names) in columns.items()]
    values = RankedValues(counts[0].union(counts[1]).union(counts[2]))
    durations = "calls.duration_seconds"
    cut = values.quantile(durations, q)
    within = {} if cut is None else {durations: (floor, cut)}
    return _stat_rows(describe(values, within), [(t, c) for t, (_, names) in columns.items() for c in names])


def field_completeness(df: DataFrame, exclude: tuple[str, ...] = ("row_seq",),
                       table: str | None = None) -> DataFrame:
    """Per column: filled and missing cells and fill rate, least filled first.

    One aggregation counts every column at once; the per-column rows are
    produced from that single row.
    """
    columns = [c for c in df.columns if c not in exclude]
    one = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c)).alias(c) for c in columns])
    rows = one.select(
        F.col("_rows"),
        _rows(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("filled")) for c in columns]),
    )
    measured = rows.select(
        "column_name",
        "filled",
        (F.col("_rows") - F.col("filled")).alias("missing"),
        pct(F.col("filled"), F.col("_rows"), 0.0).alias("fill_pct"),
    )
    ordered = number_small(measured, [F.col("fill_pct").asc(), F.col("column_name").asc()])
    if table is None:
        return ordered.select("position", "column_name", "filled", "missing", "fill_pct")
    return ordered.select(
        F.lit(table).alias("table_name"), "column_name", "position", "filled", "missing", "fill_pct"
    )


def deal_field_completeness(deals: DataFrame) -> DataFrame:
    """Completeness of cleaned deals plus the paid flag (defaults count as filled)."""
    cols = [c for c in deals.columns if c not in ("level_clean", "city_clean", "product_clean")]
    return field_completeness(deals.select(*cols))


def all_tables_completeness(calls: DataFrame, contacts: DataFrame, deals: DataFrame,
                            spend: DataFrame) -> DataFrame:
    """Completeness of every column of the four cleaned tables, numbered per table."""
    return (
        field_completeness(calls, table="calls")
        .unionByName(field_completeness(contacts, table="contacts"))
        .unionByName(field_completeness(deals, table="deals"))
        .unionByName(field_completeness(spend, table="spend"))
    )
