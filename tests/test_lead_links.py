"""Reports that tie leads to owners, sources, calls and deals, with values worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from leadledger.functions import seconds_between
from leadledger.plans import audits, charts, cleaning, lead_links, reports, timeseries
from leadledger.schemas import RAW_CALLS, RAW_CONTACTS, RAW_DEALS, RAW_SPEND


def _table(spark, schema, *rows):
    return spark.createDataFrame(
        [tuple(r.get(f.name, i if f.name == "row_seq" else None) for f in schema.fields)
         for i, r in enumerate(rows, start=1)], schema)


def _rows(df):
    return [tuple(float(v) if isinstance(v, Decimal) else v for v in r) for r in df.collect()]


@pytest.fixture(scope="module")
def contacts(spark):
    return _table(
        spark, RAW_CONTACTS,
        dict(contact_id="1", contact_owner_name="Anna", created_time="01.03.2024 09:00"),
        dict(contact_id="2", contact_owner_name="Anna", created_time="01.03.2024 09:00"),  # same lead as 1
        dict(contact_id="3", created_time="02.03.2024 09:00"))


@pytest.fixture(scope="module")
def deals(spark):
    return cleaning.enrich_deals(cleaning.clean_deals(_table(
        spark, RAW_DEALS,
        dict(deal_id="a", contact_name="1", deal_owner_name="Anna", created_time="01.03.2024 10:00",
             closing_date="03.03.2024", source="Ads", product="Web", initial_amount_paid="300"),
        dict(deal_id="b", contact_name="2", deal_owner_name="Boris", created_time="01.03.2024 12:00",
             source="Ads", product="Web"),
        dict(deal_id="c", contact_name="3", deal_owner_name="Boris", created_time="10.05.2024 00:00",
             closing_date="11.05.2024", source="Mail", product="Data", initial_amount_paid="100"),
        dict(deal_id="d", contact_name="9", deal_owner_name="Boris", source="Mail", product="Data"),
        dict(deal_id="e", deal_owner_name="Anna", source="Ads", product="Data"))))


@pytest.fixture(scope="module")
def calls(spark):
    def call(contact, time, seconds, status="Attended", kind="Outbound"):
        return dict(call_id=time, contact_id=contact, call_owner_name="Anna", call_start_time=time,
                    call_duration_seconds=seconds, call_status=status, call_type=kind)
    return cleaning.clean_calls(_table(
        spark, RAW_CALLS,
        call("1", "01.03.2024 09:59", "10"),  # before the deal
        call("1", "01.03.2024 10:30", "20", "Missed"),
        call("1", "02.03.2024 10:00", "30", kind="Inbound"),
        call("1", "03.03.2024 23:59", "40"),  # on the closing day
        call("1", "04.03.2024 00:00", "50"),  # after it
        call("2", "01.06.2024 12:00", "60"),  # its deal is open
        call("8", "01.06.2024 12:30", "70")))


@pytest.fixture(scope="module")
def spend(spark):
    return cleaning.clean_spend(_table(
        spark, RAW_SPEND, dict(spend_date="05.03.2024", source="Ads", spend="200"),
        dict(spend_date="05.04.2024", source="Mail", spend="50")))


def test_calls_count_from_creation_to_the_end_of_the_closing_day(deals, calls):
    got = {r.deal_id: tuple(r)[3:] for r in lead_links.deal_call_effort(deals, calls).collect()}
    none = (0, 0, 0, None, None)
    assert got == {
        "a": (2, 1, 60, dt.datetime(2024, 3, 1, 10, 30), 30.0),
        "b": (1, 1, 60, dt.datetime(2024, 6, 1, 12), 92 * 24 * 60.0), "c": none, "d": none, "e": none}


def test_history_follows_merged_contacts_and_keeps_the_rest_in_one_row(contacts, deals, calls):
    got = {r.contact_id: tuple(r)[4:] for r in lead_links.contact_history(contacts, calls, deals).collect()}
    assert got == {
        "1": (6, 5, 210, dt.datetime(2024, 3, 1, 9, 59), 2, 1, Decimal(300)),
        "3": (0, 0, 0, None, 1, 1, Decimal(100)),
        None: (1, 1, 70, dt.datetime(2024, 6, 1, 12, 30), 2, 0, Decimal(0))}


def test_handover_keeps_the_owner_of_a_merged_contact(contacts, deals):
    got = {r[:2]: r[2:] for r in _rows(lead_links.lead_handover_matrix(contacts, deals))}
    assert got == {
        ("Anna", "Anna"): (1, 1, 300.0, 100.0, 50.0), ("Anna", "Boris"): (1, 0, 0.0, 0.0, 50.0),
        ("Unknown", "Boris"): (1, 1, 100.0, 100.0, 100.0),
        (None, "Boris"): (1, 0, 0.0, 0.0, 50.0), (None, "Anna"): (1, 0, 0.0, 0.0, 50.0)}


def test_rankings(deals, spend):
    assert _rows(charts.top_managers_by_conversion(deals)) == [
        (1, "Anna", 2, 1, 50.0, 41.665), (2, "Boris", 3, 1, 33.33, 41.665)]
    assert _rows(charts.top_products_by_revenue(deals)) == [(1, "Web", 300.0), (2, "Data", 100.0)]
    assert _rows(charts.top_sources_by_romi(deals, spend)) == [(1, "Mail", 100.0, True), (2, "Ads", 50.0, True)]
    assert _rows(charts.paid_vs_total_by_source(deals)) == [(1, "Ads", 3, 1), (2, "Mail", 2, 1)]


def test_owners(contacts, deals, calls):
    funnel = _rows(reports.sales_funnel_by_owner(cleaning.clean_contacts(contacts), deals))
    assert funnel == [(1, "Anna", 1, 2, 1, 200.0, 50.0), (2, "Boris", 0, 3, 1, None, pytest.approx(100 / 3)),
                      (3, "Unknown", 1, 0, 0, 0.0, None)]
    # The longest call lies above the 99th percentile.
    assert _rows(reports.call_activity_by_owner(calls, floor=20)) == [
        (1, "Anna", 7, 6, 5, 280, pytest.approx(600 / 7))]


def test_months(deals, spend):
    march, april, may = (dt.date(2024, m, 1) for m in (3, 4, 5))
    assert sorted(_rows(timeseries.monthly_romi(deals, spend))) == [
        (march, 300.0, 200.0, 50.0), (april, 0.0, 50.0, -100.0), (may, 100.0, 0.0, None)]
    assert sorted(_rows(timeseries.deal_velocity_by_month(deals))) == [
        (march, 1, pytest.approx(38 / 24), pytest.approx(38 / 24)), (may, 1, 1.0, 1.0)]


def test_orphans(contacts, deals):
    found = audits.deal_contact_orphans(deals, cleaning.clean_contacts(contacts)).collect()
    assert {(r.deal_id, r.reason) for r in found} == {
        ("b", "unknown_contact"), ("d", "unknown_contact"), ("e", "missing_contact")}


def test_seconds_do_not_depend_on_the_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        times = spark.sql("select timestamp_ntz'2024-03-30 12:00:00' a, timestamp_ntz'2024-03-31 12:00:00.5' b")
        assert times.select(seconds_between(times.a, times.b)).first()[0] == 86400.5
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
