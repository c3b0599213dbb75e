"""Reports over a small folder of made-up exports, against results worked out by hand."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from chairside.operators import journeys
from chairside.plans import reports
from chairside.sources.exports import EXPORT_SCHEMAS
from tests.small_exports import SALES, write_exports


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return write_exports(spark, str(tmp_path_factory.mktemp("exports")))


def plain(value):
    if isinstance(value, Decimal):
        return float(value)
    return str(value) if isinstance(value, (date, datetime)) else value


def rows(frame):
    return sorted((tuple(map(plain, row)) for row in frame.collect()), key=str)


# Ann came on 2023-01-10 (cut, 50), 2023-03-11 (color and gloss, 120) and 2024-03-10 (cut, 60), Bo once on
# 2023-02-01 (consultation, 10), Cy on 2024-01-05 (cut, 40) and 2024-06-03 (keratin, 200).
EXPECTED = {
    reports.first_visits: [("ann lee", "2023-01-10"), ("bo", "2023-02-01"), ("cy", "2024-01-05")],
    reports.cohort_retention_quarterly: [("2023-01-01", 2, 50.0), ("2024-01-01", 1, 0.0)],
    reports.monthly_revenue: [
        ("2023-01-01", 1, 50, 5), ("2023-02-01", 1, 10, 0), ("2023-03-01", 1, 120, 10),
        ("2024-01-01", 1, 40, 4), ("2024-03-01", 1, 60, 0), ("2024-06-01", 1, 200, 0),
    ],
    # With tips: services 55 + 130 + 10 + 30 for no name, and shampoo at 15. The year after 60 + 44 + 200, less a refund of 60.
    reports.yearly_revenue: [(2023, 225, 240), (2024, 304, 244)],
    reports.visit_category: [
        ("ann lee", "2023-01-10", "cut", 50), ("ann lee", "2023-03-11", "color", 120), ("ann lee", "2024-03-10", "cut", 60),
        ("bo", "2023-02-01", "consultation", 10), ("cy", "2024-01-05", "cut", 40), ("cy", "2024-06-03", "keratin", 200),
    ],
    reports.category_mix_monthly: [
        ("2023-01-01", "cut", 1, 50), ("2023-02-01", "consultation", 1, 10), ("2023-03-01", "color", 1, 120),
        ("2024-01-01", "cut", 1, 40), ("2024-03-01", "cut", 1, 60), ("2024-06-01", "keratin", 1, 200),
    ],
    # After cuts: 60 and 150 days, and none.
    reports.service_cycles: [
        ("color", 1, 365.0, 100.0, 120.0), ("consultation", 1, None, 0.0, 10.0), ("cut", 3, 105.0, 66.7, 50.0), ("keratin", 1, None, 0.0, 200.0),
    ],
    reports.visit_frequency_audit: [
        ("ann lee", 3, "2023-01-10", "2024-03-10", 2.6), ("bo", 1, "2023-02-01", "2023-02-01", None), ("cy", 2, "2024-01-05", "2024-06-03", 4.9),
    ],
    reports.identity_coverage: [(5, 3, 2, 1)],
    reports.addon_attach_rate: [
        ("2023-01-01", 1, 0, 0.0), ("2023-02-01", 1, 0, 0.0), ("2023-03-01", 1, 1, 100.0),
        ("2024-01-01", 1, 0, 0.0), ("2024-03-01", 1, 0, 0.0), ("2024-06-01", 1, 0, 0.0),
    ],
    reports.cohort_ltv: [("2023-01-01", 2, 240, 120.0), ("2024-01-01", 1, 240, 240.0)],
    reports.growth_decomposition: [(2024, 120.0, -45.0, 165.0, 0.0)],
    reports.stylist_retention: [("lu", 1, 0.0), ("sam", 2, 50.0)],
    reports.stylist_service_mix: [
        ("lu", "color", 1, 120, 33.33), ("lu", "cut", 1, 40, 11.11), ("lu", "keratin", 1, 200, 55.56),
        ("sam", "consultation", 1, 10, 8.33), ("sam", "cut", 2, 110, 91.67),
    ],
    reports.no_show_rates: [
        ("Fri", 2, 0, 0, 0, 0.0), ("Mon", 1, 0, 0, 0, 0.0), ("Sat", 1, 0, 0, 0, 0.0), ("Sun", 1, 0, 0, 0, 0.0),
        ("Thu", 1, 1, 0, 0, 100.0), ("Tue", 1, 0, 0, 0, 0.0), ("Wed", 2, 1, 0, 0, 50.0),
    ],
    reports.extended_checks: [
        ("checkouts in several files", 1, False), ("repeated export rows", 1, False), ("unknown cancellation statuses", 2, False),
        ("unknown transaction types", 0, True), ("unreadable checkout dates", 0, True), ("visits without customer row", 2, False),
    ],
    reports.client_dimension: [
        ("ann lee", True, "2022-12-01 09:00:00", 3, "2023-01-10", "2024-03-10", 230, 0), ("bo", False, None, 1, "2023-02-01", "2023-02-01", 10, 1),
        ("cy", False, None, 2, "2024-01-05", "2024-06-03", 240, 1), ("di", True, None, 0, None, None, None, 0), ("ed", False, None, 0, None, None, None, 1),
    ],
    reports.stylist_dimension: [("lu", 3, 2, "2023-03-11", "2024-06-03", 360, 4), ("sam", 3, 2, "2023-01-10", "2024-03-10", 120, 6)],
    reports.summary_reconcile: [
        ("L00001", 2023, "Cut", 3, 2, 81, 80, 1), ("L00001", 2023, "Full Color", None, 1, None, 100, None),
        ("L00001", 2023, "New Client Consultation", None, 1, None, 10, None), ("L00001", 2024, "Cut", 2, 2, 100, 100, 0),
        ("L00001", 2024, "Keratin", None, 1, None, 200, None),
    ],
    reports.stylist_scorecard: [
        ("lu", "2023-01-01", 1, 1, 120, 10, 0, 0.0), ("lu", "2024-01-01", 1, 1, 40, 4, 0, 0.0), ("lu", "2024-04-01", 1, 1, 200, 0, 0, 0.0),
        ("sam", "2023-01-01", 2, 2, 60, 5, 1, 50.0), ("sam", "2024-01-01", 1, 1, 60, 0, 0, 0.0),
    ],
    reports.customer_file_reconcile: [("ann lee", "2024-03-12", 4, "2024-03-10", 3, -2), ("di", None, None, None, 0, None)],
    reports.revenue_per_stylist_hour: [("lu", 2.5, 340, 136.0), ("sam", 1.0, 150, 150.0)],
    # Sam works on the only Tuesday before a pattern whose times can't be read.
    reports.utilization_heatmap: [
        ("lu", "Sat", 10, 0, 60, None), ("lu", "Sat", 11, 0, 60, None), ("lu", "Sat", 13, 0, 30, None), ("sam", "Sat", 10, 0, 30, None),
        ("sam", "Tue", 10, 30, 30, 100.0), ("sam", "Tue", 9, 60, 0, 0.0), ("sam", "Wed", 10, 0, 30, None),
    ],
    reports.load_deltas: [
        (2023, "cancellations", 1, None, None, None), (2023, "customers", 0, None, None, None), (2023, "services", 1, None, None, None),
        (2023, "transactions", 7, None, None, None), (2024, "cancellations", 3, 1, 2, 200.0), (2024, "customers", 3, 0, 3, None),
        (2024, "services", 2, 1, 1, 100.0), (2024, "transactions", 10, 7, 3, 42.9),
    ],
    reports.return_time_curves: [
        ("category", "cut", 150, 1, 1, 100.0), ("category", "cut", 60, 2, 1, 50.0), ("cohort_year", "2023", 60, 2, 1, 50.0), ("cohort_year", "2024", 150, 1, 1, 100.0),
    ],
    # A cut is worth 42.5 on average; nobody knows what a perm is worth.
    reports.no_show_loss_by_segment: [
        ("location", "L00001", 2, 1, 42.5), ("service", "Cut", 1, 1, 42.5), ("service", "Perm", 1, 0, None), ("stylist", "sam", 1, 1, 42.5),
        ("stylist", "unknown", 1, 0, None), ("weekday", "Thu", 1, 0, None), ("weekday", "Wed", 1, 1, 42.5), ("year", "2023", 1, 1, 42.5), ("year", "2024", 1, 0, None),
    ],
    reports.clean_customers: [
        ("Customers_L00001_2024-01-01.xlsx", 6, "ann lee", "2022-12-01 09:00:00", "2024-03-12 10:00:00", None, None, None, 4, None, "0/0"),
        ("Customers_L00001_2024-01-01.xlsx", 7, "di", *[None] * 8), ("Customers_L00001_2024-01-01.xlsx", 8, *[None] * 9),
    ],
    reports.clean_services: [
        ("Services_Classes_L00001_2023.xlsx", 6, "Cut", 3, None, 81, None, None, 40), ("Services_Classes_L00001_2024.xlsx", 6, "Cut", 2, None, 100, None, None, 45),
    ],
    reports.no_show_loss: [(2023, "Cut", 1, 42.5, 42.5), (2024, "Perm", 1, None, None)],
    reports.booked_vs_sold: [
        ("TX1", 3, 40, 1, 50, 1, 2, 0), ("TX2", 0, None, 1, 10, 0, 0, 1), ("TX3", 1, 45, 1, 100, 0, 1, 1), ("TX4", 0, None, 1, 30, 0, 0, 1),
        ("TX5", 0, None, 1, 40, 0, 0, 1), ("TX6", 0, None, 1, 60, 0, 0, 1), ("TX8", 0, None, 1, 200, 0, 0, 1), ("TX99", 1, 30, 0, None, 0, 1, 0),
    ],
}


@pytest.mark.parametrize("report", EXPECTED, ids=lambda report: report.__name__)
def test_reports(spark, root, report):
    assert rows(report(spark, root)) == EXPECTED[report]


def test_reports_with_parameters(spark, root):
    assert rows(reports.service_cycles_report(spark, root, min_visits=3)) == [("cut", 3, 105.0, 66.7)]
    # On this day Ann is 316 days away, within 1.5 times her 212.5; Cy is 231 days away, beyond 1.5 times 150.
    assert rows(reports.revenue_attrition(spark, root, date(2025, 1, 20))) == [("active", 1, 60, 23.1), ("churned", 1, 200, 76.9), ("single_visit", 1, None, None)]
    curves = [row for row in rows(reports.cohort_curves(spark, root, date(2024, 2, 20))) if row[0] != "2023-02-01"]
    assert curves == [("2023-01-01", 30, 1, 0.0), ("2023-01-01", 60, 1, 100.0), ("2023-01-01", 90, 1, 100.0), ("2024-01-01", 30, 1, 0.0)]


def test_revenue_concentration_and_seasonality(spark, root):
    shares = {(row.basis, row.n): (row.top_clients, row.revenue_share) for row in reports.revenue_concentration(spark, root).collect()}
    # 240, 230 and 10.
    assert [shares[key] for key in (("clients", 10), ("percent", 33), ("percent", 34), ("percent", 67))] == [(3, 100.0), (1, 50.0), (2, 97.92), (3, 100.0)]
    months = {str(row.month): (row.visits, row.trend) for row in reports.seasonality(spark, root).collect()}
    assert len(months) == 18 and months["2023-07-01"] == (0, 3 / 12) and months["2023-08-01"] == (0, 2.5 / 12) and months["2024-01-01"] == (1, None)


def test_appointments_are_tied_to_one_visit_at_most(spark, root):
    facts = {row.row_idx: row for row in reports.appointment_facts(spark, root).collect()}
    assert [facts[k].sale_match for k in range(1, 7)] == ["matched", "ambiguous", "ambiguous", "none", None, None]
    assert (facts[1].n_services, facts[1].service_revenue, facts[1].lead_days) == (1, 50, 2)
    assert all(facts[k].service_revenue is None and facts[k].n_services is None for k in range(2, 7))


def test_conversion_counts_the_last_day_of_the_year(spark):
    visits = spark.createDataFrame(
        [("a", date(2023, 1, 1), "cut"), ("a", date(2024, 1, 1), "color"), ("a", date(2023, 5, 1), "cut"), ("b", date(2023, 1, 1), "cut"),
         ("b", date(2024, 1, 2), "color"), ("c", date(2024, 7, 1), "cut"), ("d", date(2024, 7, 2), "cut"), ("c", date(2024, 7, 4), "cut")],
        "client_key string, visit_date date, primary_category string",
    )
    found = {row[:2]: row[2:] for row in rows(journeys.category_conversion(visits, date(2025, 7, 1)))}
    assert len(found) == 5 and found["cut", "color"] == (3, 1, 33.3, 365.0) and found["cut", "cut"] == (3, 2, 66.7, 61.5)


def test_return_curves_count_clients_who_may_still_come(spark):
    rows_in = [("a", date(2024, 1, 1)), ("a", date(2024, 1, 11)), ("b", date(2024, 1, 11)), ("c", date(2024, 1, 1)), ("c", date(2024, 1, 31)), ("d", date(2024, 2, 1))]
    visits = spark.createDataFrame(rows_in, "client_key string, visit_date date").withColumn("primary_category", F.lit("cut"))
    found = [row[2:] for row in rows(journeys.return_time_curves(visits, date(2024, 1, 31))) if row[0] == "category"]
    assert found[0][:3] == (10, 3, 1) and found[0][3] == pytest.approx(100 / 3) and found[1] == (30, 1, 1, 100.0)


def test_reminders_fall_due_within_the_week(spark):
    def visit(client, day, category="cut"):
        return client, date.fromisoformat(day), "sam", category, Decimal("10")

    # Cuts are followed by a visit after 10 days, or 11: half a day is rounded up.
    cycle = [visit("old", "2024-01-01"), visit("old", "2024-01-11"), visit("old", "2024-01-22", "color")]
    last = [visit(name, day) for name, day in [("early", "2025-06-19"), ("first", "2025-06-20"), ("last", "2025-06-26"), ("late", "2025-06-27"), ("booked", "2025-06-22"),
                                              ("walk-in client", "2025-06-22"), ("cancelled", "2025-06-22")]]
    later = [visit("first", "2025-07-01"), visit("tinted", "2025-06-22", "color")]
    visits = spark.createDataFrame(cycle + last + later, "client_key string, visit_date date, stylist_key string, primary_category string, service_revenue decimal(18,2)")
    booked = [("a", k, "2025-07-01 09:00:00", None, name, "Sam", None, None, 30, status) for k, (name, status) in enumerate([("Booked", "Confirmed"), ("Cancelled", "Cancelled"), (None, "Confirmed")])]
    found = journeys.rebooking_reminders(visits, spark.createDataFrame(booked, EXPORT_SCHEMAS["appointment_rows"]), date(2025, 7, 1))
    assert rows(found) == [("cancelled", "2025-06-22", "cut", "sam", "2025-07-03"), ("first", "2025-06-20", "cut", "sam", "2025-07-01"), ("last", "2025-06-26", "cut", "sam", "2025-07-07")]


def sheet(name, *lines):
    return [{"file": name, "row_idx": k, "cells": list(line)} for k, line in enumerate(lines)]


def test_sales_lines_are_typed_and_counted_once(spark, root):
    typed = reports.clean_transactions(spark, root)
    assert typed.count() == 12
    line = [row for row in rows(typed) if row[:2] == (SALES.format(2024), 2)]
    assert line == [(SALES.format(2024), 2, "2024-03-12 18:00:00", "TX6", "2024-03-10 10:00:00", "ann lee", "Cut", "Services", "sam", "Online", None, 60, None, 0, None, 60)]
    kept = reports.dedupe_exports(spark, root)
    assert rows(kept.select("row_idx", "price").where("file like '%2023%'")) == [(1, 50), (2, 15), (3, 10), (4, 100), (5, 20), (6, 30)]
    assert rows(reports.transactions_upsert(spark, root)) == rows(kept) and kept.count() == 10


def test_each_money_text_is_parsed_once(spark, root):
    values = {row.raw: row.value for row in reports.money_parse(spark, root).collect()}
    assert values["-60.00"] == -60 and values["10.00"] == 10 and len(values) == len({float(text) for text in values})
