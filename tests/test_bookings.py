"""Booking reports and sheet ingest on small inputs with results worked out by hand.

All names, times and cells below are made up for the tests.
"""

from datetime import date

import pytest

from chairside.operators import bookings, requests
from chairside.plans import jobs
from chairside.sources.exports import EXPORT_SCHEMAS
from chairside.sources.sinks import read_current


def appointment(client, stylist, start, status="Checked Out", booked=None):
    return ("A_L00001.xlsx", 1, start, booked, client, stylist, "No", "Cut", 60, status)


@pytest.fixture(scope="module")
def client_visits(spark):
    rows = [("cy", date(2024, 3, 1)), ("di", date(2024, 1, 2)), ("di", date(2023, 12, 31)), ("walk-in client", date(2024, 1, 5))]
    return spark.createDataFrame(rows, "client_key string, visit_date date")


def test_what_clients_do_when_their_stylist_is_off(spark, client_visits):
    def asked(client, day, stylist="Sam"):
        return ("B_L00001.xlsx", 1, None, day and f"{day} 10:00:00", client, stylist, "Cut")

    # 2024-01-02 is a Tuesday. Sam works on Mondays, and from February 2024 on Tuesdays only.
    off = "2024-01-02"
    log = spark.createDataFrame(
        [
            asked("Ann", off), asked(" ANN ", off), asked("Bo", off), asked("Cy", off), asked("Di", "2024-01-03"), asked("Ed", off),
            asked("Ed", "2024-01-01"), asked("Ed", "2024-02-06"), asked("Ed", "2024-02-05"), asked("Ed", "2020-01-02"),
            asked("Ed", "2025-06-03"), asked("Ed", off, "Lu"), asked(None, off), asked("Ed", None), asked("Ed", off, None),
            asked("Walk-In Client", off),
        ],
        EXPORT_SCHEMAS["booking_requests"],
    )
    hours = spark.createDataFrame(
        [
            ("H_L00001.xlsx", 1, "Sam", "Mon", "09:00", "17:00", "2021-01-01"),
            ("H_L00001.xlsx", 2, "Sam", "Tue", None, None, "2024-02-01"),
            ("H_L00001.xlsx", 3, "Sam", "Tue", "09:00", "17:00", None),
        ],
        EXPORT_SCHEMAS["stylist_hours"],
    )
    booked = spark.createDataFrame(
        [
            appointment("Ann", "Sam", f"{off} 10:00:00"), appointment("Ann", "Lu", f"{off} 12:00:00"),
            appointment("Bo", "Sam", f"{off} 10:00:00", None), appointment("Cy", "Lu", f"{off} 10:00:00", "Late Cancel "),
            appointment("Ed", None, f"{off} 10:00:00"),
        ],
        EXPORT_SCHEMAS["appointment_rows"],
    )
    found = requests.redirection_outcomes(log, hours, booked, client_visits)
    assert {(r.client_key, str(r.wanted_date)): r.outcome for r in found.collect()} == {
        ("ann", off): "other_stylist", ("bo", off): "same_stylist", ("cy", off): "returned", ("ed", off): "lapsed",
        ("di", "2024-01-03"): "lapsed", ("ed", "2024-02-05"): "lapsed",
    }
    assert [tuple(r) for r in requests.redirection(found).collect()] == [("sam", 6, 1, 1, 1, 3, 50.0)]


def test_no_show_rates_by_segment(spark, client_visits):
    rows = [
        appointment("Di", "Sam", "2024-01-02 09:30:00", "No Show", "2024-01-02 08:00:00"),
        appointment("Cy", "Sam", "2024-03-01 09:00:00", "checked out", "2024-02-20 08:00:00"),
        appointment("Walk-in Client", "Sam", "2024-03-01 17:00:00", "Late Cancel"),
        appointment(None, "Sam", "2024-03-01 17:00:00", "Cancelled"),
        appointment("Di", "Sam", "2024-03-01 17:00:00", "Booked"), appointment("Di", "Sam", "soon", "No Show"),
    ]
    found = bookings.no_show_rates_by_segment(spark.createDataFrame(rows, EXPORT_SCHEMAS["appointment_rows"]), client_visits)
    assert {tuple(r) for r in found.collect()} == {
        ("hour", "09", 2, 1, 0, 0, 50.0, 0.0), ("hour", "17", 2, 0, 1, 1, 0.0, 100.0),
        ("lead_time", "0", 1, 1, 0, 0, 100.0, 0.0), ("lead_time", "8-14", 1, 0, 0, 0, 0.0, 0.0),
        ("lead_time", "unknown", 2, 0, 1, 1, 0.0, 100.0), ("tenure", "established", 1, 1, 0, 0, 100.0, 0.0),
        ("tenure", "first_time", 1, 0, 0, 0, 0.0, 0.0), ("tenure", "unknown", 2, 0, 1, 1, 0.0, 100.0),
    }


def test_same_week_spans_years_and_starts_on_monday(spark):
    rows = [
        appointment("Ann", "Sam", "2025-01-03 10:00:00", booked="2024-12-30 10:00:00"),
        appointment("Ann", "Sam", "2025-01-06 10:00:00", booked="2025-01-05 10:00:00"),
        appointment("Ann", "Sam", "2025-01-07 10:00:00"),
    ]
    found = bookings.same_week_bookings(spark.createDataFrame(rows, EXPORT_SCHEMAS["appointment_rows"])).collect()
    assert [tuple(r) for r in found] == [(date(2025, 1, 1), 2, 1, 50.0)]


def test_sheets_with_padded_or_missing_titles_and_blank_rows(spark, tmp_path):
    sales, undated, clients = "TransactionList_L00001.xlsx", "TransactionList_L00002.xlsx", "Customers_L00001.xlsx"
    rows = [
        (sales, 2, ["Checkout Date ", " Transaction ID", "Customer", "Qty"]),
        (sales, 3, ["2024-01-05 10:00:00", "T1", "Ann", " 2 "]), (sales, 4, ["Total"]), (sales, 5, [" ", None]),
        (undated, 0, ["Transaction ID", "Customer", "Qty"]), (undated, 1, ["T2", "Bo", "1"]),
        ("TransactionList_L00003.xlsx", 0, ["nothing here"]),
        (clients, 5, ["Name\t", "Gender"]), (clients, 6, ["Ann", None]), (clients, 7, [" ", None]), (clients, 8, ["Bo"]),
    ]
    spark.createDataFrame(rows, EXPORT_SCHEMAS["sheet_rows"]).write.parquet(str(tmp_path / "sheet_rows.parquet"))
    out = str(tmp_path / "out")
    report = {r.file: (r.header_idx, r.n_rows, r.status) for r in jobs.ingest_sheets(spark, str(tmp_path), out).collect()}
    assert report == {
        sales: (2, 1, "ok"), undated: (0, 0, "ok"), "TransactionList_L00003.xlsx": (None, 0, "no_header"), clients: (5, 2, "ok"),
    }
    assert [(r.transaction_id, r.client_key, r.qty) for r in read_current(spark, out, "transactions").collect()] == [("T1", "ann", 2.0)]
    assert {r.client_key for r in read_current(spark, out, "customers").collect()} == {"ann", "bo"}
