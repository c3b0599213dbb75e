"""A small folder of exports whose results can be worked out by hand. All people and amounts are made up."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from chairside.sources.exports import EXPORT_SCHEMAS

SALES = "TransactionList_L00001_{}.xlsx"


def sale(year, row, checkout, tid, customer, item, kind, stylist, price, tip="0.00", **more):
    paid = f"{float(price) + float(tip):.2f}"
    return {
        "file": SALES.format(year), "row_idx": row, "checkout_date": f"{checkout} 18:00:00", "transaction_id": tid, "customer": customer,
        "item": item, "transaction_type": kind, "sold_by": stylist, "source": "Online", "price": price, "tip": tip, "amt_paid": paid, **more,
    }


ANN_CUT = sale(2023, 1, "2023-01-10", "TX1", "Ann Lee", "Cut", "Services", "Sam", "50.00", "5.00")

ROWS = {
    "transaction_rows": [
        ANN_CUT, ANN_CUT,  # delivered twice
        sale(2023, 2, "2023-01-10", "TX1", "Ann Lee", "Shampoo", "Products", "Sam", "15.00"),
        sale(2023, 3, "2023-02-01", "TX2", "Bo", "New Client Consultation", "Services", "Sam", "10.00"),
        sale(2023, 4, "2023-03-11", "TX3", "ann  lee", "Full Color", "Services", "Lu", "100.00", "10.00"),
        sale(2023, 5, "2023-03-11", "TX3", "Ann Lee", "Gloss", "Service Add-on", "Lu", "20.00"),
        sale(2023, 6, "2023-05-05", "TX4", None, "Cut", "Services", "Sam", "30.00"),
        # A later file holds this checkout at another price.
        sale(2023, 7, "2024-01-05", "TX5", "Cy", "Cut", "Services", "Lu", "99.00"),
        sale(2024, 1, "2024-01-05", "TX5", "Cy", "Cut", "Services", "Lu", "40.00", "4.00"),
        # Paid two days after the appointment.
        sale(2024, 2, "2024-03-12", "TX6", "Ann Lee", "Cut", "Services", "Sam", "60.00", appointment_date="03/10/2024 10:00"),
        sale(2024, 3, "2024-03-12", "TX7", "Ann Lee", "Cut", "Refund", "Sam", "-60.00"),
        sale(2024, 4, "2024-06-03", "TX8", "Cy", "Keratin", "Services", "Lu", "200.00"),
        {"file": SALES.format(2024), "row_idx": 5, "checkout_date": "Total", "price": "250.00"},
    ],
    "customer_rows": [
        {"file": "Customers_L00001_2024-01-01.xlsx", "row_idx": 6, "name": "Ann Lee", "customer_since": "2022-12-01 09:00:00",
         "last_visit": "2024-03-12 10:00:00", "check_ins": 4, "no_shows_cancels": "0/0"},
        {"file": "Customers_L00001_2024-01-01.xlsx", "row_idx": 7, "name": "Di"},
        {"file": "Customers_L00001_2024-01-01.xlsx", "row_idx": 8, "name": " "},
    ],
    "cancellation_rows": [
        {"file": "Cancellations_L00001_2023Q1.xlsx", "row_idx": 6, "customer": "Bo", "service_provider": "Sam",
         "appointment_date": "2023-03-01 10:00:00", "status": "No Show", "service_name": "Cut "},
        {"file": "Cancellations_L00001_2024Q1.xlsx", "row_idx": 6, "customer": "Cy", "service_provider": None,
         "appointment_date": "2024-02-01 10:00:00", "status": "no show", "service_name": "Perm"},
        {"file": "Cancellations_L00001_2024Q1.xlsx", "row_idx": 7, "customer": "Ed", "service_provider": "Sam",
         "appointment_date": "2024-02-02 10:00:00", "status": "Moved", "service_name": "Cut"},
    ],
    "appointment_rows": [
        {"file": "AppointmentList_L00001_2023-01.xlsx", "row_idx": row, "appointment_date": start, "booked_date": booked, "customer": customer,
         "service_provider": stylist, "service_name": service, "duration_min": minutes, "status": status}
        for row, start, booked, customer, stylist, service, minutes, status in [
            (1, "2023-01-10 10:00:00", "2023-01-08 12:00:00", "Ann Lee", "Sam", "Cut", 30, "Checked Out"),
            (2, "2023-03-11 10:00:00", None, "Ann Lee", "Lu", "Full Color", 120, "Checked Out"),
            (3, "2023-03-11 13:00:00", None, "Ann Lee", "Lu", "Gloss", 30, "Checked Out"),
            (4, "2023-04-01 10:00:00", None, "Bo", "Sam", "Cut", 30, "Checked Out"),
            (5, "2023-02-01 10:00:00", None, "Bo", "Sam", "Cut", 30, "No Show"),
            (6, "2025-07-20 10:00:00", "2025-06-20 12:00:00", "Fay", "Lu", "Cut", 30, "Confirmed"),
        ]
    ],
    "service_summary": [
        {"file": "Services_Classes_L00001_2023.xlsx", "row_idx": 6, "service_name": "Cut", "n_appointments": 3, "service_sale": "$81.00", "average_sale": "$40.00"},
        {"file": "Services_Classes_L00001_2024.xlsx", "row_idx": 6, "service_name": "Cut", "n_appointments": 2, "service_sale": "$100.00", "average_sale": "$45.00"},
    ],
    "stylist_hours": [
        {"file": "StaffHours_L00001.xlsx", "row_idx": 1, "stylist": "Sam", "weekday": "Tue", "start_time": "09:00", "end_time": "10:30", "effective_from": "2023-01-10"},
        # From the next week on Sam's times can't be read, which ends the first pattern.
        {"file": "StaffHours_L00001.xlsx", "row_idx": 2, "stylist": "Sam", "weekday": "Tue", "start_time": "?", "end_time": None, "effective_from": "2023-01-17"},
    ],
    "booking_requests": [],
    "erasure_requests": [
        {"file": "ErasureRequests_L00001_2024.xlsx", "row_idx": row, "customer": name} for row, name in enumerate(["ANN LEE", "Ann Lee ", "Nobody", None, "Sam"])
    ],
    "appointment_services": [
        {"file": "AppointmentServices_L00001_2023-01.xlsx", "row_idx": row, "transaction_id": tid, "service_name": service, "duration_min": minutes, "status": status}
        for row, tid, service, minutes, status in [
            (1, "TX1", "Cut ", 30, "Checked Out"), (2, "TX1", "Cut", None, "checked out"), (3, "TX1", None, 10, "Checked Out"),
            (4, "TX3", "Toner", 45, "Checked Out"), (5, "TX99", "Cut", 30, "Checked Out"), (6, None, "Cut", 30, "Checked Out"), (7, "TX1", "Cut", 30, "Cancelled"),
        ]
    ],
}


def write_exports(spark: SparkSession, root: str, changed: dict[str, list[dict]] | None = None) -> str:
    """Writes all export tables below ``root``; ``changed`` replaces the rows of some."""
    for table, rows in (ROWS | (changed or {})).items():
        schema = EXPORT_SCHEMAS[table]
        full = [tuple(row.get(field.name) for field in schema) for row in rows]
        spark.createDataFrame(full, schema).write.parquet(os.path.join(root, f"{table}.parquet"))
    return root
