"""Declared schemas and readers for the raw report exports.

Every export is stored as one Parquet table of sheet rows. ``file`` and
``row_idx`` locate a row in its workbook; the other columns hold the text as
exported. Reading with a declared schema means no inference pass over the data
and a stable schema for every job downstream.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, D = T.StringType(), T.LongType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


EXPORT_SCHEMAS: dict[str, T.StructType] = {
    "transaction_rows": _schema(
        ("file", S), ("row_idx", L), ("checkout_date", S), ("transaction_id", S),
        ("appointment_date", S), ("customer", S), ("item", S), ("transaction_type", S),
        ("sold_by", S), ("source", S), ("qty", D), ("price", S), ("tax", S), ("tip", S),
        ("disc", S), ("amt_paid", S), ("payment_method", S),
    ),
    "customer_rows": _schema(
        ("file", S), ("row_idx", L), ("name", S), ("phone", S), ("email", S),
        ("customer_since", S), ("last_visit", S), ("gender", S), ("online_booking", S),
        ("appts_booked", L), ("check_ins", L), ("amount_paid", S), ("no_shows_cancels", S),
    ),
    "cancellation_rows": _schema(
        ("file", S), ("row_idx", L), ("customer", S), ("service_provider", S),
        ("appointment_date", S), ("status", S), ("status_changed_date", S),
        ("service_name", S), ("comments", S),
    ),
    "appointment_rows": _schema(
        ("file", S), ("row_idx", L), ("appointment_date", S), ("booked_date", S),
        ("customer", S), ("service_provider", S), ("requested", S), ("service_name", S),
        ("duration_min", L), ("status", S),
    ),
    "service_summary": _schema(
        ("file", S), ("row_idx", L), ("service_name", S), ("n_appointments", L),
        ("n_attendees", L), ("service_sale", S), ("addon_sale", S),
        ("cost_to_business", S), ("average_sale", S),
    ),
    "stylist_hours": _schema(
        ("file", S), ("row_idx", L), ("stylist", S), ("weekday", S), ("start_time", S),
        ("end_time", S), ("effective_from", S),
    ),
    "booking_requests": _schema(
        ("file", S), ("row_idx", L), ("asked_date", S), ("wanted_date", S), ("customer", S),
        ("requested_stylist", S), ("service_name", S),
    ),
    "appointment_services": _schema(
        ("file", S), ("row_idx", L), ("appointment_id", S), ("transaction_id", S), ("appointment_date", S),
        ("service_provider", S), ("service_name", S), ("duration_min", L), ("status", S),
    ),
    "erasure_requests": _schema(("file", S), ("row_idx", L), ("received_date", S), ("customer", S)),
    "sheet_rows": _schema(("file", S), ("row_idx", L), ("cells", T.ArrayType(S, True))),
}

# Columns that carry contact details or free text. Readers never select them.
PRIVATE_COLUMNS = {
    "customer_rows": ("phone", "email"),
    "cancellation_rows": ("comments",),
}


def export_path(root: str, table: str) -> str:
    return os.path.join(root, f"{table}.parquet")


def read_export(spark: SparkSession, root: str, table: str, columns: list[str] | None = None) -> DataFrame:
    """Read one export table from ``root`` with its declared schema.

    ``columns`` prunes the scan; private columns are dropped unless asked for by
    name, so contact details and comments never enter a plan by accident.
    """
    schema = EXPORT_SCHEMAS[table]
    df = spark.read.schema(schema).parquet(export_path(root, table))
    if columns is None:
        columns = [f.name for f in schema.fields if f.name not in PRIVATE_COLUMNS.get(table, ())]
    return df.select(*columns)
