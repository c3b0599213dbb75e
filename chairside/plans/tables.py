"""The chain of derived tables over one folder of exports.

``ExportTables`` reads each export with its declared schema and builds the
derived frames on demand. Frames are lazy: asking for ``visits`` only adds the
steps that lead to it. Removing copies of delivered rows groups by whole rows, which
stops Spark from leaving out unused columns by itself, so ``sales``, ``services`` and
``visits_with`` take the columns that a report uses and read no others.
"""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from chairside import DEFAULT_AS_OF
from chairside.operators import categories, cleaning, retention, visits
from chairside.sources.exports import read_export


class ExportTables:
    """Raw exports under ``root`` and the cleaned tables derived from them."""

    def __init__(self, spark: SparkSession, root: str, as_of: date | str = DEFAULT_AS_OF):
        self.spark = spark
        self.root = root
        self.as_of = as_of

    def raw(self, table: str, columns: list[str] | None = None) -> DataFrame:
        return read_export(self.spark, self.root, table, columns)

    @cached_property
    def transaction_rows(self) -> DataFrame:
        return self.raw("transaction_rows")

    @cached_property
    def customer_rows(self) -> DataFrame:
        return self.raw("customer_rows")

    @cached_property
    def cancellation_rows(self) -> DataFrame:
        return self.raw("cancellation_rows")

    @cached_property
    def appointment_rows(self) -> DataFrame:
        return self.raw("appointment_rows")

    @cached_property
    def booking_requests(self) -> DataFrame:
        return self.raw("booking_requests")

    @cached_property
    def service_summary(self) -> DataFrame:
        return self.raw("service_summary")

    @cached_property
    def stylist_hours(self) -> DataFrame:
        return self.raw("stylist_hours")

    @cached_property
    def appointment_services(self) -> DataFrame:
        return self.raw("appointment_services")

    @cached_property
    def erasure_requests(self) -> DataFrame:
        return self.raw("erasure_requests")

    @cached_property
    def sheet_rows(self) -> DataFrame:
        return self.raw("sheet_rows")

    @property
    def names(self) -> dict[str, DataFrame]:
        """The tables that people are named in, with only their names and the rows' places."""
        places = ["file", "row_idx"]
        return {
            "transaction_rows": self.raw("transaction_rows", [*places, "customer", "sold_by"]),
            "customer_rows": self.raw("customer_rows", [*places, "name"]),
            "cancellation_rows": self.raw("cancellation_rows", [*places, "customer", "service_provider"]),
        }

    @cached_property
    def clean_transactions(self) -> DataFrame:
        return cleaning.clean_transactions(self.transaction_rows)

    @cached_property
    def sales_lines(self) -> DataFrame:
        return cleaning.dedupe_exports(self.clean_transactions)

    def sales(self, *columns: str) -> DataFrame:
        """These columns of the sales lines."""
        return cleaning.dedupe_exports(self.clean_transactions, columns)

    def services(self, *columns: str) -> DataFrame:
        """These columns of the service lines."""
        used = {"client_key", "transaction_type", "appointment_date", "checkout_date", *columns} - {"visit_ts"}
        return visits.service_lines(self.sales(*sorted(used)), columns)

    @cached_property
    def clean_customers(self) -> DataFrame:
        return cleaning.clean_customers(self.customer_rows)

    @cached_property
    def clean_cancellations(self) -> DataFrame:
        return cleaning.clean_cancellations(self.cancellation_rows)

    @cached_property
    def clean_services(self) -> DataFrame:
        return cleaning.clean_services(self.service_summary)

    @cached_property
    def service_lines(self) -> DataFrame:
        return visits.service_lines(self.sales_lines)

    @cached_property
    def visits(self) -> DataFrame:
        return self.visits_with(*visits.VISIT_SOURCES)

    def visits_with(self, *columns: str) -> DataFrame:
        """Client, date and these columns of the visits."""
        used = dict.fromkeys(source for name in columns for source in visits.VISIT_SOURCES[name])
        return visits.visits(self.services("client_key", "visit_ts", *used), ["client_key", "visit_date", *columns])

    @cached_property
    def client_retention(self) -> DataFrame:
        return retention.client_retention(self.visits_with("stylist_key", "service_revenue"), self.as_of)

    @cached_property
    def outreach(self) -> DataFrame:
        return retention.outreach(self.client_retention)

    @cached_property
    def visit_category(self) -> DataFrame:
        return categories.visit_category(self.services("client_key", "visit_ts", "item", "price"))

    @cached_property
    def categorized_visits(self) -> DataFrame:
        """Visits with all their columns and the primary category."""
        return self.categorized_with(*visits.VISIT_SOURCES)

    def categorized_with(self, *columns: str) -> DataFrame:
        """Client, date, these columns and the primary category of the visits."""
        used = dict.fromkeys(["item", *(source for name in columns for source in visits.VISIT_SOURCES[name])])
        return categories.categorized_visits(self.services("client_key", "visit_ts", *used), ["client_key", "visit_date", *columns])
