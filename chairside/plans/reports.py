"""Report jobs: each reads an export folder and returns one result DataFrame.

Every function takes ``(spark, root)`` plus keyword parameters with the
business defaults, reads only the exports it needs and returns a lazy frame;
nothing is collected to the driver.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chairside import DEFAULT_AS_OF
from chairside.operators import (
    appointments, approx, bookings, categories, cleaning, identity, journeys, quality, requests, retention, revenue, visits,
)
from chairside.plans import jobs, refresh
from chairside.plans.tables import ExportTables
from chairside.sources import sheets
from chairside.sources.sinks import scratch_root


def _t(spark: SparkSession, root: str, as_of: date | str = DEFAULT_AS_OF) -> ExportTables:
    return ExportTables(spark, root, as_of)


# Cleaning and typing.

def clean_transactions(spark: SparkSession, root: str) -> DataFrame:
    return _t(spark, root).clean_transactions


def dedupe_exports(spark: SparkSession, root: str) -> DataFrame:
    return _t(spark, root).sales_lines


def clean_customers(spark: SparkSession, root: str) -> DataFrame:
    return _t(spark, root).clean_customers


def clean_cancellations(spark: SparkSession, root: str) -> DataFrame:
    return _t(spark, root).clean_cancellations


def clean_services(spark: SparkSession, root: str) -> DataFrame:
    return _t(spark, root).clean_services


def money_parse(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.money_parse(_t(spark, root).transaction_rows)


def timestamp_parse(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.timestamp_parse(_t(spark, root).transaction_rows)


def name_normalize(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return cleaning.name_normalize(t.transaction_rows, t.customer_rows, t.cancellation_rows)


# Visits and retention.

def service_lines(spark: SparkSession, root: str) -> DataFrame:
    return _t(spark, root).service_lines


def visits_table(spark: SparkSession, root: str) -> DataFrame:
    return _t(spark, root).visits


def visit_gaps(spark: SparkSession, root: str) -> DataFrame:
    return visits.visit_gaps(_t(spark, root).visits)


def client_retention(spark: SparkSession, root: str, as_of: date | str = DEFAULT_AS_OF) -> DataFrame:
    return _t(spark, root, as_of).client_retention


def outreach(spark: SparkSession, root: str, as_of: date | str = DEFAULT_AS_OF) -> DataFrame:
    return _t(spark, root, as_of).outreach


def first_visits(spark: SparkSession, root: str) -> DataFrame:
    return retention.first_visits(_t(spark, root).visits_with())


def return_flag(spark: SparkSession, root: str, horizon: int = 90) -> DataFrame:
    return retention.return_flag(_t(spark, root).visits_with(), horizon)


def cohort_retention_yearly(
    spark: SparkSession, root: str, as_of: date | str = DEFAULT_AS_OF, horizon: int = 90
) -> DataFrame:
    flags = retention.return_flag(_t(spark, root).visits_with(), horizon)
    return retention.cohort_retention(flags, as_of, horizon, "year")


def cohort_retention_quarterly(
    spark: SparkSession, root: str, as_of: date | str = DEFAULT_AS_OF, horizon: int = 90
) -> DataFrame:
    flags = retention.return_flag(_t(spark, root).visits_with(), horizon)
    return retention.cohort_retention(flags, as_of, horizon, "quarter")


def cohort_curves(spark: SparkSession, root: str, as_of: date | str = DEFAULT_AS_OF) -> DataFrame:
    return retention.cohort_curves(_t(spark, root).visits_with(), as_of)


def unconverted_consultations(spark: SparkSession, root: str, threshold: float = 20) -> DataFrame:
    return retention.unconverted_consultations(_t(spark, root).visits, threshold)


def value_at_risk(spark: SparkSession, root: str, as_of: date | str = DEFAULT_AS_OF) -> DataFrame:
    return retention.value_at_risk(_t(spark, root, as_of).outreach)


def visit_frequency_audit(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return retention.visit_frequency_audit(_t(spark, root).visits_with(), k)


def revenue_attrition(spark: SparkSession, root: str, as_of: date | str = DEFAULT_AS_OF) -> DataFrame:
    return retention.revenue_attrition(_t(spark, root).visits, as_of)


def cohort_ltv(spark: SparkSession, root: str) -> DataFrame:
    return retention.cohort_ltv(_t(spark, root).client_retention)


def stylist_retention(
    spark: SparkSession, root: str, as_of: date | str = DEFAULT_AS_OF, horizon: int = 90
) -> DataFrame:
    return retention.stylist_retention(_t(spark, root).visits_with("stylist_key"), as_of, horizon)


def outreach_monthly_backfill(spark: SparkSession, root: str) -> DataFrame:
    return retention.outreach_monthly_backfill(_t(spark, root).visits_with("service_revenue"))


def outreach_reactivation(spark: SparkSession, root: str) -> DataFrame:
    return retention.outreach_reactivation(_t(spark, root).visits_with("service_revenue"))


# Categories and cycles.

def visit_category(spark: SparkSession, root: str) -> DataFrame:
    return _t(spark, root).visit_category


def category_mix_monthly(spark: SparkSession, root: str) -> DataFrame:
    return categories.category_mix_monthly(_t(spark, root).visit_category)


def service_cycles(spark: SparkSession, root: str, as_of: date | str = DEFAULT_AS_OF) -> DataFrame:
    return categories.service_cycles(_t(spark, root).visit_category, as_of)


def service_cycles_report(
    spark: SparkSession, root: str, as_of: date | str = DEFAULT_AS_OF, min_visits: int = 40
) -> DataFrame:
    return categories.service_cycles_report(service_cycles(spark, root, as_of), min_visits)


def approx_gap_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return categories.approx_gap_quantiles(_t(spark, root).visit_category)


def stylist_service_mix(spark: SparkSession, root: str) -> DataFrame:
    return categories.stylist_service_mix(_t(spark, root).categorized_visits)


def category_conversion(spark: SparkSession, root: str, as_of: date | str = DEFAULT_AS_OF) -> DataFrame:
    return journeys.category_conversion(_t(spark, root).visit_category, as_of)


def return_time_curves(spark: SparkSession, root: str, as_of: date | str = DEFAULT_AS_OF) -> DataFrame:
    return journeys.return_time_curves(_t(spark, root).visit_category, as_of)


def rebooking_reminders(spark: SparkSession, root: str, as_of: date | str = DEFAULT_AS_OF) -> DataFrame:
    t = _t(spark, root)
    return journeys.rebooking_reminders(t.categorized_with("stylist_key", "service_revenue"), t.appointment_rows, as_of)


# Revenue.

def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return revenue.monthly_revenue(_t(spark, root).visits)


def yearly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return revenue.yearly_revenue(_t(spark, root).sales("checkout_date", "transaction_type", "amount_paid"))


def addon_attach_rate(spark: SparkSession, root: str) -> DataFrame:
    return revenue.addon_attach_rate(_t(spark, root).services("client_key", "visit_ts", "transaction_type"))


def revenue_concentration(spark: SparkSession, root: str) -> DataFrame:
    seen = _t(spark, root).visits_with("service_revenue")
    return revenue.revenue_concentration(retention.client_rollup(seen, columns=["lifetime_revenue"]))


def growth_decomposition(spark: SparkSession, root: str) -> DataFrame:
    return revenue.growth_decomposition(_t(spark, root).services("visit_ts", "item", "price"))


def seasonality(spark: SparkSession, root: str) -> DataFrame:
    return revenue.seasonality(_t(spark, root).visits_with())


def revenue_per_hour(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return revenue.revenue_per_hour(t.sales("transaction_type", "item", "price"), t.appointment_rows)


def revenue_per_stylist_hour(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return revenue.revenue_per_stylist_hour(t.sales("transaction_type", "stylist_key", "price"), t.appointment_rows)


def summary_reconcile(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return revenue.summary_reconcile(t.sales("file", "checkout_date", "transaction_type", "item", "price"), t.service_summary)


# Bookings, cancellations and staff.

def lead_time(spark: SparkSession, root: str) -> DataFrame:
    return bookings.lead_time(_t(spark, root).appointment_rows)


def rebook_rate(spark: SparkSession, root: str) -> DataFrame:
    return bookings.rebook_rate(_t(spark, root).appointment_rows)


def request_rate(spark: SparkSession, root: str) -> DataFrame:
    return bookings.request_rate(_t(spark, root).appointment_rows)


def demand_forecast(spark: SparkSession, root: str, as_of: date | str = DEFAULT_AS_OF) -> DataFrame:
    return bookings.demand_forecast(_t(spark, root).appointment_rows, as_of)


def utilization_heatmap(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return bookings.utilization_heatmap(t.appointment_rows, t.stylist_hours)


def same_week_bookings(spark: SparkSession, root: str) -> DataFrame:
    return bookings.same_week_bookings(_t(spark, root).appointment_rows)


def redirection_outcomes(spark: SparkSession, root: str, as_of: date | str = DEFAULT_AS_OF) -> DataFrame:
    t = _t(spark, root)
    return requests.redirection_outcomes(t.booking_requests, t.stylist_hours, t.appointment_rows, t.visits, as_of)


def redirection(spark: SparkSession, root: str, as_of: date | str = DEFAULT_AS_OF) -> DataFrame:
    return requests.redirection(redirection_outcomes(spark, root, as_of))


def no_show_rates(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return bookings.no_show_rates(t.visits_with(), t.cancellation_rows)


def no_show_rates_by_segment(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return bookings.no_show_rates_by_segment(t.appointment_rows, t.visits_with())


def no_show_loss(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return bookings.no_show_loss(t.cancellation_rows, t.service_summary)


def no_show_loss_by_segment(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return bookings.no_show_loss_by_segment(t.cancellation_rows, t.service_summary)


def namesake_bookings(spark: SparkSession, root: str) -> DataFrame:
    return appointments.namesake_bookings(_t(spark, root).appointment_rows)


def booked_vs_sold(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return appointments.booked_vs_sold(t.appointment_services, t.sales("transaction_id", "transaction_type", "item", "price"))


def bookings_without_checkout(spark: SparkSession, root: str) -> DataFrame:
    return appointments.bookings_without_checkout(_t(spark, root).appointment_services)


def stylist_scorecard(spark: SparkSession, root: str, as_of: date | str = DEFAULT_AS_OF) -> DataFrame:
    t = _t(spark, root)
    return bookings.stylist_scorecard(t.visits, t.cancellation_rows, as_of)


# Identity.

def pseudonym_map(spark: SparkSession, root: str) -> DataFrame:
    return identity.pseudonym_map(_t(spark, root).names)


def identity_coverage(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return identity.identity_coverage(
        identity.client_keys_seen(t.names), t.sales("client_key"), t.clean_customers
    )


def client_dimension(spark: SparkSession, root: str, as_of: date | str = DEFAULT_AS_OF) -> DataFrame:
    t = _t(spark, root, as_of)
    return identity.client_dimension(t.sales("client_key"), t.clean_customers, t.clean_cancellations, t.client_retention)


def stylist_dimension(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return identity.stylist_dimension(t.sales("stylist_key"), t.clean_cancellations, t.visits)


def customer_file_reconcile(spark: SparkSession, root: str, as_of: date | str = DEFAULT_AS_OF) -> DataFrame:
    t = _t(spark, root, as_of)
    return identity.customer_file_reconcile(t.clean_customers, t.client_retention)


def outreach_dashboard(spark: SparkSession, root: str, as_of: date | str = DEFAULT_AS_OF) -> DataFrame:
    return identity.outreach_dashboard(_t(spark, root, as_of).outreach)


def outreach_owner_list(spark: SparkSession, root: str, as_of: date | str = DEFAULT_AS_OF) -> DataFrame:
    return identity.outreach_owner_list(_t(spark, root, as_of).outreach)


# Quality.

def quality_gate(spark: SparkSession, root: str, as_of: date | str = DEFAULT_AS_OF) -> DataFrame:
    seen, category = jobs.stored_visits(spark, root, "stylist_key", "service_revenue")
    overdue = retention.outreach(retention.client_retention(seen, as_of))
    return quality.quality_gate(_t(spark, root).sales("checkout_date", "amount_paid"), seen, overdue, category)


def extended_checks(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return quality.extended_checks(
        t.transaction_rows, t.clean_transactions, t.cancellation_rows, t.visits, t.clean_customers
    )


# Jobs that write outputs, run into a fresh folder below the session's checkpoint folder.

def ingest_exports(spark: SparkSession, root: str) -> DataFrame:
    out = scratch_root(spark, "ingest_exports")
    return jobs.ingest_exports(spark, root, f"{out}/tables", f"{out}/restricted")


def reidentify(spark: SparkSession, root: str) -> DataFrame:
    out = scratch_root(spark, "reidentify")
    return jobs.named_sales_lines(spark, root, f"{out}/tables", f"{out}/restricted")


def build_marts(spark: SparkSession, root: str, as_of: date | str = DEFAULT_AS_OF) -> DataFrame:
    out = scratch_root(spark, "build_marts")
    return jobs.build_marts(spark, root, out, as_of).checks


def dashboard_export(spark: SparkSession, root: str, as_of: date | str = DEFAULT_AS_OF) -> DataFrame:
    out = scratch_root(spark, "dashboard_export")
    return jobs.dashboard_export(spark, root, f"{out}/dashboard", f"{out}/restricted", as_of)


def findings_report(spark: SparkSession, root: str, as_of: date | str = DEFAULT_AS_OF) -> DataFrame:
    return jobs.findings_report(spark, root, as_of)


def transactions_upsert(spark: SparkSession, root: str) -> DataFrame:
    return jobs.transactions_upsert(spark, root, scratch_root(spark, "transactions_upsert"))


def workbooks_to_visits(spark: SparkSession, root: str) -> DataFrame:
    out = scratch_root(spark, "workbooks_to_visits")
    return refresh.visits_from_workbooks(spark, root, f"{out}/tables", f"{out}/restricted")


def appointment_facts(spark: SparkSession, root: str) -> DataFrame:
    return refresh.appointment_mart(spark, root, scratch_root(spark, "appointment_facts"))


def load_deltas(spark: SparkSession, root: str) -> DataFrame:
    return refresh.record_loads(spark, root, scratch_root(spark, "load_deltas"))


def outreach_snapshot(spark: SparkSession, root: str, as_of: date | str = DEFAULT_AS_OF) -> DataFrame:
    return refresh.outreach_snapshot(spark, root, scratch_root(spark, "outreach_snapshot"), as_of)


def erase_clients(spark: SparkSession, root: str) -> DataFrame:
    """Loads the exports and takes the clients out who asked for it."""
    out = scratch_root(spark, "erase_clients")
    jobs.ingest_exports(spark, root, f"{out}/tables", f"{out}/restricted")
    return refresh.erase_clients(spark, _t(spark, root).erasure_requests, f"{out}/tables", f"{out}/restricted")


# Decoded workbook sheets.

def export_discovery(spark: SparkSession, root: str) -> DataFrame:
    return sheets.export_discovery(_t(spark, root).sheet_rows)


def header_by_keywords(spark: SparkSession, root: str) -> DataFrame:
    return sheets.header_by_keywords(_t(spark, root).sheet_rows)


def header_by_density(spark: SparkSession, root: str) -> DataFrame:
    return sheets.header_by_density(_t(spark, root).sheet_rows)


def header_promote(spark: SparkSession, root: str) -> DataFrame:
    rows = _t(spark, root).sheet_rows
    return sheets.header_promote(rows, sheets.header_rows(rows, sheets.export_discovery(rows)))


def sheet_ingest(spark: SparkSession, root: str) -> DataFrame:
    return jobs.ingest_sheets(spark, root, scratch_root(spark, "sheet_ingest"))


def profile_exports(spark: SparkSession, root: str) -> DataFrame:
    return sheets.profile_exports(_t(spark, root).sheet_rows)


# Approximate counts and name variants.

def approx_client_counts(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_client_counts(_t(spark, root).services("client_key", "stylist_key", "visit_ts"))


def name_variant_clusters(spark: SparkSession, root: str) -> DataFrame:
    keys = identity.client_keys_seen(_t(spark, root).names).withColumnRenamed("name_key", "client_key")
    return approx.name_variant_clusters(keys)


# Scoring models.

def churn_risk_model(spark: SparkSession, root: str) -> DataFrame:
    return refresh.score_clients(spark, root, scratch_root(spark, "churn_risk_model"))


def no_show_risk_model(spark: SparkSession, root: str) -> DataFrame:
    return refresh.score_appointments(spark, root, scratch_root(spark, "no_show_risk_model"))
