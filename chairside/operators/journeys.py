"""How clients go on after a visit: to which services, how soon, and when they are due again.

All jobs start from visits with their primary category, so a client has at most one row for
each day of history and every window over a client is bounded.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chairside import DEFAULT_AS_OF
from chairside.operators.bookings import HOUSE_ACCOUNT, day_of, typed_appointments
from chairside.operators.categories import CATEGORY_ORDER, service_cycles
from chairside.operators.retention import exact_pct
from chairside.operators.visits import client_window


def category_conversion(categories: DataFrame, as_of: date | str = DEFAULT_AS_OF, horizon: int = 365) -> DataFrame:
    """How many new clients of each first category come for each category within ``horizon`` days.

    Only clients count whose first visit is that long ago. A client's first days in all
    categories come from one aggregation, so no visits are joined to each other.
    """
    of_client = Window.partitionBy("client_key")
    days = F.datediff("visit_date", F.min("visit_date").over(of_client))
    since = categories.select(
        "client_key", "visit_date", "primary_category", days.alias("days"),
        F.min_by("primary_category", "visit_date").over(of_client).alias("from_category"),
    )
    within = F.col("days").between(1, horizon)
    earliest = [F.min(F.when(within & (F.col("primary_category") == name), F.col("days"))).alias(name) for name in CATEGORY_ORDER]
    clients = since.groupBy("client_key", "from_category").agg(F.min("visit_date").alias("first_visit"), *earliest)
    reached = F.explode(F.array(*[F.struct(F.lit(name).alias("to_category"), F.col(name).alias("days")) for name in CATEGORY_ORDER]))
    return (
        clients.where(F.col("first_visit") <= F.date_sub(day_of(as_of), horizon))
        .select("from_category", reached.alias("reached"))
        .groupBy("from_category", F.col("reached.to_category").alias("to_category"))
        .agg(F.count("*").alias("clients"), F.count("reached.days").alias("converted"), F.median("reached.days").alias("median_days"))
        .select("from_category", "to_category", "clients", "converted",
                exact_pct(F.col("converted"), F.col("clients")).alias("converted_pct"), "median_days")
    )


def return_time_curves(categories: DataFrame, as_of: date | str = DEFAULT_AS_OF) -> DataFrame:
    """Share of new clients back by each day after their first visit, by first year and first category.

    The product-limit estimate also counts clients who haven't returned yet, for the days
    that they have been seen. Clients are counted by day before any running total, so a
    window has at most one row for each day of history.
    """
    as_of_day = day_of(as_of)
    following, before = F.lead("visit_date").over(client_window()), F.lag("visit_date").over(client_window())
    first = (
        categories.where(F.col("visit_date") <= as_of_day)
        .select("visit_date", "primary_category", following.alias("following"), before.alias("before"))
        .where("before is null")
    )
    segments = F.array(
        F.struct(F.lit("cohort_year").alias("dimension"), F.year("visit_date").cast("string").alias("segment")),
        F.struct(F.lit("category").alias("dimension"), F.col("primary_category").alias("segment")),
    )
    times = (
        first.select(F.explode(segments).alias("of"), "following",
                     F.datediff(F.coalesce("following", as_of_day), "visit_date").cast("long").alias("day"))
        .groupBy("of.dimension", "of.segment", "day")
        .agg(F.count("*").alias("clients"), F.count("following").alias("returned"))
    )
    of_segment = Window.partitionBy("dimension", "segment").orderBy("day")
    at_risk = F.sum("clients").over(of_segment.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    staying = F.product(1 - F.col("returned") / F.col("at_risk")).over(of_segment.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    curves = times.withColumn("at_risk", at_risk).withColumn("pct_returned", 100 * (1 - staying))
    return curves.where(F.col("returned") > 0).select("dimension", "segment", "day", "at_risk", "returned", "pct_returned")


def rebooking_reminders(categorized: DataFrame, appointments: DataFrame, as_of: date | str = DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Clients whose usual return time after their last service ends in the coming days, with nothing booked.

    ``categorized`` has visits with their category and credited stylist. The return times are one row
    for each category.
    """
    today = day_of(as_of)
    cycles = service_cycles(categorized.withColumnRenamed("service_revenue", "revenue"), as_of).select("primary_category", "median_days_to_next")
    latest = F.max_by(F.struct("visit_date", "primary_category", "stylist_key"), "visit_date").alias("last")
    last = (
        categorized.where((F.col("visit_date") < today) & (F.col("client_key") != HOUSE_ACCOUNT))
        .groupBy("client_key").agg(latest)
        .select("client_key", F.col("last.visit_date").alias("last_visit"), "last.primary_category", "last.stylist_key")
    )
    due = F.date_add("last_visit", F.floor(F.col("median_days_to_next") + 0.5).cast("int"))
    booked = typed_appointments(appointments).where(
        (F.col("status") == "Confirmed") & (F.to_date("appointment_ts") >= today) & F.col("client_key").isNotNull()
    ).select("client_key").distinct()
    return (
        last.join(cycles, "primary_category")
        .select("client_key", "last_visit", "primary_category", "stylist_key", due.alias("due_date"))
        .where(F.col("due_date").between(today, F.date_add(today, days - 1)))
        .join(booked, "client_key", "left_anti")
    )
