"""What clients do when the stylist they ask for is off that day.

The log of requests is joined to the staff's weekly patterns, to the appointment
list and to visits. Requests are made distinct first, and bookings are reduced to one
row per client and day, so that no join meets an unbounded group.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chairside import DEFAULT_AS_OF
from chairside.functions import name_key, timestamp_ntz, weekday_name
from chairside.operators.bookings import HOUSE_ACCOUNT, day_of, lower_status, typed_appointments
from chairside.operators.retention import exact_pct

OUTCOMES = ("other_stylist", "same_stylist", "returned", "lapsed")


def weekly_patterns(stylist_hours: DataFrame) -> DataFrame:
    """Each stylist's weekdays, from ``first_day`` until the day before ``next_day``, null for the latest."""
    patterns = (
        stylist_hours.select(
            name_key("stylist").alias("requested_stylist"),
            F.try_to_date(F.col("effective_from"), "yyyy-MM-dd").alias("first_day"),
            "weekday",
        )
        .where("requested_stylist is not null and first_day is not null")
        .groupBy("requested_stylist", "first_day")
        .agg(F.collect_set("weekday").alias("weekdays"))
    )
    following = Window.partitionBy("requested_stylist").orderBy("first_day")
    return patterns.withColumn("next_day", F.lead("first_day").over(following))


def redirection_outcomes(
    requests: DataFrame,
    stylist_hours: DataFrame,
    appointments: DataFrame,
    visits_df: DataFrame,
    as_of: date | str = DEFAULT_AS_OF,
    horizon_days: int = 90,
) -> DataFrame:
    """One row for each request for a stylist who doesn't work on that weekday.

    The outcome is ``other_stylist`` or ``same_stylist`` if the client has a booking that
    day that isn't cancelled, with the first of them if there are both; else ``returned``
    after a visit within ``horizon_days``, else ``lapsed``. Requests too recent for that
    are left out, as are those of the house account. A stylist without a pattern for
    the day isn't off.
    """
    asked = requests.select(
        name_key("customer").alias("client_key"),
        name_key("requested_stylist").alias("requested_stylist"),
        F.to_date(timestamp_ntz("wanted_date")).alias("wanted_date"),
    ).where(
        (F.col("client_key") != HOUSE_ACCOUNT)
        & F.col("requested_stylist").isNotNull()
        & (F.col("wanted_date") <= F.date_sub(day_of(as_of), horizon_days))
    ).distinct()
    off = asked.join(weekly_patterns(stylist_hours), "requested_stylist").where(
        (F.col("wanted_date") >= F.col("first_day"))
        & (F.col("next_day").isNull() | (F.col("wanted_date") < F.col("next_day")))
        & ~F.array_contains("weekdays", weekday_name("wanted_date"))
    )
    cancelled = F.coalesce(lower_status().isin("cancelled", "late cancel"), F.lit(False))
    booked = (
        typed_appointments(appointments)
        .where((F.col("client_key") != HOUSE_ACCOUNT) & F.col("stylist_key").isNotNull() & ~cancelled)
        .groupBy("client_key", F.to_date("appointment_ts").alias("wanted_date"))
        .agg(F.min("stylist_key").alias("least"), F.max("stylist_key").alias("most"))
    )
    seen = visits_df.where(F.col("client_key") != HOUSE_ACCOUNT).select(F.col("client_key").alias("visitor"), "visit_date")
    within = (F.col("client_key") == F.col("visitor")) & F.col("visit_date").between(
        F.col("wanted_date"), F.date_add("wanted_date", horizon_days)
    )
    keys = ["client_key", "requested_stylist", "wanted_date"]
    came = off.join(seen, within, "left").groupBy(*keys).agg(F.count("visit_date").alias("later_visits"))
    # If neither the least nor the greatest stylist of the day is another one, all are the requested one.
    another = (F.col("least") != F.col("requested_stylist")) | (F.col("most") != F.col("requested_stylist"))
    outcome = (
        F.when(another, "other_stylist")
        .when(F.col("least").isNotNull(), "same_stylist")
        .when(F.col("later_visits") > 0, "returned")
        .otherwise("lapsed")
    )
    return came.join(booked, ["client_key", "wanted_date"], "left").select(*keys, outcome.alias("outcome"))


def redirection(outcomes: DataFrame) -> DataFrame:
    """Requests on a day off by stylist, counted by outcome, with the share of clients who lapsed."""
    counts = outcomes.groupBy("requested_stylist").agg(
        F.count("*").alias("requests"), *[F.count_if(F.col("outcome") == name).alias(name) for name in OUTCOMES]
    )
    return counts.withColumn("lapsed_pct", exact_pct(F.col("lapsed"), F.col("requests")))
