"""Booking-side reports from the appointment list, cancellation report, services
summary and staff hours: lead time, rebooking, requests, forecast, utilization,
no-shows and the quarterly stylist scorecard."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chairside import DEFAULT_AS_OF
from chairside.functions import file_location, money, name_key, timestamp_ntz, weekday_name
from chairside.operators.duck import key_sql, ts_sql, weekday_sql
from chairside.operators.retention import exact_pct, exact_ratio
from chairside.operators.visits import client_window

BUSINESS_START = date(2021, 1, 1)
BUSINESS_END = date(2025, 6, 30)

# The name key that walk-in sales and bookings share; it isn't one client.
HOUSE_ACCOUNT = "walk-in client"

# Lead-time buckets in days: (label, lowest day, highest day); None is open-ended.
LEAD_BUCKETS = [
    ("negative", None, -1),
    ("0", 0, 0),
    ("1-2", 1, 2),
    ("3-7", 3, 7),
    ("8-14", 8, 14),
    ("15-30", 15, 30),
    ("31+", 31, None),
]


def day_of(d: date | str) -> Column:
    return F.lit(d).cast("date") if isinstance(d, str) else F.lit(d)


def lower_status(c: str = "status") -> Column:
    return F.lower(F.trim(F.col(c)))


def typed_appointments(rows: DataFrame) -> DataFrame:
    """Appointment-list rows with parsed times and name keys."""
    return rows.select(
        "file", "row_idx",
        timestamp_ntz("appointment_date").alias("appointment_ts"),
        timestamp_ntz("booked_date").alias("booked_ts"),
        name_key("customer").alias("client_key"),
        name_key("service_provider").alias("stylist_key"),
        "requested", "service_name", "duration_min", "status",
    )


def wall_seconds(ts: str) -> Column:
    """Seconds since the start of 1970 on the clock that shows ``ts``, whatever the session's time zone."""
    days = F.datediff(F.to_date(ts), F.lit(date(1970, 1, 1))).cast("long")
    return days * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def lead_bucket() -> Column:
    """Bucket of the days between booking and appointment; null if either is unreadable."""
    lead = F.datediff(F.to_date("appointment_ts"), F.to_date("booked_ts"))
    bucket = F.when(lead.isNull(), None)
    for label, _, highest in LEAD_BUCKETS[:-1]:
        bucket = bucket.when(lead <= highest, label)
    return bucket.otherwise(LEAD_BUCKETS[-1][0])


def lead_time(appointments: DataFrame) -> DataFrame:
    """Counts and shares of appointments by days booked ahead; every status counts."""
    appts = typed_appointments(appointments).select(lead_bucket().alias("bucket")).where("bucket is not null")
    counts = appts.groupBy("bucket").agg(F.count(F.lit(1)).alias("appointments"))
    # Seven buckets at most reach this window.
    total = F.sum("appointments").over(Window.partitionBy(F.lit(0)))
    return counts.select("bucket", "appointments", exact_pct(F.col("appointments"), total).alias("pct"))


def same_week_bookings(appointments: DataFrame) -> DataFrame:
    """Monthly share of appointments booked in the Monday-to-Sunday week they take place in."""
    days = typed_appointments(appointments).select(
        F.to_date("appointment_ts").alias("day"), F.to_date("booked_ts").alias("booked")
    ).where("day is not null and booked is not null")
    return (
        days.groupBy(F.trunc("day", "month").alias("month"))
        .agg(
            F.count("*").alias("appointments"),
            F.count_if(F.trunc("day", "week") == F.trunc("booked", "week")).alias("same_week"),
        )
        .withColumn("same_week_pct", exact_pct(F.col("same_week"), F.col("appointments")))
    )


def rebook_rate(appointments: DataFrame) -> DataFrame:
    """Monthly share of completed appointments on whose day the client booked a later one.

    The later bookings are reduced to distinct (client, booking day) pairs first,
    so the semi-join probes a small, de-duplicated side.
    """
    appts = typed_appointments(appointments)
    completed = appts.where(
        (F.col("status") == "Checked Out") & F.col("appointment_ts").isNotNull() & F.col("client_key").isNotNull()
    ).select("client_key", F.to_date("appointment_ts").alias("day"))
    later = appts.where(
        F.col("client_key").isNotNull()
        & (F.to_date("appointment_ts") > F.to_date("booked_ts"))
    ).select("client_key", F.to_date("booked_ts").alias("day")).distinct()
    flagged = completed.join(later.withColumn("rebooked", F.lit(1)), ["client_key", "day"], "left")
    return (
        flagged.groupBy(F.trunc("day", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("completed"), F.count("rebooked").alias("rebooked"))
        .select("month", "completed", "rebooked", exact_pct(F.col("rebooked"), F.col("completed")).alias("rebook_pct"))
    )


def request_rate(appointments: DataFrame) -> DataFrame:
    """Share of each stylist's appointments in which the client asked for them."""
    appts = typed_appointments(appointments).where(
        F.col("requested").isin("Yes", "No") & F.col("stylist_key").isNotNull()
    )
    return (
        appts.groupBy("stylist_key")
        .agg(F.count(F.lit(1)).alias("appointments"), F.count_if(F.col("requested") == "Yes").alias("requested"))
        .select("stylist_key", "appointments", "requested",
                exact_pct(F.col("requested"), F.col("appointments")).alias("request_pct"))
    )


def demand_forecast(appointments: DataFrame, as_of: date | str = DEFAULT_AS_OF, weeks: int = 6) -> DataFrame:
    """Seasonal-naive weekly bookings per service for the weeks from ``as_of``.

    Each forecast week repeats the count of the same week 52 weeks earlier. Only
    the weeks needed for the forecast are counted.
    """
    w0 = F.date_sub(day_of(as_of), F.weekday(day_of(as_of)))
    bookings = typed_appointments(appointments).where(
        F.col("appointment_ts").isNotNull()
        & ~F.col("status").eqNullSafe("Cancelled")
        & F.col("service_name").isNotNull()
    ).select(
        F.trim("service_name").alias("service_name"),
        F.date_sub(F.to_date("appointment_ts"), F.weekday(F.to_date("appointment_ts"))).alias("week_start"),
    )
    recent = bookings.where(
        (F.col("week_start") >= F.date_sub(w0, 364)) & (F.col("week_start") < w0)
    )
    counts = recent.groupBy("service_name", "week_start").agg(F.count(F.lit(1)).alias("forecast"))
    series = recent.select("service_name").distinct()
    horizon = series.select(
        "service_name",
        F.explode(F.sequence(w0, F.date_add(w0, 7 * (weeks - 1)), F.expr("INTERVAL 7 DAYS"))).alias("week_start"),
    )
    past = counts.select("service_name", F.date_add("week_start", 364).alias("week_start"), "forecast")
    return horizon.join(past, ["service_name", "week_start"], "left").select(
        "service_name", "week_start", F.coalesce("forecast", F.lit(0)).cast("long").alias("forecast")
    )


def _minute_of_day(c: str) -> Column:
    s = F.col(c)
    ok = s.rlike(r"^[0-9]{2}:[0-9]{2}$")
    h, m = F.substring(s, 1, 2).cast("int"), F.substring(s, 4, 2).cast("int")
    return F.when(ok & (h <= 24) & (m < 60), h * 60 + m)


def utilization_heatmap(
    appointments: DataFrame,
    stylist_hours: DataFrame,
    first_day: date | str = BUSINESS_START,
    last_day: date | str = BUSINESS_END,
) -> DataFrame:
    """Booked share of scheduled stylist time by stylist, weekday and hour of day.

    A stylist's weekly pattern (all rows with one effective_from) holds until
    their next effective_from. Working days are counted per pattern and weekday
    from a calendar of the pattern's dates, which is bounded by staff count times
    days; appointments are split into the hour slots they cover.
    """
    d0, d1 = day_of(first_day), day_of(last_day)
    sched = stylist_hours.select(
        name_key("stylist").alias("stylist_key"),
        F.col("weekday"),
        _minute_of_day("start_time").alias("start_min"),
        _minute_of_day("end_time").alias("end_min"),
        F.try_to_date(F.col("effective_from"), "yyyy-MM-dd").alias("eff"),
    ).where(F.col("stylist_key").isNotNull() & F.col("eff").isNotNull()).distinct()
    patterns = sched.select("stylist_key", "eff").distinct()
    pw = Window.partitionBy("stylist_key").orderBy("eff")
    periods = patterns.select(
        "stylist_key", "eff",
        F.greatest("eff", d0).alias("p_from"),
        F.least(F.coalesce(F.date_sub(F.lead("eff").over(pw), 1), d1), d1).alias("p_to"),
    ).where(F.col("p_from") <= F.col("p_to"))
    days = periods.select(
        "stylist_key", "eff", F.explode(F.sequence("p_from", "p_to")).alias("day")
    ).select("stylist_key", "eff", weekday_name("day").alias("weekday"))
    day_counts = days.groupBy("stylist_key", "eff", "weekday").agg(F.count(F.lit(1)).alias("n_days"))
    hours = F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")
    # A row without readable times still ends the pattern before it.
    avail = (
        sched.where("start_min is not null and end_min is not null").join(day_counts, ["stylist_key", "eff", "weekday"])
        .select("stylist_key", "weekday", "start_min", "end_min", "n_days", hours)
        .select(
            "stylist_key", "weekday", "hour",
            (F.greatest(F.least("end_min", F.col("hour") * 60 + 60) - F.greatest("start_min", F.col("hour") * 60), F.lit(0))
             * F.col("n_days")).alias("minutes"),
        )
        .where(F.col("minutes") > 0)
        .groupBy("stylist_key", "weekday", "hour")
        .agg(F.sum("minutes").cast("long").alias("available_min"))
    )
    appts = typed_appointments(appointments).where(
        F.col("appointment_ts").isNotNull() & F.col("duration_min").isNotNull() & (F.col("duration_min") > 0)
        & F.col("stylist_key").isNotNull() & ~F.col("status").eqNullSafe("Cancelled")
    )
    start = wall_seconds("appointment_ts")
    spans = appts.select("stylist_key", start.alias("s"), (start + F.col("duration_min") * 60).alias("e"))
    slots = spans.select(
        "stylist_key", "s", "e",
        F.explode(F.sequence(F.floor(F.col("s") / 3600), F.floor((F.col("e") - 1) / 3600))).alias("slot"),
    )
    slot_day = F.date_add(F.lit(date(1970, 1, 1)), F.floor(F.col("slot") / 24).cast("int"))
    seconds = F.least("e", (F.col("slot") + 1) * 3600) - F.greatest("s", F.col("slot") * 3600)
    booked = (
        slots.where(slot_day.between(d0, d1))
        .select("stylist_key", weekday_name(slot_day).alias("weekday"),
                (F.col("slot") % 24).cast("int").alias("hour"), (seconds / 60.0).alias("minutes"))
        .groupBy("stylist_key", "weekday", "hour")
        .agg(F.round(F.sum("minutes")).cast("long").alias("booked_min"))
    )
    joined = avail.join(booked, ["stylist_key", "weekday", "hour"], "full_outer").select(
        "stylist_key", "weekday", F.col("hour").cast("int").alias("hour"),
        F.coalesce("available_min", F.lit(0)).alias("available_min"),
        F.coalesce("booked_min", F.lit(0)).alias("booked_min"),
    )
    return joined.select(
        "*", exact_pct(F.col("booked_min"), F.when(F.col("available_min") != 0, F.col("available_min"))).alias("utilization_pct")
    )


def no_show_rates(visits_df: DataFrame, cancellations: DataFrame) -> DataFrame:
    """No-show and cancellation rates by weekday over visits plus cancellation rows."""
    v = visits_df.groupBy(weekday_name("visit_date").alias("weekday")).agg(F.count(F.lit(1)).alias("visits"))
    c = cancellations.select(
        timestamp_ntz("appointment_date").alias("ts"), lower_status().alias("st")
    ).where(F.col("ts").isNotNull()).groupBy(weekday_name(F.to_date("ts")).alias("weekday")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("st") == "no show").alias("no_shows"),
        F.count_if(F.col("st") == "late cancel").alias("late_cancels"),
        F.count_if(F.col("st") == "cancelled").alias("cancels"),
    )
    j = v.join(c, "weekday", "full_outer")
    booked = F.coalesce("visits", F.lit(0)) + F.coalesce("rows", F.lit(0))
    return j.select(
        "weekday", booked.alias("booked"),
        F.coalesce("no_shows", F.lit(0)).alias("no_shows"),
        F.coalesce("late_cancels", F.lit(0)).alias("late_cancels"),
        F.coalesce("cancels", F.lit(0)).alias("cancels"),
        exact_pct(F.coalesce("no_shows", F.lit(0)), booked).alias("no_show_pct"),
    )


def no_show_rates_by_segment(appointments: DataFrame, visits_df: DataFrame) -> DataFrame:
    """No-show and cancellation rates by starting hour, lead time and whether the client came before.

    Appointments are counted by client, day and segment before they meet the clients'
    first visits, so the house account brings few rows to the join.
    """
    statuses = {"no_shows": "no show", "late_cancels": "late cancel", "cancels": "cancelled"}
    counted = (
        typed_appointments(appointments)
        .withColumn("status", lower_status())
        .where(F.col("appointment_ts").isNotNull() & F.col("status").isin("checked out", *statuses.values()))
        .groupBy(
            "client_key",
            F.to_date("appointment_ts").alias("day"),
            F.lpad(F.hour("appointment_ts").cast("string"), 2, "0").alias("hour"),
            F.coalesce(lead_bucket(), F.lit("unknown")).alias("lead_time"),
        )
        .agg(F.count("*").alias("booked"), *[F.count_if(F.col("status") == text).alias(name) for name, text in statuses.items()])
    )
    first = visits_df.groupBy("client_key").agg(F.min("visit_date").alias("first_visit"))
    tenure = (
        F.when(F.col("client_key").isNull() | (F.col("client_key") == HOUSE_ACCOUNT), "unknown")
        .when(F.col("first_visit") < F.col("day"), "established")
        .otherwise("first_time")
    )
    segments = F.array(*[
        F.struct(F.lit(name).alias("dimension"), F.col(name).alias("segment")) for name in ("hour", "lead_time", "tenure")
    ])
    rates = (
        counted.join(first, "client_key", "left")
        .withColumn("tenure", tenure)
        .select(F.explode(segments).alias("of"), "booked", *statuses)
        .groupBy("of.dimension", "of.segment")
        .agg(*[F.sum(name).alias(name) for name in ("booked", *statuses)])
    )
    return rates.select(
        "*",
        exact_pct(F.col("no_shows"), F.col("booked")).alias("no_show_pct"),
        exact_pct(F.col("late_cancels") + F.col("cancels"), F.col("booked")).alias("cancel_pct"),
    )


def no_show_loss(cancellations: DataFrame, service_summary: DataFrame) -> DataFrame:
    """No-shows by year and service, valued at the service's mean average sale."""
    unit = service_summary.groupBy(F.trim("service_name").alias("service_name")).agg(
        F.sum(money("average_sale")).alias("unit_sum"), F.count(money("average_sale")).alias("unit_n")
    )
    ns = cancellations.select(
        timestamp_ntz("appointment_date").alias("ts"), lower_status().alias("st"),
        F.trim("service_name").alias("service_name"),
    ).where((F.col("st") == "no show") & F.col("ts").isNotNull())
    counts = ns.groupBy(F.year("ts").alias("yr"), "service_name").agg(F.count(F.lit(1)).alias("no_shows"))
    j = counts.join(unit, "service_name", "left")
    return j.select(
        "yr", "service_name", "no_shows",
        exact_ratio(F.col("unit_sum"), F.col("unit_n"), 2).alias("unit_value"),
        exact_ratio(F.col("unit_sum") * F.col("no_shows"), F.col("unit_n"), 2).alias("est_loss"),
    )


def no_show_loss_by_segment(cancellations: DataFrame, service_summary: DataFrame) -> DataFrame:
    """No-shows and their estimated loss by year, service, stylist, location and weekday.

    Each no-show counts once in every dimension. They are counted by all five at once, valued,
    and only then dealt out to the dimensions, so all have the same totals.
    """
    unit = service_summary.groupBy(F.trim("service_name").alias("service")).agg(F.avg(money("average_sale").cast("double")).alias("unit_value"))
    lost = cancellations.withColumn("ts", timestamp_ntz("appointment_date")).where((lower_status() == "no show") & F.col("ts").isNotNull())
    location = file_location("file")
    dimensions = {
        "year": F.year("ts").cast("string"),
        "service": F.trim("service_name"),
        "stylist": name_key("service_provider"),
        "location": F.when(location != "", location),
        "weekday": weekday_name(F.to_date("ts")),
    }
    counts = lost.groupBy(*[column.alias(name) for name, column in dimensions.items()]).agg(F.count("*").alias("n"))
    segments = F.array(*[F.struct(F.lit(name).alias("dimension"), F.coalesce(name, F.lit("unknown")).alias("segment")) for name in dimensions])
    return (
        counts.join(unit, "service", "left")
        .select(F.explode(segments).alias("of"), "n", "unit_value")
        .groupBy("of.dimension", "of.segment")
        .agg(
            F.sum("n").alias("no_shows"),
            F.coalesce(F.sum(F.when(F.col("unit_value").isNotNull(), F.col("n"))), F.lit(0)).alias("valued"),
            F.sum(F.col("n") * F.col("unit_value")).alias("est_loss"),
        )
    )


def stylist_scorecard(visits_df: DataFrame, cancellations: DataFrame, as_of: date | str = DEFAULT_AS_OF) -> DataFrame:
    """Quarterly credited visits, clients, revenue, tips, no-shows and 90-day return share per stylist.

    The next visit of a client (with any stylist) comes from one window over the
    client's visits, which is bounded by days of history per client.
    """
    nxt = F.lead("visit_date").over(client_window())
    hist = visits_df.select("*", F.datediff(nxt, "visit_date").alias("days_to_next")).where(
        F.col("stylist_key").isNotNull()
    )
    eligible = F.col("visit_date") <= F.date_sub(day_of(as_of), 90)
    v = hist.groupBy("stylist_key", F.trunc("visit_date", "quarter").alias("quarter")).agg(
        F.count(F.lit(1)).alias("visits"),
        F.countDistinct("client_key").alias("clients"),
        F.sum("service_revenue").cast("decimal(18,2)").alias("service_revenue"),
        F.sum("tips").cast("decimal(18,2)").alias("tips"),
        F.count_if(eligible).alias("eligible"),
        F.count_if(eligible & (F.col("days_to_next") <= 90)).alias("returned"),
    )
    ns = cancellations.select(
        name_key("service_provider").alias("stylist_key"),
        timestamp_ntz("appointment_date").alias("ts"), lower_status().alias("st"),
    ).where((F.col("st") == "no show") & F.col("ts").isNotNull() & F.col("stylist_key").isNotNull())
    n = ns.groupBy("stylist_key", F.trunc(F.to_date("ts"), "quarter").alias("quarter")).agg(
        F.count(F.lit(1)).alias("no_shows")
    )
    j = v.join(n, ["stylist_key", "quarter"], "full_outer")
    return j.select(
        "stylist_key", "quarter",
        F.coalesce("visits", F.lit(0)).alias("visits"),
        F.coalesce("clients", F.lit(0)).alias("clients"),
        "service_revenue", "tips",
        F.coalesce("no_shows", F.lit(0)).alias("no_shows"),
        exact_pct(F.col("returned"), F.col("eligible")).alias("pct_return_90"),
    )


# Reference SQL (DuckDB).

_APPTS = f"""
appts AS (
    SELECT file, row_idx, {ts_sql('appointment_date')} AS appointment_ts, {ts_sql('booked_date')} AS booked_ts,
           {key_sql('customer')} AS client_key, {key_sql('service_provider')} AS stylist_key,
           requested, service_name, duration_min, status
    FROM appointment_rows
)
"""

LEAD_TIME_SQL = f"""
WITH {_APPTS},
l AS (
    SELECT date_diff('day', CAST(booked_ts AS DATE), CAST(appointment_ts AS DATE)) AS d FROM appts
    WHERE appointment_ts IS NOT NULL AND booked_ts IS NOT NULL
),
b AS (
    SELECT CASE WHEN d < 0 THEN 'negative' WHEN d = 0 THEN '0' WHEN d <= 2 THEN '1-2' WHEN d <= 7 THEN '3-7'
                WHEN d <= 14 THEN '8-14' WHEN d <= 30 THEN '15-30' ELSE '31+' END AS bucket
    FROM l
)
SELECT bucket, count(*) AS appointments, round(100.0 * count(*) / sum(count(*)) OVER (), 1) AS pct
FROM b GROUP BY 1
"""

REBOOK_RATE_SQL = f"""
WITH {_APPTS},
completed AS (
    SELECT client_key, CAST(appointment_ts AS DATE) AS day FROM appts
    WHERE status = 'Checked Out' AND appointment_ts IS NOT NULL AND client_key IS NOT NULL
),
flags AS (
    SELECT c.day, EXISTS (
        SELECT 1 FROM appts o WHERE o.client_key = c.client_key AND CAST(o.booked_ts AS DATE) = c.day
          AND CAST(o.appointment_ts AS DATE) > c.day) AS rebooked
    FROM completed c
)
SELECT CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS completed,
       count(*) FILTER (WHERE rebooked) AS rebooked,
       round(100.0 * count(*) FILTER (WHERE rebooked) / count(*), 1) AS rebook_pct
FROM flags GROUP BY 1
"""

REQUEST_RATE_SQL = f"""
WITH {_APPTS}
SELECT stylist_key, count(*) AS appointments, count(*) FILTER (WHERE requested = 'Yes') AS requested,
       round(100.0 * count(*) FILTER (WHERE requested = 'Yes') / count(*), 1) AS request_pct
FROM appts WHERE requested IN ('Yes', 'No') AND stylist_key IS NOT NULL GROUP BY 1
"""

DEMAND_FORECAST_SQL = f"""
WITH {_APPTS},
w AS (SELECT CAST(date_trunc('week', DATE '2025-07-01') AS DATE) AS w0),
b AS (
    SELECT trim(service_name) AS service_name, CAST(date_trunc('week', appointment_ts) AS DATE) AS week_start
    FROM appts WHERE appointment_ts IS NOT NULL AND status IS DISTINCT FROM 'Cancelled' AND service_name IS NOT NULL
),
series AS (SELECT DISTINCT service_name FROM b, w WHERE week_start >= w0 - INTERVAL 364 DAY AND week_start < w0),
weeks AS (SELECT CAST(w0 + INTERVAL 7 DAY * k AS DATE) AS week_start FROM w, (SELECT unnest(range(0, 6)) AS k))
SELECT s.service_name, wk.week_start,
       (SELECT count(*) FROM b WHERE b.service_name = s.service_name
         AND b.week_start = CAST(wk.week_start - INTERVAL 364 DAY AS DATE)) AS forecast
FROM series s CROSS JOIN weeks wk
"""


UTILIZATION_HEATMAP_SQL = f"""
WITH sched AS (
    SELECT DISTINCT {key_sql('stylist')} AS stylist_key, weekday,
           CASE WHEN regexp_full_match(start_time, '[0-9]{{2}}:[0-9]{{2}}')
                 AND CAST(substr(start_time, 1, 2) AS INT) <= 24 AND CAST(substr(start_time, 4, 2) AS INT) < 60
                THEN CAST(substr(start_time, 1, 2) AS INT) * 60 + CAST(substr(start_time, 4, 2) AS INT) END AS s,
           CASE WHEN regexp_full_match(end_time, '[0-9]{{2}}:[0-9]{{2}}')
                 AND CAST(substr(end_time, 1, 2) AS INT) <= 24 AND CAST(substr(end_time, 4, 2) AS INT) < 60
                THEN CAST(substr(end_time, 1, 2) AS INT) * 60 + CAST(substr(end_time, 4, 2) AS INT) END AS e,
           CAST(try_strptime(effective_from, '%Y-%m-%d') AS DATE) AS eff
    FROM stylist_hours
),
valid AS (SELECT * FROM sched WHERE stylist_key IS NOT NULL AND eff IS NOT NULL),
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2021-01-01', DATE '2025-07-01', INTERVAL 1 DAY) t(d)),
pattern AS (
    SELECT st.stylist_key, dd.day,
           (SELECT max(eff) FROM valid v WHERE v.stylist_key = st.stylist_key AND v.eff <= dd.day) AS eff
    FROM (SELECT DISTINCT stylist_key FROM valid) st CROSS JOIN days dd
),
work AS (
    SELECT p.stylist_key, p.day, v.s, v.e FROM pattern p
    JOIN valid v ON v.stylist_key = p.stylist_key AND v.eff = p.eff AND v.weekday = {weekday_sql('p.day')} AND v.s IS NOT NULL AND v.e IS NOT NULL
),
hours AS (SELECT unnest(range(0, 24)) AS h),
avail AS (
    SELECT stylist_key, {weekday_sql('day')} AS weekday, h AS hour,
           sum(greatest(least(e, h * 60 + 60) - greatest(s, h * 60), 0)) AS m
    FROM work, hours GROUP BY 1, 2, 3 HAVING sum(greatest(least(e, h * 60 + 60) - greatest(s, h * 60), 0)) > 0
),
appts AS (
    SELECT {key_sql('service_provider')} AS stylist_key, {ts_sql('appointment_date')} AS st,
           {ts_sql('appointment_date')} + duration_min * INTERVAL 1 MINUTE AS en
    FROM appointment_rows
    WHERE status IS DISTINCT FROM 'Cancelled' AND duration_min > 0
      AND {ts_sql('appointment_date')} IS NOT NULL AND {key_sql('service_provider')} IS NOT NULL
),
slots AS (
    SELECT stylist_key, st, en,
           unnest(generate_series(date_trunc('hour', st), date_trunc('hour', en - INTERVAL 1 MICROSECOND), INTERVAL 1 HOUR)) AS slot
    FROM appts
),
booked AS (
    SELECT stylist_key, {weekday_sql('CAST(slot AS DATE)')} AS weekday, hour(slot) AS hour,
           round(sum(epoch(least(en, slot + INTERVAL 1 HOUR)) - epoch(greatest(st, slot))) / 60) AS m
    FROM slots WHERE CAST(slot AS DATE) BETWEEN DATE '2021-01-01' AND DATE '2025-06-30' GROUP BY 1, 2, 3
)
SELECT coalesce(a.stylist_key, b.stylist_key) AS stylist_key, coalesce(a.weekday, b.weekday) AS weekday,
       CAST(coalesce(a.hour, b.hour) AS INTEGER) AS hour, CAST(coalesce(a.m, 0) AS BIGINT) AS available_min,
       CAST(coalesce(b.m, 0) AS BIGINT) AS booked_min,
       round(100.0 * coalesce(b.m, 0) / nullif(coalesce(a.m, 0), 0), 1) AS utilization_pct
FROM avail a FULL OUTER JOIN booked b
  ON a.stylist_key = b.stylist_key AND a.weekday = b.weekday AND a.hour = b.hour
"""
