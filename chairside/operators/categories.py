"""Primary service category of each visit and the reports built on it."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chairside import DEFAULT_AS_OF
from chairside.operators.retention import exact_pct, exact_ratio
from chairside.operators.visits import VISIT_COLUMNS, client_window, money_sum, visit_values

# Category rules, in priority order: (category, substrings of the lower-cased item).
CATEGORY_RULES: list[tuple[str, tuple[str, ...]]] = [
    ("keratin", ("keratin", "smoothing")),
    ("color", ("color", "balayage", "highlight", "gloss", "toner", "root")),
    ("cut", ("cut", "trim")),
    ("consultation", ("consult",)),
]
DEFAULT_CATEGORY = "other"
CATEGORY_ORDER = [name for name, _ in CATEGORY_RULES] + [DEFAULT_CATEGORY]


def category_rank(item: Column | str = "item") -> Column:
    """Rank of a line's category in ``CATEGORY_ORDER`` (1 = keratin); a null item is other."""
    text = F.lower(F.col(item) if isinstance(item, str) else item)
    rank = None
    for i, (_, words) in enumerate(CATEGORY_RULES, start=1):
        cond = None
        for w in words:
            hit = text.contains(w)
            cond = hit if cond is None else (cond | hit)
        cond = F.coalesce(cond, F.lit(False))
        rank = F.when(cond, i) if rank is None else rank.when(cond, i)
    return rank.otherwise(len(CATEGORY_RULES) + 1)


def category_name(rank: Column) -> Column:
    names = F.array(*[F.lit(n) for n in CATEGORY_ORDER])
    return F.element_at(names, rank.cast("int"))


def visit_category(lines: DataFrame) -> DataFrame:
    """Each visit's primary category: the earliest-ranked category among its lines."""
    return lines.groupBy("client_key", F.to_date("visit_ts").alias("visit_date")).agg(
        category_name(F.min(category_rank())).alias("primary_category"),
        money_sum("price").alias("revenue"),
    )


def categorized_visits(lines: DataFrame, columns: Iterable[str] = VISIT_COLUMNS) -> DataFrame:
    """``columns`` of the visits with their primary category, from one aggregation of the service lines."""
    columns = list(columns)
    return lines.groupBy("client_key", F.to_date("visit_ts").alias("visit_date")).agg(
        *visit_values(columns), category_name(F.min(category_rank())).alias("primary_category")
    ).select(*columns, "primary_category")


def category_mix_monthly(categories: DataFrame) -> DataFrame:
    """Visits and rounded revenue by month and primary category."""
    return categories.groupBy(
        F.trunc("visit_date", "month").alias("month"), "primary_category"
    ).agg(
        F.count(F.lit(1)).alias("visits"),
        F.round(F.sum("revenue"), 0).cast("decimal(18,0)").alias("revenue"),
    )


def _with_next(categories: DataFrame) -> DataFrame:
    nxt = F.lead("visit_date").over(client_window())
    return categories.select("*", F.datediff(nxt, "visit_date").cast("long").alias("days_to_next"))


def service_cycles(categories: DataFrame, as_of: date | str = DEFAULT_AS_OF) -> DataFrame:
    """Return cycle by primary category: median days to the next visit (of any category),
    share back within a year among visits at least a year old, and mean revenue.

    The exact median keeps a value-to-count map per category, so its buffer is
    bounded by the number of distinct day counts, not by visits.
    """
    as_of_c = F.lit(as_of).cast("date") if isinstance(as_of, str) else F.lit(as_of)
    old = F.col("visit_date") <= F.date_sub(as_of_c, 365)
    agg = _with_next(categories).groupBy("primary_category").agg(
        F.count(F.lit(1)).alias("visits"),
        F.median("days_to_next").alias("median_days_to_next"),
        F.count_if(old).alias("old_visits"),
        F.count_if(old & (F.col("days_to_next") <= 365)).alias("old_returned"),
        F.sum("revenue").alias("revenue_sum"),
        F.count("revenue").alias("revenue_count"),
    )
    return agg.select(
        "primary_category",
        "visits",
        "median_days_to_next",
        exact_pct(F.col("old_returned"), F.col("old_visits")).alias("pct_returned_within_year"),
        exact_ratio(F.col("revenue_sum"), F.col("revenue_count"), 2).alias("avg_revenue"),
    )


def service_cycles_report(cycles: DataFrame, min_visits: int = 40) -> DataFrame:
    """Categories with at least ``min_visits`` visits, busiest first."""
    return (
        cycles.where(F.col("visits") >= min_visits)
        .select("primary_category", "visits", "median_days_to_next", "pct_returned_within_year")
        .orderBy(F.desc("visits"), "primary_category")
    )


def approx_gap_quantiles(categories: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of days to the next visit per category.

    ``percentile_approx`` keeps a mergeable sketch per group; with the default
    accuracy the rank error is about 1/10000 of the count, and every answer is
    one of the observed values.
    """
    gaps = _with_next(categories).where(F.col("days_to_next").isNotNull())
    q = F.percentile_approx("days_to_next", [0.5, 0.9], accuracy)
    return gaps.groupBy("primary_category").agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")
    ).select(
        "primary_category", "n",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
    )


def stylist_service_mix(visits_with_category: DataFrame) -> DataFrame:
    """Each category's share of a stylist's credited revenue."""
    per = (
        visits_with_category.where(F.col("stylist_key").isNotNull())
        .groupBy("stylist_key", "primary_category")
        .agg(
            F.count(F.lit(1)).alias("visits"),
            F.sum(F.coalesce("service_revenue", F.lit(0).cast("decimal(18,2)"))).cast("decimal(18,2)").alias("revenue"),
        )
    )
    # One window group per stylist holds at most one row per category.
    total = F.sum("revenue").over(Window.partitionBy("stylist_key"))
    return per.select("stylist_key", "primary_category", "visits", "revenue",
                      exact_pct(F.col("revenue"), total, 2).alias("share_pct"))
