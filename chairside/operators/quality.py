"""Data-quality checks run before anything is published.

Each check is one row ``(check_name, observed, passed)``. The metrics come from
one global aggregate per table, so a check costs a single scan of its input; a
null observation (such as the sum over no lines) always fails.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chairside.functions import timestamp_ntz

KNOWN_TRANSACTION_TYPES = (
    "Services", "Service Add-on", "Products", "Refund", "Gift Card", "Package", "Membership",
)
KNOWN_CANCELLATION_STATUSES = ("Cancelled", "No Show", "Late Cancel")


@dataclass(frozen=True)
class Bands:
    """Inclusive bands of the build checks; the defaults fit one salon's monthly exports."""

    rows_lo: float = 6000
    rows_hi: float = 20000
    paid_lo: float = 700000
    paid_hi: float = 2000000
    list_lo: float = 1
    list_hi: float = 200


def _metrics(df: DataFrame, **values: Column) -> DataFrame:
    """One row for each value, all from one pass over ``df``."""
    one = df.agg(*[value.cast("double").alias(name) for name, value in values.items()])
    rows = F.array(*[F.struct(F.lit(name).alias("metric"), F.col(name).alias("value")) for name in values])
    return one.select(F.explode(rows).alias("m")).select("m.metric", "m.value")


def quality_gate(
    lines: DataFrame, visits_df: DataFrame, outreach_df: DataFrame, categories: DataFrame, bands: Bands = Bands()
) -> DataFrame:
    """The seven build checks with their observed values and verdicts."""
    metrics = (
        _metrics(lines, lines=F.count(F.lit(1)), null_dates=F.count_if(F.col("checkout_date").isNull()), paid=F.sum("amount_paid"))
        .unionByName(_metrics(visits_df, visits=F.count(F.lit(1)), null_clients=F.count_if(F.col("client_key").isNull())))
        .unionByName(_metrics(outreach_df, outreach=F.count(F.lit(1))))
        .unionByName(_metrics(categories, uncategorized=F.count_if(F.col("primary_category").isNull())))
    )
    names = ["lines", "null_dates", "paid", "visits", "null_clients", "outreach", "uncategorized"]
    wide = metrics.agg(*[F.max(F.when(F.col("metric") == n, F.col("value"))).alias(n) for n in names])
    m = {n: F.col(n) for n in names}
    checks = [
        ("transactions row count sane", m["lines"], m["lines"].between(bands.rows_lo, bands.rows_hi)),
        ("no null dates in transactions", m["null_dates"], m["null_dates"] == 0),
        ("total revenue in expected band", m["paid"], m["paid"].between(bands.paid_lo, bands.paid_hi)),
        ("no null client_id in visits", m["null_clients"], m["null_clients"] == 0),
        ("visits fewer than transaction lines", m["visits"], m["visits"] < m["lines"]),
        ("outreach list non-empty and plausible", m["outreach"], m["outreach"].between(bands.list_lo, bands.list_hi)),
        ("every visit categorized", m["uncategorized"], m["uncategorized"] == 0),
    ]
    rows = F.array(*[
        F.struct(F.lit(name).alias("check_name"), obs.alias("observed"), F.coalesce(ok, F.lit(False)).alias("passed"))
        for name, obs, ok in checks
    ])
    return wide.select(F.explode(rows).alias("c")).select("c.check_name", "c.observed", "c.passed")


def _count_check(df: DataFrame, name: str, value: Column) -> DataFrame:
    return df.agg(value.cast("long").alias("observed")).select(
        F.lit(name).alias("check_name"), "observed", (F.col("observed") == 0).alias("passed")
    )


def extended_checks(
    transaction_rows: DataFrame,
    clean: DataFrame,
    cancellation_rows: DataFrame,
    visits_df: DataFrame,
    customers: DataFrame,
) -> DataFrame:
    """Load checks beyond the build gate; each passes when its count is zero."""
    copies = transaction_rows.groupBy("file", "row_idx").agg(F.count(F.lit(1)).alias("n"))
    repeated = _count_check(copies, "repeated export rows", F.sum(F.col("n") - 1))
    spread = (
        transaction_rows.where(F.col("transaction_id").isNotNull())
        .select("transaction_id", "file").distinct()
        .groupBy("transaction_id").agg(F.count(F.lit(1)).alias("files"))
    )
    in_several = _count_check(spread, "checkouts in several files", F.count_if(F.col("files") > 1))
    tt = F.col("transaction_type")
    unknown_types = _count_check(
        clean, "unknown transaction types", F.count_if(tt.isNull() | ~tt.isin(*KNOWN_TRANSACTION_TYPES))
    )
    st = F.col("status")
    unknown_status = _count_check(
        cancellation_rows, "unknown cancellation statuses", F.count_if(st.isNull() | ~st.isin(*KNOWN_CANCELLATION_STATUSES))
    )
    cd = F.col("checkout_date")
    unreadable = _count_check(
        transaction_rows, "unreadable checkout dates",
        F.count_if(cd.isNotNull() & (cd != "Total") & timestamp_ntz(cd).isNull()),
    )
    visit_keys = visits_df.select("client_key").where(F.col("client_key").isNotNull()).distinct()
    missing = visit_keys.join(
        customers.select("client_key").where(F.col("client_key").isNotNull()).distinct(), "client_key", "left_anti"
    )
    without_customer = _count_check(missing, "visits without customer row", F.count(F.lit(1)))
    out = repeated
    for part in (in_several, unknown_types, unknown_status, unreadable, without_customer):
        out = out.unionByName(part)
    return out
