"""Typed, cleaned export tables and the de-duplicated sales lines.

Names become matching keys here; pseudonyms are applied only at publication
(``operators.identity``), so every analytical job can run on keys alone.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chairside.functions import money, name_key, timestamp_ntz
from chairside.operators.duck import key_sql, ts_sql

SALES_COLUMNS = [
    "file", "row_idx", "checkout_date", "transaction_id", "appointment_date", "client_key",
    "item", "transaction_type", "stylist_key", "source", "qty", "price", "tax", "tip",
    "discount", "amount_paid",
]

MONEY_TEXT_COLUMNS = ["price", "tax", "tip", "disc", "amt_paid"]
DATE_TEXT_COLUMNS = ["checkout_date", "appointment_date"]


def type_transactions(rows: DataFrame) -> DataFrame:
    """Every transaction export row typed: times and money parsed, names made keys."""
    return rows.select(
        "file",
        "row_idx",
        timestamp_ntz("checkout_date").alias("checkout_date"),
        "transaction_id",
        timestamp_ntz("appointment_date").alias("appointment_date"),
        name_key("customer").alias("client_key"),
        "item",
        "transaction_type",
        name_key("sold_by").alias("stylist_key"),
        "source",
        "qty",
        money("price").alias("price"),
        money("tax").alias("tax"),
        money("tip").alias("tip"),
        money("disc").alias("discount"),
        money("amt_paid").alias("amount_paid"),
    )


def clean_transactions(rows: DataFrame) -> DataFrame:
    """Typed sales lines with a readable checkout time; ``Total`` rows fall out here.

    Exact repeats are kept; ``dedupe_exports`` removes them.
    """
    return type_transactions(rows).where(F.col("checkout_date").isNotNull())


def dedupe_exports(clean: DataFrame, columns: Iterable[str] = SALES_COLUMNS) -> DataFrame:
    """``columns`` of the sales lines: each checkout's lines from the latest file that holds it.

    The lines are read once and dealt out once, by checkout. Sorted there, those of the
    latest file come first and re-delivered rows, which are equal in every column, lie side
    by side. Columns that aren't wanted are never read. A line without a transaction id is
    a checkout of its own, so all are kept.
    """
    columns = list(columns)
    checkout = F.coalesce("transaction_id", F.concat_ws("\n", "file", "row_idx")).alias("checkout")
    used = list(dict.fromkeys(["file", "row_idx", *columns]))
    in_checkout = Window.partitionBy("checkout").orderBy(F.desc("file"), *used[1:])
    up_to_line = in_checkout.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Columns are compared one by one, as a struct of them would be shuffled beside them.
    repeated = reduce(and_, [F.col(name).eqNullSafe(F.col(f"before_{name}")) for name in used])
    return (
        clean.select(*used, checkout)
        .select(*used, F.first("file").over(up_to_line).alias("latest"),
                *[F.lag(name).over(in_checkout).alias(f"before_{name}") for name in used])
        .where((F.col("file") == F.col("latest")) & ~repeated)
        .select(*columns)
    )


def clean_customers(rows: DataFrame) -> DataFrame:
    """Customer-list rows, typed, with the name as a key and contact details never read."""
    return rows.select(
        "file",
        "row_idx",
        name_key("name").alias("client_key"),
        timestamp_ntz("customer_since").alias("customer_since"),
        timestamp_ntz("last_visit").alias("last_visit"),
        "gender",
        "online_booking",
        "appts_booked",
        "check_ins",
        money("amount_paid").alias("lifetime_paid"),
        "no_shows_cancels",
    )


def clean_cancellations(rows: DataFrame) -> DataFrame:
    """Cancellation and no-show rows, typed; free-text comments are never read."""
    return rows.select(
        "file",
        "row_idx",
        name_key("customer").alias("client_key"),
        name_key("service_provider").alias("stylist_key"),
        timestamp_ntz("appointment_date").alias("appointment_date"),
        "status",
        timestamp_ntz("status_changed_date").alias("status_changed_date"),
        "service_name",
    )


def clean_services(rows: DataFrame) -> DataFrame:
    """Services-summary rows with the four money columns parsed."""
    return rows.select(
        "file",
        "row_idx",
        "service_name",
        "n_appointments",
        "n_attendees",
        money("service_sale").alias("service_sales"),
        money("addon_sale").alias("addon_sales"),
        money("cost_to_business").alias("cost_to_business"),
        money("average_sale").alias("avg_sale"),
    )


def _distinct_texts(rows: DataFrame, columns: list[str]) -> DataFrame:
    raw = F.explode(F.array(*[F.col(c) for c in columns])).alias("raw")
    return rows.select(raw).where(F.col("raw").isNotNull()).distinct()


def money_parse(transaction_rows: DataFrame) -> DataFrame:
    """Each distinct money text of the transaction export beside its parsed amount."""
    texts = _distinct_texts(transaction_rows, MONEY_TEXT_COLUMNS)
    return texts.select("raw", money("raw").alias("value"))


def timestamp_parse(transaction_rows: DataFrame) -> DataFrame:
    """Each distinct date text of the transaction export beside its parsed time."""
    texts = _distinct_texts(transaction_rows, DATE_TEXT_COLUMNS)
    return texts.select("raw", timestamp_ntz("raw").alias("value"))


def name_normalize(transaction_rows: DataFrame, customer_rows: DataFrame, cancellation_rows: DataFrame) -> DataFrame:
    """Each distinct person-name text of the exports beside its matching key."""
    texts = (
        _distinct_texts(transaction_rows, ["customer", "sold_by"])
        .unionByName(_distinct_texts(customer_rows, ["name"]))
        .unionByName(_distinct_texts(cancellation_rows, ["customer", "service_provider"]))
        .distinct()
    )
    return texts.select("raw", name_key("raw").alias("name_key"))


# Reference SQL (DuckDB) over views named after the export tables.

CLEAN_CANCELLATIONS_SQL = f"""
SELECT file, row_idx, {key_sql('customer')} AS client_key, {key_sql('service_provider')} AS stylist_key,
       {ts_sql('appointment_date')} AS appointment_date, status,
       {ts_sql('status_changed_date')} AS status_changed_date, service_name
FROM cancellation_rows
"""

TIMESTAMP_PARSE_SQL = f"""
SELECT raw, {ts_sql('raw')} AS value FROM (
    SELECT DISTINCT raw FROM (
        SELECT unnest([checkout_date, appointment_date]) AS raw FROM transaction_rows
    ) WHERE raw IS NOT NULL
)
"""

NAME_NORMALIZE_SQL = f"""
SELECT raw, {key_sql('raw')} AS name_key FROM (
    SELECT customer AS raw FROM transaction_rows UNION
    SELECT sold_by FROM transaction_rows UNION
    SELECT name FROM customer_rows UNION
    SELECT customer FROM cancellation_rows UNION
    SELECT service_provider FROM cancellation_rows
) WHERE raw IS NOT NULL
"""
