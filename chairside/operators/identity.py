"""Client and stylist identity: pseudonyms, coverage between sources, dimensions.

Names are kept as normalised keys in every analytical table. Pseudonyms are
assigned in first-seen order across the exports and applied when raw tables are
published; real names return only in the owner's outreach list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chairside.functions import name_key, title_case
from chairside.operators.duck import key_sql
from chairside.operators.ranking import global_rank

ID_MAP_COLUMNS = ["entity", "name_key", "pseudonym"]

# Sources of each entity's names, in first-seen order: (entity, source table, name column).
NAME_SOURCES = [
    ("client", "transaction_rows", "customer"),
    ("client", "customer_rows", "name"),
    ("client", "cancellation_rows", "customer"),
    ("stylist", "transaction_rows", "sold_by"),
    ("stylist", "cancellation_rows", "service_provider"),
]


def name_sightings(tables: dict[str, DataFrame]) -> DataFrame:
    """Every non-null name key with where it was seen: (entity, name_key, source_rank, file, row_idx).

    ``source_rank`` orders the sources of one entity as in ``NAME_SOURCES``; ``tables`` may lack some.
    """
    parts = []
    ranks: dict[str, int] = {}
    for entity, table, column in NAME_SOURCES:
        rank = ranks.get(entity, 0)
        ranks[entity] = rank + 1
        if table not in tables:
            continue
        df = tables[table]
        parts.append(
            df.select(
                F.lit(entity).alias("entity"),
                name_key(column).alias("name_key"),
                F.lit(rank).alias("source_rank"),
                "file",
                "row_idx",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("name_key").isNotNull())


def first_sightings(sightings: DataFrame) -> DataFrame:
    """Each key's earliest sighting; a partial aggregate, so repeats collapse map-side."""
    first = F.min(F.struct("source_rank", "file", "row_idx")).alias("pos")
    return sightings.groupBy("entity", "name_key").agg(first).select(
        "entity", "name_key", "pos.source_rank", "pos.file", "pos.row_idx"
    )


def _number(firsts: DataFrame, start_after: DataFrame | None = None) -> DataFrame:
    """Number each entity's keys from 1 (or after ``start_after``'s last number) by first sighting.

    The numbering is a distributed global rank over (entity, position), minus the
    number of keys of earlier entities, so no single task orders all names.
    """
    order = [F.col("entity"), F.col("source_rank"), F.col("file"), F.col("row_idx")]
    ranked = global_rank(firsts, order, rank_col="rank")
    before = firsts.groupBy("entity").agg(F.count(F.lit(1)).alias("n"))
    # One row per entity, so this window runs over a two-row table.
    offsets = before.select(
        "entity",
        F.coalesce(F.sum("n").over(Window.orderBy("entity").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier"),
    )
    numbered = ranked.join(F.broadcast(offsets), "entity").withColumn("number", F.col("rank") - F.col("earlier"))
    if start_after is not None:
        numbered = numbered.join(F.broadcast(start_after), "entity", "left").withColumn(
            "number", F.col("number") + F.coalesce("last_number", F.lit(0))
        )
    return numbered.select(
        "entity", "name_key", F.format_string("%s_%04d", F.col("entity"), F.col("number")).alias("pseudonym")
    )


def pseudonym_map(tables: dict[str, DataFrame]) -> DataFrame:
    """Client and stylist keys numbered in first-seen order: ``client_0001``, ``stylist_0001``.

    Rows later dropped (an unreadable checkout) still count as sightings.
    """
    return _number(first_sightings(name_sightings(tables)))


def pseudonym_number(pseudonym: Column) -> Column:
    return F.regexp_extract(pseudonym, r"_([0-9]+)$", 1).cast("long")


def extend_id_map(stored: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Add keys first seen in ``tables`` to a stored map, keeping every stored pseudonym.

    New keys continue each entity's numbering after its highest stored number,
    in first-seen order over the new rows.
    """
    last = stored.groupBy("entity").agg(F.max(pseudonym_number(F.col("pseudonym"))).alias("last_number"))
    fresh = first_sightings(name_sightings(tables)).join(stored.select("entity", "name_key"), ["entity", "name_key"], "left_anti")
    return stored.select(*ID_MAP_COLUMNS).unionByName(_number(fresh, last))


def apply_pseudonyms(df: DataFrame, key_col: str, id_col: str, entity: str, id_map: DataFrame) -> DataFrame:
    """Replace a key column by its pseudonym; rows without a key keep a null id."""
    ids = id_map.where(F.col("entity") == entity).select(
        F.col("name_key").alias(key_col), F.col("pseudonym").alias(id_col)
    )
    return df.join(ids, key_col, "left").drop(key_col)


def with_names(df: DataFrame, id_col: str, name_col: str, id_map: DataFrame) -> DataFrame:
    """Add the readable name behind each pseudonym; null for a null id or one that isn't in the map."""
    names = id_map.where(F.col("entity") == name_col).select(
        F.col("pseudonym").alias(id_col), title_case("name_key").alias(name_col)
    )
    return df.join(names, id_col, "left")


def identity_coverage(
    id_map_keys: DataFrame, sales_lines: DataFrame, customers: DataFrame
) -> DataFrame:
    """Mapped clients, customer-file rows, and clients found only in the sales or only in the file.

    All four counts come from one grouping of the keys by source, so the
    customer rows are counted once and no per-source distinct is joined to another.
    """
    tagged = (
        id_map_keys.select(F.col("name_key").alias("client_key"), F.lit(1).alias("in_map"), F.lit(0).alias("in_sales"), F.lit(0).alias("file_rows"))
        .unionByName(sales_lines.where(F.col("client_key").isNotNull()).select("client_key", F.lit(0).alias("in_map"), F.lit(1).alias("in_sales"), F.lit(0).alias("file_rows")))
        .unionByName(customers.select("client_key", F.lit(0).alias("in_map"), F.lit(0).alias("in_sales"), F.lit(1).alias("file_rows")))
    )
    per_key = tagged.groupBy("client_key").agg(
        F.max("in_map").alias("in_map"), F.max("in_sales").alias("in_sales"), F.sum("file_rows").alias("file_rows")
    )
    known = F.col("client_key").isNotNull()
    return per_key.agg(
        F.count_if(known & (F.col("in_map") == 1)).alias("mapped_clients"),
        F.sum("file_rows").cast("long").alias("customer_rows"),
        F.count_if(known & (F.col("in_sales") == 1) & (F.col("file_rows") == 0)).alias("sales_only_clients"),
        F.count_if(known & (F.col("in_sales") == 0) & (F.col("file_rows") > 0)).alias("file_only_clients"),
    )


def client_keys_seen(tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct client keys over every client name source (the ``client`` keys of the id map)."""
    sightings = name_sightings(tables).where(F.col("entity") == "client")
    return sightings.select("name_key").distinct()


def client_dimension(
    sales_lines: DataFrame, customers: DataFrame, cancellations: DataFrame, retention: DataFrame
) -> DataFrame:
    """One row per known client: customer-file presence, visit history, revenue, cancellations."""
    keys = (
        sales_lines.select("client_key")
        .unionByName(customers.select("client_key"))
        .unionByName(cancellations.select("client_key"))
        .where(F.col("client_key").isNotNull())
        .distinct()
    )
    cust = customers.where(F.col("client_key").isNotNull()).groupBy("client_key").agg(
        F.lit(True).alias("in_customer_file"), F.min("customer_since").alias("customer_since")
    )
    canc = cancellations.where(F.col("client_key").isNotNull()).groupBy("client_key").agg(
        F.count(F.lit(1)).alias("n_cancellations")
    )
    ret = retention.select("client_key", "n_visits", "first_visit", "last_visit", "lifetime_revenue")
    j = keys.join(cust, "client_key", "left").join(ret, "client_key", "left").join(canc, "client_key", "left")
    return j.select(
        "client_key",
        F.coalesce("in_customer_file", F.lit(False)).alias("in_customer_file"),
        "customer_since",
        F.coalesce("n_visits", F.lit(0)).cast("long").alias("n_visits"),
        "first_visit", "last_visit", "lifetime_revenue",
        F.coalesce("n_cancellations", F.lit(0)).cast("long").alias("n_cancellations"),
    )


def stylist_dimension(sales_lines: DataFrame, cancellations: DataFrame, visits_df: DataFrame) -> DataFrame:
    """One row per stylist: credited visits and clients, active period, revenue and sales lines."""
    keys = (
        sales_lines.select("stylist_key")
        .unionByName(cancellations.select("stylist_key"))
        .where(F.col("stylist_key").isNotNull())
        .distinct()
    )
    credited = visits_df.where(F.col("stylist_key").isNotNull()).groupBy("stylist_key").agg(
        F.count(F.lit(1)).alias("n_visits"),
        F.countDistinct("client_key").alias("n_clients"),
        F.min("visit_date").alias("first_visit"),
        F.max("visit_date").alias("last_visit"),
        F.sum("service_revenue").cast("decimal(18,2)").alias("credited_revenue"),
    )
    lines = sales_lines.where(F.col("stylist_key").isNotNull()).groupBy("stylist_key").agg(
        F.count(F.lit(1)).alias("n_lines")
    )
    j = keys.join(credited, "stylist_key", "left").join(lines, "stylist_key", "left")
    return j.select(
        "stylist_key",
        F.coalesce("n_visits", F.lit(0)).cast("long").alias("n_visits"),
        F.coalesce("n_clients", F.lit(0)).cast("long").alias("n_clients"),
        "first_visit", "last_visit", "credited_revenue",
        F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"),
    )


def customer_file_reconcile(customers: DataFrame, retention: DataFrame) -> DataFrame:
    """Each customer-file client's recorded last visit and check-ins beside the computed visits."""
    file_side = customers.where(F.col("client_key").isNotNull()).groupBy("client_key").agg(
        F.max(F.to_date("last_visit")).alias("file_last_visit"),
        F.max("check_ins").alias("file_check_ins"),
    )
    ret = retention.select(
        "client_key", F.col("last_visit").alias("computed_last_visit"), F.col("n_visits").alias("computed_visits")
    )
    j = file_side.join(ret, "client_key", "left")
    return j.select(
        "client_key", "file_last_visit", "file_check_ins", "computed_last_visit",
        F.coalesce("computed_visits", F.lit(0)).cast("long").alias("computed_visits"),
        F.datediff("computed_last_visit", "file_last_visit").cast("long").alias("last_visit_diff_days"),
    )


def outreach_dashboard(outreach_df: DataFrame) -> DataFrame:
    """The outreach list with readable, title-cased client and stylist names, highest value first."""
    return outreach_df.select(
        title_case("client_key").alias("client"),
        "n_visits", "last_visit", "days_since_last", "typical_gap_days", "lifetime_revenue",
        title_case("last_stylist").alias("stylist"),
    ).orderBy(F.desc_nulls_last("lifetime_revenue"), "client")


# Labels of the owner's outreach list, in order.
OWNER_LIST_LABELS = [
    ("client", "Client"),
    ("stylist", "Their stylist"),
    ("n_visits", "Total visits"),
    ("last_visit", "Last visit"),
    ("days_since_last", "Days since"),
    ("typical_gap_days", "Usually comes every (days)"),
    ("lifetime_revenue", "Lifetime spend ($)"),
]


def outreach_owner_list(outreach_df: DataFrame) -> DataFrame:
    """The owner's action list: readable names under the labels the owner reads."""
    named = outreach_dashboard(outreach_df)
    return named.select(*[F.col(c).alias(label) for c, label in OWNER_LIST_LABELS])


# Reference SQL (DuckDB).

_SIGHTINGS = f"""
sightings AS (
    SELECT 'client' AS entity, {key_sql('customer')} AS name_key, 0 AS src, file, row_idx FROM transaction_rows
    UNION ALL SELECT 'client', {key_sql('name')}, 1, file, row_idx FROM customer_rows
    UNION ALL SELECT 'client', {key_sql('customer')}, 2, file, row_idx FROM cancellation_rows
    UNION ALL SELECT 'stylist', {key_sql('sold_by')}, 0, file, row_idx FROM transaction_rows
    UNION ALL SELECT 'stylist', {key_sql('service_provider')}, 1, file, row_idx FROM cancellation_rows
),
firsts AS (
    SELECT entity, name_key, min((src, file, row_idx)) AS pos FROM sightings
    WHERE name_key IS NOT NULL GROUP BY 1, 2
),
id_map AS (
    SELECT entity, name_key,
           printf('%s_%04d', entity, row_number() OVER (PARTITION BY entity ORDER BY pos)) AS pseudonym
    FROM firsts
)
"""

PSEUDONYM_MAP_SQL = f"WITH {_SIGHTINGS} SELECT * FROM id_map"
