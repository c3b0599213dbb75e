"""Batch jobs that write outputs: ingest, build-and-publish, dashboard extracts,
the findings figures and the transaction store upsert.

Every job writes below folders it is given. Tables that later steps read again
are written once and read back, which both shares the work and cuts the lineage
that a lost executor would otherwise have to recompute.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside import DEFAULT_AS_OF
from chairside.operators import categories, cleaning, identity, quality, retention, revenue, visits
from chairside.plans.tables import ExportTables
from chairside.session import checkpoint_root, ensure_checkpoint_dir
from chairside.sources import sheets
from chairside.sources.sinks import new_run_id, publish, read_or_empty, write_csv, write_table

RAW_TRANSACTION_COLUMNS = [
    "checkout_date", "transaction_id", "appointment_date", "client_id", "item", "transaction_type",
    "stylist_id", "source", "qty", "price", "tax", "tip", "discount", "amount_paid",
]
RAW_CUSTOMER_COLUMNS = [
    "client_id", "customer_since", "last_visit", "gender", "online_booking", "appts_booked",
    "check_ins", "lifetime_paid", "no_shows_cancels",
]
RAW_CANCELLATION_COLUMNS = [
    "client_id", "stylist_id", "appointment_date", "status", "status_changed_date", "service_name",
]
RAW_SERVICE_COLUMNS = [
    "service_name", "n_appointments", "n_attendees", "service_sales", "addon_sales",
    "cost_to_business", "avg_sale",
]

CHECK_SCHEMA = "check_name string, observed double, passed boolean"


def write_id_map(id_map: DataFrame, restricted_root: str, run_id: str) -> DataFrame:
    """Store one run's name-to-pseudonym map under the restricted root, apart from all analytics.

    Each run keeps its own map, so the tables of an earlier run still fit theirs if a later
    one fails. Returns the stored map.
    """
    write_table(id_map.select(*identity.ID_MAP_COLUMNS), os.path.join(restricted_root, "id_map", run_id))
    return read_id_map(id_map.sparkSession, restricted_root, run_id)


def read_id_map(spark: SparkSession, restricted_root: str, run_id: str) -> DataFrame:
    """The map that fits the tables of ``run_id``."""
    return spark.read.parquet(os.path.join(restricted_root, "id_map", run_id))


def ingest_exports(spark: SparkSession, root: str, out_root: str, restricted_root: str) -> DataFrame:
    """Load the four export kinds into pseudonymized raw tables and publish them together.

    The run's id map is written first to the restricted root and read back, so the
    raw tables join a stored map. Contact details and comments are never
    selected from the exports. Returns the row and column count of each table.
    """
    t = ExportTables(spark, root)
    run_id = new_run_id()
    id_map = write_id_map(identity.pseudonym_map(t.names), restricted_root, run_id)
    pz = identity.apply_pseudonyms
    tables = {
        "transactions": pz(
            pz(t.sales_lines, "client_key", "client_id", "client", id_map), "stylist_key", "stylist_id", "stylist", id_map
        ).select(*RAW_TRANSACTION_COLUMNS),
        "customers": pz(t.clean_customers, "client_key", "client_id", "client", id_map).select(*RAW_CUSTOMER_COLUMNS),
        "cancellations": pz(
            pz(t.clean_cancellations, "client_key", "client_id", "client", id_map), "stylist_key", "stylist_id", "stylist", id_map
        ).select(*RAW_CANCELLATION_COLUMNS),
        "services": t.clean_services.select(*RAW_SERVICE_COLUMNS),
    }
    manifest = []
    for name, df in tables.items():
        path = os.path.join(out_root, "runs", run_id, name)
        write_table(df, path)
        written = spark.read.parquet(path)
        manifest.append((name, written.count(), len(written.columns)))
    publish(spark, out_root, run_id, list(tables))
    return spark.createDataFrame(manifest, "table_name string, n_rows bigint, n_columns bigint")


def named_sales_lines(spark: SparkSession, root: str, out_root: str, restricted_root: str) -> DataFrame:
    """Store the sales lines under pseudonyms, then put readable names back for the owner.

    Names come only from the stored id map. It and the named lines are written
    below the restricted root, the pseudonymous lines below ``out_root``.
    """
    t = ExportTables(spark, root)
    run_id = new_run_id()
    id_map = write_id_map(identity.pseudonym_map(t.names), restricted_root, run_id)
    lines = t.sales("file", "row_idx", "client_key", "stylist_key")
    for entity in ("client", "stylist"):
        lines = identity.apply_pseudonyms(lines, f"{entity}_key", f"{entity}_id", entity, id_map)
    stored, named = os.path.join(out_root, "runs", run_id, "sales_lines"), os.path.join(restricted_root, "named_lines", run_id)
    write_table(lines, stored)
    lines = spark.read.parquet(stored)
    for entity in ("client", "stylist"):
        lines = identity.with_names(lines, f"{entity}_id", entity, id_map)
    write_table(lines.select("file", "row_idx", "client_id", "client", "stylist_id", "stylist"), named)
    return spark.read.parquet(named)


def save_owner_list(spark: SparkSession, root: str, restricted_root: str, as_of: date | str = DEFAULT_AS_OF) -> str:
    """Keep the owner's list of overdue regulars as of a date; returns the folder with its sorted CSV parts.

    A list names clients, so it goes to the restricted root. Lists of other dates
    and earlier runs stay beside it.
    """
    folder = os.path.join(restricted_root, "owner_lists", str(as_of), new_run_id())
    write_csv(identity.outreach_owner_list(ExportTables(spark, root, as_of).outreach), folder, single=False)
    return folder


@dataclass
class BuildResult:
    run_id: str
    published: bool
    checks: DataFrame


def build_marts(
    spark: SparkSession,
    root: str,
    out_root: str,
    as_of: date | str = DEFAULT_AS_OF,
    bands: quality.Bands = quality.Bands(),
) -> BuildResult:
    """Build the marts into a new run folder, check them, and publish only if every check passes.

    The checks read the written tables, so they test exactly what would be
    published. A failed run stays unpublished and the previous run stays current.
    """
    t = ExportTables(spark, root, as_of)
    run_id = new_run_id()
    marts = {}

    def stored(name: str, mart: DataFrame) -> DataFrame:
        path = os.path.join(out_root, "runs", run_id, name)
        write_table(mart, path)
        marts[name] = spark.read.parquet(path)
        return marts[name]

    sales = stored("sales_lines", t.sales_lines)
    services = stored("service_lines", visits.service_lines(sales))
    seen = stored("visits", visits.visits(services))
    stored("visit_gaps", visits.visit_gaps(seen))
    category = stored("visit_category", categories.visit_category(services))
    clients = stored("client_retention", retention.client_retention(seen, as_of))
    overdue = stored("outreach", retention.outreach(clients))
    checks = quality.quality_gate(sales, seen, overdue, category, bands)
    rows = [tuple(r) for r in checks.collect()]
    ok = all(r[2] for r in rows)
    if ok:
        publish(spark, out_root, run_id, list(marts))
    return BuildResult(run_id, ok, spark.createDataFrame(rows, CHECK_SCHEMA))


def stored_visits(spark: SparkSession, root: str, *columns: str) -> tuple[DataFrame, DataFrame]:
    """The visits (all columns unless some are named) and their categories, worked out once for all that a job makes of them."""
    checkpoint_root(spark)
    seen = ExportTables(spark, root).categorized_with(*(columns or visits.VISIT_SOURCES)).checkpoint()
    return seen, seen.select("client_key", "visit_date", "primary_category", F.col("service_revenue").alias("revenue"))


def dashboard_export(
    spark: SparkSession, root: str, out_root: str, restricted_root: str, as_of: date | str = DEFAULT_AS_OF
) -> DataFrame:
    """Write the five dashboard extracts as headed CSVs; the named outreach list goes to
    the restricted root only. Each run takes new folders, as none is overwritten.
    Returns the data-row count of each extract."""
    seen, category = stored_visits(spark, root)
    extracts = {
        "monthly_revenue": (revenue.monthly_revenue(seen).orderBy("month"), out_root),
        "cohort_retention": (
            retention.cohort_retention(retention.return_flag(seen), as_of, 90, "quarter").orderBy("cohort_quarter"), out_root
        ),
        "service_cycles": (categories.service_cycles(category, as_of).orderBy("primary_category"), out_root),
        "category_mix_monthly": (categories.category_mix_monthly(category).orderBy("month", "primary_category"), out_root),
        "outreach": (identity.outreach_dashboard(retention.outreach(retention.client_retention(seen, as_of))), restricted_root),
    }
    counts = []
    for name, (df, base) in extracts.items():
        path = os.path.join(base, name)
        write_csv(df, path, single=name != "outreach")
        n = spark.read.option("header", True).csv(path).count()
        counts.append((name, n))
    return spark.createDataFrame(counts, "export_name string, n_rows bigint")


def findings_report(spark: SparkSession, root: str, as_of: date | str = DEFAULT_AS_OF) -> DataFrame:
    """The findings memo's five figures as one long table: (section, item, metric, value).

    Each section is named for the report that its figures come from.
    """
    t = ExportTables(spark, root, as_of)

    def long(df: DataFrame, section: str, item_col: str | None, metrics: list[str]) -> DataFrame:
        item = F.col(item_col).cast("string") if item_col else F.lit(None).cast("string")
        stack = F.explode(F.array(*[
            F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics
        ]))
        return df.select(F.lit(section).alias("section"), item.alias("item"), stack.alias("m")).select(
            "section", "item", "m.metric", "m.value"
        )

    seen, category = stored_visits(spark, root)
    flags = retention.return_flag(seen)
    parts = [
        long(revenue.yearly_revenue(t.sales("checkout_date", "transaction_type", "amount_paid")), "yearly_revenue", "yr", ["service_revenue", "total_paid"]),
        long(retention.cohort_retention(flags, as_of, 90, "year"), "cohort_retention_yearly", "cohort_year",
             ["new_clients", "pct_returned_90d"]),
        long(categories.service_cycles_report(categories.service_cycles(category, as_of)),
             "service_cycles_report", "primary_category",
             ["visits", "median_days_to_next", "pct_returned_within_year"]),
        long(retention.unconverted_consultations(seen), "unconverted_consultations", None,
             ["one_visit_clients", "never_bought_service"]),
        long(retention.value_at_risk(retention.outreach(retention.client_retention(seen, as_of))), "value_at_risk", None, ["clients_overdue", "lifetime_value_at_risk"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class TransactionStore:
    """Typed transaction lines as delivered, and the sales lines they add up to.

    Each file's lines lie in a folder of their own below their delivery. ``merged`` lists
    the deliveries that count; a file enters it after its lines are written, so readers see
    a file whole or not at all, also after a merge that was cut off. A file that comes again
    unchanged is skipped; one that changed takes the place of its earlier delivery. Readers
    take each checkout from the latest file that holds it, so the order of merges
    doesn't matter.
    """

    LINES = (
        "file string, row_idx long, checkout_date timestamp_ntz, transaction_id string, appointment_date timestamp_ntz, "
        "client_key string, item string, transaction_type string, stylist_key string, source string, qty double, "
        "price decimal(18,2), tax decimal(18,2), tip decimal(18,2), discount decimal(18,2), amount_paid decimal(18,2), "
        "delivery string"
    )
    MERGED = "file string, delivery string, n_lines long, digest long"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.lines, self.merged = os.path.join(root, "lines"), os.path.join(root, "merged")

    def files(self) -> DataFrame:
        """The delivery that counts for each merged file, with the number and digest of its lines."""
        newest = F.max_by(F.struct("delivery", "n_lines", "digest"), "delivery").alias("newest")
        return read_or_empty(self.spark, self.merged, self.MERGED).groupBy("file").agg(newest).select("file", "newest.*")

    def merge(self, rows: DataFrame) -> str:
        """Add the lines of delivered files, given as rows of the transaction export; each file must be whole.

        Files are compared as delivered, so one that is skipped isn't parsed.
        """
        ensure_checkpoint_dir(self.spark)
        delivery = new_run_id()
        lines = rows.select("file", "row_idx", F.xxhash64(*sorted(rows.columns)).alias("line")).distinct()
        offered = lines.groupBy("file").agg(F.count("*").alias("n_lines"), F.bit_xor("line").alias("digest"))
        changed = offered.join(self.files(), ["file", "n_lines", "digest"], "left_anti").checkpoint()
        # One row for each file. Dealt out by file, the rows would be shuffled as they came.
        new_lines = cleaning.clean_transactions(rows.join(F.broadcast(changed), "file", "left_semi"))
        write_table(new_lines.hint("rebalance", "file"), os.path.join(self.lines, f"delivery={delivery}"), ["file"])
        changed.select("file", F.lit(delivery).alias("delivery"), "n_lines", "digest").write.mode("append").parquet(self.merged)
        return delivery

    def current(self) -> DataFrame:
        """The sales lines after all merges so far."""
        stored = read_or_empty(self.spark, self.lines, self.LINES)
        return cleaning.dedupe_exports(stored.join(F.broadcast(self.files()), ["file", "delivery"], "left_semi").drop("delivery"))


def transactions_upsert(spark: SparkSession, root: str, store_root: str) -> DataFrame:
    """Merge the delivered transaction files into the store and return its sales lines."""
    store = TransactionStore(spark, store_root)
    store.merge(ExportTables(spark, root).transaction_rows)
    return store.current()


def ingest_sheets(spark: SparkSession, root: str, out_root: str) -> DataFrame:
    """Write the four typed raw tables read from decoded sheets; return the per-file report.

    Files whose header cannot be found are reported as ``no_header`` and skipped.
    """
    rows = ExportTables(spark, root).sheet_rows
    headers = sheets.header_rows(rows, sheets.export_discovery(rows))
    run_id = new_run_id()
    written = {}
    for name, table in sheets.sheet_tables(rows, headers).items():
        path = os.path.join(out_root, "runs", run_id, name)
        write_table(table, path)
        written[name] = spark.read.parquet(path)
    publish(spark, out_root, run_id, list(written))
    return sheets.ingest_report(headers, list(written.values()))
