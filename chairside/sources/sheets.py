"""Decoded workbook sheets: finding exports, locating headers, promoting them and
profiling structure.

A sheet arrives as rows ``(file, row_idx, cells)`` with banner rows above the
header. Header detection only looks at a sheet's top rows, so it filters before
any shuffle; header rows then join the body rows on ``file``, and AQE chooses
between broadcasting the small header table and splitting a hot file.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chairside.functions import timestamp_ntz
from chairside.operators import cleaning
from chairside.operators.duck import ts_sql

# Report kinds by whole, case-sensitive file-name pattern.
REPORT_PATTERNS = [
    ("transactions", r"^TransactionList.*\.xlsx$"),
    ("customers", r"^Customers_.*\.xlsx$"),
    ("cancellations", r"^Cancellation.*\.xlsx$"),
    ("services", r"^Services_Classes.*\.xlsx$"),
]
LOCK_PREFIX = "~$"

HEADER_KEYWORDS = ("checkout", "transaction", "customer", "service", "qty")
FIXED_HEADER_ROW = 5

# Export column titles mapped to the raw table columns of each report kind.
TITLE_COLUMNS = {
    "transactions": {
        "Checkout Date": "checkout_date", "Transaction ID": "transaction_id",
        "Appointment Date": "appointment_date", "Customer": "customer",
        "Service/Product/GC/Package/Membership/Class": "item", "Transaction Type": "transaction_type",
        "Sold By": "sold_by", "Source": "source", "Qty": "qty", "Price": "price", "Tax": "tax",
        "Tip": "tip", "Disc": "disc", "Amt Paid": "amt_paid",
    },
    "customers": {
        "Name": "name", "Customer Since": "customer_since", "Last Visit": "last_visit",
        "Gender": "gender", "Online Booking": "online_booking", "App. Booked": "appts_booked",
        "Check-Ins": "check_ins", "Amount Paid": "amount_paid", "No Shows/Cancel": "no_shows_cancels",
    },
    "cancellations": {
        "Customer": "customer", "Service Provider": "service_provider",
        "Appointment Date": "appointment_date", "Status": "status",
        "Status Changed Date": "status_changed_date", "Service Name": "service_name",
    },
    "services": {
        "Services/Classes": "service_name", "No of Appointments/Classes": "n_appointments",
        "No of Attendees": "n_attendees", "Service Sale": "service_sale",
        "Service Add-on Sale": "addon_sale", "Cost To Business": "cost_to_business",
        "Average Sale": "average_sale",
    },
}
NUMERIC_COLUMNS = {"qty": "double", "appts_booked": "long", "check_ins": "long",
                   "n_appointments": "long", "n_attendees": "long"}

_PLAIN_NUMBER = r"^-?[0-9]+(\.[0-9]+)?$"


def _trimmed(c: Column) -> Column:
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def _is_blank(c: Column) -> Column:
    return c.isNull() | (_trimmed(c) == "")


def export_discovery(sheet_rows: DataFrame) -> DataFrame:
    """Every export file by report kind; lock files and unrelated workbooks are left out."""
    files = sheet_rows.select("file").distinct().where(~F.col("file").startswith(LOCK_PREFIX))
    kind = None
    for name, pattern in REPORT_PATTERNS:
        hit = F.col("file").rlike(pattern)
        kind = F.when(hit, name) if kind is None else kind.when(hit, name)
    return files.select("file", kind.alias("report_kind")).where(F.col("report_kind").isNotNull())


def header_by_keywords(
    sheet_rows: DataFrame, keywords: tuple[str, ...] = HEADER_KEYWORDS, max_rows: int = 40, min_hits: int = 3
) -> DataFrame:
    """First of each sheet's top ``max_rows`` rows with at least ``min_hits`` keyword cells.

    A cell counts once however many keywords it holds; null cells never count.
    Files without such a row get a null index.
    """
    kw = F.array(*[F.lit(k) for k in keywords])
    hits = F.size(F.filter(
        "cells",
        lambda c: c.isNotNull() & F.exists(kw, lambda k: F.lower(c).contains(k)),
    ))
    top = F.col("row_idx") < max_rows
    return sheet_rows.groupBy("file").agg(
        F.min(F.when(top & (hits >= min_hits), F.col("row_idx"))).alias("header_idx")
    )


def header_by_density(sheet_rows: DataFrame, max_rows: int = 15, max_blank: float = 0.2) -> DataFrame:
    """First of each sheet's top ``max_rows`` rows with at most ``max_blank`` of its width blank.

    The width is the longest row of the file; a cell past the end of a shorter
    row is blank. The width is a partial aggregate, and only the top rows are
    joined to it.
    """
    width = sheet_rows.groupBy("file").agg(F.max(F.size("cells")).alias("w"))
    top = sheet_rows.where(F.col("row_idx") < max_rows).select(
        "file", "row_idx", F.size(F.filter("cells", lambda c: ~_is_blank(c))).alias("filled")
    )
    rows = width.join(top, "file", "left")
    blanks = F.col("w") - F.col("filled")
    ok = (F.col("filled") >= 1) & (blanks <= F.lit(max_blank) * F.col("w"))
    return rows.groupBy("file").agg(F.min(F.when(ok, F.col("row_idx"))).alias("header_idx"))


def header_rows(sheet_rows: DataFrame, discovered: DataFrame) -> DataFrame:
    """Each discovered file's header index: keyword search for transaction lists, row 5 otherwise."""
    kw = header_by_keywords(sheet_rows)
    return discovered.join(kw, "file", "left").select(
        "file", "report_kind",
        F.when(F.col("report_kind") == "transactions", F.col("header_idx"))
        .otherwise(F.lit(FIXED_HEADER_ROW).cast("long")).alias("header_idx"),
    )


def _titles(sheet_rows: DataFrame, headers: DataFrame) -> DataFrame:
    h = headers.where(F.col("header_idx").isNotNull())
    return h.join(
        sheet_rows.select("file", F.col("row_idx").alias("header_idx"), F.col("cells").alias("titles")),
        ["file", "header_idx"],
        "left",
    )


def header_promote(sheet_rows: DataFrame, headers: DataFrame) -> DataFrame:
    """Every cell below a header under its trimmed column title: (file, row_idx, column_name, value).

    Blank and ``Total`` rows below the header are kept; rows above it are not.
    Positions with a blank title are skipped, and a short row gives null values.
    """
    titles = _titles(sheet_rows, headers).select("file", "header_idx", "titles")
    body = sheet_rows.join(titles, "file").where(F.col("row_idx") > F.col("header_idx"))
    cells = body.select("file", "row_idx", "cells", F.posexplode("titles").alias("pos", "title"))
    return cells.where(~_is_blank(F.col("title"))).select(
        "file", "row_idx",
        _trimmed(F.col("title")).alias("column_name"),
        F.try_element_at("cells", F.col("pos") + 1).alias("value"),
    )


def raw_rows(sheet_rows: DataFrame, headers: DataFrame, kind: str) -> DataFrame:
    """Rows below the headers of one report kind, cells under the raw column that their title names.

    Titles are trimmed; of two equal ones the first counts, and a missing one gives
    nulls. Rows with only blank cells are left out.
    """
    titles = F.transform("titles", _trimmed)
    places = {
        column: F.nullif(F.array_position(titles, title), F.lit(0)).cast("int").alias(f"{column}_at")
        for title, column in TITLE_COLUMNS[kind].items()
    }
    files = _titles(sheet_rows, headers.where(F.col("report_kind") == kind)).select("file", "header_idx", *places.values())
    filled = F.exists("cells", lambda c: ~_is_blank(c))
    body = sheet_rows.join(files, "file").where((F.col("row_idx") > F.col("header_idx")) & filled)
    cells = {column: F.try_element_at("cells", F.col(f"{column}_at")) for column in places}
    typed = {column: _trimmed(cells[column]).try_cast(kind) for column, kind in NUMERIC_COLUMNS.items() if column in cells}
    return body.select("file", "row_idx", *[cell.alias(column) for column, cell in (cells | typed).items()])


def sheet_tables(sheet_rows: DataFrame, headers: DataFrame) -> dict[str, DataFrame]:
    """The four typed raw tables read from the sheets; files without a header give no rows."""
    transactions = raw_rows(sheet_rows, headers, "transactions").withColumn("payment_method", F.lit(None).cast("string"))
    return {
        "transactions": cleaning.clean_transactions(transactions),
        "customers": cleaning.clean_customers(raw_rows(sheet_rows, headers, "customers")),
        "cancellations": cleaning.clean_cancellations(raw_rows(sheet_rows, headers, "cancellations")),
        "services": cleaning.clean_services(raw_rows(sheet_rows, headers, "services")),
    }


def ingest_report(headers: DataFrame, written: list[DataFrame]) -> DataFrame:
    """One row per export file: its header index, its rows in the ``written`` tables, and
    ``no_header`` for a transaction list whose header was not found."""
    files = reduce(DataFrame.unionByName, [table.select("file") for table in written])
    report = headers.join(files.groupBy("file").agg(F.count("*").alias("n_rows")), "file", "left")
    return report.select(
        "file", "report_kind", "header_idx",
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        F.when(F.col("header_idx").isNull(), "no_header").otherwise("ok").alias("status"),
    )


def profile_exports(sheet_rows: DataFrame) -> DataFrame:
    """Structure of every sheet without its values: header offset, row count, and per
    column the inferred type and fill rate."""
    rows = sheet_rows.where(~F.col("file").startswith(LOCK_PREFIX))
    headers = header_by_density(rows)
    titled = headers.where(F.col("header_idx").isNotNull()).join(
        rows.select("file", F.col("row_idx").alias("header_idx"), F.col("cells").alias("titles")),
        ["file", "header_idx"],
    )
    n_rows = rows.join(titled.select("file", "header_idx"), "file").where(
        F.col("row_idx") > F.col("header_idx")
    ).groupBy("file").agg(F.count(F.lit(1)).alias("n_rows"))
    positions = titled.select("file", "header_idx", F.posexplode("titles").alias("pos", "title"))
    body = rows.join(titled.select("file", "header_idx", F.size("titles").alias("width")), "file").where(
        F.col("row_idx") > F.col("header_idx")
    ).select("file", F.posexplode(F.slice("cells", 1, F.col("width"))).alias("pos", "value"))
    value = _trimmed(F.col("value"))
    filled = ~_is_blank(F.col("value"))
    stats = body.where(filled).groupBy("file", "pos").agg(
        F.count(F.lit(1)).alias("filled"),
        F.count_if(value.rlike(_PLAIN_NUMBER)).alias("numbers"),
        F.count_if(timestamp_ntz(F.col("value")).isNotNull()).alias("times"),
    )
    per_col = positions.join(stats, ["file", "pos"], "left").join(n_rows, "file", "left")
    f = F.coalesce("filled", F.lit(0))
    dtype = (
        F.when(f == 0, "empty")
        .when(F.col("numbers") == f, "number")
        .when(F.col("times") == f, "datetime")
        .otherwise("text")
    )
    n = F.coalesce("n_rows", F.lit(0))
    pct = F.round(F.try_divide(f.cast("decimal(20,2)") * 100, n.cast("decimal(20,2)")), 0).cast("double")
    profiled = per_col.select(
        "file", "header_idx", n.cast("long").alias("n_rows"), F.col("pos").cast("long").alias("column_pos"),
        F.when(~_is_blank(F.col("title")), F.col("title")).alias("column_name"),
        dtype.alias("dtype"), pct.alias("pct_filled"),
    )
    missing = headers.where(F.col("header_idx").isNull()).select(
        "file", F.lit(None).cast("long").alias("header_idx"), F.lit(None).cast("long").alias("n_rows"),
        F.lit(None).cast("long").alias("column_pos"), F.lit(None).cast("string").alias("column_name"),
        F.lit(None).cast("string").alias("dtype"), F.lit(None).cast("double").alias("pct_filled"),
    )
    return profiled.unionByName(missing)


# Reference SQL (DuckDB) over a view named sheet_rows.

def _blank_sql(c: str) -> str:
    return f"({c} IS NULL OR regexp_replace({c}, '^\\s+|\\s+$', '', 'g') = '')"


_DISCOVERY = """
disc AS (
    SELECT file, kind AS report_kind FROM (
        SELECT DISTINCT file,
               CASE WHEN regexp_full_match(file, 'TransactionList.*\\.xlsx') THEN 'transactions'
                    WHEN regexp_full_match(file, 'Customers_.*\\.xlsx') THEN 'customers'
                    WHEN regexp_full_match(file, 'Cancellation.*\\.xlsx') THEN 'cancellations'
                    WHEN regexp_full_match(file, 'Services_Classes.*\\.xlsx') THEN 'services' END AS kind
        FROM sheet_rows WHERE NOT starts_with(file, '~$')
    ) WHERE kind IS NOT NULL
)
"""

_KEYWORDS = """
kw AS (
    SELECT file, min(CASE WHEN row_idx < 40 AND len(list_filter(cells, lambda c: c IS NOT NULL AND (
               contains(lower(c), 'checkout') OR contains(lower(c), 'transaction') OR contains(lower(c), 'customer')
               OR contains(lower(c), 'service') OR contains(lower(c), 'qty')))) >= 3 THEN row_idx END) AS header_idx
    FROM sheet_rows GROUP BY 1
)
"""

_HEADERS = f"""
{_DISCOVERY}, {_KEYWORDS},
h AS (
    SELECT d.file, d.report_kind,
           CASE WHEN d.report_kind = 'transactions' THEN kw.header_idx ELSE 5 END AS header_idx
    FROM disc d LEFT JOIN kw USING (file)
),
t AS (
    SELECT h.file, h.report_kind, h.header_idx, s.cells AS titles
    FROM h JOIN sheet_rows s ON s.file = h.file AND s.row_idx = h.header_idx
)
"""

EXPORT_DISCOVERY_SQL = f"WITH {_DISCOVERY} SELECT file, report_kind FROM disc"

HEADER_BY_KEYWORDS_SQL = f"WITH {_KEYWORDS} SELECT file, header_idx FROM kw"

_DENSITY = f"""
w AS (SELECT file, max(len(cells)) AS w FROM src GROUP BY 1),
r AS (
    SELECT s.file, s.row_idx, len(list_filter(s.cells, lambda c: NOT {_blank_sql('c')})) AS filled
    FROM src s WHERE s.row_idx < 15
),
dens AS (
    SELECT w.file, min(CASE WHEN r.filled >= 1 AND (w.w - r.filled) <= 0.2 * w.w THEN r.row_idx END) AS header_idx
    FROM w LEFT JOIN r USING (file) GROUP BY 1
)
"""

HEADER_BY_DENSITY_SQL = f"WITH src AS (SELECT * FROM sheet_rows), {_DENSITY} SELECT file, header_idx FROM dens"

HEADER_PROMOTE_SQL = f"""
WITH {_HEADERS},
pos AS (SELECT file, header_idx, titles, unnest(range(1, len(titles) + 1)) AS p FROM t)
SELECT s.file, s.row_idx, regexp_replace(pos.titles[pos.p], '^\\s+|\\s+$', '', 'g') AS column_name,
       s.cells[pos.p] AS value
FROM pos JOIN sheet_rows s ON s.file = pos.file AND s.row_idx > pos.header_idx
WHERE NOT {_blank_sql('pos.titles[pos.p]')}
"""

SHEET_INGEST_SQL = f"""
WITH {_HEADERS},
body AS (
    SELECT h.file, h.report_kind, s.cells, t.titles
    FROM h JOIN sheet_rows s ON s.file = h.file AND s.row_idx > h.header_idx
    LEFT JOIN t ON t.file = h.file
),
n AS (
    SELECT file, count(*) FILTER (WHERE CASE WHEN report_kind = 'transactions'
               THEN {ts_sql("cells[list_position(titles, 'Checkout Date')]")} IS NOT NULL
               ELSE len(list_filter(cells, lambda c: NOT {_blank_sql('c')})) > 0 END) AS n_rows
    FROM body GROUP BY 1
)
SELECT h.file, h.report_kind, h.header_idx, coalesce(n.n_rows, 0) AS n_rows,
       CASE WHEN h.header_idx IS NULL THEN 'no_header' ELSE 'ok' END AS status
FROM h LEFT JOIN n USING (file)
"""

PROFILE_EXPORTS_SQL = f"""
WITH src AS (SELECT * FROM sheet_rows WHERE NOT starts_with(file, '~$')), {_DENSITY},
t AS (
    SELECT d.file, d.header_idx, s.cells AS titles
    FROM dens d JOIN src s ON s.file = d.file AND s.row_idx = d.header_idx
),
n AS (SELECT t.file, count(*) AS n_rows FROM t JOIN src s ON s.file = t.file AND s.row_idx > t.header_idx GROUP BY 1),
pos AS (SELECT file, header_idx, titles, unnest(range(0, len(titles))) AS p FROM t),
cells AS (
    SELECT pos.file, pos.p, s.cells[pos.p + 1] AS v
    FROM pos JOIN src s ON s.file = pos.file AND s.row_idx > pos.header_idx
),
st AS (
    SELECT file, p, count(*) FILTER (WHERE NOT {_blank_sql('v')}) AS filled,
           count(*) FILTER (WHERE NOT {_blank_sql('v')}
                            AND regexp_full_match(regexp_replace(v, '^\\s+|\\s+$', '', 'g'), '-?[0-9]+(\\.[0-9]+)?')) AS numbers,
           count(*) FILTER (WHERE NOT {_blank_sql('v')} AND {ts_sql('v')} IS NOT NULL) AS times
    FROM cells GROUP BY 1, 2
)
SELECT pos.file, pos.header_idx, coalesce(n.n_rows, 0) AS n_rows, CAST(pos.p AS BIGINT) AS column_pos,
       CASE WHEN NOT {_blank_sql('pos.titles[pos.p + 1]')} THEN pos.titles[pos.p + 1] END AS column_name,
       CASE WHEN coalesce(st.filled, 0) = 0 THEN 'empty' WHEN st.numbers = st.filled THEN 'number'
            WHEN st.times = st.filled THEN 'datetime' ELSE 'text' END AS dtype,
       round(100.0 * coalesce(st.filled, 0) / nullif(coalesce(n.n_rows, 0), 0), 0) AS pct_filled
FROM pos LEFT JOIN st USING (file, p) LEFT JOIN n USING (file)
UNION ALL
SELECT file, NULL, NULL, NULL, NULL, NULL, NULL FROM dens WHERE header_idx IS NULL
"""
