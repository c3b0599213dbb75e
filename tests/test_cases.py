"""Hand-built cases for parsing, identity, visits and retention boundaries.

All names, amounts and dates below are made up for the tests.
"""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from chairside.functions import money, name_key, timestamp_ntz, title_case
from chairside.operators import approx, identity
from chairside.operators.cleaning import clean_transactions, dedupe_exports
from chairside.plans.tables import ExportTables
from chairside.sources.exports import EXPORT_SCHEMAS


def _one_col(spark, values, col="s"):
    return spark.createDataFrame([(v,) for v in values], f"{col} string")


def test_money_forms(spark):
    cases = {
        "$1,234.56": Decimal("1234.56"), "($12.00)": Decimal("-12.00"), "-$5": Decimal("-5.00"),
        " 7 ": Decimal("7.00"), "": None, "nan": None, "free": None, "(-5)": None, "12d": None,
    }
    rows = _one_col(spark, list(cases)).select("s", money("s").alias("v")).collect()
    assert {r.s: r.v for r in rows} == cases
    assert spark.createDataFrame([(None,)], "s string").select(money("s")).first()[0] is None


def test_timestamp_forms(spark):
    cases = {
        "2024-01-05 10:00:00": datetime(2024, 1, 5, 10, 0),
        "01/05/2024 12:30 AM": datetime(2024, 1, 5, 0, 30),
        "01/05/2024 12:30 PM": datetime(2024, 1, 5, 12, 30),
        "01/05/2024 01:15 PM": datetime(2024, 1, 5, 13, 15),
        "01/05/2024 18:45": datetime(2024, 1, 5, 18, 45),
        "2044-03-07 10:45:00": datetime(2044, 3, 7, 10, 45),
        "2024-02-30 10:00:00": None, "13/05/2024 10:00": None, "01/05/2024 24:00": None,
        "01/05/2024 00:30 AM": None, "Total": None, "N/A": None, "pending": None, "": None,
        "2024-01-05 10:00:00 ": None,
    }
    df = _one_col(spark, list(cases)).select("s", timestamp_ntz("s").alias("v"))
    assert dict(df.dtypes)["v"] == "timestamp_ntz"
    assert {r.s: r.v for r in df.collect()} == cases


def test_name_keys_and_title_case(spark):
    cases = {
        "\tAnn  LEE": "ann lee", "Ann Lee ": "ann lee", "ann lee": "ann lee",
        "": None, "Nan": None, "NONE": None, "  none ": None,
        "Noël": "noël", "Noël": "noël",
    }
    rows = _one_col(spark, list(cases)).select("s", name_key("s").alias("k")).collect()
    assert {r.s: r.k for r in rows} == cases
    keyed = _one_col(spark, ["ann lee"]).select(name_key(name_key("s"))).first()[0]
    assert keyed == "ann lee"
    titles = _one_col(spark, ["ann o'neil-smith", "zoë  x"]).select(title_case("s")).collect()
    assert [r[0] for r in titles] == ["Ann O'Neil-Smith", "Zoë  X"]


def _tx(spark, rows):
    """Transaction export rows from (file, row_idx, checkout, tid, appt, customer, item, type, sold_by, price)."""
    full = [
        (f, i, c, t, a, cu, it, ty, sb, "In House", 1.0, p, "$0.00", "$0.00", "$0.00", p, "Card")
        for f, i, c, t, a, cu, it, ty, sb, p in rows
    ]
    return spark.createDataFrame(full, EXPORT_SCHEMAS["transaction_rows"])


def test_pseudonyms_follow_first_sight(spark):
    tx = _tx(spark, [
        ("T_L00001_2024-01.xlsx", 1, "2024-01-02 10:00:00", "TX1", None, "Bo", "Cut", "Services", "Sam", "$10"),
        ("T_L00001_2024-01.xlsx", 2, "Total", None, None, "Ann", None, None, None, "$10"),
        ("T_L00001_2024-01.xlsx", 3, "2024-01-03 10:00:00", "TX2", None, "BO", "Cut", "Services", "Ida", "$10"),
    ])
    cust = spark.createDataFrame(
        [("C_L00001.xlsx", 7, "Cy"), ("C_L00001.xlsx", 8, "Ann")], "file string, row_idx long, name string"
    )
    canc = spark.createDataFrame(
        [("X_L00001.xlsx", 6, "Di", "Zed")], "file string, row_idx long, customer string, service_provider string"
    )
    m = identity.pseudonym_map({"transaction_rows": tx, "customer_rows": cust, "cancellation_rows": canc})
    got = {(r.entity, r.name_key): r.pseudonym for r in m.collect()}
    assert got == {
        ("client", "bo"): "client_0001", ("client", "ann"): "client_0002", ("client", "cy"): "client_0003",
        ("client", "di"): "client_0004", ("stylist", "sam"): "stylist_0001", ("stylist", "ida"): "stylist_0002",
        ("stylist", "zed"): "stylist_0003",
    }


def test_pseudonyms_pad_to_four_digits_and_grow(spark):
    n = 10001
    names = spark.range(n).select(
        F.lit("F_L00001.xlsx").alias("file"), F.col("id").alias("row_idx"),
        F.format_string("name %05d", "id").alias("customer"), F.lit(None).cast("string").alias("sold_by"),
    )
    empty = spark.createDataFrame([], "file string, row_idx long, name string")
    canc = spark.createDataFrame([], "file string, row_idx long, customer string, service_provider string")
    m = identity.pseudonym_map({"transaction_rows": names, "customer_rows": empty, "cancellation_rows": canc})
    got = {r.name_key: r.pseudonym for r in m.where(F.col("name_key").isin("name 00000", "name 09999", "name 10000")).collect()}
    assert got == {"name 00000": "client_0001", "name 09999": "client_10000", "name 10000": "client_10001"}
    assert m.select("pseudonym").distinct().count() == n


def test_id_map_extension_keeps_stored_ids(spark):
    stored = spark.createDataFrame(
        [("client", "ann", "client_0001"), ("client", "bo", "client_0002"), ("stylist", "sam", "stylist_0001")],
        "entity string, name_key string, pseudonym string",
    )
    tx = _tx(spark, [
        ("T_L00001_2024-05.xlsx", 1, "2024-05-02 10:00:00", "TX9", None, "Cy", "Cut", "Services", "Sam", "$10"),
        ("T_L00001_2024-05.xlsx", 2, "2024-05-02 10:00:00", "TX9", None, "Ann", "Cut", "Services", "Lu", "$10"),
        ("T_L00001_2024-05.xlsx", 3, "2024-05-02 10:00:00", "TX9", None, "Al", "Cut", "Services", "Lu", "$10"),
    ])
    empty = spark.createDataFrame([], "file string, row_idx long, name string")
    canc = spark.createDataFrame([], "file string, row_idx long, customer string, service_provider string")
    m = identity.extend_id_map(stored, {"transaction_rows": tx, "customer_rows": empty, "cancellation_rows": canc})
    got = {(r.entity, r.name_key): r.pseudonym for r in m.collect()}
    assert got == {
        ("client", "ann"): "client_0001", ("client", "bo"): "client_0002", ("client", "cy"): "client_0003",
        ("client", "al"): "client_0004", ("stylist", "sam"): "stylist_0001", ("stylist", "lu"): "stylist_0002",
    }


def test_rerun_file_replaces_checkout(spark):
    rows = [
        ("T_L00001_2024-01.xlsx", 1, "2024-01-02 10:00:00", "TX1", None, "Ann", "Cut", "Services", "A", "$60.00"),
        ("T_L00001_2024-01.xlsx", 1, "2024-01-02 10:00:00", "TX1", None, "Ann", "Cut", "Services", "A", "$60.00"),
        ("T_L00001_2024-01.xlsx", 2, "2024-01-02 10:00:00", None, None, "Ann", "Cut", "Services", "A", "$5.00"),
        ("T_L00001_2024-01.xlsx", 3, "2024-01-02 10:00:00", None, None, "Ann", "Cut", "Services", "A", "$5.00"),
        ("T_L00001_2024_rerun.xlsx", 9, "01/02/2024 10:00 AM", "TX1", None, "Ann", "Cut", "Services", "A", "$70.00"),
    ]
    lines = dedupe_exports(clean_transactions(_tx(spark, rows)))
    got = sorted((r.file, r.row_idx, r.price) for r in lines.collect())
    assert got == [
        ("T_L00001_2024-01.xlsx", 2, Decimal("5.00")), ("T_L00001_2024-01.xlsx", 3, Decimal("5.00")),
        ("T_L00001_2024_rerun.xlsx", 9, Decimal("70.00")),
    ]


RETENTION_CASES = {
    "a": ["2024-06-01", "2024-07-01", "2024-08-01"],
    "b": ["2024-09-17", "2024-10-17", "2024-11-16"],
    "c": ["2023-12-19", "2023-12-26", "2024-01-02"],
    "d": ["2023-12-18", "2023-12-25", "2024-01-01"],
    "e": ["2023-11-06", "2024-03-05", "2024-07-03"],
    "f": ["2024-01-10", "2024-04-09"],
    "g": ["2024-01-10", "2024-04-10"],
    "h": ["2024-10-02"],
    "i": ["2024-10-03"],
}


@pytest.fixture
def retention_visits(spark):
    rows = []
    for client, days in RETENTION_CASES.items():
        for d in days:
            revenue = {"h": Decimal("19.99"), "i": Decimal("20.00")}.get(client, Decimal("100.00"))
            rows.append((client, date.fromisoformat(d), "sam", 1, revenue, Decimal("0"), revenue, "In House"))
    schema = ("client_key string, visit_date date, stylist_key string, n_services long, "
              "service_revenue decimal(18,2), tips decimal(18,2), total_paid decimal(18,2), source string")
    return spark.createDataFrame(rows, schema)


def test_results_do_not_depend_on_session_time_zone(spark):
    from chairside.plans import reports
    from tests.compare import data_dir

    root = data_dir("sf0.001")
    # 2024-03-10 02:30 does not exist on New York clocks; as a wall-clock time it must survive.
    texts = _one_col(spark, ["03/10/2024 02:30 AM", "2024-03-10 02:30:00"])
    before = spark.conf.get("spark.sql.session.timeZone")
    utc = sorted(map(tuple, reports.utilization_heatmap(spark, root).collect()))
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        parsed = [r[0] for r in texts.select(timestamp_ntz("s")).collect()]
        local = sorted(map(tuple, reports.utilization_heatmap(spark, root).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert parsed == [datetime(2024, 3, 10, 2, 30)] * 2
    assert local == utc


@pytest.fixture(scope="module")
def service_visits(spark):
    """Made-up sales lines: two services of one client on one day, and a later consultation."""
    fields = "file string, row_idx long, visit_ts timestamp_ntz, item string, price decimal(18,2)"
    at = datetime(2023, 3, 1, 10), datetime(2024, 3, 1, 10)
    return spark.createDataFrame(
        [
            ("a", 1, at[0], "Cut", Decimal("40")), ("a", 2, at[0], None, Decimal("10")),
            ("a", 3, at[1], "Cut", Decimal("50")), ("a", 4, at[1], None, Decimal("10")), ("a", 5, at[1], None, Decimal("10")),
        ],
        fields,
    )


def test_long_chains_are_one_component(spark):
    links = spark.createDataFrame([(f"k{i:03d}", f"k{i + 1:03d}") for i in range(200)], "a string, b string")
    labels = approx.connected_components(links).collect()
    assert len(labels) == 201 and {row.label for row in labels} == {"k000"}


def test_reports_follow_changed_exports(spark, tmp_path):
    def total(amount):
        rows = [("f", 1, "2024-01-05 10:00:00", "T1", "Services", "Cut", amount)]
        names = ["file", "row_idx", "checkout_date", "transaction_id", "transaction_type", "item", "price"]
        frame = spark.createDataFrame(rows, "file string, row_idx long, " + ", ".join(f"{n} string" for n in names[2:]))
        for field in EXPORT_SCHEMAS["transaction_rows"]:
            if field.name not in names:
                frame = frame.withColumn(field.name, F.lit(None).cast(field.dataType))
        frame.write.mode("overwrite").parquet(str(tmp_path / "transaction_rows.parquet"))
        return ExportTables(spark, str(tmp_path)).sales_lines.agg(F.sum("price")).first()[0]

    assert [total("10.00"), total("25.00")] == [Decimal("10.00"), Decimal("25.00")]


def test_time_text_must_end_with_the_time(spark):
    assert _one_col(spark, ["2024-01-05 10:00:00\n"]).select(timestamp_ntz("s")).first()[0] is None
