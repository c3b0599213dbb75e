"""Properties of jobs whose answers are approximate, learned or written to storage."""

import dataclasses
import os
from datetime import date

from pyspark.sql import functions as F

from chairside.operators import approx, categories, cleaning, models, quality
from chairside.plans import jobs
from chairside.plans.tables import ExportTables
from tests.compare import data_dir


def test_approx_counts_within_five_percent(spark):
    t = ExportTables(spark, data_dir("sf0.01"))
    est = approx.approx_client_counts(t.service_lines)
    exact = t.service_lines.groupBy(F.trunc(F.to_date("visit_ts"), "month").alias("month")).agg(
        F.countDistinct("client_key").alias("c"), F.countDistinct("stylist_key").alias("s")
    )
    rows = est.join(exact, "month", "full_outer").collect()
    assert rows
    for r in rows:
        assert r.clients is not None and r.c is not None
        assert abs(r.clients - r.c) <= 0.05 * r.c and abs(r.stylists - r.s) <= 0.05 * r.s
        assert (r.s == 0) == (r.stylists == 0)


def test_gap_quantiles_meet_rank_rule(spark):
    t = ExportTables(spark, data_dir("sf0.01"))
    q = {r.primary_category: r for r in categories.approx_gap_quantiles(t.visit_category).collect()}
    gaps = categories._with_next(t.visit_category).where(F.col("days_to_next").isNotNull())
    values: dict[str, list[int]] = {}
    for r in gaps.select("primary_category", "days_to_next").collect():
        values.setdefault(r[0], []).append(r[1])
    assert set(q) == set(values)
    for cat, vals in values.items():
        n = len(vals)
        assert q[cat].n == n
        for quant, v in ((0.5, q[cat].p50), (0.9, q[cat].p90)):
            assert v in vals
            assert sum(x <= v for x in vals) >= (quant - 0.01) * n
            assert sum(x >= v for x in vals) >= (1 - quant - 0.01) * n


def _brute_clusters(keys, min_length=8):
    import unicodedata

    def linked(a, b):
        if unicodedata.normalize("NFC", a) == unicodedata.normalize("NFC", b):
            return True
        if abs(len(a) - len(b)) > 1:
            return False
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        short, long_ = sorted((a, b), key=len)
        return any(long_[:i] + long_[i + 1:] == short for i in range(len(long_)))

    ks = sorted(k for k in set(keys) if len(k) >= min_length)
    parent = {k: k for k in ks}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, a in enumerate(ks):
        for b in ks[i + 1:]:
            if linked(a, b):
                ra, rb = find(a), find(b)
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for k in ks:
        groups.setdefault(find(k), []).append(k)
    return {m: (min(g), len(g)) for g in groups.values() if len(g) > 1 for m in g}


def test_name_variant_clusters_match_brute_force(spark):
    # Made-up name keys: a chain of one-letter changes, an accent written both ways,
    # an insertion, a pair two edits apart, and short keys that never link.
    keys = [
        "maria gonzalez", "maria gonzales", "marta gonzales", "marta gonsales",
        "inés nevesenani", "inés nevesenani", "ines nevesenani",
        "robert smithson", "robert smithsonn", "alexander brown", "alexandra browne",
        "ann lee", "ann leo", "bo kim",
    ]
    df = spark.createDataFrame([(k,) for k in keys], "client_key string")
    got = {r.client_key: (r.cluster_key, r.cluster_size) for r in approx.name_variant_clusters(df).collect()}
    assert got == _brute_clusters(keys)
    assert got["maria gonzalez"] == ("maria gonzales", 4)
    assert "ann lee" not in got and "alexander brown" not in got


def test_build_publishes_only_when_checks_pass(spark, scratch_dir):
    root = data_dir("sf0.001")
    out = os.path.join(scratch_dir, "marts")
    wide = quality.Bands(rows_lo=0, rows_hi=1e9, paid_lo=0, paid_hi=1e12, list_lo=0, list_hi=1e9)
    good = jobs.build_marts(spark, root, out, bands=wide)
    assert good.published
    from chairside.sources.sinks import current_run

    assert current_run(spark, out) == good.run_id
    bad = jobs.build_marts(spark, root, out, bands=dataclasses.replace(wide, rows_hi=1))
    assert not bad.published
    failed = {r.check_name for r in bad.checks.collect() if not r.passed}
    assert failed == {"transactions row count sane"}
    assert current_run(spark, out) == good.run_id


def test_upsert_is_idempotent_and_order_free(spark, scratch_dir):
    root = data_dir("odd")
    t = ExportTables(spark, root)
    files = sorted(r.file for r in t.transaction_rows.select("file").distinct().collect())
    store = jobs.TransactionStore(spark, os.path.join(scratch_dir, "store"))
    for f in reversed(files):
        store.merge(t.transaction_rows.where(F.col("file") == f))
    once = {tuple(r) for r in store.current().collect()}
    store.merge(t.transaction_rows.where(F.col("file") == files[0]))
    again = {tuple(r) for r in store.current().collect()}
    expected = {tuple(r) for r in t.sales_lines.collect()}
    assert once == again == expected
    # A file that comes again unchanged isn't stored twice.
    assert spark.read.parquet(store.lines).count() == t.clean_transactions.count()


def test_upsert_takes_changed_files_and_ignores_unfinished_merges(spark, tmp_path):
    """Made-up corrections: a file comes again with one line less and another price."""
    lines = ExportTables(spark, data_dir("sf0.001")).transaction_rows
    first, second = (r.file for r in lines.select("file").distinct().orderBy("file").limit(2).collect())
    lines = lines.where(F.col("file").isin(first, second)).distinct()
    store = jobs.TransactionStore(spark, str(tmp_path))
    assert store.current().count() == 0
    store.merge(lines)
    gone = lines.where(F.col("file") == first).agg(F.min("row_idx")).first()[0]
    changed = lines.where((F.col("file") == first) & (F.col("row_idx") != gone)).withColumn("price", F.lit("$1.00"))
    store.merge(changed)
    merged = cleaning.clean_transactions(changed.unionByName(lines.where(F.col("file") == second)))
    expected = {tuple(r) for r in cleaning.dedupe_exports(merged).collect()}
    assert {tuple(r) for r in store.current().collect()} == expected
    # Lines whose merge was cut off before its files were listed don't count.
    cleaning.clean_transactions(lines).write.partitionBy("file").parquet(str(tmp_path / "lines" / "delivery=9"))
    assert {tuple(r) for r in store.current().collect()} == expected


def test_ingest_keeps_names_out_of_raw_tables(spark, scratch_dir):
    root = data_dir("sf0.001")
    out, restricted = os.path.join(scratch_dir, "raw"), os.path.join(scratch_dir, "restricted")
    manifest = {r.table_name: (r.n_rows, r.n_columns) for r in jobs.ingest_exports(spark, root, out, restricted).collect()}
    assert {k: v[1] for k, v in manifest.items()} == {"transactions": 14, "customers": 9, "cancellations": 6, "services": 7}
    from chairside.sources.sinks import current_run, read_current

    for table in ("transactions", "customers", "cancellations"):
        df = read_current(spark, out, table)
        assert not {"phone", "email", "comments", "customer", "name", "client_key"} & set(df.columns)
        ids = df.select("client_id").where(F.col("client_id").isNotNull())
        assert ids.where(~F.col("client_id").rlike(r"^client_[0-9]{4,}$")).count() == 0
    id_map = jobs.read_id_map(spark, restricted, current_run(spark, out))
    assert id_map.groupBy("pseudonym").count().where(F.col("count") > 1).count() == 0


def test_names_return_only_below_the_restricted_root(spark, tmp_path):
    root = data_dir("odd")
    out, restricted = str(tmp_path / "tables"), str(tmp_path / "restricted")
    named = jobs.named_sales_lines(spark, root, out, restricted)
    keys = ExportTables(spark, root).sales_lines.select("file", "row_idx", "client_key", "stylist_key")
    readable = {(r.file, r.row_idx): (r.client and r.client.lower(), r.stylist and r.stylist.lower()) for r in named.collect()}
    assert readable == {(r.file, r.row_idx): (r.client_key, r.stylist_key) for r in keys.collect()}
    assert named.count() == len(readable)
    stored = spark.read.parquet(f"{out}/runs/*/sales_lines")
    assert set(stored.columns) == {"file", "row_idx", "client_id", "stylist_id"}


def test_owner_lists_of_several_dates_are_kept(spark, tmp_path):
    root = data_dir("sf0.001")
    folders = [jobs.save_owner_list(spark, root, str(tmp_path), day) for day in ("2025-06-01", "2025-07-01", "2025-07-01")]
    assert len(set(folders)) == 3
    for folder in folders:
        assert spark.read.option("header", True).csv(folder).columns[0] == "Client"


def test_models_beat_required_auc(spark):
    t = ExportTables(spark, data_dir("sf0.01"))
    churn = models.churn_risk_model(t.visits)
    assert models.churn_auc(t.visits, churn) >= 0.70
    assert churn.where((F.col("p_return") < 0) | (F.col("p_return") > 1)).count() == 0
    scored_clients = churn.count()
    seen = t.visits.where(F.col("visit_date") <= F.lit(date(2024, 12, 31))).select("client_key").distinct().count()
    assert scored_clients == seen
    no_show = models.no_show_risk_model(t.appointment_rows)
    assert models.no_show_auc(t.appointment_rows, no_show) >= 0.65
    again = models.no_show_risk_model(t.appointment_rows)
    assert sorted(map(tuple, no_show.collect())) == sorted(map(tuple, again.collect()))


def test_dashboard_extracts_carry_no_names(spark, scratch_dir):
    root = data_dir("sf0.001")
    out, restricted = os.path.join(scratch_dir, "dash"), os.path.join(scratch_dir, "dash_restricted")
    counts = {r.export_name: r.n_rows for r in jobs.dashboard_export(spark, root, out, restricted).collect()}
    assert set(counts) == {"monthly_revenue", "cohort_retention", "service_cycles", "category_mix_monthly", "outreach"}
    keys = {r.client_key for r in ExportTables(spark, root).visits.select("client_key").distinct().collect()}
    for name in ("monthly_revenue", "cohort_retention", "service_cycles", "category_mix_monthly"):
        df = spark.read.option("header", True).csv(os.path.join(out, name))
        assert df.count() == counts[name]
        cells = {str(v).lower() for row in df.collect() for v in row if v is not None}
        assert not cells & keys
    assert not os.path.exists(os.path.join(out, "outreach"))
    named = spark.read.option("header", True).csv(os.path.join(restricted, "outreach"))
    assert named.columns[0] == "client" and named.count() == counts["outreach"]
