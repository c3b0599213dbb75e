"""Approximate counts and name-variant clustering over the full history."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chairside.session import checkpoint_root


def approx_client_counts(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct clients and stylists per visit month.

    HyperLogLog++ sketches merge map-side, so one pass over the service lines
    serves every month with a few kilobytes of state per group; at ``rsd`` 0.01 an
    estimate beyond 5% is a five-sigma event, and small counts are exact.
    """
    return lines.groupBy(F.trunc(F.to_date("visit_ts"), "month").alias("month")).agg(
        F.approx_count_distinct("client_key", rsd).alias("clients"),
        F.approx_count_distinct("stylist_key", rsd).alias("stylists"),
    )


def deletion_variants(keys: DataFrame, key_col: str = "client_key") -> DataFrame:
    """Each key with every string made by deleting one of its code points, and the position.

    Two distinct keys are one edit apart exactly when they share a variant at the
    same position (a substitution) or one key is a variant of the other (an
    insertion), so matching variants finds every link without comparing all pairs.
    """
    k = F.col(key_col)
    n = F.length(k)
    variants = F.transform(
        F.sequence(F.lit(1), n),
        lambda i: F.struct(
            i.alias("pos"), F.concat(F.substring(k, 1, i - 1), F.substring(k, i + 1, 1 << 30)).alias("variant")
        ),
    )
    return keys.select(key_col, F.explode(variants).alias("v")).select(key_col, "v.pos", "v.variant")


def _nfc_series(s: pd.Series) -> pd.Series:
    return s.map(lambda x: None if x is None else unicodedata.normalize("NFC", x))


def nfc(c):
    """Canonical composition (NFC), so a composed accent equals its decomposed spelling.

    Spark has no Unicode normaliser, so this is an Arrow-batched pandas UDF.
    """
    return F.pandas_udf(_nfc_series, "string")(c)


def edit_links(keys: DataFrame, key_col: str = "client_key", min_length: int = 8) -> DataFrame:
    """Undirected links (a, b) spanning every pair of keys at edit distance exactly 1.

    Keys sharing a deletion variant at the same position differ only there, so
    each such group is a clique; it is linked as a star to its least key. A key
    equal to a group's variant is one insertion from all its members and is
    linked to that least key. The result has the same connected components as
    the full edit-distance graph, with edges linear in the number of keys.
    """
    checkpoint_root(keys.sparkSession)
    # Three branches read the keys; writing them once keeps the scans from repeating.
    long_keys = keys.where(F.length(key_col) >= min_length).select(key_col).distinct().checkpoint()
    var = deletion_variants(long_keys, key_col)
    groups = var.groupBy("variant", "pos").agg(F.min(key_col).alias("hub"), F.count(F.lit(1)).alias("size"))
    spokes = var.join(groups.where(F.col("size") > 1), ["variant", "pos"]).where(F.col(key_col) != F.col("hub")).select(
        F.col("hub").alias("a"), F.col(key_col).alias("b")
    )
    exact = long_keys.select(F.col(key_col).alias("variant"))
    hubs = groups.select("variant", "hub").distinct()
    inserts = hubs.join(exact, "variant").select(F.col("variant").alias("a"), F.col("hub").alias("b"))
    canon = long_keys.select(key_col, nfc(F.col(key_col)).alias("canon"))
    canon_hub = canon.groupBy("canon").agg(F.min(key_col).alias("hub"))
    accents = canon.join(canon_hub, "canon").where(F.col(key_col) != F.col("hub")).select(
        F.col("hub").alias("a"), F.col(key_col).alias("b")
    )
    return spokes.unionByName(inserts).unionByName(accents).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of an undirected edge list with the least node of its component.

    Each round a node takes the least label among itself and its neighbours, and then
    its label's own label, so the rounds grow with the logarithm of the longest
    chain. They go on until no label changes. Each round's labels are written to the
    session's checkpoint folder, which cuts the lineage.
    """
    checkpoint_root(edges.sparkSession)
    both = (
        edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        .distinct()
        .checkpoint()
    )
    labels = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("label")).withColumnRenamed("a", "node")
    labels = labels.checkpoint()
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy("a").agg(F.min("label").alias("near"))
        least = labels.join(near.withColumnRenamed("a", "node"), "node", "left").select(
            "node", F.least("label", "near").alias("least"), "label"
        )
        above = labels.select(F.col("node").alias("least"), F.col("label").alias("above"))
        # A neighbour's label is a node too, so it may already know a smaller one.
        new = least.join(above, "least", "left").select("node", F.least("least", "above").alias("new"), "label").checkpoint()
        labels = new.select("node", F.col("new").alias("label"))
        if not new.where("new != label").limit(1).count():
            return labels


def name_variant_clusters(keys: DataFrame, key_col: str = "client_key", min_length: int = 8) -> DataFrame:
    """Keys in clusters of two or more that chain by single-edit links, with the cluster's least key."""
    labels = connected_components(edit_links(keys, key_col, min_length))
    sized = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sized, "label").where(F.col("cluster_size") >= 2).select(
        F.col("node").alias(key_col), F.col("label").alias("cluster_key"), "cluster_size"
    )
