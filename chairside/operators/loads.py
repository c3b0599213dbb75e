"""Row counts of the raw tables after each yearly load, and their change from load to load.

A load reads the files of its year and of all years before it. A checkout's lines come from
the latest file that holds it, so a file's lines for one checkout belong to all loads from
the file's own year until a later file takes the checkout over. Both ends of that interval are
counted as one event each; running sums over the events give every load from one pass.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chairside.functions import file_year, timestamp_ntz
from chairside.operators.retention import exact_pct

#: Year of files without one in their name, which belong to every load.
ALWAYS = 0


def _year() -> Column:
    return F.coalesce(file_year("file"), F.lit(ALWAYS)).alias("year")


def transaction_events(rows: DataFrame) -> DataFrame:
    """``year`` and ``n``: lines that the sales gain, or lose where ``n`` is negative, with the files of a year.

    Lines are counted by checkout and file first, so a checkout with many lines is a few rows.
    """
    lines = rows.select("file", "row_idx", "transaction_id", timestamp_ntz("checkout_date").isNotNull().alias("readable")).distinct()
    held = lines.groupBy("transaction_id", "file").agg(F.count_if("readable").alias("n")).select("*", _year())
    later = Window.partitionBy("transaction_id").orderBy(F.desc("file")).rowsBetween(Window.unboundedPreceding, -1)
    until = F.when(F.col("transaction_id").isNotNull(), F.min(F.when(F.col("n") > 0, F.col("year"))).over(later))
    ends = F.array(F.struct("year", "n"), F.struct(F.col("until").alias("year"), (-F.col("n")).alias("n")))
    # Where a later file is read in the same load or before, the earlier one never counts.
    spans = held.withColumn("until", until).withColumn("n", F.when(F.col("until") <= F.col("year"), 0).otherwise(F.col("n")))
    return spans.select(F.explode(ends).alias("event")).select("event.*").where("year is not null").groupBy("year").agg(F.sum("n").alias("n"))


def row_events(rows: DataFrame) -> DataFrame:
    """``year`` and ``n`` for a table that keeps every row of its files."""
    return rows.groupBy(_year()).agg(F.count("*").alias("n"))


def load_counts(events: dict[str, DataFrame]) -> DataFrame:
    """``load_year``, ``table_name`` and ``n_rows`` for each table and each year that any file has."""
    names = F.explode(F.array(*map(F.lit, events))).alias("table_name")
    told = reduce(DataFrame.unionByName, [found.select(F.lit(name).alias("table_name"), "year", "n") for name, found in events.items()])
    loads = told.select("year").distinct().select(names, "year", F.lit(0).alias("n"))
    so_far = Window.partitionBy("table_name").orderBy("year")
    totals = told.unionByName(loads).groupBy("table_name", "year").agg(F.sum("n").alias("n"))
    counts = totals.select(F.col("year").alias("load_year"), "table_name", F.sum("n").over(so_far).alias("n_rows"))
    return counts.where(F.col("load_year") != ALWAYS)


def load_deltas(counts: DataFrame) -> DataFrame:
    """Each load's counts beside those of the load before, with the change in rows and percent."""
    before = F.lag("n_rows").over(Window.partitionBy("table_name").orderBy("load_year"))
    return counts.withColumn("previous_rows", before).withColumn("row_delta", F.col("n_rows") - F.col("previous_rows")).select(
        "load_year", "table_name", "n_rows", "previous_rows", "row_delta",
        exact_pct(F.col("row_delta"), F.col("previous_rows")).alias("delta_pct"),
    )
