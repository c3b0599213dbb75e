"""Global ranks and running totals over a total order, without a single-task window.

A window with no partition key sorts every row in one task. Instead the rows
are range-partitioned on the order (with a unique tie-break, so equal values
still spread), each partition is ranked locally, and a small table of
per-partition counts and sums supplies the offsets. The offsets table has one
row per range partition, so broadcasting it is bounded by the partition count.

The range-partitioned rows are checkpointed before both uses: planned twice,
the two branches could sample different range bounds and disagree on which
partition a row belongs to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chairside.session import checkpoint_root


def global_rank(
    df: DataFrame,
    order: list[Column],
    rank_col: str = "global_rank",
    value_col: str | None = None,
    running_col: str = "running_total",
    partitions: int | None = None,
) -> DataFrame:
    """Add the 1-based position of each row in ``order`` (which must be unique).

    With ``value_col`` also add the running total of that column up to and
    including the row. The range-partitioned rows are written once to the
    checkpoint folder, so the local ranking and the per-partition statistics
    see the same split.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    local_w = Window.partitionBy("_part").orderBy(*order)
    upto = local_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_local_rank", F.row_number().over(local_w))
    stats_aggs = [F.count(F.lit(1)).alias("_part_rows")]
    if value_col is not None:
        local = local.withColumn("_local_total", F.sum(value_col).over(upto))
        stats_aggs.append(F.sum(value_col).alias("_part_total"))
    stats = ranged.groupBy("_part").agg(*stats_aggs)
    # One row per range partition; the window below runs over that small table only.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.select(
        "_part",
        F.coalesce(F.sum("_part_rows").over(before), F.lit(0)).alias("_rows_before"),
        *(
            [F.coalesce(F.sum("_part_total").over(before), F.lit(0)).alias("_total_before")]
            if value_col is not None
            else []
        ),
    )
    out = local.join(F.broadcast(offsets), "_part")
    out = out.withColumn(rank_col, F.col("_rows_before") + F.col("_local_rank"))
    drop = ["_part", "_local_rank", "_rows_before"]
    if value_col is not None:
        out = out.withColumn(running_col, F.col("_total_before") + F.col("_local_total"))
        drop += ["_local_total", "_total_before"]
    return out.drop(*drop)
