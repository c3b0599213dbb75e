"""Rows of vectors as matrices: which take part, samples, and cells split into tiles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usual_length(embeddings: DataFrame) -> int:
    """The length that most vectors have; 0 if there are none."""
    lengths = embeddings.where("embedding is not null").groupBy(F.size("embedding").alias("length")).count()
    usual = lengths.orderBy(F.desc("count"), "length").limit(1).collect()
    return usual[0].length if usual else 0


def usable(embeddings: DataFrame, length: int | None = None) -> DataFrame:
    """``vec_id`` and ``embedding`` (doubles) of the vectors that can be compared.

    Left out are rows without an id, and vectors that are null, zero, hold null or
    non-finite components, or have another ``length``, by default another than most.
    """
    length = usual_length(embeddings) if length is None else length
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    some = F.exists("embedding", lambda x: x != 0)
    return embeddings.where(F.col("vec_id").isNotNull() & (F.size("embedding") == length) & finite & some).select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """An array of equally long lists as a matrix with a row for each."""
    joined = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return joined.flatten().to_numpy(zero_copy_only=False).reshape(len(joined), -1)


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows of length one; scaled first, so that no square overflows or vanishes."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows**2).sum(axis=1, keepdims=True))


def sample(vectors: DataFrame, count: int, rows: int) -> np.ndarray:
    """Some ``rows`` of the ``count`` vectors, chosen by a hash of the id."""
    kept = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, 1.2 * rows / max(count, 1))) + 1)
    found = kept.limit(rows).toArrow().sort_by("vec_id")
    return matrix(found["embedding"]) if len(found) else np.zeros((0, 0))


def tiled(entries: DataFrame, keys: list[str], tile: int) -> DataFrame:
    """Deals the entries of each cell into parts of about ``tile`` rows, so that each two parts meet.

    ``entries`` has an ``entry`` number, the cell's ``keys`` and ``resident``. Added are
    the entry's ``part``, and ``low`` and ``high``, the parts that meet in a tile. Cells
    with fewer than two entries or without a resident are left out.
    """
    sizes = entries.groupBy(*keys).agg(F.count("*").alias("n"), F.max("resident").alias("any"))
    sizes = sizes.where("n > 1 and any").select(*keys, F.ceil(F.col("n") / tile).cast("int").alias("parts"))
    return (
        entries.join(sizes, keys)
        .withColumn("part", F.pmod(F.xxhash64("entry"), "parts").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})
        .drop("parts", "other")
    )
