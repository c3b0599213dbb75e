"""Arrays and texts sent between tasks as one compressed row for each bucket.

A map task gathers what it has for a bucket in a chunk of its input and sends it
as a parcel. One parcel takes far less room than the rows in it, and the
shuffle moves a number of rows that doesn't depend on keys.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession

SCHEMA = pa.schema([("bucket", pa.int32()), ("parcel", pa.binary())])


def bucket_count(spark: SparkSession) -> int:
    """As many buckets as the session has shuffle partitions, which are set to suit the input."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def parcel(bucket: int, content: Any) -> tuple[int, bytes]:
    return bucket, zstandard.ZstdCompressor(3).compress(pickle.dumps(content, 5))


def opened(batches: Iterable[pa.RecordBatch]) -> Iterator[Any]:
    for batch in batches:
        for value in batch.column(1):
            yield pickle.loads(zstandard.ZstdDecompressor().decompress(value.as_py()))


def by_bucket(buckets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each bucket that occurs, with the places of its elements in their order."""
    order = np.argsort(buckets, kind="stable")
    edges = np.flatnonzero(np.diff(buckets[order], prepend=-1))
    for begin, end in zip(edges, [*edges[1:], len(order)], strict=True):
        yield int(buckets[order[begin]]), order[begin:end]


def dealt(rows: DataFrame, columns: list[str | Column], send: Callable[[Iterable[pa.RecordBatch]], Iterable[tuple[int, bytes]]]) -> DataFrame:
    """The parcels that ``send`` makes of ``columns``, each in the partition of its bucket."""

    def sent(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, body in send(batches):
            yield pa.RecordBatch.from_arrays([pa.array([bucket], pa.int32()), pa.array([body], pa.binary())], schema=SCHEMA)

    return rows.select(*columns).mapInArrow(sent, "bucket int, parcel binary").repartitionById(bucket_count(rows.sparkSession), "bucket")


def exchanged(
    rows: DataFrame,
    columns: list[str | Column],
    send: Callable[[Iterable[pa.RecordBatch]], Iterable[tuple[int, bytes]]],
    receive: Callable[[Iterator[Any]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Runs ``send`` over ``columns`` of the rows and ``receive`` over the parcels of each bucket."""

    def received(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from receive(opened(batches))

    return dealt(rows, columns, send).mapInArrow(received, schema)
