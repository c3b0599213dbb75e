"""Nearest neighbours by cross-polytope hashing.

A pseudo-rotation, three rounds of random signs and a fast Hadamard transform,
turns a vector; its hash is the signed axis it then lies nearest to. Vectors
are stored in a few tables, each with a rotation of its own. A query visits the
buckets of its nearest axes in every table and ranks what it meets by the exact
inner product. How many tables and axes that takes is measured on some queries
against a full search.

Vectors that differ in length are turned into unit vectors of one more
dimension, in which the nearest one has the largest inner product.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chairside.llm.vectors import matrix, sample, usable, usual_length

#: Stored vectors, and queries, of one bucket that meet in a task.
TILE = 4000
ASKED = 50_000
FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


def hadamard(rows: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of each row; the length is a power of two."""
    width = rows.shape[1]
    step = 1
    while step < width:
        pairs = rows.reshape(len(rows), -1, 2, step)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(rows), width)
        step *= 2
    return rows / np.sqrt(width)


@dataclass(frozen=True)
class CrossPolytope:
    """Hash tables for vectors no longer than ``longest``, and the axes that a query visits in each."""

    signs: np.ndarray  # table, round, dimension
    longest: float
    probes: int = 1

    def lifted(self, rows: np.ndarray, stored: bool) -> np.ndarray:
        """Stored vectors on the sphere of the longest one; queries lie in its equator."""
        rest = np.sqrt(np.maximum(self.longest**2 - (rows**2).sum(axis=1), 0)) if stored else np.zeros(len(rows))
        wide = np.zeros((len(rows), self.signs.shape[2]))
        wide[:, : rows.shape[1]] = rows
        wide[:, rows.shape[1]] = rest
        return wide

    def axes(self, rows: np.ndarray, stored: bool, count: int) -> np.ndarray:
        """The nearest signed axes of each row in each table (table, row, place)."""
        found = []
        for signs in self.signs:
            turned = self.lifted(rows, stored)
            for sign in signs:
                turned = hadamard(turned * sign)
            found.append(np.argsort(np.concatenate([-turned, turned], axis=1), axis=1, kind="stable")[:, :count])
        return np.stack(found)


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k largest scores, ties to smaller ids."""
    if len(scores) > k:
        among = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        return among[np.lexsort((ids[among], -scores[among]))[:k]]
    return np.lexsort((ids, -scores))


def once(ids: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows without repeats of one id and vector, which would crowd out others."""
    if len(np.unique(ids)) < len(ids):
        places = {(vec_id, row.tobytes()): place for place, (vec_id, row) in enumerate(zip(ids.tolist(), rows, strict=True))}
        chosen = list(places.values())
        return ids[chosen], rows[chosen]
    return ids, rows


def neighbours(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> pa.RecordBatch:
    """The k best of ``rows`` for each query, but for the query's own row."""
    found: list[tuple[int, np.ndarray, np.ndarray]] = []
    for begin in range(0, len(queries), 256):
        part = slice(begin, begin + 256)
        for query, vector, scores in zip(query_ids[part], queries[part], queries[part] @ rows.T, strict=True):
            scores[ids == query] = -np.inf
            chosen = best(scores, ids, k)
            chosen = chosen[scores[chosen] > -np.inf]
            # Summed row by row, a pair has the same score in whatever tile it meets.
            found.append((query, ids[chosen], (rows[chosen] * vector).sum(axis=1)))
    column = lambda parts, kind: np.concatenate([np.zeros(0, kind), *parts])
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.repeat([x[0] for x in found], [len(x[1]) for x in found]).astype(np.int64)),
            pa.array(column([x[1] for x in found], np.int64)),
            pa.array(column([x[2] for x in found], np.float64)),
        ],
        schema=FOUND,
    )


def ranked(found: DataFrame, k: int) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's k best, once each."""
    pair = F.struct((-F.col("score")).alias("less"), "vec_id", "score")
    lists = found.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_set(pair)), 1, k).alias("best"))
    return lists.select("query_id", F.posexplode("best").alias("rank", "one")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), "one.vec_id", "one.score"
    )


def full_search(vectors: DataFrame, query_ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    """The exact neighbours of a few queries, in one pass over all vectors."""

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield neighbours(query_ids, queries, batch.column(0).to_numpy(), matrix(batch.column(1)), k)

    return ranked(vectors.mapInArrow(search, "query_id long, vec_id long, score double"), k)


def fitted(vectors: DataFrame, count: int, k: int, recall: float, tables: int, sampled: int, seed: int = 11) -> CrossPolytope:
    """The cheapest number of tables and axes that finds the share ``recall`` for some queries."""
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x))
    longest = vectors.agg(F.max(norm)).first()[0] * (1 + 1e-9)
    queries = sample(vectors, count, sampled)
    width = 1 << int(queries.shape[1]).bit_length()
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (tables, 3, width))
    index = CrossPolytope(signs, longest)
    true = full_search(vectors, -1 - np.arange(len(queries)), queries, k + 1).join(vectors, "vec_id").toArrow()
    if not len(true):
        return index
    query = -1 - true["query_id"].to_numpy()
    order = index.axes(queries, False, 2 * width)
    home = index.axes(matrix(true["embedding"]), True, 1)[:, :, 0]
    rank = (order[:, query] == home[:, :, None]).argmax(axis=2)
    needed = [
        (used * (int(np.quantile(rank[:used].min(axis=0), recall, method="higher")) + 1), used) for used in range(1, tables + 1)
    ]
    visits, used = min(needed)
    return CrossPolytope(signs[:used], longest, visits // used)


def nearest(
    embeddings: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.97, tables: int = 6, sampled: int = 200
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the k vectors with the largest inner product.

    ``queries`` holds rows of ``embeddings``; a row is no neighbour of its own id. Ties go
    to the smaller id. Vectors that can't be compared (see ``usable``) take no part on
    either side. A query visits further buckets until they hold more than k vectors, so
    it gets k neighbours wherever there are as many. Of rows that share an id each
    counts with its own vector, equal ones once.
    """
    length = usual_length(embeddings)
    vectors, asked = usable(embeddings, length).checkpoint(), usable(queries, length)
    count = vectors.count()
    empty = "query_id long, rank int, vec_id long, score double"
    if not count:
        return embeddings.sparkSession.createDataFrame([], empty)
    index = fitted(vectors, count, k, recall, tables, sampled)

    def stored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for table, axes in enumerate(index.axes(matrix(batch.column(1)), True, 1) if len(batch) else ()):
                columns = [batch.column(0), batch.column(1), pa.array(np.full(len(batch), table)), pa.array(axes[:, 0])]
                yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "embedding", "tab", "axis"])

    buckets = vectors.mapInArrow(stored, "vec_id long, embedding array<double>, tab long, axis long").checkpoint()
    sizes = buckets.groupBy("tab", "axis").count()
    # There are two buckets for each dimension in each table, however many vectors they hold.
    held = np.zeros((len(index.signs), 2 * index.signs.shape[2]), np.int64)
    for row in sizes.collect():
        held[row.tab, row.axis] = row["count"]

    def visits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for table, axes in enumerate(index.axes(matrix(batch.column(1)), False, held.shape[1]) if len(batch) else ()):
                before = np.cumsum(held[table][axes], axis=1) - held[table][axes]
                wanted = ((np.arange(held.shape[1]) < index.probes) | (before <= k)) & (held[table][axes] > 0)
                row, place = np.nonzero(wanted)
                columns = [batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)), pa.array(np.full(len(row), table)), pa.array(axes[row, place])]
                yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "embedding", "tab", "axis"])

    probes = asked.mapInArrow(visits, "vec_id long, embedding array<double>, tab long, axis long")
    # A large bucket is dealt into parts and its queries into shares; each part meets each share.
    split = embeddings.sparkSession.createDataFrame(
        [
            (row.tab, row.axis, -(-int(held[row.tab, row.axis]) // TILE), -(-row["count"] // ASKED))
            for row in probes.groupBy("tab", "axis").count().collect()
        ],
        "tab long, axis long, parts int, shares int",
    )
    part_of = lambda count: F.pmod(F.xxhash64("vec_id"), count).cast("int")
    each_of = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    columns = ["vec_id", "embedding", "tab", "axis"]
    rows = buckets.join(F.broadcast(split), ["tab", "axis"]).select(*columns, part_of("parts").alias("part"), each_of("shares").alias("share"))
    probes = probes.join(F.broadcast(split), ["tab", "axis"]).select(*columns, each_of("parts").alias("part"), part_of("shares").alias("share"))

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return FOUND.empty_table()
        found = neighbours(
            left["vec_id"].to_numpy(), matrix(left["embedding"]), *once(right["vec_id"].to_numpy(), matrix(right["embedding"])), k
        )
        return pa.Table.from_batches([found])

    keys = ["tab", "axis", "part", "share"]
    found = probes.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInArrow(meet, "query_id long, vec_id long, score double")
    return ranked(found, k)
