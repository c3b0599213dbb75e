"""Links between vectors of nearly one direction, by an inverted multi-index.

Each half of the unit vectors has a codebook of its own; a pair of codes is a
cell of the product grid, and every vector lives in one cell. A vector visits the
cells nearest to it, in the order of the summed distances of both halves, as many
as it takes to reach vectors at the least similarity with the target recall. There
it meets their residents, and cosines in double precision decide.

Of two cells, only the vectors of the lower one visit the other, so a pair meets
once. Equal vectors are one node that counts for all its copies.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chairside.llm.components import component_labels
from chairside.llm.vectors import matrix, sample, tiled, unit, usable

#: Vectors compared with each other in one task at a time.
TILE = 4000
FOUND = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("n", pa.int64())])


def squared_distances(rows: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return (rows**2).sum(axis=1)[:, None] - 2 * rows @ codes.T + (codes**2).sum(axis=1)


def codebook(rows: np.ndarray, size: int, rounds: int = 12, seed: int = 5) -> np.ndarray:
    """Centres of ``rows`` by k-means."""
    codes = rows[np.random.default_rng(seed).permutation(len(rows))[:size]].copy()
    for _ in range(rounds):
        nearest = squared_distances(rows, codes).argmin(axis=1)
        for code in range(len(codes)):
            if (own := nearest == code).any():
                codes[code] = rows[own].mean(axis=0)
    return codes


@dataclass(frozen=True)
class Grid:
    """Codebooks of the two halves, and how many cells a vector visits."""

    left: np.ndarray
    right: np.ndarray
    visits: int = 1

    def cells(self, rows: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` nearest cells of each unit vector, nearest first.

        The cell of the a-th nearest left and b-th nearest right code has at least
        a * b cells before it or level with it, so only small products are looked at.
        """
        half = rows.shape[1] // 2
        sides = [squared_distances(rows[:, :half], self.left), squared_distances(rows[:, half:], self.right)]
        orders = [np.argsort(side, axis=1) for side in sides]
        a, b = (places.ravel() for places in np.indices((len(self.left), len(self.right))))
        near = (a + 1) * (b + 1) <= count
        a, b = a[near], b[near]
        sums = np.take_along_axis(sides[0], orders[0], 1)[:, a] + np.take_along_axis(sides[1], orders[1], 1)[:, b]
        first = np.argsort(sums, axis=1, kind="stable")[:, :count]
        pick = lambda order, place: np.take_along_axis(order[:, place], first, 1)
        return pick(orders[0], a) * len(self.right) + pick(orders[1], b)


def fitted_grid(rows: np.ndarray, count: int, cosine: float, recall: float, per_cell: int = 400) -> Grid:
    """A grid for ``count`` vectors, learnt from a sample of unit vectors.

    Each sampled vector gets a made-up partner at the least cosine in a random
    direction; ``visits`` is what finds the share ``recall`` of the partners.
    """
    half = rows.shape[1] // 2
    size = int(np.clip(np.sqrt(count / per_cell), 1, len(rows) // 8 or 1))
    grid = Grid(codebook(rows[:, :half], size), codebook(rows[:, half:], size))
    rows = rows[:1000]
    aside = np.random.default_rng(6).normal(size=rows.shape)
    aside -= (aside * rows).sum(axis=1, keepdims=True) * rows
    partners = cosine * rows + np.sqrt(1 - cosine**2) * unit(aside) if rows.shape[1] > 1 else rows
    ranks = (grid.cells(rows, size * size) == grid.cells(partners, 1)).argmax(axis=1)
    return Grid(grid.left, grid.right, int(np.quantile(ranks, recall, method="higher")) + 1)


def visited_cells(nodes: DataFrame, grid: Grid) -> DataFrame:
    """``entry``, ``cell`` and ``resident`` for each cell that a node lives in or visits."""

    def visits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch), 500):
                part = batch.slice(begin, 500)
                cells = grid.cells(unit(matrix(part.column(1))), grid.visits)
                row, place = np.nonzero((cells > cells[:, :1]) | (np.arange(cells.shape[1]) == 0))
                columns = [pa.array(part.column(0).to_numpy()[row]), pa.array(cells[row, place].astype(np.int64)), pa.array(place == 0)]
                yield pa.RecordBatch.from_arrays(columns, names=["entry", "cell", "resident"])

    return nodes.select("entry", "embedding").mapInArrow(visits, "entry long, cell long, resident boolean")


def tile_links(table: pa.Table, cosine: float) -> pa.Table:
    """Of a tile: the number of links of each vector, and links that connect all linked ones.

    Rows with ``b`` are links, the others hold counts.
    """
    ids, copies, part = (table[name].to_numpy() for name in ("entry", "copies", "part"))
    resident = table["resident"].to_numpy(zero_copy_only=False)
    rows = unit(matrix(table["embedding"]))
    crossing = part.min() != part.max()
    counts, label = np.zeros(len(ids), np.int64), np.arange(len(ids))
    links: list[tuple[int, int]] = []
    for first in range(0, len(ids), 512):
        near = rows[first : first + 512] @ rows.T >= cosine
        for i, row in enumerate(near, first):
            others = np.flatnonzero(row[i + 1 :]) + i + 1
            others = others[resident[others] | resident[i]]
            if crossing:
                others = others[part[others] != part[i]]
            counts[i] += copies[others].sum()
            counts[others] += copies[i]
            groups, one = np.unique(label[others], return_index=True)
            new = groups != label[i]
            if new.any():
                links += [(int(ids[i]), int(ids[j])) for j in others[one[new]]]
                label[np.isin(label, groups)] = label[i]
    some = np.flatnonzero(counts)
    a = np.concatenate([ids[some], [a for a, _ in links]]).astype(np.int64)
    b = pa.array([None] * len(some) + [b for _, b in links], pa.int64())
    return pa.Table.from_arrays([pa.array(a), b, pa.array(np.concatenate([counts[some], np.zeros(len(links), np.int64)]))], schema=FOUND)


def similar_groups(embeddings: DataFrame, cosine: float = 0.95, recall: float = 0.99, sampled: int = 8000) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``embeddings``.

    Vectors with a cosine of at least ``cosine`` are linked if they meet; none below
    it are. ``component_id`` is the smallest id reachable by links. The grid is learnt
    from up to ``sampled`` vectors and holds all. Vectors that can't be compared
    (see ``usable``) have no links and are their own component; that of a null id is
    null. Rows that share an id are judged each by its own vector.
    """
    vectors = usable(embeddings)
    nodes = vectors.groupBy("embedding").agg(F.min("vec_id").alias("entry"), F.count("*").alias("copies")).checkpoint()
    count = nodes.count()
    known = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    alone = {"n_links": F.lit(0).cast("long"), "component_id": F.col("vec_id")}
    if not count:
        return known.select("vec_id", *[value.alias(name) for name, value in alone.items()]).withColumn("kept", F.col("vec_id").isNotNull())
    rows = unit(sample(nodes.withColumnRenamed("entry", "vec_id"), count, sampled))
    tiles = tiled(visited_cells(nodes, fitted_grid(rows, count, cosine, recall)), ["cell"], TILE)
    found = (
        tiles.join(nodes, "entry")
        .groupBy("cell", "low", "high")
        .applyInArrow(lambda table: tile_links(table, cosine), "a long, b long, n long")
        .checkpoint()
    )
    counts = found.where("b is null").groupBy(F.col("a").alias("entry")).agg(F.sum("n").alias("others"))
    labels = component_labels(found.where("b is not null").select("a", "b")).withColumnRenamed("node", "entry")
    of_node = (
        nodes.join(counts, "entry", "left")
        .join(labels, "entry", "left")
        .select("embedding", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "entry").alias("least"))
    )
    return (
        known.join(of_node, "embedding", "left")
        .select(
            "vec_id",
            F.when(F.col("vec_id").isNotNull(), F.col("links")).otherwise(F.lit(None)).alias("links"),
            F.when(F.col("vec_id").isNotNull(), F.coalesce("least", "vec_id")).alias("component_id"),
        )
        .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), "component_id")
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
    )
