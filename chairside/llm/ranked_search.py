"""Ranked search over a length-stratified index.

A document's score for a term falls with its length only through one integer, its
normaliser. The index puts documents of equal normaliser into one stratum, and within
it the postings of each term by how often the document holds the term. Then the
impact of a posting depends on that count alone and is worked out once for each count.

The greatest counts in a stratum bound every score that it can give. A search visits
strata from the highest bound down and leaves out those below the worst of the results
it holds, so the results are exact.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from chairside.llm.parcels import bucket_count, by_bucket, exchanged, parcel
from chairside.llm.word_hashes import chunks, words_of
from chairside.session import checkpoint_root

#: Runs of these characters are terms: ASCII letters and digits, and all beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
GAPS = np.array([code < 128 and not chr(code).isalnum() for code in range(256)])
#: Postings gathered before they are written as strata, which bounds a task's memory.
STRATA_POSTINGS = 4_000_000
#: Queries searched for in one pass over the index.
QUERY_BLOCK = 5000
STRATA = pa.schema([
    ("m", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("terms", pa.list_(pa.int64())),
    ("ends", pa.list_(pa.int32())), ("docs", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32())),
])
FOUND = pa.schema([("item_id", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())])


@dataclass(frozen=True)
class Index:
    """Strata as a stored table, with the number of documents that hold a term and of all their terms.

    A row has a normaliser ``m``, its documents and distinct ``terms``. The postings of a term
    end at its place in ``ends``; ``docs`` and ``counts`` hold them, highest count first.
    """

    strata: DataFrame
    n_docs: int
    n_terms: int


def stratum_rows(m: np.ndarray, ids: np.ndarray, sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """One row for each ``m``; document k has ``sizes[k]`` of the terms and counts, which follow each other."""
    rows: list[tuple] = []
    owner = np.repeat(np.arange(len(ids)), sizes)
    for value, places in by_bucket(m):
        local = np.full(len(ids), -1, np.int32)
        local[places] = np.arange(len(places))
        held = np.flatnonzero(local[owner] >= 0) if len(places) < len(ids) else np.arange(len(owner))
        held = held[np.lexsort((-counts[held], terms[held]))]
        distinct, starts = np.unique(terms[held], return_index=True)
        ends = np.append(starts[1:], len(held)).astype(np.int32)
        rows.append((value, ids[places], distinct, ends, local[owner[held]], counts[held].astype(np.int32)))
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows, strict=True), STRATA, strict=True)], schema=STRATA)


def build_index(docs: DataFrame) -> Index:
    """Indexes every row of ``docs`` that has an id and a term; a null text has none.

    Rows that share an id are indexed each by its own text. Strata are dealt out by
    their number of terms: small ones share a task and large ones are split.
    """
    known = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    lengths = known.select(F.regexp_count("text", F.lit(TERM)).alias("n")).where("n > 0").groupBy("n").agg(F.count("*").alias("docs")).checkpoint()
    n_docs, n_terms = lengths.agg(F.coalesce(F.sum("docs"), F.lit(0)), F.coalesce(F.sum(F.col("docs") * F.col("n")), F.lit(0))).first()
    buckets = bucket_count(docs.sparkSession)
    normaliser = lambda n: 10 + 90 * n * n_docs // max(n_terms, 1)
    shares = [k / buckets for k in range(1, buckets)] or [1.0]
    cuts = np.array(lengths.agg(F.percentile("n", F.lit(shares), F.col("docs") * F.col("n"))).first()[0] or [0.0])
    cuts = normaliser(np.floor(cuts).astype(np.int64))

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, bytes]]:
        for batch, texts in chunks(batches, 1):
            words = words_of(texts, lower=True, gaps=GAPS)
            lengths = words.lasts - words.firsts
            order = np.lexsort((words.hashes, owner := np.repeat(np.arange(len(texts)), lengths)))
            hashes, owner = words.hashes[order], owner[order]
            starts = np.flatnonzero(np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])])[: len(hashes)])
            counts, owner, terms = np.diff(starts, append=len(hashes)), owner[starts], hashes[starts].view(np.int64)
            m, ids = normaliser(lengths), batch.column(0).to_numpy()
            low, high = np.searchsorted(cuts, m), np.searchsorted(cuts, m, "right")
            dealt = np.where(lengths > 0, low + ids % (high - low + 1), -1)
            ends = np.cumsum(sizes := np.bincount(owner, minlength=len(texts)))
            for bucket, places in by_bucket(dealt[filled := np.flatnonzero(dealt >= 0)]):
                places = filled[places]
                held = np.concatenate([np.arange(ends[k] - sizes[k], ends[k]) for k in places])
                yield parcel(bucket, (m[places], ids[places], sizes[places], terms[held], counts[held].astype(np.uint32)))

    def receive(parcels: Iterator[Any]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], 0
        for content in parcels:
            waiting.append(content)
            held += len(content[3])
            if held >= STRATA_POSTINGS:
                yield stratum_rows(*map(np.concatenate, zip(*waiting, strict=True)))
                waiting, held = [], 0
        if waiting:
            yield stratum_rows(*map(np.concatenate, zip(*waiting, strict=True)))

    kind = "m long, doc_ids array<long>, terms array<long>, ends array<int>, docs array<int>, counts array<int>"
    folder = f"{checkpoint_root(docs.sparkSession)}/search-index-{uuid.uuid4().hex}"
    exchanged(known, ["doc_id", "text"], send, receive, kind).write.parquet(folder)
    return Index(docs.sparkSession.read.schema(kind).parquet(folder), n_docs, n_terms)


@F.arrow_udf(ArrayType(LongType()))
def distinct_terms(texts: pa.Array) -> pa.Array:
    """Hashes of the distinct terms of each text."""
    words = words_of([text or b"" for text in texts.cast(pa.large_binary()).to_pylist()], lower=True, gaps=GAPS)
    return pa.array([np.unique(words.hashes[a:b]).view(np.int64) for a, b in zip(words.firsts, words.lasts, strict=True)], pa.list_(pa.int64()))


def term_weight(n_docs: int, holding: Column) -> Column:
    """Weight of a term that ``holding`` of the documents hold."""
    return F.floor(1000 * F.log(F.lit(2.0 * n_docs + 2) / (2 * holding + 1)))


def weighted_queries(index: Index, queries: DataFrame) -> DataFrame:
    """``item_id`` and the terms of each query that some document holds, with their weights."""
    wanted = queries.select("item_id", F.explode(distinct_terms("text")).alias("term")).distinct()
    ends = F.transform("ends", lambda end, k: end - F.when(k > 0, F.get("ends", k - 1)).otherwise(0))
    holding = index.strata.select(F.explode(F.arrays_zip("terms", ends.alias("n"))).alias("of")).select("of.terms", F.col("of.n").alias("n"))
    holding = holding.groupBy(F.col("terms").alias("term")).agg(F.sum("n").alias("docs"))
    weighed = wanted.join(holding, "term").select("item_id", F.struct("term", term_weight(index.n_docs, F.col("docs")).alias("weight")).alias("of"))
    return weighed.groupBy("item_id").agg(F.collect_list("of").alias("terms"))


@dataclass(frozen=True)
class Stratum:
    """One row of the index beside the terms of a block of queries."""

    doc_ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    docs: np.ndarray
    impacts: np.ndarray

    @classmethod
    def of(cls, row: dict[str, Any], vocabulary: np.ndarray) -> Stratum:
        """Postings of ``vocabulary``, a sorted array; those of a term that isn't here are empty."""
        terms, ends, counts = row["terms"], row["ends"].astype(np.int64), row["counts"]
        place = np.minimum(np.searchsorted(terms, vocabulary), len(terms) - 1)
        found = terms[place] == vocabulary
        starts = np.concatenate([[0], ends[:-1]])
        values, which = np.unique(counts, return_inverse=True)
        values = values.astype(np.int64)
        impact = 1_000_000_000 * values // (1000 * values + 8 * row["m"])
        return cls(row["doc_ids"], np.where(found, starts[place], 0), np.where(found, ends[place], 0), row["docs"], impact[which])

    def greatest(self) -> np.ndarray:
        """The highest impact of each term of the vocabulary, which is its first posting's."""
        return np.where(self.ends > self.starts, self.impacts[np.minimum(self.starts, len(self.impacts) - 1)], 0)

    def scores(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        totals = np.zeros(len(self.doc_ids), np.int64)
        for term, weight in zip(terms, weights, strict=True):
            part = slice(self.starts[term], self.ends[term])
            totals[self.docs[part]] += weight * self.impacts[part]
        return totals


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores above 0, equal ones by ascending id."""
    able = np.flatnonzero(scores > 0)
    if len(able) > k:
        able = able[scores[able] >= np.partition(scores[able], -k)[-k]]
    able = able[np.lexsort((ids[able], -scores[able]))][:k]
    return scores[able], ids[able]


def visited(index: Index, block: list[Row], k: int) -> DataFrame:
    """The best k documents of each task for each query of the block."""
    items = np.array([row.item_id if row.item_id is not None else -1 for row in block])
    missing = np.array([row.item_id is None for row in block])
    sizes = np.array([len(row.terms) for row in block])
    terms = np.array([of.term for row in block for of in row.terms], np.int64)
    weights = np.array([of.weight for row in block for of in row.terms], np.int64)
    vocabulary, place = np.unique(terms, return_inverse=True)
    firsts = np.cumsum(sizes) - sizes

    def visit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(items)
        for batch in batches:
            rows = [{name: value if name == "m" else np.array(value.values) for name, value in zip(batch.schema.names, row, strict=True)}
                    for row in zip(batch.column(0).to_pylist(), *batch.columns[1:], strict=True)]
            strata = [Stratum.of(row, vocabulary) for row in rows]
            if not strata:
                continue
            bounds = np.stack([np.add.reduceat(weights * stratum.greatest()[place], firsts) for stratum in strata])
            for item, order in enumerate(np.argsort(-bounds, axis=0, kind="stable").T):
                own = slice(firsts[item], firsts[item] + sizes[item])
                for at in order:
                    scores, ids = held[item]
                    if bounds[at, item] < (scores[-1] if len(scores) == k else 1):
                        break
                    new = strata[at].scores(place[own], weights[own])
                    held[item] = best(np.concatenate([scores, new]), np.concatenate([ids, strata[at].doc_ids]), k)
        counts = [len(scores) for scores, _ in held]
        columns = [np.repeat(items, counts), *(np.concatenate([pair[n] for pair in held]) for n in (1, 0))]
        first = pa.array(columns[0], pa.int64(), mask=np.repeat(missing, counts))
        yield pa.RecordBatch.from_arrays([first, *(pa.array(column, pa.int64()) for column in columns[1:])], schema=FOUND)

    return index.strata.mapInArrow(visit, "item_id long, doc_id long, score long")


def search(index: Index, queries: DataFrame, k: int = 10) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of each query's k best documents with a score above 0.

    ``queries`` has ``item_id`` and ``text``; rows that share an id are one query with the
    terms of all of them. Equal scores go by ascending ``doc_id``. A query without a term that
    a document holds has no rows. Queries are taken in blocks of a fixed size, so any number
    of them can be searched for.
    """
    found = index.strata.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    rows = weighted_queries(index, queries.select(F.col("item_id").cast("long"), "text")).toLocalIterator()
    while block := list(islice(rows, QUERY_BLOCK)):
        found = found.unionByName(visited(index, block, k))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
