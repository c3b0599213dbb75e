"""Groups of documents whose sets of word n-grams are alike, by parity sketches.

A document's sketch is a string of bits in which each n-gram flips one. Two
sketches then differ in at most as many bits as the sets differ in n-grams. The
least similarity bounds that difference by the sets' sizes, so documents of
similar size, in one size band, have their n-grams dealt into more blocks than can
differ: alike documents share a block. For this join a block is the parity of 64-bit
hashes. All documents with a block in common form a candidate group around the
smallest id among them.

Within each group short sketches are compared bit by bit. What they can't rule out
forms tighter groups, whose texts are fetched and verified on the sets themselves.
Equal sets are one node from the start, and only links between nodes that aren't
connected yet are verified, so large groups of copies cost little.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chairside.llm.components import component_labels
from chairside.llm.parcels import bucket_count, by_bucket, dealt, exchanged, opened, parcel
from chairside.llm.vectors import tiled
from chairside.llm.word_hashes import chunks, mixed, slice_hashes, words_of

#: Documents compared with each other in one task at a time.
TILE = 4000
EDGES = pa.schema([("a", pa.int64()), ("b", pa.int64())])
GROUPS = pa.schema([("entry", pa.int64()), ("centre", pa.int64()), ("band", pa.int64()), ("resident", pa.bool_())])
SETS = pa.schema(
    [("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_sum", pa.int64()), ("set_xor", pa.int64()), ("own", pa.int64()), ("sketch", pa.binary())]
)


@dataclass(frozen=True)
class Alike:
    """Sets of ``words``-grams are linked if intersection / union is at least ``percent`` / 100."""

    words: int
    percent: int

    def links(self, common: int, left: int, right: int) -> bool:
        return 100 * common >= self.percent * (left + right - common) > 0

    def band_ends(self) -> np.ndarray:
        """The largest set size of each band; sets that can link are in the same or in neighbouring bands."""
        ends, least = [], 1
        while least < 1 << 40:
            ends.append(least * 100 // self.percent)
            least = ends[-1] + 1
        return np.array(ends, np.int64)

    def difference(self, size: np.ndarray) -> np.ndarray:
        """The most n-grams in which linked sets of up to ``size`` differ."""
        return 2 * size * (100 - self.percent) // (100 + self.percent)


@dataclass(frozen=True)
class Sets:
    """N-gram hashes of several texts, distinct and sorted within each; ``text`` says whose they are."""

    hashes: np.ndarray
    text: np.ndarray
    sizes: np.ndarray


def ngram_sets(texts: list[bytes], n: int) -> Sets:
    """Sets of the texts, letters A to Z lower-cased; a text of fewer than n words has its words as one n-gram."""
    words = words_of(texts, lower=True)
    lengths = words.lasts - words.firsts
    text = np.repeat(np.arange(len(texts)), lengths)
    count = max(len(text) - n + 1, 0)
    whole = np.flatnonzero(text[:count] == text[n - 1 :]) if count else np.zeros(0, np.int64)
    joined = mixed(sum(words.hashes[k : k + count] * np.uint64(2 * k + 3) for k in range(n)))[whole] if count else np.zeros(0, np.uint64)
    short = np.flatnonzero((lengths > 0) & (lengths < n))
    hashes = np.concatenate([joined, slice_hashes(words.hashes, words.firsts[short], words.lasts[short])])
    text = np.concatenate([text[whole], short])
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return Sets(hashes[new], text[new], np.bincount(text[new], minlength=len(texts)))


def set_digests(sets: Sets) -> tuple[np.ndarray, np.ndarray]:
    """Two hashes of each set that don't depend on order; 0 for an empty one."""
    sums, xors = np.zeros(len(sets.sizes), np.uint64), np.zeros(len(sets.sizes), np.uint64)
    filled = np.flatnonzero(sets.sizes)
    if len(filled):
        starts = (np.cumsum(sets.sizes) - sets.sizes)[filled]
        sums[filled] = np.add.reduceat(mixed(sets.hashes + np.uint64(1)), starts)
        xors[filled] = np.bitwise_xor.reduceat(mixed(sets.hashes ^ np.uint64(0x5555)), starts)
    return sums.view(np.int64), xors.view(np.int64)


def sketch_lengths(bands: np.ndarray, alike: Alike) -> np.ndarray:
    """64-bit words of a band's sketches: a power of two, about eight bits for each n-gram that may differ."""
    words = (alike.difference(alike.band_ends()[bands]) + 1) / 8
    return 1 << np.clip(np.ceil(np.log2(words)), 2, 7).astype(np.int64)


def sketches(sets: Sets, lengths: np.ndarray) -> np.ndarray:
    """Parity sketches of ``lengths`` 64-bit words, one after the other."""
    first = (np.cumsum(lengths) - lengths) * 64
    bits = mixed(sets.hashes ^ np.uint64(0xA5A5)) % (lengths[sets.text] * 64).astype(np.uint64)
    flips = np.bincount(first[sets.text] + bits.astype(np.int64), minlength=int(lengths.sum()) * 64)
    return np.packbits((flips & 1).astype(np.uint8))


def document_sets(docs: DataFrame, alike: Alike) -> DataFrame:
    """``doc_id``, ``n_shingles``, two digests of the set, its size band and sketch for each row."""

    def described(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches, 1):
            sets = ngram_sets(texts, alike.words)
            own = np.searchsorted(alike.band_ends(), sets.sizes)
            lengths = sketch_lengths(own, alike)
            ends = np.concatenate([[0], np.cumsum(lengths) * 8]).astype(np.int32)
            sketch = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(ends), pa.py_buffer(sketches(sets, lengths))])
            columns = [batch.column(0), pa.array(sets.sizes), *map(pa.array, set_digests(sets)), pa.array(own), sketch]
            yield pa.RecordBatch.from_arrays(columns, schema=SETS)

    kind = "doc_id long, n_shingles long, set_sum long, set_xor long, own long, sketch binary"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(described, kind)


def block_keys(sets: Sets, chosen: np.ndarray, bands: np.ndarray, alike: Alike) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of the blocks of the chosen texts for a band each, with their text and band.

    There are a quarter more blocks than can differ. That leaves room to skip
    blocks with fewer than two n-grams, which unlike documents share by chance. A
    text with too many of those gives the ones with one n-gram too, and the empty
    ones only if even those are too many.
    """
    differing = alike.difference(alike.band_ends()[bands])
    blocks = differing + 1 + (differing + 3) // 4
    first = np.cumsum(blocks) - blocks
    place = np.full(len(sets.sizes), -1)
    place[chosen] = np.arange(len(chosen))
    owner = place[sets.text]
    hashes, owner = mixed(sets.hashes[owner >= 0] ^ np.uint64(0x3C3C)), owner[owner >= 0]
    block = first[owner] + (hashes % blocks[owner].astype(np.uint64)).astype(np.int64)
    parity = np.zeros(int(blocks.sum()), np.uint64)
    np.bitwise_xor.at(parity, block, mixed(hashes))
    whose = np.repeat(np.arange(len(chosen)), blocks)
    held = np.bincount(block, minlength=len(parity))
    kept = held > 1
    for least in (1, 0):
        too_many = np.bincount(whose[held <= least], minlength=len(chosen)) >= blocks - differing
        kept |= (held == least) & too_many[whose]
    salt = ((np.arange(len(parity)) - first[whose]) * 1000 + bands[whose]).astype(np.uint64)
    return mixed(parity ^ mixed(salt + np.uint64(1)))[kept], chosen[whose[kept]], bands[whose[kept]]


def candidate_groups(docs: DataFrame, alike: Alike) -> DataFrame:
    """``entry``, ``centre``, ``band`` and ``resident``, whether the entry is of the band itself.

    Documents with a common block share a centre, which is in its own group. Near copies
    share many blocks, in as many buckets, so what each bucket finds goes on to the bucket
    of the document, where repeats fall away. Both ways the rows travel as parcels.
    """
    buckets = bucket_count(docs.sparkSession)

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, bytes]]:
        ends = alike.band_ends()
        for batch, texts in chunks(batches, 1):
            ids = batch.column(0).to_numpy()
            sets = ngram_sets(texts, alike.words)
            # One text stands for all with the same set.
            digests = np.stack([*set_digests(sets), sets.sizes])
            order = np.lexsort((ids, *digests))
            new = np.ones(len(order), bool)
            new[1:] = (digests[:, order[1:]] != digests[:, order[:-1]]).any(axis=0)
            chosen = np.sort(order[new])
            own = np.searchsorted(ends, sets.sizes[chosen])
            found = []
            home = np.zeros(len(texts), np.int64)
            home[chosen] = own
            for band in (own, own + 1):
                # Where no n-gram may differ only equal sets link.
                able = (sets.sizes[chosen] > 0) & (alike.difference(ends[band]) > 0)
                if able.any():
                    found.append(block_keys(sets, chosen[able], band[able], alike))
            if found:
                keys, whose, bands = (np.concatenate(column) for column in zip(*found, strict=True))
                for bucket, places in by_bucket((keys % np.uint64(buckets)).astype(np.int64)):
                    yield parcel(bucket, (keys[places], np.diff(ids[whose[places]], prepend=0), (2 * bands + (home[whose] == bands))[places].astype(np.int16)))

    def meet(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, bytes]]:
        parts = [(keys, np.cumsum(steps), bands) for keys, steps, bands in opened(batches)]
        if not parts:
            return
        keys, docs, bands = (np.concatenate(column) for column in zip(*parts, strict=True))
        order = np.lexsort((docs, keys))
        keys, docs, bands = keys[order], docs[order], bands[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        size = np.diff(first, append=len(keys))
        shared = np.repeat(docs[first] != docs[first + size - 1], size)
        rows = distinct_columns(np.stack([docs[shared], np.repeat(docs[first], size)[shared], bands[shared]]))
        for bucket, places in by_bucket((mixed(rows[0].astype(np.uint64)) % np.uint64(buckets)).astype(np.int64)):
            yield parcel(bucket, np.diff(rows[:, places], axis=1, prepend=0))

    def receive(parcels: Iterator[Any]) -> Iterator[pa.RecordBatch]:
        if parts := [np.cumsum(steps, axis=1) for steps in parcels]:
            entry, centre, bands = distinct_columns(np.concatenate(parts, axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(entry), pa.array(centre), pa.array(bands // 2), pa.array(bands % 2 == 1)], schema=GROUPS)

    known = docs.where("doc_id is not null")
    met = dealt(known, [F.col("doc_id").cast("long"), "text"], send)
    return exchanged(met, ["bucket", "parcel"], meet, receive, "entry long, centre long, band long, resident boolean")


def distinct_columns(rows: np.ndarray) -> np.ndarray:
    """The different columns of an array, sorted by their last row first."""
    rows = rows[:, np.lexsort(rows)]
    new = np.ones(rows.shape[1], bool)
    new[1:] = (rows[:, 1:] != rows[:, :-1]).any(axis=0)
    return rows[:, new]


def edge_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([link[k] for link in links], pa.int64()) for k in (0, 1)], schema=EDGES)


@dataclass(frozen=True)
class Tile:
    """Documents that meet: ids, set sizes, sketches, whether they are of the band itself, and their part."""

    ids: np.ndarray
    sizes: np.ndarray
    sketches: list[bytes]
    resident: np.ndarray
    parts: np.ndarray

    def words(self) -> np.ndarray:
        """Sketches of one length; the halves of longer ones are laid over each other."""
        width = min(map(len, self.sketches)) // 8
        return np.stack([np.bitwise_xor.reduce(np.frombuffer(x, np.uint64).reshape(-1, width), axis=0) for x in self.sketches])

    def links(self, alike: Alike, members: list[np.ndarray] | None) -> list[tuple[int, int]]:
        """Links that connect all alike documents; without ``members``, all that the sketches don't rule out."""
        words, label, found = self.words(), np.arange(len(self.ids)), []
        crossing = self.parts.min() != self.parts.max()
        for i in range(len(self.ids) - 1):
            rest = slice(i + 1, None)
            able = (self.resident[rest] | self.resident[i]) & (self.ids[rest] != self.ids[i]) & (label[rest] != label[i])
            if crossing:
                able &= self.parts[rest] != self.parts[i]
            others = np.flatnonzero(able) + i + 1
            distance = np.bitwise_count(words[others] ^ words[i]).sum(axis=1, dtype=np.int64)
            others = others[distance * (100 + alike.percent) <= (self.sizes[others] + self.sizes[i]) * (100 - alike.percent)]
            while len(others := others[label[others] != label[i]]):
                j, others = others[0], others[1:]
                if members is None or alike.links(
                    len(np.intersect1d(members[i], members[j], assume_unique=True)), len(members[i]), len(members[j])
                ):
                    found.append((int(self.ids[i]), int(self.ids[j])))
                    label[label == label[j]] = label[i]
        return found


def compared(tiles: DataFrame, keys: list[str], alike: Alike) -> DataFrame:
    """Links ``a``, ``b`` within each tile, verified on the texts if ``tiles`` has them."""
    with_text = "text" in tiles.columns

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        group = None
        for batch in batches:
            columns = [batch[key].to_numpy() for key in keys]
            new = np.flatnonzero(np.any([column[1:] != column[:-1] for column in columns], axis=0)) + 1
            for begin, end in zip([0, *new], [*new, len(batch)], strict=True):
                if begin == end:
                    continue
                now = [column[begin] for column in columns]
                if held and group != now:
                    yield from meeting(held)
                    held = []
                group = now
                held.append(batch.slice(begin, end - begin))
        if held:
            yield from meeting(held)

    def meeting(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(held)
        if len(rows) > 1:
            number = lambda name: rows[name].to_numpy()
            tile = Tile(number("entry"), number("n_shingles"), rows["sketch"].to_pylist(), rows["resident"].to_numpy(), number("part"))
            members = None
            if with_text:
                sets = ngram_sets([text or b"" for text in rows["text"].cast(pa.large_binary()).to_pylist()], alike.words)
                members = np.split(sets.hashes, np.cumsum(sets.sizes)[:-1])
            if links := tile.links(alike, members):
                yield edge_batch(links)

    dealt = tiles.repartition(bucket_count(tiles.sparkSession), *keys).sortWithinPartitions(*keys)
    return dealt.mapInArrow(link, "a long, b long")


def near_links(groups: DataFrame, nodes: DataFrame, alike: Alike) -> DataFrame:
    """Links that connect all documents of a candidate group whose sketches don't rule them out."""
    keys = ["centre", "band", "low", "high"]
    tiles = tiled(groups, keys[:2], TILE)
    return compared(tiles.join(nodes.withColumnRenamed("doc_id", "entry"), "entry"), keys, alike)


def verified_links(docs: DataFrame, groups: DataFrame, alike: Alike) -> DataFrame:
    """Links that connect the alike documents of each group, verified on their texts.

    ``groups`` has the nodes' columns and ``component``. Each size band of a group is
    compared on its own, with the documents of the band below.
    """
    entries = (
        groups.withColumnRenamed("doc_id", "entry")
        .withColumn("band", F.explode(F.array("own", F.col("own") + 1)))
        .withColumn("resident", F.col("own") == F.col("band"))
    )
    keys = ["component", "band", "low", "high"]
    texts = docs.select(F.col("doc_id").cast("long").alias("entry"), "text")
    return compared(texts.join(tiled(entries, keys[:2], TILE), "entry"), keys, alike)


def similar_groups(docs: DataFrame, alike: Alike) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``docs``.

    ``component_id`` is the smallest id that the document reaches by links, its own
    included. Words are runs without ASCII white space, with A to Z lower-cased. A null or
    empty text has no n-grams and no links. An id stands for one node of the links: where
    different texts share one, what links to either links to both. A row without an id
    belongs to no group and has a null component.
    """
    sets = document_sets(docs, alike).checkpoint()
    same = ["n_shingles", "set_sum", "set_xor"]
    nodes = sets.where("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(
        F.min("doc_id").alias("doc_id"), F.first("own").alias("own"), F.first("sketch").alias("sketch")
    )
    described = nodes.select("doc_id", "n_shingles", "own", "sketch")
    # Dealing groups into tiles reads them twice.
    groups = candidate_groups(docs, alike).checkpoint()
    near = component_labels(near_links(groups, described, alike)).withColumnRenamed("node", "doc_id")
    near = near.unionByName(near.select(F.col("component").alias("doc_id"), "component").distinct())
    labels = component_labels(verified_links(docs, described.join(near, "doc_id"), alike)).withColumnRenamed("node", "doc_id")
    of_set = nodes.join(labels, "doc_id", "left").select(*same, F.coalesce("component", "doc_id").alias("component_id"))
    return sets.join(of_set, same, "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    )
