"""Stretches of a text that repeat with a period, found in tiles of many scales.

Words q apart are compared for every period q. Periods from P up to 2P form an octave. A
run of three periods holds a whole block of P words that starts at a multiple of P and
equals the block q words on, so an octave needs one comparison for each word of a text.

A text is cut into overlapping tiles for each octave, long periods in larger tiles. Each
tile is solved on its own: blocks that match are stretched both ways from their
boundaries as far as words agree, which is what a Z-function gives at a boundary. The
pieces found go to their document and period, where those that meet are joined.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chairside.llm.parcels import SCHEMA, bucket_count, by_bucket, exchanged, opened, parcel
from chairside.llm.word_hashes import FACTOR, INVERSE, chunks, mixed, powers, words_of

#: Shortest blocks compared; periods below this number are one octave.
LEAST = 8
#: Words of a tile for the short octaves; each longer octave has tiles of twice the size.
TILE = 32_768
PIECES = pa.schema([(name, pa.int64()) for name in ("doc_id", "text_hash", "period", "start", "stop")])


@dataclass(frozen=True)
class Repeats:
    """Runs have at least ``words`` words and ``times`` times their smallest period; ``times`` is 3 or more."""

    words: int = 24
    times: int = 3

    def agreeing(self, period: np.ndarray) -> np.ndarray:
        """Words in a row that must equal the one a period later."""
        return np.maximum(self.words - period, (self.times - 1) * period)


def octaves(longest: int) -> list[int]:
    """The first period of each octave that has periods up to ``longest``."""
    return [1, *(LEAST << k for k in range((longest // LEAST).bit_length()))]


class Blocks:
    """Compares slices of an array of word numbers by running sums of their hashes."""

    def __init__(self, words: np.ndarray):
        self.size = len(words)
        self.sums = np.zeros(self.size + 1, np.uint64)
        np.cumsum(mixed(words.astype(np.uint64) + np.uint64(1)) * powers(FACTOR, self.size), out=self.sums[1:])
        self.inverse = powers(INVERSE, self.size + 1)

    def equal(self, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
        one, other = self.sums[a + length] - self.sums[a], self.sums[b + length] - self.sums[b]
        return one * self.inverse[a] == other * self.inverse[b]

    def matches(self, octave: int, until: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Period, start and end of stretches below ``until`` in which words equal those a period later."""
        block, shift = max(octave, LEAST), octave if octave > 1 else 0
        rows = max((until - block - octave) // block + 1, 0)
        # Row by row, places behind a block at the distances of the octave; 0 stands for those behind the end.
        hashes = np.zeros(rows * block + shift, np.uint64)
        real = min(len(hashes), until - block + 1) if rows else 0
        hashes[:real] = (self.sums[block : real + block] - self.sums[:real]) * self.inverse[:real]
        same = hashes[: rows * block : block, None] == hashes[shift:].reshape(rows, block)
        same[:, 0] &= octave > 1
        periods, at = np.nonzero(same.T)
        first = np.ones(len(at), bool)
        first[1:] = (np.diff(at) != 1) | (np.diff(periods) != 0)
        last = np.append(first[1:], True)[: len(at)]
        return self.stretched(block, periods[first] + shift, at[first] * block, at[last] * block + block)

    def stretched(self, block: int, periods: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The stretches with the agreeing words before and after them, fewer than a block each way."""
        step = block
        while step := step // 2:
            able = np.flatnonzero(start >= step)
            able = able[self.equal(start[able] - step, start[able] - step + periods[able], step)]
            start[able] -= step
            able = np.flatnonzero(stop + periods + step <= self.size)
            able = able[self.equal(stop[able], stop[able] + periods[able], step)]
            stop[able] += step
        return periods, start, stop


@dataclass(frozen=True)
class Tile:
    """Parts of texts, longest first, and the octaves to look for in them.

    ``words`` numbers the words of all parts; a number used once parts them. A row of ``parts`` has
    the document, the hash of its text, the part's first word there, its number of words,
    and whether it begins and ends the text.
    """

    words: np.ndarray
    parts: np.ndarray
    octaves: list[int]

    def pieces(self, wanted: Repeats) -> pa.RecordBatch:
        """Stretches that are long enough or may go on in another tile."""
        blocks, sizes = Blocks(self.words), self.parts[:, 3]
        firsts = np.cumsum(sizes + 1) - sizes - 1
        found = [np.zeros((3, 0), np.int64)]
        for octave in self.octaves:
            # Only parts that can hold so many periods; they come first.
            if fitting := np.count_nonzero(sizes >= wanted.times * octave):
                found.append(np.stack(blocks.matches(octave, int(firsts[fitting - 1] + sizes[fitting - 1] + 1))))
        period, start, stop = np.concatenate(found, axis=1)
        part = np.searchsorted(firsts, start, "right") - 1
        doc, text, offset, size, begins, ends = self.parts[part].T
        start, stop = start - firsts[part], stop - firsts[part]
        whole = ((start > 0) | (begins == 1)) & ((stop + period < size) | (ends == 1))
        kept = np.flatnonzero(~whole | (stop - start >= wanted.agreeing(period)))
        # A multiple of a period covers the same words; a stretch of a period tells them apart.
        kept = kept[np.lexsort((period[kept], (stop + period)[kept], start[kept], part[kept]))]
        place = np.stack([part[kept], start[kept], (stop + period)[kept]])
        again = np.zeros(len(kept), bool)
        again[1:] = (place[:, 1:] == place[:, :-1]).all(axis=0)
        kept = kept[~again | (stop - start < period)[kept]]
        columns = doc[kept], text[kept], period[kept], (start + offset)[kept], (stop + offset)[kept]
        return pa.RecordBatch.from_arrays([pa.array(column) for column in columns], schema=PIECES)


def numbered(hashes: np.ndarray, parts: list[tuple[int, int]]) -> np.ndarray:
    """The words of each part as small numbers, with a number of its own after each part."""
    joined = np.concatenate([hashes[begin:end] for begin, end in parts])
    distinct, numbers = np.unique(joined, return_inverse=True)
    cuts = np.cumsum([end - begin for begin, end in parts])
    numbers = np.insert(numbers, cuts, len(distinct) + np.arange(len(parts)))
    return numbers.astype(np.uint16 if len(distinct) + len(parts) < 1 << 16 else np.uint32)


def tiles_of(hashes: np.ndarray, firsts: np.ndarray, lasts: np.ndarray, ids: np.ndarray, texts: np.ndarray, wanted: Repeats) -> Iterator[Tile]:
    """Tiles of some texts; short texts share one."""
    sizes = lasts - firsts
    able = np.flatnonzero(sizes >= wanted.words)
    able = able[np.argsort(-sizes[able], kind="stable")]
    short = able[sizes[able] <= TILE]
    if len(short):
        parts = np.stack([ids[short], texts[short], np.zeros_like(short), sizes[short], np.ones_like(short), np.ones_like(short)], axis=1)
        yield Tile(numbered(hashes, list(zip(firsts[short], lasts[short], strict=True))), parts, octaves(int(sizes[short[0]]) // wanted.times))
    for k in able[sizes[able] > TILE]:
        size, todo = int(sizes[k]), octaves(int(sizes[k]) // wanted.times)
        length = TILE
        while todo:
            # Neighbours overlap by four blocks: the longest period, and two blocks that both compare.
            now = todo if length >= size else [octave for octave in todo if octave <= length // 16]
            for begin in range(0, max(size - length // 4, 1), length - length // 4):
                end = min(begin + length, size)
                part = np.array([[ids[k], texts[k], begin, end - begin, begin == 0, end == size]], np.int64)
                yield Tile(numbered(hashes, [(firsts[k] + begin, firsts[k] + end)]), part, now)
            todo, length = todo[len(now) :], 2 * length


def keyed(docs: DataFrame) -> DataFrame:
    """Texts with what tells them apart; the id -1 stands for none."""
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("key"), "text", F.xxhash64("text").alias("text_hash"), "doc_id")


def periodic_runs(docs: DataFrame, wanted: Repeats = Repeats()) -> DataFrame:
    """``doc_id``, ``text_hash``, ``start``, ``length`` and ``period`` of each run in each text.

    A run is a stretch of words with a smallest period that no neighbouring word extends.
    Words are runs of bytes other than ASCII white space, numbered from 0. Rows that share an
    id are told apart by ``text_hash``; a missing id is -1.
    """
    buckets = bucket_count(docs.sparkSession)

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, bytes]]:
        for batch, texts in chunks(batches, 1):
            words = words_of(texts)
            for tile in tiles_of(words.hashes, words.firsts, words.lasts, batch.column(0).to_numpy(), batch.column(2).to_numpy(), wanted):
                yield parcel(zlib.crc32(tile.parts.tobytes()) % buckets, tile)

    def receive(tiles: Iterator[Tile]) -> Iterator[pa.RecordBatch]:
        for tile in tiles:
            yield tile.pieces(wanted)

    pieces = exchanged(keyed(docs), ["key", "text", "text_hash"], send, receive, ", ".join(f"{name} long" for name in PIECES.names))
    same = Window.partitionBy("doc_id", "text_hash", "period").orderBy("start", "stop")
    apart = F.col("start") > F.max("stop").over(same.rowsBetween(Window.unboundedPreceding, -1))
    stretches = (
        pieces.withColumn("apart", F.coalesce(apart.cast("int"), F.lit(0)))
        .withColumn("number", F.sum("apart").over(same.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "text_hash", "period", "number")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
    )
    long = F.col("stop") - F.col("start") >= F.greatest(F.lit(wanted.words) - F.col("period"), (wanted.times - 1) * F.col("period"))
    length = (F.col("stop") - F.col("start") + F.col("period")).alias("length")
    return stretches.where(long).groupBy("doc_id", "text_hash", "start", length).agg(F.min("period").alias("period"))


def collapsed(text: bytes, runs: np.ndarray) -> bytes:
    """The text's words, joined by a space, without those that a run holds after its first period."""
    words = text.split()
    if len(runs):
        start, period, length = runs.T
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, start + period, 1)
        np.add.at(edges, start + length, -1)
        words = [words[k] for k in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
    return b" ".join(words)


def collapse_runs(docs: DataFrame, wanted: Repeats = Repeats()) -> DataFrame:
    """``doc_id``, ``runs`` and the ``collapsed`` text, which keeps one period of each run, for each row.

    ``runs`` are structs of ``start``, ``period`` and ``length``, sorted in this order. A null text counts as
    empty; it and texts without runs have an empty list. Texts meet their runs as compressed parcels.
    """
    buckets = bucket_count(docs.sparkSession)
    run = F.struct("start", "period", "length")
    found = periodic_runs(docs, wanted).groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_list(run)).alias("runs"))

    def sent_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches, 1):
            keys, hashes = batch.column(0).to_numpy(), batch.column(2).to_numpy()
            missing = np.array(batch.column(3).is_null())
            for bucket, places in by_bucket(bucket_of(keys, hashes, buckets)):
                yield parcel_row(bucket, 1, [(int(keys[k]), int(hashes[k]), bool(missing[k]), texts[k]) for k in places])

    def sent_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, hashes, runs = batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(2)
            for bucket, places in by_bucket(bucket_of(keys, hashes, buckets)):
                yield parcel_row(bucket, 0, [(int(keys[k]), int(hashes[k]), run_array(runs[int(k)].values)) for k in places])

    def joined(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: dict[tuple[int, int], np.ndarray] = {}
        none = np.zeros((0, 3), np.int64)
        for batch in batches:
            for kind, content in zip(batch.column(2).to_pylist(), opened([batch]), strict=True):
                if kind == 0:
                    runs.update({(key, text): rows for key, text, rows in content})
                    continue
                own = [runs.get((key, text), none) for key, text, *_ in content]
                ids = pa.array([None if missing else key for key, _, missing, _ in content], pa.int64())
                texts = [collapsed(text, rows).decode() for (*_, text), rows in zip(content, own, strict=True)]
                lists = pa.array([[dict(zip(("start", "period", "length"), row, strict=True)) for row in rows.tolist()] for rows in own], RUNS)
                yield pa.RecordBatch.from_arrays([ids, lists, pa.array(texts)], names=["doc_id", "runs", "collapsed"])

    parcels = "bucket int, parcel binary, kind int"
    both = keyed(docs).select("key", "text", "text_hash", "doc_id").mapInArrow(sent_texts, parcels).unionByName(found.mapInArrow(sent_runs, parcels))
    # The runs of a bucket come before its texts.
    dealt = both.repartitionById(buckets, "bucket").sortWithinPartitions("kind")
    return dealt.mapInArrow(joined, "doc_id long, runs array<struct<start: long, period: long, length: long>>, collapsed string")


RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "period", "length")]))


def run_array(rows: pa.StructArray) -> np.ndarray:
    return np.stack([rows.field(k).to_numpy() for k in range(3)], axis=1)


def bucket_of(keys: np.ndarray, hashes: np.ndarray, buckets: int) -> np.ndarray:
    return (mixed(keys.view(np.uint64) ^ mixed(hashes.view(np.uint64))) % np.uint64(buckets)).astype(np.int64)


def parcel_row(bucket: int, kind: int, content: list[Any]) -> pa.RecordBatch:
    number, body = parcel(bucket, content)
    return pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([body], pa.binary()), pa.array([kind], pa.int32())], names=[*SCHEMA.names, "kind"])



def run_report(docs: DataFrame, wanted: Repeats = Repeats()) -> DataFrame:
    """Number of runs of each row's text, the one with most periods, and digests of all runs and of the collapsed text.

    Of runs with equally many periods the first counts, then the one of the shortest period.
    Without runs its four columns are null. ``exponent_milli`` is a thousand times its length
    over its period, rounded down.
    """
    more = lambda one, other: one["length"] * other["period"] > other["length"] * one["period"]
    longest = F.reduce("runs", F.get("runs", F.lit(0)), lambda held, run: F.when(more(run, held), run).otherwise(held))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    return collapse_runs(docs, wanted).select("*", longest.alias("most")).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", F.transform(lines, lambda line: F.concat(line, F.lit("\n")))), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
