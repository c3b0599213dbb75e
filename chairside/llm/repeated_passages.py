"""Removal of passages that an earlier document already holds.

A window is a fixed number of consecutive words. Its minimiser is the least hash
of the short word runs in it, so equal windows have equal minimisers, and
neighbouring windows mostly share one. Consecutive windows with one minimiser
travel as one string to the minimiser's bucket: a few words for each window
instead of all of them. The bucket sorts its windows and finds, for each, the
first document that holds it.

Of equal strings in a chunk of the input only those of the first document
travel. The others are already known to be repeated, so a passage that very many
documents share reaches its bucket once for each chunk.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from chairside.llm.parcels import bucket_count, by_bucket, exchanged, parcel
from chairside.llm.word_hashes import chunks, mixed, slice_hashes, words_of

#: Words in the runs whose least hash is the minimiser.
RUN = 3
RANGES = pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])


def least_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` consecutive values."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return values if span == width else np.minimum(values[: span - width], values[width - span :])


def minimisers(hashes: np.ndarray, window: int) -> np.ndarray:
    """The minimiser of the window from each word on."""
    run = min(RUN, window)
    count = len(hashes) - run + 1
    mixed_runs = mixed(sum(hashes[k : k + count] * np.uint64(2 * k + 3) for k in range(run)))
    return least_in_window(mixed_runs, window - run + 1)


def merged_ranges(docs: np.ndarray, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
    """Word ranges as rows, those that touch within a document as one."""
    order = np.lexsort((starts, hashes, docs))
    docs, hashes, starts, ends = docs[order], hashes[order], starts[order], ends[order]
    apart = np.ones(len(docs), bool)
    apart[1:] = (docs[1:] != docs[:-1]) | (hashes[1:] != hashes[:-1]) | (starts[1:] > ends[:-1])
    first = np.flatnonzero(apart)
    last = np.maximum.reduceat(ends, first) if len(first) else ends
    return pa.RecordBatch.from_arrays(
        [pa.array(docs[first]), pa.array(hashes[first]), pa.array(starts[first].astype(np.int32)), pa.array(last.astype(np.int32))],
        schema=RANGES,
    )


def packed_windows(batches: Iterable[pa.RecordBatch], window: int, buckets: int) -> Iterator[tuple[int, bytes]]:
    """Strings of windows for each bucket, and ranges found to be repeated within a chunk."""
    for batch, texts in chunks(batches, 2):
        words = words_of(texts)
        if len(words.hashes) < window:
            continue
        least = minimisers(words.hashes, window)
        text = np.repeat(np.arange(len(texts)), words.lasts - words.firsts)
        valid = np.flatnonzero(text[: len(least)] == text[window - 1 :])
        if not len(valid):
            continue
        new = (np.diff(valid, prepend=-2) != 1) | (np.diff(least[valid], prepend=least[valid[0]] + np.uint64(1)) != 0)
        first = valid[new]
        last = np.append(valid[np.flatnonzero(new)[1:] - 1], valid[-1]) + window
        doc = batch.column(0).to_numpy()[text[first]]
        text_hash = batch.column(1).to_numpy()[text[first]]
        start = (first - words.firsts[text[first]]).astype(np.int32)
        content = slice_hashes(words.hashes, first, last)
        order = np.lexsort((doc, content))
        groups = np.diff(content[order], prepend=content[order[0]] + np.uint64(1)) != 0
        earliest = doc[order[groups]][np.cumsum(groups) - 1]
        repeated = np.zeros(len(first), bool)
        repeated[order] = doc[order] > earliest
        if repeated.any():
            known = merged_ranges(doc[repeated], text_hash[repeated], start[repeated], (start + last - first)[repeated])
            yield parcel(int(doc[0] % buckets), known)
        going = np.flatnonzero(~repeated)
        begins, ends = words.starts[first].tolist(), words.ends[last - 1].tolist()
        for bucket, places in by_bucket((least[first[going]] % np.uint64(buckets)).astype(np.int64)):
            chosen = going[places]
            joined = b"\n".join([words.data[begins[k] : ends[k]] for k in chosen.tolist()])
            yield parcel(bucket, (np.diff(doc[chosen], prepend=0), text_hash[chosen], start[chosen], (last - first)[chosen].astype(np.int32), joined))


def repeated_windows(parcels: Iterator[Any], window: int) -> Iterator[pa.RecordBatch]:
    """Ranges of words in windows that an earlier document holds too."""
    parts = []
    for content in parcels:
        if isinstance(content, pa.RecordBatch):
            yield content
            continue
        steps, text_hash, start, length, joined = content
        words = words_of([joined])
        run = np.repeat(np.arange(len(length)), length)
        at = np.flatnonzero(run[: len(run) - window + 1] == run[window - 1 :])
        place = (at - (np.cumsum(length) - length)[run[at]] + start[run[at]]).astype(np.int32)
        # The minimiser tells apart windows whose hashes are equal by chance.
        parts.append((slice_hashes(words.hashes, at, at + window), minimisers(words.hashes, window)[at], np.cumsum(steps)[run[at]], text_hash[run[at]], place))
    if not parts:
        return
    content, least, doc, text_hash, place = (np.concatenate(column) for column in zip(*parts, strict=True))
    parts.clear()
    order = np.argsort(content)
    edge = np.ones(len(order), bool)
    edge[1:] = (content[order[1:]] != content[order[:-1]]) | (least[order[1:]] != least[order[:-1]])
    first = np.minimum.reduceat(doc[order], np.flatnonzero(edge))
    repeated = order[doc[order] > first[np.cumsum(edge) - 1]]
    yield merged_ranges(doc[repeated], text_hash[repeated], place[repeated], place[repeated] + window)


def repeated_ranges(docs: DataFrame, window: int = 13) -> DataFrame:
    """``doc_id``, ``text_hash``, ``start`` and ``end`` (in words) of repeated passages; ranges may overlap."""
    buckets = bucket_count(docs.sparkSession)
    return exchanged(
        docs.where("doc_id is not null"),
        [F.col("doc_id").cast("long"), F.hash("text").alias("text_hash"), "text"],
        lambda batches: packed_windows(batches, window, buckets),
        lambda parcels: repeated_windows(parcels, window),
        "doc_id long, text_hash int, start int, end int",
    )


def without_ranges(text: Column, ranges: Column) -> Column:
    """``n_words``, ``n_removed`` and the ``kept`` words, joined by one space."""
    kind = StructType([StructField("n_words", LongType()), StructField("n_removed", LongType()), StructField("kept", StringType())])

    @F.arrow_udf(kind)
    def kept(texts: pa.Array, lists: pa.Array) -> pa.Array:
        totals, removed, rest = [], [], []
        for value, spans in zip(texts.cast(pa.large_binary()), lists, strict=True):
            words = (value.as_py() or b"").split()
            left, free = [], 0
            for start, end in sorted((span["start"], span["end"]) for span in spans.as_py() or ()):
                left += words[free : max(start, free)]
                free = max(free, end)
            left += words[free:]
            totals.append(len(words))
            removed.append(len(words) - len(left))
            rest.append(b" ".join(left))
        columns = [pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(rest, pa.binary()).cast(pa.string())]
        return pa.StructArray.from_arrays(columns, kind.names)

    return kept(text, ranges)


def remove_repeats(docs: DataFrame, window: int = 13) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept`` for each row of ``docs``.

    A word goes if it lies in a window of ``window`` words that also starts in a
    document with a smaller ``doc_id``, judged on the given texts. A null text has
    no words. Rows that share an id don't remove each other's words; a row
    without an id neither loses words nor takes them from others.
    """
    ranges = (
        repeated_ranges(docs, window)
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    )
    rows = docs.select(F.col("doc_id").cast("long"), F.hash("text").alias("text_hash"), "text")
    joined = rows.join(ranges, ["doc_id", "text_hash"], "left")
    return joined.select("doc_id", without_ranges(F.col("text"), F.col("ranges")).alias("result")).select("doc_id", "result.*")
