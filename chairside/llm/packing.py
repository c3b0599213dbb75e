"""Packing of tokenized documents into training windows of several lengths.

Each document's tokens, ended by one separator, are routed to the shortest
window length that holds them. Windows are packed from the longest tier down: a
document opens a window of its tier, and the gap behind it is filled with whole
documents of that tier or a shorter one, the longest that fits first. What is left of
the gap takes a part of a document that is longer than the longest window and
has to be cut anyway; only where none waits is a shorter document cut. So every
window but a task's last ones is full. What remains at a task's end goes into ever
shorter windows of a power of two.

A task packs what it reads, without a shuffle; its windows have numbers of their
own. A training step takes the windows of one ``step_group``. Windows are dealt to
the groups of a task from the longest on, each to the group with the fewest tokens,
so groups are alike in tokens and in window lengths.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right, insort
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapreplace

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from chairside.llm.wordpieces import WordCache, read_vocabulary, special_strings

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, window_length long, step_group long"
)
#: Bytes of one token id.
WIDTH = 4


@lru_cache(maxsize=1)
def word_ids(vocabulary: str) -> WordCache:
    """Token ids of a word as little-endian unsigned 32-bit integers."""
    model = Tokenizer.from_str(vocabulary).model
    of_piece = lambda piece: b"".join([token.id.to_bytes(WIDTH, "little") for token in model.tokenize(piece)])
    return WordCache(special_strings(vocabulary), of_piece, lambda token: token.to_bytes(WIDTH, "little"), b"".join)


class Packer:
    """Packs documents into windows; holds those that wait for one.

    ``waiting`` has the documents that fit a window, as ``(tokens, number, doc_id, ids)``,
    sorted, so the longest one that fits a gap is found by bisection. ``long`` has the
    others, as ``(doc_id, start, ids)`` with the number of tokens already packed. A piece
    is ``(doc_id, start, tokens, ids_crc32, doc_tokens)``.
    """

    def __init__(self, tiers: tuple[int, ...], group_tokens: int, first_id: int) -> None:
        self.tiers, self.group_tokens = sorted(tiers), group_tokens
        self.waiting: list[tuple] = []
        self.long: list[tuple] = []
        self.held = self.held_long = self.number = 0
        self.sequence = self.group = first_id
        self.windows: list[tuple[int, list[tuple]]] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        tokens = len(ids) // WIDTH
        self.held += tokens
        if tokens > self.tiers[-1]:
            self.held_long += tokens
            self.long.append((doc_id, 0, ids))
        else:
            self.number += 1
            insort(self.waiting, (tokens, self.number, doc_id, ids), key=lambda x: x[:2])

    def part(self, room: int) -> tuple:
        """The next tokens of a long document, or the head of the shortest one that waits."""
        if not self.long:
            tokens, _, doc_id, ids = self.waiting.pop(0)
            self.long.append((doc_id, 0, ids))
            self.held_long += tokens
        doc_id, start, ids = self.long.pop()
        total = len(ids) // WIDTH
        tokens = min(room, total - start)
        if start + tokens < total:
            self.long.append((doc_id, start + tokens, ids))
        self.held_long -= tokens
        return doc_id, start, tokens, zlib.crc32(ids[start * WIDTH : (start + tokens) * WIDTH]), total

    def whole(self, room: int) -> tuple | None:
        """The longest waiting document that fits."""
        at = bisect_right(self.waiting, room, key=lambda x: x[0]) - 1
        if at < 0:
            return None
        tokens, _, doc_id, ids = self.waiting.pop(at)
        return doc_id, 0, tokens, zlib.crc32(ids), tokens

    def window(self, length: int, cut: bool) -> None:
        """Fill a window, with ``cut`` from long documents as far as they go."""
        content, room = [], length
        while room:
            piece = (None if cut and self.long else self.whole(room)) or self.part(room)
            content.append(piece)
            room -= piece[2]
        self.held -= length
        self.windows.append((length, content))

    def pack(self, keep: int) -> None:
        """Full windows, longest tier first, until no more than ``keep`` tokens wait.

        Long documents fill windows alone while they are more than half of what waits; the rest serves the gaps.
        """
        while self.held > keep and self.held >= self.tiers[0]:
            cut = not self.waiting or 2 * self.held_long > self.held
            needed = self.tiers[-1] if cut else self.waiting[-1][0]
            length = next(tier for tier in self.tiers if tier >= needed)
            self.window(max(tier for tier in self.tiers if tier <= min(length, self.held)), cut)

    def finish(self) -> None:
        self.pack(0)
        while self.held:
            self.window(1 << (self.held.bit_length() - 1), False)

    def dealt(self) -> Iterator[tuple]:
        """The pieces of the windows packed so far, with the windows dealt to step groups."""
        total = sum(length for length, _ in self.windows)
        groups = [(0, self.group + k) for k in range(-(-total // self.group_tokens))]
        for length, content in sorted(self.windows, key=lambda x: -x[0]):
            tokens, group = groups[0]
            heapreplace(groups, (tokens + length, group))
            offset = 0
            for piece in content:
                yield *piece, self.sequence, offset, length, group
                offset += piece[2]
            self.sequence += 1
        self.group += len(groups)
        self.windows = []


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    tiers: tuple[int, ...] = (256, 512, 1024, 2048),
    end_id: int = 1,
    group_tokens: int = 65_536,
    held_tokens: int = 2_000_000,
) -> DataFrame:
    """One row for each piece of a document in a window.

    ``start`` is the piece's place in its document, ``offset`` its place in the
    window ``sequence_id`` of ``window_length`` tokens; ``ids_crc32`` is the
    checksum of its ids as little-endian unsigned 32-bit integers. ``tiers`` are
    powers of two. A task holds up to ``held_tokens`` tokens that wait for a
    window. The windows of a ``step_group`` have about ``group_tokens`` tokens. A null
    or empty text is a document of the end id alone, so every row has a piece, and
    repeated rows have pieces each. A null ``doc_id`` stays null.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer))
    schema = pa.schema([(field.split()[0], pa.int64()) for field in PIECES.split(", ")])
    end = end_id.to_bytes(WIDTH, "little")

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[list[tuple]]:
        words = word_ids(vocabulary.value)
        packer = Packer(tiers, group_tokens, TaskContext.get().partitionId() << 40)
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary())
            found: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), texts, strict=True):
                ids = b"".join(map(words.__getitem__, (text.as_py() or b"").split())) + end
                packer.add(doc_id, ids)
                if packer.held > held_tokens:
                    packer.pack(held_tokens // 2)
                    found += packer.dealt()
            yield found
        packer.finish()
        yield list(packer.dealt())

    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in rows(batches):
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found, strict=True)], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(packed, PIECES)
