"""Words of many texts at once, as numpy arrays of hashes.

A word is a run of bytes other than the six ASCII white-space characters, or than
others that the caller names. Its 64-bit hash is a polynomial over its bytes, taken
from running sums over all texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Text bytes hashed at once; the arrays for them take some 40 times as much memory.
CHUNK_BYTES = 2_000_000
#: An odd factor with two low bits set, so that its powers stay apart, and its inverse modulo 2**64.
FACTOR = 0x9E3779B97F4A7C17
INVERSE = pow(FACTOR, -1, 1 << 64)
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
BYTE_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads each value over all 64 bits, one to one."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=2)
def grown_powers(base: int, bits: int) -> np.ndarray:
    powers = np.full(1 << bits, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


def powers(base: int, count: int) -> np.ndarray:
    return grown_powers(base, max(count, CHUNK_BYTES).bit_length())[:count]


def slice_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each slice of ``values``; equal contents have equal hashes wherever they stand."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(FACTOR, len(values)), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * powers(INVERSE, len(values) + 1)[starts])


@dataclass(frozen=True)
class Words:
    """Words of joined texts: hashes, places in ``data``, and each text's first word and end."""

    data: bytes
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray


def words_of(texts: list[bytes], lower: bool = False, gaps: np.ndarray = SPACE) -> Words:
    """Words between bytes for which ``gaps`` is true; the line feed must be one of them."""
    data = b"\n".join(texts)
    data = data.lower() if lower else data  # of bytes: A to Z only
    codes = np.frombuffer(data, np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate([[True], gaps[codes], [True]])))
    starts, ends = edges[::2], edges[1::2]
    begins = np.cumsum([0, *[len(text) + 1 for text in texts]])
    bounds = np.searchsorted(starts, begins)
    return Words(data, slice_hashes(BYTE_CODES[codes], starts, ends), starts, ends, bounds[:-1], bounds[1:])


def chunks(batches: Iterable[pa.RecordBatch], text: int) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of the batches with about ``CHUNK_BYTES`` of text, and their texts; null counts as empty."""
    for batch in batches:
        texts = [value or b"" for value in batch.column(text).cast(pa.large_binary()).to_pylist()]
        begin = held = 0
        for place, value in enumerate(texts, 1):
            held += len(value)
            if held >= CHUNK_BYTES or place == len(texts):
                yield batch.slice(begin, place - begin), texts[begin:place]
                begin, held = place, 0
