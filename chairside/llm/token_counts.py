"""Exact token counts by heap-and-linked-list byte-pair merging.

Each piece of a text starts as a list of one-byte symbols. The adjacent pair of
the lowest rank merges first, the leftmost among equals; a heap holds the pairs
and links between neighbours make each merge cheap, so a piece of n symbols
takes n log n steps however long it is. The count is the initial symbols less
the merges; no token identifiers are made.
"""

from __future__ import annotations

from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chairside.llm.wordpieces import WORD_END, WordCache, merge_ranks, read_vocabulary, special_strings


def merged_count(piece: str, ranks: dict[tuple[str, str], int]) -> int:
    """How many symbols are left of a non-empty piece when no pair can merge."""
    symbols = [*piece[:-1], piece[-1] + WORD_END]
    count = len(symbols)
    after, before = list(range(1, count + 1)), list(range(-1, count - 1))
    heap = [
        (rank, at) for at in range(count - 1) if (rank := ranks.get((symbols[at], symbols[at + 1]))) is not None
    ]
    heapify(heap)
    left = count
    while heap:
        rank, at = heappop(heap)
        right = after[at]
        # A symbol that has merged away is empty; one that has grown forms another pair.
        if right >= count or ranks.get((symbols[at], symbols[right])) != rank:
            continue
        symbols[at] += symbols[right]
        symbols[right] = ""
        left -= 1
        following = after[at] = after[right]
        if following < count:
            before[following] = at
            if (new := ranks.get((symbols[at], symbols[following]))) is not None:
                heappush(heap, (new, at))
        preceding = before[at]
        if preceding >= 0 and (new := ranks.get((symbols[preceding], symbols[at]))) is not None:
            heappush(heap, (new, preceding))
    return left


@lru_cache(maxsize=1)
def word_counts(vocabulary: str) -> WordCache:
    ranks = merge_ranks(vocabulary)
    return WordCache(special_strings(vocabulary), lambda piece: merged_count(piece, ranks), lambda _: 1, sum)


def token_count(text: Column, tokenizer: str) -> Column:
    """Tokens of a text column under the vocabulary file ``tokenizer``; null counts as empty.

    Special strings inside a text count as one token each. The file is read
    once, where the plan is made, and sent to the executors.
    """
    from pyspark.sql import SparkSession

    vocabulary = SparkSession.active().sparkContext.broadcast(read_vocabulary(tokenizer))

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        words = word_counts(vocabulary.value)
        return pa.array(
            [sum(map(words.__getitem__, (value.as_buffer().to_pybytes() if value.is_valid else b"").split())) for value in texts.cast(pa.large_binary())],
            pa.int64(),
        )

    return count(text)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 2048) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` for each row of ``docs``.

    A null text counts as an empty one; repeated rows and ids are each counted;
    other columns are not read. An empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    return (
        docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), token_count(text, tokenizer).alias("n_tokens"))
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )
