"""Language of texts by unigram pieces, summed over all segmentations.

Each language gives every piece of a fixed public vocabulary a probability. A word's
probability is the sum over all ways to cut it into pieces, found by a forward pass over
its letters; a text's is the product over its words. The probabilities are learnt from
labelled texts by expectation and maximisation: a backward pass tells how often each piece
is expected in the words of a language.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chairside.llm.mixing import labelled_sample

#: Runs of letters are words; one of more letters is cut after every 24th.
WORD = re.compile(r"[^\W\d_]{1,24}")
START = "▁"
#: Probability of a letter that no piece covers, the same in all languages.
UNKNOWN = 1e-9
#: Words whose probabilities a task keeps, and texts' characters taken at once.
CACHED_WORDS = 500_000
CHUNK_CHARACTERS = 2_000_000
#: Labelled texts that are learnt from, and the characters taken of each.
LEARNT_TEXTS = 4000
LEARNT_CHARACTERS = 3000
PASSES = 4


def read_pieces(vocabulary: str) -> dict[str, int]:
    """Numbers of the vocabulary's pieces of lower-case letters, which may begin a word."""
    model = sentencepiece.SentencePieceProcessor(model_file=vocabulary)
    texts = {model.id_to_piece(k).lower() for k in range(model.get_piece_size())}
    return {text: k for k, text in enumerate(sorted(text for text in texts if text.removeprefix(START).isalpha() or text == START))}


def with_beginnings(pieces: dict[str, int]) -> dict[str, int]:
    """``pieces`` and all that they begin with, which has -1 where it isn't a piece itself."""
    return {text[:n]: -1 for text in pieces for n in range(1, len(text))} | pieces


@dataclass(frozen=True)
class Lattice:
    """All pieces found in some words: word ``word[k]`` holds piece ``piece[k]`` from ``start[k]`` to ``end[k]``.

    Sorted by end; ``ends`` has the bounds of each. A letter without a piece has piece -1.
    """

    n_words: int
    lengths: np.ndarray
    word: np.ndarray
    start: np.ndarray
    piece: np.ndarray
    end: np.ndarray

    @classmethod
    def of(cls, words: list[str], beginnings: dict[str, int]) -> Lattice:
        """``beginnings`` are the pieces ``with_beginnings``; a search ends where no piece goes on."""
        found: list[tuple[int, int, int, int]] = []
        for k, word in enumerate(words):
            marked = START + word
            size = len(marked)
            for i in range(size):
                if marked[i] not in beginnings:
                    found.append((i + 1, k, i, -1))
                for j in range(i + 1, size + 1):
                    piece = beginnings.get(marked[i:j])
                    if piece is None:
                        break
                    if piece >= 0 or j == i + 1:
                        found.append((j, k, i, piece))
        rows = np.array(found, np.int64).reshape(-1, 4)
        end, word, start, piece = rows[np.argsort(rows[:, 0], kind="stable")].T
        return cls(len(words), np.array([len(word) + 1 for word in words], np.int64), word, start, piece, end)

    def steps(self) -> list[slice]:
        """Places of the pieces that end at 1, 2 and so on."""
        bounds = np.searchsorted(self.end, np.arange(1, self.lengths.max(initial=0) + 2))
        return [slice(a, b) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]

    def forward(self, chances: np.ndarray) -> np.ndarray:
        """``[n, word, ...]``: probability of the first n letters; ``chances`` has one row for each found piece."""
        sums = np.zeros((self.lengths.max(initial=0) + 1, self.n_words, chances.shape[1]))
        sums[0] = 1
        for end, part in enumerate(self.steps(), 1):
            np.add.at(sums[end], self.word[part], sums[self.start[part], self.word[part]] * chances[part])
        return sums

    def expected(self, chances: np.ndarray, counts: np.ndarray, n_pieces: int) -> np.ndarray:
        """How often each piece is expected in words that occur ``counts`` times, under one language."""
        before = self.forward(chances)[..., 0]
        after = np.zeros_like(before)
        after[self.lengths, np.arange(self.n_words)] = 1
        for end, part in reversed(list(enumerate(self.steps(), 1))):
            np.add.at(after, (self.start[part], self.word[part]), after[end, self.word[part]] * chances[part, 0])
        share = before[self.start, self.word] * chances[:, 0] * after[self.end, self.word] / before[self.lengths, np.arange(self.n_words)][self.word]
        known = self.piece >= 0
        return np.bincount(self.piece[known], (share * counts[self.word])[known], n_pieces)


@dataclass
class LanguageModel:
    """Piece probabilities of each language, and the words scored so far in this process."""

    languages: list[str]
    pieces: dict[str, int]
    chances: np.ndarray
    known: dict[str, int] = field(default_factory=dict)
    scores: np.ndarray | None = None

    def __getstate__(self) -> dict:
        own = {name: value for name, value in self.__dict__.items() if name != "beginnings"}
        return own | {"known": {}, "scores": None}

    @cached_property
    def beginnings(self) -> dict[str, int]:
        return with_beginnings(self.pieces)

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log probabilities of distinct words in each language; a word without a letter has none at all."""
        lattice = Lattice.of(words, self.beginnings)
        table = np.vstack([self.chances, np.full(len(self.languages), UNKNOWN)])
        sums = lattice.forward(table[lattice.piece])
        logs = np.log(sums[lattice.lengths, np.arange(len(words))])
        logs[[not any(map(str.isalpha, word)) for word in words]] = 0
        return logs

    def text_scores(self, texts: list[str]) -> np.ndarray:
        """Summed scores of the words of each text; all 0 for a text without letters."""
        words = [WORD.findall(text.lower()) for text in texts]
        if len(self.known) > CACHED_WORDS or self.scores is None:
            self.known, self.scores = {}, np.zeros((0, len(self.languages)))
        if new := list(set().union(*words).difference(self.known)):
            self.scores = np.vstack([self.scores, self.word_scores(new)])
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
        places = np.fromiter((self.known[word] for text in words for word in text), np.int64)
        owner = np.repeat(np.arange(len(texts)), list(map(len, words)))
        return np.stack([np.bincount(owner, column[places], len(texts)) for column in self.scores.T], axis=1)


def learnt_chances(words: dict[str, int], pieces: dict[str, int]) -> np.ndarray:
    """Piece probabilities under which the counted words are likely."""
    lattice = Lattice.of(list(words), with_beginnings(pieces))
    counts = np.array(list(words.values()), float)
    chances = np.full(len(pieces), 1 / len(pieces))
    for _ in range(PASSES):
        found = lattice.expected(np.append(chances, UNKNOWN)[lattice.piece][:, None], counts, len(pieces))
        chances = (found + 0.01) / (found.sum() + 0.01 * len(pieces))
    return chances


def is_held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, whose languages take no part in learning."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def learn(docs: DataFrame, vocabulary: str) -> LanguageModel | None:
    """A model of the languages named in ``lang``; None if no text has one.

    About ``LEARNT_TEXTS`` different texts are learnt from, an equal part of each language,
    and ``LEARNT_CHARACTERS`` of each. Every language that occurs is learnt.
    """
    labelled = docs.where(~is_held_out(F.col("doc_id"))).select("lang", F.substring("text", 1, LEARNT_CHARACTERS).alias("text"))
    texts, languages, _ = labelled_sample(labelled, "lang", LEARNT_TEXTS)
    words: dict[str, dict[str, int]] = {}
    for text, name in zip(texts, languages, strict=True):
        counted = words.setdefault(name, {})
        for word in WORD.findall(text.lower()):
            counted[word] = counted.get(word, 0) + 1
    words = {name: counted for name, counted in words.items() if counted}
    pieces = read_pieces(vocabulary)
    return LanguageModel(list(words), pieces, np.stack([learnt_chances(counted, pieces) for counted in words.values()], axis=1)) if words else None


def predict(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred`` and ``score``, the language's share of the text's probability, for each row.

    Whole texts are read. A null text and one without letters are ``und`` with score 0, and
    so is every text if there is no model.
    """
    names = np.array([*(model.languages if model else []), "und"])

    def predicted(texts: list[str]) -> pa.RecordBatch:
        logs = model.text_scores(texts) if model else np.zeros((len(texts), 1))
        blank = ~logs.any(axis=1)
        shares = np.exp(logs - logs.max(axis=1, keepdims=True))
        score = np.where(blank, 0, 1 / shares.sum(axis=1))
        return pa.RecordBatch.from_arrays([pa.array(names[np.where(blank, -1, logs.argmax(axis=1))]), pa.array(score)], names=["lang_pred", "score"])

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or "" for text in batch.column(1).to_pylist()]
            begin = held = 0
            for end, text in enumerate(texts, 1):
                held += len(text)
                if held >= CHUNK_CHARACTERS or end == len(texts):
                    found = predicted(texts[begin:end])
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(begin, end - begin), *found.columns], names=["doc_id", *found.schema.names])
                    begin, held = end, 0

    found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scored, "doc_id long, lang_pred string, score double")
    return found.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
