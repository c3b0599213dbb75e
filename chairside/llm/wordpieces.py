"""Words and merge ranks of a byte-pair vocabulary with word ends.

A vocabulary file of the ``tokenizers`` library names its merges and special
strings. Its texts are composed (NFC), lower-cased and cut into letters runs,
single digits, runs of other characters and a few English endings; white space
is dropped. So every piece lies inside one white-space-free word, and what is
known of a word can be kept and used for all its occurrences.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Callable, Iterable
from functools import lru_cache
from pathlib import Path
from typing import Any

import regex

WORD_END = "</w>"
#: Endings, letters, one digit, anything else but white space; tried in this order.
PIECE = regex.compile(r"'(?:s|t|re|ve|m|ll|d)|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
#: Words kept by a Python worker; about 250 bytes each.
KEPT_WORDS = 400_000


def read_vocabulary(path: str) -> str:
    """The text of a vocabulary file, to be sent to the executors (a few MB)."""
    return Path(path).read_text(encoding="utf-8")


@lru_cache(maxsize=2)
def parsed(vocabulary: str) -> dict[str, Any]:
    return json.loads(vocabulary)


@lru_cache(maxsize=2)
def merge_ranks(vocabulary: str) -> dict[tuple[str, str], int]:
    """Rank of each pair of symbols that may merge; the lowest merges first."""
    merges = parsed(vocabulary)["model"]["merges"]
    pairs = (pair.split(" ") if isinstance(pair, str) else pair for pair in merges)
    return {(left, right): rank for rank, (left, right) in enumerate(pairs)}


@lru_cache(maxsize=2)
def special_strings(vocabulary: str) -> dict[str, int]:
    return {token["content"]: token["id"] for token in parsed(vocabulary)["added_tokens"]}


@lru_cache(maxsize=1)
def byte_letters() -> list[str]:
    """The letter that stands for each byte: printable Latin-1 as it is, the rest from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = (byte for byte in range(256) if byte not in printable)
    letters = {byte: chr(byte) for byte in printable} | {byte: chr(256 + k) for k, byte in enumerate(others)}
    return [letters[byte] for byte in range(256)]


def pieces(word: str) -> list[str]:
    """The pieces that merge on their own, from a text without special strings."""
    composed = word if word.isascii() else unicodedata.normalize("NFC", word)
    # A capital sigma is lowered alike at every place in a word, so each letter is lowered alone.
    return PIECE.findall("".join(map(str.lower, composed)) if "Σ" in composed else composed.lower())


class WordCache(dict):
    """What ``of_piece`` gives for the pieces of a word, joined by ``join``; keys are UTF-8 words.

    The cache starts anew when it holds ``KEPT_WORDS`` words, so its memory is bounded.
    """

    def __init__(
        self,
        specials: dict[str, int],
        of_piece: Callable[[str], Any],
        of_special: Callable[[int], Any],
        join: Callable[[Iterable[Any]], Any],
    ) -> None:
        super().__init__()
        self.specials, self.of_piece, self.of_special, self.join = specials, of_piece, of_special, join
        self.cut = regex.compile("(" + "|".join(map(regex.escape, specials)) + ")") if specials else None
        self.by_piece: dict[str, Any] = {}

    def piece(self, text: str) -> Any:
        if text not in self.by_piece:
            if len(self.by_piece) >= KEPT_WORDS // 2:
                self.by_piece.clear()
            letters = byte_letters()
            self.by_piece[text] = self.of_piece("".join([letters[byte] for byte in text.encode()]))
        return self.by_piece[text]

    def __missing__(self, key: bytes) -> Any:
        word = key.decode("utf-8", "replace")
        parts = self.cut.split(word) if self.cut else [word]
        found = self.join(
            [
                value
                for part in parts
                for value in (
                    [self.of_special(self.specials[part])]
                    if part in self.specials
                    else map(self.piece, pieces(part))
                )
            ]
        )
        if len(key) <= 100:
            if len(self) >= KEPT_WORDS:
                self.clear()
            self[key] = found
        return found
