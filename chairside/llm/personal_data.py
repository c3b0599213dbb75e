"""Personal data in texts: exact patterns, and a character model that adds to them.

The patterns find mail addresses, IPv4 addresses, payment cards and phone
numbers. A bidirectional LSTM with CRF transitions, trained from labelled spans,
finds the same kinds where their form departs from the patterns, as in a phone
number without its plus sign. It reads overlapping windows; each character takes
the tag of the window in whose middle it lies best, and runs of a tag become
spans over the whole text. An added span must pass the check of its kind and
must not touch a pattern's span.

Numbers that stand side by side match as one and fail the check of their kind.
Such a match is cut at its separators, and the cards and the phone number in it
are added too.

Every kind holds a digit or an @, so only windows with one of them are decoded.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from chairside.llm.tagger import Tagger, encode

KINDS = ("email", "ip", "card", "phone")
#: Characters of a window, and from one window's start to the next.
WINDOW, STRIDE = 64, 32
SPAN = ArrayType(StructType([
    StructField("kind", StringType()), StructField("start", IntegerType()),
    StructField("end", IntegerType()), StructField("by_pattern", IntegerType()),
]))
Span = tuple[int, int, int]  # start, place of the kind in KINDS, end

TELLING = re.compile("[0-9@]")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can't end inside a run of digits, so it may only start where one starts; this keeps long runs linear.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGITS = re.compile("[0-9]+")
#: Digits in the groups of a card number that isn't written in one run. Others would find cards in any long row of numbers.
CARD_GROUPS = {(4, 4, 4, 4), (4, 4, 4, 4, 3), (4, 6, 5), (4, 6, 4), (4, 5, 6), (4, 4, 5), (4, 3, 3, 3), (6, 13), (8, 8)}
YEARS = re.compile(r"(?:(?:19|20)[0-9]{2}[\x20-]){2}")


def digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def is_ip(text: str) -> bool:
    parts = [part.lstrip("0") for part in text.split(".")]
    return len(parts) == 4 and all(len(part) <= 3 and int(part or 0) <= 255 for part in parts)


def is_card(text: str) -> bool:
    """12 to 19 digits whose Luhn sum is a multiple of ten."""
    found = digits(text)
    if not 12 <= len(found) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in found[-2::-2])
    return (sum(map(int, found[-1::-2])) + sum(doubled)) % 10 == 0


def is_phone(text: str) -> bool:
    return 9 <= len(digits(text)) <= 15


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses: the longest local part before each @, after the last address."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        match = DOMAIN.match(text, at) if start < at else None
        if match:
            yield start, match.end()
        free = match.end() if match else at + 1
        at = text.find("@", free)


def pattern_matches(text: str) -> tuple[list[Span], list[Span]]:
    """Matches that pass the check of their kind, and those that fail it, in the order of start and kind."""
    if not TELLING.search(text):
        return [], []
    found, failed = [(start, 0, end) for start, end in emails(text)], []
    for kind, (pattern, holds) in enumerate(((IP, is_ip), (CARD, is_card), (PHONE, is_phone)), 1):
        for match in pattern.finditer(text):
            (found if holds(match[0]) else failed).append((match.start(), kind, match.end()))
    return sorted(found), sorted(failed)


def pattern_spans(text: str) -> list[Span]:
    """Spans by pattern, in the order of start and kind."""
    return pattern_matches(text)[0]


def cards_within(text: str, start: int, end: int) -> list[tuple[int, int]]:
    """Card numbers among the runs of digits from ``start`` to ``end``, chosen to cover the most digits."""
    runs = [match.span() for match in DIGITS.finditer(text, start, end)]
    widths = [b - a for a, b in runs]
    most, taken = [0] * (len(runs) + 1), [0] * len(runs)
    for k in reversed(range(len(runs))):
        most[k] = most[k + 1]
        for n in range(1, min(5, len(runs) - k) + 1):
            covered = sum(widths[k : k + n]) + most[k + n]
            usual = 12 <= widths[k] <= 19 if n == 1 else tuple(widths[k : k + n]) in CARD_GROUPS and not YEARS.match(text, runs[k][0])
            if usual and covered >= most[k] and is_card(text[runs[k][0] : runs[k + n - 1][1]]):
                most[k], taken[k] = covered, n
    found, k = [], 0
    while k < len(runs):
        if taken[k]:
            found.append((runs[k][0], runs[k + taken[k] - 1][1]))
        k += taken[k] or 1
    return found


def phone_within(text: str, start: int, end: int) -> tuple[int, int] | None:
    """The phone number that begins at ``start``: after +1 it has eleven digits, elsewhere as many as it can have."""
    ends, count = {}, 0
    for match in DIGITS.finditer(text, start, end):
        count += len(match[0])
        if count > 15:
            break
        if count >= 9:
            ends[count] = match.end()
    if not ends:
        return None
    return start, ends[11 if text[start + 1] == "1" and 11 in ends else max(ends)]


class Covered:
    """Spans by their start, to find those that meet a place without going through all of them."""

    def __init__(self, spans: list[Span]):
        spans = sorted(spans)
        self.starts = [start for start, _, _ in spans]
        self.ends = list(accumulate((end for _, _, end in spans), max))

    def reach(self, place: int) -> int:
        """The furthest end of the spans that start at ``place`` or before it; -1 if there are none."""
        until = bisect_right(self.starts, place)
        return self.ends[until - 1] if until else -1


def spans_within(text: str, known: list[Span], failed: list[Span]) -> list[Span]:
    """Cards and phone numbers inside failed matches, except those that lie in a known span."""
    parts = []
    for start, kind, end in failed:
        if kind == 2 and end - start > 12:
            # A run after a plus sign that can be a phone number is one.
            parts += [(a, 2, b) for a, b in cards_within(text, start, end) if text[a - 1 : a] != "+" or not is_phone(text[a:b])]
    starts = sorted(a for a, _, _ in known + parts)
    for start, kind, end in failed:
        if kind == 3 and end - start > 9:
            following = bisect_right(starts, start)
            stop = min(end, starts[following]) if following < len(starts) else end
            if phone := phone_within(text, start, stop):
                parts.append((phone[0], 3, phone[1]))
    held = Covered(known)
    return sorted(x for x in parts if held.reach(x[0]) < x[2])


#: What a span that the model adds must be.
ADDED: tuple[Callable[[str], bool], ...] = (
    lambda text: re.fullmatch(r"[^\s@]+@[^\s@]+\.[^\s@.]+", text) is not None,
    is_ip,
    is_card,
    lambda text: is_phone(text) and re.fullmatch(r"[\x20()+./0-9-]+", text) is not None and len(re.findall("[0-9]+", text)) > 1,
)


def windows(text: str) -> list[int]:
    """Starts of the windows that hold a digit or an @."""
    found: list[int] = []
    for match in TELLING.finditer(text):
        last = match.start() // STRIDE
        for place in range(max(last - WINDOW // STRIDE + 1, 0), last + 1):
            if not found or place * STRIDE > found[-1]:
                found.append(place * STRIDE)
    return found


def window_codes(text: str, starts: list[int]) -> np.ndarray:
    """Codes of the windows (time, window), padded with 0."""
    codes = np.zeros(len(text) + WINDOW, np.int8)
    codes[: len(text)] = encode(text)
    return codes[np.add.outer(np.arange(WINDOW), np.array(starts, np.int64))]


def reconciled(text: str, starts: list[int], tags: np.ndarray) -> list[Span]:
    """Runs of one tag over the whole text; ``tags`` are those of the windows."""
    middle = np.minimum(np.arange(WINDOW), np.arange(WINDOW)[::-1]) + 1
    merged, trust = np.zeros(len(text) + WINDOW, np.int8), np.zeros(len(text) + WINDOW, np.int8)
    for start, window in zip(starts, tags.T, strict=True):
        part = slice(start, start + WINDOW)
        # At the edges of the text there is no window that reaches further.
        own = middle if start else np.where(np.arange(WINDOW) < WINDOW // 2, WINDOW, middle)
        merged[part] = np.where(own > trust[part], window, merged[part])
        trust[part] = np.maximum(own, trust[part])
    merged = merged[: len(text)]
    edges = np.flatnonzero(np.diff(merged, prepend=0, append=0))
    return [(int(a), int(merged[a]) - 1, int(b)) for a, b in zip(edges[:-1], edges[1:], strict=True) if merged[a]]


def added_spans(text: str, known: list[Span], found: list[Span]) -> list[Span]:
    """The model's spans that pass their check and touch no known one."""
    kept, held = [], Covered(known)
    for start, kind, end in found:
        while start < end and text[start] in " \n\t.,;:":
            start += 1
        while end > start and text[end - 1] in " \n\t.,;:(-":
            end -= 1
        free = held.reach(end) < start
        # A number that goes on outside the span is another thing.
        whole = not (text[start - 1 : start].isdigit() or text[end : end + 1].isdigit())
        if free and whole and ADDED[kind](text[start:end]):
            kept.append((start, kind, end))
    return kept


#: Ten digits as people group them.
PHONE_FORMS = ("({}) {}-{}", "{}-{}-{}", "{}.{}.{}", "{} {} {}")


def phone_forms(text: str, spans: list[Span]) -> list[str]:
    """Forms to write a text's phone numbers in: the bare one, marked by an empty text, and one of the groupings."""
    phones = [text[start:end] for start, kind, end in spans if kind == 3]
    return ["", PHONE_FORMS[int(digits(phones[0])[-4:]) % len(PHONE_FORMS)]] if phones else []


def rewritten_phones(text: str, spans: list[Span], form: str) -> tuple[str, list[Span]]:
    """The text with its phone numbers in another form, and its spans there."""
    pieces, moved, free, size = [], [], 0, 0
    for start, kind, end in sorted(spans):
        if start < free:
            continue
        value = text[start:end]
        if kind == 3:
            last = digits(value)[-10:]
            value = form.format(last[:-7], last[-7:-4], last[-4:]) if form else value.lstrip("+")
        pieces += [text[free:start], value]
        size += start - free
        moved.append((size, kind, size + len(value)))
        size, free = size + len(value), end
    return "".join([*pieces, text[free:]]), moved


def training_windows(texts: list[str], labelled: list[list[Span]]) -> tuple[np.ndarray, np.ndarray]:
    """Codes and tags of all telling windows of texts with labelled spans.

    Texts with phone numbers appear again with these written in the forms that the pattern
    doesn't know: without the plus sign, and as ten digits grouped in several ways.
    """
    codes, tags = [np.zeros((WINDOW, 0), np.int8)], [np.zeros((WINDOW, 0), np.int8)]
    rewritten = [rewritten_phones(text, spans, form) for text, spans in zip(texts, labelled, strict=True) for form in phone_forms(text, spans)]
    for text, spans in [*zip(texts, labelled, strict=True), *rewritten]:
        starts = windows(text)
        marks = np.zeros(len(text) + WINDOW, np.int8)
        for start, kind, end in spans:
            marks[start:end] = kind + 1
        codes.append(window_codes(text, starts))
        tags.append(marks[np.add.outer(np.arange(WINDOW), np.array(starts, np.int64))])
    return np.concatenate(codes, axis=1), np.concatenate(tags, axis=1)


def train(texts: list[str], labelled: list[list[Span]]) -> Tagger | None:
    """A tagger from labelled spans; None when no text has a telling window."""
    codes, tags = training_windows(texts, labelled)
    return Tagger(len(KINDS) + 1).fit(codes, tags) if codes.shape[1] else None


def labelled_sample(docs: DataFrame, rows: int = 600, context: int = 200) -> tuple[list[str], list[list[Span]]]:
    """Up to ``rows`` different excerpts with the spans that need no model, as labels for training.

    An excerpt is what lies within ``context`` characters of the first mail sign,
    phone prefix or long number of a document. They are taken in the order of
    a hash, so the sample doesn't depend on the files' order.
    """
    telling = r"[^ ]@|\\+[0-9]|[0-9]{3}[.0-9]"
    reach = 1 << 40
    at = F.expr(f"regexp_instr(text, '{telling}')")
    excerpt = F.expr(f"substr(text, greatest(at - {context}, 1), {2 * context})").alias("excerpt")
    known = docs.select("text", at.alias("at")).where("at > 0").select(excerpt).withColumn("place", F.pmod(F.xxhash64("excerpt"), F.lit(reach)))
    texts = known.agg(F.approx_count_distinct("place")).first()[0]
    # Twice as many as wanted pass here, so tasks send few of them to the driver however large the table is.
    likely = known.where(F.col("place") <= min(reach, 2 * rows * reach // max(texts, 1))).distinct()
    found = likely.orderBy("place", "excerpt").limit(rows).collect()
    excerpts = [row.excerpt for row in found]
    matches = [pattern_matches(excerpt) for excerpt in excerpts]
    return excerpts, [sorted(exact + spans_within(text, exact, failed)) for text, (exact, failed) in zip(excerpts, matches, strict=True)]


def find_spans(texts: list[str], model: Tagger | None, batch: int = 2048) -> list[list[tuple[str, int, int, int]]]:
    """``(kind, start, end, by_pattern)`` of each text, in the order of start and kind."""
    matches = [pattern_matches(text) for text in texts]
    known = [exact for exact, _ in matches]
    added = [spans_within(text, exact, failed) if failed else [] for text, (exact, failed) in zip(texts, matches, strict=True)]
    starts = [windows(text) if model else [] for text in texts]
    telling = [place for place, found in enumerate(starts) if found]
    codes = [window_codes(texts[place], starts[place]) for place in telling]
    if model and telling:
        joined = np.concatenate(codes, axis=1)
        tags = np.concatenate([model.decode(joined[:, k : k + batch]) for k in range(0, joined.shape[1], batch)], axis=1)
        ends = np.cumsum([len(starts[place]) for place in telling])
        for place, part in zip(telling, np.split(tags, ends[:-1], axis=1), strict=True):
            added[place] += added_spans(texts[place], known[place] + added[place], reconciled(texts[place], starts[place], part))
    return [
        [(KINDS[kind], start, end, by) for start, kind, end, by in sorted([(*x, 1) for x in exact] + [(*x, 0) for x in more])]
        for exact, more in zip(known, added, strict=True)
    ]


def personal_spans(text: Column, model: Tagger | None) -> Column:
    """Spans of each text, in characters, end exclusive; ``by_pattern`` is 1 or 0."""

    @F.arrow_udf(SPAN)
    def spans(texts: pa.Array) -> pa.Array:
        names = ("kind", "start", "end", "by_pattern")
        kind = pa.list_(pa.struct([("kind", pa.string()), *[(name, pa.int32()) for name in names[1:]]]))
        parts = [find_spans([x or "" for x in texts[k : k + 500].to_pylist()], model) for k in range(0, len(texts), 500)]
        return pa.array([[dict(zip(names, span, strict=True)) for span in row] for part in parts for row in part], kind)

    return spans(text)


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def personal_data_report(docs: DataFrame, model: Tagger | None) -> DataFrame:
    """Counts and places of personal data in each row of ``docs``.

    ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` count the patterns' spans and
    ``base_sha256`` is the digest of their places; ``spans`` also lists what failed matches
    hold and what the model adds. Null and empty texts have no spans; repeated rows and ids are reported each.
    """
    found = docs.select("doc_id", personal_spans(F.col("text"), model).alias("found"))
    base = F.filter("found", lambda x: x["by_pattern"] == 1)
    found = found.withColumn("base", base).withColumn("kinds", F.transform("base", lambda x: x["kind"]))
    counts = [(F.size("kinds") - F.size(F.array_remove("kinds", kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(span_list(F.col("base")), 256).alias("base_sha256"), span_list(F.col("found")).alias("spans")
    )


def mask(docs: DataFrame, model: Tagger | None) -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind in angle brackets.

    Columns, rows and null texts stay; ``n_chars`` follows the text where it is a column.
    """

    @F.arrow_udf(StringType())
    def masked(texts: pa.Array) -> pa.Array:
        found: list[str | None] = []
        for k in range(0, len(texts), 500):
            part = texts[k : k + 500].to_pylist()
            for text, spans in zip(part, find_spans([x or "" for x in part], model), strict=True):
                pieces, free = [], 0
                for kind, start, end, _ in spans:
                    if end > free:
                        pieces += [text[free : max(start, free)], f"<{kind}>"]
                        free = end
                found.append("".join([*pieces, text[free:]]) if spans else text)
        return pa.array(found, pa.string())

    changed = docs.withColumn("text", masked("text"))
    return changed.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else changed
