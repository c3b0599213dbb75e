"""Sampling rates that bring a corpus to target shares of its domains.

A classifier learnt from documents of known domain gives every document a share
in each domain, so mixed or unlabelled texts count where they belong. Each
document gets a rate, the expected number of its copies. Least squares fit the
rates so that the expected tokens of each domain match the targets, by projected
gradient steps that keep every rate at or above a floor.

All documents take the same steps from the same start, so a step is a vector of
one number for each domain, and a document's rate follows from its shares. A step
costs one sum over the documents.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = 1024


def byte_pairs(text: bytes) -> np.ndarray:
    """Square roots of the shares of neighbouring bytes, hashed into ``FEATURES`` places."""
    codes = np.frombuffer(text, np.uint8).astype(np.int64)
    counts = np.bincount((codes[:-1] * 773 + codes[1:] * 31) % FEATURES, minlength=FEATURES)
    return np.sqrt(counts / max(len(codes) - 1, 1))


@dataclass(frozen=True)
class DomainModel:
    """Softmax regression over byte pairs."""

    domains: list[str]
    weights: np.ndarray
    bias: np.ndarray

    def shares(self, rows: np.ndarray) -> np.ndarray:
        scores = rows @ self.weights + self.bias
        odds = np.exp(scores - scores.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)


def train(texts: list[str], labels: list[str], sizes: dict[str, int], steps: int = 300, rate: float = 8.0, decay: float = 1e-4) -> DomainModel:
    """The model by gradient descent; with fewer than two domains all documents belong to one.

    ``sizes`` are the documents of each domain in the whole corpus. All domains weigh the
    same while the model learns to tell them apart, so that it learns the rare ones too.
    """
    domains = sorted(sizes) or [""]
    model = DomainModel(domains, np.zeros((FEATURES, len(domains))), np.zeros(len(domains)))
    if len(domains) > 1:
        rows = np.stack([byte_pairs(text.encode()) for text in texts])
        truth = np.array(labels)[:, None] == np.array(domains)
        each = truth / truth.sum(axis=0)
        weight = each.sum(axis=1, keepdims=True) / len(domains)
        for _ in range(steps):
            error = (model.shares(rows) - truth) * weight
            model.weights[:] -= rate * (rows.T @ error + decay * model.weights)
            model.bias[:] -= rate * error.sum(axis=0)
        present = np.array([sizes[name] for name in domains]) / sum(sizes.values())
        return calibrated(model, rows, truth, each @ present)
    return model


def calibrated(model: DomainModel, rows: np.ndarray, truth: np.ndarray, weight: np.ndarray) -> DomainModel:
    """``model`` with its scores scaled and shifted so that mean shares equal the domains' sizes.

    ``weight`` is the part of the corpus that each row stands for. Without this, the small
    shares that large domains leave to a rare one add up to more than its own documents.
    """
    scores, found = rows @ model.weights, []
    for scale in (1, 2, 4, 8, 16):
        scaled = DomainModel(model.domains, np.eye(len(model.domains)) * scale, model.bias * scale)
        for _ in range(100):
            shares = scaled.shares(scores)
            scaled.bias[:] += np.log(weight @ truth / np.maximum(weight @ shares, 1e-300))
        found.append((weight @ np.log(np.maximum(shares[truth], 1e-300)), -scale, scaled.bias))
    _, scale, bias = max(found, key=lambda x: x[:2])
    return DomainModel(model.domains, model.weights * -scale, bias)


def labelled_sample(docs: DataFrame, domain: str, rows: int = 3000, least: int = 20) -> tuple[list[str], list[str], dict[str, int]]:
    """Texts and their domains for training, and the number of documents in every domain.

    Each domain gives about an equal part of ``rows`` different texts, ``least`` if that is
    more, or all that it has. They are chosen by a hash of the text; the one with the
    smallest hash is always among them, so no domain is left out.
    """
    reach = 1 << 40
    known = docs.where(F.col(domain).isNotNull() & (F.length("text") > 0)).select(
        "text", F.col(domain).cast("string").alias("domain"), F.pmod(F.xxhash64("text", F.lit(8)), F.lit(reach)).alias("place")
    )
    totals = known.groupBy("domain").agg(
        F.count("*").alias("size"), F.approx_count_distinct("place").alias("texts"), F.min("place").alias("first")
    ).collect()
    if not totals:
        return [], [], {}
    wanted = max(rows // len(totals), least)
    last = {row.domain: max(row.first, reach * wanted // max(row.texts, 1)) for row in totals}
    limits = F.create_map(*[F.lit(x) for name, value in last.items() for x in (name, min(value, reach))])
    found = sorted(known.where(F.col("place") <= limits[F.col("domain")]).select("domain", "text").distinct().collect())
    return [row.text for row in found], [row.domain for row in found], {row.domain: row["size"] for row in totals}


def domain_shares(docs: DataFrame, model: DomainModel) -> DataFrame:
    """``doc_id``, ``tokens`` (words between white space) and ``shares`` for each row."""

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch), 500):
                part = batch.slice(begin, 500)
                texts = [text or b"" for text in part.column(1).cast(pa.large_binary()).to_pylist()]
                shares = model.shares(np.stack([byte_pairs(text) for text in texts]))
                tokens = pa.array([len(text.split()) for text in texts], pa.int64())
                yield pa.RecordBatch.from_arrays([part.column(0), tokens, pa.array(list(shares), pa.list_(pa.float64()))], names=["doc_id", "tokens", "shares"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(predict, "doc_id long, tokens long, shares array<double>")


def rate(steps: list[np.ndarray], floor: float) -> Column:
    """A document's rate after the given steps, from its ``shares``.

    The steps are data of one short expression, so planning takes no longer after many of them.
    """
    if not steps:
        return F.lit(1.0)

    def after(found: Column, step: Column) -> Column:
        return F.greatest(F.lit(float(floor)), found - sum((F.col("shares")[k] * step[k] for k in range(len(steps[0]))), F.lit(0.0)))

    return F.aggregate(F.array(*[F.array(*[F.lit(float(value)) for value in step]) for step in steps]), F.lit(1.0), after)


def fitted_steps(rows: DataFrame, n_domains: int, targets: np.ndarray | None, temper: float, floor: float, tolerance: float) -> list[np.ndarray]:
    """Gradient steps until each domain's expected tokens are within ``tolerance`` of all tokens.

    The squares are weighted by the inverse of the domains' overlap, so without a
    floor one step suffices. Where the floor keeps the targets out of reach, the steps end
    when they no longer bring the shares nearer, and a warning names what is left.
    """
    share = [F.col("shares")[k] for k in range(n_domains)]
    overlap = rows.agg(*[F.sum(F.col("tokens") * a * b) for a in share for b in share]).first()
    gram = np.array([value or 0.0 for value in overlap]).reshape(n_domains, n_domains)
    held = gram.sum(axis=1)
    if not held.sum():
        return []
    wanted = (held / held.sum()) ** temper if targets is None else targets
    wanted = np.where(held > 0, wanted, 0)
    wanted = wanted / wanted.sum()
    # With a floor of one, the total grows until no domain would have to shrink.
    total = max(held.sum(), floor * float((held / np.maximum(wanted, 1e-12))[wanted > 0].max()))
    inverse = np.linalg.pinv(gram + 1e-9 * np.trace(gram) * np.eye(n_domains))
    steps: list[np.ndarray] = []
    left = np.inf
    while True:
        rated = rows.select("tokens", "shares", rate(steps, floor).alias("rate"))
        now = rated.agg(*[F.sum(F.col("tokens") * F.col("rate") * one) for one in share]).first() if steps else held
        gap = np.array(now, float) - total * wanted
        before, left = left, np.abs(gap).max() / total
        if left <= tolerance:
            return steps
        if left > 0.98 * before:
            warnings.warn(f"the mix stays {left:.2%} of all tokens away from its targets; a lower floor would reach them", stacklevel=2)
            return steps
        steps.append(inverse @ gap)


def mixing_rates(
    docs: DataFrame,
    domain: str = "lang",
    targets: dict[str, float] | None = None,
    temper: float = 0.7,
    floor: float = 1.0,
    tolerance: float = 0.002,
) -> DataFrame:
    """``doc_id``, ``tokens``, ``domain``, ``rate`` and ``copies`` for each row of ``docs``.

    ``targets`` are weights by value of the column ``domain``; left out, they are the
    present shares to the power ``temper``, which lifts small domains. ``domain`` in the
    result is the likeliest one. With the default ``floor`` of 1 every document stays and
    small domains are repeated; with 0 large ones are thinned out instead. ``copies``
    rounds the rate up or down by a hash of the id, so that its mean is the rate.
    Null and empty texts have no tokens and no influence; rows that share an id have a
    rate each. A table without known domains gets a rate of one throughout. A target for
    a domain that has no text is an error.
    """
    texts, labels, sizes = labelled_sample(docs, domain)
    if missing := sorted(set(targets or {}) - set(sizes)):
        raise ValueError(f"no text has the {domain} of these targets: {', '.join(missing)}")
    model = train(texts, labels, sizes)
    rows = domain_shares(docs, model).checkpoint()
    weights = None if targets is None else np.array([targets.get(name, 0.0) for name in model.domains])
    steps = fitted_steps(rows, len(model.domains), weights, temper, floor, tolerance)
    part = F.pmod(F.xxhash64(F.coalesce("doc_id", F.lit(0)), F.lit(3)), F.lit(1_000_000)) / 1_000_000
    names = F.array(*[F.lit(name) for name in model.domains])
    return rows.select(
        "doc_id",
        "tokens",
        F.element_at(names, F.array_position("shares", F.array_max("shares")).cast("int")).alias("domain"),
        F.when(F.col("tokens") > 0, rate(steps, floor)).otherwise(F.lit(1.0)).alias("rate"),
    ).withColumn("copies", F.floor(F.col("rate") + part).cast("int"))
