"""Quality scores of documents by a regularised quadratic discriminant.

Each text becomes a short vector of transformed statistics (lengths, shares of
kinds of characters, repetition). Each class of the labelled documents is a
normal distribution over them; its covariance is shrunk towards the pooled one
and towards a multiple of the identity, so that few or alike documents do not
make it singular. A document's score comes from the difference of the two log
densities, whose Mahalanobis distances use Cholesky factors made once.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations_with_replacement
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

UPPER, LOWER, DIGIT = slice(65, 91), slice(97, 123), slice(48, 58)
#: Sentence marks, which ordinary prose has; every other mark counts as a symbol.
PROSE_MARKS = [ord(mark) for mark in ".,;:!?'\"-()"]
MARKS = [code for code in range(33, 127) if not chr(code).isalnum()]
SYMBOLS = [code for code in MARKS if code not in PROSE_MARKS]
N_STATISTICS = 14


def statistics(text: bytes) -> list[float]:
    """Transformed statistics of a UTF-8 text; an empty one has finite values too.

    Shares enter as log odds with one pseudo-count, counts as logarithms.
    """
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words, lines = text.split(), text.split(b"\n")
    n_chars, n_words = len(text), len(words)
    pairs = max(n_words - 1, 0)
    odds = lambda part, whole: float(np.log((part + 0.5) / (whole - part + 0.5)))
    present = counts[counts > 0] / max(n_chars, 1)
    distinct = len(set(words))
    return [
        float(np.log1p(n_words)),
        float(np.log1p(n_chars / (n_words + 1))),
        float(np.log1p(n_words / len(lines))),
        float(-(present * np.log(present)).sum()),
        odds(counts[UPPER].sum(), n_chars),
        odds(counts[DIGIT].sum(), n_chars),
        odds(counts[SYMBOLS].sum(), n_chars),
        odds(counts[PROSE_MARKS].sum(), n_chars),
        odds(counts[33], n_chars),
        odds(counts[128:].sum(), n_chars),
        odds(sum(map(eq, words, words[1:])), pairs),
        # Distinct words grow more slowly than the text, so they are set against a power of it.
        float(np.log1p(distinct) - 0.85 * np.log1p(n_words)),
        odds(len(set(zip(words, words[1:], strict=False))), pairs),
        odds(len(set(lines)), len(lines)),
    ]


@F.arrow_udf(ArrayType(DoubleType()))
def text_statistics(texts: pa.Array) -> pa.Array:
    """``statistics`` of each text; null counts as empty."""
    values = [statistics(text or b"") for text in texts.cast(pa.large_binary()).to_pylist()]
    return pa.array(values, pa.list_(pa.float64()))


@dataclass(frozen=True)
class Discriminant:
    """Class means, inverse Cholesky factors and constants; class 1 is the good one."""

    means: np.ndarray
    factors: np.ndarray
    constants: np.ndarray

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        """Log of the odds of class 1, from the Mahalanobis distances to both means."""
        distances = [(((rows - mean) @ factor.T) ** 2).sum(axis=1) for mean, factor in zip(self.means, self.factors, strict=True)]
        return self.constants[1] - self.constants[0] - 0.5 * (distances[1] - distances[0])


def discriminant(
    counts: np.ndarray, means: np.ndarray, covariances: np.ndarray, pooling: float, ridge: float
) -> Discriminant:
    """The model for two classes, from their counts, means and covariances."""
    pooled = np.tensordot(counts / counts.sum(), covariances, axes=1)
    scale = np.sqrt(np.diag(pooled) + 1e-9)
    factors, constants = [], []
    for count, covariance in zip(counts, covariances, strict=True):
        shrunk = ((1 - pooling) * covariance + pooling * pooled) / np.outer(scale, scale)
        shrunk = (1 - ridge) * shrunk + ridge * np.eye(len(scale)) * max(np.trace(shrunk) / len(scale), 1e-3)
        cholesky = np.linalg.cholesky(shrunk)
        factors.append(np.linalg.inv(cholesky) / scale)
        constants.append(np.log(count) - np.log(np.diag(cholesky)).sum())
    return Discriminant(means, np.array(factors), np.array(constants))


def fit(labelled: DataFrame, pooling: float = 0.1, ridge: float = 0.02) -> Discriminant | None:
    """Fits on ``statistics`` and ``label`` (0 or 1); None unless both classes have two rows.

    Only each class's count, mean and covariances leave the executors, so any
    number of rows can be used.
    """
    pairs = list(combinations_with_replacement(range(N_STATISTICS), 2))
    x = [F.col("statistics")[k] for k in range(N_STATISTICS)]
    found = (
        labelled.where(F.col("label").isin(0, 1))
        .groupBy(F.col("label").cast("int").alias("label"))
        .agg(
            F.count("*").alias("n"),
            F.array(*[F.avg(v) for v in x]).alias("means"),
            F.array(*[F.covar_pop(x[i], x[j]) for i, j in pairs]).alias("covariances"),
        )
        .orderBy("label")
        .collect()
    )
    if len(found) < 2 or min(row.n for row in found) < 2:
        return None
    covariances = np.zeros((2, N_STATISTICS, N_STATISTICS))
    for row, matrix in zip(found, covariances, strict=True):
        for (i, j), value in zip(pairs, row.covariances, strict=True):
            matrix[i, j] = matrix[j, i] = value
    return discriminant(np.array([row.n for row in found]), np.array([row.means for row in found]), covariances, pooling, ridge)


def quality_score(values: Column, model: Discriminant | None) -> Column:
    """Score between 0 and 1, above one half where class 1 is likelier; 0.5 without a model.

    The log odds are divided by the number of statistics before the logistic
    function, which keeps far documents apart and leaves the middle where it is.
    """

    @F.arrow_udf("double")
    def score(rows: pa.Array) -> pa.Array:
        matrix = rows.flatten().to_numpy(zero_copy_only=False).reshape(-1, N_STATISTICS)
        odds = model.log_odds(matrix) if model else np.zeros(len(matrix))
        return pa.array(1 / (1 + np.exp(-np.clip(odds / N_STATISTICS, -500, 500))))

    return score(values)


def is_held_out(doc_id: Column) -> Column:
    """A fixed third of the documents, whose labels take no part in fitting."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def fitted(docs: DataFrame, labels: DataFrame) -> Discriminant | None:
    """The model learnt from the labelled texts of ``docs`` that aren't held out."""
    known = labels.select("doc_id", F.col("quality").alias("label")).where("label is not null")
    texts = docs.select("doc_id", "text").where(~is_held_out(F.col("doc_id"))).join(known, "doc_id")
    return fit(texts.select(text_statistics("text").alias("statistics"), "label"))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` for each row of ``docs``.

    ``labels`` has ``doc_id`` and ``quality``. Rows whose label or id is null or
    held out are not learnt from; ``held_out`` is false for a null id. A null
    text is scored as an empty one. With fewer than two labelled documents of a
    class every score is 0.5. Only ids and texts of ``docs`` are read. The
    statistics are written once to the checkpoint folder, for fitting and scoring.
    """
    rows = docs.select("doc_id", text_statistics("text").alias("statistics")).checkpoint()
    known = labels.select("doc_id", F.col("quality").alias("label")).where("label is not null")
    model = fit(rows.where(~is_held_out(F.col("doc_id"))).join(known, "doc_id"))
    return rows.select(
        "doc_id",
        F.coalesce(is_held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        quality_score(F.col("statistics"), model).alias("score"),
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
