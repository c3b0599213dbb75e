"""The jobs of this package over a folder of Parquet tables, with production parameters.

Each function takes the session and the folder that holds ``documents.parquet``,
``embeddings.parquet``, ``labels.parquet`` and ``benchmark.parquet``, and returns a DataFrame.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.llm import language, mixing, ngram_join, packing, quality, ranked_search, secrets
from chairside.llm import nearest_vectors as neighbours
from chairside.llm import personal_data as pii
from chairside.llm import repeated_passages as passages
from chairside.llm import similar_vectors as vector_groups
from chairside.llm import token_counts as counts
from chairside.session import checkpoint_root, ensure_checkpoint_dir


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def word_vocabulary() -> str:
    """The vocabulary of lower-case word pieces in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 2048 tokens."""
    return counts.count_tokens(table(spark, root, "documents"), word_vocabulary())


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces in training windows of 256 to 2048 tokens."""
    return packing.pack_documents(table(spark, root, "documents"), word_vocabulary())


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learnt from the labels outside a held-out third."""
    ensure_checkpoint_dir(spark)
    return quality.score_documents(table(spark, root, "documents"), table(spark, root, "labels"))


def secret_findings(spark: SparkSession, root: str, ledger: str | None = None) -> DataFrame:
    """Secrets in every document; each distinct text is scanned once.

    ``ledger`` is the folder that keeps what earlier runs have scanned; a run without one starts its own.
    """
    docs = table(spark, root, "documents")
    folder = ledger or f"{checkpoint_root(spark)}/secret-ledger-{uuid.uuid4().hex}"
    return secrets.secret_report(docs, secrets.scanned(docs, folder))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document, with a model trained on a sample of them."""
    docs = table(spark, root, "documents")
    return pii.personal_data_report(docs, pii.train(*pii.labelled_sample(docs)))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Each document's words, those removed as repeated, and a digest of what is kept."""
    kept = passages.remove_repeats(table(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    ensure_checkpoint_dir(spark)
    return ngram_join.similar_groups(table(spark, root, "documents"), ngram_join.Alike(words=3, percent=90))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    ensure_checkpoint_dir(spark)
    vectors = table(spark, root, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of vectors with a cosine of at least 0.95."""
    ensure_checkpoint_dir(spark)
    return vector_groups.similar_groups(table(spark, root, "embeddings"))


def mixing_rates(spark: SparkSession, root: str) -> DataFrame:
    """How often to take each document so that smaller languages gain weight."""
    ensure_checkpoint_dir(spark)
    return mixing.mixing_rates(table(spark, root, "documents"))


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents nearest to each benchmark item by the terms they share."""
    ensure_checkpoint_dir(spark)
    return ranked_search.search(ranked_search.build_index(table(spark, root, "documents")), table(spark, root, "benchmark"))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learnt from those outside a held-out quarter."""
    docs = table(spark, root, "documents")
    return language.predict(docs, language.learn(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
