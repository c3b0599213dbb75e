"""From raw documents to packed training sequences.

``STAGES`` names the steps in their order. Each takes what the one before it kept,
and all but the last return documents with the columns they came with. Between
steps the documents are written as Parquet and read again. Empty tables stay empty.
"""

from __future__ import annotations

import uuid
from itertools import count, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.llm import mixing, ngram_join, packing, personal_data, quality
from chairside.llm.queries import table, word_vocabulary
from chairside.session import checkpoint_root, ensure_checkpoint_dir


def free_names(docs: DataFrame) -> list[str]:
    """Three column names that ``docs`` doesn't have, in any case."""
    used = {name.lower() for name in docs.columns}
    return list(islice((name for k in count() if (name := f"own_{k}") not in used), 3))


def good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the classifier doesn't reject; it learns from the labels beside them.

    A null text is judged as an empty one, and each row by its own text. Without labels of
    both kinds every document stays.
    """
    ensure_checkpoint_dir(spark)
    model = quality.fitted(docs, table(spark, root, "labels"))
    return docs.where(quality.quality_score(quality.text_statistics("text"), model) >= 0.5)


def stored(frame: DataFrame) -> DataFrame:
    """``frame`` written to the checkpoint folder, so that Spark knows its size when it plans a join."""
    folder = f"{checkpoint_root(frame.sparkSession)}/corpus-{uuid.uuid4().hex}"
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest id of each group that shares four fifths of its five-word shingles.

    Each row is judged by its own text: where an id is missing or stands for several texts, their
    hashes replace it, above all other ids. Of equal rows one stays. Documents without words have no
    copies but their own repeats.
    """
    ensure_checkpoint_dir(spark)
    own, id_, shared = free_names(docs)
    digest = F.xxhash64("text")
    several = docs.where("doc_id is not null").groupBy(F.col("doc_id").alias(id_)).agg((F.min(digest) != F.max(digest)).alias(shared)).where(shared)
    hashed = F.col("doc_id").isNull() | F.coalesce(shared, F.lit(False))
    above = F.lit(1 << 62) + F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 62))
    marked = docs.join(stored(several), F.col("doc_id") == F.col(id_), "left").select(
        *docs.columns, F.when(hashed, above).otherwise(F.col("doc_id").cast("long")).alias(own)
    )
    groups = ngram_join.similar_groups(marked.select(F.col(own).alias("doc_id"), "text"), ngram_join.Alike(words=5, percent=80))
    copy = F.min(F.col("component_id") < F.col("doc_id"))
    found = stored(groups.groupBy(F.col("doc_id").alias(own)).agg(F.count("*").alias("rows"), copy.alias("copy")).where("copy or rows > 1"))
    once = marked.join(found, own, "left_anti")
    repeated = marked.join(found.where("not copy"), own, "left_semi").dropDuplicates([own])
    return once.unionByName(repeated).select(docs.columns)


def masked(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with personal data replaced by its kind; null texts stay null."""
    return personal_data.mask(docs, personal_data.train(*personal_data.labelled_sample(docs)))


def mixed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, those of small languages repeated to reach the target weights.

    Rows that share an id are repeated equally often; those without an id, and all rows where no
    language is known, stay as they are.
    """
    ensure_checkpoint_dir(spark)
    id_, copies, number = free_names(docs)
    rates = mixing.mixing_rates(docs).groupBy(F.col("doc_id").alias(id_)).agg(F.max("copies").alias(copies))
    times = F.explode(F.sequence(F.lit(1), F.greatest(F.coalesce(copies, F.lit(1)), F.lit(1)))).alias(number)
    return docs.join(rates, F.col("doc_id") == F.col(id_), "left").select(*docs.columns, times).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pieces of the documents in training windows."""
    return packing.pack_documents(docs, word_vocabulary())


STAGES = [
    ("quality", good_quality),
    ("near duplicates", one_of_each_group),
    ("personal data", masked),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to the documents below ``root``; each result is kept in the checkpoint folder."""
    docs = table(spark, root, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, root))
    return docs
