"""Clean a text corpus for training, stage by stage.

Every stage takes the documents that the one before it kept.  All but the last return
the columns of ``documents``; the last replaces the text by tokens.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm import bpe, decontaminate, pii, simhash, toxicity
from changeflow.llm.common import labels, small
from changeflow.session import work_dir


def _row() -> Column:
    """What tells rows apart: id and text.  Ids may be missing or shared; those without one come last."""
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"))


def _without(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """Documents but those whose :func:`_row` is listed as ``doc_id``."""
    gone = small(rows.select(F.xxhash64("doc_id").alias("_gone")).distinct().checkpoint())
    return docs.join(gone, F.xxhash64(_row()) == F.col("_gone"), "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not, as learned from the labels."""
    score = toxicity.toxicity_column(F.col("text"), toxicity.learn(docs, labels(spark, sf_dir)))
    return docs.where(score["score"] < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that of the smallest id, of every near-duplicate group.

    Rows count one by one, whether their ids are missing, shared or repeated.
    """
    rows = docs.select(_row().alias("doc_id"), "text")
    kept = _without(docs, simhash.near_duplicates(rows).where("doc_id != component_id"))
    repeated = rows.groupBy("doc_id").count().where("count > 1").select("doc_id").checkpoint()
    if repeated.isEmpty():
        return kept
    once = kept.join(small(repeated.select(F.xxhash64("doc_id").alias("_more"))), F.xxhash64(_row()) == F.col("_more"), "left_semi")
    return _without(kept, repeated).unionByName(once.dropDuplicates(["doc_id", "text"]))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item, whatever their ids."""
    rows = docs.select(_row().alias("doc_id"), "text")
    found = decontaminate.contamination(rows, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _without(docs, found.where("n_hit > 0"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the kind in place of e-mail and IP addresses, card and phone numbers."""
    text = pii.redact_column(F.col("text"), pii.fit(docs))
    masked = docs.withColumn("text", text)
    return masked.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts as byte-level BPE tokens with their offsets."""
    return bpe.encode_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing the result of each before the next."""
    folder = work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
