"""Streaming customer jobs: republish clean records, inspect, keep a directory, mirror a topic.

Each reads the customer topic from the earliest message.  Outputs are written per
micro-batch under ``batch_id=<n>`` with overwrite, so a micro-batch replayed after
a failure rewrites the same output instead of duplicating it, and the checkpoint
lets a restarted job continue where it stopped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.plans import customers as plan
from changeflow.session import work_dir
from changeflow.sources.stored import PartTable, bucket
from changeflow.streaming.common import run, topic_stream, write_version


def labelled_lines(df: DataFrame, label: str | None = None) -> DataFrame:
    """Rows as text lines for inspection, prefixed by a label when given."""
    text = F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in df.columns])
    line = F.concat(F.lit(f"{label}> "), text) if label else text
    return df.select(line.alias("value"))


def start_clean_customers(source: DataFrame, out_dir: str, checkpoint: str, once: bool = True):
    """Republish parsed customers as ``{"id", "name"}`` JSON, plus labelled lines."""

    def each(batch: DataFrame, batch_id: int) -> None:
        clean = plan.clean(plan.parse(batch)).persist()
        write_version(clean, os.path.join(out_dir, "topic"), batch_id)
        labelled_lines(clean.select("value"), "customer").write.mode("overwrite").text(
            os.path.join(out_dir, "lines", f"batch_id={batch_id}"))
        clean.unpersist()

    return run(source.writeStream.foreachBatch(each), checkpoint, once)


def start_inspect_customers(source: DataFrame, out_dir: str, checkpoint: str, name: str = plan.WATCHED_NAME,
                            watched_id: int = plan.WATCHED_ID, once: bool = True):
    """Every parsed record (``stream2``) and those with the name (``stream3``), one read."""

    def each(batch: DataFrame, batch_id: int) -> None:
        rows = plan.inspect(plan.parse(batch), name, watched_id)
        write_version(rows, os.path.join(out_dir, "labelled"), batch_id)

    return run(source.writeStream.foreachBatch(each), checkpoint, once)


def start_mirror(source: DataFrame, out_dir: str, checkpoint: str, once: bool = True):
    """Pass messages through unchanged as text (keys are not forwarded)."""
    rows = source.select("kpartition", "koffset", "value")
    return run(rows.writeStream.format("parquet").option("path", out_dir), checkpoint, once)


DIRECTORY_SCHEMA = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("latest", T.StructType([
        T.StructField("ktime", T.TimestampNTZType()), T.StructField("kpartition", T.IntegerType()),
        T.StructField("koffset", T.LongType()), T.StructField("name", T.StringType())])),
    T.StructField("first_seen", T.TimestampNTZType()),
    T.StructField("messages", T.LongType()),
    T.StructField("bucket", T.IntegerType()),
])


def summaries(messages: DataFrame) -> DataFrame:
    """Per customer id the latest name, first arrival and number of messages that parse."""
    parsed = plan.parse(messages, keep=("ktime",)).where(F.col("error").isNull())
    return parsed.groupBy("id").agg(
        F.max(F.struct("ktime", "kpartition", "koffset", "name")).alias("latest"),
        F.min("ktime").alias("first_seen"), F.count(F.lit(1)).alias("messages")).withColumn("bucket", bucket("id"))


def start_customer_directory(source: DataFrame, out_dir: str, checkpoint: str, once: bool = True):
    """Keep one record per customer id, in hash buckets of which a batch rewrites those it touches.

    Summaries merge in any order, and those of a micro-batch are merged into the table
    as it was before that batch, so a repeated batch counts once.
    """
    table = PartTable(source.sparkSession, os.path.join(out_dir, "directory"), DIRECTORY_SCHEMA)

    def each(batch: DataFrame, batch_id: int) -> None:
        new = summaries(batch).persist()
        touched = table.part_names(new)
        both = table.read(before=batch_id, only=touched).unionByName(new)
        table.write(both.groupBy("id", "bucket").agg(
            F.max("latest").alias("latest"), F.min("first_seen").alias("first_seen"),
            F.sum("messages").alias("messages")), batch_id, touched)
        new.unpersist()

    return run(source.writeStream.foreachBatch(each), checkpoint, once)


def directory(spark: SparkSession, out_dir: str) -> DataFrame:
    """The customer records as of the last completed micro-batch."""
    held = PartTable(spark, os.path.join(out_dir, "directory"), DIRECTORY_SCHEMA).read()
    return held.select("id", F.col("latest.name").alias("name"), "first_seen", F.col("latest.ktime").alias("last_seen"), "messages")


# ---------------------------------------------------------------- jobs over stored topics


def customer_directory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the stored customer topic into one current record per customer id."""
    root = work_dir(spark, "customer_directory")
    start_customer_directory(topic_stream(spark, base_dir, plan.TOPIC), root, os.path.join(root, "_checkpoint"))
    return directory(spark, root)


def clean_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the clean-customer stream over the stored topic and return what it published."""
    root = work_dir(spark, "clean_customers")
    start_clean_customers(topic_stream(spark, base_dir, plan.TOPIC), root, os.path.join(root, "_checkpoint"))
    return spark.read.parquet(os.path.join(root, "topic")).select("kpartition", "koffset", "value")


def inspect_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the inspection stream over the stored topic and return both labelled outputs."""
    root = work_dir(spark, "inspect_customers")
    start_inspect_customers(topic_stream(spark, base_dir, plan.TOPIC), root, os.path.join(root, "_checkpoint"))
    return spark.read.parquet(os.path.join(root, "labelled")).select(
        "label", "kpartition", "koffset", "id", "name", "error", "watched")


def mirror_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mirror the stored customer topic and return the mirrored messages."""
    root = work_dir(spark, "mirror_topic")
    start_mirror(topic_stream(spark, base_dir, plan.TOPIC), os.path.join(root, "out"),
                 os.path.join(root, "_checkpoint"))
    return spark.read.parquet(os.path.join(root, "out")).select("kpartition", "koffset", "value")
