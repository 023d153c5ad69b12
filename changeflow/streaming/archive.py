"""Archive of topics: every message kept as it came, after the broker has dropped it.

All topics come through one subscription and are told apart by name.  Spark's file sink
writes them by topic and day and lists the files of each finished micro-batch in its log,
which readers follow: a restart neither loses nor doubles messages, and one topic's day
is read without the others.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.schemas import KEYED_MESSAGE_SCHEMA, LOGS
from changeflow.session import work_dir
from changeflow.streaming.common import run

TOPICS = (*LOGS, "customer_messages", "word_tally_messages")
ARCHIVE_SCHEMA = T.StructType([T.StructField("topic", T.StringType()), *KEYED_MESSAGE_SCHEMA.fields, T.StructField("day", T.DateType())])
#: Offsets are compared within blocks of this many, so that a long partition is spread over tasks.
OFFSET_BLOCK = 1_000_000


def topics_stream(spark: SparkSession, folder: str, topics: tuple[str, ...] = TOPICS, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stored topics as one stream of messages with their ``topic``, as :func:`kafka_messages` gives live ones."""
    reader = spark.readStream.schema(KEYED_MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    names = "|".join(topics)
    stored = reader.parquet(f"{folder}/{{{','.join(f'{t}.parquet,{t}.*.parquet' for t in topics)}}}")
    topic = F.regexp_extract("_metadata.file_path", rf"/({names})(\.[^/]*)?\.parquet(/[^/]*)?$", 1)
    return stored.select(topic.alias("topic"), *KEYED_MESSAGE_SCHEMA.names)


def start_archive(messages: DataFrame, archive: str, checkpoint: str, once: bool = True):
    """Append messages to the archive, resuming where the checkpoint left off."""
    dated = messages.withColumn("day", F.to_date("ktime"))
    return run(dated.writeStream.format("parquet").option("path", archive).partitionBy("topic", "day"), checkpoint, once)


def archived_topic_stream(spark: SparkSession, archive: str, topic: str) -> DataFrame:
    """One archived topic as a stream from its earliest message, in place of the live topic."""
    stored = spark.readStream.schema(ARCHIVE_SCHEMA).parquet(archive)
    return stored.where(F.col("topic") == topic).select(KEYED_MESSAGE_SCHEMA.names)


def archive_summary(messages: DataFrame) -> DataFrame:
    """Messages, offsets and bytes per topic, partition and day, and the offsets skipped below them.

    A message skips the unused offsets between it and the next lower one of its
    partition, on whatever day that came.
    """
    partition = ["topic", "kpartition"]
    numbered = messages.dropna(subset=[*partition, "koffset"]).select(
        *partition, "day", "koffset", F.floor(F.col("koffset") / OFFSET_BLOCK).alias("block"),
        F.coalesce(F.octet_length("value"), F.lit(0)).alias("size"))
    # A copy of a message has the same offset, so only strictly lower ones count.
    lower = F.max("koffset").over(Window.partitionBy(*partition, "block").orderBy("koffset").rangeBetween(Window.unboundedPreceding, -1))
    lowest = F.when(F.col("lower").isNull(), F.col("koffset"))
    days = numbered.withColumn("lower", lower).groupBy(*partition, "block", "day").agg(
        F.count(F.lit(1)).alias("n"), F.min("koffset").alias("first"), F.max("koffset").alias("last"), F.sum("size").alias("size"),
        F.sum(F.col("koffset") - F.col("lower") - 1).alias("within"), F.min(lowest).alias("lowest"), F.count(lowest).alias("copies"))
    # The lowest offset of a block follows the highest one of the blocks before it.
    below = F.max("last").over(Window.partitionBy(partition).orderBy("block").rangeBetween(Window.unboundedPreceding, -1))
    between = (F.col("lowest") - F.col("below") - 1) * F.col("copies")
    return days.withColumn("below", below).groupBy(*partition, "day").agg(
        F.sum("n").alias("messages"), F.min("first").alias("first_offset"), F.max("last").alias("last_offset"),
        F.sum("size").alias("value_bytes"), F.sum(F.coalesce("within", F.lit(0)) + F.coalesce(between, F.lit(0))).alias("skipped"))


def topic_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all topics and return what the archive holds per topic, partition and day."""
    root = work_dir(spark, "topic_archive")
    archive = os.path.join(root, "messages")
    start_archive(topics_stream(spark, base_dir), archive, os.path.join(root, "_checkpoint"))
    return archive_summary(spark.read.schema(ARCHIVE_SCHEMA).parquet(archive))


TOPIC_ARCHIVE_SQL = "WITH messages AS (" + " UNION ALL ".join(
    f"SELECT '{t}' AS topic, kpartition, koffset, CAST(ktime AS DATE) AS day, value FROM {t}" for t in TOPICS) + """),
gaps AS (
  SELECT *, koffset - max(koffset) OVER (
    PARTITION BY topic, kpartition ORDER BY koffset RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS gap
  FROM messages)
SELECT topic, kpartition, day, count(*) AS messages, min(koffset) AS first_offset, max(koffset) AS last_offset,
       CAST(sum(coalesce(strlen(value), 0)) AS BIGINT) AS value_bytes, CAST(sum(coalesce(gap, 0)) AS BIGINT) AS skipped
FROM gaps GROUP BY topic, kpartition, day"""
