"""Message tables: topic messages as a consumer reads them, stored as Parquet.

A message table has ``koffset, kpartition, ktime, value`` (and sometimes ``key``),
one row per message.  ``(kpartition, koffset)`` identifies a message and offsets
follow arrival order within a partition.  The same layout is what Spark's Kafka
source yields after casting ``key``/``value`` to text, so every job here runs
unchanged on a live topic.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def read_messages(spark: SparkSession, base_dir: str, name: str, min_partitions: int | None = None) -> DataFrame:
    """Read a stored topic as ``kpartition, koffset, ktime, value``.

    Parsing JSON is the costly step, so a topic stored in fewer splits than
    ``min_partitions`` (default: the session's parallelism) is rebalanced first; a
    large topic, stored in many files, is read as it lies.
    """
    df = read_table(spark, base_dir, name).select("kpartition", "koffset", "ktime", "value")
    want = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < want:
        df = rebalance(df, want)
    return df


def kafka_messages(spark: SparkSession, servers: str, *topics: str) -> DataFrame:
    """Read Kafka topics from the earliest offset through one subscription, as :func:`from_kafka` gives them.

    Needs Spark's Kafka connector on the classpath.
    """
    return from_kafka(
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", "earliest")
        .load())


def from_kafka(records: DataFrame) -> DataFrame:
    """Records of Spark's Kafka source in the message-table layout, with ``topic`` and ``key``."""
    return records.select(
        "topic",
        F.col("offset").alias("koffset"),
        F.col("partition").alias("kpartition"),
        F.col("timestamp").cast("timestamp_ntz").alias("ktime"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )


def read_text_lines(spark: SparkSession, base_dir: str, name: str = "text_lines") -> DataFrame:
    return read_table(spark, base_dir, name)


def rebalance(df: DataFrame, partitions: int) -> DataFrame:
    """Spread messages evenly over ``partitions`` tasks before heavy per-message work.

    Only worth a shuffle when a source has fewer partitions than the cluster has
    cores (a topic with few partitions, a few large files).
    """
    return df.repartition(partitions)
