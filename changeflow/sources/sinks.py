"""Writing messages: topic folders, Kafka topics and named views.

A published message is unkeyed text in a ``value`` column.  Batch outputs of a
micro-batch go to ``<folder>/batch_id=<n>`` (see :mod:`changeflow.streaming.common`);
:func:`write_kafka` sends the same rows to a Kafka topic when Spark's Kafka
connector is available.  Kafka output is at least once: consumers that must not
see a replayed batch twice can drop messages by their ``batch_id`` header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.plans import logs
from changeflow.schemas import LOGS


def write_messages(df: DataFrame, folder: str, value: str = "value", mode: str = "append") -> None:
    """Write the ``value`` column (plus any ordering columns kept by the caller) as Parquet."""
    df.select(*[c for c in df.columns if c != value], F.col(value).cast("string").alias("value")) \
        .write.mode(mode).parquet(folder)


def write_kafka(df: DataFrame, servers: str, topic: str, value: str = "value",
                batch_id: int | None = None) -> None:
    """Send ``value`` to a Kafka topic without a key; tag messages with the batch id."""
    out = df.select(F.col(value).cast("string").alias("value"))
    if batch_id is not None:
        out = out.withColumn("headers", F.array(F.struct(
            F.lit("batch_id").alias("key"), F.lit(str(batch_id)).cast("binary").alias("value"))))
    (out.write.format("kafka")
     .option("kafka.bootstrap.servers", servers)
     .option("topic", topic)
     .save())


def register_current_views(spark: SparkSession, base_dir: str, logs_: tuple = LOGS, cut=None) -> list[str]:
    """Register the current-state table of each log as a temp view named after the log
    without its ``_log`` suffix (``contract_header`` ...), so reports can be written in SQL.
    """
    names = []
    for log in logs_:
        name = log[:-4] if log.endswith("_log") else log
        logs.typed_current(spark, base_dir, log, cut=cut).createOrReplaceTempView(name)
        names.append(name)
    return names
