"""Shared pieces of the streaming jobs: topic sources, running a query, versions.

A stored topic is ``<folder>/<name>.parquet``, one Parquet file or a folder of them,
plus any later chunks ``<folder>/<name>.<anything>.parquet``; the file stream source
picks up new files as they land, in the order they appear.  With Spark's Kafka connector the
same jobs take :func:`changeflow.sources.messages.kafka_messages` instead.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from changeflow.schemas import MESSAGE_SCHEMA


def topic_stream(spark: SparkSession, folder: str, name: str,
                 schema: T.StructType = MESSAGE_SCHEMA, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored topic read as a stream from its earliest message."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder}/{{{name}.parquet,{name}.*.parquet}}")


def run(writer: DataStreamWriter, checkpoint: str, once: bool = True):
    """Start a query with a checkpoint; with ``once`` process what is available and stop."""
    w = writer.option("checkpointLocation", checkpoint)
    if once:
        w = w.trigger(availableNow=True)
    q = w.start()
    if once:
        q.awaitTermination()
    return q


def write_version(df: DataFrame, root: str, batch_id: int, partition_by: list[str] | None = None) -> str:
    """Write one micro-batch's output as ``<root>/batch_id=<n>``, replacing a replay's."""
    path = os.path.join(root, f"batch_id={batch_id}")
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def _exists(spark: SparkSession, folder: str) -> bool:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def read_versions(spark: SparkSession, root: str, schema: T.StructType, upto: int | None = None) -> DataFrame:
    """All stored micro-batch outputs under ``root``, with ``batch_id``.

    Empty while the folder does not exist; any other failure to read it is an error.
    """
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    if not _exists(spark, root):
        return spark.createDataFrame([], full)
    df = spark.read.schema(full).parquet(root)
    if upto is not None:
        df = df.where(F.col("batch_id") <= upto)
    return df


def latest_version(spark: SparkSession, root: str, schema: T.StructType, upto: int | None = None):
    """The newest complete ``<root>/batch_id=<n>`` output at or before ``upto``, or None."""
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return None
    ids = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if name.startswith("batch_id=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            n = int(name.split("=", 1)[1])
            if upto is None or n <= upto:
                ids.append(n)
    if not ids:
        return None
    n = max(ids)
    df = spark.read.schema(schema).parquet(os.path.join(root, f"batch_id={n}"))
    return df.select(*schema.names)
