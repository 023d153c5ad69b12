"""Running word count over a stream of text lines.

Counts are kept by Spark's streaming aggregation (RocksDB state store when
configured) and emitted in update mode: each micro-batch writes the new counts of
the words it touched, under ``batch_id=<n>`` with overwrite so a replay rewrites
the same output.  The current count of a word is its row in the latest batch that
touched it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.functions.tokens import stream_tokenize
from changeflow.schemas import TEXT_LINE_SCHEMA
from changeflow.session import work_dir
from changeflow.streaming.common import run, topic_stream, write_version


def start_word_count(lines: DataFrame, out_dir: str, checkpoint: str, once: bool = True):
    counts = (lines.select(F.explode(stream_tokenize(F.col("line"))).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("count")))

    def each(batch: DataFrame, batch_id: int) -> None:
        write_version(batch, os.path.join(out_dir, "updates"), batch_id)

    return run(counts.writeStream.outputMode("update").foreachBatch(each), checkpoint, once)


def current_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each word's count from the latest micro-batch that updated it."""
    ups = spark.read.parquet(os.path.join(out_dir, "updates"))
    w = Window.partitionBy("word").orderBy(F.col("batch_id").desc())
    return (ups.withColumn("_r", F.row_number().over(w)).where("_r = 1")
            .select("word", F.col("count").cast("bigint").alias("count")))


def word_count_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the running word count over the stored text lines and return the final counts."""
    root = work_dir(spark, "word_count_stream")
    lines = topic_stream(spark, base_dir, "text_lines", TEXT_LINE_SCHEMA)
    start_word_count(lines, root, os.path.join(root, "_checkpoint"))
    return current_counts(spark, root)
