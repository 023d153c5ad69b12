import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from changeflow.sources.messages import from_kafka
from changeflow.streaming import archive
from tests import oracle
from tests.builders import write_topic


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_archive_holds_every_message(spark, tables):
    base = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    oracle.assert_same_rows(
        oracle.rows_of_spark(archive.topic_archive(spark, base)), oracle.rows_of_duck(oracle.duck(base), archive.TOPIC_ARCHIVE_SQL))


def test_archive_resumes_and_replaces_a_topic(spark, tmp_path):
    topics, folder, kept = ("acct_period_log", "agent_split_log"), str(tmp_path / "topics"), str(tmp_path / "archive")

    def resume():
        archive.start_archive(archive.topics_stream(spark, folder, topics, 1), kept, str(tmp_path / "checkpoint"))

    # Made-up messages, the last of them after midnight.
    night = dt.datetime(2019, 7, 2, 0, 0, 1)
    write_topic(spark, folder, topics[0], ["{}", "not json", None])
    write_topic(spark, folder, topics[1], ["{}"])
    resume()
    write_topic(spark, folder, f"{topics[0]}.later", [(night, "é")], first_offset=7)
    resume()
    resume()
    stored = spark.read.schema(archive.ARCHIVE_SCHEMA).parquet(kept)
    found = [tuple(r) for r in archive.archive_summary(stored).orderBy("topic", "day").collect()]
    assert found == [
        (topics[0], 0, dt.date(2019, 7, 1), 3, 0, 2, 10, 0), (topics[0], 0, dt.date(2019, 7, 2), 1, 7, 7, 2, 4),
        (topics[1], 0, dt.date(2019, 7, 1), 1, 0, 0, 2, 0)]

    query = archive.archived_topic_stream(spark, kept, topics[0]).writeStream.format("memory").queryName("read_back").trigger(availableNow=True).start()
    query.awaitTermination()
    assert sorted(r.koffset for r in spark.table("read_back").collect()) == [0, 1, 2, 7]


def test_gaps_reach_over_blocks_of_offsets(spark, monkeypatch):
    monkeypatch.setattr(archive, "OFFSET_BLOCK", 10)
    offsets = [3, 3, 4, 9, 10, 35, 36]
    rows = spark.createDataFrame([("t", k, 0, "x") for k in offsets], "topic string, koffset long, kpartition int, value string")
    found = archive.archive_summary(rows.withColumn("day", F.lit("2019-07-01").cast("date"))).first()
    assert (found.messages, found.skipped) == (7, 4 + 24)


def test_kafka_records_become_messages(spark):
    when = dt.datetime(2019, 7, 1, 9)
    records = spark.createDataFrame(
        [(None, bytearray(b"{}"), "t", 1, 5, when, 0)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
    assert from_kafka(records).first().asDict() == {"topic": "t", "koffset": 5, "kpartition": 1, "ktime": when, "key": None, "value": "{}"}


def test_summary_reads_the_archive_once(spark, tmp_path):
    # Made-up messages: copies over midnight, a null value, and rows without a partition or an offset.
    first, second = dt.date(2019, 7, 1), dt.date(2019, 7, 2)
    rows = [("t", 0, 5, first, "é"), ("t", 0, 8, first, None), ("t", 0, 8, second, "x"), ("t", None, 1, first, "x"), ("t", 0, None, first, "x")]
    stored = spark.createDataFrame(rows, "topic string, kpartition int, koffset long, day date, value string")
    stored.write.partitionBy("topic", "day").parquet(str(tmp_path / "kept"))
    summary = archive.archive_summary(spark.read.schema(archive.ARCHIVE_SCHEMA).parquet(str(tmp_path / "kept")))
    assert summary._jdf.queryExecution().sparkPlan().toString().count("FileScan") == 1
    assert sorted(map(tuple, summary.collect())) == [("t", 0, first, 2, 5, 8, 2, 2), ("t", 0, second, 1, 8, 8, 1, 2)]
    assert archive.archive_summary(stored.limit(0)).collect() == []
