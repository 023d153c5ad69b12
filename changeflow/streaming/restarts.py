"""A rehearsal of failures: a report stream stopped at stated points and resumed.

The logs are handed to the stream one calendar month of arrival at a time.  In three
of the months the stream stops inside the micro-batch; a new run resumes from its
checkpoint and repeats the batch.  What stands in the changelog afterwards must be
what uninterrupted runs would have published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.schemas import CLUB_LOGS, PREMIUM_LOGS
from changeflow.session import work_dir
from changeflow.sources.messages import read_messages
from changeflow.streaming import changelogs

#: The step after which the stream stops, by month of arrival.
STOPS = {"2019-07": "rows", "2019-08": "totals", "2019-09": "published"}


class Stopped(RuntimeError):
    """The failure that the rehearsal causes."""


def _messages_of(spark: SparkSession, base_dir: str, logs: tuple[str, ...]) -> DataFrame:
    out = None
    for log in logs:
        m = read_messages(spark, base_dir, log).select(F.lit(log).alias("log"), "kpartition", "koffset", "ktime", "value")
        out = m if out is None else out.unionByName(m)
    return out


def rehearse(spark: SparkSession, base_dir: str, root: str, logs: tuple[str, ...],
             spec: changelogs.ReportSpec, stops: dict[str, str] = STOPS) -> dict[int, tuple[str, int]]:
    """Stream ``logs`` into ``root`` month by month, with failures; month and tries per batch."""
    by_month = f"{root}/by_month"
    month = F.date_format("ktime", "yyyy-MM").alias("month")
    _messages_of(spark, base_dir, logs).select("*", month).write.partitionBy("month").parquet(by_month)
    stored = spark.read.schema(T.StructType([*changelogs.STORED_SCHEMA, T.StructField("month", T.StringType())])).parquet(by_month)
    batches, stopped = {}, set()
    for number, name in enumerate(sorted(r.month for r in stored.select("month").distinct().collect())):
        tries = []

        def stop(step: str, batch_id: int) -> None:
            if step == "rows":
                tries.append(batch_id)
            if name not in stopped and stops.get(name) == step:
                stopped.add(name)
                raise Stopped(f"stopped after {step} in {name}")

        stored.where(F.col("month") == name).drop("month").write.parquet(f"{root}/topic/arrived={number}")
        while True:
            arriving = spark.readStream.schema(changelogs.STORED_SCHEMA).parquet(f"{root}/topic/*")
            try:
                changelogs.start_report_changelog(arriving, root, f"{root}/checkpoint", spec, after_step=stop)
                break
            except Exception as e:
                if Stopped.__name__ not in str(e):
                    raise
        batches |= {b: (name, tries.count(b)) for b in tries}
    return batches


def rehearsed_changes(spark: SparkSession, base_dir: str, report: str, stops: dict[str, str] = STOPS) -> DataFrame:
    """The changes of the ``premium`` or ``club`` report that stand after failures and restarts.

    One row per change with the month in which it was published and the number of times
    that month's micro-batch was tried.  Each month is a run of its own, which costs
    some seconds however small the logs are.
    """
    logs = {"premium": PREMIUM_LOGS, "club": CLUB_LOGS}[report]
    spec = {"premium": changelogs.premium_spec, "club": changelogs.club_spec}[report](spark)
    root = work_dir(spark, f"restarts_{report}")
    batches = rehearse(spark, base_dir, root, logs, spec, stops)
    named = spark.createDataFrame([(b, f"{m}-01", n) for b, (m, n) in batches.items()], "batch_id long, month string, attempts int")
    return changelogs.published_changes(spark, root).join(F.broadcast(named), "batch_id").select(
        F.lit(report).alias("report"), F.to_date("month").alias("month"), "attempts", "status", "agntnum",
        F.col("sumIPIFPS").alias("total"))
