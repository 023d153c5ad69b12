"""Streaming change-log jobs: current state, typed ingest, and report changelogs.

All of them read several change-log topics as one stream (a union tagged by
``log``) and do their work per micro-batch in ``foreachBatch``, with the batch
functions of :mod:`changeflow.plans`:

* every output of micro-batch ``n`` is written under ``batch_id=<n>`` with
  overwrite, and is computed only from stored outputs of earlier batches plus the
  batch itself, so replaying a batch after a failure rewrites identical output;
* the stream's checkpoint records which input files each batch read, so a
  restarted job neither skips nor re-reads messages.

Reports cannot run as one streaming query in Spark (an aggregate feeding a
stream-stream join is rejected), hence the micro-batch design.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.functions.json_text import exact_object, is_json_object, parse_object, parsed_once
from changeflow.operators import cdc
from changeflow.operators.changelog import diff
from changeflow.plans import club, premium
from changeflow.plans.changelogs import envelope_messages, rejected_changes
from changeflow.plans.logs import ROW_COLUMNS
from changeflow.schemas import CLUB_LOGS, LOG_FIELDS, LOGS, PREMIUM_LOGS, typed_schema
from changeflow.session import work_dir
from changeflow.sources.changelogs import VERSION_FIELDS, parse_log
from changeflow.sources.stored import PartTable, bucket
from changeflow.streaming.common import latest_version, read_versions, run, topic_stream, write_version

STORED_SCHEMA = T.StructType([
    T.StructField("log", T.StringType()),
    T.StructField("kpartition", T.IntegerType()),
    T.StructField("koffset", T.LongType()),
    T.StructField("ktime", T.TimestampNTZType()),
    T.StructField("value", T.StringType()),
])
STATE_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ROW_COLUMNS] + [T.StructField("bucket", T.IntegerType())])


def logs_stream(spark: SparkSession, folder: str, logs: Sequence[str],
                max_files_per_trigger: int | None = None) -> DataFrame:
    """The topics of several change logs as one stream tagged by ``log``."""
    out = None
    for log in logs:
        s = topic_stream(spark, folder, log, max_files_per_trigger=max_files_per_trigger) \
            .select(F.lit(log).alias("log"), "kpartition", "koffset", "ktime", "value")
        out = s if out is None else out.unionByName(s)
    return out


def _version_rows(batch: DataFrame) -> DataFrame:
    """``log, id, datime, op_type, value`` of usable messages of any change log."""
    fields = ["id", "datime", "op_type"]
    b = batch.select("log", "value", parse_object(F.col("value"), fields).alias("_j"))
    b = b.select("log", "value", "_j", exact_object(F.col("value"), F.col("_j"), fields, fields).alias("_x"))
    ok = is_json_object(F.col("value"), F.col("_j"))
    rows = b.select("log", ok.alias("is_object"), *[F.col("_x")[f].alias(f) for f in fields], "value")
    return cdc.usable_versions(parsed_once(rows, "is_object", *fields)).select(*ROW_COLUMNS)


# ---------------------------------------------------------------- current state


def start_current_state(source: DataFrame, out_dir: str, checkpoint: str, once: bool = True):
    """Keep the latest version of every source row, deletes as tombstones, per log.

    The rows are stored in hash buckets of log and id.  A micro-batch rewrites only the
    buckets it has messages for, from their content before that batch, so repeating a
    batch gives the same state; compaction is associative, so any batching does, too.
    """
    state = _state(source.sparkSession, out_dir)

    def compacted(rows: DataFrame) -> DataFrame:
        """Latest versions, each bucket whole in one task, from where it is written as it lies."""
        return cdc.compact(rows.repartition("log", "bucket"), ("log", "bucket", "id"))

    def each(batch: DataFrame, batch_id: int) -> None:
        rows = compacted(_version_rows(batch).withColumn("bucket", bucket("log", "id"))).persist()
        touched = state.part_names(rows)
        held = state.manifest(state.version(before=batch_id))
        if any(part in held for part in touched):
            merged = compacted(state.read(before=batch_id, only=touched).unionByName(rows))
        else:
            merged = rows
        state.write(merged, batch_id, touched, gather=False)
        rows.unpersist()

    return run(source.writeStream.foreachBatch(each), checkpoint, once)


def _state(spark: SparkSession, out_dir: str) -> PartTable:
    return PartTable(spark, os.path.join(out_dir, "state"), STATE_SCHEMA, ("log", "bucket"))


def current_from_state(spark: SparkSession, out_dir: str, logs: Sequence[str] = LOGS) -> DataFrame:
    """The current rows of some logs; other logs' files are not read."""
    table = _state(spark, out_dir)
    wanted = [p for p in table.manifest(table.version()) if p.split("/")[0].removeprefix("log=") in logs]
    return cdc.live(table.read(only=wanted)).select(*ROW_COLUMNS)


def current_state_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the eight stored logs into a current-state table and return its rows."""
    root = work_dir(spark, "current_state_stream")
    start_current_state(logs_stream(spark, base_dir, LOGS), root, os.path.join(root, "_checkpoint"))
    return current_from_state(spark, root)


# ---------------------------------------------------------------- typed ingest


def start_ingest(source: DataFrame, out_dir: str, checkpoint: str, logs: Sequence[str] = LOGS,
                 once: bool = True):
    """Write one typed table per log (all declared fields plus arrival metadata) and
    a quarantine table of messages that are not one JSON object."""

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        for log in logs:
            typed = parse_log(batch.where(F.col("log") == log), log, LOG_FIELDS[log])
            good = typed.where("is_object").select(*LOG_FIELDS[log], "kpartition", "koffset", "ktime")
            write_version(good, os.path.join(out_dir, "typed", log), batch_id)
        ok = is_json_object(F.col("value"), parse_object(F.col("value"), []))
        bad = batch.where(~ok).select("log", "kpartition", "koffset", "ktime", "value")
        write_version(bad, os.path.join(out_dir, "quarantine"), batch_id)
        batch.unpersist()

    return run(source.writeStream.foreachBatch(each), checkpoint, once)


def read_typed(spark: SparkSession, out_dir: str, log: str) -> DataFrame:
    schema = T.StructType(list(typed_schema(log).fields) + [
        T.StructField("kpartition", T.IntegerType()), T.StructField("koffset", T.LongType()),
        T.StructField("ktime", T.TimestampNTZType())])
    return read_versions(spark, os.path.join(out_dir, "typed", log), schema)


def cdc_ingest_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest the eight stored logs into typed tables and return the quarantine."""
    root = work_dir(spark, "cdc_ingest_logs")
    start_ingest(logs_stream(spark, base_dir, LOGS), root, os.path.join(root, "_checkpoint"))
    q = STORED_SCHEMA
    return read_versions(spark, os.path.join(root, "quarantine"), q).select(
        "log", "kpartition", "koffset", "ktime", "value")


# ---------------------------------------------------------------- report changelogs

TOTALS_SCHEMA = T.StructType([
    T.StructField("agntnum", T.StringType()),
    T.StructField("n", T.LongType()),
    T.StructField("nn", T.LongType()),
    T.StructField("s", T.DecimalType(38, 2)),
])
PERIOD_LOG = "acct_period_log"


def totals_of(contrib: DataFrame) -> DataFrame:
    """Per agent: groups ``n``, non-null groups ``nn`` and exact sum ``s``; agents with n > 0."""
    t = contrib.groupBy("agntnum").agg(
        F.sum("n").cast("long").alias("n"), F.sum("nn").cast("long").alias("nn"),
        F.sum("s").cast("decimal(38,2)").alias("s"))
    return t.where(F.col("n") > 0)


def report_of(totals: DataFrame, measure: str) -> DataFrame:
    """The report rows of per-agent totals: the sum as double, null when no part is."""
    return totals.select("agntnum", F.when(F.col("nn") > 0, F.col("s").cast("double")).alias(measure))


class ReportSpec:
    """What an incremental report job needs: its logs, their fields, how to compute
    per-contract contributions from current-state inputs, and the period rows it uses."""

    def __init__(self, fields: dict, contributions: Callable[[Callable[[str], DataFrame]], DataFrame],
                 period: Callable[[DataFrame], DataFrame]):
        self.fields = fields
        self.logs = list(fields)
        self.contributions = contributions
        self.period = period


def _spec(spark: SparkSession, report, params: dict) -> ReportSpec:
    period = {k: params[k] for k in ("year", "month") if k in params}
    return ReportSpec(
        report.FIELDS,
        lambda parsed: report.contributions(report.load_inputs(spark, None, parsed_source=parsed), **params),
        lambda periods: premium.select_period(periods, **{"year": report.YEAR, "month": report.MONTH} | period))


def premium_spec(spark: SparkSession, **params) -> ReportSpec:
    return _spec(spark, premium, params)


def club_spec(spark: SparkSession, **params) -> ReportSpec:
    return _spec(spark, club, params)


CONTRIBUTION_SCHEMA = T.StructType([
    T.StructField("agntnum", T.StringType()),
    T.StructField("chdrnum", T.StringType()),
    T.StructField("n", T.LongType()),
    T.StructField("nn", T.LongType()),
    T.StructField("s", T.DecimalType(38, 2)),
    T.StructField("bucket", T.IntegerType()),
])
#: Period rows belong to no contract and lie in a part of their own.
PERIOD_BUCKET = -1


def start_report_changelog(source: DataFrame, out_dir: str, checkpoint: str, spec: ReportSpec,
                           measure: str = "sumIPIFPS", once: bool = True,
                           after_step: Callable[[str, int], None] | None = None):
    """Keep a report current over streamed logs and publish each change.

    Three stored tables are cut into hash buckets, of which a micro-batch reads and
    rewrites only those it touches:

    * ``versions`` has the latest version of every source row by log and id.  It tells
      which current rows a batch replaces, and so which contracts it affects: those of
      the replaced and of the new rows (an update can move a row to another contract);
    * ``contracts`` has the current rows by contract;
    * ``contributions`` has each contract's part of the agents' totals.

    Per micro-batch ``n`` the affected contracts' contributions are computed anew, and
    their difference to the stored ones is added to the agents' totals of ``n-1`` (row
    count, non-null count and exact sum, so zero, null and absent stay distinct).  The
    change of the report rows is written as the changelog of ``n`` (per agent a
    withdrawal before its addition), as envelope messages for the topic, and, for rows
    with a null agent or total, to a reject output.  The batch's parsed messages and the
    totals are stored per batch.  All contracts are computed anew in the first batch and
    when the report's accounting period has changed.

    Everything of ``n`` comes from what was stored before ``n`` and replaces what an
    earlier try of ``n`` wrote.  ``after_step`` is called with a step's name (``rows``,
    ``totals`` or ``published``) and the batch's number once that step is stored.
    """
    spark = source.sparkSession
    totals_root = os.path.join(out_dir, "totals")
    done = after_step or (lambda step, batch_id: None)

    def parsed_rows(batch: DataFrame) -> DataFrame:
        """Parsed rows of every log of the batch in one table (the union of their fields)."""
        out = None
        for log in spec.logs:
            p = parse_log(batch.where(F.col("log") == log), log, list(dict.fromkeys([*spec.fields[log], *VERSION_FIELDS])))
            out = p if out is None else out.unionByName(p, allowMissingColumns=True)
        return out

    row_schema = parsed_rows(spark.createDataFrame([], STORED_SCHEMA)).schema
    fields = [f for f in row_schema if f.name not in ("kpartition", "koffset", "ktime", "is_object")]
    state_schema = T.StructType([*fields, T.StructField("bucket", T.IntegerType())])
    versions, contracts, parts = (
        PartTable(spark, os.path.join(out_dir, name), schema)
        for name, schema in (("versions", state_schema), ("contracts", state_schema), ("contributions", CONTRIBUTION_SCHEMA)))
    by_contract = F.when(F.col("log") == PERIOD_LOG, PERIOD_BUCKET).otherwise(bucket("chdrnum"))
    period_part = [f"bucket={PERIOD_BUCKET}"]

    def source_of(rows: DataFrame, periods: DataFrame) -> Callable[[str], DataFrame]:
        return lambda log: periods if log == PERIOD_LOG else rows.where(F.col("log") == log)

    def period_of(rows: DataFrame) -> list:
        return sorted(map(str, spec.period(rows).groupBy("frdate", "todate").count().collect()))

    def each(batch: DataFrame, batch_id: int) -> None:
        write_version(parsed_rows(batch), os.path.join(out_dir, "rows"), batch_id, partition_by=["log"])
        done("rows", batch_id)

        arrived = latest_version(spark, os.path.join(out_dir, "rows"), row_schema, upto=batch_id)
        new = cdc.compact(arrived).select(*[f.name for f in fields], bucket("log", "id").alias("bucket")).persist()
        touched = versions.part_names(new)
        before = versions.read(before=batch_id, only=touched)
        versions.write(cdc.compact(before.unionByName(new)), batch_id, touched)
        ids = new.select("log", "id").distinct()

        def current(rows: DataFrame) -> DataFrame:
            found = cdc.live(rows.join(ids, ["log", "id"], "left_semi")).withColumn("bucket", by_contract)
            return found.where((F.col("log") == PERIOD_LOG) | F.col("chdrnum").isNotNull())

        now = current(versions.read(only=touched))
        affected = current(before).unionByName(now).select("chdrnum", "bucket").distinct().persist()
        homes = contracts.part_names(affected)
        kept = contracts.read(before=batch_id, only=homes).join(ids, ["log", "id"], "left_anti")
        contracts.write(kept.unionByName(now), batch_id, homes)

        prev = latest_version(spark, totals_root, TOTALS_SCHEMA, upto=batch_id - 1)
        periods = contracts.read(only=period_part)
        moved = prev is None or period_part[0] in homes and \
            period_of(contracts.read(before=batch_id, only=period_part)) != period_of(periods)
        keyed = [c for c in CONTRIBUTION_SCHEMA.names if c != "bucket"]
        if moved:
            found = spec.contributions(source_of(contracts.read(), periods))
            parts.write(found.select(*keyed, bucket("chdrnum").alias("bucket")), batch_id)
            new_totals = totals_of(parts.read())
        else:
            rows = contracts.read(only=homes).join(affected, "chdrnum", "left_semi")
            found = spec.contributions(source_of(rows, periods)).select(*keyed, bucket("chdrnum").alias("bucket"))
            old = parts.read(before=batch_id, only=homes)
            parts.write(old.join(affected, "chdrnum", "left_anti").unionByName(found), batch_id, homes)
            gone = old.select("agntnum", *[(-F.col(c)).alias(c) for c in ("n", "nn", "s")])
            delta = parts.read(only=homes).select(*gone.columns).unionByName(gone)
            new_totals = totals_of(prev.unionByName(delta))
        write_version(new_totals.select(*TOTALS_SCHEMA.names), totals_root, batch_id)
        affected.unpersist()
        new.unpersist()
        done("totals", batch_id)

        after = latest_version(spark, totals_root, TOTALS_SCHEMA, upto=batch_id)
        old_report = report_of(prev if prev is not None else spark.createDataFrame([], TOTALS_SCHEMA), measure)
        changes = diff(old_report, report_of(after, measure)).persist()
        ordered = changes.repartition("agntnum").sortWithinPartitions("agntnum", "status")
        write_version(ordered, os.path.join(out_dir, "changelog"), batch_id)
        write_version(envelope_messages(changes, measure).select("agntnum", "status", "message")
                      .repartition("agntnum").sortWithinPartitions("agntnum", "status"),
                      os.path.join(out_dir, "topic"), batch_id)
        write_version(rejected_changes(changes, measure), os.path.join(out_dir, "rejects"), batch_id)
        changes.unpersist()
        done("published", batch_id)

    return run(source.writeStream.foreachBatch(each), checkpoint, once)


def published_changes(spark: SparkSession, out_dir: str, measure: str = "sumIPIFPS") -> DataFrame:
    """The changes of all micro-batches, null agents and totals included, with ``batch_id``."""
    schema = T.StructType([T.StructField("status", T.BooleanType()), T.StructField("agntnum", T.StringType()),
                           T.StructField(measure, T.DoubleType())])
    return read_versions(spark, os.path.join(out_dir, "changelog"), schema)


def final_totals(spark: SparkSession, out_dir: str, measure: str = "sumIPIFPS") -> DataFrame:
    """The report after the last completed micro-batch."""
    t = latest_version(spark, os.path.join(out_dir, "totals"), TOTALS_SCHEMA)
    t = t if t is not None else spark.createDataFrame([], TOTALS_SCHEMA)
    return report_of(t, measure)


def proposal_premium_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the premium report's logs, publish its changes, return the final report."""
    root = work_dir(spark, "proposal_premium_changelog")
    start_report_changelog(logs_stream(spark, base_dir, PREMIUM_LOGS), root, os.path.join(root, "_checkpoint"),
                           premium_spec(spark))
    return final_totals(spark, root, "sumIPIFPS")


def club_qualification_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the club report's logs, publish its changes, return the final report.

    On the wire the measure is published as ``sumIPIFPS``; the result names it ``cases``.
    """
    root = work_dir(spark, "club_qualification_changelog")
    start_report_changelog(logs_stream(spark, base_dir, CLUB_LOGS), root, os.path.join(root, "_checkpoint"),
                           club_spec(spark))
    return final_totals(spark, root, "sumIPIFPS").withColumnRenamed("sumIPIFPS", "cases")


