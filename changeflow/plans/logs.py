"""Jobs over the raw change logs: current state, history, arrival checks, quality.

All jobs read the eight insurance change logs as message tables.  Version
resolution follows :mod:`changeflow.operators.cdc`: the greatest ``datime`` text per
``id`` wins, ties survive, deletes are applied after choosing the latest version,
and arrival order plays no part.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.operators import cdc
from changeflow.schemas import LOG_FIELDS, LOGS
from changeflow.session import work_dir
from changeflow.sources.changelogs import VERSION_FIELDS, parse_log, read_log, read_logs
from changeflow.sources.messages import read_messages, read_table
from changeflow.sources.stored import PartTable, replace_table

ROW_COLUMNS = ["log", "id", "datime", "op_type", "value"]
CHILD_LOGS = (
    "proposal_cover_log", "contract_date_log", "agent_split_log", "agent_credit_log",
    "agent_production_log", "issued_cover_log",
)


def current_rows(spark: SparkSession, base_dir: str, logs: Sequence[str] = LOGS,
                 cut=None) -> DataFrame:
    """Current state of the change logs: one row per surviving message.

    ``cut`` restricts the input to messages that had arrived by then, giving the
    state as it stood at that time.
    """
    msgs = read_logs(spark, base_dir, logs, VERSION_FIELDS, keep_value=True, cut=cut)
    return cdc.current_state(msgs).select(*ROW_COLUMNS)


def current_log(spark: SparkSession, base_dir: str | None, log: str, fields: Sequence[str],
                cut=None, one_per_id: bool = False, source=None, parsed_source=None) -> DataFrame:
    """Current rows of one log with the requested fields typed.

    Fields are parsed before the shuffle so the message text is not carried through
    it; only the columns a report needs travel.  ``parsed_source`` may map a log name
    to rows that are already parsed (its fields, the version fields, ``is_object``
    and arrival metadata), such as a stored stream.
    """
    cols = list(dict.fromkeys([*fields, *VERSION_FIELDS]))
    if parsed_source is not None:
        parsed = parsed_source(log)
        if cut is not None:
            parsed = parsed.where(F.col("ktime") <= F.lit(cut).cast("timestamp_ntz"))
    else:
        parsed = read_log(spark, base_dir, log, cols, keep_value=False, cut=cut, source=source)
    if one_per_id:
        cur = cdc.current_state_one(parsed)
    else:
        cur = cdc.current_state(parsed)
    return cur.select(*dict.fromkeys([*fields]))


def typed_current(spark: SparkSession, base_dir: str, log: str, cut=None) -> DataFrame:
    """The current-state table of one log: declared fields in declared order.

    Versions are resolved on the message text first; the full declared layout is
    parsed only from surviving messages.
    """
    msgs = read_log(spark, base_dir, log, VERSION_FIELDS, keep_value=True, cut=cut)
    cur = cdc.current_state(msgs).select("value")
    typed = parse_log(cur, log, LOG_FIELDS[log], meta=False)
    return typed.select(*LOG_FIELDS[log])


def stored_current(spark: SparkSession, base_dir: str, log: str, root: str | None = None) -> DataFrame:
    """Store the current-state table of one log, in place of an earlier one, and return it.

    ``root`` is the table's folder; without it the table goes under the session's
    checkpoint folder.  Readers see the earlier table until the new one is complete.
    """
    return replace_table(typed_current(spark, base_dir, log), root or work_dir(spark, f"current_{log}"))


def compacted_logs(spark: SparkSession, base_dir: str, logs: Sequence[str] = LOGS) -> DataFrame:
    """Each log reduced to its latest versions per id, deletes kept as tombstones."""
    msgs = read_logs(spark, base_dir, logs, VERSION_FIELDS, keep_value=True)
    return cdc.compact(msgs).select(*ROW_COLUMNS)


def compact_log_store(spark: SparkSession, base_dir: str, out_dir: str,
                      logs: Sequence[str] = LOGS) -> None:
    """Write the compacted messages of each log as a new message table under ``out_dir``.

    Arrival metadata is kept, so the output is a drop-in replacement for the stored
    log; later messages can be appended to it.
    """
    for log in logs:
        msgs = read_log(spark, base_dir, log, VERSION_FIELDS, keep_value=True)
        kept = cdc.compact(msgs).select("koffset", "kpartition", "ktime", "value")
        kept.write.mode("overwrite").parquet(f"{out_dir}/{log}.parquet")


def replace_logs(rows: DataFrame, root: str) -> DataFrame:
    """Store rows of several logs in place of those under ``root``, one part per log.

    Each task writes one file per log, so the rows should come from a shuffle.
    The stored rows of all logs change at once, when the last of them is written.
    """
    table = PartTable(rows.sparkSession, root, rows.schema, ("log",))
    version = table.version()
    table.write(rows, 0 if version is None else version + 1, gather=False)
    return table.read()


def row_version_history(spark: SparkSession, base_dir: str, logs: Sequence[str] = LOGS) -> DataFrame:
    """Every version of every source row with the version that replaced it."""
    msgs = read_logs(spark, base_dir, logs, VERSION_FIELDS, keep_value=True)
    hist = cdc.next_versions(msgs)
    return hist.select("log", "id", "datime", "op_type", "next_datime", "value")


def late_version_arrivals(spark: SparkSession, base_dir: str, logs: Sequence[str] = LOGS) -> DataFrame:
    """Messages that arrived after a newer version of the same source row."""
    msgs = read_logs(spark, base_dir, logs, VERSION_FIELDS, keep_value=False)
    times = reduce(DataFrame.unionByName, (read_table(spark, base_dir, log).select("ktime") for log in logs))
    late = cdc.late_arrivals(msgs, times=times)
    return late.select("log", "kpartition", "koffset", "id", "datime", "newer_datime")


def redelivered_messages(spark: SparkSession, base_dir: str, logs: Sequence[str] = LOGS) -> DataFrame:
    """Messages repeating, byte for byte, an earlier message of the same log."""
    msgs = read_logs(spark, base_dir, logs, (), keep_value=True).where(F.col("is_object"))
    rep = cdc.repeated_messages(msgs)
    return rep.select("log", "kpartition", "koffset", "first_kpartition", "first_koffset")


def orphan_child_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current child rows whose contract has no current header row."""
    headers = current_log(spark, base_dir, "contract_header_log", ["chdrnum"]) \
        .where(F.col("chdrnum").isNotNull()).select("chdrnum").distinct()
    children = None
    for log in CHILD_LOGS:
        cur = current_log(spark, base_dir, log, ["chdrnum", "id"]) \
            .select(F.lit(log).alias("log"), "id", "chdrnum")
        children = cur if children is None else children.unionByName(cur)
    return children.where(F.col("chdrnum").isNotNull()).join(headers, "chdrnum", "left_anti") \
        .select("log", "id", "chdrnum")


def quarantine(spark: SparkSession, base_dir: str, logs: Sequence[str] = LOGS) -> DataFrame:
    """Messages of the change logs that are not exactly one JSON object."""
    frames = [
        parse_log(read_messages(spark, base_dir, log), log, [], keep_value=True)
        .where(~F.col("is_object"))
        .select("log", "kpartition", "koffset", "ktime", "value")
        for log in logs
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def log_ingest_quality(spark: SparkSession, base_dir: str, logs: Sequence[str] = LOGS) -> DataFrame:
    """Per log: volumes, malformed messages, missing keys, deletes, odd operations,
    repeats, late versions and current size, as 64-bit counts.

    The logs are parsed once and kept (memory, then disk) while the eight counts
    are taken from them.  Of the message text only its SHA-256 digest is kept, which
    tells repeated messages as well as the text does.  The result, one row per log, is
    returned as a small table.
    """
    from pyspark import StorageLevel

    msgs = read_logs(spark, base_dir, logs, VERSION_FIELDS, keep_value=True) \
        .withColumn("digest", F.unhex(F.sha2("value", 256))).drop("value") \
        .persist(StorageLevel.MEMORY_AND_DISK)
    try:
        obj = F.col("is_object")
        has_id = obj & F.col("id").isNotNull()
        has_both = has_id & F.col("datime").isNotNull()
        op = F.col("op_type")

        def n(cond):
            return F.count(F.when(cond, F.lit(1))).cast("bigint")

        base = msgs.groupBy("log").agg(
            F.count(F.lit(1)).cast("bigint").alias("messages"),
            n(~obj).alias("malformed"),
            n(obj & F.col("id").isNull()).alias("null_id"),
            n(has_id & F.col("datime").isNull()).alias("null_datime"),
            n(obj & (op == "D")).alias("deletes"),
            n(has_both & (op.isNull() | ~op.isin("I", "U", "D"))).alias("odd_ops"),
        )
        red = cdc.repeated_messages(msgs.where(obj), text="digest").groupBy("log").agg(F.count(F.lit(1)).alias("redelivered"))
        late = cdc.late_arrivals(msgs).groupBy("log").agg(F.count(F.lit(1)).alias("late"))
        cur = cdc.current_state(msgs).groupBy("log").agg(F.count(F.lit(1)).alias("current"))
        out = base
        for extra in (red, late, cur):
            out = out.join(extra, "log", "left")
        counts = ["messages", "malformed", "null_id", "null_datime", "deletes", "odd_ops",
                  "redelivered", "late", "current"]
        rows = {r["log"]: r for r in out.select(
            "log", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts]).collect()}
    finally:
        msgs.unpersist()
    schema = "log string, " + ", ".join(f"{c} bigint" for c in counts)
    data = [(lg, *[(rows[lg][c] if lg in rows else 0) for c in counts]) for lg in logs]
    return spark.createDataFrame(data, schema)


def _log_union_sql(logs: Sequence[str] = LOGS, columns: str = "value") -> str:
    return "\n  UNION ALL ".join(f"SELECT '{lg}' AS log, {columns} FROM {lg}" for lg in logs)


# Reference SQL (DuckDB) for current_rows: the latest versions found by joining each
# log to its per-id maximum version, then deletes dropped.
CURRENT_ROWS_SQL = f"""
WITH msgs AS (
  {_log_union_sql()}
), obj AS (
  SELECT log, value,
         try(json_extract_string(value, '$.id')) AS id,
         try(json_extract_string(value, '$.datime')) AS datime,
         try(json_extract_string(value, '$.op_type')) AS op_type
  FROM msgs
  WHERE value IS NOT NULL AND json_valid(value) AND try(json_type(value)) = 'OBJECT'
), latest AS (
  SELECT log, id, max(datime) AS datime FROM obj
  WHERE id IS NOT NULL AND datime IS NOT NULL GROUP BY log, id
)
SELECT o.log, o.id, o.datime, o.op_type, o.value
FROM obj o JOIN latest l ON o.log = l.log AND o.id = l.id AND o.datime = l.datime
WHERE o.op_type <> 'D'
"""


def current_state_as_of(spark: SparkSession, base_dir: str,
                        cut: str = "2019-08-20 00:00:00") -> DataFrame:
    """Current state of the eight logs as it stood at a past arrival time."""
    return current_rows(spark, base_dir, LOGS, cut=cut)


def current_acct_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current-state table of the accounting period log."""
    return stored_current(spark, base_dir, "acct_period_log")


def current_contract_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current-state table of the contract header log."""
    return stored_current(spark, base_dir, "contract_header_log")


def current_proposal_covers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current-state table of the proposal cover log."""
    return stored_current(spark, base_dir, "proposal_cover_log")


def current_contract_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current-state table of the contract date log."""
    return stored_current(spark, base_dir, "contract_date_log")


def current_agent_splits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current-state table of the agent split log."""
    return stored_current(spark, base_dir, "agent_split_log")


def current_agent_credits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current-state table of the agent credit log (day-first versions, text order)."""
    return stored_current(spark, base_dir, "agent_credit_log")


def current_agent_production(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current-state table of the agent production log."""
    return stored_current(spark, base_dir, "agent_production_log")


def current_issued_covers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current-state table of the issued cover log."""
    return stored_current(spark, base_dir, "issued_cover_log")


def all_current_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current state of all eight insurance change logs."""
    return current_rows(spark, base_dir)


def compact_change_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store each change log compacted to its latest versions, deletes kept, and return them."""
    return replace_logs(compacted_logs(spark, base_dir), work_dir(spark, "compacted_logs"))


def all_row_version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return row_version_history(spark, base_dir)


def all_late_version_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    return late_version_arrivals(spark, base_dir)


def all_redelivered_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return redelivered_messages(spark, base_dir)


def all_log_ingest_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    return log_ingest_quality(spark, base_dir)


def normalize_credit_timestamps(spark: SparkSession, base_dir: str) -> DataFrame:
    """The credit feed's day-first version text rewritten as ISO-8601 text."""
    from changeflow.functions.timestamps import day_first_to_iso

    msgs = read_log(spark, base_dir, "agent_credit_log", ["datime"])
    return msgs.where(F.col("is_object")).select(
        "kpartition", "koffset", "datime", day_first_to_iso(F.col("datime")).alias("iso"))


def current_agent_credits_by_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current agent credits with versions compared in time order (ISO text)."""
    from changeflow.functions.timestamps import day_first_to_iso

    fields = LOG_FIELDS["agent_credit_log"]
    msgs = read_log(spark, base_dir, "agent_credit_log", fields) \
        .withColumn("iso", day_first_to_iso(F.col("datime")))
    return cdc.current_state(msgs, version="iso").select(*fields)
