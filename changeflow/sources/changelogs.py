"""Typed reading of the JSON change-log topics.

Each message of a change log is the full image of one source row as a flat JSON
object.  :func:`parse_log` turns a message table into columns of the declared
fields, read by the text rules of :mod:`changeflow.functions.json_text`.  Only the
requested fields are extracted, so a report that needs seven of 104 fields pays
for seven.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions.json_text import exact_object, int_from_text, is_json_object, parse_object, parsed_once
from changeflow.schemas import INT_FIELDS, LOG_FIELDS, LOGS
from changeflow.sources.messages import read_messages

VERSION_FIELDS = ("id", "datime", "op_type")


def _dedupe(names: Iterable[str]) -> list[str]:
    out: list[str] = []
    for n in names:
        if n not in out:
            out.append(n)
    return out


def parse_log(messages: DataFrame, log: str, fields: Sequence[str] | None = None,
              keep_value: bool = False, meta: bool = True) -> DataFrame:
    """Typed columns of a change log.

    Returns ``log`` (the table name), the arrival metadata when ``meta``, ``value``
    when ``keep_value``, ``is_object`` (the value is exactly one JSON object) and one
    column per requested field (all declared fields when ``fields`` is None).  Text
    fields keep their text unchanged; integer fields read a JSON integer or a string
    holding one, anything else is null.  Malformed messages have null fields.
    """
    declared = LOG_FIELDS[log]
    wanted = _dedupe(fields if fields is not None else declared)
    unknown = [f for f in wanted if f not in declared]
    if unknown:
        raise ValueError(f"{log} declares no field {unknown}")
    ints = INT_FIELDS.get(log, frozenset())
    meta_cols = [c for c in ("kpartition", "koffset", "ktime") if meta]
    # Integer fields never need the literal: a fraction is not an integer either way.
    base = messages.select(*meta_cols, "value", parse_object(F.col("value"), wanted).alias("_j"))
    if wanted:
        exact = exact_object(F.col("value"), F.col("_j"), wanted, [f for f in wanted if f not in ints])
        base = base.select(*meta_cols, "value", "_j", exact.alias("_x"))
    base = base.withColumn("is_object", is_json_object(F.col("value"), F.col("_j")))
    cols = []
    for f in wanted:
        col = int_from_text(F.col("_j")[f]) if f in ints else F.col("_x")[f]
        cols.append(F.when(F.col("is_object"), col).alias(f))
    out = base.select(
        F.lit(log).alias("log"),
        *[c for c in ("kpartition", "koffset", "ktime") if meta],
        *(["value"] if keep_value else []),
        "is_object",
        *cols,
    )
    return parsed_once(out, "is_object", *wanted)


def read_log(spark: SparkSession, base_dir: str | None, log: str, fields: Sequence[str] | None = None,
             keep_value: bool = False, cut=None, source=None) -> DataFrame:
    """Read a stored change log and parse the requested fields.

    ``cut`` keeps only messages that had arrived by that time (inclusive).
    ``source``, when given, maps a log name to its message DataFrame and replaces
    reading ``<base_dir>/<log>.parquet``.
    """
    msgs = source(log) if source is not None else read_messages(spark, base_dir, log)
    if cut is not None:
        msgs = msgs.where(F.col("ktime") <= F.lit(cut).cast("timestamp_ntz"))
    return parse_log(msgs, log, fields, keep_value=keep_value)


def read_logs(spark: SparkSession, base_dir: str, logs: Sequence[str] = LOGS,
              fields: Sequence[str] = VERSION_FIELDS, keep_value: bool = True,
              cut=None) -> DataFrame:
    """The version columns of several logs as one table tagged by ``log``."""
    frames = [read_log(spark, base_dir, log, fields, keep_value=keep_value, cut=cut) for log in logs]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
