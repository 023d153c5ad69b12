"""Current state and version history of change logs.

A change log holds one message per version of a source row, identified by ``id``
and ordered by the ``datime`` text.  The current state keeps, per id, every
message whose version is the greatest (ties and redelivered copies included) and
then drops deletes: ``op_type`` exactly ``'D'`` or null.  Filtering deletes after
choosing the latest version is what keeps a deleted row deleted.

``rank() == 1`` is planned by Spark as a partial ``WindowGroupLimit`` before the
shuffle, so each map task ships only its local latest versions: a source row with
millions of versions costs one shuffled row per task, not millions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DELETE = "D"


def _cols(names: Sequence[str] | str) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def usable_versions(df: DataFrame, keys: Sequence[str] | str = ("log", "id"),
                    version: str = "datime") -> DataFrame:
    """Messages that take part in version resolution: a JSON object with key and version."""
    cond = F.col(version).isNotNull()
    if "is_object" in df.columns:
        cond = cond & F.col("is_object")
    for k in _cols(keys):
        if k != "log":
            cond = cond & F.col(k).isNotNull()
    return df.where(cond)


def latest_versions(df: DataFrame, keys: Sequence[str] | str = ("log", "id"),
                    version: str | Column = "datime") -> DataFrame:
    """Every message holding the greatest version of its key, ties included."""
    ver = F.col(version) if isinstance(version, str) else version
    w = Window.partitionBy(*_cols(keys)).orderBy(ver.desc())
    return df.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") == 1).drop("_rank")


def live(latest: DataFrame, op: str = "op_type") -> DataFrame:
    """Latest versions that are not deletes; a null operation counts as one."""
    return latest.where(F.col(op).isNotNull() & (F.col(op) != F.lit(DELETE)))


def current_state(df: DataFrame, keys: Sequence[str] | str = ("log", "id"),
                  version: str = "datime", op: str = "op_type") -> DataFrame:
    """Current rows: latest versions per key with deletes (and null operations) removed."""
    usable = usable_versions(df, keys, version)
    return live(latest_versions(usable, keys, version), op)


def current_state_one(df: DataFrame, keys: Sequence[str] | str = ("log", "id"),
                      version: str = "datime", op: str = "op_type",
                      tiebreak: Sequence[Column] | None = None) -> DataFrame:
    """Current rows keeping one message per key, for feeds that redeliver messages.

    Among messages tied at the greatest version the last to arrive wins (greatest
    ``ktime``, then ``kpartition``, then ``koffset``) unless ``tiebreak`` says otherwise.
    """
    usable = usable_versions(df, keys, version)
    order = [F.col(version).desc()] + list(
        tiebreak or [F.col("ktime").desc(), F.col("kpartition").desc(), F.col("koffset").desc()]
    )
    w = Window.partitionBy(*_cols(keys)).orderBy(*order)
    one = usable.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
    return live(one, op)


def compact(df: DataFrame, keys: Sequence[str] | str = ("log", "id"),
            version: str = "datime") -> DataFrame:
    """The rows that still matter for current state: latest versions, deletes kept.

    Current state over the compacted rows equals current state over the full log,
    and stays equal after appending the same later messages to either.
    """
    return latest_versions(usable_versions(df, keys, version), keys, version)


def next_versions(df: DataFrame, keys: Sequence[str] | str = ("log", "id"),
                  version: str = "datime") -> DataFrame:
    """Each message with ``next_<version>``: the least greater version of its key.

    Works on distinct versions, so tied and repeated messages share their successor.
    """
    keys = _cols(keys)
    usable = usable_versions(df, keys, version)
    distinct = usable.select(*keys, version).distinct()
    w = Window.partitionBy(*keys).orderBy(version)
    succ = distinct.withColumn(f"next_{version}", F.lead(version).over(w))
    return usable.join(succ, on=[*keys, version], how="inner")


def arrival_order(prefix: str = "") -> list[Column]:
    """Arrival order of messages: ``ktime``, then ``kpartition``, then ``koffset``."""
    return [F.col(prefix + "ktime"), F.col(prefix + "kpartition"), F.col(prefix + "koffset")]


#: Parts that arrival times are cut into; the expression that finds a part holds them all.
ARRIVAL_BUCKETS = 64


def arrival_buckets(df: DataFrame, buckets: int | None = None) -> list:
    """Bounds cutting ``ktime`` into about ``buckets`` ranges of consecutive arrivals.

    Approximate quantiles of the plain ``ktime`` column: one small job that reads no
    message text; the bounds (at most ``buckets`` values) come to the driver.
    """
    if buckets is None:
        buckets = ARRIVAL_BUCKETS
    fractions = [i / buckets for i in range(1, buckets)]
    q = df.agg(F.percentile_approx("ktime", fractions, 10000).alias("q")).collect()[0]["q"]
    return sorted(set(q or []))


def late_arrivals(df: DataFrame, keys: Sequence[str] | str = ("log", "id"),
                  version: str = "datime", buckets: int | None = None,
                  times: DataFrame | None = None) -> DataFrame:
    """Messages that arrived after a message of the same key with a greater version.

    Adds ``newer_<version>``: the greatest version among earlier arrivals.  A key's
    messages are not ranked in one task: they are cut into buckets of consecutive
    arrival times, running maxima are taken within (key, bucket), and the maximum
    of all earlier buckets of the key is carried in from a small per-bucket table
    (built with a map-side partial aggregate).  The input is read twice, once per
    branch; that is cheaper than ranking a hot key's messages in a single task.
    ``times`` may give the ``ktime`` of the messages without parsing them.
    """
    from changeflow.operators.range_join import bucket_index

    keys = _cols(keys)
    bounds = arrival_buckets(df if times is None else times, buckets)
    usable = usable_versions(df, keys, version).withColumn("_b", bucket_index(F.col("ktime"), bounds))
    top = usable.groupBy(*keys, "_b").agg(F.max(version).alias("_top"))
    earlier = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = top.withColumn("_carry", F.max("_top").over(earlier)).select(*keys, "_b", "_carry")
    within = (Window.partitionBy(*keys, "_b").orderBy(*arrival_order())
              .rowsBetween(Window.unboundedPreceding, -1))
    local = usable.withColumn("_local", F.max(version).over(within))
    newer = F.greatest(F.col("_carry"), F.col("_local")).alias(f"newer_{version}")
    seen = local.join(carry, [*keys, "_b"], "inner").select(*usable.columns, newer).drop("_b")
    return seen.where(F.col(f"newer_{version}") > F.col(version))


def repeated_messages(df: DataFrame, keys: Sequence[str] | str = ("log",),
                      text: str = "value") -> DataFrame:
    """Messages whose text repeats an earlier message of the same log byte for byte.

    Adds ``first_kpartition`` and ``first_koffset`` of the earliest message with that
    text.  The first occurrence is found with a partial aggregate, so a text repeated
    a million times is combined map-side before the shuffle; the join back is
    protected by adaptive skew-join splitting.
    """
    keys = _cols(keys)
    first = (
        df.groupBy(*keys, text)
        .agg(F.min(F.struct(*arrival_order())).alias("_first"), F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select(*keys, text, "_first")
    )
    joined = df.join(first, on=[*keys, text], how="inner")
    this = F.struct(*arrival_order())
    return (
        joined.where(this != F.col("_first"))
        .withColumn("first_kpartition", F.col("_first.kpartition"))
        .withColumn("first_koffset", F.col("_first.koffset"))
        .drop("_first")
    )
