"""Change-log state over arrival days, without recomputing it day by day.

A message is *current* on arrival day ``D`` when it had arrived by ``D`` and no
message of the same id with a greater version had.  So each message is current on
a half-open day range ``[valid_from, valid_to)``: from its own arrival day to the
first arrival day of a greater version (open-ended when none).  Deletes and null
operations are never current, yet still end the range of older versions.

Any quantity that is a sum over current rows (row counts, amount sums) then
changes only by ``+x`` on ``valid_from`` and ``-x`` on ``valid_to``.  Summing those
deltas per key and day and taking running sums gives the quantity on every day on
which it changes.  Each window runs over at most one row per key and day, so a key
with millions of rows costs no more than its number of distinct change days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow.operators.cdc import DELETE, usable_versions


def arrival_day(arrival: str = "ktime") -> Column:
    """Steps of one arrival day: what a daily micro-batch job sees."""
    return F.to_date(F.col(arrival))


def arrival_record(log: str) -> Column:
    """Steps of one message: arrival time, then log, partition and offset."""
    return F.struct(F.col("ktime"), F.lit(log).alias("log"), F.col("kpartition"), F.col("koffset"))


def validity(parsed: DataFrame, keys: Sequence[str] = ("id",), version: str = "datime",
             op: str = "op_type", step: Column | None = None) -> DataFrame:
    """Current rows with ``valid_from`` / ``valid_to`` steps (``valid_to`` may be null).

    A step is an arrival day by default; any orderable ``step`` works, such as
    :func:`arrival_record` for one step per message.  The columns keep the name
    ``day`` downstream whatever the step is.
    """
    keys = list(keys)
    step = arrival_day() if step is None else step
    usable = usable_versions(parsed, keys, version).withColumn("valid_from", step)
    # Rows of a key in descending version order (ties in a fixed order): the least
    # step over the rows before a version's first row is the first arrival of any
    # greater version.  Both windows share one shuffle by key.
    tie = [F.col(c) for c in ("kpartition", "koffset") if c in parsed.columns]
    order = [F.col(version).desc(), F.col("valid_from"), *tie]
    before = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    group = Window.partitionBy(*keys, version).orderBy(*order)
    ends = (usable.withColumn("_before", F.min("valid_from").over(before))
            .withColumn("valid_to", F.first("_before").over(group)).drop("_before"))
    live = F.col(op).isNotNull() & (F.col(op) != F.lit(DELETE))
    nonempty = F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from"))
    return ends.where(live & nonempty)


def overlap(left_from: Column, left_to: Column, right_from: Column, right_to: Column):
    """Intersection of two day ranges with open (null) ends: ``(from, to, nonempty)``."""
    start = F.greatest(left_from, right_from)
    end = F.least(left_to, right_to)  # least ignores nulls: an open end defers to the other
    nonempty = end.isNull() | (end > start)
    return start, end, nonempty


def deltas(intervals: DataFrame, keys: Sequence[str], measures: dict[str, Column]) -> DataFrame:
    """``keys, day, <measures>``: ``+m`` on ``valid_from`` and ``-m`` on ``valid_to``.

    One pass over the intervals: each row yields its start and (when closed) its end.
    """
    keys = list(keys)
    names = list(measures)
    start = F.struct(F.col("valid_from").alias("day"), *[m.alias(n) for n, m in measures.items()])
    end = F.struct(F.col("valid_to").alias("day"), *[(-m).alias(n) for n, m in measures.items()])
    both = F.filter(F.array(start, end), lambda e: e["day"].isNotNull())
    return intervals.select(*keys, F.explode(both).alias("_e")) \
        .select(*keys, F.col("_e.day").alias("day"), *[F.col(f"_e.{n}").alias(n) for n in names])


def align(frames: Sequence[DataFrame], keys: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Union delta frames that carry different measures, missing ones as zero."""
    out = None
    for f in frames:
        cols = [F.col(n) if n in f.columns else F.lit(0).alias(n) for n in names]
        sel = f.select(*keys, "day", *cols)
        out = sel if out is None else out.unionByName(sel)
    return out


def running_state(delta_rows: DataFrame, keys: Sequence[str], names: Sequence[str]) -> DataFrame:
    """``keys, day, <names>``: the summed quantity on each day on which it changes."""
    keys = list(keys)
    per_day = delta_rows.groupBy(*keys, "day").agg(*[F.sum(n).alias(n) for n in names])
    upto = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.select(*keys, "day", *[F.sum(n).over(upto).alias(n) for n in names])


def as_of(child: DataFrame, child_keys: Sequence[str], child_names: Sequence[str],
          parent: DataFrame, parent_keys: Sequence[str], parent_names: Sequence[str]) -> DataFrame:
    """Both states on every change day of a child key or of its parent key.

    ``child`` states are keyed by ``child_keys`` (which include ``parent_keys``);
    each output row carries the latest child and parent values on or before its
    day, null before the first state.
    """
    child_keys, parent_keys = list(child_keys), list(parent_keys)
    groups = child.select(*child_keys).distinct()
    parent_rows = parent.join(groups, parent_keys, "inner").select(
        *child_keys, "day", *[F.lit(None).alias(n) for n in child_names],
        *[F.col(n) for n in parent_names])
    child_rows = child.select(*child_keys, "day", *[F.col(n) for n in child_names],
                              *[F.lit(None).alias(n) for n in parent_names])
    u = child_rows.unionByName(parent_rows, allowMissingColumns=False)
    upto = Window.partitionBy(*child_keys).orderBy("day") \
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    filled = u.select(*child_keys, "day",
                      *[F.last(n, ignorenulls=True).over(upto).alias(n) for n in [*child_names, *parent_names]])
    return filled.dropDuplicates([*child_keys, "day"])


def changes(values: DataFrame, keys: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Day-over-day differences of per-key values (absent before the first day is zero)."""
    keys = list(keys)
    prev = Window.partitionBy(*keys).orderBy("day")
    diffs = [(F.col(n) - F.coalesce(F.lag(n).over(prev), F.lit(0))).alias(n) for n in names]
    d = values.select(*keys, "day", *diffs)
    moved = F.lit(False)
    for n in names:
        moved = moved | (F.col(n) != 0)
    return d.where(moved)
