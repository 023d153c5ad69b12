"""Inclusive range join: place each value in every range ``[lo, hi]`` that holds it.

Spark has no range-join operator.  When the range side is small (an accounting
period table is bounded by the calendar, but we check rather than assume) it is
broadcast and each fact row tests every range.  Otherwise both sides are bucketed
on split points sampled from the fact values, each range is copied to the buckets
it spans, and the join becomes an equi-join on the bucket plus the exact range
test.  Bucketing is monotone, so no match is lost; values of any type with an
order (text included) work the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_MAX_ROWS = 2_000
BUCKETS = 256


def bucket_index(x: Column, bounds: list) -> Column:
    """Number of ``bounds`` (sorted ascending) that are ``<= x``, by a binary search
    written as nested ``CASE`` expressions over literals; null when ``x`` is null."""

    def search(lo: int, hi: int) -> Column:
        # Answer lies in [lo, hi]: lo bounds are known <= x, bounds from hi on are > x.
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi + 1) // 2
        return F.when(x >= F.lit(bounds[mid - 1]), search(mid, hi)).otherwise(search(lo, mid - 1))

    return F.when(x.isNotNull(), search(0, len(bounds)))


def range_join(facts: DataFrame, ranges: DataFrame, value: str, lo: str, hi: str,
               broadcast_max_rows: int = BROADCAST_MAX_ROWS, buckets: int = BUCKETS,
               range_rows: int | None = None) -> DataFrame:
    """Inner join of ``facts`` with ``ranges`` where ``lo <= value <= hi``.

    Null values or bounds never match.  ``range_rows`` may pass a known row count of
    ``ranges``; otherwise it is counted (one small job) to decide on broadcasting.
    """
    cond = (F.col(value) >= F.col(lo)) & (F.col(value) <= F.col(hi))
    n = range_rows if range_rows is not None else ranges.count()
    if n <= broadcast_max_rows:
        return facts.join(F.broadcast(ranges), cond, "inner")

    known = facts.where(F.col(value).isNotNull()).select(value)
    fraction = min(1.0, 20.0 * buckets / max(1, known.count()))
    points = sorted({r[0] for r in known.sample(withReplacement=False, fraction=fraction, seed=17).collect()})
    # Evenly spaced over the whole sample, so every part of the value range is split.
    bounds = sorted({points[len(points) * k // buckets] for k in range(1, buckets)}) if points else []
    f = facts.withColumn("_bucket", bucket_index(F.col(value), bounds))
    r = (ranges.where(F.col(lo).isNotNull() & F.col(hi).isNotNull() & (F.col(lo) <= F.col(hi)))
         .withColumn("_bucket", F.explode(F.sequence(bucket_index(F.col(lo), bounds),
                                                     bucket_index(F.col(hi), bounds)))))
    return f.join(r, on=["_bucket"], how="inner").where(cond).drop("_bucket")
