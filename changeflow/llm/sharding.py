"""Shuffled sharding by a keyed permutation of global row numbers.

Rows get dense numbers 0..n-1 in an order that depends only on their content.  A
Feistel network permutes the numbers, so a row's place in the shuffled corpus is
plain arithmetic: ``shard = place % shards`` and ``slot = place // shards``.  Shard
sizes differ by at most one row, and :func:`place_of` finds any row's place without
running a job.
"""

from __future__ import annotations

import math
import random

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from changeflow.llm.common import documents, whole_text

PRIME = 2**31 - 1
ROUNDS = 6
#: Row numbers are counted within this many hash buckets and offset by the buckets
#: before; the table of bucket sizes is the only thing handled in one task.
BUCKETS = 4096


def _round_keys(seed: int) -> list[tuple[int, int]]:
    draw = random.Random(seed)
    return [(draw.randrange(1, PRIME), draw.randrange(PRIME)) for _ in range(ROUNDS)]


def _halves(rows: int) -> tuple[int, int]:
    """Sizes of the two halves of the permuted domain, at least ``rows`` in all."""
    left = max(1, math.isqrt(max(rows, 1) - 1) + 1)
    return left, max(1, -(-rows // left))


def _permute(number: int, rows: int, keys: list[tuple[int, int]]) -> int:
    a, b = _halves(rows)
    left, right = divmod(number, b)
    for k, (factor, shift) in enumerate(keys):
        if k % 2 == 0:
            left = (left + ((right * factor + shift) % PRIME) ** 2 % PRIME) % a
        else:
            right = (right + ((left * factor + shift) % PRIME) ** 2 % PRIME) % b
    return left * b + right


def place_of(number: int, rows: int, seed: int = 0) -> int:
    """Place of row ``number`` of ``rows`` in the shuffled order."""
    keys = _round_keys(seed)
    place = _permute(number, rows, keys)
    while place >= rows:  # walk the cycle back into the range
        place = _permute(place, rows, keys)
    return place


def _longest_walk(rows: int, seed: int) -> int:
    """Most permutation steps any row needs to land below ``rows``.

    Only the domain's few places beyond the range (fewer than its square root) can
    lengthen a walk, so following those is enough.
    """
    a, b = _halves(rows)
    keys = _round_keys(seed)
    after = {x: _permute(x, rows, keys) for x in range(rows, a * b)}
    longest = 1
    for start in set(after) - set(after.values()):  # entered from within the range
        steps, x = 1, start
        while x >= rows:
            steps, x = steps + 1, after[x]
        longest = max(longest, steps)
    return longest


def place_column(number: Column, rows: int, seed: int = 0) -> Column:
    """:func:`place_of` as a column expression."""
    a, b = _halves(rows)
    keys = F.array(*[
        F.struct(F.lit(k % 2 == 0).alias("even"), F.lit(f).cast("long").alias("factor"), F.lit(s).cast("long").alias("shift"))
        for k, (f, s) in enumerate(_round_keys(seed))
    ])

    def mixed(half: Column, key: Column) -> Column:
        x = (half * key["factor"] + key["shift"]) % PRIME
        return x * x % PRIME

    def one_round(x: Column, key: Column) -> Column:
        left, right = x["left"], x["right"]
        return F.struct(
            F.when(key["even"], (left + mixed(right, key)) % a).otherwise(left).alias("left"),
            F.when(key["even"], right).otherwise((right + mixed(left, key)) % b).alias("right"),
        )

    def permuted(x: Column) -> Column:
        start = F.struct(F.floor(x / b).cast("long").alias("left"), (x % b).alias("right"))
        if rows > 2**50:
            raise ValueError("row numbers beyond 2**50 are not supported")
        return F.reduce(keys, start, one_round, lambda s: s["left"] * b + s["right"])

    steps = F.sequence(F.lit(1), F.lit(_longest_walk(rows, seed)))
    return F.reduce(
        steps, number.cast("long"), lambda x, step: F.when((step == 1) | (x >= rows), permuted(x)).otherwise(x)
    )


def shard_documents(docs: DataFrame, shards: int = 8, seed: int = 0) -> DataFrame:
    """Deal documents to shards in a reproducible shuffled order.

    Returns one row per document: ``doc_id``, ``size`` (UTF-8 bytes plus one),
    ``text_crc32``, ``row_number``, ``shard`` and ``slot`` (gapless from 0 within the
    shard).  The numbering depends only on ids and texts, never on files or
    partitions.  A null text counts as empty; null ids are numbered like any other;
    rows equal in id and text are interchangeable and take consecutive numbers; an
    empty table gives an empty result.  Other columns are ignored.
    """
    text = whole_text()
    groups = (
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
        )
        .groupBy("doc_id", "size", "text_crc32")
        .agg(F.count("*").alias("copies"))
        .withColumn("bucket", F.pmod(F.xxhash64("doc_id", "size", "text_crc32"), F.lit(BUCKETS)).cast("int"))
        .checkpoint()
    )
    sizes = groups.groupBy("bucket").agg(F.sum("copies").alias("in_bucket"))
    rows = sizes.agg(F.sum("in_bucket")).first()[0] or 0
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("bucket", F.coalesce(F.sum("in_bucket").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("bucket").orderBy("doc_id", "size", "text_crc32")
    last = F.col("offset") + F.sum("copies").over(inside)
    numbered = groups.join(F.broadcast(offsets), "bucket").withColumn("last", last).select(
        "doc_id", "size", "text_crc32", F.explode(F.sequence(F.col("last") - F.col("copies"), F.col("last") - 1)).alias("row_number")
    )
    place = place_column(F.col("row_number"), rows, seed)
    return numbered.withColumn("place", place).select(
        "doc_id", "size", "text_crc32", "row_number",
        (F.col("place") % shards).cast("int").alias("shard"),
        F.floor(F.col("place") / shards).cast("long").alias("slot"),
    )


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents dealt to eight shards whose row counts differ by at most one."""
    return shard_documents(documents(spark, base_dir)).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
