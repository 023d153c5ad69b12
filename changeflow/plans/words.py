"""Word counts over stored text lines and word/count messages.

Tokenization is :mod:`changeflow.functions.tokens`.  Counting explodes tokens and
aggregates by word, which Spark combines map-side, so a word that is a third of
all tokens costs one partial count per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.functions.records import parse_record
from changeflow.functions.tokens import stream_tokenize, tokenize
from changeflow.operators.cdc import ARRIVAL_BUCKETS
from changeflow.operators.range_join import bucket_index
from changeflow.sources.messages import read_table

LINES = "text_lines"
TALLIES = "word_tally_messages"


def line_tokens(lines: DataFrame) -> DataFrame:
    return lines.select("line_id", tokenize(F.col("line")).alias("tokens"))


def line_stream_tokens(lines: DataFrame) -> DataFrame:
    return lines.select("line_id", stream_tokenize(F.col("line")).alias("tokens"))


def count_words(lines: DataFrame, keep_empty: bool = True) -> DataFrame:
    """``word, count`` over all lines; ``keep_empty=False`` drops the empty token."""
    fn = tokenize if keep_empty else stream_tokenize
    return (lines.select(F.explode(fn(F.col("line"))).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).cast("bigint").alias("count")))


def _arrival_buckets(lines: DataFrame, buckets: int) -> DataFrame:
    """Tag lines with a bucket of consecutive arrival times.

    Bounds are approximate quantiles of ``received_at`` (``buckets`` values, brought
    to the driver once), so bucket numbers follow arrival order and are the same in
    every branch of the plan.
    """
    fractions = [i / buckets for i in range(1, buckets)]
    q = lines.agg(F.percentile_approx("received_at", fractions, 10000).alias("q")).collect()[0]["q"]
    bounds = sorted(set(q or []))
    if not bounds:
        return lines.withColumn("bucket", F.lit(0))
    return lines.withColumn("bucket", bucket_index(F.col("received_at"), bounds))


def running_counts(lines: DataFrame, buckets: int | None = None) -> DataFrame:
    """Every token occurrence in arrival order with its word's count so far.

    Arrival order is ``received_at``, then ``line_id``, then position.  The count is
    computed without ranking a whole word in one task: lines are cut into buckets
    of consecutive arrival times, words are counted per bucket, per-word prefix sums
    over buckets give each bucket's starting count, and ranks are taken only within
    a (bucket, word) pair.
    """
    if buckets is None:
        buckets = ARRIVAL_BUCKETS
    tagged = _arrival_buckets(lines.select("line_id", "received_at", "line"), buckets)
    toks = tagged.select(
        "bucket", "line_id", "received_at",
        F.posexplode(stream_tokenize(F.col("line"))).alias("pos0", "word"),
    ).withColumn("position", (F.col("pos0") + 1).cast("int")).drop("pos0")
    per_bucket = toks.groupBy("word", "bucket").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("word").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.withColumn("offset", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    within = Window.partitionBy("bucket", "word").orderBy("received_at", "line_id", "position")
    ranked = toks.withColumn("k", F.row_number().over(within))
    return (ranked.join(offsets, ["word", "bucket"])
            .select("line_id", "position", "word", (F.col("offset") + F.col("k")).cast("bigint").alias("count")))


def parse_tallies(messages: DataFrame) -> DataFrame:
    """``kpartition, koffset, word, count, error`` for every word/count message."""
    rec = parse_record(F.col("value"), "word", "count", "word,count,bad")
    return messages.select("kpartition", "koffset", rec.alias("r")) \
        .select("kpartition", "koffset", "r.word", "r.count", "r.error")


def tally_totals(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("error").isNull()).groupBy("word") \
        .agg(F.sum(F.col("count").cast("bigint")).alias("total"))


# ---------------------------------------------------------------- jobs


def word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word frequencies over all stored text lines, the empty token included."""
    return count_words(read_table(spark, base_dir, LINES))


def tokenize_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return line_tokens(read_table(spark, base_dir, LINES))


def stream_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    return line_stream_tokens(read_table(spark, base_dir, LINES))


def running_word_count_steps(spark: SparkSession, base_dir: str) -> DataFrame:
    return running_counts(read_table(spark, base_dir, LINES))


def word_tally_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_tallies(read_table(spark, base_dir, TALLIES))


def word_tally_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return tally_totals(parse_tallies(read_table(spark, base_dir, TALLIES)))


# Reference SQL (DuckDB): batch word counts with the JVM split rule written out.
WORD_COUNT_SQL = r"""
WITH low AS (SELECT lower(line) AS t FROM text_lines),
toks AS (
  SELECT unnest(CASE WHEN regexp_full_match(t, '[^A-Za-z0-9_]+') THEN []::VARCHAR[]
                     ELSE regexp_split_to_array(regexp_replace(t, '[^A-Za-z0-9_]+$', ''), '[^A-Za-z0-9_]+') END) AS word
  FROM low)
SELECT word, count(*) AS count FROM toks GROUP BY word
"""

# Reference SQL (DuckDB): the running count by a window over each word.
RUNNING_WORD_COUNT_STEPS_SQL = r"""
WITH low AS (SELECT line_id, received_at, lower(line) AS t FROM text_lines),
arr AS (
  SELECT line_id, received_at,
         list_filter(CASE WHEN regexp_full_match(t, '[^A-Za-z0-9_]+') THEN []::VARCHAR[]
                     ELSE regexp_split_to_array(regexp_replace(t, '[^A-Za-z0-9_]+$', ''), '[^A-Za-z0-9_]+') END,
                     lambda x: x <> '') AS toks
  FROM low),
toks AS (
  SELECT line_id, received_at, CAST(generate_subscripts(toks, 1) AS INTEGER) AS position, unnest(toks) AS word FROM arr)
SELECT line_id, position, word,
       count(*) OVER (PARTITION BY word ORDER BY received_at, line_id, position
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS count
FROM toks
"""
