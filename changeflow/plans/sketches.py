"""Approximate summaries with stated error bounds.

Distinct counts use HyperLogLog++ (``approx_count_distinct``), quantiles use
Spark's Greenwald-Khanna based ``percentile_approx``, and frequent words use
``approx_top_k``.  All are aggregated map-side, so memory per task is
bounded whatever the data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions.tokens import stream_tokenize
from changeflow.plans.logs import current_log
from changeflow.sources.messages import read_table

DISTINCT_RSD = 0.01           # relative standard deviation of distinct counts
QUANTILE_ACCURACY = 10_000    # rank error about 1 / accuracy of the row count
QUANTILES = (0.5, 0.9, 0.99)
TOP_SHARE = 0.001             # words at least this share of all tokens are reported
TOP_TRACKED = 65_536          # words tracked at once; counts are off by under 4 / tracked of all tokens


def _tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = read_table(spark, base_dir, "text_lines")
    return lines.select(F.explode(stream_tokenize(F.col("line"))).alias("word"))


def approx_distinct_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated number of distinct non-empty tokens over all lines."""
    return _tokens(spark, base_dir).agg(
        F.approx_count_distinct("word", DISTINCT_RSD).cast("double").alias("distinct_words"))


def approx_top_words(spark: SparkSession, base_dir: str, share: float = TOP_SHARE,
                     tracked: int = TOP_TRACKED) -> DataFrame:
    """Words making up at least ``share`` of all tokens, with estimated counts.

    The cut lies below ``share`` by the largest error, so no such word is missed.
    """
    limit = int(2 / share)
    found = _tokens(spark, base_dir).agg(
        F.count("word").alias("n"), F.expr(f"approx_top_k(word, {limit}, {tracked})").alias("top"))
    return (found.select("n", F.explode("top").alias("t")).where(F.col("t.count") >= F.lit(share - 4 / tracked) * F.col("n"))
            .select(F.col("t.item").alias("word"), F.col("t.count").cast("double").alias("est_count")))


def approx_premium_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and upper quantiles of instalment premium over current covers."""
    covers = current_log(spark, base_dir, "proposal_cover_log", ["instprem"]) \
        .where(F.col("instprem").isNotNull())
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    est = covers.agg(F.percentile_approx("instprem", list(QUANTILES), QUANTILE_ACCURACY).alias("v"))
    return est.select(F.arrays_zip(qs.alias("q"), F.col("v").alias("instprem_q")).alias("z")) \
        .select(F.explode("z").alias("z")) \
        .select(F.col("z.q").cast("double").alias("q"), F.col("z.instprem_q").cast("int").alias("instprem_q"))


def approx_distinct_agents_per_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct producing agents per production month."""
    prod = current_log(spark, base_dir, "agent_production_log", ["agntnum", "acctyr", "mnth"]) \
        .where(F.col("agntnum").isNotNull())
    return prod.groupBy("acctyr", "mnth").agg(
        F.approx_count_distinct("agntnum", DISTINCT_RSD).cast("double").alias("agents"))
