"""Jobs about agents: a monthly statement, and how their proposals turn into contracts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.plans import club, premium
from changeflow.plans.logs import current_log
from changeflow.plans.sql_text import PREMIUM_CTES, current_cte

MONTH_AND_AGENT = ["acctyear", "acctmnth", "agntnum"]


def agent_performance_statement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Premium share, all credited cases and club cases per agent and accounting month.

    A month and agent appear if any of the three reports has them; what a report lacks
    is null, not 0.  Each report has one row per month and agent, so their union is
    grouped instead of joined, which also brings null months and agents together.
    """
    produced = club.agent_monthly_cases(spark, base_dir)
    parts = [
        premium.proposal_premium_all_periods(spark, base_dir),
        produced.select(F.col("acctyr").alias("acctyear"), F.col("mnth").alias("acctmnth"), "agntnum", F.col("cases").alias("all_cases")),
        club.club_qualification_all_periods(spark, base_dir).select(*MONTH_AND_AGENT, F.col("cases").alias("club_cases")),
    ]
    side_by_side = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return side_by_side.groupBy(MONTH_AND_AGENT).agg(
        F.max("sumIPIFPS").alias("sumIPIFPS"), F.max("all_cases").cast("decimal(28,2)").alias("all_cases"),
        F.max("club_cases").cast("double").alias("club_cases"))


def _real_date(text: str) -> Column:
    """A date written ``yyyyMMdd``; null for anything else, such as 99999999."""
    return F.when(F.col(text).rlike(r"\A[0-9]{8}\z"), F.try_to_timestamp(text, F.lit("yyyyMMdd"))).cast("date")


def proposal_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Proposals of each agent per month, how many were issued, and after how many days.

    Counts in-force contracts of the reports' company by their earliest proposal date.  A
    contract counts once for each of its agents, and under a null agent if it has none.
    """
    dates = current_log(spark, base_dir, "contract_date_log", ["chdrnum", "chdrcoy", "validflag", "hpropdte", "hoissdte"])
    contracts = dates.where((F.col("chdrcoy") == premium.COMPANY) & (F.col("validflag") == "1") & F.col("chdrnum").isNotNull()).groupBy(
        "chdrnum").agg(F.min(_real_date("hpropdte")).alias("proposed"), F.min(_real_date("hoissdte")).alias("issued"))
    agents = current_log(spark, base_dir, "agent_split_log", ["chdrnum", "agntnum"]).select("chdrnum", "agntnum").distinct()
    days = F.datediff("issued", "proposed")
    return contracts.where("proposed is not null").join(agents, "chdrnum", "left").groupBy(
        F.trunc("proposed", "month").alias("month"), "agntnum").agg(
        F.count(F.lit(1)).alias("proposals"), F.count("issued").alias("issued"), F.median(days).alias("median_days"))


AGENT_PERFORMANCE_STATEMENT_SQL = f"""
WITH premium AS ({premium.PROPOSAL_PREMIUM_ALL_PERIODS_SQL}),
produced AS ({club.AGENT_MONTHLY_CASES_SQL}),
qualified AS ({club.CLUB_QUALIFICATION_ALL_PERIODS_SQL}),
months AS (
  SELECT acctyear, acctmnth, agntnum FROM premium UNION SELECT acctyr, mnth, agntnum FROM produced
  UNION SELECT acctyear, acctmnth, agntnum FROM qualified)
SELECT m.acctyear, m.acctmnth, m.agntnum, a.sumIPIFPS, b.cases AS all_cases, c.cases AS club_cases
FROM months m
LEFT JOIN premium a ON a.acctyear IS NOT DISTINCT FROM m.acctyear AND a.acctmnth IS NOT DISTINCT FROM m.acctmnth
  AND a.agntnum IS NOT DISTINCT FROM m.agntnum
LEFT JOIN produced b ON b.acctyr IS NOT DISTINCT FROM m.acctyear AND b.mnth IS NOT DISTINCT FROM m.acctmnth
  AND b.agntnum IS NOT DISTINCT FROM m.agntnum
LEFT JOIN qualified c ON c.acctyear IS NOT DISTINCT FROM m.acctyear AND c.acctmnth IS NOT DISTINCT FROM m.acctmnth
  AND c.agntnum IS NOT DISTINCT FROM m.agntnum"""

PROPOSAL_CONVERSION_SQL = f"""
WITH {PREMIUM_CTES}, {current_cte("contract_date_log", ["chdrnum", "chdrcoy", "validflag", "hpropdte", "hoissdte"], alias="all_dates")},
typed AS (
  SELECT chdrnum,
         CASE WHEN regexp_full_match(hpropdte, '[0-9]{{8}}') THEN CAST(try_strptime(hpropdte, '%Y%m%d') AS DATE) END AS proposed,
         CASE WHEN regexp_full_match(hoissdte, '[0-9]{{8}}') THEN CAST(try_strptime(hoissdte, '%Y%m%d') AS DATE) END AS issued
  FROM all_dates WHERE chdrcoy = '2' AND validflag = '1' AND chdrnum IS NOT NULL),
contracts AS (SELECT chdrnum, min(proposed) AS proposed, min(issued) AS issued FROM typed GROUP BY chdrnum)
SELECT CAST(date_trunc('month', proposed) AS DATE) AS month, agntnum, count(*) AS proposals, count(issued) AS issued,
       CAST(median(issued - proposed) AS DOUBLE) AS median_days
FROM contracts LEFT JOIN (SELECT DISTINCT chdrnum, agntnum FROM s) USING (chdrnum)
WHERE proposed IS NOT NULL GROUP BY 1, 2"""
