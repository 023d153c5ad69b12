"""Club qualification report: per agent, the cases issued in an accounting period on
contracts with enough in-force riders and enough credit per case.

Over current rows of five change logs:

* issued: contract-dates rows with company ``'2'``, valid flag ``'1'`` and
  ``frdate <= hoissdte <= todate`` (text) for a period row of the year and month;
* cases: issued joined to agent production on contract, ``cntcount`` summed per
  (agent, contract); credit: issued joined to agent credits on contract, ``initsc``
  summed per (agent, contract).  Amount text reads as ``decimal(18,2)``;
* riders: issued joined to issued covers on contract, company and valid flag, in
  force (``'IF'``) and not the base cover 01/01/00, counted per contract, >= 4;
* cases meet credit on (agent, contract); zero or null cases are dropped; credit per
  case, rounded half-up to cents, must reach 12,000,000;
* per agent: ``cases`` summed, as double.

As in the premium report, every input is reduced to one row per contract or per
(agent, contract) before joining; the issued multiplicity scales the sums.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions.json_text import decimal_from_text
from changeflow.operators.range_join import range_join
from changeflow.plans.logs import current_log
from changeflow.plans.premium import select_period
from changeflow.plans.sql_text import CLUB_CTES, current_cte, decimal_text

YEAR, MONTH = "2019", "7"
COMPANY, VALID, IN_FORCE = "2", "1", "IF"
MIN_RIDERS = 4
MIN_CREDIT_PER_CASE = 12_000_000
SUM_TYPE = "decimal(28,2)"


@dataclass
class ClubInputs:
    periods: DataFrame
    dates: DataFrame
    production: DataFrame
    credits: DataFrame
    covers: DataFrame


# The fields the report reads from each log.
FIELDS = {
    "acct_period_log": ["acctyear", "acctmnth", "frdate", "todate"],
    "contract_date_log": ["id", "chdrnum", "chdrcoy", "validflag", "hoissdte"],
    "agent_production_log": ["chdrnum", "agntnum", "cntcount", "acctyr", "mnth"],
    "agent_credit_log": ["chdrnum", "agentnum", "initsc"],
    "issued_cover_log": ["chdrnum", "chdrcoy", "validflag", "statcode", "life", "coverage", "rider"],
}


def load_inputs(spark: SparkSession, base_dir: str | None, cut=None, source=None,
                parsed_source=None) -> ClubInputs:
    """Current rows of the five logs with the fields the report reads.

    ``source`` may map a log name to its messages, ``parsed_source`` to rows that
    are already parsed (for instance the stored rows of a stream).
    """

    def cur(log):
        return current_log(spark, base_dir, log, FIELDS[log], cut=cut, source=source,
                           parsed_source=parsed_source)

    return ClubInputs(
        periods=cur("acct_period_log"),
        dates=cur("contract_date_log"),
        production=cur("agent_production_log"),
        credits=cur("agent_credit_log"),
        covers=cur("issued_cover_log"),
    )


# ---------------------------------------------------------------- stages


def issued_rows(inp: ClubInputs, periods: DataFrame) -> DataFrame:
    """Issued (dates row, period row) pairs: company 2, valid flag 1, issue date in range."""
    dates = inp.dates.where((F.col("chdrcoy") == COMPANY) & (F.col("validflag") == VALID))
    return range_join(dates, periods, "hoissdte", "frdate", "todate")


def _issued_counts(inp: ClubInputs, periods: DataFrame, keys: list[str]) -> DataFrame:
    return issued_rows(inp, periods).groupBy("chdrnum", *keys).agg(F.count(F.lit(1)).alias("n_issued"))


def case_counts(inp: ClubInputs, issued: DataFrame, keys: list[str]) -> DataFrame:
    """Cases per (period keys,) agent and contract: issued multiplicity times the sum."""
    prod = inp.production.where(F.col("chdrnum").isNotNull()).groupBy("agntnum", "chdrnum").agg(
        F.sum(decimal_from_text(F.col("cntcount"))).alias("_cases"))
    j = issued.join(prod, "chdrnum", "inner")
    return j.select(*keys, "agntnum", "chdrnum",
                    (F.col("_cases") * F.col("n_issued")).try_cast(SUM_TYPE).alias("cntcount"))


def credit_totals(inp: ClubInputs, issued: DataFrame, keys: list[str]) -> DataFrame:
    """Initial credit per (period keys,) agent and contract."""
    cred = inp.credits.where(F.col("chdrnum").isNotNull()).groupBy(
        F.col("agentnum").alias("agntnum"), "chdrnum").agg(
        F.sum(decimal_from_text(F.col("initsc"))).alias("_credit"))
    j = issued.join(cred, "chdrnum", "inner")
    return j.select(*keys, "agntnum", "chdrnum",
                    (F.col("_credit") * F.col("n_issued")).try_cast(SUM_TYPE).alias("initsc"))


def is_rider() -> F.Column:
    """In force and not the base cover; a null field leaves its own test unknown."""
    base = (F.col("life") != "01") | (F.col("coverage") != "01") | (F.col("rider") != "00")
    return (F.col("statcode") == IN_FORCE) & F.coalesce(base, F.lit(False))


def rider_counts(inp: ClubInputs, issued: DataFrame, keys: list[str]) -> DataFrame:
    """In-force non-base covers per (period keys,) contract, times the issued multiplicity.

    Issued rows are company 2 / valid flag 1, so the covers they join are too.
    """
    riders = (inp.covers.where((F.col("chdrcoy") == COMPANY) & (F.col("validflag") == VALID) & is_rider())
              .groupBy("chdrnum").agg(F.count(F.lit(1)).alias("_riders")))
    j = issued.join(riders, "chdrnum", "inner")
    return j.select(*keys, "chdrnum", (F.col("_riders") * F.col("n_issued")).cast("bigint").alias("cntrider"))


def qualified_credits(credits: DataFrame, riders: DataFrame, keys: list[str],
                      min_riders: int = MIN_RIDERS) -> DataFrame:
    """Credit rows of contracts with at least ``min_riders`` riders, each once."""
    enough = riders.where(F.col("cntrider") >= min_riders).select(*keys, "chdrnum")
    return credits.join(enough, [*keys, "chdrnum"], "left_semi")


def credit_per_case(cases: DataFrame, qualified: DataFrame, keys: list[str],
                    threshold: int = MIN_CREDIT_PER_CASE) -> DataFrame:
    """Credit per case for each agent and qualifying contract, and whether it meets
    the threshold.  Zero or null cases are dropped; division never fails."""
    j = cases.join(qualified, [*keys, "agntnum", "chdrnum"], "inner") \
        .where(F.col("cntcount").isNotNull() & (F.col("cntcount") != 0))
    credit = F.round(F.try_divide(F.col("initsc"), F.col("cntcount")), 2)
    return (j.withColumn("ip", credit.try_cast("decimal(15,2)"))
            .withColumn("meets", F.coalesce(credit >= F.lit(threshold), F.lit(False))))


def _stages(inp: ClubInputs, periods: DataFrame, keys: list[str]):
    issued = _issued_counts(inp, periods, keys)
    cases = case_counts(inp, issued, keys)
    credits = credit_totals(inp, issued, keys)
    riders = rider_counts(inp, issued, keys)
    qualified = qualified_credits(credits, riders, keys)
    per_case = credit_per_case(cases, qualified, keys)
    return issued, cases, credits, riders, qualified, per_case


def contributions(inp: ClubInputs, year: str = YEAR, month: str = MONTH) -> DataFrame:
    """Each qualifying (agent, contract) pair's part of the agent's total:
    ``agntnum, chdrnum, n, nn, s`` with ``s`` the cases."""
    per_case = _stages(inp, select_period(inp.periods, year, month), [])[-1]
    return per_case.where("meets").groupBy("agntnum", "chdrnum").agg(
        F.count(F.lit(1)).alias("n"), F.count("cntcount").alias("nn"),
        F.sum("cntcount").cast("decimal(38,2)").alias("s"))


def report(inp: ClubInputs, year: str = YEAR, month: str = MONTH) -> DataFrame:
    """The club report over current-state inputs: ``agntnum, cases``."""
    per_case = _stages(inp, select_period(inp.periods, year, month), [])[-1]
    return per_case.where("meets").groupBy("agntnum").agg(
        F.sum("cntcount").cast("double").alias("cases"))


def report_all_periods(inp: ClubInputs) -> DataFrame:
    """The club report for every current period at once."""
    keys = ["acctyear", "acctmnth"]
    periods = inp.periods.select(*keys, "frdate", "todate")
    per_case = _stages(inp, periods, keys)[-1]
    return per_case.where("meets").groupBy(*keys, "agntnum").agg(
        F.sum("cntcount").cast("double").alias("cases"))


# ---------------------------------------------------------------- jobs


def _period(inp: ClubInputs, year: str, month: str) -> DataFrame:
    return select_period(inp.periods, year, month)


def issued_in_period(spark: SparkSession, base_dir: str, year: str = YEAR, month: str = MONTH) -> DataFrame:
    """Contract-dates rows issued in the club report's period."""
    inp = load_inputs(spark, base_dir)
    return issued_rows(inp, _period(inp, year, month)).select("id", "chdrnum", "hoissdte")


def case_counts_job(spark: SparkSession, base_dir: str, year: str = YEAR, month: str = MONTH) -> DataFrame:
    inp = load_inputs(spark, base_dir)
    return _stages(inp, _period(inp, year, month), [])[1]


def credit_totals_job(spark: SparkSession, base_dir: str, year: str = YEAR, month: str = MONTH) -> DataFrame:
    inp = load_inputs(spark, base_dir)
    return _stages(inp, _period(inp, year, month), [])[2]


def rider_counts_job(spark: SparkSession, base_dir: str, year: str = YEAR, month: str = MONTH) -> DataFrame:
    inp = load_inputs(spark, base_dir)
    return _stages(inp, _period(inp, year, month), [])[3]


def qualified_credits_job(spark: SparkSession, base_dir: str, year: str = YEAR,
                          month: str = MONTH) -> DataFrame:
    inp = load_inputs(spark, base_dir)
    return _stages(inp, _period(inp, year, month), [])[4].select("agntnum", "chdrnum", "initsc")


def credit_per_case_job(spark: SparkSession, base_dir: str, year: str = YEAR,
                        month: str = MONTH) -> DataFrame:
    inp = load_inputs(spark, base_dir)
    per_case = _stages(inp, _period(inp, year, month), [])[5]
    return per_case.select("agntnum", "chdrnum", "cntcount", "initsc", "ip", "meets")


def club_qualification_report(spark: SparkSession, base_dir: str, year: str = YEAR,
                              month: str = MONTH) -> DataFrame:
    """Per agent, the qualifying cases issued in the period."""
    return report(load_inputs(spark, base_dir), year, month)


def club_report_as_of(spark: SparkSession, base_dir: str, cut: str, year: str = YEAR,
                      month: str = MONTH) -> DataFrame:
    return report(load_inputs(spark, base_dir, cut=cut), year, month)


def club_qualification_all_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """The club report for every accounting period at once."""
    return report_all_periods(load_inputs(spark, base_dir))


def agent_monthly_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per agent and production month, the cases in the current agent production table."""
    prod = current_log(spark, base_dir, "agent_production_log", ["agntnum", "acctyr", "mnth", "cntcount"])
    return prod.groupBy("agntnum", "acctyr", "mnth").agg(
        F.sum(decimal_from_text(F.col("cntcount"))).cast(SUM_TYPE).alias("cases"),
        F.count(F.lit(1)).cast("bigint").alias("entries"),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)


_ISSUED = f"""issued AS (
  SELECT d.id, d.chdrnum, d.chdrcoy, d.validflag, d.hoissdte FROM d
  JOIN p ON d.hoissdte >= p.frdate AND d.hoissdte <= p.todate
  WHERE d.chdrcoy = '2' AND d.validflag = '1' AND p.acctyear = '{YEAR}' AND p.acctmnth = '{MONTH}'),
cases AS (
  SELECT m.agntnum, m.chdrnum, sum({decimal_text('m.cntcount')}) AS cntcount
  FROM issued i JOIN m ON i.chdrnum = m.chdrnum GROUP BY m.agntnum, m.chdrnum),
credit AS (
  SELECT z.agentnum AS agntnum, z.chdrnum, sum({decimal_text('z.initsc')}) AS initsc
  FROM issued i JOIN z ON i.chdrnum = z.chdrnum GROUP BY z.agentnum, z.chdrnum),
riders AS (
  SELECT r.chdrnum, count(r.chdrnum) AS cntrider
  FROM issued i JOIN r ON i.chdrnum = r.chdrnum AND i.chdrcoy = r.chdrcoy AND i.validflag = r.validflag
  WHERE r.statcode = 'IF' AND (r.life <> '01' OR r.coverage <> '01' OR r.rider <> '00')
  GROUP BY r.chdrnum),
qualified AS (
  SELECT c.* FROM credit c WHERE c.chdrnum IN (SELECT chdrnum FROM riders WHERE cntrider >= 4)),
per_case AS (
  SELECT k.agntnum, k.chdrnum, k.cntcount, q.initsc,
         try_cast(round(q.initsc / k.cntcount, 2) AS DECIMAL(15,2)) AS ip
  FROM cases k JOIN qualified q ON k.agntnum = q.agntnum AND k.chdrnum = q.chdrnum
  WHERE k.cntcount <> 0)"""

ISSUED_IN_PERIOD_SQL = f"WITH {CLUB_CTES}, {_ISSUED}\nSELECT id, chdrnum, hoissdte FROM issued"
CASE_COUNTS_SQL = f"WITH {CLUB_CTES}, {_ISSUED}\nSELECT agntnum, chdrnum, cntcount FROM cases"
CREDIT_TOTALS_SQL = f"WITH {CLUB_CTES}, {_ISSUED}\nSELECT agntnum, chdrnum, initsc FROM credit"
RIDER_COUNTS_SQL = f"WITH {CLUB_CTES}, {_ISSUED}\nSELECT chdrnum, cntrider FROM riders"
QUALIFIED_CREDITS_SQL = f"WITH {CLUB_CTES}, {_ISSUED}\nSELECT agntnum, chdrnum, initsc FROM qualified"
CREDIT_PER_CASE_SQL = f"""WITH {CLUB_CTES}, {_ISSUED}
SELECT agntnum, chdrnum, cntcount, initsc, ip, coalesce(ip >= 12000000, false) AS meets FROM per_case"""
# The club report: per agent the qualifying cases as double.
CLUB_QUALIFICATION_REPORT_SQL = f"""WITH {CLUB_CTES}, {_ISSUED}
SELECT agntnum, CAST(sum(cntcount) AS DOUBLE) AS cases FROM per_case WHERE ip >= 12000000 GROUP BY agntnum"""


# Cases per agent and production month in the current production table.
AGENT_MONTHLY_CASES_SQL = f"""WITH {current_cte("agent_production_log", ["agntnum", "acctyr", "mnth", "cntcount"], alias="m")}
SELECT agntnum, acctyr, mnth, CAST(sum({decimal_text('cntcount')}) AS DECIMAL(28,2)) AS cases,
       count(*) AS entries
FROM m GROUP BY agntnum, acctyr, mnth"""

# The club report for every current period, each step keyed by the period.
CLUB_QUALIFICATION_ALL_PERIODS_SQL = f"""WITH {CLUB_CTES},
issued AS (
  SELECT p.acctyear, p.acctmnth, d.chdrnum, d.chdrcoy, d.validflag FROM d
  JOIN p ON d.hoissdte >= p.frdate AND d.hoissdte <= p.todate
  WHERE d.chdrcoy = '2' AND d.validflag = '1'),
cases AS (
  SELECT i.acctyear, i.acctmnth, m.agntnum, m.chdrnum, sum({decimal_text('m.cntcount')}) AS cntcount
  FROM issued i JOIN m ON i.chdrnum = m.chdrnum GROUP BY 1, 2, 3, 4),
credit AS (
  SELECT i.acctyear, i.acctmnth, z.agentnum AS agntnum, z.chdrnum, sum({decimal_text('z.initsc')}) AS initsc
  FROM issued i JOIN z ON i.chdrnum = z.chdrnum GROUP BY 1, 2, 3, 4),
riders AS (
  SELECT i.acctyear, i.acctmnth, r.chdrnum, count(r.chdrnum) AS cntrider
  FROM issued i JOIN r ON i.chdrnum = r.chdrnum AND i.chdrcoy = r.chdrcoy AND i.validflag = r.validflag
  WHERE r.statcode = 'IF' AND (r.life <> '01' OR r.coverage <> '01' OR r.rider <> '00')
  GROUP BY 1, 2, 3),
qualified AS (
  SELECT c.* FROM credit c JOIN riders x
    ON c.acctyear = x.acctyear AND c.acctmnth = x.acctmnth AND c.chdrnum = x.chdrnum
  WHERE x.cntrider >= 4),
per_case AS (
  SELECT k.acctyear, k.acctmnth, k.agntnum, k.cntcount,
         try_cast(round(q.initsc / k.cntcount, 2) AS DECIMAL(15,2)) AS ip
  FROM cases k JOIN qualified q ON k.acctyear = q.acctyear AND k.acctmnth = q.acctmnth
    AND k.agntnum = q.agntnum AND k.chdrnum = q.chdrnum
  WHERE k.cntcount <> 0)
SELECT acctyear, acctmnth, agntnum, CAST(sum(cntcount) AS DOUBLE) AS cases
FROM per_case WHERE ip >= 12000000 GROUP BY 1, 2, 3"""
