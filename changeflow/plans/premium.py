"""Proposal premium report: per agent, their share of instalment premium on
company-2 proposals dated in an accounting period.

Over current rows of five change logs:

* periods: accounting period rows with the given year and month (exact text);
* contracts: header rows with company ``'2'``, status ``'PS'``, valid flag 1 or 3;
* covers join on contract and company, splits and dates on contract only, and
  every period whose ``frdate <= hpropdte <= todate`` (text) matches;
* per ``(agntnum, chdrnum, splitb)``: ``ip = sum(instprem) * (splitb div 100)``,
  an integer share, so a 60 % split counts 0 and 100 % counts 1;
* per agent: ``sumIPIFPS = sum(ip)`` as double, null when every ``ip`` is null.

Every matching combination counts, so repeated rows multiply.  Instead of building
the combinations, each input is first reduced to one row per contract (row counts
and premium sums) and the sums are scaled by the counts of the other inputs.  The
result is the same, and a contract with a hundred thousand covers costs one row in
every join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.operators.range_join import range_join
from changeflow.plans.logs import current_log
from changeflow.plans.sql_text import PREMIUM_CTES

YEAR, MONTH = "2019", "8"
COMPANY, PROPOSAL, VALID_FLAGS = "2", "PS", ("1", "3")


@dataclass
class PremiumInputs:
    periods: DataFrame
    contracts: DataFrame
    covers: DataFrame
    splits: DataFrame
    dates: DataFrame


# The fields the report reads from each log.
FIELDS = {
    "acct_period_log": ["acctyear", "acctmnth", "frdate", "todate"],
    "contract_header_log": ["id", "datime", "chdrnum", "chdrcoy", "statcode", "validflag"],
    "proposal_cover_log": ["id", "chdrnum", "chdrcoy", "instprem", "singp"],
    "agent_split_log": ["id", "chdrnum", "agntnum", "splitb"],
    "contract_date_log": ["id", "chdrnum", "hpropdte"],
}


def load_inputs(spark: SparkSession, base_dir: str | None, cut=None, one_per_id: bool = False,
                source=None, parsed_source=None) -> PremiumInputs:
    """Current rows of the five logs with the fields the report reads.

    ``source`` may map a log name to its messages, ``parsed_source`` to rows that
    are already parsed (for instance the stored rows of a stream).
    """

    def cur(log):
        return current_log(spark, base_dir, log, FIELDS[log], cut=cut, one_per_id=one_per_id,
                           source=source, parsed_source=parsed_source)

    return PremiumInputs(
        periods=cur("acct_period_log"),
        contracts=cur("contract_header_log"),
        covers=cur("proposal_cover_log"),
        splits=cur("agent_split_log"),
        dates=cur("contract_date_log"),
    )


# ---------------------------------------------------------------- stages


def select_period(periods: DataFrame, year: str = YEAR, month: str = MONTH) -> DataFrame:
    """Period rows for a year and month, compared as exact text (``'08'`` is not ``'8'``)."""
    return periods.where((F.col("acctyear") == year) & (F.col("acctmnth") == month)) \
        .select("acctyear", "acctmnth", "frdate", "todate")


def eligible_contracts(contracts: DataFrame, company: str = COMPANY, status: str = PROPOSAL,
                       flags=VALID_FLAGS) -> DataFrame:
    """Company proposals with an accepted valid flag; exact text, nulls never qualify."""
    return contracts.where(
        (F.col("chdrcoy") == company) & (F.col("statcode") == status) & F.col("validflag").isin(*flags)
    )


def dates_in_periods(dates: DataFrame, periods: DataFrame, date_col: str = "hpropdte") -> DataFrame:
    """Each dates row paired with every period whose range holds its date (text order)."""
    return range_join(dates, periods, date_col, "frdate", "todate")


def _contract_factors(inp: PremiumInputs, periods: DataFrame, period_keys: list[str]) -> DataFrame:
    """One row per contract (and period): how often each side of the join repeats.

    Premium sums over the contract's covers, scaled by its number of eligible
    header rows, and ``n_dates``, its number of matching (dates, period) pairs.
    """
    # Eligible headers all carry the report's company, so a cover matches a header on
    # contract and company exactly when it is a cover of that company: every side
    # can be keyed by contract alone and the joins need no further shuffle.
    heads = eligible_contracts(inp.contracts).groupBy("chdrnum") \
        .agg(F.count(F.lit(1)).alias("n_contract"))
    covers = inp.covers.where(F.col("chdrcoy") == COMPANY).groupBy("chdrnum").agg(
        F.sum("instprem").alias("cover_instprem"),
        F.sum("singp").alias("cover_singp"),
    )
    hc = heads.join(covers, "chdrnum", "inner").select(
        "chdrnum",
        (F.col("n_contract") * F.col("cover_instprem")).alias("hc_instprem"),
        (F.col("n_contract") * F.col("cover_singp")).alias("hc_singp"),
    )
    placed = dates_in_periods(inp.dates.where(F.col("chdrnum").isNotNull()), periods)
    nd = placed.groupBy("chdrnum", *period_keys).agg(F.count(F.lit(1)).alias("n_dates"))
    return hc.join(nd, "chdrnum", "inner")


def premium_per_split(inp: PremiumInputs, periods: DataFrame, period_keys: list[str] | None = None,
                      share: str = "truncate") -> DataFrame:
    """Premium sums per (period keys,) agent, contract and split percentage.

    ``sum_singp`` and ``sum_instprem`` are 64-bit sums over every matching
    combination (null when all are null).  ``ip`` is ``sum_instprem`` times the
    share: ``splitb div 100`` for ``share="truncate"`` (the report as defined), or
    ``splitb / 100`` exactly for ``share="exact"``.
    """
    keys = list(period_keys or [])
    factors = _contract_factors(inp, periods, keys)
    splits = inp.splits.groupBy("chdrnum", "agntnum", "splitb").agg(F.count(F.lit(1)).alias("n_split"))
    j = factors.join(splits, "chdrnum", "inner")
    mult = F.col("n_dates") * F.col("n_split")
    sum_instprem = (F.col("hc_instprem") * mult).cast("bigint")
    sum_singp = (F.col("hc_singp") * mult).cast("bigint")
    if share == "truncate":
        ip = (F.col("sum_instprem") * F.expr("splitb div 100")).cast("double")
    elif share == "exact":
        ip = (F.col("sum_instprem").cast("decimal(38,0)") * F.col("splitb") / F.lit(100)) \
            .cast("decimal(38,2)")
    else:
        raise ValueError("share is 'truncate' or 'exact'")
    return (j.select(*keys, "agntnum", "chdrnum", "splitb",
                     sum_singp.alias("sum_singp"), sum_instprem.alias("sum_instprem"))
            .withColumn("ip", ip))


def agent_totals(per_split: DataFrame, period_keys: list[str] | None = None) -> DataFrame:
    """Per (period keys,) agent: ``sumIPIFPS``, the sum of ``ip`` as double."""
    keys = list(period_keys or [])
    return per_split.groupBy(*keys, "agntnum").agg(F.sum("ip").cast("double").alias("sumIPIFPS"))


def contributions(inp: PremiumInputs, year: str = YEAR, month: str = MONTH,
                  share: str = "truncate") -> DataFrame:
    """Each contract's part of every agent's total: ``agntnum, chdrnum, n, nn, s``.

    ``n`` counts the (contract, split) groups, ``nn`` those with a non-null share,
    ``s`` sums the shares exactly.  Agent totals are sums of these over contracts, so
    a change to some contracts changes the totals by the difference of their parts.
    """
    per_split = premium_per_split(inp, select_period(inp.periods, year, month), [], share)
    ip = F.col("ip").cast("decimal(38,2)")
    return per_split.groupBy("agntnum", "chdrnum").agg(
        F.count(F.lit(1)).alias("n"), F.count(ip).alias("nn"), F.sum(ip).cast("decimal(38,2)").alias("s"))


def report(inp: PremiumInputs, year: str = YEAR, month: str = MONTH,
           share: str = "truncate") -> DataFrame:
    """The premium report over current-state inputs: ``agntnum, sumIPIFPS``."""
    per_split = premium_per_split(inp, select_period(inp.periods, year, month), [], share)
    return agent_totals(per_split).select("agntnum", "sumIPIFPS")


def report_all_periods(inp: PremiumInputs, share: str = "truncate") -> DataFrame:
    """The premium report for every current period at once."""
    keys = ["acctyear", "acctmnth"]
    periods = inp.periods.select(*keys, "frdate", "todate")
    per_split = premium_per_split(inp, periods, keys, share)
    return agent_totals(per_split, keys).select(*keys, "agntnum", "sumIPIFPS")


def proposal_rows(inp: PremiumInputs, year: str = YEAR, month: str = MONTH) -> DataFrame:
    """The joined detail rows behind the report, one per matching combination."""
    heads = eligible_contracts(inp.contracts).select("chdrnum", "chdrcoy")
    covers = inp.covers.select("chdrnum", "chdrcoy", "instprem", "singp", F.col("id").alias("cover_id"))
    splits = inp.splits.select("chdrnum", "agntnum", "splitb", F.col("id").alias("split_id"))
    dates = inp.dates.select("chdrnum", "hpropdte", F.col("id").alias("dates_id"))
    placed = dates_in_periods(dates, select_period(inp.periods, year, month))
    j = heads.join(covers, ["chdrnum", "chdrcoy"]).join(splits, "chdrnum").join(placed, "chdrnum")
    return j.select("chdrnum", "agntnum", "splitb", "instprem", "singp", "hpropdte",
                    "cover_id", "split_id", "dates_id")


def top_agents(all_periods: DataFrame, k: int = 10) -> DataFrame:
    """Per period, agents ranked by total descending; ranks up to ``k``, ties kept."""
    from pyspark.sql import Window

    w = Window.partitionBy("acctyear", "acctmnth").orderBy(F.col("sumIPIFPS").desc())
    return (all_periods.where(F.col("sumIPIFPS").isNotNull())
            .withColumn("rank", F.rank().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("acctyear", "acctmnth", "agntnum", "sumIPIFPS", "rank"))


# ---------------------------------------------------------------- jobs


def selected_period(spark: SparkSession, base_dir: str, year: str = YEAR, month: str = MONTH) -> DataFrame:
    """Bounds of the accounting period a report runs for."""
    periods = current_log(spark, base_dir, "acct_period_log", ["acctyear", "acctmnth", "frdate", "todate"])
    return select_period(periods, year, month).select("frdate", "todate")


def eligible_proposal_contracts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contracts the premium report counts."""
    heads = current_log(spark, base_dir, "contract_header_log",
                        ["id", "datime", "chdrnum", "chdrcoy", "statcode", "validflag"])
    return eligible_contracts(heads).select("id", "datime", "chdrnum", "chdrcoy", "statcode", "validflag")


def proposal_rows_in_period(spark: SparkSession, base_dir: str, year: str = YEAR,
                            month: str = MONTH) -> DataFrame:
    return proposal_rows(load_inputs(spark, base_dir), year, month)


def premium_per_split_job(spark: SparkSession, base_dir: str, year: str = YEAR,
                          month: str = MONTH) -> DataFrame:
    inp = load_inputs(spark, base_dir)
    out = premium_per_split(inp, select_period(inp.periods, year, month))
    return out.select("agntnum", "chdrnum", "splitb", "sum_singp", "sum_instprem", "ip")


def proposal_premium_report(spark: SparkSession, base_dir: str, year: str = YEAR,
                            month: str = MONTH) -> DataFrame:
    """Per agent, their truncated share of instalment premium in the period."""
    return report(load_inputs(spark, base_dir), year, month)


def proposal_premium_exact_share(spark: SparkSession, base_dir: str, year: str = YEAR,
                                 month: str = MONTH) -> DataFrame:
    """The premium report with the share taken as the exact split percentage."""
    return report(load_inputs(spark, base_dir), year, month, share="exact")


def proposal_premium_dedup(spark: SparkSession, base_dir: str, year: str = YEAR,
                           month: str = MONTH) -> DataFrame:
    """The premium report over current rows keeping one message per source id."""
    return report(load_inputs(spark, base_dir, one_per_id=True), year, month)


def premium_report_as_of(spark: SparkSession, base_dir: str, cut: str = "2019-08-20 00:00:00",
                         year: str = YEAR, month: str = MONTH) -> DataFrame:
    """The premium report from the messages that had arrived by ``cut``."""
    return report(load_inputs(spark, base_dir, cut=cut), year, month)


def proposal_premium_all_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """The premium report for every accounting period, one row per period and agent."""
    return report_all_periods(load_inputs(spark, base_dir))


def top_agents_by_premium(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` agents with the largest premium share in each accounting period."""
    return top_agents(proposal_premium_all_periods(spark, base_dir), k)


def dates_in_periods_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every current contract-dates row placed in each period holding its proposal date."""
    dates = current_log(spark, base_dir, "contract_date_log", ["id", "chdrnum", "hpropdte"])
    periods = current_log(spark, base_dir, "acct_period_log", ["acctyear", "acctmnth", "frdate", "todate"])
    return dates_in_periods(dates, periods).select("id", "chdrnum", "hpropdte", "acctyear", "acctmnth")


# ---------------------------------------------------------------- reference SQL (DuckDB)


# Detail rows: the full join product of the five current tables in the period.
PROPOSAL_ROWS_SQL = f"""
WITH {PREMIUM_CTES}
SELECT h.chdrnum, s.agntnum, s.splitb, v.instprem, v.singp, d.hpropdte,
       v.id AS cover_id, s.id AS split_id, d.id AS dates_id
FROM h JOIN v ON h.chdrnum = v.chdrnum AND h.chdrcoy = v.chdrcoy
JOIN s ON h.chdrnum = s.chdrnum
JOIN d ON h.chdrnum = d.chdrnum
JOIN p ON d.hpropdte >= p.frdate AND d.hpropdte <= p.todate
WHERE h.chdrcoy = '2' AND h.statcode = 'PS' AND h.validflag IN ('1', '3')
  AND p.acctyear = '{YEAR}' AND p.acctmnth = '{MONTH}'
"""

# Premium sums per agent, contract and split with the truncated share.
PREMIUM_PER_SPLIT_SQL = f"""
WITH rows AS ({PROPOSAL_ROWS_SQL})
SELECT agntnum, chdrnum, splitb, CAST(sum(singp) AS BIGINT) AS sum_singp,
       CAST(sum(instprem) AS BIGINT) AS sum_instprem,
       CAST(sum(instprem) * (splitb // 100) AS DOUBLE) AS ip
FROM rows GROUP BY agntnum, chdrnum, splitb
"""

# The premium report: per agent the sum of the truncated shares, as double.
PROPOSAL_PREMIUM_REPORT_SQL = f"""
WITH per_split AS ({PREMIUM_PER_SPLIT_SQL})
SELECT agntnum, CAST(sum(ip) AS DOUBLE) AS sumIPIFPS FROM per_split GROUP BY agntnum
"""

# The premium report with the exact share splitb / 100.
PROPOSAL_PREMIUM_EXACT_SHARE_SQL = f"""
WITH rows AS ({PROPOSAL_ROWS_SQL}),
per_split AS (
  SELECT agntnum, CAST(sum(instprem) AS DECIMAL(38,0)) * splitb / 100 AS ip
  FROM rows GROUP BY agntnum, chdrnum, splitb)
SELECT agntnum, CAST(sum(ip) AS DOUBLE) AS sumIPIFPS FROM per_split GROUP BY agntnum
"""

# The premium report for every current period.
PROPOSAL_PREMIUM_ALL_PERIODS_SQL = f"""
WITH {PREMIUM_CTES},
rows AS (
  SELECT p.acctyear, p.acctmnth, s.agntnum, v.chdrnum, s.splitb, v.instprem
  FROM h JOIN v ON h.chdrnum = v.chdrnum AND h.chdrcoy = v.chdrcoy
  JOIN s ON h.chdrnum = s.chdrnum
  JOIN d ON h.chdrnum = d.chdrnum
  JOIN p ON d.hpropdte >= p.frdate AND d.hpropdte <= p.todate
  WHERE h.chdrcoy = '2' AND h.statcode = 'PS' AND h.validflag IN ('1', '3')),
per_split AS (
  SELECT acctyear, acctmnth, agntnum, sum(instprem) * (splitb // 100) AS ip
  FROM rows GROUP BY acctyear, acctmnth, agntnum, chdrnum, splitb)
SELECT acctyear, acctmnth, agntnum, CAST(sum(ip) AS DOUBLE) AS sumIPIFPS
FROM per_split GROUP BY acctyear, acctmnth, agntnum
"""

# Top ten agents per period, ties at the boundary kept.
TOP_AGENTS_BY_PREMIUM_SQL = f"""
WITH t AS ({PROPOSAL_PREMIUM_ALL_PERIODS_SQL})
SELECT * FROM (
  SELECT acctyear, acctmnth, agntnum, sumIPIFPS,
         CAST(rank() OVER (PARTITION BY acctyear, acctmnth ORDER BY sumIPIFPS DESC) AS INTEGER) AS rank
  FROM t WHERE sumIPIFPS IS NOT NULL) WHERE rank <= 10
"""

# Period bounds for the year and month.
SELECTED_PERIOD_SQL = f"""
WITH {PREMIUM_CTES}
SELECT frdate, todate FROM p WHERE acctyear = '{YEAR}' AND acctmnth = '{MONTH}'
"""

# Eligible proposal contracts.
ELIGIBLE_PROPOSAL_CONTRACTS_SQL = f"""
WITH {PREMIUM_CTES}
SELECT id, datime, chdrnum, chdrcoy, statcode, validflag FROM h
WHERE chdrcoy = '2' AND statcode = 'PS' AND validflag IN ('1', '3')
"""

# Every current dates row in every period holding its proposal date.
DATES_IN_PERIODS_SQL = f"""
WITH {PREMIUM_CTES}
SELECT d.id, d.chdrnum, d.hpropdte, p.acctyear, p.acctmnth
FROM d JOIN p ON d.hpropdte >= p.frdate AND d.hpropdte <= p.todate
"""
