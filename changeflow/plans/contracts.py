"""Jobs about contracts: what each feed holds for them, and how their status changed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.operators.cdc import DELETE, usable_versions
from changeflow.plans import premium
from changeflow.plans.logs import current_log
from changeflow.plans.sql_text import OBJECT_FILTER, PREMIUM_CTES, current_cte, text_field
from changeflow.sources.changelogs import VERSION_FIELDS, read_log

#: The count column of each log in the reconciliation.
FEEDS = {
    "contract_header_log": "headers",
    "proposal_cover_log": "proposal_covers",
    "agent_split_log": "splits",
    "contract_date_log": "dates",
    "agent_production_log": "production",
    "agent_credit_log": "credits",
    "issued_cover_log": "issued_covers",
}


def contract_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current rows of every feed per contract, and the sum of its split percentages.

    Missing parts show as 0 and doubled rows as more than expected.  Contract numbers
    compare as exact text.  All feeds are counted in one aggregate, combined before the
    shuffle, so a contract with very many covers is not one large group.
    """
    def rows(log: str) -> DataFrame:
        split = "splitb" if log == "agent_split_log" else None
        current = current_log(spark, base_dir, log, ["chdrnum", *filter(None, [split])])
        share = F.col(split) if split else F.lit(None)
        return current.select("chdrnum", F.lit(log).alias("log"), share.cast("long").alias("splitb"))

    held = reduce(DataFrame.unionByName, map(rows, FEEDS)).where("chdrnum is not null")
    counts = [F.count_if(F.col("log") == log).alias(name) for log, name in FEEDS.items()]
    return held.groupBy("chdrnum").agg(*counts, F.sum("splitb").alias("split_total"))


def contract_status_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each change of a contract header's status, with the status before and after.

    Of messages with the same version the last to arrive counts; a deleted row has no
    status.  Versions are followed within one day of their text, and what earlier days
    left behind is carried in, so a row with very many versions is spread over tasks.
    """
    messages = usable_versions(read_log(spark, base_dir, "contract_header_log", ["chdrnum", "statcode", *VERSION_FIELDS]), "id")
    status = F.when(F.col("op_type") != DELETE, F.col("statcode"))
    last = F.max_by(F.struct("chdrnum", status.alias("status")), F.struct("ktime", "kpartition", "koffset"))
    versions = messages.groupBy("id", F.substring("datime", 1, 10).alias("day"), "datime").agg(last.alias("last")).select(
        "id", "day", "datime", "last.*")

    numbered = F.when(F.col("chdrnum").isNotNull(), F.col("datime"))
    days = versions.groupBy("id", "day").agg(
        F.max_by("status", "datime").alias("status"), F.max_by("chdrnum", numbered).alias("chdrnum"))
    by_day = Window.partitionBy("id").orderBy("day")
    earlier = days.select(
        "id", "day", F.lag("status").over(by_day).alias("status_before"),
        F.last("chdrnum", True).over(by_day.rowsBetween(Window.unboundedPreceding, -1)).alias("chdrnum_before"))

    within = Window.partitionBy("id", "day").orderBy("datime")
    old = F.when(F.row_number().over(within) == 1, F.col("status_before")).otherwise(F.lag("status").over(within))
    number = F.coalesce(F.last("chdrnum", True).over(within), F.col("chdrnum_before"))
    steps = versions.join(earlier, ["id", "day"]).select(
        "id", "datime", number.alias("chdrnum"), old.alias("old_status"), F.col("status").alias("new_status"))
    return steps.where(~F.col("old_status").eqNullSafe(F.col("new_status")))


def premium_exclusions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Why each contract with proposal covers adds to an agent's premium total, or why not.

    ``outcome`` is the first rule that keeps the contract out of the premium report of
    every period, or ``counted``.  A ``faulty_header`` would be eligible but for case,
    surrounding blanks or missing values.  What all five feeds say about a contract is
    gathered in one aggregate, combined before the shuffle.
    """
    inputs = premium.load_inputs(spark, base_dir)

    def fits(column: str, *wanted: str) -> Column:
        return F.col(column).isNull() | F.upper(F.trim(column)).isin(*wanted)

    ours, share, paid = F.col("chdrcoy") == premium.COMPANY, F.abs(F.col("splitb").cast("long")) >= 100, F.col("instprem") != 0
    eligible = ours & (F.col("statcode") == premium.PROPOSAL) & F.col("validflag").isin(*premium.VALID_FLAGS)
    nearly = fits("chdrcoy", premium.COMPANY) & fits("statcode", premium.PROPOSAL) & fits("validflag", *premium.VALID_FLAGS)
    proposed = inputs.dates.where("chdrnum is not null").select("chdrnum", "hpropdte").distinct()
    facts = [
        inputs.covers.select("chdrnum", F.lit(True).alias("cover"), F.col("instprem").cast("long").alias("instprem"), ours.alias("ours"), (ours & paid).alias("paid")),
        inputs.contracts.select("chdrnum", F.lit(True).alias("header"), eligible.alias("eligible"), nearly.alias("nearly")),
        inputs.splits.select("chdrnum", F.lit(True).alias("split"), share.alias("share")),
        premium.dates_in_periods(proposed, inputs.periods.select("frdate", "todate").distinct()).select("chdrnum", F.lit(True).alias("period")),
    ]
    flags = ["cover", "ours", "paid", "header", "eligible", "nearly", "split", "share", "period"]
    held = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), facts).where("chdrnum is not null").groupBy("chdrnum").agg(
        F.sum("instprem").alias("instprem"), *(F.coalesce(F.bool_or(name), F.lit(False)).alias(name) for name in flags))
    outcome = (
        F.when(~F.col("header"), "no_header")
        .when(~F.col("eligible") & F.col("nearly"), "faulty_header")
        .when(~F.col("eligible"), "not_eligible")
        .when(~F.col("ours"), "other_company")
        .when(~F.col("split"), "no_split")
        .when(~F.col("period"), "no_period")
        .when(~F.col("share"), "no_share")
        .when(~F.col("paid"), "no_premium")
        .otherwise("counted"))
    return held.where("cover").select("chdrnum", outcome.alias("outcome"), "instprem")


CONTRACT_RECONCILIATION_SQL = "WITH " + ",\n".join(
    current_cte(log, ["chdrnum", "splitb"], ints=("splitb",), alias=name) for log, name in FEEDS.items()
) + ",\nheld AS (" + " UNION ALL ".join(
    f"SELECT chdrnum, '{name}' AS feed, {'splitb' if name == 'splits' else 'NULL'} AS splitb FROM {name}" for name in FEEDS.values()
) + ")\nSELECT chdrnum, " + ", ".join(f"count(*) FILTER (feed = '{name}') AS {name}" for name in FEEDS.values()) + """,
       CAST(sum(splitb) AS BIGINT) AS split_total
FROM held WHERE chdrnum IS NOT NULL GROUP BY chdrnum"""

CONTRACT_STATUS_CHANGES_SQL = f"""WITH messages AS (
  SELECT {text_field('id')} AS id, {text_field('datime')} AS datime, {text_field('chdrnum')} AS chdrnum,
         CASE WHEN {text_field('op_type')} <> 'D' THEN {text_field('statcode')} END AS status,
         ktime, kpartition, koffset
  FROM contract_header_log WHERE {OBJECT_FILTER}),
versions AS (
  SELECT * FROM messages WHERE id IS NOT NULL AND datime IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, datime ORDER BY ktime DESC, kpartition DESC, koffset DESC) = 1),
steps AS (
  SELECT id, datime, last_value(chdrnum IGNORE NULLS) OVER (PARTITION BY id ORDER BY datime) AS chdrnum,
         lag(status) OVER (PARTITION BY id ORDER BY datime) AS old_status, status AS new_status
  FROM versions)
SELECT * FROM steps WHERE old_status IS DISTINCT FROM new_status"""

PREMIUM_EXCLUSIONS_SQL = f"""WITH {PREMIUM_CTES},
eligible AS (SELECT chdrnum FROM h WHERE chdrcoy = '2' AND statcode = 'PS' AND validflag IN ('1', '3')),
nearly AS (
  SELECT chdrnum FROM h WHERE coalesce(trim(chdrcoy), '2') = '2' AND coalesce(upper(trim(statcode)), 'PS') = 'PS'
    AND coalesce(trim(validflag), '1') IN ('1', '3')),
placed AS (SELECT chdrnum FROM d JOIN p ON hpropdte >= frdate AND hpropdte <= todate)
SELECT chdrnum, CASE
  WHEN chdrnum NOT IN (SELECT chdrnum FROM h WHERE chdrnum IS NOT NULL) THEN 'no_header'
  WHEN chdrnum NOT IN (SELECT chdrnum FROM eligible WHERE chdrnum IS NOT NULL) THEN
    CASE WHEN chdrnum IN (SELECT chdrnum FROM nearly WHERE chdrnum IS NOT NULL) THEN 'faulty_header' ELSE 'not_eligible' END
  WHEN count(*) FILTER (chdrcoy = '2') = 0 THEN 'other_company'
  WHEN chdrnum NOT IN (SELECT chdrnum FROM s WHERE chdrnum IS NOT NULL) THEN 'no_split'
  WHEN chdrnum NOT IN (SELECT chdrnum FROM placed WHERE chdrnum IS NOT NULL) THEN 'no_period'
  WHEN chdrnum NOT IN (SELECT chdrnum FROM s WHERE chdrnum IS NOT NULL AND (splitb >= 100 OR splitb <= -100)) THEN 'no_share'
  WHEN count(*) FILTER (chdrcoy = '2' AND instprem <> 0) = 0 THEN 'no_premium'
  ELSE 'counted' END AS outcome, CAST(sum(instprem) AS BIGINT) AS instprem
FROM v WHERE chdrnum IS NOT NULL GROUP BY chdrnum"""
