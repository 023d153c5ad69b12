"""Day-by-day replay of the reports: each arrival day's withdraw/add messages.

For day ``D`` the old report is computed over messages that arrived before ``D``
and the new one over messages that arrived before ``D+1``.  Rather than running
the report once per day, the job follows how each input quantity of the report
changes over arrival days (:mod:`changeflow.operators.timeline`):

* per contract: row counts and premium sums of the contract-level inputs, and the
  number of (dates row, period row) matches, all as running states over days;
* per split / per (agent, contract): row counts and amount sums;
* per group and day, the report formula evaluated on those states, differenced
  day over day and summed per agent into running per-agent totals.

A day with no change for an agent yields no message.  The result equals running
the batch report for every day, and costs one pass over the logs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.functions.json_text import decimal_from_text
from changeflow.operators import timeline as tl
from changeflow.operators.range_join import range_join
from changeflow.plans import club as club_plan
from changeflow.plans import premium as premium_plan
from changeflow.session import work_dir
from changeflow.sources.changelogs import VERSION_FIELDS, read_log
from changeflow.sources.stored import PartTable

DEC = "decimal(38,2)"


def _intervals(spark, base_dir, log, fields, grain="day"):
    parsed = read_log(spark, base_dir, log, [*fields, *VERSION_FIELDS])
    step = tl.arrival_day() if grain == "day" else tl.arrival_record(log)
    return tl.validity(parsed, step=step)


def _period_intervals(spark, base_dir, year, month, grain="day"):
    p = _intervals(spark, base_dir, "acct_period_log", ["acctyear", "acctmnth", "frdate", "todate"], grain)
    return p.where((F.col("acctyear") == year) & (F.col("acctmnth") == month)).select(
        "frdate", "todate", F.col("valid_from").alias("p_from"), F.col("valid_to").alias("p_to"))


def _matches_in_period(rows: DataFrame, periods: DataFrame, date_col: str) -> DataFrame:
    """(row, period) pairs whose date lies in the period, current on both sides' overlap."""
    j = range_join(rows, periods, date_col, "frdate", "todate")
    start, end, ok = tl.overlap(F.col("valid_from"), F.col("valid_to"), F.col("p_from"), F.col("p_to"))
    return j.select("chdrnum", start.alias("valid_from"), end.alias("valid_to"), ok.alias("_ok")) \
        .where("_ok").drop("_ok")


def _agent_state(group_values: DataFrame, group_keys: list[str], count: str, measure_sum: str,
                 nonnull: str | None) -> DataFrame:
    """Per agent, on each step where its row changes: ``agntnum, day, has, val``.

    ``has`` tells whether the agent has a report row; ``val`` is the row's measure.
    """
    names = [count, measure_sum] + ([nonnull] if nonnull else [])
    d = tl.changes(group_values, group_keys, names)
    per_day = d.groupBy("agntnum", "day").agg(*[F.sum(n).alias(n) for n in names])
    upto = Window.partitionBy("agntnum").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    state = per_day.select("agntnum", "day", *[F.sum(n).over(upto).alias(n) for n in names])
    val = F.col(measure_sum).cast("double")
    if nonnull:
        val = F.when(F.col(nonnull) > 0, val)
    return state.select("agntnum", "day", (F.col(count) > 0).alias("has"), val.alias("val"))


def _messages(state: DataFrame, out_measure: str) -> DataFrame:
    """Withdraw/add rows between consecutive states of each agent."""
    prev = Window.partitionBy("agntnum").orderBy("day")
    both = state.select("agntnum", "day", "has", "val",
                        F.coalesce(F.lag("has").over(prev), F.lit(False)).alias("had"),
                        F.lag("val").over(prev).alias("old"))
    changed = ~F.col("val").eqNullSafe(F.col("old")) | (F.col("has") != F.col("had"))
    gone = both.where(F.col("had") & changed).select(
        "day", F.lit(False).alias("status"), "agntnum", F.col("old").alias(out_measure))
    added = both.where(F.col("has") & changed).select(
        "day", F.lit(True).alias("status"), "agntnum", F.col("val").alias(out_measure))
    return gone.unionByName(added)


def _agent_messages(group_values: DataFrame, group_keys: list[str], count: str, measure_sum: str,
                    nonnull: str | None, out_measure: str) -> DataFrame:
    """From per-group values on change days to per-agent daily withdraw/add rows."""
    return _messages(_agent_state(group_values, group_keys, count, measure_sum, nonnull), out_measure)


def premium_daily(spark: SparkSession, base_dir: str, year: str = premium_plan.YEAR,
                  month: str = premium_plan.MONTH, grain: str = "day", states: bool = False) -> DataFrame:
    """Each arrival day's withdraw/add messages of the premium report.

    ``grain="record"`` gives the messages after every single input message instead,
    in arrival order across the five logs; ``day`` then holds that message's
    ``(ktime, log, kpartition, koffset)``.
    """
    heads = _intervals(spark, base_dir, "contract_header_log", ["chdrnum", "chdrcoy", "statcode", "validflag"], grain)
    heads = premium_plan.eligible_contracts(heads)
    covers = _intervals(spark, base_dir, "proposal_cover_log", ["chdrnum", "chdrcoy", "instprem"], grain) \
        .where(F.col("chdrcoy") == premium_plan.COMPANY)
    dates = _intervals(spark, base_dir, "contract_date_log", ["chdrnum", "hpropdte"], grain) \
        .where(F.col("chdrnum").isNotNull())
    splits = _intervals(spark, base_dir, "agent_split_log", ["chdrnum", "agntnum", "splitb"], grain) \
        .where(F.col("chdrnum").isNotNull())
    periods = _period_intervals(spark, base_dir, year, month, grain)

    one = F.lit(1).cast("long")
    contract_names = ["n_head", "n_cover", "cover_sum", "cover_nn", "n_dates"]
    contract = tl.running_state(tl.align([
        tl.deltas(heads, ["chdrnum"], {"n_head": one}),
        tl.deltas(covers, ["chdrnum"], {
            "n_cover": one,
            "cover_sum": F.coalesce(F.col("instprem").cast("long"), F.lit(0).cast("long")),
            "cover_nn": F.when(F.col("instprem").isNotNull(), one).otherwise(F.lit(0).cast("long")),
        }),
        tl.deltas(_matches_in_period(dates, periods, "hpropdte"), ["chdrnum"], {"n_dates": one}),
    ], ["chdrnum"], contract_names), ["chdrnum"], contract_names)

    skeys = ["chdrnum", "agntnum", "splitb"]
    split_state = tl.running_state(tl.deltas(splits, skeys, {"n_split": one}), skeys, ["n_split"])
    s = tl.as_of(split_state, skeys, ["n_split"], contract, ["chdrnum"], contract_names)

    def z(c):
        return F.coalesce(F.col(c), F.lit(0))

    exists = (z("n_head") > 0) & (z("n_cover") > 0) & (z("n_dates") > 0) & (z("n_split") > 0)
    total = z("cover_sum") * z("n_head") * z("n_dates") * z("n_split")
    ip = F.when(z("cover_nn") > 0, total) * F.expr("splitb div 100")
    values = s.select(
        *skeys, "day",
        F.when(exists, 1).otherwise(0).cast("long").alias("g_n"),
        F.when(exists & ip.isNotNull(), 1).otherwise(0).cast("long").alias("g_nn"),
        F.when(exists & ip.isNotNull(), ip).otherwise(0).cast(DEC).alias("g_sum"),
    )
    state = _agent_state(values, skeys, "g_n", "g_sum", "g_nn")
    if states:
        return state
    return _messages(state, "sumIPIFPS").select("day", "status", "agntnum", "sumIPIFPS")


def club_daily(spark: SparkSession, base_dir: str, year: str = club_plan.YEAR,
               month: str = club_plan.MONTH, states: bool = False, grain: str = "day") -> DataFrame:
    """Each arrival day's withdraw/add messages of the club report.

    ``grain="record"`` gives the messages after every single input message instead.
    """
    dates = _intervals(spark, base_dir, "contract_date_log", ["chdrnum", "chdrcoy", "validflag", "hoissdte"], grain) \
        .where((F.col("chdrcoy") == club_plan.COMPANY) & (F.col("validflag") == club_plan.VALID)
               & F.col("chdrnum").isNotNull())
    covers = _intervals(spark, base_dir, "issued_cover_log",
                        ["chdrnum", "chdrcoy", "validflag", "statcode", "life", "coverage", "rider"], grain) \
        .where((F.col("chdrcoy") == club_plan.COMPANY) & (F.col("validflag") == club_plan.VALID)
               & club_plan.is_rider())
    prod = _intervals(spark, base_dir, "agent_production_log", ["chdrnum", "agntnum", "cntcount"], grain) \
        .where(F.col("chdrnum").isNotNull())
    cred = _intervals(spark, base_dir, "agent_credit_log", ["chdrnum", "agentnum", "initsc"], grain) \
        .where(F.col("chdrnum").isNotNull()).withColumnRenamed("agentnum", "agntnum")
    periods = _period_intervals(spark, base_dir, year, month, grain)

    one = F.lit(1).cast("long")
    zero = F.lit(0).cast("long")
    contract_names = ["n_issued", "n_riders"]
    contract = tl.running_state(tl.align([
        tl.deltas(_matches_in_period(dates, periods, "hoissdte"), ["chdrnum"], {"n_issued": one}),
        tl.deltas(covers, ["chdrnum"], {"n_riders": one}),
    ], ["chdrnum"], contract_names), ["chdrnum"], contract_names)

    pkeys = ["agntnum", "chdrnum"]
    cases = decimal_from_text(F.col("cntcount"))
    credit = decimal_from_text(F.col("initsc"))
    pair_names = ["n_prod", "prod_sum", "prod_nn", "n_cred", "cred_sum", "cred_nn"]
    pair = tl.running_state(tl.align([
        tl.deltas(prod, pkeys, {"n_prod": one, "prod_sum": F.coalesce(cases, F.lit(0)).cast(DEC),
                                "prod_nn": F.when(cases.isNotNull(), one).otherwise(zero)}),
        tl.deltas(cred, pkeys, {"n_cred": one, "cred_sum": F.coalesce(credit, F.lit(0)).cast(DEC),
                                "cred_nn": F.when(credit.isNotNull(), one).otherwise(zero)}),
    ], pkeys, pair_names), pkeys, pair_names)
    s = tl.as_of(pair, pkeys, pair_names, contract, ["chdrnum"], contract_names)

    def z(c):
        return F.coalesce(F.col(c), F.lit(0))

    ni = z("n_issued")
    case_val = F.when(z("prod_nn") > 0, (z("prod_sum") * ni).try_cast(club_plan.SUM_TYPE))
    credit_val = F.when(z("cred_nn") > 0, (z("cred_sum") * ni).try_cast(club_plan.SUM_TYPE))
    ip = F.round(F.try_divide(credit_val, case_val), 2)
    qualifies = (
        F.col("agntnum").isNotNull() & (ni > 0) & (z("n_prod") > 0) & (z("n_cred") > 0)
        & (ni * z("n_riders") >= club_plan.MIN_RIDERS)
        & case_val.isNotNull() & (case_val != 0)
        & F.coalesce(ip >= F.lit(club_plan.MIN_CREDIT_PER_CASE), F.lit(False))
    )
    values = s.select(
        *pkeys, "day",
        F.when(qualifies, 1).otherwise(0).cast("long").alias("q_n"),
        F.when(qualifies, case_val).otherwise(0).cast(DEC).alias("q_sum"),
    )
    state = _agent_state(values, pkeys, "q_n", "q_sum", None)
    if states:
        return state
    return _messages(state, "cases").select("day", "status", "agntnum", "cases")


def premium_changelog_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replay the premium report day by day of arrival."""
    return premium_daily(spark, base_dir)


def club_changelog_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replay the club report day by day of arrival."""
    return club_daily(spark, base_dir)


def premium_per_record_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """The premium report's withdraw/add messages after every input message.

    Messages of the five logs are taken in arrival order (``ktime``, then log,
    partition and offset); after each one, agents whose row changed get a
    withdrawal of the old row and an addition of the new one, as a record-at-a-time
    engine emits them.  Applying all messages in order gives the premium report.
    """
    out = premium_daily(spark, base_dir, grain="record")
    return out.select(F.col("day.ktime").alias("ktime"), F.col("day.log").alias("log"),
                      F.col("day.kpartition").alias("kpartition"), F.col("day.koffset").alias("koffset"),
                      "status", "agntnum", "sumIPIFPS")


def club_per_record_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """The club report's withdraw/add messages after every input message, in arrival
    order across its five logs (``ktime``, then log, partition and offset)."""
    out = club_daily(spark, base_dir, grain="record")
    return out.select(F.col("day.ktime").alias("ktime"), F.col("day.log").alias("log"),
                      F.col("day.kpartition").alias("kpartition"), F.col("day.koffset").alias("koffset"),
                      "status", "agntnum", "cases")


TOTALS_SCHEMA = "agntnum string, total double, report string, day date"


def totals_by_day(state: DataFrame, first, last) -> DataFrame:
    """``day, agntnum, total`` of every agent on every day from ``first`` to ``last``.

    ``state`` has each agent's row on the days on which it changes; it holds until the
    day before the next change.
    """
    following = F.lead("day").over(Window.partitionBy("agntnum").orderBy("day"))
    until = F.coalesce(F.date_sub(following, 1), F.lit(last))
    held = state.withColumn("until", until).where("has")
    days = F.sequence(F.greatest("day", F.lit(first)), F.col("until"))
    return held.select("agntnum", F.col("val").alias("total"), F.explode(days).alias("day"))


def store_agent_totals(spark: SparkSession, base_dir: str, root: str) -> DataFrame:
    """Store both reports as they stood at the end of every arrival day, and return them.

    Each report and day is a part of its own, which can be read without the others
    (``only=["report=club/day=2019-08-01"]``).  Storing them again replaces all days at
    once; a day without rows any more is gone then.
    """
    from changeflow.schemas import CLUB_LOGS, PREMIUM_LOGS
    from changeflow.sources.messages import read_table

    out = spark.createDataFrame([], TOTALS_SCHEMA)
    for report, logs, replay in (("premium", PREMIUM_LOGS, premium_daily), ("club", CLUB_LOGS, club_daily)):
        spans = [read_table(spark, base_dir, log).agg(F.to_date(F.min("ktime")), F.to_date(F.max("ktime"))).first() for log in logs]
        spans = [s for s in spans if s[0] is not None]
        if spans:
            days = totals_by_day(replay(spark, base_dir, states=True), min(s[0] for s in spans), max(s[1] for s in spans))
            out = out.unionByName(days.withColumn("report", F.lit(report)))
    table = PartTable(spark, root, out.schema, ("report", "day"))
    version = table.version()
    table.write(out, 0 if version is None else version + 1)
    return table.read()


def daily_agent_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both per-agent reports as they stood at the end of every arrival day."""
    return store_agent_totals(spark, base_dir, work_dir(spark, "agent_totals")).select("report", "day", "agntnum", "total")


def store_daily_versions(spark: SparkSession, base_dir: str, out_dir: str, report: str = "premium") -> None:
    """Store a daily replay as versions by arrival day under ``out_dir``.

    ``logs/<log>/day=<d>`` holds the messages that arrived that day, ``totals/day=<d>``
    the per-agent rows that changed that day (``has`` false for an agent that lost
    its row; the totals on a day are each agent's latest row up to it) and
    ``changelog/day=<d>`` the day's withdraw/add rows.  Writes overwrite only the
    days they contain, so replaying a day rewrites the same version.
    """
    from changeflow.schemas import CLUB_LOGS, PREMIUM_LOGS
    from changeflow.sources.messages import read_messages

    if report == "premium":
        state, names, measure = premium_daily(spark, base_dir, states=True), PREMIUM_LOGS, "sumIPIFPS"
    elif report == "club":
        state, names, measure = club_daily(spark, base_dir, states=True), CLUB_LOGS, "cases"
    else:
        raise ValueError("report is 'premium' or 'club'")

    def write(df: DataFrame, path: str) -> None:
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day").parquet(path))

    for log in names:
        write(read_messages(spark, base_dir, log).withColumn("day", F.to_date("ktime")),
              f"{out_dir}/logs/{log}")
    write(state.select("agntnum", "has", F.col("val").alias(measure), "day"), f"{out_dir}/totals")
    write(_messages(state, measure), f"{out_dir}/changelog")
