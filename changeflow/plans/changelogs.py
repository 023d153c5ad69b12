"""Report changelogs between arrival times, and their envelope messages.

A report *as of* a time is the report over the messages that had arrived by then.
The changelog between two times withdraws every row of the earlier report that is
absent from the later one and adds every row of the later report absent from the
earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions.envelope import RECORD_NAME, envelope
from changeflow.operators.changelog import diff
from changeflow.plans import club, premium


def premium_changes(spark: SparkSession, base_dir: str, t1: str, t2: str) -> DataFrame:
    old = premium.report(premium.load_inputs(spark, base_dir, cut=t1))
    new = premium.report(premium.load_inputs(spark, base_dir, cut=t2))
    return diff(old, new).select("status", "agntnum", "sumIPIFPS")


def club_changes(spark: SparkSession, base_dir: str, t1: str, t2: str) -> DataFrame:
    old = club.report(club.load_inputs(spark, base_dir, cut=t1))
    new = club.report(club.load_inputs(spark, base_dir, cut=t2))
    return diff(old, new).select("status", "agntnum", "cases")


def premium_changelog_between(spark: SparkSession, base_dir: str, t1: str = "2019-08-20 00:00:00",
                              t2: str = "2019-09-10 00:00:00") -> DataFrame:
    """Withdraw/add rows taking the premium report from ``t1`` to ``t2``."""
    return premium_changes(spark, base_dir, t1, t2)


def club_changelog_between(spark: SparkSession, base_dir: str, t1: str = "2019-07-25 00:00:00",
                           t2: str = "2019-08-15 00:00:00") -> DataFrame:
    """Withdraw/add rows taking the club report from ``t1`` to ``t2``."""
    return club_changes(spark, base_dir, t1, t2)


def envelope_messages(changes: DataFrame, measure: str = "sumIPIFPS",
                      record_name: str = RECORD_NAME) -> DataFrame:
    """Encode changes as envelope messages; rows with a null agent or total are left out."""
    ok = changes.where(F.col("agntnum").isNotNull() & F.col(measure).isNotNull())
    return ok.select("status", "agntnum",
                     envelope(F.col("status"), F.col(measure), F.col("agntnum"), record_name).alias("message"))


def rejected_changes(changes: DataFrame, measure: str = "sumIPIFPS") -> DataFrame:
    """Changes that cannot be published in an envelope (null agent or total)."""
    return changes.where(F.col("agntnum").isNull() | F.col(measure).isNull())


def report_envelope_messages(spark: SparkSession, base_dir: str,
                             record_name: str = RECORD_NAME) -> DataFrame:
    """The premium changes between the default times as envelope messages."""
    return envelope_messages(premium_changelog_between(spark, base_dir), record_name=record_name)
