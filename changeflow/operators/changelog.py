"""Changelogs between two versions of a result: withdraw (false) / add (true) rows.

Rows are compared on all columns with nulls equal, as multisets.  A changed row
gives a withdrawal of the old row and an addition of the new one, a new row only
an addition, a vanished row only a withdrawal.  Applying the changelog to the old
version (remove withdrawn rows, add added rows) gives the new version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def diff(old: DataFrame, new: DataFrame, status: str = "status") -> DataFrame:
    cols = old.columns
    signed = old.withColumn("_n", F.lit(-1)).union(new.select(*cols, F.lit(1)))
    net = signed.groupBy(*cols).agg(F.sum("_n").alias("_n")).where("_n != 0")
    copies = F.array_repeat(F.col("_n") > 0, F.abs("_n").cast("int"))
    return net.select(F.explode(copies).alias(status), *cols)


def apply_changes(old: DataFrame, changes: DataFrame, status: str = "status") -> DataFrame:
    """The version obtained by applying ``changes`` to ``old``."""
    cols = old.columns
    withdrawn = changes.where(~F.col(status)).select(*cols)
    added = changes.where(F.col(status)).select(*cols)
    return old.exceptAll(withdrawn).unionByName(added)
