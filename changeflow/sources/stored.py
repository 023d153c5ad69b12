"""Stored tables that are replaced part by part, or whole, without a gap for readers.

A :class:`PartTable` keeps each part (a combination of its partition columns, such as a
hash bucket) in the version that last wrote it.  A manifest per version names every
part's folder.  A new version writes only the parts it touches and becomes readable
with its manifest, the last thing written; a write that fails before leaves the earlier
versions as they were, and repeating it replaces what it left behind.

Files that no manifest of the last two versions names are removed, so that a job that
stopped while writing the newest version can still start from the one before.  Only
files that the same process wrote are ever removed.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Parts that keyed tables are cut into; choose more for tables beyond some hundred GB.
BUCKETS = 32
_written: dict[str, set[str]] = {}


def bucket(*keys: str, buckets: int = BUCKETS) -> Column:
    """The part of a keyed table that holds a key."""
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


class PartTable:
    """A table of ``schema`` under ``root``, cut into parts by its last columns."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, parts: tuple[str, ...] = ("bucket",)):
        self.spark, self.root, self.schema, self.columns = spark, root, schema, parts
        self._made = _written.setdefault(root, set())

    def _path(self, *names: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path("/".join([self.root, *names]))
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _names(self, *folder: str) -> list[str]:
        fs, path = self._path(*folder)
        return [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []

    def version(self, before: int | None = None) -> int | None:
        """The newest version, or the newest one before a number."""
        found = [int(n[:-5]) for n in self._names("manifest") if n.endswith(".json") and not n.startswith((".", "_"))]
        return max((v for v in found if before is None or v < before), default=None)

    def manifest(self, version: int | None) -> dict[str, int]:
        """The version that wrote each part."""
        if version is None:
            return {}
        fs, path = self._path("manifest", f"{version}.json")
        stream = fs.open(path)
        try:
            return json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def read(self, before: int | None = None, only: Iterable[str] | None = None) -> DataFrame:
        """The newest version, or the newest one before a number; ``only`` some parts."""
        held = self.manifest(self.version(before))
        wanted = held if only is None else [p for p in dict.fromkeys(only) if p in held]
        if not wanted:
            return self.spark.createDataFrame([], self.schema)
        paths = [f"{self.root}/data/version={held[p]}/{p}" for p in wanted]
        stored = self.spark.read.schema(self.schema).option("basePath", f"{self.root}/data").parquet(*paths)
        return stored.select(*self.schema.names)

    def part_names(self, rows: DataFrame) -> list[str]:
        """The parts that rows belong to; as many values as the table has parts at most."""
        return ["/".join(f"{c}={v}" for c, v in zip(self.columns, r)) for r in rows.select(*self.columns).distinct().collect()]

    def write(self, rows: DataFrame, version: int, touched: Iterable[str] | None = None, gather: bool = True) -> None:
        """Make ``rows`` the content of the ``touched`` parts (of the whole table if None).

        Parts that are touched but get no rows are gone from the new version.  Rows are
        moved once more to gather each part in few files; without ``gather`` every task
        writes its rows where they are, for rows that a shuffle has just dealt out.
        """
        folder = f"{self.root}/data/version={version}"
        rows = rows.select(*self.schema.names)
        ((rows.hint("rebalance", *self.columns) if gather else rows)
         .write.mode("overwrite").partitionBy(*self.columns).parquet(folder))
        base = self.version(version)
        before = self.manifest(base)
        gone = set(before if touched is None else touched)
        now = {p: v for p, v in before.items() if p not in gone} | {p: version for p in self._parts_of(version)}
        fs, path = self._path("manifest", f"{version}.json")
        repeated = fs.exists(path)  # then its data has just been replaced, too
        draft = path if repeated else self._path("manifest", f"_{version}.draft")[1]
        stream = fs.create(draft, True)
        stream.write(bytearray(json.dumps(now).encode()))
        stream.close()
        if not repeated:
            fs.rename(draft, path)
        self._made |= {f"data/version={version}/{p}" for p in self._parts_of(version)} | {f"manifest/{version}.json"}
        needed = {f"data/version={v}/{p}" for held in (before, now) for p, v in held.items()}
        needed |= {f"manifest/{v}.json" for v in (base, version)}
        for name in sorted(self._made - needed):
            fs.delete(self._path(name)[1], True)
            self._made.discard(name)

    def _parts_of(self, version: int) -> list[str]:
        found = [""]
        for column in self.columns:
            found = [f"{f}/{n}" for f in found for n in self._names("data", f"version={version}", *f.split("/")[1:])
                     if n.startswith(f"{column}=")]
        return [f[1:] for f in found]


def replace_table(table: DataFrame, root: str) -> DataFrame:
    """Store a table in place of what is there, and return it as stored.

    Readers see the old rows until the new ones are complete.
    """
    schema = T.StructType([*table.schema, T.StructField("part", T.IntegerType())])
    stored = PartTable(table.sparkSession, root, schema, ("part",))
    version = stored.version()
    stored.write(table.withColumn("part", F.lit(0)), 0 if version is None else version + 1)
    return stored.read().drop("part")


def stored_table(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The rows that :func:`replace_table` stored last; none before the first time."""
    whole = T.StructType([*schema, T.StructField("part", T.IntegerType())])
    return PartTable(spark, root, whole, ("part",)).read().drop("part")
