import os

import pytest
from pyspark.sql import functions as F

from changeflow.sources.stored import PartTable, bucket, replace_table, stored_table


def held(table, **kw):
    return sorted(tuple(r) for r in table.read(**kw).collect())


def test_only_touched_parts_are_rewritten(spark, tmp_path):
    rows = spark.range(20).select("id", F.lit("a").alias("v"), bucket("id", buckets=4).alias("bucket"))
    table = PartTable(spark, str(tmp_path / "t"), rows.schema)
    assert table.version() is None and held(table) == []
    table.write(rows, 0)
    first = table.manifest(0)
    assert set(first.values()) == {0} and len(first) == 4
    change = rows.where("id = 3").withColumn("v", F.lit("b"))
    touched = table.part_names(change)
    table.write(table.read(only=touched).where("id != 3").unionByName(change), 1, touched)
    assert sorted(table.manifest(1).values()) == [0, 0, 0, 1]
    assert {r[0]: r[1] for r in held(table)} == {i: "b" if i == 3 else "a" for i in range(20)}
    assert {r[1] for r in held(table, before=1)} == {"a"}
    # repeating a version replaces it, and an emptied part disappears
    table.write(rows.limit(0), 1, touched)
    assert len(table.manifest(1)) == 3 and all(r[0] != 3 for r in held(table))


def test_failed_write_leaves_the_old_rows(spark, tmp_path):
    root = str(tmp_path / "t")
    rows = spark.range(5)
    assert stored_table(spark, root, rows.schema).count() == 0
    assert replace_table(rows, root).count() == 5
    with pytest.raises(Exception):
        replace_table(spark.range(9).select(F.when(F.col("id") == 8, F.raise_error(F.lit("stop"))).otherwise(F.col("id")).cast("long").alias("id")), root)
    assert stored_table(spark, root, rows.schema).count() == 5
    replace_table(spark.range(2), root)
    assert stored_table(spark, root, rows.schema).count() == 2


def test_superseded_files_are_removed(spark, tmp_path):
    root = str(tmp_path / "t")
    for n in range(5):
        replace_table(spark.range(n + 1), root)
    assert sorted(n for n in os.listdir(f"{root}/manifest") if n.endswith(".json") and n[0] != ".") == ["3.json", "4.json"]
    left = [v for v in os.listdir(f"{root}/data") if os.path.isdir(f"{root}/data/{v}/part=0")]
    assert sorted(left) == ["version=3", "version=4"]
