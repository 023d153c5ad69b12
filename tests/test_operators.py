import random

import pytest
from pyspark.sql import functions as F

from changeflow.operators.changelog import apply_changes, diff
from changeflow.operators.range_join import bucket_index, range_join
from tests import oracle


def _brute(facts, ranges):
    return sorted((f, lo, hi) for f in facts for lo, hi in ranges
                  if f is not None and lo is not None and hi is not None and lo <= f <= hi)


@pytest.mark.parametrize("broadcast_max_rows", [10**6, 0])
def test_range_join_paths_agree_with_brute_force(spark, broadcast_max_rows):
    rnd = random.Random(7)
    # made-up dates as text, with nulls, blanks and an inverted range
    facts = [f"2019{rnd.randint(1, 12):02d}{rnd.randint(1, 28):02d}" for _ in range(400)] + [None, "", "99999999"]
    ranges = [(f"2019{m:02d}01", f"2019{m:02d}28") for m in range(1, 13)] + \
             [("20190301", "20190615"), ("20190701", "20190601"), (None, "20191231"), ("", "2")] * 2
    fdf = spark.createDataFrame([(f,) for f in facts], "d string")
    rdf = spark.createDataFrame(ranges, "lo string, hi string")
    got = sorted(tuple(r) for r in range_join(fdf, rdf, "d", "lo", "hi", broadcast_max_rows=broadcast_max_rows,
                                              buckets=8).select("d", "lo", "hi").collect())
    assert got == _brute(facts, ranges)


def test_bucket_index_counts_bounds(spark):
    bounds = ["b", "d", "f"]
    df = spark.createDataFrame([(x,) for x in ["a", "b", "c", "d", "e", "f", "g", None]], "x string")
    got = [r.i for r in df.select(bucket_index(F.col("x"), bounds).alias("i")).collect()]
    assert got == [0, 1, 1, 2, 2, 3, 3, None]


def test_diff_then_apply_round_trip(spark):
    old = spark.createDataFrame([("A1", 1.0), ("A2", None), ("A3", 3.0), (None, 5.0)], "agntnum string, v double")
    new = spark.createDataFrame([("A1", 1.5), ("A2", None), ("A4", 4.0), (None, 5.0)], "agntnum string, v double")
    ch = diff(old, new)
    assert sorted((r.status, r.agntnum, r.v) for r in ch.collect()) == [
        (False, "A1", 1.0), (False, "A3", 3.0), (True, "A1", 1.5), (True, "A4", 4.0)]
    oracle.assert_same_rows(oracle.rows_of_spark(apply_changes(old, ch)), oracle.rows_of_spark(new))


def test_work_dir_needs_shared_folder_off_local(spark, monkeypatch):
    from changeflow import session

    class Ctx:
        master = "spark://cluster:7077"

    class FakeConf:
        def get(self, key, default=None):
            return default

    class Fake:
        sparkContext = Ctx()
        conf = FakeConf()

    with pytest.raises(RuntimeError):
        session.work_dir(Fake(), "job")
    assert session.work_dir(spark, "job").startswith(spark.conf.get("spark.checkpoint.dir"))
