import math
import random

import numpy as np
from pyspark.sql import functions as F

from changeflow.llm.hard_negatives import hard_negatives, scores, subset_sums

SCHEMA = "vec_id long, embedding array<double>, label int, score string"


def expected(rows, anchor, positives=5, negatives=5):
    """All hard negatives by comparing every anchor with every row."""
    rows = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, _ in rows
            if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for a, va, la in filter(lambda r: anchor(r[0]), rows):
        scored = sorted((-sum(x * y for x, y in zip(va, v)), i, label) for i, v, label in rows if i != a)
        for p, pid, _ in [s for s in scored if s[2] == la][:positives]:
            near = [(n, i) for n, i, label in scored if label != la and 80 * -p <= 100 * -n <= 100 * -p]
            out |= {(a, pid, k + 1, i, -p, -n) for k, (n, i) in enumerate(near[:negatives])}
    return out


def test_tables_give_inner_products():
    rng = np.random.default_rng(3)
    rows, anchors = rng.integers(-500, 500, (40, 16)), rng.integers(-9000, 9000, (7, 16))
    bits = (rows[:, None, :] >> np.arange(9, -1, -1)[:, None]) & 1
    planes = np.packbits(bits.astype(np.uint8), axis=2, bitorder="little")
    assert (scores(planes, subset_sums(anchors)) == rows @ anchors.T).all()


def test_equals_comparing_all(spark):
    rng = random.Random(5)
    rows = [(i, [round(rng.gauss(0.1, 0.3), 2) for _ in range(5)], rng.randrange(3), "x") for i in range(300)]
    rows += [(300 + i, rows[i][1], rng.randrange(3), "x") for i in range(40)]  # equal vectors tie
    rows += [(400, None, 1, "x"), (401, [0.1, None, 0.0, 0.0, 0.0], 1, "x"), (403, [1.0] * 5, None, "x"),
             (404, [math.nan] * 5, 1, "x"), (405, [math.inf] * 5, 1, "x"), (410, [], 0, "x"), (415, [3.5], 2, "x"), (None, [1.0] * 5, 1, "x")]
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 10 == 0, anchor_block=16)
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) > 100
    assert set(got) == expected(rows, lambda i: i % 10 == 0)


def test_empty_and_repeated_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives(empty, F.col("vec_id") >= 0).count() == 0
    rows = [(1, [1.0], 0, ""), (1, [1.0], 0, ""), (2, [1.0], 0, ""), (3, [0.9], 1, ""), (3, [0.9], 1, "")]
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 1).collect()
    assert sorted((r.positive_id, r.rank, r.negative_id) for r in found) == [(2, 1, 3), (2, 2, 3)]
