import random
from collections import Counter

from pyspark.sql import functions as F

from changeflow.llm.weighted_sketch import DIGITS, fingerprints, likeness, weighted_terms


def test_terms_are_counted(spark):
    texts = spark.createDataFrame([(1, "b A a\n\ta  c"), (2, ""), (3, None)], "doc_id int, text string")
    found = {r.doc_id: r.t for r in texts.select("doc_id", weighted_terms(F.col("text")).alias("t")).collect()}
    hashes = spark.range(1).select(*[F.xxhash64(F.lit(w)).alias(w) for w in "abc"]).first().asDict()
    assert {t.term: t.weight for t in found[1]} == {hashes["a"]: 3, hashes["b"]: 1, hashes["c"]: 1}
    assert not found[2] and not found[3]


def test_equal_samples_estimate_generalised_jaccard(spark):
    rng = random.Random(1)
    rows, exact = [], []
    for i in range(150):
        a = Counter({f"w{rng.randrange(60)}": rng.choice([1, 1, 2, 3, 8]) for _ in range(40)})
        b = Counter(a)
        for w in rng.sample(sorted(b), rng.randrange(1, len(b))):
            b[w] = rng.choice([0, 1, 5, b[w] + 1])
        words = set(a) | set(b)
        exact.append(sum(min(a[w], b[w]) for w in words) / sum(max(a[w], b[w]) for w in words))
        rows += [(i, 0, " ".join(a.elements())), (i, 1, " ".join(b.elements()))]
    prints = fingerprints(spark.createDataFrame(rows, "doc_id int, side int, text string"), ["doc_id", "side"], samples=128)
    a, b = (prints.where(F.col("side") == s).select("doc_id", F.col("fingerprint").alias(n)) for s, n in enumerate("ab"))
    errors = [r.near - exact[r.doc_id] for r in
              a.join(b, "doc_id").select("doc_id", likeness(F.col("a"), F.col("b")).alias("near")).collect()]
    expected = (sum(s * (1 - s) / 128 for s in exact) / len(exact)) ** 0.5
    assert len(errors) == 150
    assert abs(sum(errors) / 150) < 4 * expected / 150**0.5
    assert (sum(e * e for e in errors) / 150) ** 0.5 < 1.3 * expected


def test_odd_documents(spark, odd_docs):
    rows = [tuple(r) for r in fingerprints(odd_docs, samples=8).collect()]
    found = dict(rows)
    assert len(rows) == odd_docs.select("doc_id", "text").distinct().count()
    assert {found[i] for i in (2, 3, 4)} == {"0" * 8 * DIGITS}
    assert all(len(p) == 8 * DIGITS for p in found.values())
    assert fingerprints(odd_docs.limit(0), samples=8).count() == 0
