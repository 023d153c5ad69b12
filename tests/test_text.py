from collections import Counter

from pyspark.sql import functions as F

from changeflow.functions.timestamps import day_first_to_iso
from changeflow.functions.tokens import stream_tokenize, tokenize
from changeflow.plans import sketches, words
from tests import oracle

# Made-up lines for the test, one tokenizer rule each.
TOKEN_CASES = [
    ("a b.", ["a", "b"], ["a", "b"]),
    (" a", ["", "a"], ["a"]),
    ("", [""], []),
    ("!!!", [], []),
    ("It's", ["it", "s"], ["it", "s"]),
    ("Café_1 x", ["caf", "_1", "x"], ["caf", "_1", "x"]),
    ("\tПривет, мир 42_x\t", ["", "42_x"], ["42_x"]),
]


def test_tokenize(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in TOKEN_CASES], "line string")
    got = df.select(tokenize(F.col("line")).alias("b"), stream_tokenize(F.col("line")).alias("s")).collect()
    for (text, batch, stream), r in zip(TOKEN_CASES, got):
        assert (r.b, r.s) == (batch, stream), text


# Made-up timestamp texts for the test, valid and invalid.
TS_CASES = [
    ("15-08-19 13:45:10.123456789 PM", "2019-08-15T13:45:10.123456789"),
    ("15-08-19 09:05:00.000000000 AM", "2019-08-15T09:05"),
    ("15-08-99 09:05:07.120000000 AM", "2099-08-15T09:05:07.120"),
    ("15-08-19 09:05:07.123456000 AM", "2019-08-15T09:05:07.123456"),
    ("15-08-19 00:00:00.000000001 AM", "2019-08-15T00:00:00.000000001"),
    ("15-08-19 01:45:10.123456789 PM", None),
    ("31-02-19 09:05:00.000000000 AM", None),
    ("29-02-20 09:05:00.000000000 AM", "2020-02-29T09:05"),
    ("15-08-19 13:45:10.123456789 AM", None),
    ("junk", None),
    (None, None),
]


def test_day_first_timestamps(spark):
    df = spark.createDataFrame([(t,) for t, _ in TS_CASES], "t string")
    got = [r.iso for r in df.select(day_first_to_iso(F.col("t")).alias("iso")).collect()]
    assert got == [e for _, e in TS_CASES]


def test_word_count_matches_sql(spark, sf01, odd_dir):
    for base in (sf01, odd_dir):
        con = oracle.duck(base)
        oracle.assert_same_rows(oracle.rows_of_spark(words.word_count(spark, base)),
                                oracle.rows_of_duck(con, words.WORD_COUNT_SQL))
        oracle.assert_same_rows(oracle.rows_of_spark(words.running_word_count_steps(spark, base)),
                                oracle.rows_of_duck(con, words.RUNNING_WORD_COUNT_STEPS_SQL))


def test_sketches_within_stated_error(spark, sf01):
    toks = [t for r in words.stream_tokens(spark, sf01).collect() for t in r.tokens]
    exact = Counter(toks)
    n = len(toks)
    est = sketches.approx_distinct_words(spark, sf01).collect()[0].distinct_words
    assert abs(est - len(exact)) <= 0.05 * len(exact)
    top = {r.word: r.est_count for r in sketches.approx_top_words(spark, sf01).collect()}
    for w, c in exact.items():
        if c >= 0.001 * n:
            assert w in top
        if c < 0.0005 * n:
            assert w not in top
    for w, e in top.items():
        assert abs(e - exact[w]) <= 0.0005 * n


def test_quantiles_and_distinct_agents(spark, sf01):
    from changeflow.plans.logs import current_log
    vals = sorted(r.instprem for r in current_log(spark, sf01, "proposal_cover_log", ["instprem"]).collect()
                  if r.instprem is not None)
    n = len(vals)
    for r in sketches.approx_premium_quantiles(spark, sf01).collect():
        ranks = [i + 1 for i, v in enumerate(vals) if v == r.instprem_q]
        assert any(abs(k - r.q * n) <= 0.01 * n for k in ranks)
    prod = current_log(spark, sf01, "agent_production_log", ["agntnum", "acctyr", "mnth"]).collect()
    exact = {}
    for p in prod:
        if p.agntnum is not None:
            exact.setdefault((p.acctyr, p.mnth), set()).add(p.agntnum)
    for r in sketches.approx_distinct_agents_per_month(spark, sf01).collect():
        e = len(exact[(r.acctyr, r.mnth)])
        assert abs(r.agents - e) <= 0.05 * e
