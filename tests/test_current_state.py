import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from changeflow.operators import cdc
from changeflow.plans import logs
from tests import oracle
from tests.builders import write_logs


def _v(id_, datime, op, v, **extra):
    d = {"chdrnum": "C1", "agentnum": v, "initsc": "1.00", "datime": datime, "id": id_, "op_type": op}
    d.update(extra)
    return d


# Made-up messages for the test: hand-worked cases of version resolution, one rule per id.
CASES = [
    _v("1", "t1", "I", "x"), _v("1", "t2", "U", "a"),                       # update
    _v("2", "t1", "I", "x"), _v("2", "t2", "D", "x"),                       # delete
    _v("3", "t1", "I", "x"), _v("3", "t2", "D", "x"), _v("3", "t3", "I", "b"),  # re-insert
    _v("4", "t2", "U", "c"), _v("4", "t2", "U", "d"),                       # tie
    _v("5", "t2", "U", "e"), _v("5", "t2", "D", "x"),                       # tie with a delete
    _v("6", "t3", "U", "f"), _v("6", "t1", "I", "x"),                       # late row
    _v("7", "t1", "I", "x"), _v("7", "t2", None, "x"),                      # null operation
    _v("8", None, "I", "x"),                                                # null version
    _v(None, "t1", "I", "x"),                                               # null id
    _v("9", "t1", "I", "g"), _v("9", "t1", "I", "g"),                       # redelivery
    _v("10", "t1", "d", "h"),                                               # lower-case d
    _v("11", "31-07-19 09:00:00.000000000 AM", "I", "i"),
    _v("11", "01-08-19 09:00:00.000000000 AM", "U", "j"),                   # text order
    _v("12", "t2", "D", "x"), _v("12", "t1", "U", "x"),                     # late row after delete
    "", '{"id":"13","datime":"t1"', "[1]",                                  # malformed values
]
EXPECTED = [("1", "a"), ("3", "b"), ("4", "c"), ("4", "d"), ("5", "e"), ("6", "f"),
            ("9", "g"), ("9", "g"), ("10", "h"), ("11", "i")]


def test_hand_worked_current_state(spark, tmp_path):
    base = write_logs(spark, str(tmp_path), {"agent_credit_log": CASES})
    cur = logs.typed_current(spark, base, "agent_credit_log")
    got = sorted((r.id, r.agentnum) for r in cur.collect())
    assert got == sorted(EXPECTED)


def test_current_rows_matches_self_join(spark, sf01):
    con = oracle.duck(sf01)
    oracle.assert_same_rows(oracle.rows_of_spark(logs.current_rows(spark, sf01)),
                            oracle.rows_of_duck(con, logs.CURRENT_ROWS_SQL))


def test_current_rows_on_odd_tables(spark, odd_dir):
    con = oracle.duck(odd_dir)
    oracle.assert_same_rows(oracle.rows_of_spark(logs.current_rows(spark, odd_dir)),
                            oracle.rows_of_duck(con, logs.CURRENT_ROWS_SQL))


def test_number_literals_kept_as_written(spark, tmp_path):
    # made-up credit messages with number literals in several spellings
    vals = [
        '{"chdrnum":"C1","agentnum":"A","initsc":15448198.80,"datime":"t1","id":"1","op_type":"I"}',
        '{"chdrnum":"C2","agentnum":"B","initsc":"12.50","datime":"t1","id":"2","op_type":"I"}',
        '{"chdrnum":"C3","agentnum":"C","initsc":1E5,"datime":"t1","id":"3","op_type":"I"}',
        '{"chdrnum":"C4","agentnum":"D","initsc":null,"datime":"t1","id":"4","op_type":"I"}',
        '{"chdrnum":"C5","agentnum":"E","datime":"12:57.0","id":"5","op_type":"I","initsc":7}',
    ]
    base = write_logs(spark, str(tmp_path), {"agent_credit_log": vals})
    got = {r.id: r.initsc for r in logs.typed_current(spark, base, "agent_credit_log").collect()}
    assert got == {"1": "15448198.80", "2": "12.50", "3": "1E5", "4": None, "5": "7"}


def test_integer_fields(spark, tmp_path):
    # made-up split messages with integer fields in several shapes
    def split(i, b):
        return '{"chdrnum":"C","agntnum":"A","splitb":%s,"datime":"t","id":"%d","op_type":"I"}' % (b, i)

    vals = [split(1, "60"), split(2, '"60"'), split(3, "60.0"), split(4, '"6x"'), split(5, "null"),
            split(6, "2147483648"), split(7, "-5")]
    base = write_logs(spark, str(tmp_path), {"agent_split_log": vals})
    got = {r.id: r.splitb for r in logs.typed_current(spark, base, "agent_split_log").collect()}
    assert got == {"1": 60, "2": 60, "3": None, "4": None, "5": None, "6": None, "7": -5}


def test_compaction_keeps_current_state(spark, sf01, tmp_path):
    out = str(tmp_path / "compacted")
    logs.compact_log_store(spark, sf01, out)
    a = oracle.rows_of_spark(logs.current_rows(spark, sf01))
    b = oracle.rows_of_spark(logs.current_rows(spark, out))
    oracle.assert_same_rows(a, b)
    n_full = spark.read.parquet(os.path.join(sf01, "issued_cover_log.parquet")).count()
    n_comp = spark.read.parquet(os.path.join(out, "issued_cover_log.parquet")).count()
    assert n_comp < n_full


def _brute_messages(spark, base):
    msgs = logs.read_logs(spark, base, keep_value=True)
    return [r.asDict() for r in msgs.collect()]


def test_history_late_and_repeats_match_brute_force(spark, odd_dir):
    rows = [r for r in _brute_messages(spark, odd_dir) if r["is_object"]]
    usable = [r for r in rows if r["id"] is not None and r["datime"] is not None]
    # next version: least greater datime of the same log and id
    expect_next = []
    for r in usable:
        later = [o["datime"] for o in usable if o["log"] == r["log"] and o["id"] == r["id"] and o["datime"] > r["datime"]]
        expect_next.append((r["log"], r["id"], r["datime"], r["op_type"], min(later) if later else None, r["value"]))
    got = oracle.rows_of_spark(logs.row_version_history(spark, odd_dir))
    oracle.assert_same_rows(got, expect_next)

    def order(r):
        return (r["ktime"], r["kpartition"], r["koffset"])

    expect_late = []
    for r in usable:
        earlier = [o["datime"] for o in usable
                   if o["log"] == r["log"] and o["id"] == r["id"] and order(o) < order(r)]
        if earlier and max(earlier) > r["datime"]:
            expect_late.append((r["log"], r["kpartition"], r["koffset"], r["id"], r["datime"], max(earlier)))
    oracle.assert_same_rows(oracle.rows_of_spark(logs.late_version_arrivals(spark, odd_dir)), expect_late)

    expect_rep = []
    for r in rows:
        same = sorted((order(o), o) for o in rows if o["log"] == r["log"] and o["value"] == r["value"])
        first = same[0][1]
        if order(first) != order(r):
            expect_rep.append((r["log"], r["kpartition"], r["koffset"], first["kpartition"], first["koffset"]))
    oracle.assert_same_rows(oracle.rows_of_spark(logs.redelivered_messages(spark, odd_dir)), expect_rep)


def test_ingest_quality_adds_up(spark, odd_dir):
    q = {r.log: r for r in logs.log_ingest_quality(spark, odd_dir).collect()}
    assert len(q) == 8
    for name, r in q.items():
        n = spark.read.parquet(os.path.join(odd_dir, f"{name}.parquet")).count()
        assert r.messages == n
        assert r.malformed + r.null_id + r.null_datime <= r.messages
        cur = logs.current_rows(spark, odd_dir, [name]).count()
        assert r.current == cur


def test_ingest_quality_counts_repeats_without_moving_texts(spark, tmp_path, monkeypatch):
    moved, repeated = [], cdc.repeated_messages

    def watched(df, **options):
        moved.extend(df.columns)
        return repeated(df, **options)

    monkeypatch.setattr(cdc, "repeated_messages", watched)
    # Made-up messages: copies, a text that differs in one blank, nulls, and text that is no object.
    values = ['{"id":"1"}', '{"id":"1"}', '{"id": "1"}', '{"id":"1"}', None, None, "cut off", "cut off", '{"id":null}', '{"id":null}', ""]
    base = write_logs(spark, str(tmp_path), {log: values if log == "agent_credit_log" else [] for log in logs.LOGS})
    found = {r.log: tuple(r)[1:] for r in logs.log_ingest_quality(spark, base).collect()}
    assert found.pop("agent_credit_log") == (11, 5, 2, 4, 0, 0, 3, 0, 0)
    assert set(found.values()) == {(0,) * 9}
    assert "value" not in moved and "is_object" in moved


def test_orphans_have_no_current_header(spark, sf01):
    heads = {r.chdrnum for r in logs.current_log(spark, sf01, "contract_header_log", ["chdrnum"]).collect()}
    orphans = logs.orphan_child_rows(spark, sf01).collect()
    assert orphans and all(o.chdrnum not in heads for o in orphans)


def test_state_as_of_uses_arrivals_only(spark, sf01):
    cut = "2019-08-20 00:00:00"
    a = logs.current_state_as_of(spark, sf01, cut)
    con = oracle.duck(sf01)
    for t in oracle.TABLES[:8]:
        con.execute(f"CREATE OR REPLACE VIEW {t} AS SELECT * FROM read_parquet('{sf01}/{t}.parquet') "
                    f"WHERE ktime <= TIMESTAMP '{cut}'")
    oracle.assert_same_rows(oracle.rows_of_spark(a), oracle.rows_of_duck(con, logs.CURRENT_ROWS_SQL))


def test_current_state_plan_limits_before_shuffle(spark, sf01):
    plan = logs.current_rows(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "CartesianProduct" not in plan and "PythonUDF" not in plan


def test_named_views_support_sql(spark, sf01):
    from changeflow.sources.sinks import register_current_views
    names = register_current_views(spark, sf01, ("contract_header_log", "agent_split_log"))
    assert names == ["contract_header", "agent_split"]
    n = spark.sql("SELECT count(*) AS n FROM contract_header h JOIN agent_split s USING (chdrnum)").collect()[0].n
    heads = logs.typed_current(spark, sf01, "contract_header_log")
    splits = logs.typed_current(spark, sf01, "agent_split_log")
    assert n == heads.join(splits, "chdrnum").count()


def test_compacted_log_accepts_later_messages(spark, sf01, tmp_path):
    # law: compact(early) + later messages has the same current rows as the full log
    cut = "2019-09-01 00:00:00"
    early, full_dir = str(tmp_path / "early"), str(tmp_path / "mixed")
    os.makedirs(early)
    for log in ("contract_header_log", "agent_credit_log"):
        spark.read.parquet(os.path.join(sf01, f"{log}.parquet")).where(f"ktime <= TIMESTAMP '{cut}'") \
            .write.parquet(os.path.join(early, f"{log}.parquet"))
    logs.compact_log_store(spark, early, full_dir, ("contract_header_log", "agent_credit_log"))
    for log in ("contract_header_log", "agent_credit_log"):
        later = spark.read.parquet(os.path.join(sf01, f"{log}.parquet")).where(f"ktime > TIMESTAMP '{cut}'")
        later.write.mode("append").parquet(os.path.join(full_dir, f"{log}.parquet"))
    for log in ("contract_header_log", "agent_credit_log"):
        a = logs.current_rows(spark, sf01, [log])
        b = logs.current_rows(spark, full_dir, [log])
        oracle.assert_same_rows(oracle.rows_of_spark(a), oracle.rows_of_spark(b))


def test_credits_by_time_match_brute_force(spark, odd_dir):
    from pyspark.sql import functions as F

    from changeflow.functions.timestamps import day_first_to_iso
    from changeflow.sources.changelogs import read_log

    fields = ["chdrnum", "agentnum", "initsc", "datime", "id", "op_type"]
    rows = read_log(spark, odd_dir, "agent_credit_log", fields).where("is_object") \
        .withColumn("iso", day_first_to_iso(F.col("datime"))).collect()
    usable = [r for r in rows if r.id is not None and r.iso is not None]
    best = {}
    for r in usable:
        best[r.id] = max(best.get(r.id, r.iso), r.iso)
    exp = [tuple(r[f] for f in fields) for r in usable
           if r.iso == best[r.id] and r.op_type is not None and r.op_type != "D"]
    got = oracle.rows_of_spark(logs.current_agent_credits_by_time(spark, odd_dir))
    oracle.assert_same_rows(got, exp)
