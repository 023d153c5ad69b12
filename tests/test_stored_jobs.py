"""Jobs that keep stored tables, over made-up messages."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from changeflow.functions.json_text import is_json_object, parse_object
from changeflow.functions.timestamps import day_first_to_iso, register_day_first_to_iso
from changeflow.operators.changelog import apply_changes
from changeflow.plans import daily, logs, premium
from changeflow.streaming import changelogs as log_streams
from changeflow.streaming import restarts
from tests import oracle
from tests.builders import write_logs


def test_only_strict_json_counts(spark):
    texts = {'{"a":1}': True, "{'a':1}": False, '{"a":NaN}': False, '{"a":Infinity}': False, '{"a":"NaN \'x\'"}': True}
    df = spark.createDataFrame([(t,) for t in texts], "value string")
    for fields in (["a"], []):
        ok = is_json_object(F.col("value"), parse_object(F.col("value"), fields))
        assert {r.value: r.ok for r in df.select("value", ok.alias("ok")).collect()} == texts


def test_timestamp_function_for_sql(spark):
    register_day_first_to_iso(spark)
    texts = ["05-07-19 09:30:00.000000000 AM", "05-07-19 21:30:07.000000000 PM", "05-07-19 21:30:07.120000000 PM",
             "05-07-19 21:30:07.123456000 PM", "05-07-19 21:30:07.123456789 PM", "05-07-19 21:30:07.123456789 AM",
             "31-02-19 09:30:00.000000000 AM", "05-07-19 24:30:00.000000000 PM", "05-07-19 09:60:00.000000000 AM",
             "05-07-19 11:30:61.000000000 AM", "05-07-19 09:30:00.0 AM", "x", "", None]
    spark.createDataFrame([(t,) for t in texts], "t string").createOrReplaceTempView("moments")
    both = spark.table("moments").select("t", day_first_to_iso(F.col("t")).alias("column"), F.expr("day_first_to_iso(t)").alias("sql"))
    rows = both.collect()
    assert all(r.column == r.sql for r in rows) and sum(r.sql is not None for r in rows) == 5


def test_agent_totals_of_every_day(spark, sf001, tmp_path):
    stored = daily.store_agent_totals(spark, sf001, str(tmp_path / "totals")).where("report = 'premium'").persist()
    changes = daily.premium_changelog_daily(spark, sf001).persist()
    days = sorted({r.day for r in changes.select("day").collect()})
    state = spark.createDataFrame([], "agntnum string, sumIPIFPS double")
    for day in days[:3]:
        state = apply_changes(state, changes.where(F.col("day") == day).drop("day"))
        held = stored.where(F.col("day") == day).select("agntnum", "total")
        oracle.assert_same_rows(oracle.rows_of_spark(held), oracle.rows_of_spark(state))
    last = stored.agg(F.max("day")).first()[0]
    oracle.assert_same_rows(oracle.rows_of_spark(stored.where(F.col("day") == last).select("agntnum", "total")),
                            oracle.rows_of_spark(premium.proposal_premium_report(spark, sf001)))


def test_stored_current_table(spark, sf001, tmp_path):
    root = str(tmp_path / "periods")
    for _ in range(2):
        stored = logs.stored_current(spark, sf001, "acct_period_log", root)
    oracle.assert_same_rows(oracle.rows_of_spark(stored), oracle.rows_of_spark(logs.typed_current(spark, sf001, "acct_period_log")))


def test_report_stream_survives_failures(spark, tmp_path):
    """Made-up contracts whose premiums change in four months, three of which fail once."""
    def moment(month, n):
        return dt.datetime(2019, month, 3, 9, n)

    def row(month, i, **fields):
        return moment(month, int(i)), {"id": i, "datime": f"2019-{month:02}-01 00:00:00.{i.zfill(6)}", "op_type": "I", **fields}

    topics = {
        "acct_period_log": [row(7, "1", acctyear="2019", acctmnth="8", frdate="20190801", todate="20190831")],
        "contract_header_log": [row(7, str(k), chdrnum=f"C{k}", chdrcoy="2", statcode="PS", validflag="1") for k in (1, 2)],
        "proposal_cover_log": [row(m, "1", chdrnum="C1" if m < 9 else "C2", chdrcoy="2", instprem=m, singp=0) for m in (7, 8, 9, 10)],
        "agent_split_log": [row(7, str(k), chdrnum=f"C{k}", agntnum=f"A{k}", splitb=100) for k in (1, 2)],
        "contract_date_log": [row(7, str(k), chdrnum=f"C{k}", hpropdte="20190805") for k in (1, 2)],
    }
    base = write_logs(spark, str(tmp_path / "logs"), topics)
    rows = restarts.rehearsed_changes(spark, base, "premium").collect()
    assert {(r.month.month, r.attempts) for r in rows} == {(7, 2), (8, 2), (9, 2), (10, 1)}
    assert sorted((r.month.month, r.status, r.agntnum, r.total) for r in rows) == [
        (7, True, "A1", 7.0), (8, False, "A1", 7.0), (8, True, "A1", 8.0), (9, False, "A1", 8.0), (9, True, "A2", 9.0),
        (10, False, "A2", 9.0), (10, True, "A2", 10.0)]


@pytest.mark.parametrize("job", [logs.compact_change_log, log_streams.current_state_stream])
def test_latest_versions_are_stored_without_another_shuffle(spark, sf001, monkeypatch, job):
    frame, hints = type(spark.range(0)), []
    hint = frame.hint
    monkeypatch.setattr(frame, "hint", lambda self, name, *given: hints.append(name) or hint(self, name, *given))
    assert job(spark, sf001).count() > 0
    assert hints == []
