import datetime as dt
from collections import Counter

import duckdb
from pyspark.sql import functions as F
import pytest

from changeflow.operators.changelog import apply_changes
from changeflow.plans import changelogs, club, daily, premium
from tests import oracle
from tests.builders import write_logs

SQL_CHECKS = [
    (premium.proposal_premium_report, premium.PROPOSAL_PREMIUM_REPORT_SQL),
    (premium.proposal_premium_exact_share, premium.PROPOSAL_PREMIUM_EXACT_SHARE_SQL),
    (premium.premium_per_split_job, premium.PREMIUM_PER_SPLIT_SQL),
    (premium.proposal_rows_in_period, premium.PROPOSAL_ROWS_SQL),
    (premium.proposal_premium_all_periods, premium.PROPOSAL_PREMIUM_ALL_PERIODS_SQL),
    (premium.top_agents_by_premium, premium.TOP_AGENTS_BY_PREMIUM_SQL),
    (premium.selected_period, premium.SELECTED_PERIOD_SQL),
    (premium.eligible_proposal_contracts, premium.ELIGIBLE_PROPOSAL_CONTRACTS_SQL),
    (premium.dates_in_periods_job, premium.DATES_IN_PERIODS_SQL),
    (club.issued_in_period, club.ISSUED_IN_PERIOD_SQL),
    (club.case_counts_job, club.CASE_COUNTS_SQL),
    (club.credit_totals_job, club.CREDIT_TOTALS_SQL),
    (club.rider_counts_job, club.RIDER_COUNTS_SQL),
    (club.qualified_credits_job, club.QUALIFIED_CREDITS_SQL),
    (club.credit_per_case_job, club.CREDIT_PER_CASE_SQL),
    (club.club_qualification_report, club.CLUB_QUALIFICATION_REPORT_SQL),
    (club.agent_monthly_cases, club.AGENT_MONTHLY_CASES_SQL),
    (club.club_qualification_all_periods, club.CLUB_QUALIFICATION_ALL_PERIODS_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CHECKS, ids=[j.__name__ for j, _ in SQL_CHECKS])
def test_report_stages_match_reference_sql(spark, sf01, odd_dir, job, sql):
    for base in (sf01, odd_dir):
        oracle.assert_same_rows(oracle.rows_of_spark(job(spark, base)),
                                oracle.rows_of_duck(oracle.duck(base), sql))


def _head(c, coy, stat, flag, i):
    return {"chdrnum": c, "chdrcoy": coy, "statcode": stat, "validflag": flag, "datime": "t", "id": f"h{i}", "op_type": "I"}


def _premium_case(tmp, spark):
    # Seven invented contracts, each showing one rule of the premium report.
    heads = [_head("C1", "2", "PS", "1", 1), _head("C2", "2", "PS", "3", 2), _head("C3", "2", "IF", "1", 3),
             _head("C4", "2", "PS", "2", 4), _head("C5", "2", "PS", "1", 5), _head("C6", "1", "PS", "1", 6),
             _head("C7", "2", "PS", "1", 7)]
    covers = []
    for i, (c, coy, prem) in enumerate([("C1", "2", 100), ("C1", "2", 200), ("C1", "1", 999), ("C2", "2", 1000),
                                        ("C3", "2", 50), ("C4", "2", 60), ("C5", "2", 70), ("C6", "1", 80),
                                        ("C7", "2", None)]):
        covers.append({"chdrcoy": coy, "chdrnum": c, "instprem": prem, "singp": 5, "datime": "t", "id": f"v{i}", "op_type": "I"})
    splits = []
    for i, (c, a, b) in enumerate([("C1", "A1", 100), ("C2", "A1", 60), ("C2", "A2", 40), ("C3", "A1", 100),
                                   ("C4", "A1", 100), ("C5", "A1", 100), ("C6", "A1", 100), ("C7", "A3", 100)]):
        splits.append({"chdrnum": c, "agntnum": a, "splitb": b, "datime": "t", "id": f"s{i}", "op_type": "I"})
    dates = []
    for i, (c, d) in enumerate([("C1", "20190801"), ("C2", "20190831"), ("C3", "20190815"), ("C4", "20190815"),
                                ("C5", "20190901"), ("C6", "20190815"), ("C7", "20190815")]):
        dates.append({"chdrnum": c, "chdrcoy": "2", "hpropdte": d, "datime": "t", "id": f"d{i}", "op_type": "I"})
    periods = [{"acctyear": "2019", "acctmnth": "8", "frdate": "20190801", "todate": "20190831", "datime": "t", "id": "p", "op_type": "I"},
               {"acctyear": "2019", "acctmnth": "08", "frdate": "20190801", "todate": "20190831", "datime": "t", "id": "q", "op_type": "I"}]
    return write_logs(spark, str(tmp), {"contract_header_log": heads, "proposal_cover_log": covers,
                                        "agent_split_log": splits, "contract_date_log": dates, "acct_period_log": periods})


def test_premium_hand_worked(spark, tmp_path):
    base = _premium_case(tmp_path, spark)
    trunc = {r.agntnum: r.sumIPIFPS for r in premium.proposal_premium_report(spark, base).collect()}
    exact = {r.agntnum: r.sumIPIFPS for r in premium.proposal_premium_exact_share(spark, base).collect()}
    assert trunc == {"A1": 300.0, "A2": 0.0, "A3": None}
    assert exact == {"A1": 900.0, "A2": 400.0, "A3": None}


def _club_case(tmp, spark):
    # Invented contracts K1..K7 for the club report, one rule each.
    dates, covers, prod, cred = [], [], [], []
    spec = {
        "K1": ("20190701", 4, [("A1", "1")], [("A1", "12000000")]),
        "K2": ("20190731", 5, [("A1", "0.5"), ("A2", "0.5")], [("A1", "6000000"), ("A2", "5999999")]),
        "K3": ("20190715", 3, [("A1", "1")], [("A1", "20000000")]),
        "K4": ("20190715", 4, [("A1", "1"), ("A1", "-1")], [("A1", "20000000")]),
        "K5": ("20190801", 4, [("A1", "1")], [("A1", "20000000")]),
        "K6": ("20190715", 4, [("A2", "2")], [("A2", "23999999.99")]),
        "K7": ("20190715", 2, [("A3", "1")], [("A3", "12000000")]),
    }
    n = 0
    for c, (iss, riders, ps, cs) in spec.items():
        copies = 2 if c == "K7" else 1
        for k in range(copies):
            dates.append({"chdrcoy": "2", "chdrnum": c, "validflag": "1", "hoissdte": iss, "datime": "t", "id": f"d{c}{k}", "op_type": "I"})
        covers.append({"chdrcoy": "2", "chdrnum": c, "life": "01", "coverage": "01", "rider": "00", "validflag": "1", "statcode": "IF", "datime": "t", "id": f"b{c}", "op_type": "I"})
        for r in range(riders):
            covers.append({"chdrcoy": "2", "chdrnum": c, "life": "01", "coverage": "01", "rider": f"{r + 1:02d}", "validflag": "1", "statcode": "IF", "datime": "t", "id": f"r{c}{r}", "op_type": "I"})
        if c == "K3":
            covers.append({"chdrcoy": "2", "chdrnum": c, "life": "01", "coverage": "02", "rider": "01", "validflag": "1", "statcode": "LA", "datime": "t", "id": f"x{c}", "op_type": "I"})
        for a, v in ps:
            n += 1
            prod.append({"agntnum": a, "chdrnum": c, "cntcount": v, "datime": "t", "id": f"m{n}", "op_type": "I"})
        for a, v in cs:
            n += 1
            cred.append({"chdrnum": c, "agentnum": a, "initsc": v, "datime": "t", "id": f"z{n}", "op_type": "I"})
    periods = [{"acctyear": "2019", "acctmnth": "7", "frdate": "20190701", "todate": "20190731", "datime": "t", "id": "p", "op_type": "I"}]
    return write_logs(spark, str(tmp), {"contract_date_log": dates, "issued_cover_log": covers,
                                        "agent_production_log": prod, "agent_credit_log": cred, "acct_period_log": periods})


def test_club_hand_worked(spark, tmp_path):
    base = _club_case(tmp_path, spark)
    got = {r.agntnum: r.cases for r in club.club_qualification_report(spark, base).collect()}
    assert got == {"A1": 1.5, "A2": 2.0, "A3": 2.0}


def test_changelog_between_applies(spark, sf01):
    t1, t2 = "2019-08-20 00:00:00", "2019-09-10 00:00:00"
    old = premium.report(premium.load_inputs(spark, sf01, cut=t1))
    new = premium.report(premium.load_inputs(spark, sf01, cut=t2))
    ch = changelogs.premium_changelog_between(spark, sf01, t1, t2)
    oracle.assert_same_rows(oracle.rows_of_spark(apply_changes(old, ch)), oracle.rows_of_spark(new))
    env = changelogs.report_envelope_messages(spark, sf01).collect()
    import json
    for r in env:
        m = json.loads(r.message)
        assert [f["field"] for f in m["schema"]["fields"]] == ["status", "sumIPIFPS", "agntnum"]
        assert m["payload"]["status"] == ("true" if r.status else "false")
        assert m["payload"]["agntnum"] == r.agntnum


def _brute_daily(base, logs_used, sql):
    con = duckdb.connect()
    for t in logs_used:
        con.execute(f"CREATE TABLE raw_{t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    lo, hi = con.execute("SELECT min(d), max(e) FROM (" + " UNION ALL ".join(
        f"SELECT min(ktime)::DATE d, max(ktime)::DATE e FROM raw_{t}" for t in logs_used) + ")").fetchall()[0]

    def report(cut):
        for t in logs_used:
            con.execute(f"CREATE OR REPLACE VIEW {t} AS SELECT * FROM raw_{t} WHERE ktime < TIMESTAMP '{cut}'")
        return Counter(tuple(oracle._norm(x) for x in r) for r in con.execute(sql).fetchall())

    out, prev, d = [], report(lo), lo
    while d <= hi:
        cur = report(d + dt.timedelta(days=1))
        out += [(d, False) + r for r in (prev - cur).elements()]
        out += [(d, True) + r for r in (cur - prev).elements()]
        prev, d = cur, d + dt.timedelta(days=1)
    return out


def test_premium_daily_equals_brute_force(spark, sf001):
    from changeflow.schemas import PREMIUM_LOGS
    exp = _brute_daily(sf001, PREMIUM_LOGS, premium.PROPOSAL_PREMIUM_REPORT_SQL)
    oracle.assert_same_rows(oracle.rows_of_spark(daily.premium_changelog_daily(spark, sf001)),
                            [tuple(oracle._norm(x) for x in r) for r in exp])


def test_club_daily_equals_brute_force(spark, sf01):
    from changeflow.schemas import CLUB_LOGS
    exp = _brute_daily(sf01, CLUB_LOGS, club.CLUB_QUALIFICATION_REPORT_SQL)
    oracle.assert_same_rows(oracle.rows_of_spark(daily.club_changelog_daily(spark, sf01)),
                            [tuple(oracle._norm(x) for x in r) for r in exp])


def test_dedup_report_keeps_one_row_per_id(spark, tmp_path):
    base = _premium_case(tmp_path, spark)
    # a redelivered cover doubles the report, not the deduplicated one
    import shutil
    from tests.builders import write_topic
    covers = spark.read.parquet(f"{base}/proposal_cover_log.parquet").collect()
    vals = [r.value for r in covers] + [covers[0].value]
    shutil.rmtree(f"{base}/proposal_cover_log.parquet")
    write_topic(spark, base, "proposal_cover_log", vals)
    plain = {r.agntnum: r.sumIPIFPS for r in premium.proposal_premium_report(spark, base).collect()}
    dedup = {r.agntnum: r.sumIPIFPS for r in premium.proposal_premium_dedup(spark, base).collect()}
    assert plain["A1"] == 400.0 and dedup["A1"] == 300.0


@pytest.mark.parametrize("which", ["premium", "club"])
def test_per_record_changelog_equals_brute_force(spark, sf001, which):
    from changeflow.schemas import CLUB_LOGS, PREMIUM_LOGS
    names = PREMIUM_LOGS if which == "premium" else CLUB_LOGS
    sql = premium.PROPOSAL_PREMIUM_REPORT_SQL if which == "premium" else club.CLUB_QUALIFICATION_REPORT_SQL
    job = daily.premium_per_record_changelog if which == "premium" else daily.club_per_record_changelog
    con = duckdb.connect()
    union = " UNION ALL ".join(
        f"SELECT '{t}' AS log, ktime, kpartition, koffset FROM read_parquet('{sf001}/{t}.parquet')" for t in names)
    con.execute(f"CREATE TABLE seq AS SELECT *, row_number() OVER (ORDER BY ktime, log, kpartition, koffset) AS n FROM ({union})")
    for t in names:
        con.execute(f"CREATE TABLE raw_{t} AS SELECT m.*, s.n FROM read_parquet('{sf001}/{t}.parquet') m "
                    f"JOIN seq s ON s.log = '{t}' AND s.kpartition = m.kpartition AND s.koffset = m.koffset")
    steps = con.execute("SELECT n, ktime, log, kpartition, koffset FROM seq ORDER BY n").fetchall()

    def report(upto):
        for t in names:
            con.execute(f"CREATE OR REPLACE VIEW {t} AS SELECT * FROM raw_{t} WHERE n <= {upto}")
        return Counter(tuple(oracle._norm(x) for x in r) for r in con.execute(sql).fetchall())

    exp, prev = [], report(0)
    for n, kt, log, kp, ko in steps:
        cur = report(n)
        exp += [(kt, log, kp, ko, False) + r for r in (prev - cur).elements()]
        exp += [(kt, log, kp, ko, True) + r for r in (cur - prev).elements()]
        prev = cur
    got = oracle.rows_of_spark(job(spark, sf001))
    oracle.assert_same_rows(got, [tuple(oracle._norm(x) for x in r) for r in exp])


def test_report_as_of_matches_sql_over_arrived_messages(spark, sf01):
    cut = "2019-08-20 00:00:00"
    con = oracle.duck(sf01)
    for t in oracle.TABLES[:8]:
        con.execute(f"CREATE OR REPLACE VIEW {t} AS SELECT * FROM read_parquet('{sf01}/{t}.parquet') "
                    f"WHERE ktime <= TIMESTAMP '{cut}'")
    oracle.assert_same_rows(oracle.rows_of_spark(premium.premium_report_as_of(spark, sf01, cut)),
                            oracle.rows_of_duck(con, premium.PROPOSAL_PREMIUM_REPORT_SQL))


def test_daily_versions_store_and_replay(spark, sf001, tmp_path):
    out = str(tmp_path / "daily")
    daily.store_daily_versions(spark, sf001, out, "premium")
    first = oracle.rows_of_spark(spark.read.parquet(f"{out}/changelog"))
    daily.store_daily_versions(spark, sf001, out, "premium")  # replay rewrites the same versions
    again = oracle.rows_of_spark(spark.read.parquet(f"{out}/changelog"))
    oracle.assert_same_rows(first, again)
    expect = oracle.rows_of_spark(daily.premium_changelog_daily(spark, sf001)
                                  .select("status", "agntnum", "sumIPIFPS", "day"))
    oracle.assert_same_rows(first, expect)
    totals = spark.read.parquet(f"{out}/totals")
    last = totals.groupBy("agntnum").agg(F.max("day").alias("day")).join(totals, ["agntnum", "day"]) \
        .where("has").select("agntnum", "sumIPIFPS")
    oracle.assert_same_rows(oracle.rows_of_spark(last),
                            oracle.rows_of_spark(premium.proposal_premium_report(spark, sf001)))
    n_logs = sum(spark.read.parquet(f"{out}/logs/{t}").count() for t in
                 ("contract_header_log", "proposal_cover_log", "agent_split_log", "contract_date_log", "acct_period_log"))
    assert n_logs == sum(spark.read.parquet(f"{sf001}/{t}.parquet").count() for t in
                         ("contract_header_log", "proposal_cover_log", "agent_split_log", "contract_date_log", "acct_period_log"))
