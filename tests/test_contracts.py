import os

import pytest

from changeflow.plans import agents, contracts, logs, premium
from changeflow.plans.sql_text import current_cte
from tests import oracle
from tests.builders import write_logs

JOBS = [
    (contracts.contract_reconciliation, contracts.CONTRACT_RECONCILIATION_SQL),
    (contracts.contract_status_changes, contracts.CONTRACT_STATUS_CHANGES_SQL),
    (contracts.premium_exclusions, contracts.PREMIUM_EXCLUSIONS_SQL),
    (agents.agent_performance_statement, agents.AGENT_PERFORMANCE_STATEMENT_SQL),
    (agents.proposal_conversion, agents.PROPOSAL_CONVERSION_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=lambda x: getattr(x, "__name__", ""))
def test_jobs_match_sql(spark, job, sql, tables):
    base = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    oracle.assert_same_rows(oracle.rows_of_spark(job(spark, base)), oracle.rows_of_duck(oracle.duck(base), sql))


def test_status_steps_by_hand(spark, tmp_path):
    def version(datime, op, statcode, chdrnum="C1"):
        return {"id": "1", "datime": datime, "op_type": op, "statcode": statcode, "chdrnum": chdrnum}

    # Made-up versions of one header, arriving in this order.
    base = write_logs(spark, str(tmp_path), {"contract_header_log": [
        version("2019-07-01 09", "I", "PS"), version("2019-07-03 09", "D", None, None), version("2019-07-01 10", "U", "PS"),
        version("2019-07-02 08", "U", "LA"), version("2019-07-02 08", "U", "IF"), version("2019-07-04 09", "I", "IF", "C2"), "{"]})
    found = [tuple(r) for r in contracts.contract_status_changes(spark, base).orderBy("datime").collect()]
    assert found == [
        ("1", "2019-07-01 09", "C1", None, "PS"), ("1", "2019-07-02 08", "C1", "PS", "IF"),
        ("1", "2019-07-03 09", "C1", "IF", None), ("1", "2019-07-04 09", "C2", None, "IF")]


@pytest.mark.parametrize("job,log", [(logs.current_agent_production, "agent_production_log"), (logs.current_issued_covers, "issued_cover_log")])
def test_typed_tables_hold_the_current_rows(spark, sf001, job, log):
    fields = ["id", "datime", "chdrnum"]
    sql = f"WITH {current_cte(log, fields, alias='c')} SELECT id, datime, chdrnum FROM c"
    oracle.assert_same_rows(oracle.rows_of_spark(job(spark, sf001).select(fields)), oracle.rows_of_duck(oracle.duck(sf001), sql))


def test_exclusions_name_the_first_rule_that_fails(spark, tmp_path):
    def row(number, **fields):
        return {"id": str(number), "datime": "2019-08-01 09", "op_type": "I", **fields}

    # Made-up contracts, named for the outcome each should have.
    wanted = ["no_header", "faulty_header", "not_eligible", "other_company", "no_split", "no_period", "no_share", "no_premium", "counted"]
    headers, covers, splits, dates = [], [], [], []
    for k, name in enumerate(wanted):
        status = {"faulty_header": " ps", "not_eligible": "IF"}.get(name, "PS")
        if name != "no_header":
            headers.append(row(k, chdrnum=name, chdrcoy="2", statcode=status, validflag="1"))
        covers.append(row(k, chdrnum=name, chdrcoy="3" if name == "other_company" else "2", instprem=0 if name == "no_premium" else 70, singp=0))
        if name != "no_split":
            splits.append(row(k, chdrnum=name, agntnum="A", splitb=99 if name == "no_share" else 100))
        dates.append(row(k, chdrnum=name, hpropdte="20200101" if name == "no_period" else "20190815"))
    base = write_logs(spark, str(tmp_path), {
        "contract_header_log": headers, "proposal_cover_log": covers, "agent_split_log": splits, "contract_date_log": dates,
        "acct_period_log": [row(1, acctyear="2019", acctmnth="8", frdate="20190801", todate="20190831")]})
    found = {r.chdrnum: (r.outcome, r.instprem) for r in contracts.premium_exclusions(spark, base).collect()}
    assert found == {name: (name, 0 if name == "no_premium" else 70) for name in wanted}
    assert [tuple(r) for r in premium.proposal_premium_all_periods(spark, base).collect()] == [("2019", "8", "A", 70.0)]
