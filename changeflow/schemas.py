"""Declared layouts of the insurance change logs and of the other message records.

Every change log carries one flat JSON object per message: the full image of one
source row.  The field lists below are the declared fields in declared order; the
typed current-state tables keep this order.  Fields are text except the integer
fields named in ``INT_FIELDS``.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Declared fields of each change log, in declared order.
LOG_FIELDS: dict[str, list[str]] = {
    "acct_period_log": [
        "acctyear", "acctmnth", "frdate", "todate", "usrprf", "jobnm", "datime", "id", "op_type",
    ],
    "contract_header_log": [
        "chdrnum", "servunit", "cnttype", "tranno", "validflag", "currfrom", "currto", "statcode",
        "statdate", "stattran", "occdate", "ccdate", "reptype", "repnum", "cownnum", "jownnum",
        "payrnum", "despnum", "asgnnum", "cntbranch", "agntnum", "billfreq", "billchnl", "collchnl",
        "btdate", "ptdate", "sinstfrom", "sinstto", "sinstamt01", "sinstamt06", "instfrom", "instto",
        "insttot01", "insttot06", "instpast01", "instpast06", "outstamt", "bankkey", "bankacckey",
        "billsupr", "billspfrom", "billspto", "isam01", "isam06", "pstcde", "pstrsn", "psttrn",
        "pstdat", "bankcode", "datime", "id", "chdrcoy", "op_type",
    ],
    "proposal_cover_log": [
        "chdrcoy", "chdrnum", "life", "coverage", "rider", "termid", "transaction_date",
        "transaction_time", "user_id", "crtable", "risk_cess_date", "prem_cess_date",
        "risk_cess_age", "prem_cess_age", "risk_cess_term", "prem_cess_term", "sumins", "liencd",
        "mortcls", "jlife", "reserve_units_ind", "reserve_units_date", "polinc", "numapp",
        "effdate", "sex01", "sex02", "anb_at_ccd01", "anb_at_ccd02", "billfreq", "billchnl",
        "seqnbr", "singp", "instprem", "plan_suffix", "payrseqno", "cntcurr", "ben_cess_age",
        "ben_cess_term", "ben_cess_date", "bappmeth", "zbinstprem", "zlinstprem", "zdivopt",
        "paycoy", "payclt", "paymth", "bankkey", "bankacckey", "paycurr", "facthous",
        "user_profile", "job_name", "datime", "id", "op_type",
    ],
    "contract_date_log": [
        "chdrcoy", "chdrnum", "validflag", "hpropdte", "hprrcvdt", "hissdte", "huwdcdte",
        "hoissdte", "zoissbrn", "zdoctor", "znfopt", "prospnum", "usrprf", "jobnm", "datime",
        "id", "op_type",
    ],
    "agent_split_log": [
        "chdrcoy", "chdrnum", "agntnum", "splitc", "splitb", "validflag", "tranno", "currfrom",
        "currto", "user_id", "termid", "trtm", "trdt", "usrprf", "jobnm", "datime", "zsplfyp",
        "id", "op_type",
    ],
    "agent_credit_log": ["chdrnum", "agentnum", "initsc", "datime", "id", "op_type"],
    "agent_production_log": (
        ["agntnum", "acctyr", "mnth", "cnttype", "effdate"]
        + [f"mlperpp{i:02d}" for i in range(1, 11)]
        + [f"mlperpc{i:02d}" for i in range(1, 11)]
        + [f"mldirpp{i:02d}" for i in range(1, 11)]
        + [f"mldirpc{i:02d}" for i in range(1, 11)]
        + [f"mlgrppp{i:02d}" for i in range(1, 11)]
        + [f"mlgrppc{i:02d}" for i in range(1, 11)]
        + [
            "cntcount", "sumins", "zapi", "zcficnt", "zprpcnt", "zntucnt", "zaficnt", "aracde",
            "zsalesbr", "tsalesunt", "gacode", "ztrnall", "salezone", "chdrnum", "usrprf", "jobnm",
            "datime", "id", "op_type",
        ]
    ),
    "issued_cover_log": [
        "chdrcoy", "chdrnum", "life", "jlife", "coverage", "rider", "plnsfx", "validflag", "tranno",
        "currfrom", "currto", "statcode", "pstatcode", "statreasn", "crrcd", "anbccd", "sex",
        "reptcd01", "reptcd02", "reptcd03", "reptcd04", "reptcd05", "reptcd06", "crinst01",
        "crinst02", "crinst03", "crinst04", "crinst05", "prmcur", "termid", "trdt", "trtm",
        "user_id", "stfund", "stsect", "stssect", "crtable", "rcesdte", "pcesdte", "bcesdte",
        "nxtdte", "rcesage", "pcesage", "bcesage", "rcestrm", "pcestrm", "bcestrm", "sumins",
        "sicurr", "varsi", "mortcls", "liencd", "ratcls", "indxin", "bnusin", "dpcd", "dpamt",
        "dpind", "tmben", "emv01", "emv02", "emvdte01", "emvdte02", "emvint01", "emvint02",
        "campaign", "stsmin", "rtrnyrs", "rsunin", "rundte", "chgopt", "fundsp", "pcamth",
        "pcaday", "pctmth", "pctday", "rcamth", "rcaday", "rctmth", "rctday", "jllsid", "instprem",
        "singp", "rrtdat", "rrtfrm", "bbldat", "cbanpr", "cbcvin", "cbrvpr", "cbunst", "cpidte",
        "icandt", "exaldt", "iincdt", "crdebt", "payrseqno", "bappmeth", "zbinstprem",
        "zlinstprem", "usrprf", "jobnm", "datime", "id", "op_type",
    ],
}

# Integer fields per log; every other declared field is text.  In the issued
# cover log the premium fields are declared as text.
INT_FIELDS: dict[str, frozenset[str]] = {
    "proposal_cover_log": frozenset({"singp", "instprem"}),
    "agent_split_log": frozenset({"splitb"}),
}

LOGS: tuple[str, ...] = tuple(LOG_FIELDS)

# The logs each report reads.
PREMIUM_LOGS = (
    "contract_header_log", "proposal_cover_log", "agent_split_log", "contract_date_log",
    "acct_period_log",
)
CLUB_LOGS = (
    "contract_date_log", "agent_production_log", "agent_credit_log", "issued_cover_log",
    "acct_period_log",
)

# Metadata columns of a topic message as a consumer reads it.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("koffset", T.LongType()),
    T.StructField("kpartition", T.IntegerType()),
    T.StructField("ktime", T.TimestampNTZType()),
    T.StructField("value", T.StringType()),
])

KEYED_MESSAGE_SCHEMA = T.StructType([
    T.StructField("koffset", T.LongType()),
    T.StructField("kpartition", T.IntegerType()),
    T.StructField("ktime", T.TimestampNTZType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])

TEXT_LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("channel", T.StringType()),
    T.StructField("line", T.StringType()),
])


def field_type(log: str, field: str) -> T.DataType:
    """Spark type of a declared field."""
    return T.IntegerType() if field in INT_FIELDS.get(log, ()) else T.StringType()


def typed_schema(log: str) -> T.StructType:
    """The declared layout of a log as a Spark schema."""
    return T.StructType([T.StructField(f, field_type(log, f)) for f in LOG_FIELDS[log]])
