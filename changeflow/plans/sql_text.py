"""Building blocks for reference SQL over the raw message tables (DuckDB dialect).

Reference SQL states a result in the plainest form (self-joins, full join
products) so that tests can compare the Spark jobs with an independent answer.
"""

from __future__ import annotations

OBJECT_FILTER = "value IS NOT NULL AND json_valid(value) AND try(json_type(value)) = 'OBJECT'"


def text_field(name: str) -> str:
    return f"try(json_extract_string(value, '$.{name}'))"


def int_field(name: str) -> str:
    t = text_field(name)
    return f"CASE WHEN regexp_full_match({t}, '-?[0-9]+') THEN try_cast({t} AS INTEGER) END"


def decimal_text(expr: str) -> str:
    """Amount text as DECIMAL(18,2); unreadable text is null."""
    return (f"CASE WHEN regexp_full_match({expr}, '\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)\\s*') "
            f"THEN try_cast(trim({expr}) AS DECIMAL(18,2)) END")


def current_cte(log: str, fields: list[str], ints: tuple[str, ...] = (), alias: str | None = None) -> str:
    """A CTE ``alias`` with the current rows of ``log``: latest version per id by a
    self-join on the maximum version, deletes dropped."""
    alias = alias or f"{log}_cur"
    cols = []
    for f in dict.fromkeys([*fields, "id", "datime", "op_type"]):
        cols.append(f"{int_field(f) if f in ints else text_field(f)} AS {f}")
    return f"""{alias}_obj AS (
  SELECT {', '.join(cols)} FROM {log} WHERE {OBJECT_FILTER}
), {alias} AS (
  SELECT o.* FROM {alias}_obj o
  JOIN (SELECT id, max(datime) AS datime FROM {alias}_obj
        WHERE id IS NOT NULL AND datime IS NOT NULL GROUP BY id) l
    ON o.id = l.id AND o.datime = l.datime
  WHERE o.op_type <> 'D'
)"""


PREMIUM_CTES = ",\n".join([
    current_cte("acct_period_log", ["acctyear", "acctmnth", "frdate", "todate"], alias="p"),
    current_cte("contract_header_log", ["chdrnum", "chdrcoy", "statcode", "validflag"], alias="h"),
    current_cte("proposal_cover_log", ["chdrnum", "chdrcoy", "instprem", "singp"],
                ints=("instprem", "singp"), alias="v"),
    current_cte("agent_split_log", ["chdrnum", "agntnum", "splitb"], ints=("splitb",), alias="s"),
    current_cte("contract_date_log", ["chdrnum", "hpropdte"], alias="d"),
])

CLUB_CTES = ",\n".join([
    current_cte("acct_period_log", ["acctyear", "acctmnth", "frdate", "todate"], alias="p"),
    current_cte("contract_date_log", ["chdrnum", "chdrcoy", "validflag", "hoissdte"], alias="d"),
    current_cte("agent_production_log", ["chdrnum", "agntnum", "cntcount"], alias="m"),
    current_cte("agent_credit_log", ["chdrnum", "agentnum", "initsc"], alias="z"),
    current_cte("issued_cover_log",
                ["chdrnum", "chdrcoy", "validflag", "statcode", "life", "coverage", "rider"], alias="r"),
])
