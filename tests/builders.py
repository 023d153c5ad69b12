"""Build small message tables for tests.

The rows are made up for the tests: contract numbers, agents and amounts are
invented and chosen to exercise one rule each.
"""

from __future__ import annotations

import datetime as dt
import json
import os

from changeflow.schemas import MESSAGE_SCHEMA

T0 = dt.datetime(2019, 7, 1, 9, 0, 0)


def message(obj) -> str | None:
    if obj is None or isinstance(obj, str):
        return obj
    return json.dumps(obj, separators=(",", ":"))


def rows(values, start=T0, step=dt.timedelta(minutes=1), partition=0, first_offset=0):
    out = []
    for i, v in enumerate(values):
        if isinstance(v, tuple):
            when, v = v
        else:
            when = start + i * step
        out.append((first_offset + i, partition, when, message(v)))
    return out


def write_topic(spark, folder: str, name: str, values, **kw) -> str:
    data = rows(values, **kw)
    df = spark.createDataFrame(data, MESSAGE_SCHEMA)
    path = os.path.join(folder, f"{name}.parquet")
    df.coalesce(1).write.mode("overwrite").parquet(path)
    return path


def write_logs(spark, folder: str, logs: dict) -> str:
    os.makedirs(folder, exist_ok=True)
    for name, values in logs.items():
        write_topic(spark, folder, name, values)
    return folder
