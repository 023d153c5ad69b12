"""Messages that are almost JSON, streamed folders and very large amounts.  All texts are made up."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from changeflow.functions.json_text import exact_object, is_json_object, parse_object, single_json_value
from changeflow.functions.timestamps import day_first_to_iso
from changeflow.plans import club, logs
from changeflow.plans.logs import all_current_rows
from changeflow.sources.messages import read_table
from changeflow.streaming import changelogs, customers

TEXTS = {
    '{"id":"1"}': True, ' \n\t{"id":"1"}\r\n': True, '{"id":"1","x":{"y":[1,{"z":"}"}]}}': True, '{"id":"}{"}': True,
    '{"id":"1"}{"id":"2"}': False, '{"id":"1"} }': False, '{"id":"1"}]': False, '{"id":"1"}],[{"id":"2"}': False,
    '[{"id":"1"}]': False, '{"id":"1"': False, "": False, "7": False, '{"id":"1"} x': False,
}


def test_only_one_json_object_is_accepted(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "value string")
    parsed = df.withColumn("p", parse_object(F.col("value"), ["id"]))
    assert {r.value: r.ok for r in parsed.select("value", is_json_object(F.col("value"), F.col("p")).alias("ok")).collect()} == TEXTS


def test_single_json_value(spark):
    texts = {"7": "7", " [1,2]\n": "[1,2]", '"a]"': '"a]"', "1,2": None, "1],[2": None, '{"a":1}{"a":2}': None, "": None, "null": "null", "\t{}": "{}"}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.v for r in df.select("t", F.to_json(single_json_value(F.col("t"))).alias("v")).collect()} == texts


def test_numbers_inside_strings_stay(spark):
    text = '{"initsc":1.50,"agentnum":": 7.5,z","x":[2.50],"y":"a\\": 3.0,"}'
    fields = ["initsc", "agentnum", "y"]
    df = spark.createDataFrame([(text,)], "value string").withColumn("p", parse_object(F.col("value"), fields))
    row = df.select(exact_object(F.col("value"), F.col("p"), fields, fields).alias("o")).first().o
    assert tuple(row) == ("1.50", ": 7.5,z", 'a": 3.0,')


def test_timestamp_with_trailing_newline_is_rejected(spark):
    good = "05-07-19 09:30:00.000000000 AM"
    df = spark.createDataFrame([(good,), (good + "\n",)], "t string")
    assert [r[0] for r in df.select(day_first_to_iso(F.col("t"))).collect()] == ["2019-07-05T09:30", None]


def test_very_large_credit_per_case_qualifies(spark):
    cases = spark.createDataFrame([("A", "C", Decimal("0.5"))], "agntnum string, chdrnum string, cntcount decimal(38,6)")
    credit = spark.createDataFrame([("A", "C", Decimal(9_000_000_000_000))], "agntnum string, chdrnum string, initsc decimal(38,6)")
    row = club.credit_per_case(cases, credit, []).first()
    assert row.meets and row.ip is None


@pytest.fixture(scope="module")
def folders(spark, sf001, tmp_path_factory):
    """The topics as folders of several part files."""
    root = str(tmp_path_factory.mktemp("topics"))
    from changeflow.schemas import LOGS
    for name in [*LOGS, "customer_messages"]:
        read_table(spark, sf001, name).repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


def test_streams_read_topics_stored_as_folders(spark, sf001, folders):
    current = changelogs.current_state_stream(spark, folders)
    assert current.count() == all_current_rows(spark, sf001).count() > 0
    assert customers.mirror_topic(spark, folders).count() == read_table(spark, sf001, "customer_messages").count()
    labels = {r.label for r in customers.inspect_customers(spark, folders).select("label").distinct().collect()}
    assert "stream2" in labels


def conditions(rows):
    plan = rows._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "Filter" in line]


def test_history_does_not_parse_again_to_filter(spark, sf001):
    found = conditions(logs.all_row_version_history(spark, sf001))
    assert found and not any("from_json" in line for line in found)


def test_late_arrivals_do_not_parse_again_to_filter(spark, sf001):
    found = conditions(logs.all_late_version_arrivals(spark, sf001))
    assert found and not any("from_json" in line for line in found)


def test_quoted_amounts_do_not_cause_a_second_reading(spark):
    # Made-up message: quoting all bare numbers would change the nested text.
    text = '{"x":{"a":1},"y":"0.00"}'
    rows = spark.createDataFrame([(text,)], "value string").select("value", parse_object(F.col("value"), ["x", "y"]).alias("j"))
    read = rows.select(exact_object(F.col("value"), F.col("j"), ["x", "y"], ["x", "y"]).alias("r")).first().r
    assert (read.x, read.y) == ('{"a":1}', "0.00")
