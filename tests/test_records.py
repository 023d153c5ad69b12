import json

from pyspark.sql import functions as F

from changeflow.functions.records import parse_record
from changeflow.plans import words
from tests.builders import write_topic

# Invented customer messages, one per parsing rule.
CUSTOMER_CASES = [
    ('{"id":12,"name":"hi"}', 12, "hi", None),
    ('{"id":0,"name":"Failsafe","x":1}', 0, "Failsafe", None),
    ('{"id":3.0,"name":"Cy"}', 3, "Cy", None),
    ('{"id":5,"name":null}', 5, "null", None),
    ('{"id":6,"name":42}', 6, "42", None),
    ('{"id":8,"name":"a\\"b"}', 8, 'a"b', None),
    (' { "id" : 9 , "name" : " pad " } ', 9, " pad ", None),
    ('{"id":"2","name":"Bo"}', 0, None, "bad_id"),
    ('{"id":3.5,"name":"Bo"}', 0, None, "bad_id"),
    ('{"id":2147483648,"name":"Bo"}', 0, None, "bad_id"),
    ('{"id":null,"name":"Bo"}', 0, None, "bad_id"),
    ('{"id":4}', 0, None, "missing_name"),
    ('{"name":"Di"}', 0, None, "missing_id"),
    ("[1]", 0, None, "missing_id"),
    ("oops", 0, None, "malformed_json"),
    ("", 0, None, "malformed_json"),
    (None, 0, None, "malformed_json"),
    ('{"id":1,"name":"x","name":"y"}', 0, None, "malformed_json"),
    ('{"id":1,"name":"x"} trailing', 0, None, "malformed_json"),
]


def _customers(spark, tmp_path):
    return write_topic(spark, str(tmp_path), "customer_messages", [c[0] for c in CUSTOMER_CASES])


def test_word_tally_rules(spark):
    # made-up word/count messages, one rule each
    vals = ['{"word":"a","count":10.0}', '{"word":"b","count":"10"}', '{"word":"c","count":2.5}',
            '{"word":"d","count":null}', '{"count":1}', '{"word":"e"}', '{bad', '{"word":7,"count":1}',
            '{"word":"a","count":5}']
    df = spark.createDataFrame([(0, i, v) for i, v in enumerate(vals)], "kpartition int, koffset long, value string")
    got = {r.koffset: (r.word, r["count"], r.error) for r in words.parse_tallies(df).collect()}
    assert got == {0: ("a", 10, None), 1: (None, 0, "bad_count"), 2: (None, 0, "bad_count"),
                   3: (None, 0, "bad_count"), 4: (None, 0, "missing_word"), 5: (None, 0, "missing_count"),
                   6: (None, 0, "malformed_json"), 7: ("7", 1, None), 8: ("a", 5, None)}
    totals = {r.word: r.total for r in words.tally_totals(words.parse_tallies(df)).collect()}
    assert totals == {"a": 15, "7": 1}
