import re

import pytest

from changeflow.llm import pii

#: Invented contact data.
TEXT = (
    "Mail a.b@mail.example.com, or x@y. Host 10.20.30.40 and 1.2.3.999; card 4111 1111 1111 1111 or 4111111111111112. "
    "Call +1 (988) 555-2485 today. Later call (988) 555-2485 again, or 988 555 2485. Version 3, 2024-01-02.")


def plain(text):
    """The usual forms, straight from their definitions."""
    rules = [
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
    found = []
    for kind, rule in enumerate(rules):
        for m in re.finditer(rule, text):
            digits = re.sub("[^0-9]", "", m.group())
            if (kind == 0 or kind == 1 and all(int(p) < 256 for p in m.group().split("."))
                    or kind == 2 and 16 <= len(digits) <= 19 and pii._luhn(digits) or kind == 3 and 8 <= len(digits) <= 15):
                found.append((kind, *m.span()))
    return found


@pytest.fixture(scope="module")
def field():
    texts = [TEXT.split(" Later")[0], "Order 123456789 and 20240102030405, mail k@l.example", "ip 1.1.1.1 2.2.2.2"]
    return pii.SkipChainField.fit([pii.graph(t, pii.usual_spans(t)) for t in texts])


def test_usual_forms_match_their_definitions(odd_docs):
    texts = [TEXT, "a@b@c.d.e x@y.z@w.v", "1.2.3.4.5.6.7.8 1.2.3x 00.0.0.0255", "+1+2345678901 +49 (0) 30-", "1 2 3 4--5", "a+b@c.de, é@f.gh"]
    for text in texts + [r.text for r in odd_docs.collect() if r.text]:
        assert [tuple(s) for s in pii.usual_spans(text)] == plain(text)


def test_repeated_mentions_take_the_label(field):
    usual, every = field.spans(TEXT)
    added = {TEXT[s.start : s.end] for s in set(every) - set(usual)}
    assert set(usual) <= set(every)
    assert added == {"(988) 555-2485", "988 555 2485"}


def test_unrelated_numbers_stay(field):
    text = "Order 988 555 2485 arrived in version 3 on 2024-01-02 10."
    assert field.spans(text) == ([], [])


def test_redaction_and_odd_rows(spark, odd_docs):
    field = pii.fit(odd_docs)
    kept = odd_docs.select("text", pii.redact_column(odd_docs.text, field).alias("masked")).collect()
    assert all(r.masked == r.text for r in kept)
    docs = spark.createDataFrame([(1, TEXT)], "doc_id long, text string")
    masked = docs.select(pii.redact_column(docs.text, field)).first()[0]
    assert "[EMAIL]" in masked and "[IP]" in masked and "[CARD]" in masked and "[PHONE]" in masked and "555-2485 today" not in masked
    assert pii.fit(odd_docs.limit(0)).spans(TEXT)[0]


def test_learning_looks_at_each_text_once(spark, monkeypatch):
    docs = spark.createDataFrame([(1, TEXT), (2, "version 3")], "doc_id long, text string")
    plans = []
    collect = type(docs).collect
    monkeypatch.setattr(type(docs), "collect", lambda rows: plans.append(rows._jdf.queryExecution().executedPlan().toString()) or collect(rows))
    pii.fit(docs)
    assert [plan.count("ArrowEvalPython") for plan in plans] == [1]
