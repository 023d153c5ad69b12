import re

from changeflow.llm import decontaminate


def said(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def brute(docs, items):
    found = {}
    for doc_id, text in docs:
        words, hit, names = said(text), set(), set()
        for item, passage in items:
            w = said(passage)
            for k in range(max(len(w) - 9, 1) if w else 0):
                window = w[k : k + 10]
                for at in range(len(words) - len(window) + 1):
                    if words[at : at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        names.add(str(item))
        found[doc_id] = (len(words), len(hit), sorted(names))
    return found


def test_matches_brute_force(spark, odd_docs):
    passage = "Seven grey geese flew over the old mill and then they Étaient gone for good"
    items = [(10, passage), (9, "the cat"), (11, "zebra"), (12, None), (13, "..."), (14, "word " * 12), (15, "sat on the mat the cat sat"), (16, "the nowhere cat")]
    docs = [(r.doc_id, r.text) for r in odd_docs.dropDuplicates(["doc_id"]).collect() if r.doc_id]
    docs += [
        (20, "Yes: " + passage.upper().replace("É", "É") + ". " + passage), (21, " ".join(passage.split()[:9])),
        (22, " ".join(passage.split()[2:13]) + " the, cat!"), (23, passage.replace("Étaient", "étaient")), (24, "geese zebra zebra")]
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, term string, pos int")
    found = decontaminate.contamination(table, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found} == brute(docs, items)
    assert all(r.n_items == len(r["items"]) for r in found)


def test_repeated_rows_null_ids_and_empty_tables(spark, odd_docs):
    items = spark.createDataFrame([(1, "a text without"), (2, "the cat sat on")], "item_id long, text string")
    found = decontaminate.contamination(odd_docs, items).collect()
    assert sorted((r.doc_id or 0, r.n_hit) for r in found if r.n_hit) == [(0, 3), (1, 8), (1, 8)]
    assert len(found) == odd_docs.count()
    assert decontaminate.contamination(odd_docs.limit(0), items).count() == 0
    assert {r.n_hit for r in decontaminate.contamination(odd_docs, items.limit(0)).collect()} == {0}


def test_proximity(spark):
    docs = spark.createDataFrame([(1, "red fox saw one blue moon"), (2, "red fox saw far too many dim odd blue moon")], "doc_id long, text string")
    phrases = spark.createDataFrame([(["fox", "saw", "blue"],)], "phrase array<string>")
    rare = phrases.selectExpr(
        "phrase", "xxhash64(phrase) AS phrase_id",
        "array(named_struct('place', 0, 'term', 'fox'), named_struct('place', 2, 'term', 'blue')) AS terms")
    index = decontaminate.positional_index(docs, decontaminate.wanted_terms(rare)).checkpoint()
    found = decontaminate.proximity_matches(index, rare, 2).collect()
    assert [(r.start, r.phrase) for r in found] == [(1, ["fox", "saw", "blue"])]
    assert found[0].doc in {r.doc for r in index.where("term = 'blue' AND pos = 4").collect()}
    assert decontaminate.phrase_matches(index, rare).count() == 0
