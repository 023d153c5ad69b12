import re

from changeflow.llm import quality


def counts(text):
    text = text or ""
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
    twice = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(twice)


def test_measures_match_brute_force(spark, odd_docs):
    more = ["a b c d e a b c d e", "a b c d e f a b c d e", "x x x x x x x", "one\none\n two\n\n \none", "a b c d e f g h i j " * 2 + "z"]
    docs = odd_docs.where("doc_id != 5").select("doc_id", "text").union(spark.createDataFrame([(100 + k, t) for k, t in enumerate(more)], "doc_id long, text string"))
    found = {r.doc_id: tuple(r[1:6]) for r in quality.text_measures(docs).collect()}
    assert found == {r.doc_id: counts(r.text) for r in docs.collect()}


def test_rules_separate_poor_texts(spark):
    good, poor = "A calm sentence of ordinary words that goes on a little longer, number {}.", "BUY!! CHEAP!! THINGS!! NOW!! {} TODAY!! ONLY!! HERE!! WITH!! US!! FAST!!"
    rows = [(k, (poor if k % 4 == 0 else good).format(k), int(k % 4 != 0)) for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    judged = quality.judge_documents(docs.drop("quality"), docs.select("doc_id", "quality"))
    assert judged.join(docs, "doc_id").where("kept != (quality = 1)").count() == 0


def test_odd_rows_and_missing_labels(spark, odd_docs):
    marks = spark.createDataFrame([(1, 1), (1, 0), (2, None)], "doc_id long, quality int")
    found = {r.doc_id: r.kept for r in quality.judge_documents(odd_docs, marks).collect()}
    assert found[2] is found[3] is found[5] is False
    assert quality.judge_documents(odd_docs.limit(0), marks.limit(0)).count() == 0
