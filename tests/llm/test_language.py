from itertools import combinations

import numpy as np
import pytest

from changeflow.llm import language

PIECES = ["a", "b", "ab", "ba", " a", " ab", "bab"]


def brute(word, chances):
    """Sum over all segmentations, unknown single letters included."""
    text, total = " " + word, 0.0
    for cuts in range(len(text)):
        for at in combinations(range(1, len(text)), cuts):
            edges = [0, *at, len(text)]
            parts = [text[a:b] for a, b in zip(edges, edges[1:])]
            if all(p in PIECES or len(p) == 1 for p in parts):
                total += np.prod([chances[PIECES.index(p) + 1 if p in PIECES else 0] for p in parts])
    return total


def test_forward_sums_all_segmentations():
    chances = np.random.default_rng(1).dirichlet(np.ones(len(PIECES) + 1))
    model = language.LanguageModel(PIECES, {"x": chances})
    said = ["a", "ab", "babab", "abc", "c", "bbbaab"]
    model.predict(said)
    for word in said:
        assert np.isclose(np.exp(model.values[model.known[word], 0]), brute(word, chances))


def test_pieces_of_any_length_are_found():
    pieces = language.Pieces(["a", "internationally"])
    found = pieces.find(language._codes([" internationally"]))
    assert found[14][0, 1] == 2


def test_learning_raises_the_likelihood():
    pieces = language.Pieces(PIECES)
    learned = language.learn_pieces(["ab ab ab bab a"], pieces)
    assert np.isclose(learned.sum(), 1)
    assert brute("ab", learned) > brute("ab", np.full(len(PIECES) + 1, 1 / (len(PIECES) + 1)))


def test_odd_rows(spark, odd_docs):
    model = language.fit(odd_docs, PIECES)
    found = odd_docs.select("doc_id", language.language_column(odd_docs.text, model).alias("f")).collect()
    assert {r.f.lang for r in found if r.doc_id in (2, 3, 4, 9)} == {"und"}
    assert all(0 <= r.f.score <= 1 for r in found)
    nothing = language.fit(odd_docs.limit(0), PIECES)
    assert nothing.predict(["a"]) == [("und", 0.0)]


@pytest.mark.parametrize("least", [0.95])
def test_held_out_accuracy(spark, sf01, least):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang")
    found = language.document_languages(spark, sf01).join(docs, "doc_id").where("held_out AND lang IS NOT NULL")
    assert found.where("lang = lang_pred").count() >= least * found.count()


def test_number_signs_are_no_letters():
    assert language.words("x² ½ ① 一 Éa_b 7") == ["x", "一", "éa", "b"]
