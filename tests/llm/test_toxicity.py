import random

import numpy as np
import pytest

from changeflow.llm import toxicity


@pytest.mark.parametrize("terms", [40, 400, 4000])
def test_index_finds_the_exact_nearest(terms):
    random.seed(2)
    vectors = []
    for _ in range(700):
        # Low numbers are frequent, so that both common and rare terms occur.
        raw = {int(terms * random.random() ** 4): random.random() for _ in range(random.randrange(1, 8))}
        size = sum(w * w for w in raw.values()) ** 0.5
        vectors.append({t: w / size for t, w in raw.items()})
    index = toxicity.BlockMaxIndex(vectors, terms)
    for query in vectors[::50]:
        wanted = sorted((-sum(w * v.get(t, 0) for t, w in query.items()), k) for k, v in enumerate(vectors))[:9]
        found = index.nearest(query, 9)
        assert np.allclose([-s for s, _ in wanted if s < 0], [s for s, _ in found])


def test_many_queries_at_once_find_what_each_finds_alone():
    random.seed(3)
    vectors = [{int(300 * random.random() ** 3): random.random() for _ in range(9)} for _ in range(900)]
    index = toxicity.BlockMaxIndex(vectors, 300)
    queries = [{}, *vectors[::40]]
    packed = [(np.array(list(q), np.int64), np.array(list(q.values()), np.float32)) for q in queries]
    assert index.nearest_of_each(packed, 7) == [index.nearest(q, 7) for q in queries]
    assert index.nearest({}, 7) == []


def test_learns_from_labels_and_scores_unseen_texts(spark, odd_docs):
    random.seed(4)
    plain, bad = ["the", "house", "garden", "river", "stone", "walks", "green"], ["grumblefoot", "grumblenose", "snarkhead"]  # invented insults
    rows = []
    for k in range(600):
        said = random.choices(plain, k=30)
        if k % 5 == 0:
            said[3:6] = random.choices(bad, k=3)
        rows.append((k, " ".join(said), int(k % 5 == 0)))
    model = toxicity.fit(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    assert model.score("the grumbleface walks, grumblehead!")[0] > 0.5
    assert model.score("the green garden")[0] < 0.1
    assert model.score("")[0] < 0.5
    scored = toxicity.score_documents(odd_docs, model).collect()
    assert len(scored) == odd_docs.count() and all(0 <= r.toxicity.score < 0.5 for r in scored)
    assert toxicity.score_documents(odd_docs.limit(0), model).count() == 0


def test_copy_of_a_toxic_example_is_found_by_any_of_its_words():
    # Invented texts: each toxic one has words of its own, so no single word tells.
    texts = [(k, " ".join(f"{chr(97 + k // 26 % 26)}{chr(97 + k % 26)}{x}" for x in ("lorem", "ipsum", "dolor")), int(k < 40)) for k in range(400)]
    model = toxicity.ToxicityModel(texts, [])
    assert model.score(texts[7][1])[0] > 0.5 > model.score(texts[300][1])[0]
    assert model.score(texts[7][1])[1][0] == 7


def test_short_words_count_whole():
    texts = [(k, f"garden river {'zug' if k % 4 == 0 else 'zu'} stone", int(k % 4 == 0)) for k in range(200)]  # "zug" is an invented insult
    model = toxicity.ToxicityModel(texts, [])
    assert model.score("a river, zug!")[0] > 0.5 > model.score("a river, zu")[0]
    assert toxicity.beginnings("Zug zugs") == {"zug": 1, "zugs": 1}


def test_without_toxic_or_any_labels(spark):
    rows = spark.createDataFrame([(1, "a b", 0), (2, None, 0), (3, "c", None)], "doc_id long, text string, toxic int")
    assert toxicity.fit(rows).score("a b")[0] < 0.5
    assert toxicity.fit(rows.limit(0)).score("a b")[0] <= 0.5


def test_held_out_accuracy(spark, sf01):
    found = toxicity.document_toxicity(spark, sf01).join(spark.read.parquet(f"{sf01}/labels.parquet"), "doc_id").where("held_out")
    right = found.where("predicted = toxic").count()
    assert right >= 0.95 * found.count()
