import pickle
import weakref

from changeflow.llm import common, toxicity


def test_worker_drops_a_model_before_it_loads_the_next(monkeypatch):
    former = weakref.ref(common.load_model(common.pack_model(toxicity.ToxicityModel([(1, "a river", 0)], []))))
    alive = []
    loads = pickle.loads
    monkeypatch.setattr(common.pickle, "loads", lambda raw: alive.append(former()) or loads(raw))
    packed = common.pack_model({"next": 1})
    assert common.load_model(packed) is common.load_model(packed)
    assert alive == [None]


def test_models_of_any_form_take_each_others_place():
    class Letters(list):
        pass

    former = weakref.ref(common.load_model(b"abc", Letters))
    assert former() == [97, 98, 99]
    common.load_model(common.pack_model({"next": 1}))
    assert former() is None
    last = weakref.ref(common.load_model(b"abc", Letters))
    common.drop_model()
    assert last() is None


def test_short_batches_hold_for_the_jobs_inside_only(spark):
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    texts = spark.range(0, 400, 1, 1).selectExpr("repeat('a word ', 1500) text")
    sizes = lambda: {r.n for r in texts.mapInArrow(lambda rows: (common.pa.record_batch({"n": [x.num_rows]}) for x in rows), "n long").collect()}
    before = spark.conf.get(name, None)
    with common.short_batches(spark):
        assert max(sizes()) < 200
    assert sizes() == {400}
    assert spark.conf.get(name, None) == before
