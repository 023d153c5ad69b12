import random

import corpus_pipeline


def test_stages_filter_mask_and_encode(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, kept = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001).checkpoint()
        assert docs.columns == columns
        assert 0 < docs.count() <= kept
        kept = docs.count()
    done = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    assert done.count() == kept and "token_ids" in done.columns


def _texts(count):
    """Made-up texts without a common passage."""
    rng = random.Random(11)
    return [" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(40)) for _ in range(count)]


def test_each_row_is_judged_by_itself(spark, tmp_path):
    a, b, c, d = _texts(4)
    spark.createDataFrame([("q1", " ".join(b.split()[5:20]))], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, a), (1, a), (2, a), (None, a), (3, b), (None, b), (4, c), (4, b), (5, None), (6, ""), (None, d)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, toxicity string")

    def left(stage):
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns and {r.toxicity for r in out.collect()} == {"x"}
        return sorted(((r.doc_id, r.text) for r in out.collect()), key=str)

    assert left(corpus_pipeline.drop_near_duplicates) == sorted([(1, a), (3, b), (4, c), (5, None), (None, d)], key=str)
    assert left(corpus_pipeline.drop_contaminated) == sorted(
        [(1, a), (1, a), (2, a), (None, a), (4, c), (5, None), (6, ""), (None, d)], key=str)


def test_toxic_rows_go_and_others_stay(spark, tmp_path):
    clean = _texts(200)
    rows = [(k, f"{t} grumblefoot snarkhead" if k % 4 == 0 else t, "x") for k, t in enumerate(clean)]  # invented insults
    rows += [(None, "snarkhead grumblefoot " + clean[1], "x"), (None, clean[2], "x"), (900, None, "x")]
    spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(200)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxicity string")
    kept = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted(map(str, kept.collect())) == sorted(map(str, docs.where("text is null or text not like '%snarkhead%'").collect()))
