from collections import Counter

from pyspark.sql import functions as F

from changeflow.llm import sharding


def test_places_are_a_permutation_and_match_the_column(spark):
    for rows in (1, 2, 3, 7, 100, 1013):
        for seed in (0, 5):
            places = [sharding.place_of(k, rows, seed) for k in range(rows)]
            assert sorted(places) == list(range(rows))
        found = spark.range(rows).select("id", sharding.place_column(F.col("id"), rows, 5).alias("p")).collect()
        assert {r.id: r.p for r in found} == dict(enumerate(places))
    assert sum(a == b for a, b in enumerate(places)) < 20


def test_shards_are_even_gapless_and_independent_of_partitions(spark, odd_docs):
    docs = odd_docs.unionByName(spark.range(500).select(
        (F.col("id") + 100).alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"), *[F.lit(None).alias(c) for c in odd_docs.columns[2:]]))
    found = sharding.shard_documents(docs, 8).collect()
    assert len(found) == 511
    sizes = Counter(r.shard for r in found)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    for shard, size in sizes.items():
        assert sorted(r.slot for r in found if r.shard == shard) == list(range(size))
    assert all(sharding.place_of(r.row_number, 511) == r.slot * 8 + r.shard for r in found)
    again = sharding.shard_documents(docs.repartition(7), 8).collect()
    assert Counter(map(tuple, found)) == Counter(map(tuple, again))
    assert {(r.size, r.text_crc32) for r in found if r.doc_id in (2, 3)} == {(1, 0)}


def test_empty_table(odd_docs):
    assert sharding.shard_documents(odd_docs.limit(0)).count() == 0
