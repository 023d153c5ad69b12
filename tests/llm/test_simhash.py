import random
from itertools import combinations

import pytest
import xxhash

from changeflow.llm import simhash
from changeflow.llm.components import components


def brute_components(pairs):
    least = {x: x for pair in pairs for x in pair}
    for _ in least:
        for a, b in pairs:
            least[a] = least[b] = min(least[a], least[b])
    return least


def test_components_match_brute_force(spark):
    random.seed(3)
    pairs = [(k, k + 1) for k in range(40)] + [(random.randrange(100, 400), random.randrange(100, 400)) for _ in range(150)] + [(500, 500)]
    found = components(spark.createDataFrame(pairs, "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == brute_components([p for p in pairs if p[0] != p[1]])


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "One two  THREE four\tfive two three"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k : k + 3]), 42) for k in range(len(words) - 2)]
    wanted = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text) % (1 << 64) == wanted
    assert simhash.fingerprint("One two") % (1 << 64) == xxhash.xxh64_intdigest("one two", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


@pytest.mark.parametrize("distance, crowded", [(1, 200), (2, 200), (2, 3), (3, 200), (3, 3)])
def test_links_connect_what_brute_force_connects(spark, distance, crowded):
    random.seed(distance)
    prints = set()
    for _ in range(25):
        base = random.getrandbits(64)
        for _ in range(8):
            flipped = base
            for bit in random.sample(range(64), random.randrange(5)):
                flipped ^= 1 << bit
            prints.add(flipped - (1 << 64) if flipped >> 63 else flipped)
    near = [(a, b) for a, b in combinations(prints, 2) if bin((a ^ b) % (1 << 64)).count("1") <= distance]
    table = spark.createDataFrame([(p,) for p in prints], "fp long")
    found = {tuple(r) for r in simhash.links(table, distance, crowded).collect()}
    assert all(bin((a ^ b) % (1 << 64)).count("1") <= distance for a, b in found)
    assert brute_components(found) == brute_components(near)


def test_odd_rows(odd_docs):
    found = simhash.near_duplicates(odd_docs).collect()
    assert len(found) == odd_docs.count()
    assert {r.component_id for r in found if r.doc_id in (2, 3, 4)} == {2}
    assert [r.component_id for r in found if r.doc_id == 1] == [1, 1]
    assert simhash.near_duplicates(odd_docs.limit(0)).count() == 0
