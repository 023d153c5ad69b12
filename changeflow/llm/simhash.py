"""Near-duplicate documents by SimHash fingerprints.

A fingerprint holds 64 bits, each the majority over the hashes of the text's word
shingles.  Texts whose fingerprints differ in few bits are linked, and linked texts
form groups.

Candidates come from a ring of ``max_distance + 1`` segments.  When two fingerprints
differ in at most ``d`` bits, the pigeonring principle gives a segment to start from
such that, going round, the first ``k`` segments together differ in at most
``k * d / segments`` bits, for every ``k``.  The first two steps of that chain are
the join key (first segment equal, at most the second step's budget in the next),
longer chains are tested on the pairs, and the full distance is checked last.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.common import documents, drop_model, short_batches
from changeflow.llm.components import components

BITS = 64
#: Most fingerprints under one join key whose pairs are compared one by one; those in
#: larger buckets are linked through shared neighbours, which finds the same links.
CROWDED = 200

_hash = partial(xxhash.xxh64_intdigest, seed=42)


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of a text; 0 without words, the whole sequence when it is short."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[k:] for k in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter(map(_hash, runs), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 65536):  # bounded memory for very long texts
        bits = np.unpackbits(hashes[start : start + 65536].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big", signed=True)


def fingerprint_column(text: Column, shingle: int = 3) -> Column:
    """:func:`fingerprint` as a column, a signed 64-bit number."""

    @F.arrow_udf("long")
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        drop_model()
        for texts in batches:
            yield pa.array([fingerprint(x.as_py(), shingle) for x in texts], pa.int64())

    return fingerprints(text)


def _segments(count: int) -> list[tuple[int, int]]:
    """(lowest bit, width) of each segment of the ring."""
    edges = [BITS * k // count for k in range(count + 1)]
    return [(low, high - low) for low, high in zip(edges, edges[1:])]


def _signed(value: int) -> int:
    value %= 1 << BITS
    return value - (1 << BITS) if value >= 1 << (BITS - 1) else value


def _mask(segment: tuple[int, int]) -> int:
    return ((1 << segment[1]) - 1) << segment[0]


def _differing(a: str, b: str, mask: int = -1) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)).bitwiseAND(F.lit(_signed(mask)).cast("long")))


def _long_array(values: list[int]) -> Column:
    return F.array(*[F.lit(_signed(v)).cast("long") for v in values])


def _probes(start: int, key: Column, flips: list[int]) -> Column:
    return F.transform(
        _long_array([0, *flips]), lambda x: F.struct(F.lit(start).alias("start"), key.bitwiseXOR(x).alias("key")))


def links(prints: DataFrame, max_distance: int = 2, crowded: int = CROWDED) -> DataFrame:
    """Pairs ``a, b`` that connect all distinct fingerprints ``fp`` within the distance.

    Every pair within ``max_distance`` bits is connected, directly or through others
    that are within the distance of one another.
    """
    if max_distance == 0:
        return prints.select(F.col("fp").alias("a"), F.col("fp").alias("b")).limit(0)
    count = max_distance + 1
    ring = _segments(count)
    budget = [k * max_distance // count for k in range(count + 1)]
    keys, probes = [], []
    for start in range(count):
        first, second = ring[start], ring[(start + 1) % count]
        both = _mask(first) | _mask(second)
        bits = [1 << (second[0] + k) for k in range(second[1])]
        flips = [sum(c) for size in range(1, budget[2] + 1) for c in combinations(bits, size)]
        key = F.col("fp").bitwiseAND(F.lit(_signed(both)).cast("long"))
        keys.append(F.struct(F.lit(start).alias("start"), key.alias("key")))
        probes.append(_probes(start, key, flips))
    stored = prints.select("fp", F.inline(F.array(*keys)))
    probing = prints.select("fp", F.inline(F.flatten(F.array(*probes))))
    full = stored.groupBy("start", "key").count().where(F.col("count") > crowded).select("start", "key").checkpoint()
    if full.isEmpty():
        rest = None
    else:
        inside = probing.join(full, ["start", "key"], "left_semi").select("fp").distinct()
        rest = _through_neighbours(inside, max_distance)
        stored = stored.join(full, ["start", "key"], "left_anti")
    pairs = stored.withColumnRenamed("fp", "a").join(probing.withColumnRenamed("fp", "b"), ["start", "key"]).where("a != b")
    chain = F.lit(True)
    for start in range(count):
        mask = 0
        for k in range(1, count + 1):
            mask |= _mask(ring[(start + k - 1) % count])
            chain = chain & ((F.col("start") != start) | (_differing("a", "b", mask) <= budget[k]))
    found = pairs.where(chain).where(_differing("a", "b") <= max_distance).select("a", "b").distinct()
    return found if rest is None else found.union(rest)


def _through_neighbours(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links between fingerprints that reach a common point, without listing pairs.

    Two fingerprints are within an even distance exactly when some point is within
    half of it from both; for an odd distance the two points may be one bit apart.
    """
    bits = [1 << k for k in range(BITS)]
    near = [0] + [sum(c) for size in range(1, max_distance // 2 + 1) for c in combinations(bits, size)]
    reached = prints.select("fp", F.explode(_long_array(near)).alias("flip")).select(
        "fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("point"))
    hubs = reached.groupBy("point").agg(F.min("fp").alias("b"))
    linked = reached.join(hubs, "point").select(F.col("fp").alias("a"), "b")
    if max_distance % 2:
        beside = hubs.select(F.col("b").alias("a"), "point", F.explode(_long_array(bits)).alias("flip")).select(
            "a", F.col("point").bitwiseXOR(F.col("flip")).alias("point"))
        linked = linked.union(beside.join(hubs, "point").select("a", "b"))
    return linked.where("a != b").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """Fingerprint and group of every document.

    Returns ``doc_id``, ``fp`` (signed 64-bit number) and ``component_id``, the
    smallest ``doc_id`` among the documents reachable over links of at most
    ``max_distance`` differing bits.  Null and wordless texts have fingerprint 0 and
    link like any other; repeated rows each get a row; null ids belong to a group but
    never name it unless it has no other id; an empty table gives an empty result.
    Other columns are ignored.  Equal fingerprints are merged before candidates are
    sought, so a large group of copies costs one row.
    """
    with short_batches(docs.sparkSession):
        marked = docs.select("doc_id", fingerprint_column(F.col("text"), shingle).alias("fp")).checkpoint()
    groups = marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")).checkpoint()
    reach = components(links(groups.select("fp"), max_distance)).withColumnRenamed("node", "fp")
    reach = groups.join(reach, "fp").select("fp", "component", "first_id")
    named = reach.groupBy("component").agg(F.min("first_id").alias("component_id"))
    linked = reach.join(named, "component").select("fp", "component_id")
    whole = groups.join(linked, "fp", "left").select("fp", F.coalesce("component_id", "first_id").alias("component_id"))
    return marked.join(whole, "fp").select("doc_id", "fp", "component_id")


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = near_duplicates(documents(spark, base_dir))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
