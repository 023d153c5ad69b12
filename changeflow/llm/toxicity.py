"""Toxicity by the nearest labelled examples.

Texts are compared by the exact cosine of TF-IDF vectors over the beginnings of words, of
four, six and eight letters.  Terms weigh more the more clearly they lean towards toxic
examples, so that a few telling words count in a long text.  A block-max inverted index
finds the nearest examples and skips blocks of examples that cannot be among them.
Neighbours vote with weights that fall with distance, and a logistic curve fitted on
labelled texts outside the index turns votes into probabilities.
"""

from __future__ import annotations

import math
import re
from collections import Counter, deque
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.common import documents, fold, labels, load_model, pack_model, sampled, text_parts, whole_text

#: About this many labelled texts are used; a quarter of them fit the final curve.
EXAMPLES = 6_000
PREFIXES = range(4, 9, 2)
NEIGHBOURS = 12
#: Examples are kept in blocks of this many.
BLOCK = 64
#: Terms in more than this share of the examples have their greatest weight kept by block.
COMMON = 0.08
#: So many texts are compared with the examples at a time.
TOGETHER = 64
#: Known beginnings are remembered for up to this many words.
WORDS = 20_000
#: Bounds are raised by this much, so that rounding never hides a neighbour.
ROUNDING = 1e-5

_WORD = re.compile(r"[^\W\d_]+")


def beginnings(text: str) -> Counter[str]:
    """Beginnings of the words of a text, lower-cased, with how often they occur; short words count whole."""
    found = Counter()
    for word, times in Counter(_WORD.findall(text.lower())).items():
        if len(word) < PREFIXES.start:
            found[word] += times
        for n in PREFIXES:
            if n <= len(word):
                found[word[:n]] += times
    return found


class BlockMaxIndex:
    """Sparse unit vectors in blocks of rows, for their exact cosines with a query.

    Rare terms are kept as postings and added up in full.  A common term is kept by block
    with its greatest weight there, so that only blocks which can still reach the nearest
    rows are looked at.  Rows with the same heaviest common term lie side by side, which
    keeps these bounds close.
    """

    def __init__(self, vectors: Iterable[dict[int, float]], terms: int):
        ids, weights = [np.zeros(0, np.int32)], [np.zeros(0, np.float32)]
        for vector in vectors:
            ids.append(np.fromiter(vector, np.int32, len(vector)))
            weights.append(np.fromiter(vector.values(), np.float32, len(vector)))
        self.size = len(ids) - 1
        lengths = [len(x) for x in ids]
        # There are tens of millions of postings, so each array goes as soon as it has been used.
        term, weight = np.concatenate(ids), np.concatenate(weights)
        del ids, weights
        row = np.repeat(np.arange(-1, self.size, dtype=np.int32), lengths)
        seen = np.bincount(term, minlength=terms)
        common = np.flatnonzero(seen > self.size * COMMON)
        self.column = np.full(terms, -1, np.int32)
        self.column[common] = np.arange(len(common))

        often = self.column[term] >= 0
        blocks = -(-self.size // BLOCK)
        dense = np.zeros((blocks * BLOCK, len(common)), np.float32)
        dense[row[often], self.column[term[often]]] = weight[often]
        self.row = np.argsort(dense.argmax(1) if len(common) else np.zeros(len(dense)), kind="stable")
        self.common = np.ascontiguousarray(dense[self.row].reshape(blocks, BLOCK, len(common)).transpose(0, 2, 1))
        del dense
        self.greatest = np.ascontiguousarray(self.common.max(2).T)  # by term, then block

        place = np.empty(len(self.row), np.int32)
        place[self.row] = np.arange(len(self.row))
        term, weight, row = term[~often], weight[~often], place[row[~often]]
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(term, minlength=terms))])
        order = np.argsort(term, kind="stable")
        self.weights, self.places = weight[order], row[order]

    def nearest(self, query: dict[int, float], count: int) -> list[tuple[float, int]]:
        """The ``count`` most similar rows, as (similarity, row), nearest first; ties by row."""
        terms, said = np.fromiter(query, np.int64, len(query)), np.fromiter(query.values(), np.float32, len(query))
        return self.nearest_of_each([(terms, said)], count)[0]

    def nearest_of_each(self, queries: list[tuple[np.ndarray, np.ndarray]], count: int) -> list[list[tuple[float, int]]]:
        """What :meth:`nearest` gives for each query of terms and weights; a block is multiplied with all queries that need it."""
        if not self.size:
            return [[] for _ in queries]
        scores = np.empty((len(queries), len(self.row)))
        often = np.zeros((len(queries), self.common.shape[1]), np.float32)
        for k, (terms, said) in enumerate(queries):
            column = self.column[terms]
            rare = column < 0
            often[k, column[~rare]] = said[~rare]
            scores[k] = self._rare_scores(terms[rare], said[rare])

        rough = np.full((len(queries), len(self.common), BLOCK), -1, np.float32)
        by_block = scores.reshape(rough.shape)
        bounds = by_block.max(2) + often @ self.greatest + ROUNDING
        first = min(-(-count // BLOCK) + 3, len(self.common))
        near = np.zeros(bounds.shape, bool)
        np.put_along_axis(near, np.argpartition(-bounds, first - 1, axis=1)[:, :first], True, 1)
        self._add_common(rough, by_block, near, often)
        rough = rough.reshape(scores.shape)
        rank = max(len(self.row) - count, 0)
        least = np.partition(rough, rank, axis=1)[:, rank, None] - ROUNDING
        self._add_common(rough.reshape(by_block.shape), by_block, (bounds >= least) & ~near, often)
        least = np.maximum(np.partition(rough, rank, axis=1)[:, rank, None] - ROUNDING, 0)
        return [self._exact(np.flatnonzero(found), *both, count) for found, *both in zip(rough >= least, scores, often)]

    def _rare_scores(self, terms: np.ndarray, said: np.ndarray) -> np.ndarray:
        starts = self.starts[terms]
        many = self.starts[terms + 1] - starts
        ends = np.cumsum(many)
        at = np.repeat(starts - ends + many, many)
        at += np.arange(len(at))
        return np.bincount(self.places[at], self.weights[at] * np.repeat(said, many), len(self.row))

    def _add_common(self, rough: np.ndarray, scores: np.ndarray, wanted: np.ndarray, often: np.ndarray) -> None:
        for block in np.flatnonzero(wanted.any(0)).tolist():
            some = np.flatnonzero(wanted[:, block])
            rough[some, block] = scores[some, block] + often[some] @ self.common[block]

    def _exact(self, places: np.ndarray, scores: np.ndarray, often: np.ndarray, count: int) -> list[tuple[float, int]]:
        """The nearest of a few places, added up in an order that does not depend on other queries."""
        column = np.flatnonzero(often)
        shared = self.common[places[:, None] // BLOCK, column, places[:, None] % BLOCK]
        score, row = scores[places] + (shared * often[column]).sum(1, dtype=float), self.row[places]
        return [(float(score[k]), int(row[k])) for k in np.lexsort((row, -score))[:count] if score[k] > 0]


class WordTerms(dict[str, tuple[int, ...]]):
    """The numbers of a word's known beginnings, worked out once for words that come again."""

    def __init__(self, numbers: dict[str, int]):
        super().__init__()
        self.numbers = numbers

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= WORDS:
            self.clear()
        found = []
        for n in PREFIXES if len(word) >= PREFIXES.start else (len(word),):
            number = self.numbers.get(word[:n]) if n <= len(word) else None
            if number is None:
                break  # where a beginning is unknown, so are the longer ones
            found.append(number)
        self[word] = known = tuple(found)
        return known


class ToxicityModel:
    """Votes of the nearest labelled examples, as a probability."""

    def __init__(self, examples: list[tuple[int, str, int]], tuning: list[tuple[int, str, int]]):
        self.numbers: dict[str, int] = {}
        groups: dict[tuple[bytes, bytes], list[int]] = {}
        for doc_id, text, toxic in sorted(examples, key=lambda x: (x[0] is None, x[0])):
            found = sorted(beginnings(text).items())
            ids = np.array([self.numbers.setdefault(term, len(self.numbers)) for term, _ in found], np.int32)
            group = groups.setdefault((ids.tobytes(), np.array([n for _, n in found], np.int32).tobytes()), [doc_id, 0, 0])
            group[1] += 1
            group[2] += toxic
        self.votes = list(groups.values())
        bad, good = np.zeros(len(self.numbers)), np.zeros(len(self.numbers))
        for (ids, _), (_, seen, toxic) in groups.items():
            bad[np.frombuffer(ids, np.int32)] += toxic
            good[np.frombuffer(ids, np.int32)] += seen - toxic
        all_bad = sum(toxic for *_, toxic in examples)
        self.weights = _term_weights(bad, good, all_bad, len(examples) - all_bad)
        self.base = (all_bad + 0.5) / (len(examples) + 1)
        keys = deque(groups)
        groups.clear()
        found = (keys.popleft() for _ in range(len(keys)))  # frees each group once its vector is made
        self.index = BlockMaxIndex(
            (self.vector(*(np.frombuffer(x, np.int32).tolist() for x in key)) for key in found), len(self.numbers))
        self.terms = WordTerms(self.numbers)
        votes = self.votes_on([text for _, text, _ in tuning])
        self.curve = self._fit([(vote, toxic) for (vote, _), (*_, toxic) in zip(votes, tuning)])
        self.terms.clear()

    def vector(self, terms: list[int], counts: list[int]) -> dict[int, float]:
        raw = (1 + np.log(counts)) * self.weights[terms] if terms else np.zeros(0)
        return dict(zip(terms, (raw / max(math.sqrt(raw @ raw), 1e-9)).tolist()))

    def votes_on(self, texts: list[str]) -> Iterator[tuple[float, list[int]]]:
        """For each text, log-odds of the neighbours' votes, and the examples nearest to it."""
        for start in range(0, len(texts), TOGETHER):
            queries = [self._query(text) for text in texts[start : start + TOGETHER]]
            yield from map(self._vote, self.index.nearest_of_each(queries, NEIGHBOURS))

    def _query(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        found = chain.from_iterable(map(self.terms.__getitem__, _WORD.findall(text.lower())))
        terms, counts = np.unique(np.fromiter(found, np.int64), return_counts=True)
        raw = (1 + np.log(counts)) * self.weights[terms]
        return terms, (raw / max(math.sqrt(raw @ raw), 1e-9)).astype(np.float32)

    def _vote(self, near: list[tuple[float, int]]) -> tuple[float, list[int]]:
        toxic, total = self.base, 1.0
        for similarity, row in near:
            _, seen, bad = self.votes[row]
            weight = (1 + math.log(seen)) / (1.02 - min(similarity, 1.0))
            toxic += weight * bad / seen
            total += weight
        share = min(max(toxic / total, 1e-6), 1 - 1e-6)
        return math.log(share / (1 - share)), [self.votes[row][0] for _, row in near[:3]]

    @staticmethod
    def _fit(seen: list[tuple[float, int]]) -> tuple[float, float]:
        """Slope and shift of a logistic curve through votes, held near (1, 0)."""
        if not seen:
            return 1.0, 0.0
        x, y = np.array(seen, float).T
        design, at = np.stack([x, np.ones_like(x)], 1), np.array([1.0, 0.0])
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(design @ at, -30, 30)))
            slope = design.T @ (p - y) + (at - [1.0, 0.0])
            at = at - np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + np.eye(2), slope)
        return float(max(at[0], 0.05)), float(at[1])

    def scores(self, texts: list[str]) -> Iterator[tuple[float, list[int]]]:
        """For each text, the probability that it is toxic, and its nearest examples."""
        slope, shift = self.curve
        for vote, near in self.votes_on(texts):
            yield 1 / (1 + math.exp(-min(max(slope * vote + shift, -30), 30))), near

    def score(self, text: str) -> tuple[float, list[int]]:
        """Probability that the text is toxic, and its nearest examples."""
        return next(self.scores([text]))


def _term_weights(bad: np.ndarray, good: np.ndarray, all_bad: int, all_good: int) -> np.ndarray:
    """Inverse document frequency, raised by the log-likelihood ratio of terms that lean towards toxic texts."""
    rate = (bad + good) / max(all_bad + all_good, 1)

    def part(seen: np.ndarray, expected: np.ndarray) -> np.ndarray:
        return np.where(seen > 0, seen * np.log(np.maximum(seen, 1) / np.maximum(expected, 1e-9)), 0.0)

    ratio = 2 * (
        part(bad, rate * all_bad) + part(good, rate * all_good)
        + part(all_bad - bad, (1 - rate) * all_bad) + part(all_good - good, (1 - rate) * all_good))
    leaning = bad * all_good > good * all_bad
    return (1 + np.log((all_bad + all_good + 1) / (bad + good + 1))) * (1 + np.where(leaning, np.maximum(ratio, 0), 0))


def fit(labelled: DataFrame, examples: int = EXAMPLES) -> ToxicityModel:
    """Fit on rows ``doc_id, text, toxic``, using about ``examples`` of them.

    Rows without a label are skipped.  Without any toxic row, every score is low.
    """
    usable = labelled.where("toxic is not null").select("doc_id", whole_text().alias("text"), F.col("toxic").cast("int").alias("toxic"))
    chosen = usable.where(sampled(F.col("doc_id"), usable.count(), examples))
    tuning = F.pmod(F.xxhash64("doc_id", F.lit(2)), F.lit(4)) == 0
    rows = chosen.select("doc_id", "text", "toxic", tuning.alias("tuning")).collect()
    return ToxicityModel([tuple(r[:3]) for r in rows if not r["tuning"]], [tuple(r[:3]) for r in rows if r["tuning"]])


def toxicity_column(text: Column, model: ToxicityModel) -> Column:
    """Score of a text and the ids of its nearest examples, as a struct."""
    packed = pack_model(model)

    @F.arrow_udf("struct<score:double,evidence:array<bigint>>")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ready = load_model(packed)
        for texts in text_parts(batches):
            found = list(ready.scores([x or "" for x in texts.to_pylist()]))
            yield pa.StructArray.from_arrays(
                [pa.array([s for s, _ in found], pa.float64()), pa.array([n for _, n in found], pa.list_(pa.int64()))],
                ["score", "evidence"])

    return scores(text)


def learn(docs: DataFrame, marks: DataFrame) -> ToxicityModel:
    """Fit on the labelled documents outside the held-out fifth (CRC-32 of the id)."""
    known = marks.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return fit(docs.select("doc_id", "text").where(fold(F.col("doc_id"), 5) != 0).join(known, "doc_id"))


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Documents with ``toxicity``, a struct of ``score`` and ``evidence``.

    Rows and other columns stay as they are.  A null, empty or wordless text is scored
    like any other text without a telling word; an empty table stays empty.
    """
    return docs.withColumn("toxicity", toxicity_column(F.col("text"), model))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from labels outside the held-out fifth."""
    docs = documents(spark, base_dir)
    scored = score_documents(docs.select("doc_id", "text"), learn(docs, labels(spark, base_dir)))
    score = F.col("toxicity.score")
    return scored.select(
        "doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"), F.col("toxicity.evidence").alias("evidence"))
