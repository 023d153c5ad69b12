"""Personal data in texts: plain patterns, extended by a skip-chain random field.

Patterns find e-mail addresses, IP addresses, card and phone numbers in their usual
form.  Other mentions that look like them (the same phone number without its country
code, say) are nodes of a conditional random field per document: neighbours in reading
order share one potential, repeated or similar mentions another, and loopy message
passing makes their labels agree.  A mention that ends up labelled becomes a span too.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.common import documents, load_model, pack_model, sampled, text_parts, unpack_model, whole_text

KINDS = ["email", "ip", "card", "phone"]
NONE = len(KINDS)
#: About this many documents with mentions teach the field.
TRAINING = 5_000
#: Log-odds against a mention without the usual form, before any evidence.
CAUTION = 4.0
#: Starting potential between repeated mentions with the same label.
AGREEMENT = 7.0
CERTAIN = 0.9
ROUNDS = 12

_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Runs of digits are taken whole, so no position is scanned twice.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile(r"[+(]?[0-9][0-9 ().-]*+")
_RIGHT = re.compile(r"[^\s@]*")


class Span(NamedTuple):
    kind: int
    start: int
    end: int


def _luhn(digits: str) -> bool:
    total = 0
    for k, d in enumerate(map(int, reversed(digits))):
        total += d if k % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d)
    return total % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _emails(text: str) -> Iterator[Span]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1].isascii() and (text[start - 1].isalnum() or text[start - 1] in "._%+-"):
            start -= 1
        found = _EMAIL.match(text, start) if start < at else None
        if found:
            done = found.end()
            yield Span(0, start, done)
        at = text.find("@", max(at + 1, done))


def usual_spans(text: str) -> list[Span]:
    """Spans in their usual form, ordered by kind and start."""
    spans = list(_emails(text)) if "@" in text else []
    for found in _IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) <= 255 for part in found.group().split(".")):
            spans.append(Span(1, *found.span()))
    for found in _CARD.finditer(text):
        digits = _digits(found.group()) if found.end() - found.start() < 40 else ""
        if 16 <= len(digits) <= 19 and _luhn(digits):
            spans.append(Span(2, *found.span()))
    if "+" in text:
        for found in _PHONE.finditer(text):
            if 8 <= len(_digits(found.group())) <= 15:
                spans.append(Span(3, *found.span()))
    return spans


def mentions(text: str) -> list[tuple[int, int]]:
    """Everything that could be personal data: long numbers, and words around an @."""
    found = []
    for m in _NUMBER.finditer(text):
        start, end = m.start(), m.start() + len(m.group().rstrip(" ().-"))
        beside = text[start - 1 : start] + text[end : end + 1]
        if end - start <= 40 and len(_digits(text[start:end])) >= 7 and not any(c.isalnum() or c in "_@" for c in beside):
            found.append((start, end))
    at = text.find("@")
    while at >= 0:
        start = at
        while start and not text[start - 1].isspace() and text[start - 1] != "@" and at - start < 100:
            start -= 1
        end = min(_RIGHT.match(text, at + 1).end(), at + 200)
        end = start + len(text[start:end].rstrip(".,;:!?"))
        if start < at < end - 1:
            found.append((start, end))
        at = text.find("@", max(at + 1, end))
    return sorted(found)


def _shape(mention: str) -> list[float]:
    digits = len(_digits(mention))
    return [1.0, "@" in mention, mention.count(".") == 3, " " in mention or "-" in mention, *(digits >= n for n in (8, 10, 12, 16, 20))]


class Graph(NamedTuple):
    """Mentions of one document with their shapes, usual labels and links."""

    places: list[tuple[int, int]]
    shapes: np.ndarray
    usual: np.ndarray
    chain: list[tuple[int, int]]
    skips: list[tuple[int, int]]


def graph(text: str, spans: list[Span]) -> Graph:
    places = mentions(text)
    usual = np.full(len(places), NONE)
    order = sorted(spans, key=lambda s: s.start)
    at = 0
    for k, (start, end) in enumerate(places):
        while at < len(order) and order[at].end <= start:
            at += 1
        if at < len(order) and order[at].start < end:
            usual[k] = order[at].kind
    last: dict[str, int] = {}
    skips = []
    for k, (start, end) in enumerate(places):
        said = text[start:end].lower()
        key = said if "@" in said else _digits(said)[-7:]
        if key in last:
            skips.append((last[key], k))
        last[key] = k
    shapes = np.array([_shape(text[a:b]) for a, b in places], float).reshape(len(places), len(_shape("")))
    return Graph(places, shapes, usual, [(k, k + 1) for k in range(len(places) - 1)], skips)


class SkipChainField:
    """Potentials for shapes, neighbours and repeated mentions."""

    def __init__(self, shape: np.ndarray, chain: np.ndarray, skip: np.ndarray):
        self.shape, self.chain, self.skip = shape, chain, skip

    @classmethod
    def fit(cls, graphs: list[Graph]) -> SkipChainField:
        """Learn by pseudo-likelihood: each label given the labels linked to it."""
        size, kinds = len(_shape("")), NONE + 1
        rows, wanted = [np.zeros((0, size + 2 * kinds))], [np.zeros(0, int)]
        for g in graphs:
            near = np.zeros((2, len(g.places), kinds))
            for which, links in enumerate((g.chain, g.skips)):
                for a, b in links:
                    near[which, a, g.usual[b]] += 1
                    near[which, b, g.usual[a]] += 1
            rows.append(np.concatenate([g.shapes, near[0], near[1]], 1))
            wanted.append(g.usual)
        x, y = np.concatenate(rows), np.eye(kinds)[np.concatenate(wanted)]
        weights = np.zeros((x.shape[1], kinds))
        weights[size + kinds :] = AGREEMENT * np.eye(kinds)  # repeated mentions agree, until shown otherwise
        start = weights.copy()
        for _ in range(300 if len(x) else 0):
            p = np.exp(x @ weights - (x @ weights).max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            weights -= 0.5 * (x.T @ (p - y) / len(x) + 0.001 * (weights - start))
        chain, skip = weights[size : size + kinds], weights[size + kinds :]
        return cls(weights[:size], (chain + chain.T) / 2, (skip + skip.T) / 2)

    def beliefs(self, g: Graph) -> np.ndarray:
        """Label probabilities of every mention, by loopy message passing."""
        own = g.shapes @ self.shape
        known = g.usual != NONE
        own[~known, NONE] += CAUTION
        own[known] = np.where(np.eye(NONE + 1)[g.usual[known]] > 0, 0.0, -50.0)
        links = np.array([*g.chain, *g.skips], int).reshape(-1, 2)
        pair = np.concatenate([np.repeat(self.chain[None], len(g.chain), 0), np.repeat(self.skip[None], len(g.skips), 0)])
        source, target = np.concatenate([links[:, 0], links[:, 1]]), np.concatenate([links[:, 1], links[:, 0]])
        pair = np.concatenate([pair, pair])  # symmetric potentials serve both directions
        back = np.roll(np.arange(len(source)), len(links))
        sent = np.zeros((len(source), NONE + 1))
        for _ in range(ROUNDS):
            total = own.copy()
            np.add.at(total, target, sent)
            inner = (total[source] - sent[back])[:, :, None] + pair
            top = inner.max(axis=1, keepdims=True)
            fresh = np.log(np.exp(inner - top).sum(axis=1)) + top[:, 0]
            sent = 0.5 * sent + 0.5 * (fresh - fresh.max(axis=1, keepdims=True))
        total = own.copy()
        np.add.at(total, target, sent)
        p = np.exp(total - total.max(axis=1, keepdims=True))
        return p / p.sum(axis=1, keepdims=True)

    def added_spans(self, text: str, spans: list[Span]) -> list[Span]:
        """Mentions outside the usual forms that the field labels with certainty."""
        g = graph(text, spans)
        if not (g.usual == NONE).any():
            return []
        beliefs = self.beliefs(g)
        found = []
        for k in np.flatnonzero(g.usual == NONE).tolist():
            kind = int(beliefs[k, :NONE].argmax())
            if beliefs[k, kind] >= CERTAIN:
                found.append(Span(kind, *g.places[k]))
        return found

    def spans(self, text: str) -> tuple[list[Span], list[Span]]:
        """Spans in their usual form, and all spans; both by kind and start."""
        usual = usual_spans(text)
        return usual, sorted(usual + self.added_spans(text, usual))


def _suspect(text: Column) -> Column:
    return text.rlike("[0-9@]")


def fit(docs: DataFrame, training: int = TRAINING) -> SkipChainField:
    """Learn the potentials from about ``training`` documents with digits or an @."""
    usable = docs.where(_suspect(F.col("text"))).select("doc_id", "text")

    @F.arrow_udf("binary")
    def graphs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_parts(batches):
            found = (graph(x, usual_spans(x)) for x in texts.to_pylist())
            yield pa.array([pack_model(tuple(g._replace(places=[(0, 0)] * len(g.places)))) if g.places else None for g in found], pa.binary())

    # Texts without mentions are left out here: a filter on the column would make every graph twice, in a second Python worker.
    rows = usable.where(sampled(F.col("doc_id"), usable.count(), training)).select(graphs("text").alias("g")).collect()
    return SkipChainField.fit([Graph(*unpack_model(bytes(r["g"]))) for r in rows if r["g"] is not None])


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[s.kind]}:{s.start}:{s.end}" for s in spans)


def spans_column(text: Column, field: SkipChainField) -> Column:
    """Spans of a text as ``kind:start:end`` lists: those in usual form, and all."""
    packed = pack_model(field)

    @F.arrow_udf("struct<usual:string,spans:string>")
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ready = load_model(packed)
        for texts in text_parts(batches):
            both = [tuple(map(_written, ready.spans(x or ""))) for x in texts.to_pylist()]
            yield pa.StructArray.from_arrays([pa.array([b[k] for b in both], pa.string()) for k in (0, 1)], ["usual", "spans"])

    return found(text)


def redact_column(text: Column, field: SkipChainField) -> Column:
    """The text with every span replaced by its kind in brackets; null stays null."""
    packed = pack_model(field)

    def redact(text: str, spans: list[Span]) -> str:
        parts, at = [], 0
        for span in sorted(spans, key=lambda s: (s.start, -s.end)):
            if span.start >= at:
                parts += [text[at : span.start], f"[{KINDS[span.kind].upper()}]"]
            at = max(at, span.end)
        return "".join([*parts, text[at:]])

    @F.arrow_udf("string")
    def redacted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ready = load_model(packed)
        for texts in text_parts(batches):
            yield pa.array([None if x is None else redact(x, ready.spans(x)[1]) for x in texts.to_pylist()], pa.string())

    return redacted(text)


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data of every document: counts and digest of usual forms, and all spans."""
    docs = documents(spark, base_dir)
    found = docs.select("doc_id", spans_column(whole_text(), fit(docs)).alias("found")).select("doc_id", "found.*")
    counts = [F.regexp_count("usual", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2("usual", 256).alias("base_sha256"), "spans")


def digest(spans: list[Span]) -> str:
    """Digest of a span list, as the query reports it."""
    return hashlib.sha256(_written(spans).encode()).hexdigest()
