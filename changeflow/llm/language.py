"""Language identification by unigram pieces, summed over all segmentations.

Every language has its own probabilities for the pieces of one fixed public vocabulary.
The probability of a word is the sum over all ways to cut it into pieces, found by the
forward recursion; the piece probabilities are learned by expectation maximisation with
the same recursion run both ways.  Words are handled in batches of equal length, and a
word's value is kept while a task lasts.
"""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.common import documents, fold, load_model, pack_model, sampled, whole_text

MODEL_FILE = "piece_bpe_32k.model"
UNKNOWN = "und"
#: About this many texts of each language are learned from.
TEXTS_PER_LANGUAGE = 600
#: Longer runs of letters are cut into words of this length.
LONGEST_WORD = 24
PASSES = 4
CACHED_WORDS = 400_000
SLOTS = 1 << 22

_WORD = regex.compile(rf"\p{{L}}{{1,{LONGEST_WORD}}}")
_STEP = np.uint64(0x9E3779B97F4A7C15)


def words(text: str) -> list[str]:
    """Runs of letters, lower-cased; digits and number signs such as ``²`` are none."""
    return _WORD.findall(text.lower())


def public_pieces(folder: str | None = None) -> list[str]:
    """Lower-case pieces of the public vocabulary; a leading blank marks a word's start."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    names = (model.id_to_piece(k) for k in range(model.get_piece_size()) if not (model.is_control(k) or model.is_byte(k) or model.is_unknown(k)))
    kept = {name.replace("▁", " ").lower() for name in names}
    return sorted(p for p in kept if p.strip().isalpha())


def _hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """A number for every run of ``length`` code points in each row."""
    total = np.zeros((codes.shape[0], codes.shape[1] - length + 1), np.uint64)
    for k in range(length):
        total = (total + codes[:, k : codes.shape[1] - length + 1 + k] + np.uint64(1)) * _STEP
        total ^= total >> np.uint64(29)
    return total


def _codes(batch: list[str]) -> np.ndarray:
    """Code points of words of equal length, one row each."""
    return np.frombuffer("".join(batch).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(batch), -1).astype(np.uint64)


class Pieces:
    """Looks up runs of letters in the vocabulary; number 0 is any single letter."""

    def __init__(self, pieces: list[str]):
        self.names = ["", *pieces]
        self.longest = max(map(len, self.names))
        self.slots, self.marks = np.zeros(SLOTS, np.uint16), np.zeros(len(self.names), np.uint64)
        self.crowded: dict[int, int] = {}
        for k, name in enumerate(self.names[1:], 1):
            mark = int(_hashes(_codes([name]), len(name))[0, 0])
            slot = mark % SLOTS
            self.marks[k] = mark
            if self.slots[slot]:
                self.crowded[mark] = k
            else:
                self.slots[slot] = k
        self.others = np.array(sorted(self.crowded), np.uint64)

    def find(self, codes: np.ndarray) -> list[np.ndarray]:
        """For each length from 1: the piece at every position of every row, or 0."""
        found = []
        for length in range(1, min(max(self.longest, 1), codes.shape[1]) + 1):
            marks = _hashes(codes, length)
            at = self.slots.take((marks & np.uint64(SLOTS - 1)).astype(np.int64))
            at = np.where(self.marks.take(at) == marks, at, 0)
            if len(self.others):
                place = np.minimum(np.searchsorted(self.others, marks[at == 0]), len(self.others) - 1)
                hit = self.others[place] == marks[at == 0]
                at[at == 0] = np.where(hit, [self.crowded[int(x)] for x in self.others] and np.array([self.crowded[int(x)] for x in self.others])[place], 0)
            found.append(at)
        return found


def _by_length(batch: list[str]) -> Iterator[tuple[list[int], np.ndarray]]:
    """Positions and code points of words, in groups of equal length."""
    groups = defaultdict(list)
    for k, word in enumerate(batch):
        groups[len(word)].append(k)
    for places in groups.values():
        for a in range(0, len(places), 20_000):
            part = places[a : a + 20_000]
            yield part, _codes([" " + batch[k] for k in part])


def _forward(found: list[np.ndarray], chances: np.ndarray) -> np.ndarray:
    """Probability of every beginning of each word: position, word, language."""
    count, size = found[0].shape
    reach = np.zeros((size + 1, count, chances.shape[1]))
    reach[0] = 1
    for end in range(1, size + 1):
        for length in range(1, min(end, len(found)) + 1):
            at = found[length - 1][:, end - length]
            if length == 1:
                reach[end] += reach[end - 1] * chances[at]
            elif len(rows := np.flatnonzero(at)):
                reach[end, rows] += reach[end - length, rows] * chances[at[rows]]
    return reach


def learn_pieces(texts: Iterator[str], pieces: Pieces) -> np.ndarray:
    """Piece probabilities of one language, by expectation maximisation."""
    counts = Counter()
    for text in texts:
        counts.update(words(text))
    batch, size = list(counts), len(pieces.names)
    groups = [(np.array([counts[batch[k]] for k in part], float), pieces.find(codes)) for part, codes in _by_length(batch)]
    chances = np.full((size, 1), 1 / size)
    for _ in range(PASSES):
        expected = np.full(size, 0.01)
        for weight, found in groups:
            reach = _forward(found, chances)[:, :, 0]
            width = found[0].shape[1]
            rest = np.zeros_like(reach)
            rest[width] = 1
            share = weight / reach[width]
            for start in range(width - 1, -1, -1):
                for length in range(1, min(width - start, len(found)) + 1):
                    at = found[length - 1][:, start]
                    onward = chances[at, 0] * rest[start + length] * ((at > 0) | (length == 1))
                    rest[start] += onward
                    expected += np.bincount(at, reach[start] * onward * share, size)
        chances = (expected / expected.sum())[:, None]
    return chances[:, 0]


class LanguageModel:
    """Scores texts under every learned language."""

    def __init__(self, pieces: list[str], chances: dict[str, np.ndarray]):
        self.names = sorted(chances)
        self.vocabulary = pieces
        self.chances = np.stack([chances[name] for name in self.names], 1) if chances else np.zeros((len(pieces) + 1, 0))
        self._reset()

    def _reset(self) -> None:
        self.pieces = None
        self.known: dict[str, int] = {}
        self.values = np.zeros((0, len(self.names)))

    def __getstate__(self) -> dict:
        return {"names": self.names, "vocabulary": self.vocabulary, "chances": self.chances}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._reset()

    def _add(self, fresh: list[str]) -> None:
        self.pieces = self.pieces or Pieces(self.vocabulary)
        values = np.empty((len(fresh), len(self.names)))
        for part, codes in _by_length(fresh):
            values[part] = np.log(_forward(self.pieces.find(codes), self.chances)[-1])
        start = len(self.values)
        self.values = np.concatenate([self.values, values])
        self.known.update(zip(fresh, range(start, start + len(fresh))))

    def predict(self, texts: list[str]) -> list[tuple[str, float]]:
        """Most likely language of each text, with its probability."""
        found = [words(t) for t in texts]
        if len(self.known) > CACHED_WORDS:
            self._reset()
        fresh = list(set().union(*found).difference(self.known))
        if fresh and self.names:
            self._add(fresh)
        answers = []
        for said in found:
            if not said or not self.names:
                answers.append((UNKNOWN, 0.0))
                continue
            total = self.values.take(list(map(self.known.__getitem__, said)), axis=0).sum(axis=0)
            # Words of one text are not independent; the root keeps probabilities modest.
            odds = np.exp((total - total.max()) / np.sqrt(len(said)))
            best = int(np.argmax(total))
            answers.append((self.names[best], float(odds[best] / odds.sum())))
        return answers


def fit(labelled: DataFrame, pieces: list[str], texts: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Learn every language in ``labelled(doc_id, text, lang)`` from about ``texts`` rows.

    Rows without a language or text are skipped.
    """
    usable = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    share = F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (name, min(1.0, texts / n))]) if sizes else F.create_map()
    chosen = usable.where(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1_000_000)) < 1_000_000 * share[F.col("lang")]) if sizes else usable
    packed = pack_model(pieces)

    def learned(rows: pd.DataFrame) -> pd.DataFrame:
        chances = learn_pieces(rows["text"], Pieces(load_model(packed)))
        return pd.DataFrame({"lang": [rows["lang"].iloc[0]], "chances": [chances.astype(np.float64).tobytes()]})

    found = chosen.groupBy("lang").applyInPandas(learned, "lang string, chances binary").collect()
    return LanguageModel(pieces, {r["lang"]: np.frombuffer(bytes(r["chances"])) for r in found})


def language_column(text: Column, model: LanguageModel) -> Column:
    """Language of a text, as a struct of ``lang`` and ``score``."""
    packed = pack_model(model)

    @F.arrow_udf("struct<lang:string,score:double>")
    def languages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ready = load_model(packed)
        for texts in batches:
            rows = [x or "" for x in texts.to_pylist()]
            found = [answer for k in range(0, len(rows), 256) for answer in ready.predict(rows[k : k + 256])]
            yield pa.StructArray.from_arrays(
                [pa.array([n for n, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())], ["lang", "score"])

    return languages(text)


def document_languages(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Language of every document, learned outside a held-out quarter.

    A null text or one without a letter is ``und`` with score 0.
    """
    docs = documents(spark, base_dir)
    held_out = fold(F.col("doc_id"), 4) == 2
    model = fit(docs.where(~held_out), public_pieces(tokenizer_dir))
    return docs.select("doc_id", held_out.alias("held_out"), language_column(whole_text(), model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
