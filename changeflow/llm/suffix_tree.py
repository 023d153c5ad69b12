"""Language-model scores from a probabilistic suffix tree over running text.

A text is spelled byte by byte: its tokens, each closed by a blank, and an end token.
The tree holds contexts of varying length, all of those whose next-byte distribution
diverges enough from that of the context one byte shorter.  Distributions are smoothed
towards the nearest kept shorter context, and each byte is scored in the longest kept
context that ends before it.  Contexts reach back over the borders of tokens, up to the
start of the text, so the order of words counts, and unseen words are scored by their
spelling.

The tree grows with the learned texts.  It is therefore never held in one place: windows
(a context and its next byte) are counted and scored as tables.  Texts are gathered into
chunks, which send and get back each distinct word and window once.  Windows travel
packed, dealt into parts by the last bytes of their contexts.  All contexts that end alike
then lie in one part, which grows its branches of the tree by itself.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from typing import Any
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.llm.common import documents, fold, short_batches, whole_text
from changeflow.session import work_dir

DEPTH = 6
#: Contexts that share their last so many bytes are in one part; contexts up to this length are tables of their own.
ENDING = 3
#: Least divergence of a context from the shorter one, in bits over all its bytes.
DIVERGENCE = 16.0
#: Bytes of text gathered into one chunk.
CHUNK = 12 << 20
#: Windows are made for about this many bytes of a chunk at a time.
SLICE = 1 << 20
#: Windows are dealt into one part for so many bytes of text, and into so many parts at least.
PART = 32 << 20
LEAST_PARTS = 64
#: The parts of a chunk are stored in so many rows, to bound what a task holds of it.
SECTIONS = 8
#: A stored row is written and read by itself, however many of them one task makes.
ONE_ROW_GROUPS = ("parquet.block.row.count.limit", 1)
#: Shuffles compress too, but find repeats only; most of what is packed here has uneven bytes instead.
PACKING = pa.Codec("zstd", 1)
#: Spreads the endings of contexts over the parts.
SPREAD = 2_654_435_761
END_TOKEN = b"\n"

#: A chunk is a row about its texts, of part -1, and rows with the words and windows of some parts, from ``part`` on.
_CHUNKS = {
    "chunk": ("long", pa.int64()), "part": ("int", pa.int32()), "doc_ids": ("array<bigint>", pa.list_(pa.int64())),
    "held_out": ("array<boolean>", pa.list_(pa.bool_())), "n_tokens": ("array<bigint>", pa.list_(pa.int64())),
    "word": ("binary", pa.binary()), "words": ("array<array<binary>>", pa.list_(pa.list_(pa.binary()))),
    "learned": ("array<binary>", pa.list_(pa.binary())), "windows": ("array<binary>", pa.list_(pa.binary())),
    "times": ("array<binary>", pa.list_(pa.binary()))}


def _chunk_row(**values: Any) -> pa.RecordBatch:
    """A row of a chunk; columns that are not given are null."""
    return pa.RecordBatch.from_pydict({name: pa.array([values.get(name)], kind) for name, (_, kind) in _CHUNKS.items()})


def _by_part(chunks: DataFrame, *columns: str) -> DataFrame:
    """A row ``chunk, part`` and these columns for every part of every chunk."""
    listed = chunks.where("part >= 0").select("chunk", "part", F.posexplode(F.arrays_zip(*columns)).alias("k", "w"))
    return listed.select("chunk", (F.col("part") + F.col("k")).alias("part"), *(f"w.{name}" for name in columns))


def _to_planes(numbers: np.ndarray) -> bytes:
    """Numbers as all lowest bytes, then all second bytes and so on, compressed, after their size in bytes."""
    planes = np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + PACKING.compress(planes, asbytes=True)


def _from_planes(packed: bytes, kind: str) -> np.ndarray:
    raw = PACKING.decompress(memoryview(packed)[8:], int.from_bytes(packed[:8], "little"))
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _windows(text: bytes, starts: np.ndarray) -> np.ndarray:
    """For every byte: the number made of it and the ``DEPTH`` bytes before, zeros before a start."""
    eight = np.ndarray(len(text), ">u8", bytes(7) + text, strides=(1,))
    windows = eight.astype(np.int64)
    windows &= (1 << 8 * (DEPTH + 1)) - 1
    for k in range(DEPTH):
        at = starts + k
        windows[at[at < len(text)]] &= (1 << 8 * (k + 1)) - 1
    return windows


def _sliced(text: bytes, starts: np.ndarray) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """A few texts of a chunk at a time: which, where each starts among their bytes, and their windows."""
    cuts = np.unique(np.searchsorted(starts, np.arange(0, starts[-1] + 1, SLICE)))
    for a, b in zip(cuts, [*cuts[1:], len(starts)]):
        own = starts[a:b] - starts[a]
        yield slice(a, b), own, _windows(text[starts[a] : starts[b] if b < len(starts) else len(text)], own)


def _dealt(windows: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that puts sorted windows into their parts, and where each next part starts."""
    part = windows >> 8
    part &= _kept(ENDING - 1)
    part *= SPREAD
    part >>= 16
    part %= parts
    part = part.astype(np.min_scalar_type(parts))
    return np.argsort(part, kind="stable"), np.cumsum(np.bincount(part, minlength=parts))[:-1]


def _part(window: Column, parts: int) -> Column:
    """The part into which :func:`_dealt` puts a window."""
    ending = F.shiftright(window, 8).bitwiseAND(F.lit(_kept(ENDING - 1)))
    return (F.shiftright(ending * F.lit(SPREAD), 16) % F.lit(parts)).cast("int")


def _kept(length: int) -> int:
    """The bits of a window that a context of this length and the next byte take."""
    return (1 << 8 * (length + 1)) - 1


def _chunk_rows(parts: int):
    """Gather texts into chunks: their tokens as places in a list of distinct words, and
    these words and the distinct windows by part, with how often learned texts have them.

    Words and windows leave some parts at a time, so that no row holds all of them."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = count(TaskContext.get().partitionId() << 32)
        ids, held, lengths, size = [], [], [], 0
        index: dict[bytes, int] = defaultdict(count().__next__)
        said: list[np.ndarray] = []  # per text: the places of its tokens

        def flush() -> Iterator[pa.RecordBatch]:
            chunk, out = next(numbers), np.array(held)
            words = [w if w == END_TOKEN else w + b" " for w in index]
            index.clear()
            part = np.fromiter(map(crc32, words), np.int64, len(words)) % parts
            order = np.argsort(part, kind="stable")
            places = np.empty(len(words), np.int32)
            places[order] = np.arange(len(words))
            word = places[np.concatenate(said)]
            said.clear()
            ends = np.cumsum(np.bincount(part, minlength=parts))
            learned = np.split(np.bincount(word, np.repeat(~out, lengths), len(words)).astype("<i8"), ends[:-1])
            spelled = pa.array(words, pa.binary()).take(pa.array(order))
            del words
            yield _chunk_row(chunk=chunk, part=-1, doc_ids=ids, held_out=held, n_tokens=lengths, word=_to_planes(word))
            text, starts = _running_text(spelled, word, np.array(lengths))
            found: list[list[tuple[np.ndarray, np.ndarray]]] = [[] for _ in range(parts)]
            for texts, own, marked in _sliced(text, starts):
                marked <<= 1
                marked |= np.repeat(out[texts], np.diff(own, append=len(marked)))
                marked.sort()
                first = np.flatnonzero(np.diff(marked, prepend=-1))
                times = np.diff(first, append=len(marked)).astype("<i4")
                marked = marked[first]
                times[marked & 1 == 1] = 0
                marked >>= 1
                order, cuts = _dealt(marked, parts)
                for some, *both in zip(found, np.split(marked[order], cuts), np.split(times[order], cuts)):
                    some.append(both)
            for some in np.array_split(np.arange(parts), SECTIONS):
                summed = [_summed(*map(np.concatenate, zip(*found[k]))) for k in some]
                listed = [spelled.slice(ends[k] - len(learned[k]), len(learned[k])).to_pylist() for k in some]
                yield _chunk_row(
                    chunk=chunk, part=some[0], words=listed, learned=[_to_planes(learned[k]) for k in some],
                    windows=[_to_planes(x) for x, _ in summed], times=[_to_planes(n.astype("<i4")) for _, n in summed])

        for batch in batches:
            for doc_id, text, out in zip(*(batch.column(k) for k in range(3))):
                raw = text.as_py().encode("utf-8", "surrogatepass").lower()
                tokens = [*raw.split(), END_TOKEN]
                said.append(np.fromiter(map(index.__getitem__, tokens), np.int32, len(tokens)))
                lengths.append(len(tokens))
                ids.append(doc_id.as_py())
                held.append(out.as_py())
                size += len(raw) + 100
                if size >= CHUNK:
                    yield from flush()
                    ids, held, lengths, said, size = [], [], [], [], 0
                    index = defaultdict(count().__next__)
        if said:
            yield from flush()

    return rows


def _running_text(words: pa.Array, word: np.ndarray, lengths: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The texts of a chunk, one after the other, and where each starts."""
    spelled = words.take(pa.array(word))
    ends = np.frombuffer(spelled.buffers()[1], np.int32)[: len(word) + 1].astype(np.int64)
    return spelled.buffers()[2].to_pybytes()[: ends[-1]], ends[np.cumsum(lengths) - lengths]


def _summed(windows: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct windows in order, with their counts added up."""
    order = np.argsort(windows)
    windows = windows[order]
    first = np.flatnonzero(np.diff(windows, prepend=-1))
    return windows[first], np.add.reduceat(times[order].astype(np.int64), first) if len(first) else np.zeros(0, np.int64)


def _shortened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packed windows cut to ``ENDING`` bytes of context, with their counts."""
    for batch in batches:
        for windows, times in zip(*(batch.column(name).to_pylist() for name in ("windows", "times"))):
            window, n = _summed(_from_planes(windows, "<i8") & _kept(ENDING), _from_planes(times, "<i4"))
            yield pa.RecordBatch.from_pydict({"window": window, "n": n})


def _found_scores(packed: pa.Table, short: pa.Table) -> pa.Table:
    """Scores of one part's windows for every chunk, in the order of the chunk's windows."""
    windows, times = ([_from_planes(x, kind) for x in packed[name].to_pylist()] for name, kind in (("windows", "<i8"), ("times", "<i4")))
    known, n = _summed(np.concatenate(windows), np.concatenate(times))
    score = _long_contexts(known, n, short) if len(known) else np.zeros(0, np.float32)
    found = [_to_planes(score[np.searchsorted(known, x)]) for x in windows]
    return pa.table({"chunk": packed["chunk"], "part": packed["part"], "packed": pa.array(found, pa.binary())})


def _found_words(table: pa.Table) -> pa.Table:
    """For every chunk, how often learned texts have its words of one part; once, the part's learned tokens and distinct words."""
    words = table["words"].combine_chunks()
    place = words.flatten().dictionary_encode().indices.to_numpy()
    learned = np.concatenate([_from_planes(x, "<i8") for x in table["learned"].to_pylist()])
    seen = np.zeros(place.max(initial=-1) + 1, np.int64)
    np.add.at(seen, place, learned)
    ends = np.cumsum(words.value_lengths().to_numpy())
    once = np.arange(len(table)) == 0
    return pa.table({
        "chunk": table["chunk"], "part": table["part"], "packed": pa.array([_to_planes(x) for x in np.split(seen[place], ends[:-1])]),
        "tokens": once * learned.sum(), "kinds": once * np.count_nonzero(seen)})


def _short_contexts(windows: DataFrame) -> DataFrame:
    """Windows of ``ENDING`` bytes of context, with the probability ``p`` and the plain ``share`` of their next byte."""
    levels, folder = [windows], work_dir(windows.sparkSession, "levels")
    for length in range(ENDING, -1, -1):  # each length is summed from the next longer one
        kept = F.col("window").bitwiseAND(F.lit(_kept(length)))
        level = levels[-1].select(kept.alias("window"), "n").groupBy("window").agg(F.sum("n").alias("n"))
        level.write.parquet(f"{folder}/{length}")
        levels.append(windows.sparkSession.read.parquet(f"{folder}/{length}"))
    own, n = Window.partitionBy("context"), F.col("n")
    shorter = None
    for length, level in enumerate(reversed(levels[1:])):
        if shorter is None:
            level = level.withColumn("p0", F.lit(1 / 256))
        else:
            level = level.withColumn("tail", F.col("window").bitwiseAND(F.lit(_kept(length - 1)))).join(shorter, "tail").drop("tail")
        level = level.withColumn("context", F.shiftright("window", 8)).withColumn("all", F.sum("n").over(own))
        room = F.greatest(F.count_if(n > 0).over(own), F.lit(1))  # more successors, more room for new ones
        smooth = (n + room * F.col("p0")) / (F.col("all") + room)
        if shorter is not None:
            gain = F.sum(F.when(n > 0, n * F.log2(n / F.col("all") / F.col("share0")))).over(own)
            smooth = F.when(gain >= DIVERGENCE, smooth).otherwise(F.col("p0"))
        level = level.withColumn("p", smooth).withColumn("share", n / F.greatest("all", F.lit(1)))
        shorter = level.select(F.col("window").alias("tail"), F.col("p").alias("p0"), F.col("share").alias("share0"))
    return level.select("window", "p", "share")


def _long_contexts(window: np.ndarray, n: np.ndarray, short: pa.Table) -> np.ndarray:
    """Scores of one part's windows, which are in order, by the rule of :func:`_short_contexts` for each further byte of context."""
    levels = [(window, n)]
    tails = []  # where the rows of a level find their next shorter context
    for length in range(DEPTH - 1, ENDING - 1, -1):
        window, tail = np.unique(levels[-1][0] & _kept(length), return_inverse=True)
        levels.append((window, np.bincount(tail, levels[-1][1])))
        tails.append(tail)
    order = np.argsort(short["window"].to_numpy())
    p, share = short["p"].to_numpy()[order], short["share"].to_numpy()[order]
    for (window, n), tail in zip(levels[-2::-1], tails[::-1]):
        p, share = p[tail], share[tail]
        first = np.flatnonzero(np.diff(window >> 8, prepend=-1))
        own = np.repeat(np.arange(len(first)), np.diff(first, append=len(window)))
        seen = n > 0
        room = np.maximum(np.add.reduceat(seen.astype(np.int64), first), 1)[own]
        total = np.add.reduceat(n, first)[own]
        gain = np.zeros(len(n))
        gain[seen] = n[seen] * np.log2(n[seen] / total[seen] / share[seen])
        p = np.where(np.add.reduceat(gain, first)[own] >= DIVERGENCE, (n + room * p) / (total + room), p)
        share = n / np.maximum(total, 1)
    return np.log10(p).astype(np.float32)


def score_windows(windows: DataFrame, parts: int = LEAST_PARTS) -> DataFrame:
    """Grow the tree from ``windows`` and score them in it.

    Takes distinct rows ``window, n``: a context and its next byte as one number, and how
    often learned texts have it, which may be never.  Returns ``window, score``, the log10
    probability of the byte in the longest kept context.
    """

    def scored(rows: pa.Table, short: pa.Table) -> pa.Table:
        window, n = _summed(rows["window"].to_numpy(), rows["n"].to_numpy())
        return pa.table({"window": window, "score": _long_contexts(window, n, short)})

    by_part = lambda rows: rows.withColumn("part", _part(F.col("window"), parts)).groupBy("part")
    return by_part(windows.select("window", "n")).cogroup(by_part(_short_contexts(windows))).applyInArrow(scored, "window long, score float")


def score_documents(docs: DataFrame, held_out: str = "held_out") -> DataFrame:
    """Score every row of ``docs(doc_id, text, held_out)`` by what the others teach.

    Returns ``doc_id, held_out, n_tokens, n_known`` (tokens seen in learned texts),
    ``train_tokens``, ``base_score`` (add-one unigrams over tokens) and ``score`` (the
    suffix tree), both log10.  The unigrams give all unseen tokens one probability, the
    tree spells them out.  Null texts are empty and consist of the end token; repeated
    rows and null ids each get a row; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "words")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(LEAST_PARTS, size // PART)
    texts = docs.select("doc_id", whole_text().alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    columns = ", ".join(f"{name} {kind}" for name, (kind, _) in _CHUNKS.items())
    with short_batches(spark):
        texts.mapInArrow(_chunk_rows(parts), columns).write.option(*ONE_ROW_GROUPS).parquet(f"{folder}/chunks")
    chunks = spark.read.parquet(f"{folder}/chunks")

    packed = _by_part(chunks, "windows", "times")
    short = _short_contexts(packed.select("windows", "times").mapInArrow(_shortened, "window long, n long"))
    scores = packed.groupBy("part").cogroup(short.withColumn("part", _part(F.col("window"), parts)).groupBy("part")).applyInArrow(
        _found_scores, "chunk long, part int, packed binary")

    _by_part(chunks, "words", "learned").groupBy("part").applyInArrow(
        _found_words, "chunk long, part int, packed binary, tokens long, kinds long").write.parquet(f"{folder}/seen")
    known = spark.read.parquet(f"{folder}/seen")
    tokens, kinds = known.agg(*(F.coalesce(F.sum(x), F.lit(0)) for x in ("tokens", "kinds"))).first()
    room = np.log10(tokens + kinds + 1)
    counts = known.select("chunk", (F.col("part") - F.lit(parts)).cast("int").alias("part"), "packed")  # below those of the windows

    def summed(chunk: pa.Table, values: pa.Table) -> pa.Table:
        values = values.sort_by("part")
        of_words = values["part"].to_numpy() < 0
        seen = np.concatenate([_from_planes(x, "<i8") for x in values.filter(pa.array(of_words))["packed"].to_pylist()])
        chunk = chunk.sort_by("part")
        ids, held, lengths = (chunk[name][0].values for name in ("doc_ids", "held_out", "n_tokens"))
        word = _from_planes(chunk["word"][0].as_py(), "<i4")
        text, starts = _running_text(chunk["words"].combine_chunks().flatten().flatten(), word, lengths.to_numpy())
        found = [(own, pa.array(windows).dictionary_encode()) for _, own, windows in _sliced(text, starts)]
        known = np.concatenate([x.dictionary.to_numpy() for _, x in found])
        known.sort()
        known = known[np.append(True, known[1:] != known[:-1])]
        score = np.empty(len(known), np.float32)
        score[_dealt(known, parts)[0]] = np.concatenate([_from_planes(x, "<f4") for x in values.filter(pa.array(~of_words))["packed"].to_pylist()])
        scores = [
            np.add.reduceat(score[np.searchsorted(known, x.dictionary.to_numpy())].astype(float)[x.indices.to_numpy()], own)
            for own, x in found]
        doc = np.repeat(np.arange(len(ids)), lengths.to_numpy())
        total = lambda value: pa.array(np.bincount(doc, value[word], len(ids)))
        return pa.table({
            "doc_id": ids, "held_out": held, "n_tokens": lengths, "n_known": total(seen > 0).cast(pa.int64()),
            "base_score": total(np.log10(seen + 1.0) - room), "score": np.concatenate(scores)})

    rows = chunks.select("chunk", "part", "doc_ids", "held_out", "n_tokens", "word", "words")
    done = rows.groupBy("chunk").cogroup(counts.union(scores).groupBy("chunk")).applyInArrow(
        summed, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double")
    return done.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language-model score of every document, learned outside a held-out seventh."""
    docs = documents(spark, base_dir)
    return score_documents(docs.withColumn("held_out", fold(F.col("doc_id"), 7) == 2))
