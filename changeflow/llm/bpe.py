"""Byte-level BPE encoding and decoding of whole texts.

Texts are split into pieces without a regular expression.  Every code point gets a
class, every class is a function on the states of a small automaton, and because
composing such functions is associative, a blocked prefix scan finds the state at all
positions at once with array operations.  A table then says where pieces begin.  Each
piece is encoded by merging byte pairs in rank order, with a cache of pieces.

The split is that of the pattern
``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from changeflow.llm.common import documents, load_model, text_parts, whole_text

RANK_FILE = "byte_bpe_50k.tiktoken"

# Classes of code points: letter, number, other; an apostrophe that could open a
# contraction of one or two letters; white space inside a run or ending the text, a
# space right before something visible, other white space there; and a text's end.
LETTER, NUMBER, OTHER, SHORT, LONG, SPACE, JOINING, BREAKING, END = range(9)
# States: a piece must begin; inside letters, numbers, others, white space; after a
# joining space; one or two letters of a contraction to come.
FRESH, LETTERS, NUMBERS, OTHERS, SPACES, JOINED, ONE, TWO = range(8)

#: Code points of the White_Space property.
WHITE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

BLOCK = 256
#: Code points handled together; longer texts are scanned on their own.
CHUNK = 1 << 18
CACHED_PIECES = 200_000
#: Pieces of more bytes are merged with a heap.
LONG_PIECE = 64


def _step(state: int, kind: int) -> tuple[int, bool]:
    """Next state, and whether a piece begins at this code point."""
    if kind == END:
        return FRESH, True
    if state in (ONE, TWO):
        return (FRESH if state == ONE else ONE), False
    if kind in (SHORT, LONG):
        if state in (OTHERS, JOINED):
            return OTHERS, False
        return (ONE if kind == SHORT else TWO), True
    if kind in (LETTER, NUMBER, OTHER):
        inside = {LETTER: LETTERS, NUMBER: NUMBERS, OTHER: OTHERS}[kind]
        return inside, state not in (inside, JOINED)
    if kind == SPACE:
        return SPACES, state != SPACES
    return (JOINED if kind == JOINING else FRESH), True


@lru_cache(1)
def _tables() -> tuple[np.ndarray, ...]:
    """Class of each code point; then the automaton's functions: how they compose,
    what they map each state to, and where pieces begin by state and class."""
    kinds = np.fromiter(({"L": LETTER, "N": NUMBER}.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8)
    kinds[WHITE] = SPACE
    functions = [tuple(_step(s, k)[0] for s in range(8)) for k in range(9)]
    functions = list(dict.fromkeys(functions))
    of_kind = np.array([functions.index(tuple(_step(s, k)[0] for s in range(8))) for k in range(9)], np.uint16)
    known = {f: k for k, f in enumerate(functions)}
    for f in functions:  # grows until closed under composition
        for g in list(functions[:9]):
            both = tuple(g[s] for s in f)
            if both not in known:
                known[both] = len(functions)
                functions.append(both)
    compose = np.array([[known.setdefault(tuple(g[s] for s in f), -1) for g in functions] for f in functions], np.int32)
    begins = np.array([[_step(s, k)[1] for k in range(9)] for s in range(8)])
    return kinds, of_kind, compose.astype(np.uint16).ravel(), np.array(functions, np.uint8).ravel(), begins.ravel()


def _scan(functions: np.ndarray, compose: np.ndarray, count: int) -> np.ndarray:
    """Composition of all functions up to and including each position."""
    blocks = -(-len(functions) // BLOCK)
    padded = np.zeros(blocks * BLOCK, np.uint16)
    padded[: len(functions)] = functions
    lanes = np.ascontiguousarray(padded.reshape(blocks, BLOCK).T)
    for k in range(1, BLOCK):
        lanes[k] = compose.take(lanes[k - 1].astype(np.int32) * count + lanes[k])
    if blocks > 1:
        before = _scan(lanes[-1], compose, count)[:-1].astype(np.int32) * count
        lanes[:, 1:] = compose.take(before[None, :] + lanes[:, 1:])
    return lanes.T.ravel()[: len(functions)]


def split_pieces(texts: list[str]) -> list[list[str]]:
    """The pieces of each text, in order; together they are the text."""
    kinds, of_kind, compose, apply, begins = _tables()
    joined = "\0".join(texts) + "\0"
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    found = kinds.take(codes)
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    found[ends] = END
    white = found == SPACE
    last = np.flatnonzero(white[:-1] & ~white[1:] & (found[1:] != END))
    found[last] = np.where(codes[last] == 0x20, JOINING, BREAKING)
    for at in np.flatnonzero(codes == 0x27).tolist():
        if joined[at + 1] in "stmd":
            found[at] = SHORT
        elif joined[at + 1 : at + 3] in ("re", "ve", "ll"):
            found[at] = LONG
    prefix = _scan(of_kind.take(found), compose, len(apply) // 8)
    before = np.empty(len(found), np.int32)
    before[0] = FRESH
    before[1:] = apply.take(prefix[:-1].astype(np.int32) * 8 + FRESH)
    starts = np.flatnonzero(begins.take(before * 9 + found))
    cuts = np.searchsorted(starts, ends).tolist()
    at = starts.tolist()
    pieces = [joined[a:b] for a, b in zip(at, at[1:])]
    return [pieces[a:b] for a, b in zip([0, *(c + 1 for c in cuts)], cuts)]


class ByteBpe:
    """Encoder and decoder for a table of token ranks."""

    def __init__(self, rank_lines: bytes):
        pairs = (line.split() for line in rank_lines.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.lengths = np.array([len(t) for t in self.tokens], np.int64)
        self.decimals = [str(k) for k in range(len(self.tokens))]
        self.cache: dict[str, tuple[int, ...]] = {}

    def merge(self, piece: bytes) -> tuple[int, ...]:
        """Merge the adjacent pair of lowest rank, leftmost first, until none is left."""
        ranks = self.ranks
        if piece in ranks:
            return (ranks[piece],)
        if len(piece) > LONG_PIECE:
            return self._merge_long(piece)
        none = len(ranks)
        parts = [piece[k : k + 1] for k in range(len(piece))]
        pairs = [ranks.get(piece[k : k + 2], none) for k in range(len(piece) - 1)]
        while pairs and (least := min(pairs)) < none:
            at = pairs.index(least)
            parts[at] += parts.pop(at + 1)
            del pairs[at]
            if at:
                pairs[at - 1] = ranks.get(parts[at - 1] + parts[at], none)
            if at < len(pairs):
                pairs[at] = ranks.get(parts[at] + parts[at + 1], none)
        return tuple(map(ranks.__getitem__, parts))

    def _merge_long(self, piece: bytes) -> tuple[int, ...]:
        """The same with a heap of pairs, for pieces of many bytes."""
        ranks, size = self.ranks, len(piece)
        after, before = list(range(1, size + 1)), list(range(-1, size))
        heap = [(ranks[piece[k : k + 2]], k, k + 2) for k in range(size - 1) if piece[k : k + 2] in ranks]
        heapq.heapify(heap)
        gone = bytearray(size + 1)
        while heap:
            _, left, end = heapq.heappop(heap)
            if gone[left] or after[left] == size or after[after[left]] != end:
                continue
            gone[after[left]] = 1
            after[left] = end
            before[end] = left
            if end < size and (rank := ranks.get(piece[left : after[end]])) is not None:
                heapq.heappush(heap, (rank, left, after[end]))
            if left and (rank := ranks.get(piece[before[left] : end])) is not None:
                heapq.heappush(heap, (rank, before[left], end))
        ids, at = [], 0
        while at < size:
            ids.append(ranks[piece[at : after[at]]])
            at = after[at]
        return tuple(ids)

    def encode(self, texts: list[str]) -> Iterator[list[int]]:
        """Token ids of each text."""
        batch, size = [], 0
        for text in texts:
            batch.append(text)
            size += len(text)
            if size >= CHUNK:
                yield from self._encode(batch)
                batch, size = [], 0
        if batch:
            yield from self._encode(batch)

    def _encode(self, texts: list[str]) -> Iterator[list[int]]:
        cache = self.cache
        for pieces in split_pieces(texts):
            if len(cache) > CACHED_PIECES:
                cache.clear()
            for piece in set(pieces).difference(cache):
                cache[piece] = self.merge(piece.encode("utf-8", "surrogatepass"))
            yield list(chain.from_iterable(map(cache.__getitem__, pieces)))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))

    def offsets(self, ids: list[int]) -> np.ndarray:
        """Byte position in the text at which each token begins."""
        lengths = self.lengths.take(np.asarray(ids, np.int64))
        return np.cumsum(lengths) - lengths


def read_ranks(folder: str | None = None) -> bytes:
    """The rank table of a tokenizer folder, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


def decode_column(ids: Column, rank_lines: bytes) -> Column:
    """The bytes that token ids stand for."""

    @F.arrow_udf("binary")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = load_model(rank_lines, ByteBpe)
        for lists in batches:
            yield pa.array([coder.decode(x or []) for x in lists.to_pylist()], pa.binary())

    return decoded(ids)


def digest_column(text: Column, rank_lines: bytes) -> Column:
    """Token count, and digests of the ids and of the text decoded from them.

    The same encoding as :func:`encode_documents`, without moving the ids out of Python.
    """

    @F.arrow_udf("struct<n_tokens:bigint,ids_sha256:string,decoded_sha256:string>")
    def digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = load_model(rank_lines, ByteBpe)
        for texts in text_parts(batches):
            rows = []
            for ids in coder.encode([x or "" for x in texts.to_pylist()]):
                written = " ".join(map(coder.decimals.__getitem__, ids)).encode()
                rows.append((len(ids), hashlib.sha256(written).hexdigest(), hashlib.sha256(coder.decode(ids)).hexdigest()))
            counts, written, decoded = zip(*rows) if rows else ((), (), ())
            columns = [pa.array(counts, pa.int64()), pa.array(written, pa.string()), pa.array(decoded, pa.string())]
            yield pa.StructArray.from_arrays(columns, ["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests(text)


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut rows, whose last column is the text, where about ``CHUNK`` bytes of text are full."""
    if batch.num_rows:
        full = np.cumsum(pc.binary_length(batch.column(batch.num_columns - 1)).to_numpy().astype(np.int64)) // CHUNK
        cuts = [0, *(np.flatnonzero(np.diff(full)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def encode_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Documents with their ``token_ids`` and ``token_offsets`` (bytes) instead of the text.

    Null and empty texts give empty lists; every row is encoded by itself, so repeated
    rows, null ids and an empty table need no special care.  Other columns stay.
    """
    rank_lines = read_ranks(tokenizer_dir)
    kept = [c for c in docs.columns if c not in ("text", "token_ids", "token_offsets")]
    rows = docs.select(*(F.col(f"`{c}`") for c in kept), whole_text().alias("text"))
    schema = StructType([*rows.schema.fields[:-1]]).add("token_ids", ArrayType(IntegerType())).add("token_offsets", ArrayType(IntegerType()))
    kind = pa.list_(pa.int32())

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = load_model(rank_lines, ByteBpe)
        for batch in batches:
            for part in _parts(batch):
                ids = list(coder.encode(part.column(len(kept)).to_pylist()))
                starts = [coder.offsets(x) for x in ids]
                columns = [*part.columns[:-1], pa.array(ids, kind), pa.array(starts, kind)]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return rows.mapInArrow(encoded, schema)


def document_tokens(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of ids and decoded bytes for every document."""
    docs = documents(spark, base_dir)
    return docs.select("doc_id", digest_column(whole_text(), read_ranks(tokenizer_dir)).alias("d")).select("doc_id", "d.*")
