"""Column helpers shared by the corpus operators."""

from __future__ import annotations

import hashlib
import pickle
import zlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Tables that are small by nature are broadcast up to this many rows.
BROADCAST_ROWS = 200_000

#: Python code takes about this many bytes of text at a time.
PART_BYTES = 1 << 20

#: Words are runs of anything but ASCII white space.
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/labels.parquet")


def fold(key: Column, folds: int) -> Column:
    """A stable fold number 0..folds-1 of a key, from the CRC-32 of its text."""
    return F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(folds))


def whole_text(column: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only, leaving every other letter as written."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


#: The latest model of a Python worker, by the digest of its packed form.
_loaded: dict[bytes, Any] = {}


def load_model(packed: bytes, unpack: Callable[[bytes], Any] | None = None) -> Any:
    """A model packed by :func:`pack_model`, or in a form of its own that ``unpack`` reads.

    A Python worker keeps the latest one only, and drops it before it loads another.
    """
    key = hashlib.sha256(packed).digest()
    if key not in _loaded:
        drop_model()
        _loaded[key] = (unpack or unpack_model)(packed)
    return _loaded[key]


def drop_model() -> None:
    """Free the model that an earlier job has left in this Python worker."""
    _loaded.clear()


def pack_model(model: Any) -> bytes:
    """A fitted model of bounded size as bytes, to travel inside a column function."""
    return zlib.compress(pickle.dumps(model, protocol=pickle.HIGHEST_PROTOCOL), 1)


def unpack_model(packed: bytes) -> Any:
    return pickle.loads(zlib.decompress(packed))


@contextmanager
def short_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs run inside hand Python about ``PART_BYTES`` of rows at a time, where they would wait for 10,000 texts of any length."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name, None)
    spark.conf.set(name, str(PART_BYTES))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def text_parts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Batches of texts cut where about ``PART_BYTES`` are full, to bound a worker's memory."""
    for texts in batches:
        sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
        full = np.cumsum(sizes.astype(np.int64)) // PART_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(full)) + 1).tolist(), len(texts)]
        for start, end in zip(cuts, cuts[1:]):
            yield texts.slice(start, end - start)


def sampled(key: Column, rows: int, wanted: int) -> Column:
    """Keep about ``wanted`` of ``rows`` rows, always the same ones, by a hash of the key."""
    return F.pmod(F.xxhash64(key, F.lit(1)), F.lit(1_000_000)) < 1_000_000 * wanted / max(rows, 1)


def small(table: DataFrame) -> DataFrame:
    """The table, to be broadcast when its counted rows are few and joined as usual otherwise."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table
