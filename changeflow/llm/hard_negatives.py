"""Hard negatives for contrastive training, by exact inner products.

For an anchor and one of its positives, hard negatives are the rows of other labels
that score nearly as high as the positive.  Scores are exact integer inner products.

Components are rounded down to integers, whose bits lie in planes: plane ``b`` of a row
holds bit ``b`` of each component, eight components to a byte.  For every group of eight
dimensions, an anchor has a table of the 256 sums of its components' subsets, so a byte
of a plane looks up the inner product of eight dimensions at once.  Planes are added
from the highest down, doubling the score before each; the highest one holds the signs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow.llm.common import load_model, pack_model
from changeflow.session import work_dir

#: Anchors whose tables a task holds at a time.
ANCHOR_BLOCK = 1024
#: Rows that are scored at a time.
ROWS = 512
#: Scores of rows within this size fit 64-bit numbers for up to 32,768 dimensions.
LARGEST = 2**23


def packed_rows(vectors: DataFrame, scale: int) -> tuple[DataFrame, int]:
    """Rows that take part as ``vec_id, label, planes``, and the number of planes."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) * scale < LARGEST))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()
    rows = vectors.where(usable).where(finite).select("vec_id", "label", whole.alias("x"))
    low, high, width = rows.agg(F.min(F.array_min("x")), F.max(F.array_max("x")), F.max(F.size("x"))).first()
    count = 1 + max(int(high or 0).bit_length(), int(-(low or 0)).bit_length())
    groups = max(1, -(-(width or 0) // 8))

    @F.arrow_udf("binary")
    def planes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            full = np.zeros((len(column), groups * 8), np.int64)
            sizes = np.diff(column.offsets.to_numpy())
            full[np.arange(groups * 8) < sizes[:, None]] = column.flatten().to_numpy()
            bits = (full[:, None, :] >> np.arange(count - 1, -1, -1)[:, None]) & 1
            packed = np.packbits(bits.astype(np.uint8), axis=2, bitorder="little")
            yield pa.array([row.tobytes() for row in packed], pa.binary())

    return rows.select("vec_id", F.col("label").cast("long").alias("label"), planes("x").alias("planes")), count


def unpack(planes: np.ndarray) -> np.ndarray:
    """The integers of rows given as bytes by row, plane and group."""
    bits = np.unpackbits(planes, axis=2, bitorder="little").astype(np.int64)
    worth = 1 << np.arange(planes.shape[1] - 1, -1, -1)
    worth[0] = -worth[0]
    return np.tensordot(bits, worth, ([1], [0]))


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Sums of all subsets of eight components: by group, subset and anchor."""
    parts = anchors.reshape(len(anchors), -1, 8)
    sums = np.zeros((parts.shape[1], 256, len(anchors)), np.int64)
    for k in range(8):
        sums[:, 1 << k : 2 << k] = sums[:, : 1 << k] + parts[:, :, k].T[:, None, :]
    return sums


def scores(planes: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Inner products of rows (bytes by row, plane and group) with anchors."""
    total = np.zeros((len(planes), sums.shape[2]), np.int64)
    for plane in range(planes.shape[1]):
        if plane:
            total <<= 1
        for group in range(planes.shape[2]):
            found = sums[group][planes[:, plane, group]]
            total += found if plane else -found
    return total


def _blocks(batches: Iterator[pa.RecordBatch], planes: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            part = batch.slice(start, ROWS)
            packed = np.frombuffer(b"".join(part["planes"].to_pylist()), np.uint8).reshape(part.num_rows, planes, -1)
            yield part["vec_id"].to_numpy(), part["label"].to_numpy(), packed


class _Best:
    """The first few rows of each list, by falling score and then by rising id."""

    def __init__(self, lists: int, size: int):
        self.size, self.held = size, np.zeros((0, 3), np.int64)  # list, score, id
        self.bar = np.full(lists, np.iinfo(np.int64).min)  # lower scores cannot enter any more

    def add(self, where: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        held = np.concatenate([self.held, np.stack([where, score, ids], axis=1)])
        held = held[np.lexsort((held[:, 2], -held[:, 1], held[:, 0]))]
        first = np.searchsorted(held[:, 0], held[:, 0])
        place = np.arange(len(held)) - first
        self.held = held[place < self.size]
        last = held[place == self.size - 1]
        self.bar[last[:, 0]] = last[:, 1]


def _nearest_positives(rows: DataFrame, model: bytes, planes: int, count: int) -> DataFrame:
    """Best rows of each anchor's own label in every task: ``anchor, score, vec_id``."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, anchors = load_model(model)  # ordered by label
        sums, best = subset_sums(anchors), _Best(len(ids), count)
        for row_ids, row_labels, packed in _blocks(batches, planes):
            for label in np.unique(row_labels):
                start, end = np.searchsorted(labels, [label, label + 1])
                mine = np.flatnonzero(row_labels == label)
                if start == end:
                    continue
                found = scores(packed[mine], sums[:, :, start:end])
                row, anchor = np.nonzero((found >= best.bar[start:end]) & (row_ids[mine][:, None] != ids[start:end]))
                best.add(anchor + start, found[row, anchor], row_ids[mine][row])
        yield pa.RecordBatch.from_arrays([pa.array(best.held[:, k]) for k in range(3)], ["anchor", "score", "vec_id"])

    return rows.mapInArrow(search, "anchor long, score long, vec_id long")


def _nearest_negatives(rows: DataFrame, model: bytes, planes: int, count: int, share: tuple[int, int]) -> DataFrame:
    """Best rows of other labels under each positive in every task: ``pair, score, vec_id``."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels, anchors, pairs = load_model(model)  # pairs: anchor, place among its positives, score
        sums, best = subset_sums(anchors), _Best(len(pairs), count)
        rounds = [np.flatnonzero(pairs[:, 1] == place) for place in np.unique(pairs[:, 1])]
        for row_ids, row_labels, packed in _blocks(batches, planes):
            found = scores(packed, sums)
            other = row_labels[:, None] != labels
            for chosen in rounds:
                anchor, top = pairs[chosen, 0], pairs[chosen, 2]
                score = found[:, anchor]
                fits = (score <= top) & (score >= best.bar[chosen]) & (share[1] * score >= share[0] * top) & other[:, anchor]
                row, pair = np.nonzero(fits)
                best.add(chosen[pair], score[row, pair], row_ids[row])
        yield pa.RecordBatch.from_arrays([pa.array(best.held[:, k]) for k in range(3)], ["pair", "score", "vec_id"])

    return rows.mapInArrow(search, "pair long, score long, vec_id long")


def _first(found: DataFrame, group: str, count: int) -> DataFrame:
    order = Window.partitionBy(group).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   scale: int = 256, share: tuple[int, int] = (80, 100), anchor_block: int = ANCHOR_BLOCK) -> DataFrame:
    """Rows of other labels that score close below each anchor's positives.

    ``vectors`` has ``vec_id``, ``embedding`` and an integer ``label``; ``is_anchor``
    tells by id and label which rows are anchors.  Components count as
    ``floor(scale * x)``.  An anchor's positives are its first rows of the same label, and a positive's negatives the first
    rows of other labels whose score is at most the positive's and at least
    ``share[0] / share[1]`` of it, both by falling score, then by rising ``vec_id``.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    Pairs without a negative give no row.  Rows with a null id, label, vector or
    component take no part, nor do those with a component that is not finite or reaches
    ``LARGEST`` after scaling.  Shorter vectors count as if filled up with zeros.
    Repeated rows are candidates each; an id that repeats among the anchors is one
    anchor, with its least label and vector, and never its own positive.  An empty
    table gives an empty result, and other columns are ignored.

    Every anchor meets every row, in blocks: ``anchor_block`` anchors at a time go to all
    tasks, and each task returns only its own best rows.
    """
    spark = vectors.sparkSession
    folder = work_dir(spark, "hard_negatives")
    rows, planes = packed_rows(vectors, scale)
    rows.write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    anchors = rows.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "planes")).alias("v")).select("vec_id", "v.*")
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], result).write.parquet(f"{folder}/found/block=0")
    last, block = None, 0
    while True:
        left = anchors if last is None else anchors.where(F.col("vec_id") > last)
        held = left.orderBy("vec_id").limit(anchor_block).collect()
        if not held:
            break
        last, block = held[-1].vec_id, block + 1
        held.sort(key=lambda r: r.label)
        ids, labels = (np.array([r[k] for r in held], np.int64) for k in (0, 1))
        packed = np.frombuffer(b"".join(bytes(r.planes) for r in held), np.uint8).reshape(len(held), planes, -1)
        values = unpack(packed)
        near = _first(_nearest_positives(rows, pack_model((ids, labels, values)), planes, positives), "anchor", positives)
        pairs = near.select("anchor", "rank", "score", "vec_id").collect()
        if not pairs:
            continue
        table = np.array([(p.anchor, p.rank, p.score) for p in pairs], np.int64)
        found = _first(_nearest_negatives(rows, pack_model((labels, values, table)), planes, negatives, share), "pair", negatives)
        named = spark.createDataFrame(
            [(k, int(ids[p.anchor]), p.vec_id, p.score) for k, p in enumerate(pairs)],
            "pair long, anchor_id long, positive_id long, positive_score long")
        found.join(F.broadcast(named), "pair").select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")).write.parquet(f"{folder}/found/block={block}")
    return spark.read.schema(result).parquet(f"{folder}/found").drop("block")
