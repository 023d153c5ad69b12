import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from changeflow.llm import suffix_tree


def tokens(text):
    return [*(text or "").encode().lower().split(), b"\n"]


def test_base_counts_match_brute_force(spark, odd_docs):
    docs = odd_docs.drop("score").withColumn("held_out", F.col("doc_id").isin(1, 7))
    found = suffix_tree.score_documents(docs).collect()
    rows = docs.collect()
    learned = Counter(t for r in rows if not r.held_out for t in tokens(r.text))
    total, kinds = sum(learned.values()), len(learned)
    wanted = sorted(
        (len(t), sum(learned[x] > 0 for x in t), round(sum(math.log10((learned[x] + 1) / (total + kinds + 1)) for x in t), 6))
        for t in (tokens(r.text) for r in rows))
    assert sorted((r.n_tokens, r.n_known, round(r.base_score, 6)) for r in found) == wanted
    assert {r.train_tokens for r in found} == {total}
    assert all(r.score < 0 for r in found)
    assert suffix_tree.score_documents(docs.limit(0)).count() == 0


def window(context, byte):
    return int.from_bytes(context[-suffix_tree.DEPTH :] + byte, "big")


def test_next_byte_distributions_sum_to_one(spark):
    text = b"there then other there then there \n" * 20
    learned = Counter(window(text[max(k - 6, 0) : k], text[k : k + 1]) for k in range(len(text)))
    contexts = [b" there", b"r then", b"zzzthe", b"zzzzzz"]
    every = {window(c, bytes([b])): 0 for c in contexts for b in range(256)}
    rows = spark.createDataFrame(list((every | learned).items()), "window long, n long")
    score = {r.window: r.score for r in suffix_tree.score_windows(rows).collect()}
    for context in contexts:
        assert np.isclose(sum(10.0 ** score[window(context, bytes([b]))] for b in range(256)), 1, atol=1e-4)
    assert score[window(b"zzzthe", b"r")] > score[window(b"zzzzzz", b"r")] > score[window(b"zzzzzz", b"q")]


def test_every_diverging_context_is_kept(spark):
    # Only the first of six bytes tells the next one, in each of 30,000 contexts.
    rows = [(window(bytes([65 + k % 2]) + b"%05d" % (k // 2), bytes([97 + k % 2])), 40) for k in range(30_000)]
    scored = suffix_tree.score_windows(spark.createDataFrame(rows, "window long, n long"))
    assert scored.count() == 30_000
    assert scored.agg(F.min("score")).first()[0] > math.log10(0.9)


def tree_scores(learned):
    """Scores of windows by the definition, one context after the other."""
    levels = []
    for length in range(suffix_tree.DEPTH + 1):
        level = defaultdict(Counter)
        for w, n in learned.items():
            w &= (1 << 8 * (length + 1)) - 1
            level[w >> 8][w & 255] += n
        levels.append(level)

    def score(w):
        p = 1 / 256
        for length, level in enumerate(levels):
            following = level[(w & ((1 << 8 * (length + 1)) - 1)) >> 8]
            total, room = sum(following.values()), max(sum(n > 0 for n in following.values()), 1)
            if length:
                shorter = levels[length - 1][(w & ((1 << 8 * length) - 1)) >> 8]
                share = lambda b: shorter[b] / sum(shorter.values())
                if sum(n * math.log2(n / total / share(b)) for b, n in following.items() if n) < suffix_tree.DIVERGENCE:
                    continue
            p = (following[w & 255] + room * p) / (total + room)
        return math.log10(p)

    return {w: score(w) for w in learned}


def test_scores_equal_a_tree_grown_in_one_place(spark):
    random.seed(6)
    text = " ".join(random.choices(["there", "then", "other", "hen", "her", "é", "tether"], [9, 7, 5, 3, 2, 2, 1], k=900)).encode()
    learned = Counter(window(text[max(k - 6, 0) : k], text[k : k + 1]) for k in range(len(text)))
    learned.update({window(b"unseen"[:k], b"t"): 0 for k in range(7)})
    rows = suffix_tree.score_windows(spark.createDataFrame(list(learned.items()), "window long, n long")).collect()
    wanted = tree_scores(learned)
    assert len(rows) == len(wanted) and all(math.isclose(r.score, wanted[r.window], rel_tol=1e-5) for r in rows)


def test_long_contexts_are_not_stored_by_length(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(suffix_tree, "work_dir", lambda _, name: str(tmp_path / name))
    rows = spark.range(50_000).selectExpr("id * 4294967296 + 1633771873 AS window", "1L AS n")  # all end in "aaaa"
    assert suffix_tree.score_windows(rows).count() == 50_000
    assert sum(pq.ParquetFile(f).metadata.num_rows for f in (tmp_path / "levels").glob("*/*.parquet")) < 100


def test_windows_of_a_chunk_are_made_a_few_texts_at_a_time(monkeypatch):
    monkeypatch.setattr(suffix_tree, "SLICE", 50)
    lengths = [1, 30, 200, 1, 49, 50, 7]
    text, starts = bytes(k % 251 for k in range(sum(lengths))), np.cumsum([0, *lengths[:-1]])
    found = list(suffix_tree._sliced(text, starts))
    assert len(found) > 2
    assert np.array_equal(np.concatenate([windows for *_, windows in found]), suffix_tree._windows(text, starts))


def test_word_order_and_spelling_count(spark):
    said = "the old cat sat on the warm mat while it rained"
    texts = [said] * 60 + [" ".join(reversed(said.split())), said, said.replace("warm", "warmed"), said.replace("warm", "wqxzkj")]
    docs = spark.createDataFrame([(k, t, k >= 60) for k, t in enumerate(texts)], "doc_id long, text string, held_out boolean")
    score = {r.doc_id: r.score for r in suffix_tree.score_documents(docs).collect()}
    assert score[61] > score[60] + 1
    assert score[61] > score[62] > score[63] + 1


def test_held_out_texts_score_above_single_tokens(spark):
    random.seed(5)
    parts = ["ka", "lo", "mi", "ter", "un", "sha"]
    text = lambda: " ".join("".join(random.choices(parts, k=random.randrange(1, 4))) for _ in range(60))
    docs = spark.createDataFrame([(k, text(), k % 7 == 2) for k in range(300)], "doc_id long, text string, held_out boolean")
    row = suffix_tree.score_documents(docs).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert row[0] > row[1] * 1.02


def test_chunks_of_one_task_are_read_one_by_one(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(suffix_tree, "CHUNK", 2_000)
    monkeypatch.setattr(suffix_tree, "work_dir", lambda _, name: str(tmp_path / name))
    docs = spark.range(40).selectExpr("id AS doc_id", "repeat(concat('word', id, ' '), 50) AS text", "id % 7 = 2 AS held_out")
    assert suffix_tree.score_documents(docs.coalesce(1)).count() == 40
    (stored,) = (tmp_path / "words" / "chunks").glob("*.parquet")
    held = pq.ParquetFile(stored).metadata
    assert held.num_rows > 5
    assert all(held.row_group(k).num_rows == 1 for k in range(held.num_row_groups))


def test_no_stored_row_holds_most_windows_of_a_chunk(spark):
    rng = np.random.default_rng(3)
    texts = [(k, bytes(rng.integers(97, 123, 2000).astype(np.uint8)).decode(), False) for k in range(20)]
    columns = ", ".join(f"{name} {kind}" for name, (kind, _) in suffix_tree._CHUNKS.items())
    docs = spark.createDataFrame(texts, "doc_id long, text string, held_out boolean").coalesce(1)
    rows = docs.mapInArrow(suffix_tree._chunk_rows(64), columns).collect()
    assert sum(len(r.windows or []) for r in rows) == 64
    windows = [sum(len(suffix_tree._from_planes(x, "<i8")) for x in r.windows or []) for r in rows]
    assert max(windows) < sum(windows) / 4


def test_packed_numbers_take_less_room_where_their_bytes_are_uneven():
    numbers = np.random.default_rng(4).geometric(0.3, 10_000).astype("<i8")
    packed = suffix_tree._to_planes(numbers)
    assert len(packed) < len(numbers) / 2
    assert (suffix_tree._from_planes(packed, "<i8") == numbers).all()
    assert len(suffix_tree._from_planes(suffix_tree._to_planes(numbers[:0]), "<i8")) == 0
