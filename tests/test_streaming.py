import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from changeflow.operators.changelog import apply_changes
from changeflow.plans import club, logs, premium, words
from changeflow.schemas import CLUB_LOGS, LOGS, PREMIUM_LOGS, TEXT_LINE_SCHEMA
from changeflow.streaming import changelogs as cs
from changeflow.streaming import words as word_stream
from changeflow.streaming.common import topic_stream
from tests import oracle


def chunk_topics(src: str, dst: str, names, parts: int, upto: int | None = None, order=("ktime",)):
    """Copy topics into ``parts`` chunk files each, in arrival order; write chunks < upto."""
    os.makedirs(dst, exist_ok=True)
    for name in names:
        t = pq.read_table(os.path.join(src, f"{name}.parquet"))
        t = t.sort_by([(c, "ascending") for c in order])
        n = t.num_rows
        for i in range(parts if upto is None else upto):
            lo, hi = i * n // parts, (i + 1) * n // parts
            pq.write_table(t.slice(lo, hi - lo), os.path.join(dst, f"{name}.{i:05d}.parquet"))


def test_current_state_stream_with_restart(spark, sf001, tmp_path):
    src, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    chunk_topics(sf001, src, LOGS, parts=4, upto=2)
    cs.start_current_state(cs.logs_stream(spark, src, LOGS, max_files_per_trigger=3), out, ck)
    chunk_topics(sf001, src, LOGS, parts=4)  # later chunks arrive; earlier files are rewritten unchanged
    cs.start_current_state(cs.logs_stream(spark, src, LOGS, max_files_per_trigger=3), out, ck)
    oracle.assert_same_rows(oracle.rows_of_spark(cs.current_from_state(spark, out)),
                            oracle.rows_of_spark(logs.current_rows(spark, sf001)))


def _messages(spark, out_dir):
    ch = spark.read.parquet(os.path.join(out_dir, "changelog"))
    return ch


@pytest.mark.parametrize("which", ["premium", "club"])
def test_report_changelog_stream(spark, sf001, tmp_path, which):
    src, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    names = PREMIUM_LOGS if which == "premium" else CLUB_LOGS
    spec = cs.premium_spec(spark) if which == "premium" else cs.club_spec(spark)
    chunk_topics(sf001, src, names, parts=3)
    cs.start_report_changelog(cs.logs_stream(spark, src, names, max_files_per_trigger=1), out, ck, spec)
    final = cs.final_totals(spark, out)
    batch = (premium.proposal_premium_report(spark, sf001) if which == "premium"
             else club.club_qualification_report(spark, sf001).withColumnRenamed("cases", "sumIPIFPS"))
    oracle.assert_same_rows(oracle.rows_of_spark(final), oracle.rows_of_spark(batch))
    # applying every batch's changes in order rebuilds the final report
    ch = _messages(spark, out)
    ids = sorted(int(d.split("=")[1]) for d in os.listdir(os.path.join(out, "changelog")) if d.startswith("batch_id="))
    assert ids == [0, 1, 2]
    state = spark.createDataFrame([], "agntnum string, sumIPIFPS double")
    for b in ids:
        state = apply_changes(state, ch.where(F.col("batch_id") == b).drop("batch_id"))
        state = spark.createDataFrame(state.collect(), "agntnum string, sumIPIFPS double")
    oracle.assert_same_rows(oracle.rows_of_spark(state), oracle.rows_of_spark(batch))
    # within a batch's output a withdrawal precedes the addition of the same agent
    for b in ids:
        rows = ch.where(F.col("batch_id") == b).collect()
        seen = {}
        for r in rows:
            if r.status:
                seen[r.agntnum] = True
            else:
                assert r.agntnum not in seen
    topic = spark.read.parquet(os.path.join(out, "topic")).collect()
    for r in topic:
        m = json.loads(r.message)
        assert m["payload"]["agntnum"] == r.agntnum


def test_replayed_batch_rewrites_same_output(spark, sf001, tmp_path):
    src, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    chunk_topics(sf001, src, PREMIUM_LOGS, parts=2)
    rep = cs.premium_spec(spark)
    cs.start_report_changelog(cs.logs_stream(spark, src, PREMIUM_LOGS, max_files_per_trigger=1), out, ck, rep)
    before = oracle.rows_of_spark(spark.read.parquet(os.path.join(out, "changelog")))
    commits = os.path.join(ck, "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    for f in (str(last), f".{last}.crc"):  # as if the job stopped before committing
        if os.path.exists(os.path.join(commits, f)):
            os.remove(os.path.join(commits, f))
    cs.start_report_changelog(cs.logs_stream(spark, src, PREMIUM_LOGS, max_files_per_trigger=1), out, ck, rep)
    after = oracle.rows_of_spark(spark.read.parquet(os.path.join(out, "changelog")))
    oracle.assert_same_rows(before, after)


def test_word_count_stream_with_restart(spark, sf01, tmp_path):
    src, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    chunk_topics(sf01, src, ["text_lines"], parts=4, upto=2, order=("received_at", "line_id"))

    def lines():
        return topic_stream(spark, src, "text_lines", TEXT_LINE_SCHEMA, max_files_per_trigger=1)

    word_stream.start_word_count(lines(), out, ck)
    chunk_topics(sf01, src, ["text_lines"], parts=4, order=("received_at", "line_id"))
    word_stream.start_word_count(lines(), out, ck)
    got = word_stream.current_counts(spark, out)
    exp = words.word_count(spark, sf01).where("word <> ''")
    oracle.assert_same_rows(oracle.rows_of_spark(got), oracle.rows_of_spark(exp))


def test_ingest_stream_splits_typed_and_quarantine(spark, odd_dir, tmp_path):
    src, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    chunk_topics(odd_dir, src, LOGS, parts=2)
    cs.start_ingest(cs.logs_stream(spark, src, LOGS, max_files_per_trigger=4), out, ck)
    quarantine = spark.read.parquet(os.path.join(out, "quarantine"))
    for log in LOGS:
        n = spark.read.parquet(f"{odd_dir}/{log}.parquet").count()
        typed = cs.read_typed(spark, out, log)
        assert typed.count() + quarantine.where(F.col("log") == log).count() == n
    exp = logs.quarantine(spark, odd_dir)
    oracle.assert_same_rows(oracle.rows_of_spark(quarantine.drop("batch_id")), oracle.rows_of_spark(exp))


@pytest.mark.parametrize("which", ["premium", "club"])
def test_incremental_batches_match_batch_report(spark, sf01, odd_dir, tmp_path, which):
    for k, base in enumerate((sf01, odd_dir)):
        src, out, ck = str(tmp_path / f"in{k}"), str(tmp_path / f"out{k}"), str(tmp_path / f"ck{k}")
        names = PREMIUM_LOGS if which == "premium" else CLUB_LOGS
        others = [n for n in names if n != "acct_period_log"]
        chunk_topics(base, src, ["acct_period_log"], parts=1)
        chunk_topics(base, src, others, parts=4)
        spec = cs.premium_spec(spark) if which == "premium" else cs.club_spec(spark)
        cs.start_report_changelog(cs.logs_stream(spark, src, names, max_files_per_trigger=1), out, ck, spec)
        batches = sorted(os.listdir(os.path.join(out, "totals")))
        assert len([b for b in batches if b.startswith("batch_id=")]) == 4
        batch = (premium.proposal_premium_report(spark, base) if which == "premium"
                 else club.club_qualification_report(spark, base).withColumnRenamed("cases", "sumIPIFPS"))
        oracle.assert_same_rows(oracle.rows_of_spark(cs.final_totals(spark, out)), oracle.rows_of_spark(batch))
        # every intermediate version equals the batch report over the messages read so far
        ch = spark.read.parquet(os.path.join(out, "changelog"))
        state = spark.createDataFrame([], "agntnum string, sumIPIFPS double")
        for b in range(4):
            state = apply_changes(state, ch.where(F.col("batch_id") == b).drop("batch_id"))
            state = spark.createDataFrame(state.collect(), "agntnum string, sumIPIFPS double")
            t = spark.read.parquet(os.path.join(out, "totals", f"batch_id={b}"))
            oracle.assert_same_rows(oracle.rows_of_spark(state), oracle.rows_of_spark(cs.report_of(t, "sumIPIFPS")))
