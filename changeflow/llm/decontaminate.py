"""Find benchmark passages in a training corpus with a positional inverted index.

Every run of ten consecutive words of a benchmark item is a window.  The corpus
frequencies of all benchmark words show the two rarest words of each window; postings
(document, position) of these words form the stored index.  Looking up both words,
shifting their positions by their places in the window and intersecting the lists
leaves the few places where the window can begin, which are then compared word for word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.common import documents, lower_ascii, small, whole_text
from changeflow.session import work_dir

WINDOW = 10

_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Words of a text: runs of letters, digits and non-ASCII, with A-Z lower-cased."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.array_remove(F.split(F.when(plain, F.lower(text)).otherwise(lower_ascii(text)), _GAP), "")


def phrase_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Windows of the items: ``item_id, phrase`` (its words, in order)."""
    found = benchmark.select("item_id", words(whole_text()).alias("w")).where("size(w) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - (window - 1), F.lit(1)))
    return found.select("item_id", "w", F.explode(starts).alias("at")).select(
        "item_id", F.slice("w", F.col("at"), window).alias("phrase")).distinct()


def _key() -> Column:
    """One number for a document's id and text."""
    return F.xxhash64("doc_id", whole_text()).alias("doc")


def _exploded(docs: DataFrame) -> DataFrame:
    return docs.select(_key(), words(whole_text()).alias("w")).select("doc", "w", F.posexplode("w").alias("pos", "term"))


def rarest_terms(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """The two rarest words of each phrase and their places: ``phrase, phrase_id, terms``.

    Phrases with a word that the corpus lacks cannot occur and are left out.
    """
    placed = phrases.select("phrase", F.posexplode("phrase").alias("place", "term"))
    wanted = small(placed.select("term").distinct().checkpoint())
    seen = _exploded(docs).select("term").join(wanted, "term").groupBy("term").count()
    listed = F.sort_array(F.collect_list(F.struct("count", "place", "term")))
    return placed.join(seen, "term").groupBy("phrase").agg(listed.alias("terms")).where("size(terms) = size(phrase)").select(
        "phrase", F.xxhash64("phrase").alias("phrase_id"), F.slice("terms", 1, 2).alias("terms"))


def wanted_terms(rare: DataFrame) -> DataFrame:
    """All rare words, and whether a phrase has none rarer: ``term, leading``."""
    return rare.select(F.posexplode("terms.term").alias("rank", "term")).groupBy("term").agg((F.min("rank") == 0).alias("leading"))


def positional_index(docs: DataFrame, terms: DataFrame, window: int = WINDOW) -> DataFrame:
    """Postings of the :func:`wanted_terms` in the corpus: ``doc, term, pos``.

    Postings of leading words also have ``around``, the words up to a window before and
    after, of which ``lead`` come before.
    """
    lead = F.least(F.col("pos"), F.lit(window - 1))
    return _exploded(docs).join(terms, "term").select(
        "doc", "term", "pos", lead.alias("lead"),
        F.when(F.col("leading"), F.slice("w", F.col("pos") - lead + 1, lead + window)).alias("around"))


def _looked_up(index: DataFrame, rare: DataFrame, which: int) -> DataFrame:
    """Postings of each phrase's rarest (0) or second rarest (1) word, with the start
    of the phrase that they imply."""
    chosen = F.coalesce(F.get("terms", F.lit(which)), F.get("terms", F.lit(0)))
    lists = rare.select("phrase_id", chosen["term"].alias("term"), chosen["place"].alias("place"))
    found = index.join(small(lists.checkpoint()), "term").withColumn("start", F.col("pos") - F.col("place")).where("start >= 0")
    return found.select("doc", "phrase_id", "start", "place", "lead", "around")


def phrase_matches(index: DataFrame, rare: DataFrame) -> DataFrame:
    """Exact occurrences of phrases: ``doc, phrase`` and ``start``."""
    second = _looked_up(index, rare, 1).select("doc", "phrase_id", "start")
    both = _looked_up(index, rare, 0).join(second, ["doc", "phrase_id", "start"], "left_semi")
    begins = F.col("lead") - F.col("place") + 1
    return both.join(small(rare.select("phrase_id", "phrase")), "phrase_id").where(
        F.slice("around", begins, F.size("phrase")) == F.col("phrase")).select("doc", "phrase", "start").distinct()


def proximity_matches(index: DataFrame, rare: DataFrame, slack: int) -> DataFrame:
    """Places where a phrase's two rarest words stand at most ``slack`` words from
    their distance in the phrase: ``doc, phrase`` and ``start``."""
    cell = lambda at: F.floor(at / (slack + 1))
    near = _looked_up(index, rare, 1).select("doc", "phrase_id", F.col("start").alias("second"))
    near = near.select("*", F.explode(F.sequence(cell(F.col("second") - slack), cell(F.col("second") + slack))).alias("cell"))
    joined = _looked_up(index, rare, 0).withColumn("cell", cell(F.col("start"))).join(near, ["doc", "phrase_id", "cell"])
    close = joined.where(F.abs(F.col("start") - F.col("second")) <= slack).select("doc", "phrase_id", "start").distinct()
    return close.join(small(rare.select("phrase_id", "phrase")), "phrase_id").select("doc", "phrase", "start")


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Overlap of every document with the benchmark.

    Returns ``doc_id, n_words, n_hit`` (words inside any occurring window), ``n_items``
    and ``items`` (the items such windows belong to, sorted).  Items shorter than the
    window count whole; items and texts without a word match nothing.  Nulls count as
    empty texts, repeated rows each get a row, null ids are kept, and an empty table on
    either side gives zero overlap.  Other columns are ignored.
    """
    every = docs.select(
        "doc_id", _key(), F.regexp_count(whole_text(), F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")).cast("long").alias("n_words"))
    items = phrase_windows(benchmark, window).withColumn("item_id", F.col("item_id").cast("string")).checkpoint()
    rare = rarest_terms(docs, items.select("phrase").distinct()).checkpoint()
    stored = work_dir(docs.sparkSession, "postings")
    positional_index(docs, small(wanted_terms(rare)), window).write.parquet(stored)
    found = phrase_matches(docs.sparkSession.read.parquet(stored), rare).checkpoint()
    hit = (
        found.select("doc", F.explode(F.sequence("start", F.col("start") + F.size("phrase") - 1)).alias("pos"))
        .distinct().groupBy("doc").agg(F.count("*").alias("n_hit")))
    named = (
        found.select("doc", "phrase").distinct().join(small(items), "phrase").groupBy("doc")
        .agg(F.sort_array(F.collect_set("item_id")).alias("items")))
    return every.join(hit.join(named, "doc"), "doc", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def document_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark overlap of every document, with a digest of the items found in it."""
    found = contamination(documents(spark, base_dir), spark.read.parquet(f"{base_dir}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))
