"""Quality rules: a decision list learned from labelled texts, written as Spark conditions.

Features of a text are plain column expressions.  Rules are grown one condition at a
time: each step counts good and poor texts per feature interval in one aggregation and
adds the threshold with the best gain; a second part of the labelled rows then prunes
conditions that do not hold up.  Texts a rule covers are set aside before the next rule.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.common import WHITE_SPACE, documents, labels, sampled, whole_text

#: Words in a window that counts as repeated when the text has it twice.
REPEATED = 5
#: About this many labelled texts are learned from.
LABELLED = 50_000
CUTS = 32
MAX_RULES = 10
MAX_CONDITIONS = 3
#: Least share of poor texts among those a rule covers, on rows it was not grown on.
PRECISION = 0.9
FEATURES = ["symbol_share", "mark_share", "upper_share", "repeat_share", "dup_line_share", "word_length"]

#: Window hashes carry their position in the lowest bits.
_PLACE = (1 << 28) - 1


class Condition(NamedTuple):
    """``feature >= cut``, or below it."""

    feature: str
    above: bool
    cut: float

    def column(self) -> Column:
        return F.col(self.feature) >= self.cut if self.above else F.col(self.feature) < self.cut


Rule = tuple[Condition, ...]


def _covers(rule: Rule) -> Column:
    return reduce(and_, (c.column() for c in rule), F.lit(True))


def text_measures(docs: DataFrame) -> DataFrame:
    """Counts and shares of every text: ``doc_id``, the counts and :data:`FEATURES`.

    ``n_repeat_words`` counts words inside five-word windows that occur at least twice:
    windows are hashed, sorted so that equal ones meet, compared word for word, and the
    positions they cover are merged.
    """
    split = docs.select("doc_id", whole_text().alias("text")).withColumn(
        "w", F.array_remove(F.split("text", WHITE_SPACE), ""))

    def hashed(i: Column) -> Column:
        return F.xxhash64(*[F.get("w", i + k) for k in range(REPEATED)]).bitwiseAND(F.lit(~_PLACE)).bitwiseOR(i.cast("long"))

    starts = F.sequence(F.lit(0), F.size("w") - REPEATED)
    hashes = F.when(F.size("w") > REPEATED, F.sort_array(F.transform(starts, hashed))).otherwise(F.array().cast("array<bigint>"))
    split = split.withColumn("h", hashes)

    def window(x: Column) -> Column:
        return F.slice("w", x.bitwiseAND(F.lit(_PLACE)).cast("int") + 1, REPEATED)

    def same(x: Column, y: Column) -> Column:
        return F.coalesce((F.shiftright(x, 28) == F.shiftright(y, 28)) & (window(x) == window(y)), F.lit(False))

    def repeated(x: Column, i: Column) -> Column:
        return ((i > 0) & same(x, F.get("h", i - 1))) | same(x, F.get("h", i + 1))

    twice = F.sort_array(F.transform(F.filter("h", repeated), lambda x: x.bitwiseAND(F.lit(_PLACE))))
    none = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("words"))

    def cover(s: Column, at: Column) -> Column:
        return F.struct((at + REPEATED).alias("end"), (s["words"] + at + REPEATED - F.greatest(at, s["end"])).alias("words"))

    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counted = split.withColumn("lines", lines).select(
        "doc_id",
        F.size("w").cast("long").alias("n_words"),
        F.char_length(F.array_join("w", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.reduce(twice, none, cover, lambda s: s["words"]).alias("n_repeat_words"),
        F.size("lines").alias("n_lines"),
        F.regexp_count("text", F.lit(r"[!?]")).alias("n_marks"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).alias("n_upper"))
    chars, n = F.greatest("word_chars", F.lit(1)), F.greatest("n_words", F.lit(1))
    return counted.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (F.col("n_symbols") / chars).alias("symbol_share"), (F.col("n_marks") / n).alias("mark_share"),
        (F.col("n_upper") / chars).alias("upper_share"), (F.col("n_repeat_words") / n).alias("repeat_share"),
        (F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))).alias("dup_line_share"), (chars / n).alias("word_length"))


def _best_condition(rows: DataFrame, cuts: dict[str, list[float]]) -> Condition | None:
    """The threshold with the greatest gain in poor texts' share over ``rows(poor, ...)``."""
    binned = F.array(*[
        F.struct(F.lit(name).alias("feature"), sum(((F.col(name) >= c).cast("int") for c in at), F.lit(0)).alias("bin"))
        for name, at in cuts.items()])
    counts = rows.select("poor", F.inline(binned)).groupBy("feature", "bin").agg(F.sum("poor").alias("p"), F.count("*").alias("n")).collect()
    best, choice = 1e-9, None
    for name, at in cuts.items():
        bins = {r["bin"]: (r["p"], r["n"]) for r in counts if r["feature"] == name}
        poor, total = (sum(x[k] for x in bins.values()) for k in (0, 1))
        for k, cut in enumerate(at):
            high = [sum(x[j] for b, x in bins.items() if b > k) for j in (0, 1)]
            for above, (p, n) in ((True, high), (False, (poor - high[0], total - high[1]))):
                if 0 < n < total and p:
                    gain = p * (math.log2(p / n) - math.log2(poor / total))
                    if gain > best:
                        best, choice = gain, Condition(name, above, cut)
    return choice


def learn_rules(measured: DataFrame, marks: DataFrame, labelled: int = LABELLED) -> list[Rule]:
    """Ordered rules for poor texts, from ``marks(doc_id, quality)`` with 0 for poor.

    Without poor or good texts among the labels there are no rules.
    """
    known = marks.where("quality is not null").groupBy("doc_id").agg((1 - F.min("quality")).alias("poor"))
    rows = known.count()
    table = measured.join(known.where(sampled(F.col("doc_id"), rows, labelled)), "doc_id").select(
        "poor", *FEATURES, (F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(3)) == 0).alias("pruning")).checkpoint()
    points = [k / CUTS for k in range(1, CUTS)]
    found = table.agg(*[F.percentile_approx(F.when(F.col("poor") == p, F.col(c)), points, 1000).alias(f"{c}{p}") for c in FEATURES for p in (0, 1)]).first()
    cuts = {c: sorted({x for p in (0, 1) for x in found[f"{c}{p}"] or []}) for c in FEATURES}
    cuts = {c: at for c, at in cuts.items() if at}
    rules: list[Rule] = []
    while cuts and len(rules) < MAX_RULES:
        left = table.where(reduce(and_, (~_covers(r) for r in rules), F.lit(True)))
        rule: Rule = ()
        while len(rule) < MAX_CONDITIONS:
            step = _best_condition(left.where(~F.col("pruning") & _covers(rule)), cuts)
            if step is None:
                break
            rule = (*rule, step)
        if not rule:
            break
        starts = [rule[: k + 1] for k in range(len(rule))]
        held = left.where("pruning").agg(*[
            F.coalesce(F.sum(F.when(_covers(r), value)), F.lit(0)).alias(f"{kind}{k}")
            for k, r in enumerate(starts) for kind, value in (("p", F.col("poor")), ("n", F.lit(1)))]).first()
        worth = [(held[f"p{k}"] + 1) / (held[f"n{k}"] + 2) for k in range(len(starts))]
        kept = max(range(len(starts)), key=lambda k: (round(worth[k], 2), -k))
        if held[f"p{kept}"] < PRECISION * held[f"n{kept}"] or held[f"p{kept}"] < 3:
            break
        rules.append(starts[kept])
    return rules


def verdict(rules: list[Rule]) -> Column:
    """Number of the first rule that covers a text, from 1; 0 when none does."""
    found = F.lit(0)
    for k, rule in reversed(list(enumerate(rules, 1))):
        found = F.when(_covers(rule), k).otherwise(found)
    return found


def judge_documents(docs: DataFrame, marks: DataFrame) -> DataFrame:
    """Measures of every document and whether it is kept.

    ``base_failed`` marks texts under ten words or with over a fifth of their words in
    repeated windows; ``rule`` is the number of the learned rule that covers the text.
    A null text counts as empty and fails; each row is judged by itself; other columns
    are ignored; an empty table gives an empty result.
    """
    measured = text_measures(docs).checkpoint()
    rules = learn_rules(measured, marks)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn("rule", verdict(rules)).withColumn(
        "kept", ~F.col("base_failed") & (F.col("rule") == 0))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text counts and the quality verdict for every document."""
    return judge_documents(documents(spark, base_dir), labels(spark, base_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")
