"""Document fingerprints by consistent weighted sampling.

A text is a set of words weighted by their counts.  Each of a fingerprint's samples
picks one word and a level of its weight, by numbers that depend on nothing but the
word and the sample's own number.  Two texts pick the same with a probability equal to
their generalised Jaccard similarity: the sum over words of the lesser count, divided
by the sum of the greater one.  So the share of equal samples estimates it, with a
standard error of ``sqrt(s * (1 - s) / samples)``.

A sample draws for each word two gamma-distributed numbers ``r`` and ``c`` (shape 2)
and a uniform ``b``, takes the level ``t = floor(ln(weight) / r + b)`` and keeps the
word with the least ``ln(c) - r * (t - b + 1)``.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.llm.common import WHITE_SPACE, whole_text

SAMPLES = 32
#: Hexadecimal digits of a fingerprint that one sample takes.
DIGITS = 4
#: Gamma-distributed numbers are looked up among this many quantiles.
QUANTILES = 256


def weighted_terms(text: Column) -> Column:
    """The distinct words of a text, in lower case: an array of ``(term, weight)``.

    ``term`` is the word's 64-bit hash and ``weight`` its count.
    """
    words = F.filter(F.split(F.lower(text), WHITE_SPACE), lambda w: w != "")
    return _bind(F.sort_array(F.transform(words, lambda w: F.xxhash64(w))), _runs)


def _bind(value: Column, use) -> Column:
    """``use`` of a column that is computed once."""
    return F.get(F.transform(F.array(value), use), 0)


def _runs(ranked: Column) -> Column:
    """Each value of a sorted array once, with the length of its run."""
    starts = F.filter(F.sequence(F.lit(0), F.size(ranked) - 1), lambda i: (i == 0) | (F.get(ranked, i) != F.get(ranked, i - 1)))
    runs = _bind(starts, lambda starts: F.transform(starts, lambda start, k: F.struct(
        F.get(ranked, start).alias("term"),
        (F.coalesce(F.get(starts, k + 1), F.size(ranked)) - start).alias("weight"))))
    return F.when(F.size(ranked) > 0, runs)


def _quantiles() -> np.ndarray:
    """Evenly spaced quantiles of the gamma distribution of shape 2."""
    x = np.linspace(0, 40, 400_001)
    return np.interp((np.arange(QUANTILES) + 0.5) / QUANTILES, 1 - (1 + x) * np.exp(-x), x)


def _table(values: np.ndarray) -> Column:
    return F.split(F.lit(" ".join(map(repr, values.tolist()))), " ").cast("array<double>")


def _sample(k: int, gamma: Column, log_gamma: Column) -> Column:
    """The rank of a word in sample ``k``, above 16 bits that name the word and its level."""
    bits = F.xxhash64("term", F.lit(k))
    r = F.get(gamma, bits.bitwiseAND(F.lit(0xFF)).cast("int"))
    log_c = F.get(log_gamma, F.shiftright(bits, 8).bitwiseAND(F.lit(0xFF)).cast("int"))
    b = F.shiftrightunsigned(bits, 16) / F.lit(2.0**48)
    level = (F.col("log_weight") / r + b).cast("long")
    rank = log_c - r * (level - b + 1)
    name = F.col("term").bitwiseXOR(level * 40503).bitwiseAND(F.lit(0xFFFF))
    # Ranks lie between -100 and 10, so they are above 0 here and leave the lower bits free.
    return F.shiftleft(((rank + 128) * 2.0**38).cast("long"), 16).bitwiseOR(name)


def fingerprints(texts: DataFrame, keys: Sequence[str] = ("doc_id",), samples: int = SAMPLES) -> DataFrame:
    """The fingerprint of every text: columns ``keys`` and ``fingerprint``.

    ``fingerprint`` has four hexadecimal digits a sample.  Equal texts have equal
    fingerprints, and all texts without a word, null and empty ones too, have the same:
    zeros.  Rows that are equal in ``keys`` and text give one row; null keys are keys
    like any other; an empty table gives an empty result.  Columns beside ``keys`` and
    ``text`` are ignored.
    """
    own = [f"_key{i}" for i in range(len(keys))]
    named = texts.select(*[F.col(k).alias(o) for k, o in zip(keys, own)], whole_text().alias("_text"))
    terms = named.select(*own, F.xxhash64("_text").alias("_same"), F.explode_outer(weighted_terms(F.col("_text"))).alias("_t"))
    terms = terms.select(*own, "_same", F.col("_t.term").alias("term"), F.ln("_t.weight").alias("log_weight"))
    gamma = _quantiles()
    tables = _table(gamma), _table(np.log(gamma))
    least = terms.groupBy(*own, "_same").agg(*[F.min(_sample(k, *tables)).alias(f"_{k}") for k in range(samples)])
    digits = [F.lpad(F.hex(F.coalesce(F.col(f"_{k}"), F.lit(0)).bitwiseAND(F.lit(0xFFFF))), DIGITS, "0") for k in range(samples)]
    return least.select(*[F.col(o).alias(k) for k, o in zip(keys, own)], F.lower(F.concat(*digits)).alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal samples of two fingerprints: their estimated similarity, 0 to 1."""
    count = (F.char_length(a) / DIGITS).cast("int")
    starts = F.transform(F.sequence(F.lit(1), count), lambda i: (i - 1) * DIGITS + 1)
    same = F.filter(starts, lambda i: F.substr(a, i, F.lit(DIGITS)) == F.substr(b, i, F.lit(DIGITS)))
    return F.size(same) / count
