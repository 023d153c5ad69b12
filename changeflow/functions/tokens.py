"""Tokenization with the JVM split rule used by the word counts.

A line is lower-cased (Unicode lower-casing), then split on maximal runs of
non-word characters, where word characters are only ASCII letters, digits and
underscore.  As with ``String.split``: a leading run yields a leading empty token,
trailing empty tokens are dropped, an empty line yields one empty token, and a
line of only non-word characters yields none.  So ``'Café_1 x'`` gives ``caf``,
``_1`` and ``x``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NON_WORD = "[^A-Za-z0-9_]+"


def tokenize(line: Column) -> Column:
    """The batch tokens of a line as an array, empty tokens kept."""
    low = F.lower(line)
    stripped = F.regexp_replace(low, NON_WORD + "$", "")
    return F.when(low.rlike("^" + NON_WORD + "$"), F.array().cast("array<string>")) \
        .otherwise(F.split(stripped, NON_WORD, -1))


def stream_tokenize(line: Column) -> Column:
    """The tokens the streaming count uses: batch tokens without empty ones."""
    return F.filter(tokenize(line), lambda t: t != "")
