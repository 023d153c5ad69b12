"""Validated reading of small JSON records (customers, word tallies).

A record message must be valid JSON; an object with a repeated key counts as
malformed.  Fields are read from Spark's variant form of the message, which tells a
missing field from a JSON ``null`` and keeps numbers exact.  Each failure becomes a
stable error code instead of an exception, so a bad message never stops a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from changeflow.functions.json_text import single_json_value

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
_INTEGRAL_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def is_object(text: Column) -> Column:
    return text.rlike(r"^[ \t\n\r]*\{")


def member(v: Column, name: str) -> Column:
    """A member of a JSON object as a variant: SQL null when absent, variant null for ``null``."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def integral_int(v: Column) -> Column:
    """A JSON number with an integral value in the 32-bit range, as int; else null.

    ``3.0`` and ``3e0`` pass as 3; ``"3"``, ``3.5``, ``null`` and ``2147483648`` do not.
    """
    kind = F.schema_of_variant(v)
    txt = F.to_json(v)
    as_double = F.try_variant_get(v, "$", "double")
    exact = F.when(txt.rlike(r"^-?[0-9]+$"), txt.try_cast("int"))
    from_double = F.when(
        (as_double == F.floor(as_double)) & (as_double >= INT_MIN) & (as_double <= INT_MAX),
        as_double.cast("int"),
    )
    return (
        F.when(kind.isin(*_INTEGRAL_TYPES) | kind.rlike(r"^DECIMAL\([0-9]+,0\)$"), exact)
        .when(kind == "DOUBLE", from_double)
    )


def decoded_text(v: Column) -> Column:
    """A string member decoded; any other JSON value as its compact JSON text."""
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string")) \
        .otherwise(F.to_json(v))


def parse_record(text: Column, text_field: str, int_field: str, order: str) -> Column:
    """Parse a two-field record into a struct ``(int, text, json, error)``.

    ``order`` names the checks after the JSON check, e.g. ``"id,bad,name"`` for
    customers (missing id, bad id, missing name) or ``"word,count,bad"`` for word
    tallies (missing word, missing count, bad count).  Failures carry 0 and nulls.
    """
    v = single_json_value(text)
    iv = member(v, int_field)
    tv = member(v, text_field)
    number = integral_int(iv)
    checks = {
        int_field: ((~is_object(text)) | iv.isNull(), f"missing_{int_field}"),
        text_field: ((~is_object(text)) | tv.isNull(), f"missing_{text_field}"),
        "bad": (number.isNull(), f"bad_{int_field}"),
    }
    err = F.when(v.isNull(), F.lit("malformed_json"))
    for step in order.split(","):
        cond, code = checks[step]
        err = err.when(cond, F.lit(code))
    err = err.otherwise(F.lit(None).cast("string"))
    ok = err.isNull()
    return F.struct(
        F.when(ok, number).otherwise(F.lit(0)).cast("int").alias(int_field),
        F.when(ok, decoded_text(tv)).alias(text_field),
        F.when(ok, F.to_json(tv)).alias(f"{text_field}_json"),
        err.alias("error"),
    )
