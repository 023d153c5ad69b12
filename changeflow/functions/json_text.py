"""Column functions that read fields out of flat JSON message text.

The change-log feeds are read by field *text*: a JSON string gives its content,
a number gives its literal as written (``12.50`` stays ``12.50``), and ``null`` or
an absent field gives null.  Spark's JSON reader normalises number literals
(``12.50`` becomes ``12.5``, ``15448198.80`` becomes ``1.54481988E7``), so a
message where a requested text field parsed to a fraction or exponent number is
parsed again with its bare numbers quoted, which keeps each literal as written.
Integers and strings, nearly every field, cost one JSON parse per message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"
#: Only JSON as it is defined: no single quotes, no ``NaN`` or ``Infinity``.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_INTEGER_TEXT = r"^-?[0-9]+\z"
# Amount text read as a decimal: blanks around, optional sign, digits and a fraction.
_DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"


def parse_object(value: Column, fields: list[str]) -> Column:
    """Parse message text into a struct of the named fields as text, plus a corrupt flag."""
    schema = T.StructType(
        [T.StructField(f, T.StringType()) for f in fields]
        + [T.StructField(CORRUPT, T.StringType())]
    )
    return F.from_json(value, schema, {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE", **STRICT})


# One pair of braces around strings and flat members, JSON white space outside.
_FLAT_OBJECT = r'(?s)^[ \t\n\r]*\{(?:[^"{}\[\]]++|"(?:[^"\\]++|\\.)*+")*+\}[ \t\n\r]*\z'


def single_json_value(text: Column) -> Column:
    """Variant of the text when it is exactly one JSON value, else null.

    Spark's parser stops after the first complete value and ignores what follows.  As
    the only element of a list the value must be followed by the list's end.  Text
    that closes the list itself cannot also close an object, which is tried then.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    alone = F.try_variant_get(listed, "$[1]", "variant").isNull()
    named = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.when(alone & (~text.contains("]") | named.isNotNull()), F.try_variant_get(listed, "$[0]", "variant"))


def is_json_object(value: Column, parsed: Column) -> Column:
    """True when the message text is exactly one JSON object.

    Empty, cut-off, array, scalar and trailing-text values are false.  ``parsed`` is
    the struct from :func:`parse_object` over the same text.
    """
    # Nearly every message: its first closing brace ends the text, so nothing can follow the object.
    plain = value.startswith("{") & ~value.contains("[") & (F.instr(value, "}") == F.length(value))
    nested = value.rlike(r"^[ \t\n\r]*\{") & single_json_value(value).isNotNull()
    return (
        value.isNotNull()
        & parsed.isNotNull()
        & parsed[CORRUPT].isNull()
        & (plain | value.rlike(_FLAT_OBJECT) | nested)
    )


# A number outside strings: each match steps over whole strings from the one before.
_BARE_NUMBER = r'(?s)\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'
#: A member whose value is a fraction or exponent number outside quotes.
_BARE_FRACTION = r'"[ \t\n\r]*:[ \t\n\r]*-?[0-9]+[.eE]'
_FRACTION_NUMBER = r"^-?[0-9]+(\.[0-9]+([eE][+-]?[0-9]+)?|[eE][+-]?[0-9]+)$"


def may_differ(parsed: Column, fields) -> Column:
    """True when some of ``fields`` parsed to a fraction or exponent number.

    Only then can a literal as written differ from Spark's parsed text.  The test
    runs on the short parsed values, not on the whole message.
    """
    out = F.lit(False)
    for f in fields:
        out = out | F.coalesce(parsed[f].rlike(_FRACTION_NUMBER), F.lit(False))
    return out


def quote_numbers(value: Column) -> Column:
    """The message with every bare number turned into a string of its literal."""
    return F.regexp_replace(value, F.lit(_BARE_NUMBER), F.lit('$1"$2"'))


def exact_object(value: Column, parsed: Column, fields: list[str], text_fields: list[str]) -> Column:
    """The named fields as text, with number literals as written.

    ``parsed`` is the (already projected) :func:`parse_object` struct of ``value``.
    The result equals it, except that on messages where a text field parsed to a
    fraction or exponent number the message is parsed again with its bare numbers
    quoted.  Only those messages are parsed twice, and only if such a number is bare.
    """
    schema = T.StructType([T.StructField(f, T.StringType()) for f in fields])
    again = F.from_json(quote_numbers(value), schema, STRICT)
    plain = F.when(parsed.isNotNull(), F.struct(*[parsed[f].alias(f) for f in fields]))
    return F.when(may_differ(parsed, text_fields) & value.rlike(_BARE_FRACTION), again).otherwise(plain)


def parsed_once(rows: DataFrame, *parsed: str) -> DataFrame:
    """The rows with their ``parsed`` columns fixed, so that filters on them do not parse again.

    Spark moves a filter below the columns it uses and computes these for the filter and
    for the result; it leaves a filter on generated columns where it is.
    """
    others = [c for c in rows.columns if c not in parsed]
    return rows.select(*others, F.inline(F.array(F.struct(*parsed)))).select(*rows.columns)


def int_from_text(txt: Column) -> Column:
    """An integer field: a JSON integer, or a string holding one; anything else is null."""
    return F.when(txt.rlike(_INTEGER_TEXT), txt.try_cast(T.IntegerType()))


def decimal_from_text(txt: Column, precision: int = 18, scale: int = 2) -> Column:
    """Amount text as a decimal; empty, ``N/A`` and other unreadable text give null."""
    return F.when(
        txt.rlike(_DECIMAL_TEXT),
        F.trim(txt).try_cast(T.DecimalType(precision, scale)),
    )
