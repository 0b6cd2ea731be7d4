"""Strict reading of JSON objects kept as text.

``from_json`` reads the first value of a text and ignores what follows it, and
it turns numbers into text where a text member is asked for.  These helpers
close both gaps with built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT_FIELD = "_corrupt_record"
# NaN is a number here, as producers write it; names and texts need double quotes.
_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_FIELD,
            "allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}


def parse_framed(text: Column, member_type: T.DataType) -> Column:
    """Parses ``text`` inside a frame of known JSON, so that text after the value breaks the frame.

    The result has ``value`` (array of the values found, one for a clean
    text), ``end`` (0 when the frame was read to its end) and the corrupt
    record field, filled when something had an unexpected type.
    """
    frame = T.StructType([T.StructField("value", T.ArrayType(member_type)), T.StructField("end", T.IntegerType()),
                          T.StructField(CORRUPT_FIELD, T.StringType())])
    return F.from_json(F.concat(F.lit('{"value":['), text, F.lit('],"end":0}')), frame, _OPTIONS)


def is_one_object(framed: Column) -> Column:
    """True when a framed parse with an object type found exactly one JSON object (false for null text).

    Members of an unexpected type are null in the object and don't count against it.
    """
    one = (F.size(framed["value"]) == 1) & F.get(framed["value"], F.lit(0)).isNotNull() & (framed["end"] == 0)
    return F.coalesce(one, F.lit(False))


def text_only(variant: Column, text: Column) -> Column:
    """``text`` where the member, also read as a variant, was text in the JSON; else null."""
    return F.when(F.schema_of_variant(variant) == "STRING", text)
