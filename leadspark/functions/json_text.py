"""Strict reading of JSON texts.

``from_json`` stops at the end of the first value and ignores what follows.
Placed inside an object, a text with anything after its value is malformed,
unless that begins with a closing brace; placed inside an array, unless it
begins with a closing bracket.  A text that passes both is one JSON value.
An object that is followed by a bracket holds ``}`` and then ``]``; objects
without that are read only once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: No single quotes and no NaN or Infinity, as the JSON standard has it.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _listed(text: Column, schema: str) -> Column:
    return F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{schema}>", STRICT)


def _ends_with_value(text: Column) -> Column:
    """Whether nothing follows the first value of ``text``, but for what begins with a brace."""
    inside = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "w int, _corrupt_record string",
                         {**STRICT, "columnNameOfCorruptRecord": "_corrupt_record"})
    return inside["_corrupt_record"].isNull()


def one_json_value(text: Column, schema: str) -> Column:
    """``text`` read as ``schema`` if it is exactly one JSON value, else null."""
    listed = _listed(text, schema)
    return F.when((F.size(listed) == 1) & _ends_with_value(text), listed[0])


def with_json_object(rows: DataFrame, text: str, schema: str, name: str) -> DataFrame:
    """Add column ``name``: ``text`` read as ``schema`` if it is exactly one JSON object, else null.

    Each text is read once, however many later columns and filters use the
    result: the reading stands inside ``explode``, where no filter can copy it to.
    """
    t = F.col(text)
    listed = F.when(t.rlike(r"^\s*\{"), _listed(t, schema))
    read = rows.select("*", F.explode(F.array(listed)).alias(name))
    single = (F.size(name) == 1) & (~t.rlike(r"\}\s*\]") | _ends_with_value(t))
    return read.withColumn(name, F.when(single, F.col(name)[0]))
