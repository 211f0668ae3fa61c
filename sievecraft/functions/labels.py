"""Category cells to label lists, and labels to path-safe shard names.

A cell may be text, bytes, a number or an array.  Text is tried as a JSON array first,
then split on delimiters, then taken whole.  JSON is parsed with Spark's VARIANT support,
so every step stays a built-in expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sievecraft.config import CATEGORY_CANDIDATES, LABEL_DELIMITERS, UNCATEGORIZED
from sievecraft.functions.text import WS, strip_ws

# Characters that may not appear in a shard name; runs of them become one '_'.
PATH_UNSAFE = r'[\\/:*?"<>|]+'
MAX_KEY_CHARS = 200


def find_category_column(columns: list[str]) -> str | None:
    """The column, in its own spelling, whose name is first among the candidates; case is ignored."""
    named = [c for c in columns if c.lower() in CATEGORY_CANDIDATES]
    return min(named, key=lambda c: CATEGORY_CANDIDATES.index(c.lower()), default=None)


def decode_utf8_lenient(b: Column) -> Column:
    """Bytes as UTF-8 text with invalid bytes dropped."""
    s = b.cast("string")
    return F.when(F.is_valid_utf8(s), s).otherwise(F.regexp_replace(F.make_valid_utf8(s), "\ufffd", ""))


def _json_element_text(e: Column) -> Column:
    kind = F.schema_of_variant(e)
    return (
        F.when(kind == "STRING", e.cast("string"))
        .when(kind == "VOID", F.lit("None"))
        .when(kind == "BOOLEAN", F.when(e.cast("boolean"), F.lit("True")).otherwise(F.lit("False")))
        .otherwise(F.to_json(e))
    )


def _clean(labels: Column) -> Column:
    return F.filter(F.transform(labels, strip_ws), lambda x: x.isNotNull() & (x != ""))


def parse_label_text(text: Column) -> Column:
    """Labels of a text cell: JSON array, else delimited list, else the whole value."""
    s = strip_ws(text)
    bracketed = s.startswith("[") & s.endswith("]")
    # Wrapping in another array makes trailing text after the first value invalid.
    valid = F.try_parse_json(F.concat(F.lit("["), s, F.lit("]"))).isNotNull()
    arr = F.try_parse_json(s).try_cast("array<variant>")
    json_labels = _clean(F.transform(arr, _json_element_text))
    delim_class = "[" + "".join("\\" + c for c in LABEL_DELIMITERS) + "]"
    split_labels = _clean(F.split(s, delim_class, -1))
    return (
        F.when(s.isNull() | (s == ""), F.array().cast("array<string>"))
        .when(bracketed & valid & arr.isNotNull(), json_labels)
        .when(s.rlike(delim_class), split_labels)
        .otherwise(F.array(s))
    )


def parse_labels(cell: Column, data_type: T.DataType) -> Column:
    """Labels of a category cell of any supported type, in order, repeats kept."""
    if isinstance(data_type, T.ArrayType):
        return F.coalesce(_clean(cell.cast("array<string>")), F.array().cast("array<string>"))
    if isinstance(data_type, T.BinaryType):
        text = decode_utf8_lenient(cell)
    elif isinstance(data_type, T.StringType):
        text = cell
    elif isinstance(data_type, T.BooleanType):
        text = F.when(cell, F.lit("True")).when(~cell, F.lit("False"))
    else:
        text = cell.cast("string")
    return F.coalesce(parse_label_text(text), F.array().cast("array<string>"))


def category_key(label: Column) -> Column:
    """Path-safe shard name of a label; blank gives 'Uncategorized'."""
    s = strip_ws(label)
    s = F.regexp_replace(s, WS + "+", "_")
    s = F.regexp_replace(s, PATH_UNSAFE, "_")
    s = F.substring(s, 1, MAX_KEY_CHARS)
    return F.when(label.isNull() | (strip_ws(label) == ""), F.lit(UNCATEGORIZED)).otherwise(s)
