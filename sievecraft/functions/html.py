"""HTML to title, text and hrefs with built-in regex expressions.

Markup is handled the way an HTML5 tokenizer sees it, in one left-to-right regex pass:
comments, doctype and other bogus comments, and the raw-text elements script and style
are removed first (whichever starts first wins, so markup inside a script string never
becomes a tag and a script inside a comment never runs).  Tags are then dropped; a '>'
inside a quoted attribute value does not end a tag.  Title and links are read from one array of
the page's tags, so what looks like either inside an attribute or a text-only element is neither.
Character references are decoded by a small Arrow-batched helper, since Spark has no HTML entity
table.
"""

from __future__ import annotations

import html as _html
import re
import sys
from collections.abc import Callable
from html.entities import html5 as _HTML5

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

# The decoding helpers below ship to Python workers by value, so workers need not have
# this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HTML_WS = r"[\t\n\f\r ]"
# Attribute section of a tag: quotes open a value only after '='.
_ATTRS = r"(?:[^>=]++|=[\t\n\f\r ]*+(?:\"[^\"]*+\"|'[^']*+'|[^\t\n\f\r >]*+))*+"
_COMMENT = r"<!--(?:-?>|.*?--!?>|.*+)"
_BOGUS = r"<[!?][^>]*+>?|</(?![A-Za-z])[^>]*+>?"
_RAWTEXT = (
    r"<(script|style)(?=[\t\n\f\r />])" + _ATTRS + r">.*?(?:</\1(?=[\t\n\f\r />])[^>]*+>|\z)"
)
# Comments, bogus comments, scripts and styles, matched in document order.
# Complete tags are matched along with them and kept ($2), so that what looks like markup inside
# an attribute value stays there; so is the whole of an element whose content is text only.
_TAG = r"</?[A-Za-z][^\t\n\f\r />]*+" + _ATTRS + r">"
_LITERAL = "iframe|noembed|noframes|xmp"  # text-only elements that have no character references either
_ESCAPABLE = r"<(title|textarea|" + _LITERAL + r")(?=[\t\n\f\r />])" + _ATTRS + r">"
HIDDEN_RE = (
    "(?is)" + _RAWTEXT + "|(" + _ESCAPABLE + r".*?(?:</\3(?=[\t\n\f\r />])[^>]*+>|\z)|" + _TAG + ")|" + _COMMENT + "|" + _BOGUS
)
# Tags to drop from the text; the content of text-only elements ($2) stays as it is.
TAG_RE = "(?is)" + _ESCAPABLE + r"(.*?)(?:</\1(?=[\t\n\f\r />])[^>]*+>|\z)|" + _TAG + r"|<[A-Za-z][^>]*+\z"
# Whitespace before the head opens is dropped by the parser.
LEADING_RE = r"(?i)^[\t\n\f\r ]*+(<html(?=[\t\n\f\r />])" + _ATTRS + r">)?[\t\n\f\r ]*+"
TITLE_RE = r"(?is)^<title(?=[\t\n\f\r />])" + _ATTRS + r">(.*?)(?:</title(?=[\t\n\f\r />])|\z)"
# Each '&' in an element without character references: the first after its tag, or after the last one found.
LITERAL_AMPERSAND_RE = (
    r"(?is)((?:\G(?!\A)|<(?:" + _LITERAL + r")(?=[\t\n\f\r />])" + _ATTRS + r">)(?:(?!</(?:" + _LITERAL + r"))[^&])*+)&"
)
ANCHOR_RE = r"(?is)^<a(?=[\t\n\f\r />])" + _ATTRS + r">"
# One attribute of a tag: its name, then a double-quoted, single-quoted or bare value.
ATTR_RE = (
    r"(?s)[\t\n\f\r /]++([^\t\n\f\r />][^\t\n\f\r />=]*+)"
    r"(?:[\t\n\f\r ]*+=[\t\n\f\r ]*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\t\n\f\r >]*+)))?"
)


def preprocess(html: Column) -> Column:
    """Normalise newlines (CR LF and lone CR become LF) as the HTML input stream does."""
    return F.regexp_replace(html, r"\r\n?", "\n")


def visible_markup(html: Column) -> Column:
    """The document without comments, doctype, scripts and styles."""
    return F.regexp_replace(preprocess(html), HIDDEN_RE, "$2")


def elements_of(visible: Column) -> Column:
    """All tags of ``visible`` in order; text-only elements are there as a whole."""
    return F.regexp_extract_all(visible, F.lit(TAG_RE), 0)


def raw_text_markup(visible: Column) -> Column:
    """Text nodes of ``visible`` concatenated, with character references still encoded."""
    # An '&' that starts no character reference is written as one here, as all are decoded later.
    literal = F.when(visible.rlike(f"(?i)<(?:{_LITERAL})"), F.regexp_replace(visible, LITERAL_AMPERSAND_RE, "$1&amp;")).otherwise(visible)
    body = F.regexp_replace(literal, LEADING_RE, "$1")
    return F.regexp_replace(F.regexp_replace(body, TAG_RE, "$2"), "\u0000", "")


def title_markup(elements: Column) -> Column:
    """Raw text of the first title element, NULL when there is none."""
    titles = F.filter(elements, lambda t: F.rlike(t, F.lit(r"(?i)^<title(?=[\t\n\f\r />])")))
    return F.regexp_extract(F.get(titles, F.lit(0)), TITLE_RE, 1)


def anchor_hrefs_markup(elements: Column) -> Column:
    """The raw value of the first href attribute of every anchor start tag ('' if none).

    Staged transforms, so that each tag's attribute list is scanned once per group.
    """
    tags = F.filter(elements, lambda t: F.rlike(t, F.lit(ANCHOR_RE)))
    bodies = F.transform(tags, lambda t: F.regexp_replace(t, r"^<[Aa]|>$", ""))
    attrs = F.transform(bodies, lambda b: F.struct(*[
        F.regexp_extract_all(b, F.lit(ATTR_RE), g).alias(f"g{g}") for g in (1, 2, 3, 4)
    ]))
    located = F.transform(attrs, lambda a: F.struct(
        a.alias("a"), F.array_position(F.transform(a["g1"], F.lower), "href").cast("int").alias("pos")
    ))

    def value(x: Column) -> Column:
        at = F.greatest(x["pos"], F.lit(1))
        parts = [F.coalesce(F.element_at(x["a"][f"g{g}"], at), F.lit("")) for g in (2, 3, 4)]
        return F.when(x["pos"] > 0, F.concat(*parts)).otherwise(F.lit(""))

    return F.transform(located, value)


# ---------------------------------------------------------------------------------------
# Character references.  Python's html.unescape implements the HTML5 rules for text; the
# attribute rules differ only for legacy names without ';' followed by '=' or an
# alphanumeric, which stay literal.

_CHARREF = re.compile(r"&(#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[^\t\n\f <&#;]{1,32};?)")


def decode_text_refs(s: str | None) -> str | None:
    if s is None or "&" not in s:
        return s
    return _html.unescape(s)


def _attr_ref(m: re.Match) -> str:
    ref = m.group(1)
    if ref[0] == "#" or ref in _HTML5:
        return _html.unescape(m.group(0))
    for x in range(len(ref) - 1, 1, -1):
        if ref[:x] in _HTML5:
            nxt = ref[x]
            if nxt == "=" or nxt.isalnum():
                return m.group(0)
            return _HTML5[ref[:x]] + ref[x:]
    return m.group(0)


def decode_attribute_refs(s: str | None) -> str | None:
    if s is None or "&" not in s:
        return s
    return _CHARREF.sub(_attr_ref, s)


def _decoded(texts: pa.Array, decode: Callable[[str], str]) -> pa.Array:
    """``texts`` with those that may have a reference decoded; the others are never copied into Python."""
    found = pc.fill_null(pc.match_substring(texts, "&"), False)
    if not found.true_count:
        return texts
    return pc.replace_with_mask(texts, found, pa.array((decode(t.as_py()) for t in texts.filter(found)), texts.type))


@arrow_udf(T.StringType())
def decode_text(texts: pa.Array) -> pa.Array:
    """Decode character references in text content."""
    return _decoded(texts, decode_text_refs)


@arrow_udf(T.StringType())
def decode_attribute(values: pa.Array) -> pa.Array:
    """Decode character references in an attribute value."""
    return _decoded(values, decode_attribute_refs)


@arrow_udf(T.ArrayType(T.StringType()))
def decode_attribute_array(lists: pa.Array) -> pa.Array:
    """Decode character references in each attribute value of an array."""
    return pa.array((None if x is None else [decode_attribute_refs(v) for v in x] for x in (x.as_py() for x in lists)), lists.type)
