"""URL functions as Spark column expressions: host, fragment key, PDF routing, resolution.

Link resolution follows RFC 3986 section 5 entirely with built-in expressions: the
reference is split with the RFC's own regex, paths are merged with the base, and dot
segments are removed with an ``aggregate`` over the path segments.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Authority after an optional scheme and '//': everything up to the first '/', '?' or '#'.
HOST_RE = r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//([^/?#]*)"
SCHEME_RE = r"^[A-Za-z][A-Za-z0-9+.\-]*:"
# RFC 3986 appendix B: scheme, authority, path, query and fragment of a reference.
RFC3986_RE = r"(?s)^(([^:/?#]+):)?(//([^/?#]*))?([^?#]*)(\?([^#]*))?(#(.*))?"
DOT_SEGMENT_RE = r"(^|/)\.\.?(/|$)"


def url_host(url: Column) -> Column:
    """Lower-cased authority, with port and user info; '' when there is no '//'."""
    return F.lower(F.regexp_extract(url, HOST_RE, 1))


def strip_fragment(url: Column) -> Column:
    """The URL up to, not including, its first '#'."""
    return F.substring_index(url, "#", 1)


def is_pdf(url: Column) -> Column:
    """True when the whole URL, lower-cased, ends in '.pdf'."""
    return F.lower(url).endswith(".pdf")


def _part(url: Column, group: int) -> Column:
    return F.regexp_extract(url, RFC3986_RE, group)


def _present(url: Column, group: int) -> Column:
    return _part(url, group) != F.lit("")


def remove_dot_segments(path: Column) -> Column:
    """RFC 3986 5.2.4, as a fold over the '/'-separated segments."""
    segs = F.split(path, "/", -1)
    absolute = path.startswith("/")
    popped = F.aggregate(
        segs,
        F.array().cast("array<string>"),
        lambda acc, s: F.when(s == ".", acc)
        .when(
            s == "..",
            F.when(
                (F.size(acc) > 1) | ((F.size(acc) == 1) & ~absolute),
                F.slice(acc, 1, F.size(acc) - 1),
            ).otherwise(acc),
        )
        .otherwise(F.concat(acc, F.array(s))),
    )
    last = F.element_at(segs, -1)
    fixed = F.when(last.isin(".", ".."), F.concat(popped, F.array(F.lit("")))).otherwise(popped)
    joined = F.array_join(fixed, "/")
    # An absolute path that folded to nothing is the root.
    joined = F.when(absolute & (joined == ""), F.lit("/")).otherwise(joined)
    return F.when(path.rlike(DOT_SEGMENT_RE), joined).otherwise(path)


def url_parts(url: Column) -> Column:
    """A URL split once into its RFC 3986 components (with presence flags)."""
    return F.struct(
        url.alias("raw"),
        url.rlike(SCHEME_RE).alias("has_scheme"),
        _part(url, 2).alias("scheme"),
        _present(url, 3).alias("has_auth"),
        _part(url, 4).alias("auth"),
        _part(url, 5).alias("path"),
        _present(url, 6).alias("has_query"),
        _part(url, 7).alias("query"),
        _present(url, 8).alias("has_frag"),
        _part(url, 9).alias("frag"),
    )


def _target_path(b: Column, r: Column) -> Column:
    """Path of the resolved URL before dot-segment removal, and whether to remove them."""
    merged = F.when(b["has_auth"] & (b["path"] == ""), F.concat(F.lit("/"), r["path"])).otherwise(
        F.concat(F.regexp_extract(b["path"], r"^(.*/)?", 1), r["path"])
    )
    raw = F.when(r["has_auth"] | r["path"].startswith("/"), r["path"]).when(r["path"] == "", b["path"]).otherwise(merged)
    return F.struct(raw.alias("path"), (r["has_auth"] | (r["path"] != "")).alias("clean"))


def resolve_parts(b: Column, r: Column, tp: Column) -> Column:
    """Recompose the resolved URL from base parts ``b``, reference parts ``r`` and ``tp``."""
    path = F.when(tp["clean"], remove_dot_segments(tp["path"])).otherwise(tp["path"])
    has_auth = r["has_auth"] | b["has_auth"]
    auth = F.when(r["has_auth"], r["auth"]).otherwise(b["auth"])
    use_base_query = ~r["has_auth"] & (r["path"] == "") & ~r["has_query"]
    has_query = F.when(use_base_query, b["has_query"]).otherwise(r["has_query"])
    query = F.when(use_base_query, b["query"]).otherwise(r["query"])
    out = F.concat(
        F.when(b["scheme"] != "", F.concat(b["scheme"], F.lit(":"))).otherwise(F.lit("")),
        F.when(has_auth, F.concat(F.lit("//"), auth)).otherwise(F.lit("")),
        path,
        F.when(has_query, F.concat(F.lit("?"), query)).otherwise(F.lit("")),
        F.when(r["has_frag"], F.concat(F.lit("#"), r["frag"])).otherwise(F.lit("")),
    )
    return F.when(r["has_scheme"], r["raw"]).when(r["raw"] == "", b["raw"]).otherwise(out)


def resolve_array(base_parts: Column, refs: Column) -> Column:
    """Resolve every reference of an array against one base (given as ``url_parts``).

    Each reference is parsed once; later stages only read struct fields, because Spark
    does not share repeated sub-expressions inside lambda functions.
    """
    parsed = F.transform(refs, url_parts)
    staged = F.transform(parsed, lambda r: F.struct(r.alias("r"), _target_path(base_parts, r).alias("tp")))
    return F.transform(staged, lambda x: resolve_parts(base_parts, x["r"], x["tp"]))


def resolve_url(base: Column, ref: Column) -> Column:
    """Resolve ``ref`` against ``base`` (RFC 3986 section 5.2).

    A reference with its own scheme is kept as written, and an empty reference gives the
    base unchanged.  Fragments of the reference are kept.
    """
    return F.element_at(resolve_array(url_parts(base), F.array(ref)), 1)
