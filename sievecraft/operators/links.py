"""Links of fetched pages: hrefs, resolution, admission and the link graph.

Per-page work (extraction, decoding, resolution, fragment removal and de-duplication) runs
on each page's own array of hrefs, so it needs no shuffle; rows are exploded only at the
end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sievecraft.functions import html as H
from sievecraft.functions.urls import resolve_array, strip_fragment, url_host, url_parts
from sievecraft.operators.config_tables import constant


def href_array(elements: Column) -> Column:
    """Distinct, decoded, non-empty href values of the anchors of a page."""
    raw = F.filter(H.anchor_hrefs_markup(elements), lambda h: h != "")
    return F.array_distinct(H.decode_attribute_array(raw))


def with_hrefs(pages: DataFrame, out: str = "hrefs") -> DataFrame:
    """Add the href array of each page row that has ``_elements``."""
    return pages.withColumn(out, F.coalesce(href_array(F.col("_elements")), F.array().cast("array<string>")))


def with_base(df: DataFrame, url_col: str = "url") -> DataFrame:
    """Add ``_base``: the page URL parsed once, shared by all of its links."""
    return df.withColumn("_base", url_parts(F.col(url_col)))


def target_array(base_parts: Column, hrefs: Column) -> Column:
    """Distinct absolute, fragment-free targets of a page's hrefs (base from ``with_base``)."""
    return F.array_distinct(F.transform(resolve_array(base_parts, hrefs), strip_fragment))


def with_targets(df: DataFrame, *, url_col: str = "url", hrefs_col: str = "hrefs", out: str = "targets",
                 domains: list[str] | None = None) -> DataFrame:
    """Add the distinct link targets of each page, admitted ones only when ``domains`` is given."""
    t = target_array(F.col("_base"), F.col(hrefs_col))
    if domains is not None:
        t = admitted_only(t, domains)
    return with_base(df, url_col).withColumn(out, t).drop("_base")


def admits(host: Column, domains: list[str]) -> Column:
    """True when any allow-listed domain is a substring of ``host``."""
    listed = constant([d for d in domains if d], "array<string>")
    return F.coalesce(F.exists(listed, lambda d: F.contains(host, d)), F.lit(False))


def admitted_only(targets: Column, domains: list[str]) -> Column:
    """The targets whose host contains an allow-listed domain (host parsed once each)."""
    with_host = F.transform(targets, lambda t: F.struct(t.alias("t"), url_host(t).alias("h")))
    return F.transform(F.filter(with_host, lambda x: admits(x["h"], domains)), lambda x: x["t"])


# Domains are looked up by so many of their first characters.
INDEXED = 16


def admitted_hosts(hosts: DataFrame, domains: DataFrame) -> DataFrame:
    """Those of ``hosts`` (host; distinct) that contain any of ``domains`` (domain) as a substring.

    Each host is cut into pieces as long as the indexed beginnings of domains, and the pieces are
    joined with these.  So no host is compared with every domain, and the list may have any length.
    """
    listed = domains.where("domain <> ''").select("domain").distinct().withColumn("piece", F.substring("domain", 1, INDEXED))
    lengths = [r["n"] for r in listed.select(F.char_length("piece").alias("n")).distinct().collect()]  # at most INDEXED
    if not lengths:
        return hosts.limit(0)

    def pieces_of(n: int) -> Column:
        return F.transform(F.sequence(F.lit(1), F.char_length("host")), lambda i: F.substring(F.col("host"), i, F.lit(n)))

    pieces = F.flatten(F.array(*map(pieces_of, sorted(lengths))))
    cut = hosts.where("host <> ''").select("host", F.explode(F.array_distinct(pieces)).alias("piece"))
    return cut.join(listed, "piece").where(F.contains("host", "domain")).select("host").distinct()
