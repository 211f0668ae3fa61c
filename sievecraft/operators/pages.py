"""The fetch log and the per-page features derived from it.

``page_features`` is the one narrow pass over HTML: title, raw text, normalised content,
hash, length and host, with the HTML column dropped right after.  Every later shuffle
(deduplication by fetch id, the hash exchange of the quality gate) carries only these
derived columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sievecraft.functions import html as H
from sievecraft.functions.profiles import best_language
from sievecraft.functions.text import content_hash, normalize_text, strip_ws
from sievecraft.functions.urls import is_pdf, strip_fragment, url_host


def fetch_succeeded(status: str = "status", error: str = "fetch_error") -> Column:
    """A fetch succeeded when its status is 2xx and no error was recorded."""
    return F.coalesce(F.col(status).between(200, 299), F.lit(False)) & F.col(error).isNull()


def collapse_repeats(df: DataFrame) -> DataFrame:
    """One row per fetch_id; rows sharing a fetch_id are identical copies."""
    return df.dropDuplicates(["fetch_id"])


def with_markup(df: DataFrame) -> DataFrame:
    """Add ``_visible``, the HTML without comments, doctype, scripts and styles, and ``_elements``, its tags."""
    return df.withColumn("_visible", H.visible_markup(F.col("html"))).withColumn("_elements", H.elements_of(F.col("_visible")))


def with_title(df: DataFrame, out: str = "title") -> DataFrame:
    raw = F.when(is_pdf(F.col("url")) | F.col("html").isNull(), F.lit("")).otherwise(
        F.coalesce(H.title_markup(F.col("_elements")), F.lit(""))
    )
    return df.withColumn(out, strip_ws(H.decode_text(raw)))


def with_raw_text(df: DataFrame, out: str = "raw_text") -> DataFrame:
    raw = F.when(is_pdf(F.col("url")) | F.col("html").isNull(), F.lit("")).otherwise(
        H.raw_text_markup(F.col("_visible"))
    )
    return df.withColumn(out, H.decode_text(raw))


def page_features(fetches: DataFrame, *, keep: tuple[str, ...] = (), links: bool = False,
                  weights: dict | None = None, taxonomy: dict | None = None) -> DataFrame:
    """Per-fetch features of the raw log, repeats collapsed.

    Columns: fetch_id, url, fetched_at, ok, fetch_key, host, title, content, n_chars, hash,
    plus ``keep``; with ``links``, ``hrefs`` (distinct decoded href values); with driver-side
    word ``weights`` and ``taxonomy``, ``lang`` and ``category``.  All of it is computed before
    the one shuffle that collapses repeats, at the scan's full parallelism.  Title, content,
    hash, lang and category are NULL for fetches that did not succeed.
    """
    df = fetches.withColumn("ok", fetch_succeeded())
    df = with_markup(df.withColumn("html", F.when(F.col("ok"), F.col("html"))))
    df = with_title(df)
    df = with_raw_text(df)
    df = df.withColumn("content", normalize_text(F.col("raw_text")))
    if links:
        from sievecraft.operators.links import href_array

        df = df.withColumn("hrefs", F.when(F.col("ok") & F.col("html").isNotNull(), href_array(F.col("_elements"))).otherwise(
            F.array().cast("array<string>")))
        keep = tuple(keep) + ("hrefs",)
    cols = [
        "fetch_id", "url", "fetched_at", "ok",
        strip_fragment(F.col("url")).alias("fetch_key"),
        url_host(F.col("url")).alias("host"),
        F.when(F.col("ok"), F.col("title")).alias("title"),
        F.when(F.col("ok"), F.col("content")).alias("content"),
    ] + list(keep)
    df = df.select(*cols)
    df = df.withColumn("n_chars", F.length("content")).withColumn(
        "hash", F.when(F.col("ok"), content_hash(F.col("content")))
    )
    found = {}  # added together, so that one Python worker reads the text for both
    if weights is not None:
        found["lang"] = F.when(F.col("ok"), best_language(F.col("content"), weights))
    if taxonomy is not None:
        from sievecraft.operators.classify import classify_expr

        found["category"] = F.when(F.col("ok"), classify_expr(F.col("content"), taxonomy))
    return collapse_repeats(df.withColumns(found) if found else df)
