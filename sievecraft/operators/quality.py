"""The quality gate: Language, Duplicate, Source and Short, in that order.

Duplicate is first-accepted-wins: a row is a duplicate when its hash is already stored or
when an *eligible* row (one passing the language, source and length gates) with a smaller
order key has the same hash.  Rejected rows never block a later copy.

As a set operation: the winner of each hash is the least eligible order key, found by an
aggregation (partial aggregation before the shuffle, so a hot hash does not land on one
task), and brought back to the rows by an equi-join on the hash that Spark's adaptive
skew-join handling splits when one hash holds many rows.  Only narrow columns take part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sievecraft.config import CurationConfig
from sievecraft.operators.config_tables import constant


def language_passes(lang: Column, config: CurationConfig = CurationConfig()) -> Column:
    return lang.isNull() | (lang == config.target_lang)


def length_passes(n_chars: Column, config: CurationConfig = CurationConfig()) -> Column:
    return F.coalesce(n_chars, F.lit(0)) >= config.min_chars


def with_source_gate(
    df: DataFrame, domains: DataFrame, *, host_col: str = "host", out_col: str = "source_ok",
) -> DataFrame:
    """Exact host match against the allow-list."""
    allowed = domains.select(F.col("domain").alias("_dom")).distinct().withColumn("_hit", F.lit(True))
    return (
        df.join(allowed, F.col(host_col) == F.col("_dom"), "left")
        .withColumn(out_col, F.coalesce(F.col("_hit"), F.lit(False)))
        .drop("_dom", "_hit")
    )


def host_name(host: Column) -> Column:
    """The host of an authority without user information and port."""
    return F.regexp_extract(host, r"^(?:[^@]*@)?(\[[^\]]*\]|[^:]*)", 1)


def suffix_passes(host: Column, domains: list[str]) -> Column:
    """True when the host name is a listed domain or a sub-domain of one (dot-suffix match)."""
    listed = constant([d for d in domains if d], "array<string>")
    # The one-element array binds the name once for all domains.
    hits = F.transform(F.array(host_name(host)), lambda name: F.exists(
        listed, lambda d: (name == d) | F.endswith(name, F.concat(F.lit("."), d))
    ))
    return F.coalesce(hits[0], F.lit(False))


def with_gates(
    pages: DataFrame, domains: DataFrame, config: CurationConfig = CurationConfig()
) -> DataFrame:
    """Add lang_ok, source_ok, length_ok and eligible to rows with lang, host and n_chars."""
    df = with_source_gate(pages, domains)
    return (
        df.withColumn("lang_ok", language_passes(F.col("lang"), config))
        .withColumn("length_ok", length_passes(F.col("n_chars"), config))
        .withColumn("eligible", F.col("lang_ok") & F.col("source_ok") & F.col("length_ok"))
    )


def quality_verdict(
    gated: DataFrame, store: DataFrame | None, *, seq_col: str, out_col: str = "reason",
) -> DataFrame:
    """Add ``out_col``: the first failing check, NULL for an accepted row.

    ``gated`` comes from ``with_gates`` and has a hash and a unique, sortable ``seq_col``;
    ``store`` holds the hashes accepted before (or None for an empty store).
    """
    lookup = gated.where("eligible").select("hash", F.col(seq_col).alias("_winner"), F.lit(None).cast("boolean").alias("_stored"))
    if store is not None:
        known = store.where(F.col("hash").isNotNull()).select(
            "hash", F.lit(None).cast(lookup.schema["_winner"].dataType).alias("_winner"), F.lit(True).alias("_stored"))
        lookup = lookup.unionByName(known)
    # One row per hash: its least eligible order key and whether it is stored already.
    lookup = lookup.groupBy("hash").agg(F.min("_winner").alias("_winner"), F.max("_stored").alias("_stored"))
    df = gated.join(lookup, "hash", "left")
    dup = F.coalesce(F.col("_stored"), F.lit(False)) | F.coalesce(F.col(seq_col) > F.col("_winner"), F.lit(False))
    reason = (
        F.when(~F.col("lang_ok"), "Language")
        .when(dup, "Duplicate")
        .when(~F.col("source_ok"), "Source")
        .when(~F.col("length_ok"), "Short")
    )
    return df.withColumn(out_col, reason).drop("_winner", "_stored")
