"""Curation: captured fetch log in; classified, gated, deduplicated articles out.

One lazy plan: a narrow pass over HTML (``page_features``), language and category as
per-row expressions, the quality gate (one exchange on the hash, narrow columns only) and
an outcome per fetch.  Accepted rows are merged into the article store as a new version.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sievecraft.config import ACCEPTED, FETCH_ERROR, CurationConfig
from sievecraft.operators.config_tables import taxonomy_map, word_weights
from sievecraft.operators.pages import page_features
from sievecraft.operators.quality import language_passes, length_passes, quality_verdict, with_gates
from sievecraft.operators.store import upsert_articles
from sievecraft.sources.tables import ARTICLES, materialize, read_table, scratch_dir, small_batches, spread
from sievecraft.sources.versioned import VersionedTable

# What the quality gate needs to know of a page.
GATE_COLUMNS = ("fetch_id", "ok", "host", "lang", "n_chars", "hash")
OUTCOME_COLUMNS = ["fetch_id", "url", "title", "category", "lang", "hash", "outcome"]


@dataclass
class CorpusInputs:
    fetches: DataFrame
    taxonomy: DataFrame
    profile: DataFrame
    domains: DataFrame
    store: DataFrame


def load_inputs(spark: SparkSession, base_dir: str) -> CorpusInputs:
    return CorpusInputs(
        fetches=spread(read_table(spark, base_dir, "page_fetches"), "fetch_id"),
        taxonomy=read_table(spark, base_dir, "topic_keywords"),
        profile=read_table(spark, base_dir, "language_words"),
        domains=read_table(spark, base_dir, "allowed_domains"),
        store=read_table(spark, base_dir, "articles"),
    )


def analysed_pages(fetches: DataFrame, taxonomy: DataFrame | None, profile: DataFrame,
                   keep: tuple[str, ...] = (), links: bool = False) -> DataFrame:
    """page_features plus lang and (with a taxonomy) category; NULL for failed fetches.

    Language and category are part of the map-side pass.
    """
    tax = taxonomy_map(taxonomy) if taxonomy is not None else None
    return page_features(fetches, keep=keep, links=links, weights=word_weights(profile), taxonomy=tax)


def gate_pages(pages: DataFrame, domains: DataFrame, store: DataFrame | None, *, seq_col: str,
          config: CurationConfig = CurationConfig()) -> DataFrame:
    """Add the gates, ``reason`` and ``outcome`` to analysed page rows."""
    gated = with_gates(pages, domains, config).withColumn("eligible", F.col("eligible") & F.col("ok"))
    verdicts = quality_verdict(gated, store, seq_col=seq_col)
    outcome = F.when(~F.col("ok"), F.lit(FETCH_ERROR)).otherwise(F.coalesce(F.col("reason"), F.lit(ACCEPTED)))
    return verdicts.withColumn("outcome", outcome)


def curate(inputs: CorpusInputs, columns: tuple[str, ...], config: CurationConfig = CurationConfig(),
           links: bool = False) -> DataFrame:
    """One row per fetch_id with its outcome and the named page columns.

    The gate reads the pages twice, so they are written first: its own columns and the named
    ones only, which leaves page text out unless ``columns`` asks for it.
    """
    pages = analysed_pages(inputs.fetches, inputs.taxonomy, inputs.profile, links=links)
    with small_batches(pages.sparkSession):
        pages = materialize(pages.select(*dict.fromkeys(GATE_COLUMNS + columns)), "pages")
    return gate_pages(pages, inputs.domains, inputs.store, seq_col="fetch_id", config=config)


def as_writes(pages: DataFrame, url: str = "fetch_key") -> DataFrame:
    """Pages as store writes in fetch order; their url is the fragment-free key or another column."""
    return pages.select(
        F.col("fetch_id").alias("write_seq"), F.col(url).alias("url"), "title", "content",
        "category", "hash", F.col("fetched_at").alias("written_at"),
    )


def accepted_writes(curated: DataFrame, url: str = "fetch_key") -> DataFrame:
    """The accepted rows of ``curate`` as store writes."""
    return as_writes(curated.where(F.col("outcome") == ACCEPTED), url)


def run_summary(outcomes: DataFrame) -> DataFrame:
    """outcome, category (Accepted only), n."""
    cat = F.when(F.col("outcome") == ACCEPTED, F.col("category"))
    return outcomes.groupBy("outcome", cat.alias("category")).agg(F.count(F.lit(1)).alias("n"))


def curate_pages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Curate the fetch log, write outcomes, the merged store version and the summary.

    The gate runs without page text; only pages that can be accepted bring theirs to the store.
    """
    inputs = load_inputs(spark, base_dir)
    out = scratch_dir(spark, "curate_pages")
    config = CurationConfig()
    with small_batches(spark):
        pages = materialize(analysed_pages(inputs.fetches, inputs.taxonomy, inputs.profile), "pages")
    gated = gate_pages(pages.drop("content"), inputs.domains, inputs.store, seq_col="fetch_id", config=config)
    gated.select(*OUTCOME_COLUMNS).write.parquet(f"{out}/outcomes")
    outcomes = spark.read.parquet(f"{out}/outcomes")
    accepted = outcomes.where(F.col("outcome") == ACCEPTED).select("fetch_id")
    possible = pages.where(F.col("ok") & language_passes(F.col("lang"), config) & length_passes(F.col("n_chars"), config))
    store = VersionedTable(spark, f"{out}/articles", ARTICLES)
    store.write(upsert_articles(inputs.store, as_writes(possible.join(accepted, "fetch_id", "left_semi"))))
    run_summary(outcomes).write.parquet(f"{out}/summary")
    return outcomes


def curated_outcomes(spark: SparkSession, base_dir: str, *columns: str, links: bool = False) -> DataFrame:
    """The curation outcomes and the named page columns (no store write), for reports."""
    return curate(load_inputs(spark, base_dir), columns, links=links)


def run_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_summary(curated_outcomes(spark, base_dir, "category"))
