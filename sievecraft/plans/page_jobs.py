"""Jobs over the captured fetch log: extraction, URL functions, gates and log hygiene.

Each ``*_job(spark, base_dir)`` reads the corpus tables under ``base_dir`` and returns a
lazy DataFrame.  Page rows are the fetch log with repeats collapsed (one row per
fetch_id); "successful" rows have a 2xx status and no recorded error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sievecraft.config import CurationConfig
from sievecraft.functions.urls import is_pdf, strip_fragment, url_host
from sievecraft.operators.config_tables import domain_list
from sievecraft.operators import links as L
from sievecraft.operators.pages import (
    collapse_repeats, fetch_succeeded, page_features, with_markup, with_raw_text, with_title,
)
from sievecraft.operators.quality import language_passes, with_source_gate
from sievecraft.operators.ranking import rank_within
from sievecraft.plans.curate import GATE_COLUMNS, analysed_pages, gate_pages
from sievecraft.sources.tables import materialize, read_table, scratch_dir, spread

CONFIG = CurationConfig()


def fetch_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return spread(read_table(spark, base_dir, "page_fetches"), "fetch_id")


def page_rows(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """The named features of successful page rows (no category)."""
    profile = read_table(spark, base_dir, "language_words")
    return analysed_pages(fetch_log(spark, base_dir), None, profile).where("ok").select(*columns)


# --- log hygiene -------------------------------------------------------------------------

def dedupe_fetch_log_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per fetch_id with all columns; different fetches of one URL are kept."""
    return collapse_repeats(fetch_log(spark, base_dir))


def latest_fetch_per_url_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per fragment-free URL, the fetch with the latest fetched_at (ties: greatest fetch_id)."""
    df = collapse_repeats(fetch_log(spark, base_dir).drop("html")).select(
        strip_fragment(F.col("url")).alias("fetch_key"), "fetch_id", "fetched_at", fetch_succeeded().alias("ok")
    )
    latest = F.max(F.struct("fetched_at", "fetch_id", "ok"))
    return df.groupBy("fetch_key").agg(latest.alias("m"), F.count(F.lit(1)).alias("n_fetches")).select(
        "fetch_key", F.col("m.fetch_id").alias("fetch_id"), F.col("m.fetched_at").alias("fetched_at"),
        F.col("m.ok").alias("ok"), "n_fetches",
    )


def fetch_key_collisions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fetch keys (URL cut at '#') shared by two or more distinct URL strings."""
    urls = fetch_log(spark, base_dir).select("url").distinct()
    return (
        urls.groupBy(strip_fragment(F.col("url")).alias("fetch_key")).agg(F.count(F.lit(1)).alias("n_urls"))
        .where(F.col("n_urls") >= 2)
    )


def content_drift_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Successful refetches whose content hash differs from the previous successful fetch.

    Positions per key come from ``rank_within`` and the previous row is found by an equi-join
    on (fetch_key, position), so a URL fetched very often is not sorted on one task.
    """
    rows = page_features(fetch_log(spark, base_dir)).where("ok").select("fetch_id", "fetch_key", "fetched_at", "hash")
    rows = materialize(rows, "content_drift")
    ranked = rank_within(rows, ["fetch_key"], ["fetched_at", "fetch_id"], out="pos")
    prev = ranked.select(
        "fetch_key", (F.col("pos") + 1).alias("pos"), F.col("fetch_id").alias("prev_fetch_id"), F.col("hash").alias("prev_hash")
    )
    return ranked.join(prev, ["fetch_key", "pos"]).where(F.col("hash") != F.col("prev_hash")).select(
        "fetch_id", "fetch_key", "prev_fetch_id", "fetched_at"
    )


URL_OK_RE = r"^(?i:https?)://[^/?#]"


def ingest_problem() -> F.Column:
    ok_url = F.col("url").rlike(URL_OK_RE) & ~F.col("url").contains(" ")
    pdf_type = F.coalesce(F.lower(F.col("content_type")).startswith("application/pdf"), F.lit(False))
    return (
        F.when(~ok_url, F.lit("bad_url"))
        .when(F.col("status").isNull() & F.col("fetch_error").isNull(), F.lit("no_outcome"))
        .when(fetch_succeeded() & F.col("html").isNull() & ~pdf_type, F.lit("missing_body"))
    )


def ingest_page_fetches_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the log with its declared schema, collapse repeats and quarantine bad rows.

    Writes the log once, with ``problem``, as partitions ``state=clean`` and ``state=quarantine``,
    and per-problem counts.
    """
    out = scratch_dir(spark, "ingest_page_fetches")
    df = collapse_repeats(fetch_log(spark, base_dir)).withColumn("problem", ingest_problem())
    state = F.when(F.col("problem").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    df.withColumn("state", state).write.partitionBy("state").parquet(f"{out}/fetches")
    checked = spark.read.parquet(f"{out}/fetches")
    checked.groupBy("problem").count().write.parquet(f"{out}/problem_counts")
    return checked.select("fetch_id", "url", "problem")


def mark_visited_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The visited set plus every URL attempted in the fetch log."""
    from sievecraft.operators.frontier import mark_visited

    visited = read_table(spark, base_dir, "visited_urls")
    return mark_visited(visited, read_table(spark, base_dir, "page_fetches").select("url"))


# --- URL functions -----------------------------------------------------------------------

def route_pdf_job(spark: SparkSession, base_dir: str) -> DataFrame:
    df = collapse_repeats(fetch_log(spark, base_dir).select("fetch_id", "url"))
    return df.select("fetch_id", "url", is_pdf(F.col("url")).alias("is_pdf"))


def url_host_job(spark: SparkSession, base_dir: str) -> DataFrame:
    urls = read_table(spark, base_dir, "page_fetches").select("url").distinct()
    return urls.select("url", url_host(F.col("url")).alias("host"))


def strip_fragment_job(spark: SparkSession, base_dir: str) -> DataFrame:
    urls = read_table(spark, base_dir, "page_fetches").select("url").distinct()
    return urls.select("url", strip_fragment(F.col("url")).alias("fetch_key"))


# --- extraction --------------------------------------------------------------------------

def _bodies(spark: SparkSession, base_dir: str, successful: bool) -> DataFrame:
    df = fetch_log(spark, base_dir).where(F.col("html").isNotNull())
    if successful:
        df = df.where(fetch_succeeded())
    return with_markup(df)


def extract_title_job(spark: SparkSession, base_dir: str) -> DataFrame:
    df = with_title(_bodies(spark, base_dir, successful=False)).select("fetch_id", "title")
    return collapse_repeats(df)


def extract_text_job(spark: SparkSession, base_dir: str) -> DataFrame:
    df = with_raw_text(_bodies(spark, base_dir, successful=False)).select("fetch_id", "raw_text")
    return collapse_repeats(df)


def page_hrefs(spark: SparkSession, base_dir: str) -> DataFrame:
    """fetch_id, url, hrefs (distinct decoded href values) of successful pages with a body."""
    df = L.with_hrefs(_bodies(spark, base_dir, successful=True)).select("fetch_id", "url", "hrefs")
    return collapse_repeats(df)


def extract_links_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return page_hrefs(spark, base_dir).select("fetch_id", F.explode("hrefs").alias("href"))


def resolve_links_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from sievecraft.functions.urls import resolve_array

    df = L.with_base(page_hrefs(spark, base_dir))
    df = df.select("fetch_id", "hrefs", resolve_array(F.col("_base"), F.col("hrefs")).alias("resolved"))
    pairs = F.arrays_zip(F.col("hrefs").alias("href"), F.col("resolved").alias("resolved"))
    return df.select("fetch_id", F.explode(pairs).alias("p")).select("fetch_id", "p.href", "p.resolved")


def page_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    """fetch_id, url, targets (distinct absolute fragment-free link targets)."""
    return L.with_targets(page_hrefs(spark, base_dir))


def distinct_links_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return page_targets(spark, base_dir).select("fetch_id", F.explode("targets").alias("dst_url"))


def admitted_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """fetch_id, dst_url, host of the links whose host contains a listed domain."""
    links = page_targets(spark, base_dir).select("fetch_id", F.explode("targets").alias("dst_url"))
    links = materialize(links.withColumn("host", url_host(F.col("dst_url"))), "links")
    admitted = L.admitted_hosts(links.select("host").distinct(), read_table(spark, base_dir, "allowed_domains"))
    return links.join(admitted, "host", "left_semi").select("fetch_id", "dst_url", "host")


def admit_links_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return admitted_pairs(spark, base_dir).drop("host")


# --- language and gates ------------------------------------------------------------------

def detect_language_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return page_rows(spark, base_dir, "fetch_id", "lang")


def language_gate_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return page_rows(spark, base_dir, "fetch_id", "lang").withColumn("passes", language_passes(F.col("lang"), CONFIG))


def source_gate_job(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = collapse_repeats(fetch_log(spark, base_dir).where(fetch_succeeded()).select("fetch_id", "url"))
    rows = rows.withColumn("host", url_host(F.col("url")))
    gated = with_source_gate(rows, read_table(spark, base_dir, "allowed_domains"), out_col="passes")
    return gated.select("fetch_id", "host", "passes")


def source_gate_suffix_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The exact source gate next to dot-suffix matching, per successful page.

    Dot-suffix matching accepts sub-domains, ``www.`` hosts and ports of listed domains but
    not hosts that merely contain a listed name (``bigagro.example`` for ``agro.example``).
    """
    from sievecraft.operators.quality import suffix_passes

    rows = collapse_repeats(fetch_log(spark, base_dir).where(fetch_succeeded()).select("fetch_id", "url"))
    rows = rows.withColumn("host", url_host(F.col("url")))
    domains = domain_list(read_table(spark, base_dir, "allowed_domains"))
    gated = with_source_gate(rows, read_table(spark, base_dir, "allowed_domains"), out_col="passes_exact")
    return gated.select("fetch_id", "host", "passes_exact", suffix_passes(F.col("host"), domains).alias("passes_suffix"))


def length_gate_job(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = page_features(fetch_log(spark, base_dir)).where("ok")
    return rows.select("fetch_id", F.col("n_chars").cast("int").alias("n_chars"), (F.col("n_chars") >= CONFIG.min_chars).alias("passes"))


def verdict_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Successful page rows verdicts against the stored articles, in fetch_id order."""
    domains = read_table(spark, base_dir, "allowed_domains")
    store = read_table(spark, base_dir, "articles")
    pages = materialize(page_rows(spark, base_dir, *GATE_COLUMNS), "page_rows")
    return gate_pages(pages, domains, store, seq_col="fetch_id", config=CONFIG)


def quality_verdict_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return verdict_rows(spark, base_dir).select("fetch_id", "hash", "reason")


def dedup_first_accepted_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hash with an eligible row: the least eligible fetch_id and the number of copies."""
    from sievecraft.operators.quality import with_gates

    gated = with_gates(page_rows(spark, base_dir, *GATE_COLUMNS), read_table(spark, base_dir, "allowed_domains"), CONFIG)
    agg = gated.groupBy("hash").agg(
        F.min(F.when(F.col("eligible"), F.col("fetch_id"))).alias("fetch_id"), F.count(F.lit(1)).alias("n_copies")
    )
    return agg.where(F.col("fetch_id").isNotNull())


CAP_K = 500


def cap_articles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first ``CAP_K`` accepted pages by fetch_id: the cut-off of a capped run."""
    accepted = verdict_rows(spark, base_dir).where(F.col("reason").isNull())
    return accepted.orderBy("fetch_id").limit(CAP_K).select("fetch_id", "hash")


def language_mix_by_host_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return page_rows(spark, base_dir, "host", "lang").groupBy("host", "lang").agg(F.count(F.lit(1)).alias("n_pages"))


def approx_distinct_urls_per_host_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct URLs per host (HyperLogLog++, 1% relative standard deviation)."""
    df = read_table(spark, base_dir, "page_fetches").select("url")
    return df.groupBy(url_host(F.col("url")).alias("host")).agg(
        F.approx_count_distinct("url", 0.01).cast("double").alias("n_urls_est")
    )


def declared_language_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """fetch_id, content, label (declared <html lang>) of successful pages."""
    from sievecraft.functions.text import normalize_text
    from sievecraft.operators.learned_language import declared_lang

    df = fetch_log(spark, base_dir).where(fetch_succeeded())
    df = with_raw_text(with_markup(df))
    df = df.select(
        "fetch_id", normalize_text(F.col("raw_text")).alias("content"),
        F.when(F.col("html").isNotNull(), declared_lang(F.col("_visible"))).alias("label"),
    )
    return collapse_repeats(df)


def learned_language_detection_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train on pages that declare a language, then predict every successful page."""
    from sievecraft.operators.learned_language import fit, predict

    out = scratch_dir(spark, "learned_language_detection")
    declared_language_rows(spark, base_dir).write.parquet(f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")
    model = fit(rows)
    model.write().save(f"{out}/model")
    return predict(model, rows).select("fetch_id", "lang")


# --- reference SQL (DuckDB, tables as views under their names) ---------------------------

ONE_ROW_PER_FETCH_SQL = """
SELECT DISTINCT fetch_id, url, fetched_at, status, content_type, html, fetch_error FROM page_fetches
"""

LATEST_FETCH_PER_KEY_SQL = """
WITH f AS (SELECT DISTINCT fetch_id, url, fetched_at, status, fetch_error FROM page_fetches),
k AS (
  SELECT split_part(url, '#', 1) AS fetch_key, fetch_id, fetched_at,
         coalesce(status BETWEEN 200 AND 299, false) AND fetch_error IS NULL AS ok
  FROM f),
r AS (
  SELECT *, row_number() OVER (PARTITION BY fetch_key ORDER BY fetched_at DESC, fetch_id DESC) AS rn,
         count(*) OVER (PARTITION BY fetch_key) AS n_fetches
  FROM k)
SELECT fetch_key, fetch_id, fetched_at, ok, n_fetches FROM r WHERE rn = 1
"""

FETCH_KEYS_SHARED_SQL = """
SELECT split_part(url, '#', 1) AS fetch_key, count(DISTINCT url) AS n_urls
FROM page_fetches GROUP BY 1 HAVING count(DISTINCT url) >= 2
"""

URL_HOSTS_SQL = r"""
SELECT DISTINCT url, lower(regexp_extract(url, '^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//([^/?#]*)', 1)) AS host
FROM page_fetches
"""

FETCH_KEYS_SQL = """
SELECT DISTINCT url, split_part(url, '#', 1) AS fetch_key FROM page_fetches
"""

PDF_URLS_SQL = """
SELECT DISTINCT fetch_id, url, suffix(lower(url), '.pdf') AS is_pdf FROM page_fetches
"""

ATTEMPTED_URLS_SQL = """
SELECT url FROM visited_urls UNION SELECT url FROM page_fetches
"""

QUARANTINE_PROBLEMS_SQL = """
WITH f AS (SELECT DISTINCT fetch_id, url, status, content_type, html, fetch_error FROM page_fetches)
SELECT fetch_id, url,
  CASE
    WHEN NOT regexp_matches(url, '^(?i:https?)://[^/?#]') OR contains(url, ' ') THEN 'bad_url'
    WHEN status IS NULL AND fetch_error IS NULL THEN 'no_outcome'
    WHEN coalesce(status BETWEEN 200 AND 299, false) AND fetch_error IS NULL AND html IS NULL
         AND NOT coalesce(starts_with(lower(content_type), 'application/pdf'), false) THEN 'missing_body'
  END AS problem
FROM f
"""
