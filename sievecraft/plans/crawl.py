"""Depth-limited breadth-first crawl through a captured web, as a loop of DataFrame waves.

The frontier is processed one whole wave at a time: everything queued during a wave is
behind everything in it, which is FIFO order.  Each URL's page is its latest captured
fetch.  The expensive per-page work (extraction, language, category, hash and admitted
link targets) runs once, in one pass over the fetch log that builds the *page table*
keyed by fetch key; each wave then only joins its URLs to that table, gates them in
queue order, and expands the accepted pages.

State lives in a folder of rounds.  Round ``k`` holds the frontier after wave ``k`` and
the wave's attempt rows (append-only; accepted rows carry the stored article), and counts
once its marker is written; the visited set and the store are unions over the rounds, and
a run ends by writing both as tables of their own.  Each wave reads the committed state,
so lineage never grows past one wave, and a stopped crawl resumes from the last committed
round.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sievecraft.config import ACCEPTED, FETCH_ERROR, CurationConfig
from sievecraft.functions.labels import category_key
from sievecraft.functions.urls import strip_fragment, url_host
from sievecraft.operators import frontier as FR
from sievecraft.operators.config_tables import domain_list
from sievecraft.operators.links import with_targets
from sievecraft.operators.quality import quality_verdict, with_gates
from sievecraft.operators.ranking import rank_within
from sievecraft.plans.curate import analysed_pages
from sievecraft.plans.frontier_jobs import latest_fetch, only_fetches
from sievecraft.sources import versioned as V
from sievecraft.sources.tables import ARTICLES, PENDING_URLS, VISITED_URLS, materialize, materialize_bucketed, read_table, scratch_dir, small_batches, spread

ATTEMPTS = T.StructType([
    T.StructField("queue_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("depth", T.IntegerType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("hash", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("scraped_date", T.TimestampType()),
])
RESULT_COLUMNS = ["url", "depth", "outcome", "category", "hash"]


@dataclass
class LoadedState:
    round: int
    frontier: DataFrame
    visited: DataFrame
    articles: DataFrame
    attempts: DataFrame


class CrawlState:
    """Durable crawl state: committed rounds under ``root``.

    Round 0 holds the starting frontier, visited set and store.  Every later round holds
    the frontier after its wave and the wave's attempt rows, which carry the stored
    articles too; the visited set and the store are the union over rounds.
    """

    TABLES = {"frontier": PENDING_URLS, "visited_new": VISITED_URLS, "articles_new": ARTICLES, "attempts": ATTEMPTS}

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def rounds(self) -> list[int]:
        return V.committed_versions(self.spark, self.root, prefix="round-")

    def path(self, k: int, table: str | None = None) -> str:
        """Folder of committed round ``k`` (or of one of its tables)."""
        p = V.version_path(self.spark, self.root, k, prefix="round-")
        return p if table is None else f"{p}/{table}"

    def begin(self, k: int) -> str:
        """A fresh folder for one attempt at round ``k``."""
        return V.new_attempt(self.root, k, prefix="round-")

    def commit(self, k: int, *, frontier: DataFrame, attempts: DataFrame | None = None,
               visited_new: DataFrame | None = None, articles_new: DataFrame | None = None,
               mirror: DataFrame | None = None, attempt: str | None = None) -> None:
        """Write round ``k`` into an attempt folder of its own, then commit it."""
        if k in self.rounds():
            raise ValueError(f"round {k} is already committed under {self.root}")
        attempt = attempt or self.begin(k)
        parts = {"frontier": frontier, "attempts": attempts}
        if k == 0:
            parts.update(visited_new=visited_new, articles_new=articles_new)
        for name, df in parts.items():
            schema = self.TABLES[name]
            if df is None:
                df = self.spark.createDataFrame([], schema)
            df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).write.parquet(f"{attempt}/{name}")
        if mirror is not None:
            from sievecraft.plans.split import write_shards

            write_shards(mirror, f"{attempt}/mirror")
        if not V.commit(self.spark, self.root, k, attempt, prefix="round-"):
            raise RuntimeError(f"round {k} under {self.root} was committed by another run")

    def _read(self, table: str, ks: list[int]) -> DataFrame:
        schema = self.TABLES[table]
        if not ks:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[self.path(k, table) for k in ks])

    def load(self) -> LoadedState:
        ks = self.rounds()
        if not ks:
            raise ValueError(f"no committed crawl round under {self.root}")
        attempts = self._read("attempts", [k for k in ks if k > 0])
        stored = attempts.where(F.col("outcome") == ACCEPTED).select(*[f.name for f in ARTICLES.fields])
        return LoadedState(
            round=ks[-1],
            frontier=self._read("frontier", [ks[-1]]),
            visited=self._read("visited_new", [0]).unionByName(attempts.select("url")),
            articles=self._read("articles_new", [0]).unionByName(stored),
            attempts=attempts,
        )

    def write_snapshot(self) -> None:
        """Write the current store and visited set as tables of their own (a new version each)."""
        from sievecraft.sources.versioned import VersionedTable

        cur = self.load()
        VersionedTable(self.spark, f"{self.root}/store", ARTICLES).write(cur.articles)
        VersionedTable(self.spark, f"{self.root}/visited", VISITED_URLS).write(cur.visited)

    def mirror_paths(self) -> list[str]:
        return [self.path(k, "mirror") for k in self.rounds() if V.exists(self.spark, self.path(k, "mirror"))]


def page_table(fetches: DataFrame, taxonomy: DataFrame, profile: DataFrame, domains: list[str],
               config: CurationConfig = CurationConfig()) -> DataFrame:
    """fetch_key -> features of the key's latest fetch (fetched_at, ties: fetch_id).

    Columns: fetch_key, ok, title, content, n_chars, hash, lang, category, targets (admitted,
    fragment-free, sorted), fetched_at.
    """
    # The latest fetches are chosen on narrow columns; no other body is parsed.
    pages = analysed_pages(only_fetches(fetches, latest_fetch(fetches)), taxonomy, profile, links=True)
    return with_targets(pages, domains=domains).withColumn("targets", F.array_sort("targets")).select(
        "fetch_key", "ok", "title", "content", "n_chars", "hash", "lang", "category", "targets", "fetched_at"
    )


def gate_wave(wave: DataFrame, pages: DataFrame, domains: DataFrame, stored: DataFrame,
               config: CurationConfig) -> DataFrame:
    """Verdicts of one wave in queue order, from its URLs and what the gate needs of their pages."""
    facts = pages.drop("title", "content", "targets")
    w = wave.withColumn("fetch_key", strip_fragment(F.col("url"))).join(facts, "fetch_key", "left")
    w = w.withColumn("ok", F.coalesce(F.col("ok"), F.lit(False))).withColumn("host", url_host(F.col("url")))
    gated = with_gates(w, domains, config).withColumn("eligible", F.col("eligible") & F.col("ok"))
    verdicts = quality_verdict(gated, stored, seq_col="queue_id")
    outcome = F.when(~F.col("ok"), F.lit(FETCH_ERROR)).otherwise(F.coalesce(F.col("reason"), F.lit(ACCEPTED)))
    return verdicts.withColumn("outcome", outcome).select(
        "queue_id", "url", "depth", "outcome",
        F.when(F.col("ok"), F.col("category")).alias("category"),
        F.when(F.col("ok"), F.col("hash")).alias("hash"),
        "fetch_key", F.col("fetched_at").alias("scraped_date"),
    )


def expand(accepted: DataFrame, blocked_urls: DataFrame, next_id: int, max_depth: int) -> DataFrame:
    """Next-wave entries from accepted pages shallower than ``max_depth``.

    A target reached from several parents keeps its first place: the least (parent queue
    position, target URL).  Targets already attempted or still queued are left out.
    """
    links = accepted.where(F.col("depth") < max_depth).select(
        F.col("queue_id").alias("parent"), (F.col("depth") + 1).alias("depth"), F.explode("targets").alias("url")
    )
    links = links.join(blocked_urls, "url", "left_anti")
    first = links.groupBy("url").agg(F.min(F.struct("parent", "depth")).alias("m")).select(
        "url", F.col("m.parent").alias("parent"), F.col("m.depth").alias("depth")
    )
    ranked = rank_within(first, [], ["parent", "url"])
    return ranked.select((F.col("rank0") + F.lit(next_id)).alias("queue_id"), "url", "depth")


def run_waves(
    spark: SparkSession, state: CrawlState, pages: DataFrame, domains: DataFrame, *,
    config: CurationConfig = CurationConfig(), mirror: bool = False,
) -> DataFrame:
    """Crawl from the state's last committed round until the frontier drains (or the cap).

    Returns the attempt rows of this run (url, depth, outcome, category, hash).
    """
    start = state.rounds()[-1]
    stored_this_run = 0
    next_id = None
    while True:
        cur = state.load()
        k = cur.round + 1
        wave = FR.drop_visited(cur.frontier, cur.visited)
        attempt = state.begin(k)
        tmp = f"{attempt}/_verdicts"
        gate_wave(wave, pages, domains, cur.articles, config).write.parquet(tmp)
        verdicts = spark.read.parquet(tmp)
        if next_id is None:
            next_id = (cur.frontier.agg(F.max("queue_id")).collect()[0][0] or 0) + 1
        counts = verdicts.agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("outcome") == ACCEPTED, 1)).alias("acc")).collect()[0]
        if counts["n"] == 0:
            break
        capped = False
        if config.max_articles is not None and stored_this_run + counts["acc"] >= config.max_articles:
            need = config.max_articles - stored_this_run
            cut = verdicts.where(F.col("outcome") == ACCEPTED).orderBy("queue_id").limit(need).agg(F.max("queue_id")).collect()[0][0]
            verdicts = verdicts.where(F.col("queue_id") <= cut)
            capped = True
        # Text and links are read for accepted pages only.
        accepted = verdicts.where(F.col("outcome") == ACCEPTED).join(pages.select("fetch_key", "title", "content", "targets"), "fetch_key")
        rejected = verdicts.where(F.col("outcome") != ACCEPTED)
        attempted_urls = verdicts.select("url")
        remaining = wave.join(attempted_urls, "url", "left_anti")
        blocked = cur.visited.select("url").unionByName(attempted_urls).unionByName(remaining.select("url")).distinct()
        children = expand(accepted, blocked, next_id, config.max_depth)
        store_rows = accepted.select("url", "title", "content", "category", "scraped_date", "hash")
        shards = store_rows.withColumn("category_key", category_key(F.col("category"))) if mirror else None
        state.commit(
            k,
            frontier=remaining.select("queue_id", "url", "depth").unionByName(children),
            attempts=accepted.drop("targets").unionByName(rejected, allowMissingColumns=True),
            mirror=shards,
            attempt=attempt,
        )
        fresh = spark.read.parquet(state.path(k, "frontier")).where(F.col("queue_id") >= next_id)
        next_id += fresh.count()
        stored_this_run += min(counts["acc"], (config.max_articles or counts["acc"]) - stored_this_run) if capped else counts["acc"]
        if capped:
            break
    state.write_snapshot()
    ks = [k for k in state.rounds() if k > start]
    if not ks:
        return spark.createDataFrame([], ATTEMPTS).select(*RESULT_COLUMNS)
    return spark.read.schema(ATTEMPTS).parquet(*[state.path(k, "attempts") for k in ks]).select(*RESULT_COLUMNS)


@dataclass
class CrawlInputs:
    start_urls: DataFrame
    fetches: DataFrame
    taxonomy: DataFrame
    profile: DataFrame
    domains: DataFrame


def crawl_inputs(spark: SparkSession, base_dir: str) -> CrawlInputs:
    return CrawlInputs(
        start_urls=read_table(spark, base_dir, "start_urls"),
        fetches=spread(read_table(spark, base_dir, "page_fetches"), "fetch_id"),
        taxonomy=read_table(spark, base_dir, "topic_keywords"),
        profile=read_table(spark, base_dir, "language_words"),
        domains=read_table(spark, base_dir, "allowed_domains"),
    )


def build_page_table(inputs: CrawlInputs, config: CurationConfig) -> DataFrame:
    """Write the page table once, bucketed by the key that every wave joins it on, so waves never move it."""
    domains = domain_list(inputs.domains)
    pages = page_table(inputs.fetches, inputs.taxonomy, inputs.profile, domains, config)
    with small_batches(pages.sparkSession):
        return materialize_bucketed(pages, "crawl_pages", "fetch_key")


def crawl_from_seeds(spark: SparkSession, inputs: CrawlInputs, root: str, *,
                     config: CurationConfig = CurationConfig(), mirror: bool = False,
                     pages: DataFrame | None = None) -> DataFrame:
    """Fresh crawl: empty state, wave 0 is the start list in position order.

    ``pages`` is the inputs' page table, if there is one already.
    """
    state = CrawlState(spark, root)
    if not state.rounds():
        empty_visited = spark.createDataFrame([], VISITED_URLS)
        seeds = FR.seed_frontier(inputs.start_urls, empty_visited)
        state.commit(0, frontier=seeds.select(F.col("position").alias("queue_id"), "url", "depth"))
    if pages is None:
        pages = build_page_table(inputs, config)
    return run_waves(spark, state, pages, inputs.domains, config=config, mirror=mirror)


def resume_crawl(spark: SparkSession, inputs: CrawlInputs, pending: DataFrame, visited: DataFrame,
                 articles: DataFrame, root: str, *, config: CurationConfig = CurationConfig()) -> DataFrame:
    """Continue an interrupted crawl: saved frontier first, then unvisited start URLs.

    With a state folder that already has committed rounds, it simply continues from there.
    """
    state = CrawlState(spark, root)
    if not state.rounds():
        seeds = FR.seed_frontier(inputs.start_urls, visited)
        merged = FR.merge_frontier(pending, seeds)
        first = FR.drop_visited(merged, visited).select(F.col("rank").alias("queue_id"), "url", "depth")
        state.commit(0, frontier=first, visited_new=visited, articles_new=articles, attempts=None)
    pages = build_page_table(inputs, config)
    return run_waves(spark, state, pages, inputs.domains, config=config)


# --- jobs --------------------------------------------------------------------------------

CRAWL_CAP = 200


def crawl_from_seeds_job(spark: SparkSession, base_dir: str) -> DataFrame:
    root = scratch_dir(spark, "crawl_from_seeds")
    rows = crawl_from_seeds(spark, crawl_inputs(spark, base_dir), root)
    rows.groupBy("outcome").count().write.parquet(f"{root}/outcome_counts")
    return rows


def attempts_of(state: CrawlState) -> DataFrame:
    """All attempt rows of a fresh crawl."""
    paths = [state.path(k, "attempts") for k in state.rounds()[1:]]  # the first round holds the start list only
    return state.spark.read.schema(ATTEMPTS).parquet(*paths) if paths else state.spark.createDataFrame([], ATTEMPTS)


def seed_yield(attempts: DataFrame, pages: DataFrame, max_depth: int) -> DataFrame:
    """url, position, n_attempted, n_accepted: what each start URL of a crawl led to.

    A URL belongs to the start URL of its parent: of the accepted pages one wave before that link to
    it, the first in wave order.
    """
    rows = attempts.select("queue_id", "url", "depth", (F.col("outcome") == ACCEPTED).alias("accepted"))
    links = rows.where("accepted").join(pages.select("fetch_key", "targets"), strip_fragment(F.col("url")) == F.col("fetch_key")).select(
        F.col("queue_id").alias("parent"), (F.col("depth") + 1).alias("depth"), F.explode("targets").alias("url")
    )
    children = materialize(rows.join(links, ["url", "depth"]).groupBy("queue_id", "depth", "accepted").agg(F.min("parent").alias("parent")), "crawl-parents")
    wave = rows.where("depth = 0").select("queue_id", F.col("queue_id").alias("seed"), "accepted")
    credited = wave
    for depth in range(1, max_depth + 1):
        above = wave.select(F.col("queue_id").alias("parent"), "seed")
        wave = children.where(F.col("depth") == depth).join(above, "parent").select("queue_id", "seed", "accepted")
        credited = credited.unionByName(wave)
    counts = credited.groupBy("seed").agg(F.count(F.lit(1)).alias("n_attempted"), F.count_if("accepted").alias("n_accepted"))
    return rows.where("depth = 0").join(counts, F.col("queue_id") == F.col("seed")).select(
        "url", F.col("queue_id").alias("position"), "n_attempted", "n_accepted"
    )


def crawl_seed_yield_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many pages a whole crawl tried and stored thanks to each start URL."""
    root, inputs, config = scratch_dir(spark, "crawl_seed_yield"), crawl_inputs(spark, base_dir), CurationConfig()
    pages = build_page_table(inputs, config)
    crawl_from_seeds(spark, inputs, root, config=config, pages=pages)
    return seed_yield(attempts_of(CrawlState(spark, root)), pages, config.max_depth)


def crawl_host_budget_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """A whole crawl with each host's stored articles numbered in crawl order.

    The articles of a store with at most b per host are those with host_rank up to b.
    """
    root = scratch_dir(spark, "crawl_host_budget")
    crawl_from_seeds(spark, crawl_inputs(spark, base_dir), root)
    attempts = attempts_of(CrawlState(spark, root)).withColumn("host", url_host(F.col("url")))
    accepted = attempts.where(F.col("outcome") == ACCEPTED)
    ranks = rank_within(accepted.select("queue_id", "host"), ["host"], ["queue_id"]).select(
        "queue_id", (F.col("rank0") + 1).cast("long").alias("host_rank")
    )
    accepted.join(ranks, "queue_id").write.parquet(f"{root}/ranked_articles")
    ranks = spark.read.parquet(f"{root}/ranked_articles").select("queue_id", "host_rank")
    return attempts.join(ranks, "queue_id", "left").select("url", "host", "depth", "outcome", "host_rank")


def crawl_wave_metrics(rows: DataFrame) -> DataFrame:
    """Per depth: attempted, fetch errors, rejections, acceptances and next-depth rows."""
    per = rows.groupBy("depth").agg(
        F.count(F.lit(1)).alias("n_attempted"),
        F.count(F.when(F.col("outcome") == FETCH_ERROR, 1)).alias("n_fetch_error"),
        F.count(F.when(~F.col("outcome").isin(FETCH_ERROR, ACCEPTED), 1)).alias("n_rejected"),
        F.count(F.when(F.col("outcome") == ACCEPTED, 1)).alias("n_accepted"),
    )
    nxt = per.select((F.col("depth") - 1).alias("depth"), F.col("n_attempted").alias("n_next"))
    return per.join(nxt, "depth", "left").select(
        "depth", "n_attempted", "n_fetch_error", "n_rejected", "n_accepted",
        F.coalesce(F.col("n_next"), F.lit(0)).cast("long").alias("n_next"),
    )


def crawl_wave_metrics_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return crawl_wave_metrics(crawl_from_seeds_job(spark, base_dir))


def crawl_with_cap_job(spark: SparkSession, base_dir: str) -> DataFrame:
    root = scratch_dir(spark, "crawl_with_cap")
    return crawl_from_seeds(spark, crawl_inputs(spark, base_dir), root, config=CurationConfig(max_articles=CRAWL_CAP))


def crawl_with_mirror_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Crawl with a per-category mirror; returns the shard rows read back from the mirror."""
    root = scratch_dir(spark, "crawl_with_mirror")
    crawl_from_seeds(spark, crawl_inputs(spark, base_dir), root, mirror=True)
    from sievecraft.plans.split import read_shards

    schema = T.StructType(ARTICLES.fields + [T.StructField("category_key", T.StringType())])
    shards = read_shards(spark, CrawlState(spark, root).mirror_paths(), schema)
    return shards.select("category_key", "url", "hash")


def resume_crawl_job(spark: SparkSession, base_dir: str) -> DataFrame:
    root = scratch_dir(spark, "resume_crawl")
    return resume_crawl(
        spark, crawl_inputs(spark, base_dir), read_table(spark, base_dir, "pending_urls"),
        read_table(spark, base_dir, "visited_urls"), read_table(spark, base_dir, "articles"), root,
    )
