"""Jobs that bring the whole article store up to date: new rules, new fetches, learned categories."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sievecraft.config import ACCEPTED, UNCATEGORIZED, CurationConfig
from sievecraft.functions.labels import category_key
from sievecraft.functions.text import content_hash, strip_ws
from sievecraft.functions.urls import url_host
from sievecraft.operators.classify import classify
from sievecraft.operators.language import detect_language
from sievecraft.operators.quality import quality_verdict, with_gates
from sievecraft.plans.curate import CorpusInputs, analysed_pages, gate_pages, load_inputs
from sievecraft.plans.frontier_jobs import only_fetches
from sievecraft.plans.split import write_shards
from sievecraft.plans.store_jobs import refresh_stale_articles_job
from sievecraft.sources.tables import ARTICLES, materialize, read_table, scratch_dir, small_batches, spread
from sievecraft.sources.versioned import VersionedTable

CONFIG = CurationConfig()
KEPT, CURRENT, REFRESHED = "Kept", "Current", "Refreshed"


def recurate(articles: DataFrame, taxonomy: DataFrame, profile: DataFrame, domains: DataFrame,
             config: CurationConfig = CONFIG) -> DataFrame:
    """url, category, hash, outcome: every stored article judged anew from its url and content.

    Articles are taken by scraped_date, then url; of equal contents the first that passes the
    other checks is kept.  Only narrow columns take part in the gate.
    """
    texts = articles.select("url", "content", "scraped_date")
    facts = classify(detect_language(texts, profile), taxonomy).select(
        "url", "lang", "category", content_hash(F.col("content")).alias("hash"), F.length("content").alias("n_chars"),
        url_host(F.col("url")).alias("host"), F.struct("scraped_date", "url").alias("place"),
    )
    gated = with_gates(materialize(facts, "recurated-facts"), domains, config)
    return quality_verdict(gated, None, seq_col="place").select(
        "url", "category", "hash", F.coalesce("reason", F.lit(KEPT)).alias("outcome")
    )


def recurate_articles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge the store by the present rules; write the kept rows, their shards and a quarantine."""
    out = scratch_dir(spark, "recurate_articles")
    articles = spread(read_table(spark, base_dir, "articles"), "url")
    tables = [read_table(spark, base_dir, t) for t in ("topic_keywords", "language_words", "allowed_domains")]
    verdicts = materialize(recurate(articles, *tables), "recurated")
    judged = articles.drop("category", "hash").join(verdicts, "url")
    judged.where(F.col("outcome") != KEPT).write.parquet(f"{out}/quarantine")
    store = VersionedTable(spark, f"{out}/articles", ARTICLES)
    kept = store.read(store.write(judged.where(F.col("outcome") == KEPT)))
    write_shards(kept.withColumn("category_key", category_key(F.col("category"))), f"{out}/shards")
    return verdicts


def refreshed_articles(inputs: CorpusInputs, stale: DataFrame, config: CurationConfig = CONFIG) -> DataFrame:
    """The store with each article of ``stale`` (url, fetch_id) taken from its newer fetch where that passes.

    Adds ``outcome``: Current, Refreshed, or why the newer page was turned down.
    """
    stale = materialize(stale.select(F.col("url").alias("stored_url"), "fetch_id"), "stale-articles")
    with small_batches(stale.sparkSession):
        pages = materialize(analysed_pages(only_fetches(inputs.fetches, stale), inputs.taxonomy, inputs.profile), "newer-pages")
    verdicts = gate_pages(pages.drop("title", "content"), inputs.domains, inputs.store, seq_col="fetch_id", config=config)
    newer = stale.join(verdicts.select("fetch_id", "outcome"), "fetch_id").join(
        pages.select("fetch_id", F.struct("title", "content", "category", F.col("fetched_at").alias("scraped_date"), "hash").alias("page")),
        "fetch_id",
    )
    fresh = F.col("outcome") == ACCEPTED
    return inputs.store.join(newer, F.col("url") == F.col("stored_url"), "left").select(
        "url", *[F.when(fresh, F.col(f"page.{c}")).otherwise(F.col(c)).alias(c) for c in ("title", "content", "category", "scraped_date", "hash")],
        F.when(fresh, REFRESHED).otherwise(F.coalesce("outcome", F.lit(CURRENT))).alias("outcome"),
    )


def refresh_article_store_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Update stored articles from later fetches that pass the checks, as a new store version."""
    rows = materialize(refreshed_articles(load_inputs(spark, base_dir), refresh_stale_articles_job(spark, base_dir)), "refreshed-articles")
    VersionedTable(spark, scratch_dir(spark, "refresh_article_store"), ARTICLES).write(rows)
    return rows.drop("content")


def predict_categories(writes: DataFrame, articles: DataFrame) -> DataFrame:
    """url, category: the category whose wording, learned from ``writes``, is closest to each article's.

    Spellings that differ in case or outer white space are one category, given back in its most
    frequent spelling.  An article without text gets the most frequent category.
    """
    labelled = writes.where(F.col("category").isNotNull()).select("content", "category", F.lower(strip_ws(F.col("category"))).alias("label"))
    spellings = labelled.groupBy("label", "category").agg(F.count(F.lit(1)).alias("n")).groupBy("label").agg(
        F.sum("n").alias("n"), F.max_by("category", F.struct("n", "category")).alias("category")
    )
    spellings = materialize(spellings, "category-spellings")
    usual = spellings.orderBy(F.desc("n"), "label").first()
    worded = labelled.where(F.col("content").rlike(r"\p{L}"))
    if usual is None or worded.isEmpty():
        return articles.select("url", F.lit(usual["category"] if usual else UNCATEGORIZED).alias("category"))
    # Which words occur tells more than how often: filler words outnumber those of the topic.
    indexer = StringIndexer(inputCol="label", outputCol="_y").fit(worded)
    model = Pipeline(stages=[
        RegexTokenizer(inputCol="content", outputCol="_words", pattern=r"[^\p{L}]+"),
        CountVectorizer(inputCol="_words", outputCol="_seen", binary=True),
        NaiveBayes(featuresCol="_seen", labelCol="_y", predictionCol="_pred", modelType="bernoulli", smoothing=0.1),
    ]).fit(indexer.transform(worded))
    texts = articles.select("url", F.coalesce("content", F.lit("")).alias("content"))
    found = IndexToString(inputCol="_pred", outputCol="label", labels=indexer.labels).transform(model.transform(texts))
    found = found.select("url", F.when(F.col("content").rlike(r"\p{L}"), F.col("label")).alias("label"))
    return found.join(spellings, "label", "left").select("url", F.coalesce("category", F.lit(usual["category"])).alias("category"))


def learned_topic_classification_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """A category for every stored article, learned from the write log."""
    return predict_categories(read_table(spark, base_dir, "article_writes"), read_table(spark, base_dir, "articles"))
