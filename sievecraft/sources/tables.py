"""Declared schemas of the corpus tables and helpers to read them.

Every table is read with an explicit schema, so a file with a drifted type fails loudly
instead of being coerced, and string-typed ids never turn into numbers.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PAGE_FETCHES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("html", T.StringType()),
    T.StructField("fetch_error", T.StringType()),
])

START_URLS = T.StructType([
    T.StructField("position", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("added_at", T.TimestampType()),
])

PENDING_URLS = T.StructType([
    T.StructField("queue_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("depth", T.IntegerType()),
])

VISITED_URLS = T.StructType([T.StructField("url", T.StringType())])

ARTICLES = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("scraped_date", T.TimestampType()),
    T.StructField("hash", T.StringType()),
])

ARTICLE_WRITES = T.StructType([
    T.StructField("write_seq", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("hash", T.StringType()),
    T.StructField("written_at", T.TimestampType()),
])

TAGGED_RECORDS = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("TAGS", T.StringType()),
    T.StructField("Type", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

ASSET_CATALOG = T.StructType([
    T.StructField("asset_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("Category", T.BinaryType()),
    T.StructField("labels", T.ArrayType(T.StringType())),
])

TOPIC_KEYWORDS = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("keyword", T.StringType()),
])

ALLOWED_DOMAINS = T.StructType([T.StructField("domain", T.StringType())])

LANGUAGE_WORDS = T.StructType([
    T.StructField("lang", T.StringType()),
    T.StructField("token", T.StringType()),
    T.StructField("weight", T.LongType()),
])

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("n_chars", T.LongType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "page_fetches": PAGE_FETCHES,
    "start_urls": START_URLS,
    "pending_urls": PENDING_URLS,
    "visited_urls": VISITED_URLS,
    "articles": ARTICLES,
    "article_writes": ARTICLE_WRITES,
    "tagged_records": TAGGED_RECORDS,
    "asset_catalog": ASSET_CATALOG,
    "topic_keywords": TOPIC_KEYWORDS,
    "allowed_domains": ALLOWED_DOMAINS,
    "language_words": LANGUAGE_WORDS,
    "documents": DOCUMENTS,
}

# Tables whose category column the splitter routes by.
CATEGORISED_TABLES = ("tagged_records", "asset_catalog")


# A scan with this many splits is parallel enough; shuffling its rows would cost more than it gains.
SPREAD_SPLITS = 64
# A Python worker holds a batch several times over: as it came, decoded and as it leaves.
PAGE_BATCH = "4MB"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one corpus table under ``base_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition a scan that yields fewer partitions than there are cores.

    A single large row group is read by one task; the regex work that follows would then
    run on one core.  Inputs of ``SPREAD_SPLITS`` splits or more are never shuffled for it,
    however many cores there are.
    """
    spark = df.sparkSession
    cores = min(spark.sparkContext.defaultParallelism, SPREAD_SPLITS)
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, *keys) if keys else df.repartition(cores)


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Only a local-mode session without that setting gets a folder of its own, which is then
    named as the session's checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for durable job state")
        import tempfile

        root = tempfile.mkdtemp(prefix="sievecraft-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for the durable output of one run of ``job``, under checkpoint_root."""
    return f"{checkpoint_root(spark).rstrip('/')}/sievecraft/{job}-{uuid.uuid4().hex[:12]}"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Queries run inside hand their Python workers few pages at a time.

    So the workers' memory grows neither with the table nor with the length of its pages.
    """
    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(limit)
    spark.conf.set(limit, PAGE_BATCH)
    try:
        yield
    finally:
        spark.conf.set(limit, before)


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once under a fresh scratch folder and read it back.

    Used where a plan has several consumers of one expensive input (the HTML pass feeds both
    sides of the quality gate's self-join); it also cuts the lineage.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, job)
    df.write.parquet(path)
    return spark.read.parquet(path)


def materialize_bucketed(df: DataFrame, job: str, key: str) -> DataFrame:
    """``materialize`` as a table bucketed and sorted by ``key``, which later joins on it don't move.

    There is a bucket for each shuffle partition, so the other side of a join is dealt to fit.
    """
    spark = df.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"{job.replace('-', '_')}_{uuid.uuid4().hex[:12]}"
    df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key).option("path", scratch_dir(spark, job)).saveAsTable(name)
    return spark.table(name)
