"""Split any set of tables into per-category shards.

For each table the category-like column is chosen by name; each cell is parsed into
labels; each row is copied, columns unchanged, into the shard of each of its labels.  A
shard is a ``shard=<name>`` partition of the table's dataset.  Per-row de-duplication of
shard keys happens inside the row (``array_distinct``), so no shuffle is needed for it.
The write is rebalanced on the shard key, so a label that holds a large share of rows is
written by several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sievecraft.config import UNCATEGORIZED
from sievecraft.functions.labels import category_key, find_category_column, parse_labels
from sievecraft.sources import versioned as V
from sievecraft.sources.tables import CATEGORISED_TABLES, read_table, scratch_dir, table_path

SCANNED_TABLES = (
    "page_fetches", "start_urls", "pending_urls", "visited_urls", "articles", "article_writes",
    "tagged_records", "asset_catalog", "topic_keywords", "allowed_domains", "language_words",
)
# Partition folder names stay well under common file-name limits, even after escaping.
MAX_SHARD_BYTES = 120


def shard_name(key: Column) -> Column:
    """The partition value for a shard key: the key itself, or a short hashed form."""
    short = F.concat(F.substring(key, 1, 32), F.lit("~"), F.substring(F.md5(key.cast("binary")), 1, 16))
    return F.when(F.octet_length(key) <= MAX_SHARD_BYTES, key).otherwise(short)


def labels_of(df: DataFrame, column: str | None) -> Column:
    if column is None:
        return F.array().cast("array<string>")
    return parse_labels(F.col(f"`{column}`"), df.schema[column].dataType)


def with_labels(df: DataFrame, column: str | None, out: str = "_labels") -> DataFrame:
    return df.withColumn(out, labels_of(df, column))


def label_rows(name: str, df: DataFrame, column: str | None) -> DataFrame:
    """table_name, row_id, pos, label: one row per label occurrence, Uncategorized if none."""
    row_id = df.columns[0]
    labelled = with_labels(df, column).select(F.col(f"`{row_id}`").cast("long").alias("row_id"), "_labels")
    return labelled.select(
        F.lit(name).alias("table_name"), "row_id", F.posexplode_outer("_labels").alias("pos", "label")
    ).select(
        "table_name", "row_id", F.coalesce(F.col("pos"), F.lit(0)).cast("int").alias("pos"),
        F.coalesce(F.col("label"), F.lit(UNCATEGORIZED)).alias("label"),
    )


def shard_rows(df: DataFrame, column: str | None) -> DataFrame:
    """Every source row once per distinct shard key of its labels, columns unchanged."""
    labels = labels_of(df, column)
    keys = F.array_distinct(F.transform(labels, category_key))
    keys = F.when(F.size(keys) == 0, F.array(F.lit(UNCATEGORIZED))).otherwise(keys)
    return df.withColumn("category_key", F.explode(keys))


def write_shards(df: DataFrame, path: str) -> None:
    """Write rows with ``category_key`` to a new folder, partitioned by shard."""
    df.withColumn("shard", shard_name(F.col("category_key"))).hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def split_root(out_dir: str, table: str, source: str) -> str:
    return f"{out_dir.rstrip('/')}/{table}/source={source}"


def shard_path(spark: SparkSession, out_dir: str, table: str, source: str = "main") -> str:
    """Folder of the latest committed split of one source's ``table`` under ``out_dir``."""
    root = split_root(out_dir, table, source)
    return V.version_path(spark, root, V.committed_versions(spark, root)[-1])


def read_shards(spark: SparkSession, paths: list[str], schema: T.StructType) -> DataFrame:
    """Shard datasets written by several runs (each path is its own partitioned dataset)."""
    full = T.StructType(list(schema.fields) + [T.StructField("shard", T.StringType())])
    if not paths:
        return spark.createDataFrame([], full)
    out = spark.read.schema(full).parquet(paths[0])
    for p in paths[1:]:
        out = out.unionByName(spark.read.schema(full).parquet(p))
    return out


def all_shards(spark: SparkSession, out_dir: str, table: str, schema: T.StructType) -> DataFrame:
    """The shard rows of ``table`` from every source split into ``out_dir``, each in its latest version."""
    sources = [n.removeprefix("source=") for n in V.names_in(spark, f"{out_dir.rstrip('/')}/{table}") if n.startswith("source=")]
    done = [s for s in sources if V.committed_versions(spark, split_root(out_dir, table, s))]
    return read_shards(spark, [shard_path(spark, out_dir, table, s) for s in done], schema)


def discover_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Every Parquet table (``<name>.parquet``) that lies in ``folder``, by name."""
    names = [n.removesuffix(".parquet") for n in V.names_in(spark, folder) if n.endswith(".parquet")]
    return {n: read_table(spark, folder, n) for n in names}


def catalog_tables(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    """Every table of a database by name; views, temporary ones included, are left out."""
    found = spark.catalog.listTables(f"`{database}`")
    names = [t.name for t in found if not t.isTemporary and t.tableType != "VIEW"]
    return {n: spark.table(f"`{database}`.`{n}`") for n in sorted(names)}


def category_tables(spark: SparkSession, base_dir: str, names=CATEGORISED_TABLES) -> dict[str, DataFrame]:
    return {n: read_table(spark, base_dir, n) for n in names}


def split_tables(
    tables: dict[str, DataFrame], out_dir: str, *, include_noncategory: bool = False, source: str = "main",
) -> dict[str, str | None]:
    """Write each table's shards as a new version of its ``source`` under ``out_dir``.

    Returns the category column used per table.  A rerun commits the next version and replaces
    what the same source gave before; other sources' shards stay (``all_shards`` reads them all).
    """
    used: dict[str, str | None] = {}
    for name, df in tables.items():
        col = find_category_column(df.columns)
        if col is None and not include_noncategory:
            continue
        used[name] = col
        root = split_root(out_dir, name, source)
        attempt = V.new_attempt(root, 1)
        write_shards(shard_rows(df, col), attempt)
        commit_next(df.sparkSession, root, attempt)
    return used


def commit_next(spark: SparkSession, root: str, attempt: str) -> int:
    """Commit ``attempt`` as the next free version under ``root``, however many other runs commit meanwhile."""
    version = (V.committed_versions(spark, root) or [0])[-1] + 1
    while not V.commit(spark, root, version, attempt):
        version += 1
    return version


def merge_into_shards(shards: DataFrame, rows: DataFrame, *, seq_col: str = "write_seq") -> DataFrame:
    """``shards`` after ``rows`` (with category_key) were written to them in ``seq_col`` order.

    Inside a shard, a row gives way to any later one of ``rows`` with its url or non-null hash, even
    if that is replaced itself.  Rows already there never replace each other.
    """
    kept, fresh = shards, rows
    for key in ("url", "hash"):
        last = rows.where(F.col(key).isNotNull()).groupBy("category_key", key).agg(F.max(seq_col).alias(seq_col))
        kept = kept.join(last, ["category_key", key], "left_anti")
        winners = last.select("category_key", seq_col).withColumn("_last", F.lit(True))
        fresh = fresh.join(winners, ["category_key", seq_col], "left").where(F.col(key).isNull() | F.col("_last")).drop("_last")
    return kept.select(*shards.columns).unionByName(fresh.select(*shards.columns))


def shard_counts(spark: SparkSession, out_dir: str, used: dict[str, str | None]) -> DataFrame:
    """table_name, category_column, category_key, n_rows of the tables that ``split_tables`` wrote to ``out_dir``."""
    counts = spark.createDataFrame([], "table_name string, category_column string, category_key string, n_rows long")
    for name, column in used.items():
        # With a schema, as an empty table has no shards to read one from.
        shards = spark.read.schema("category_key string, shard string").parquet(shard_path(spark, out_dir, name))
        counts = counts.unionByName(shards.groupBy("category_key").agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), F.lit(column).cast("string").alias("category_column"), "category_key", "n_rows"
        ))
    return counts


def split_summary(label_rows_df: DataFrame) -> DataFrame:
    """category (raw label), table_name, n_rows; table_name NULL holds the label's total."""
    g = label_rows_df.rollup(F.col("label").alias("category"), "table_name").agg(
        F.count(F.lit(1)).alias("n_rows"), F.grouping_id().alias("_g")
    )
    return g.where(F.col("_g") < 3).drop("_g")


# --- jobs --------------------------------------------------------------------------------

def scan_category_tables_job(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = [(n, find_category_column(spark.read.parquet(table_path(base_dir, n)).columns)) for n in SCANNED_TABLES]
    return spark.createDataFrame(rows, "table_name string, category_column string")


def parse_labels_job(spark: SparkSession, base_dir: str) -> DataFrame:
    parts = []
    for name, df in category_tables(spark, base_dir).items():
        col = find_category_column(df.columns)
        parts.append(with_labels(df, col).select(
            F.lit(name).alias("table_name"), F.col(f"`{df.columns[0]}`").cast("long").alias("row_id"), F.col("_labels").alias("labels")
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def all_label_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    parts = [label_rows(n, df, find_category_column(df.columns)) for n, df in category_tables(spark, base_dir).items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def explode_labels_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return all_label_rows(spark, base_dir)


def category_key_job(spark: SparkSession, base_dir: str) -> DataFrame:
    labels = all_label_rows(spark, base_dir).select("label").distinct()
    return labels.select("label", category_key(F.col("label")).alias("category_key"))


def split_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return split_summary(all_label_rows(spark, base_dir))


def split_discovered_tables_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Split every table that lies in the folder and has a category column; count each shard's rows."""
    out = scratch_dir(spark, "split_discovered_tables")
    tables = discover_tables(spark, base_dir)
    used = split_tables(tables, f"{out}/shards")
    spark.createDataFrame([(n,) for n in tables if n not in used], "table_name string").write.parquet(f"{out}/skipped")
    return shard_counts(spark, f"{out}/shards", used)


def split_database(spark: SparkSession, database: str) -> DataFrame:
    """Split all tables of a database, known by its name only; count each shard's rows.

    Every row of every table is in at least one shard: tables without a category column go whole to
    'Uncategorized'.
    """
    out = scratch_dir(spark, "split_database")
    return shard_counts(spark, out, split_tables(catalog_tables(spark, database), out, include_noncategory=True))


def split_second_source_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Split the stored articles, then another crawl's write log into the same shards."""
    root = scratch_dir(spark, "split_second_source")
    first = read_table(spark, base_dir, "articles").withColumn("source", F.lit("articles"))
    second = read_table(spark, base_dir, "article_writes").withColumnRenamed("written_at", "scraped_date").withColumn(
        "source", F.lit("article_writes")
    )
    path = V.new_attempt(root, 1)
    write_shards(shard_rows(first, "category"), path)
    V.commit(spark, root, 1, path)
    shards = spark.read.parquet(V.version_path(spark, root, 1)).drop("shard")
    path = V.new_attempt(root, 2)
    write_shards(merge_into_shards(shards, shard_rows(second, "category")), path)
    V.commit(spark, root, 2, path)
    return spark.read.parquet(V.version_path(spark, root, 2)).select("category_key", "url", "source", "title", "hash", "scraped_date")


def split_tables_by_category_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every categorised table's shards, the split summary, and list the shard rows."""
    out = scratch_dir(spark, "split_tables_by_category")
    tables = category_tables(spark, base_dir)
    used = split_tables(tables, f"{out}/shards")
    split_summary(all_label_rows(spark, base_dir)).write.parquet(f"{out}/summary")
    parts = []
    for name in used:
        first = tables[name].columns[0]
        schema = T.StructType(tables[name].schema.fields + [
            T.StructField("category_key", T.StringType()), T.StructField("shard", T.StringType())
        ])
        shards = spark.read.schema(schema).parquet(shard_path(spark, f"{out}/shards", name))
        parts.append(shards.select(F.lit(name).alias("table_name"), "category_key", F.col(f"`{first}`").cast("long").alias("row_id")))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result
