"""Document fingerprints: bottom-k sketches of word shingles, in built-in functions only.

A sketch is the sorted array of the k smallest distinct 64-bit hashes of a text's shingles.
Sketches of parts merge into the sketch of the whole, and two sketches tell how alike two
texts are (resemblance), how much of one is in the other (containment) and how many distinct
shingles a text has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sievecraft.llm.rows import words_of
from sievecraft.sources.tables import read_table

SHINGLE = 5
K = 128


def sketch(text: Column, k: int = K, shingle: int = SHINGLE) -> Column:
    """The k smallest distinct hashes of the text's shingles of ``shingle`` words, A-Z in lower case.

    A text with fewer words has one shingle of all of them; one without words has an empty sketch.
    """
    def hashes(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - shingle + 1, F.lit(1)))
        return F.when(F.size(words) == 0, F.array().cast("array<bigint>")).otherwise(
            F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, shingle)))
        )

    # The one-element array binds the words once for all shingles.
    return F.slice(F.sort_array(F.array_distinct(F.transform(F.array(words_of(text)), hashes)[0])), 1, k)


def merged(a: Column, b: Column, k: int = K) -> Column:
    """The sketch of two texts' shingles taken together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of distinct shingles that two texts have in common; 1 for two empty ones."""
    both = merged(a, b, k)
    return F.when(F.size(a) + F.size(b) == 0, F.lit(1.0)).otherwise(
        F.size(F.array_intersect(F.array_intersect(a, b), both)) / F.size(both)
    )


def distinct_shingles(a: Column, k: int = K) -> Column:
    """Estimated number of distinct shingles; exact below k."""
    largest = (F.element_at(a, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / largest)


def containment(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of the first text's distinct shingles that the second has too; 1 for an empty one."""
    common = resemblance(a, b, k) * distinct_shingles(merged(a, b, k), k)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a, k)))


def written(a: Column) -> Column:
    """A sketch as base64 text of its hashes, eight bytes each."""
    return F.base64(F.unhex(F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), "")))


def with_next(docs: DataFrame, columns: list[str], slices: int | None = None, quantiles: int = 200) -> DataFrame:
    """Add ``next``: a struct of ``columns`` of the row with the next higher doc_id; the last gets the first.

    Rows are dealt into slices of doc_id ranges of about equal size: quantiles of the ids, each cut
    into equal widths.  The first row of each slice also goes to the slice before it, where it
    follows the last row.  So the rows move once and no task sorts more than a slice.  Null ids
    come first; rows of one doc_id are ordered by their columns.
    """
    slices = slices or 16 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts, = docs.agg(F.percentile_approx("doc_id", [i / quantiles for i in range(quantiles + 1)], 10_000)).first()
    cuts = sorted(set(cuts or [0]))
    width = max(1, round(slices / len(cuts)))
    marks = F.array(*[F.lit(c).cast("long") for c in cuts])

    def slice_of(i: Column) -> Column:
        low = F.element_at(marks, F.greatest(i, F.lit(1))).cast("double")
        high = F.element_at(marks, F.least(i + 1, F.lit(len(cuts)))).cast("double")
        inside = F.coalesce(F.try_divide(F.col("doc_id").cast("double") - low, high - low) * width, F.lit(0.0))
        return i * width + F.greatest(F.lit(0.0), F.least(F.lit(width - 1.0), F.floor(inside))).cast("long")

    place = F.transform(F.array(F.size(F.filter(marks, lambda c: c <= F.col("doc_id")))), slice_of)[0]
    sliced = docs.withColumn("slice", F.coalesce(F.when(F.col("doc_id").isNotNull(), place), F.lit(-1)).cast("long"))
    # One row for each slice.
    firsts = sliced.groupBy("slice").agg(F.min("doc_id").alias("first_id"))
    order = Window.orderBy("slice")
    firsts = firsts.withColumn("before", F.coalesce(F.lag("slice").over(order), F.max("slice").over(Window.partitionBy())))
    guests = F.broadcast(firsts.select(F.col("slice").alias("own"), "first_id", "before"))
    dealt = sliced.join(guests, (F.col("slice") == F.col("own")) & F.col("doc_id").eqNullSafe(F.col("first_id")), "left").withColumn(
        "to", F.explode(F.when(F.col("own").isNull(), F.array(F.struct(F.col("slice").alias("slice"), F.lit(0).alias("guest")))).otherwise(
            F.array(F.struct(F.col("slice").alias("slice"), F.lit(0).alias("guest")), F.struct(F.col("before").alias("slice"), F.lit(1).alias("guest")))
        ))
    ).select(*docs.columns, F.col("to.slice").alias("slice"), F.col("to.guest").alias("guest"))
    follow = Window.partitionBy("slice").orderBy("guest", "doc_id", *columns)
    return dealt.withColumn("next", F.lead(F.struct(*columns)).over(follow)).where("guest = 0").drop("slice", "guest")


def fingerprint_edits(docs: DataFrame, k: int = K) -> DataFrame:
    """Fingerprints of each text and of an edited version whose second half comes from the next document.

    The edited text replaces the last half of the code points (rounded down) by as many from the
    start of the next document's text, or all it has.  Returns doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited and near_next (resemblance of the fingerprint to the
    edited text's and to the next document's), and n_shingles (distinct ones, estimated).  A null
    text counts as empty.  Repeated rows follow each other.  Other columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    paired = with_next(texts.withColumn("sketch", sketch(F.col("text"), k)), ["text", "sketch"])
    n, half = F.char_length("text"), F.floor(F.char_length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next.text", F.lit(1), half))
    both = paired.select("doc_id", n.cast("long").alias("n_chars"), "sketch", F.col("next.sketch").alias("next_sketch"), edited.alias("edited"))
    both = both.withColumn("edited_sketch", sketch(F.col("edited"), k))
    return both.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        written(F.col("sketch")).alias("fingerprint"), written(F.col("edited_sketch")).alias("edited_fingerprint"),
        resemblance(F.col("sketch"), F.col("edited_sketch"), k).alias("near_edited"),
        resemblance(F.col("sketch"), F.col("next_sketch"), k).alias("near_next"),
        distinct_shingles(F.col("sketch"), k).alias("n_shingles"),
    )


def document_fingerprints_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited text."""
    return fingerprint_edits(read_table(spark, base_dir, "documents"))
