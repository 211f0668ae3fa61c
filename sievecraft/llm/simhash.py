"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A document's fingerprint has one bit per majority vote of its shingles' hashes.  Fingerprints
that differ in few bits are found through masks built so that *every* pair within the radius
agrees on all bits of some mask: each bit position gets a non-zero vector over GF(2) with
radius + 1 coordinates, and mask v keeps the positions whose vector has an odd overlap with
v.  The vectors of at most ``radius`` differing positions span too little to meet every v, so
some mask leaves all of them out.

Only fingerprints that share a masked value with another one go on.  They are not compared
pair by pair: each is listed under the values half the radius away from it, and two
fingerprints meet under one of these values exactly when they are within the radius.  A value
has few fingerprints around it however large the group of near copies is.
"""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from sievecraft.llm.components import connected_components
from sievecraft.llm.rows import keyed
from sievecraft.sources.tables import materialize, read_table

BITS = 64
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
BLOCK = 1 << 16


def simhash(text: str | None, shingle: int = 3) -> int:
    """The 64-bit fingerprint of a text, unsigned.

    Words are runs of non-white-space with A-Z in lower case; a text with fewer words than a
    shingle has one shingle of all of them, and a text without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate((len(w) + 1 for w in words), initial=0))
    spans = list(zip(ends, ends[min(shingle, len(words)):]))
    votes = np.zeros(BITS, np.int64)
    for i in range(0, len(spans), BLOCK):
        part = spans[i : i + BLOCK]
        hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a : b - 1], 42) for a, b in part), ">u8", len(part))
        votes += np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS).sum(0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * votes > len(spans)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """id and the fingerprint ``fp`` of every row of ``docs`` (id, text), as a signed 64-bit integer."""

    @pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle) for t in texts], np.uint64).view(np.int64))

    return docs.select("id", fingerprint("text").alias("fp"))


def covering_masks(radius: int) -> list[int]:
    """Masks such that any two values within ``radius`` bits agree on all bits of at least one."""
    vectors = 2 ** (radius + 1) - 1
    return [
        sum(1 << i for i in range(BITS) if ((i % vectors + 1) & v).bit_count() % 2)
        for v in range(1, vectors + 1)
    ]


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def near_links(fps: DataFrame, radius: int = 2) -> DataFrame:
    """Links (a, b) that join all fingerprints of ``fps`` (distinct, column fp) within ``radius`` bits.

    Every link is between fingerprints within the radius, and fingerprints within the radius are
    joined by at most two links.  The radius must be even: half of it is the reach of one value.
    """
    if radius < 0 or radius % 2:
        raise ValueError("the radius must be an even number of bits")
    spark = fps.sparkSession
    masks = covering_masks(radius)
    # For each table, the ways to change up to half the radius of the bits its mask leaves out.
    flips = [
        (t, _signed(m), [_signed(sum(1 << i for i in c)) for n in range(radius // 2 + 1)
                         for c in combinations([i for i in range(BITS) if not m >> i & 1], n)])
        for t, m in enumerate(masks)
    ]
    tables = F.broadcast(spark.createDataFrame(flips, "t int, mask long, flips array<long>"))
    listed = fps.select("fp", F.explode(F.array(*[
        F.struct(F.lit(t).alias("t"), F.col("fp").bitwiseAND(F.lit(m)).alias("key")) for t, m, _ in flips
    ])).alias("x")).select("fp", "x.*")
    shared = listed.groupBy("t", "key").agg(F.min("fp").alias("lo"), F.max("fp").alias("hi")).where("lo <> hi")
    meeting = listed.join(shared.select("t", "key"), ["t", "key"]).select("fp", "t")
    around = meeting.join(tables, "t").select("fp", F.explode("flips").alias("flip")).select(
        "fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("centre")
    ).distinct()
    return around.select("fp", F.min("fp").over(Window.partitionBy("centre")).alias("b")).where("fp <> b").select(
        F.col("fp").alias("a"), "b"
    ).distinct()


def near_components(docs: DataFrame, shingle: int, radius: int) -> DataFrame:
    """id, fp and ``first``, the smallest id of its near-duplicate component, for every row of ``docs`` (id, text)."""
    prints = materialize(fingerprints(docs, shingle), "simhash")
    distinct = materialize(prints.groupBy("fp").agg(F.min("id").alias("first_id")), "simhash-distinct")
    roots = connected_components(near_links(distinct.select("fp"), radius))
    rooted = distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root")
    )
    least = rooted.groupBy("root").agg(F.min("first_id").alias("first"))
    # Written, so that the last join shuffles both sides and a fingerprint with very many copies
    # can be split over tasks at run time.
    components = materialize(rooted.join(least, "root").select("fp", "first"), "simhash-components")
    return prints.join(components, "fp").select("id", "fp", "first")

def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """Each row's fingerprint and the smallest doc_id its document is linked to, directly or not.

    Returns doc_id, fingerprint (16 hex digits), component_id.  Null and empty texts have
    fingerprint 0 and link like any other.  Rows without doc_id link documents too, but give no
    component its id; a component of only such rows has a null one.  Repeated rows are returned
    as often as they come.  Other columns are ignored.
    """
    found = near_components(docs.select(F.col("doc_id").alias("id"), "text"), shingle, radius)
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), F.col("first").alias("component_id"))


def drop_near_copies(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """``docs`` with one document of each near-duplicate component, the one with the smallest doc_id.

    Rows without doc_id come after all others, and one of them stays where a component has no other.
    Columns are unchanged.
    """
    rows = keyed(docs, "simhash-rows")
    place = F.struct(F.col("row.doc_id").isNull().alias("last"), F.col("row.doc_id").alias("doc_id"), "key")
    kept = near_components(rows.select(place.alias("id"), "row.text"), shingle, radius).where("id.key = first.key").select("id.key")
    return rows.join(kept, "key").select("row.*")


def near_duplicates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document, linked at two or fewer bits."""
    return near_duplicates(read_table(spark, base_dir, "documents"))
