"""Frontier operations: seeding, merging, visited bookkeeping and wave selection.

URLs compare as exact strings everywhere (no trimming, case folding or fragment removal);
joins against the visited set are anti-joins on the url string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sievecraft.functions.urls import strip_fragment, url_host
from sievecraft.operators.pages import fetch_succeeded
from sievecraft.operators.ranking import rank_within


def drop_visited(frontier: DataFrame, visited: DataFrame) -> DataFrame:
    """Frontier rows whose url has not been attempted."""
    return frontier.join(visited.select("url").distinct(), "url", "left_anti")


def seed_frontier(start_urls: DataFrame, visited: DataFrame) -> DataFrame:
    """url, position, depth=0: each start URL once at its first position, unvisited only."""
    seeds = start_urls.groupBy("url").agg(F.min("position").alias("position"))
    return drop_visited(seeds, visited).select("url", "position", F.lit(0).alias("depth"))


def merge_frontier(pending: DataFrame, seeds: DataFrame) -> DataFrame:
    """url, depth, rank: pending rows keep depth and place; new seeds follow in position order.

    The FIFO order is the pair (0, queue_id) for pending rows and (1, position) for seeds; the
    first entry of a url wins.  ``rank`` is its dense 1-based position in that order.
    """
    entries = pending.select("url", "depth", F.struct(F.lit(0).alias("src"), F.col("queue_id").alias("pos")).alias("o")).unionByName(
        seeds.select("url", "depth", F.struct(F.lit(1).alias("src"), F.col("position").alias("pos")).alias("o"))
    )
    first = entries.groupBy("url").agg(F.min(F.struct("o", "depth")).alias("m"))
    ordered = first.select("url", F.col("m.depth").alias("depth"), F.col("m.o").alias("o"))
    ranked = rank_within(ordered.select("url", "depth", F.col("o.src").alias("_src"), F.col("o.pos").alias("_pos")), [], ["_src", "_pos"])
    return ranked.select("url", "depth", (F.col("rank0") + 1).alias("rank"))


def mark_visited(visited: DataFrame, attempted: DataFrame) -> DataFrame:
    """The visited set plus every attempted url, each once."""
    return visited.select("url").unionByName(attempted.select("url")).distinct()


def next_wave(frontier: DataFrame, visited: DataFrame, n: int) -> tuple[DataFrame, DataFrame]:
    """The ``n`` oldest unvisited entries by queue_id, and the frontier without them."""
    taken = drop_visited(frontier, visited).orderBy("queue_id").limit(n)
    rest = frontier.join(taken.select("queue_id"), "queue_id", "left_anti")
    return taken, rest


def depth_gate(frontier: DataFrame, max_depth: int = 3) -> DataFrame:
    """Entries shallow enough to expand, with the depth their links would get."""
    return frontier.where(F.col("depth") < max_depth).select(
        "queue_id", "url", (F.col("depth") + 1).alias("child_depth")
    )


def plan_fetch_schedule(frontier: DataFrame, delay_s: float = 1.0) -> DataFrame:
    """queue_id, host, slot, offset_s: per-host FIFO slots, ``delay_s`` apart.

    The slot is a rank within the host; one host may hold a large share of the frontier, so
    the rank is computed in sorted runs spread over many tasks (see ``rank_within``).
    """
    df = frontier.select("queue_id", url_host(F.col("url")).alias("host"))
    ranked = rank_within(df, ["host"], ["queue_id"], out="slot")
    return ranked.select("queue_id", "host", "slot", (F.col("slot") * F.lit(float(delay_s))).alias("offset_s"))


def lost_urls(visited: DataFrame, fetches: DataFrame) -> DataFrame:
    """url, fetch_id, status, fetch_error of visited URLs that no fetch ever got, the latest for a passing reason.

    Statuses from 300 to 499 are answers that another try would not change, but for time-outs (408) and
    too many requests (429).  Fetches belong to a URL if both are equal up to the first '#'.
    """
    passing = F.col("status").isNull() | ~F.col("status").between(300, 499) | F.col("status").isin(408, 429)
    latest = fetches.select(strip_fragment(F.col("url")).alias("fetch_key"), "fetched_at", "fetch_id", "status", "fetch_error", fetch_succeeded().alias("ok")).groupBy(
        "fetch_key").agg(F.max(F.struct("fetched_at", "fetch_id", "status", "fetch_error")).alias("last"), F.max("ok").alias("ok"))
    failed = latest.where("not ok").select("fetch_key", "last.fetch_id", "last.status", "last.fetch_error").where(passing)
    urls = visited.select("url").distinct().withColumn("fetch_key", strip_fragment(F.col("url")))
    return urls.join(failed, "fetch_key").drop("fetch_key")


def requeue(pending: DataFrame, visited: DataFrame, lost: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The frontier and the visited set after ``lost`` URLs go back to be fetched.

    They stand behind all pending rows, in order of their url, as start URLs do; those still pending
    keep their place.
    """
    last, = pending.agg(F.coalesce(F.max("queue_id"), F.lit(0))).first()
    back = rank_within(lost.select("url").join(pending.select("url"), "url", "left_anti"), [], ["url"])
    queued = back.select((F.col("rank0") + last + 1).alias("queue_id"), "url", F.lit(0).alias("depth"))
    return pending.select("queue_id", "url", "depth").unionByName(queued), visited.join(lost.select("url"), "url", "left_anti")
