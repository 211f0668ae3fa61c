"""Fetch frontier URLs over HTTP on the executors, politely, into a fetch log.

Rows are planned per host (``plan_fetch_schedule``: FIFO slots one delay apart), routed so
that each host's URLs go to one task in slot order, and fetched there with a named
User-Agent, a timeout and the per-host delay.  Different hosts run in parallel, within a task
too, so that no host waits for another one's delay.  The delay spares hosts: it follows requests
that were sent, not those whose host name has no address.  HTTP errors and exceptions are
recorded, never retried.  The transport is injectable, so the
job runs without a network in tests.  Fetching is a side effect: write the result before
anything else reads it, so a re-run task cannot change what downstream jobs see.
"""

from __future__ import annotations

import datetime as _dt
import sys
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The per-partition fetch loop ships to Python workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HOSTS_AT_ONCE = 32  # in one task

# transport(url, agent, timeout_s) -> (status, content_type, body); raises on network errors.  An
# error with a true attribute ``unsent`` says that no request was sent.
Transport = Callable[[str, str, float], tuple[int, str | None, str | None]]

FETCHED = T.StructType([
    T.StructField("queue_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("html", T.StringType()),
    T.StructField("fetch_error", T.StringType()),
])


def urllib_transport(url: str, agent: str, timeout_s: float) -> tuple[int, str | None, str | None]:
    import socket
    import urllib.error
    import urllib.request

    req = urllib.request.Request(url, headers={"User-Agent": agent})
    try:
        with urllib.request.urlopen(req, timeout=timeout_s) as resp:
            ctype = resp.headers.get("Content-Type")
            raw = resp.read()
            charset = resp.headers.get_content_charset() or "utf-8"
            return resp.status, ctype, raw.decode(charset, errors="replace")
    except urllib.error.HTTPError as e:
        body = e.read().decode("utf-8", errors="replace") if e.fp else None
        return e.code, e.headers.get("Content-Type") if e.headers else None, body
    except urllib.error.URLError as e:
        # After a redirect, the name without an address is another host's.
        e.unsent = isinstance(e.reason, socket.gaierror) and not hasattr(req, "redirect_dict")
        raise


def _fetch_partition(agent: str, timeout_s: float, delay_s: float, transport: Transport):
    """Fetch batches of (queue_id, url, host) in which each host's rows stand together."""
    def fetch_host(rows: pd.DataFrame, free_at: float) -> tuple[pd.DataFrame, float]:
        """The log of one host's rows, fetched in order, and when the host may be asked again."""
        out = []
        for qid, url in zip(rows["queue_id"], rows["url"]):
            time.sleep(max(0.0, free_at - time.monotonic()))
            asked_at, at = time.monotonic(), _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
            status = ctype = body = err = None
            sent = True
            try:
                status, ctype, body = transport(url, agent, timeout_s)
                if not 200 <= status <= 299:
                    err = f"HTTP {status}"
            except Exception as e:
                err, sent = f"{type(e).__name__}: {e}", not getattr(e, "unsent", False)
            if sent:
                free_at = asked_at + delay_s
            out.append((qid, url, at, status, ctype, body, err))
        return pd.DataFrame(out, columns=[f.name for f in FETCHED.fields]), free_at

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last_host, free_at = None, 0.0  # a host's rows may go on in the next batch
        with ThreadPoolExecutor(HOSTS_AT_ONCE) as pool:
            for pdf in batches:
                hosts = [(host, rows) for host, rows in pdf.groupby("host", sort=False, dropna=False)]
                logs = pool.map(fetch_host, [rows for _, rows in hosts], [free_at if host == last_host else 0.0 for host, _ in hosts])
                for (last_host, _), (log, free_at) in zip(hosts, logs):
                    yield log
    return run


def fetch_distributed(frontier: DataFrame, *, agent: str, timeout_s: float = 10.0, delay_s: float = 1.0,
                      transport: Transport | None = None, tasks: int | None = None) -> DataFrame:
    """A fetch log for ``frontier`` (queue_id, url); one attempt per URL, no retry."""
    from sievecraft.operators.frontier import plan_fetch_schedule

    plan = plan_fetch_schedule(frontier.select("queue_id", "url"), delay_s).join(frontier.select("queue_id", "url"), "queue_id")
    n = tasks or frontier.sparkSession.sparkContext.defaultParallelism
    routed = plan.repartition(n, "host").sortWithinPartitions("host", "slot")
    fn = _fetch_partition(agent, timeout_s, delay_s, transport or urllib_transport)
    return routed.select("queue_id", "url", "host").mapInPandas(fn, FETCHED)


def fetch_distributed_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fetch every pending URL with the default HTTP transport and return the written log."""
    from sievecraft.sources.tables import read_table, scratch_dir

    pending = read_table(spark, base_dir, "pending_urls")
    out = scratch_dir(spark, "fetch_distributed")
    log = fetch_distributed(pending, agent="sievecraft/0.1 (+corpus builder)")
    log.write.parquet(f"{out}/fetch_log")
    return spark.read.schema(FETCHED).parquet(f"{out}/fetch_log")
