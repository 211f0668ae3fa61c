"""Frontier operations compared with plain Python over the same tables."""

from sievecraft.operators import frontier as FR
from sievecraft.operators.ranking import rank_within
from sievecraft.plans import frontier_jobs
from sievecraft.sources.tables import materialize


def _t(spark, base_dir, name):
    return [r.asDict() for r in spark.read.parquet(f"{base_dir}/{name}.parquet").collect()]


def test_drop_visited_and_seed_frontier(spark, base_dir):
    pending, visited = _t(spark, base_dir, "pending_urls"), {r["url"] for r in _t(spark, base_dir, "visited_urls")}
    got = sorted(r.queue_id for r in frontier_jobs.drop_visited_job(spark, base_dir).collect())
    assert got == sorted(p["queue_id"] for p in pending if p["url"] not in visited)
    starts = _t(spark, base_dir, "start_urls")
    first: dict[str, int] = {}
    for s in starts:
        first[s["url"]] = min(first.get(s["url"], s["position"]), s["position"])
    want = sorted((u, p) for u, p in first.items() if u not in visited)
    assert sorted((r.url, r.position) for r in frontier_jobs.seed_frontier_job(spark, base_dir).collect()) == want


def test_merge_frontier_order(spark, base_dir):
    pending = sorted(_t(spark, base_dir, "pending_urls"), key=lambda p: p["queue_id"])
    visited = {r["url"] for r in _t(spark, base_dir, "visited_urls")}
    starts = sorted(_t(spark, base_dir, "start_urls"), key=lambda s: s["position"])
    order, depth = [], {}
    for p in pending:
        if p["url"] not in depth:
            order.append(p["url"])
            depth[p["url"]] = p["depth"]
    for s in starts:
        if s["url"] not in visited and s["url"] not in depth:
            order.append(s["url"])
            depth[s["url"]] = 0
    got = sorted((r.rank, r.url, r.depth) for r in frontier_jobs.merge_frontier_job(spark, base_dir).collect())
    assert got == [(i + 1, u, depth[u]) for i, u in enumerate(order)]


def test_next_wave_takes_oldest(spark, sf001):
    pending = spark.read.parquet(f"{sf001}/pending_urls.parquet")
    visited = spark.read.parquet(f"{sf001}/visited_urls.parquet")
    taken, rest = FR.next_wave(pending, visited, 5)
    cand = sorted(r.queue_id for r in FR.drop_visited(pending, visited).collect())
    assert sorted(r.queue_id for r in taken.collect()) == cand[:5]
    assert rest.count() == pending.count() - 5


def test_rank_within_spreads_a_hot_group(spark):
    # One group holds most rows; ranks must still be exact and dense.
    rows = [("hot" if i % 4 else f"g{i % 7}", i) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, o long")
    got = {(r.g, r.o): r.rank0 for r in rank_within(df, ["g"], ["o"]).collect()}
    want, seen = {}, {}
    for g, o in sorted(rows, key=lambda x: (x[0], x[1])):
        want[(g, o)] = seen.get(g, 0)
        seen[g] = seen.get(g, 0) + 1
    assert got == want


def test_fetch_snapshot_latest_fetch(spark, base_dir):
    fetches = _t(spark, base_dir, "page_fetches")
    latest = {}
    for f in fetches:
        k = f["url"].split("#")[0]
        if k not in latest or (f["fetched_at"], f["fetch_id"]) > (latest[k]["fetched_at"], latest[k]["fetch_id"]):
            latest[k] = f
    for r in frontier_jobs.fetch_snapshot_job(spark, base_dir).collect():
        m = latest.get(r.url.split("#")[0])
        ok = bool(m) and m["status"] is not None and 200 <= m["status"] <= 299 and m["fetch_error"] is None
        assert (r.fetch_id, r.ok, r.html) == ((m["fetch_id"] if m else None), ok, m["html"] if ok else None)


def test_requeued_urls_stand_behind_pending_ones_and_are_found_once(spark, base_dir):
    pending, visited, fetches = (spark.read.parquet(f"{base_dir}/{t}.parquet") for t in ("pending_urls", "visited_urls", "page_fetches"))
    lost = materialize(FR.lost_urls(visited, fetches), "lost")
    frontier, left = FR.requeue(pending, visited, lost)
    rows, before = {r.url: r for r in frontier.collect()}, {r.url: r for r in pending.collect()}
    urls = {r.url for r in lost.collect()}
    assert urls and frontier.count() == len(rows) and rows.keys() == before.keys() | urls
    assert all((rows[u].queue_id, rows[u].depth) == (r.queue_id, r.depth) for u, r in before.items())
    assert all(rows[u].queue_id > max(r.queue_id for r in before.values()) for u in urls - before.keys())
    assert FR.lost_urls(left, fetches).count() == 0
