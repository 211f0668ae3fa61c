"""HTTP fetching through an in-memory transport, and SQLite import."""

import os
import sqlite3
import time

import pytest

from sievecraft.sources.http_fetch import fetch_distributed, urllib_transport
from sievecraft.sources.sqlite import affinity, import_sqlite


def fake_transport(url, agent, timeout_s):
    # Made-up responses for the test; no network is used.
    assert agent == "test-agent/1.0" and timeout_s == 10.0
    if "missing" in url:
        return 404, "text/html", "<p>gone</p>"
    if "down" in url:
        raise OSError("connection refused")
    return 200, "text/html", f"<title>{url}</title>"


def test_fetch_records_bodies_and_errors_once(spark):
    frontier = spark.createDataFrame(
        [(1, "https://a.example/1"), (2, "https://a.example/missing"), (3, "https://b.example/down"), (4, "https://a.example/2")],
        "queue_id long, url string")
    rows = {r.queue_id: r for r in fetch_distributed(frontier, agent="test-agent/1.0", delay_s=0.01, transport=fake_transport).collect()}
    assert rows.keys() == {1, 2, 3, 4}
    assert rows[1].status == 200 and rows[1].fetch_error is None and "a.example/1" in rows[1].html
    assert rows[2].status == 404 and rows[2].fetch_error == "HTTP 404"
    assert rows[3].status is None and rows[3].fetch_error.startswith("OSError")


def test_only_requests_that_were_sent_delay_the_next_one_to_their_host(spark):
    def transport(url, agent, timeout_s):
        # Made up for the test: hosts named "nowhere" have no address.
        if "nowhere" in url:
            error = OSError("no address")
            error.unsent = True
            raise error
        return 200, "text/html", url

    urls = [f"https://nowhere.example/{i}" for i in range(300)] + [f"https://h{i % 8}.example/{i}" for i in range(24)]
    frontier = spark.createDataFrame(list(enumerate(urls)), "queue_id long, url string")
    began = time.monotonic()
    rows = fetch_distributed(frontier, agent="test-agent/1.0", delay_s=1.0, transport=transport, tasks=1).collect()
    assert time.monotonic() - began < 14  # one host after the other would take 16 s, and the one without address 299 s
    assert sorted(r.url for r in rows) == sorted(urls)
    for host in (f"//h{i}." for i in range(8)):
        times = [r.fetched_at for r in sorted(rows, key=lambda r: r.queue_id) if host in r.url]
        assert len(times) == 3 and all((b - a).total_seconds() > 0.95 for a, b in zip(times, times[1:]))


def test_a_name_without_address_sends_no_request():
    with pytest.raises(OSError) as error:
        urllib_transport("http://nowhere.invalid/", "test-agent/1.0", 1.0)
    assert error.value.unsent


def _db(path, rows):
    con = sqlite3.connect(path)
    con.execute("CREATE TABLE articles (url TEXT PRIMARY KEY, title TEXT, n INTEGER, score REAL, raw BLOB, ts TIMESTAMP)")
    con.executemany("INSERT INTO articles VALUES (?,?,?,?,?,?)", rows)
    con.execute("CREATE TABLE visited_urls (url TEXT PRIMARY KEY)")
    con.executemany("INSERT INTO visited_urls VALUES (?)", [(r[0],) for r in rows])
    con.commit()
    con.close()


def test_sqlite_round_trip(spark, tmp_out):
    a, b = os.path.join(tmp_out, "a.db"), os.path.join(tmp_out, "b.db")
    rows_a = [("u1", "T1", 1, 0.5, b"\x00\x01", "2026-03-02 10:00:00"), ("u2", None, None, None, None, None)]
    rows_b = [("u3", "T3", 3, 1.5, b"x", "2026-03-03 11:00:00")]
    _db(a, rows_a)
    _db(b, rows_b)
    tables = import_sqlite(spark, [a, b])
    assert sorted(tables) == ["articles", "visited_urls"]
    got = sorted(tuple(r) for r in tables["articles"].collect())
    want = sorted((u, t, n, s, (bytearray(raw) if raw is not None else None), ts) for u, t, n, s, raw, ts in rows_a + rows_b)
    assert got == want
    assert [f.dataType.simpleString() for f in tables["articles"].schema.fields] == ["string", "string", "bigint", "double", "binary", "string"]


def test_missing_database_is_an_error(spark, tmp_out):
    with pytest.raises(FileNotFoundError):
        import_sqlite(spark, [os.path.join(tmp_out, "nope.db")])


def test_affinity_rules():
    assert [affinity(t).simpleString() for t in ["INTEGER", "VARCHAR(10)", "BLOB", "DOUBLE", "", "TIMESTAMP"]] == [
        "bigint", "string", "binary", "double", "string", "string"]
