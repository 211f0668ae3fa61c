"""Version commits that stop half-way or meet another writer."""

import sqlite3

import pytest
from pyspark.sql import types as T

from sievecraft.sources import versioned as V
from sievecraft.sources.sqlite import import_sqlite

SCHEMA = T.StructType([T.StructField("x", T.LongType())])


def test_a_crash_before_the_marker_leaves_the_last_version(spark, tmp_out, monkeypatch):
    table = V.VersionedTable(spark, f"{tmp_out}/t", SCHEMA)
    table.write(spark.createDataFrame([(1,)], SCHEMA))
    with monkeypatch.context() as m:
        m.setattr(V, "commit", lambda *a, **k: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            table.write(spark.createDataFrame([(2,)], SCHEMA))
    assert [r.x for r in table.read().collect()] == [1]
    assert table.write(spark.createDataFrame([(3,)], SCHEMA)) == 2
    assert [r.x for r in table.read().collect()] == [3]


def test_only_a_present_marker_counts_as_committed(spark, tmp_out):
    root = f"{tmp_out}/c"
    assert V.commit(spark, root, 1, V.new_attempt(root, 1)) and not V.commit(spark, root, 1, V.new_attempt(root, 1))
    open(f"{tmp_out}/file", "w").close()
    with pytest.raises(Exception):
        V.commit(spark, f"{tmp_out}/file", 1, f"{tmp_out}/file/v000001-a")


def test_sqlite_values_survive_and_far_ids_stay_few_partitions(spark, tmp_out):
    path = f"{tmp_out}/a.db"
    con = sqlite3.connect(path)
    con.execute("CREATE TABLE t (id INTEGER PRIMARY KEY, n INTEGER, m INTEGER)")
    con.executemany("INSERT INTO t VALUES (?, ?, ?)", [(1, "n/a", 1), (2**40, 2.5, 2), (2**62, 7, None)])
    con.commit()
    con.close()
    rows = import_sqlite(spark, [path])["t"]
    assert rows.rdd.getNumPartitions() == 1
    assert [tuple(r) for r in rows.orderBy("id").collect()] == [(1, "n/a", 1), (2**40, "2.5", 2), (2**62, "7", None)]
