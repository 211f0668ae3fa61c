"""Import existing SQLite crawl databases as DataFrames (a Python data source).

The driver only reads each database's catalog (table names and declared column types).
Rows are read on the executors: every (file, table) is split into rowid ranges, one input
partition each, so a large table is read by many tasks.  Column types follow SQLite type
affinity: a declared type containing INT is long, CHAR/CLOB/TEXT string, BLOB binary,
REAL/FLOA/DOUB double; anything else (NUMERIC, TIMESTAMP, no type) is read as text.
"""

from __future__ import annotations

import os
import sqlite3
import sys
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

# The reader runs on executors and ships there by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROWS_PER_PARTITION = 200_000


def affinity(declared: str | None) -> T.DataType:
    """Spark type for a declared SQLite column type, by SQLite's affinity rules."""
    d = (declared or "").upper()
    if "INT" in d:
        return T.LongType()
    if any(x in d for x in ("CHAR", "CLOB", "TEXT")):
        return T.StringType()
    if "BLOB" in d:
        return T.BinaryType()
    if any(x in d for x in ("REAL", "FLOA", "DOUB")):
        return T.DoubleType()
    return T.StringType()


def stored_type(paths: list[str], table: str, column: str, declared: T.DataType) -> T.DataType:
    """``declared``, or text where a numeric column holds a value that is no such number."""
    numbers = {T.LongType: "'integer'", T.DoubleType: "'integer', 'real'"}.get(type(declared))
    for path in paths if numbers else ():
        con = sqlite3.connect(f"file:{path}?mode=ro", uri=True)
        try:
            other = f"SELECT 1 FROM {_quote(table)} WHERE typeof({_quote(column)}) NOT IN ('null', {numbers}) LIMIT 1"
            if con.execute(other).fetchone():
                return T.StringType()
        finally:
            con.close()
    return declared


def _quote(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def user_tables(path: str) -> dict[str, list[tuple[str, str]]]:
    """table -> [(column, declared type)] for every user table of one database."""
    if not os.path.isfile(path):
        raise FileNotFoundError(path)
    con = sqlite3.connect(f"file:{path}?mode=ro", uri=True)
    try:
        names = [r[0] for r in con.execute(
            "SELECT name FROM sqlite_master WHERE type='table' AND name NOT LIKE 'sqlite_%' ORDER BY name")]
        return {n: [(r[1], r[2]) for r in con.execute(f"PRAGMA table_info({_quote(n)})")] for n in names}
    finally:
        con.close()


class _Range(InputPartition):
    def __init__(self, path: str, lo: int, hi: int):
        self.path, self.lo, self.hi = path, lo, hi


class _Reader(DataSourceReader):
    def __init__(self, paths: list[str], table: str, schema: T.StructType):
        self.paths, self.table, self.schema = paths, table, schema

    def partitions(self):
        parts = []
        for p in self.paths:
            con = sqlite3.connect(f"file:{p}?mode=ro", uri=True)
            try:
                # Ranges of equally many rows, however far apart their ids are.
                ranges = con.execute(
                    "SELECT min(id), max(id) FROM (SELECT rowid AS id, (row_number() OVER (ORDER BY rowid) - 1) / ? AS part "
                    f"FROM {_quote(self.table)}) GROUP BY part ORDER BY part", (ROWS_PER_PARTITION,),
                ).fetchall()
            finally:
                con.close()
            parts += [_Range(p, lo, hi) for lo, hi in ranges]
        return parts or [_Range(self.paths[0], 1, 0)]

    def read(self, partition: _Range) -> Iterator[tuple]:
        cols = ", ".join(_quote(f.name) for f in self.schema.fields)
        con = sqlite3.connect(f"file:{partition.path}?mode=ro", uri=True)
        try:
            cur = con.execute(
                f"SELECT {cols} FROM {_quote(self.table)} WHERE rowid BETWEEN ? AND ? ORDER BY rowid",
                (partition.lo, partition.hi),
            )
            kinds = [f.dataType for f in self.schema.fields]
            for row in cur:
                yield tuple(_coerce(v, k) for v, k in zip(row, kinds))
        finally:
            con.close()


def _coerce(v, kind: T.DataType):
    if v is None:
        return None
    if isinstance(kind, T.LongType):
        return int(v)
    if isinstance(kind, T.DoubleType):
        return float(v)
    if isinstance(kind, T.BinaryType):
        return bytes(v) if isinstance(v, (bytes, bytearray, memoryview)) else str(v).encode()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).decode("utf-8", errors="replace")
    return str(v)


class SqliteSource(DataSource):
    """``spark.read.format("sqlite").option("paths", "a.db,b.db").option("table", t)``."""

    @classmethod
    def name(cls) -> str:
        return "sqlite"

    def schema(self) -> T.StructType:
        paths, table = self.options["paths"].split(","), self.options["table"]
        cols = user_tables(paths[0])[table]
        return T.StructType([T.StructField(c, stored_type(paths, table, c, affinity(t))) for c, t in cols])

    def reader(self, schema: T.StructType) -> DataSourceReader:
        return _Reader(self.options["paths"].split(","), self.options["table"], schema)


def import_sqlite(spark: SparkSession, paths: list[str]) -> dict[str, DataFrame]:
    """Every user table of the databases at ``paths`` as one DataFrame per table name.

    All files must exist (a missing one is an error); tables of the same name in several
    files are read together.
    """
    for p in paths:
        if not os.path.isfile(p):
            raise FileNotFoundError(p)
    spark.dataSource.register(SqliteSource)
    names: dict[str, list[str]] = {}
    for p in paths:
        for t in user_tables(p):
            names.setdefault(t, []).append(p)
    return {
        t: spark.read.format("sqlite").option("paths", ",".join(ps)).option("table", t).load()
        for t, ps in sorted(names.items())
    }
