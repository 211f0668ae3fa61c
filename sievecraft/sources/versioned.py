"""Versioned Parquet tables with commit markers on any Hadoop-compatible file system.

A table is a folder of numbered versions.  Every attempt to write version ``k`` goes to a
fresh folder of its own (``<prefix><k>-<id>``); the version counts once its marker file
``<prefix><k>.commit``, which names that folder, has been created.  Markers are created
only if absent, so the first finished attempt wins, a retried or replayed attempt never
changes a committed version, and nothing is ever overwritten or deleted.  A job that dies
half-way leaves the last committed version current.  Several tables written together (the
frontier and attempt rows of a crawl round) share one folder and one marker.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SUFFIX = ".commit"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly under ``path``, sorted; none if it does not exist."""
    fs, p = _fs(spark, path)
    return sorted(st.getPath().getName() for st in fs.listStatus(p)) if fs.exists(p) else []


def _marker(root: str, k: int, prefix: str) -> str:
    return f"{root.rstrip('/')}/{prefix}{k:06d}{SUFFIX}"


def new_attempt(root: str, k: int, prefix: str = "v") -> str:
    """A fresh folder for one attempt at writing version ``k``."""
    return f"{root.rstrip('/')}/{prefix}{k:06d}-{uuid.uuid4().hex[:12]}"


def commit(spark: SparkSession, root: str, k: int, attempt: str, prefix: str = "v") -> bool:
    """Make ``attempt`` version ``k``; False when another attempt committed it first.

    The marker is written under a name that no reader looks for and then renamed, never over an
    existing one; so a crash leaves either a complete marker or none.
    """
    fs, marker = _fs(spark, _marker(root, k, prefix))
    if fs.exists(marker):
        return False
    jvm = spark.sparkContext._jvm
    draft = jvm.org.apache.hadoop.fs.Path(f"{attempt.rstrip('/')}.draft")
    out = fs.create(draft, True)
    out.write(bytearray(attempt.rstrip("/").rsplit("/", 1)[-1].encode("utf-8")))
    out.close()
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.NONE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    try:
        context.rename(draft, marker, options)
    except Exception:
        if fs.exists(marker):
            return False
        raise
    return True


def committed_versions(spark: SparkSession, root: str, prefix: str = "v") -> list[int]:
    out = []
    for name in names_in(spark, root):
        if name.startswith(prefix) and name.endswith(SUFFIX) and name[len(prefix):-len(SUFFIX)].isdigit():
            out.append(int(name[len(prefix):-len(SUFFIX)]))
    return sorted(out)


def version_path(spark: SparkSession, root: str, k: int, prefix: str = "v") -> str:
    """The folder holding committed version ``k``."""
    fs, p = _fs(spark, _marker(root, k, prefix))
    stream = fs.open(p)
    try:
        name = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return f"{root.rstrip('/')}/{name.strip()}"


class VersionedTable:
    """One table kept as committed versions under ``root``."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema

    def current(self) -> int | None:
        vs = committed_versions(self.spark, self.root)
        return vs[-1] if vs else None

    def path(self, version: int) -> str:
        return version_path(self.spark, self.root, version)

    def read(self, version: int | None = None) -> DataFrame:
        v = self.current() if version is None else version
        if v is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path(v))

    def write(self, df: DataFrame, version: int | None = None) -> int:
        """Write ``df`` as ``version`` (default: the next one) and commit it.

        Returns the version.  If another writer took the next one meanwhile, this becomes the one
        after; if a given version was committed by an earlier attempt, that one stands.
        """
        v = (self.current() or 0) + 1 if version is None else version
        path = new_attempt(self.root, v)
        df.select(*[f.name for f in self.schema.fields]).write.parquet(path)
        while not commit(self.spark, self.root, v, path) and version is None:
            v += 1
        return v
