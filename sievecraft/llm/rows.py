"""Small helpers that several training-data operators share."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Hashable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sievecraft.sources.tables import materialize

# Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
SPACES = r"[\x20\x09-\x0D]+"


def packed(docs: DataFrame) -> DataFrame:
    """``docs`` as one struct column ``row``, so that added columns can clash with no name in it."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))


def keyed(docs: DataFrame, job: str) -> DataFrame:
    """``docs`` written once as (row, key): the packed row and a number of its own, whatever its doc_id."""
    return materialize(packed(docs).withColumn("key", F.monotonically_increasing_id()), job)


def words_of(text: Column) -> Column:
    """The words of a text with A-Z in lower case, as an array; a null text has none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lowered, SPACES), "")


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id written in decimal, modulo ``folds``."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def numbered(rows: DataFrame, keys: list[str], mark: str, parts: int = 1024, ties: tuple[str, ...] = ()) -> DataFrame:
    """Add ``place``: a gapless number from 0 for each row within its ``keys``.

    Rows are numbered inside ``parts`` parts of each group, dealt by the hash column ``mark``, and
    the parts' sizes give their starts; no task sorts a whole group.  Rows of one mark stand side by
    side, in order of ``ties``.  ``rows`` is read twice, so it should be a written table.
    """
    dealt = rows.withColumn("part", F.pmod(mark, F.lit(parts)).cast("int"))
    before = Window.partitionBy(*keys).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy(*keys, "part").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "start", F.coalesce(F.sum("n").over(before), F.lit(0))
    ).drop("n")
    inside = F.row_number().over(Window.partitionBy(*keys, "part").orderBy(mark, *ties))
    return dealt.withColumn("inside", inside).join(starts, [*keys, "part"]).withColumn(
        "place", F.col("start") + F.col("inside") - 1
    ).drop("part", "inside", "start")


_kept: dict = {}


def _give_memory_back() -> None:
    """Return freed memory to the system, which a C library may otherwise hold on to for the worker's life."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def kept_in_worker(key: Hashable, make: Callable):
    """What ``make`` returns, kept by this worker for its next tasks until another key is asked for.

    A worker serves one job after the other, so it never holds the caches of two operators.
    """
    if key not in _kept:
        if _kept:
            _kept.clear()
            _give_memory_back()
        _kept[key] = make()
    return _kept[key]
