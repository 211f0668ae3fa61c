"""Audit how filters overlap: what each one removes at any place in any order.

A document's failures are a mask with one bit for each filter, so the whole table comes down to a
count for each part and mask.  From these cells, the survivors of every subset of filters are found
on a walk in Gray code: each step switches one filter on or off, and only cells whose number of
active failures leaves or reaches zero change the running count.  What a filter removes after others
is the difference of two subsets, whatever the order; so all orders are read off the same states.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sievecraft.llm.rows import SPACES
from sievecraft.sources.tables import materialize, read_table

COPY = "E"
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def text_failures(text: Column) -> dict[str, Column]:
    """Filters on a text that is not null: too few words, too many repeated, many capitals, symbols."""
    words = F.array_remove(F.split(text, SPACES), "")
    capitals = F.char_length(text) - F.char_length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * capitals > 10 * F.char_length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def subset_survivors(masks: np.ndarray, amounts: np.ndarray, filters: int) -> np.ndarray:
    """What is left of ``amounts`` (a row for each of ``masks``) under every subset of the filters."""
    failures = np.zeros(len(masks), int)
    left, subset = amounts.sum(0), 0
    states = np.zeros((1 << filters, amounts.shape[1]), np.int64)
    states[0] = left
    for step in range(1, 1 << filters):
        switched = step & -step
        subset ^= switched
        hit = (masks & switched) > 0
        if subset & switched:
            left = left - amounts[hit & (failures == 0)].sum(0)
            failures[hit] += 1
        else:
            failures[hit] -= 1
            left = left + amounts[hit & (failures == 0)].sum(0)
        states[subset] = left
    return states


def order_effects(states: np.ndarray, names: str) -> pd.DataFrame:
    """One row for every order of the filters and step in it, from the survivors (docs, good, toxic) of all subsets."""
    bits, everything = {f: 1 << i for i, f in enumerate(names)}, (1 << len(names)) - 1
    rows, by_filter = [], dict.fromkeys(names, 0)
    for order in permutations(names):
        before = 0
        for step, f in enumerate(order, 1):
            after = before | bits[f]
            removed, good, toxic = (states[before] - states[after]).tolist()
            fails = int(states[0, 0] - states[bits[f], 0])
            alone = int(states[everything ^ bits[f], 0] - states[everything, 0])
            rows.append(("".join(order), step, int(states[after, 0]), removed, fails - removed, alone, good, toxic, f))
            by_filter[f] += removed
            before = after
    table = pd.DataFrame(rows, columns=["filter_order", "step", *COUNTS])
    table["shapley"] = table["shapley"].map(by_filter)
    return table


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Effects of the text filters and of a filter on copies, for each language and order of filters.

    ``docs`` has doc_id, text and lang, ``labels`` doc_id, quality and toxic.  Returns part (the lang;
    empty for none), filter_order, step (from 1), and counts of documents: kept after the step, removed
    by it, redundant (its filter would have removed them, an earlier one did), unique_fails (fail only
    this filter), good_lost and toxic_lost (removed, with quality or toxic 1) and shapley (removed by
    the filter at its step, summed over all orders).

    A null text counts as empty.  A document is a copy if one with a smaller doc_id has the same text;
    rows without doc_id come after all others, and of repeated rows one counts as the first.  A doc_id
    with several labels is good or toxic if any of them says so.  Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    failures = text_failures(text)
    names = "".join(failures) + COPY
    mask = sum((fails.cast("int") * (1 << names.index(f)) for f, fails in failures.items()), F.lit(0))
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(*[
        F.max(F.coalesce(F.col(c) == 1, F.lit(False)).cast("long")).alias(c) for c in ("quality", "toxic")
    ])
    rows = materialize(docs.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), mask.alias("mask"), F.unhex(F.sha2(text, 256)).alias("digest")
    ).join(marks, "doc_id", "left").fillna(0, ["quality", "toxic"]), "filter-masks")
    # All rows count as copies, then the first one of each text is moved to the cell without that failure.
    copy, kept = 1 << names.index(COPY), ["part", "mask", "quality", "toxic"]
    everyone = rows.select("part", (F.col("mask") + copy).alias("mask"), F.lit(1).cast("long").alias("docs"), "quality", "toxic")
    firsts = rows.groupBy("digest").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", *kept)).alias("first")).select("first.*")
    moved = firsts.select("part", F.explode(F.array(*[
        F.struct((F.col("mask") + m).alias("mask"), F.lit(n).cast("long").alias("docs"), (n * F.col("quality")).alias("quality"), (n * F.col("toxic")).alias("toxic"))
        for m, n in ((0, 1), (copy, -1))
    ])).alias("cell")).select("part", "cell.*")
    cells = everyone.unionByName(moved).groupBy("part", "mask").agg(*[F.sum(c).alias(c) for c in ("docs", "quality", "toxic")])

    def effects(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        states = subset_survivors(part["mask"].to_numpy(), part[["docs", "quality", "toxic"]].to_numpy(np.int64), len(names))
        table = order_effects(states, names)
        table.insert(0, "part", key[0])
        return table

    return cells.groupBy("part").applyInPandas(effects, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS))


def filter_audit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The audit of all documents."""
    return audit_filters(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
