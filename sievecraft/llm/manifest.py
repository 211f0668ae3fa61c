"""A Merkle manifest of a dataset: one root digest that vouches for every row, and proofs to check rows by.

Rows are leaves.  Those of one part (a language) stand in order of their id, and every eight
neighbours are hashed into a parent, level by level, until one digest is left for the part.  The
parts' digests are leaves of a last tree in the same way, and its root is the dataset's.

Nodes are kept as logs in postorder: a builder takes an aligned block of leaves and appends each
node as soon as it is complete, so a parent follows its children.  As blocks are aligned, the place
of any node follows from the sizes of the subtrees before it.  A proof is read from the log by
computing the places of the siblings on the way up; nothing is searched for and no pointers are kept.

Blocks are built independently of each other.  Their top nodes are the leaves of the next tier,
which has 4096 times fewer rows, so a few tiers hold any dataset.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sievecraft.llm.rows import fold
from sievecraft.operators.ranking import rank_within
from sievecraft.sources.tables import materialize, read_table

RUN = 8
LEVELS = 4  # that one builder completes
BLOCK = RUN**LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def leaf_digest(values: list[Column]) -> Column:
    """SHA-256 over a row's values, each with its length in bytes before it, so that no two rows are written alike."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def digest_of(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def height_of(leaves: int, block: int) -> int:
    """Levels above the leaves of a block: all of them, unless it is the only block and has fewer."""
    return LEVELS if block else next(h for h in range(LEVELS + 1) if RUN**h >= leaves)


def completed(leaves: list[str], height: int) -> list[str]:
    """All nodes of a block in the order in which they are complete."""
    log, runs = [], [[] for _ in range(height + 1)]
    for i, node in enumerate(leaves):
        log.append(node)
        runs[0].append(node)
        level = 0
        while level < height and (len(runs[level]) == RUN or i == len(leaves) - 1):
            node = digest_of(*runs[level])
            runs[level].clear()
            level += 1
            log.append(node)
            runs[level].append(node)
    return log


def positions(level: int, leaves: int) -> np.ndarray:
    """Places in the log of all nodes of a level, in a block with so many leaves.

    A node is complete right after its last leaf and the nodes below it that end there too.  Before
    that leaf stand all earlier ones and a parent for each full run, run of runs and so on.
    """
    nodes = -(-leaves // RUN**level)
    last = np.minimum(np.arange(1, nodes + 1) * RUN**level, leaves) - 1
    return last + sum(last // RUN**k for k in range(1, LEVELS + 1)) + level


def steps_up(log: list[str], leaves: int, height: int) -> list[list[tuple[str, str]]]:
    """For every node below the top, by level: the digests before and after it in its run, joined."""
    steps = []
    for level in range(height):
        nodes = [log[p] for p in positions(level, leaves)]
        steps.append([
            ("".join(nodes[i - i % RUN : i]), "".join(nodes[i + 1 : i - i % RUN + RUN])) for i in range(len(nodes))
        ])
    return steps


def write_log(nodes: DataFrame) -> list[DataFrame]:
    """The log over ``nodes`` (part, place from 0 without gaps, digest), as tiers from the leaves up.

    Each row of a tier is a block: part, block, leaves, height, log (all its nodes) and top.  The last
    tier has one block for each part, whose top is the part's digest.
    """
    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        leaves = rows.sort_values("place")["digest"].tolist()
        height = height_of(len(leaves), key[1])
        log = completed(leaves, height)
        return pd.DataFrame({"part": [key[0]], "block": [key[1]], "leaves": [len(leaves)], "height": [height], "log": [log], "top": [log[-1]]})

    tiers = []
    while not tiers or (tiers[-1].agg(F.max("block")).first()[0] or 0) > 0:
        blocks = nodes.groupBy("part", F.floor(F.col("place") / BLOCK).alias("block"))
        tiers.append(materialize(
            blocks.applyInPandas(build, "part string, block long, leaves int, height int, log array<string>, top string"), "manifest-log"
        ))
        nodes = tiers[-1].select("part", F.col("block").alias("place"), F.col("top").alias("digest"))
    return tiers


def paths_to_blocks(tiers: list[DataFrame], paths: DataFrame) -> DataFrame:
    """The steps from the top of each block of the lowest tier to the root: part, block, before, after.

    ``paths`` has those from the parts' digests on, with block 0.
    """
    def descend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, block, leaves, height, log, before, after in batch.itertuples(index=False):
                steps = steps_up(log, leaves, height)
                own = [[steps[h][i // RUN**h] for h in range(height)] for i in range(leaves)]
                yield pd.DataFrame({
                    "part": part, "block": np.arange(leaves) + block * BLOCK,
                    "before": [[*(s[0] for s in x), *before] for x in own], "after": [[*(s[1] for s in x), *after] for x in own],
                })

    for tier in reversed(tiers[1:]):
        above = tier.join(paths, ["part", "block"]).select("part", "block", "leaves", "height", "log", "before", "after")
        paths = above.mapInPandas(descend, PATHS)
    return paths


PATHS = "part string, block long, before array<string>, after array<string>"
PROOFS = "doc_id long, leaf string, subroot string, proof_sha256 string, folded_root string"


def prove(docs: DataFrame, claimed: Column | None = None, fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """Build the manifest of ``docs`` and check a claimed digest of every row against it.

    ``claimed`` is the leaf that a row is said to have, by default its own.  Returns doc_id, leaf,
    subroot (the digest of the row's language), root, proof_sha256 (over the siblings on the way to the
    root), folded_root (what the claimed leaf and these siblings hash to) and verified (whether that is
    the root).  Rows without lang form a part of their own, which comes first.  Rows without doc_id come
    first in their part; rows of one doc_id are ordered by their digest, so repeated rows need no order.
    Columns that are not among ``fields`` are ignored.
    """
    own = leaf_digest([F.col(f"`{f}`") for f in fields])
    leaves = materialize(docs.select(
        F.coalesce(F.concat(F.lit("1"), "lang"), F.lit("0")).alias("part"), "doc_id", own.alias("digest"),
        (own if claimed is None else claimed).alias("claimed"), F.monotonically_increasing_id().alias("row"),
    ), "manifest-leaves")
    placed = rank_within(leaves, ["part"], ["doc_id", "digest", "row"], "place").drop("row")
    placed = materialize(placed, "manifest-places")
    tiers = write_log(placed.select("part", "place", "digest"))
    subroots = tiers[-1].select("part", "top")
    # The tree over the parts, in order of their names.
    ranked = materialize(rank_within(subroots, [], ["part"], "place"), "manifest-parts")
    crown = write_log(ranked.select(F.lit("").alias("part"), "place", F.col("top").alias("digest")))
    last = crown[-1].first()
    root = last["top"] if last else None
    nothing = F.array().cast("array<string>")
    start = crown[-1].select("part", "block", nothing.alias("before"), nothing.alias("after"))
    # A block of the crown is a run of parts; its leaves are the parts' digests.
    to_parts = paths_to_blocks([crown[0].limit(0), *crown], start)
    of_parts = ranked.join(to_parts.select(F.col("block").alias("place"), "before", "after"), "place").select(
        "part", F.lit(0).cast("long").alias("block"), "before", "after"
    )
    paths = paths_to_blocks(tiers, of_parts)
    blocks = tiers[0].join(paths, ["part", "block"]).join(subroots.withColumnRenamed("top", "subroot"), "part")

    def check(rows: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        log, leaves, height, subroot, before, after = block.iloc[0][["log", "leaves", "height", "subroot", "before", "after"]]
        steps, above = steps_up(log, leaves, height), list(zip(before, after))
        rest = "".join(b + a for b, a in above).encode()
        proofs, folded = [], []
        for place, node in zip(rows["place"] % BLOCK, rows["claimed"]):
            siblings = [steps[h][place // RUN**h] for h in range(height)]
            proofs.append(sha256("".join(b + a for b, a in siblings).encode() + rest).hexdigest())
            for b, a in [*siblings, *above]:
                node = digest_of(b, node, a)
            folded.append(node)
        return pd.DataFrame({
            "doc_id": rows["doc_id"].astype("Int64"), "leaf": rows["digest"], "subroot": subroot, "proof_sha256": proofs, "folded_root": folded,
        })

    rows = placed.withColumn("block", F.floor(F.col("place") / BLOCK)).groupBy("part", "block")
    proved = rows.cogroup(blocks.groupBy("part", "block")).applyInPandas(check, PROOFS)
    return proved.select(
        "doc_id", "leaf", "subroot", F.lit(root).cast("string").alias("root"), "proof_sha256", "folded_root",
        (F.col("folded_root") == F.lit(root)).alias("verified"),
    )


def manifest_audit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Proofs for every document, with the text of one in three changed to lower case before it is checked."""
    docs = read_table(spark, base_dir, "documents")
    changed = F.when(fold(F.col("doc_id"), 3) == 0, F.translate("text", UPPER, LOWER)).otherwise(F.col("text"))
    return prove(docs, leaf_digest([changed if f == "text" else F.col(f) for f in FIELDS]))
