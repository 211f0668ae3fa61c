"""Manifests against trees built level by level; edge cases of block and run sizes."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from sievecraft.llm import manifest
from tests.llm.test_operators import table


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def levels_of(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([digest(*below[i : i + 8]) for i in range(0, len(below), 8)])
    return levels


def siblings(levels, i):
    for nodes in levels[:-1]:
        run = i - i % 8
        yield "".join(nodes[run:i]), "".join(nodes[i + 1 : run + 8])
        i //= 8


@pytest.mark.parametrize("leaves", [1, 2, 8, 9, 63, 65, 512, 513, 4095, 4096])
def test_places_in_the_log_follow_from_subtree_sizes(leaves):
    nodes = [str(i) for i in range(leaves)]
    height = manifest.height_of(leaves, 0)
    log = manifest.completed(nodes, height)
    levels = levels_of(nodes)
    assert len(log) == sum(map(len, levels)) and len(levels) == height + 1
    for h, expected in enumerate(levels):
        assert [log[p] for p in manifest.positions(h, leaves)] == expected


def test_a_short_last_block_still_reaches_the_height_of_the_others():
    log = manifest.completed(["x"], manifest.height_of(1, 7))
    assert len(log) == manifest.LEVELS + 1 and log[1] == digest("x") and log[2] == digest(log[1])


def test_proofs_equal_those_of_trees_built_level_by_level(spark):
    rng = random.Random(9)
    langs = {i: rng.choice(["en"] * 9 + ["é", "Z", "de", None]) for i in range(9000)}
    docs = table(spark, [f"Text {i % 50}" if i % 7 else None for i in range(9000)], lang=langs)
    docs = docs.drop("size").withColumn("n_chars", F.lit(3).cast("long"))
    claimed = F.when(F.col("doc_id") % 100 == 5, F.lit("0" * 64)).otherwise(manifest.leaf_digest([F.col(f) for f in manifest.FIELDS]))
    found = {r.doc_id: r for r in manifest.prove(docs, claimed).collect()}
    parts = {}
    for i in range(9000):
        text = None if i % 7 == 0 else f"Text {i % 50}"
        values = [i, f"s{i % 3}", langs[i], 3, text]
        leaf = digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])
        parts.setdefault(langs[i], []).append((i, leaf))
    order = sorted(parts, key=lambda p: (p is not None, (p or "").encode()))
    trees = [levels_of([leaf for _, leaf in parts[p]]) for p in order]
    crown = levels_of([t[-1][0] for t in trees])
    for k, p in enumerate(order):
        for place, (i, leaf) in enumerate(parts[p]):
            path = [*siblings(trees[k], place), *siblings(crown, k)]
            row = found[i]
            assert (row.leaf, row.subroot, row.root) == (leaf, trees[k][-1][0], crown[-1][0])
            assert row.proof_sha256 == digest(*[b + a for b, a in path])
            assert row.verified == (i % 100 != 5) == (row.folded_root == row.root)
