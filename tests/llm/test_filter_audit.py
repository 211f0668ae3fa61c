"""The filter audit against running every order of the filters over small tables."""

import random
import re
from itertools import permutations

import numpy as np

from sievecraft.llm import filter_audit
from tests.llm.test_operators import LONG, table

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def failures(text, seen):
    words = WORD.findall(text)
    fails = [len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
             bool(re.search(r"[#$%&*|]", text)), text in seen]
    return {f for f, failed in zip("ABCDE", fails) if failed}


def test_counts_equal_running_every_order(spark):
    rng = random.Random(11)
    texts = [None, "", "", LONG[:2000], LONG[:2000]]
    for _ in range(150):
        words = [f"w{rng.randrange(rng.choice([40, 4000]))}" for _ in range(rng.choice([20, 120, 150]))]
        text = " ".join(words) + rng.choice(["", " 5 % off", ""])
        texts += [text.upper() if rng.random() < 0.3 else text] * rng.choice([1, 1, 2])
    ids = rng.sample(range(10**6), len(texts))
    langs = {i: rng.choice(["en", "de", None]) for i in ids}
    labels = {i: (rng.randrange(2), rng.choice([0, 1, None])) for i in ids if rng.random() < 0.6}
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()] + [(None, 1, 1)], "doc_id long, quality int, toxic int")
    found = filter_audit.audit_filters(table(spark, texts, ids, lang=langs), marks).collect()
    parts, seen = {}, set()
    for i, text in sorted(zip(ids, texts)):
        parts.setdefault(langs[i] or "", []).append((failures(text or "", seen), labels.get(i, (0, 0))))
        seen.add(text or "")
    expected = {}
    for part, rows in parts.items():
        gone_by = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = rows
            for step, f in enumerate(order, 1):
                gone, left = [r for r in left if f in r[0]], [r for r in left if f not in r[0]]
                gone_by[f] += len(gone)
                expected[part, "".join(order), step] = [
                    len(left), len(gone), sum(f in r[0] for r in rows) - len(gone), sum(r[0] == {f} for r in rows),
                    sum(r[1][0] == 1 for r in gone), sum(r[1][1] == 1 for r in gone), f,
                ]
        for (p, _, _), counts in expected.items():
            if p == part:
                counts[-1] = gone_by[counts[-1]]
    assert {(r.part, r.filter_order, r.step): [r[c] for c in filter_audit.COUNTS] for r in found} == expected


def test_subset_survivors_for_any_number_of_filters():
    rng = np.random.default_rng(1)
    masks, amounts = np.arange(1 << 7), rng.integers(0, 9, (1 << 7, 2))
    states = filter_audit.subset_survivors(masks, amounts, 7)
    assert all((states[s] == amounts[masks & s == 0].sum(0)).all() for s in masks)


def test_rows_without_id_come_after_the_others(spark):
    docs = table(spark, ["same", "same", "same"], [None, 7, None])
    last = filter_audit.audit_filters(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).where("filter_order = 'EABCD' and step = 1").first()
    assert (last.kept, last.removed) == (1, 2)


def test_an_empty_table_has_no_parts(spark):
    docs = table(spark, ["x"])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(docs.limit(0), labels).count() == 0
