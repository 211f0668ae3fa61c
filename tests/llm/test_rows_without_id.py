"""Documents without an id are mixed and de-duplicated like all others."""

import random

from sievecraft.llm import mixing, simhash
from sievecraft.sources.tables import materialize
from tests.llm.test_operators import table


def test_sources_meet_their_targets_where_a_third_has_no_id(spark):
    rng = random.Random(6)
    texts = [" ".join(["w"] * rng.randrange(1, 60)) for _ in range(3000)]
    docs = table(spark, texts, [i if i % 3 else None for i in range(3000)]).drop("source")
    docs = materialize(docs.selectExpr("*", "substr('abbcccc', 1 + pmod(hash(text, doc_id, monotonically_increasing_id()), 7), 1) AS source"), "documents")
    targets = {r.source: r.target for r in mixing.mix(docs).select("source", "target").distinct().collect()}
    taken = mixing.repeat_to_targets(docs).selectExpr("source", "size(split(text, ' ')) AS n").groupBy("source").sum("n").collect()
    assert len(taken) == 3 and all(abs(r["sum(n)"] / targets[r.source] - 1) < 0.02 for r in taken)


def test_one_near_copy_stays_whether_or_not_it_has_an_id(spark):
    docs = table(spark, ["a b c d e", "a  b c d e", "A b c d e", "x y z u v", "x y z  u v", "q r s t"], [None, 7, 4, None, None, None])
    kept = simhash.drop_near_copies(docs).collect()
    assert sorted((str(r.doc_id), r.text[0].lower()) for r in kept) == [("4", "a"), ("None", "q"), ("None", "x")]
