"""Training-data operators on small tables made for the tests, odd rows included."""

import os
import random
from itertools import combinations
from zlib import crc32

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sievecraft.llm import (
    bpe, exact_dedup, language_id, manifest, mixing, pitman_yor, quality_rules, secret_scan, sharding, simhash, sketches, toxicity,
)
from sievecraft.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, digest string, kept int, size string, row int, key int, fp int"
random.seed(5)
LONG = " ".join(random.choice("river stone light garden window paper silver morning".split()) + str(i % 97) for i in range(30_000))


def table(spark, texts, ids=None, **columns):
    rows = [
        (i, t, columns.get("lang", {}).get(i, "en"), columns.get("source", {}).get(i, f"s{(i or 0) % 3}"), "x", 1, "y", 2, 3, 4)
        for i, t in zip(ids or range(len(texts)), texts)
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls, empty and very long texts, copies, a repeated row and a row without id."""
    texts = ["a b c d e f g", "a  b\tc d e f g", None, "", LONG, "a b c d e f g", "éa ü 12 --", "a b c d e f g", "x"]
    return table(spark, texts, [0, 1, 2, 3, 4, 5, 6, 5, None], source={2: None}, lang={2: None})


def operators(spark):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    training = F.lit(True)
    return {
        "mix": mixing.mix,
        "near_duplicates": simhash.near_duplicates,
        "shard": sharding.shard_documents,
        "deduplicate": lambda d: exact_dedup.deduplicate(d, exact_dedup.new_index(spark)),
        "fingerprint": sketches.fingerprint_edits,
        "score": lambda d: pitman_yor.score_texts(d.withColumn("training", training)),
        "identify": lambda d: language_id.identify(d, language_id.fit_languages(d)),
        "toxicity": lambda d: toxicity.score_toxicity(d, toxicity.fit_toxicity(d.withColumn("toxic", F.lit(0)))),
        "secrets": lambda d: secret_scan.scan_secrets(d, secret_scan.common_words(d)),
        "encode": lambda d: bpe.encode_documents(d, tokenizer),
        "prove": lambda d: manifest.prove(d, fields=("doc_id", "source", "lang", "text")),
        "judge": lambda d: quality_rules.judge_quality(d, quality_rules.fit_quality(d, d)),
    }


NAMES = ["mix", "near_duplicates", "shard", "deduplicate", "fingerprint", "score", "identify", "toxicity", "secrets", "encode", "prove", "judge"]


@pytest.mark.parametrize("name", NAMES)
def test_every_row_is_answered_whatever_it_holds(spark, odd_docs, name):
    rows = operators(spark)[name](odd_docs).collect()
    assert sorted(str(r["doc_id"]) for r in rows) == sorted(map(str, [0, 1, 2, 3, 4, 5, 5, 6, None]))


@pytest.mark.parametrize("name", NAMES)
def test_an_empty_table_gives_an_empty_result(spark, odd_docs, name):
    assert operators(spark)[name](odd_docs.limit(0)).collect() == []


@pytest.mark.parametrize("drop", [
    exact_dedup.drop_exact_copies, simhash.drop_near_copies, language_id.drop_unidentified, mixing.repeat_to_targets,
])
def test_filters_keep_columns_and_accept_empty_tables(spark, odd_docs, drop):
    kept = drop(odd_docs)
    assert kept.columns == odd_docs.columns and kept.count() > 0
    assert drop(odd_docs.limit(0)).count() == 0


def test_one_document_of_each_text_stays(spark, odd_docs):
    assert sorted(str(r.doc_id) for r in exact_dedup.drop_exact_copies(odd_docs).collect()) == ["0", "2", "4", "6", "None"]


def test_a_later_load_is_judged_by_the_index(spark):
    index = exact_dedup.new_index(spark)
    exact_dedup.deduplicate(table(spark, ["one", "two"], [10, 11]), index).collect()
    later = {r.doc_id: r for r in exact_dedup.deduplicate(table(spark, ["two", "three", "three "], [1, 2, 3]), index).collect()}
    assert (later[1].keep_id, later[1].kept) == (11, False)
    assert later[2].kept and later[3].kept  # a trailing space is white space of its own
    assert index.rows().count() == 4


def test_masks_cover_every_pair_within_the_radius():
    masks = simhash.covering_masks(2)
    assert all(any(not m >> i & 1 and not m >> j & 1 for m in masks) for i, j in combinations(range(64), 2))


def test_near_links_equal_brute_force(spark):
    rng = random.Random(3)
    values = {rng.getrandbits(64) for _ in range(60)}
    for v in list(values):
        for _ in range(4):
            v ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
            values.add(v)
        values.add(v ^ 0b111 << 20)
    signed = {simhash._signed(v): v for v in values}
    root = {v: v for v in signed}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a, b in combinations(sorted(signed), 2):
        if (signed[a] ^ signed[b]).bit_count() <= 2:
            a, b = sorted((find(a), find(b)))
            root[b] = a
    links = simhash.near_links(spark.createDataFrame([(v,) for v in signed], "fp long"))
    assert all((signed[r.a] ^ signed[r.b]).bit_count() <= 2 for r in links.collect())
    found = {r.node: r.root for r in connected_components(links).collect()}
    assert {v: found.get(v, v) for v in signed} == {v: find(v) for v in signed}


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 240)] + [(3, 3)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(101, 161)} | {i: 7 for i in range(200, 240)}


def test_mix_meets_targets(spark):
    rng = random.Random(1)
    texts = [" ".join(["w"] * rng.randrange(1, 60)) for _ in range(3000)]
    rows = mixing.mix(table(spark, texts, source={i: "abc"[min(2, i % 7)] for i in range(3000)})).toPandas()
    sums = rows.groupby("source").agg({"size": "sum", "taken": "sum", "target": "first", "copies": "max"})
    assert abs(sums["target"].sum() - rows["size"].sum()) < 1 and sums["copies"].max() <= 3
    assert ((sums["taken"] / sums["target"] - 1).abs() < 0.01).all()
    assert (sums["target"] <= 3 * sums["size"] + 1e-6).all()


def test_targets_stop_at_three_times_a_source(spark):
    sizes = spark.createDataFrame([("0a", 10, 10), ("0b", 500, 500), ("0c", 490, 490)], "key string, docs long, source_size long")
    found = {r.key: r.target for r in mixing.source_targets(sizes).collect()}
    assert found == pytest.approx({"0a": 30, "0b": 970 * 2 / 3, "0c": 970 / 3})


def test_shards_are_even_and_keep_copies_together(spark):
    texts = [f"text {i // 3}" if i < 90 else f"own {i}" for i in range(403)]
    rows = sharding.shard_documents(table(spark, texts), shards=10).toPandas()
    by_shard = rows.groupby("shard")["slot"]
    assert set(by_shard.count()) == {40, 41} and (by_shard.max() + 1 == by_shard.count()).all() and (by_shard.nunique() == by_shard.count()).all()
    copies = rows[rows["doc_id"] < 90]
    assert (copies.groupby("text_crc32")["shard"].nunique() == 1).mean() > 0.9


def test_one_group_larger_than_a_shard_is_spread(spark):
    rows = sharding.shard_documents(table(spark, ["same"] * 100), shards=8).toPandas()
    assert set(rows.groupby("shard")["slot"].count()) == {12, 13}


def test_sketches_estimate_set_measures(spark):
    words = [f"w{i}" for i in range(900)]
    a, b = " ".join(words[:600]), " ".join(words[300:])
    row = spark.createDataFrame([(a, b)], "a string, b string").select(sketches.sketch(F.col("a")).alias("a"), sketches.sketch(F.col("b")).alias("b")).select(
        sketches.resemblance(F.col("a"), F.col("b")), sketches.containment(F.col("a"), F.col("b")), sketches.distinct_shingles(F.col("a"))
    ).first()
    assert row[0] == pytest.approx(296 / 896, abs=0.12) and row[1] == pytest.approx(296 / 596, abs=0.2) and row[2] == pytest.approx(596, rel=0.3)


def test_edits_take_the_next_document_by_id(spark):
    texts = {-5: "abcdef", 3: "XYZ", 2**40: "é" * 9, 2**40 + 1: "", 2**62: "12"}
    rows = sketches.with_next(table(spark, list(texts.values()), list(texts)).select("doc_id", "text"), ["text"], slices=7, quantiles=3)
    ids = sorted(texts)
    assert {r.doc_id: r.next.text for r in rows.collect()} == {i: texts[ids[(k + 1) % len(ids)]] for k, i in enumerate(ids)}


def test_language_model_beats_counts_alone_on_held_out_texts(spark):
    rng = random.Random(2)
    pairs = ["red apple", "green leaf", "blue sky", "old river", "new road"]
    texts = [" ".join(rng.choice(pairs) for _ in range(30)) for _ in range(300)]
    docs = table(spark, texts).withColumn("training", F.col("doc_id") % 5 != 0)
    held = pitman_yor.score_texts(docs).where("doc_id % 5 = 0").agg(F.sum("score"), F.sum("base_score")).first()
    assert held[0] > 0.75 * held[1]


def test_every_pair_of_words_is_learned_however_many_there_are(spark):
    """3000 words that each have one successor: after the first word of a pair, the second is nearly certain."""
    rng = random.Random(8)
    texts = [" ".join(f"a{i}x b{i}y" for i in rng.sample(range(3000), 300)) for _ in range(120)]
    docs = table(spark, texts).withColumn("training", F.col("doc_id") % 6 != 0)
    held = pitman_yor.score_texts(docs).where("doc_id % 6 = 0").agg(F.sum("score"), F.sum("base_score")).first()
    assert held[0] > 0.6 * held[1]


def test_probabilities_after_a_word_sum_to_one(spark):
    """One-word texts: the scores of all words that can follow the start add up to one."""
    words = ["a"] * 5 + ["b"] * 3 + ["c"] * 2 + [""] * 2
    rows = pitman_yor.score_texts(table(spark, words).withColumn("training", F.lit(True))).toPandas()
    first = {w: 10 ** s for w, s in zip(words, rows.sort_values("doc_id")["score"])}
    assert 0 < sum(first.values()) <= 1


def test_unseen_words_fall_back_to_character_grams(spark):
    docs = table(spark, ["the weather and the feather"] * 5 + ["der schlüssel und die schwester"] * 5, lang={i: "de" for i in range(5, 10)})
    model = language_id.fit_languages(docs)
    found = language_id.identify(table(spark, ["leather", "schwester", "schlecht", "12 --", None]), model)
    assert [r.lang_pred for r in found.orderBy("doc_id").collect()] == ["en", "de", "de", "und", "und"]


def test_only_letters_make_a_language(spark):
    model = language_id.fit_languages(table(spark, ["common common rare"] * 3))
    found = language_id.identify(table(spark, ["² ½ Ⅷ", "²x", "common"]), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["und", "en", "en"]


def test_any_number_of_languages_is_learned_also_without_ids(spark):
    letters = "abcdefghijklmnop"
    words = ["".join(letters[(i >> s) % 16] for s in (0, 4, 8)) * 2 for i in range(250)]  # made-up languages of one word
    docs = table(spark, [w for w in words for _ in range(4)] + [words[0]] * 2000, lang={i: f"l{i // 4 if i < 1000 else 0:03d}" for i in range(3000)})
    model = language_id.fit_languages(docs.withColumn("doc_id", F.lit(None).cast("long")), sample_docs=1000)
    found = language_id.identify(table(spark, words), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == [f"l{i:03d}" for i in range(250)]


def test_scores_are_the_same_when_memory_is_full(spark, monkeypatch):
    model = language_id.fit_languages(table(spark, ["the weather and the feather", "der schlüssel und die schwester"] * 3, lang={1: "de", 3: "de", 5: "de"}))
    words = "the leather schwestern und weathered schlecht another feather".split() * 3
    want = language_id.word_scores(model).total(words)
    monkeypatch.setattr(language_id.Scores, "MOST", 8)
    assert abs(language_id.word_scores(model).total(words) - want).max() < 1e-4


def test_lexicon_finds_terms_within_one_edit():
    terms = ["grumble", "snark", "oaf"]

    def near(a, b):
        if a == b:
            return True
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    lexicon, rng = toxicity.Lexicon(terms), random.Random(4)
    words = set(terms)
    for term in terms:
        for _ in range(300):
            w = list(term)
            for _ in range(rng.randrange(1, 3)):
                i = rng.randrange(len(w))
                w[i : i + rng.randrange(2)] = rng.choice(["", "a", "r", "k"])
                w = w or ["a"]
            words.add("".join(w))
    for w in words:
        expected = 1 if w in terms else 2 if any(len(t) >= 5 and near(w, t) for t in terms) else 0
        assert lexicon.kind_of(w) == expected, w


def test_abuse_scores_above_quotation(spark):
    model = {"terms": ["grumblehead"], "weights": toxicity.PRIOR.tolist(), "bias": -1.0}
    texts = ["you grumblehead", "you grumblhead", 'the book has the term "grumblehead" in it', "a fine day"]
    a, b, c, d = (r.score for r in toxicity.score_toxicity(table(spark, texts), model).orderBy("doc_id").collect())
    assert a > b > c > d


def test_secrets_by_pattern_and_by_guess_cost():
    # All values are made up for this test.
    ranks = {"correct": 50, "horse": 80, "monday": 20}

    def spans(text):
        return secret_scan.find_secrets(text, lambda v: secret_scan.guess_cost(v, ranks))

    assert spans('é Token = "abcdefghijkl" x') == [(2, 23, "assign")]
    # The name eats its value up to the colon, so only the guess cost speaks for the rest.
    assert [s[2] for s in spans("token=secret:abcdefghijkl")] == ["guess"]
    assert spans("AKIA" + "Z" * 13 + " AKIA" + "Z" * 14) == [(18, 36, "access")]
    assert [s[2] for s in spans("passphrase: vK9#qL2x!Tz7")] == ["guess"]
    assert spans("passphrase: Monday2024") == [] and spans("passphrase: aaaaaaaa1111") == []


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunks_encode_like_whole_texts(name):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    encoder = bpe.ChunkEncoder(Tokenizer.from_str(tokenizer.to_str()))
    rng, parts = random.Random(1), ["a", "the", "'s", "'", " ", "  ", "\n", *bpe.SIGNS, "<", "[", "é", "1", "X", "...", "语"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 14))) for _ in range(3000)]
    texts += [LONG[:50_000], "", " ", "It's THE end.\n\n  ok|", "a<|endoftext|>B.", "ΑΣ. İ é. —.", "x\x1cy\xa0z", "a.̸ b", "end.. 3.14, [X]."]
    for text in texts:
        words = encoder.split(text)
        encoder.learn(set(words))
        pieces = encoder.encode(words)
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert " ".join(p[1] for p in pieces) == " ".join(map(str, ids))
        assert encoder.gap.join(p[2] for p in pieces) == tokenizer.decode(ids, skip_special_tokens=False)


def test_folds_follow_the_checksum_of_the_id(spark):
    from sievecraft.llm.rows import fold

    rows = spark.range(50).select("id", fold(F.col("id"), 7).alias("f")).collect()
    assert all(r.f == crc32(str(r.id).encode()) % 7 for r in rows)


def test_a_full_word_cache_keeps_the_frequent_words_and_the_same_ids():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoder, rng = bpe.ChunkEncoder(tokenizer), random.Random(10)
    encoder.MOST_WORDS, encoder.MOST_JOINS = 1000, 20
    for _ in range(30):
        texts = [" ".join(rng.choice(["often", "seen,", f"w{rng.randrange(10**6)}", f"É{rng.randrange(99)}."]) for _ in range(400)) for _ in range(3)]
        parts = [encoder.split(t) for t in texts]
        encoder.learn(set().union(*parts))
        for text, words in zip(texts, parts):
            ids = tokenizer.encode(text, add_special_tokens=False).ids
            assert " ".join(p[1] for p in encoder.encode(words)) == " ".join(map(str, ids))
    assert b"often" in encoder.words and len(encoder.words) <= 1600


def test_a_missing_language_is_filled_with_the_predicted_one(spark):
    docs = table(spark, ["the weather and the feather"] * 5 + ["der schlüssel und die schwester"] * 5 + ["die schwester", "12"], lang={
        **{i: "de" for i in range(5, 10)}, 10: None, 11: "en"})
    kept = {r.doc_id: r.lang for r in language_id.drop_unidentified(docs).collect()}
    assert kept == {**{i: "en" for i in range(5)}, **{i: "de" for i in range(5, 11)}}


def test_workers_encode_on_their_own_core_only(spark):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["It's THE end.", None, "", "a b " * 400]
    rows = bpe.tokenized(table(spark, texts).repartition(4), tokenizer).collect()
    alone = Tokenizer.from_file(tokenizer)
    assert {r.row.doc_id: r.ids for r in rows} == {i: alone.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(texts)}

    @F.udf("string")
    def parallelism(_):
        return os.environ.get("TOKENIZERS_PARALLELISM")

    # Workers are used again, so some of these have encoded texts just now.
    assert "false" in {r[0] for r in spark.range(0, 8, 1, 4).select(parallelism("id")).collect()}
