"""Label parsing, shard keys and the per-category split."""

import contextlib
import json
import re
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sievecraft.functions.labels import category_key, find_category_column, parse_labels
from sievecraft.plans import split
from sievecraft.sources import versioned as V


def labels_of(cell) -> list[str]:
    """Expected labels of a text or byte cell: elements of a JSON array, or parts between delimiters."""
    text = (cell.decode("utf-8", "ignore") if isinstance(cell, (bytes, bytearray)) else cell or "").strip()
    parts = re.split("[,|;/]", text)
    if text[:1] + text[-1:] == "[]":
        with contextlib.suppress(ValueError):
            parts = [x if isinstance(x, str) else str(x) if x is None or isinstance(x, int) else json.dumps(x) for x in json.loads(text)]
    return [p.strip() for p in parts if p.strip()]


def key_of(label: str) -> str:
    """Expected shard name of a label."""
    return re.sub('[' + re.escape('\\/:*?"<>|') + ']+', "_", "_".join(label.split()))[:200] or "Uncategorized"


@pytest.mark.parametrize("cell, labels", [
    ("a, b;c/d", ["a", "b", "c", "d"]),
    ('["a,b", " c ", ""]', ["a,b", "c"]),
    ("[1, true, null, false]", ["1", "True", "None", "False"]),
    ("[a,b]", ["[a", "b]"]),
    ('["x"] ["y"]', ['["x"] ["y"]']),
    ("['q']", ["['q']"]),
    (None, []), ("  ", []), ("[]", []), (",;", []),
    ("Processing", ["Processing"]),
    ("a|a", ["a", "a"]),
    (" Ünïcode ", ["Ünïcode"]),
])
def test_parse_text_labels(spark, cell, labels):
    df = spark.createDataFrame([(cell,)], "c string")
    assert df.select(parse_labels(F.col("c"), T.StringType()).alias("l")).collect()[0].l == labels
    assert labels_of(cell) == labels


def test_parse_bytes_and_arrays(spark):
    df = spark.createDataFrame([(bytearray(b"a\xffb"), [" x ", None, ""]), (bytearray(b"p|q"), None)], "b binary, a array<string>")
    out = df.select(parse_labels(F.col("b"), T.BinaryType()).alias("b"), parse_labels(F.col("a"), T.ArrayType(T.StringType())).alias("a")).collect()
    assert [list(r.b) for r in out] == [["ab"], ["p", "q"]]
    assert [list(r.a) for r in out] == [["x"], []]


@pytest.mark.parametrize("label, key", [
    ("Market Trends", "Market_Trends"), ("a / b", "a___b"), ("a/:b", "a_b"), ("  ", "Uncategorized"),
    ("x" * 250, "x" * 200), ('q"<>|?*x', "q_x"),
])
def test_category_key(spark, label, key):
    df = spark.createDataFrame([(label,)], "l string")
    assert df.select(category_key(F.col("l")).alias("k")).collect()[0].k == key == key_of(label)


def test_category_column_choice():
    assert find_category_column(["record_id", "Type", "TAGS"]) == "TAGS"
    assert find_category_column(["content_type", "url"]) is None
    assert find_category_column(["Category", "labels"]) == "Category"


def test_parse_labels_job_matches_model(spark, base_dir):
    want = {}
    for name, col in (("tagged_records", "TAGS"), ("asset_catalog", "Category")):
        for r in spark.read.parquet(f"{base_dir}/{name}.parquet").collect():
            want[(name, r[0])] = labels_of(r[col])
    got = {(r.table_name, r.row_id): list(r.labels) for r in split.parse_labels_job(spark, base_dir).collect()}
    assert got == want


def test_split_tables_by_category(spark, base_dir, tmp_out):
    tables = split.category_tables(spark, base_dir)
    split.split_tables(tables, tmp_out)
    for name, df in tables.items():
        col = find_category_column(df.columns)
        want = set()
        rows = df.collect()
        for r in rows:
            keys = {key_of(x) for x in labels_of(r[col])} or {"Uncategorized"}
            want |= {(k, r[0]) for k in keys}
        schema = T.StructType(df.schema.fields + [T.StructField("category_key", T.StringType()), T.StructField("shard", T.StringType())])
        back = spark.read.schema(schema).parquet(split.shard_path(spark, tmp_out, name))
        assert {(r.category_key, r[0]) for r in back.collect()} == want
        assert back.count() == len(want)
        # Columns come back unchanged.
        orig = {r[0]: tuple(r) for r in rows}
        for r in back.collect():
            assert tuple(r)[: len(df.columns)] == orig[r[0]]
    # A rerun on the same input gives the same shards.
    first = split.shard_path(spark, tmp_out, "tagged_records")
    before = sorted(map(tuple, spark.read.parquet(first).collect()))
    split.split_tables(tables, tmp_out)
    second = split.shard_path(spark, tmp_out, "tagged_records")
    assert second != first
    assert sorted(map(tuple, spark.read.parquet(second).collect())) == before
    # The earlier version is still there, untouched.
    assert sorted(map(tuple, spark.read.parquet(first).collect())) == before


def test_split_summary_counts_attempts(spark, base_dir):
    rows = split.split_summary_job(spark, base_dir).collect()
    per = {(r.category, r.table_name): r.n_rows for r in rows if r.table_name is not None}
    tot = {r.category: r.n_rows for r in rows if r.table_name is None}
    for cat, n in tot.items():
        assert n == sum(v for (c, _), v in per.items() if c == cat)
    want = {}
    for name, col in (("tagged_records", "TAGS"), ("asset_catalog", "Category")):
        for r in spark.read.parquet(f"{base_dir}/{name}.parquet").collect():
            for lab in labels_of(r[col]) or ["Uncategorized"]:
                want[(lab, name)] = want.get((lab, name), 0) + 1
    assert per == want


def test_scan_category_tables(spark, sf001):
    got = {r.table_name: r.category_column for r in split.scan_category_tables_job(spark, sf001).collect()}
    assert got["tagged_records"] == "TAGS" and got["asset_catalog"] == "Category"
    assert got["page_fetches"] is None and got["articles"] == "category"


def test_unknown_tables_are_found_and_a_second_source_keeps_the_first_ones_rows(spark, tmp_out):
    # Notes made up for the test, in a table that the library has no schema for.
    for source, rows in {"a": [(1, "Soil"), (2, None)], "b": [(1, "soil, Water")]}.items():
        spark.createDataFrame(rows, "note_id long, Genre string").write.parquet(f"{tmp_out}/{source}/notes.parquet")
        spark.range(3).write.parquet(f"{tmp_out}/{source}/numbers.parquet")
        tables = split.discover_tables(spark, f"{tmp_out}/{source}")
        assert list(tables) == ["notes", "numbers"]
        assert split.split_tables(tables, f"{tmp_out}/shards", source=source) == {"notes": "Genre"}
    schema = T.StructType(tables["notes"].schema.fields + [T.StructField("category_key", T.StringType())])
    read = lambda: sorted((r.category_key, r.note_id, r.Genre or "") for r in split.all_shards(spark, f"{tmp_out}/shards", "notes", schema).collect())
    want = sorted([("Soil", 1, "Soil"), ("Uncategorized", 2, ""), ("soil", 1, "soil, Water"), ("Water", 1, "soil, Water")])
    assert read() == want
    split.split_tables(tables, f"{tmp_out}/shards", source="b")
    assert read() == want


def test_all_tables_of_a_database_are_split_and_no_view(spark, tmp_out):
    """Table and column names are made up for the test."""
    database = f"found_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{tmp_out}'")
    spark.createDataFrame([("a|b", 1), ("b", 2), (None, 3)], "Topics string, `n rows` int").write.saveAsTable(f"{database}.notes")
    spark.createDataFrame([(1,), (1,)], "x int").write.saveAsTable(f"{database}.plain")
    spark.createDataFrame([], "x int").write.saveAsTable(f"{database}.empty")
    spark.sql(f"CREATE VIEW {database}.seen AS SELECT * FROM {database}.notes")
    spark.range(3).createOrReplaceTempView("passing")
    rows = {(r.table_name, r.category_column, r.category_key): r.n_rows for r in split.split_database(spark, database).collect()}
    assert rows == {("notes", "Topics", "a"): 1, ("notes", "Topics", "b"): 2, ("notes", "Topics", "Uncategorized"): 1, ("plain", None, "Uncategorized"): 2}
    spark.createDataFrame([("new",)], "type string").write.saveAsTable(f"{database}.added")
    assert split.split_database(spark, database).count() == 5


def test_a_version_taken_by_another_run_is_passed_over(spark, tmp_out):
    first, second = (V.new_attempt(tmp_out, 1) for _ in range(2))
    assert [split.commit_next(spark, tmp_out, a) for a in (first, second)] == [1, 2]
    assert V.version_path(spark, tmp_out, 2).endswith(second.rsplit("/", 1)[-1])


def test_labels_keep_their_place_in_the_cell(spark):
    df = spark.createDataFrame([(7, "b, a; b"), (8, None)], "id long, tags string")
    assert [tuple(r) for r in split.label_rows("t", df, "tags").orderBy("row_id", "pos").collect()] == [
        ("t", 7, 0, "b"), ("t", 7, 1, "a"), ("t", 7, 2, "b"), ("t", 8, 0, "Uncategorized")]
