"""Prepare a training corpus from a ``documents`` table, stage by stage.

Each stage takes (spark, docs, base_dir) and returns the documents it keeps, columns unchanged;
the last returns them tokenised.  Between stages the documents are written as Parquet and read
again, so a stage never repeats the work of those before it, whatever executors are lost.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sievecraft.llm.bpe import tokenized
from sievecraft.llm.exact_dedup import drop_exact_copies
from sievecraft.llm.language_id import drop_unidentified
from sievecraft.llm.mixing import repeat_to_targets
from sievecraft.llm.simhash import drop_near_copies
from sievecraft.sources.tables import materialize, read_table


def identify_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop texts in no language."""
    return drop_unidentified(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_exact_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat or leave out documents until sources have their target sizes."""
    return repeat_to_targets(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every document, with its id and source."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return tokenized(docs, path).select(F.col("row.doc_id").alias("doc_id"), F.col("row.source").alias("source"), "n_tokens", "ids")


STAGES = [
    ("language ID", identify_language),
    ("exact dedup", remove_exact_copies),
    ("SimHash near-dedup", remove_near_copies),
    ("mixing sources to target weights", mix_sources),
    ("BPE encoding and decoding", encode_tokens),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; the tokenised corpus."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, base_dir), "corpus-" + name.lower().replace(" ", "-"))
    return docs
