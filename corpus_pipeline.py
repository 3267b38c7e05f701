"""Turns raw documents into packed training sequences.

Five stages, each over all documents that the one before kept: quality rules, removal of shared
lines, removal of near duplicates, removal of documents that hold benchmark items, and packing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.llm.common import materialize, read_table
from memberlens.llm.decontamination import benchmark_matches
from memberlens.llm.line_dedup import drop_shared_lines
from memberlens.llm.packing import TOKENIZER_FILE, pack_documents
from memberlens.llm.quality_rules import quality_rules
from memberlens.llm.simhash_dedup import drop_near_duplicates


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality_rules(docs).where("kept").select(*docs.columns)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    changed = drop_shared_lines(docs)
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(*docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_near_duplicates(docs, words=3, max_bits=2)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    matches = benchmark_matches(docs, read_table(spark, sf_dir, "benchmark"))
    return matches.where(F.size("items") == 0).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", remove_shared_lines),
    ("near-duplicate removal", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed pieces of the ``documents`` table. Each stage's result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"pipeline/{name.replace(' ', '-')}")
    return docs
