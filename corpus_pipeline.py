"""From raw documents to packed training sequences, in five stages.

Each stage is stored before the next one reads it, so a lost executor or a stopped run costs
one stage at most. ``python corpus_pipeline.py TABLES_DIR`` runs them on the tables there.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from demandcast.llm.exact_copies import drop_copies
from demandcast.llm.mixing import take_mixture
from demandcast.llm.near_copies import drop_near_copies
from demandcast.llm.packing import pack_documents
from demandcast.llm.quality import keep_good_documents
from demandcast.llm.texts import documents, stored, tokenizer_file


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules and come from trusted hosts."""
    return keep_good_documents(docs)


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_copies(docs, in_files=True)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs, in_files=True)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in the proportions wanted of their sources, some of them twice."""
    return take_mixture(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of documents that make up each training sequence."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality_rules", good_documents),
    ("exact_copies", without_copies),
    ("near_copies", without_near_copies),
    ("source_mixture", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).groupBy().count().show()
