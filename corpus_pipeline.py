"""Turn raw documents into packed training sequences.

Each stage takes what the one before it kept. All but the last return documents with their
original columns; the last returns the pieces of text as token ids with their places in
the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsegrid.llm import decontaminate, language, linedup, neardup, packing
from pulsegrid.llm.staging import Staging
from pulsegrid.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a recognisable language."""
    return language.keep_identified(docs, language.piece_vocabulary())


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut lines that repeat an earlier one; documents left without words go."""
    return linedup.drop_repeated_lines(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return neardup.drop_near_duplicates(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontaminate.decontaminate(docs, read_table(spark, tables_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 4096 tokens."""
    return packing.pack_documents(docs, packing.word_tokenizer())


STAGES = [
    ("language identification", identify_language),
    ("line deduplication", remove_repeated_lines),
    ("near-duplicate removal", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written before the next stage reads it."""
    staging = Staging(spark, "corpus-pipeline")
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = staging.put(stage(spark, docs, tables_dir))
    return STAGES[-1][1](spark, docs, tables_dir)
