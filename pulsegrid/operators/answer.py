"""Question answering over search hits: context, prompt, model call and fallbacks.

A generator is any object with ``generate(prompts) -> list[str]`` that answers
at temperature 0. It is called from Arrow-batched Python tasks, only for
questions that have hits and a configured model, and each answer is stored
with a hash of its prompt: a later run reuses stored answers instead of
calling the model again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import Protocol

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

CONTEXT_SEPARATOR = "\n\n---\n\n"
DEFAULT_INSTRUCTION = (
    "Answer the question using only the context below about service metrics, anomalies and "
    "daily summaries. If the context is not relevant, say so briefly. Be concise and factual."
)
NO_DOCUMENTS_ANSWER = "No relevant documents were found to answer your question."
NOT_CONFIGURED_NOTICE = (
    "No language model is configured; showing the retrieved documents without a generated answer."
)


class Generator(Protocol):
    """Answers prompts. A ``name`` that tells models and their settings apart keeps their stored answers apart."""

    def generate(self, prompts: list[str]) -> list[str]: ...


class ExtractiveGenerator:
    """Offline stand-in for a language model: answers with the headline of the first context card.

    Deterministic (temperature 0 by construction); replace it with a client of
    a hosted or local model that implements ``generate``.
    """

    _context = re.compile(r"Context:\n(.*?)(?:\n\n---\n\n|\n\nQuestion: )", re.S)

    def generate(self, prompts: list[str]) -> list[str]:
        out = []
        for p in prompts:
            m = self._context.search(p or "")
            first = m.group(1).split("\n", 1)[0] if m else ""
            out.append(f"Most relevant finding: {first}" if first else NO_DOCUMENTS_ANSWER)
        return out


def assemble_context(hits: DataFrame) -> DataFrame:
    """Per question: hit texts in ascending rank joined by a separator, their count and their ids.

    ``hits`` has ``query_id, rank, text``, and ``id`` where the sources matter; a question holds at most k hits, so
    the per-question list is bounded by the largest k.
    """
    source = F.col("id") if "id" in hits.columns else F.lit(None).cast("string").alias("id")
    ordered = F.array_sort(F.collect_list(F.struct("rank", source, "text")))
    return hits.groupBy("query_id").agg(ordered.alias("_hits")).select(
        "query_id",
        F.size("_hits").cast("int").alias("hits"),
        F.array_join(F.transform("_hits", lambda h: h["text"]), CONTEXT_SEPARATOR).alias("context"),
        F.transform("_hits", lambda h: h["id"]).alias("source_ids"),
    )


def build_prompt(context: Column, query: Column, instruction: str = DEFAULT_INSTRUCTION) -> Column:
    return F.concat(F.lit(instruction + "\n\nContext:\n"), context, F.lit("\n\nQuestion: "), query,
                    F.lit("\n\nAnswer:"))


ANSWERS = StructType([
    StructField("query_id", LongType()),
    StructField("prompt_hash", StringType()),
    StructField("answer", StringType()),
    StructField("source_ids", ArrayType(StringType())),
])


def generate_answers(prompts: DataFrame, generator: Generator) -> DataFrame:
    """One model call per prompt row: ``(query_id, prompt_hash, answer, source_ids)``.

    ``source_ids`` are the documents that the prompt's context quotes, in rank order.
    """

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if pdf.empty:
                continue
            answers = generator.generate(pdf["prompt"].tolist())
            if len(answers) != len(pdf):
                raise ValueError("generator returned a different number of answers than prompts")
            yield pd.DataFrame({"query_id": pdf["query_id"], "prompt_hash": pdf["prompt_hash"],
                                "answer": list(answers), "source_ids": pdf["source_ids"]})

    return prompts.select("query_id", "prompt_hash", "prompt", "source_ids").mapInPandas(call, ANSWERS)


def prompt_hash(prompt: Column) -> Column:
    return F.sha2(prompt, 256)


def answers_once(prompts: DataFrame, generator: Generator, store_path: str) -> DataFrame:
    """Answers for ``prompts``, calling the model only for prompts not answered before.

    Stored answers live in ``store_path`` with their sources, keyed by query and prompt hash. New
    answers are written once (append) and then read back, so retried or
    repeated reads of the result never call the model again.
    """
    spark = prompts.sparkSession
    keyed = prompts.withColumn("prompt_hash", prompt_hash(F.col("prompt")))
    if "source_ids" not in prompts.columns:
        keyed = keyed.withColumn("source_ids", F.lit(None).cast("array<string>"))
    try:
        stored = spark.read.schema(ANSWERS).parquet(store_path)
    except AnalysisException as exc:
        # The store does not exist before the first run.
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        stored = spark.createDataFrame([], ANSWERS)
    missing = keyed.join(stored.select("query_id", "prompt_hash"), ["query_id", "prompt_hash"], "left_anti")
    generate_answers(missing, generator).write.mode("append").parquet(store_path)
    # Two runs racing on one prompt may both store it; either answer serves.
    fresh = spark.read.schema(ANSWERS).parquet(store_path).dropDuplicates(["query_id", "prompt_hash"])
    return keyed.join(fresh, ["query_id", "prompt_hash"], "left").select("query_id", "answer")


def answer_routes(questions: DataFrame, contexts: DataFrame, use_model: bool,
                  model_configured: bool, notice: str = NOT_CONFIGURED_NOTICE) -> DataFrame:
    """Route of each question: generated, no_documents, not_configured or off.

    Returns ``query_id, status, answer`` where ``answer`` is NULL for
    'generated' rows (filled by the model) and 'off' rows.
    """
    q = questions.select("query_id").join(contexts.select("query_id", "hits"), "query_id", "left")
    has_hits = F.coalesce(F.col("hits"), F.lit(0)) > 0
    if not use_model:
        status, answer = F.lit("off"), F.lit(None).cast("string")
    elif not model_configured:
        status, answer = F.lit("not_configured"), F.lit(notice)
    else:
        status = F.when(has_hits, F.lit("generated")).otherwise(F.lit("no_documents"))
        answer = F.when(has_hits, F.lit(None).cast("string")).otherwise(F.lit(NO_DOCUMENTS_ANSWER))
    return q.select("query_id", status.alias("status"), answer.alias("answer"))
