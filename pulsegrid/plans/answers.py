"""Question-answering jobs: retrieval per question, context, prompt and one model answer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.operators import answer as A
from pulsegrid.operators import search as Q
from pulsegrid.plans import inputs
from pulsegrid.plans.search import batch_hits, live_questions
from pulsegrid.session import new_run_dir, shared_dir


def answer_store(spark: SparkSession, generator: A.Generator) -> str:
    """Stable folder of stored answers for one generator, below the shared folder."""
    return f"{shared_dir(spark)}/answers/{getattr(generator, 'name', type(generator).__name__)}"


def hits_with_text(spark: SparkSession, tables_dir: str, hits: DataFrame | None = None) -> DataFrame:
    hits = hits if hits is not None else batch_hits(spark, tables_dir)
    return hits.join(inputs.documents(spark, tables_dir).select("id", "text"), "id")


def assemble_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each question's hit texts joined in rank order."""
    return A.assemble_context(hits_with_text(spark, tables_dir)).drop("source_ids")


def prompts(spark: SparkSession, tables_dir: str, hits: DataFrame | None = None,
            instruction: str = A.DEFAULT_INSTRUCTION) -> DataFrame:
    ctx = A.assemble_context(hits_with_text(spark, tables_dir, hits))
    q = live_questions(spark, tables_dir).select("query_id", "query")
    return ctx.join(q, "query_id").select(
        "query_id", "hits", "source_ids", A.build_prompt(F.col("context"), F.col("query"), instruction).alias("prompt"))


def build_prompt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The filled answer prompt of every question with hits."""
    return prompts(spark, tables_dir).select("query_id", "prompt")


def generate_answers(spark: SparkSession, tables_dir: str, generator: A.Generator | None = None) -> DataFrame:
    """One model answer per prompt, stored once and reused on later runs."""
    generator = generator or A.ExtractiveGenerator()
    p = prompts(spark, tables_dir)
    answered = A.answers_once(p, generator, answer_store(spark, generator))
    return p.join(answered, "query_id").select("query_id", "prompt", "answer")


def answer_fallbacks(spark: SparkSession, tables_dir: str, use_model: bool = True,
                     model_configured: bool = True, notice: str = A.NOT_CONFIGURED_NOTICE,
                     generator: A.Generator | None = None) -> DataFrame:
    """Route of every non-blank question, with the generated answer where one is due."""
    generator = generator or A.ExtractiveGenerator()
    p = prompts(spark, tables_dir)
    routes = A.answer_routes(live_questions(spark, tables_dir), p, use_model, model_configured, notice)
    if not (use_model and model_configured):
        return routes
    due = p.join(routes.where(F.col("status") == "generated").select("query_id"), "query_id", "left_semi")
    answered = A.answers_once(due, generator, answer_store(spark, generator))
    return routes.join(answered.withColumnRenamed("answer", "_generated"), "query_id", "left").select(
        "query_id", "status", F.coalesce(F.col("answer"), F.col("_generated")).alias("answer"))


def _answer_table(spark: SparkSession, tables_dir: str, hits: DataFrame,
                  generator: A.Generator) -> DataFrame:
    # Hits are stored once so the sources, the prompts and the answers all see
    # the same retrieval and the collection is searched once.
    staged = new_run_dir(spark, "hits")
    hits.write.parquet(staged)
    hits = spark.read.schema(hits.schema).parquet(staged)
    live = live_questions(spark, tables_dir).select("query_id")
    p = prompts(spark, tables_dir, hits)
    answered = A.answers_once(p, generator, answer_store(spark, generator))
    out = live.join(p.select("query_id", "source_ids"), "query_id", "left").join(answered, "query_id", "left")
    return out.select(
        "query_id",
        F.coalesce(F.col("source_ids"), F.array().cast("array<string>")).alias("source_ids"),
        F.when(F.col("source_ids").isNull(), F.lit(A.NO_DOCUMENTS_ANSWER)).otherwise(F.col("answer")).alias("answer"))


def question_answering(spark: SparkSession, tables_dir: str, generator: A.Generator | None = None) -> DataFrame:
    """Answers with their sources for every non-blank question (own filters and k)."""
    return _answer_table(spark, tables_dir, batch_hits(spark, tables_dir), generator or A.ExtractiveGenerator())


def question_answering_k8(spark: SparkSession, tables_dir: str, generator: A.Generator | None = None) -> DataFrame:
    """Unfiltered retrieval of eight documents per question, then one answer."""
    hits = Q.nearest_documents(inputs.documents(spark, tables_dir), live_questions(spark, tables_dir),
                               8, use_filters=False)
    return _answer_table(spark, tables_dir, hits, generator or A.ExtractiveGenerator())
