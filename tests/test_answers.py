import os

from pyspark.sql import functions as F

from pulsegrid.operators import answer as A
from pulsegrid.plans import answers as plans


class CountingGenerator:
    """Test generator: records every prompt it is asked about in a local file."""

    def __init__(self, log_path):
        self.log_path = log_path

    def generate(self, prompts):
        with open(self.log_path, "a") as f:
            for _ in prompts:
                f.write("call\n")
        return [f"answer {len(p)}" for p in prompts]


def calls(path):
    return open(path).read().count("call") if os.path.exists(path) else 0


def test_answers_are_generated_once(spark, scratch):
    prompts = spark.createDataFrame([(1, "p one"), (2, "p two")], "query_id long, prompt string")
    gen = CountingGenerator(f"{scratch}/calls.log")
    store = f"{scratch}/answers"
    first = {r["query_id"]: r["answer"] for r in A.answers_once(prompts, gen, store).collect()}
    assert first == {1: "answer 5", 2: "answer 5"} and calls(gen.log_path) == 2
    again = {r["query_id"]: r["answer"] for r in A.answers_once(prompts, gen, store).collect()}
    assert again == first and calls(gen.log_path) == 2
    changed = prompts.withColumn("prompt", F.when(F.col("query_id") == 2, "p changed").otherwise(F.col("prompt")))
    A.answers_once(changed, gen, store).collect()
    assert calls(gen.log_path) == 3


def test_prompt_text(spark):
    df = spark.createDataFrame([("a\n\n---\n\nb", " why? ")], "context string, query string")
    text = df.select(A.build_prompt(F.col("context"), F.col("query"), "Do it.")).first()[0]
    assert text == "Do it.\n\nContext:\na\n\n---\n\nb\n\nQuestion:  why? \n\nAnswer:"


def test_context_joins_hits_in_rank_order(spark):
    hits = spark.createDataFrame([(1, 2, "second"), (1, 1, "first"), (2, 1, "only")],
                                 "query_id long, rank int, text string")
    got = {r["query_id"]: (r["hits"], r["context"]) for r in A.assemble_context(hits).collect()}
    assert got == {1: (2, "first\n\n---\n\nsecond"), 2: (1, "only")}


def test_answers_are_stored_with_their_sources(spark, scratch):
    """Made-up documents; a question without hits has no sources and the fixed answer."""
    docs = spark.createDataFrame(
        [(f"d{i}", f"card {i}", [float(i), 1.0], "summary", "prod", "web", "r1") for i in range(12)],
        "id string, text string, embedding array<float>, type string, environment string, service string, region string")
    questions = spark.createDataFrame(
        [(1, "why?", [3.0, 1.0], None, None, None, None, 5), (2, "who?", [3.0, 1.0], None, None, "nobody", None, 5), (3, " ", None, None, None, None, None, 5)],
        "query_id bigint, query string, embedding array<float>, type string, environment string, service string, region string, top_k int")
    docs.write.parquet(f"{scratch}/metric_documents.parquet")
    questions.write.parquet(f"{scratch}/questions.parquet")
    generator = CountingGenerator(f"{scratch}/calls.log")
    generator.name = f"made-up-{os.path.basename(scratch)}"
    got = {r.query_id: (r.source_ids, r.answer) for r in plans.question_answering(spark, scratch, generator).collect()}
    assert got[1][0] == ["d3", "d2", "d4", "d1", "d5"] and got[1][1].startswith("answer ")
    assert got[2] == ([], A.NO_DOCUMENTS_ANSWER) and set(got) == {1, 2} and calls(generator.log_path) == 1
    stored = spark.read.parquet(plans.answer_store(spark, generator)).collect()
    assert [(r.query_id, r.source_ids) for r in stored] == [(1, got[1][0])]
