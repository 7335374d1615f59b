"""Search jobs over the stored collection: encoders, filters and nearest documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.operators import embed as E
from pulsegrid.operators import retrieval
from pulsegrid.operators import search as Q
from pulsegrid.operators.documents import metadata_json
from pulsegrid.operators.hybrid import hybrid_hits
from pulsegrid.plans import inputs
from pulsegrid.session import new_run_dir
from pulsegrid.sources.documents import DocumentStore


def live_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Questions whose text is not blank."""
    return inputs.questions(spark, tables_dir).where(E.not_blank(F.col("query")))


def normalize_vector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored document and question vectors scaled to unit length."""
    docs = inputs.documents(spark, tables_dir).select(
        F.lit("document").alias("source"), F.col("id").alias("ref"), F.col("embedding").alias("vector"))
    qs = inputs.questions(spark, tables_dir).where(F.col("embedding").isNotNull()).select(
        F.lit("question").alias("source"), F.col("query_id").cast("string").alias("ref"),
        F.col("embedding").alias("vector"))
    return E.normalize(docs.unionByName(qs), "vector")


def embed_documents(spark: SparkSession, tables_dir: str, encoder: E.Encoder | None = None) -> DataFrame:
    """Every stored document's text encoded as a 384-wide unit vector."""
    return E.embed_documents(inputs.documents(spark, tables_dir), encoder)


def embed_questions(spark: SparkSession, tables_dir: str, encoder: E.Encoder | None = None) -> DataFrame:
    """Every non-blank question encoded with the documents' encoder.

    Fails when the encoder's width differs from the stored document vectors.
    """
    encoder = encoder or E.HashingEncoder()
    widths = inputs.documents(spark, tables_dir).agg(
        F.min(F.size("embedding")).alias("lo"), F.max(F.size("embedding")).alias("hi")).first()
    for width in {widths["lo"], widths["hi"]} - {None}:
        if width != encoder.width:
            raise ValueError(f"question encoder width {encoder.width} differs from document width {width}")
    return E.embed_questions(inputs.questions(spark, tables_dir), encoder)


def metadata_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of stored documents passing each question's filters."""
    return Q.filter_match_counts(inputs.documents(spark, tables_dir), inputs.questions(spark, tables_dir))


def vector_topk(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ten nearest stored documents of every question vector, no filters."""
    return Q.nearest_documents(inputs.documents(spark, tables_dir), inputs.questions(spark, tables_dir),
                               k, use_filters=False)


def filtered_topk(spark: SparkSession, tables_dir: str, k: int = 6) -> DataFrame:
    """The six nearest documents among those passing each question's filters."""
    return Q.nearest_documents(inputs.documents(spark, tables_dir), inputs.questions(spark, tables_dir),
                               k, use_filters=True)


def batch_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.nearest_documents(inputs.documents(spark, tables_dir), live_questions(spark, tables_dir),
                               Q.clamp_k(F.col("top_k")), use_filters=True)


def batch_topk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each non-blank question's own filters and result count (10 by default, 5 to 50)."""
    return batch_hits(spark, tables_dir)


def hybrid_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each non-blank question's best documents by its exact words and its vector together."""
    return hybrid_hits(inputs.documents(spark, tables_dir), live_questions(spark, tables_dir), Q.clamp_k(F.col("top_k")))


def retrieval_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each question finds the documents it names, and whether its filters or the ranking are at fault."""
    return retrieval.retrieval_quality(inputs.documents(spark, tables_dir), live_questions(spark, tables_dir),
                                       batch_hits(spark, tables_dir), Q.clamp_k(F.col("top_k")))


def search_texts(collection: DocumentStore, questions: DataFrame, encoder: E.Encoder | None = None) -> DataFrame:
    """Search a collection with question texts: ``query_id, rank, id, distance, content``.

    Questions are encoded here, so the collection must say that the same ``encoder`` filled
    it; otherwise :class:`~pulsegrid.operators.embed.ForeignEncoder` is raised. Blank
    questions are skipped; filters and ``top_k`` are each question's own.
    """
    encoder = encoder or E.HashingEncoder()
    E.require_encoder(encoder, collection.recorded_encoder())
    asked = E.with_embeddings(questions.where(E.not_blank(F.col("query"))), encoder, text="query")
    documents = collection.scan()
    hits = Q.nearest_documents(documents, asked, Q.clamp_k(F.col("top_k")), use_filters=True)
    return hits.join(documents.select("id", F.col("text").alias("content")), "id").select("query_id", "rank", "id", "distance", "content")


def text_search(spark: SparkSession, tables_dir: str, encoder: E.Encoder | None = None) -> DataFrame:
    """All questions, searched by their text in a copy of the collection that the same encoder filled."""
    encoder = encoder or E.HashingEncoder()
    collection = DocumentStore(spark, new_run_dir(spark, "collection"))
    collection.write_all(E.with_embeddings(inputs.documents(spark, tables_dir), encoder))
    collection.record_encoder(E.fingerprint(encoder))
    return search_texts(collection, inputs.questions(spark, tables_dir), encoder)


def search_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search hits with display title, content and metadata JSON, in rank order."""
    docs = inputs.documents(spark, tables_dir)
    docs = docs.select("id", "text", "type", "service", "metric_name", "date",
                       metadata_json(docs).alias("metadata"))
    hits = batch_hits(spark, tables_dir).join(docs, "id")
    title = F.concat(F.col("rank").cast("string"), F.lit(". "), F.upper(F.col("type")), F.lit(" — "),
                     F.col("service"), F.lit(" "), F.col("metric_name"), F.lit(" — "),
                     F.date_format(F.col("date"), "yyyy-MM-dd"))
    return hits.select("query_id", "rank", title.alias("title"), F.col("text").alias("content"),
                       "metadata").orderBy("query_id", "rank")


def approximate_topk(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Ten nearest documents per question among those in the cells around it."""
    return Q.approximate_nearest(inputs.documents(spark, tables_dir), inputs.questions(spark, tables_dir), k)


_FILTERS_SQL = """
  (q.type IS NULL OR q.type = 'any' OR d.type = q.type)
  AND (q.environment IS NULL OR q.environment = 'any' OR d.environment = q.environment)
  AND (q.service IS NULL OR q.service = '' OR d.service = q.service)
  AND (q.region IS NULL OR q.region = '' OR d.region = q.region)"""

_DISTANCE_SQL = "list_sum(list_transform(list_zip(q.embedding, d.embedding), lambda p: (p[1]::DOUBLE - p[2]::DOUBLE) ** 2))"

# DuckDB statements of the search jobs, brute force over every question-document pair.
METADATA_FILTER_SQL = f"""
SELECT q.query_id, count(d.id) AS matches
FROM questions q LEFT JOIN metric_documents d ON {_FILTERS_SQL}
GROUP BY q.query_id
"""

VECTOR_TOPK_SQL = f"""
SELECT * FROM (
  SELECT q.query_id, CAST(row_number() OVER (PARTITION BY q.query_id ORDER BY {_DISTANCE_SQL}, d.id) AS INTEGER) AS rank,
         d.id, {_DISTANCE_SQL} AS distance
  FROM questions q, metric_documents d WHERE q.embedding IS NOT NULL) WHERE rank <= 10
"""

FILTERED_TOPK_SQL = f"""
SELECT * FROM (
  SELECT q.query_id, CAST(row_number() OVER (PARTITION BY q.query_id ORDER BY {_DISTANCE_SQL}, d.id) AS INTEGER) AS rank,
         d.id, {_DISTANCE_SQL} AS distance
  FROM questions q JOIN metric_documents d ON {_FILTERS_SQL}
  WHERE q.embedding IS NOT NULL) WHERE rank <= 6
"""

BATCH_TOPK_SQL = f"""
SELECT query_id, rank, id, distance FROM (
  SELECT q.query_id, CAST(row_number() OVER (PARTITION BY q.query_id ORDER BY {_DISTANCE_SQL}, d.id) AS INTEGER) AS rank,
         d.id, {_DISTANCE_SQL} AS distance,
         least(greatest(coalesce(q.top_k, 10), 5), 50) AS k
  FROM questions q JOIN metric_documents d ON {_FILTERS_SQL}
  WHERE NOT regexp_full_match(q.query, '\\s*') AND q.embedding IS NOT NULL) WHERE rank <= k
"""

HYBRID_SEARCH_SQL = f"""
WITH docs AS (SELECT *, list_transform(regexp_extract_all(coalesce(text, ''), '[\\p{{L}}\\p{{Nd}}_-]+'), lambda w: lower(w)) AS words FROM metric_documents),
size AS (SELECT count(*) AS docs, avg(len(words)) AS average FROM docs),
held AS (SELECT id, word, count(*) AS f, any_value(len(words)) AS length FROM (SELECT id, words, unnest(words) AS word FROM docs) GROUP BY id, word),
holders AS (SELECT word, count(*) AS n FROM held GROUP BY word),
asked AS (SELECT *, least(greatest(coalesce(top_k, 10), 5), 50) AS k FROM questions WHERE NOT regexp_full_match(query, '\\s*')),
terms AS (SELECT DISTINCT query_id, lower(unnest(regexp_extract_all(query, '[\\p{{L}}\\p{{Nd}}_-]+'))) AS word FROM asked),
sums AS (SELECT query_id, id, sum(ln(1 + (docs - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * length / average)) AS total
         FROM terms JOIN held USING (word) JOIN holders USING (word), size GROUP BY query_id, id),
pairs AS (SELECT q.query_id, q.k, d.id, coalesce(total, 0) AS total, coalesce(1 - {_DISTANCE_SQL} / 2, 0) AS vector
          FROM asked q JOIN docs d ON {_FILTERS_SQL} LEFT JOIN sums s ON s.query_id = q.query_id AND s.id = d.id),
scaled AS (SELECT *, coalesce(total / nullif(max(total) OVER (PARTITION BY query_id), 0), 0) AS lexical FROM pairs)
SELECT query_id, rank, id, (lexical + vector) / 2 AS score, lexical, vector FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY query_id ORDER BY floor((lexical + vector) / 2 * 1e9 + 0.5) DESC, id) AS INTEGER) AS rank FROM scaled)
WHERE rank <= k
"""

_NAMED_SQL = "regexp_matches(query, '(^|[^A-Za-z0-9_-])' || regexp_escape({}) || '($|[^A-Za-z0-9_-])')"

RETRIEVAL_QUALITY_SQL = f"""
WITH asked AS (SELECT *, CAST(least(greatest(coalesce(top_k, 10), 5), 50) AS INTEGER) AS k FROM questions WHERE NOT regexp_full_match(query, '\\s*')),
days AS (SELECT DISTINCT query_id, day FROM (SELECT query_id, query, substr(query, CAST(unnest(generate_series(1, length(query))) AS BIGINT), 10) AS day FROM asked)
         WHERE regexp_full_match(day, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_cast(day AS DATE) IS NOT NULL AND {_NAMED_SQL.format("day")}),
named AS (
  SELECT q.*, (SELECT coalesce(list(DISTINCT service), []) FROM metric_documents WHERE trim(service) <> '' AND {_NAMED_SQL.format("service")}) AS services,
         (SELECT coalesce(list(DISTINCT metric_name), []) FROM metric_documents WHERE trim(metric_name) <> '' AND {_NAMED_SQL.format("metric_name")}) AS metrics,
         (SELECT coalesce(list(CAST(day AS DATE)), []) FROM days WHERE days.query_id = q.query_id) AS dates FROM asked q),
pairs AS (
  SELECT q.query_id, q.k, h.rank, d.id IS NOT NULL AS fits, coalesce({_FILTERS_SQL}, false) AS passes
  FROM (FROM named WHERE len(services) + len(metrics) + len(dates) > 0) q LEFT JOIN metric_documents d
    ON (len(services) = 0 OR list_contains(services, d.service)) AND (len(metrics) = 0 OR list_contains(metrics, d.metric_name))
       AND (len(dates) = 0 OR list_contains(dates, d.date))
  LEFT JOIN ({BATCH_TOPK_SQL}) h ON h.query_id = q.query_id AND h.id = d.id),
counted AS (SELECT query_id, k, count(*) FILTER (WHERE fits) AS relevant, count(*) FILTER (WHERE fits AND passes) AS reachable,
                   count(rank) AS found, min(rank) AS first_rank FROM pairs GROUP BY ALL)
SELECT *, CASE WHEN reachable > 0 THEN found / least(k, reachable) END AS recall FROM counted
"""
