"""Jobs rendering documents: cards, ids, document tables, counts and metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.functions.text import date_text, iso_time
from pulsegrid.operators import documents as Doc
from pulsegrid.operators import detect as D
from pulsegrid.plans import daily, inputs
from pulsegrid.operators import rollups as R
from pulsegrid.operators import windows as W
from pulsegrid.plans.detection import history_baseline, scored
from pulsegrid.schemas import K4, K6


def events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.flagged(scored(spark, tables_dir))


def anomaly_card(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The card text of every flagged window."""
    return events(spark, tables_dir).select(*K6, "win_start", Doc.anomaly_card().alias("text"))


def summary_card(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The card text of every daily summary row."""
    return daily.summaries(spark, tables_dir).select("date", *K4, Doc.summary_card().alias("text"))


def document_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deterministic ids of anomaly and summary documents."""
    a = events(spark, tables_dir).select(
        F.lit("anomaly").alias("type"), *K6, "date", "win_start", Doc.anomaly_id().alias("id"))
    s = daily.summaries(spark, tables_dir).select(
        F.lit("summary").alias("type"), *K6, "date", F.lit(None).cast("timestamp").alias("win_start"),
        Doc.summary_id().alias("id"))
    return a.unionByName(s)


def iso_time_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ISO-8601 text of stored anomaly window times and dates."""
    docs = inputs.documents(spark, tables_dir).where(F.col("type") == "anomaly")
    return docs.select("id", iso_time(F.col("win_start")).alias("win_start_text"),
                       iso_time(F.col("win_end")).alias("win_end_text"),
                       date_text(F.col("date")).alias("date_text"))


def anomaly_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Doc.anomaly_documents(events(spark, tables_dir))


def summary_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Doc.summary_documents(daily.summaries(spark, tables_dir))


def anomaly_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One document per flagged window, before id de-duplication."""
    return anomaly_docs(spark, tables_dir).select(*Doc.ANOMALY_DOC_COLUMNS)


def summary_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One document per daily summary row."""
    return summary_docs(spark, tables_dir).select(*Doc.SUMMARY_DOC_COLUMNS)


def union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both document types from one scan of the samples (hourly and daily grains together)."""
    hourly, rollup = W.hourly_and_daily(inputs.series_samples(spark, tables_dir))
    scored_windows = D.score_windows(W.dense_windows(hourly), history_baseline(spark, tables_dir),
                                     inputs.slo_rules(spark, tables_dir))
    return Doc.union_documents(Doc.anomaly_documents(D.flagged(scored_windows)),
                               Doc.summary_documents(R.summaries_from_rollup(rollup)))


def document_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anomaly and summary documents in one table."""
    return union(spark, tables_dir)


def document_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One document per id before embedding."""
    return Doc.dedup_documents(union(spark, tables_dir)).select("id", "type", "unit", "labels", "text")


def ingest_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents per type, counted before id de-duplication."""
    return Doc.count_by_type(union(spark, tables_dir))


def metadata_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored document's metadata as one JSON object."""
    docs = inputs.documents(spark, tables_dir)
    return docs.select("id", Doc.metadata_json(docs).alias("metadata"))


# DuckDB statement of the ISO time text of stored anomaly documents.
ISO_TIME_TEXT_SQL = """
SELECT id, strftime(timezone('UTC', win_start), '%Y-%m-%dT%H:%M:%S+00:00') AS win_start_text,
       strftime(timezone('UTC', win_end), '%Y-%m-%dT%H:%M:%S+00:00') AS win_end_text,
       strftime(date, '%Y-%m-%d') AS date_text
FROM metric_documents WHERE type = 'anomaly'
"""
