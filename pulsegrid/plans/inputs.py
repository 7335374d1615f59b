"""The tables each job starts from, read with their cleaning rules applied."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsegrid.operators.windows import nan_to_null
from pulsegrid.schemas import STAT_COLUMNS
from pulsegrid.sources import samples as S
from pulsegrid.sources.tables import read_table


def raw_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.bind_raw(read_table(spark, tables_dir, "metric_samples"))


def clean_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.clean_samples(read_table(spark, tables_dir, "metric_samples"))


def series_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.series_samples(read_table(spark, tables_dir, "metric_samples"))


def window_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored windows with NaN statistics read as NULL."""
    return nan_to_null(read_table(spark, tables_dir, "window_history"), STAT_COLUMNS)


def slo_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "slo_rules")


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "metric_documents")


def doc_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "doc_batches")


def questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "questions")
