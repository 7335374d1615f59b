"""Column names and declared schemas of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    FloatType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# A deployment of a metric: the grouping of baselines, daily comparisons and ids.
K4 = ["service", "environment", "region", "metric_name"]
# A series: a deployment of a metric with one unit and one labels text.
K6 = K4 + ["unit", "labels"]

RAW_SAMPLE_COLUMNS = [
    "timestamp", "date", "service", "environment", "region",
    "metric_name", "metric_value", "unit", "labels", "source_csv",
]
RAW_SAMPLES = StructType([StructField(c, StringType()) for c in RAW_SAMPLE_COLUMNS])

CLEAN_SAMPLES = StructType([
    StructField("timestamp", TimestampType()),
    StructField("date", DateType()),
    *[StructField(c, StringType()) for c in K4],
    StructField("metric_value", DoubleType()),
    StructField("unit", StringType()),
    StructField("labels", StringType()),
    StructField("source_csv", StringType()),
])

STAT_COLUMNS = ["min", "avg", "max", "p50", "p95", "volatility"]

WINDOW_HISTORY = StructType([
    *[StructField(c, StringType()) for c in K6],
    StructField("win_start", TimestampType()),
    StructField("win_end", TimestampType()),
    StructField("date", DateType()),
    *[StructField(c, DoubleType()) for c in STAT_COLUMNS],
    StructField("trend", StringType()),
])
WINDOW_HISTORY_COLUMNS = WINDOW_HISTORY.fieldNames()

DOCUMENTS = StructType([
    StructField("id", StringType()),
    StructField("text", StringType()),
    StructField("embedding", ArrayType(FloatType())),
    StructField("type", StringType()),
    *[StructField(c, StringType()) for c in ["service", "environment", "region", "metric_name", "unit"]],
    StructField("date", DateType()),
    StructField("labels", StringType()),
    StructField("source_csv", StringType()),
    StructField("win_start", TimestampType()),
    StructField("win_end", TimestampType()),
    StructField("zscore", DoubleType()),
    StructField("volatility", DoubleType()),
    StructField("is_sustained", BooleanType()),
    StructField("is_level_shift", BooleanType()),
    StructField("slo_breached", BooleanType()),
    *[StructField(c, DoubleType()) for c in ["mean", "p50", "p95", "max", "d1_pct", "d7_pct", "zscore_28d"]],
    StructField("trend", StringType()),
])
DOCUMENT_COLUMNS = DOCUMENTS.fieldNames()
# Documents before embedding: the stored columns without the vector.
DOCUMENT_TEXT_COLUMNS = [c for c in DOCUMENT_COLUMNS if c != "embedding"]

ANOMALY_METADATA = ["win_start", "win_end", "zscore", "volatility", "is_sustained", "is_level_shift", "slo_breached"]
SUMMARY_METADATA = ["mean", "p50", "p95", "max", "d1_pct", "d7_pct", "zscore_28d", "trend"]
COMMON_METADATA = ["type", "service", "environment", "region", "metric_name", "unit", "date", "labels", "source_csv"]

SLO_RULES = StructType([
    StructField("service", StringType()),
    StructField("metric_name", StringType()),
    StructField("field", StringType()),
    StructField("op", StringType()),
    StructField("target", DoubleType()),
    StructField("unit", StringType()),
])

QUESTIONS = StructType([
    StructField("query_id", LongType()),
    StructField("query", StringType()),
    StructField("type", StringType()),
    StructField("environment", StringType()),
    StructField("service", StringType()),
    StructField("region", StringType()),
    StructField("top_k", LongType()),
    StructField("embedding", ArrayType(FloatType())),
])

# Windows of single days: the history columns, the sample count and the export files.
DAY_WINDOWS = StructType(list(WINDOW_HISTORY.fields) + [StructField("n_samples", LongType()), StructField("source_files", StringType())])

_DAILY = [StructField("date", DateType()), *[StructField(c, StringType()) for c in K6], StructField("n_samples", LongType()),
          *[StructField(c, DoubleType()) for c in ["mean", "p50", "p95", "max"]]]
# One row per series and day, and the same with its comparisons, one per deployment and day.
DAILY_ROWS = StructType([*_DAILY, StructField("source_csv", StringType())])
SUMMARIES = StructType([*_DAILY, StructField("d1_pct", DoubleType()), StructField("d7_pct", DoubleType()), StructField("trend", StringType()),
                        *[StructField(c, DoubleType()) for c in ["roll_mean", "roll_std", "zscore_28d"]], StructField("source_csv", StringType())])

# Delivered CSV exports, a whole file in ``content``.
EXPORT_FILES = StructType([StructField("file_id", LongType()), StructField("file_name", StringType()), StructField("content", StringType())])
