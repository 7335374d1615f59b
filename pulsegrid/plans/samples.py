"""Jobs over raw samples: cleaning, the quarantine and per-column parsing reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.functions.parsing import parse_timestamp as parse_ts
from pulsegrid.functions.parsing import parse_value as parse_val
from pulsegrid.functions.text import date_text, labels_text as render_labels
from pulsegrid.plans import inputs
from pulsegrid.session import new_run_dir
from pulsegrid.sources import exports
from pulsegrid.sources import samples as S
from pulsegrid.sources.tables import read_table


def clean_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable samples with parsed time and value, UTC date and filled labels."""
    return inputs.clean_samples(spark, tables_dir)


def sample_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row that cleaning drops, unchanged as text, with the reason.

    The rows are stored beside the clean samples, in the shared folder.
    """
    stored_at = new_run_dir(spark, "samples")
    S.store_samples(inputs.raw_samples(spark, tables_dir), stored_at)
    return S.read_stored_quarantine(spark, stored_at)


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean samples of all delivered CSV exports, each file read by its own header.

    Stores, in the shared folder, the lines whose time or value fails beside the clean
    samples, and a report of the files that give none at all.
    """
    files = read_table(spark, tables_dir, "export_files")
    stored_at = new_run_dir(spark, "exports")
    S.store_samples(exports.delivered_samples(files), f"{stored_at}/samples")
    clean = S.read_stored_clean(spark, f"{stored_at}/samples", "file_id")
    exports.file_report(files).join(clean, "file_id", "left_anti").write.parquet(f"{stored_at}/files_without_samples")
    return clean.select("file_id", *S.CLEAN_COLUMNS)


def parse_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each distinct time text parses, and how many rows carry it."""
    raw = inputs.raw_samples(spark, tables_dir)
    return (raw.groupBy(F.col("timestamp").alias("timestamp_text"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select("timestamp_text", parse_ts(F.col("timestamp_text")).alias("parsed"), "rows"))


def parse_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each distinct value text parses, and how many rows carry it."""
    raw = inputs.raw_samples(spark, tables_dir)
    return (raw.groupBy(F.col("metric_value").alias("value_text"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select("value_text", parse_val(F.col("value_text")).alias("value"), "rows"))


def derive_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exporter's date text against the UTC date of the parsed instant."""
    parsed = S.with_parsed(inputs.raw_samples(spark, tables_dir))
    clean = parsed.where(F.col("_ts").isNotNull() & F.col("_value").isNotNull())
    out = (clean.groupBy(F.col("date").alias("raw_date"), F.to_date("_ts").alias("date"))
           .agg(F.count(F.lit(1)).alias("rows")))
    agrees = F.coalesce(F.col("raw_date") == date_text(F.col("date")), F.lit(False))
    return out.select("raw_date", "date", "rows", agrees.alias("agrees"))


def fill_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct labels of usable samples after NULL became the empty string."""
    clean = inputs.clean_samples(spark, tables_dir)
    return clean.groupBy("labels").agg(F.count(F.lit(1)).alias("rows"))


def add_provenance(spark: SparkSession, tables_dir: str,
                   file_name: str = "metric_samples.parquet") -> DataFrame:
    """Export file of each usable sample, the read file's name where none is given."""
    clean = S.with_provenance(inputs.clean_samples(spark, tables_dir), file_name)
    return clean.groupBy("provenance").agg(F.count(F.lit(1)).alias("rows"))


def drop_null_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable samples whose five text keys are all present."""
    return inputs.series_samples(spark, tables_dir)


def labels_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display text of every distinct labels value."""
    clean = inputs.clean_samples(spark, tables_dir)
    return clean.select("labels").distinct().select("labels", render_labels(F.col("labels")).alias("labels_text"))


# DuckDB statement of the parsing rules: every raw row with its parsed instant (ts) and value (v).
PARSED_SAMPLES_SQL = r"""
WITH parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(timestamp, '(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?')
      THEN timezone('UTC', try_cast(
        regexp_extract(timestamp, '^(\d{4}-\d{2}-\d{2})', 1) || ' '
        || regexp_extract(timestamp, '^\d{4}-\d{2}-\d{2}[T ](\d{2}:\d{2}:\d{2})', 1)
        || coalesce(nullif(regexp_extract(timestamp, '(\.\d{1,6})\d*(Z|[+-]\d{2}:\d{2})?$', 1), ''), '')
        || CASE WHEN regexp_extract(timestamp, '([+-]\d{2}:\d{2})$', 1) = '' THEN '+00:00'
                ELSE regexp_extract(timestamp, '([+-]\d{2}:\d{2})$', 1) END
        AS TIMESTAMPTZ)) END AS ts,
    CASE WHEN metric_value = 'inf' THEN 'inf'::DOUBLE
         WHEN metric_value = '-inf' THEN '-inf'::DOUBLE
         WHEN regexp_full_match(metric_value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
           THEN try_cast(metric_value AS DOUBLE) END AS v
  FROM metric_samples
)
"""

# DuckDB statement of the cleaning rules, an independent check of clean_samples.
CLEAN_SAMPLES_SQL = PARSED_SAMPLES_SQL + """
SELECT ts AS timestamp, CAST(ts AS DATE) AS date, service, environment, region, metric_name,
       v AS metric_value, unit, coalesce(labels, '') AS labels, source_csv
FROM parsed WHERE ts IS NOT NULL AND v IS NOT NULL
"""

PARSE_TIMESTAMP_SQL = PARSED_SAMPLES_SQL + """
SELECT timestamp AS timestamp_text, any_value(ts) AS parsed, count(*) AS rows FROM parsed GROUP BY timestamp
"""

DERIVE_DATE_SQL = PARSED_SAMPLES_SQL + """
SELECT date AS raw_date, CAST(ts AS DATE) AS date, count(*) AS rows,
       coalesce(date = strftime(CAST(ts AS DATE), '%Y-%m-%d'), false) AS agrees
FROM parsed WHERE ts IS NOT NULL AND v IS NOT NULL GROUP BY ALL
"""

LABELS_TEXT_SQL = PARSED_SAMPLES_SQL + r"""
SELECT labels, CASE WHEN regexp_full_match(labels,
         '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')
       THEN 'none' ELSE labels END AS labels_text
FROM (SELECT DISTINCT coalesce(labels, '') AS labels FROM parsed WHERE ts IS NOT NULL AND v IS NOT NULL)
"""

SAMPLE_QUARANTINE_SQL = r"""
WITH parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(timestamp, '(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?')
      THEN try_cast(
        regexp_extract(timestamp, '^(\d{4}-\d{2}-\d{2})', 1) || ' '
        || regexp_extract(timestamp, '^\d{4}-\d{2}-\d{2}[T ](\d{2}:\d{2}:\d{2})', 1)
        || CASE WHEN regexp_extract(timestamp, '([+-]\d{2}:\d{2})$', 1) = '' THEN '+00:00'
                ELSE regexp_extract(timestamp, '([+-]\d{2}:\d{2})$', 1) END
        AS TIMESTAMPTZ) END AS ts,
    CASE WHEN metric_value IN ('inf', '-inf') THEN 1.0
         WHEN regexp_full_match(metric_value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
           THEN try_cast(metric_value AS DOUBLE) END AS v
  FROM metric_samples
)
SELECT timestamp, date, service, environment, region, metric_name, metric_value, unit, labels, source_csv,
       CASE WHEN ts IS NULL THEN 'timestamp' ELSE 'metric_value' END AS reason
FROM parsed WHERE ts IS NULL OR v IS NULL
"""


PARSE_VALUE_SQL = r"""
SELECT metric_value AS value_text,
       CASE WHEN metric_value = 'inf' THEN 'inf'::DOUBLE WHEN metric_value = '-inf' THEN '-inf'::DOUBLE
            WHEN regexp_full_match(metric_value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
              THEN try_cast(metric_value AS DOUBLE) END AS value,
       count(*) AS rows
FROM metric_samples GROUP BY metric_value
"""

FILL_LABELS_SQL = f"SELECT labels, count(*) AS rows FROM ({CLEAN_SAMPLES_SQL}) GROUP BY labels"

ADD_PROVENANCE_SQL = (f"SELECT coalesce(source_csv, 'metric_samples.parquet') AS provenance, count(*) AS rows "
                      f"FROM ({CLEAN_SAMPLES_SQL}) GROUP BY ALL")

DROP_NULL_KEYS_SQL = (f"SELECT * FROM ({CLEAN_SAMPLES_SQL}) WHERE service IS NOT NULL AND environment IS NOT NULL "
                      "AND region IS NOT NULL AND metric_name IS NOT NULL AND unit IS NOT NULL")
