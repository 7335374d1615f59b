"""Jobs producing window tables: observed and dense windows, trend and history I/O."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.config import DEFAULT, Settings
from pulsegrid.operators import windows as W
from pulsegrid.operators.baseline import history_range
from pulsegrid.plans import inputs
from pulsegrid.plans.samples import CLEAN_SAMPLES_SQL
from pulsegrid.schemas import K6, STAT_COLUMNS, WINDOW_HISTORY_COLUMNS

OBSERVED_STATS = ["n_samples", "min", "avg", "max"]
DENSE_OUTPUT = K6 + ["win_start", "win_end", "date", "n_samples"] + STAT_COLUMNS


def observed(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT,
             approximate: bool = False) -> DataFrame:
    return W.observed_windows(inputs.series_samples(spark, tables_dir), settings, approximate)


def dense(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    return W.dense_windows(observed(spark, tables_dir, settings), settings)


def window_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly count, min, mean and max per series, observed windows only."""
    return observed(spark, tables_dir).select(
        *K6, "win_start", "win_end", "date", *OBSERVED_STATS)


def window_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact, linearly interpolated hourly median and 95th percentile per series."""
    return observed(spark, tables_dir).select(*K6, "win_start", "p50", "p95")


def window_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample standard deviation of each series-hour."""
    return observed(spark, tables_dir).select(*K6, "win_start", "volatility")


def approximate_window_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opt-in bounded-memory hourly median and 95th percentile (1 % rank error at most)."""
    return observed(spark, tables_dir, approximate=True).select(
        *K6, "win_start", "n_samples", "p50", "p95")


def gap_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense hourly table per series, empty hours with NULL statistics."""
    return dense(spark, tables_dir).select(*DENSE_OUTPUT)


def window_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """up / down / flat against the previous hour of the series."""
    return dense(spark, tables_dir).select(*K6, "win_start", "avg", "trend")


def fifteen_minute_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dense table with trend at 15-minute granularity."""
    return dense(spark, tables_dir, DEFAULT.with_window(15)).select(*DENSE_OUTPUT, "trend")


def history_scan(spark: SparkSession, tables_dir: str, run_date: dt.date | str = "2026-05-04",
                 days: int = 28) -> DataFrame:
    """Stored windows of the days before ``run_date``: that run's baseline history."""
    return history_range(inputs.window_history(spark, tables_dir), run_date, days).select(
        *WINDOW_HISTORY_COLUMNS)


def batch_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored and freshly computed windows stacked by column name, tagged by origin."""
    hist = inputs.window_history(spark, tables_dir).withColumn("origin", F.lit("history"))
    cur = dense(spark, tables_dir).drop("source_files").withColumn("origin", F.lit("current"))
    cols = ["origin"] + K6 + ["win_start", "win_end", "date", "n_samples"] + STAT_COLUMNS + ["trend"]
    return hist.unionByName(cur, allowMissingColumns=True).select(*cols)


def interpolated_quantile_sql(col: str, q: float) -> str:
    """DuckDB expression of x[lo] + (h - lo)(x[hi] - x[lo]) with h = q (n - 1) over sorted values."""
    xs = f"list_sort(list({col}))"
    h = f"({q} * (count({col}) - 1))"
    lo = f"CAST(floor({h}) AS BIGINT) + 1"
    hi = f"CAST(ceil({h}) AS BIGINT) + 1"
    return (f"CASE WHEN floor({h}) = ceil({h}) THEN {xs}[{lo}] "
            f"ELSE {xs}[{lo}] + ({h} - floor({h})) * ({xs}[{hi}] - {xs}[{lo}]) END")


def _series_sql(clean_sql: str) -> str:
    return (f"series AS (SELECT * FROM ({clean_sql}) c WHERE service IS NOT NULL AND environment IS NOT NULL "
            "AND region IS NOT NULL AND metric_name IS NOT NULL AND unit IS NOT NULL)")


def _observed_sql(clean_sql: str, minutes: int = 60) -> str:
    start = "date_trunc('hour', timestamp)" if minutes == 60 else f"time_bucket(INTERVAL {minutes} MINUTE, timestamp)"
    return f"""{_series_sql(clean_sql)},
observed AS (
  SELECT service, environment, region, metric_name, unit, labels,
         {start} AS win_start, count(*) AS n_samples,
         min(metric_value) AS min, avg(metric_value) AS avg, max(metric_value) AS max,
         {interpolated_quantile_sql("metric_value", 0.5)} AS p50,
         {interpolated_quantile_sql("metric_value", 0.95)} AS p95,
         stddev_samp(metric_value) AS volatility
  FROM series GROUP BY ALL)"""


def _dense_sql(clean_sql: str, minutes: int = 60) -> str:
    return f"""{_observed_sql(clean_sql, minutes)},
bounds AS (
  SELECT service, environment, region, metric_name, unit, labels, min(win_start) AS lo, max(win_start) AS hi
  FROM observed GROUP BY ALL),
spans AS (
  SELECT service, environment, region, metric_name, unit, labels,
         unnest(generate_series(lo, hi, INTERVAL {minutes} MINUTE)) AS win_start
  FROM bounds),
dense AS (
  SELECT s.service, s.environment, s.region, s.metric_name, s.unit, s.labels, s.win_start,
         s.win_start + INTERVAL {minutes} MINUTE AS win_end, CAST(s.win_start AS DATE) AS date,
         coalesce(o.n_samples, 0) AS n_samples, o.min, o.avg, o.max, o.p50, o.p95, o.volatility
  FROM spans s LEFT JOIN observed o USING (service, environment, region, metric_name, unit, labels, win_start)),
trended AS (
  SELECT *, CASE WHEN lag(avg) OVER w IS NULL OR avg IS NULL OR isnan(avg - lag(avg) OVER w) THEN 'flat'
                 WHEN avg - lag(avg) OVER w > 0 THEN 'up'
                 WHEN avg - lag(avg) OVER w < 0 THEN 'down' ELSE 'flat' END AS trend
  FROM dense WINDOW w AS (PARTITION BY service, environment, region, metric_name, unit, labels ORDER BY win_start))"""


def window_sql(clean_sql: str, body: str, level: str = "observed", minutes: int = 60) -> str:
    """A DuckDB statement over the observed or dense (trended) window CTEs."""
    ctes = _observed_sql(clean_sql, minutes) if level == "observed" else _dense_sql(clean_sql, minutes)
    return f"WITH {ctes}\n{body}"


# DuckDB statements of the hourly window tables.
WINDOW_STATS_SQL = window_sql(CLEAN_SAMPLES_SQL, """
SELECT service, environment, region, metric_name, unit, labels, win_start,
       win_start + INTERVAL 1 HOUR AS win_end, CAST(win_start AS DATE) AS date, n_samples, min, avg, max
FROM observed""")
WINDOW_PERCENTILES_SQL = window_sql(CLEAN_SAMPLES_SQL, """
SELECT service, environment, region, metric_name, unit, labels, win_start, p50, p95 FROM observed""")
GAP_FILL_SQL = window_sql(CLEAN_SAMPLES_SQL, """
SELECT service, environment, region, metric_name, unit, labels, win_start, win_end, date, n_samples,
       min, avg, max, p50, p95, volatility FROM trended""", level="dense")
WINDOW_TREND_SQL = window_sql(CLEAN_SAMPLES_SQL, """
SELECT service, environment, region, metric_name, unit, labels, win_start, avg, trend FROM trended""",
                              level="dense")

WINDOW_VOLATILITY_SQL = window_sql(CLEAN_SAMPLES_SQL, """
SELECT service, environment, region, metric_name, unit, labels, win_start, volatility FROM observed""")

HISTORY_SCAN_SQL = """
SELECT service, environment, region, metric_name, unit, labels, win_start, win_end, date,
       CASE WHEN NOT isnan(min) THEN min END AS min, CASE WHEN NOT isnan(avg) THEN avg END AS avg,
       CASE WHEN NOT isnan(max) THEN max END AS max, CASE WHEN NOT isnan(p50) THEN p50 END AS p50,
       CASE WHEN NOT isnan(p95) THEN p95 END AS p95, CASE WHEN NOT isnan(volatility) THEN volatility END AS volatility,
       trend
FROM window_history WHERE date >= DATE '2026-05-04' - INTERVAL 28 DAY AND date < DATE '2026-05-04'
"""

FIFTEEN_MINUTE_WINDOWS_SQL = window_sql(CLEAN_SAMPLES_SQL, """
SELECT service, environment, region, metric_name, unit, labels, win_start, win_end, date, n_samples,
       min, avg, max, p50, p95, volatility, trend FROM trended""", level="dense", minutes=15)
