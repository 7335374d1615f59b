"""Jobs that score windows: baselines, z-scores and the four detection flags."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.config import DEFAULT, Settings
from pulsegrid.operators import baseline as B
from pulsegrid.operators import detect as D
from pulsegrid.operators import windows as W
from pulsegrid.operators.incidents import incidents
from pulsegrid.plans import inputs
from pulsegrid.plans.samples import CLEAN_SAMPLES_SQL
from pulsegrid.plans.windows import dense, observed, window_sql
from pulsegrid.schemas import K6, STAT_COLUMNS

SCORED_COLUMNS = (K6 + ["win_start", "win_end", "date", "n_samples"] + STAT_COLUMNS
                  + ["trend", "baseline_mean", "baseline_std", "zscore"] + D.FLAGS)
EVENT_COLUMNS = (K6 + ["win_start", "win_end", "date", "avg", "p95", "max", "volatility", "trend",
                       "zscore"] + D.FLAGS)


def history_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.baseline_stats(inputs.window_history(spark, tables_dir))


def baseline_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and sample std of stored hourly averages per deployment."""
    return history_baseline(spark, tables_dir)


def baseline_fallback(spark: SparkSession, tables_dir: str,
                      run_date: dt.date | str = "2026-05-04") -> DataFrame:
    """The run's baseline: stored history of the 28 prior days, else the run day's windows."""
    hist = B.history_range(inputs.window_history(spark, tables_dir), run_date)
    day = inputs.series_samples(spark, tables_dir).where(F.col("date") == F.to_date(F.lit(str(run_date))))
    current = W.windows_from_samples(day)
    return B.choose_baseline(hist, current)


def baseline_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each dense window with its deployment's baseline, NULL where none exists."""
    joined = B.attach_baseline(dense(spark, tables_dir), history_baseline(spark, tables_dir))
    return joined.select(*K6, "win_start", "avg", "baseline_mean", "baseline_std")


def window_zscore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Guarded z-score of each dense window against its baseline."""
    joined = B.attach_baseline(dense(spark, tables_dir), history_baseline(spark, tables_dir))
    return D.with_zscore(joined).select(*K6, "win_start", "zscore")


def spike_flag(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Windows whose |z| reaches the threshold (flag per window)."""
    joined = B.attach_baseline(dense(spark, tables_dir), history_baseline(spark, tables_dir))
    z = D.with_zscore(joined, settings)
    return z.select(*K6, "win_start", "zscore", D.spike_flag(F.col("zscore"), settings).alias("is_anomaly"))


def saturation_flag(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Percent metrics whose hourly p95 reaches the saturation level."""
    return dense(spark, tables_dir).select(
        *K6, "win_start", "p95",
        D.saturation_flag(F.col("metric_name"), F.col("p95"), settings).alias("is_sustained"))


def level_shift_flag(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Day-end level shifts per deployment."""
    return D.with_level_shift(dense(spark, tables_dir), settings).select(*K6, "win_start", "is_level_shift")


def slo_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The objective that applies to each dense window, if any."""
    out = D.slo_lookup(dense(spark, tables_dir), inputs.slo_rules(spark, tables_dir))
    return out.select(*K6, "win_start", "field", "op", "target", "rule_unit")


def slo_breach_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each dense window breaches its objective."""
    out = D.slo_lookup(dense(spark, tables_dir), inputs.slo_rules(spark, tables_dir))
    return out.select(*K6, "win_start",
                      D.slo_breach_flag(F.col("field"), F.col("op"), F.col("target")).alias("slo_breached"))


def scored(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Dense windows of all samples scored against the baseline of all stored history."""
    return D.score_windows(dense(spark, tables_dir, settings), history_baseline(spark, tables_dir),
                           inputs.slo_rules(spark, tables_dir), settings)


def scored_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full scored window table."""
    return scored(spark, tables_dir).select(*SCORED_COLUMNS)


def event_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored windows that raised at least one flag."""
    return D.flagged(scored(spark, tables_dir)).select(*EVENT_COLUMNS)


def service_hour_anomalies(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Observed service-hours whose mean departs from the stored baseline by 2 deviations or more."""
    windows = observed(spark, tables_dir, settings)
    joined = B.attach_baseline(windows, history_baseline(spark, tables_dir))
    z = D.with_zscore(joined, settings)
    return z.where(D.spike_flag(F.col("zscore"), settings)).select(
        *K6, "win_start", "n_samples", "avg", "baseline_mean", "baseline_std", "zscore")


# DuckDB statements of the baseline and the scored windows. The level shift is
# restated with row numbers and filtered aggregates instead of frames.
BASELINE_STATS_SQL = """
SELECT service, environment, region, metric_name,
       avg(CASE WHEN NOT isnan(avg) THEN avg END) AS baseline_mean,
       stddev_samp(CASE WHEN NOT isnan(avg) THEN avg END) AS baseline_std
FROM window_history GROUP BY ALL
"""

_SCORED_BODY = """,
baseline AS (""" + BASELINE_STATS_SQL + """),
joined AS (
  SELECT t.*, b.baseline_mean, b.baseline_std,
         (t.avg - b.baseline_mean) / CASE WHEN coalesce(b.baseline_std, 0) = 0 THEN 1e-9 ELSE b.baseline_std END AS raw_z
  FROM trended t LEFT JOIN baseline b USING (service, environment, region, metric_name)),
z AS (
  SELECT *, CASE WHEN raw_z IS NULL OR isnan(raw_z) OR isinf(raw_z) THEN 0.0 ELSE raw_z END AS zscore FROM joined),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY date, service, environment, region, metric_name
                               ORDER BY win_start, unit, labels) AS rn,
            count(*) OVER (PARTITION BY date, service, environment, region, metric_name) AS n
  FROM z),
shift AS (
  SELECT date, service, environment, region, metric_name,
         avg(avg) FILTER (WHERE rn > n - 3 AND NOT isnan(avg)) AS recent,
         avg(avg) FILTER (WHERE rn BETWEEN n - 5 AND n - 3 AND NOT isnan(avg)) AS previous,
         stddev_samp(avg) FILTER (WHERE NOT isnan(avg)) AS sigma, max(n) AS n
  FROM numbered GROUP BY ALL),
rules AS (SELECT service, metric_name, coalesce(field, 'p95') AS f, coalesce(op, '<=') AS o, target FROM slo_rules),
scored AS (
  SELECT x.*,
    abs(x.zscore) >= 2.0 AS is_anomaly,
    coalesce(x.metric_name LIKE '%\\_percent' ESCAPE '\\' AND x.p95 IS NOT NULL AND NOT isnan(x.p95) AND x.p95 >= 85.0, false) AS is_sustained,
    coalesce(x.rn = x.n AND x.n >= 6 AND s.recent IS NOT NULL AND s.previous IS NOT NULL AND s.sigma IS NOT NULL
             AND NOT isnan(s.sigma) AND NOT isnan(abs(s.recent - s.previous))
             AND abs(s.recent - s.previous) >= (CASE WHEN s.sigma = 0 THEN 1.0 ELSE s.sigma END), false) AS is_level_shift,
    coalesce(CASE r.f WHEN 'min' THEN x.min WHEN 'avg' THEN x.avg WHEN 'max' THEN x.max WHEN 'p50' THEN x.p50
                      WHEN 'p95' THEN x.p95 WHEN 'volatility' THEN x.volatility END IS NOT NULL
             AND NOT isnan(CASE r.f WHEN 'min' THEN x.min WHEN 'avg' THEN x.avg WHEN 'max' THEN x.max WHEN 'p50' THEN x.p50
                      WHEN 'p95' THEN x.p95 WHEN 'volatility' THEN x.volatility END)
             AND CASE r.o
               WHEN '<=' THEN CASE r.f WHEN 'min' THEN x.min WHEN 'avg' THEN x.avg WHEN 'max' THEN x.max WHEN 'p50' THEN x.p50
                      WHEN 'p95' THEN x.p95 WHEN 'volatility' THEN x.volatility END > r.target
               WHEN '>=' THEN CASE r.f WHEN 'min' THEN x.min WHEN 'avg' THEN x.avg WHEN 'max' THEN x.max WHEN 'p50' THEN x.p50
                      WHEN 'p95' THEN x.p95 WHEN 'volatility' THEN x.volatility END < r.target
               ELSE false END, false) AS slo_breached
  FROM numbered x
  LEFT JOIN shift s USING (date, service, environment, region, metric_name)
  LEFT JOIN rules r USING (service, metric_name))
"""

SCORED_WINDOWS_SQL = window_sql(CLEAN_SAMPLES_SQL, _SCORED_BODY + """
SELECT service, environment, region, metric_name, unit, labels, win_start, win_end, date, n_samples,
       min, avg, max, p50, p95, volatility, trend, baseline_mean, baseline_std, zscore,
       is_anomaly, is_sustained, is_level_shift, slo_breached
FROM scored""", level="dense")

SERVICE_HOUR_ANOMALIES_SQL = window_sql(CLEAN_SAMPLES_SQL, """,
baseline AS (""" + BASELINE_STATS_SQL + """),
z AS (
  SELECT o.*, b.baseline_mean, b.baseline_std,
         (o.avg - b.baseline_mean) / CASE WHEN coalesce(b.baseline_std, 0) = 0 THEN 1e-9 ELSE b.baseline_std END AS raw_z
  FROM observed o LEFT JOIN baseline b USING (service, environment, region, metric_name))
SELECT service, environment, region, metric_name, unit, labels, win_start, n_samples, avg, baseline_mean,
       baseline_std, raw_z AS zscore
FROM z WHERE raw_z IS NOT NULL AND NOT isnan(raw_z) AND NOT isinf(raw_z) AND abs(raw_z) >= 2.0""")


def anomaly_incidents(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Runs of consecutive flagged hours per series, with their peak and the flags raised."""
    return incidents(scored(spark, tables_dir, settings), settings)


def slo_compliance(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Daily share of observed hours meeting each deployment's service level objective."""
    return D.slo_compliance(observed(spark, tables_dir, settings), inputs.slo_rules(spark, tables_dir))


# DuckDB statement of the daily SLO compliance.
SLO_COMPLIANCE_SQL = window_sql(CLEAN_SAMPLES_SQL, """,
rules AS (SELECT service, metric_name, field, op, target FROM slo_rules),
checked AS (
  SELECT o.*, CAST(o.win_start AS DATE) AS date, r.field, r.op, r.target,
         CASE coalesce(r.field, 'p95') WHEN 'min' THEN o.min WHEN 'avg' THEN o.avg WHEN 'max' THEN o.max
              WHEN 'p50' THEN o.p50 WHEN 'p95' THEN o.p95 WHEN 'volatility' THEN o.volatility END AS actual
  FROM observed o JOIN rules r USING (service, metric_name) WHERE r.target IS NOT NULL)
SELECT *, CASE WHEN status = 'tested' THEN 1 - breached_windows / observed_windows END AS compliance
FROM (
  SELECT date, service, environment, region, metric_name, field, op, target, count(*) AS observed_windows,
         count(*) FILTER (WHERE actual IS NOT NULL AND NOT isnan(actual) AND CASE coalesce(op, '<=')
                            WHEN '<=' THEN actual > target WHEN '>=' THEN actual < target ELSE false END) AS breached_windows,
         CASE WHEN coalesce(field, 'p95') IN ('min', 'avg', 'max', 'p50', 'p95', 'volatility') AND coalesce(op, '<=') IN ('<=', '>=')
              THEN 'tested' ELSE 'untestable' END AS status
  FROM checked GROUP BY date, service, environment, region, metric_name, field, op, target)""")


def _scored_sql(select: str) -> str:
    return window_sql(CLEAN_SAMPLES_SQL, _SCORED_BODY + select, level="dense")


_KEY_SQL = "service, environment, region, metric_name, unit, labels, win_start"

# DuckDB statements of the single-rule views of the scored windows.
BASELINE_JOIN_SQL = _scored_sql(f"SELECT {_KEY_SQL}, avg, baseline_mean, baseline_std FROM scored")
WINDOW_ZSCORE_SQL = _scored_sql(f"SELECT {_KEY_SQL}, zscore FROM scored")
SPIKE_FLAG_SQL = _scored_sql(f"SELECT {_KEY_SQL}, zscore, is_anomaly FROM scored")
SATURATION_FLAG_SQL = _scored_sql(f"SELECT {_KEY_SQL}, p95, is_sustained FROM scored")
LEVEL_SHIFT_FLAG_SQL = _scored_sql(f"SELECT {_KEY_SQL}, is_level_shift FROM scored")
SLO_BREACH_FLAG_SQL = _scored_sql(f"SELECT {_KEY_SQL}, slo_breached FROM scored")
SLO_LOOKUP_SQL = window_sql(CLEAN_SAMPLES_SQL, f"""
SELECT t.service, t.environment, t.region, t.metric_name, t.unit, t.labels, t.win_start,
       r.field, r.op, r.target, r.unit AS rule_unit
FROM trended t LEFT JOIN slo_rules r USING (service, metric_name)""", level="dense")
EVENT_FILTER_SQL = _scored_sql(f"""SELECT {_KEY_SQL}, win_end, date, avg, p95, max, volatility, trend, zscore,
       is_anomaly, is_sustained, is_level_shift, slo_breached
FROM scored WHERE is_anomaly OR is_sustained OR is_level_shift OR slo_breached""")
