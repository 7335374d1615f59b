"""Jobs producing the daily tables: rollups, comparisons and the summary table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsegrid.operators import rollups as R
from pulsegrid.plans import inputs
from pulsegrid.plans.samples import CLEAN_SAMPLES_SQL
from pulsegrid.plans.windows import interpolated_quantile_sql
from pulsegrid.schemas import K6

SUMMARY_COLUMNS = (["date"] + K6 + ["n_samples", "mean", "p50", "p95", "max", "d1_pct", "d7_pct",
                                    "trend", "roll_mean", "roll_std", "zscore_28d", "source_csv"])


def rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.daily_rollup(inputs.series_samples(spark, tables_dir))


def compared(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.with_daily_comparisons(rollup(spark, tables_dir))


def daily_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series and UTC day: mean, median, p95, max of raw values and export files."""
    return rollup(spark, tables_dir).select(*R.DAILY_COLUMNS)


def approximate_daily_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opt-in bounded-memory daily median and 95th percentile per series."""
    approx = R.daily_rollup(inputs.series_samples(spark, tables_dir), approximate=True)
    return approx.select("date", *K6, "n_samples", "mean", "p50", "p95")


def day_over_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relative change of each daily mean against the previous daily row."""
    return compared(spark, tables_dir).select("date", *K6, "mean", "d1_pct")


def week_over_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relative change of each daily mean against the row seven rows earlier."""
    return compared(spark, tables_dir).select("date", *K6, "mean", "d7_pct")


def daily_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """up / down / flat against the previous daily row."""
    return compared(spark, tables_dir).select("date", *K6, "trend")


def rolling_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """28-row rolling mean and std of daily means, at least 7 values."""
    return compared(spark, tables_dir).select("date", *K6, "roll_mean", "roll_std")


def rolling_zscore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Guarded z-score of each daily mean against its rolling frame."""
    return compared(spark, tables_dir).select("date", *K6, "zscore_28d")


def daily_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One daily row per deployment and date: smallest unit, then labels."""
    dedup = R.first_variant(compared(spark, tables_dir), ["date", "service", "environment", "region", "metric_name"])
    return dedup.select("date", *K6, "mean", "p50", "p95", "max", "d1_pct", "d7_pct", "trend", "zscore_28d")


def summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.daily_summaries(inputs.series_samples(spark, tables_dir))


def daily_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily summary table, one row per deployment and day."""
    return summaries(spark, tables_dir).select(*SUMMARY_COLUMNS)


def _daily_sql(body: str, earlier: str = "") -> str:
    """``earlier`` adds rows of days before the samples to those that are compared."""
    return f"""WITH clean AS ({CLEAN_SAMPLES_SQL}),
series AS (SELECT * FROM clean WHERE service IS NOT NULL AND environment IS NOT NULL AND region IS NOT NULL
           AND metric_name IS NOT NULL AND unit IS NOT NULL),
rollup AS (
  SELECT date, service, environment, region, metric_name, unit, labels, count(*) AS n_samples,
         avg(metric_value) AS mean, {interpolated_quantile_sql("metric_value", 0.5)} AS p50,
         {interpolated_quantile_sql("metric_value", 0.95)} AS p95, max(metric_value) AS max,
         coalesce(array_to_string(list_sort(list(DISTINCT source_csv) FILTER (WHERE source_csv IS NOT NULL)), ','), '')
           AS source_csv
  FROM series GROUP BY ALL),
lagged AS (
  SELECT *, lag(mean, 1) OVER w AS prev1, lag(mean, 7) OVER w AS prev7,
         CASE WHEN count(mean) OVER f >= 7 THEN avg(mean) OVER f END AS roll_mean,
         CASE WHEN count(mean) OVER f >= 7 THEN stddev_samp(mean) OVER f END AS roll_std
  FROM (SELECT * FROM rollup {earlier})
  WINDOW w AS (PARTITION BY service, environment, region, metric_name ORDER BY date, unit, labels),
         f AS (PARTITION BY service, environment, region, metric_name ORDER BY date, unit, labels
               ROWS BETWEEN 27 PRECEDING AND CURRENT ROW)),
compared AS (
  SELECT *,
    CASE WHEN prev1 IS NULL THEN 0.0 WHEN prev1 = 0 THEN (CASE WHEN isnan(mean) THEN 0.0 WHEN mean > 0 THEN 'inf'::DOUBLE WHEN mean < 0 THEN '-inf'::DOUBLE ELSE 0.0 END)
         WHEN isnan(mean / prev1 - 1) THEN 0.0 ELSE mean / prev1 - 1 END AS d1_pct,
    CASE WHEN prev7 IS NULL THEN 0.0 WHEN prev7 = 0 THEN (CASE WHEN isnan(mean) THEN 0.0 WHEN mean > 0 THEN 'inf'::DOUBLE WHEN mean < 0 THEN '-inf'::DOUBLE ELSE 0.0 END)
         WHEN isnan(mean / prev7 - 1) THEN 0.0 ELSE mean / prev7 - 1 END AS d7_pct,
    CASE WHEN prev1 IS NULL OR isnan(mean - prev1) THEN 'flat' WHEN mean - prev1 > 0 THEN 'up'
         WHEN mean - prev1 < 0 THEN 'down' ELSE 'flat' END AS trend,
    CASE WHEN roll_mean IS NULL THEN 0.0 ELSE
      coalesce(CASE WHEN isnan((mean - roll_mean) / (CASE WHEN coalesce(roll_std, 0) = 0 THEN 1e-9 ELSE roll_std END))
                      OR isinf((mean - roll_mean) / (CASE WHEN coalesce(roll_std, 0) = 0 THEN 1e-9 ELSE roll_std END)) THEN 0.0
               ELSE (mean - roll_mean) / (CASE WHEN coalesce(roll_std, 0) = 0 THEN 1e-9 ELSE roll_std END) END, 0.0) END
      AS zscore_28d
  FROM lagged),
dedup AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY date, service, environment, region, metric_name
                                             ORDER BY unit, labels) AS rn FROM compared) WHERE rn = 1)
{body}"""


# DuckDB statements of the daily tables, independent checks of the jobs above.
DAILY_ROLLUP_SQL = _daily_sql("""SELECT date, service, environment, region, metric_name, unit, labels,
       n_samples, mean, p50, p95, max, source_csv FROM rollup""")
DAILY_SUMMARIES_SQL = _daily_sql("""SELECT date, service, environment, region, metric_name, unit, labels,
       n_samples, mean, p50, p95, max, d1_pct, d7_pct, trend, roll_mean, roll_std, zscore_28d, source_csv
FROM dedup""")
INCREMENTAL_SUMMARIES_SQL = _daily_sql("""SELECT date, service, environment, region, metric_name, unit, labels,
       n_samples, mean, p50, p95, max, d1_pct, d7_pct, trend, roll_mean, roll_std, zscore_28d, source_csv
FROM dedup WHERE n_samples IS NOT NULL""", """UNION ALL
  SELECT date, service, environment, region, metric_name, unit, labels, NULL, mean, NULL, NULL, NULL, NULL
  FROM metric_documents WHERE type = 'summary' AND NOT isnan(mean) AND date < (SELECT min(date) FROM rollup)""")

_DAILY_KEY_SQL = "date, service, environment, region, metric_name, unit, labels"
DAY_OVER_DAY_SQL = _daily_sql(f"SELECT {_DAILY_KEY_SQL}, mean, d1_pct FROM compared")
WEEK_OVER_WEEK_SQL = _daily_sql(f"SELECT {_DAILY_KEY_SQL}, mean, d7_pct FROM compared")
DAILY_TREND_SQL = _daily_sql(f"SELECT {_DAILY_KEY_SQL}, trend FROM compared")
ROLLING_STATS_SQL = _daily_sql(f"SELECT {_DAILY_KEY_SQL}, roll_mean, roll_std FROM compared")
ROLLING_ZSCORE_SQL = _daily_sql(f"SELECT {_DAILY_KEY_SQL}, zscore_28d FROM compared")
DAILY_DEDUP_SQL = _daily_sql(f"""SELECT {_DAILY_KEY_SQL}, mean, p50, p95, max, d1_pct, d7_pct, trend, zscore_28d
FROM dedup""")
