"""Reports for those who run the detection: thresholds, consistency of the documents, deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsegrid.config import DEFAULT, Settings
from pulsegrid.operators import detect as D
from pulsegrid.operators import incidents as I
from pulsegrid.operators import rollups as R
from pulsegrid.operators import windows as W
from pulsegrid.operators.forecast import saturation_forecasts
from pulsegrid.plans import daily, detection, inputs
from pulsegrid.plans.daily import DAILY_SUMMARIES_SQL
from pulsegrid.plans.samples import DROP_NULL_KEYS_SQL
from pulsegrid.plans.windows import GAP_FILL_SQL
from pulsegrid.plans.ingest import rebuilt_documents
from pulsegrid.schemas import K4, K6
from pulsegrid.session import new_run_dir
from pulsegrid.sources import exports
from pulsegrid.sources import samples as S
from pulsegrid.sources.tables import read_table


def threshold_tuning(spark: SparkSession, tables_dir: str, thresholds: tuple[float, ...] = (2.0, 3.0)) -> DataFrame:
    """Windows and events that each candidate z-score threshold would flag, per metric."""
    scored = detection.scored(spark, tables_dir)
    other_flags = F.col("is_sustained") | F.col("is_level_shift") | F.col("slo_breached")
    counts = []
    for threshold in thresholds:
        spike = F.abs("zscore") >= threshold
        counts.append(F.struct(F.lit(threshold).alias("z_thresh"), F.count_if(spike).alias("spikes"),
                               F.count_if(spike | other_flags).alias("events")))
    # Counted by series first, so that series need not be told apart again per metric.
    of_series = scored.groupBy(*K6).agg(F.count_if(F.col("n_samples") > 0).alias("windows"), F.array(*counts).alias("counts"))
    return (of_series.select("metric_name", "windows", F.inline("counts")).groupBy("metric_name", "z_thresh")
            .agg(F.sum("windows").alias("windows"), F.sum("spikes").alias("spikes"), F.sum("events").alias("events"),
                 F.count_if(F.col("spikes") > 0).alias("spike_series"))
            .withColumn("spike_share", F.col("spikes") / F.col("windows")))


def summary_vs_events(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Each daily summary with that day's anomaly events, counted by flag.

    A summary card always states that there was no level shift; ``agrees`` is false where
    the events say otherwise.
    """
    hourly, rollup = W.hourly_and_daily(inputs.series_samples(spark, tables_dir), settings)
    scored = D.score_windows(W.dense_windows(hourly, settings), detection.history_baseline(spark, tables_dir),
                             inputs.slo_rules(spark, tables_dir), settings)
    counts = {"events": F.count(F.lit(1)), "spikes": F.count_if("is_anomaly"), "saturated": F.count_if("is_sustained"),
              "level_shifts": F.count_if("is_level_shift"), "slo_breaches": F.count_if("slo_breached")}
    events = D.flagged(scored).groupBy("date", *K4).agg(*[c.alias(name) for name, c in counts.items()])
    joined = R.summaries_from_rollup(rollup, settings).join(events, ["date", *K4], "left").fillna(0, list(counts))
    return joined.select("date", *K4, "mean", "p95", "max", "trend", "zscore_28d", *counts,
                         (F.col("level_shifts") == 0).alias("agrees"))


def service_silence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours without any sample of a service, which raise no anomaly by themselves."""
    return I.silences(inputs.series_samples(spark, tables_dir))


def joint_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Services that are anomalous in the same hours, and which of them tends to start first."""
    hours = detection.scored(spark, tables_dir).groupBy("environment", "region", "service", "win_start").agg(
        F.coalesce(F.bool_or(D.any_flag()), F.lit(False)).alias("flagged"))
    # Stored once, since flagged hours are needed on both sides of the pairs.
    stored_at = new_run_dir(spark, "flagged-hours")
    hours.write.parquet(stored_at)
    return I.joint_anomalies(spark.read.schema(hours.schema).parquet(stored_at))


def saturation_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each percent metric will reach its saturation level, by the trend of its last four weeks."""
    return saturation_forecasts(daily.summaries(spark, tables_dir)).select(
        *K4, "last_date", "days", "slope", "level", "days_left")


def compare_documents(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """``id, type, date, status`` of all documents stored or expected, by their card texts.

    ``stale``: no longer expected; ``missing``: not stored; ``changed``: stored with another
    text; ``current``: equal. Stored documents of dates without an expected one are left
    out. Both sides are digested by date first, and only dates that differ are compared
    document by document.
    """
    def digests(docs: DataFrame, name: str) -> DataFrame:
        return docs.groupBy("date").agg(F.struct(F.count(F.lit(1)), F.bit_xor(F.xxhash64("id", "text")), F.sum(F.hash("id", "text"))).alias(name))

    dates = digests(expected, "wanted").join(digests(stored, "held"), "date", "left")
    same = F.coalesce(F.col("wanted") == F.col("held"), F.lit(False))
    columns = ["id", "type", "date", "text"]
    current = stored.join(dates.where(same), "date", "left_semi").select("id", "type", "date", F.lit("current").alias("status"))
    held, wanted = (docs.join(dates.where(~same), "date", "left_semi").select(*columns).alias(name)
                    for docs, name in ((stored, "held"), (expected, "wanted")))
    status = (F.when(F.col("wanted.id").isNull(), "stale").when(F.col("held.id").isNull(), "missing")
              .when(F.col("held.text").eqNullSafe(F.col("wanted.text")), "current").otherwise("changed"))
    differing = held.join(wanted, F.col("held.id") == F.col("wanted.id"), "full").select(
        *[F.coalesce(f"held.{c}", f"wanted.{c}").alias(c) for c in columns[:3]], status.alias("status"))
    return current.unionByName(differing)


def collection_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the stored documents differ from those that all samples support today."""
    stored = inputs.documents(spark, tables_dir)
    expected = rebuilt_documents(inputs.series_samples(spark, tables_dir), inputs.window_history(spark, tables_dir), stored,
                                 inputs.slo_rules(spark, tables_dir))
    stored_at = new_run_dir(spark, "expected-documents")
    expected.select("id", "type", "date", "text").write.parquet(stored_at)
    return compare_documents(stored, spark.read.parquet(stored_at))


def delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each delivered export brought: lines, samples, and points that are new, known or corrected.

    A point is a series' value at a time, labels aside. It is known when an earlier file has
    it too, and corrected when earlier files have only other values for it.
    """
    files = read_table(spark, tables_dir, "export_files")
    stored_at = new_run_dir(spark, "delivered-samples")
    S.to_clean(S.with_parsed(exports.delivered_samples(files)), "file_id").write.parquet(stored_at)
    clean = spark.read.parquet(stored_at)
    samples = clean.groupBy("file_id").agg(F.count(F.lit(1)).alias("samples"), F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    place = [*K4, "unit", "timestamp"]
    points = clean.select("file_id", *place, "metric_value").dropna().distinct()
    points = points.select("file_id", F.min("file_id").over(Window.partitionBy(*place)).alias("first_of_place"),
                           F.min("file_id").over(Window.partitionBy(*place, "metric_value")).alias("first_of_point"))
    known = F.col("first_of_point") < F.col("file_id")
    corrected = ~known & (F.col("first_of_place") < F.col("file_id"))
    counted = points.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("points"), F.count_if(known).alias("known"), F.count_if(corrected).alias("corrected"),
        F.count_if(~known & ~corrected).alias("added"))
    counts = ["samples", "points", "known", "corrected", "added"]
    return (exports.file_report(files).join(samples, "file_id", "left").join(counted, "file_id", "left").fillna(0, counts)
            .select("file_id", "file_name", "missing", "lines", *counts, "first_date", "last_date"))


# DuckDB statements of the reports on thresholds and summaries.
THRESHOLD_TUNING_SQL = f"""
SELECT metric_name, t AS z_thresh, count(*) FILTER (WHERE n_samples > 0) AS windows,
       count(*) FILTER (WHERE abs(zscore) >= t) AS spikes,
       count(*) FILTER (WHERE abs(zscore) >= t OR is_sustained OR is_level_shift OR slo_breached) AS events,
       count(DISTINCT (service, environment, region, unit, labels)) FILTER (WHERE abs(zscore) >= t) AS spike_series,
       count(*) FILTER (WHERE abs(zscore) >= t) / count(*) FILTER (WHERE n_samples > 0) AS spike_share
FROM ({detection.SCORED_WINDOWS_SQL}), (SELECT unnest([2.0::DOUBLE, 3.0]) AS t) GROUP BY ALL
"""

SUMMARY_VS_EVENTS_SQL = f"""
SELECT date, service, environment, region, metric_name, mean, p95, max, trend, zscore_28d, coalesce(events, 0) AS events,
       coalesce(spikes, 0) AS spikes, coalesce(saturated, 0) AS saturated, coalesce(level_shifts, 0) AS level_shifts,
       coalesce(slo_breaches, 0) AS slo_breaches, coalesce(level_shifts, 0) = 0 AS agrees
FROM ({DAILY_SUMMARIES_SQL}) LEFT JOIN (
  SELECT date, service, environment, region, metric_name, count(*) AS events, count(*) FILTER (WHERE abs(zscore) >= 2.0) AS spikes,
         count(*) FILTER (WHERE is_sustained) AS saturated, count(*) FILTER (WHERE is_level_shift) AS level_shifts,
         count(*) FILTER (WHERE slo_breached) AS slo_breaches
  FROM ({detection.EVENT_FILTER_SQL}) GROUP BY ALL) USING (date, service, environment, region, metric_name)
"""

SERVICE_SILENCE_SQL = f"""
WITH reports AS (SELECT DISTINCT service, environment, region, date_trunc('hour', timestamp) AS hour FROM ({DROP_NULL_KEYS_SQL})),
every_hour AS (
  SELECT service, environment, region, unnest(generate_series(first, last, INTERVAL 1 HOUR)) AS hour
  FROM (SELECT service, environment, region, min(hour) AS first FROM reports GROUP BY ALL), (SELECT max(hour) AS last FROM reports)),
silent AS (
  SELECT *, hour - INTERVAL 1 HOUR * row_number() OVER (PARTITION BY service, environment, region ORDER BY hour) AS run
  FROM every_hour ANTI JOIN reports USING (service, environment, region, hour)),
runs AS (
  SELECT service, environment, region, min(hour) AS silent_from, max(hour) + INTERVAL 1 HOUR AS silent_to, count(*) AS hours,
         max(hour) = any_value(last) AS is_open
  FROM silent, (SELECT max(hour) AS last FROM reports) GROUP BY service, environment, region, run)
SELECT *, coalesce(max(hours) OVER (PARTITION BY service, environment, region ORDER BY silent_from
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS longest_before
FROM runs
"""

JOINT_ANOMALIES_SQL = f"""
WITH flagged AS (SELECT DISTINCT environment, region, service, win_start FROM ({detection.EVENT_FILTER_SQL})),
starts AS (SELECT f.*, NOT EXISTS (SELECT 1 FROM flagged p WHERE p.environment = f.environment AND p.region = f.region
                                   AND p.service = f.service AND p.win_start = f.win_start - INTERVAL 1 HOUR) AS starts FROM flagged f),
totals AS (SELECT environment, region, service, count(*) AS n FROM flagged GROUP BY ALL),
observed AS (SELECT environment, region, count(DISTINCT win_start) AS hours FROM ({GAP_FILL_SQL}) GROUP BY ALL),
pairs AS (SELECT a.environment, a.region, a.service AS service_a, b.service AS service_b, count(*) AS hours_both
          FROM flagged a JOIN flagged b USING (environment, region, win_start) WHERE a.service < b.service GROUP BY ALL),
led AS (SELECT a.environment, a.region, a.service AS leader, b.service AS follower, count(*) AS n FROM flagged a JOIN starts b
        ON a.environment = b.environment AND a.region = b.region AND b.win_start = a.win_start + INTERVAL 1 HOUR AND b.starts GROUP BY ALL)
SELECT p.environment, p.region, service_a, service_b, a.n AS hours_a, b.n AS hours_b, hours_both,
       hours_both * hours / (a.n * b.n) AS lift, coalesce(x.n, 0) AS a_first, coalesce(y.n, 0) AS b_first
FROM pairs p JOIN observed USING (environment, region)
JOIN totals a ON a.environment = p.environment AND a.region = p.region AND a.service = service_a
JOIN totals b ON b.environment = p.environment AND b.region = p.region AND b.service = service_b
LEFT JOIN led x ON x.environment = p.environment AND x.region = p.region AND x.leader = service_a AND x.follower = service_b
LEFT JOIN led y ON y.environment = p.environment AND y.region = p.region AND y.leader = service_b AND y.follower = service_a
"""

SATURATION_FORECAST_SQL = f"""
WITH usable AS (SELECT *, max(date) OVER (PARTITION BY service, environment, region, metric_name) AS last_date
                FROM ({DAILY_SUMMARIES_SQL}) WHERE suffix(metric_name, '_percent') AND isfinite(p95)),
lines AS (SELECT service, environment, region, metric_name, last_date, count(*) AS days,
                 regr_slope(p95, date_diff('day', last_date, date)) AS slope,
                 regr_intercept(p95, date_diff('day', last_date, date)) AS level
          FROM usable WHERE date > last_date - 28 GROUP BY ALL HAVING count(*) >= 7)
SELECT *, CASE WHEN level >= 85.0 THEN 0.0 WHEN slope >= 1e-6 THEN (85.0 - level) / slope END AS days_left FROM lines
"""
