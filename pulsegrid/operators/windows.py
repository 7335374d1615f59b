"""Tumbling-window statistics of metric series, gap filling and trend.

A series is the exact combination of service, environment, region,
metric_name, unit and labels. Windows are aligned to UTC (the size divides a
day), ``[win_start, win_end)``. The dense table holds, per series, every
window from its first to its last observed one; empty windows carry
``n_samples`` 0 and NULL statistics, never NaN.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.config import DEFAULT, Settings
from pulsegrid.operators.quantiles import HELPER_COLUMNS, exact_quantile_columns, quantile_aggs
from pulsegrid.operators.series import SERIES_KEY, keyed_by_series, with_series_names
from pulsegrid.schemas import K6, STAT_COLUMNS
from pulsegrid.session import new_run_dir
from pulsegrid.sources.storage import without_sorting

OBSERVED_COLUMNS = K6 + ["win_start", "win_end", "date", "n_samples", "min", "avg", "max",
                         "p50", "p95", "volatility", "source_files"]
DENSE_COLUMNS = K6 + ["win_start", "win_end", "date", "n_samples", "min", "avg", "max",
                      "p50", "p95", "volatility", "trend", "source_files"]


def window_start(ts: Column, settings: Settings = DEFAULT) -> Column:
    """Start of the UTC-aligned window holding ``ts``."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(settings.window_micros)))


def window_length(settings: Settings = DEFAULT) -> Column:
    return F.expr(f"INTERVAL {settings.window_minutes} MINUTES")


def source_files(col: str = "source_csv") -> Column:
    """Ascending distinct non-NULL export names of a group, comma-joined ('' when none)."""
    return F.array_join(F.array_sort(F.collect_set(F.col(col))), ",")


def observed_windows(samples: DataFrame, settings: Settings = DEFAULT,
                     approximate: bool = False) -> DataFrame:
    """One row per series and window holding at least one sample.

    ``samples`` are clean samples without NULL keys. All statistics come from
    one aggregation (partial on the map side, final after one exchange).
    """
    v = F.col("metric_value")
    agg = samples.groupBy(*K6, window_start(F.col("timestamp"), settings).alias("win_start")).agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.min(v).alias("min"),
        F.avg(v).alias("avg"),
        F.max(v).alias("max"),
        F.stddev_samp(v).alias("volatility"),
        source_files().alias("source_files"),
        *quantile_aggs("metric_value", approximate, settings.approx_relative_error),
    )
    n = F.col("n_samples")
    return agg.select(
        *K6, "win_start",
        (F.col("win_start") + window_length(settings)).alias("win_end"),
        F.to_date("win_start").alias("date"),
        "n_samples", "min", "avg", "max",
        *exact_quantile_columns(n, approximate),
        "volatility", "source_files",
    ).drop(*HELPER_COLUMNS)


def trend_label(current: Column, previous: Column) -> Column:
    """'up' / 'down' by the sign of the change; 'flat' when zero, missing or NaN."""
    diff = current - previous
    usable = diff.isNotNull() & ~F.isnan(diff)
    return (F.when(usable & (diff > 0), F.lit("up"))
            .when(usable & (diff < 0), F.lit("down"))
            .otherwise(F.lit("flat")))


def dense_windows(observed: DataFrame, settings: Settings = DEFAULT,
                  restart_each_day: bool = False) -> DataFrame:
    """Fill the gaps between a series' observed windows and label each window's trend.

    One window pass per series: ``lead`` finds the next observed window, the
    empty windows in between are generated with ``sequence`` and ``posexplode``,
    and the trend compares with ``lag`` only when the previous observed window
    is exactly one step earlier (after a gap both rows are flat).

    The window is partitioned by series, whose row count is bounded by its
    number of windows, so no series can overload a task however skewed the
    samples are. With ``restart_each_day`` series are cut at UTC midnight: each
    day fills only between its own first and last window, and trend starts flat.
    """
    step = window_length(settings)
    keys = K6 + (["date"] if restart_each_day else [])
    w = Window.partitionBy(*keys).orderBy("win_start")
    clustered = observed
    nxt = F.lead("win_start").over(w)
    prev_start = F.lag("win_start").over(w)
    prev_avg = F.lag("avg").over(w)
    adjacent = prev_start == (F.col("win_start") - step)
    staged = clustered.select(
        *OBSERVED_COLUMNS,
        F.when(adjacent, trend_label(F.col("avg"), prev_avg)).otherwise(F.lit("flat")).alias("_trend"),
        F.sequence(F.col("win_start"), F.coalesce(nxt - step, F.col("win_start")), step).alias("_starts"),
    )
    exploded = staged.select("*", F.posexplode("_starts").alias("_pos", "_ws"))
    observed_row = F.col("_pos") == 0

    def stat(c: str) -> Column:
        return F.when(observed_row, F.col(c)).alias(c)

    return exploded.select(
        *K6,
        F.col("_ws").alias("win_start"),
        (F.col("_ws") + step).alias("win_end"),
        F.to_date("_ws").alias("date"),
        F.when(observed_row, F.col("n_samples")).otherwise(F.lit(0)).cast("bigint").alias("n_samples"),
        *[stat(c) for c in STAT_COLUMNS],
        F.when(observed_row, F.col("_trend")).otherwise(F.lit("flat")).alias("trend"),
        F.when(observed_row, F.col("source_files")).otherwise(F.lit("")).alias("source_files"),
    )


def windows_from_samples(samples: DataFrame, settings: Settings = DEFAULT,
                         restart_each_day: bool = False, approximate: bool = False) -> DataFrame:
    """Dense windows with trend straight from clean samples."""
    return dense_windows(observed_windows(samples, settings, approximate), settings, restart_each_day)


def nan_to_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Older writers stored NaN for missing statistics; read them as NULL."""
    return df.withColumns({c: F.when(~F.isnan(F.col(c)), F.col(c)) for c in columns})


def hourly_and_daily(samples: DataFrame, settings: Settings = DEFAULT) -> tuple[DataFrame, DataFrame]:
    """Observed windows and daily rollups from one exchange of the samples.

    Both grains group the same exchanged samples and are written once below the shared
    folder; both results read that table. (Left lazy, the optimizer would keep only what
    each grain reads and move the samples twice.)
    """
    spark = samples.sparkSession
    v = F.col("metric_value")
    keyed = keyed_by_series(samples, "metric_value", "source_csv")

    def grouped(win_start: Column, hourly: int) -> DataFrame:
        agg = keyed.groupBy(*SERIES_KEY, F.to_date("timestamp").alias("date"), win_start.alias("win_start")).agg(
            F.count(F.lit(1)).alias("n_samples"),
            F.min(v).alias("min"),
            F.avg(v).alias("avg"),
            F.max(v).alias("max"),
            F.stddev_samp(v).alias("volatility"),
            source_files().alias("source_files"),
            *quantile_aggs("metric_value"),
        )
        return agg.select(*SERIES_KEY, "win_start", "date", F.lit(hourly).alias("hourly"), "n_samples", "min", "avg", "max",
                          *exact_quantile_columns(F.col("n_samples")), "volatility", "source_files")

    both = with_series_names(grouped(window_start(F.col("timestamp"), settings), 1)
                             .unionByName(grouped(F.lit(None).cast("timestamp"), 0)), samples)
    stored_at = new_run_dir(spark, "hourly-daily")
    with without_sorting(spark):
        both.write.partitionBy("hourly").parquet(stored_at)
    stored = spark.read.schema(both.schema).parquet(stored_at)
    hourly = stored.where(F.col("hourly") == 1).select(
        *K6, "win_start", (F.col("win_start") + window_length(settings)).alias("win_end"),
        F.to_date("win_start").alias("date"), "n_samples", "min", "avg", "max", "p50", "p95",
        "volatility", "source_files")
    daily = stored.where(F.col("hourly") == 0).select(
        "date", *K6, "n_samples", F.col("avg").alias("mean"), "p50", "p95", "max",
        F.col("source_files").alias("source_csv"))
    return hourly, daily
