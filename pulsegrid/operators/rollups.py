"""Daily rollups of raw samples and their day-over-day, week-over-week and rolling statistics.

Comparisons are row offsets within a deployment (service, environment,
region, metric_name) ordered by date, unit, labels: a missing day or a unit
or labels variant shifts the comparison, exactly as a row-based rolling
computation over the sorted daily table does.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.config import DEFAULT, Settings
from pulsegrid.operators.detect import finite_or_zero, guarded_ratio
from pulsegrid.operators.quantiles import HELPER_COLUMNS, exact_quantile_columns, quantile_aggs
from pulsegrid.operators.series import SERIES_KEY, keyed_by_series, with_series_names
from pulsegrid.operators.windows import source_files, trend_label
from pulsegrid.schemas import K4, K6

DAILY_COLUMNS = ["date"] + K6 + ["n_samples", "mean", "p50", "p95", "max", "source_csv"]
COMPARISON_COLUMNS = ["d1_pct", "d7_pct", "trend", "roll_mean", "roll_std", "zscore_28d"]
# Order of a deployment's daily rows.
DAILY_ORDER = ["date", "unit", "labels"]


def daily_rollup(samples: DataFrame, settings: Settings = DEFAULT, approximate: bool = False) -> DataFrame:
    """Per UTC date and series: count, mean, p50, p95, max of raw values and the export files.

    Only observed combinations appear. One aggregation after one exchange of the samples.
    """
    v = F.col("metric_value")
    keyed = keyed_by_series(samples, "metric_value", "source_csv")
    agg = keyed.groupBy(*SERIES_KEY, F.to_date("timestamp").alias("date")).agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.avg(v).alias("mean"),
        F.max(v).alias("max"),
        source_files().alias("source_csv"),
        *quantile_aggs("metric_value", approximate, settings.approx_relative_error),
    )
    return with_series_names(agg, samples).select("date", *K6, "n_samples", "mean",
                      *exact_quantile_columns(F.col("n_samples"), approximate),
                      "max", "source_csv").drop(*HELPER_COLUMNS)


def relative_change(current: Column, earlier: Column) -> Column:
    """``current / earlier - 1``; no earlier row gives 0; a zero earlier value gives
    +-infinity by the sign of ``current`` (0 for 0); NaN gives 0."""
    # Spark orders NaN above every number, so it is told apart first.
    by_zero = (F.when(F.isnan(current), F.lit(0.0))
               .when(current > 0, F.lit(float("inf")))
               .when(current < 0, F.lit(float("-inf")))
               .otherwise(F.lit(0.0)))
    ratio = F.when(earlier == 0, by_zero).otherwise(current / earlier - 1)
    out = F.when(earlier.isNull(), F.lit(0.0)).otherwise(ratio)
    return F.when(out.isNull() | F.isnan(out), F.lit(0.0)).otherwise(out)


def with_daily_comparisons(daily: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Add d1_pct, d7_pct, trend, roll_mean, roll_std and zscore_28d (one sort per deployment)."""
    w = Window.partitionBy(*K4).orderBy(*DAILY_ORDER)
    mean = F.col("mean")
    prev = F.lag("mean", 1).over(w)
    week = F.lag("mean", 7).over(w)
    frame = w.rowsBetween(-(settings.rolling_rows - 1), 0)
    enough = F.count(mean).over(frame) >= settings.rolling_min_values
    roll_mean = F.when(enough, F.avg(mean).over(frame))
    roll_std = F.when(enough, F.stddev_samp(mean).over(frame))
    out = daily.select(
        "*",
        relative_change(mean, prev).alias("d1_pct"),
        relative_change(mean, week).alias("d7_pct"),
        F.when(prev.isNull(), F.lit("flat")).otherwise(trend_label(mean, prev)).alias("trend"),
        roll_mean.alias("roll_mean"),
        roll_std.alias("roll_std"),
    )
    z = finite_or_zero(guarded_ratio(mean - F.col("roll_mean"), F.col("roll_std"), settings.zero_std_epsilon))
    return out.withColumn("zscore_28d", F.when(F.col("roll_mean").isNull(), F.lit(0.0)).otherwise(z))


def first_variant(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep, per key, the row with the smallest unit, then labels (code point order)."""
    w = Window.partitionBy(*keys).orderBy("unit", "labels")
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def daily_summaries(samples: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """One row per date and deployment with statistics, comparisons and provenance."""
    return summaries_from_rollup(daily_rollup(samples, settings), settings)


def summaries_from_rollup(rollup: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Daily summary rows from a daily rollup: comparisons, then one variant per deployment."""
    return first_variant(with_daily_comparisons(rollup, settings), ["date"] + K4)


def stored_means(documents: DataFrame, before: dt.date) -> DataFrame:
    """Daily means of stored summary documents dated before a day; those without a mean are left out."""
    mean = F.col("mean")
    return (documents.where((F.col("type") == "summary") & (F.col("date") < F.lit(before)) & mean.isNotNull() & ~F.isnan(mean))
            .select("date", *K6, "mean"))


def summaries_since(rollup: DataFrame, earlier: DataFrame, since: dt.date, settings: Settings = DEFAULT) -> DataFrame:
    """Summary rows dated ``since`` or later, compared with all days before them.

    ``rollup`` holds the daily rows of all samples, ``earlier`` the means (``date``, series,
    ``mean``) of days before the first of them. Comparisons look back a fixed number of rows,
    so of all rows before ``since`` only a deployment's last few are kept and sorted.
    """
    past = rollup.where(F.col("date") < F.lit(since)).select("date", *K6, "mean").unionByName(earlier)
    latest = Window.partitionBy(*K4).orderBy(*[F.desc(c) for c in DAILY_ORDER])
    looked_back = max(settings.rolling_rows - 1, 7)
    past = past.withColumn("_nth", F.row_number().over(latest)).where(F.col("_nth") <= looked_back).drop("_nth")
    known = past.unionByName(rollup.where(F.col("date") >= F.lit(since)), allowMissingColumns=True)
    return first_variant(with_daily_comparisons(known, settings).where(F.col("date") >= F.lit(since)), ["date"] + K4)
