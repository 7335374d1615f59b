"""When a metric will reach its saturation level, from a straight line through its daily p95."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.config import DEFAULT, Settings
from pulsegrid.schemas import K4

#: A line through fewer days says little.
MIN_DAYS = 7
#: A line that rises less per day is taken as flat.
MIN_SLOPE = 1e-6


def saturation_forecasts(summaries: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """One row per deployment of a ``*_percent`` metric with enough recent days.

    The least-squares line runs over calendar days, so a missing day leaves a gap. ``level``
    is its value on the last day; ``days_left`` is NULL while the line does not rise.
    """
    usable = summaries.where(F.col("metric_name").endswith("_percent") & (F.abs("p95") < float("inf")))
    recent = (usable.withColumn("last_date", F.max("date").over(Window.partitionBy(*K4)))
              .withColumn("day", F.date_diff("date", "last_date").cast("double"))
              .where(F.col("day") > -settings.baseline_days))
    lines = recent.groupBy(*K4, "last_date").agg(
        F.count(F.lit(1)).alias("days"), F.regr_slope("p95", "day").alias("slope"), F.regr_intercept("p95", "day").alias("level"))
    missing = F.lit(settings.saturation_p95) - F.col("level")
    days_left = F.when(missing <= 0, 0.0).when(F.col("slope") >= MIN_SLOPE, missing / F.col("slope"))
    return lines.where(F.col("days") >= MIN_DAYS).withColumn("days_left", days_left)
