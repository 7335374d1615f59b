"""Baselines for z-scores: mean and spread of historical window averages per deployment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegrid.schemas import K4


def usable(c: Column) -> Column:
    """NULL for missing or NaN statistics, so aggregates skip empty windows."""
    return F.when(~F.isnan(c), c)


def baseline_stats(windows: DataFrame) -> DataFrame:
    """Unweighted mean and sample std of window averages per deployment.

    Unit and labels variants share a group; empty windows (NULL or NaN avg) are
    skipped; repeated rows count as often as they occur.
    """
    a = usable(F.col("avg"))
    return windows.groupBy(*K4).agg(
        F.avg(a).alias("baseline_mean"),
        F.stddev_samp(a).alias("baseline_std"),
    )


def history_range(history: DataFrame, run_date: dt.date | str, days: int = 28) -> DataFrame:
    """Stored windows dated from ``run_date - days`` to ``run_date - 1`` inclusive.

    Later dates are never read, so re-running a date repeats its result. The
    predicate is on ``date`` so a date-partitioned store prunes partitions.
    """
    run = F.to_date(F.lit(str(run_date)))
    return history.where((F.col("date") >= F.date_sub(run, days)) & (F.col("date") < run))


def choose_baseline(history: DataFrame, current: DataFrame) -> DataFrame:
    """Baseline from the history when it holds any row, else from the current windows.

    The choice is made once for the whole run, not per series. Deciding it
    looks at a single row of the history.
    """
    if not history.isEmpty():
        return baseline_stats(history).withColumn("source", F.lit("history"))
    return baseline_stats(current).withColumn("source", F.lit("current"))


def attach_baseline(windows: DataFrame, baseline: DataFrame) -> DataFrame:
    """Left join on the deployment; windows without a baseline keep NULLs.

    The baseline has one row per deployment, so it is small next to the
    windows; the planner broadcasts it when its measured size allows and
    otherwise joins on the shared deployment partitioning.
    """
    return windows.join(baseline.select(*K4, "baseline_mean", "baseline_std"), K4, "left")
