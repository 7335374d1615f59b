"""Detection rules on dense windows: spike, saturation, level shift and SLO breach.

Every flag is a non-NULL boolean. NaN is guarded explicitly in comparisons,
because Spark orders NaN above every number (``NaN >= 85`` is true there).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.config import DEFAULT, Settings
from pulsegrid.operators.baseline import attach_baseline
from pulsegrid.schemas import K4, STAT_COLUMNS

FLAGS = ["is_anomaly", "is_sustained", "is_level_shift", "slo_breached"]


def finite_or_zero(x: Column) -> Column:
    return F.when(x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")), F.lit(0.0)).otherwise(x)


def guarded_ratio(num: Column, den: Column, epsilon: float) -> Column:
    """``num / den`` with a NULL divisor taken as 0 and 0 replaced by ``epsilon``."""
    d = F.coalesce(den, F.lit(0.0))
    return num / F.when(d == 0, F.lit(epsilon)).otherwise(d)


def zscore(avg: Column, mean: Column, std: Column, settings: Settings = DEFAULT) -> Column:
    """Guarded z-score: missing std is 0, 0 divides as epsilon; NULL, NaN or infinite gives 0."""
    return finite_or_zero(guarded_ratio(avg - mean, std, settings.zero_std_epsilon))


def with_zscore(df: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    return df.withColumn("zscore", zscore(F.col("avg"), F.col("baseline_mean"), F.col("baseline_std"), settings))


def spike_flag(z: Column, settings: Settings = DEFAULT) -> Column:
    """|z| at or above the threshold, dips included."""
    return F.coalesce(F.abs(z) >= settings.z_threshold, F.lit(False))


def saturation_flag(metric_name: Column, p95: Column, settings: Settings = DEFAULT) -> Column:
    """A *_percent metric (literal, case-sensitive suffix) whose p95 reaches the level."""
    hit = metric_name.endswith("_percent") & p95.isNotNull() & ~F.isnan(p95) & (p95 >= settings.saturation_p95)
    return F.coalesce(hit, F.lit(False))


def with_level_shift(df: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Flag a day's last window when its recent mean moved by k sigma of the day.

    Groups are date x deployment, ordered by win_start, unit, labels. With N
    windows a side, groups under 2N rows are all false; otherwise only the last
    row can be true. Means skip empty windows, sigma is the sample std of the
    day's window averages (0 becomes 1.0).
    """
    n_side = settings.level_shift_windows
    keys = ["date"] + K4
    ordered = Window.partitionBy(*keys).orderBy("win_start", "unit", "labels")
    whole = Window.partitionBy(*keys)
    a = F.when(~F.isnan(F.col("avg")), F.col("avg"))
    recent = F.avg(a).over(ordered.rowsBetween(-(n_side - 1), 0))
    previous = F.avg(a).over(ordered.rowsBetween(-(2 * n_side - 1), -n_side))
    sigma = F.stddev_samp(a).over(whole)
    sigma = F.when(sigma == 0, F.lit(1.0)).otherwise(sigma)
    rows = F.count(F.lit(1)).over(whole)
    last = F.row_number().over(ordered) == rows
    change = F.abs(recent - previous)
    defined = (recent.isNotNull() & previous.isNotNull() & sigma.isNotNull()
               & ~F.isnan(change) & ~F.isnan(sigma))
    flag = last & (rows >= 2 * n_side) & defined & (change >= F.lit(settings.level_shift_k) * sigma)
    return df.withColumn("is_level_shift", F.coalesce(flag, F.lit(False)))


def slo_lookup(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Attach the rule of the window's service and metric (exact text), in any environment.

    Rules are unique per service and metric_name, so the left join keeps the
    row count. The rules table is fixed and tiny; the planner broadcasts it by size.
    """
    r = rules.select(
        "service", "metric_name", "field", "op", "target", F.col("unit").alias("rule_unit"))
    return df.join(r, ["service", "metric_name"], "left")


def slo_breach_flag(field: Column, op: Column, target: Column) -> Column:
    """Breach of the objective named by the rule; defaults field p95 and op '<='.

    Any other field or op, no rule, or a missing or NaN actual value is no breach.
    """
    f = F.coalesce(field, F.lit("p95"))
    o = F.coalesce(op, F.lit("<="))
    actual = F.lit(None).cast("double")
    for name in STAT_COLUMNS:
        actual = F.when(f == name, F.col(name)).otherwise(actual)
    known = actual.isNotNull() & ~F.isnan(actual) & target.isNotNull() & ~F.isnan(target)
    breach = (F.when(o == "<=", actual > target)
              .when(o == ">=", actual < target)
              .otherwise(F.lit(False)))
    return F.coalesce(known & breach, F.lit(False))


def score_windows(windows: DataFrame, baseline: DataFrame, rules: DataFrame,
                  settings: Settings = DEFAULT) -> DataFrame:
    """Dense windows with baseline, z-score and the four flags."""
    joined = attach_baseline(windows, baseline)
    scored = with_zscore(joined, settings)
    scored = scored.withColumn("is_anomaly", spike_flag(F.col("zscore"), settings))
    scored = scored.withColumn("is_sustained", saturation_flag(F.col("metric_name"), F.col("p95"), settings))
    scored = with_level_shift(scored, settings)
    scored = slo_lookup(scored, rules)
    scored = scored.withColumn(
        "slo_breached", slo_breach_flag(F.col("field"), F.col("op"), F.col("target")))
    return scored.drop("field", "op", "target", "rule_unit")


def any_flag() -> Column:
    return F.col("is_anomaly") | F.col("is_sustained") | F.col("is_level_shift") | F.col("slo_breached")


def flagged(scored: DataFrame) -> DataFrame:
    """Windows that raised at least one flag: the anomaly events."""
    return scored.where(any_flag())


def slo_compliance(windows: DataFrame, rules: DataFrame) -> DataFrame:
    """Per UTC day and deployment with an objective: observed windows, breaches and compliance.

    Only windows holding samples count; unit and labels variants of a
    deployment are counted together. compliance = 1 - breached / observed; it is NULL, with
    the status ``untestable``, where the objective names no known statistic or comparison.
    """
    looked = slo_lookup(windows.where(F.col("n_samples") > 0), rules).where(F.col("target").isNotNull())
    breached = slo_breach_flag(F.col("field"), F.col("op"), F.col("target"))
    out = looked.groupBy("date", *K4, "field", "op", "target").agg(
        F.count(F.lit(1)).alias("observed_windows"),
        F.count(F.when(breached, 1)).alias("breached_windows"))
    testable = (F.coalesce("field", F.lit("p95")).isin(STAT_COLUMNS) & F.coalesce("op", F.lit("<=")).isin("<=", ">=")
                & ~F.isnan("target"))
    return (out.withColumn("compliance", F.when(testable, 1 - F.col("breached_windows") / F.col("observed_windows")))
            .withColumn("status", F.when(testable, "tested").otherwise("untestable")))
