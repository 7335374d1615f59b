"""Incidents: runs of consecutive flagged windows of one series.

A responder reads incidents, not single hours. Flagged windows whose starts
are one window apart form one incident (gaps and islands: the window index
minus the rank among flagged windows is constant along a run). Both steps
partition by series, so on the deployment-clustered scored table they add no
exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.config import DEFAULT, Settings
from pulsegrid.operators.detect import any_flag
from pulsegrid.operators.windows import window_length, window_start
from pulsegrid.schemas import K6

INCIDENT_COLUMNS = K6 + ["incident_start", "incident_end", "date", "windows", "peak_zscore", "max_p95",
                         "spikes", "saturated", "level_shifts", "slo_breaches"]


def incidents(scored: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    flagged = scored.where(any_flag())
    index = F.floor(F.unix_micros("win_start") / F.lit(settings.window_micros))
    rank = F.row_number().over(Window.partitionBy(*K6).orderBy("win_start"))
    runs = flagged.withColumn("_run", index - rank)

    def count_of(flag: str):
        return F.count(F.when(F.col(flag), 1))

    out = runs.groupBy(*K6, "_run").agg(
        F.min("win_start").alias("incident_start"),
        F.max("win_end").alias("incident_end"),
        F.count(F.lit(1)).alias("windows"),
        F.max_by("zscore", F.abs("zscore")).alias("peak_zscore"),
        F.max(F.when(~F.isnan("p95"), F.col("p95"))).alias("max_p95"),
        count_of("is_anomaly").alias("spikes"),
        count_of("is_sustained").alias("saturated"),
        count_of("is_level_shift").alias("level_shifts"),
        count_of("slo_breached").alias("slo_breaches"),
    )
    return out.withColumn("date", F.to_date("incident_start")).select(*INCIDENT_COLUMNS)


def silences(samples: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Runs of hours in which a deployment sent nothing, between its first hour and the last of all.

    Samples are cut down to one row per deployment and hour before they are put in order, so
    a service that sends most of them weighs no more than others. ``longest_before`` tells
    an outage from a service that always reports rarely.
    """
    deployment = ["service", "environment", "region"]
    hours = samples.select(*deployment, window_start(F.col("timestamp"), settings).alias("hour")).distinct()
    step = window_length(settings)
    last = hours.agg(F.max(F.unix_micros("hour"))).first()[0]
    end = F.timestamp_micros(F.lit(last).cast("bigint")) + step
    ordered = Window.partitionBy(*deployment).orderBy("hour")
    following = hours.withColumn("next", F.lead("hour").over(ordered))
    runs = following.select(*deployment, (F.col("hour") + step).alias("silent_from"), F.coalesce(F.col("next"), end).alias("silent_to"),
                            F.col("next").isNull().alias("is_open")).where("silent_from < silent_to")
    length = (F.unix_micros("silent_to") - F.unix_micros("silent_from")) / settings.window_micros
    earlier = Window.partitionBy(*deployment).orderBy("silent_from").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("hours", length.cast("bigint"))
    return runs.select(*deployment, "silent_from", "silent_to", "hours", "is_open",
                       F.coalesce(F.max("hours").over(earlier), F.lit(0)).cast("bigint").alias("longest_before"))


def joint_anomalies(hours: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Pairs of services of one environment and region that are anomalous in the same hours.

    ``hours`` has one row per ``environment, region, service, win_start`` with ``flagged``.
    ``lift`` above 1 means more often together than by chance. ``a_first`` counts the hours
    in which b starts after an hour in which a was flagged, ``b_first`` the reverse.
    """
    place = ["environment", "region"]
    step = window_length(settings)
    observed = hours.groupBy(*place).agg(F.count_distinct("win_start").alias("hours"))
    flagged = hours.where("flagged").select(*place, "service", "win_start")
    before = F.lag("win_start").over(Window.partitionBy(*place, "service").orderBy("win_start"))
    flagged = flagged.withColumn("starts", ~F.coalesce(before == F.col("win_start") - step, F.lit(False)))

    one = flagged.select(*place, "win_start", F.col("service").alias("service_a"))
    other = flagged.select(*place, "win_start", F.col("service").alias("service_b"), "starts")
    pair = [*place, "service_a", "service_b"]
    both = one.join(other, [*place, "win_start"]).where("service_a < service_b").select(
        *pair, F.lit(1).alias("both"), F.lit(0).alias("a_first"), F.lit(0).alias("b_first"))
    followed = (one.withColumn("win_start", F.col("win_start") + step).join(other.where("starts"), [*place, "win_start"])
                .where("service_a != service_b"))
    a_leads = F.col("service_a") < F.col("service_b")
    followed = followed.select(
        *place, F.least("service_a", "service_b").alias("service_a"), F.greatest("service_a", "service_b").alias("service_b"),
        F.lit(0).alias("both"), a_leads.cast("int").alias("a_first"), (~a_leads).cast("int").alias("b_first"))
    pairs = both.unionByName(followed).groupBy(*pair).agg(
        F.sum("both").alias("hours_both"), F.sum("a_first").alias("a_first"), F.sum("b_first").alias("b_first")).where("hours_both > 0")

    totals = flagged.groupBy(*place, "service").agg(F.count(F.lit(1)).alias("n"))
    for side in ("a", "b"):
        pairs = pairs.join(totals.select(*place, F.col("service").alias(f"service_{side}"), F.col("n").alias(f"hours_{side}")),
                           [*place, f"service_{side}"])
    lift = F.col("hours_both") * F.col("hours") / (F.col("hours_a") * F.col("hours_b"))
    return pairs.join(observed, place).select(*pair, "hours_a", "hours_b", "hours_both", lift.alias("lift"), "a_first", "b_first")
