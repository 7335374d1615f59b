"""Small made-up inputs for the tests: raw sample rows, windows and documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsegrid.schemas import RAW_SAMPLE_COLUMNS, RAW_SAMPLES, SLO_RULES, WINDOW_HISTORY


def raw(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Raw sample rows; unspecified keys default to one made-up series."""
    defaults = {"timestamp": None, "date": None, "service": "checkout-api", "environment": "prod",
                "region": "ap-south-1", "metric_name": "p95_latency_ms", "metric_value": None,
                "unit": "ms", "labels": None, "source_csv": "metrics_2025-02-14.csv"}
    data = [tuple({**defaults, **r}[c] for c in RAW_SAMPLE_COLUMNS) for r in rows]
    return spark.createDataFrame(data, RAW_SAMPLES)


def samples(spark: SparkSession, points: list[tuple], **keys) -> DataFrame:
    """Raw rows from (timestamp text, value text) pairs sharing the given keys."""
    return raw(spark, [{"timestamp": t, "metric_value": v, **keys} for t, v in points])


def history(spark: SparkSession, rows: list[dict]) -> DataFrame:
    base = {"service": "checkout-api", "environment": "prod", "region": "ap-south-1",
            "metric_name": "p95_latency_ms", "unit": "ms", "labels": "", "trend": "flat"}
    import datetime as dt
    out = []
    for r in rows:
        r = {**base, **r}
        ws = r["win_start"]
        out.append(tuple(r.get(f.name, None) if f.name not in ("win_end", "date") else
                         (ws + dt.timedelta(hours=1) if f.name == "win_end" else ws.date())
                         for f in WINDOW_HISTORY.fields))
    return spark.createDataFrame(out, WINDOW_HISTORY)


def rules(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, SLO_RULES)


def no_rules(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SLO_RULES)
