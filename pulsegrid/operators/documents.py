"""Searchable documents: six-line cards, deterministic ids and metadata.

An anomaly document describes one flagged window; a summary document one
daily row. Ids leave out unit and labels, so re-running a day overwrites its
documents instead of duplicating them; variants of one window share an id and
the one with the smallest unit, then labels, is kept before embedding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegrid.functions.text import (
    card_time, date_text, fixed, iso_time, json_number, json_string, labels_text, yes_no,
)
from pulsegrid.operators.rollups import first_variant
from pulsegrid.schemas import ANOMALY_METADATA, COMMON_METADATA, DOCUMENT_TEXT_COLUMNS, SUMMARY_METADATA

ANOMALY_DOC_COLUMNS = ["id", "text", "type", "service", "environment", "region", "metric_name", "unit",
                       "date", "labels", "source_csv"] + ANOMALY_METADATA
SUMMARY_DOC_COLUMNS = ["id", "text", "type", "service", "environment", "region", "metric_name", "unit",
                       "date", "labels", "source_csv"] + SUMMARY_METADATA
LINE = "\n"


def _head(kind: str) -> list[Column]:
    c = F.col
    return [F.lit(f"[{kind}] "), c("service"), F.lit(" "), c("metric_name"), F.lit(" ("),
            c("environment"), F.lit("/"), c("region"), F.lit(") on "), date_text(c("date"))]


def anomaly_card() -> Column:
    """Card of a flagged window; ``source_files`` holds the window's export names."""
    c = F.col
    unit = F.coalesce(c("unit"), F.lit(""))
    return F.concat(
        *_head("Anomaly"), F.lit(" "), card_time(c("win_start")), F.lit("–"), card_time(c("win_end")),
        F.lit(" UTC" + LINE),
        F.lit("avg: "), fixed(c("avg")), unit, F.lit(" p95: "), fixed(c("p95")), unit,
        F.lit(" max: "), fixed(c("max")), unit, F.lit(LINE),
        F.lit("Pattern: "), c("trend"), F.lit(", volatility: "), fixed(c("volatility")),
        F.lit("; z="), fixed(c("zscore")), F.lit(LINE),
        F.lit("Sustained: "), yes_no(c("is_sustained")), F.lit(" | Level shift: "), yes_no(c("is_level_shift")),
        F.lit(" | SLO breach: "), yes_no(c("slo_breached")), F.lit(LINE),
        F.lit("Labels: "), labels_text(c("labels")), F.lit(LINE),
        F.lit("Provenance: "), F.coalesce(c("source_files"), F.lit("")),
    )


def summary_card() -> Column:
    """Card of a daily summary row; the level-shift line is a fixed literal."""
    c = F.col
    unit = F.coalesce(c("unit"), F.lit(""))
    return F.concat(
        *_head("Daily Summary"), F.lit(LINE),
        F.lit("mean: "), fixed(c("mean")), unit, F.lit(" p50: "), fixed(c("p50")), unit,
        F.lit(" p95: "), fixed(c("p95")), unit, F.lit(" max: "), fixed(c("max")), unit, F.lit(LINE),
        F.lit("DoD: "), fixed(c("d1_pct") * 100, 1, signed=True), F.lit("% WoW: "),
        fixed(c("d7_pct") * 100, 1, signed=True), F.lit("% z(28d)="), fixed(c("zscore_28d")), F.lit(LINE),
        F.lit("Trend: "), c("trend"), F.lit("; Level shift: no" + LINE),
        F.lit("Labels: "), labels_text(c("labels")), F.lit(LINE),
        F.lit("Provenance: "), F.coalesce(c("source_csv"), F.lit("")),
    )


def anomaly_id() -> Column:
    c = F.col
    return F.concat_ws("|", c("service"), c("metric_name"), c("environment"), c("region"),
                       iso_time(c("win_start")), F.lit("anomaly"))


def summary_id() -> Column:
    c = F.col
    return F.concat_ws("|", c("service"), c("metric_name"), c("environment"), c("region"),
                       date_text(c("date")), F.lit("summary"))


def anomaly_documents(events: DataFrame) -> DataFrame:
    """One document per flagged window (ids may repeat across unit or labels variants)."""
    return events.select(
        anomaly_id().alias("id"), anomaly_card().alias("text"), F.lit("anomaly").alias("type"),
        "service", "environment", "region", "metric_name", "unit", "date", "labels",
        F.coalesce(F.col("source_files"), F.lit("")).alias("source_csv"),
        *ANOMALY_METADATA,
    )


def summary_documents(summaries: DataFrame) -> DataFrame:
    """One document per daily summary row."""
    return summaries.select(
        summary_id().alias("id"), summary_card().alias("text"), F.lit("summary").alias("type"),
        "service", "environment", "region", "metric_name", "unit", "date", "labels", "source_csv",
        *SUMMARY_METADATA,
    )


def union_documents(anomalies: DataFrame, summaries: DataFrame) -> DataFrame:
    """Both document types in one table by column name; the other type's columns are NULL."""
    return anomalies.unionByName(summaries, allowMissingColumns=True).select(*DOCUMENT_TEXT_COLUMNS)


def dedup_documents(docs: DataFrame) -> DataFrame:
    """One document per id: the smallest unit, then labels."""
    return first_variant(docs, ["id"])


def count_by_type(docs: DataFrame) -> DataFrame:
    return docs.groupBy("type").agg(F.count(F.lit(1)).alias("documents"))


def metadata_json(docs: DataFrame) -> Column:
    """Metadata of a document as a JSON object; NULL members are left out.

    Times print as ISO-8601 with +00:00, dates as YYYY-MM-DD, flags as booleans,
    finite numbers as numbers and non-finite ones as the strings inf, -inf, nan.
    """
    types = dict(docs.dtypes)
    is_anomaly = F.col("type") == "anomaly"
    is_summary = F.col("type") == "summary"
    members = []
    for name in COMMON_METADATA + ANOMALY_METADATA + SUMMARY_METADATA:
        c = F.col(name)
        kind = types[name]
        if kind == "timestamp":
            value = json_string(iso_time(c))
        elif kind == "date":
            value = json_string(date_text(c))
        elif kind == "boolean":
            value = F.when(c, F.lit("true")).otherwise(F.lit("false"))
        elif kind == "double":
            value = json_number(c)
        else:
            value = json_string(c)
        member = F.concat(F.lit(f'"{name}":'), value)
        if name in ANOMALY_METADATA:
            member = F.when(is_anomaly, member)
        elif name in SUMMARY_METADATA:
            member = F.when(is_summary, member)
        members.append(F.when(c.isNotNull(), member))
    return F.concat(F.lit("{"), F.concat_ws(",", *members), F.lit("}"))
