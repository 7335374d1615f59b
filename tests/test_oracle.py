"""Each job against its DuckDB statement over the same tables."""

import math

import duckdb
import numpy as np
import pandas as pd
import pytest

from pulsegrid.plans import daily, detection, documents, reports, samples, search, store, windows
from pulsegrid.streaming import incremental

TABLES = ["metric_samples", "window_history", "slo_rules", "metric_documents", "doc_batches", "questions"]

CASES = [
    (samples.clean_samples, samples.CLEAN_SAMPLES_SQL),
    (samples.sample_quarantine, samples.SAMPLE_QUARANTINE_SQL),
    (samples.parse_value, samples.PARSE_VALUE_SQL),
    (samples.parse_timestamp, samples.PARSE_TIMESTAMP_SQL),
    (samples.derive_date, samples.DERIVE_DATE_SQL),
    (samples.labels_text, samples.LABELS_TEXT_SQL),
    (samples.fill_labels, samples.FILL_LABELS_SQL),
    (samples.add_provenance, samples.ADD_PROVENANCE_SQL),
    (samples.drop_null_keys, samples.DROP_NULL_KEYS_SQL),
    (windows.window_volatility, windows.WINDOW_VOLATILITY_SQL),
    (windows.history_scan, windows.HISTORY_SCAN_SQL),
    (documents.iso_time_text, documents.ISO_TIME_TEXT_SQL),
    (store.document_scan, store.DOCUMENT_SCAN_SQL),
    (windows.window_stats, windows.WINDOW_STATS_SQL),
    (windows.window_percentiles, windows.WINDOW_PERCENTILES_SQL),
    (detection.baseline_stats, detection.BASELINE_STATS_SQL),
    (detection.scored_windows, detection.SCORED_WINDOWS_SQL),
    (detection.service_hour_anomalies, detection.SERVICE_HOUR_ANOMALIES_SQL),
    (detection.slo_compliance, detection.SLO_COMPLIANCE_SQL),
    (daily.daily_rollup, daily.DAILY_ROLLUP_SQL),
    (daily.daily_summaries, daily.DAILY_SUMMARIES_SQL),
    (daily.day_over_day, daily.DAY_OVER_DAY_SQL),
    (daily.week_over_week, daily.WEEK_OVER_WEEK_SQL),
    (daily.daily_trend, daily.DAILY_TREND_SQL),
    (daily.rolling_stats, daily.ROLLING_STATS_SQL),
    (daily.rolling_zscore, daily.ROLLING_ZSCORE_SQL),
    (daily.daily_dedup, daily.DAILY_DEDUP_SQL),
    (detection.event_filter, detection.EVENT_FILTER_SQL),
    (detection.slo_lookup, detection.SLO_LOOKUP_SQL),
    (store.duplicate_id_check, store.DUPLICATE_ID_CHECK_SQL),
    (store.document_upsert, store.DOCUMENT_UPSERT_SQL),
    (store.replace_dates, store.REPLACE_DATES_SQL),
    (store.document_delete, store.DOCUMENT_DELETE_SQL),
    (store.collection_versions, store.COLLECTION_VERSIONS_SQL),
    (search.metadata_filter, search.METADATA_FILTER_SQL),
    (search.vector_topk, search.VECTOR_TOPK_SQL),
    (search.filtered_topk, search.FILTERED_TOPK_SQL),
    (search.batch_topk, search.BATCH_TOPK_SQL),
    (search.hybrid_search, search.HYBRID_SEARCH_SQL),
    (incremental.incremental_summaries, daily.INCREMENTAL_SUMMARIES_SQL),
    (reports.threshold_tuning, reports.THRESHOLD_TUNING_SQL),
    (reports.summary_vs_events, reports.SUMMARY_VS_EVENTS_SQL),
    (reports.service_silence, reports.SERVICE_SILENCE_SQL),
    (reports.joint_anomalies, reports.JOINT_ANOMALIES_SQL),
    (reports.saturation_forecast, reports.SATURATION_FORECAST_SQL),
]


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    return con


def canonical(value):
    """Comparable form of a cell: None for missing, text for times and lists."""
    if value is None or value is pd.NaT or value is pd.NA:
        return None
    if isinstance(value, float) and math.isnan(value):
        return "nan"
    if isinstance(value, (list, tuple, np.ndarray)):
        return tuple(round(float(x), 6) for x in value)
    if hasattr(value, "strftime"):
        return pd.Timestamp(value).strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(value, (np.bool_, bool)):
        return bool(value)
    if isinstance(value, (np.integer,)):
        return int(value)
    return value


def close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def frame_rows(df: pd.DataFrame, cols):
    rows = [tuple(canonical(v) for v in rec) for rec in df[cols].itertuples(index=False, name=None)]

    def key(r):
        return tuple((0, "") if v is None else (1, str(round(v, 6)) if isinstance(v, float) else str(v)) for v in r)
    return sorted(rows, key=key)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, duck, job, sql):
    got = job(spark, sf001).toPandas()
    want = duck.execute(sql).df()
    cols = list(got.columns)
    assert set(cols) <= set(want.columns)
    a, b = frame_rows(got, cols), frame_rows(want, cols)
    assert len(a) == len(b)
    bad = [(x, y) for x, y in zip(a, b) if not all(close(p, q) for p, q in zip(x, y))]
    assert not bad, bad[:3]


def test_retrieval_quality_matches_sql(spark, sf001, duck):
    # Compared row by row, since pandas would turn missing ranks into NaN.
    got = search.retrieval_quality(spark, sf001)
    want = duck.execute(f"SELECT {', '.join(got.columns)} FROM ({search.RETRIEVAL_QUALITY_SQL})").fetchall()
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) > 5 and sorted(rows) == sorted(want)
