import datetime as dt
import json

from pyspark.sql import functions as F

from pulsegrid.functions.text import fixed, labels_text
from pulsegrid.operators import documents as Doc
from pulsegrid.schemas import DOCUMENTS


def test_number_text(spark):
    df = spark.createDataFrame([(0.125,), (None,), (float("inf"),), (float("-inf"),), (float("nan"),), (2.675,),
                                (-0.125,), (1e9,)], "x double")
    got = [r[0] for r in df.select(fixed(F.col("x"))).collect()]
    assert got == ["0.13", "nan", "inf", "-inf", "nan", "2.68", "-0.13", "1000000000.00"]
    signed = [r[0] for r in df.select(fixed(F.col("x") * 100, 1, signed=True)).collect()]
    assert signed[:4] == ["+12.5", "nan", "+inf", "-inf"]


def test_labels_text(spark):
    values = ["", " ", "\t\n", " 　", "a=1", " a=1 ", "pod=østre-80;zone=b", None]
    df = spark.createDataFrame([(v,) for v in values], "labels string")
    got = [r[0] for r in df.select(labels_text(F.col("labels"))).collect()]
    assert got == ["none", "none", "none", "none", "a=1", " a=1 ", "pod=østre-80;zone=b", "none"]


def event_row(spark, **over):
    base = dict(service="checkout-api", environment="prod", region="ap-south-1", metric_name="p95_latency_ms",
                unit="ms", labels="", win_start=dt.datetime(2025, 2, 14, 12), win_end=dt.datetime(2025, 2, 14, 13),
                date=dt.date(2025, 2, 14), avg=442.5, p95=514.75, max=520.0, volatility=74.2159, trend="flat",
                zscore=2.2634, is_sustained=False, is_level_shift=False, slo_breached=True, is_anomaly=True,
                source_files="metrics_2025-02-14.csv")
    base.update(over)
    schema = ("service string, environment string, region string, metric_name string, unit string, labels string, "
              "win_start timestamp, win_end timestamp, date date, avg double, p95 double, max double, "
              "volatility double, trend string, zscore double, is_sustained boolean, is_level_shift boolean, "
              "slo_breached boolean, is_anomaly boolean, source_files string")
    cols = [c.split(" ")[0] for c in schema.split(", ")]
    return spark.createDataFrame([tuple(base[c] for c in cols)], schema)


def test_anomaly_card_text_and_id(spark):
    doc = Doc.anomaly_documents(event_row(spark)).collect()[0]
    assert doc["text"] == (
        "[Anomaly] checkout-api p95_latency_ms (prod/ap-south-1) on 2025-02-14 "
        "2025-02-14 12:00:00+00:00–2025-02-14 13:00:00+00:00 UTC\n"
        "avg: 442.50ms p95: 514.75ms max: 520.00ms\n"
        "Pattern: flat, volatility: 74.22; z=2.26\n"
        "Sustained: no | Level shift: no | SLO breach: yes\n"
        "Labels: none\n"
        "Provenance: metrics_2025-02-14.csv")
    assert doc["id"] == "checkout-api|p95_latency_ms|prod|ap-south-1|2025-02-14T12:00:00+00:00|anomaly"


def test_summary_card_text_and_id(spark):
    schema = ("date date, service string, environment string, region string, metric_name string, unit string, "
              "labels string, mean double, p50 double, p95 double, max double, d1_pct double, d7_pct double, "
              "zscore_28d double, trend string, source_csv string")
    row = (dt.date(2025, 2, 14), "checkout-api", "prod", "ap-south-1", "error_rate_percent", "%", "a=1",
           0.877, 0.22, 2.62, 2.8, -0.125, float("inf"), 0.0, "up", "a.csv,b.csv")
    doc = Doc.summary_documents(spark.createDataFrame([row], schema)).collect()[0]
    assert doc["text"] == (
        "[Daily Summary] checkout-api error_rate_percent (prod/ap-south-1) on 2025-02-14\n"
        "mean: 0.88% p50: 0.22% p95: 2.62% max: 2.80%\n"
        "DoD: -12.5% WoW: +inf% z(28d)=0.00\n"
        "Trend: up; Level shift: no\n"
        "Labels: a=1\n"
        "Provenance: a.csv,b.csv")
    assert doc["id"] == "checkout-api|error_rate_percent|prod|ap-south-1|2025-02-14|summary"


def test_id_collision_keeps_smallest_labels(spark):
    a = Doc.anomaly_documents(event_row(spark, labels="a=2"))
    b = Doc.anomaly_documents(event_row(spark, labels="a=1"))
    union = a.unionByName(b)
    out = Doc.dedup_documents(union).collect()
    assert len(out) == 1 and out[0]["labels"] == "a=1"
    assert Doc.count_by_type(union).collect()[0]["documents"] == 2


def test_metadata_json(spark):
    row = {f.name: None for f in DOCUMENTS.fields}
    row.update(id="x", text="t", embedding=[0.0], type="anomaly", service='svc "q"', environment="prod",
               region="NA", metric_name="m", unit="ms", date=dt.date(2025, 2, 14), labels="", source_csv="",
               win_start=dt.datetime(2025, 2, 14, 12), win_end=dt.datetime(2025, 2, 14, 13), zscore=float("inf"),
               volatility=None, is_sustained=False, is_level_shift=True, slo_breached=False, trend="flat")
    df = spark.createDataFrame([tuple(row[f.name] for f in DOCUMENTS.fields)], DOCUMENTS)
    meta = json.loads(df.select(Doc.metadata_json(df)).collect()[0][0])
    assert meta == {"type": "anomaly", "service": 'svc "q"', "environment": "prod", "region": "NA",
                    "metric_name": "m", "unit": "ms", "date": "2025-02-14", "labels": "", "source_csv": "",
                    "win_start": "2025-02-14T12:00:00+00:00", "win_end": "2025-02-14T13:00:00+00:00",
                    "zscore": "inf", "is_sustained": False, "is_level_shift": True, "slo_breached": False}
