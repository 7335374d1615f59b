import datetime as dt

from pyspark.sql import functions as F

from pulsegrid.functions.parsing import parse_timestamp, parse_value
from pulsegrid.sources import samples as S
from pulsegrid.sources.exports import read_csv_samples
from tests.builders import raw


def test_timestamp_forms_and_failures(spark):
    texts = ["2026-05-04T10:15:00Z", "2026-05-04T10:15:00+00:00", "2026-05-04 10:15:00",
             "2025-02-14T02:00:00+05:30", "2026-05-04T10:15:00.123Z", "2026-05-04T06:15:00-04:00",
             "bad", "12:00:00", "2026-02-30T10:00:00Z", "1781234567", "2026/05/07 10:00", None,
             " 2026-05-04T10:15:00Z"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r["t"]: r["p"] for r in df.select("t", parse_timestamp(F.col("t")).alias("p")).collect()}
    assert got["2026-05-04T10:15:00Z"] == dt.datetime(2026, 5, 4, 10, 15)
    assert got["2026-05-04T10:15:00+00:00"] == dt.datetime(2026, 5, 4, 10, 15)
    assert got["2026-05-04 10:15:00"] == dt.datetime(2026, 5, 4, 10, 15)
    assert got["2025-02-14T02:00:00+05:30"] == dt.datetime(2025, 2, 13, 20, 30)
    assert got["2026-05-04T10:15:00.123Z"] == dt.datetime(2026, 5, 4, 10, 15, 0, 123000)
    assert got["2026-05-04T06:15:00-04:00"] == dt.datetime(2026, 5, 4, 10, 15)
    for bad in ["bad", "12:00:00", "2026-02-30T10:00:00Z", "1781234567", "2026/05/07 10:00", None,
                " 2026-05-04T10:15:00Z"]:
        assert got[bad] is None, bad


def test_value_forms_and_failures(spark):
    texts = ["192", "-1.5", "0.0412e3", "1.", ".5", "+2E-2", "inf", "-inf",
             "x", "NaN", "nan", "1d", "1f", "1,204.5", "0x1F", "12..5", "n/a", "-", "null", "", None, "Infinity"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r["t"]: r["v"] for r in df.select("t", parse_value(F.col("t")).alias("v")).collect()}
    assert got["192"] == 192.0 and got["-1.5"] == -1.5 and got["0.0412e3"] == 41.2
    assert got["1."] == 1.0 and got[".5"] == 0.5 and got["+2E-2"] == 0.02
    assert got["inf"] == float("inf") and got["-inf"] == float("-inf")
    for bad in ["x", "NaN", "nan", "1d", "1f", "1,204.5", "0x1F", "12..5", "n/a", "-", "null", "", None, "Infinity"]:
        assert got[bad] is None, bad


def test_clean_and_quarantine_partition_the_input(spark):
    rows = [
        {"timestamp": "2025-02-14T00:15:00Z", "metric_value": "192"},
        {"timestamp": "bad", "metric_value": "1"},
        {"timestamp": "12:00:00", "metric_value": "x"},
        {"timestamp": "2025-02-14T00:15:00Z", "metric_value": "NaN"},
        {"timestamp": "2025-02-14T00:15:00Z", "metric_value": None},
        {"timestamp": "2025-02-14T02:00:00+05:30", "metric_value": "7", "region": "NA", "labels": None},
        {"timestamp": "2025-02-14T00:15:00Z", "metric_value": "1d", "service": None},
    ]
    df = raw(spark, rows)
    clean = S.clean_samples(df).collect()
    bad = S.quarantine_samples(df).collect()
    assert len(clean) + len(bad) == len(rows)
    assert len(clean) == 2
    shifted = [r for r in clean if r["region"] == "NA"][0]
    assert shifted["timestamp"] == dt.datetime(2025, 2, 13, 20, 30)
    assert shifted["date"] == dt.date(2025, 2, 13)
    assert shifted["labels"] == ""
    reasons = sorted(r["reason"] for r in bad)
    assert reasons == ["metric_value", "metric_value", "metric_value", "timestamp", "timestamp"]


def test_null_keys_are_dropped_but_blank_text_is_kept(spark):
    df = raw(spark, [
        {"timestamp": "2025-02-14T00:15:00Z", "metric_value": "1", "service": None},
        {"timestamp": "2025-02-14T00:15:00Z", "metric_value": "1", "service": ""},
        {"timestamp": "2025-02-14T00:15:00Z", "metric_value": "1", "unit": None},
        {"timestamp": "2025-02-14T00:15:00Z", "metric_value": "1", "service": " checkout-api"},
    ])
    kept = S.series_samples(df).collect()
    assert sorted(r["service"] for r in kept) == ["", " checkout-api"]


def test_csv_headers_bind_by_name_with_defaults(spark, scratch):
    path = f"{scratch}/metrics_2025-02-14.csv"
    with open(path, "w") as f:
        f.write("metric_value,region,timestamp,service,environment,metric_name,unit\n")
        f.write("192,NA,2025-02-14T00:15:00Z,checkout-api,prod,p95_latency_ms,ms\n")
        f.write(",NA,2025-02-14T00:16:00Z,checkout-api,prod,p95_latency_ms,ms\n")
    clean = S.clean_samples(read_csv_samples(spark, path)).collect()
    assert len(clean) == 1
    row = clean[0]
    assert row["region"] == "NA" and row["metric_value"] == 192.0
    assert row["labels"] == "" and row["source_csv"] == "metrics_2025-02-14.csv"


def test_header_only_csv_gives_no_samples(spark, scratch):
    path = f"{scratch}/metrics_2025-02-15.csv"
    with open(path, "w") as f:
        f.write("timestamp,date,service,environment,region,metric_name,metric_value,unit,labels,source_csv\n")
    assert S.clean_samples(read_csv_samples(spark, path)).count() == 0


def test_store_samples_writes_clean_and_quarantine_beside_each_other(spark, scratch):
    df = raw(spark, [{"timestamp": "2025-02-14T00:15:00Z", "metric_value": "1"},
                     {"timestamp": "bad", "metric_value": "2"}])
    S.store_samples(df, f"{scratch}/samples")
    assert S.read_stored_clean(spark, f"{scratch}/samples").count() == 1
    assert S.read_stored_quarantine(spark, f"{scratch}/samples").count() == 1


def test_usable_rows_are_stored_without_the_text_they_were_parsed_from(spark, scratch):
    rows = raw(spark, [{"timestamp": "2026-05-04T10:15:00Z", "metric_value": "1.5"}, {"timestamp": "2026-05-04T10:15:00Z", "metric_value": "bad"}])
    S.store_samples(rows, f"{scratch}/samples")
    stored = {r["outcome"]: (r["timestamp"], r["metric_value"]) for r in spark.read.parquet(f"{scratch}/samples").collect()}
    assert stored == {"clean": (None, None), "quarantine": ("2026-05-04T10:15:00Z", "bad")}
    assert S.read_stored_clean(spark, f"{scratch}/samples").collect() == S.clean_samples(rows).collect()
    assert S.read_stored_quarantine(spark, f"{scratch}/samples").collect() == S.quarantine_samples(rows).collect()
