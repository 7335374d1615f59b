import datetime as dt
import math

from pyspark.sql import functions as F

from pulsegrid.operators import baseline as B
from pulsegrid.operators import detect as D
from pulsegrid.operators import windows as W
from pulsegrid.sources import samples as S
from tests.builders import history, no_rules, rules, samples


def scored(spark, sample_df, hist=None, slo=None):
    windows = W.windows_from_samples(S.series_samples(sample_df))
    base = B.choose_baseline(hist if hist is not None else windows.limit(0), windows)
    return D.score_windows(windows, base, slo if slo is not None else no_rules(spark))


def test_constant_history_and_unseen_series(spark):
    t0 = dt.datetime(2025, 2, 13, 0)
    hist = history(spark, [{"win_start": t0, "avg": 5.0}, {"win_start": t0 + dt.timedelta(hours=1), "avg": 5.0}])
    today = samples(spark, [("2025-02-14T00:10:00Z", "5"), ("2025-02-14T01:10:00Z", "6")]).unionByName(
        samples(spark, [("2025-02-14T00:10:00Z", "9")], service="other"))
    rows = {(r["service"], r["win_start"].hour): r["zscore"] for r in scored(spark, today, hist).collect()}
    assert rows[("checkout-api", 0)] == 0.0
    assert math.isclose(rows[("checkout-api", 1)], 1e9, rel_tol=1e-6)
    assert rows[("other", 0)] == 0.0


def test_short_self_baseline(spark):
    pts = [("2025-02-14T%02d:00:00Z" % h, v) for h, v in enumerate(["0", "0", "0", "0", "100"])]
    last = [r for r in scored(spark, samples(spark, pts)).collect() if r["win_start"].hour == 4][0]
    assert math.isclose(last["zscore"], 1.7888, abs_tol=1e-3) and not last["is_anomaly"]
    pts6 = pts + [("2025-02-14T05:00:00Z", "0")]
    last6 = [r for r in scored(spark, samples(spark, pts6)).collect() if r["win_start"].hour == 4][0]
    assert math.isclose(last6["zscore"], 2.0412, abs_tol=1e-3) and last6["is_anomaly"]


def test_saturation_boundaries(spark):
    df = (samples(spark, [("2025-02-14T00:10:00Z", "85")], metric_name="cpu_percent", unit="%")
          .unionByName(samples(spark, [("2025-02-14T00:10:00Z", "84.99")], metric_name="disk_used_percent", unit="%"))
          .unionByName(samples(spark, [("2025-02-14T00:10:00Z", "99")], metric_name="cache_hitpercent", unit="%")))
    got = {r["metric_name"]: r["is_sustained"] for r in scored(spark, df).collect()}
    assert got == {"cpu_percent": True, "disk_used_percent": False, "cache_hitpercent": False}


def test_level_shift_only_on_last_row(spark):
    pts = [("2025-02-14T%02d:10:00Z" % h, v) for h, v in enumerate(["10", "10", "10", "20", "20", "20"])]
    rows = sorted(scored(spark, samples(spark, pts)).collect(), key=lambda r: r["win_start"])
    assert [r["is_level_shift"] for r in rows] == [False] * 5 + [True]
    rows5 = scored(spark, samples(spark, pts[:5])).collect()
    assert not any(r["is_level_shift"] for r in rows5)


def test_level_shift_counts_gaps_as_rows(spark):
    pts = [("2025-02-14T00:10:00Z", "10"), ("2025-02-14T01:10:00Z", "10"), ("2025-02-14T04:10:00Z", "20"),
           ("2025-02-14T05:10:00Z", "20")]
    rows = sorted(scored(spark, samples(spark, pts)).collect(), key=lambda r: r["win_start"])
    assert len(rows) == 6 and rows[-1]["is_level_shift"]


def test_slo_rules(spark):
    slo = rules(spark, [("checkout-api", "p95_latency_ms", "p95", "<=", 300.0, "ms"),
                        ("checkout-api", "requests_per_sec", "avg", ">=", 150.0, "rps"),
                        ("checkout-api", "error_rate_percent", "p99", "<=", 1.0, "%"),
                        ("checkout-api", "cpu_percent", "p95", "<", 1.0, "%"),
                        ("checkout-api", "queue_depth", None, None, 10.0, None)])
    df = (samples(spark, [("2025-02-14T00:10:00Z", "300")])
          .unionByName(samples(spark, [("2025-02-14T01:10:00Z", "300.01")]))
          .unionByName(samples(spark, [("2025-02-14T00:10:00Z", "100")], metric_name="requests_per_sec", unit="rps"))
          .unionByName(samples(spark, [("2025-02-14T00:10:00Z", "5")], metric_name="error_rate_percent", unit="%"))
          .unionByName(samples(spark, [("2025-02-14T00:10:00Z", "5")], metric_name="cpu_percent", unit="%"))
          .unionByName(samples(spark, [("2025-02-14T00:10:00Z", "11")], metric_name="queue_depth", unit="n"))
          .unionByName(samples(spark, [("2025-02-14T00:10:00Z", "999")], service="no-rule")))
    got = {(r["service"], r["metric_name"], r["win_start"].hour): r["slo_breached"]
           for r in scored(spark, df, slo=slo).collect()}
    assert got[("checkout-api", "p95_latency_ms", 0)] is False
    assert got[("checkout-api", "p95_latency_ms", 1)] is True
    assert got[("checkout-api", "requests_per_sec", 0)] is True
    assert got[("checkout-api", "error_rate_percent", 0)] is False
    assert got[("checkout-api", "cpu_percent", 0)] is False
    assert got[("checkout-api", "queue_depth", 0)] is True
    assert got[("no-rule", "p95_latency_ms", 0)] is False


def test_gap_windows_are_never_flagged_by_statistics(spark):
    pts = [("2025-02-14T00:00:00Z", "10"), ("2025-02-14T02:00:00Z", "20")]
    slo = rules(spark, [("checkout-api", "p95_latency_ms", "p95", "<=", 1.0, "ms")])
    rows = sorted(scored(spark, samples(spark, pts), slo=slo).collect(), key=lambda r: r["win_start"])
    gap = rows[1]
    assert not (gap["is_anomaly"] or gap["is_sustained"] or gap["is_level_shift"] or gap["slo_breached"])
    assert gap["zscore"] == 0.0


def test_flags_never_null(spark):
    pts = [("2025-02-14T%02d:10:00Z" % h, str(h)) for h in range(0, 8)]
    df = scored(spark, samples(spark, pts))
    for flag in D.FLAGS:
        assert df.where(F.col(flag).isNull()).count() == 0
