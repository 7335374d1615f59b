import datetime as dt
import math

from pulsegrid.config import DEFAULT
from pulsegrid.operators import windows as W
from pulsegrid.sources import samples as S
from tests.builders import samples


def dense_rows(spark, points, settings=DEFAULT, **keys):
    df = S.series_samples(samples(spark, points, **keys))
    return sorted(W.windows_from_samples(df, settings).collect(), key=lambda r: r["win_start"])


def test_window_edges(spark):
    rows = dense_rows(spark, [("2025-02-14T00:59:59Z", "1"), ("2025-02-14T01:00:00Z", "2")])
    assert [r["win_start"] for r in rows] == [dt.datetime(2025, 2, 14, 0), dt.datetime(2025, 2, 14, 1)]
    assert rows[0]["win_end"] == dt.datetime(2025, 2, 14, 1)
    assert [r["n_samples"] for r in rows] == [1, 1]


def test_percentiles_and_volatility(spark):
    rows = dense_rows(spark, [("2025-02-14T00:0%d:00Z" % i, v) for i, v in enumerate(["1", "2", "4", "8"])])
    r = rows[0]
    assert r["p50"] == 3.0
    assert math.isclose(r["p95"], 7.4, rel_tol=1e-12)
    assert math.isclose(r["volatility"], 3.0957, abs_tol=1e-4)
    assert r["min"] == 1.0 and r["max"] == 8.0 and r["avg"] == 3.75


def test_single_sample_window(spark):
    r = dense_rows(spark, [("2025-02-14T00:10:00Z", "5")])[0]
    assert r["p50"] == 5.0 and r["p95"] == 5.0 and r["volatility"] is None


def test_infinite_values_follow_ieee(spark):
    r = dense_rows(spark, [("2025-02-14T00:10:00Z", "inf"), ("2025-02-14T00:11:00Z", "-inf")])[0]
    assert math.isnan(r["avg"]) and math.isnan(r["volatility"])
    assert r["min"] == float("-inf") and r["max"] == float("inf")
    # x[lo] + f (x[hi] - x[lo]) with an infinite lower end point is NaN.
    assert math.isnan(r["p50"])


def test_gap_fill_and_trend(spark):
    rows = dense_rows(spark, [("2025-02-14T00:00:00Z", "10"), ("2025-02-14T02:00:00Z", "20"),
                              ("2025-02-14T03:00:00Z", "30"), ("2025-02-14T04:00:00Z", "25")])
    assert [r["n_samples"] for r in rows] == [1, 0, 1, 1, 1]
    gap = rows[1]
    assert all(gap[c] is None for c in ["min", "avg", "max", "p50", "p95", "volatility"])
    assert [r["trend"] for r in rows] == ["flat", "flat", "flat", "up", "down"]


def test_fifteen_minute_windows(spark):
    rows = dense_rows(spark, [("2025-02-14T00:14:59Z", "1"), ("2025-02-14T00:45:00Z", "2")],
                      DEFAULT.with_window(15))
    assert [r["win_start"].minute for r in rows] == [0, 15, 30, 45]
    assert rows[-1]["win_end"] == dt.datetime(2025, 2, 14, 1, 0)


def test_series_are_exact_key_combinations(spark):
    a = samples(spark, [("2025-02-14T00:10:00Z", "1")], labels="a=1")
    b = samples(spark, [("2025-02-14T00:10:00Z", "3")], labels="a=2")
    c = samples(spark, [("2025-02-14T00:10:00Z", "5")], service="Checkout-api")
    rows = W.observed_windows(S.series_samples(a.unionByName(b).unionByName(c))).collect()
    assert len(rows) == 3


def test_result_does_not_depend_on_input_order(spark):
    pts = [("2025-02-14T%02d:%02d:00Z" % (h, m), str(h * 7 + m)) for h in range(0, 24, 3) for m in (1, 7, 33)]
    df = S.series_samples(samples(spark, pts))
    a = sorted(W.windows_from_samples(df).collect())
    b = sorted(W.windows_from_samples(df.repartition(7).orderBy("metric_value")).collect())
    assert a == b


def test_day_restart_cuts_gaps_at_midnight(spark):
    df = S.series_samples(samples(spark, [("2025-02-14T22:00:00Z", "1"), ("2025-02-15T02:00:00Z", "2")]))
    rows = W.windows_from_samples(df, restart_each_day=True).collect()
    assert len(rows) == 2 and all(r["trend"] == "flat" for r in rows)
