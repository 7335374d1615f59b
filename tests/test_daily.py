import math

from pulsegrid.operators import rollups as R
from pulsegrid.sources import samples as S
from tests.builders import samples


def compared(spark, means):
    pts = [("2025-02-%02dT00:10:00Z" % (i + 1), str(m)) for i, m in enumerate(means)]
    daily = R.with_daily_comparisons(R.daily_rollup(S.series_samples(samples(spark, pts))))
    return sorted(daily.collect(), key=lambda r: r["date"])


def test_day_over_day_guards(spark):
    rows = compared(spark, [0, 0, 5, 10])
    assert [r["d1_pct"] for r in rows] == [0.0, 0.0, float("inf"), 1.0]
    assert [r["trend"] for r in rows] == ["flat", "flat", "up", "up"]


def test_week_over_week_counts_rows(spark):
    rows = compared(spark, [1, 2, 3, 4, 5, 6, 7, 2])
    assert [r["d7_pct"] for r in rows[:7]] == [0.0] * 7
    assert rows[7]["d7_pct"] == 1.0


def test_rolling_zscore(spark):
    rows = compared(spark, [1, 2, 3, 4, 5, 6, 7])
    assert [r["zscore_28d"] for r in rows[:6]] == [0.0] * 6
    assert all(r["roll_mean"] is None for r in rows[:6])
    assert math.isclose(rows[6]["zscore_28d"], 1.3887, abs_tol=1e-3)


def test_daily_dedup_prefers_smallest_unit_then_labels(spark):
    pts = [("2025-02-01T00:10:00Z", "1")]
    df = (samples(spark, pts, unit="ms", labels="a=1").unionByName(samples(spark, pts, unit="%", labels="b"))
          .unionByName(samples(spark, pts, unit="%", labels="a")))
    out = R.daily_summaries(S.series_samples(df)).collect()
    assert len(out) == 1 and out[0]["unit"] == "%" and out[0]["labels"] == "a"


def test_daily_provenance_lists_distinct_files(spark):
    pts = [("2025-02-01T00:10:00Z", "1")]
    df = (samples(spark, pts, source_csv="metrics_2025-02-02.csv")
          .unionByName(samples(spark, pts, source_csv="metrics_2025-02-01.csv"))
          .unionByName(samples(spark, pts, source_csv=None))
          .unionByName(samples(spark, pts, source_csv="metrics_2025-02-01.csv")))
    row = R.daily_rollup(S.series_samples(df)).collect()[0]
    assert row["source_csv"] == "metrics_2025-02-01.csv,metrics_2025-02-02.csv"
    assert row["n_samples"] == 4
