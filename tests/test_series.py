from pulsegrid.operators import rollups as R
from pulsegrid.operators import windows as W
from pulsegrid.operators.series import keyed_by_series
from pulsegrid.schemas import K6
from pulsegrid.sources import samples as S
from tests.builders import raw


def test_samples_are_grouped_without_the_texts_of_their_series(spark):
    # Made up: two series whose texts are the same ones in other places.
    rows = [{"timestamp": f"2025-02-14T0{h}:10:00Z", "metric_value": str(v), "service": s, "region": r}
            for s, r, v in (("a", "b", 1), ("b", "a", 5)) for h in (1, 1, 3)]
    samples = S.series_samples(raw(spark, rows))
    assert not set(K6) & set(keyed_by_series(samples, "metric_value").columns)
    hourly, daily = W.hourly_and_daily(samples)
    assert sorted((r.service, r.region, r.win_start.hour, r.n_samples, r.p50) for r in hourly.collect()) == [
        ("a", "b", 1, 2, 1.0), ("a", "b", 3, 1, 1.0), ("b", "a", 1, 2, 5.0), ("b", "a", 3, 1, 5.0)]
    for table in (daily, R.daily_rollup(samples)):
        assert sorted((r.service, r.region, r.n_samples, r.mean, r.p95) for r in table.collect()) == [("a", "b", 3, 1.0, 1.0), ("b", "a", 3, 5.0, 5.0)]
