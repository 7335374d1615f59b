"""Reports on documents and deliveries, and search by text. All rows are made up for the tests."""

import datetime as dt

import numpy as np
import pytest

from pulsegrid.operators import embed as E
from pulsegrid.plans import reports, search
from pulsegrid.schemas import EXPORT_FILES

DAY = dt.date(2026, 5, 20)


def documents(spark, rows):
    return spark.createDataFrame([(i, text, "summary", DAY + dt.timedelta(day)) for i, text, day in rows],
                                 "id string, text string, type string, date date")


def test_documents_are_compared_by_their_texts(spark):
    stored = documents(spark, [("a", "one", 0), ("b", "two", 0), ("c", "old", 0), ("d", "same", 1), ("e", "same", 1), ("f", "other day", 5), ("m", "moved", 0)])
    expected = documents(spark, [("a", "one", 0), ("c", "new", 0), ("n", "next", 0), ("d", "same", 1), ("e", "same", 1), ("g", "first", 3), ("m", "moved", 3)])
    got = {r.id: (r.status, (r.date - DAY).days) for r in reports.compare_documents(stored, expected).collect()}
    assert got == {"a": ("current", 0), "b": ("stale", 0), "c": ("changed", 0), "n": ("missing", 0), "d": ("current", 1), "e": ("current", 1),
                   "g": ("missing", 3), "m": ("current", 0)}
    assert reports.compare_documents(stored, expected.limit(0)).count() == 0
    assert {r.status for r in reports.compare_documents(stored.limit(0), expected).collect()} == {"missing"}


def test_deliveries_tell_known_points_from_corrected_ones(spark, scratch):
    header = "timestamp,service,environment,region,metric_name,metric_value,unit,labels"

    def content(*points):
        return "\n".join([header, *(f"2026-05-{day}T00:00:00Z,{service},prod,NA,cpu_percent,{value},%,{label}" for day, service, value, label in points)])

    files = [
        (1, "a.csv", content((20, "web", 1, ""), (20, "web", 1, "x=1"), (21, "web", 2, ""), (21, "", 3, ""), (21, "web", "bad", ""))),
        (2, "b.csv", content((20, "web", 1, "y=2"), (21, "web", 5, ""), (22, "web", 2, ""))),
        (3, "a.csv", content((21, "web", 2, ""), (21, "web", 5, ""), (21, "web", 6, ""), (20, "api", 1, ""))),
        (4, "c.csv", "service\nweb\n"), (5, "d.csv", ""),
    ]
    spark.createDataFrame(files, EXPORT_FILES).write.parquet(f"{scratch}/export_files.parquet")
    got = {r.file_id: tuple(r)[3:] for r in reports.delivery_report(spark, scratch).collect()}
    first, last = dt.date(2026, 5, 20), dt.date(2026, 5, 21)
    # lines, samples, points, known, corrected, added
    assert got == {1: (5, 4, 2, 0, 0, 2, first, last), 2: (3, 3, 3, 1, 1, 1, first, dt.date(2026, 5, 22)), 3: (4, 4, 4, 2, 1, 1, first, last),
                   4: (1, 0, 0, 0, 0, 0, None, None), 5: (0, 0, 0, 0, 0, 0, None, None)}


class Reversed(E.HashingEncoder):
    """Another encoder of the same width and the same class of methods."""

    def encode(self, texts):
        return super().encode(texts)[:, ::-1]


def test_word_hashing_matches_one_text_at_a_time():
    import re

    import xxhash
    texts = ["Checkout p95 LATENCY latency", "", None, "!!", "été 500 ms"]
    for text, got in zip(texts, E.HashingEncoder(width=7).encode(texts)):
        hashes = [xxhash.xxh64_intdigest(w, seed=17) for w in re.findall(r"\w+", (text or "").lower()) or [""]]
        vector = np.zeros(7)
        for h in hashes:
            vector[h % 7] += -1 if h >> 63 else 1
        if not vector.any():
            vector[hashes[0] % 7] = 1
        assert np.allclose(got, vector / np.linalg.norm(vector), atol=1e-6)


def test_forecast_counts_calendar_days(spark):
    from pulsegrid.operators.forecast import saturation_forecasts
    series = {"rising_percent": {d: 70.0 + d for d in range(7)}, "gap_percent": {d: 60.0 + d for d in (0, 1, 2, 5, 7, 8, 9)},
              "full_percent": dict.fromkeys(range(7), 85.0), "flat_percent": dict.fromkeys(range(9), 40.0), "short_percent": {d: 80.0 for d in range(6)},
              "old_percent": {0: 1.0, **{d: 50.0 + d for d in range(27, 34)}}, "latency_ms": {d: 70.0 + d for d in range(9)},
              "odd_percent": {**{d: 70.0 + d for d in range(7)}, 7: float("inf"), 8: float("nan"), 9: None}}
    rows = [("web", "prod", "eu", metric, DAY + dt.timedelta(d), v) for metric, days in series.items() for d, v in days.items()]
    got = {r.metric_name: r for r in saturation_forecasts(spark.createDataFrame(
        rows, "service string, environment string, region string, metric_name string, date date, p95 double")).collect()}
    assert set(got) == {"rising_percent", "gap_percent", "full_percent", "flat_percent", "old_percent", "odd_percent"}
    for metric, days, slope, level, left in [("rising_percent", 7, 1, 76, 9), ("gap_percent", 7, 1, 69, 16), ("full_percent", 7, 0, 85, 0),
                                             ("flat_percent", 9, 0, 40, None), ("old_percent", 7, 1, 83, 2), ("odd_percent", 7, 1, 76, 9)]:
        r = got[metric]
        assert (r.days, r.slope, r.level) == (days, pytest.approx(slope), pytest.approx(level))
        assert r.days_left == (None if left is None else pytest.approx(left))


def test_joint_anomalies_tell_who_starts_first(spark):
    from pulsegrid.operators.incidents import joint_anomalies
    start = dt.datetime(2026, 5, 20)
    flagged = {"api": {1, 2, 3, 7}, "db": {0, 1, 2, 6, 7}, "web": {9}}
    rows = [("prod", "eu", s, start + dt.timedelta(hours=h), h in hours) for s, hours in flagged.items() for h in range(10)]
    hours = spark.createDataFrame(rows, "environment string, region string, service string, win_start timestamp, flagged boolean")
    # api starts at 1 and 7, each time an hour after db.
    assert [tuple(r)[2:] for r in joint_anomalies(hours).collect()] == [("api", "db", 4, 5, 3, pytest.approx(1.5), 0, 2)]
