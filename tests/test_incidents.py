import datetime as dt
import random

from pulsegrid.operators.incidents import incidents


def test_incidents_match_brute_force(spark):
    rnd = random.Random(11)
    rows = []
    t0 = dt.datetime(2025, 2, 14)
    for series in ["a", "b"]:
        for h in range(60):
            flags = [rnd.random() < 0.25 for _ in range(4)]
            rows.append((series, "prod", "r", "m", "u", "", t0 + dt.timedelta(hours=h),
                         t0 + dt.timedelta(hours=h + 1), rnd.uniform(-5, 5), rnd.uniform(0, 100), *flags))
    schema = ("service string, environment string, region string, metric_name string, unit string, labels string, "
              "win_start timestamp, win_end timestamp, zscore double, p95 double, is_anomaly boolean, "
              "is_sustained boolean, is_level_shift boolean, slo_breached boolean")
    got = sorted((r["service"], r["incident_start"], r["incident_end"], r["windows"], r["peak_zscore"])
                 for r in incidents(spark.createDataFrame(rows, schema).repartition(3)).collect())
    want = []
    for series in ["a", "b"]:
        run = []
        for r in sorted([r for r in rows if r[0] == series], key=lambda r: r[6]) + [None]:
            if r is not None and any(r[10:]) and (not run or r[6] == run[-1][7]):
                run.append(r)
                continue
            if run:
                peak = max(run, key=lambda x: abs(x[8]))[8]
                want.append((series, run[0][6], run[-1][7], len(run), peak))
            run = [r] if r is not None and any(r[10:]) else []
    assert got == sorted(want)
