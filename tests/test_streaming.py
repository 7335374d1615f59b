import datetime as dt

from pyspark.sql import DataFrameWriter

from pulsegrid.operators import windows as W
from pulsegrid.schemas import RAW_SAMPLES
from pulsegrid.sources import samples as S
from pulsegrid.streaming.incremental import SampleArrivals, WindowStatsJob, run_stream, sample_stream
from tests.builders import samples


def write_export(spark, folder, name, points, **keys):
    import os
    os.makedirs(folder, exist_ok=True)
    import pyarrow as pa
    import pyarrow.parquet as pq
    pdf = samples(spark, points, source_csv=name, **keys).toPandas()
    schema = pa.schema([(c, pa.string()) for c in pdf.columns])
    pq.write_table(pa.Table.from_pandas(pdf, schema=schema, preserve_index=False), f"{folder}/{name}.parquet")


def test_late_rows_restart_and_no_double_counting(spark, scratch):
    src = f"{scratch}/arrivals"
    root = f"{scratch}/job"
    write_export(spark, src, "metrics_2025-02-14.csv",
                 [("2025-02-14T00:10:00Z", "1"), ("2025-02-14T01:10:00Z", "2"), ("bad", "3")])
    job = WindowStatsJob(spark, root)
    run_stream(sample_stream(spark, src, files_per_batch=1), job.handle, f"{root}/checkpoint")
    first = {r["win_start"]: r["n_samples"] for r in job.windows().collect()}
    assert first == {dt.datetime(2025, 2, 14, 0): 1, dt.datetime(2025, 2, 14, 1): 1}

    # A later export carries a late row for the first day and a row of a new day.
    write_export(spark, src, "metrics_2025-02-15.csv",
                 [("2025-02-14T00:50:00Z", "5"), ("2025-02-15T03:00:00Z", "7")])
    job2 = WindowStatsJob(spark, root)
    run_stream(sample_stream(spark, src, files_per_batch=1), job2.handle, f"{root}/checkpoint")
    run_stream(sample_stream(spark, src, files_per_batch=1), job2.handle, f"{root}/checkpoint")
    got = sorted((r["win_start"], r["n_samples"], r["avg"]) for r in job2.windows().collect())

    everything = spark.read.schema(RAW_SAMPLES).parquet(src)
    expected = sorted((r["win_start"], r["n_samples"], r["avg"])
                      for r in W.observed_windows(S.series_samples(everything)).collect())
    assert got == expected
    assert (dt.datetime(2025, 2, 14, 0), 2, 3.0) in got
    assert job2.arrivals.quarantine().count() == 1


def test_replayed_batch_is_not_counted_twice(spark, scratch):
    root = f"{scratch}/job"
    job = WindowStatsJob(spark, root)
    batch = samples(spark, [("2025-02-14T00:10:00Z", "1"), ("2025-02-14T00:20:00Z", "3")])
    job.handle(batch, 0)
    job.handle(batch, 0)
    rows = job.windows().collect()
    assert len(rows) == 1 and rows[0]["n_samples"] == 2


def test_arriving_samples_are_stored_without_sorting_them(spark, scratch, monkeypatch):
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    used, write = [], DataFrameWriter.parquet

    def recorded(self, path, *args, **kwargs):
        used.append(int(self._spark.conf.get(setting)))
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", recorded)
    before = spark.conf.get(setting)
    arrivals = SampleArrivals(spark, scratch)
    batch = samples(spark, [("2025-02-14T00:10:00Z", "1"), ("2025-02-15T00:10:00Z", "2"), ("bad", "3")], source_csv="a.csv")
    assert arrivals.store_batch(batch, 0) == [dt.date(2025, 2, 14), dt.date(2025, 2, 15)]
    assert used == [256] and spark.conf.get(setting) == before
    assert arrivals.quarantine().count() == 1
