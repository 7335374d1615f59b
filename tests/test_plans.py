"""Properties of the real tables and shapes of the physical plans."""

from pyspark.sql import functions as F

from pulsegrid.plans import daily, detection, windows


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_quantiles_are_ordered(spark, sf001):
    w = windows.gap_fill(spark, sf001)
    finite = (F.abs("min") < float("inf")) & (F.abs("max") < float("inf"))
    bad = w.where(finite & ~((F.col("min") <= F.col("p50")) & (F.col("p50") <= F.col("p95"))
                             & (F.col("p95") <= F.col("max"))))
    assert bad.count() == 0


def test_statistics_stay_in_the_jvm(spark, sf001):
    for df in [detection.scored_windows(spark, sf001), daily.daily_summaries(spark, sf001)]:
        text = plan_text(df)
        assert "EvalPython" not in text and "PythonUDF" not in text


def test_no_single_partition_exchange(spark, sf001):
    for df in [detection.scored_windows(spark, sf001), daily.daily_summaries(spark, sf001)]:
        assert "SinglePartition" not in plan_text(df)


def test_scan_reads_only_needed_columns(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    text = plan_text(windows.window_stats(spark, sf001))
    schema = text[text.index("ReadSchema: struct<"):].split(">", 1)[0]
    assert "source_csv" not in schema and "date:" not in schema
    assert "metric_value" in schema and "timestamp" in schema


def test_export_file_filter_reaches_the_scan(spark, sf001):
    from pulsegrid.plans import inputs
    df = inputs.series_samples(spark, sf001).where(F.col("source_csv") == "metrics_2026-05-20.csv")
    assert "EqualTo(source_csv,metrics_2026-05-20.csv)" in plan_text(df)


def test_approximate_percentiles_respect_rank_bounds(spark, sf001):
    from pulsegrid.plans import inputs
    from pulsegrid.operators.windows import window_start
    from pulsegrid.schemas import K6
    approx = windows.approximate_window_percentiles(spark, sf001)
    values = inputs.series_samples(spark, sf001).select(
        *K6, window_start(F.col("timestamp")).alias("win_start"), "metric_value")
    joined = values.join(approx, K6 + ["win_start"])
    for q, col in [(0.5, "p50"), (0.95, "p95")]:
        ranks = joined.groupBy(*K6, "win_start", "n_samples", col).agg(
            F.count(F.when(F.col("metric_value") <= F.col(col), 1)).alias("le"),
            F.count(F.when(F.col("metric_value") < F.col(col), 1)).alias("lt"),
            F.count(F.when(F.col("metric_value") == F.col(col), 1)).alias("eq"))
        bad = ranks.where((F.col("eq") == 0)
                          | (F.col("le") < F.floor(F.lit(q - 0.01) * F.col("n_samples")))
                          | (F.col("lt") > F.ceil(F.lit(q + 0.01) * F.col("n_samples"))))
        assert bad.count() == 0, col
