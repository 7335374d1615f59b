"""Checkpointed incremental ingest of arriving samples.

Samples may arrive days after their window, and a re-sent export repeats a
whole day, so windows cannot be finalised by a watermark. Instead each
micro-batch:

1. stores its rows, parsed, under ``outcome/date/batch`` partitions of a
   sample table (clean rows by their UTC date, unparseable rows in the
   quarantine); replaying a batch after a failure overwrites the same
   partitions, so nothing is counted twice;
2. recomputes every date the batch touched from all stored samples of that
   date, whatever export delivered them, and replaces those dates in the
   window tables (and, for the full ingest, in the window history; documents are
   replaced from the first such date on, since later days look back on it).

Progress lives in the stream checkpoint, so a stopped job restarts where it
left off and the final tables equal a recomputation of every date from the
whole input, whatever the arrival order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.config import DEFAULT, Settings
from pulsegrid.operators import documents as Doc
from pulsegrid.operators import embed as E
from pulsegrid.operators import rollups as R
from pulsegrid.operators import windows as W
from pulsegrid.operators.backfill import score_by_day
from pulsegrid.operators.detect import flagged
from pulsegrid.schemas import (
    DAILY_ROWS, DAY_WINDOWS, DOCUMENT_COLUMNS, EXPORT_FILES, K6, RAW_SAMPLE_COLUMNS, RAW_SAMPLES, STAT_COLUMNS, SUMMARIES)
from pulsegrid.session import ensure_utc, new_run_dir
from pulsegrid.sources import documents as Docs
from pulsegrid.sources import samples as S
from pulsegrid.sources.exports import delivered_samples, file_report
from pulsegrid.sources.history import HistoryStore
from pulsegrid.sources.storage import overwrite_partitions, read_or_empty, remove_own_dir, stream_path, without_sorting
from pulsegrid.sources.tables import read_table, table_path

OBSERVED_OUTPUT = K6 + ["win_start", "win_end", "n_samples", "min", "avg", "max", "p50", "p95", "volatility"]
DENSE_OUTPUT = K6 + ["win_start", "win_end", "date", "n_samples"] + STAT_COLUMNS + ["trend"]


class SampleArrivals:
    """The stored samples of a stream: ``<root>/samples`` partitioned by outcome, date, batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.samples_path = f"{self.root}/samples"

    def store_batch(self, batch: DataFrame, batch_id: int) -> list[dt.date]:
        """Store one micro-batch idempotently and return the UTC dates of its clean rows."""
        parsed = S.with_parsed(S.bind_raw(batch))
        bad = F.col("_ts").isNull() | F.col("_value").isNull()
        staged = S.without_parsed_text(parsed, bad).select(
            *RAW_SAMPLE_COLUMNS, "_ts", "_value",
            F.when(bad, F.lit("quarantine")).otherwise(F.lit("clean")).alias("outcome"),
            F.when(bad, F.lit(None).cast("date")).otherwise(F.to_date("_ts")).alias("sample_date"),
            F.lit(int(batch_id)).cast("bigint").alias("batch"),
        )
        # An arrival has few dates but may have very many rows, which a sort would spill.
        with without_sorting(staged.sparkSession):
            (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("outcome", "sample_date", "batch").parquet(self.samples_path))
        stored = self.spark.read.parquet(self.samples_path)
        dates = (stored.where((F.col("batch") == int(batch_id)) & (F.col("outcome") == "clean"))
                 .select("sample_date").distinct().collect())
        return sorted(r["sample_date"] for r in dates if r["sample_date"] is not None)

    def clean_of_dates(self, dates: list[dt.date]) -> DataFrame:
        """All clean series samples of ``dates`` (partition-pruned read)."""
        stored = self.spark.read.parquet(self.samples_path)
        rows = stored.where((F.col("outcome") == "clean") & F.col("sample_date").isin(dates))
        return S.drop_null_keys(S.to_clean(rows))

    def quarantine(self) -> DataFrame:
        stored = self.spark.read.parquet(self.samples_path)
        return S.to_quarantine(stored.where(F.col("outcome") == "quarantine"))


def sample_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw samples of Parquet exports arriving below ``source``, as text columns."""
    ensure_utc(spark)
    reader = spark.readStream.schema(RAW_SAMPLES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_path(spark, source))


def export_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Delivered exports arriving below ``source`` as Parquet files: ``file_id, file_name, content``."""
    ensure_utc(spark)
    reader = spark.readStream.schema(EXPORT_FILES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_path(spark, source))


def run_stream(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything that has arrived, then stop (restartable from ``checkpoint``)."""
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


class WindowStatsJob:
    """Observed hourly windows kept current as samples arrive (``<root>/windows``)."""

    def __init__(self, spark: SparkSession, root: str, settings: Settings = DEFAULT):
        self.spark = spark
        self.arrivals = SampleArrivals(spark, root)
        self.windows_path = f"{root.rstrip('/')}/windows"
        self.settings = settings

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        dates = self.arrivals.store_batch(batch, batch_id)
        if not dates:
            return
        windows = W.observed_windows(self.arrivals.clean_of_dates(dates), self.settings)
        overwrite_partitions(windows.select(*OBSERVED_OUTPUT, "date"), self.windows_path, "date")

    def windows(self) -> DataFrame:
        return self.spark.read.parquet(self.windows_path).select(*OBSERVED_OUTPUT)


class DailyRollups:
    """Daily rows of all samples so far, kept at ``path`` by date."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def replace(self, rollup: DataFrame) -> None:
        """Store the rows of whole dates."""
        overwrite_partitions(rollup.select(*R.DAILY_COLUMNS), self.path, "date")

    def scan(self) -> DataFrame:
        return read_or_empty(self.spark, self.path, DAILY_ROWS).select(*DAILY_ROWS.fieldNames())

    def summaries_since(self, since: dt.date, collection: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
        """The summaries of ``since`` and all later days: those that a sample of that day may change.

        ``collection`` provides the days before the first sample. An ingest never replaces
        those, so what days are compared with does not depend on how the samples arrived.
        """
        rollup = self.scan()
        first = rollup.agg(F.min("date")).first()[0]
        return R.summaries_since(rollup, R.stored_means(collection, first), since, settings)


class SummariesJob:
    """Daily summaries kept current as samples arrive (``<root>/summaries``, by date).

    ``collection`` holds the stored summaries of earlier days.
    """

    def __init__(self, spark: SparkSession, root: str, collection: DataFrame, settings: Settings = DEFAULT):
        self.spark = spark
        self.arrivals = SampleArrivals(spark, root)
        self.rollups = DailyRollups(spark, f"{root.rstrip('/')}/rollups")
        self.path = f"{root.rstrip('/')}/summaries"
        self.collection = collection
        self.settings = settings

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        dates = self.arrivals.store_batch(batch, batch_id)
        samples = self.arrivals.clean_of_dates(dates) if dates else None
        if samples is None or samples.isEmpty():
            return
        self.rollups.replace(R.daily_rollup(samples, self.settings))
        summaries = self.rollups.summaries_since(dates[0], self.collection, self.settings)
        overwrite_partitions(summaries.select(*SUMMARIES.fieldNames()), self.path, "date")

    def summaries(self) -> DataFrame:
        return read_or_empty(self.spark, self.path, SUMMARIES).select(*SUMMARIES.fieldNames())


class IncrementalIngestJob:
    """The ingest of whatever samples arrive: windows, daily rows and documents stay current.

    Each arrival recomputes the dates it has samples of, from all their samples. Then the
    documents of the first of these dates and of every later one are built anew, since
    baselines and comparisons of later days look back on it, and replace those dates in
    ``collection``; the recomputed windows replace theirs in ``history``.

    Every step overwrites whole dates with rows derived from what the steps before it
    stored, and the stream repeats an arrival that was not finished. So a stop between two
    steps is repaired by the restart, and no arrival counts twice.
    """

    def __init__(self, spark: SparkSession, root: str, history: HistoryStore,
                 collection: Docs.DocumentStore, rules: DataFrame, settings: Settings = DEFAULT,
                 encoder: E.Encoder | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.arrivals = SampleArrivals(spark, root)
        self.rollups = DailyRollups(spark, f"{self.root}/rollups")
        self.windows_path = f"{self.root}/windows"
        self.history = history
        self.collection = collection
        self.rules = rules
        self.settings = settings
        self.encoder = encoder

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        dates = self.arrivals.store_batch(batch, batch_id)
        samples = self.arrivals.clean_of_dates(dates) if dates else None
        if samples is None or samples.isEmpty():
            return
        hourly, rollup = W.hourly_and_daily(samples, self.settings)
        windows = W.dense_windows(hourly, self.settings, restart_each_day=True)
        overwrite_partitions(windows.select(*DAY_WINDOWS.fieldNames()), self.windows_path, "date")
        self.rollups.replace(rollup)
        current = self._windows()
        self.history.write(current.where(F.col("date").isin(dates)))
        self.refresh_documents(dates[0])

    def refresh_documents(self, since: dt.date) -> None:
        """Build the documents of ``since`` and all later dates from the stored tables."""
        first_needed = since - dt.timedelta(days=self.settings.baseline_days)
        stored = W.nan_to_null(self.history.scan(), STAT_COLUMNS).where(F.col("date") >= F.lit(first_needed))
        scored = score_by_day(self._windows().where(F.col("date") >= F.lit(since)), stored, self.rules, self.settings)
        summaries = self.rollups.summaries_since(since, self.collection.scan(), self.settings)
        docs = Doc.dedup_documents(Doc.union_documents(Doc.anomaly_documents(flagged(scored)), Doc.summary_documents(summaries)))
        # Stored once: the collection reads them several times, and each text is encoded once.
        staging = new_run_dir(self.spark, "documents")
        E.with_embeddings(docs, self.encoder).select(*DOCUMENT_COLUMNS).write.parquet(staging)
        embedded = self.spark.read.schema(Docs.DOCUMENTS).parquet(staging)
        Docs.require_unique_ids(embedded, f"documents since {since}")
        self.collection.replace_dates(embedded)
        remove_own_dir(self.spark, staging)

    def _windows(self) -> DataFrame:
        return read_or_empty(self.spark, self.windows_path, DAY_WINDOWS)

    def windows(self) -> DataFrame:
        """The dense windows of all dates with samples."""
        return self._windows().select(*DENSE_OUTPUT)


class ExportIngestJob(IncrementalIngestJob):
    """The ingest of delivered CSV exports, each read by its own header.

    Lines that cannot be parsed are kept in the quarantine; files that give no samples are
    listed in ``<root>/files_without_samples`` with the columns they lack.
    """

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        raw = delivered_samples(batch)
        usable = S.to_clean(S.with_parsed(raw), "file_id")
        (file_report(batch).join(usable, "file_id", "left_anti").withColumn("batch", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch")
         .parquet(f"{self.root}/files_without_samples"))
        super().handle(raw, batch_id)


def streaming_window_stats(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Hourly window statistics maintained from the sample table read as a stream."""
    root = new_run_dir(spark, "window-stream")
    job = WindowStatsJob(spark, root, settings)
    run_stream(sample_stream(spark, table_path(tables_dir, "metric_samples")), job.handle, f"{root}/checkpoint")
    return job.windows()


def _ingest_stores(spark: SparkSession, tables_dir: str, root: str) -> tuple[HistoryStore, Docs.DocumentStore, DataFrame]:
    """Copies of the stored windows and documents that an ingest may change, and the SLO rules."""
    history = HistoryStore(spark, f"{root}/history")
    history.write(read_table(spark, tables_dir, "window_history"))
    collection = Docs.DocumentStore(spark, f"{root}/collection")
    collection.write_all(read_table(spark, tables_dir, "metric_documents"))
    return history, collection, read_table(spark, tables_dir, "slo_rules")


def incremental_ingest(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT,
                       encoder: E.Encoder | None = None) -> DataFrame:
    """Per-day dense windows of every sample date after ingesting the table as a stream."""
    root = new_run_dir(spark, "ingest-stream")
    job = IncrementalIngestJob(spark, root, *_ingest_stores(spark, tables_dir, root), settings, encoder)
    run_stream(sample_stream(spark, table_path(tables_dir, "metric_samples")), job.handle, f"{root}/checkpoint")
    return job.windows()


def incremental_summaries(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Daily summaries after reading the samples as a stream, compared with stored earlier days."""
    root = new_run_dir(spark, "summary-stream")
    job = SummariesJob(spark, root, read_table(spark, tables_dir, "metric_documents"), settings)
    run_stream(sample_stream(spark, table_path(tables_dir, "metric_samples")), job.handle, f"{root}/checkpoint")
    return job.summaries()


def csv_ingest(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT,
               encoder: E.Encoder | None = None) -> DataFrame:
    """The document collection after ingesting all delivered CSV exports as a stream."""
    root = new_run_dir(spark, "export-stream")
    job = ExportIngestJob(spark, root, *_ingest_stores(spark, tables_dir, root), settings, encoder)
    run_stream(export_stream(spark, table_path(tables_dir, "export_files")), job.handle, f"{root}/checkpoint")
    return job.collection.scan()
