"""Raw metric samples: reading exports, cleaning and quarantining bad rows.

Exports are text. Columns bind by header name, never by position, and only
an empty field is missing (a region called ``NA`` is a region). A row is
usable when both its time and its value parse; every other row goes to the
quarantine with the reason, so the two outputs partition the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.functions.parsing import parse_timestamp, parse_value
from pulsegrid.schemas import K6, RAW_SAMPLE_COLUMNS

CLEAN_COLUMNS = ["timestamp", "date", "service", "environment", "region",
                 "metric_name", "metric_value", "unit", "labels", "source_csv"]


def bind_raw(df: DataFrame) -> DataFrame:
    """Bind sample columns by name as text; absent optional columns are NULL."""
    present = set(df.columns)
    cols = []
    for name in RAW_SAMPLE_COLUMNS:
        if name in present:
            cols.append(F.col(name).cast("string").alias(name))
        elif name in ("labels", "date", "source_csv"):
            cols.append(F.lit(None).cast("string").alias(name))
        else:
            raise ValueError(f"required sample column {name!r} is missing")
    return df.select(*cols)


def with_parsed(raw: DataFrame) -> DataFrame:
    """Raw rows with the parsed instant and value beside the text.

    The two parsed columns come out of a one-row ``inline``: filters on them
    then stay above it, so each text is parsed once. Plain columns would let
    the optimizer copy the parse expressions into the pushed-down NULL
    filter and evaluate every regular expression twice per row.
    """
    parsed = F.struct(parse_timestamp(F.col("timestamp")).alias("_ts"),
                      parse_value(F.col("metric_value")).alias("_value"))
    return raw.select("*", F.inline(F.array(parsed)))


def to_clean(parsed: DataFrame, *kept: str) -> DataFrame:
    """The usable rows with their typed columns, after the ``kept`` columns."""
    return parsed.where(F.col("_ts").isNotNull() & F.col("_value").isNotNull()).select(
        *kept,
        F.col("_ts").alias("timestamp"),
        F.to_date(F.col("_ts")).alias("date"),
        "service", "environment", "region", "metric_name",
        F.col("_value").alias("metric_value"),
        "unit",
        F.coalesce(F.col("labels"), F.lit("")).alias("labels"),
        "source_csv",
    )


def to_quarantine(parsed: DataFrame, *kept: str) -> DataFrame:
    """The unusable rows as they came, after the ``kept`` columns, with the reason."""
    reason = F.when(F.col("_ts").isNull(), F.lit("timestamp")).otherwise(F.lit("metric_value"))
    return parsed.where(F.col("_ts").isNull() | F.col("_value").isNull()).select(
        *kept, *RAW_SAMPLE_COLUMNS, reason.alias("reason"))


def clean_samples(raw: DataFrame) -> DataFrame:
    """Usable samples: UTC instant, UTC date, double value, labels never NULL.

    Repeats, late and re-sent rows are kept; keys keep their exact text and
    NULL keys stay NULL (see :func:`drop_null_keys`).
    """
    return to_clean(with_parsed(bind_raw(raw)))


def quarantine_samples(raw: DataFrame) -> DataFrame:
    """Every raw row whose time or value fails, unchanged, with the reason."""
    return to_quarantine(with_parsed(bind_raw(raw)))


def drop_null_keys(clean: DataFrame) -> DataFrame:
    """Samples that can form a series: no key is NULL (empty text is a value)."""
    cond = F.lit(True)
    for k in K6:
        cond = cond & F.col(k).isNotNull()
    return clean.where(cond)


def with_provenance(clean: DataFrame, file_name: str) -> DataFrame:
    """The export file of each sample, ``file_name`` where the row carries none."""
    return clean.withColumn("provenance", F.coalesce(F.col("source_csv"), F.lit(file_name)))


def series_samples(raw: DataFrame) -> DataFrame:
    """Clean samples that belong to a series: the input of windows and rollups."""
    return drop_null_keys(clean_samples(raw))


def without_parsed_text(parsed: DataFrame, bad: Column) -> DataFrame:
    """Rows as they are stored: a usable one needs its parsed time and value only, not their text."""
    return parsed.withColumns({c: F.when(bad, F.col(c)) for c in ("timestamp", "date", "metric_value")})


def store_samples(raw: DataFrame, dest: str, mode: str = "overwrite") -> None:
    """Write the clean samples and, beside them, the quarantined rows.

    One scan of the input feeds both outputs: the parsed rows are written once,
    partitioned by outcome, and the two outputs are that table's partitions. Columns that
    are not part of a sample are stored with it.
    """
    bad = F.col("_ts").isNull() | F.col("_value").isNull()
    (without_parsed_text(with_parsed(raw), bad).withColumn("outcome", F.when(bad, F.lit("quarantine")).otherwise(F.lit("clean")))
     .write.mode(mode).partitionBy("outcome").parquet(dest))


def read_stored_clean(spark: SparkSession, dest: str, *kept: str) -> DataFrame:
    """The clean samples :func:`store_samples` wrote, after the ``kept`` further columns."""
    return to_clean(spark.read.parquet(dest).where(F.col("outcome") == "clean"), *kept)


def read_stored_quarantine(spark: SparkSession, dest: str, *kept: str) -> DataFrame:
    """The rows :func:`store_samples` set aside, with the reason."""
    return to_quarantine(spark.read.parquet(dest).where(F.col("outcome") == "quarantine"), *kept)
