"""CSV exports, each read by its own header line.

Exporters write their columns in different orders and leave some out, so no header can
speak for another file. Every line keeps its file's header beside it; its fields are then
looked up by name. Lines stay plain DataFrame rows, so files of any number and layout are
read in one job, and a large file on disk is shared among tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.schemas import RAW_SAMPLE_COLUMNS
from pulsegrid.session import ensure_utc

#: A file whose header lacks one of these gives no samples.
REQUIRED_COLUMNS = ["timestamp", "service", "environment", "region", "metric_name", "metric_value", "unit"]

# A comma and the field after it: anything in double quotes, inner ones doubled, or text up to the next comma.
FIELD_PATTERN = r',("(?:[^"]++|"")*+"|[^,]*+)'


def csv_fields(line: Column) -> Column:
    """The fields of a CSV line as an array of text; a NULL line gives NULL."""
    found = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), F.lit(1))
    unquoted = F.transform(found, lambda f: F.when(
        f.startswith('"'), F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f))
    return F.when(F.contains(line, F.lit('"')), unquoted).otherwise(F.split(line, ","))


def header_line(content: Column) -> Column:
    """The first line of a file that is not blank; empty without one."""
    return F.regexp_extract(content, r"^(?: *\r?\n)*+([^\r\n]+)", 1)


def missing_columns(header: Column) -> Column:
    """The required columns that a header lacks, in order; all of them for a NULL header."""
    names = F.coalesce(header, F.array().cast("array<string>"))
    return F.filter(F.array(*map(F.lit, REQUIRED_COLUMNS)), lambda name: ~F.array_contains(names, name))


def column_places(header: Column) -> Column:
    """Where a header names each sample column, from 1; 0 for columns it lacks. NULL when a required one is missing."""
    places = F.transform(F.array(*map(F.lit, RAW_SAMPLE_COLUMNS)), lambda name: F.array_position(header, name).cast("int"))
    return F.when(F.size(missing_columns(header)) == 0, places)


def delivered_lines(files: DataFrame) -> DataFrame:
    """One row per line of delivered files, the header and blank lines left out.

    ``files`` holds a whole file in ``content``, with ``file_id`` and ``file_name``. Adds the
    ``places`` of the sample columns, and the ``line_number`` and text of each ``line``.
    Files that lack a required column give none.
    """
    first = header_line(F.col("content"))
    # The one-row inline keeps the header from being taken apart again at every line.
    once = F.struct(first.alias("first"), column_places(csv_fields(first)).alias("places"))
    return (files.select("file_id", "file_name", "content", F.inline(F.array(once))).where(F.col("places").isNotNull())
            .select("file_id", "file_name", "first", "places", F.posexplode(F.split("content", "\r?\n")).alias("place", "line"))
            .where((F.trim("line") != "") & (F.col("line") != F.col("first")))
            .select("file_id", "file_name", "places", (F.col("place") + 1).alias("line_number"), "line"))


def folder_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file_name, places, line`` of the CSV files at ``path``, a file or a folder of them."""
    lines = spark.read.text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("place"))
    lines = lines.where(F.trim("value") != "")
    headers = (lines.where("start = 0").groupBy("file").agg(F.min_by("value", "place").alias("first"))
               .withColumn("places", column_places(csv_fields(F.col("first")))).where(F.col("places").isNotNull()))
    return (lines.join(headers, "file").where(F.col("value") != F.col("first"))
            .select("file_name", "places", F.col("value").alias("line")))


def samples_of_lines(lines: DataFrame) -> DataFrame:
    """Raw samples of lines that know the ``places`` of their columns: all values as text.

    An empty field is NULL, quoted or not. Without a ``source_csv`` column the file's name
    takes its place; other columns a file lacks are NULL, unknown ones are ignored. Columns
    of ``lines`` other than ``places`` and ``line`` are kept.
    """
    columns = []
    for i, name in enumerate(RAW_SAMPLE_COLUMNS):
        place = F.col("places")[i]
        # Lines shorter than their header lack the last fields.
        field = F.get("fields", place - 1)
        value = F.when((place > 0) & (field != ""), field)
        if name == "source_csv":
            value = F.when(place == 0, F.col("file_name")).otherwise(value)
        columns.append(value.alias(name))
    kept = [c for c in lines.columns if c not in ("places", "line")]
    # The fields come out of a one-row inline, so they are not taken apart again for every column.
    return (lines.select("*", F.inline(F.array(F.struct(csv_fields(F.col("line")).alias("fields")))))
            .select(*kept, *columns))


def delivered_samples(files: DataFrame) -> DataFrame:
    """Raw samples of delivered files, with ``file_id, file_name`` and ``line_number``."""
    return samples_of_lines(delivered_lines(files))


def read_csv_samples(spark: SparkSession, path: str) -> DataFrame:
    """Raw samples of the CSV exports at ``path``, a file or a folder."""
    ensure_utc(spark)
    return samples_of_lines(folder_lines(spark, path)).select(*RAW_SAMPLE_COLUMNS)


def file_report(files: DataFrame) -> DataFrame:
    """Per delivered file, the required columns its header lacks (comma-joined) and its number of data lines."""
    lines = F.size(F.filter(F.split("content", "\r?\n"), lambda line: F.trim(line) != ""))
    missing = missing_columns(csv_fields(header_line(F.col("content"))))
    return files.select("file_id", "file_name", F.array_join(missing, ",").alias("missing"),
                        F.greatest(lines - 1, F.lit(0)).cast("bigint").alias("lines"))
