"""Folder helpers for tables this library writes."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with a declared schema; zero rows when it does not exist yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], schema)


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this run created (through Hadoop, so it works on any store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


def overwrite_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Replace exactly the partitions present in ``df``; others stay as they are."""
    with without_sorting(df.sparkSession):
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(partition_col).parquet(path))


@contextmanager
def without_sorting(spark: SparkSession, partitions: int = 256) -> Iterator[None]:
    """Partitioned writes of this session keep up to ``partitions`` files open instead of sorting all rows first."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(partitions))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a folder, or a glob matching one file."""
    if is_directory(spark, path):
        return path
    return f"{path[:-1]}[{path[-1]}]"
