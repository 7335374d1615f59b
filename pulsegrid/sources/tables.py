"""Access to the Parquet tables of a metrics workspace folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsegrid.session import ensure_utc


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of the folder, with the session zone set to UTC."""
    ensure_utc(spark)
    return spark.read.parquet(table_path(tables_dir, name))
