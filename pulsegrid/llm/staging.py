"""Tables written to the cluster's shared folder between the steps of a job."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from pulsegrid.session import new_run_dir
from pulsegrid.sources.storage import remove_own_dir


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one where the table has such a column already."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


#: Spark then deletes the shuffle files of a query when it ends, not when the driver next collects its garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries started inside leave no shuffle files behind; the session's own setting returns afterwards."""
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


class Staging:
    """The tables one run of a job writes below ``spark.checkpoint.dir``.

    A staged table cuts the lineage: losing an executor never repeats the work before it.
    """

    def __init__(self, spark, purpose: str):
        self.spark = spark
        self.root = new_run_dir(spark, purpose)
        self.count = 0

    def put(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and read it back."""
        self.count += 1
        path = f"{self.root}/{self.count}"
        with shuffles_removed(self.spark):
            df.write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop_last(self, n: int = 1) -> None:
        """Remove the table that was written ``n`` tables before the latest one."""
        if self.count > n:
            remove_own_dir(self.spark, f"{self.root}/{self.count - n}")
