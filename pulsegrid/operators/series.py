"""Short keys for series, so that grouping samples moves and sorts little more than their values.

A series is named by six texts, which take most of a sample's room. Exact quantiles sort
the samples of a task by their group; with the texts in every row that sort soon leaves
memory. Samples are therefore dealt out and grouped by a 128-bit key of their series, and
only the groups get the texts back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegrid.schemas import K6

SERIES_KEY = ["_series_1", "_series_2"]


def _key() -> list[Column]:
    # Hashes pass over NULLs, so the places of these are hashed too.
    missing = F.concat(*[F.when(F.col(k).isNull(), F.lit("1")).otherwise(F.lit("0")) for k in K6])
    return [F.xxhash64(F.lit(seed), *K6, missing).alias(name) for seed, name in enumerate(SERIES_KEY)]


def keyed_by_series(samples: DataFrame, *columns: str | Column) -> DataFrame:
    """The key of each sample's series, its ``columns`` and its ``timestamp``, with each series' day in one partition."""
    return samples.select(*_key(), "timestamp", *columns).repartition(*SERIES_KEY, F.to_date("timestamp"))


def with_series_names(groups: DataFrame, samples: DataFrame) -> DataFrame:
    """Replace the key of groups by the six texts of the series, which come first."""
    names = samples.select(*K6).distinct().select(*K6, *_key())
    return groups.join(names, SERIES_KEY).select(*K6, *[c for c in groups.columns if c not in SERIES_KEY])
