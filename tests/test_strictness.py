import math

from pyspark.sql import functions as F

from pulsegrid.functions.parsing import parse_timestamp, parse_value
from pulsegrid.operators.rollups import relative_change
from pulsegrid.plans.store import document_scan
from pulsegrid.schemas import DOCUMENT_COLUMNS


def test_a_closing_line_feed_is_not_part_of_a_number_or_time(spark):
    rows = spark.createDataFrame([("192\n", "2025-02-14T01:00:00Z\n"), ("192", "2025-02-14T01:00:00Z")], "v string, t string")
    got = rows.select(parse_value(F.col("v")).alias("v"), parse_timestamp(F.col("t")).alias("t")).collect()
    assert (got[0].v, got[0].t) == (None, None) and got[1].v == 192.0 and got[1].t is not None


def test_change_of_nan_is_zero_even_after_zero(spark):
    rows = spark.createDataFrame([(math.nan, 0.0), (math.nan, 1.0), (2.0, 0.0)], "now double, before double")
    got = [r[0] for r in rows.select(relative_change(F.col("now"), F.col("before"))).collect()]
    assert got == [0.0, 0.0, math.inf]


def test_scan_without_a_collection_has_no_rows(spark, scratch):
    scan = document_scan(spark, scratch)
    assert scan.columns == list(DOCUMENT_COLUMNS) and scan.count() == 0
