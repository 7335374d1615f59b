"""Strict parsing of exported sample text.

Spark's own casts are too lenient for exported text (``12:00:00`` parses as
today, ``1d`` as 1.0, ``NaN`` as NaN), so each cast is guarded by a regular
expression that states exactly which texts are accepted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 sample time: date, 'T' or one space, time, optional 1-9 digit fraction, optional zone.
TIMESTAMP_PATTERN = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(?:\.(\d{1,9}))?(Z|[+-]\d{2}:\d{2})?\z"
# Decimal number: optional sign, digits with at most one point and at least one digit, optional exponent.
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


def parse_timestamp(text: Column) -> Column:
    """UTC instant of an ISO-8601 text, or NULL when the text is not accepted.

    The regular expression fixes the accepted shape; Spark's ISO cast then
    applies the offset (no zone means the session zone, UTC), rejects
    impossible calendar dates and times (Feb 30, month 13, hour 24) and keeps
    microsecond precision.
    """
    return F.when(text.rlike(TIMESTAMP_PATTERN), F.try_to_timestamp(text))


def parse_value(text: Column) -> Column:
    """Double of a decimal text; exactly ``inf`` and ``-inf`` are infinities; anything else NULL."""
    return (
        F.when(text == "inf", F.lit(float("inf")))
        .when(text == "-inf", F.lit(float("-inf")))
        .when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    )
