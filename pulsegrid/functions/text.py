"""Rendering of numbers, labels and times into the text of cards, ids and metadata."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.isspace() treats as white space; labels made only of these display as 'none'.
WHITE_SPACE_CLASS = (
    r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# Printed times: card text uses a space, ids and metadata use 'T'; the offset is always +00:00.
CARD_TIME_FORMAT = "yyyy-MM-dd HH:mm:ssxxx"
ISO_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ssxxx"
DATE_FORMAT = "yyyy-MM-dd"


def fixed(value: Column, decimals: int = 2, signed: bool = False) -> Column:
    """Fixed-point text with halves rounded away from zero.

    NULL and NaN print ``nan``; infinities print ``inf`` / ``-inf`` (``+inf`` when signed).
    """
    pattern = f"%{'+' if signed else ''}.{decimals}f"
    return (
        F.when(value.isNull() | F.isnan(value), F.lit("nan"))
        .when(value == float("inf"), F.lit("+inf" if signed else "inf"))
        .when(value == float("-inf"), F.lit("-inf"))
        .otherwise(F.format_string(pattern, value))
    )


def labels_text(labels: Column) -> Column:
    """``none`` for NULL, empty or white-space-only labels; otherwise the labels unchanged."""
    blank = labels.isNull() | labels.rlike(f"^{WHITE_SPACE_CLASS}*$")
    return F.when(blank, F.lit("none")).otherwise(labels)


def card_time(ts: Column) -> Column:
    return F.date_format(ts, CARD_TIME_FORMAT)


def iso_time(ts: Column) -> Column:
    return F.date_format(ts, ISO_TIME_FORMAT)


def date_text(d: Column) -> Column:
    return F.date_format(d, DATE_FORMAT)


def yes_no(flag: Column) -> Column:
    return F.when(flag, F.lit("yes")).otherwise(F.lit("no"))


def json_string(value: Column) -> Column:
    """A string as a JSON string literal, escaped by Spark's JSON writer."""
    return F.regexp_extract(F.to_json(F.array(value)), r"(?s)^\[(.*)\]$", 1)


def json_number(value: Column) -> Column:
    """A double as a JSON number; non-finite values as the strings inf, -inf and nan."""
    return (
        F.when(F.isnan(value), F.lit('"nan"'))
        .when(value == float("inf"), F.lit('"inf"'))
        .when(value == float("-inf"), F.lit('"-inf"'))
        .otherwise(value.cast("string"))
    )
