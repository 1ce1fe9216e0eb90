"""Number, time and label expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal text: optional sign, digits with an optional fraction (or a bare
# fraction), an optional exponent, and blanks around it.
DECIMAL_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"

# ISO-8601 extended date and time: date, 'T', hours and minutes, optional
# seconds and fraction, optional 'Z' or +hh:mm offset. No zone means UTC.
ISO_DATE_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?$"

# Layout of hour labels, which name the hour partitions of candle tables.
HOUR_LABEL = "yyyy-MM-dd-HH"

POS_INF = float("inf")
NEG_INF = float("-inf")


def is_finite(x: Column) -> Column:
    return ~F.isnan(x) & (x != F.lit(POS_INF)) & (x != F.lit(NEG_INF))


def decimal_text_to_double(text: Column) -> Column:
    """Double of decimal text; null when the text is not decimal or not finite."""
    value = F.when(text.rlike(DECIMAL_TEXT), F.trim(text).try_cast("double"))
    return F.when(is_finite(value), value)


def iso_to_millis(text: Column) -> Column:
    """Epoch milliseconds of ISO-8601 text, fraction beyond milliseconds cut.

    Text without a zone is read in the session zone, which the package pins to
    UTC; offsets are applied. Other forms give null.
    """
    parsed = F.when(text.rlike(ISO_DATE_TIME), text.try_cast("timestamp"))
    return F.unix_millis(parsed)


def hour_label(ts: Column) -> Column:
    """UTC hour of a timestamp as 'yyyy-MM-dd-HH'."""
    return F.date_format(ts, HOUR_LABEL)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, null when the denominator is zero."""
    return F.when(denominator != F.lit(0.0), numerator / denominator)
