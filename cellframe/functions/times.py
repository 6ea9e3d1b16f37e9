"""Time parsing for the feeds' text formats. All parsing is null-on-failure (``try_to_timestamp``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Signalling call times: date, time, then a hyphen and six microsecond digits.
CALL_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss-SSSSSS"
CALL_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}-[0-9]{6}\z"
PLAIN_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
PLAIN_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DAY_FORMAT = "yyyyMMdd"
DAY_SHAPE = r"^[0-9]{8}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _strict(c: Column, shape: str, fmt: str) -> Column:
    # The shape check makes the parse exact: Spark's fraction parser alone accepts fewer digits.
    return F.when(c.rlike(shape), F.try_to_timestamp(c, F.lit(fmt)))


def parse_call_time(c: Column | str) -> Column:
    """'yyyy-MM-dd HH:mm:ss-SSSSSS' to a timestamp; null when the text has another shape."""
    return _strict(_col(c), CALL_TIME_SHAPE, CALL_TIME_FORMAT)


def parse_plain_time(c: Column | str) -> Column:
    """'yyyy-MM-dd HH:mm:ss' to a timestamp; null when the text has another shape."""
    return _strict(_col(c), PLAIN_TIME_SHAPE, PLAIN_TIME_FORMAT)


def parse_leading_time(c: Column | str) -> Column:
    """The first 19 characters read as 'yyyy-MM-dd HH:mm:ss' (so a trailing '.0' is ignored)."""
    return parse_plain_time(F.substring(_col(c), 1, 19))


def parse_day(c: Column | str) -> Column:
    """'yyyyMMdd' text to a date; null when it does not parse."""
    c = _col(c)
    return F.when(c.rlike(DAY_SHAPE), F.to_date(F.try_to_timestamp(c, F.lit(DAY_FORMAT))))


def day_keys(as_of: str, days: int) -> list[str]:
    """The 'yyyyMMdd' partition values of the window (as_of - days, as_of], for partition pruning."""
    import datetime as _dt

    end = _dt.date.fromisoformat(as_of)
    return [(end - _dt.timedelta(days=i)).strftime("%Y%m%d") for i in range(days)]
