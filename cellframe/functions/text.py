"""Text cleaning expressions for raw feeds whose columns are all strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings the call feeds use for a missing subscriber number.
MISSING_TOKENS = ("", "null", "NULL")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """True for null or the exact empty string (whitespace is a value)."""
    c = _col(c)
    return c.isNull() | (c == "")


def blank_to_null(c: Column | str) -> Column:
    return F.nullif(_col(c), F.lit(""))


def whole_number(c: Column | str, default: int | None = None) -> Column:
    """Parse text as a bigint; text that is not a whole number gives ``default`` (null when None)."""
    parsed = _col(c).try_cast("bigint")
    return parsed if default is None else F.coalesce(parsed, F.lit(default).cast("bigint"))


def strip_line_breaks(c: Column | str) -> Column:
    return F.regexp_replace(_col(c), r"[\r\n]", "")


def drop_prefix(c: Column | str, n: int) -> Column:
    """Remove the first ``n`` characters of values longer than ``n``; shorter values stay whole."""
    c = _col(c)
    return F.when(F.char_length(c) > n, F.substring(c, n + 1, 1 << 30)).otherwise(c)
