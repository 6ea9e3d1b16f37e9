"""Telephone number classes.

A number is mobile (``m``), fixed (``f``) or other (``o``). The patterns match the whole text; ``\\z`` is used
instead of ``$`` because Java's ``$`` also matches before a trailing line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mobile: 11 digits, '1' then 3-9 then nine more digits.
MOBILE_PATTERN = r"^1[3-9][0-9]{9}\z"
# Fixed: a trunk prefix '0', an area code of 2-3 digits not starting with 0, an optional hyphen and 7-8 digits;
# or a short local number of 6-9 digits that does not start with 0.
FIXED_PATTERNS = (r"^0[1-9][0-9]{1,2}-?[0-9]{7,8}\z", r"^[1-9][0-9]{5,8}\z")
LETTER_PATTERN = r"[A-Za-z]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_mobile(c: Column | str) -> Column:
    """True when the text is a mobile number; false for null."""
    return F.coalesce(_col(c).rlike(MOBILE_PATTERN), F.lit(False))


def number_class(c: Column | str) -> Column:
    """'m', 'f' or 'o'; null and anything unmatched is 'o'."""
    c = _col(c)
    fixed = c.rlike(FIXED_PATTERNS[0]) | c.rlike(FIXED_PATTERNS[1])
    return F.when(c.rlike(MOBILE_PATTERN), "m").when(fixed, "f").otherwise("o")


def has_letter(c: Column | str) -> Column:
    """True when the value contains an ASCII letter; null for null."""
    return _col(c).rlike(LETTER_PATTERN)
