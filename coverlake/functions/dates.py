"""Validate and repair date strings before parsing."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from coverlake.functions.parsing import read_date

# Regex and length of the source date format, yyyy-MM-dd.
DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
DATE_LENGTH = 10


def has_date_shape(text: Column) -> Column:
    """Check whether the whole string matches ``yyyy-MM-dd``, even if it isn't a valid date.

    An empty string means the date is unknown and passes the check. Null input returns null.
    """
    return text.rlike(rf"\A(?:{DATE_PATTERN})?\z")


def repair_date(text: Column) -> Column:
    """Truncate extra trailing characters from a date string, such as a third digit in the day.

    Strings that pass :func:`has_date_shape` are short enough to be returned unchanged.
    """
    return F.substring(text, 1, DATE_LENGTH)


def read_repaired_date(text: Column) -> Column:
    """Repair a date string and parse it as a date."""
    return read_date(repair_date(text))


def text_shape(text: Column) -> Column:
    """Return a string's format mask: ``9`` for each ASCII digit, ``a`` for each ASCII letter."""
    return F.translate(
        text,
        string.digits + string.ascii_letters,
        "9" * len(string.digits) + "a" * len(string.ascii_letters),
    )
