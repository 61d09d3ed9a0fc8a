"""Parse raw strings as integers, doubles and dates.

Malformed input returns null instead of raising, regardless of ANSI mode. Input is validated with a
regex first, because Spark's casts are too permissive (``12d``, ``NaN``, seven-digit years) and
incur the cost of an exception for every number they reject.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exclusive upper bound on the magnitude of a valid amount or rate.
NUMBER_LIMIT = 1e15

# Accepted formats, excluding optional surrounding whitespace.
_INTEGER_PATTERN = r"[+-]?0*[12]?[0-9]{1,9}+(?:\.[0-9]*+)?"
_NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_DATE_PATTERN = r"(?!0000)[0-9]{4}(?:-[0-9]{1,2}(?:-[0-9]{1,2}(?s:[ T].*)?)?)?"


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A\s*+{pattern}\s*+\z")


def read_integer(text: Column) -> Column:
    """Parse a 32-bit integer, ignoring leading zeros and truncating any fractional part."""
    return F.when(
        _matches_pattern(text, _INTEGER_PATTERN),
        F.substring_index(text, ".", 1).try_cast("int"),
    )


def null_if_out_of_range(value: Column) -> Column:
    """Return the value, or null if it is NaN, infinite or too large to be an amount or a rate."""
    return F.when(F.abs(value) < NUMBER_LIMIT, value)


def read_number(text: Column) -> Column:
    """Parse a double in decimal-point notation with an optional exponent."""
    return F.when(
        _matches_pattern(text, _NUMBER_PATTERN),
        null_if_out_of_range(text.try_cast("double")),
    )


def read_date(text: Column) -> Column:
    """Parse a valid ``yyyy``, ``yyyy-m`` or ``yyyy-m-d`` date, ignoring any time component."""
    return F.when(_matches_pattern(text, _DATE_PATTERN), F.try_to_date(text))


_PARSERS = {"int": read_integer, "double": read_number, "date": read_date}


def parse_as(text: Column, data_type: str) -> Column:
    """Parse text as ``string``, ``int``, ``double`` or ``date``."""
    return text if data_type == "string" else _PARSERS[data_type](text)


def is_malformed(text: Column, data_type: str) -> Column:
    """Check whether the text is non-null but cannot be parsed as ``data_type``."""
    return text.isNotNull() & parse_as(text, data_type).isNull()
