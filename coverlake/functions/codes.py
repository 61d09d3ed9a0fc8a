"""Categorical codes: size bands and yes/no indicators."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exclusive upper bound on head count for each size band. Everything else is large.
SIZE_LIMITS = {"S": 100, "M": 1000}
LARGE = "L"

# The only two valid indicator values.
YES = "Y"
NO = "N"


def bucketize(value: Column, upper_bounds: Mapping[str, float], default: str) -> Column:
    """Return the first label whose bound exceeds the value, or ``default`` for no match or null."""
    candidates = [F.when(value < bound, label) for label, bound in upper_bounds.items()]
    return F.coalesce(*candidates, F.lit(default))


def enterprise_size(head_count: Column) -> Column:
    """Map a head count to ``S``, ``M`` or ``L``. A null head count is treated as large."""
    return bucketize(head_count, SIZE_LIMITS, LARGE)


def decode_indicator(indicator: Column) -> Column:
    """Return true for exactly ``Y``, false for exactly ``N``, and null otherwise."""
    return F.when(indicator.isin(YES, NO), indicator == YES)


def initial(answer: Column) -> Column:
    """Return the first character of an answer, converting ``Yes`` and ``No`` to indicators."""
    return F.substring(answer, 1, 1)


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, or an empty string if none."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )
