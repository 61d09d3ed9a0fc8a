"""Map the raw columns of each source system to the common, typed position schema.

A position is the amount that one client holds on one snapshot date. Adding a source system only
requires a new column mapping.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverlake.functions.codes import initial
from coverlake.functions.dates import read_repaired_date
from coverlake.functions.parsing import read_date, read_integer, read_number

POSITION_SCHEMA = {
    "source_system": "string",
    "client_group": "string",
    "client_number": "int",
    "original_amount": "double",
    "original_currency": "string",
    "number_of_employees": "int",
    "onboarding_date": "date",
    "loan_check": "string",
    "country": "string",
    "discount_check": "string",
    "snapshot_date": "date",
}
POSITION_COLUMNS = tuple(POSITION_SCHEMA)

CLIENT = "client_number"
CLIENT_DAY_KEY = (CLIENT, "snapshot_date")
GROUP_KEY = ("client_group",)
GROUP_DAY_KEY = (*GROUP_KEY, "snapshot_date")


class RawField(NamedTuple):
    """The raw source column for a position column, with an optional parser."""

    name: str
    read: Callable[[Column], Column] | None = None

    def value(self) -> Column:
        """Return the source column, parsed if a parser is set."""
        return self.read(F.col(self.name)) if self.read else F.col(self.name)


COMMON_MAPPING = {
    "client_group": RawField("client_group"),
    "client_number": RawField("client_number", read_integer),
    "original_amount": RawField("client_amount", read_number),
    "original_currency": RawField("currency"),
    "number_of_employees": RawField("number_of_employees", read_integer),
    "onboarding_date": RawField("client_since", read_repaired_date),
    "snapshot_date": RawField("snapshot_date", read_date),
}
SOURCE1_MAPPING = {
    **COMMON_MAPPING,
    "source_system": RawField("data_source"),
    "country": RawField("client_location"),
    "discount_check": RawField("eligible_for_discount", initial),
}
SOURCE2_MAPPING = {
    **COMMON_MAPPING,
    "source_system": RawField("source_system"),
    "loan_check": RawField("has_loan", initial),
}
MAPPINGS = {
    "source1": SOURCE1_MAPPING,
    "source2": SOURCE2_MAPPING,
    "source1_daily": SOURCE1_MAPPING,
}


def conform(
    raw: DataFrame,
    mapping: Mapping[str, RawField],
    passthrough_cols: Sequence[Column | str] = (),
) -> DataFrame:
    """Convert each raw row to a position, with the raw ``passthrough_cols`` first.

    A column that the source system doesn't provide is set to an empty string, to distinguish it
    from a value that is missing in an individual row.
    """
    values = [
        mapping[name].value() if name in mapping else F.lit("")
        for name in POSITION_COLUMNS
    ]
    return raw.select(
        *passthrough_cols,
        *(value.alias(name) for name, value in zip(POSITION_COLUMNS, values))
    )


def union_tables(
    tables: Mapping[str, DataFrame],
    label_col: str = "origin",
    *,
    allow_missing: bool = False
) -> DataFrame:
    """Union the tables by column name, prepending ``label_col`` with each row's source table name."""
    labelled = (
        df.select(F.lit(name).alias(label_col), "*") for name, df in tables.items()
    )
    return reduce(lambda acc, df: acc.unionByName(df, allow_missing), labelled)
