"""Resolve each client's secured flag from the indicator lookup table and its change log."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverlake.functions.codes import NO, YES, decode_indicator
from coverlake.functions.parsing import read_integer
from coverlake.operators.client_sets import ClientLists, ClientSets
from coverlake.operators.conform import CLIENT, CLIENT_DAY_KEY
from coverlake.operators.joins import build_as_of_lookup, join_null_safe, join_lookup
from coverlake.operators.latest import latest_per_key
from coverlake.sources.scratch import materialize

SECURED = "client_secured_ind"

# Change types, and the columns that determine the order in which changes are applied.
UPDATE = "U"
DELETE = "D"
CHANGE_ORDER = ("changed_at", "change_id")

_FLAG_VALUES = {"_yes": True, "_no": False, "_unknown": None}


def _cast_client_number(df: DataFrame) -> DataFrame:
    is_raw = dict(df.dtypes)[CLIENT] == "string"
    return df.withColumn(CLIENT, read_integer(F.col(CLIENT))) if is_raw else df


def filter_valid_clients(df: DataFrame) -> DataFrame:
    """Parse the client number as an integer and drop rows where it is missing or invalid."""
    return _cast_client_number(df).dropna(subset=[CLIENT])


def get_distinct_flags(flags: DataFrame) -> DataFrame:
    """Return the distinct pairs of valid client number and raw indicator value."""
    return filter_valid_clients(flags).select(CLIENT, SECURED).distinct()


def filter_valid_changes(changes: DataFrame) -> DataFrame:
    """Keep the updates and deletes that have a valid client number and a timestamp."""
    return filter_valid_clients(changes).filter(
        F.col("change_type").isin(UPDATE, DELETE) & F.col("changed_at").isNotNull()
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest valid change for each client."""
    return latest_per_key(filter_valid_changes(changes), [CLIENT], CHANGE_ORDER)


def merge_changes(entries: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert valid changes into lookup entries that record their source change, if any.

    Deletes are kept as tombstones so that a late-arriving older update can't undo them.
    """
    latest_changes = get_latest_changes(entries.unionByName(changes))
    unchanged = join_null_safe(
        entries.filter(F.col("change_id").isNull()), changes, [CLIENT], "left_anti"
    )
    return unchanged.unionByName(latest_changes)


def _flag_after_change() -> Column:
    return F.when(F.col("change_type") == UPDATE, decode_indicator(F.col(SECURED)))


class SecuredFlags:
    """The indicator lookup, raw or typed. Its packed form is cached on first use and never refreshed."""

    def __init__(self, entries: DataFrame):
        self._entries = _cast_client_number(entries)

    def attach(self, positions: DataFrame) -> DataFrame:
        """Add ``client_secured_ind`` as true, false or unknown.

        A client that is listed with several indicator texts has its positions repeated for each.
        """
        with_counts = self._by_meaning.count_entries(positions)
        flag_arrays = (
            F.array_repeat(F.lit(flag_value).cast("boolean"), F.col(name))
            for name, flag_value in _FLAG_VALUES.items()
        )
        return with_counts.select(
            *positions.columns, F.explode_outer(F.concat(*flag_arrays)).alias(SECURED)
        )

    def attach_agreed(self, positions: DataFrame) -> DataFrame:
        """Like :meth:`attach`, but with one row per position, and null where Y and N conflict."""
        has_yes, has_no = F.col("_yes"), F.col("_no")
        flagged = self._yes_and_no.mark_members(positions)
        return flagged.select(
            *positions.columns, F.when(has_yes != has_no, has_yes).alias(SECURED)
        )

    def attach_text_count(self, positions: DataFrame) -> DataFrame:
        """Add ``indicator_texts``, the number of distinct raw indicator values for the client."""
        is_unknown = decode_indicator(F.col(SECURED)).isNull()
        unknown_counts = (
            get_distinct_flags(self._entries.filter(is_unknown)).groupBy(CLIENT).count()
        )
        joined = join_lookup(
            self._yes_and_no.mark_members(positions),
            materialize(unknown_counts),
            [CLIENT],
        )
        distinct_count = (
            F.col("_yes").cast("int")
            + F.col("_no").cast("int")
            + F.nvl("count", F.lit(0))
        )
        return joined.select(
            *positions.columns, distinct_count.alias("indicator_texts")
        )

    def attach_as_of(self, positions: DataFrame, changes: DataFrame) -> DataFrame:
        """Add the flag as of the end of each snapshot date, and its ``change_id``."""
        dated = filter_valid_changes(changes).withColumn(
            "snapshot_date", F.col("changed_at").cast("date")
        )
        daily_changes = latest_per_key(dated, CLIENT_DAY_KEY, CHANGE_ORDER).select(
            *CLIENT_DAY_KEY, "change_id", _flag_after_change().alias("_changed_to")
        )
        as_of_lookup = build_as_of_lookup(
            positions, daily_changes, [CLIENT], "snapshot_date"
        )
        joined = join_lookup(
            self.attach_agreed(positions), as_of_lookup, CLIENT_DAY_KEY
        )
        flag = F.when(F.col("change_id").isNull(), F.col(SECURED)).otherwise(
            F.col("_changed_to")
        )
        return joined.withColumn(SECURED, flag).drop("_changed_to")

    def attach_before_and_after(
        self, positions: DataFrame, changes: DataFrame
    ) -> DataFrame:
        """Add ``has_change`` and the flag before (``was_secured``) and after (``is_secured``) changes."""
        is_change = F.col("change_id").isNotNull()
        conditions = {
            "was_secured": ~is_change & (F.col(SECURED) == YES),
            "has_change": is_change,
            "_changed_to": _flag_after_change(),
        }
        combined = self._entries.unionByName(
            get_latest_changes(changes), allowMissingColumns=True
        )
        new_flag = F.when(F.col("has_change"), F.col("_changed_to")).otherwise(
            F.col("was_secured")
        )
        flagged = ClientSets.of(combined, conditions).mark_members(positions)
        return flagged.withColumn("is_secured", new_flag).drop("_changed_to")

    @cached_property
    def _by_meaning(self) -> ClientLists:
        flag = decode_indicator(F.col(SECURED))
        conditions = {
            name: flag.eqNullSafe(flag_value)
            for name, flag_value in _FLAG_VALUES.items()
        }
        return ClientLists.of(self._entries, conditions, SECURED)

    @cached_property
    def _yes_and_no(self) -> ClientSets:
        conditions = {"_yes": F.col(SECURED) == YES, "_no": F.col(SECURED) == NO}
        return ClientSets.of(self._entries, conditions)
