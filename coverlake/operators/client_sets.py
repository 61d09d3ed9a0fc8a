"""Sets of client numbers, packed into bitmaps or arrays of 16-bit offsets.

A lookup with one row per client grows with the positions, and joining it shuffles them all. When
packed, one row covers a block of consecutive numbers and a client takes a few bytes. That keeps the
lookup small enough to broadcast for millions of clients; above the threshold it is shuffled by
block. Rows with a null client number, and those in the block of the placeholder 0, are then salted.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverlake.operators.conform import CLIENT
from coverlake.operators.joins import can_broadcast
from coverlake.operators.sizing import repartition_by_size
from coverlake.sources.scratch import materialize

_BLOCK = "_client_block"
_WORD_BITS = 6
_BLOCK_BITS = 9
_WORDS = 1 << (_BLOCK_BITS - _WORD_BITS)
_LIST_BLOCK_BITS = 11

_SALT = "_salt"
_SALT_COLUMNS = ("client_group", "original_amount", "row_id")


def _block_id(bits: int) -> Column:
    return F.shiftright(CLIENT, bits)


def _block_offset() -> Column:
    return F.col(CLIENT).bitwiseAND((1 << _LIST_BLOCK_BITS) - 1).cast("short")


def _word() -> Column:
    return F.shiftright(CLIENT, _WORD_BITS).bitwiseAND(_WORDS - 1)


def _bit_mask() -> Column:
    bit_index = F.col(CLIENT).bitwiseAND((1 << _WORD_BITS) - 1)
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)


def _bitmap_contains(name: str) -> Column:
    return F.col(name)[_word()].bitwiseAND(_bit_mask()) != 0


@dataclass(frozen=True)
class ClientSets:
    """A materialized table with one bitmap column per set."""

    packed: DataFrame
    is_small: bool

    @classmethod
    def of(cls, df: DataFrame, conditions: Mapping[str, Column]) -> "ClientSets":
        """Build one set per named condition, holding the clients with at least one matching row."""
        word_index, mask = _word(), _bit_mask()

        def build_bitmap(is_member: Column) -> Column:
            words = (
                F.when((word_index == n) & is_member, mask).otherwise(0)
                for n in range(_WORDS)
            )
            return F.array(*map(F.bit_or, words))

        blocks = df.groupBy(_block_id(_BLOCK_BITS).alias(_BLOCK))
        packed = materialize(
            blocks.agg(
                *(
                    build_bitmap(condition).alias(name)
                    for name, condition in conditions.items()
                )
            )
        )
        return cls(packed, can_broadcast(packed))

    def mark_members(self, df: DataFrame) -> DataFrame:
        """Add a boolean column per set indicating whether the row's client is a member."""
        names = [name for name in self.packed.columns if name != _BLOCK]
        flags = [_bitmap_contains(name).eqNullSafe(True).alias(name) for name in names]
        return _join_packed_blocks(df, self.packed, self.is_small, _BLOCK_BITS).select(
            *df.columns, *flags
        )


@dataclass(frozen=True)
class ClientLists:
    """A materialized table with one array column per list, using two bytes per entry.

    Unlike bitmaps, lists use no space for absent client numbers and can contain duplicates.
    """

    packed: DataFrame
    is_small: bool

    @classmethod
    def of(
        cls, df: DataFrame, conditions: Mapping[str, Column], distinct_col: str
    ) -> "ClientLists":
        """Build one list per named condition, with a client once per matching ``distinct_col`` value."""
        entry = F.struct(_block_offset().alias("offset"), distinct_col)
        offset_lists = (
            F.collect_set(F.when(condition, entry))["offset"]
            for condition in conditions.values()
        )
        keyed = df.dropna(subset=[CLIENT]).withColumn(
            _BLOCK, _block_id(_LIST_BLOCK_BITS)
        )
        blocks = repartition_by_size(keyed, df.count(), _BLOCK).groupBy(_BLOCK)
        packed = materialize(blocks.agg(*offset_lists).toDF(_BLOCK, *conditions))
        return cls(packed, can_broadcast(packed))

    def count_entries(self, df: DataFrame) -> DataFrame:
        """Add a column per list with the number of occurrences of the row's client."""

        def count_occurrences(name: str) -> Column:
            n_matches = F.array_size(name) - F.array_size(
                F.array_remove(name, _block_offset())
            )
            return (
                F.when(F.array_contains(name, _block_offset()), n_matches)
                .otherwise(0)
                .alias(name)
            )

        counts = [
            count_occurrences(name) for name in self.packed.columns if name != _BLOCK
        ]
        joined = _join_packed_blocks(df, self.packed, self.is_small, _LIST_BLOCK_BITS)
        return joined.select(*df.columns, *counts)


def _join_packed_blocks(
    df: DataFrame, packed: DataFrame, use_broadcast: bool, block_bits: int
) -> DataFrame:
    block = _block_id(block_bits)
    join_condition = block == F.col(_BLOCK)
    if use_broadcast:
        return df.join(F.broadcast(packed), join_condition, "left").drop(_BLOCK)

    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row_hash = F.hash(CLIENT, *(name for name in _SALT_COLUMNS if name in df.columns))
    salt = F.when(block != 0, 0).otherwise(F.pmod(row_hash, F.lit(n_partitions)))
    salts = F.sequence(
        F.lit(0), F.when(F.col(_BLOCK) == 0, n_partitions - 1).otherwise(0)
    )
    # Force a sort-merge join; otherwise Spark would still broadcast based on the file size.
    salted = packed.withColumn(_SALT, F.explode(salts)).hint("merge")
    return df.join(salted, [join_condition, salt == F.col(_SALT)], "left").drop(
        _BLOCK, _SALT
    )
