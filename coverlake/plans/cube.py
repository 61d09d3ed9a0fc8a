"""A four-dimension cube over silver, with totals and exact distinct client counts."""

from collections import Counter
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlake.functions.codes import LARGE, SIZE_LIMITS
from coverlake.functions.money import sum_exact_values, to_double, exact_sum
from coverlake.operators.conform import CLIENT
from coverlake.operators.flags import SECURED
from coverlake.operators.joins import join_null_safe
from coverlake.plans.book import Book
from coverlake.sources.scratch import materialize

CUBE_DIMENSIONS = ("source_system", "country", "enterprise_size", SECURED)

# One bit for each combination of enterprise size and secured flag.
_BITS = {
    (size, flag): 1 << index
    for index, (size, flag) in enumerate(
        product([*SIZE_LIMITS, LARGE], [True, False, None])
    )
}


def _size_and_flag_bit() -> Column:
    bit_exprs = [
        F.when(
            (F.col("enterprise_size") == size) & F.col(SECURED).eqNullSafe(flag), bit
        )
        for (size, flag), bit in _BITS.items()
    ]
    return F.coalesce(*bit_exprs)


def _cells_by_size_and_flag() -> Column:
    """Return an array of the size and flag cube cells, each with a bitmask of its combinations."""
    cell_masks = Counter()
    for (size, flag), bit in _BITS.items():
        for level, values in enumerate(product([size, None], [flag, None])):
            cell_masks[(level, *values)] += bit
    cells = F.array(
        [F.struct(*map(F.lit, (*cell, mask))) for cell, mask in cell_masks.items()]
    )
    fields = f"low_level int, enterprise_size string, {SECURED} boolean, cell_bits int"
    return cells.cast(f"array<struct<{fields}>>")


def _count_clients_per_cube_cell(enriched: DataFrame) -> DataFrame:
    """Compute the exact distinct ``client_count`` for every cell of the cube.

    A distinct count over a cube shuffles every row once per grouping set, 16 times here. Size and
    flag have only nine combinations, so a client's combinations fit in a bitmask. That leaves four
    grouping sets to shuffle, and the rest are derived from the counts per bitmask.
    """
    system, country = CUBE_DIMENSIONS[:2]
    grouping_sets = [
        [CLIENT, system, country],
        [CLIENT, system],
        [CLIENT, country],
        [CLIENT],
    ]
    level_id = (4 * F.col("high_level") + F.col("low_level")).cast("int")
    return (
        enriched.dropna(subset=[CLIENT])
        .select(CLIENT, system, country, _size_and_flag_bit().alias("bits"))
        .groupingSets(grouping_sets, CLIENT, system, country)
        .agg(F.grouping_id().alias("high_level"), F.bit_or("bits").alias("bits"))
        .groupBy("high_level", system, country, "bits")
        .count()
        .select("*", F.inline(_cells_by_size_and_flag()))
        .filter(F.col("bits").bitwiseAND(F.col("cell_bits")) != 0)
        .groupBy(level_id.alias("level_id"), *CUBE_DIMENSIONS)
        .agg(F.sum("count").alias("client_count"))
    )


def exposure_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate silver by every combination of source system, country, size and secured status.

    ``level_id`` is the grouping ID: the dimensions add 8, 4, 2 and 1 respectively when rolled up.
    """
    required_columns = *CUBE_DIMENSIONS, CLIENT, "amount_eur", "secured_amount"
    silver = materialize(
        Book.from_folder(spark, data_dir).silver().select(*required_columns)
    )
    totals = (
        silver.groupBy(*CUBE_DIMENSIONS)
        .agg(
            F.count("*").alias("rows"),
            exact_sum("amount_eur").alias("exposure"),
            exact_sum("secured_amount").alias("cover"),
        )
        .cube(*CUBE_DIMENSIONS)
        .agg(
            F.grouping_id().cast("int").alias("level_id"),
            F.sum("rows").alias("row_count"),
            to_double(sum_exact_values("exposure")).alias("total_eur"),
            to_double(sum_exact_values("cover")).alias("total_secured"),
        )
    )
    join_keys = ["level_id", *CUBE_DIMENSIONS]
    return (
        join_null_safe(totals, _count_clients_per_cube_cell(silver), join_keys, "left")
        .fillna({"client_count": 0})
        .select(*join_keys, "row_count", "client_count", "total_eur", "total_secured")
    )
