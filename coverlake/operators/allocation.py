"""Allocate each client group's cap to its secured clients, in order of client number.

The cap rule: a secured client whose running group total stays within the cap is covered in full.
The client that takes the total over the cap gets the remainder, and later clients get nothing,
unless a negative amount brings the total back down.

Running totals use one of three strategies, depending on skew. A regular group is sorted in a single
window partition. A hot group is split into slices by client number range, each with an opening
balance. A hot client bypasses the window functions, as all its rows share the same totals.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import takewhile
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverlake.functions.money import (
    sum_exact_values,
    to_double,
    to_exact,
    exceeds,
    subtract_exact,
    zero_if_null,
    add_exact,
)
from coverlake.operators.conform import CLIENT, GROUP_KEY
from coverlake.operators.flags import SECURED
from coverlake.operators.joins import join_null_safe, materialize_lookup
from coverlake.operators.running import (
    SLICE,
    nulls_lowest,
    compute_slice_offsets,
    preceding_rows,
    range_start,
    add_running_totals,
)
from coverlake.operators.sizing import repartition_by_size
from coverlake.operators.skew import HotKeys, find_hot_keys_by_level
from coverlake.sources.scratch import materialize

# Maximum secured amount per client group, in euros.
CAP_EUR = 500_000

# Slice widths for hot groups. A slice that is still hot is split again at the next width.
_SLICE_WIDTHS = (1 << 16, 1 << 8, 1)

_CLAIM = "_claim"
_OPENING_BALANCE = "_opening"
_ALLOCATION_ORDER = "_turn"


def remaining_cap(used: Column | str, cap: float) -> Column:
    """Return the cap minus the exact value ``used``, as a double floored at zero."""
    return F.greatest(
        to_double(subtract_exact(to_exact(cap), zero_if_null(used))), F.lit(0.0)
    )


def client_secured_amount(claim_col: str, cap: float = CAP_EUR) -> Column:
    """Compute a client's total secured amount as an exact value from its claim's running totals."""
    prior_total = zero_if_null(f"{claim_col}_before")
    exceeds_cap = exceeds(f"{claim_col}_through", to_exact(cap))
    return (
        F.when(~exceeds_cap, zero_if_null(claim_col))
        .when(
            exceeds_cap & exceeds(to_exact(cap), prior_total),
            subtract_exact(to_exact(cap), prior_total),
        )
        .otherwise(to_exact(0))
    )


def secured_claim() -> Column:
    """Return the amount an enriched row claims against the cap, or null if it isn't secured."""
    return F.when(F.col(SECURED), F.col("amount_eur"))


@dataclass(frozen=True)
class GroupSplitPlan:
    """A plan for splitting the groups that share a cap into slices that each fit in one task.

    ``hot`` holds the hot groups, then the hot slices of each width. The narrowest are single clients.
    """

    group: Sequence[str]
    hot: Sequence[HotKeys]

    @property
    def hot_groups(self) -> HotKeys:
        """The groups that need to be split."""
        return self.hot[0]

    @property
    def has_hot_clients(self) -> bool:
        """Whether any client is too large for one task, even in its own slice."""
        return all(self.hot)

    def is_hot_client(self) -> Column:
        """Return a predicate that matches the rows of hot clients."""
        return reduce(and_, (level.matches for level in self.hot))

    def slice(self, df: DataFrame) -> DataFrame:
        """Slice the hot groups, narrowing a row's slice while all enclosing levels are hot."""
        start, all_hot = None, F.lit(True)
        for parent_level, width in zip(takewhile(bool, self.hot), _SLICE_WIDTHS):
            all_hot &= parent_level.matches
            start = F.when(all_hot, range_start(CLIENT, width)).otherwise(start)
        return df if start is None else df.withColumn(SLICE, start)


def plan_group_splits(
    positions: DataFrame, group_cols: Sequence[str] = GROUP_KEY
) -> GroupSplitPlan:
    """Plan how to split the hot groups in ``positions``, which need not be enriched yet."""
    slice_keys = ([*group_cols, range_start(CLIENT, width)] for width in _SLICE_WIDTHS)
    return GroupSplitPlan(
        group_cols, find_hot_keys_by_level(positions, [group_cols, *slice_keys])
    )


def allocate_cap(
    enriched: DataFrame,
    tie_break: Sequence[str],
    cap: float = CAP_EUR,
    split_plan: GroupSplitPlan | None = None,
) -> DataFrame:
    """Add ``secured_amount`` to enriched rows according to the cap rule.

    All rows of a client count towards the running total at once. If the client gets the remainder
    of the cap, all of it goes to its first row in ``tie_break`` order.
    """
    with_totals = _with_running_totals(
        enriched, tie_break, split_plan or plan_group_splits(enriched)
    )
    exceeds_cap = exceeds("_through", to_exact(cap))
    secured_amount = (
        F.when(~exceeds_cap, F.col("amount_eur"))
        .when(exceeds_cap & F.col("_first"), remaining_cap("_before", cap))
        .otherwise(0.0)
    )
    return with_totals.select(*enriched.columns, secured_amount.alias("secured_amount"))


def _with_running_totals(
    enriched: DataFrame, tie_break: Sequence[str], split_plan: GroupSplitPlan
) -> DataFrame:
    """Add each client's running total ``_through`` and, on its ``_first`` row, prior total ``_before``."""
    group_key = [*split_plan.group, SECURED]
    is_hot = split_plan.hot_groups.matches
    sliced = split_plan.slice(enriched)
    n_rows = split_plan.hot_groups.all_rows
    if not split_plan.hot_groups:
        return _ordered_running_totals(
            _repartition_by_split(sliced, n_rows, group_key), group_key, tie_break
        )

    def compute_opening_balances(hot_df: DataFrame) -> DataFrame:
        claims = hot_df.filter(SECURED).withColumn(_CLAIM, to_exact(secured_claim()))
        return compute_slice_offsets(claims, group_key, [_CLAIM])

    slice_key = [*group_key, SLICE]
    if not split_plan.has_hot_clients:
        opening_balances = compute_opening_balances(sliced.filter(is_hot))
        return _ordered_running_totals(
            _repartition_by_split(sliced, n_rows, slice_key, opening_balances),
            slice_key,
            tie_break,
        )

    materialized = materialize(sliced.filter(is_hot))
    opening_balances = compute_opening_balances(materialized)
    regular_clients = _union_by_name(
        sliced.filter(~is_hot), materialized.filter(~split_plan.is_hot_client())
    )
    return _union_by_name(
        _ordered_running_totals(
            _repartition_by_split(regular_clients, n_rows, slice_key, opening_balances),
            slice_key,
            tie_break,
        ),
        _hot_client_running_totals(
            materialized.filter(split_plan.is_hot_client()),
            opening_balances,
            slice_key,
            tie_break,
        ),
    )


def _union_by_name(left: DataFrame, right: DataFrame) -> DataFrame:
    return left.unionByName(right, allowMissingColumns=True)


def _repartition_by_split(
    df: DataFrame,
    n_rows: int,
    partition_cols: Sequence[str],
    opening_balances: DataFrame | None = None,
) -> DataFrame:
    """Repartition the rows, adding the sort key and claim afterwards to keep the shuffle small."""
    sort_key = nulls_lowest(CLIENT)
    claim = to_exact(secured_claim())
    if opening_balances is not None:
        df = _union_by_name(
            opening_balances.select(
                *partition_cols, F.col(_CLAIM).alias(_OPENING_BALANCE)
            ),
            df,
        )
        sort_key = F.when(F.isnull(_OPENING_BALANCE), sort_key)
        claim = F.coalesce(_OPENING_BALANCE, claim)
    return repartition_by_size(df, n_rows, *partition_cols).withColumns(
        {_ALLOCATION_ORDER: sort_key, _CLAIM: claim}
    )


def _ordered_running_totals(
    df: DataFrame, partition_cols: Sequence[str], tie_break: Sequence[str]
) -> DataFrame:
    """Add running totals. Opening balances have a null sort key, so they sort first and are dropped."""
    row_window = Window.partitionBy(*partition_cols).orderBy(
        _ALLOCATION_ORDER, *tie_break
    )
    client_window = Window.partitionBy(*partition_cols).orderBy(_ALLOCATION_ORDER)
    is_first_row = (
        ~F.lag(_ALLOCATION_ORDER).over(row_window).eqNullSafe(F.col(_ALLOCATION_ORDER))
    )
    prior_total = sum_exact_values(_CLAIM, preceding_rows(row_window))
    return (
        df.withColumns({"_first": is_first_row, "_before": prior_total})
        .withColumn("_through", sum_exact_values(_CLAIM, client_window))
        .filter(F.col(_ALLOCATION_ORDER).isNotNull())
    )


def _hot_client_running_totals(
    materialized: DataFrame,
    opening_balances: DataFrame,
    slice_key: Sequence[str],
    tie_break: Sequence[str],
) -> DataFrame:
    """Join totals to hot clients. File metadata breaks ties, so exactly one duplicate row is first."""
    rank = F.struct(*tie_break, "_metadata.row_index", "_metadata.file_name")
    ranked = materialized.withColumn("_rank", rank)
    min_ranks = (
        ranked.filter(SECURED).groupBy(*slice_key).agg(F.min("_rank").alias("_lowest"))
    )
    client_totals = join_null_safe(min_ranks, opening_balances, slice_key).select(
        *slice_key,
        "_lowest",
        F.col(_CLAIM).alias("_before"),
        F.col(f"{_CLAIM}_closing").alias("_through"),
    )
    joined = join_null_safe(
        ranked, materialize_lookup(client_totals), slice_key, "left"
    )
    return joined.withColumn("_first", F.col("_rank") == F.col("_lowest"))


def allocate_cap_by_row(
    df: DataFrame,
    claim: Column,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    cap: float = CAP_EUR,
    used: Column | None = None,
) -> DataFrame:
    """Add ``secured_amount`` row by row, as the lesser of the claim and the remaining cap.

    Only positive claims are allocated, so no row gets more than it claims and no group exceeds the
    cap. ``used`` is the amount of the group's cap already allocated before these rows. Slice the
    rows first if a group can be large.
    """
    positive_claim = F.when(claim > 0, claim)
    with_totals = add_running_totals(
        df.withColumn(_CLAIM, to_exact(positive_claim)),
        group_cols,
        order_cols,
        [_CLAIM],
    )
    prior_total = f"{_CLAIM}_before"
    if used is not None:
        prior_total = add_exact(zero_if_null(prior_total), zero_if_null(used))
    secured_amount = F.least(
        F.coalesce(positive_claim, F.lit(0.0)), remaining_cap(prior_total, cap)
    )
    return with_totals.select(
        *df.drop(SLICE).columns, secured_amount.alias("secured_amount")
    )
