"""Strategies for allocating a group's cap that don't depend on client order.

Both expect one row per group and client with a positive exact ``claim``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlake.functions.money import (
    to_double,
    to_exact,
    exceeds,
    subtract_exact,
    zero_if_null,
)
from coverlake.operators.allocation import CAP_EUR
from coverlake.operators.conform import CLIENT, GROUP_KEY
from coverlake.operators.joins import join_null_safe, materialize_lookup
from coverlake.operators.running import (
    add_running_totals,
    slice_by_number,
    slice_by_order,
)
from coverlake.operators.skew import find_hot_keys
from coverlake.sources.scratch import materialize


def share_pro_rata(claims: DataFrame, cap: float = CAP_EUR) -> DataFrame:
    """Scale claims down proportionally in groups whose total exceeds the cap."""
    claims = materialize(claims)
    sliced = slice_by_number(claims, find_hot_keys(claims, GROUP_KEY), CLIENT)
    claim = to_double("claim")
    group_claim = to_double("claim_overall")
    within_cap = ~exceeds("claim_overall", to_exact(cap))
    return add_running_totals(sliced, GROUP_KEY, [CLIENT], ["claim"]).select(
        *GROUP_KEY,
        CLIENT,
        claim.alias("claim_eur"),
        group_claim.alias("group_claim_eur"),
        F.when(within_cap, claim)
        .otherwise(claim * cap / group_claim)
        .alias("secured_amount"),
    )


def share_equally(claims: DataFrame, cap: float = CAP_EUR) -> DataFrame:
    """Limit the claims of an oversubscribed group to a common level so that they sum to the cap.

    This is max-min fair allocation (water-filling) in closed form. For each claim in ascending
    order, pay the preceding claims in full and divide the rest of the cap equally among the
    remaining ones. The level is the maximum of these shares.
    """
    claims = materialize(claims)
    claim = to_double("claim")
    one = F.lit(1).cast("long")
    with_counts = claims.select(
        *GROUP_KEY, "claim", claim.alias("size"), one.alias("clients")
    )
    sliced = slice_by_order(
        with_counts, find_hot_keys(claims, GROUP_KEY), GROUP_KEY, ["size"]
    )
    remaining_cap = to_double(
        subtract_exact(to_exact(cap), zero_if_null("claim_before"))
    )
    remaining_clients = F.col("clients_overall") - F.col("clients_through") + 1
    levels = materialize_lookup(
        add_running_totals(sliced, GROUP_KEY, ["size"], ["claim", "clients"])
        .filter(exceeds("claim_overall", to_exact(cap)))
        .groupBy(*GROUP_KEY)
        .agg(F.max(remaining_cap / remaining_clients).alias("level_eur"))
    )
    return join_null_safe(claims, levels, GROUP_KEY, "left").select(
        *GROUP_KEY,
        CLIENT,
        claim.alias("claim_eur"),
        "level_eur",
        F.least(claim, "level_eur").alias("secured_amount"),
    )
