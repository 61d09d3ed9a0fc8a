"""Propose client matches for rows with a missing or malformed client number.

To avoid pairwise comparison, each row is reduced to a few signatures (hashed combinations of match
columns), and an aggregation counts the known clients per signature. A match has high confidence
if few clients share the signature and its values are unlikely to agree by chance, in the spirit
of Fellegi and Sunter, "A theory for record linkage" (1969).
"""

from math import prod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlake.functions.parsing import read_integer
from coverlake.operators.conform import CLIENT, union_tables
from coverlake.operators.joins import join_null_safe, join_lookup, apply_bloom_filter
from coverlake.operators.sizing import repartition_by_size
from coverlake.plans.book import Book
from coverlake.sources.scratch import materialize

CURRENCY = "original_currency"

# "digits" is the client number of a known row, or the digits extracted from a malformed number.
MATCH_COLUMNS = (
    "digits",
    "client_group",
    "onboarding_date",
    "original_amount",
    "number_of_employees",
    CURRENCY,
)

# Rough prior probability that each signature is the best link from an unmatched row to its client.
SIGNATURE_WEIGHTS = {
    ("digits", "client_group"): 0.3,
    ("digits", "onboarding_date"): 0.1,
    ("digits",): 0.02,
    ("client_group", "onboarding_date", "original_amount", "number_of_employees"): 0.1,
    ("client_group", "onboarding_date", "number_of_employees"): 0.3,
    ("client_group", "onboarding_date"): 0.1,
    ("client_group", "original_amount"): 0.02,
    ("client_group", "number_of_employees"): 0.02,
    ("onboarding_date", "original_amount"): 0.02,
    ("onboarding_date", "number_of_employees"): 0.02,
    ("original_amount", "number_of_employees"): 0.01,
}
# Every signature is matched with and without the currency. Clients rarely change currency, so
# matches without it are down-weighted by this factor.
NO_CURRENCY_WEIGHT = 0.1
PROPOSAL_COLUMNS = ("proposed_client_number", "confidence", "matched_on")


def _explode_signatures(profiles_df: DataFrame) -> DataFrame:
    """Explode profiles into ``kind`` and ``signature`` rows, skipping signatures with null inputs."""
    signatures = (
        F.when(
            sum(F.isnull(name).cast("int") for name in cols) == 0,
            F.xxhash64(F.lit(i), *cols),
        )
        for i, cols in enumerate(SIGNATURE_WEIGHTS)
    )
    signatures_df = profiles_df.select(
        "*", F.posexplode(F.array(*signatures)).alias("kind", "signature")
    )
    return signatures_df.dropna(subset=["signature"])


def _explode_currency_scopes(signatures_df: DataFrame) -> DataFrame:
    scopes = F.array_distinct(F.array(CURRENCY, F.lit(None)))
    return signatures_df.withColumn("in_currency", F.explode(scopes))


def _count_profiles(known_df: DataFrame) -> DataFrame:
    """Count rows by match columns, salting with the input partition ID to avoid skew from duplicates."""
    df = known_df.select(*MATCH_COLUMNS, F.spark_partition_id().alias("part"))
    return (
        repartition_by_size(df, known_df.count(), *df.columns)
        .groupBy(df.columns)
        .count()
        .drop("part")
    )


def _aggregate_candidates(known_df: DataFrame, unmatched_df: DataFrame) -> DataFrame:
    """Return the known client count and most frequent client for each candidate signature."""
    signatures_df = _explode_signatures(known_df).select(
        "signature", "digits", CURRENCY, "count"
    )
    filtered_df = materialize(
        apply_bloom_filter(
            signatures_df, _explode_signatures(unmatched_df), "signature"
        )
    )
    most_frequent_client = F.max_by("digits", F.struct("count", -F.col("digits")))
    return materialize(
        _explode_currency_scopes(
            repartition_by_size(filtered_df, filtered_df.count(), "signature", "digits")
        )
        .groupBy("signature", "in_currency", "digits")
        .agg(F.sum("count").alias("count"))
        .groupBy("signature", "in_currency")
        .agg(
            F.count("*").alias("clients"),
            most_frequent_client.alias("proposed_client_number"),
        )
    )


def _with_frequencies(unmatched_df: DataFrame, known_df: DataFrame) -> DataFrame:
    """Add ``rows_with``, mapping each match column to the number of known rows with the same value."""
    hashes = F.array(*(F.xxhash64(name) for name in MATCH_COLUMNS))
    values = F.explode(F.map_from_arrays(F.lit(list(MATCH_COLUMNS)), hashes)).alias(
        "detail", "value"
    )
    keys = ["detail", "value"]
    exploded_df = unmatched_df.select("*", values)
    filtered_df = apply_bloom_filter(
        known_df.select(values, "count"), exploded_df, "value"
    )
    counts_df = filtered_df.groupBy(keys).agg(F.sum("count").alias("count"))
    return (
        join_lookup(
            exploded_df,
            materialize(counts_df.join(exploded_df.select(keys).distinct(), keys)),
            keys,
        )
        .groupBy(*MATCH_COLUMNS)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("detail", "count"))).alias(
                "rows_with"
            )
        )
    )


def _chance_match_weight(total_rows: int) -> Column:
    """Return the weight of a chance match on a row's signature, as an equivalent number of clients."""

    def get_frequency(name: str) -> Column:
        return F.col("rows_with")[name] / total_rows

    odds = [
        total_rows * prod(map(get_frequency, cols)) / prior
        for cols, prior in SIGNATURE_WEIGHTS.items()
    ]
    currency_factor = F.when(F.isnull("in_currency"), 1 / NO_CURRENCY_WEIGHT).otherwise(
        get_frequency(CURRENCY)
    )
    return F.array(odds)[F.col("kind")] * currency_factor


def _scored_candidate() -> Column:
    """Build a signature's candidate struct, with confidence first so that it determines the ranking."""
    has_currency = F.isnotnull("in_currency")
    matched_cols = F.lit(list(map(",".join, SIGNATURE_WEIGHTS)))[F.col("kind")]
    return F.struct(
        (1 / (F.col("clients") + F.col("coincidences"))).alias("confidence"),
        "proposed_client_number",
        F.concat_ws(",", matched_cols, F.when(has_currency, CURRENCY)).alias(
            "matched_on"
        ),
    )


def propose_clients(unmatched_df: DataFrame, known_df: DataFrame) -> DataFrame:
    """Add ``proposed_client_number``, ``confidence`` and ``matched_on`` to the unmatched rows.

    Both inputs must contain ``MATCH_COLUMNS``. The best candidate is returned regardless of its
    confidence; all three columns are null only if no known client shares a signature with the row.
    """
    profiles_df = materialize(_count_profiles(known_df))
    query_df = materialize(
        _with_frequencies(
            materialize(unmatched_df.select(*MATCH_COLUMNS).distinct()), profiles_df
        )
    )
    total_rows = profiles_df.agg(F.sum("count")).first()[0] or 1
    signatures_df = _explode_currency_scopes(_explode_signatures(query_df))
    weighted_df = signatures_df.withColumn(
        "coincidences", _chance_match_weight(total_rows)
    ).drop("rows_with")
    proposals_df = (
        join_null_safe(
            weighted_df,
            _aggregate_candidates(profiles_df, query_df).hint("merge"),
            ["signature", "in_currency"],
        )
        .groupBy(*MATCH_COLUMNS)
        .agg(F.max(_scored_candidate()).alias("best"))
    )
    proposal_cols = (f"best.{name}" for name in PROPOSAL_COLUMNS)
    return join_null_safe(unmatched_df, proposals_df, MATCH_COLUMNS, "left").select(
        *unmatched_df.columns, *proposal_cols
    )


def recover_lost_client_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source or daily row that lacks a positive client number, with its best match.

    ``confidence`` is near 1 if exactly one client matches and a chance match is unlikely, and near 0
    for a weak match. Rows from source2 have no ``row_id``.
    """
    book = Book.from_folder(spark, data_dir)
    raw_client_number = F.col(CLIENT).alias("client_number_text")
    feeds = {
        "source1": book.conformed("source1", "row_id", raw_client_number),
        "source2": book.conformed("source2", raw_client_number),
        "source1_daily": book.conformed("source1_daily", "row_id", raw_client_number),
    }
    output_cols = [
        "origin",
        "row_id",
        "client_number_text",
        *MATCH_COLUMNS[1:],
        "snapshot_date",
    ]
    positions_df = union_tables(feeds, allow_missing=True).select(*output_cols, CLIENT)

    is_known = F.coalesce(CLIENT, F.lit(0)) > 0
    digits_only = F.regexp_replace("client_number_text", "[^0-9]+", "")
    unmatched_df = materialize(
        positions_df.filter(~is_known).withColumn("digits", read_integer(digits_only))
    )
    known_df = positions_df.filter(is_known).withColumn("digits", F.col(CLIENT))
    return propose_clients(unmatched_df, known_df).drop(CLIENT, "digits")
