"""Spark ML models for imputing and segmenting source1 data, trained on all eligible rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlake.functions.codes import enterprise_size
from coverlake.operators.conform import CLIENT
from coverlake.operators.flags import SECURED
from coverlake.operators.joins import join_lookup
from coverlake.operators.learning import fit_linear_score, fit_segments
from coverlake.operators.rates import get_daily_rates, is_home_currency, price_strictly
from coverlake.plans.book import Book
from coverlake.sources.scratch import materialize

HOLDOUT_FRACTION = 0.2
NUM_SEGMENTS = 5
EARLIEST_ONBOARDING_YEAR = 1950

_CATEGORICAL_FEATURES = ["original_currency", "country", "discount_check"]
_SEED = 7


def is_held_out() -> Column:
    """Return whether a row's client is in the holdout set, using a deterministic hash split."""
    normalized_hash = F.xxhash64(F.lit(_SEED), CLIENT) / 2.0**64 + 0.5
    return F.col(CLIENT).isNotNull() & (normalized_hash < HOLDOUT_FRACTION)


def tenure_days() -> Column:
    """Return the days since onboarding, or null if the onboarding date is a placeholder or missing."""
    days = F.datediff("snapshot_date", "onboarding_date")
    return F.when(
        (F.year("onboarding_date") >= EARLIEST_ONBOARDING_YEAR) & (days >= 0), days
    )


def _convert_at_median_rate(book: Book) -> DataFrame:
    """Convert positions to EUR at each currency's median rate, which is robust to gaps and typos."""
    currency_rates = get_daily_rates(book.rates).groupBy("original_currency")
    currency_rates = currency_rates.agg(
        F.median("exchange_rate").alias("exchange_rate")
    )
    rate = F.when(is_home_currency(), 1.0).otherwise(F.col("exchange_rate"))
    positions_df = join_lookup(
        book.conformed("source1", "row_id"), currency_rates, ["original_currency"]
    )
    return positions_df.withColumn("amount_eur", F.col("original_amount") * rate)


def _build_numeric_features(**extra_features: Column) -> dict[str, Column]:
    """Build numeric features, imputing nulls with 0 and adding a missing-value indicator for each."""
    raw_features = {
        "log_amount": F.log(F.abs("amount_eur")),
        "tenure_decades": tenure_days() / 3652.5,
        **extra_features,
    }
    features = {}
    for name, feature in raw_features.items():
        features[name] = F.coalesce(feature, F.lit(0.0))
        features[f"{name}_missing"] = feature.isNull().cast("double")
    return features


def predict_secured_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each position's client is secured, to rank unlisted clients for review.

    Fits a logistic regression on clients with an unambiguous flag, holding out 20% of them
    so that the ranking can be evaluated.
    """
    book = Book.from_folder(spark, data_dir)
    features = _build_numeric_features(log_employees=F.log("number_of_employees"))
    eval_cols = {
        "known_flag": F.col(SECURED),
        "held_out": F.col(SECURED).isNotNull() & is_held_out(),
    }
    features_df = book.flags.attach_agreed(_convert_at_median_rate(book)).withColumns(
        {**eval_cols, **features}
    )
    label = F.when(~F.col("held_out"), F.col("known_flag"))
    log_odds = fit_linear_score(
        features_df, "binomial", label, list(features), _CATEGORICAL_FEATURES
    )
    probability = 1 / (1 + F.exp(-log_odds))
    return features_df.select(
        "row_id", CLIENT, *eval_cols, probability.alias("probability")
    )


def impute_head_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each position's head count and size band, so missing counts need not default to large.

    Fits a linear regression on log head count, holding out 20% of clients.
    """
    head_count = F.col("number_of_employees")
    features = _build_numeric_features()
    eval_cols = {
        "known_employees": F.when(head_count > 0, head_count),
        "held_out": is_held_out(),
    }
    features_df = _convert_at_median_rate(
        Book.from_folder(spark, data_dir)
    ).withColumns({**eval_cols, **features})
    label = F.when(~F.col("held_out"), F.log("known_employees"))
    log_prediction = fit_linear_score(
        features_df, "gaussian", label, list(features), _CATEGORICAL_FEATURES
    )
    prediction = F.greatest(F.exp(log_prediction), F.lit(1)).alias(
        "predicted_employees"
    )
    size = enterprise_size(F.col("predicted_employees"))
    return features_df.select("row_id", CLIENT, *eval_cols, prediction).withColumn(
        "predicted_size", size
    )


def segment_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster positions into five k-means segments by amount, head count and tenure, equally weighted.

    Positions missing any of the three features are dropped.
    """
    book = Book.from_folder(spark, data_dir)
    features = {
        "log_amount": F.log("amount_eur"),
        "log_employees": F.log("number_of_employees"),
        "tenure_days": tenure_days(),
    }
    priced_df = price_strictly(book.conformed("source1", "row_id"), book.rates)
    features_df = materialize(
        priced_df.withColumns(features).select("row_id", *features)
    ).dropna()
    return features_df.withColumn(
        "segment_no", fit_segments(features_df, list(features), NUM_SEGMENTS)
    )
