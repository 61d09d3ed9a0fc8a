"""Portfolio composition by group and onboarding year."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlake.functions.codes import decode_indicator
from coverlake.functions.money import to_double, exact_sum
from coverlake.operators.conform import CLIENT, GROUP_KEY
from coverlake.operators.joins import join_null_safe
from coverlake.operators.running import add_running_totals, slice_by_order
from coverlake.operators.skew import HotKeys
from coverlake.operators.statistics import integer_median
from coverlake.plans.book import Book, with_enterprise_size


def exposure_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank groups with positive exposure and compute their individual and cumulative shares."""
    groups_df = (
        Book.from_folder(spark, data_dir)
        .priced.dropna(subset=list(GROUP_KEY))
        .groupBy(*GROUP_KEY)
        .agg(
            exact_sum("amount_eur").alias("exposure"),
            F.lit(1).cast("long").alias("groups"),
        )
        .withColumns(
            {"total_eur": to_double("exposure"), "in_decimals": F.col("exposure.fixed")}
        )
        .filter(F.col("total_eur") > 0)
    )
    # Doubles sort in the same order and much faster, so decimals are only used to break ties.
    sort_order = [F.desc("total_eur"), F.desc("in_decimals"), *GROUP_KEY]
    sliced_df = slice_by_order(groups_df, HotKeys.everything(), [], sort_order)
    running_total = to_double("exposure_through")
    grand_total = to_double("exposure_overall")
    return add_running_totals(sliced_df, [], sort_order, ["exposure", "groups"]).select(
        *GROUP_KEY,
        F.col("groups_through").alias("rank_no"),
        "total_eur",
        (F.col("total_eur") / grand_total).alias("book_share"),
        (running_total / grand_total).alias("cumulative_share"),
    )


def _indicator_rate(check: str) -> Column:
    return F.avg(decode_indicator(F.col(check)).cast("int"))


def onboarding_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return size distribution, median head count, and loan and discount shares by onboarding year."""
    cohort_key = ["onboarding_year"]
    size = F.col("enterprise_size")
    positions_df = with_enterprise_size(Book.from_folder(spark, data_dir).positions)
    positions_df = positions_df.withColumn("onboarding_year", F.year("onboarding_date"))
    counts = {
        "client_count": F.count_distinct(CLIENT),
        "small_count": F.count_if(size == "S"),
        "medium_count": F.count_if(size == "M"),
        "large_count": F.count_if(size == "L"),
    }
    shares = {
        "loan_share": _indicator_rate("loan_check"),
        "discount_share": _indicator_rate("discount_check"),
    }
    agg_exprs = [expr.alias(name) for name, expr in {**counts, **shares}.items()]
    medians_df = integer_median(positions_df, cohort_key, "number_of_employees")
    return join_null_safe(
        positions_df.groupBy(cohort_key).agg(*agg_exprs), medians_df, cohort_key, "left"
    ).select(*cohort_key, *counts, F.col("median").alias("median_employees"), *shares)
