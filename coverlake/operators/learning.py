"""Fit models with Spark ML, and apply them as column expressions.

Training is distributed and uses the exact values of all rows. Scoring uses native expressions, so
it runs in Spark's generated code.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverlake.concurrency import run_concurrently
from coverlake.sources.scratch import materialize

# Minimum share of labelled rows that a categorical value needs to get its own coefficient.
MIN_CATEGORY_SHARE = 0.001
MAX_ITERATIONS = 100
CLUSTERING_STARTS = 3

# Fitted log-odds diverge if all labels are equal. This fallback is a probability of about 0.999.
_SINGLE_CLASS_LOG_ODDS = 6.9


class ConvergenceError(RuntimeError):
    """Raised when a model has not converged after ``MAX_ITERATIONS``."""


def _require_converged(iterations: int) -> None:
    if iterations >= MAX_ITERATIONS:
        raise ConvergenceError(f"No convergence after {iterations} iterations")


def _find_frequent_categories(
    df: DataFrame, row_count: int, category_cols: Sequence[str]
) -> dict[str, list[str]]:
    """Return each column's values that reach ``MIN_CATEGORY_SHARE``, which bounds their cardinality."""
    frequent = (
        df.unpivot([], list(category_cols), "category", "value")
        .dropna()
        .groupBy("category", "value")
        .count()
        .filter(F.col("count") >= MIN_CATEGORY_SHARE * row_count)
        .collect()
    )
    return {
        name: sorted(r.value for r in frequent if r.category == name)
        for name in category_cols
    }


def _slot(category_col: str, values: list[str]) -> Column:
    """Return the 1-based index of the column's value in ``values``, or 0 if it is rare or null."""
    return F.nvl(F.array_position(F.lit(values), F.col(category_col)), F.lit(0)).cast(
        "int"
    )


def fit_linear_score(
    df: DataFrame,
    family: str,
    label: Column,
    numeric_cols: Sequence[str],
    category_cols: Sequence[str],
) -> Column:
    """Fit a generalized linear model on rows with a non-null label and return its linear predictor.

    This is the prediction for the ``gaussian`` family and the log-odds for ``binomial``, or 0 if
    there are no labelled rows. ``numeric_cols`` must not contain nulls. ``category_cols`` may hold
    any string, and the rare values of each column share one coefficient.
    """
    labelled = df.select(
        *numeric_cols, *category_cols, label.cast("double").alias("label")
    )
    train_df = materialize(labelled.dropna(subset=["label"]))
    row_count, min_label, max_label = train_df.agg(
        F.count("*"), F.min("label"), F.max("label")
    ).first()
    if not row_count:
        return F.lit(0.0)
    if min_label == max_label:
        return F.lit(
            min_label
            if family == "gaussian"
            else (2 * min_label - 1) * _SINGLE_CLASS_LOG_ODDS
        )

    frequent = _find_frequent_categories(train_df, row_count, category_cols)
    index_cols = {
        f"{name}_slot": _slot(name, values) for name, values in frequent.items()
    }
    for name, values in zip(index_cols, frequent.values()):
        metadata = {"ml_attr": {"type": "nominal", "num_vals": len(values) + 1}}
        train_df = train_df.select("*", index_cols[name].alias(name, metadata=metadata))
    vector_cols = [f"{name}_vector" for name in category_cols]
    encoder = OneHotEncoder(
        inputCols=list(index_cols), outputCols=vector_cols, handleInvalid="keep"
    )
    assembler = VectorAssembler(
        inputCols=[*numeric_cols, *vector_cols], outputCol="features"
    )
    estimator = GeneralizedLinearRegression(
        family=family, regParam=0.001, maxIter=MAX_ITERATIONS, tol=0.001
    )
    model = estimator.fit(
        assembler.transform(encoder.fit(train_df).transform(train_df))
    )
    _require_converged(model.summary.numIterations)

    coefficients = iter(model.coefficients.toArray().tolist())
    terms = [F.col(name) * next(coefficients) for name in numeric_cols]
    for index_col, values in zip(index_cols.values(), frequent.values()):
        terms.append(
            F.lit([next(coefficients) for _ in range(len(values) + 1)])[index_col]
        )
    return sum(terms, F.lit(model.intercept))


def _standardise_features(
    df: DataFrame, feature_cols: Sequence[str]
) -> dict[str, Column]:
    """Z-score the features with min < max, since rounding can give a constant a nonzero stddev."""
    stat_exprs = (
        F.when(F.min(name) < F.max(name), F.array(F.avg(name), F.stddev(name)))
        for name in feature_cols
    )
    feature_stats = zip(feature_cols, df.agg(*stat_exprs).first())
    non_constant = {name: stats for name, stats in feature_stats if stats}
    return {
        name: (F.col(name) - mean) / stddev
        for name, (mean, stddev) in non_constant.items()
    }


def fit_segments(
    df: DataFrame, feature_cols: Sequence[str], num_clusters: int
) -> Column:
    """Fit up to ``num_clusters`` k-means clusters and return the 1-based index of the nearest one.

    Features are standardised first. The lowest-cost model of several initialisations is used.
    """
    scaled = _standardise_features(df, feature_cols)
    if not scaled:
        return F.lit(1)

    assembler = VectorAssembler(inputCols=list(scaled), outputCol="features")
    train_df = assembler.transform(df.withColumns(scaled))
    fit_jobs = (
        partial(
            KMeans(k=num_clusters, seed=seed, maxIter=MAX_ITERATIONS, tol=0.01).fit,
            train_df,
        )
        for seed in range(CLUSTERING_STARTS)
    )
    models = run_concurrently(df.sparkSession, *fit_jobs)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    _require_converged(best_model.summary.numIter)

    def squared_distance(centre: Sequence[float]) -> Column:
        return sum(
            (value - mean) * (value - mean)
            for value, mean in zip(scaled.values(), centre)
        )

    distances = F.array(
        [squared_distance(centre.tolist()) for centre in best_model.clusterCenters()]
    )
    return F.array_position(distances, F.array_min(distances)).cast("int")
