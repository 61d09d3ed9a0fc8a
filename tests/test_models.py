"""Tests that evaluate the models on held-out clients."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from coverlake.operators.learning import fit_segments
from coverlake.plans import models
from coverlake.specs import expand_sql
from tests.support import (
    assert_same_rows,
    flag_row,
    add_row_numbers,
    raw_row,
    read_tables,
    collect_sorted_rows,
    run_sql,
    write_tables,
)


def run(job, spark, data_dir):
    return (
        job(spark, data_dir)
        .toArrow()
        .to_pandas()
        .sort_values("row_id", ignore_index=True)
    )


def area_under_curve(scores, labels):
    num_positives = labels.sum()
    num_negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2)
        / num_positives
        / num_negatives
    )


def assert_holdout_split_by_client(predictions):
    held_out_by_client = predictions.groupby("client_number")["held_out"]
    assert (held_out_by_client.nunique() == 1).all()
    assert 0.15 <= held_out_by_client.first().mean() <= 0.25


@pytest.fixture(scope="module")
def flag_predictions(spark, medium_dir):
    return run(models.predict_secured_flag, spark, medium_dir)


def test_secured_flag_model_meets_holdout_auc_threshold(flag_predictions, medium_dir):
    labelled = flag_predictions.dropna(subset=["known_flag"])
    holdout = flag_predictions[flag_predictions["held_out"]]
    assert len(flag_predictions) == run_sql("FROM source1", medium_dir).num_rows
    assert flag_predictions["probability"].between(0, 1).all()
    assert holdout["known_flag"].notna().all()
    assert_holdout_split_by_client(labelled)
    assert (
        area_under_curve(holdout["probability"], holdout["known_flag"].astype(bool))
        >= 0.75
    )


def test_holdout_labels_do_not_leak_into_predictions(
    flag_predictions, spark, medium_dir, tmp_path
):
    labelled = flag_predictions.dropna(subset=["known_flag"])
    flipped_flags = [
        flag_row(int(row.client_number), "Y" if row.known_flag != row.held_out else "N")
        for row in labelled.itertuples()
    ]
    data_dir = write_tables(
        tmp_path, **{**read_tables(medium_dir), "secured_flags": flipped_flags}
    )
    new_predictions = run(models.predict_secured_flag, spark, data_dir)
    assert new_predictions["held_out"].equals(flag_predictions["held_out"])
    assert np.allclose(
        new_predictions["probability"],
        flag_predictions["probability"],
        rtol=0,
        atol=1e-9,
    )


def test_head_count_model_outperforms_mean_baseline(spark, medium_dir):
    predictions = run(models.impute_head_count, spark, medium_dir)
    holdout = predictions[predictions["held_out"]].dropna(subset=["known_employees"])
    log_actual = np.log(holdout["known_employees"])
    rmse = np.sqrt(((np.log(holdout["predicted_employees"]) - log_actual) ** 2).mean())
    bin_edges = [1, 100, 1000, np.inf]
    expected_sizes = pd.cut(
        predictions["predicted_employees"],
        bin_edges,
        right=False,
        labels=["S", "M", "L"],
    )
    assert_holdout_split_by_client(predictions)
    assert rmse <= 0.9 * log_actual.std()
    assert (expected_sizes == predictions["predicted_size"]).all()


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir"])
def test_segments_are_compact(spark, request, folder):
    segments = run(models.segment_positions, spark, request.getfixturevalue(folder))
    features = segments[["log_amount", "log_employees", "tenure_days"]]
    scaled_features = (features - features.mean()) / features.std()
    centroids = scaled_features.groupby(segments["segment_no"]).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assigned_distances = squared_distances[segments.index, segments["segment_no"] - 1]
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert (assigned_distances == squared_distances.min(axis=1)).mean() >= 0.95
    assert assigned_distances.sum() <= 0.4 * (scaled_features**2).to_numpy().sum()


def test_segments_include_exactly_the_positions_with_valid_features(spark, awkward_dir):
    expected_sql = expand_sql("""
        WITH $positions, $lookups, $enriched
        SELECT row_id, ln(amount_eur), ln(number_of_employees), snapshot_date - onboarding_date
        FROM all_strict
        WHERE origin = 'source1' AND amount_eur > 0 AND number_of_employees > 0
          AND onboarding_date BETWEEN DATE '1950-01-01' AND snapshot_date
    """)
    segmented_df = models.segment_positions(spark, awkward_dir)
    assert_same_rows(
        segmented_df.drop("segment_no"), run_sql(expected_sql, awkward_dir)
    )


def test_segmentation_ignores_constant_features(spark):
    parity = F.col("id") % 2
    constant_features = {
        f"log_of_{number}": F.log(F.lit(number)) for number in range(2, 12)
    }
    features_df = spark.range(1003, numPartitions=7).withColumns(
        {"side": parity, **constant_features}
    )
    segment_col = fit_segments(features_df, ["side", *constant_features], 2)
    assignments = collect_sorted_rows(
        features_df.select("side", segment_col).distinct()
    )
    assert assignments in ([(0, 1), (1, 2)], [(0, 2), (1, 1)])


def test_models_score_malformed_rows(spark, awkward_dir):
    assert (
        run(models.predict_secured_flag, spark, awkward_dir)["probability"]
        .between(0, 1)
        .all()
    )
    assert (
        run(models.impute_head_count, spark, awkward_dir)["predicted_employees"] >= 1
    ).all()


@pytest.mark.parametrize(
    "amounts", [[100], [100] * 9, [10**power for power in range(9)]]
)
def test_models_handle_constant_labels(spark, tmp_path, amounts):
    data_dir = write_tables(
        tmp_path,
        source1=add_row_numbers(
            raw_row(number, amount) for number, amount in enumerate(amounts, 1)
        ),
        secured_flags=[flag_row(number, "Y") for number in range(1, 10)],
    )
    assert (
        run(models.predict_secured_flag, spark, data_dir)["probability"] > 0.9
    ).all()
    assert np.allclose(
        run(models.impute_head_count, spark, data_dir)["predicted_employees"], 10
    )
    assert (
        run(models.segment_positions, spark, data_dir)["segment_no"].between(1, 5).all()
    )


def test_identical_features_with_opposite_labels_score_near_half(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        source1=add_row_numbers(raw_row(number, 100) for number in range(200)),
        secured_flags=[flag_row(number, "YN"[number % 2]) for number in range(200)],
    )
    probabilities = run(models.predict_secured_flag, spark, data_dir)["probability"]
    assert probabilities.between(0.4, 0.6).all()
