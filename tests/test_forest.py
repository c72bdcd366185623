"""Tests for fitting, saving and applying the detector."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from ledgerwatch import Settings
from ledgerwatch.operators.detection import Detector, detect
from ledgerwatch.operators.forest import Forest, score_within_groups
from ledgerwatch.operators.forest_studies import iterative_refit
from ledgerwatch.operators.reviews import train_fraud_classifier
from ledgerwatch.operators.scaler import Scaler
from ledgerwatch.operators.trees import ForestBuilder, average_path_length
from ledgerwatch.schema import FEATURES
from ledgerwatch.workspace import scratch_path, scratch_scope
from tests import brute_force
from tests.sample_tables import NEW_YEAR
from tests.support import to_pandas, collect_values

# Keep the forest small so the test tables exceed the combined sample size of all trees.
SMALL_FOREST = Settings(n_trees=20, sample_size=16)


def generate_feature_points(n_rows):
    points = np.random.default_rng(0).normal(size=(n_rows, len(FEATURES)))
    return pd.DataFrame(points, columns=FEATURES).assign(transactionid=range(n_rows))


def compute_raw_scores(df, settings=SMALL_FOREST):
    forest = Forest.fit(df, settings)
    return collect_values(df.withColumn("raw_score", forest.raw_score()), "raw_score")


def test_average_path_lengths():
    actual = average_path_length(np.array([1, 2, 3, 256]))
    np.testing.assert_allclose(actual, [0, 1, 1.207392, 10.244771], atol=1e-6)


def test_splits_are_uniform_over_non_constant_features():
    pool = np.array([[0.0, 1.0], [5.0, 5.0], [0.0, 1.0], [0.0, 1.0]])
    trees = ForestBuilder(seed=1, n_trees=3000, sample_size=2, n_features=4).grow(
        pool, n_total=2
    )
    roots = trees.level(0)
    np.testing.assert_allclose(
        np.bincount(trees.feature[roots]), [1000, 0, 1000, 1000], rtol=0.1
    )
    np.testing.assert_allclose(
        np.histogram(trees.threshold[roots], 3, (0, 1))[0], 1000, rtol=0.1
    )


@pytest.mark.parametrize(
    ("feature", "other", "n_nodes"),
    [
        ("accountbalance", 1e9 + 0.05, 300),
        ("accountbalance", np.nextafter(1e9, 2e9), 300),
        ("rolling_spend_7d", np.nextafter(1e9, 2e9), 100),
    ],
)
def test_splits_separate_close_inputs_but_ignore_rounding_error_in_sums(
    spark, feature, other, n_nodes
):
    pdf = generate_feature_points(2).assign(
        **dict.fromkeys(FEATURES, 1.5) | {feature: [1e9, other]}
    )
    assert len(Forest.fit(spark.createDataFrame(pdf)).trees.nodes()) == n_nodes


def test_injected_outlier_scores_lowest(spark):
    pdf = generate_feature_points(101)
    pdf.loc[17, list(FEATURES)] = 9.0
    results = to_pandas(
        detect(spark.createDataFrame(pdf), Settings(contamination=0.07)).results
    )
    assert results.transactionid[results.raw_score.idxmin()] == 17
    assert results.if_flag.sum() == 7


def test_sample_is_representative_when_ids_correlate_with_values(spark):
    pdf = generate_feature_points(40_000)
    pdf["transactionamount"] = np.exp(pdf.transactionid / 4000)
    scores = np.array(compute_raw_scores(spark.createDataFrame(pdf), Settings()))[::100]
    features = pdf[list(FEATURES)]
    error = scores - brute_force.large_forest_scores(features, features[::100])
    assert np.abs(error).max() < 0.05 and abs(error[-40:].mean()) < 0.015


def test_scores_depend_on_seed_but_not_partitioning(spark):
    df = spark.createDataFrame(generate_feature_points(2000))
    scores = compute_raw_scores(df)
    assert (
        scores
        == compute_raw_scores(df.orderBy("hour").repartition(17))
        == compute_raw_scores(df.coalesce(1))
    )
    assert scores != compute_raw_scores(
        df, Settings(n_trees=20, sample_size=16, seed=7)
    )


def test_grouped_scores_match_independently_fitted_forests(either):
    pdf = generate_feature_points(2000)
    pdf["size"] = np.where(pdf.transactionid < 1990, 1990, 10)
    df = either.createDataFrame(pdf)
    grouped_scores = collect_values(
        score_within_groups(df, ["size"], "size", SMALL_FOREST), "raw_score"
    )
    assert grouped_scores == compute_raw_scores(
        df.where("size > 10")
    ) + compute_raw_scores(df.where("size = 10"))


@pytest.mark.parametrize("n_rows", [1, 2, 30])
def test_identical_rows_are_classified_as_normal(spark, n_rows):
    pdf = generate_feature_points(n_rows).assign(**dict.fromkeys(FEATURES, 1.5))
    results = to_pandas(detect(spark.createDataFrame(pdf)).results)
    np.testing.assert_allclose(results.raw_score, [-0.5] * n_rows)
    assert set(results.risk_level) == {"Normal"}


def test_detector_save_load_round_trip_preserves_predictions(spark, tmp_path):
    df = spark.createDataFrame(generate_feature_points(300).assign(is_night=0.0))
    fitted = detect(df, Settings(0.1, 2.0, n_trees=7))
    scaler = Scaler.fit(df)
    fitted.detector.save(spark, tmp_path, scaler)
    scaler.save(spark, tmp_path)

    loaded = Detector.load(spark, tmp_path)
    assert loaded.settings == fitted.detector.settings
    assert sorted(loaded.apply(df).collect()) == sorted(fitted.results.collect())
    assert Scaler.load(spark, tmp_path) == scaler and scaler.scales["is_night"] == 1


def test_holdout_labels_do_not_leak_into_fraud_classifier(spark):
    df = spark.createDataFrame(
        generate_feature_points(20).assign(transactiondate=NEW_YEAR)
    )
    labels_df = spark.range(10).selectExpr("id AS transactionid", "id >= 8 AS is_fraud")
    result = train_fraud_classifier(df, labels_df)
    assert collect_values(result.probabilities, "fraud_probability") == [0.0] * 20
    assert result.test_auc is None


def test_refit_materialises_features_once_and_preserves_rows_with_duplicate_ids(spark):
    df = spark.createDataFrame(
        generate_feature_points(200).assign(transactionid=np.arange(200) // 2)
    )
    with scratch_scope(spark):
        refitted = to_pandas(iterative_refit(df, SMALL_FOREST))
        scratch_dir = Path(urlparse(scratch_path(spark, "any")).path).parent
        file_metadata = [
            pq.read_metadata(path) for path in scratch_dir.glob("*/*.parquet")
        ]
    assert (len(refitted), refitted.if_flag.sum()) == (200, 10)
    assert refitted.n_fits.min() > 1
    assert (
        sum(meta.num_rows for meta in file_metadata if FEATURES[0] in meta.schema.names)
        == 200
    )
