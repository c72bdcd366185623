"""Queries that fit isolation forests on ``posted_transactions`` and report the anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.operators import (
    explanations,
    forest_studies,
    rankings,
    summaries,
    sweeps,
)
from ledgerwatch.operators.scaler import Scaler
from ledgerwatch.plans import detect, retrain
from ledgerwatch.plans.models import ModelRegistry
from ledgerwatch.queries.inputs import (
    run_detection,
    features,
    feed_path,
    ledger_path,
    results,
    get_saved_model_path,
)
from ledgerwatch.schema import (
    CORE_COLUMNS,
    FEATURES,
    VELOCITY_COLUMNS,
    PREDICTION_COLUMNS,
)
from ledgerwatch.sources.tables import read_output, write_table
from ledgerwatch.workspace import scratch_path


def detect_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run detection and return each transaction with its risk level and both detectors' output."""
    results_df = detect.run(
        spark, ledger_path(data_dir), scratch_path(spark, "detection")
    ).results
    transaction_columns = (
        "transactionid",
        "accountid",
        "transactionamount",
        "transactiondate",
        "location",
    )
    return results_df.selectExpr(
        *transaction_columns, "amount_zscore", *PREDICTION_COLUMNS
    )


def fit_isolation_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved forest's tree nodes, with thresholds on the standardised features."""
    _, detector_folder = ModelRegistry(
        spark, get_saved_model_path(spark, data_dir)
    ).latest()
    return read_output(spark, f"{detector_folder}/nodes").drop("unscaled_threshold")


def top_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most anomalous flagged transactions."""
    return rankings.top_anomalies(results(spark, data_dir, *CORE_COLUMNS, "location"))


def export_flagged_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all flagged transactions to CSV for review and return them, most anomalous first."""
    results_df = results(
        spark, data_dir, *CORE_COLUMNS, "transactiontype", "location", "loginattempts"
    )
    return detect.export_review_list(results_df, scratch_path(spark, "review-list"))


def detector_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transactions flagged by each detector and measure agreement between the two."""
    return summaries.compute_detector_agreement(results(spark, data_dir))


def sensitivity_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return risk level counts for all 180 pairs of dashboard settings, using a single forest."""
    return sweeps.compute_sensitivity_sweep(results(spark, data_dir))


def explain_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most anomalous features of each flagged transaction."""
    results_df = results(spark, data_dir, "transactionid", *FEATURES)
    return explanations.most_unusual_features(results_df, Scaler.fit(results_df))


def forest_feature_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each flagged transaction's forest score into contributions from the 14 features."""
    detection = run_detection(spark, data_dir, "transactionid", *FEATURES)
    return explanations.forest_attribution(detection.results, detection.detector.forest)


def account_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all accounts for review by their High and Medium risk transactions."""
    return rankings.account_risk_ranking(
        results(spark, data_dir, "accountid", "transactionamount")
    )


def forest_seed_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the stability of the forest's flags across random seeds."""
    return forest_studies.seed_stability(features(spark, data_dir))


def monthly_forest_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each month's flag rate using a forest fitted on the previous month."""
    return forest_studies.monthly_backtest(features(spark, data_dir, "transactiondate"))


def per_account_forests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each high-volume account's transactions with a forest fitted only on that account."""
    return forest_studies.per_account_forests(features(spark, data_dir, "accountid"))


def iterative_forest_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit without the flagged rows until convergence and return every transaction's score."""
    return forest_studies.iterative_refit(features(spark, data_dir))


def retrain_on_corrected_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on the corrected ledger and return each transaction's prediction and risk change."""
    previous_results_path = scratch_path(spark, "results")
    releases_path = scratch_path(spark, "releases")
    previous_df = results(spark, data_dir, "transactionid")
    write_table(previous_df.select(*retrain.COMPARED_COLUMNS), previous_results_path)
    release = retrain.run(
        spark,
        ledger_path(data_dir),
        feed_path(data_dir),
        previous_results_path,
        releases_path,
    )
    transaction_columns = (
        "transactionid",
        "outcome",
        "accountid",
        "transactionamount",
        "amount_zscore",
    )
    change_columns = ("old_zscore", "old_risk_level", "risk_change")
    output_columns = (
        *transaction_columns,
        *VELOCITY_COLUMNS,
        "location_freq",
        *PREDICTION_COLUMNS,
        *change_columns,
    )
    return release.compared.select(*output_columns)
