"""Score new transactions with a saved model, without refitting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.operators.deliveries import find_new_transactions
from ledgerwatch.operators.detection import Detector
from ledgerwatch.operators.features import FeatureStatistics
from ledgerwatch.operators.scaler import Scaler
from ledgerwatch.operators.velocity import with_incremental_velocity
from ledgerwatch.plans.models import ModelRegistry
from ledgerwatch.schema import ARRIVAL_ORDER, FEATURES
from ledgerwatch.sources.batch_tables import UpsertTable
from ledgerwatch.sources.tables import read_feed, read_output, read_posted
from ledgerwatch.workspace import run_concurrently, materialize, scratch_scope


def build_feed_features(
    spark: SparkSession, feed_path: str, ledger_path: str, statistics_folder: str
) -> DataFrame:
    """Build features for the feed's new transactions using the saved statistics.

    Only the rolling 7-day metrics depend on other rows; they use the posted rows and all new rows.
    """
    posted_df = read_posted(spark, ledger_path)
    statistics, new_df = run_concurrently(
        spark,
        lambda: FeatureStatistics.load(spark, statistics_folder),
        lambda: materialize(
            find_new_transactions(read_feed(spark, feed_path), posted_df)
        ),
    )
    return statistics.apply(with_incremental_velocity(new_df, posted_df), new_df)


def scale_feed(
    spark: SparkSession, feed_path: str, ledger_path: str, model_folder: str
) -> DataFrame:
    """Return the new transactions' features, standardised with the saved scaler."""
    statistics_folder = ModelRegistry(spark, model_folder).statistics.latest()
    scaler = Scaler.load(spark, statistics_folder)
    features_df = build_feed_features(spark, feed_path, ledger_path, statistics_folder)
    return scaler.transform(features_df.selectExpr("transactionid", *FEATURES))


def score_feed(
    spark: SparkSession,
    feed_path: str,
    ledger_path: str,
    model_folder: str,
    results_path: str,
    initial_results_path: str | None = None,
) -> DataFrame:
    """Assign risk levels to new transactions, upsert them into the results and return them.

    Args:
        initial_results_path: the ledger's saved results, used to initialise the table on first use.
    """
    statistics_folder, detector_folder = ModelRegistry(spark, model_folder).latest()
    detector = Detector.load(spark, detector_folder)
    results_table = UpsertTable(spark, results_path, ["transactionid"])
    if initial_results_path:
        results_table.initialise(read_output(spark, initial_results_path))
    with scratch_scope(spark):
        features_df = build_feed_features(
            spark, feed_path, ledger_path, statistics_folder
        ).drop(*ARRIVAL_ORDER)
        return results_table.write(
            results_table.next_batch_id(), detector.apply(features_df)
        )
