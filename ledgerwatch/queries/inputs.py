"""Shared query inputs: source tables, features and detection results for a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.functions.moments import ratio_to_mean, zscore
from ledgerwatch.operators.detection import Detection, detect
from ledgerwatch.operators.features import ledger_features
from ledgerwatch.plans.detect import train
from ledgerwatch.schema import FEATURES
from ledgerwatch.sources.tables import read_posted
from ledgerwatch.workspace import materialize_compressed, scratch_path, scratch_scope


def table_path(data_dir: str, table_name: str) -> str:
    """Return the Parquet path of a table in ``data_dir``."""
    return f"{data_dir}/{table_name}.parquet"


def ledger_path(data_dir: str) -> str:
    """Return the path of the typed ledger table."""
    return table_path(data_dir, "posted_transactions")


def feed_path(data_dir: str) -> str:
    """Return the path of the live transaction feed table."""
    return table_path(data_dir, "transaction_feed")


def load_posted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ledger's valid transactions."""
    return read_posted(spark, ledger_path(data_dir))


def features(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Return ledger features with the transaction ID and ``columns``, materialized for reuse."""
    output_columns = dict.fromkeys(["transactionid", *FEATURES, *columns])
    # Recompute these two after materializing: they compress poorly, whereas the baseline
    # columns they derive from are constant within an account.
    derived_columns = {
        "amount_zscore": zscore(),
        "amount_to_mean_ratio": ratio_to_mean(),
    }
    required_columns = dict.fromkeys([*output_columns, "acct_mean", "acct_std"])
    base_df = (
        ledger_features(load_posted(spark, data_dir))
        .selectExpr(*required_columns)
        .drop(*derived_columns)
    )
    return (
        materialize_compressed(base_df)
        .withColumns(derived_columns)
        .selectExpr(*output_columns)
    )


def run_detection(spark: SparkSession, data_dir: str, *columns: str) -> Detection:
    """Run both detectors on the ledger with default settings, keeping the given input columns."""
    scores_path = scratch_path(spark, "scores")
    with scratch_scope(spark):
        return detect(
            features(spark, data_dir, *columns), keep=columns, scores_path=scores_path
        )


def results(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Return the results DataFrame from :func:`run_detection`."""
    return run_detection(spark, data_dir, *columns).results


def get_saved_model_path(spark: SparkSession, data_dir: str) -> str:
    """Train a model on the ledger and return the directory it is saved in."""
    model_dir = scratch_path(spark, "model")
    train(spark, ledger_path(data_dir), model_dir)
    return model_dir
