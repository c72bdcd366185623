"""Retrain the full model from scratch after applying the feed's corrections to the ledger."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.functions.risk import RISK_LEVELS
from ledgerwatch.operators.deliveries import upsert_ledger
from ledgerwatch.operators.detection import Detector
from ledgerwatch.plans import detect, reports
from ledgerwatch.schema import require_columns
from ledgerwatch.settings import DEFAULTS, DEFAULT_TOP_N_LIMITS, TopNLimits, Settings
from ledgerwatch.sources.tables import read_feed, read_output, read_posted, write_table
from ledgerwatch.sources.versions import VersionStore
from ledgerwatch.workspace import run_concurrently, scratch_scope

COMPARED_COLUMNS = ("transactionid", "amount_zscore", "risk_level")


@dataclass(frozen=True)
class Release:
    """A published release folder and its results joined to the previous predictions."""

    folder: str
    compared: DataFrame


def run(
    spark: SparkSession,
    ledger_path: str,
    feed_path: str,
    previous_results_path: str,
    output: str,
    settings: Settings = DEFAULTS,
    lengths: TopNLimits = DEFAULT_TOP_N_LIMITS,
) -> Release:
    """Refit the model, rescore all transactions and publish a new release folder under ``output``.

    The folder contains ``ledger``, ``features``, ``model``, ``results``, ``reports`` and
    ``risk_changes``, which lists the transactions whose risk level is new, raised or lowered.
    """
    previous_df = require_columns(
        read_output(spark, previous_results_path), COMPARED_COLUMNS
    )
    posted_df = read_posted(spark, ledger_path)
    feed_df = read_feed(spark, feed_path)
    with get_releases(spark, output).draft() as folder, scratch_scope(spark):
        write_table(upsert_ledger(posted_df, feed_df), f"{folder}/ledger")
        detection = detect.run(spark, f"{folder}/ledger", folder, settings, lengths)
        changed_df = with_risk_change(detection.results, previous_df).filter(
            "risk_change != 'same'"
        )
        risk_changes_df = changed_df.select(
            "transactionid",
            "accountid",
            "outcome",
            "old_risk_level",
            "risk_level",
            "risk_change",
        )
        run_concurrently(
            spark,
            lambda: reports.run(
                spark, f"{folder}/results", f"{folder}/reports", lengths
            ),
            lambda: reports.summarise(
                spark, f"{folder}/results", f"{folder}/reports", lengths
            ),
            lambda: write_table(risk_changes_df, f"{folder}/risk_changes"),
        )
    return Release(
        folder, with_risk_change(detection.results, previous_df, detection.detector)
    )


def get_releases(spark: SparkSession, output: str) -> VersionStore:
    """Return the version store of the releases that :func:`run` published to an output folder."""
    return VersionStore(spark, output, "release")


def with_risk_change(
    results_df: DataFrame, previous_df: DataFrame, detector: Detector | None = None
) -> DataFrame:
    """Add ``old_zscore``, ``old_risk_level`` and ``risk_change`` (new, raised, lowered or same).

    Args:
        detector: the detector that produced the results. If given, predictions are recomputed
            from the scores after the join to avoid shuffling them.
    """
    old_risk_df = previous_df.select(*COMPARED_COLUMNS).toDF(
        "transactionid", "old_zscore", "old_risk_level"
    )
    risk_change_expr = f"""
        CASE WHEN old_risk_level IS NULL THEN 'new'
             WHEN risk_level = old_risk_level THEN 'same'
             WHEN array_position(array{RISK_LEVELS}, risk_level)
                < array_position(array{RISK_LEVELS}, old_risk_level) THEN 'raised'
             ELSE 'lowered'
        END"""
    joined_df = results_df.join(old_risk_df, "transactionid", "left")
    predictions_df = detector.judge(joined_df) if detector else joined_df
    return predictions_df.selectExpr("*", f"{risk_change_expr} AS risk_change")
