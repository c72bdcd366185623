"""Phase two, step two: score the feature table and write results with risk levels."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.functions.risk import FLAGGED_LEVELS
from ledgerwatch.operators.detection import Detection, fit_detector
from ledgerwatch.operators.rankings import review_list, top_anomalies
from ledgerwatch.operators.scaler import Scaler
from ledgerwatch.operators.summaries import compute_detector_agreement
from ledgerwatch.plans import features
from ledgerwatch.plans.models import ModelRegistry
from ledgerwatch.schema import REVIEW_COLUMNS
from ledgerwatch.settings import DEFAULTS, DEFAULT_TOP_N_LIMITS, TopNLimits, Settings
from ledgerwatch.sources.csv_files import write_csv
from ledgerwatch.sources.tables import read_output, write_table
from ledgerwatch.workspace import run_concurrently, scratch_path, scratch_scope

log = logging.getLogger(__name__)


def run(
    spark: SparkSession,
    table_path: str,
    output: str,
    settings: Settings = DEFAULTS,
    lengths: TopNLimits = DEFAULT_TOP_N_LIMITS,
) -> Detection:
    """Run all of phase two, writing ``features``, ``model`` and ``results`` under ``output``."""
    features_path = f"{output}/features"
    model_folder = f"{output}/model"
    features.run(
        spark, table_path, features_path, model_folder, settings, all_columns=True
    )
    return score(
        spark, features_path, f"{output}/results", model_folder, settings, lengths
    )


def score(
    spark: SparkSession,
    features_path: str,
    results_path: str,
    model_folder: str,
    settings: Settings = DEFAULTS,
    lengths: TopNLimits = DEFAULT_TOP_N_LIMITS,
) -> Detection:
    """Fit and apply both detectors to a saved feature table, replacing the results and model.

    Only the scores are materialized to compute the cutoff; rows are rescored when the results are
    written. This takes about as long as materializing all columns and needs no extra storage.
    """
    features_df = read_output(spark, features_path)
    registry = ModelRegistry(spark, model_folder)
    statistics_path = registry.statistics_of(features_path)
    with scratch_scope(spark):
        detector, scaler = run_concurrently(
            spark,
            lambda: fit_detector(features_df, settings),
            lambda: Scaler.load(spark, statistics_path),
        )
    results = write_table(detector.apply(features_df), results_path)
    agreement, top_rows, _ = run_concurrently(
        spark,
        compute_detector_agreement(results).first,
        top_anomalies(results, lengths.anomalies).collect,
        lambda: registry.publish(detector, statistics_path, scaler),
    )
    log.info(
        "the forest flags %d rows, the rule %d",
        agreement.n_if_flagged,
        agreement.n_zscore_flagged,
    )
    n_medium = agreement.n_either - agreement.n_both
    n_normal = agreement.n_transactions - agreement.n_either
    log.info(
        "risk levels: %d High, %d Medium, %d Normal",
        agreement.n_both,
        n_medium,
        n_normal,
    )
    for row in top_rows:
        log.info("most anomalous: %s", row.asDict())
    return Detection(detector, results)


def train(
    spark: SparkSession,
    table_path: str,
    model_folder: str,
    settings: Settings = DEFAULTS,
) -> None:
    """Train and publish a model without writing results.

    The model includes the statistics, scaler, tree nodes, settings and cutoff.
    """
    with scratch_scope(spark):
        features_path = scratch_path(spark, "features")
        feature_table = features.run(
            spark, table_path, features_path, model_folder, settings
        )
        detector = fit_detector(feature_table.table, settings)
    ModelRegistry(spark, model_folder).publish(
        detector, feature_table.statistics, feature_table.scaler
    )


def export_review_list(
    results: DataFrame, csv_path: str, levels: Sequence[str] = FLAGGED_LEVELS
) -> DataFrame:
    """Export rows with the given risk levels to CSV, sorted by rank across files in name order."""
    ranked = review_list(results, levels)
    export_columns = [name for name in REVIEW_COLUMNS if name in ranked.columns]
    write_csv(ranked.orderBy("rank_no").selectExpr(*export_columns), csv_path)
    return ranked
