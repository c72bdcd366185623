"""Phase two, step one: build the feature table from a stored table of transactions."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.operators.features import ledger_features
from ledgerwatch.operators.scaler import Scaler
from ledgerwatch.plans.models import ModelRegistry
from ledgerwatch.schema import FEATURES, get_row_id_column
from ledgerwatch.settings import DEFAULTS, Settings
from ledgerwatch.sources.tables import read_posted, write_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FeatureTable:
    """The saved table of unscaled features, its fitted scaler and the path to its statistics."""

    table: DataFrame
    scaler: Scaler
    statistics: str
    dropped_for_null_features: int


def run(
    spark: SparkSession,
    table_path: str,
    features_path: str,
    model_folder: str,
    settings: Settings = DEFAULTS,
    all_columns: bool = False,
) -> FeatureTable:
    """Overwrite the feature table and publish its statistics and scaler.

    Args:
        table_path: path to the typed ledger or the output of the prepare phase.
        all_columns: keep the cleaned and extra columns in addition to the key and features.
    """
    transactions = read_posted(spark, table_path)
    registry = ModelRegistry(spark, model_folder)
    with registry.statistics.draft() as statistics_path:
        features = ledger_features(transactions, statistics_path, settings.night_hours)
        if not all_columns:
            features = features.selectExpr(get_row_id_column(features), *FEATURES)
        table = write_table(features, features_path)
        scaler = Scaler.fit(table)
        scaler.save(spark, statistics_path)
        registry.link(features_path, statistics_path)
    # A feature is null only when there is no median to impute, and then it is null in every row.
    n_dropped = 0 if scaler.n_rows else transactions.count()
    log.info(
        "%d rows of features; %d rows dropped for a null feature",
        scaler.n_rows,
        n_dropped,
    )
    return FeatureTable(table, scaler, statistics_path, n_dropped)
