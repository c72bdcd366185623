"""Queries on the 14 model features of ``posted_transactions``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.operators import statistics
from ledgerwatch.operators.scaler import Scaler
from ledgerwatch.plans import features as feature_job
from ledgerwatch.queries import inputs, sql
from ledgerwatch.queries.inputs import features
from ledgerwatch.schema import FEATURES
from ledgerwatch.workspace import scratch_path


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the unscaled feature table, keyed by transaction ID."""
    table_path = scratch_path(spark, "features")
    model_dir = scratch_path(spark, "model")
    return feature_job.run(
        spark, inputs.ledger_path(data_dir), table_path, model_dir
    ).table


FEATURE_TABLE_SQL = f"WITH {sql.FEATURES_CTE} SELECT * FROM features"


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each feature."""
    return statistics.describe(features(spark, data_dir), FEATURES)


FEATURE_STATISTICS_SQL = f"""
WITH {sql.FEATURES_CTE}
SELECT feature AS column_name, {sql.DESCRIBE_SQL}
FROM (SELECT unnest({list(FEATURES)}) AS feature) LEFT JOIN feature_values USING (feature)
GROUP BY feature"""


def scaler_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the scaler, returning each feature's mean and scale."""
    return Scaler.fit(features(spark, data_dir)).save(
        spark, scratch_path(spark, "model")
    )


SCALER_SQL = f"WITH {sql.SCALER_CTE} SELECT * FROM scaler"


def standardise_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each model feature to zero mean and unit standard deviation."""
    features_df = features(spark, data_dir)
    return Scaler.fit(features_df).transform(features_df)


STANDARDISED_FEATURES_SQL = f"""
WITH {sql.SCALER_CTE}
SELECT transactionid, {sql.SCALED_COLUMNS_SQL}
FROM feature_values JOIN scaler USING (feature) GROUP BY transactionid"""


def feature_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's monthly drift relative to the fitted scaler."""
    features_df = features(spark, data_dir, "transactiondate")
    return statistics.compute_monthly_feature_drift(
        features_df, Scaler.fit(features_df)
    )


FEATURE_DRIFT_SQL = f"""
WITH {sql.SCALER_CTE}
SELECT date_trunc('month', transactiondate)::DATE AS month_start, feature, count(*) AS n_rows,
       avg((value - mean_value) / scale_value) AS scaled_mean,
       stddev_pop((value - mean_value) / scale_value) AS scaled_std
FROM feature_values JOIN scaler USING (feature) JOIN posted USING (transactionid)
GROUP BY month_start, feature"""


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations for the nine numeric features in the correlation chart."""
    return statistics.feature_correlation(
        statistics.compute_chart_correlations(features(spark, data_dir))
    )


FEATURE_CORRELATION_SQL = f"WITH {sql.FEATURES_CTE} " + " UNION ALL ".join(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b,
               CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END
                   AS correlation
        FROM features"""
    for i, a in enumerate(statistics.CORRELATED_COLUMNS)
    for b in statistics.CORRELATED_COLUMNS[:i]
)
