"""Queries that evaluate the detectors against the fraud labels in ``case_reviews``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.operators import reviews
from ledgerwatch.operators.baselines import with_zscores
from ledgerwatch.queries import inputs, sql
from ledgerwatch.sources.tables import read_input


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.get_latest_labels(
        read_input(spark, inputs.table_path(data_dir, "case_reviews"))
    )


def zscore_rule_vs_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, precision and recall at each z-score threshold."""
    scored_df = with_zscores(inputs.load_posted(spark, data_dir))
    return reviews.evaluate_zscore_thresholds(scored_df, _read_labels(spark, data_dir))


RULE_AGAINST_VERDICTS_SQL = f"""
WITH {sql.SCORED_CTE}, {sql.THRESHOLDS_CTE},
labels AS (
    SELECT * FROM case_reviews WHERE is_fraud IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY transactionid ORDER BY reviewed_at DESC, review_id DESC)),
cases AS (SELECT is_fraud, abs(amount_zscore) AS z FROM scored JOIN labels USING (transactionid))
SELECT zscore_threshold,
       count(*) FILTER (z > zscore_threshold + 1e-9 AND is_fraud) AS true_positives,
       count(*) FILTER (z > zscore_threshold + 1e-9 AND NOT is_fraud) AS false_positives,
       count(*) FILTER (is_fraud) - true_positives AS false_negatives,
       count(*) FILTER (NOT is_fraud) - false_positives AS true_negatives,
       true_positives / nullif(true_positives + false_positives, 0) AS precision_rate,
       true_positives / nullif(true_positives + false_negatives, 0) AS recall_rate
FROM thresholds LEFT JOIN cases ON true GROUP BY zscore_threshold"""


def tune_settings_on_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the F1 score on reviewed cases for each pair of settings and mark the best pair."""
    scored_df = inputs.results(spark, data_dir, "transactionid")
    return reviews.tune_settings(scored_df, _read_labels(spark, data_dir))


def learn_review_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on reviewed cases and predict each transaction's fraud probability."""
    features_df = inputs.features(spark, data_dir, "transactiondate")
    return reviews.train_fraud_classifier(
        features_df, _read_labels(spark, data_dir)
    ).probabilities
