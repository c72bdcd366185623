"""Bounded-error approximations that need fewer passes over a very large ``posted_transactions``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.functions.moments import exceeds_threshold
from ledgerwatch.operators import sketches
from ledgerwatch.operators.baselines import with_zscores
from ledgerwatch.operators.density import zscore_density
from ledgerwatch.queries.inputs import load_posted, results
from ledgerwatch.settings import DEFAULTS
from ledgerwatch.workspace import materialize


def _read_with_zscore_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    flag_expr = f"int({exceeds_threshold('amount_zscore', DEFAULTS.zscore_threshold)}) AS zscore_flag"
    return with_zscores(load_posted(spark, data_dir)).selectExpr("*", flag_expr)


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and p99 of the four numeric columns, within 0.1% rank error."""
    return sketches.approx_quantiles(load_posted(spark, data_dir))


def approx_score_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the forest's score cut-off per contamination setting, within 0.1% rank error."""
    return sketches.approx_score_cutoffs(results(spark, data_dir))


def approx_zscore_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a z-score density curve per ``zscore_flag`` value, each within 1% of its peak."""
    zscores_df = materialize(
        _read_with_zscore_flag(spark, data_dir).select("zscore_flag", "amount_zscore")
    )
    return zscore_density(zscores_df, "zscore_flag", approximate=True)


def approx_frequent_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations in at least 0.5% of rows, with count error within 0.1% of the total rows."""
    return sketches.approx_frequent_locations(load_posted(spark, data_dir))


def approx_flagged_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active and flagged account counts per day, per month and overall, within 5%."""
    return sketches.approx_flagged_accounts(_read_with_zscore_flag(spark, data_dir))
