"""Queries that build chart data from the detection results for ``posted_transactions``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.operators import charts, density, histograms, statistics, summaries
from ledgerwatch.plans import reports
from ledgerwatch.queries.inputs import results
from ledgerwatch.sources.tables import write_table
from ledgerwatch.workspace import scratch_path

_POINT_COLUMNS = ("transactionid", "transactiondate", "transactionamount")


def publish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the results once, write the ten chart tables and return their names and sizes."""
    output_dir = scratch_path(spark, "reports")
    results_df = results(
        spark, data_dir, *_POINT_COLUMNS, "location", *statistics.CORRELATED_COLUMNS
    )
    write_table(results_df, f"{output_dir}/results")
    return reports.run(spark, f"{output_dir}/results", f"{output_dir}/reports")


def anomaly_overlay_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flagged transactions with their daily totals for the spending chart overlay."""
    return charts.anomaly_overlay_points(results(spark, data_dir, *_POINT_COLUMNS))


def sample_chart_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample to at most 1,000 weighted points per flagged risk level for plotting."""
    return charts.sample_chart_points(results(spark, data_dir, *_POINT_COLUMNS))


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 49-bin histogram of normal and flagged amounts up to the 99th percentile."""
    return histograms.amount_histogram(results(spark, data_dir, "transactionamount"))


def summary_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the coarser, 39-bin amount histogram for the summary page."""
    return histograms.amount_histogram(
        results(spark, data_dir, "transactionamount"), n_edges=40
    )


def amount_histogram_by_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 40-bin amount histogram for each risk level over that level's own range."""
    results_df = results(spark, data_dir, "transactionid", "transactionamount")
    return histograms.amount_histogram_by_risk(results_df)


def risk_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 locations with the most flagged transactions, split by risk level."""
    return charts.risk_by_location(results(spark, data_dir, "location"))


def anomaly_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flagged transactions by three-hour bin and day of week."""
    return charts.anomaly_heatmap(results(spark, data_dir, "transactiondate"))


def anomaly_heatmap_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the heatmap's flag counts to one column per day of week."""
    return charts.anomaly_heatmap_grid(results(spark, data_dir, "transactiondate"))


def zscore_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density of the amount z-score for normal and flagged transactions."""
    return density.zscore_density(results(spark, data_dir), "combined_flag")


def flag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between each numeric feature and the anomaly flag."""
    results_df = results(spark, data_dir, *statistics.CORRELATED_COLUMNS)
    return statistics.flag_correlation(
        statistics.compute_chart_correlations(results_df)
    )


def risk_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of transactions at each risk level."""
    return summaries.risk_breakdown(results(spark, data_dir))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard KPIs for the full ledger."""
    results_df = results(spark, data_dir, "transactionamount")
    return summaries.compute_kpi_summary(results_df).drop("n_zscore_flagged")
