"""Edge case tests for the chart tables."""

import numpy as np
import pandas as pd
import pytest

from ledgerwatch.operators import charts, histograms
from ledgerwatch.operators.density import zscore_density
from ledgerwatch.operators.statistics import compute_correlations
from tests.support import assert_frames_equal, to_pandas, collect_values


def create_results_df(spark, amounts, risk_level_sql="'Normal'"):
    pdf = pd.DataFrame(
        {"transactionid": range(len(amounts)), "transactionamount": amounts}
    )
    return spark.createDataFrame(pdf).selectExpr(
        "*",
        "timestamp_ntz'2024-01-01' AS transactiondate",
        f"{risk_level_sql} AS risk_level",
        f"int({risk_level_sql} != 'Normal') AS combined_flag",
        "0 AS zscore_flag",
        "0D AS amount_zscore",
    )


def test_amounts_above_last_bin_edge_are_logged(spark, caplog):
    results_df = create_results_df(spark, [0.0, 1.0, 2.0, 3.0, 100.0])
    with caplog.at_level("INFO", "ledgerwatch"):
        bins_df = histograms.amount_histogram(results_df, n_edges=5)
    assert collect_values(bins_df, "n_total", by="bin_no") == [4, 0, 0, 0]
    assert collect_values(bins_df, "upper_edge", by="bin_no") == pytest.approx(
        [24.03, 48.06, 72.09, 96.12]
    )
    assert "1 amounts lie above the last edge" in caplog.text


def test_lower_bin_edge_is_inclusive(spark):
    bins_df = histograms.amount_histogram_by_risk(
        create_results_df(spark, np.arange(3, 44) / 10)
    )
    assert collect_values(bins_df, "n_transactions", by="bin_no") == [1] * 39 + [2]


def test_identical_amounts_fall_into_last_bin(spark):
    bins_df = histograms.amount_histogram_by_risk(create_results_df(spark, [2.5] * 3))
    assert collect_values(bins_df, "n_transactions", by="bin_no") == [0] * 39 + [3]


def test_charts_are_empty_without_data_to_plot(spark):
    results_df = create_results_df(spark, [1.0, 2.0])
    assert charts.anomaly_heatmap(results_df).isEmpty()
    assert charts.anomaly_overlay_points(results_df).isEmpty()
    assert zscore_density(results_df, "combined_flag").isEmpty()


def test_correlation_is_null_for_constant_column_and_shift_invariant(spark):
    df = spark.range(3).selectExpr("id AS a", "0.1D AS b", "1e12 - id AS c")
    correlations_df = compute_correlations(df, [("a", "b"), ("a", "c")])
    assert collect_values(correlations_df, "correlation", by="column_b") == [
        None,
        pytest.approx(-1),
    ]


def test_chart_point_sampling_is_unbiased_and_deterministic(spark):
    results_df = create_results_df(
        spark, np.arange(6000.0), "if(transactionid < 500, 'High', 'Medium')"
    )
    points = to_pandas(charts.sample_chart_points(results_df))
    assert points.groupby("risk_level").size().to_dict() == {
        "High": 500,
        "Medium": 1000,
    }
    assert points.groupby("risk_level").weight.sum().to_dict() == {
        "High": 500,
        "Medium": 5500,
    }
    sampled_amounts = np.sort(points.transactionamount[points.risk_level == "Medium"])
    assert np.abs((sampled_amounts - 500) / 5500 - np.arange(1000) / 1000).max() < 0.06
    assert_frames_equal(
        to_pandas(charts.sample_chart_points(results_df.repartition(5))), points
    )
