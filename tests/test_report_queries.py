"""Test report and approximate queries against reference results computed with pandas."""

import numpy as np
import pandas as pd
import pytest

from ledgerwatch.operators.statistics import CORRELATED_COLUMNS
from ledgerwatch.queries import detection, estimates, features, reports
from ledgerwatch.queries.catalogue import discover_queries
from tests import brute_force, sample_tables
from tests.support import assert_frames_equal, run_sql

DAYS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]


@pytest.fixture
def results(answers):
    answers.start(discover_queries(reports, estimates))
    scored = answers(detection.detect_anomalies)
    return scored.assign(
        spend_date=scored.transactiondate.dt.date,
        hour_bin=scored.transactiondate.dt.hour // 3 * 3,
        day_of_week=scored.transactiondate.dt.weekday,
    )


def make_histogram_bins(low, high, n_edges):
    edges = np.linspace(low, high, n_edges)
    bins = {
        "bin_no": range(n_edges - 1),
        "lower_edge": edges[:-1],
        "upper_edge": edges[1:],
    }
    return pd.DataFrame(bins), lambda pdf: np.histogram(pdf.transactionamount, edges)[0]


def compute_density_curves(results, flag_column):
    groups = results.groupby(flag_column).amount_zscore
    return pd.concat(
        brute_force.density(z).assign(**{flag_column: value}) for value, z in groups
    )


def test_published_reports_have_expected_row_counts(answers, results):
    published = answers(reports.publish_reports)
    assert set(published.n_transactions) == {len(results)}
    assert published.set_index("report").n_rows.to_dict() == {
        "daily_spend": results.spend_date.nunique(),
        "anomaly_overlay_points": results.combined_flag.sum(),
        "amount_histogram": 49,
        "summary_histogram": 39,
        "risk_by_location": 15,
        "anomaly_heatmap": len(answers(reports.anomaly_heatmap)),
        "zscore_density": 400,
        "feature_correlation": 36,
        "flag_correlation": 9,
        "risk_breakdown": 3,
    }


def test_overlay_points_include_daily_total(answers, results):
    points = answers(reports.anomaly_overlay_points)
    results["day_total"] = results.groupby("spend_date").transactionamount.transform(
        "sum"
    )
    assert_frames_equal(points, results[results.combined_flag == 1][points.columns])


def test_sampling_keeps_all_flagged_points_for_small_input(answers, results):
    points = answers(reports.sample_chart_points)
    assert_frames_equal(
        points, results[results.combined_flag == 1].assign(weight=1.0)[points.columns]
    )


@pytest.mark.parametrize(
    ("query", "n_edges"),
    [(reports.amount_histogram, 50), (reports.summary_histogram, 40)],
)
def test_amount_histograms(answers, results, query, n_edges):
    bins, count_per_bin = make_histogram_bins(
        *results.transactionamount.quantile([0, 0.99]), n_edges
    )
    expected = bins.assign(
        n_total=count_per_bin(results),
        n_zscore_flagged=count_per_bin(results[results.zscore_flag == 1]),
        n_normal=count_per_bin(results[results.combined_flag == 0]),
        n_flagged=count_per_bin(results[results.combined_flag == 1]),
    )
    assert_frames_equal(answers(query), expected)


def test_each_risk_level_has_its_own_bins(answers, results):
    expected = []
    for level, group in results.groupby("risk_level"):
        bins, count_per_bin = make_histogram_bins(
            *group.transactionamount.quantile([0, 1]), n_edges=41
        )
        expected.append(
            bins.assign(risk_level=level, n_transactions=count_per_bin(group))
        )
    assert_frames_equal(answers(reports.amount_histogram_by_risk), pd.concat(expected))


def test_risk_by_location(answers, results):
    counts = pd.crosstab(results.location, "n_" + results.risk_level.str.lower())
    counts["n_total"] = counts.sum(axis=1)
    counts["n_zscore_flagged"] = results.groupby("location").zscore_flag.sum()
    n_flagged = counts.n_high + counts.n_medium
    top_locations = sorted(
        counts.index, key=lambda location: (-n_flagged[location], location)
    )[:15]
    expected = counts.loc[top_locations].assign(rank_no=range(1, 16)).reset_index()
    assert_frames_equal(answers(reports.risk_by_location), expected)


def test_heatmap_fills_missing_cells_with_zeros(answers, results):
    heatmap = answers(reports.anomaly_heatmap)
    flagged = results[results.combined_flag == 1]
    expected = []
    for hour in set(flagged.hour_bin):
        for day in set(flagged.day_of_week):
            cell = results[(results.hour_bin == hour) & (results.day_of_week == day)]
            counts = cell.combined_flag.sum(), cell.zscore_flag.sum(), len(cell)
            expected.append((hour, day, DAYS[day], *counts))
    assert_frames_equal(heatmap, pd.DataFrame(expected, columns=heatmap.columns))
    assert heatmap.n_flagged.min() == 0


def test_heatmap_grid_pivots_by_day_of_week(answers, results):
    flagged = results[results.combined_flag == 1]
    grid = pd.crosstab(flagged.hour_bin, flagged.day_of_week).reindex(columns=range(7))
    expected = (
        grid.fillna(0).set_axis([day.lower() for day in DAYS], axis=1).reset_index()
    )
    assert_frames_equal(answers(reports.anomaly_heatmap_grid), expected)


def test_zscore_density(answers, results):
    assert_frames_equal(
        answers(reports.zscore_density),
        compute_density_curves(results, "combined_flag"),
    )


def test_flag_correlation(answers, results, sample_dir):
    feature_table = run_sql(features.FEATURE_TABLE_SQL, sample_dir).set_index(
        "transactionid"
    )
    values = feature_table[list(CORRELATED_COLUMNS)]
    flags = results.set_index("transactionid")
    expected = {
        "feature": values.columns,
        "with_combined_flag": values.corrwith(flags.combined_flag),
        "with_zscore_flag": values.corrwith(flags.zscore_flag),
    }
    assert_frames_equal(answers(reports.flag_correlation), pd.DataFrame(expected))


def test_risk_breakdown(answers, results):
    counts = results.risk_level.value_counts().reset_index(name="n_transactions")
    shares = 100 * counts.n_transactions / len(results)
    assert_frames_equal(
        answers(reports.risk_breakdown),
        counts.assign(share_pct=shares, rank_no=[1, 2, 3]),
    )


def test_kpi_summary(answers, results):
    counts = results.risk_level.value_counts()
    expected = {
        "n_transactions": len(results),
        **{f"n_{level.lower()}": n for level, n in counts.items()},
        "high_pct": 100 * counts.High / len(results),
        "medium_pct": 100 * counts.Medium / len(results),
        "avg_amount": results.transactionamount.mean(),
    }
    assert_frames_equal(answers(reports.kpi_summary), pd.DataFrame([expected]))


def test_approx_quantiles_ignore_non_finite_values(answers):
    ledger = brute_force.filter_valid_rows(pd.DataFrame(sample_tables.ledger()))
    for row in answers(estimates.approx_quantiles).itertuples():
        values = ledger[row.column_name][np.isfinite(ledger[row.column_name])]
        assert row.n_values == len(values)
        assert (values < row.estimate).sum() <= (row.quantile_pct / 100 + 0.001) * len(
            values
        ) + 1
        assert (values <= row.estimate).sum() >= (row.quantile_pct / 100 - 0.001) * len(
            values
        ) - 1


def test_approx_score_cutoffs_include_exact_counts(answers, results):
    cutoffs = answers(estimates.approx_score_cutoffs)
    assert sorted(cutoffs.contamination_pct) == list(range(1, 21))
    for row in cutoffs.itertuples():
        assert row.n_below == (results.raw_score < row.score_cutoff).sum()
        assert row.n_at_or_below == (results.raw_score <= row.score_cutoff).sum()
        assert row.n_below == pytest.approx(
            row.contamination_pct / 100 * len(results), abs=1.6
        )


def test_approx_density_error_is_within_one_percent_of_peak(answers, results):
    sort_keys = ["zscore_flag", "point_no"]
    estimated = answers(estimates.approx_zscore_density).sort_values(
        sort_keys, ignore_index=True
    )
    exact = compute_density_curves(results, "zscore_flag").reset_index(drop=True)
    assert_frames_equal(
        estimated.drop(columns="density"), exact.drop(columns="density")
    )
    peak = exact.groupby("zscore_flag").density.transform("max")
    assert ((estimated.density - exact.density).abs() <= 0.01 * peak).all()


def test_approx_frequent_locations_are_exact_for_small_ledger(answers, results):
    actual = answers(estimates.approx_frequent_locations).set_index("location")
    assert actual.estimated_count.to_dict() == results.location.value_counts().to_dict()


def test_counts_distinct_accounts_per_period(answers, results):
    estimated = answers(estimates.approx_flagged_accounts)
    formats = ("%Y-%m-%d", "%Y-%m", "all")
    pdf = pd.concat(
        results.assign(period=results.transactiondate.dt.strftime(f)) for f in formats
    )
    pdf["flagged_account"] = pdf.accountid.where(pdf.zscore_flag == 1)
    expected = pdf.groupby("period", as_index=False).agg(
        n_transactions=("accountid", "size"),
        n_flagged=("zscore_flag", "sum"),
        active_accounts=("accountid", "nunique"),
        flagged_accounts=("flagged_account", "nunique"),
    )
    assert_frames_equal(estimated, expected)
