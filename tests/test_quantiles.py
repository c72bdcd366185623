"""Tests for exact quantiles and sketch-based quantile, frequency and distinct count estimates."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from ledgerwatch.operators import sketches
from ledgerwatch.operators.grouping import Grouping
from ledgerwatch.operators.quantiles import (
    exact_quantile,
    exact_quantiles,
    grouped_quantile,
)
from tests.support import assert_frames_equal, to_pandas

PROBABILITIES = [0, 0.01, 0.25, 0.5, 0.99, 1]


def test_exact_quantiles_match_numpy_on_edge_case_distributions(spark):
    rng, n = np.random.default_rng(0), 60_000
    columns = {
        "long_tail": rng.lognormal(3, 4, n) * rng.choice([-1, 1], n),
        "few_values": rng.choice([-0.0, 0.0, 1.0, 5.0], n),
        "narrow": 1e9 + rng.random(n) * 1e-3,
        "nested": 1 + 1e-3 * rng.random(n) ** 40,
        "extreme": rng.choice([5e-324, -1e-300, 1e300, np.nan, np.inf, -np.inf], n),
    }
    actual = exact_quantiles(
        spark.createDataFrame(pa.table(columns)), list(columns), PROBABILITIES
    )
    for name, values in columns.items():
        expected = np.quantile(values[np.isfinite(values)], PROBABILITIES)
        np.testing.assert_allclose(actual[name], expected, rtol=1e-13)


def test_quantile_of_all_null_column_is_none(spark):
    df = spark.range(3).selectExpr("double(NULL) AS absent", "id")
    assert exact_quantiles(df, ["absent", "id"], [0.25]) == {
        "absent": [None],
        "id": [0.5],
    }


def test_quantile_at_integer_rank_is_not_interpolated(either):
    df = either.range(101).selectExpr(
        "1 AS key", "id", "if(id <= 7, id / 10, 1e9) AS x"
    )
    grouped_df = grouped_quantile(
        df, Grouping(df, ["key"], "id"), "x", 0.07, "quantile"
    )
    assert grouped_df.first().quantile == exact_quantile(df, "x", 0.07) == 0.7


def test_grouped_quantile_matches_pandas(either):
    pdf = pd.DataFrame(
        {"id": range(500), "x": np.random.default_rng(0).integers(0, 50, 500) / 4}
    )
    pdf["key"] = np.log2(pdf.id + 1).astype(int)
    df = either.createDataFrame(pdf)
    actual_df = grouped_quantile(df, Grouping(df, ["key"], "id"), "x", 0.05, "x")
    assert_frames_equal(
        to_pandas(actual_df), pdf.groupby("key").x.quantile(0.05).reset_index()
    )


@pytest.fixture(scope="module")
def many_rows(spark):
    """Return Spark and pandas copies of a dataset whose cardinality exceeds every sketch's capacity."""
    df = spark.range(200_000, numPartitions=5).selectExpr(
        "pmod(xxhash64(id), 90000) AS accountid",
        "exp(pmod(xxhash64(id, 1), 1000000) / 1e5) AS transactionamount",
        "timestamp_ntz'2024-01-30' + make_dt_interval(int(id % 4)) AS transactiondate",
        "string(floor(exp(pmod(xxhash64(id, 2), 1300000) / 1e5))) AS location",
        "int(id % 8 = 0) AS zscore_flag",
    )
    return df, to_pandas(df)


def test_approx_quantiles_rank_error_is_within_tolerance(many_rows):
    df, pdf = many_rows
    for row in sketches.approx_quantiles(df, ["transactionamount"]).collect():
        fraction_below = (pdf.transactionamount < row.estimate).mean()
        assert fraction_below == pytest.approx(row.quantile_pct / 100, abs=0.001)


def test_approx_frequent_locations_finds_heavy_hitters(many_rows):
    df, pdf = many_rows
    actual = (
        to_pandas(sketches.approx_frequent_locations(df))
        .set_index("location")
        .estimated_freq
    )
    freqs = pdf.location.value_counts(normalize=True)
    assert (
        {*freqs.index[freqs >= 0.005]}
        <= {*actual.index}
        <= {*freqs.index[freqs >= 0.004]}
    )
    np.testing.assert_allclose(actual, freqs[actual.index], atol=0.001)


def test_approx_account_counts_are_within_five_percent(many_rows):
    df, pdf = many_rows
    days = pdf.transactiondate.dt.strftime("%Y-%m-%d")
    for row in sketches.approx_flagged_accounts(df).collect():
        period_rows = pdf[days.str.startswith(row.period.replace("all", ""))]
        flagged = period_rows[period_rows.zscore_flag == 1]
        assert row.active_accounts == pytest.approx(
            period_rows.accountid.nunique(), rel=0.05
        )
        assert row.flagged_accounts == pytest.approx(
            flagged.accountid.nunique(), rel=0.05
        )
