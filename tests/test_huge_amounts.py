"""Test that amounts whose square overflows a double are handled as ordinary outliers."""

import math
from datetime import timedelta

import numpy as np
import pytest

from ledgerwatch.plans import dashboard
from ledgerwatch.queries import detection, features, ledger
from tests.sample_tables import (
    HEADER,
    LEDGER_ARROW_SCHEMA,
    NEW_YEAR,
    csv_text,
    make_transaction,
    write,
)
from tests.support import to_pandas, collect_values

# The z-score of a single outlier among 21 amounts when the other 20 are negligible.
SINGLE_OUTLIER_ZSCORE = 20 / math.sqrt(21)


def make_account_transactions(amount):
    amounts = [*range(10, 30), amount]
    return [
        make_transaction(
            i, amount=float(value), transactiondate=NEW_YEAR + timedelta(days=i)
        )
        for i, value in enumerate(amounts)
    ]


@pytest.fixture
def folder(tmp_path):
    write(
        tmp_path / "posted_transactions.parquet",
        make_account_transactions(1e200),
        LEDGER_ARROW_SCHEMA,
    )
    return tmp_path


@pytest.mark.parametrize(
    "query",
    [
        ledger.zscore_outliers,
        ledger.leave_one_out_outliers,
        ledger.iterative_zscore_clipping,
    ],
)
def test_only_huge_amount_is_flagged_as_outlier(either, folder, query):
    assert collect_values(query(either, folder), "transactionid") == [20]


def test_detection_and_scaling_stay_finite(spark, folder):
    flagged_df = detection.detect_anomalies(spark, folder).where("zscore_flag = 1")
    assert collect_values(flagged_df, "amount_zscore", "risk_level") == [
        (pytest.approx(SINGLE_OUTLIER_ZSCORE), "High")
    ]
    scaled = to_pandas(features.standardise_features(spark, folder))
    assert np.isfinite(scaled).all(axis=None)
    assert scaled.transactionamount.max() == pytest.approx(math.sqrt(20))


def test_huge_amounts_do_not_block_other_uploads_or_flag_normal_rows(spark, tmp_path):
    for name, amount in {"huge": 1e200, "largest": 1.7e308, "plain": 25}.items():
        records = [list(row.values())[:9] for row in make_account_transactions(amount)]
        (tmp_path / f"{name}.csv").write_text(csv_text(records, HEADER[:9]))
    analysis = dashboard.run_on_files(spark, tmp_path, tmp_path / "out")
    assert collect_values(analysis.requests, "n_scored", by="file_name") == [21] * 3
    assert collect_values(
        analysis.results.where("zscore_flag = 1"), "transactionamount"
    ) == [1e200]
