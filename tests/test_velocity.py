"""Test rolling seven-day transaction counts and sums."""

from datetime import datetime, timedelta
from random import Random

import pandas as pd

from ledgerwatch.operators.grouping import Grouping
from ledgerwatch.operators.velocity import with_arrival_velocity, with_velocity
from ledgerwatch.schema import VELOCITY_COLUMNS
from tests import brute_force
from tests.sample_tables import NEW_YEAR, TICK, WEEK, make_delivery, make_transaction
from tests.support import (
    assert_frames_equal,
    to_pandas,
    get_physical_plan,
    create_transactions_df,
    collect_values,
)

COMPARED_COLUMNS = ["transactionid", *VELOCITY_COLUMNS]


def compute_velocity_metrics(session, payments):
    transactions = [
        make_transaction(i, amount=amount, transactiondate=NEW_YEAR + offset)
        for i, (offset, amount) in enumerate(payments)
    ]
    df = create_transactions_df(session, transactions)
    return collect_values(
        with_velocity(df, Grouping.of_accounts(df)), *VELOCITY_COLUMNS
    )


def generate_window_boundary_rows(num_rows):
    """Generate rows skewed to a few accounts, with timestamps at or near seven-day window boundaries around the epoch."""
    rng = Random(0)
    return [
        make_transaction(
            i,
            account=rng.choice([1, 1, 1, 2, i + 3]),
            amount=rng.randrange(-500, 5000) / 100,
            transactiondate=datetime(1969, 12, 18)
            + timedelta(days=rng.randrange(10) * 3.5)
            + rng.choice([0, 0, -1, 1]) * TICK,
        )
        for i in range(num_rows)
    ]


def test_window_includes_ties_up_to_current_row_and_excludes_lower_bound(spark):
    payments = [
        (0 * WEEK, 1.0),
        (WEEK, 2.0),
        (WEEK, 4.0),
        (WEEK, 8.0),
        (2 * WEEK, 16.0),
    ]
    assert compute_velocity_metrics(spark, payments) == [
        (1, 1),
        (1, 2),
        (2, 6),
        (3, 14),
        (1, 16),
    ]


def test_window_boundary_has_microsecond_precision(spark):
    assert compute_velocity_metrics(spark, [(TICK, 1.0), (WEEK, 2.0)]) == [
        (1, 1),
        (2, 3),
    ]


def test_amounts_outside_window_cause_no_rounding_error(spark):
    amounts = [1e18, 0.01, 123456789.12, 9.99, -1e15, 9.99]
    payments = [(i * WEEK, amount) for i, amount in enumerate(amounts)]
    assert compute_velocity_metrics(spark, payments) == [
        (1, amount) for amount in amounts
    ]


def test_velocity_matches_reference_for_dense_windows(either):
    transactions = generate_window_boundary_rows(400)
    df = create_transactions_df(either, transactions)
    actual = to_pandas(with_velocity(df, Grouping.of_accounts(df)))
    expected = brute_force.velocity(
        pd.DataFrame(transactions), ["transactiondate", "transactionid"]
    )
    assert_frames_equal(actual, expected)


def test_arrival_velocity_excludes_later_arrivals(either):
    rows = generate_window_boundary_rows(300)
    history = rows[:100]
    deliveries = [make_delivery(300 - i, row) for i, row in enumerate(rows[100:])]
    actual = with_arrival_velocity(
        create_transactions_df(either, deliveries),
        create_transactions_df(either, history),
    )
    expected = brute_force.velocity(pd.DataFrame(history + deliveries), ["delivery_no"])
    assert_frames_equal(
        to_pandas(actual)[COMPARED_COLUMNS],
        expected.dropna(subset="delivery_no")[COMPARED_COLUMNS],
    )


def test_multilevel_shuffle_is_used_only_for_weeks_exceeding_task_limit(cramped):
    rows = generate_window_boundary_rows(150)
    hot_key_rows = [
        make_transaction(1000 + i, account=-1, amount=i / 4) for i in range(300)
    ]
    for history, new_rows, expect_multilevel in (
        (rows[:50], rows[50:], False),
        (rows[:50] + hot_key_rows[:20], rows[50:] + hot_key_rows[20:], True),
    ):
        deliveries = [make_delivery(999 - i, row) for i, row in enumerate(new_rows)]
        actual = with_arrival_velocity(
            create_transactions_df(cramped, deliveries),
            create_transactions_df(cramped, history),
        )
        assert ("_level" in get_physical_plan(actual)) == expect_multilevel
        expected = brute_force.velocity(
            pd.DataFrame(history + deliveries), ["delivery_no"]
        )
        assert_frames_equal(
            to_pandas(actual)[COMPARED_COLUMNS],
            expected.dropna(subset="delivery_no")[COMPARED_COLUMNS],
        )
