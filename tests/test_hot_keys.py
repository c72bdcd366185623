"""Test that skew handling balances joins, aggregates and running statistics without changing results."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerwatch.functions.moments import baseline_from_moments
from ledgerwatch.operators.features import (
    ledger_features,
    location_shares,
    with_location_shares,
)
from ledgerwatch.operators.grouping import Grouping
from ledgerwatch.operators.outliers import prior_history_zscores
from ledgerwatch.operators.running import (
    with_global_rank,
    with_position,
    with_running_moments,
)
from ledgerwatch.operators.velocity import with_velocity
from ledgerwatch.settings import BROADCAST_BYTES_KEY, GROUP_ROWS_KEY
from ledgerwatch.workspace import LookupTable
from tests.sample_tables import make_transaction
from tests.support import (
    assert_frames_equal,
    to_pandas,
    get_physical_plan,
    create_transactions_df,
)


@pytest.fixture(scope="module")
def table():
    """Return skewed data where half the rows share one key and amounts are large with low variance."""
    rng = np.random.default_rng(0)
    ids = rng.permutation(600)
    keys = np.where(ids % 2, 0, ids % 150)
    return pd.DataFrame(
        {"id": ids, "key": keys, "transactionamount": 1e6 + rng.random(600)}
    )


def create_df_and_grouping(session, pdf):
    df = session.createDataFrame(pdf)
    return df, Grouping(df, ["key"], "id")


def test_only_oversized_group_is_detected_as_hot_key(spark, cramped, table):
    assert list(create_df_and_grouping(cramped, table)[1].hot.values()) == [
        (table.key == 0).sum()
    ]
    assert not create_df_and_grouping(spark, table)[1].hot


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_join_matches_unsalted_join(cramped, table, how):
    df, grouping = create_df_and_grouping(cramped, table)
    lookup = LookupTable.store(
        cramped.range(60).selectExpr("id DIV 2 AS key", "id AS value")
    )
    assert_frames_equal(
        to_pandas(grouping.join(df, lookup, how)),
        to_pandas(df.join(lookup.rows, "key", how)),
    )


def test_lookup_is_broadcast_only_within_size_threshold(spark, cramped, table):
    for session, is_shuffled in ((spark, False), (cramped, True)):
        df, grouping = create_df_and_grouping(session, table)
        lookup = LookupTable.store(session.range(9).toDF("key"))
        assert (
            "SortMergeJoin" in get_physical_plan(grouping.join(df, lookup, "inner"))
        ) == is_shuffled


def test_only_rows_with_rare_locations_are_shuffled(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_KEY, "20000")
    location_sql = "CASE id % 20 WHEN 0 THEN NULL WHEN 1 THEN md5(string(id)) ELSE string(id % 7) END"
    df = session.range(120_000).selectExpr(
        "id AS transactionid", f"{location_sql} AS location"
    )
    shares = LookupTable.store(location_shares(df).drop("n_transactions"))
    joined_df = with_location_shares(df, shares)
    assert (
        not shares.fits_broadcast
        and "Exchange hashpartitioning" not in get_physical_plan(joined_df)
    )
    expected = to_pandas(df)
    expected["location_freq"] = expected.location.map(
        expected.location.value_counts(True)
    )
    assert_frames_equal(to_pandas(joined_df), expected)


def test_aggregates_cover_entire_group(either, table):
    df, grouping = create_df_and_grouping(either, table)
    actual_df = grouping.with_aggregates(df, {"n": "count(*)", "top": "max(id)"})
    ids = table.groupby("key").id
    assert_frames_equal(
        to_pandas(actual_df),
        table.assign(n=ids.transform("size"), top=ids.transform("max")),
    )


def test_row_numbers_are_contiguous_across_slices(either, table):
    actual_df = with_position(
        *create_df_and_grouping(either, table), ["id"], "nth", size="n"
    )
    ids = table.groupby("key").id
    assert_frames_equal(
        to_pandas(actual_df), table.assign(nth=ids.rank(), n=ids.transform("size"))
    )


@pytest.mark.parametrize("include_row", [True, False])
def test_running_moments_are_numerically_stable_across_slices(
    cramped, table, include_row
):
    actual_df = with_running_moments(
        *create_df_and_grouping(cramped, table), ["id"], "so_far", include_row
    )
    actual_df = actual_df.withColumns(
        {"n": F.col("so_far.n"), **baseline_from_moments("so_far")}
    ).drop("so_far")
    histories = [
        table.transactionamount[
            (table.key == row.key) & (table.id < row.id + include_row)
        ]
        for row in table.itertuples()
    ]
    expected = table.assign(
        n=[len(amounts) for amounts in histories],
        acct_mean=[amounts.mean() for amounts in histories],
        acct_std=np.nan_to_num([amounts.std() for amounts in histories]),
    )
    assert_frames_equal(to_pandas(actual_df), expected)


@pytest.fixture(scope="module")
def unmerged(spark):
    """Return a session that never coalesces shuffle partitions, so their sizes can be inspected."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(GROUP_ROWS_KEY, "100")
    session.conf.set(BROADCAST_BYTES_KEY, "0")
    return session


def test_global_rank_is_computed_across_multiple_partitions(unmerged, table):
    ranked_df = with_global_rank(
        unmerged.createDataFrame(table), [F.desc("id")], "rank_no"
    )
    assert len(ranked_df.inputFiles()) > 1
    assert_frames_equal(
        to_pandas(ranked_df), table.assign(rank_no=len(table) - table.id)
    )


@pytest.mark.parametrize(
    "operator",
    [
        ledger_features,
        prior_history_zscores,
        lambda df: with_velocity(df, Grouping.of_accounts(df)),
    ],
    ids=["features", "prior history", "velocity"],
)
def test_rows_with_same_account_location_and_timestamp_are_balanced_across_partitions(
    unmerged, operator
):
    df = create_transactions_df(
        unmerged, [make_transaction(i, amount=float(i % 7)) for i in range(4000)]
    )
    partition_sizes = Counter(
        to_pandas(operator(df).withColumn("task", F.spark_partition_id())).task
    )
    assert partition_sizes.total() == 4000 and max(partition_sizes.values()) < 4000 / 3
