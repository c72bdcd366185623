"""Seven-day velocity: each account's transaction count and total spend over (t - 7 days, t].

A sliding window frame is re-aggregated for every row, which is quadratic for a busy account. This
module instead subtracts two running totals that share one sort: the total up to the current row,
minus the total of rows at least seven days old.

A non-skewed account is a single window partition. A skewed account is split into fixed weekly
buckets, each with a copy of the previous week. Buckets still too large for one task are sliced
further.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.dates import week_no
from ledgerwatch.functions.numbers import split_for_exact_sum
from ledgerwatch.operators.arrivals import rolling_sums_as_of_arrival
from ledgerwatch.operators.grouping import Grouping
from ledgerwatch.operators.running import Slices, so_far, with_position
from ledgerwatch.schema import ARRIVAL_ORDER, CORE_COLUMNS, VELOCITY_COLUMNS, quoted
from ledgerwatch.settings import get_skew_threshold
from ledgerwatch.workspace import LookupTable, materialize

# Offsets from a row's week bucket that its trailing seven-day window can overlap.
TRAILING_WEEK_OFFSETS = (-1, 0)


def with_velocity(
    df: DataFrame, by_account: Grouping, aggregates: Mapping[str, str] | None = None
) -> DataFrame:
    """Add ``rolling_tx_count_7d`` and ``rolling_spend_7d``.

    Timestamp ties are broken by row id: each row counts the tied rows up to and including itself.

    Args:
        aggregates: account-level SQL aggregates to add in the same shuffle, keyed by column name.
    """
    velocity_df, partition_columns = _with_trailing_week(
        df, by_account, "transactionamount", [by_account.row_id]
    )
    if aggregates:
        velocity_df = by_account.with_aggregates(
            velocity_df, aggregates, partition_columns
        )
    return velocity_df.selectExpr(
        *map(quoted, df.columns), *VELOCITY_COLUMNS, *(aggregates or ())
    )


def with_incremental_velocity(df: DataFrame, history: DataFrame) -> DataFrame:
    """Add velocity to new transactions, counting both the new rows and those in ``history``."""
    relevant_history = filter_history_by_week_offsets(
        history.selectExpr(*CORE_COLUMNS), df, TRAILING_WEEK_OFFSETS
    )
    combined = df.selectExpr("*", "true AS _new").unionByName(
        relevant_history, allowMissingColumns=True
    )
    return (
        with_velocity(combined, Grouping.of_accounts(combined))
        .filter("_new")
        .drop("_new")
    )


def with_arrival_velocity(
    deliveries: DataFrame, history: DataFrame | None
) -> DataFrame:
    """Add velocity as of each delivery's arrival, ignoring later arrivals regardless of event time.

    No window frame can cover both arrival order and event time, so this uses divide and conquer.
    Each account's deliveries are recursively halved by arrival order. At each level, rows in the
    later half query the matching earlier half for their trailing seven days. Every earlier arrival
    is visited at exactly one level, giving O(n log n) cost instead of O(n^2). History rows are
    treated as arriving before every delivery.

    The levels are processed within tasks to avoid shuffling each row once per level. They are
    distributed across tasks only for accounts with a week too large for a single task.
    """
    df = deliveries.selectExpr(*CORE_COLUMNS, *ARRIVAL_ORDER, "true AS _delivered")
    if history is not None:
        history = materialize(
            filter_history_by_week_offsets(
                history.selectExpr(*CORE_COLUMNS), df, TRAILING_WEEK_OFFSETS
            )
        )
        tagged_history = history.selectExpr("*", "false AS _delivered")
        df = df.unionByName(tagged_history, allowMissingColumns=True)

    bucketed = _replicate_to_week_buckets(df)
    by_account_week = Grouping(
        bucketed, ["accountid", "_week"], "transactionid"
    ).oversized()
    if not by_account_week.hot:
        return deliveries.join(
            _compute_arrival_velocity_within_tasks(df), "transactionid"
        )
    skewed_accounts = LookupTable.store(
        by_account_week.split(bucketed)[1].select("accountid").distinct()
    )
    by_account = Grouping.of_accounts(df)
    non_skewed_velocity = _compute_arrival_velocity_within_tasks(
        by_account.join(df, skewed_accounts, "anti")
    )
    skewed_velocity = _compute_arrival_velocity_across_tasks(
        materialize(by_account.join(df, skewed_accounts, "semi"))
    )
    return deliveries.join(
        non_skewed_velocity.unionByName(skewed_velocity), "transactionid"
    )


def filter_history_by_week_offsets(
    history: DataFrame, df: DataFrame, week_offsets: Sequence[int]
) -> DataFrame:
    """Keep ``history`` rows at the given week offsets from any row of the same account in ``df``."""
    week_exprs = ", ".join(f"{week_no()} + {offset}" for offset in week_offsets)
    target_weeks = df.selectExpr(
        "accountid", f"explode(array({week_exprs})) AS _week"
    ).distinct()
    bucketed = history.selectExpr("*", f"{week_no()} AS _week")
    by_account_week = Grouping(bucketed, ["accountid", "_week"], "transactionid")
    return by_account_week.join(bucketed, LookupTable.store(target_weeks), "semi").drop(
        "_week"
    )


def find_spending_bursts(transactions: DataFrame) -> DataFrame:
    """Return each account's busiest seven-day window (earliest on ties) and peak rolling spend."""
    df = transactions.selectExpr(*CORE_COLUMNS)
    peak = "min(struct(-rolling_tx_count_7d, transactiondate, transactionid, rolling_spend_7d))"
    return (
        with_velocity(df, Grouping.of_accounts(transactions))
        .groupBy("accountid")
        .agg(
            F.expr("count(*) AS n_transactions"),
            F.expr("max(rolling_tx_count_7d) AS peak_count"),
            F.expr(f"{peak}.transactionid AS peak_transactionid"),
            F.expr(f"{peak}.transactiondate AS peak_time"),
            F.expr(f"{peak}.rolling_spend_7d AS spend_at_peak"),
            F.expr("max(rolling_spend_7d) AS max_spend_7d"),
            F.expr("avg(rolling_tx_count_7d) AS mean_count_7d"),
        )
    )


def _replicate_to_week_buckets(df: DataFrame) -> DataFrame:
    """Replicate each row into its own ``_week`` bucket and the next.

    ``_copy`` is false only for a delivery in its own week.
    """
    replicated = df.selectExpr("*", "explode(array(0, 1)) AS _ahead")
    bucket_exprs = (
        f"{week_no()} + _ahead AS _week",
        "_ahead = 1 OR NOT _delivered AS _copy",
    )
    return replicated.selectExpr("* EXCEPT (_ahead)", *bucket_exprs)


def _compute_arrival_velocity_within_tasks(df: DataFrame) -> DataFrame:
    """Compute velocity as of arrival within hash buckets of complete (account, week) groups."""
    terms = _build_exact_sum_terms("transactionamount")
    term_columns = list(terms)
    output_columns = ["transactionid", *VELOCITY_COLUMNS]
    sort_keys = [
        (name, "ascending")
        for name in ("accountid", "_week", "_delivered", *ARRIVAL_ORDER)
    ]

    def compute_bucket_velocity(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by(sort_keys, null_placement="at_start")
        account_ids = np.asarray(bucket["accountid"])
        weeks = np.asarray(bucket["_week"])
        is_group_start = np.append(
            True, (account_ids[1:] != account_ids[:-1]) | (weeks[1:] != weeks[:-1])
        )
        group_ids = is_group_start.cumsum() - 1
        is_delivery = np.asarray(bucket["_delivered"])
        running_count = is_delivery.cumsum()
        arrival_ranks = (
            running_count - (running_count - is_delivery)[is_group_start][group_ids]
        )
        event_times = np.asarray(bucket["transactiondate"])
        is_query = ~np.asarray(bucket["_copy"])
        values = np.column_stack([np.asarray(bucket[name]) for name in term_columns])
        count, coarse, fine, residual = (
            rolling_sums_as_of_arrival(
                group_ids, arrival_ranks, event_times, values, is_query
            )
            + values[is_query]
        ).T
        transaction_ids = bucket["transactionid"].filter(is_query)
        return pa.table(
            [transaction_ids, count.astype(np.int64), coarse + fine + residual],
            output_columns,
        )

    n_buckets = 4 * df.count() // get_skew_threshold(df.sparkSession) + 1
    id_type = df.schema["transactionid"].dataType.simpleString()
    schema = (
        f"transactionid {id_type}, rolling_tx_count_7d bigint, rolling_spend_7d double"
    )
    return (
        _replicate_to_week_buckets(df)
        .selectExpr("*", f"pmod(xxhash64(accountid, _week), {n_buckets}) AS _bundle")
        .repartition("_bundle")
        .withColumns({name: F.expr(term) for name, term in terms.items()})
        .groupBy("_bundle")
        .applyInArrow(compute_bucket_velocity, schema)
    )


def _compute_arrival_velocity_across_tasks(df: DataFrame) -> DataFrame:
    """Compute velocity as of arrival for weeks of any size, exploding rows by recursion level."""
    deliveries = df.filter("_delivered")
    history = df.filter("NOT _delivered")
    by_account = Grouping.of_accounts(df)
    numbered = with_position(
        deliveries, by_account, ARRIVAL_ORDER, "_nth", "_n_arrived"
    )
    levels = "explode(sequence(-1, length(bin(_n_arrived - 1)) - 1)) AS _level"
    exploded = numbered.selectExpr("*", levels).selectExpr(
        *CORE_COLUMNS,
        "_level",
        "if(_level < 0, 0, shiftright(_nth - 1, _level + 1)) AS _pair",
        "_level < 0 OR bit_get(_nth - 1, greatest(_level, 0)) = 1 AS _asks",
    )
    tagged_history = history.selectExpr(
        *CORE_COLUMNS, "-1 AS _level", "0L AS _pair", "false AS _asks"
    )
    exploded = exploded.unionByName(tagged_history)

    by_pair = by_account.refined(exploded, "_level", "_pair")
    amount_expr = "if(_asks, NULL, transactionamount)"
    partial_totals, _ = _with_trailing_week(
        exploded, by_pair, amount_expr, ["_asks", "transactionid"]
    )
    return (
        partial_totals.filter("_asks")
        .groupBy("transactionid")
        .agg(
            F.expr("sum(rolling_tx_count_7d) + 1 AS rolling_tx_count_7d"),
            F.expr(
                "sum(rolling_spend_7d) + max(transactionamount) AS rolling_spend_7d"
            ),
        )
    )


def _with_trailing_week(
    df: DataFrame, grouping: Grouping, amount_expr: str, tiebreakers: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Add the rolling seven-day count and sum of non-null ``amount_expr`` values per group.

    Returns the DataFrame, including intermediate columns, and its partition columns.
    """
    terms = _build_exact_sum_terms(amount_expr)
    events = df.selectExpr("*", "false AS _copy")
    # Input already partitioned by a subset of the keys, such as the file, needs no shuffle.
    may_be_prepartitioned = len(grouping.keys) > 1 and not grouping.hot
    if grouping.hot:
        events = _split_skewed_groups_by_week(
            df, grouping, [*CORE_COLUMNS, *tiebreakers]
        )
        by_week = Grouping(
            events.filter("_hot"), [*grouping.keys, "_week"], grouping.row_id
        )
        # Slicing shuffles and materializes a week again, so only do it if cores would otherwise idle.
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        grouping = by_week.oversized(tolerated=sum(grouping.hot.values()) / parallelism)
    # A copy sorts at its expiry time, before rows with that timestamp, so they do not count it.
    slices = Slices(
        events, grouping, ["_moment", "_own", *tiebreakers], eligible="_hot"
    )

    cumulative_window = so_far(slices.partition, ["transactiondate", *tiebreakers])
    expired_window = f"""OVER (PARTITION BY {", ".join(slices.partition)} ORDER BY transactiondate
                        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 7 DAYS PRECEDING)"""
    running_totals = {
        name: F.expr(f"sum({term}) {cumulative_window}") for name, term in terms.items()
    }
    rolling_totals = {
        name: F.expr(f"{name} - coalesce(sum({term}) {expired_window}, 0)")
        for name, term in terms.items()
    }
    # Repartition first: the window's own shuffle would include every term as well as the amount.
    partitioned = (
        slices.rows
        if may_be_prepartitioned
        else slices.rows.repartition(*slices.partition)
    )
    summed = slices.carry_sums(
        partitioned.withColumns(running_totals)
        .withColumns(rolling_totals)
        .filter("NOT _copy"),
        earlier={name: f"if(_copy, NULL, {term})" for name, term in terms.items()},
        later={name: f"if(_copy, {term}, NULL)" for name, term in terms.items()},
    )
    velocity_exprs = (
        "_count AS rolling_tx_count_7d",
        "_coarse + _fine + _dust AS rolling_spend_7d",
    )
    return summed.selectExpr("*", *velocity_exprs), slices.partition


def _build_exact_sum_terms(amount_expr: str) -> dict[str, str]:
    """Build SQL terms for a non-null count and for the amount split into three components.

    Each component has few enough significant bits to sum exactly in a double. A very large amount
    therefore leaves no rounding error after it expires, and identical windows have identical sums
    regardless of earlier rows.
    """
    coarse, fine, residual = split_for_exact_sum(
        f"coalesce({amount_expr}, 0D)", (16, -20)
    )
    return {
        "_count": f"int({amount_expr} IS NOT NULL)",
        "_coarse": coarse,
        "_fine": fine,
        "_dust": residual,
    }


def _split_skewed_groups_by_week(
    df: DataFrame, grouping: Grouping, required_columns: Sequence[str]
) -> DataFrame:
    """Bucket skewed groups by ``_week``, adding a ``_copy`` of each row to the next week.

    Copies keep only the grouping keys and required columns; other input columns are set to null.
    """
    payload_columns = [
        name for name in df.columns if name not in (*grouping.keys, *required_columns)
    ]
    return (
        grouping.with_parts(df)
        .selectExpr("*", "_parts IS NOT NULL AS _hot")
        .selectExpr("*", "explode(if(_hot, array(false, true), array(false))) AS _copy")
        .withColumns(
            {
                name: F.expr(f"if(_copy, NULL, {quoted(name)})")
                for name in payload_columns
            }
        )
        .selectExpr(
            "* EXCEPT (_parts)",
            "NOT _copy AS _own",
            f"if(_hot, {week_no()} + int(_copy), 0) AS _week",
            "if(_copy, transactiondate + INTERVAL 7 DAYS, transactiondate) AS _moment",
        )
    )
