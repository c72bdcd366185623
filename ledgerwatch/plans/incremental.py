"""Incremental jobs that update the stored ledger and its aggregates from the delivery feed.

Each job is initialised from the valid rows of the posted ledger, then writes only changed rows.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.dates import spend_date, week_no
from ledgerwatch.functions.moments import (
    mean_from_moments,
    merge_moments,
    std_from_moments,
)
from ledgerwatch.functions.numbers import finite_or_null, split_for_exact_sum
from ledgerwatch.functions.validity import IS_VALID
from ledgerwatch.operators.baselines import compute_account_moments
from ledgerwatch.operators.deliveries import (
    COMPARED_FIELDS,
    UPSERT_OUTCOME,
    find_upserts,
    find_new_transactions,
)
from ledgerwatch.operators.grouping import Grouping
from ledgerwatch.operators.velocity import filter_history_by_week_offsets, with_velocity
from ledgerwatch.plans.batches import IncrementalJob
from ledgerwatch.schema import ARRIVAL_ORDER, CORE_COLUMNS, VELOCITY_COLUMNS, quoted
from ledgerwatch.sources.batch_tables import AppendTable, id_partition_expr
from ledgerwatch.sources.tables import read_posted
from ledgerwatch.workspace import run_concurrently, materialize

log = logging.getLogger(__name__)

_NULL_DELIVERY_NO = "bigint(NULL) AS delivery_no"
_NULL_ARRIVAL_COLUMNS = (
    "CAST(NULL AS timestamp_ntz) AS received_at",
    _NULL_DELIVERY_NO,
)


class MergeFeed(IncrementalJob):
    """Insert new transactions into the ledger, keeping the first valid version of each."""

    def __init__(self, spark: SparkSession, folder: str, ledger_path: str) -> None:
        super().__init__(spark, folder)
        posted_df = read_posted(spark, ledger_path)
        self._values = _build_ledger_value_exprs(posted_df)
        self.ledger = self.append_table("ledger", id_partition_expr())
        self.ledger.initialise(
            posted_df.selectExpr(
                "transactionid", "'posted' AS origin", _NULL_DELIVERY_NO, *self._values
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = _filter_new_transactions(self.ledger, batch_df, batch_id)
        inserts_df = new_df.selectExpr(
            "transactionid", "'feed' AS origin", "delivery_no", *self._values
        )
        n_inserted, (n_rows, n_valid) = run_concurrently(
            self.spark,
            lambda: self.ledger.write(batch_id, inserts_df).count(),
            batch_df.selectExpr("count(*)", f"count_if({IS_VALID})").first,
        )
        log.info(
            "batch %d: %d deliveries inserted, %d dropped as invalid, %d ignored as repeats",
            batch_id,
            n_inserted,
            n_rows - n_valid,
            n_valid - n_inserted,
        )

    def result(self) -> DataFrame:
        return self.ledger.read()


class UpsertCorrections(IncrementalJob):
    """Upsert the latest valid delivery of each transaction, regardless of batch order."""

    def __init__(self, spark: SparkSession, folder: str, ledger_path: str) -> None:
        super().__init__(spark, folder)
        posted_df = read_posted(spark, ledger_path)
        self._values = _build_ledger_value_exprs(posted_df)
        self.ledger = self.large_table("ledger", "transactionid")
        posted_expr = f"{COMPARED_FIELDS} AS posted"
        self.ledger.initialise(
            posted_df.selectExpr(
                "transactionid", *_NULL_ARRIVAL_COLUMNS, posted_expr, *self._values
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        upserts_df = find_upserts(
            batch_df, self.ledger.find(batch_df, batch_id, [*ARRIVAL_ORDER, "posted"])
        )
        output_df = upserts_df.selectExpr(
            "transactionid", *ARRIVAL_ORDER, "replaced.posted", *self._values
        )
        self.ledger.write(batch_id, output_df)

    def result(self) -> DataFrame:
        """Return the ledger with each row's upsert ``outcome`` and originally posted amount."""
        return self.ledger.read().selectExpr(
            "transactionid",
            f"{UPSERT_OUTCOME} AS outcome",
            "delivery_no",
            "posted.transactionamount AS previous_amount",
            *self._values,
        )


class UpdateBaselines(IncrementalJob):
    """Merge the moments of each batch's new amounts into the stored account baselines."""

    def __init__(self, spark: SparkSession, folder: str, ledger_path: str) -> None:
        super().__init__(spark, folder)
        posted_df = read_posted(spark, ledger_path)
        self.absorbed = self.id_table("absorbed", posted_df)
        self.baselines = self.large_table("baselines", "accountid")
        posted_moments_df = compute_account_moments(posted_df, "posted")
        self.baselines.initialise(posted_moments_df.selectExpr("*", "posted AS whole"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = _register_new_transactions(self.absorbed, batch_df, batch_id)
        updated_df = (
            compute_account_moments(new_df, "added")
            .join(self.baselines.find(new_df, batch_id), "accountid", "left")
            .withColumn("whole", merge_moments("whole", "added"))
        )
        self.baselines.write(batch_id, updated_df.drop("added"))

    def result(self) -> DataFrame:
        return self.baselines.read().select(
            "accountid",
            F.expr("whole.n AS n_transactions"),
            F.expr("whole.n - coalesce(posted.n, 0) AS n_new"),
            mean_from_moments("whole").alias("acct_mean"),
            std_from_moments("whole").alias("acct_std"),
            mean_from_moments("posted").alias("previous_mean"),
        )


class RefreshDailySpend(IncrementalJob):
    """Update daily totals, retracting each amended transaction's old amount and adding the new one.

    Totals are stored as parts that sum exactly, so correcting a huge amount loses no precision.
    """

    _PARTS = ("total_vast", "total_coarse", "total_fine", "total_dust")
    _CUTS = (52, 16, -12)

    def __init__(self, spark: SparkSession, folder: str, ledger_path: str) -> None:
        super().__init__(spark, folder)
        posted_df = read_posted(spark, ledger_path)
        self.versions = self.large_table("versions", "transactionid")
        self.days = self.summary_table("daily_spend", "spend_date")
        null_replaced_exprs = (
            "date(NULL) AS replaced_date",
            "double(NULL) AS replaced_amount",
        )
        versions_df = posted_df.selectExpr(
            *CORE_COLUMNS, *_NULL_ARRIVAL_COLUMNS, *null_replaced_exprs
        )
        entries_df = posted_df.withColumns({"spend_date": spend_date(), "n": F.lit(1)})
        posted_exprs = (
            "n_transactions AS old_count",
            f"{' + '.join(self._PARTS)} AS old_total",
        )
        daily_df = self._by_day(entries_df).selectExpr("*", *posted_exprs)
        run_concurrently(
            spark,
            lambda: self.versions.initialise(versions_df),
            lambda: self.days.initialise(daily_df),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        upserts_df = find_upserts(
            _select_core_columns(batch_df), self.versions.find(batch_df, batch_id)
        ).selectExpr(
            *CORE_COLUMNS,
            *ARRIVAL_ORDER,
            "date(replaced.transactiondate) AS replaced_date",
            "replaced.transactionamount AS replaced_amount",
        )
        deltas_df = self.versions.write(batch_id, upserts_df).selectExpr("""
            stack(2, date(transactiondate), 1, transactionamount,
                     replaced_date, -1, -replaced_amount)
            AS (spend_date, n, transactionamount)""")
        daily_df = self._by_day(deltas_df.filter("spend_date IS NOT NULL"))
        # Reset total_dust when a day has no rows left, so that no rounding error remains.
        agg_overrides = {
            "total_dust": "if(sum(n_transactions) = 0, 0D, sum(total_dust))"
        }
        self.days.accumulate(
            batch_id,
            daily_df.selectExpr("*", "0L old_count", "0D old_total"),
            agg_overrides,
        )

    def result(self) -> DataFrame:
        """Return old and current totals for days with rows in the posted or current ledger."""
        total_expr = f"{' + '.join(self._PARTS)} AS total_amount"
        daily_df = self.days.read().filter("old_count > 0 OR n_transactions > 0")
        return daily_df.selectExpr(
            "spend_date", "old_count", "old_total", "n_transactions", total_expr
        )

    def _by_day(self, entries_df: DataFrame) -> DataFrame:
        parts = zip(
            split_for_exact_sum("transactionamount", self._CUTS),
            self._PARTS,
            strict=True,
        )
        sum_exprs = (F.expr(f"sum({part}) AS {name}") for part, name in parts)
        return entries_df.groupBy("spend_date").agg(
            F.expr("sum(n) AS n_transactions"), *sum_exprs
        )


class RepairVelocity(IncrementalJob):
    """Compute rolling 7-day metrics for new transactions and update the later rows they affect."""

    _COLUMNS = (*CORE_COLUMNS, "old_count_7d", "old_spend_7d", *VELOCITY_COLUMNS)

    def __init__(self, spark: SparkSession, folder: str, ledger_path: str) -> None:
        super().__init__(spark, folder)
        posted_df = read_posted(spark, ledger_path)
        self.absorbed = self.id_table("absorbed", posted_df)
        self.velocity = self.large_table(
            "velocity", "transactionid", partition=week_no()
        )
        if not self.velocity.is_initialised():
            velocity_df = with_velocity(
                posted_df, Grouping.of_accounts(posted_df)
            ).selectExpr(
                "*",
                "rolling_tx_count_7d AS old_count_7d",
                "rolling_spend_7d AS old_spend_7d",
            )
            self.velocity.initialise(velocity_df.selectExpr(*self._COLUMNS))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Recompute the rolling metrics for the weeks around each new row.

        A new row affects its own week and the next, whose windows also need the previous week.
        Rows at the boundary of the loaded range have incomplete windows, so a row is treated as
        changed only if its count increased.
        """
        new_df = _register_new_transactions(self.absorbed, batch_df, batch_id)
        week_offsets = (-1, 0, 1)
        versions_df = self.velocity.versions(
            batch_id, self.velocity.partitions_of(new_df, week_offsets)
        )
        history_df = self.velocity.latest(
            filter_history_by_week_offsets(versions_df, new_df, week_offsets)
        ).selectExpr(
            *CORE_COLUMNS,
            "old_count_7d",
            "old_spend_7d",
            "rolling_tx_count_7d AS stored_count",
        )
        combined_df = materialize(
            history_df.unionByName(new_df, allowMissingColumns=True)
        )
        recomputed_df = with_velocity(combined_df, Grouping.of_accounts(combined_df))
        changed_df = recomputed_df.filter(
            "rolling_tx_count_7d > coalesce(stored_count, 0)"
        )
        self.velocity.write(batch_id, changed_df.selectExpr(*self._COLUMNS))

    def result(self) -> DataFrame:
        """Return the new rows, plus the posted rows whose rolling metrics changed."""
        changed_df = self.velocity.versions().filter(
            "rolling_tx_count_7d > coalesce(old_count_7d, 0)"
        )
        return self.velocity.latest(changed_df).drop("transactionamount")


def _select_core_columns(batch_df: DataFrame) -> DataFrame:
    return batch_df.selectExpr(*CORE_COLUMNS, *ARRIVAL_ORDER)


def _filter_new_transactions(
    table: AppendTable, batch_df: DataFrame, batch_id: int
) -> DataFrame:
    """Return the batch's new transactions, reading only the id partitions that it touches."""
    return find_new_transactions(
        batch_df, table.read(batch_id, table.partitions_of(batch_df))
    )


def _register_new_transactions(
    id_table: AppendTable, batch_df: DataFrame, batch_id: int
) -> DataFrame:
    """Append the ids of the batch's new transactions to a table and return their core columns."""
    new_df = materialize(
        _filter_new_transactions(
            id_table, _select_core_columns(batch_df), batch_id
        ).selectExpr(*CORE_COLUMNS)
    )
    id_table.write(batch_id, new_df.select("transactionid"))
    return new_df


def _build_ledger_value_exprs(posted_df: DataFrame) -> list[str]:
    """Build SQL expressions for the non-key columns, replacing non-finite balances with null."""
    return [
        (
            f"{finite_or_null(name)} AS {name}"
            if name == "accountbalance"
            else quoted(name)
        )
        for name in posted_df.columns
        if name != "transactionid"
    ]
