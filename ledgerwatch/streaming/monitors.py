"""Streaming jobs that clean the live feed and maintain running metrics.

Every job keeps only the first valid delivery of a transaction, however late a duplicate arrives.
Lateness is based on each row's own event time and arrival time. With a watermark, a single row
dated far in the future would cause all other rows to be dropped as late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.dates import (
    arrived_later_than,
    calendar_fields,
    spend_date,
    week_no,
)
from ledgerwatch.functions.validity import IS_VALID, rejection_reason
from ledgerwatch.operators.cleaning import fit_medians, with_clean_values
from ledgerwatch.operators.velocity import TRAILING_WEEK_OFFSETS, with_arrival_velocity
from ledgerwatch.schema import CORE_COLUMNS, VELOCITY_COLUMNS
from ledgerwatch.sources import files
from ledgerwatch.sources.tables import read_posted
from ledgerwatch.streaming.feed import (
    FeedJob,
    get_all_deliveries,
    deduplicate_deliveries,
)
from ledgerwatch.workspace import run_concurrently, materialize

# A transaction is late if it is received more than seven days after its event time.
IS_LATE = arrived_later_than(days=7)


class CleanTransactions(FeedJob):
    """Append deduplicated transactions, cleaned using ledger medians; quarantine invalid rows."""

    columns = ("*",)

    def __init__(self, spark: SparkSession, folder: str, ledger_path: str) -> None:
        super().__init__(spark, folder)
        self.cleaned = self.append_table("cleaned")
        self.quarantine = self.append_table("quarantine")
        medians_path = f"{self.folder}/medians.json"
        if self.cleaned.next_batch_id() == 1:
            files.write_json(
                spark, medians_path, fit_medians(read_posted(spark, ledger_path))
            )
        self._medians = files.read_json(spark, medians_path)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        df = materialize(batch_df)
        cleaned_df = (
            with_clean_values(deduplicate_deliveries(df), self._medians)
            .withColumns(calendar_fields())
            .drop("received_at", "day_name", "month")
        )
        invalid_df = (
            get_all_deliveries(df)
            .filter(f"NOT {IS_VALID}")
            .withColumn("reason", rejection_reason())
        )
        run_concurrently(
            self.spark,
            lambda: self.cleaned.write(batch_id, cleaned_df),
            lambda: self.quarantine.write(batch_id, invalid_df),
        )

    def result(self) -> DataFrame | None:
        return self.cleaned.read()


class FeedQuality(FeedJob):
    """Count invalid, duplicate, late (by over a day) and future-dated rows per arrival date."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.report = self.summary_table("report", "arrival_date")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        df = materialize(batch_df)
        accepted_df = deduplicate_deliveries(df).selectExpr("*", "true AS accepted")
        combined_df = accepted_df.unionByName(
            get_all_deliveries(df).selectExpr("*", "false AS accepted")
        )
        counts_df = combined_df.groupBy(
            F.expr("date(received_at) AS arrival_date")
        ).agg(
            F.expr("count_if(NOT accepted) AS n_rows"),
            F.expr(f"count_if(NOT {IS_VALID}) AS n_invalid"),
            F.expr(
                f"count_if(NOT accepted AND {IS_VALID}) - count_if(accepted) AS n_repeats"
            ),
            F.expr("count_if(accepted) AS n_accepted"),
            F.expr(f"count_if(accepted AND {arrived_later_than(days=1)}) AS n_late"),
            F.expr("count_if(accepted AND transactiondate > received_at) AS n_future"),
        )
        self.report.accumulate(batch_id, materialize(counts_df))

    def result(self) -> DataFrame | None:
        return self.report.read()


class DailySpend(FeedJob):
    """Maintain daily spend totals; aggregate late transactions separately and append them to ``late``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.days = self.summary_table("daily_spend", "spend_date")
        self.late = self.append_table("late")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        deduped_df = materialize(deduplicate_deliveries(batch_df))
        totals_df = deduped_df.groupBy(spend_date().alias("spend_date")).agg(
            F.expr(f"count_if(NOT {IS_LATE}) AS n_transactions"),
            F.expr(f"sum(if({IS_LATE}, 0D, transactionamount)) AS total_amount"),
            F.expr(f"count_if({IS_LATE}) AS n_late"),
            F.expr(f"sum(if({IS_LATE}, transactionamount, 0D)) AS late_amount"),
        )
        run_concurrently(
            self.spark,
            lambda: self.days.accumulate(batch_id, totals_df),
            lambda: self.late.write(batch_id, deduped_df.filter(IS_LATE)),
        )

    def result(self) -> DataFrame | None:
        return self.days.read()


class BurstWindows(FeedJob):
    """Detect per-account transaction bursts in seven-day sliding windows starting each midnight."""

    def __init__(
        self, spark: SparkSession, folder: str, min_transactions: int = 5
    ) -> None:
        super().__init__(spark, folder)
        key_cols = ("accountid", "period_start")
        week_expr = week_no("period_start")
        self.periods = self.large_table("periods", *key_cols, partition=week_expr)
        self.bursts = self.large_table("bursts", *key_cols, partition=week_expr)
        self._min_transactions = min_transactions

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update window totals, pre-aggregating by account and day to avoid exploding every row."""
        daily_df = materialize(
            deduplicate_deliveries(batch_df)
            .filter(f"NOT {IS_LATE}")
            .groupBy("accountid", spend_date().alias("day"))
            .agg(
                F.expr("count(*) AS n_transactions"),
                F.expr("sum(transactionamount) AS total_amount"),
                F.expr("max(transactionamount) AS max_amount"),
            )
        )
        window_starts = "explode(transform(sequence(0, 6), back -> date_sub(day, back))) AS period_start"
        increments_df = daily_df.selectExpr(
            "accountid", window_starts, *daily_df.columns[2:]
        )
        updated_df = self.periods.accumulate(
            batch_id, increments_df, {"max_amount": "max(max_amount)"}
        )
        self.bursts.write(
            batch_id, updated_df.filter(f"n_transactions >= {self._min_transactions}")
        )

    def result(self) -> DataFrame | None:
        return self.bursts.read()


class Velocity(FeedJob):
    """Append each on-time transaction with its account's seven-day velocity metrics as of arrival."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.velocity = self.append_table("velocity", week_no())

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        on_time_df = materialize(
            deduplicate_deliveries(batch_df).filter(f"NOT {IS_LATE}")
        )
        history_df = self.velocity.read(
            batch_id, self.velocity.partitions_of(on_time_df, TRAILING_WEEK_OFFSETS)
        )
        velocity_df = with_arrival_velocity(on_time_df, history_df)
        self.velocity.write(
            batch_id, velocity_df.selectExpr(*CORE_COLUMNS, *VELOCITY_COLUMNS)
        )

    def result(self) -> DataFrame | None:
        df = self.velocity.read()
        return None if df is None else df.drop("transactionamount")
