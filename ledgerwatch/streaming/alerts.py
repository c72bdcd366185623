"""Streaming jobs that compare the live feed with account baselines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.dates import day_of_week, hour_bin
from ledgerwatch.functions.moments import (
    baseline_from_moments,
    exceeds_threshold,
    merge_moments,
    zscore,
)
from ledgerwatch.operators.baselines import (
    compute_account_moments,
    fit_baselines,
    with_baselines,
)
from ledgerwatch.operators.grouping import Grouping
from ledgerwatch.operators.running import with_running_moments
from ledgerwatch.schema import ARRIVAL_ORDER
from ledgerwatch.settings import DEFAULTS, Settings
from ledgerwatch.sources import files
from ledgerwatch.sources.tables import read_posted
from ledgerwatch.streaming.feed import FeedJob, deduplicate_deliveries, filter_unposted
from ledgerwatch.workspace import LookupTable, run_concurrently, materialize


class ZscoreAlerts(FeedJob):
    """Alert on amounts far from the account's running mean, seeded from posted transactions."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        ledger_path: str,
        settings: Settings = DEFAULTS,
    ) -> None:
        super().__init__(spark, folder)
        posted_df = read_posted(spark, ledger_path)
        self._posted_ids = self.id_table("posted_ids", posted_df)
        self._threshold = settings.zscore_threshold
        self.alerts = self.append_table("alerts")
        self.histories = self.large_table("histories", "accountid")
        self.histories.initialise(compute_account_moments(posted_df, "stored"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = filter_unposted(deduplicate_deliveries(batch_df), self._posted_ids)
        stored_moments = LookupTable.store(self.histories.find(new_df, batch_id))
        updated_moments_df = (
            compute_account_moments(new_df, "added")
            .join(stored_moments.rows, "accountid", "left")
            .select("accountid", merge_moments("stored", "added").alias("stored"))
        )
        run_concurrently(
            self.spark,
            lambda: self.alerts.write(batch_id, self._alerts(new_df, stored_moments)),
            lambda: self.histories.write(batch_id, updated_moments_df),
        )

    def result(self) -> DataFrame | None:
        return self.alerts.read()

    def _alerts(self, new_df: DataFrame, stored_moments: LookupTable) -> DataFrame:
        by_account = Grouping.of_accounts(new_df)
        running_df = with_running_moments(
            new_df, by_account, ARRIVAL_ORDER, "added", include_row=True
        )
        return (
            by_account.join(running_df, stored_moments)
            .withColumn("history", merge_moments("stored", "added"))
            .selectExpr(
                "transactionid",
                "delivery_no",
                "accountid",
                "transactionamount",
                "history",
            )
            .withColumns(
                {"n_history": F.col("history.n"), **baseline_from_moments("history")}
            )
            .withColumn("amount_zscore", zscore())
            .filter(exceeds_threshold("amount_zscore", self._threshold))
            .drop("history")
        )


class BaselineHeatmap(FeedJob):
    """Count outlier amounts by three-hour bin and day of week, using the ledger's baselines."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        ledger_path: str,
        settings: Settings = DEFAULTS,
    ) -> None:
        super().__init__(spark, folder)
        self._threshold = settings.zscore_threshold
        self.heatmap = self.summary_table("heatmap", "hour_bin", "day_of_week")
        path = f"{self.folder}/baselines"
        if files.is_complete(spark, path):
            self._baselines = LookupTable.load(spark, path)
        else:
            self._baselines = LookupTable.store(
                fit_baselines(read_posted(spark, ledger_path)), path
            )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        deduped_df = materialize(deduplicate_deliveries(batch_df))
        counts_df = (
            with_baselines(
                deduped_df, Grouping.of_accounts(deduped_df), self._baselines
            )
            .withColumns({"hour_bin": hour_bin(), "day_of_week": day_of_week()})
            .groupBy("hour_bin", "day_of_week")
            .agg(
                F.expr("count(*) AS n_transactions"),
                F.expr(
                    f"count_if({exceeds_threshold('amount_zscore', self._threshold)}) AS n_flagged"
                ),
                F.expr("count_if(coalesce(acct_std, 0D) = 0) AS n_no_baseline"),
            )
        )
        self.heatmap.accumulate(batch_id, counts_df)

    def result(self) -> DataFrame | None:
        return self.heatmap.read()
