"""Streaming jobs that assign a risk level to each incoming transaction using a saved model."""

from __future__ import annotations

import logging
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.dates import week_no
from ledgerwatch.operators.detection import Detector, fit_detector
from ledgerwatch.operators.features import FeatureStatistics
from ledgerwatch.operators.scaler import Scaler
from ledgerwatch.operators.velocity import TRAILING_WEEK_OFFSETS, with_arrival_velocity
from ledgerwatch.plans.models import ModelRegistry
from ledgerwatch.schema import CORE_COLUMNS
from ledgerwatch.settings import SettingsError
from ledgerwatch.sources.journal import Journal
from ledgerwatch.sources.tables import read_posted
from ledgerwatch.streaming.feed import FeedJob, deduplicate_deliveries, filter_unposted
from ledgerwatch.workspace import run_concurrently, materialize

log = logging.getLogger(__name__)

_PERIODS = ("week", "month", "quarter")


class ForestScoring(FeedJob):
    """Score new transactions into ``results``; also append High and Medium risk rows to ``alerts``.

    Seven-day velocity metrics cover posted transactions and deliveries received so far. Rows that
    have already been written are never updated.
    """

    columns = ("*",)

    def __init__(
        self, spark: SparkSession, folder: str, ledger_path: str, model_folder: str
    ) -> None:
        super().__init__(spark, folder)
        posted_df = read_posted(spark, ledger_path)
        self._saved_statistics, self._saved_detector = ModelRegistry(
            spark, model_folder
        ).latest()
        self._history = self.append_table("history", week_no())
        self._statistics, self._detector, self._posted_ids, _ = run_concurrently(
            spark,
            lambda: FeatureStatistics.load(spark, self._saved_statistics),
            lambda: Detector.load(spark, self._saved_detector),
            lambda: self.id_table("posted_ids", posted_df),
            lambda: self._history.initialise(posted_df.selectExpr(*CORE_COLUMNS)),
        )
        self.results = self.append_table("results", week_no("received_at"))
        self.alerts = self.append_table("alerts")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = filter_unposted(deduplicate_deliveries(batch_df), self._posted_ids)
        history_df = self._history.read(
            batch_id, self._history.partitions_of(new_df, TRAILING_WEEK_OFFSETS)
        )
        features_df = self._statistics.apply(
            with_arrival_velocity(new_df, history_df), new_df
        )
        scored_df, _ = run_concurrently(
            self.spark,
            lambda: self.results.write(batch_id, self.judge(features_df, batch_id)),
            lambda: self._history.write(batch_id, new_df.selectExpr(*CORE_COLUMNS)),
        )
        self.alerts.write(batch_id, scored_df.filter("combined_flag = 1"))

    def judge(self, features_df: DataFrame, batch_id: int) -> DataFrame:
        """Add scores, flags and risk levels to a batch's features."""
        return self._detector.apply(features_df)

    def result(self) -> DataFrame | None:
        return self.results.read()


class ForestRefresh(ForestScoring):
    """Score like :class:`ForestScoring`, but refit the forest and threshold for each new period.

    Each delivery is scored by the model for its arrival period, which is trained on the days before
    that period. All of that training data has arrived by then, so results do not depend on
    micro-batch boundaries. Each row records its ``model_version``; 0 is the initial saved model.

    Args:
        period: the refit frequency by arrival time: ``"week"``, ``"month"`` or ``"quarter"``.
        window_days: the length of the training window in days. If it has fewer than two deliveries,
            the minimum needed to fit a tree, the previous model is kept.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        ledger_path: str,
        model_folder: str,
        period: str = "month",
        window_days: int = 30,
    ) -> None:
        if period not in _PERIODS:
            raise SettingsError(f"period must be one of {_PERIODS}, got {period!r}")
        super().__init__(spark, folder, ledger_path, model_folder)
        self._period_start = f"trunc(date(received_at), '{period}')"
        self._window = timedelta(days=window_days)
        self._published = Journal(spark, f"{self.folder}/published")
        self._current_period: date | None = None
        self._version = 0

    def judge(self, features_df: DataFrame, batch_id: int) -> DataFrame:
        features_df = materialize(features_df)
        period_starts = sorted(
            features_df.selectExpr(self._period_start).distinct().collect()
        )
        scored_dfs = []
        for (start,) in period_starts:
            if start != self._current_period:
                self._enter_period(start, features_df, batch_id)
            scored_dfs.append(
                self._judged(
                    features_df.filter(f"{self._period_start} = date'{start}'")
                )
            )
        return (
            reduce(DataFrame.unionByName, scored_dfs)
            if scored_dfs
            else self._judged(features_df)
        )

    def _judged(self, features_df: DataFrame) -> DataFrame:
        return self._detector.apply(features_df).withColumn(
            "model_version", F.lit(self._version)
        )

    def _enter_period(self, start: date, features_df: DataFrame, batch_id: int) -> None:
        """Switch to the period's model, fitting it unless an earlier run has published it."""
        published = self._published.entries
        if str(start) not in published.values():
            self._refit(start, features_df, batch_id)
        version = max(
            (
                number
                for number, valid_from in published.items()
                if valid_from <= str(start)
            ),
            default=0,
        )
        if version != self._version:
            self._detector = Detector.load(self.spark, self._model_folder(version))
        self._current_period, self._version = start, version

    def _refit(self, start: date, features_df: DataFrame, batch_id: int) -> None:
        dates_expr = f"explode(sequence(date'{start - self._window}', date'{start}')) AS received_at"
        week_partitions = self.results.partitions_of(
            self.spark.sql(f"SELECT {dates_expr}")
        )
        if (previous_df := self.results.read(batch_id, week_partitions)) is not None:
            features_df = features_df.unionByName(
                previous_df.select(features_df.columns)
            )
        training_df = features_df.filter(f"""
            received_at >= timestamp_ntz'{start - self._window}'
            AND received_at < timestamp_ntz'{start}'""")
        if (n_rows := training_df.count()) < 2:
            log.warning(
                "no refit for %s: only %d deliveries to learn from", start, n_rows
            )
            return
        detector = fit_detector(training_df, self._detector.settings)
        scaler = Scaler.load(self.spark, self._saved_statistics)
        detector.save(
            self.spark, self._model_folder(self._published.next_number), scaler
        )
        self._version = self._published.add(str(start), {"n_rows": n_rows})
        self._detector = detector
        log.info(
            "model %d applies from %s; it saw %d rows", self._version, start, n_rows
        )

    def _model_folder(self, version: int) -> str:
        return f"{self.folder}/models/{version}" if version else self._saved_detector
