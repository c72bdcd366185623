"""Anomaly detection that combines an isolation forest and its cutoff with the z-score rule."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.functions.numbers import literal
from ledgerwatch.functions.risk import risk_columns
from ledgerwatch.operators.forest import Forest
from ledgerwatch.operators.quantiles import exact_quantile
from ledgerwatch.operators.scaler import Scaler
from ledgerwatch.settings import DEFAULTS, Settings
from ledgerwatch.sources import files
from ledgerwatch.sources.tables import read_output, write_table
from ledgerwatch.workspace import materialize_compressed


@dataclass(frozen=True)
class Detector:
    """A fitted model that assigns risk levels to feature rows.

    Attributes:
        cutoff: the raw score below which the forest flags a row; ``None`` if fitted on empty input.
    """

    forest: Forest
    cutoff: float | None
    settings: Settings

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Detector:
        """Load a detector written by :meth:`save`. Its scores match the original's exactly."""
        metadata = files.read_json(spark, f"{folder}/detector.json")
        forest = Forest.from_node_table(read_output(spark, f"{folder}/nodes"))
        return cls(forest, metadata["cutoff"], Settings(**metadata["settings"]))

    def save(self, spark: SparkSession, folder: str, scaler: Scaler) -> None:
        """Write the tree nodes, settings and cutoff to a model folder."""
        write_table(self.forest.node_table(spark, scaler), f"{folder}/nodes")
        metadata = {"cutoff": self.cutoff, "settings": asdict(self.settings)}
        files.write_json(spark, f"{folder}/detector.json", metadata)

    def apply(self, features: DataFrame) -> DataFrame:
        """Score and classify feature rows without refitting."""
        return self.judge(features.withColumn("raw_score", self.forest.raw_score()))

    def judge(self, scored_df: DataFrame) -> DataFrame:
        """Add ``if_score``, the flags and the risk level to rows that have a raw score."""
        return scored_df.withColumns(
            risk_columns(literal(self.cutoff), self.settings.zscore_threshold)
        )


@dataclass(frozen=True)
class Detection:
    """A fitted detector and its predictions on the training data."""

    detector: Detector
    results: DataFrame


def fit_detector(features: DataFrame, settings: Settings = DEFAULTS) -> Detector:
    """Fit the same detector as :func:`detect`, materializing only the raw scores."""
    forest = Forest.fit(features, settings)
    scores = materialize_compressed(
        features.select(forest.raw_score().alias("raw_score"))
    )
    return Detector(
        forest, exact_quantile(scores, "raw_score", settings.contamination), settings
    )


def detect(
    features: DataFrame,
    settings: Settings = DEFAULTS,
    keep: Sequence[str] | None = None,
    scores_path: str | None = None,
) -> Detection:
    """Fit on a stored feature table, score it once and threshold at the contamination quantile.

    Args:
        keep: the input columns to include in the results (default: all); fewer are cheaper to store.
        scores_path: where to store the scored rows, if they must outlive the scratch scope.
    """
    forest = Forest.fit(features, settings)
    scored_df = features.withColumn("raw_score", forest.raw_score())
    if keep is not None:
        scored_df = scored_df.selectExpr(
            *dict.fromkeys([*keep, "amount_zscore", "raw_score"])
        )
    scored_df = materialize_compressed(scored_df, scores_path)
    cutoff = exact_quantile(scored_df, "raw_score", settings.contamination)
    detector = Detector(forest, cutoff, settings)
    return Detection(detector, detector.judge(scored_df))
