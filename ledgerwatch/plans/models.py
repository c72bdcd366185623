"""Model registry for feature statistics, their scaler and the detectors fitted on them."""

from __future__ import annotations

from pyspark.sql import SparkSession

from ledgerwatch.operators.detection import Detector
from ledgerwatch.operators.scaler import Scaler
from ledgerwatch.sources import files
from ledgerwatch.sources.versions import VersionStore

_STATISTICS_REF_FILE = "_statistics.json"


class ModelRegistry:
    """Versioned storage for a model's feature statistics and detector.

    Each feature table and detector is pinned to the statistics version it was derived from, so
    refitting the statistics or interrupting a run never mixes artifacts from two models.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path
        self.statistics = VersionStore(spark, path, "statistics")
        self.detectors = VersionStore(spark, path, "detector")

    def link(self, artifact_folder: str, statistics_folder: str) -> None:
        """Record in an artifact's folder which statistics version it was derived from."""
        files.write_json(
            self._spark,
            f"{artifact_folder}/{_STATISTICS_REF_FILE}",
            {"name": statistics_folder.rpartition("/")[2]},
        )

    def statistics_of(self, artifact_folder: str) -> str:
        """Return the path of the statistics version that :meth:`link` recorded for an artifact."""
        return f"{self._path}/{files.read_json(self._spark, f'{artifact_folder}/{_STATISTICS_REF_FILE}')['name']}"

    def publish(
        self, detector: Detector, statistics_folder: str, scaler: Scaler
    ) -> None:
        """Publish a detector, linked to its statistics version, as the latest model."""
        with self.detectors.draft() as folder:
            detector.save(self._spark, folder, scaler)
            self.link(folder, statistics_folder)

    def latest(self) -> tuple[str, str]:
        """Return the statistics and detector folders of the latest complete model."""
        detector_folder = self.detectors.latest()
        return self.statistics_of(detector_folder), detector_folder
