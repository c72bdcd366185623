"""Detection settings and the size thresholds used to choose between physical plans."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import SparkSession

# Wall-clock hours that count as night: from 22:00 until 06:59.
NIGHT_HOURS = (22, 23, 0, 1, 2, 3, 4, 5, 6)

# Allowed values for the two dashboard settings.
CONTAMINATION_PERCENTS = tuple(range(1, 21))
ZSCORE_THRESHOLDS = (1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)

# Comparison tolerance, so that floating-point error never changes a flag or bin assignment.
TOLERANCE = 1e-9

GROUP_ROWS_KEY = "spark.ledgerwatch.groupRows"
BROADCAST_BYTES_KEY = "spark.ledgerwatch.broadcastBytes"


class SettingsError(ValueError):
    """Raised when a job's settings are invalid or unsupported."""


@dataclass(frozen=True)
class Settings:
    """Parameters for feature engineering and the two detectors.

    Attributes:
        contamination: fraction of transactions flagged by the isolation forest.
        zscore_threshold: standard deviations from the account's mean beyond which the rule fires.
        n_trees: number of trees in the isolation forest.
        sample_size: number of rows sampled to train each tree.
        seed: random seed for reproducible sampling and splits.
        night_hours: hours with ``is_night`` = 1; leave empty to disable the feature.
    """

    contamination: float = 0.05
    zscore_threshold: float = 3.0
    n_trees: int = 100
    sample_size: int = 256
    seed: int = 42
    night_hours: tuple[int, ...] = NIGHT_HOURS

    def __post_init__(self) -> None:
        if not 0 < self.contamination <= 0.5:
            raise SettingsError(
                f"contamination must lie in (0, 0.5], got {self.contamination}"
            )
        if not 0 < self.zscore_threshold < math.inf:
            raise SettingsError(
                f"zscore_threshold must be positive, got {self.zscore_threshold}"
            )
        if self.n_trees < 1 or self.sample_size < 2:
            raise SettingsError(
                "a forest needs at least one tree and two rows per tree"
            )
        if self.seed < 0:
            raise SettingsError(f"seed must not be negative, got {self.seed}")
        if not set(self.night_hours) <= set(range(24)):
            raise SettingsError(
                f"night_hours must lie between 0 and 23, got {self.night_hours}"
            )
        object.__setattr__(self, "night_hours", tuple(self.night_hours))


@dataclass(frozen=True)
class TopNLimits:
    """Row limits for the most anomalous transactions and the riskiest locations."""

    anomalies: int = 10
    locations: int = 15

    def __post_init__(self) -> None:
        if min(self.anomalies, self.locations) < 1:
            raise SettingsError("a list must have room for at least one entry")


DEFAULTS = Settings()
DEFAULT_TOP_N_LIMITS = TopNLimits()


def get_skew_threshold(spark: SparkSession) -> int:
    """Return the row count above which a group is treated as skewed and split across tasks."""
    return int(spark.conf.get(GROUP_ROWS_KEY, "50000"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum on-disk size, in bytes, for broadcasting a lookup table."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(16 * 2**20)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
