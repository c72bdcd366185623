"""Resumable end-to-end pipeline, from the raw export to the reports."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from ledgerwatch.plans import detect, features, prepare, reports
from ledgerwatch.plans.models import ModelRegistry
from ledgerwatch.settings import (
    DEFAULTS,
    DEFAULT_TOP_N_LIMITS,
    TopNLimits,
    Settings,
    SettingsError,
)
from ledgerwatch.sources import files
from ledgerwatch.sources.exports import Export
from ledgerwatch.sources.journal import Journal
from ledgerwatch.sources.versions import VersionStore
from ledgerwatch.workspace import run_concurrently, scratch_scope

log = logging.getLogger(__name__)

PHASES = ("prepare", "features", "detect", "reports")


@dataclass(frozen=True)
class _Phase:
    """A pipeline phase, its outputs and the parameters that affect them."""

    run: Callable[[], object]
    tables: Sequence[str]
    parameters: object = None
    versions: VersionStore | None = None

    def is_saved(self, spark: SparkSession) -> bool:
        is_published = self.versions is None or self.versions.exist()
        return is_published and all(
            files.is_complete(spark, table) for table in self.tables
        )


def run(
    spark: SparkSession,
    export: Export,
    output: str,
    settings: Settings = DEFAULTS,
    only: str | None = None,
    lengths: TopNLimits = DEFAULT_TOP_N_LIMITS,
) -> list[str]:
    """Bring the tables in the output folder up to date and return the phases that ran.

    Each phase reads the previous phase's output. The journal records when a phase starts and, on
    completion, a hash of its input and settings. A phase counts as finished only if its last entry
    is a completion with a matching hash, so partial or stale output is never used downstream.

    Args:
        only: run only this phase, even if already finished. Upstream phases must be finished.
    """
    if only not in (None, *PHASES):
        raise SettingsError(f"the phases are {', '.join(PHASES)}; got {only!r}")
    export.check(spark)

    journal = Journal(spark, f"{output}/journal")
    upstream_version: str | int = files.fingerprint(spark, export.path)
    executed_phases = []
    for name, phase in zip(
        PHASES, _build_phases(spark, export, output, settings, lengths), strict=True
    ):
        digest = hashlib.sha256(
            repr((upstream_version, phase.parameters)).encode()
        ).hexdigest()
        completion_entry = f"{name}-finished-{digest[:16]}"
        entry_no = journal.last_number(starting_with=name)
        is_current = journal.entries.get(
            entry_no
        ) == completion_entry and phase.is_saved(spark)
        if is_current and name != only:
            log.info("phase %s is finished already", name)
        elif only not in (None, name):
            raise SettingsError(f"phase {only} needs phase {name} to be finished first")
        else:
            journal.add(f"{name}-started")
            with scratch_scope(spark):
                phase.run()
            entry_no = journal.add(completion_entry)
            executed_phases.append(name)
        if name == only:
            break
        upstream_version = entry_no
    return executed_phases


def _build_phases(
    spark: SparkSession,
    export: Export,
    output: str,
    settings: Settings,
    lengths: TopNLimits,
) -> list[_Phase]:
    prepared_path, features_path, model_path, results_path, reports_path = (
        f"{output}/{name}"
        for name in ("prepared", "features", "model", "results", "reports")
    )
    report_names = [*(report.name for report in reports.REPORTS), *reports.SUMMARIES]
    return [
        _Phase(
            lambda: prepare.run(spark, export, prepared_path, settings),
            tables=[prepared_path],
            parameters=(export.timestamp_pattern, settings.night_hours),
        ),
        _Phase(
            lambda: features.run(
                spark,
                prepared_path,
                features_path,
                model_path,
                settings,
                all_columns=True,
            ),
            tables=[features_path],
            versions=ModelRegistry(spark, model_path).statistics,
        ),
        _Phase(
            lambda: detect.score(
                spark, features_path, results_path, model_path, settings, lengths
            ),
            tables=[results_path],
            parameters=settings,
            versions=ModelRegistry(spark, model_path).detectors,
        ),
        _Phase(
            lambda: run_concurrently(
                spark,
                lambda: reports.run(spark, results_path, reports_path, lengths),
                lambda: reports.summarise(spark, results_path, reports_path, lengths),
            ),
            tables=[f"{reports_path}/{name}" for name in report_names],
            parameters=lengths,
        ),
    ]
