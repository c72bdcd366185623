"""Reports phase: build one table per chart and a run summary from the saved results."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.operators import charts, statistics
from ledgerwatch.operators.density import zscore_density
from ledgerwatch.operators.histograms import amount_histogram, amount_range
from ledgerwatch.operators.rankings import top_anomalies
from ledgerwatch.operators.summaries import risk_breakdown
from ledgerwatch.plans.prepare import DESCRIBED_COLUMNS
from ledgerwatch.schema import FEATURES, require_columns, get_row_id_column
from ledgerwatch.settings import DEFAULT_TOP_N_LIMITS, TopNLimits
from ledgerwatch.sources import files
from ledgerwatch.sources.tables import read_output, write_table
from ledgerwatch.workspace import (
    LookupTable,
    run_concurrently,
    materialize,
    compute_once,
    scratch_scope,
)

log = logging.getLogger(__name__)

SUMMARIES = ("statistics", "top_anomalies")

_REQUIRED_COLUMNS = (
    "transactiondate",
    "transactionamount",
    "zscore_flag",
    "combined_flag",
    "risk_level",
)


class ReportContext:
    """Detection results and the aggregates shared between charts, each computed once."""

    def __init__(self, results: DataFrame, lengths: TopNLimits) -> None:
        self.results, self.lengths = results, lengths
        self.spend = compute_once(
            lambda: LookupTable.store(charts.daily_spend(results))
        )
        self.amount_range = compute_once(lambda: amount_range(results))
        self.coefficients = compute_once(
            lambda: materialize(statistics.compute_chart_correlations(results))
        )


@dataclass(frozen=True)
class Report:
    """A chart table's name, build function and the optional columns it depends on.

    If ``needs_any`` is set, the chart is skipped unless at least one of its columns is present.
    """

    name: str
    build: Callable[[ReportContext], DataFrame]
    needs_any: tuple[str, ...] = ()


REPORTS = (
    Report("daily_spend", lambda ctx: ctx.spend().rows),
    Report(
        "anomaly_overlay_points",
        lambda ctx: charts.anomaly_overlay_points(ctx.results, spend=ctx.spend()),
    ),
    Report(
        "amount_histogram",
        lambda ctx: amount_histogram(ctx.results, known_range=ctx.amount_range()),
    ),
    Report(
        "summary_histogram",
        lambda ctx: amount_histogram(ctx.results, 40, ctx.amount_range()),
    ),
    Report(
        "risk_by_location",
        lambda ctx: charts.risk_by_location(ctx.results, ctx.lengths.locations),
        needs_any=("location",),
    ),
    Report("anomaly_heatmap", lambda ctx: charts.anomaly_heatmap(ctx.results)),
    Report(
        "zscore_density",
        lambda ctx: zscore_density(ctx.results, flag="combined_flag"),
        needs_any=("amount_zscore",),
    ),
    Report(
        "feature_correlation",
        lambda ctx: statistics.feature_correlation(ctx.coefficients()),
        needs_any=statistics.CORRELATED_COLUMNS[1:],
    ),
    Report(
        "flag_correlation", lambda ctx: statistics.flag_correlation(ctx.coefficients())
    ),
    Report("risk_breakdown", lambda ctx: risk_breakdown(ctx.results)),
)


def run(
    spark: SparkSession,
    results_path: str,
    output: str,
    lengths: TopNLimits = DEFAULT_TOP_N_LIMITS,
) -> DataFrame:
    """Overwrite the chart tables in the output folder and return their names and row counts.

    If a chart is skipped, any table it has from a previous run is truncated.
    """
    results_df = read_output(spark, results_path)
    require_columns(results_df, [get_row_id_column(results_df), *_REQUIRED_COLUMNS])
    ctx = ReportContext(results_df, lengths)
    runnable_reports = []
    for report in REPORTS:
        if report.needs_any and not set(report.needs_any) & set(results_df.columns):
            missing_columns = " or ".join(report.needs_any)
            log.warning(
                "skipping %s: the results have no %s", report.name, missing_columns
            )
            if files.is_complete(spark, path := f"{output}/{report.name}"):
                write_table(
                    spark.createDataFrame([], read_output(spark, path).schema), path
                )
        else:
            runnable_reports.append(report)

    def write_report(report: Report) -> int:
        return write_table(report.build(ctx), f"{output}/{report.name}").count()

    with scratch_scope(spark):
        tasks = (partial(write_report, report) for report in runnable_reports)
        n_results, *row_counts = run_concurrently(spark, results_df.count, *tasks)
    manifest = {
        "report": [report.name for report in runnable_reports],
        "n_rows": row_counts,
        "n_transactions": [n_results] * len(runnable_reports),
    }
    return spark.createDataFrame(pa.table(manifest))


def summarise(
    spark: SparkSession,
    results_path: str,
    output: str,
    lengths: TopNLimits = DEFAULT_TOP_N_LIMITS,
) -> None:
    """Write and log summary statistics for prepared columns and features, and the top anomalies."""
    results_df = read_output(spark, results_path)
    statistics_df = statistics.describe(
        results_df, list(dict.fromkeys([*DESCRIBED_COLUMNS, *FEATURES]))
    )
    summary_dfs = statistics_df, top_anomalies(results_df, lengths.anomalies)
    for name, summary_df in zip(SUMMARIES, summary_dfs, strict=True):
        for row in write_table(summary_df, f"{output}/{name}").collect():
            log.info("%s: %s", name, row.asDict())
