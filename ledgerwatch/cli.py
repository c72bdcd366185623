"""Command-line interface. Each subcommand is a thin wrapper that passes its arguments to a job."""

from __future__ import annotations

import logging
import sys
from argparse import ArgumentParser, Namespace, RawTextHelpFormatter
from collections.abc import Callable, Sequence
from dataclasses import fields
from typing import Any

from pyspark.sql import SparkSession

from ledgerwatch.functions.risk import FLAGGED_LEVELS
from ledgerwatch.operators.statistics import describe
from ledgerwatch.plans import (
    dashboard,
    detect,
    features,
    foreign,
    incremental,
    ingest,
    phases,
    prepare,
    reports,
    retrain,
    scoring,
)
from ledgerwatch.queries.catalogue import QUERIES
from ledgerwatch.schema import FEATURES, SchemaError, require_columns
from ledgerwatch.session import get_cli_session
from ledgerwatch.settings import (
    DEFAULTS,
    DEFAULT_TOP_N_LIMITS,
    TopNLimits,
    Settings,
    SettingsError,
)
from ledgerwatch.sources.batch_tables import open_tables
from ledgerwatch.sources.csv_files import write_csv
from ledgerwatch.sources.exports import Export
from ledgerwatch.sources.tables import read_output, write_table
from ledgerwatch.streaming import alerts, intake, monitors
from ledgerwatch.streaming.scoring import ForestRefresh, ForestScoring

Command = Callable[[SparkSession, Namespace], None]
ArgumentSpecs = dict[str, dict[str, Any]]

INCREMENTAL_JOBS = {
    "merge": incremental.MergeFeed,
    "corrections": incremental.UpsertCorrections,
    "baselines": incremental.UpdateBaselines,
    "daily-spend": incremental.RefreshDailySpend,
    "velocity": incremental.RepairVelocity,
}

# Maps each streaming job name to its class and required CLI options.
STREAM_JOBS = {
    "clean": (monitors.CleanTransactions, ["ledger"]),
    "quality": (monitors.FeedQuality, []),
    "daily-spend": (monitors.DailySpend, []),
    "bursts": (monitors.BurstWindows, []),
    "velocity": (monitors.Velocity, []),
    "zscore-alerts": (alerts.ZscoreAlerts, ["ledger"]),
    "heatmap": (alerts.BaselineHeatmap, ["ledger"]),
    "scoring": (ForestScoring, ["ledger", "model"]),
    "refresh": (ForestRefresh, ["ledger", "model"]),
    "uploads": (intake.UploadIngestion, []),
}

_TIMESTAMP_PATTERN_ARGS: ArgumentSpecs = {
    "--timestamp-pattern": {
        "help": "a Spark datetime pattern for the dates, such as dd.MM.yyyy"
    },
}
_EXPORT_ARGS: ArgumentSpecs = {
    "export": {
        "help": "a CSV file, a folder of CSV files, or a Parquet table of text columns"
    },
    **_TIMESTAMP_PATTERN_ARGS,
}
_TOP_ANOMALIES_ARGS: ArgumentSpecs = {
    "--top-anomalies": {
        "dest": "anomalies",
        "type": int,
        "default": DEFAULT_TOP_N_LIMITS.anomalies,
        "help": "how many of the most anomalous transactions are listed (default: %(default)s)",
    },
}
_TOP_LOCATIONS_ARGS: ArgumentSpecs = {
    "--top-locations": {
        "dest": "locations",
        "type": int,
        "default": DEFAULT_TOP_N_LIMITS.locations,
        "help": "how many locations the chart shows (default: %(default)s)",
    },
}
_THRESHOLD_ARGS: ArgumentSpecs = {
    "--contamination": {
        "type": float,
        "default": DEFAULTS.contamination,
        "help": "share of the transactions that the forest flags (default: %(default)s)",
    },
    "--zscore-threshold": {
        "type": float,
        "default": DEFAULTS.zscore_threshold,
        "help": "standard deviations beyond which the rule fires (default: %(default)s)",
    },
}
_NIGHT_HOURS_ARGS: ArgumentSpecs = {
    "--night-hours": {
        "nargs": "*",
        "type": int,
        "default": DEFAULTS.night_hours,
        "metavar": "HOUR",
        "help": "hours that count as night (default: 22 to 6); none switches the feature off",
    },
}
_OUTPUT_ARGS: ArgumentSpecs = {"output": {"help": "where to write"}}
_LEDGER_ARGS: ArgumentSpecs = {
    "ledger": {"help": "a Parquet table of typed transactions"}
}
_RESULTS_ARGS: ArgumentSpecs = {"results": {"help": "the results that detection saved"}}
_SAVED_TABLE_ARGS: ArgumentSpecs = {
    "table": {"help": "a table that one of the jobs saved"}
}
_UPLOADS_ARGS: ArgumentSpecs = {
    "uploads": {"help": "a CSV file, a folder of them, or a table of uploads"}
}

_commands: dict[str, tuple[Command, ArgumentSpecs]] = {}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return the exit code: 0 on success, 1 for invalid input or settings."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ledgerwatch").setLevel(logging.INFO)
    try:
        args.run(get_cli_session(), args)
    except (FileExistsError, FileNotFoundError, SchemaError, SettingsError) as error:
        print(f"ledgerwatch: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "ledgerwatch", description="Find unusual transactions with Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _commands.items():
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=RawTextHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        for argument, options in arguments.items():
            subparser.add_argument(argument, **options)
    return parser


def _register_command(
    name: str, arguments: ArgumentSpecs
) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _commands[name] = (handler, arguments)
        return handler

    return register


def _export_from_args(args: Namespace) -> Export:
    return Export(args.export, args.timestamp_pattern)


def _settings_from_args[T](args: Namespace, settings_cls: type[T] = Settings) -> T:
    provided_fields = (
        field.name for field in fields(settings_cls) if field.name in args
    )
    return settings_cls(**{name: getattr(args, name) for name in provided_fields})


_PHASE_ARGS: ArgumentSpecs = {"--only": {"choices": phases.PHASES}}


@_register_command(
    "run",
    _EXPORT_ARGS
    | _OUTPUT_ARGS
    | _THRESHOLD_ARGS
    | _NIGHT_HOURS_ARGS
    | _TOP_ANOMALIES_ARGS
    | _TOP_LOCATIONS_ARGS
    | _PHASE_ARGS,
)
def _run(spark: SparkSession, args: Namespace) -> None:
    """Run all phases on a raw export, skipping those already completed."""
    top_n_limits = _settings_from_args(args, TopNLimits)
    phases.run(
        spark,
        _export_from_args(args),
        args.output,
        _settings_from_args(args),
        args.only,
        top_n_limits,
    )


@_register_command("profile", _EXPORT_ARGS)
def _profile(spark: SparkSession, args: Namespace) -> None:
    """Profile the values in each column of a raw export."""
    prepare.profile_export(spark, _export_from_args(args)).show(1000, truncate=False)


@_register_command("prepare", _EXPORT_ARGS | _OUTPUT_ARGS | _NIGHT_HOURS_ARGS)
def _prepare(spark: SparkSession, args: Namespace) -> None:
    """Clean a raw export and add calendar fields and account baselines."""
    prepare.run(spark, _export_from_args(args), args.output, _settings_from_args(args))


@_register_command("quarantine", _EXPORT_ARGS | _OUTPUT_ARGS)
def _quarantine(spark: SparkSession, args: Namespace) -> None:
    """Save the rejected rows of a raw export, by rejection reason."""
    prepare.quarantine(spark, _export_from_args(args), args.output)


@_register_command("features", _LEDGER_ARGS | _OUTPUT_ARGS | _NIGHT_HOURS_ARGS)
def _features(spark: SparkSession, args: Namespace) -> None:
    """Build the feature table and fit the scaler."""
    table_path = f"{args.output}/features"
    model_dir = f"{args.output}/model"
    features.run(spark, args.ledger, table_path, model_dir, _settings_from_args(args))


@_register_command(
    "detect", _LEDGER_ARGS | _OUTPUT_ARGS | _THRESHOLD_ARGS | _NIGHT_HOURS_ARGS
)
def _detect(spark: SparkSession, args: Namespace) -> None:
    """Assign a risk level to every transaction and save the features, model and results."""
    detect.run(
        spark,
        args.ledger,
        args.output,
        _settings_from_args(args),
        _settings_from_args(args, TopNLimits),
    )


@_register_command("reports", _RESULTS_ARGS | _OUTPUT_ARGS)
def _reports(spark: SparkSession, args: Namespace) -> None:
    """Write the report table for each chart."""
    reports.run(
        spark, args.results, args.output, _settings_from_args(args, TopNLimits)
    ).show(truncate=False)


@_register_command("describe", _SAVED_TABLE_ARGS)
def _describe(spark: SparkSession, args: Namespace) -> None:
    """Show summary statistics of a feature table or a prepared export."""
    df = read_output(spark, args.table)
    columns = (
        FEATURES if set(FEATURES) <= set(df.columns) else prepare.DESCRIBED_COLUMNS
    )
    describe(require_columns(df, columns), columns).show(truncate=False)


@_register_command("to-csv", _SAVED_TABLE_ARGS | _OUTPUT_ARGS)
def _to_csv(spark: SparkSession, args: Namespace) -> None:
    """Export a saved table as CSV files."""
    write_csv(read_output(spark, args.table), args.output)


_RISK_LEVEL_ARGS: ArgumentSpecs = {
    "--levels": {"nargs": "+", "choices": FLAGGED_LEVELS, "default": FLAGGED_LEVELS},
}


@_register_command("review-list", _RESULTS_ARGS | _OUTPUT_ARGS | _RISK_LEVEL_ARGS)
def _review_list(spark: SparkSession, args: Namespace) -> None:
    """Export the flagged transactions as CSV, most anomalous first."""
    detect.export_review_list(
        read_output(spark, args.results), args.output, args.levels
    )


@_register_command("ingest", _UPLOADS_ARGS | _OUTPUT_ARGS)
def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Load uploaded CSV files into one typed table, quarantining invalid files."""
    ingest.run(spark, args.uploads, args.output)


_REQUESTS_ARGS: ArgumentSpecs = {
    "--requests": {"help": "a table of requests, each with its own settings"}
}


@_register_command(
    "dashboard",
    _UPLOADS_ARGS
    | _OUTPUT_ARGS
    | _THRESHOLD_ARGS
    | _REQUESTS_ARGS
    | _TIMESTAMP_PATTERN_ARGS,
)
def _dashboard(spark: SparkSession, args: Namespace) -> None:
    """Analyse each uploaded file independently and write metrics, charts and downloads."""
    pattern = args.timestamp_pattern
    if args.requests:
        analysis = dashboard.run(
            spark, args.uploads, args.requests, args.output, pattern
        )
    else:
        thresholds = args.contamination, args.zscore_threshold
        analysis = dashboard.run_on_files(
            spark, args.uploads, args.output, *thresholds, pattern
        )
    analysis.export_downloads()
    analysis.publish_charts().show()


@_register_command(
    "foreign", _UPLOADS_ARGS | _OUTPUT_ARGS | _THRESHOLD_ARGS | _TIMESTAMP_PATTERN_ARGS
)
def _analyse_external_files(spark: SparkSession, args: Namespace) -> None:
    """Analyse files from external systems, with per-file date formats and extra columns kept."""
    result = foreign.run(
        spark,
        args.uploads,
        args.output,
        _settings_from_args(args),
        args.timestamp_pattern,
    )
    result.files.show()


_FEED_ARGS: ArgumentSpecs = {"feed": {"help": "a Parquet table of deliveries"}}


@_register_command(
    "retrain",
    _LEDGER_ARGS
    | _FEED_ARGS
    | _RESULTS_ARGS
    | _OUTPUT_ARGS
    | _THRESHOLD_ARGS
    | _NIGHT_HOURS_ARGS
    | _TOP_ANOMALIES_ARGS
    | _TOP_LOCATIONS_ARGS,
)
def _retrain(spark: SparkSession, args: Namespace) -> None:
    """Apply feed corrections to the ledger, rerun the pipeline and publish a new release."""
    paths = args.ledger, args.feed, args.results, args.output
    print(
        retrain.run(
            spark,
            *paths,
            _settings_from_args(args),
            _settings_from_args(args, TopNLimits),
        ).folder
    )


_FEED_AND_MODEL_ARGS: ArgumentSpecs = {
    **_FEED_ARGS,
    "model": {"help": "the model folder that detection saved for the ledger"},
    "--start-from": {"help": "the ledger's results, to keep all verdicts in one table"},
}


@_register_command("score", _LEDGER_ARGS | _FEED_AND_MODEL_ARGS | _OUTPUT_ARGS)
def _score(spark: SparkSession, args: Namespace) -> None:
    """Score new feed records with a saved model."""
    scoring.score_feed(
        spark, args.feed, args.ledger, args.model, args.output, args.start_from
    )


_BATCHES_ARGS: ArgumentSpecs = {
    "batches": {"nargs": "+", "help": "Parquet deliveries, earliest first"}
}


@_register_command(
    "load",
    {"job": {"choices": INCREMENTAL_JOBS}}
    | _LEDGER_ARGS
    | _OUTPUT_ARGS
    | _BATCHES_ARGS,
)
def _load(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load feed batches into a stored table, skipping those already loaded."""
    INCREMENTAL_JOBS[args.job](spark, args.output, args.ledger).load(args.batches)


_STREAM_ARGS: ArgumentSpecs = {
    "job": {"choices": STREAM_JOBS},
    "inbox": {"help": "the folder in which Parquet files arrive"},
    "--ledger": {"help": "the posted ledger, for the jobs that start from it"},
    "--model": {"help": "a saved model, for the jobs that score with one"},
    "--every": {
        "help": "keep running and look for files this often, such as '1 minute'"
    },
}


@_register_command("stream", _STREAM_ARGS | _OUTPUT_ARGS)
def _stream(spark: SparkSession, args: Namespace) -> None:
    """Start or resume a streaming job."""
    job_cls, required_options = STREAM_JOBS[args.job]
    if missing := [
        f"--{option}" for option in required_options if not getattr(args, option)
    ]:
        raise SettingsError(f"the job {args.job} needs {' and '.join(missing)}")
    job = job_cls(
        spark, args.output, *(getattr(args, option) for option in required_options)
    )
    job.start(args.inbox, args.every).awaitTermination()


@_register_command(
    "compact", {"folder": {"help": "the output of a load, stream or score command"}}
)
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact each table's batches into a snapshot. Safe to use while the job is running."""
    for table in open_tables(spark, args.folder):
        if batch_id := table.compact():
            print(
                f"{table.path}: snapshot={batch_id} replaces all folders up to batch={batch_id}"
            )


_QUERY_HELP = "\n".join(
    f"{name}\n    {query.__doc__}" for name, query in QUERIES.items()
)
_QUERY_ARGS: ArgumentSpecs = {
    "name": {
        "choices": QUERIES,
        "metavar": "name",
        "help": _QUERY_HELP.replace("%", "%%"),
    },
    "tables": {"help": "the folder that holds the tables"},
    "--output": {
        "help": "save the whole result here instead of showing its first rows"
    },
}


@_register_command("query", _QUERY_ARGS)
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query against a directory of tables."""
    result_df = QUERIES[args.name](spark, args.tables)
    if args.output:
        write_table(result_df, args.output)
    else:
        result_df.show()
