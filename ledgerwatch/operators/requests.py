"""Dashboard requests: run both detectors on an uploaded file with the user's two settings.

Each file is an independent dataset, but all files are processed by the same joins and windows, with
``content_hash`` added to every key. Features and raw scores don't depend on the settings, so they
are computed once per distinct file content, and each request only applies its own two thresholds.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.risk import risk_columns
from ledgerwatch.operators.features import features_by_scope
from ledgerwatch.operators.forest import score_within_groups
from ledgerwatch.operators.grouping import Grouping
from ledgerwatch.operators.quantiles import quantile_of_ranked
from ledgerwatch.operators.running import with_position
from ledgerwatch.operators.summaries import compute_kpi_summary
from ledgerwatch.operators.uploads import clean_records
from ledgerwatch.schema import REVIEW_COLUMNS
from ledgerwatch.settings import (
    CONTAMINATION_PERCENTS,
    DEFAULTS,
    ZSCORE_THRESHOLDS,
    Settings,
    get_shuffle_partitions,
)
from ledgerwatch.workspace import LookupTable, materialize

_RECORDS_PER_BLOCK = 64


def score_records(
    records: DataFrame, files: Grouping, settings: Settings = DEFAULTS
) -> DataFrame:
    """Clean the materialized, typed records of each file, and add features and raw scores.

    ``score_rank`` ranks a file's ``n_scored`` records by ascending score.
    """

    def materialize_if_hot(rows: DataFrame) -> DataFrame:
        """Materialize if any file is hot, since skew handling reads its input more than once."""
        return materialize(rows) if files.hot else rows

    features = features_by_scope(
        materialize_if_hot(clean_records(records, files)), files
    )
    scored = materialize_if_hot(
        score_within_groups(features, files.keys, "n_scored", settings)
    )
    return with_position(scored, files, ["raw_score", "record_no"], "score_rank")


def with_request_status(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Fill in default settings and add ``status``, ``reason``, ``content_hash`` and ``n_scored``.

    Statuses in order of precedence: bad_settings, bad_upload, no_rows, ok.

    Args:
        files: each ``upload_id`` with its ``content_hash``, ``file_status``, ``missing_names`` and
            ``n_scored``, which is null if nothing was scored.
    """
    defaults = {
        name: F.expr(f"coalesce({name}, {getattr(DEFAULTS, name)}D)")
        for name in ("contamination", "zscore_threshold")
    }
    min_rate = CONTAMINATION_PERCENTS[0] / 100
    max_rate = CONTAMINATION_PERCENTS[-1] / 100
    min_zscore = ZSCORE_THRESHOLDS[0]
    max_zscore = ZSCORE_THRESHOLDS[-1]
    status_expr = f"""
        CASE WHEN contamination NOT BETWEEN {min_rate}D AND {max_rate}D
               THEN array('bad_settings', 'contamination is not between {min_rate} and {max_rate}')
             WHEN zscore_threshold NOT BETWEEN {min_zscore}D AND {max_zscore}D
               THEN array('bad_settings', 'threshold is not between {min_zscore} and {max_zscore}')
             WHEN file_status IS NULL THEN array('bad_upload', 'unknown upload')
             WHEN file_status != 'ok'
               THEN array('bad_upload', concat_ws(': ', file_status, nullif(missing_names, '')))
             WHEN n_scored IS NULL THEN array('no_rows', 'no record has all the values it needs')
             ELSE array('ok', NULL)
        END"""
    return (
        Grouping(requests, ["upload_id"], "request_id")
        .join(requests.withColumns(defaults), LookupTable.store(files))
        .withColumns(
            {
                "status": F.expr(f"{status_expr}[0]"),
                "reason": F.expr(f"{status_expr}[1]"),
            }
        )
        .drop("file_status", "missing_names")
    )


def build_request_results(requests: DataFrame, scores: LookupTable) -> DataFrame:
    """Return one row with flags and a risk level per request and scored record of its file.

    Both sides of the join can be skewed: a huge file, or a file referenced by many requests. Each
    request is therefore exploded into small blocks of score ranks, and hot blocks are salted.

    Args:
        requests: materialized output of :func:`with_request_status`.
        scores: materialized output of :func:`score_records`, keyed by ``content_hash``.
    """
    accepted = requests.filter("status = 'ok'").selectExpr(
        "request_id",
        "upload_id",
        "content_hash",
        "n_scored",
        "contamination",
        "zscore_threshold",
    )
    block_no = f"(score_rank - 1) DIV {_RECORDS_PER_BLOCK} AS _block"
    score_blocks = replace(
        scores, rows=scores.rows.selectExpr("* EXCEPT (n_scored)", block_no)
    )
    request_blocks = materialize(
        accepted.join(_compute_cutoffs(accepted, score_blocks), "request_id")
        .selectExpr(
            "*",
            f"explode(sequence(0, (n_scored - 1) DIV {_RECORDS_PER_BLOCK})) AS _block",
        )
        .repartition(
            get_shuffle_partitions(requests.sparkSession), "request_id", "_block"
        )
    )
    return (
        Grouping(request_blocks, ["content_hash", "_block"], "request_id")
        .join(request_blocks, score_blocks, "inner")
        .withColumns(risk_columns("score_cutoff", "zscore_threshold"))
        .drop("_block", "n_scored", "score_cutoff")
    )


def request_kpis(requests: DataFrame, results: DataFrame) -> DataFrame:
    """Return each request's status and KPIs, with zero counts for failed requests."""
    statuses = requests.select("request_id", "upload_id", "status")
    kpis = statuses.join(
        compute_kpi_summary(results, ["request_id"]), "request_id", "left"
    )
    return kpis.fillna(0, [name for name in kpis.columns if name.startswith("n_")])


def build_download_rows(requests: DataFrame, results: DataFrame) -> DataFrame:
    """Return each request's flagged records that match its ``risk_filter``, ranked by score."""
    flagged = results.filter("combined_flag = 1")
    by_request = Grouping(flagged, ["request_id"], "record_no")
    filters = LookupTable.store(requests.select("request_id", "risk_filter"))
    filtered = (
        by_request.join(flagged, filters, "inner")
        .filter("risk_filter IS NULL OR array_contains(risk_filter, risk_level)")
        .selectExpr("request_id", "record_no", *REVIEW_COLUMNS, "if_score")
    )
    ranked = with_position(filtered, by_request, ["if_score", "record_no"], "rank_no")
    return ranked.selectExpr(
        "request_id", "record_no", "rank_no", *REVIEW_COLUMNS, "if_score"
    )


def _compute_cutoffs(requests: DataFrame, scores: LookupTable) -> DataFrame:
    """Compute each request's cutoff from the scores adjacent to its contamination quantile."""
    nearest = "bigint(contamination * (n_scored - 1))"
    probes = requests.selectExpr(
        "*", f"explode(sequence({nearest}, {nearest} + 2)) AS score_rank"
    )
    ranked = (
        Grouping(probes, ["content_hash", "score_rank"], "request_id")
        .join(probes, scores, "inner")
        .selectExpr("*", "score_rank AS value_rank", "n_scored AS n_values")
    )
    return quantile_of_ranked(
        ranked, ["request_id"], "raw_score", "contamination", "score_cutoff"
    )
