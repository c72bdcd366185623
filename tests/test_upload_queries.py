"""Test upload and dashboard queries against a reference that processes each file independently."""

import numpy as np
import pandas as pd
import pytest

from ledgerwatch.queries import export, uploads
from ledgerwatch.queries.catalogue import discover_queries
from ledgerwatch.schema import FEATURES, IMPUTED_COLUMNS
from tests import brute_force, sample_tables
from tests.support import assert_frames_equal, run_sql

CSV_TEXTS = {row["upload_id"]: row["csv_text"] for row in sample_tables.uploads()}
VALIDATION_RESULTS = {
    upload_id: brute_force.check_file(text) for upload_id, text in CSV_TEXTS.items()
}
RECORDS = {
    upload_id: brute_force.parse_typed_records(CSV_TEXTS[upload_id])
    for upload_id in CSV_TEXTS
    if VALIDATION_RESULTS[upload_id]["status"] == "ok"
}
REQUESTS = {row["request_id"]: row for row in sample_tables.requests()}
DISTRIBUTED_QUERIES = [uploads.upload_cleaning_report, uploads.export_flagged_downloads]


@pytest.fixture(scope="module", autouse=True)
def started(answers, cramped_answers):
    answers.start([*discover_queries(uploads), export.run_all_phases])
    cramped_answers.start(DISTRIBUTED_QUERIES)


def get_request_settings(request):
    return request["contamination"] or 0.05, request["zscore_threshold"] or 3.0


def status_of(request):
    contamination, threshold = get_request_settings(request)
    if not (0.01 <= contamination <= 0.2 and 1 <= threshold <= 5):
        return "bad_settings"
    if request["upload_id"] not in RECORDS:
        return "bad_upload"
    cleaned_df = brute_force.cleaned(RECORDS[request["upload_id"]])
    return "no_rows" if cleaned_df.dropna(subset=list(IMPUTED_COLUMNS)).empty else "ok"


def with_features(df, row_id_col):
    df = brute_force.velocity(df, ["transactiondate", row_id_col]).sort_values(
        row_id_col
    )
    timestamps = df.transactiondate.dt
    account_means = df.groupby("accountid").transactionamount.mean()
    return df.assign(
        hour=timestamps.hour,
        day_of_week=timestamps.weekday,
        is_weekend=timestamps.weekday > 4,
        is_night=~timestamps.hour.between(7, 21),
        amount_to_mean_ratio=df.transactionamount / df.accountid.map(account_means),
        is_debit=df.transactiontype == "Debit",
        location_freq=df.location.map(df.location.value_counts(normalize=True)).fillna(
            0
        ),
    )


def test_sample_data_covers_all_statuses():
    statuses = {"empty", "malformed", "duplicate_header", "missing_columns", "ok"}
    assert {result["status"] for result in VALIDATION_RESULTS.values()} == statuses
    assert set(map(status_of, REQUESTS.values())) == {
        "bad_settings",
        "bad_upload",
        "no_rows",
        "ok",
    }


def test_validation(answers):
    expected = pd.DataFrame(
        {"upload_id": upload_id, **result}
        for upload_id, result in VALIDATION_RESULTS.items()
    )
    assert_frames_equal(answers(uploads.validate_uploads), expected)


def test_ingested_records(answers):
    expected = pd.concat(
        df.assign(upload_id=upload_id) for upload_id, df in RECORDS.items()
    )
    assert_frames_equal(answers(uploads.ingest_csv_uploads), expected)


def test_cleaning_report(answers):
    report = answers(uploads.upload_cleaning_report)
    expected = []
    for upload_id, records in RECORDS.items():
        valid_df, cleaned_df = brute_force.filter_valid_rows(
            records
        ), brute_force.cleaned(records)
        counts = (
            len(records),
            len(records) - len(valid_df),
            len(valid_df) - len(cleaned_df),
            len(cleaned_df),
        )
        medians = [
            valid_df[column].dropna().quantile(0.5) for column in IMPUTED_COLUMNS
        ]
        null_counts = valid_df[list(IMPUTED_COLUMNS)].isna().sum()
        expected.append(
            (upload_id, *counts, null_counts[~np.isnan(medians)].sum(), *medians)
        )
    assert_frames_equal(report, pd.DataFrame(expected, columns=report.columns))


def test_each_request_uses_its_own_upload_and_settings(answers):
    results = answers(uploads.analyse_uploads).sort_values("record_no")
    valid_request_ids = {
        request_id
        for request_id, request in REQUESTS.items()
        if status_of(request) == "ok"
    }
    assert set(results.request_id) == valid_request_ids
    for (request_id, upload_id), request_df in results.groupby(
        ["request_id", "upload_id"]
    ):
        contamination, threshold = get_request_settings(REQUESTS[request_id])
        expected = with_features(
            brute_force.cleaned(RECORDS[upload_id]), "record_no"
        ).assign(
            request_id=request_id,
            upload_id=upload_id,
            raw_score=request_df.raw_score.to_numpy(),
        )
        cutoff = brute_force.cutoff(request_df.raw_score, contamination)
        assert_frames_equal(
            request_df,
            brute_force.assign_risk_levels(expected, cutoff, threshold)[
                request_df.columns
            ],
        )


def test_isolation_forest_is_trained_per_file(answers):
    results = answers(uploads.analyse_uploads)
    scores = results.groupby([results.upload_id.map(CSV_TEXTS), "record_no"]).raw_score
    assert set(scores.nunique()) == {1}
    assert list(scores.first()[CSV_TEXTS[5]]) == [-0.5]
    for upload_id in (1, 2):
        features = with_features(brute_force.cleaned(RECORDS[upload_id]), "record_no")[
            list(FEATURES)
        ]
        error = scores.first()[CSV_TEXTS[upload_id]] - brute_force.large_forest_scores(
            features
        )
        assert (error.abs() < 0.05).mean() >= 0.99


def test_dashboard_kpis_per_request(answers):
    kpis = answers(uploads.upload_dashboard_kpis)
    results = answers(uploads.analyse_uploads)
    expected = []
    for request_id, request in REQUESTS.items():
        request_df = results[results.request_id == request_id]
        high, medium, normal = (
            request_df.risk_level == level for level in ("High", "Medium", "Normal")
        )
        counts = (
            len(request_df),
            request_df.zscore_flag.sum(),
            high.sum(),
            medium.sum(),
            normal.sum(),
        )
        means = (
            100 * high.mean(),
            100 * medium.mean(),
            request_df.transactionamount.mean(),
        )
        expected.append(
            (request_id, request["upload_id"], status_of(request), *counts, *means)
        )
    assert_frames_equal(kpis, pd.DataFrame(expected, columns=kpis.columns))


def test_downloads_are_filtered_by_risk_level_and_ranked_by_score(answers):
    downloads = answers(uploads.export_flagged_downloads)
    expected = []
    for request_id, request_df in answers(uploads.analyse_uploads).groupby(
        "request_id"
    ):
        levels = REQUESTS[request_id]["risk_filter"]
        filtered_df = request_df[
            request_df.risk_level.isin(["High", "Medium"] if levels is None else levels)
        ]
        risk_df = filtered_df[["request_id", "record_no", "risk_level", "if_score"]]
        cleaned_df = brute_force.cleaned(RECORDS[REQUESTS[request_id]["upload_id"]])
        ranked_df = risk_df.merge(cleaned_df).sort_values(["if_score", "record_no"])
        expected.append(ranked_df.assign(rank_no=range(1, len(ranked_df) + 1)))
    assert_frames_equal(downloads, pd.concat(expected)[downloads.columns])


def test_intake_maps_duplicates_to_earliest_upload(answers):
    intake = answers(uploads.stream_upload_intake)
    expected = []
    first_id_by_content = {None: None}
    for upload in sorted(sample_tables.uploads(), key=lambda row: row["uploaded_at"]):
        upload_id = upload["upload_id"]
        counts = [None] * 3
        if upload_id in RECORDS:
            cleaned_df = brute_force.cleaned(RECORDS[upload_id])
            counts = (
                len(cleaned_df),
                cleaned_df.accountid.nunique(),
                (cleaned_df.amount_zscore.abs() > 3).sum(),
            )
        expected.append(
            (
                upload_id,
                VALIDATION_RESULTS[upload_id]["status"],
                first_id_by_content.setdefault(CSV_TEXTS[upload_id], upload_id),
                *counts,
            )
        )
    assert first_id_by_content[CSV_TEXTS[1]] == 4
    assert_frames_equal(intake, pd.DataFrame(expected, columns=intake.columns))


@pytest.mark.parametrize("query", DISTRIBUTED_QUERIES)
def test_skew_handling_preserves_results(answers, cramped_answers, query):
    assert_frames_equal(cramped_answers(query), answers(query))


def test_export_runs_same_pipeline_phases_as_upload(answers, sample_dir):
    results = answers(export.run_all_phases).sort_values("row_no")
    features = with_features(
        run_sql(export.PREPARED_TRANSACTIONS_SQL, sample_dir), "row_no"
    )
    error = results.raw_score - brute_force.large_forest_scores(
        features[list(FEATURES)]
    )
    assert (error.abs() < 0.05).mean() >= 0.99
    scored_df = features.assign(raw_score=results.raw_score.to_numpy())
    expected = brute_force.assign_risk_levels(
        scored_df, brute_force.cutoff(scored_df.raw_score, 0.05)
    )
    assert_frames_equal(results, expected[results.columns])
