"""End-to-end tests for batch job outputs, reported metrics and resume behaviour."""

import csv
import re
from random import Random

import pytest

from ledgerwatch import Settings
from ledgerwatch.plans import (
    dashboard,
    detect,
    features,
    foreign,
    ingest,
    phases,
    prepare,
    reports,
)
from ledgerwatch.schema import FEATURES, REVIEW_COLUMNS, PREDICTION_COLUMNS
from ledgerwatch.settings import SettingsError
from ledgerwatch.sources.batch_tables import AppendTable
from ledgerwatch.sources.exports import Export
from ledgerwatch.sources.tables import read_output, write_table
from tests.sample_tables import (
    HEADER,
    LEDGER_ARROW_SCHEMA,
    csv_text,
    generate_raw_records,
    make_transaction,
    write,
)
from tests.support import assert_frames_equal, to_pandas, collect_values

# Synthetic export with one data quality issue in almost every record.
DIRTY_EXPORT = f"""{",".join(HEADER[:9])},Card.Holder `Name`
T1,B,10,2024-01-01 23:00:00, debit ,X,30,1,100,Ana
T2,A,20,2024-01-06 03:00:00,CREDIT,Y,,1,200,NA
T3,B,30,2024-01-08 23:00:00,Debit,X,50,,300,Bo
T3,B,99,2024-01-08 23:00:00,Debit,X,70,9,300,Cy
T4,B,abc,2024-01-09 00:00:00,Debit,X,10,1,300,Di
T5,,5,2024-01-09 00:00:00,Debit,X,10,1,300,Ed
T6,B,50,2024-01-08 23:00:00,atm-debit,,90,1
T7,B,70,bad,Debit,X,10,1,300,Flo
"""
EXTRA_COLUMN = "card.holder_`name`"


@pytest.fixture(scope="module")
def export(tmp_path_factory):
    path = tmp_path_factory.mktemp("export") / "export.csv"
    path.write_text(DIRTY_EXPORT)
    return Export(path)


@pytest.fixture(scope="module")
def detected(spark, ledger_path, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("detected")
    detect.run(
        spark, ledger_path, output_dir, Settings(contamination=0.1, zscore_threshold=2)
    )
    return output_dir


def stop(*_):
    raise InterruptedError


def test_prepare_computes_medians_before_deduplication(spark, export, tmp_path):
    result = prepare.run(spark, export, tmp_path / "prepared")
    assert (result.raw_rows, result.dropped_core, result.duplicates_removed) == (
        8,
        3,
        1,
    )
    assert result.medians == {
        "transactionduration": 60,
        "loginattempts": 1,
        "accountbalance": 250,
    }
    columns = (
        "transactiontype",
        "transactionduration",
        "accountbalance",
        "amount_zscore",
    )
    assert collect_values(result.table, "row_no", *columns, EXTRA_COLUMN) == [
        (1, "Debit", 30, 100, -1, "Ana"),
        (2, "Credit", 60, 200, 0, None),
        (3, "Debit", 50, 300, 0, "Bo"),
        (7, "Atm-Debit", 90, 250, 1, None),
    ]


def test_quarantine_writes_full_rows_partitioned_by_reason(spark, export, tmp_path):
    rejected_df = prepare.quarantine(spark, export, tmp_path)
    assert collect_values(
        rejected_df, "reason", "kept_row_no", "transactionamount", EXTRA_COLUMN
    ) == [
        ("repeated_id", 3, "99", "Cy"),
        ("no_amount", None, "abc", "Di"),
        ("no_account", None, "5", "Ed"),
        ("no_date", None, "70", "Flo"),
    ]
    assert (tmp_path / "reason=no_date").is_dir()


def test_pipeline_resumes_from_first_incomplete_phase(
    spark, export, tmp_path, monkeypatch
):
    monkeypatch.setattr(reports, "REPORTS", reports.REPORTS[:2])
    with pytest.raises(SettingsError, match="needs phase prepare"):
        phases.run(spark, export, tmp_path, only="detect")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(detect, "score", stop)
        phases.run(spark, export, tmp_path)

    assert phases.run(spark, export, tmp_path) == ["detect", "reports"]
    assert phases.run(spark, export, tmp_path) == []
    baseline = to_pandas(read_output(spark, tmp_path / "results"))
    assert sorted(baseline[EXTRA_COLUMN].dropna()) == ["Ana", "Bo"]

    (tmp_path / "results" / "_SUCCESS").unlink()
    assert phases.run(spark, export, tmp_path) == ["detect", "reports"]
    assert_frames_equal(to_pandas(read_output(spark, tmp_path / "results")), baseline)
    assert phases.run(spark, export, tmp_path, only="reports") == ["reports"]
    assert phases.run(spark, export, tmp_path, Settings(0.2)) == ["detect", "reports"]


def test_all_null_feature_column_drops_every_row(spark, tmp_path):
    rows = [make_transaction(i, loginattempts=None) for i in range(3)]
    input_path = write(tmp_path / "ledger.parquet", rows, LEDGER_ARROW_SCHEMA)
    result = features.run(spark, input_path, tmp_path / "features", tmp_path / "model")
    assert result.table.isEmpty() and result.dropped_for_null_features == 3


def test_results_preserve_columns_and_respect_settings(spark, detected):
    results = to_pandas(read_output(spark, detected / "results"))
    assert set(results) >= {
        *LEDGER_ARROW_SCHEMA.names,
        *FEATURES,
        *PREDICTION_COLUMNS,
        "acct_mean",
        "day_name",
    }
    assert results.if_flag.mean() == pytest.approx(0.1, abs=0.002)
    assert (results.zscore_flag == (results.amount_zscore.abs() > 2)).all()


def test_review_list_is_sorted_by_rank_across_part_files(spark, detected, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    results_df = read_output(session, detected / "results")
    detect.export_review_list(results_df, tmp_path, levels=["Medium"])
    paths = sorted(tmp_path.glob("*.csv"))
    rows = [
        row
        for path in paths
        for row in csv.DictReader(path.read_text().splitlines(True))
    ]
    assert len(paths) > 1 and tuple(rows[0]) == REVIEW_COLUMNS
    expected = collect_values(
        results_df.where("risk_level = 'Medium'"), "transactionid", by="if_score"
    )
    assert [int(row["transactionid"]) for row in rows] == expected


def test_reports_skip_charts_with_missing_columns(spark, detected, tmp_path, caplog):
    with pytest.raises(FileNotFoundError, match="no finished table"):
        reports.run(spark, tmp_path / "results", tmp_path)
    results_df = read_output(spark, detected / "results").drop(
        "location", "amount_zscore"
    )
    write_table(results_df, tmp_path / "results")
    write_table(spark.range(3), tmp_path / "risk_by_location")
    published = to_pandas(reports.run(spark, tmp_path / "results", tmp_path)).set_index(
        "report"
    )
    assert len(published) == 8 and published.n_rows["feature_correlation"] == 28
    assert (
        "skipping risk_by_location" in caplog.text
        and "skipping zscore_density" in caplog.text
    )
    assert read_output(spark, tmp_path / "risk_by_location").isEmpty()


@pytest.fixture
def inbox(tmp_path):
    inbox_dir = tmp_path / "inbox"
    inbox_dir.mkdir()
    (inbox_dir / "good.csv").write_text(DIRTY_EXPORT)
    (inbox_dir / "bad.csv").write_text("Location,AccountID\n")
    return inbox_dir


def test_file_ingestion_is_idempotent(spark, inbox, tmp_path):
    assert ingest.run(spark, inbox, tmp_path).count() == 8
    records = generate_raw_records(Random(0), 5)
    (inbox / "later.csv").write_text(csv_text(records))
    assert ingest.run(spark, inbox, tmp_path).count() == 8 + len(records)
    (rejected,) = AppendTable(spark, tmp_path / "quarantine").read().collect()
    assert (rejected.file_name, rejected.reason) == ("bad.csv", "missing_columns")


def test_cached_scores_are_reused_when_settings_change(
    spark, inbox, tmp_path, monkeypatch
):
    first_run = dashboard.run_on_files(spark, inbox, tmp_path)
    bad, good = collect_values(first_run.requests, "status", "reason", by="file_name")
    assert good == ("ok", None)
    assert bad[0] == "bad_upload" and bad[1].startswith(
        "missing_columns: accountbalance"
    )
    scores = collect_values(first_run.results, "raw_score")

    monkeypatch.setattr(dashboard, "score_records", stop)
    second_run = dashboard.run_on_files(spark, inbox / "good.csv", tmp_path, 0.2, 1.0)
    assert collect_values(second_run.results, "raw_score") == scores
    assert set(collect_values(second_run.results, "contamination")) == {0.2}


def test_failed_rerun_clears_stale_download(spark, inbox, tmp_path):
    line_counts = []
    for contamination in (0.2, 0.3):
        analysis = dashboard.run_on_files(
            spark, inbox / "good.csv", tmp_path, contamination
        )
        analysis.export_downloads()
        (download,) = tmp_path.glob("downloads/*/*.csv")
        line_counts.append(len(download.read_text().splitlines()))
    assert line_counts == [2, 1]


def test_upload_uses_custom_timestamp_pattern_and_preserves_extra_columns(
    spark, tmp_path
):
    path = tmp_path / "days.csv"
    path.write_text(re.sub(r" \d\d:00:00", "", DIRTY_EXPORT))
    default_run = dashboard.run_on_files(spark, path, tmp_path)
    assert collect_values(default_run.requests, "status", by="file_name") == ["no_rows"]
    custom_run = dashboard.run_on_files(
        spark, path, tmp_path, timestamp_pattern="yyyy-MM-dd"
    )
    extras = collect_values(custom_run.results, "extra_names", "extra_values")
    assert extras == [([EXTRA_COLUMN], [name]) for name in ("Ana", None, "Bo", None)]


def test_foreign_file_date_format_is_inferred_from_first_valid_date(
    spark, inbox, tmp_path
):
    us_format_csv = re.sub(r"(2024)-(..)-(..) (..:..):00", r"\2/\3/\1 \4", DIRTY_EXPORT)
    mixed_csv = us_format_csv.replace("01/01/2024 23:00", "2024-02-30").replace(
        ",bad,", ",2024-01-09,"
    )
    (inbox / "mixed.csv").write_text(mixed_csv)
    inferred_run = foreign.run(spark, inbox, tmp_path)
    assert collect_values(
        inferred_run.files, "status", "date_form", "dropped_rows", by="file_name"
    ) == [
        ("missing_columns", None, 0),
        ("ok", 0, 4),
        ("ok", 3, 5),
    ]
    assert collect_values(inferred_run.results.where("date_form = 3"), "hour") == [
        3,
        23,
        23,
    ]
    custom_run = foreign.run(
        spark, inbox / "mixed.csv", tmp_path, timestamp_pattern="yyyy-MM-dd"
    )
    assert collect_values(custom_run.results, "date_form", "extra_values") == [
        (2, ["Flo"])
    ]
