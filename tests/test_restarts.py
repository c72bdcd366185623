"""Test that incremental and streaming job output is unaffected by batch boundaries and restarts."""

from concurrent.futures import ThreadPoolExecutor
from itertools import pairwise

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException

from ledgerwatch.plans import incremental
from ledgerwatch.queries import feed, streams, uploads
from ledgerwatch.schema import SchemaError
from ledgerwatch.streaming import alerts, monitors
from ledgerwatch.streaming.intake import UploadIngestion
from ledgerwatch.streaming.job import StreamJob
from tests import brute_force, sample_tables
from tests.sample_tables import (
    FEED_ARROW_SCHEMA,
    NEW_YEAR,
    WEEK,
    make_delivery,
    make_transaction,
    write,
)
from tests.support import (
    assert_frames_equal,
    to_pandas,
    run_sql,
    with_failure_before_commit,
    collect_values,
)

LEDGER_SQL_BY_JOB = {
    incremental.MergeFeed: feed.MERGED_LEDGER_SQL,
    incremental.UpsertCorrections: feed.CORRECTED_LEDGER_SQL,
    incremental.UpdateBaselines: feed.UPDATED_BASELINES_SQL,
    incremental.RefreshDailySpend: feed.RESTATED_DAILY_SPEND_SQL,
    incremental.RepairVelocity: feed.REPAIRED_VELOCITY_SQL,
    monitors.CleanTransactions: streams.CLEANED_FEED_SQL,
    alerts.ZscoreAlerts: streams.RUNNING_ALERTS_SQL,
    alerts.BaselineHeatmap: streams.BASELINE_HEATMAP_SQL,
}
SQL_BY_JOB = LEDGER_SQL_BY_JOB | {
    monitors.FeedQuality: streams.FEED_QUALITY_SQL,
    monitors.DailySpend: streams.FEED_DAILY_SPEND_SQL,
    monitors.BurstWindows: streams.BURST_WINDOWS_SQL,
    monitors.Velocity: streams.ARRIVAL_VELOCITY_SQL,
}


def split_feed_into_batches(*boundaries):
    rows = sample_tables.feed()
    return [rows[start:end] for start, end in pairwise([0, *boundaries, len(rows)])]


def run_with_a_stop(spark, job_type, ledger_path, folder):
    job_args = [spark, folder / "job"] + [ledger_path] * (job_type in LEDGER_SQL_BY_JOB)

    def process_available_files(job):
        if isinstance(job, StreamJob):
            job.start(folder / "inbox").awaitTermination()
        else:
            job.load(sorted(folder.glob("inbox/*")))

    first_batch, second_batch = split_feed_into_batches(250)
    write(folder / "inbox" / "1.parquet", first_batch, FEED_ARROW_SCHEMA)
    process_available_files(job_type(*job_args))
    write(folder / "inbox" / "2.parquet", second_batch, FEED_ARROW_SCHEMA)
    with pytest.raises(
        (InterruptedError, StreamingQueryException), match="stopped on purpose"
    ):
        process_available_files(with_failure_before_commit(job_type)(*job_args))
    process_available_files(job_type(*job_args))
    return to_pandas(job_type(*job_args).result())


@pytest.fixture(scope="module")
def resumed(spark, ledger_path, tmp_path_factory):
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        job: pool.submit(
            run_with_a_stop, spark, job, ledger_path, tmp_path_factory.mktemp("job")
        )
        for job in SQL_BY_JOB
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job_type", SQL_BY_JOB)
def test_job_restarts_without_data_loss_or_duplicates(resumed, sample_dir, job_type):
    assert_frames_equal(
        resumed[job_type].result(), run_sql(SQL_BY_JOB[job_type], sample_dir)
    )


def test_restarted_ingestion_stores_each_file_exactly_once(
    spark, answers, sample_dir, tmp_path
):
    path = str(sample_dir / "csv_uploads.parquet")
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        with_failure_before_commit(UploadIngestion)(spark, tmp_path).replay(path, 2)
    job = UploadIngestion(spark, tmp_path)
    assert_frames_equal(
        to_pandas(job.replay(path, 2)), answers(uploads.stream_upload_intake)
    )

    texts = {row["upload_id"]: row["csv_text"] for row in sample_tables.uploads()}
    validations = [
        (upload_id, brute_force.check_file(text)["status"], text)
        for upload_id, text in texts.items()
    ]
    quarantined = collect_values(
        job.quarantine.read(), "upload_id", "reason", "csv_text", by="upload_id"
    )
    assert quarantined == [
        validation for validation in validations if validation[1] != "ok"
    ]
    cleaned = pd.concat(
        brute_force.cleaned(brute_force.parse_typed_records(text)).assign(
            upload_id=upload_id
        )
        for upload_id, status, text in validations
        if status == "ok"
    )
    assert_frames_equal(
        to_pandas(job.records.read()), cleaned.drop(columns="amount_zscore")
    )


def test_upsert_handles_out_of_order_corrections(
    spark, sample_dir, ledger_path, tmp_path
):
    batches = split_feed_into_batches(300)[::-1]
    paths = [
        write(tmp_path / f"{i}.parquet", rows, FEED_ARROW_SCHEMA)
        for i, rows in enumerate(batches)
    ]
    actual_df = incremental.UpsertCorrections(
        spark, tmp_path / "job", ledger_path
    ).load(paths)
    assert_frames_equal(
        to_pandas(actual_df), run_sql(feed.CORRECTED_LEDGER_SQL, sample_dir)
    )


def test_merge_validates_schema_logs_counts_and_deduplicates_renamed_batch(
    spark, ledger_path, tmp_path, caplog
):
    job = incremental.MergeFeed(spark, tmp_path / "job", ledger_path)
    with pytest.raises(SchemaError, match="delivery_no, received_at"):
        job.load([ledger_path])
    rows = [
        make_transaction(1, amount=None),
        make_transaction(1),
        make_transaction(1),
        make_transaction(3),
    ]
    deliveries = [make_delivery(i, row) for i, row in enumerate(rows)]
    with caplog.at_level("INFO", "ledgerwatch"):
        job.load(
            write(tmp_path / name, deliveries, FEED_ARROW_SCHEMA)
            for name in ("first", "copy")
        )
    assert (
        "1 deliveries inserted, 1 dropped as invalid, 2 ignored as repeats"
        in caplog.text
    )
    assert (
        "0 deliveries inserted, 1 dropped as invalid, 3 ignored as repeats"
        in caplog.text
    )


def test_invalid_and_late_deliveries_go_to_side_tables(spark, ledger_path, tmp_path):
    rows = [
        make_transaction(1, transactiondate=NEW_YEAR - WEEK),
        make_transaction(2, transactiondate=NEW_YEAR - WEEK),
        make_transaction(3, account=None),
    ]
    write(
        tmp_path / "inbox" / "1",
        [make_delivery(i, row) for i, row in enumerate(rows)],
        FEED_ARROW_SCHEMA,
    )
    cleaning_job = monitors.CleanTransactions(spark, tmp_path / "cleaning", ledger_path)
    spend_job = monitors.DailySpend(spark, tmp_path / "spend")
    for query in [job.start(tmp_path / "inbox") for job in (cleaning_job, spend_job)]:
        query.awaitTermination()
    assert collect_values(
        cleaning_job.quarantine.read(), "transactionid", "reason"
    ) == [(3, "no_account")]
    assert collect_values(spend_job.late.read(), "transactionid") == [2]


def test_running_stream_ingests_new_files_and_detects_duplicates(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    job = monitors.FeedQuality(spark, tmp_path / "job")
    query = job.start(tmp_path / "inbox", interval="100 milliseconds")
    try:
        for name in ("first", "repeat"):
            write(
                tmp_path / name,
                [make_delivery(1, make_transaction(1))],
                FEED_ARROW_SCHEMA,
            )
            (tmp_path / name).rename(tmp_path / "inbox" / name)
            query.processAllAvailable()
    finally:
        query.stop()
    (daily_stats,) = job.result().collect()
    assert (daily_stats.n_rows, daily_stats.n_accepted, daily_stats.n_repeats) == (
        2,
        1,
        1,
    )
