"""Test that batches read only the partitions they affect and match hand-computed results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta

import pytest

from ledgerwatch.cli import main
from ledgerwatch.plans import incremental
from ledgerwatch.queries.inputs import get_saved_model_path
from ledgerwatch.sources.batch_tables import IDS_PER_RANGE
from ledgerwatch.streaming import alerts, monitors, scoring
from ledgerwatch.streaming.job import StreamJob
from tests.sample_tables import (
    FEED_ARROW_SCHEMA,
    LEDGER_ARROW_SCHEMA,
    NEW_YEAR,
    WEEK,
    make_delivery,
    make_transaction,
    write,
)
from tests.support import collect_values

DAY = timedelta(days=1)
NEW_YEAR_WEEK_INDEX = (NEW_YEAR - datetime(1970, 1, 1)) // WEEK

AFFECTED_ROWS = [
    make_transaction(1, amount=10.0, transactiondate=NEW_YEAR - 6 * DAY),
    make_transaction(2, amount=20.0, transactiondate=NEW_YEAR + 5 * DAY),
]
# Ten times as much history, in other ID ranges and dated months later.
UNAFFECTED_ROWS = [
    make_transaction(
        i * IDS_PER_RANGE, i * IDS_PER_RANGE, transactiondate=NEW_YEAR + 10 * i * WEEK
    )
    for i in range(1, 21)
]
LATE_BATCH = [
    make_delivery(100, make_transaction(3, amount=60.0)),
    make_delivery(101, make_transaction(1, amount=7.0)),
]

VELOCITY_CHECK_COLUMNS = ("transactionid", "rolling_tx_count_7d", "rolling_spend_7d")
AMOUNT_CHECK_COLUMNS = ("transactionid", "transactionamount")
EXPECTED = {
    incremental.MergeFeed: (AMOUNT_CHECK_COLUMNS, [(1, 10), (2, 20), (3, 60)]),
    incremental.UpsertCorrections: (AMOUNT_CHECK_COLUMNS, [(1, 7), (2, 20), (3, 60)]),
    incremental.UpdateBaselines: (("accountid", "n_new", "acct_mean"), [(1, 1, 30)]),
    incremental.RefreshDailySpend: (
        ("spend_date", "old_total", "total_amount"),
        [
            (date(2023, 12, 26), 10, 0),
            (date(2024, 1, 1), 0, 67),
            (date(2024, 1, 6), 20, 20),
        ],
    ),
    incremental.RepairVelocity: (VELOCITY_CHECK_COLUMNS, [(2, 2, 80), (3, 2, 70)]),
    alerts.ZscoreAlerts: (AMOUNT_CHECK_COLUMNS, []),
    monitors.Velocity: (VELOCITY_CHECK_COLUMNS, [(1, 1, 10), (2, 1, 20), (3, 2, 70)]),
    monitors.BurstWindows: (
        ("period_start", "total_amount"),
        [(date(2023, 12, 26), 70)],
    ),
    scoring.ForestScoring: (VELOCITY_CHECK_COLUMNS, [(3, 2, 70)]),
    scoring.ForestRefresh: (VELOCITY_CHECK_COLUMNS, [(3, 2, 70)]),
}


def ingest_batch(job, folder, name, rows):
    path = write(folder / "inbox" / name, rows, FEED_ARROW_SCHEMA)
    if isinstance(job, StreamJob):
        job.start(folder / "inbox").awaitTermination()
    else:
        job.load([path])


def run_with_unreadable_history(spark, job_type, folder, model):
    """Ingest a late batch while unaffected partitions are corrupted and return the job's result."""
    if job_type in (monitors.Velocity, monitors.BurstWindows):
        job = job_type(
            spark, folder / "job", *[2] * (job_type is monitors.BurstWindows)
        )
        ingest_batch(
            job,
            folder,
            "1",
            [
                make_delivery(i, row)
                for i, row in enumerate(AFFECTED_ROWS + UNAFFECTED_ROWS)
            ],
        )
    else:
        ledger_path = write(
            folder / "ledger", AFFECTED_ROWS + UNAFFECTED_ROWS, LEDGER_ARROW_SCHEMA
        )
        needs_model = issubclass(job_type, scoring.ForestScoring)
        job = job_type(spark, folder / "job", ledger_path, *[model] * needs_model)
    affected_partitions = {
        f"partition_no={i}"
        for i in (0, *range(NEW_YEAR_WEEK_INDEX - 1, NEW_YEAR_WEEK_INDEX + 2))
    }
    data_files = folder.glob("job/*/*/partition_no=*/*.parquet")
    unaffected_files = {
        path: path.read_bytes()
        for path in data_files
        if path.parent.name not in affected_partitions
    }
    assert len(unaffected_files) >= len(UNAFFECTED_ROWS)
    for path in unaffected_files:
        path.write_bytes(b"garbage, made up for the test")
    ingest_batch(job, folder, "2", LATE_BATCH)
    for path, content in unaffected_files.items():
        path.write_bytes(content)
    return job.result()


@pytest.fixture(scope="module")
def finished(spark, sample_dir, tmp_path_factory):
    pool = ThreadPoolExecutor(max_workers=4)
    model_path = get_saved_model_path(spark, sample_dir)
    folders = {job: tmp_path_factory.mktemp("job") for job in EXPECTED}
    yield {
        job: pool.submit(run_with_unreadable_history, spark, job, folder, model_path)
        for job, folder in folders.items()
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job_type", EXPECTED)
def test_late_batch_reads_only_affected_partitions(finished, job_type):
    columns, expected_prefix = EXPECTED[job_type]
    rows = collect_values(finished[job_type].result(), *columns, by=columns[0])
    assert rows[: len(expected_prefix) or None] == expected_prefix


def test_state_store_contains_only_ids_and_counts(spark, ledger_path, tmp_path):
    ingest_batch(
        monitors.CleanTransactions(spark, tmp_path, ledger_path),
        tmp_path,
        "1",
        LATE_BATCH * 2,
    )
    state_df = spark.read.format("statestore").load(str(tmp_path / "checkpoint"))
    assert sorted(state_df.select("key.*", "value.*").collect()) == [(1, 2), (3, 2)]


def test_job_resumes_from_snapshot_after_compaction(spark, tmp_path, capsys):
    job = incremental.MergeFeed(
        spark, tmp_path, write(tmp_path / "posted", AFFECTED_ROWS, LEDGER_ARROW_SCHEMA)
    )
    for i in (3, 4, 5):
        ingest_batch(job, tmp_path, str(i), [make_delivery(i, make_transaction(i))])
    assert (
        main(["compact", job.folder]) == 0 and "snapshot=2" in capsys.readouterr().out
    )
    ingest_batch(
        job,
        tmp_path,
        "6",
        [make_delivery(6, make_transaction(3)), make_delivery(7, make_transaction(6))],
    )
    assert collect_values(job.result(), "delivery_no") == [None, None, 3, 4, 5, 7]
    input_dirs = {path.split("/")[-3] for path in job.result().inputFiles()}
    assert input_dirs == {"snapshot=2", "batch=3", "batch=4"}


@pytest.mark.parametrize("batch_size", [1, 4])
def test_corrections_leave_no_empty_days_or_rounding_errors(
    spark, tmp_path, batch_size
):
    posted = [
        make_transaction(0, amount=10.01),
        make_transaction(1, amount=99999999999999.0),
    ]
    rows = [
        make_transaction(2, transactiondate=NEW_YEAR + 9 * DAY),
        make_transaction(3, transactiondate=NEW_YEAR + 19 * DAY),
        make_transaction(2, transactiondate=NEW_YEAR + 19 * DAY),
        make_transaction(1, amount=5.02),
    ]
    feed = [make_delivery(i, row) for i, row in enumerate(rows)]
    job = incremental.RefreshDailySpend(
        spark, tmp_path, write(tmp_path / "ledger", posted, LEDGER_ARROW_SCHEMA)
    )
    for start in range(0, len(feed), batch_size):
        ingest_batch(job, tmp_path, str(start), feed[start : start + batch_size])
    assert sorted(job.result().collect()) == [
        (date(2024, 1, 1), 2, pytest.approx(1e14), 2, pytest.approx(15.03, abs=1e-12)),
        (date(2024, 1, 20), 0, 0, 2, 20),
    ]
