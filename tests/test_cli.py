"""Tests for the CLI, run in the shared test Spark session."""

from random import Random

import pytest

from ledgerwatch.cli import main
from ledgerwatch.sources.batch_tables import AppendTable, UpsertTable
from ledgerwatch.sources.tables import read_output
from tests import sample_tables
from tests.support import to_pandas, collect_values

pytestmark = pytest.mark.usefixtures("spark")


def run(*args):
    return main([str(arg) for arg in args])


@pytest.fixture
def csv_path(tmp_path):
    path = tmp_path / "export.csv"
    path.write_text(
        sample_tables.csv_text(sample_tables.generate_raw_records(Random(0), 40))
    )
    return path


def test_invalid_input_prints_error_and_exits_nonzero(tmp_path, capsys):
    assert run("reports", tmp_path / "absent", tmp_path / "reports") == 1
    assert run("detect", tmp_path / "absent", tmp_path / "output") == 1
    assert run("detect", tmp_path, tmp_path, "--contamination", 0.9) == 1
    assert run("stream", "scoring", tmp_path, tmp_path, "--ledger", tmp_path) == 1
    stderr = capsys.readouterr().err
    for expected in (
        "no finished table",
        "no table at",
        "contamination must",
        "needs --model",
    ):
        assert expected in stderr


def test_query_command_lists_descriptions_and_writes_output(
    sample_dir, tmp_path, capsys
):
    with pytest.raises(SystemExit):
        run("query", "--help")
    assert "Total spend per day" in capsys.readouterr().out
    assert run("query", "daily_spend", sample_dir, "--output", tmp_path) == 0
    assert (tmp_path / "_SUCCESS").exists()


def test_profile_prepare_describe_and_to_csv_end_to_end(csv_path, tmp_path, capsys):
    assert run("profile", csv_path) == 0
    assert run("prepare", csv_path, tmp_path / "prepared") == 0
    assert run("describe", tmp_path / "prepared") == 0
    assert run("to-csv", tmp_path / "prepared", tmp_path / "handover") == 0
    stdout = capsys.readouterr().out
    assert "ip_address" in stdout and "acct_std" in stdout
    assert next((tmp_path / "handover").glob("*.csv")).read_text().startswith("row_no,")


def test_dashboard_command_writes_results_charts_and_download(
    spark, csv_path, tmp_path
):
    assert run("dashboard", csv_path, tmp_path / "out", "--contamination", 0.2) == 0
    results = to_pandas(read_output(spark, tmp_path / "out/results"))
    results["spend_date"] = results.transactiondate.dt.date
    results["hour_bin"] = results.hour // 3 * 3
    flagged = results[results.combined_flag == 1]
    for name, keys, metric, values in [
        ("daily_spend", ["spend_date"], "total_amount", results.transactionamount),
        (
            "flagged_points",
            ["record_no"],
            "transactionamount",
            flagged.transactionamount,
        ),
        ("risk_shares", ["risk_level"], "n_transactions", results.record_no > 0),
        ("amount_histogram", ["risk_level"], "n_transactions", results.record_no > 0),
        ("heatmap", ["hour_bin", "day_of_week"], "n_flagged", flagged.combined_flag),
    ]:
        chart = to_pandas(read_output(spark, tmp_path / "out/charts" / name))
        totals = chart[chart[metric] != 0].groupby(keys)[metric].sum()
        expected = values.groupby([results[key] for key in keys]).sum()
        assert dict(totals) == pytest.approx(dict(expected))
    (download,) = tmp_path.glob("out/downloads/request_id=*/*.csv")
    assert download.read_text().count("Medium") > 3


def test_saved_model_scores_batches_and_streams(spark, ledger_path, tmp_path):
    inbox_dir, model_dir, results_dir, upsert_dir, stream_dir = (
        tmp_path / name for name in ("inbox", "model", "results", "upserted", "live")
    )
    feed_path = sample_tables.write(
        inbox_dir / "1.parquet", sample_tables.feed(), sample_tables.FEED_ARROW_SCHEMA
    )
    assert run("detect", ledger_path, tmp_path) == 0
    for _ in range(2):
        assert (
            run(
                "score",
                ledger_path,
                feed_path,
                model_dir,
                upsert_dir,
                "--start-from",
                results_dir,
            )
            == 0
        )
    assert (
        run(
            "stream",
            "scoring",
            inbox_dir,
            stream_dir,
            "--ledger",
            ledger_path,
            "--model",
            model_dir,
        )
        == 0
    )

    def collect_ids(df):
        return collect_values(df, "transactionid")

    streamed_df, alerts_df = (
        AppendTable(spark, stream_dir / name).read() for name in ("results", "alerts")
    )
    upserted_df = UpsertTable(spark, upsert_dir, ["transactionid"]).read()
    assert collect_ids(upserted_df) == sorted(
        collect_ids(read_output(spark, results_dir)) + collect_ids(streamed_df)
    )
    assert (
        collect_ids(alerts_df)
        == collect_ids(streamed_df.where("risk_level != 'Normal'"))
        != []
    )
