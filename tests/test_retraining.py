"""Test that retraining performs a full refit and publishes its outputs atomically."""

import numpy as np
import pandas as pd
import pytest

from ledgerwatch.cli import main
from ledgerwatch.operators.deliveries import upsert_ledger
from ledgerwatch.operators.detection import Detector
from ledgerwatch.plans import detect, features, reports, retrain, scoring
from ledgerwatch.queries import detection, feed, inputs
from ledgerwatch.schema import FEATURES
from ledgerwatch.sources.tables import read_output
from tests import brute_force, sample_tables
from tests.sample_tables import (
    FEED_ARROW_SCHEMA,
    LEDGER_ARROW_SCHEMA,
    make_delivery,
    make_transaction,
    write,
)
from tests.support import (
    assert_frames_equal,
    to_pandas,
    get_physical_plan,
    run_sql,
    create_transactions_df,
    collect_values,
)


def stop(*_):
    raise InterruptedError


def test_retraining_matches_detection_on_corrected_ledger(
    spark, answers, sample_dir, tmp_path
):
    answers.start([detection.retrain_on_corrected_ledger, detection.detect_anomalies])
    rows = sample_tables.ledger() + sample_tables.feed()
    latest = brute_force.filter_valid_rows(pd.DataFrame(rows)).drop_duplicates(
        "transactionid", keep="last"
    )
    write(
        tmp_path / "posted_transactions.parquet",
        [rows[i] for i in latest.index],
        LEDGER_ARROW_SCHEMA,
    )
    recomputed = to_pandas(
        detect.run(spark, inputs.ledger_path(tmp_path), tmp_path).results
    )

    previous = answers(detection.detect_anomalies)[
        ["transactionid", "amount_zscore", "risk_level"]
    ]
    previous.columns = ["transactionid", "old_zscore", "old_risk_level"]
    outcomes = run_sql(feed.CORRECTED_LEDGER_SQL, sample_dir)[
        ["transactionid", "outcome"]
    ]
    expected = recomputed.merge(outcomes).merge(previous, how="left")
    risk_rank = {"Normal": 0, "Medium": 1, "High": 2}
    direction = np.sign(
        expected.risk_level.map(risk_rank) - expected.old_risk_level.map(risk_rank)
    )
    expected["risk_change"] = direction.map(
        {1: "raised", 0: "same", -1: "lowered"}
    ).fillna("new")
    actual = answers(detection.retrain_on_corrected_ledger)
    assert_frames_equal(actual, expected[actual.columns], key=["transactionid"])
    assert set(actual.risk_change) == {"new", "raised", "lowered", "same"}


def test_release_is_published_atomically(spark, ledger_path, tmp_path, monkeypatch):
    monkeypatch.setattr(reports, "REPORTS", reports.REPORTS[4:5])
    detect.run(spark, ledger_path, tmp_path)
    empty_feed_path = write(tmp_path / "feed", [], FEED_ARROW_SCHEMA)
    paths = ledger_path, empty_feed_path, f"{tmp_path}/results", f"{tmp_path}/out"
    assert (
        main(["retrain", *paths, "--top-anomalies", "3", "--top-locations", "2"]) == 0
    )
    release = retrain.get_releases(spark, paths[-1]).latest()

    monkeypatch.setattr(reports, "summarise", stop)
    with pytest.raises(InterruptedError):
        retrain.run(spark, *paths)
    assert retrain.get_releases(spark, paths[-1]).latest() == release
    report_names = ("top_anomalies", "risk_by_location", "statistics")
    tables = ["risk_changes", *(f"reports/{name}" for name in report_names)]
    row_counts = [read_output(spark, f"{release}/{name}").count() for name in tables]
    assert row_counts == [0, 3, 2, len(FEATURES) + 2]


def test_interrupted_training_preserves_previous_model(
    spark, answers, sample_dir, ledger_path, tmp_path, monkeypatch
):
    model_path = tmp_path / "model"
    other_ledger_path = write(
        tmp_path / "other", sample_tables.ledger()[:90], LEDGER_ARROW_SCHEMA
    )
    detect.train(spark, ledger_path, model_path)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Detector, "save", stop)
        detect.train(spark, other_ledger_path, model_path)
    scored_df = scoring.score_feed(
        spark, inputs.feed_path(sample_dir), ledger_path, model_path, tmp_path
    )
    expected = answers(feed.score_feed_saved_model)
    assert_frames_equal(to_pandas(scored_df)[expected.columns], expected)

    features.run(
        spark, other_ledger_path, tmp_path / "features", tmp_path / "elsewhere"
    )
    with pytest.raises(FileNotFoundError, match="statistics"):
        detect.score(spark, tmp_path / "features", tmp_path / "results", model_path)


def create_corrected_ledger(session):
    posted = [make_transaction(txn_id, amount=float(txn_id)) for txn_id in (1, 2, 3)]
    incoming = [
        (2, 2.0),
        (3, 30.0),
        (4, 40.0),
        (5, 5.0),
        (5, 50.0),
        (None, 6.0),
        (None, 60.0),
    ]
    deliveries = [
        make_delivery(i, make_transaction(txn_id, amount=amount))
        for i, (txn_id, amount) in enumerate(incoming)
    ]
    return upsert_ledger(
        create_transactions_df(session, posted),
        create_transactions_df(session, deliveries),
    )


def test_upsert_keeps_latest_version_of_each_transaction(either):
    actual = collect_values(
        create_corrected_ledger(either),
        "transactionamount",
        "outcome",
        by="transactionamount",
    )
    inserted = [(amount, "inserted") for amount in (40, 50, 60)]
    assert actual == [(1, "untouched"), (2, "resent"), (30, "updated"), *inserted]


def test_untouched_transactions_are_not_shuffled(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    untouched_plan = get_physical_plan(create_corrected_ledger(session)).split(
        "AS outcome"
    )[1]
    assert "LeftAnti" in untouched_plan
    assert "Exchange hashpartitioning" not in untouched_plan
