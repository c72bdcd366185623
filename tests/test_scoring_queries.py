"""Test scoring new deliveries with a saved model in batch, in streaming, and with periodic refits."""

from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException

from ledgerwatch.queries import detection, features, feed, inputs, streams
from ledgerwatch.schema import FEATURES, VELOCITY_COLUMNS
from ledgerwatch.streaming.scoring import ForestRefresh
from tests import brute_force, sample_tables
from tests.sample_tables import make_transaction
from tests.support import (
    assert_frames_equal,
    to_pandas,
    run_sql,
    with_failure_before_commit,
    collect_values,
)


@pytest.fixture(scope="module", autouse=True)
def started(answers):
    stream_queries = streams.stream_forest_refresh, streams.stream_forest_scoring
    answers.start(
        [*stream_queries, feed.score_feed_saved_model, detection.fit_isolation_forest]
    )


@pytest.fixture
def scaled(sample_dir):
    return sort_by_id(run_sql(feed.SCALED_FEED_FEATURES_SQL, sample_dir))


@pytest.fixture
def scaler(sample_dir):
    return run_sql(features.SCALER_SQL, sample_dir).set_index("feature")


def sort_by_id(pdf):
    return pdf.sort_values("transactionid", ignore_index=True)


def assert_scored_by_saved_model(answers, scored, scaled):
    assert list(scored.transactionid) == list(scaled.transactionid)
    expected_scores = brute_force.scores_from_nodes(
        answers(detection.fit_isolation_forest), scaled
    )
    np.testing.assert_allclose(scored.raw_score, expected_scores, atol=1e-9)
    cutoff = brute_force.cutoff(answers(detection.detect_anomalies).raw_score, 0.05)
    assert_frames_equal(scored, brute_force.assign_risk_levels(scored, cutoff))


def test_batch_scoring_uses_training_statistics(answers, scaled, scaler):
    scored = sort_by_id(answers(feed.score_feed_saved_model))
    assert_scored_by_saved_model(answers, scored, scaled)
    mean, scale = scaler.loc["amount_zscore", ["mean_value", "scale_value"]]
    np.testing.assert_allclose(
        scored.amount_zscore, scaled.amount_zscore * scale + mean, atol=1e-9
    )


def test_stream_scoring_uses_velocity_as_of_arrival(answers, scaled, scaler):
    scored = sort_by_id(answers(streams.stream_forest_scoring))
    valid_rows = brute_force.filter_valid_rows(
        pd.DataFrame(sample_tables.ledger() + sample_tables.feed())
    )
    velocity = brute_force.velocity(
        valid_rows.drop_duplicates("transactionid"), ["delivery_no"]
    )
    feed_velocity = sort_by_id(velocity.dropna(subset="delivery_no"))
    for name in VELOCITY_COLUMNS:
        np.testing.assert_allclose(scored[name], feed_velocity[name], atol=1e-9)
        scaled[name] = (
            feed_velocity[name] - scaler.mean_value[name]
        ) / scaler.scale_value[name]
    assert_scored_by_saved_model(answers, scored, scaled)


def test_model_refresh_switches_versions_without_dropping_rows(answers):
    baseline = sort_by_id(answers(streams.stream_forest_scoring))
    refreshed = sort_by_id(answers(streams.stream_forest_refresh))
    unaffected_columns = [
        "transactionid",
        "accountid",
        "amount_zscore",
        *VELOCITY_COLUMNS,
    ]
    assert_frames_equal(refreshed[unaffected_columns], baseline[unaffected_columns])

    assert (
        refreshed.model_version == refreshed.received_at.dt.month.map({4: 0, 5: 1})
    ).all()
    assert (
        (refreshed.raw_score == baseline.raw_score) == (refreshed.model_version == 0)
    ).all()
    for _, group in refreshed.groupby("model_version"):
        assert_frames_equal(
            group,
            brute_force.assign_risk_levels(
                group, (group.raw_score - group.if_score).median()
            ),
        )


def test_refits_are_independent_of_batching_and_restarts(
    spark, answers, sample_dir, ledger_path, tmp_path
):
    job_args = (
        spark,
        tmp_path,
        ledger_path,
        inputs.get_saved_model_path(spark, sample_dir),
    )
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        with_failure_before_commit(ForestRefresh)(*job_args).replay(
            inputs.feed_path(sample_dir), 1
        )
    scored = to_pandas(ForestRefresh(*job_args).replay(inputs.feed_path(sample_dir), 1))
    three_batch_result = answers(streams.stream_forest_refresh)
    assert_frames_equal(scored[three_batch_result.columns], three_batch_result)

    april, may = (scored[scored.model_version == version] for version in (0, 1))
    expected = brute_force.large_forest_scores(
        april[list(FEATURES)], may[list(FEATURES)]
    )
    assert ((may.raw_score - expected).abs() < 0.05).mean() >= 0.99


def test_refit_requires_at_least_two_deliveries(
    spark, sample_dir, ledger_path, tmp_path, caplog
):
    arrival_times = [datetime(2024, month, 20) for month in (4, 4, 5, 6)]
    rows = [
        {
            **make_transaction(10**6 + i, amount=10.0 + i),
            "delivery_no": i,
            "received_at": received_at,
        }
        for i, received_at in enumerate(arrival_times)
    ]
    feed_path = sample_tables.write(
        tmp_path / "feed", rows, sample_tables.FEED_ARROW_SCHEMA
    )
    job = ForestRefresh(
        spark,
        tmp_path / "job",
        ledger_path,
        inputs.get_saved_model_path(spark, sample_dir),
    )
    assert collect_values(job.replay(feed_path, 1), "model_version") == [0, 0, 1, 1]
    assert "no refit for 2024-06-01: only 1 deliveries" in caplog.text
