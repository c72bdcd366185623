"""Test the isolation forest and its downstream queries against brute-force implementations."""

import math

import numpy as np
import pandas as pd
import pytest

from ledgerwatch.operators.forest import Forest, score_within_groups
from ledgerwatch.queries import detection, features, reviews
from ledgerwatch.queries.catalogue import discover_queries
from ledgerwatch.schema import FEATURES
from ledgerwatch.settings import CONTAMINATION_PERCENTS, ZSCORE_THRESHOLDS
from tests import brute_force, sample_tables
from tests.support import assert_frames_equal, to_pandas, run_sql

DISTRIBUTED_QUERIES = [
    detection.detect_anomalies,
    detection.monthly_forest_backtest,
    detection.per_account_forests,
]


@pytest.fixture(scope="module", autouse=True)
def started(answers):
    answers.start(discover_queries(detection))
    answers.start([reviews.tune_settings_on_reviews, reviews.learn_review_outcomes])


@pytest.fixture
def results(answers):
    return index_by_id(answers(detection.detect_anomalies))


@pytest.fixture(scope="module")
def unscaled(sample_dir):
    return index_by_id(run_sql(features.FEATURE_TABLE_SQL, sample_dir))[list(FEATURES)]


@pytest.fixture(scope="module")
def scaled(sample_dir):
    return index_by_id(run_sql(features.STANDARDISED_FEATURES_SQL, sample_dir))[
        list(FEATURES)
    ]


@pytest.fixture(scope="module")
def labels():
    completed_reviews = pd.DataFrame(sample_tables.generate_reviews()).dropna()
    latest = (
        completed_reviews.sort_values(["reviewed_at", "review_id"])
        .groupby("transactionid")
        .last()
    )
    return latest.is_fraud.astype(bool)


def index_by_id(pdf):
    return pdf.set_index(pdf.transactionid.to_numpy()).sort_index()


def rank_flagged_transactions(results):
    flagged = results[results.combined_flag == 1].sort_values(
        ["if_score", "transactionid"]
    )
    return flagged.assign(rank_no=range(1, len(flagged) + 1))


def sweep_detection_settings(results):
    for percent in CONTAMINATION_PERCENTS:
        cutoff = brute_force.cutoff(results.raw_score, percent / 100)
        for threshold in ZSCORE_THRESHOLDS:
            yield percent, threshold, cutoff, brute_force.assign_risk_levels(
                results, cutoff, threshold
            )


def test_every_valid_transaction_is_classified_and_retains_input_values(
    results, unscaled
):
    columns = [
        "transactionid",
        "accountid",
        "transactionamount",
        "transactiondate",
        "location",
    ]
    assert_frames_equal(
        results[columns],
        brute_force.filter_valid_rows(pd.DataFrame(sample_tables.ledger()))[columns],
    )
    np.testing.assert_allclose(results.amount_zscore, unscaled.amount_zscore, atol=1e-9)
    assert_frames_equal(
        results,
        brute_force.assign_risk_levels(
            results, brute_force.cutoff(results.raw_score, 0.05)
        ),
    )
    assert results.if_flag.sum() == math.ceil(0.05 * (len(results) - 1))
    assert set(results.risk_level) == {"High", "Medium", "Normal"}


def test_scores_match_reference_forest(results, scaled):
    error = results.raw_score - brute_force.large_forest_scores(scaled)
    assert (error.abs() < 0.05).mean() >= 0.99
    assert abs(error.mean()) < 0.015


def test_scores_are_reproducible_from_saved_nodes(answers, results, scaled):
    expected = brute_force.scores_from_nodes(
        answers(detection.fit_isolation_forest), scaled
    )
    np.testing.assert_allclose(results.raw_score, expected, atol=1e-9)


def test_saved_nodes_form_valid_trees(answers):
    nodes = answers(detection.fit_isolation_forest)
    roots = nodes[nodes.node_id == 0]
    splits = nodes.dropna()
    assert sorted(roots.tree_id) == list(range(100))
    assert set(roots.n_rows) == {256} and set(roots.depth) == {0}

    nodes_by_key = nodes.set_index(["tree_id", "node_id"])
    left, right = (
        nodes_by_key.loc[
            list(zip(splits.tree_id, splits[child_column].astype(int), strict=True))
        ]
        for child_column in ("left_id", "right_id")
    )
    assert len({*left.index, *right.index}) == 2 * len(splits) == len(nodes) - 100
    assert (left.n_rows.to_numpy() + right.n_rows.to_numpy() == splits.n_rows).all()
    assert (left.depth.to_numpy() == splits.depth + 1).all()
    assert nodes.n_rows.min() == 1 and splits.depth.max() == 7
    leaves = nodes[nodes.feature.isna()]
    assert ((leaves.n_rows == 1) | (leaves.depth == 8)).all()


def test_top_anomalies(answers, results):
    actual = answers(detection.top_anomalies)
    assert_frames_equal(
        actual, rank_flagged_transactions(results).head(10)[actual.columns]
    )


def test_export_flagged_transactions(answers, results, unscaled):
    actual = answers(detection.export_flagged_transactions)
    types = (
        index_by_id(pd.DataFrame(sample_tables.ledger()))
        .transactiontype.str.strip()
        .str.title()
    )
    enriched = results.assign(
        transactiontype=types, loginattempts=unscaled.loginattempts
    )
    assert_frames_equal(actual, rank_flagged_transactions(enriched)[actual.columns])


def test_detector_agreement(answers, results):
    expected = {
        "n_transactions": len(results),
        "n_if_flagged": results.if_flag.sum(),
        "n_zscore_flagged": results.zscore_flag.sum(),
        "n_both": (results.risk_level == "High").sum(),
        "n_either": (results.risk_level != "Normal").sum(),
        "if_pct": 100 * results.if_flag.mean(),
        "zscore_pct": 100 * results.zscore_flag.mean(),
    }
    assert_frames_equal(answers(detection.detector_agreement), pd.DataFrame([expected]))


def test_sensitivity_sweep(answers, results):
    sweep = answers(detection.sensitivity_sweep)
    expected = [
        (
            percent,
            threshold,
            cutoff,
            predictions.if_flag.sum(),
            predictions.zscore_flag.sum(),
        )
        + tuple(
            (predictions.risk_level == level).sum()
            for level in ("High", "Medium", "Normal")
        )
        for percent, threshold, cutoff, predictions in sweep_detection_settings(results)
    ]
    assert_frames_equal(sweep, pd.DataFrame(expected, columns=sweep.columns))


def test_explanations_list_most_extreme_features(answers, results, unscaled, scaled):
    explanations = answers(detection.explain_anomalies)
    expected = [
        (
            txn_id,
            rank,
            name,
            unscaled.at[txn_id, name],
            scaled.at[txn_id, name],
            results.risk_level[txn_id],
        )
        for txn_id in results.index[results.combined_flag == 1]
        for rank, name in enumerate(scaled.loc[txn_id].abs().nlargest(3).index, 1)
    ]
    assert_frames_equal(
        explanations, pd.DataFrame(expected, columns=explanations.columns)
    )


def test_feature_attributions_sum_to_score(answers, results):
    attributions = answers(detection.forest_feature_attribution)
    flagged = results[results.combined_flag == 1]
    by_transaction = attributions.groupby("transactionid")
    assert list(by_transaction.groups) == list(flagged.index)
    assert set(by_transaction.feature.nunique()) == {len(FEATURES)}
    np.testing.assert_allclose(
        by_transaction.score_contribution.sum(), flagged.raw_score + 0.5, atol=1e-9
    )
    largest_txn = attributions[
        attributions.transactionid == results.transactionamount.idxmax()
    ]
    assert set(largest_txn[largest_txn.rank_no <= 2].feature) == {
        "transactionamount",
        "rolling_spend_7d",
    }


def test_account_risk_ranking(answers, results):
    enriched = results.assign(
        high=results.risk_level == "High",
        medium=results.risk_level == "Medium",
        flagged=results.transactionamount * results.combined_flag,
    )
    accounts = enriched.groupby("accountid", as_index=False).agg(
        n_transactions=("high", "size"),
        total_amount=("transactionamount", "sum"),
        n_zscore_flagged=("zscore_flag", "sum"),
        n_high=("high", "sum"),
        n_medium=("medium", "sum"),
        flagged_amount=("flagged", "sum"),
        min_if_score=("if_score", "min"),
    )
    ranked = accounts.sort_values(
        ["n_high", "n_medium", "accountid"], ascending=[0, 0, 1]
    )
    expected = ranked.assign(rank_no=range(1, len(ranked) + 1))
    assert_frames_equal(answers(detection.account_risk_ranking), expected)


def test_seed_stability_aggregates_five_seeds(answers, results, scaled):
    votes = index_by_id(answers(detection.forest_seed_stability))
    assert votes.n_votes.sum() == 5 * results.if_flag.sum()
    assert (votes.n_votes >= results.if_flag).all()
    assert results.raw_score.between(votes.min_raw_score, votes.max_raw_score).all()
    assert (votes.min_raw_score < votes.max_raw_score).all()
    error = votes.mean_raw_score - brute_force.large_forest_scores(scaled)
    assert (error.abs() < 0.025).mean() >= 0.99


def test_backtest_trains_on_previous_month(answers, results, scaled):
    backtest = answers(detection.monthly_forest_backtest)
    month = results.transactiondate.dt.month
    assert sorted(start.month for start in backtest.month_start) == [2, 3, 4]
    for row in backtest.itertuples():
        train_mask = month == row.month_start.month - 1
        test_mask = month == row.month_start.month
        scores = brute_force.large_forest_scores(scaled[train_mask], scaled)
        assert (row.n_train, row.n_scored) == (train_mask.sum(), test_mask.sum())
        assert row.mean_raw_score == pytest.approx(scores[test_mask].mean(), abs=0.02)
        assert row.score_cutoff == pytest.approx(
            np.quantile(scores[train_mask], 0.05), abs=0.03
        )
        assert row.flagged_pct == pytest.approx(100 * row.n_flagged / row.n_scored)


def test_backtest_flags_use_previous_month_forest_and_cutoff(
    spark, answers, results, unscaled
):
    month = results.transactiondate.dt.month
    df = unscaled.assign(trains=month == 2, n_train=(month == 2).sum())[
        month.isin([2, 3])
    ]
    df = spark.createDataFrame(df.reset_index(names="transactionid"))
    scored = to_pandas(score_within_groups(df, ["n_train"], "n_train", trains="trains"))
    cutoff = brute_force.cutoff(scored.raw_score[scored.trains], 0.05)
    march = (
        answers(detection.monthly_forest_backtest).sort_values("month_start").iloc[1]
    )
    assert march.n_flagged == (scored.raw_score[~scored.trains] < cutoff).sum() > 0


def test_per_account_forest_is_fitted_for_high_volume_account(
    answers, results, unscaled
):
    actual = index_by_id(answers(detection.per_account_forests))
    account_features = unscaled[results.accountid == sample_tables.SKEWED_ACCOUNT_ID]
    assert list(actual.index) == list(account_features.index) and set(
        actual.n_account_rows
    ) == {len(account_features)}
    assert (
        (actual.raw_score - brute_force.large_forest_scores(account_features)).abs()
        < 0.05
    ).mean() >= 0.99
    if_score = actual.raw_score - brute_force.cutoff(actual.raw_score, 0.05)
    assert_frames_equal(
        actual, actual.assign(if_score=if_score, if_flag=(if_score < 0).astype(int))
    )


def test_iterative_refit_converges_and_lowers_flagged_scores(answers, results):
    refitted = index_by_id(answers(detection.iterative_forest_refit))
    assert refitted.n_fits.min() > 1
    assert (refitted.first_raw_score == results.raw_score).all()
    assert ((refitted.first_flagged_by == 1) == (results.if_flag == 1)).all()
    assert refitted.if_flag.sum() == results.if_flag.sum()
    flagged = refitted[refitted.if_flag == 1]
    assert flagged.raw_score.mean() < flagged.first_raw_score.mean()


def test_additional_refit_leaves_flags_unchanged(spark, answers, unscaled):
    refitted = index_by_id(answers(detection.iterative_forest_refit))
    pdf = unscaled.assign(clean=refitted.first_flagged_by.isna())
    df = spark.createDataFrame(pdf.reset_index(names="transactionid"))
    forest = Forest.fit(df, usable="clean")
    scores = index_by_id(
        to_pandas(df.withColumn("raw_score", forest.raw_score()))
    ).raw_score
    assert ((scores < brute_force.cutoff(scores, 0.05)) == refitted.if_flag).all()


@pytest.mark.parametrize("query", DISTRIBUTED_QUERIES)
def test_skew_handling_leaves_scores_unchanged(answers, cramped_answers, query):
    cramped_answers.start(DISTRIBUTED_QUERIES)
    assert_frames_equal(cramped_answers(query), answers(query))


def test_settings_are_tuned_on_latest_review_labels(answers, results, labels):
    tuned = answers(reviews.tune_settings_on_reviews)
    is_fraud = labels[labels.index.isin(results.index)]
    rows = []
    for percent, threshold, _, predictions in sweep_detection_settings(results):
        flagged = predictions.combined_flag[is_fraud.index] == 1
        true_positives = (flagged & is_fraud).sum()
        false_positives = (flagged & ~is_fraud).sum()
        f1 = 2 * true_positives / (is_fraud.sum() + true_positives + false_positives)
        rows.append(
            (
                percent,
                threshold,
                len(is_fraud),
                is_fraud.sum(),
                true_positives,
                false_positives,
                f1,
            )
        )
    best = max(rows, key=lambda row: (row[-1], -row[0], row[1]))
    assert_frames_equal(
        tuned,
        pd.DataFrame([(*row, row == best) for row in rows], columns=tuned.columns),
    )


def test_fraud_classifier_generalises_to_later_transactions(
    answers, results, labels, scaled
):
    predictions = index_by_id(answers(reviews.learn_review_outcomes))
    labelled = results[results.index.isin(labels.index)]
    chronological_ids = labelled.sort_values(["transactiondate", "transactionid"]).index
    train, test = np.split(chronological_ids, [len(labelled) * 4 // 5])
    assert list(predictions.index) == list(results.index)
    assert set(predictions.index[predictions.row_role == "train"]) == set(train)
    assert set(predictions.index[predictions.row_role == "test"]) == set(test)
    assert predictions.is_fraud.dropna().astype(bool).equals(labels[labelled.index])

    probability = predictions.fraud_probability
    assert probability[train].mean() == pytest.approx(labels[train].mean(), abs=0.01)
    # At the optimum over the full training set, residuals are uncorrelated with every feature.
    residuals = probability[train] - labels[train].astype(float)
    assert scaled.loc[train].mul(residuals, axis=0).mean().abs().max() < 0.02
    reference_scores = brute_force.logistic_scores(
        scaled.loc[train], labels[train], scaled.loc[test]
    )
    auc, reference_auc = (
        brute_force.auc(scores, labels[test])
        for scores in (probability[test], reference_scores)
    )
    assert auc > 0.7 and auc >= reference_auc - 0.05
