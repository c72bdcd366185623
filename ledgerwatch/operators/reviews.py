"""Evaluate and tune the detectors using labels from case reviews."""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.numbers import literal
from ledgerwatch.operators import sweeps
from ledgerwatch.operators.cleaning import deduplicate_keep_last
from ledgerwatch.operators.rankings import top_n
from ledgerwatch.operators.running import with_global_rank
from ledgerwatch.schema import FEATURES
from ledgerwatch.workspace import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class OutcomeEstimates:
    """Predicted fraud probabilities for all transactions, with the model's test set AUC.

    Attributes:
        test_auc: area under the ROC curve; ``None`` unless the test set contains both classes.
    """

    probabilities: DataFrame
    test_auc: float | None


def get_latest_labels(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null ``is_fraud`` label for each transaction."""
    labelled_df = reviews.filter("is_fraud IS NOT NULL")
    latest_df = deduplicate_keep_last(
        labelled_df, ["transactionid"], ["reviewed_at", "review_id"]
    )
    return latest_df.select("transactionid", "is_fraud")


def evaluate_zscore_thresholds(scored_df: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute the confusion matrix, precision and recall for each z-score threshold."""
    labelled_df = scored_df.join(labels, "transactionid")
    confusion_matrix = sweeps.aggregate_by_threshold(
        labelled_df.groupBy(sweeps.count_thresholds_exceeded(), "is_fraud").count(),
        """coalesce(sum(if({flagged} AND is_fraud, count, 0)), 0) AS true_positives,
           coalesce(sum(if({flagged} AND NOT is_fraud, count, 0)), 0) AS false_positives,
           coalesce(sum(if(NOT {flagged} AND is_fraud, count, 0)), 0) AS false_negatives,
           coalesce(sum(if(NOT {flagged} AND NOT is_fraud, count, 0)), 0) AS true_negatives""",
    )
    return confusion_matrix.selectExpr(
        "*",
        "try_divide(true_positives, true_positives + false_positives) AS precision_rate",
        "try_divide(true_positives, true_positives + false_negatives) AS recall_rate",
    )


def tune_settings(scored_df: DataFrame, labels: DataFrame) -> DataFrame:
    """Grid search all 180 parameter combinations by F1, breaking ties in favour of fewer flags."""
    conditions = {
        "n_labelled": "true",
        "n_fraud": "is_fraud",
        "true_positives": "(by_forest OR by_rule) AND is_fraud",
        "false_positives": "(by_forest OR by_rule) AND NOT is_fraud",
    }
    f1 = "coalesce(try_divide(2 * true_positives, n_fraud + true_positives + false_positives), 0D)"
    labelled_df = scored_df.join(labels, "transactionid")
    metrics_df = (
        sweeps.count_flags_by_params(
            labelled_df, sweeps.compute_score_cutoffs(scored_df), ["is_fraud"]
        )
        .groupBy("contamination_pct", "zscore_threshold")
        .agg(
            *(
                F.expr(f"sum(if({cond}, n, 0)) AS {name}")
                for name, cond in conditions.items()
            )
        )
        .withColumn("f1", F.expr(f1))
    )
    ranked_df = top_n(
        metrics_df,
        ["-f1", "contamination_pct", "-zscore_threshold"],
        sweeps.N_PARAM_COMBINATIONS,
    )
    return ranked_df.selectExpr("* EXCEPT (rank_no)", "rank_no = 1 AS chosen")


def train_fraud_classifier(
    features: DataFrame, labels: DataFrame, train_fraction: float = 0.8
) -> OutcomeEstimates:
    """Train and evaluate a logistic regression model using a chronological train/test split."""
    labelled_df = features.selectExpr("transactionid", "transactiondate", *FEATURES)
    labelled_df = materialize(labelled_df.join(labels, "transactionid"))
    ranked_df = with_global_rank(
        labelled_df, ["transactiondate", "transactionid"], "case_no"
    )
    is_train = (
        f"case_no <= {math.floor(Fraction(str(train_fraction)) * ranked_df.count())}"
    )

    probability_sql = _fit_logistic_regression(ranked_df.filter(is_train))
    test_auc = _area_under_roc(ranked_df.filter(f"NOT {is_train}"), probability_sql)
    log.info("area under the ROC curve on the held-out cases: %s", test_auc)

    split_df = ranked_df.selectExpr(
        "transactionid", "is_fraud", f"if({is_train}, 'train', 'test') AS role"
    )
    probabilities = features.join(split_df, "transactionid", "left").selectExpr(
        "transactionid",
        "coalesce(role, 'unlabelled') AS row_role",
        "is_fraud",
        f"{probability_sql} AS fraud_probability",
    )
    return OutcomeEstimates(probabilities, test_auc)


def _fit_logistic_regression(train_df: DataFrame) -> str:
    """Fit the model and return it as a SQL expression, so scoring needs no feature vectors."""
    n_rows, fraud_rate = train_df.selectExpr("count(*)", "avg(int(is_fraud))").first()
    if fraud_rate in (None, 0, 1):
        return literal(fraud_rate)
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    assembled_df = assembler.transform(train_df).selectExpr(
        "features", "double(is_fraud) AS label"
    )
    # Regularising by 1 / n_rows keeps the weights finite when the classes are linearly separable.
    model = LogisticRegression(regParam=1 / n_rows).fit(assembled_df)
    weights = map(literal, model.coefficients.toArray())
    terms = " + ".join(
        f"{weight} * {name}" for weight, name in zip(weights, FEATURES, strict=True)
    )
    return f"1 / (1 + exp(-({literal(model.intercept)} + {terms})))"


def _area_under_roc(test_df: DataFrame, probability_sql: str) -> float | None:
    predictions = test_df.selectExpr(
        f"{probability_sql} AS rawPrediction", "double(is_fraud) AS label"
    )
    (has_both_classes,) = (
        predictions.dropna().selectExpr("min(label) < max(label)").first()
    )
    return (
        BinaryClassificationEvaluator().evaluate(predictions)
        if has_both_classes
        else None
    )
