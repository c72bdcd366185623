"""Feature-level explanations for flagged transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerwatch.functions.numbers import literal
from ledgerwatch.operators.forest import Forest
from ledgerwatch.operators.scaler import Scaler
from ledgerwatch.schema import FEATURES, get_row_id_column


def most_unusual_features(results: DataFrame, scaler: Scaler, n: int = 3) -> DataFrame:
    """Return each flagged transaction's top ``n`` features by absolute standardised value.

    Features are ranked within each row to avoid a shuffle. Values that differ only by rounding
    error are treated as ties, which are broken by feature order.
    """
    feature_structs = ", ".join(
        f"""struct(-rint(abs({scaler.scaled_sql(name)}) * 1e11) AS closeness, {i} AS feature_no,
                   '{name}' AS feature, double({name}) AS feature_value,
                   {scaler.scaled_sql(name)} AS scaled_value)"""
        for i, name in enumerate(FEATURES)
    )
    top_features = f"posexplode(slice(sort_array(array({feature_structs})), 1, {n})) AS (place, found)"
    return (
        results.filter("combined_flag = 1")
        .selectExpr("*", top_features)
        .selectExpr(
            get_row_id_column(results),
            "place + 1 AS rank_no",
            "found.feature",
            "found.feature_value",
            "found.scaled_value",
            "risk_level",
        )
    )


def forest_attribution(results: DataFrame, forest: Forest) -> DataFrame:
    """Decompose each flagged transaction's forest score into contributions from the 14 features.

    ``path_contribution`` is the change in the row's mean path length due to splits on a feature.
    ``score_contribution`` converts it to score units: a row's 14 values sum to its raw score minus
    the neutral score of -0.5. Negative values make a row more anomalous and rank first.
    """
    # The score is -0.5 * exp(exponent), with the exponent proportional to the total path length change.
    exponent = "ln(-2 * raw_score)"
    expected_path_length = literal(forest.trees.usual_path or 1)
    slope = f"ln(2) / 2 / {expected_path_length} * if({exponent} = 0, 1D, expm1({exponent}) / {exponent})"
    contribution_structs = ", ".join(
        f"struct(credits[{i}] AS path, {i} AS no, '{name}' AS feature, double({name}) AS value)"
        for i, name in enumerate(FEATURES)
    )
    return (
        results.filter("combined_flag = 1")
        .withColumn("credits", forest.path_contributions())
        .selectExpr(
            "*",
            f"posexplode(sort_array(array({contribution_structs}))) AS (place, part)",
        )
        .selectExpr(
            get_row_id_column(results),
            "place + 1 AS rank_no",
            "part.feature",
            "part.value AS feature_value",
            "part.path AS path_contribution",
            f"part.path * {slope} AS score_contribution",
            "raw_score",
            "risk_level",
        )
    )
