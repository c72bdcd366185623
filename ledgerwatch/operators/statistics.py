"""Summary statistics, correlations and monthly drift of numeric columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.dates import month_start
from ledgerwatch.functions.numbers import literal, scale_down, scale_up
from ledgerwatch.operators.quantiles import unpivot_columns, exact_quantiles
from ledgerwatch.operators.scaler import Scaler
from ledgerwatch.schema import FEATURES

# Numeric columns of the correlation chart, in display order.
CORRELATED_COLUMNS = (
    "transactionamount",
    "transactionduration",
    "loginattempts",
    "accountbalance",
    "hour",
    "day_of_week",
    "amount_zscore",
    "rolling_tx_count_7d",
    "rolling_spend_7d",
)
_FLAG_COLUMNS = ("combined_flag", "zscore_flag")


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles per column."""
    quartiles = exact_quantiles(df, columns, [0.25, 0.5, 0.75])
    values_sql = ", ".join(
        f"({i}, '{name}', {', '.join(map(literal, quartiles[name]))})"
        for i, name in enumerate(columns)
    )
    stats_df = (
        unpivot_columns(df, columns)
        .groupBy("column_no")
        .agg(
            F.expr("count(value) AS n_values"),
            F.expr("avg(value) AS mean_value"),
            F.expr(scale_up(f"stddev_samp({scale_down('value')})")).alias("std_value"),
            F.expr("min(value) AS min_value"),
            F.expr("max(value) AS max_value"),
        )
    )
    stat_cols = (
        "mean_value",
        "std_value",
        "min_value",
        "q25",
        "q50",
        "q75",
        "max_value",
    )
    return (
        df.sparkSession.sql(
            f"VALUES {values_sql} AS known(column_no, column_name, q25, q50, q75)"
        )
        .join(stats_df, "column_no", "left")
        .selectExpr("column_name", "coalesce(n_values, 0) AS n_values", *stat_cols)
    )


def compute_correlations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Compute Pearson correlations for pairs of non-null columns in a single aggregation.

    The result is null if either column is constant, where Spark's ``corr`` raises in ANSI mode.
    Columns are mean-centred first to keep the sums of products numerically stable.
    """
    columns = list(dict.fromkeys(name for pair in pairs for name in pair))
    scaled_df = Scaler.fit(df, columns).transform(df.select(*columns), columns)

    def build_correlation_sql(a: str, b: str) -> str:
        denom = f"sqrt(sum({a} * {a}) * sum({b} * {b}))"
        corr = (
            f"if({denom} > 0, greatest(-1D, least(1D, sum({a} * {b}) / {denom})), NULL)"
        )
        return f"struct('{a}' AS column_a, '{b}' AS column_b, {corr} AS correlation)"

    pair_structs = ", ".join(build_correlation_sql(a, b) for a, b in pairs)
    return scaled_df.selectExpr(f"array({pair_structs}) AS pairs").select(
        F.inline("pairs")
    )


def compute_chart_correlations(df: DataFrame) -> DataFrame:
    """Compute pairwise correlations among the chart columns and flag columns present in ``df``."""
    columns = [
        name for name in (*CORRELATED_COLUMNS, *_FLAG_COLUMNS) if name in df.columns
    ]
    return compute_correlations(
        df, [(a, b) for i, a in enumerate(columns) for b in columns[:i]]
    )


def feature_correlation(correlations: DataFrame) -> DataFrame:
    """Select the feature-to-feature lower triangle from :func:`compute_chart_correlations`."""
    return correlations.filter(f"column_a NOT IN {_FLAG_COLUMNS}")


def flag_correlation(correlations: DataFrame) -> DataFrame:
    """Select each feature's correlation with each flag from :func:`compute_chart_correlations`."""
    pairs = correlations.filter(
        f"column_a IN {_FLAG_COLUMNS} AND column_b NOT IN {_FLAG_COLUMNS}"
    )
    pivoted_df = (
        pairs.groupBy("column_b")
        .pivot("column_a", list(_FLAG_COLUMNS))
        .max("correlation")
    )
    return pivoted_df.toDF("feature", *(f"with_{flag}" for flag in _FLAG_COLUMNS))


def compute_monthly_feature_drift(features: DataFrame, scaler: Scaler) -> DataFrame:
    """Compute each scaled feature's monthly mean and standard deviation (0 and 1 if no drift)."""
    scaled_df = scaler.transform(features).withColumn("month_start", month_start())
    return (
        unpivot_columns(scaled_df, FEATURES, keep=["month_start"])
        .groupBy("month_start", "column_no")
        .agg(
            F.expr(f"array{FEATURES}[column_no] AS feature"),
            F.expr("count(*) AS n_rows"),
            F.expr("avg(value) AS scaled_mean"),
            F.expr("stddev_pop(value) AS scaled_std"),
        )
        .drop("column_no")
    )
