"""Data cleaning: parse strings, drop incomplete rows, impute with medians and deduplicate.

The order affects the result: medians are computed after incomplete rows are dropped, but before
deduplication.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions import parsing
from ledgerwatch.functions.numbers import finite_or_null, literal
from ledgerwatch.functions.text import standardise_transaction_type
from ledgerwatch.operators.grouping import Grouping
from ledgerwatch.operators.quantiles import exact_quantiles, grouped_quantile
from ledgerwatch.schema import IMPUTED_COLUMNS, NUMERIC_COLUMNS, quoted

Medians = Mapping[str, float | None]


def parse_fields(
    raw_df: DataFrame,
    skip_columns: Sequence[str] = (),
    timestamp_pattern: str | None = None,
) -> DataFrame:
    """Parse string columns into typed values. Extra columns only have null markers set to null."""

    def parse_column(name: str) -> Column:
        if name in NUMERIC_COLUMNS:
            return parsing.parse_number(name)
        if name == "transactiondate":
            return parsing.parse_timestamp(name, timestamp_pattern)
        return parsing.parse_text(name)

    string_columns = [
        name
        for name, dtype in raw_df.dtypes
        if dtype == "string" and name not in skip_columns
    ]
    return raw_df.withColumns({name: parse_column(name) for name in string_columns})


def deduplicate_keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, treating null keys as equal.

    Partial aggregation reduces each key to one row per task before the shuffle.
    """
    return _deduplicate(df, keys, order_by, "min_by")


def deduplicate_keep_last(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key; see :func:`deduplicate_keep_first`."""
    return _deduplicate(df, keys, order_by, "max_by")


def fit_medians(df: DataFrame) -> Medians:
    """Compute the exact median of the finite values in each imputed column."""
    quantiles = exact_quantiles(df, list(IMPUTED_COLUMNS), [0.5])
    return {name: median for name, (median,) in quantiles.items()}


def medians_by_scope(df: DataFrame, scope_grouping: Grouping) -> DataFrame:
    """Compute ``median_duration``, ``median_logins`` and ``median_balance`` for each scope.

    Spark's ``median`` holds a group's values in memory, so hot keys use a rank-based median instead.
    """

    def aggregate_medians(values_df: DataFrame, agg_template: str) -> DataFrame:
        return values_df.groupBy(*scope_grouping.keys).agg(
            *(
                F.expr(f"{agg_template.format(name)} AS median_{suffix}")
                for name, suffix in IMPUTED_COLUMNS.items()
            )
        )

    if not scope_grouping.hot:
        return aggregate_medians(df, "median({})")
    regular_df, hot_df = scope_grouping.split(df)
    id_columns = [*scope_grouping.keys, scope_grouping.row_id]
    long_df = hot_df.unpivot(id_columns, list(IMPUTED_COLUMNS), "name", "value").filter(
        "value IS NOT NULL"
    )
    quantiles_df = grouped_quantile(
        long_df, scope_grouping.refined(long_df, "name"), "value", 0.5, "median"
    )
    hot_medians = aggregate_medians(
        quantiles_df, "max(median) FILTER (WHERE name = '{}')"
    )
    return aggregate_medians(regular_df, "median({})").unionByName(hot_medians)


def with_clean_values(df: DataFrame, medians: Medians | None = None) -> DataFrame:
    """Impute null and non-finite numbers with medians, and standardise the transaction type.

    If ``medians`` is omitted, ``df`` must contain the median columns from :func:`medians_by_scope`.
    """
    cleaned_columns = {
        "transactiontype": F.expr(standardise_transaction_type("transactiontype"))
    }
    for name, suffix in IMPUTED_COLUMNS.items():
        median = f"median_{suffix}" if medians is None else literal(medians[name])
        cleaned_columns[name] = F.expr(f"coalesce({finite_or_null(name)}, {median})")
    return df.withColumns(cleaned_columns)


def _deduplicate(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    value_columns = ", ".join(quoted(name) for name in df.columns if name not in keys)
    selected_row = F.expr(
        f"{agg_func}(struct({value_columns}), struct({', '.join(order_by)})) AS _kept"
    )
    output_columns = [
        quoted(name) if name in keys else f"_kept.{quoted(name)}" for name in df.columns
    ]
    return df.groupBy(*keys).agg(selected_row).selectExpr(*output_columns)
