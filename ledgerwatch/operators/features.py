"""The 14 model features and the ledger statistics used to compute them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.dates import calendar_fields
from ledgerwatch.functions.moments import ratio_to_mean
from ledgerwatch.functions.text import debit_indicator
from ledgerwatch.operators.baselines import (
    fit_baselines,
    with_baselines,
    with_zscores_and_velocity,
)
from ledgerwatch.operators.cleaning import Medians, fit_medians, with_clean_values
from ledgerwatch.operators.grouping import Grouping
from ledgerwatch.operators.velocity import with_velocity
from ledgerwatch.schema import (
    IMPUTED_COLUMNS,
    VELOCITY_COLUMNS,
    is_prepared,
    get_row_id_column,
)
from ledgerwatch.settings import NIGHT_HOURS
from ledgerwatch.sources import files
from ledgerwatch.workspace import LookupTable, run_concurrently, materialize

# Frequencies sum to 1, so at most N locations can have a frequency of 1/N or more.
_MAX_COMMON_LOCATIONS = 100_000


@dataclass(frozen=True)
class FeatureStatistics:
    """Statistics fitted on a ledger and reused to compute consistent features for new transactions."""

    medians: Medians
    baselines: LookupTable
    locations: LookupTable
    night_hours: tuple[int, ...]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> FeatureStatistics:
        """Load the statistics saved by :func:`ledger_features`."""
        metadata = files.read_json(spark, f"{folder}/statistics.json")
        baselines = LookupTable.load(spark, f"{folder}/baselines")
        locations = LookupTable.load(spark, f"{folder}/locations")
        return cls(
            metadata["medians"], baselines, locations, tuple(metadata["night_hours"])
        )

    def apply(self, df: DataFrame, source_df: DataFrame) -> DataFrame:
        """Clean valid rows that already have velocity features, and add the remaining features.

        If any median is missing, the training data had no complete rows and the result is empty.

        Args:
            source_df: the stored table that ``df`` derives from, used to detect hot keys.
        """
        if None in self.medians.values():
            df = df.filter("false")
        df = with_clean_values(df, self.medians).withColumns(
            calendar_fields(self.night_hours)
        )
        df = with_baselines(df, Grouping.of_accounts(source_df), self.baselines)
        location_grouping = Grouping(source_df, ["location"], "transactionid")
        return with_encodings(location_grouping.join(df, self.locations))


def ledger_features(
    transactions: DataFrame,
    folder: str | None = None,
    night_hours: Sequence[int] = NIGHT_HOURS,
) -> DataFrame:
    """Fit statistics on valid transactions and use them to clean values and add all features.

    Rows from a prepared export keep their existing values, calendar fields and z-scores.
    Any other existing feature columns are overwritten.

    Args:
        folder: optional path for saving the :class:`FeatureStatistics` to reuse on new transactions.
    """
    spark = transactions.sparkSession
    transactions = transactions.drop(*VELOCITY_COLUMNS, "location_freq")
    row_id = get_row_id_column(transactions)
    prepared = is_prepared(transactions)
    account_grouping = Grouping.of_accounts(transactions, row_id)
    frequencies = location_shares(transactions).drop("n_transactions")

    def add_aggregate_features() -> DataFrame:
        """Store the lookup tables and detect hot accounts concurrently, then build the query plan."""
        locations, baselines, _ = run_concurrently(
            spark,
            lambda: LookupTable.store(frequencies, folder and f"{folder}/locations"),
            lambda: folder
            and LookupTable.store(fit_baselines(transactions), f"{folder}/baselines"),
            lambda: account_grouping.hot,
        )
        enriched_df = with_location_shares(transactions, locations)
        if prepared:
            return with_velocity(enriched_df, account_grouping)
        if baselines and baselines.fits_broadcast:
            return with_baselines(
                with_velocity(enriched_df, account_grouping),
                account_grouping,
                baselines,
            )
        # Use window functions to avoid the second shuffle that joining a large baseline table needs.
        return with_zscores_and_velocity(enriched_df, account_grouping)

    df, medians = run_concurrently(
        spark, add_aggregate_features, lambda: fit_medians(transactions)
    )
    if folder:
        metadata = {"medians": medians, "night_hours": list(night_hours)}
        files.write_json(spark, f"{folder}/statistics.json", metadata)

    if not prepared:
        df = with_clean_values(df, medians).withColumns(calendar_fields(night_hours))
    return with_encodings(df)


def features_by_scope(cleaned_df: DataFrame, scope_grouping: Grouping) -> DataFrame:
    """Add all features and the row count ``n_scored``, computed independently for each scope.

    A scope with a missing median has no complete rows, so each scope is kept or dropped as a whole.
    """
    count_exprs = {"n_scored": "count(*)", "_n_located": "count(location)"}
    df = with_zscores_and_velocity(
        cleaned_df, scope_grouping.refined(cleaned_df, "accountid")
    )
    df = scope_grouping.refined(cleaned_df, "location").with_aggregates(
        df, {"_n": "count(location)"}
    )
    df = scope_grouping.refined(cleaned_df).with_aggregates(df, count_exprs)
    derived_columns = {
        **calendar_fields(),
        "location_freq": F.expr("try_divide(_n, _n_located)"),
    }
    return with_encodings(df.withColumns(derived_columns).drop("_n", "_n_located"))


def location_shares(transactions: DataFrame) -> DataFrame:
    """Compute each location's count and relative frequency among rows with a non-null location."""
    non_null_df = transactions.filter("location IS NOT NULL")
    counts_df = non_null_df.groupBy("location").agg(
        F.expr("count(*) AS n_transactions")
    )
    total = counts_df.selectExpr("sum(n_transactions)").scalar()
    return counts_df.withColumn("location_freq", F.col("n_transactions") / total)


def with_location_shares(df: DataFrame, frequencies: LookupTable) -> DataFrame:
    """Add ``location_freq`` to the rows of a stored table; it is null for unmatched locations.

    Locations have a long tail, but most rows have a common one. If the full lookup is too large to
    broadcast, broadcast the common locations and shuffle only the remaining rows.
    """
    location_grouping = Grouping(df, ["location"], get_row_id_column(df))
    if frequencies.fits_broadcast:
        return location_grouping.join(df, frequencies)
    common_locations = LookupTable.store(
        frequencies.rows.filter(f"location_freq >= 1 / {_MAX_COMMON_LOCATIONS}")
    )
    if not common_locations.fits_broadcast:
        return location_grouping.join(df, frequencies)
    joined_df = location_grouping.join(df, common_locations)
    is_rare = "(location IS NOT NULL AND location_freq IS NULL)"
    rare_df = location_grouping.join(
        joined_df.filter(is_rare).drop("location_freq"), frequencies
    )
    return joined_df.filter(f"NOT {is_rare}").unionByName(materialize(rare_df))


def with_encodings(df: DataFrame) -> DataFrame:
    """Encode the ratio, debit and location features, and drop rows with missing features.

    At this point only imputed columns can be null, and only if no median was available.
    """
    encoded_columns = {
        "amount_to_mean_ratio": ratio_to_mean(),
        "is_debit": F.expr(debit_indicator("transactiontype")),
        "location_freq": F.expr("coalesce(location_freq, 0D)"),
    }
    return df.withColumns(encoded_columns).dropna(subset=list(IMPUTED_COLUMNS))
