"""Standardise columns to mean 0 and population standard deviation 1."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.functions.numbers import literal, scale_down, scale_up
from ledgerwatch.schema import FEATURES, quoted
from ledgerwatch.sources.tables import read_output, write_table

_SCALER_SCHEMA = pa.schema(
    {
        "feature": pa.string(),
        "feature_no": pa.int32(),
        "n_rows": pa.int64(),
        "mean_value": pa.float64(),
        "scale_value": pa.float64(),
    }
)


@dataclass(frozen=True)
class Scaler:
    """Standard scaler with per-column means and scales, both empty if fitted on empty input.

    Unlike Spark ML's scaler, it divides by the population standard deviation, or by 1 for a
    constant column.
    """

    n_rows: int
    means: dict[str, float]
    scales: dict[str, float]

    @classmethod
    def fit(cls, rows: DataFrame, columns: Sequence[str] = FEATURES) -> Scaler:
        """Compute the mean and scale of each column in a single aggregation."""

        def build_stats_sql(expr: str) -> str:
            scale = scale_up(f"stddev_pop({scale_down(expr)})")
            constant_stats = f"array(min({expr}), 1D)"
            varying_stats = f"array(avg({expr}), {scale})"
            return f"if(min({expr}) = max({expr}), {constant_stats}, {varying_stats})"

        agg_exprs = (build_stats_sql(f"double({name})") for name in columns)
        n_rows, *stats = rows.selectExpr("count(*)", *agg_exprs).first()
        stats_by_column = dict(zip(columns, stats, strict=True)) if n_rows else {}
        means = {name: mean for name, (mean, _) in stats_by_column.items()}
        return cls(
            n_rows, means, {name: scale for name, (_, scale) in stats_by_column.items()}
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Scaler:
        """Load a scaler written by :meth:`save`."""
        rows = read_output(spark, f"{model_dir}/scaler").collect()
        rows.sort(key=lambda row: row.feature_no)
        means = {row.feature: row.mean_value for row in rows}
        scales = {row.feature: row.scale_value for row in rows}
        return cls(rows[0].n_rows if rows else 0, means, scales)

    def save(self, spark: SparkSession, model_dir: str) -> DataFrame:
        """Write one row per column to the model directory and return the written table."""
        rows = [
            dict(
                zip(
                    _SCALER_SCHEMA.names,
                    (name, i, self.n_rows, mean, self.scales[name]),
                )
            )
            for i, (name, mean) in enumerate(self.means.items())
        ]
        scaler_df = spark.createDataFrame(pa.Table.from_pylist(rows, _SCALER_SCHEMA))
        return write_table(scaler_df.coalesce(1), f"{model_dir}/scaler")

    def scaled_sql(self, column: str) -> str:
        """Return the SQL expression that standardises a column."""
        mean = literal(self.means.get(column, 0))
        scale = literal(self.scales.get(column, 1))
        return f"(({column} - {mean}) / {scale})"

    def transform(
        self, rows: DataFrame, columns: Sequence[str] = FEATURES
    ) -> DataFrame:
        """Replace ``columns`` with their standardised values, leaving other columns unchanged."""
        scaled_exprs = {name: f"{self.scaled_sql(name)} AS {name}" for name in columns}
        return rows.selectExpr(
            *(scaled_exprs.get(name, quoted(name)) for name in rows.columns)
        )
