"""Isolation forests on Spark: distributed sampling, training and scoring.

Each training task receives only the rows sampled for its trees, about 3,000 regardless of table
size. Scoring is a narrow transformation that sends only the feature columns to Python.

Split thresholds are drawn uniformly between a feature's minimum and maximum in a node, so shifting
or scaling a feature transforms its thresholds equally and leaves all paths unchanged. The forest is
therefore trained and applied on unscaled features, which is equivalent to standardising them and
saves a table scan. :meth:`Forest.node_table` reports each threshold in both units.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ledgerwatch.functions.numbers import literal
from ledgerwatch.operators.sampling import sample_key, sample_prefilter
from ledgerwatch.operators.scaler import Scaler
from ledgerwatch.operators.trees import ForestBuilder, ForestArrays, to_feature_matrix
from ledgerwatch.schema import FEATURES, get_row_id_column
from ledgerwatch.settings import (
    DEFAULTS,
    Settings,
    get_skew_threshold,
    get_shuffle_partitions,
)

# Trees are trained in batches that each sample this many rows in total.
_ROWS_PER_TREE_BATCH = 2560

_NODE_COLUMNS = ("tree_id", "node_id", "depth", "n_rows")
_SUMMED_FEATURES = ("amount_zscore", "amount_to_mean_ratio", "rolling_spend_7d")


@dataclass(frozen=True)
class Forest:
    """An isolation forest fitted on the 14 features. Its size depends only on the settings."""

    trees: ForestArrays

    @classmethod
    def fit(
        cls,
        features: DataFrame,
        settings: Settings = DEFAULTS,
        usable: str = "true",
        lookup_df: DataFrame | None = None,
    ) -> Forest:
        """Fit on the rows of a stored feature table that satisfy the SQL predicate ``usable``.

        Args:
            lookup_df: extra columns that ``usable`` can reference, null for unmatched rows. Its
                first column must be a unique join key. Only the sampled rows are joined.
        """
        return fit_forests(features, [settings.seed], settings, usable, lookup_df)[0]

    @classmethod
    def from_node_table(cls, nodes: DataFrame) -> Forest:
        """Rebuild a forest from its :meth:`node_table`."""
        encoded_nodes = nodes.selectExpr(
            *_NODE_COLUMNS,
            f"coalesce(array_position(array{FEATURES}, feature) - 1, 0) AS feature_no",
            "coalesce(unscaled_threshold, double('inf')) AS cut",
        )
        return cls(ForestArrays.from_nodes(encoded_nodes.toArrow()))

    def raw_score(self) -> Column:
        """Return the anomaly score column, with values between -1 (anomalous) and 0."""
        trees = self.trees

        def raw_score(*columns: pa.Array) -> pa.Array:
            return pa.array(trees.scores(to_feature_matrix(columns)))

        return F.arrow_udf(raw_score, "double")(*FEATURES)

    def path_contributions(self) -> Column:
        """Return an array column of each feature's contribution to the row's mean path length."""
        trees = self.trees

        def path_contributions(*columns: pa.Array) -> pa.Array:
            contributions = trees.contributions(to_feature_matrix(columns))
            offsets = np.arange(0, contributions.size + 1, len(columns), dtype=np.int32)
            return pa.ListArray.from_arrays(offsets, contributions.T.ravel())

        return F.arrow_udf(path_contributions, "array<double>")(*FEATURES)

    def node_table(self, spark: SparkSession, scaler: Scaler) -> DataFrame:
        """Return one row per tree node. ``threshold`` applies to the standardised feature."""
        means = ", ".join(literal(scaler.means.get(name)) for name in FEATURES)
        scales = ", ".join(literal(scaler.scales.get(name)) for name in FEATURES)
        split_exprs = {
            "feature": f"array{FEATURES}[feature_no]",
            "threshold": f"(cut - array({means})[feature_no]) / array({scales})[feature_no]",
            "left_id": "2 * node_id + 1",
            "right_id": "2 * node_id + 2",
            "unscaled_threshold": "cut",
        }
        return spark.createDataFrame(self.trees.nodes()).selectExpr(
            *_NODE_COLUMNS,
            *(
                f"if(cut < double('inf'), {sql}, NULL) AS {name}"
                for name, sql in split_exprs.items()
            ),
        )


def fit_forests(
    features: DataFrame,
    seeds: Sequence[int],
    settings: Settings = DEFAULTS,
    usable: str = "true",
    lookup_df: DataFrame | None = None,
) -> list[Forest]:
    """Fit one forest per seed in a single scan. Each batch of trees has its own task and sample."""
    row_id = get_row_id_column(features)
    n_rows = features.count()
    builders = {seed: _make_tree_builder(settings, seed) for seed in seeds}
    columns = list(FEATURES)
    batch_size = min(
        max(_ROWS_PER_TREE_BATCH // settings.sample_size, 1), settings.n_trees
    )
    batches = [
        (seed, start)
        for seed in builders
        for start in range(0, settings.n_trees, batch_size)
    ]
    batches_sql = ", ".join(f"({seed}L, {start})" for seed, start in batches)
    sampled_df = (
        features.selectExpr(
            "*", f"inline(array({batches_sql})) AS (_seed, _first_tree)"
        )
        .selectExpr(
            "*", f"{_tree_batch_sample_key(row_id, '_seed', '_first_tree')} AS _lot"
        )
        .filter(sample_prefilter("_lot", batch_size * settings.sample_size, n_rows))
    )
    if lookup_df is not None:
        sampled_df = sampled_df.join(lookup_df, lookup_df.columns[0], "left")
    batch_columns = ("_seed AS seed", "_first_tree AS first_tree", "_lot")
    training_df = sampled_df.selectExpr(
        row_id, *FEATURES, f"{usable} AS _usable", *batch_columns
    )
    training_df = training_df.repartition(len(batches), "seed", "first_tree")

    def fit_tree_batch(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by([("_lot", "ascending"), (row_id, "ascending")])
        seed = sample["seed"][0].as_py()
        start = sample["first_tree"][0].as_py()
        matrix = to_feature_matrix(sample.select(columns).columns)
        tree_slice = slice(start, start + batch_size)
        trees = builders[seed].grow(
            matrix, n_rows, tree_slice, np.asarray(sample["_usable"])
        )
        nodes = trees.nodes(tree_slice)
        return nodes.append_column("seed", pa.repeat(seed, len(nodes)))

    schema = ", ".join(f"{name} int" for name in _NODE_COLUMNS)
    schema += ", feature_no tinyint, cut double, seed bigint"
    all_nodes = (
        training_df.groupBy("seed", "first_tree")
        .applyInArrow(fit_tree_batch, schema)
        .toArrow()
    )
    return [
        Forest(ForestArrays.from_nodes(all_nodes.filter(pc.field("seed") == seed)))
        for seed in seeds
    ]


def score_within_groups(
    df: DataFrame,
    keys: Sequence[str],
    n_train: str,
    settings: Settings = DEFAULTS,
    trains: str = "true",
    n_rows: str | None = None,
) -> DataFrame:
    """Fit a forest for each group and add ``raw_score`` to the group's rows, with one shuffle.

    Large groups are salted into buckets of bounded size. The group's training sample is replicated
    to every bucket, so each fits the same trees. This is cheaper than distributing a forest per group.

    Args:
        n_train: the column holding the group's training row count, which must be at least 1.
        trains: SQL predicate that selects the training rows; defaults to all rows.
        n_rows: SQL expression for the group's total row count, if it differs from ``n_train``.
    """
    spark = df.sparkSession
    row_id = get_row_id_column(df)
    sample_key_sql = _tree_batch_sample_key(row_id, settings.seed, first_tree=0)
    in_sample = sample_prefilter(
        sample_key_sql, settings.n_trees * settings.sample_size, n_train
    )
    n_buckets = f"ceil(({n_rows or n_train}) / {2 * get_skew_threshold(spark)})"
    salted_df = df.selectExpr(
        "*",
        f"if(({trains}) AND {in_sample}, {sample_key_sql}, NULL) AS _lot",
        f"pmod(xxhash64({row_id}), {n_buckets}) AS _home",
    )
    buckets_sql = f"explode(if(_lot IS NULL, array(_home), sequence(0, {n_buckets} - 1))) AS _part"
    builder = _make_tree_builder(settings, settings.seed)
    columns = list(FEATURES)
    input_columns = df.columns

    def fit_and_score(bucket: pa.Table) -> pa.Table:
        sample = bucket.filter(bucket["_lot"].is_valid()).select(
            ["_lot", row_id, *columns]
        )
        sample = sample.sort_by([("_lot", "ascending"), (row_id, "ascending")])
        trees = builder.grow(
            to_feature_matrix(sample.select(columns).columns),
            bucket[n_train][0].as_py(),
        )
        assigned_rows = bucket.filter(
            np.equal(bucket["_part"], bucket["_home"])
        ).select(input_columns)
        scores = trees.scores(to_feature_matrix(assigned_rows.select(columns).columns))
        return assigned_rows.append_column("raw_score", pa.array(scores))

    schema = StructType([*df.schema, StructField("raw_score", DoubleType())])
    # Training is expensive relative to the data size, so shuffle partitions must not be coalesced.
    partitioned_df = salted_df.selectExpr("*", buckets_sql).repartition(
        get_shuffle_partitions(spark), *keys, "_part"
    )
    return partitioned_df.groupBy(*keys, "_part").applyInArrow(fit_and_score, schema)


def _make_tree_builder(settings: Settings, seed: int) -> ForestBuilder:
    summed_indices = [FEATURES.index(name) for name in _SUMMED_FEATURES]
    return ForestBuilder(
        seed, settings.n_trees, settings.sample_size, len(FEATURES), summed_indices
    )


def _tree_batch_sample_key(row_id: str, seed: int | str, first_tree: int | str) -> str:
    return sample_key(row_id, f"xxhash64(bigint({seed}), {first_tree})")
