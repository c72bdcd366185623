"""Sigma clipping: iteratively remove z-score outliers until an iteration removes no rows.

Equal amounts within an account are always kept or removed together, so clipping runs on distinct
amounts weighted by their counts. Regular accounts run all iterations in one task. Hot accounts,
which have too many distinct amounts for one task, use one distributed aggregation per iteration.
"""

from __future__ import annotations

import math
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.moments import zscore
from ledgerwatch.functions.numbers import (
    DOWNSCALE_FACTOR,
    literal,
    scale_down,
    scale_up,
)
from ledgerwatch.operators.grouping import Grouping
from ledgerwatch.settings import (
    DEFAULTS,
    TOLERANCE,
    Settings,
    get_skew_threshold,
    get_shuffle_partitions,
)
from ledgerwatch.workspace import LookupTable, materialize

_PASS_COLUMNS = ("round_no", "n_remaining", "acct_mean", "acct_std")


def clip_outliers(transactions: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each outlier transaction with the number and baseline of the iteration that removed it."""
    df = transactions.selectExpr("transactionid", "accountid", "transactionamount")
    counts_df = df.groupBy("accountid", "transactionamount").agg(
        F.expr("count(*) AS n")
    )
    amounts = materialize(counts_df)
    grouping = Grouping(amounts, ["accountid"], "transactionamount")
    threshold = settings.zscore_threshold + TOLERANCE
    if grouping.hot:
        (regular_df, hot_df), (_, hot_rows) = grouping.split(amounts), grouping.split(
            df
        )
        outliers = _clip_in_buckets(regular_df, threshold).unionByName(
            _clip_hot_accounts(hot_df, hot_rows, threshold)
        )
    else:
        outliers = _clip_in_buckets(amounts, threshold)
    return (
        Grouping.of_accounts(df)
        .join(df, LookupTable.store(outliers), "inner", also_on=["transactionamount"])
        .withColumn("amount_zscore", zscore())
    )


def _clip_in_buckets(amounts: DataFrame, threshold: float) -> DataFrame:
    """Hash accounts into buckets of bounded size and clip each bucket in pandas."""
    spark = amounts.sparkSession
    result_columns = ["accountid", "transactionamount", *_PASS_COLUMNS]

    def clip_bucket(remaining: pd.DataFrame) -> pd.DataFrame:
        outliers = []
        while not remaining.empty:
            codes = pd.factorize(remaining.accountid)[0]
            amount = remaining.transactionamount.to_numpy()
            weight = remaining.n.to_numpy()
            n = np.bincount(codes, weight)[codes]
            mean = np.bincount(codes, weight * amount)[codes] / n
            sum_squares = np.bincount(
                codes, weight * ((amount - mean) * DOWNSCALE_FACTOR) ** 2
            )[codes]
            std = np.sqrt(sum_squares / np.maximum(n - 1, 1)) / DOWNSCALE_FACTOR
            is_outlier = (np.bincount(codes)[codes] > 1) & (
                np.abs(amount - mean) > threshold * std
            )
            baseline = {
                "n_remaining": n.astype(np.int64),
                "acct_mean": mean,
                "acct_std": std,
            }
            outliers.append(
                remaining.assign(round_no=len(outliers) + 1, **baseline)[is_outlier]
            )
            remaining = remaining[
                ~is_outlier & (np.bincount(codes, is_outlier)[codes] > 0)
            ]
        return pd.concat(outliers)[result_columns]

    n_buckets = max(
        math.ceil(amounts.count() / get_skew_threshold(spark)),
        get_shuffle_partitions(spark),
    )
    schema = (
        f"accountid {amounts.schema['accountid'].dataType.simpleString()}, "
        "transactionamount double, round_no int, n_remaining bigint, "
        "acct_mean double, acct_std double"
    )
    bucketed_df = amounts.selectExpr(
        "*", f"pmod(xxhash64(accountid), {n_buckets}) AS bucket"
    )
    return bucketed_df.groupBy("bucket").applyInPandas(clip_bucket, schema)


def _clip_hot_accounts(
    amounts: DataFrame, transactions: DataFrame, threshold: float
) -> DataFrame:
    """Clip hot accounts by tracking the range of remaining amounts, without rewriting the data.

    Each iteration yields one row per hot account. The number of hot accounts is bounded, so the
    next iteration can broadcast the result. Sums are centred on the account's median to keep the
    single-pass variance numerically stable.
    """
    spark = amounts.sparkSession
    amounts = materialize(amounts)
    max_deviation = f"{literal(threshold)} * acct_std"
    variance = (
        "(sum(n * gap * gap) - pow(sum(n * gap), 2) / sum(n)) / greatest(sum(n) - 1, 1)"
    )
    unconverged_accounts = (
        transactions.groupBy("accountid")
        .agg(F.expr("percentile_approx(transactionamount, 0.5, 100) AS centre"))
        .selectExpr("*", "double('-inf') AS kept_from", "double('inf') AS kept_to")
        .toArrow()
    )
    iteration_stats = []
    for iteration in count(1):
        unconverged_accounts = (
            amounts.join(
                F.broadcast(spark.createDataFrame(unconverged_accounts)), "accountid"
            )
            .where("transactionamount BETWEEN kept_from AND kept_to")
            .selectExpr(
                *amounts.columns,
                "centre",
                f"{scale_down('transactionamount - centre')} gap",
            )
            .groupBy("accountid", "centre")
            .agg(
                F.expr("sum(n) AS n_remaining"),
                F.expr(f"centre + {scale_up('sum(n * gap) / sum(n)')} AS acct_mean"),
                F.expr(f"{scale_up(f'sqrt({variance})')} AS acct_std"),
                F.expr("min(transactionamount) AS low"),
                F.expr("max(transactionamount) AS high"),
            )
            .selectExpr(
                "*",
                f"greatest(low, acct_mean - {max_deviation}) AS kept_from",
                f"least(high, acct_mean + {max_deviation}) AS kept_to",
                f"{iteration} AS round_no",
            )
            .where("low < high AND (low < kept_from OR high > kept_to)")
            .toArrow()
        )
        iteration_stats.append(unconverged_accounts)
        if unconverged_accounts.num_rows == 0:
            break

    stats_lookup = LookupTable.store(
        spark.createDataFrame(pa.concat_tables(iteration_stats).combine_chunks())
    )
    return (
        Grouping(amounts, ["accountid"], "transactionamount")
        .join(amounts, stats_lookup, "inner")
        .where("transactionamount BETWEEN low AND high")
        .where("transactionamount NOT BETWEEN kept_from AND kept_to")
        .selectExpr("accountid", "transactionamount", *_PASS_COLUMNS)
    )
