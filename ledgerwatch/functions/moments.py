"""Mergeable statistics for computing means and standard deviations without rescanning rows.

Moments are stored as a struct of the count ``n``, the ``mean``, the sum of squared deviations
``m2``, the minimum ``low`` and the maximum ``high``. Comparing min and max reliably detects
constant values, which a computed variance cannot. Deviations are scaled down before squaring
(see :mod:`ledgerwatch.functions.numbers`), and ``m2`` is stored at that scale.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerwatch.functions.numbers import scale_down, scale_up
from ledgerwatch.settings import TOLERANCE

_MOMENTS_TYPE = "struct<n: bigint, mean: double, m2: double, low: double, high: double>"


def build_moments(n: str, mean: str, variance: str, low: str, high: str) -> Column:
    """Build a moments struct from SQL expressions.

    ``variance`` must be the population variance of the scaled-down values.
    """
    fields_sql = f"{n}, {mean}, ({variance}) * ({n}), {low}, {high}"
    return F.expr(f"CAST(struct({fields_sql}) AS {_MOMENTS_TYPE})")


def moment_aggregates(value: str = "transactionamount") -> dict[str, str]:
    """Return the SQL aggregate expressions for :func:`build_moments`, in argument order."""
    arguments = {
        "count": value,
        "avg": value,
        "var_pop": scale_down(value),
        "min": value,
        "max": value,
    }
    return {name: f"{name}({argument})" for name, argument in arguments.items()}


def aggregate_moments(value: str = "transactionamount", over: str = "") -> Column:
    """Compute the moments of a value per group, or over a window if given an ``OVER`` clause."""
    return build_moments(
        *(f"{agg_expr} {over}" for agg_expr in moment_aggregates(value).values())
    )


def constant_moments(value: str, count: str) -> Column:
    """Return the moments of a single value repeated ``count`` times."""
    return build_moments(count, value, "0", value, value)


def merge_moments(a: str, b: str) -> Column:
    """Merge two moments structs (Chan, Golub and LeVeque). Either may be null."""
    weight = f"{b}.n / ({a}.n + {b}.n)"
    delta = f"({b}.mean - {a}.mean)"
    return F.expr(f"""
        CASE WHEN coalesce({b}.n, 0) = 0 THEN coalesce({a}, {b})
             WHEN coalesce({a}.n, 0) = 0 THEN {b}
             ELSE named_struct(
                 'n', {a}.n + {b}.n,
                 'mean', {a}.mean + {delta} * {weight},
                 'm2', {a}.m2 + {b}.m2 + pow({scale_down(delta)}, 2) * {a}.n * {weight},
                 'low', least({a}.low, {b}.low),
                 'high', greatest({a}.high, {b}.high))
        END""")


def mean_from_moments(moments: str) -> Column:
    """Return the mean: exact for constant values, and exactly 0 when refunds offset payments."""
    return F.expr(f"""
        CASE WHEN {moments}.low = {moments}.high THEN {moments}.low
             WHEN abs({moments}.mean) < 1e-14 * least(-{moments}.low, {moments}.high) THEN 0D
             ELSE {moments}.mean
        END""")


def std_from_moments(moments: str) -> Column:
    """Return the sample standard deviation, or exactly 0 for fewer than two distinct values."""
    stddev = scale_up(f"sqrt({moments}.m2 / ({moments}.n - 1))")
    return F.expr(f"if({moments}.low < {moments}.high, {stddev}, 0D)")


def baseline_from_moments(moments: str, prefix: str = "acct") -> dict[str, Column]:
    """Derive the ``<prefix>_mean`` and ``<prefix>_std`` columns from a moments struct."""
    return {
        f"{prefix}_mean": mean_from_moments(moments),
        f"{prefix}_std": std_from_moments(moments),
    }


def zscore(prefix: str = "acct") -> Column:
    """Return the amount's z-score, or 0 unless the baseline's stddev is positive and finite."""
    has_valid_std = f"{prefix}_std > 0 AND {prefix}_std < double('inf')"
    return F.expr(
        f"if({has_valid_std}, (transactionamount - {prefix}_mean) / {prefix}_std, 0D)"
    )


def ratio_to_mean() -> Column:
    """Return the ratio of the amount to the account mean, or 1 if that mean is not positive."""
    return F.expr("if(acct_mean > 0, transactionamount / acct_mean, 1D)")


def exceeds_threshold(score: str, threshold: float | str) -> str:
    """Return SQL testing whether the absolute z-score exceeds the threshold plus ``TOLERANCE``."""
    return f"(abs({score}) > double({threshold}) + {TOLERANCE}D)"
