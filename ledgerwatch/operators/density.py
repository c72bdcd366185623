"""Gaussian kernel density estimates (KDE) of the amount z-score, one per flag value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.workspace import materialize

N_POINTS = 200

# At nine bandwidths the kernel decays to 3e-18 of its peak, which is below double precision.
_KERNEL_RADIUS = 9
# Binning scores at 1/32 of the bandwidth changes a kernel by less than 1% within that radius.
_BINS_PER_BANDWIDTH = 32


def zscore_density(df: DataFrame, flag: str, approximate: bool = False) -> DataFrame:
    """Compute a 200-point KDE curve for each value of a 0/1 flag, using Scott's bandwidth rule.

    Flag values with constant scores produce no curve. Each score contributes only to grid points
    within the kernel radius, so it covers fewer points as the table grows and the bandwidth shrinks.

    Args:
        approximate: bin the scores first, so that kernels are evaluated per bin instead of per row.
    """
    scores = df.selectExpr(flag, "amount_zscore AS z")
    curve_params = materialize(
        scores.groupBy(flag)
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("stddev_samp(z) * pow(count(*), -0.2D) AS bandwidth"),
            F.expr("min(z) AS low"),
            F.expr("max(z) AS high"),
        )
        .filter("high - low > 1e-12")
        .withColumn("first_x", F.expr("low - 3 * bandwidth"))
        .withColumn("step", F.expr(f"(high - low + 6 * bandwidth) / {N_POINTS - 1}"))
    )
    grid_params = F.broadcast(
        curve_params.select(flag, "bandwidth", "first_x", "step")
    )  # At most two rows.
    kernels = scores.join(grid_params, flag).withColumn("weight", F.lit(1))
    if approximate:
        score_bin = F.expr(
            f"floor((z - first_x) / bandwidth * {_BINS_PER_BANDWIDTH}) AS pool"
        )
        kernels = kernels.groupBy(*grid_params.columns, score_bin).agg(
            F.expr("avg(z) AS z"), F.expr("count(*) AS weight")
        )

    first_point = (
        f"greatest(0, int(floor((z - {_KERNEL_RADIUS} * bandwidth - first_x) / step)))"
    )
    last_point = f"least({N_POINTS - 1}, int(ceil((z + {_KERNEL_RADIUS} * bandwidth - first_x) / step)))"
    kernel_sums = (
        kernels.withColumn(
            "point_no", F.expr(f"explode(sequence({first_point}, {last_point}))")
        )
        .withColumn("u", F.expr("(first_x + point_no * step - z) / bandwidth"))
        .groupBy(flag, "point_no")
        .agg(F.expr("sum(weight * exp(-0.5D * u * u)) AS height"))
    )
    grid_points = curve_params.withColumn(
        "point_no", F.expr(f"explode(sequence(0, {N_POINTS - 1}))")
    )
    return grid_points.join(kernel_sums, [flag, "point_no"], "left").selectExpr(
        flag,
        "point_no",
        "n_rows",
        "bandwidth",
        "first_x + point_no * step AS x",
        "coalesce(height, 0D) / (n_rows * bandwidth * sqrt(2 * pi())) AS density",
    )
