"""Datasets for the spending chart, the location chart and the heatmap.

``scope`` lists the columns that identify independent result sets, such as dashboard requests.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.dates import DAY_NAMES, day_of_week, hour_bin, spend_date
from ledgerwatch.functions.risk import count_flag, risk_level_counts
from ledgerwatch.operators.grouping import Grouping
from ledgerwatch.operators.rankings import top_n
from ledgerwatch.operators.sampling import sample_key, sample_prefilter
from ledgerwatch.schema import get_row_id_column
from ledgerwatch.workspace import LookupTable

DAY_LABELS = tuple(name[:3] for name in DAY_NAMES)


def daily_spend(transactions: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Compute the total amount and transaction count for each calendar day."""
    return transactions.groupBy(*scope, spend_date().alias("spend_date")).agg(
        F.expr("sum(transactionamount) AS total_amount"),
        F.expr("count(*) AS n_transactions"),
    )


def anomaly_overlay_points(
    results: DataFrame, scope: Sequence[str] = (), spend: LookupTable | None = None
) -> DataFrame:
    """Return one chart point per flagged transaction, joined to its daily total.

    Args:
        spend: the precomputed :func:`daily_spend` of the results, if available.
    """
    flagged_df = results.filter("combined_flag = 1").withColumn(
        "spend_date", spend_date()
    )
    day_grouping = Grouping(
        flagged_df, [*scope, "spend_date"], get_row_id_column(results)
    )
    output_columns = [*scope, day_grouping.row_id, "spend_date", "transactionamount"]
    spend = spend or LookupTable.store(daily_spend(results, scope))
    joined_df = day_grouping.join(
        flagged_df.select(*output_columns, "risk_level"), spend, "inner"
    )
    return joined_df.selectExpr(
        *output_columns, "total_amount AS day_total", "risk_level"
    )


def sample_chart_points(
    results: DataFrame, per_level: int = 1000, seed: int = 0
) -> DataFrame:
    """Sample flagged rows uniformly per risk level; ``weight`` is the inverse sampling fraction."""
    flagged_df = results.filter("combined_flag = 1")
    row_id = get_row_id_column(results)
    level_counts = F.broadcast(
        flagged_df.groupBy("risk_level").agg(F.expr("count(*) AS n_level"))
    )
    rank_sql = f"row_number() OVER (PARTITION BY risk_level ORDER BY {sample_key(row_id, seed)}, {row_id})"
    return (
        flagged_df.join(
            level_counts, "risk_level"
        )  # The broadcast side has at most two rows.
        .filter(sample_prefilter(sample_key(row_id, seed), per_level, "n_level"))
        .withColumns({"draw_no": F.expr(rank_sql), "spend_date": spend_date()})
        .filter(f"draw_no <= {per_level}")
        .withColumn("weight", F.expr(f"n_level / least(n_level, {per_level})"))
        .selectExpr(row_id, "risk_level", "spend_date", "transactionamount", "weight")
    )


def risk_by_location(results: DataFrame, n: int = 15) -> DataFrame:
    """Return the top ``n`` locations by flagged transactions, with counts per risk level."""
    totals = F.expr("count(*) AS n_total"), count_flag(
        "zscore_flag", "n_zscore_flagged"
    )
    counts_df = (
        results.filter("location IS NOT NULL")
        .groupBy("location")
        .agg(*risk_level_counts(), *totals)
    )
    ranked_df = top_n(counts_df, ["-(n_high + n_medium)", "location"], n)
    return ranked_df.selectExpr("location", "rank_no", *counts_df.columns[1:])


def anomaly_heatmap(results: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Count rows by three-hour bin and weekday, omitting bins and weekdays with no flagged rows."""
    counts_struct = F.struct(
        count_flag("combined_flag", "n_flagged"),
        count_flag("zscore_flag", "n_zscore_flagged"),
        F.expr("count(*) AS n_total"),
    )
    cells_df = (
        results.withColumns({"hour_bin": hour_bin(), "day": day_of_week()})
        .groupBy(*scope, "hour_bin", "day")
        .agg(counts_struct.alias("counts"))
    )
    # A heatmap has at most 8 x 7 cells, so collect it into one row to fill in the missing cells.
    heatmaps_df = cells_df.groupBy(*scope).agg(
        F.expr("collect_set(if(counts.n_flagged > 0, hour_bin, NULL)) AS hour_bins"),
        F.expr("collect_set(if(counts.n_flagged > 0, day, NULL)) AS days"),
        F.expr(
            "map_from_entries(collect_list(struct(day * 24 + hour_bin, counts))) AS cells"
        ),
    )
    return (
        heatmaps_df.withColumn("hour_bin", F.explode("hour_bins"))
        .withColumn("day_of_week", F.explode("days"))
        .withColumn("day_label", F.expr(f"array{DAY_LABELS}[day_of_week]"))
        .withColumn(
            "counts", F.expr("try_element_at(cells, day_of_week * 24 + hour_bin)")
        )
        .selectExpr(*scope, "hour_bin", "day_of_week", "day_label", "counts.*")
        .fillna(0, ["n_flagged", "n_zscore_flagged", "n_total"])
    )


def anomaly_heatmap_grid(results: DataFrame) -> DataFrame:
    """Pivot flagged counts to one row per non-empty hour bin and one column per weekday."""
    day_counts = (
        f"count_if(day = {i}) AS {label.lower()}" for i, label in enumerate(DAY_LABELS)
    )
    return (
        results.filter("combined_flag = 1")
        .withColumns({"hour_bin": hour_bin(), "day": day_of_week()})
        .groupBy("hour_bin")
        .agg(*map(F.expr, day_counts))
    )
