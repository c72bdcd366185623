"""Stateful deduplication of the live feed, identifying the first delivery of each transaction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.validity import IS_VALID
from ledgerwatch.operators.deliveries import find_existing_ids
from ledgerwatch.schema import ARRIVAL_ORDER, CORE_COLUMNS, FEED_SCHEMA
from ledgerwatch.sources.batch_tables import AppendTable
from ledgerwatch.streaming.job import StreamJob
from ledgerwatch.workspace import LookupTable, materialize


class FeedJob(StreamJob):
    """Base class for live feed jobs. Micro-batches contain deliveries plus a count row per ID.

    The only streaming state is the running count of valid deliveries per transaction ID. Partial
    aggregation collapses heavily duplicated IDs before the shuffle. Duplicates can arrive months
    late, so there is no watermark to evict state. Every evaluation of a micro-batch updates the
    state, so :meth:`apply` must materialize the batch before using it more than once.

    Attributes:
        columns: the delivery columns that the job needs.
    """

    input_schema = FEED_SCHEMA
    arrival_order = ARRIVAL_ORDER
    columns: Sequence[str] = (*CORE_COLUMNS, *ARRIVAL_ORDER)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        counts_df = (
            stream_df.filter(IS_VALID)
            .groupBy("transactionid")
            .agg(F.expr("count(*) _n_so_far"))
        )
        return stream_df.selectExpr(*self.columns).unionByName(
            counts_df, allowMissingColumns=True
        )


def get_all_deliveries(batch_df: DataFrame) -> DataFrame:
    """Return the raw deliveries in a micro-batch, without the count rows."""
    return batch_df.filter("_n_so_far IS NULL").drop("_n_so_far")


def deduplicate_deliveries(batch_df: DataFrame) -> DataFrame:
    """Return the first valid delivery of each transaction not accepted in an earlier micro-batch."""
    value_cols = ", ".join(
        name for name in batch_df.columns if name not in ("transactionid", "_n_so_far")
    )
    order_key = f"if(_n_so_far IS NULL, struct({', '.join(ARRIVAL_ORDER)}), NULL)"
    return (
        batch_df.filter(f"_n_so_far IS NOT NULL OR {IS_VALID}")
        .groupBy("transactionid")
        .agg(
            F.expr(f"min_by(struct({value_cols}), {order_key}) AS earliest"),
            F.expr("count_if(_n_so_far IS NULL) = max(_n_so_far) AS is_new"),
        )
        .filter("is_new")
        .selectExpr("transactionid", "earliest.*")
    )


def filter_unposted(accepted_df: DataFrame, posted_ids: AppendTable) -> DataFrame:
    """Drop transactions that are already in the ledger and materialize the result for reuse."""
    accepted_df = materialize(accepted_df)
    candidate_ids_df = posted_ids.read(partitions=posted_ids.partitions_of(accepted_df))
    existing_ids = LookupTable.store(
        find_existing_ids(accepted_df.select("transactionid"), candidate_ids_df)
    )
    existing_ids_df = (
        F.broadcast(existing_ids.rows)
        if existing_ids.fits_broadcast
        else existing_ids.rows
    )
    return materialize(accepted_df.join(existing_ids_df, "transactionid", "anti"))
