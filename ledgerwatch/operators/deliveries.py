"""Deduplicate live feed deliveries and upsert them into the stored transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.validity import filter_valid_transactions
from ledgerwatch.operators.cleaning import deduplicate_keep_first, deduplicate_keep_last
from ledgerwatch.schema import ARRIVAL_ORDER
from ledgerwatch.workspace import LookupTable, materialize

# A delivery counts as a resend if these fields match the ``posted`` row.
COMPARED_FIELDS = "struct(accountid, transactionamount, transactiondate)"
UPSERT_OUTCOME = f"""
    CASE WHEN delivery_no IS NULL THEN 'untouched'
         WHEN posted IS NULL THEN 'inserted'
         WHEN posted = {COMPARED_FIELDS} THEN 'resent'
         ELSE 'updated'
    END"""


def find_existing_ids(incoming_ids: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the ids in ``existing_df`` that match a set of distinct incoming ids.

    Filtering the existing ids first means that a small batch needs only one scan of the id column
    and avoids shuffling the history.
    """
    return existing_df.select("transactionid").join(
        incoming_ids, "transactionid", "semi"
    )


def find_new_transactions(deliveries: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the first valid delivery of each transaction that is not in ``existing_df``."""
    valid_df = filter_valid_transactions(deliveries)
    existing_ids = find_existing_ids(
        valid_df.select("transactionid").distinct(), existing_df
    )
    return deduplicate_keep_first(valid_df, ["transactionid"], ARRIVAL_ORDER).join(
        existing_ids, "transactionid", "anti"
    )


def find_upserts(deliveries: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return each transaction's latest valid delivery, if it arrived after any existing version.

    The ``replaced`` struct holds the previous version, or null for a new transaction.

    Args:
        existing_df: the current rows for the incoming ids; posted rows have no arrival metadata.
    """
    latest_df = deduplicate_keep_last(
        filter_valid_transactions(deliveries), ["transactionid"], ARRIVAL_ORDER
    )
    previous_df = existing_df.selectExpr("transactionid", "struct(*) AS replaced")
    return latest_df.join(previous_df, "transactionid", "left").filter("""
        replaced.delivery_no IS NULL
        OR (received_at, delivery_no) > (replaced.received_at, replaced.delivery_no)""")


def upsert_ledger(posted_df: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Upsert each transaction's latest valid delivery into the posted rows and add ``outcome``.

    Transactions with multiple versions are detected from the id column alone. If their ids can be
    broadcast, all other rows pass through without a shuffle.
    """
    valid_df = filter_valid_transactions(deliveries)
    ids = posted_df.select("transactionid").unionByName(
        valid_df.select("transactionid")
    )
    duplicate_counts = ids.groupBy("transactionid").count().filter("count > 1")
    duplicate_ids = LookupTable.store(
        duplicate_counts.selectExpr("transactionid AS _contested")
    )
    if not duplicate_ids.fits_broadcast:
        return _get_latest_versions(posted_df, valid_df)

    def join_duplicate_ids(df: DataFrame, how: str) -> DataFrame:
        return df.join(
            F.broadcast(duplicate_ids.rows), F.expr("transactionid <=> _contested"), how
        )

    unchanged_df = join_duplicate_ids(posted_df, "anti").withColumn(
        "outcome", F.lit("untouched")
    )
    inserted_df = (
        join_duplicate_ids(valid_df, "anti")
        .withColumn("outcome", F.lit("inserted"))
        .drop(*ARRIVAL_ORDER)
    )
    merged_df = _get_latest_versions(
        join_duplicate_ids(posted_df, "semi"), join_duplicate_ids(valid_df, "semi")
    )
    return unchanged_df.unionByName(inserted_df, allowMissingColumns=True).unionByName(
        merged_df
    )


def _get_latest_versions(posted_df: DataFrame, valid_df: DataFrame) -> DataFrame:
    latest_df = materialize(
        deduplicate_keep_last(valid_df, ["transactionid"], ARRIVAL_ORDER)
    )
    matched_df, unmatched_df = (
        posted_df.join(latest_df, "transactionid", how) for how in ("semi", "anti")
    )
    previous_df = matched_df.selectExpr("transactionid", f"{COMPARED_FIELDS} AS posted")
    upserted_df = (
        latest_df.join(previous_df, "transactionid", "left")
        .withColumn("outcome", F.expr(UPSERT_OUTCOME))
        .drop("posted", *ARRIVAL_ORDER)
    )
    unchanged_df = unmatched_df.withColumn("outcome", F.lit("untouched"))
    return unchanged_df.unionByName(upserted_df, allowMissingColumns=True)
