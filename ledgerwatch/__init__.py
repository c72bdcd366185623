"""Detect anomalous transactions in account ledgers at scale with Apache Spark."""

from ledgerwatch.settings import Settings

__all__ = ["Settings"]
