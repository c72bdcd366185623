"""Test intermediate table materialization and the physical plans of key queries."""

import re
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from ledgerwatch.operators.features import ledger_features
from ledgerwatch.queries import ledger
from ledgerwatch.schema import FEATURES
from ledgerwatch.session import get_checkpoint_dir
from ledgerwatch.settings import SettingsError
from ledgerwatch.sources.tables import read_posted
from ledgerwatch.workspace import run_concurrently, materialize, scratch_scope
from tests.support import get_physical_plan


def get_first_input_file(df):
    return Path(urlparse(df.inputFiles()[0]).path)


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert get_first_input_file(materialized_df).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)


def test_scratch_scope_deletes_only_tables_created_in_scope(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, lambda: materialize(unscoped_df))
        assert get_first_input_file(scoped_df).exists()
    assert (
        get_first_input_file(unscoped_df).exists()
        and not get_first_input_file(scoped_df).exists()
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_physical_plan(ledger.daily_spend(spark, sample_dir))
    assert "PushedFilters: [IsNotNull(accountid), IsNotNull(transactiondate)" in plan
    assert "location" not in plan


def test_feature_plan_has_one_shuffle_one_sort_and_no_python_udfs(spark, ledger_path):
    plan = get_physical_plan(
        ledger_features(read_posted(spark, ledger_path)).select(*FEATURES)
    )
    assert re.findall(r"- (Exchange|Sort) ", plan) == ["Sort", "Exchange"]
    assert "Python" not in plan and "ip_address" not in plan
