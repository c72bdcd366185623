"""Tests for scalar expressions. The malformed inputs are synthetic."""

from datetime import datetime, timedelta
from itertools import product

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerwatch import Settings
from ledgerwatch.functions import csv_text, parsing
from ledgerwatch.functions.dates import calendar_fields
from ledgerwatch.functions.risk import risk_columns
from ledgerwatch.functions.text import standardise_transaction_type
from ledgerwatch.operators.uploads import validate_files
from ledgerwatch.schema import (
    SchemaError,
    normalise_column_names,
    require_ledger_schema,
)
from ledgerwatch.settings import SettingsError
from tests import brute_force
from tests.sample_tables import DST_GAP_TIMESTAMP, make_transaction
from tests.support import (
    assert_frames_equal,
    to_pandas,
    create_transactions_df,
    collect_values,
)


def evaluate(spark, expression, texts):
    df = spark.createDataFrame(pd.DataFrame({"text": list(texts)}))
    return dict(df.select("text", expression).collect())


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {" 12 ": 12.0, "\t1e3\n": 1000.0, "+.5": 0.5, "-7.": -7.0, "007": 7.0}
    invalid = [
        "abc",
        "1,000",
        "nan",
        "inf",
        "1e999",
        "0x10",
        "1_0",
        "12f",
        "1d",
        "١٢",
        ".",
        "",
    ]
    expected = valid | dict.fromkeys([*invalid, "12\xa0", None])
    assert evaluate(spark, parsing.parse_number("text"), expected) == expected


def test_parse_timestamp_is_strict_and_timezone_naive(spark):
    valid = {
        "2024-03-10 02:30:00": DST_GAP_TIMESTAMP,
        "2024-02-29 00:00:00": datetime(2024, 2, 29),
    }
    invalid = [
        "2023-02-29 00:00:00",
        "2024-01-01",
        "2024-01-01T10:00:00",
        "2024-1-1 10:00:00",
    ]
    invalid += [
        "2024-01-01 24:00:00",
        "2024-01-01 10:00:60",
        "2024-01-01 10:00:00\n",
        None,
    ]
    expected = valid | dict.fromkeys(invalid)
    assert evaluate(spark, parsing.parse_timestamp("text"), expected) == expected


def test_parse_timestamp_with_custom_pattern(spark):
    expected = {
        "3/10/2024 02:30": DST_GAP_TIMESTAMP,
        "13/10/2024 02:30": None,
        "soon": None,
        None: None,
    }
    assert (
        evaluate(spark, parsing.parse_timestamp("text", "M/d/yyyy HH:mm"), expected)
        == expected
    )


def test_missing_markers_match_exactly(spark):
    expected = dict.fromkeys(parsing.MISSING_MARKERS) | {
        text: text for text in (" NA", "na", " ")
    }
    assert evaluate(spark, parsing.parse_text("text"), expected) == expected


def test_standardise_transaction_type_matches_python_strip_and_title(spark):
    texts = [
        " atm-debit\t",
        "o'neil 2nd",
        "DEBIT\xa0",
        "cRÉDIT",
        "a  b",
        "débit_éclair",
        "",
        "  ",
    ]
    expected = {text: text.strip().title() for text in texts} | {None: None}
    assert (
        evaluate(spark, F.expr(standardise_transaction_type("text")), expected)
        == expected
    )


def test_calendar_fields_use_wall_clock_time(spark):
    timestamps = [DST_GAP_TIMESTAMP + timedelta(hours=7 * step) for step in range(24)]
    df = create_transactions_df(
        spark,
        [make_transaction(i, transactiondate=t) for i, t in enumerate(timestamps)],
    )
    assert collect_values(df.withColumns(calendar_fields()), *calendar_fields()) == [
        (
            t.hour,
            t.weekday(),
            t.strftime("%A"),
            t.month,
            t.weekday() > 4,
            not 7 <= t.hour <= 21,
        )
        for t in timestamps
    ]
    assert set(
        collect_values(df.withColumns(calendar_fields(night_hours=())), "is_night")
    ) == {0}


def test_only_scores_beyond_threshold_are_flagged(spark):
    cases = [(-0.7, -3.1), (-0.65, 3 + 1e-12), (-0.6, 3.1), (-0.6, 3.0)]
    df = spark.createDataFrame(
        pd.DataFrame(cases, columns=["raw_score", "amount_zscore"])
    )
    predictions = df.withColumns(risk_columns("-0.6D", 3.0)).collect()
    assert [row.risk_level for row in predictions] == [
        "High",
        "Medium",
        "Medium",
        "Normal",
    ]


def test_csv_parsing_matches_reference_on_all_short_inputs(spark):
    texts = [
        "".join(chars) for size in range(7) for chars in product('a,"\r\n', repeat=size)
    ]
    validated_df = validate_files(
        spark.createDataFrame(pd.DataFrame({"csv_text": texts}))
    )
    expected = pd.DataFrame(
        {"csv_text": text, **brute_force.check_file(text)} for text in texts
    )
    assert_frames_equal(to_pandas(validated_df), expected)

    values_sql = f"transform({csv_text.split_fields('record')}, field -> {csv_text.unquote_field('field')})"
    records_sql = f"transform({csv_text.records('csv_text')}, record -> {values_sql})"
    for text, actual in (
        validated_df.where("n_columns > 0")
        .selectExpr("csv_text", records_sql)
        .collect()
    ):
        assert actual == brute_force.split_csv(text)


def test_large_csv_field_does_not_overflow_stack(spark):
    text = 'a,b\n1,"' + 'x""\n' * 300_000 + '"\n' + "2,3\n" * 300_000
    result = validate_files(
        spark.createDataFrame(pd.DataFrame({"csv_text": [text]}))
    ).first()
    assert (result.status, result.n_records) == ("missing_columns", 300_001)


def test_column_names_are_normalised_and_must_be_unique():
    assert normalise_column_names(["\ufeffAccountID", " IP Address "]) == [
        "accountid",
        "ip_address",
    ]
    with pytest.raises(SchemaError, match="more than once: location"):
        normalise_column_names(["Location", "location "])


def test_ledger_schema_validation_reports_all_invalid_columns(spark):
    ledger_df = create_transactions_df(spark, [])
    with pytest.raises(
        SchemaError, match="missing required columns: accountid, location"
    ):
        require_ledger_schema(ledger_df.drop("location", "accountid"))
    string_columns = dict.fromkeys(["loginattempts", "transactiondate"], F.lit(""))
    with pytest.raises(
        SchemaError, match="loginattempts is string.*transactiondate is string"
    ):
        require_ledger_schema(ledger_df.withColumns(string_columns))


@pytest.mark.parametrize(
    "wrong",
    [
        {"contamination": 0},
        {"contamination": float("nan")},
        {"zscore_threshold": -1},
        {"zscore_threshold": float("inf")},
        {"n_trees": 0},
        {"seed": -1},
        {"night_hours": [24]},
    ],
)
def test_invalid_settings_are_rejected(wrong):
    with pytest.raises(SettingsError):
        Settings(**wrong)
