"""Column names, table schemas and the schema validation that jobs run before starting."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StringType, TimestampNTZType

TRANSACTION_COLUMNS = (
    "transactionid",
    "accountid",
    "transactionamount",
    "transactiondate",
    "transactiontype",
    "location",
    "transactionduration",
    "loginattempts",
    "accountbalance",
)
CORE_COLUMNS = ("transactionid", "accountid", "transactiondate", "transactionamount")

# Median-imputed columns, mapped to the short names used in cleaning reports.
IMPUTED_COLUMNS = {
    "transactionduration": "duration",
    "loginattempts": "logins",
    "accountbalance": "balance",
}
NUMERIC_COLUMNS = ("transactionamount", *IMPUTED_COLUMNS)

# The model's inputs, in the order of the feature matrix.
FEATURES = (
    "transactionamount",
    "transactionduration",
    "loginattempts",
    "accountbalance",
    "hour",
    "day_of_week",
    "is_weekend",
    "is_night",
    "amount_zscore",
    "amount_to_mean_ratio",
    "rolling_tx_count_7d",
    "rolling_spend_7d",
    "is_debit",
    "location_freq",
)
VELOCITY_COLUMNS = ("rolling_tx_count_7d", "rolling_spend_7d")
PREDICTION_COLUMNS = (
    "raw_score",
    "if_score",
    "if_flag",
    "zscore_flag",
    "combined_flag",
    "risk_level",
)

# Columns included in exports of flagged transactions.
REVIEW_COLUMNS = (
    "transactionid",
    "accountid",
    "transactiondate",
    "transactionamount",
    "transactiontype",
    "location",
    "risk_level",
    "amount_zscore",
    "loginattempts",
)

LEDGER_SCHEMA = (
    "transactionid bigint, accountid bigint, transactionamount double, "
    "transactiondate timestamp_ntz, transactiontype string, location string, "
    "transactionduration int, loginattempts int, accountbalance double, ip_address string"
)
FEED_SCHEMA = f"delivery_no bigint, received_at timestamp_ntz, {LEDGER_SCHEMA}"
ARRIVAL_ORDER = ("received_at", "delivery_no")

UPLOAD_SCHEMA = (
    "upload_id bigint, uploaded_at timestamp_ntz, file_name string, csv_text string"
)
UPLOAD_ORDER = ("uploaded_at", "upload_id")

_LEDGER_TYPES = {
    **dict.fromkeys(NUMERIC_COLUMNS, (NumericType, "a number")),
    "transactiondate": (TimestampNTZType, "timestamp_ntz"),
    "transactiontype": (StringType, "string"),
    "location": (StringType, "string"),
}


class SchemaError(ValueError):
    """Raised when the input's columns or records do not match the expected schema."""


def quoted(name: str) -> str:
    """Quote a column name with backticks, since extra columns may contain special characters."""
    return "`" + name.replace("`", "``") + "`"


def get_row_id_column(df: DataFrame) -> str:
    """Return the column that identifies and orders rows: file position or transaction ID."""
    position_columns = (name for name in ("row_no", "record_no") if name in df.columns)
    return next(position_columns, "transactionid")


def is_prepared(df: DataFrame) -> bool:
    """Return whether this is a cleaned export with baselines from the prepare phase."""
    return {"row_no", "acct_mean", "amount_zscore", "is_night"} <= set(df.columns)


def normalise_column_names(header: Iterable[str]) -> list[str]:
    """Trim and lowercase column names, replace spaces with underscores, and reject duplicates."""
    stripped = (name.removeprefix("\N{BYTE ORDER MARK}").strip() for name in header)
    names = [name.lower().replace(" ", "_") for name in stripped]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise SchemaError(f"columns occur more than once: {', '.join(duplicates)}")
    return names


def require_column_names(columns: Iterable[str], required: Iterable[str]) -> None:
    """Raise a ``SchemaError`` listing any missing required columns."""
    missing = sorted(set(required) - set(columns))
    if missing:
        raise SchemaError(f"missing required columns: {', '.join(missing)}")


def require_columns(df: DataFrame, required: Iterable[str]) -> DataFrame:
    """Return ``df``, or raise a ``SchemaError`` listing its missing required columns."""
    require_column_names(df.columns, required)
    return df


def require_ledger_schema(df: DataFrame, also: Iterable[str] = ()) -> DataFrame:
    """Validate the ledger schema and return ``df``, raising on missing or mistyped columns."""
    require_columns(df, [*TRANSACTION_COLUMNS, *also])
    type_errors = [
        f"{name} is {df.schema[name].dataType.simpleString()}, not {type_label}"
        for name, (expected_type, type_label) in _LEDGER_TYPES.items()
        if not isinstance(df.schema[name].dataType, expected_type)
    ]
    if type_errors:
        raise SchemaError(f"columns of the wrong type: {'; '.join(type_errors)}")
    return df
