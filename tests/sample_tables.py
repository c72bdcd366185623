"""Small test tables covering edge cases. All data, including malformed records, is synthetic."""

from __future__ import annotations

import csv
import io
import math
from datetime import datetime, timedelta
from pathlib import Path
from random import Random
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq

Row = dict[str, Any]

WEEK = timedelta(days=7)
TICK = timedelta(microseconds=1)
NEW_YEAR = datetime(2024, 1, 1)
# This local time does not exist in New York because of the daylight saving transition.
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30)
SKEWED_ACCOUNT_ID = 1

LEDGER_ARROW_SCHEMA = pa.schema(
    {
        "transactionid": pa.int64(),
        "accountid": pa.int64(),
        "transactionamount": pa.float64(),
        "transactiondate": pa.timestamp("us"),
        "transactiontype": pa.string(),
        "location": pa.string(),
        "transactionduration": pa.int32(),
        "loginattempts": pa.int32(),
        "accountbalance": pa.float64(),
        "ip_address": pa.string(),
    }
)
FEED_ARROW_SCHEMA = pa.schema(
    [
        ("delivery_no", pa.int64()),
        ("received_at", pa.timestamp("us")),
        *LEDGER_ARROW_SCHEMA,
    ]
)
TEXT_COLUMNS = [*LEDGER_ARROW_SCHEMA.names, "memo"]
EXPORT_ARROW_SCHEMA = pa.schema(
    {"row_no": pa.int64(), **dict.fromkeys(TEXT_COLUMNS, pa.string())}
)
HEADER = [
    "TransactionID",
    " AccountID ",
    "TransactionAmount",
    "TRANSACTIONDATE",
    "TransactionType",
    "Location",
    "TransactionDuration",
    "LoginAttempts",
    "AccountBalance",
    "IP Address",
    "Memo",
]

_TRANSACTION_TYPES = ["Debit"] * 6 + [
    "Credit",
    " debit\t",
    "DEBIT\xa0",
    "atm-debit",
    "crédit",
    "",
    None,
]
_LOCATIONS = ["Ashby"] * 12 + [f"Town {i}" for i in range(12)]
_LOCATIONS += [
    "ashby",
    " Ashby ",
    "Örby",
    "NA",
    "",
    None,
    'The "Mill", 2',
    "a\nb\r\nc\rd",
    "x\\",
]
_NON_FINITE_VALUES = [None, math.nan, -math.inf]
_INVALID_STRINGS = [
    "",
    "NA",
    "null",
    "n/a",
    " ",
    "1_0",
    "1,204.50",
    "12f",
    "inf",
    "1e999",
    None,
]
_INVALID_STRINGS += [
    "2023-02-30 10:00:00",
    "2023-01-05",
    "2023-01-05 24:00:00",
    " 1250e-2 ",
    "+.5",
]


def make_transaction(
    transaction_id: int,
    account: int | None = 1,
    amount: float | None = 10.0,
    **overrides,
) -> Row:
    """Build a ledger row, using defaults for unspecified fields."""
    defaults = (
        transaction_id,
        account,
        amount,
        NEW_YEAR,
        "Debit",
        "Ashby",
        30,
        1,
        100.0,
        None,
    )
    return dict(zip(LEDGER_ARROW_SCHEMA.names, defaults, strict=True)) | overrides


def make_delivery(delivery_no: int, row: Row) -> Row:
    """Build a feed row. Deliveries arrive one minute apart, in `delivery_no` order."""
    received_at = NEW_YEAR + timedelta(minutes=delivery_no)
    return {"delivery_no": delivery_no, "received_at": received_at, **row}


def write(path: Path, rows: list[Row], schema: pa.Schema) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)
    return str(path)


def write_sample_tables(folder: Path, empty: bool = False) -> Path:
    """Write the six sample tables as Parquet, with schemas but no rows if `empty` is set."""
    tables = {
        "posted_transactions": pa.Table.from_pylist(ledger(), LEDGER_ARROW_SCHEMA),
        "transaction_feed": pa.Table.from_pylist(feed(), FEED_ARROW_SCHEMA),
        "raw_transactions": pa.Table.from_pylist(export(), EXPORT_ARROW_SCHEMA),
        "csv_uploads": pa.Table.from_pylist(uploads()),
        "detection_requests": pa.Table.from_pylist(requests()),
        "case_reviews": pa.Table.from_pylist(generate_reviews()),
    }
    for name, table in tables.items():
        shuffled = table.take(Random(0).sample(range(len(table)), len(table)))
        pq.write_table(shuffled[:0] if empty else shuffled, folder / f"{name}.parquet")
    return folder


def ledger() -> list[Row]:
    """Generate a skewed ledger: one account has over a third of the rows, 40 at one timestamp."""
    rng = Random(1)
    rows = [_generate_random_transaction(rng, NEW_YEAR, days=110) for _ in range(560)]

    def add_transactions(
        account: int | None, amounts: list[float | None], **overrides
    ) -> None:
        for amount in amounts:
            fields = {"accountid": account, "transactionamount": amount, **overrides}
            rows.append(_generate_random_transaction(rng, NEW_YEAR, days=110) | fields)

    add_transactions(
        SKEWED_ACCOUNT_ID,
        [float(i) for i in range(40)],
        transactiondate=DST_GAP_TIMESTAMP,
    )
    for account in (SKEWED_ACCOUNT_ID, 100):
        for offset in (timedelta(0), WEEK - TICK, WEEK, WEEK, WEEK + TICK):
            add_transactions(
                account,
                [rng.randrange(1, 9000) / 100],
                transactiondate=DST_GAP_TIMESTAMP + offset,
            )
    add_transactions(101, [9.99] * 13)
    add_transactions(102, [42.0])
    add_transactions(103, [25.5, -25.5])
    add_transactions(104, [-3.0, -8.0, 0.0])
    add_transactions(105, [10.0, 10.01, 10.02, 5e6])
    add_transactions(106, [20.0] * 11 + [900.0])
    add_transactions(107, [7.0], transactiondate=datetime(2024, 9, 1))
    add_transactions(None, [5.0])
    add_transactions(2, [None, math.nan, math.inf, -math.inf])
    add_transactions(2, [5.0], transactiondate=None)
    return [row | {"transactionid": 3 * i} for i, row in enumerate(rows, 1)]


def feed() -> list[Row]:
    """Generate deliveries in arrival order.

    Includes late, future-dated, invalid, amended, already posted and duplicate records.
    """
    rng, posted = Random(2), ledger()
    rows: list[Row] = []
    for delivery_no in range(1, 631):
        received_at = datetime(2024, 4, 15) + timedelta(hours=3 * (delivery_no // 2))
        delay = rng.choice([0, 0, 0, 0, 0.1, 1, 2, 6, 7, 7.01, 30, -2])
        row = _generate_random_transaction(
            rng, received_at - timedelta(days=delay), days=0
        )
        row["transactionid"] = 10_000 + delivery_no
        scenario_draw = rng.random()
        if scenario_draw < 0.06:
            row[rng.choice(["accountid", "transactionamount", "transactiondate"])] = (
                None
            )
        elif scenario_draw < 0.12:
            row = rng.choice(posted[-40:])
        elif scenario_draw < 0.18:
            row["transactionid"] = rng.choice(posted[-20:])["transactionid"]
        elif scenario_draw < 0.33:
            row["transactionid"] = 10_000 + rng.choice([1, rng.randint(1, delivery_no)])
        elif scenario_draw < 0.38:
            row["accountid"] = rng.choice([101, 200, 201])
        rows += [
            {"delivery_no": delivery_no, "received_at": received_at, **row}
        ] * rng.choice([1] * 9 + [2])
    future_dated_row = make_transaction(20_000, transactiondate=datetime(2031, 1, 1))
    return [
        {"delivery_no": 0, "received_at": datetime(2024, 4, 14), **future_dated_row},
        *rows,
    ]


def export() -> list[Row]:
    records = generate_raw_records(Random(3), 300)
    return [
        dict(zip(EXPORT_ARROW_SCHEMA.names, [row_no, *record], strict=True))
        for row_no, record in enumerate(records, 1)
    ]


def generate_raw_records(rng: Random, n: int) -> list[list[str | None]]:
    """Generate raw export records with malformed fields, duplicates and one heavily reused ID."""
    records: list[list[str | None]] = []
    for i in range(n):
        row = _generate_random_transaction(rng, NEW_YEAR, days=80)
        row["transactionid"] = f"TX{rng.choice([i] * 8 + [0, rng.randrange(i + 1)])}"
        row["accountid"] = f"AC{row['accountid'] % 6}"
        row["memo"] = rng.choice(["rent", 'said "ok",\nthen left', None])
        record = [None if value is None else str(value) for value in row.values()]
        if rng.random() < 0.35:
            record[rng.randrange(len(record))] = rng.choice(_INVALID_STRINGS)
        records += [record] * rng.choice([1] * 19 + [2])
    return records


def csv_text(
    records: list[list[str | None]], header: list[str] = HEADER, **dialect
) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows([header, *records])
    return buffer.getvalue()


def uploads() -> list[Row]:
    rng = Random(4)
    large, small, tiny = (generate_raw_records(rng, n) for n in (420, 60, 12))
    valid_record = [
        "T1",
        "A1",
        "5",
        "2024-01-01 10:00:00",
        "debit",
        "Ashby",
        "1",
        "1",
        "1",
    ]
    texts = [
        csv_text(large),
        "\ufeff"
        + csv_text([row[::-1] for row in small], HEADER[::-1], quoting=csv.QUOTE_ALL),
        csv_text(
            [row[:9] for row in tiny] + [[], tiny[0][:4]],
            HEADER[:9],
            lineterminator="\r",
        ),
        csv_text(large),
        csv_text([valid_record], lineterminator="\n\n").rstrip(),
        csv_text([[*row[:7], "", *row[8:]] for row in tiny]),
        csv_text([]),
        None,
        "\r\n\n",
        csv_text([valid_record[:7]], HEADER[:7]),
        csv_text([valid_record], [*HEADER[:9], "LOCATION"]),
        csv_text([valid_record], delimiter=";"),
        csv_text([valid_record + ["a", "b", "one too many"]]),
        csv_text([valid_record]) + 'T2,A1,"cut off',
        csv_text([valid_record]) + 'T2,"A1"x,3',
        csv_text([valid_record]) + 'T2,A"1,3,2024-01-02 10:00:00',
    ]
    return [
        {
            "upload_id": upload_id,
            "uploaded_at": NEW_YEAR + timedelta(days=upload_id * 7 % 13),
            "file_name": "export.csv",
            "csv_text": text,
        }
        for upload_id, text in enumerate(texts, 1)
    ]


def requests() -> list[Row]:
    """Generate detection requests: one per upload, many for one upload, and some invalid ones."""
    params = [
        (upload_id, None, None, None) for upload_id in range(1, len(uploads()) + 2)
    ]
    params += [(2, percent / 100, 1.5, ["High", "Medium"]) for percent in range(1, 21)]
    params += [
        (1, 0.2, 1.0, ["High", "High", None]),
        (1, 0.01, 5.0, []),
        (4, 0.1, 2.0, ["medium"]),
    ]
    params += [(1, 0.5, None, None), (1, None, 0.5, None), (8, math.nan, 3.0, None)]
    columns = ("upload_id", "contamination", "zscore_threshold", "risk_filter")
    return [
        {
            "request_id": request_id,
            "requested_at": NEW_YEAR,
            **dict(zip(columns, values, strict=True)),
        }
        for request_id, values in enumerate(params, 1)
    ]


def generate_reviews() -> list[Row]:
    """Generate case reviews, including undecided cases and cases reviewed twice.

    Transactions with four login attempts are mostly labelled as fraud.
    """
    rng = Random(5)
    reviews = [(999_999, 0, True)]
    for row in rng.sample(ledger(), 450):
        for _ in range(rng.choice([1, 1, 1, 2])):
            is_fraud = rng.random() < (0.9 if row["loginattempts"] == 4 else 0.1)
            label = rng.choice([is_fraud] * 9 + [None])
            reviews.append((row["transactionid"], rng.randrange(2), label))
    return [
        {
            "review_id": review_id,
            "transactionid": transaction_id,
            "reviewed_at": NEW_YEAR + week * WEEK,
            "is_fraud": fraud_label,
        }
        for review_id, (transaction_id, week, fraud_label) in enumerate(reviews)
    ]


def _generate_random_transaction(rng: Random, start: datetime, days: int) -> Row:
    return make_transaction(
        0,
        SKEWED_ACCOUNT_ID if rng.random() < 0.35 else rng.randrange(2, 22),
        round(rng.lognormvariate(3, 1.2), 2),
        transactiondate=start + timedelta(seconds=rng.randint(0, days * 86_400)),
        transactiontype=rng.choice(_TRANSACTION_TYPES),
        location=rng.choice(_LOCATIONS),
        transactionduration=rng.choice([rng.randrange(300)] * 15 + [None]),
        loginattempts=rng.choice([1] * 12 + [2, 4, 4, 4, None]),
        accountbalance=rng.choice(
            [rng.randrange(-9999, 999_999) / 100] * 20 + _NON_FINITE_VALUES
        ),
        ip_address=rng.choice(["192.0.2.1", None]),
    )
