"""Brute-force reference implementations of the library's computations, without Spark."""

from __future__ import annotations

import math
import re
from datetime import datetime, timedelta

import numpy as np
import pandas as pd

from ledgerwatch.functions.parsing import MISSING_MARKERS
from ledgerwatch.schema import IMPUTED_COLUMNS, NUMERIC_COLUMNS, TRANSACTION_COLUMNS
from tests.sample_tables import TEXT_COLUMNS


def split_csv(text: str) -> list[list[str]] | None:
    """Parse CSV records character by character; return ``None`` if the quoting is malformed."""
    records = []
    record = []
    field = ""
    state = "start"
    for char in text.removeprefix("\ufeff") + "\n":
        if state == "quoted":
            state, field = ("closed", field) if char == '"' else (state, field + char)
        elif char == '"' and state != "plain":
            state, field = "quoted", field + char * (state == "closed")
        elif char in ",\r\n":
            if char == "," or record or state != "start":
                record.append(field)
            if char != "," and record:
                records.append(record)
                record = []
            field, state = "", "start"
        elif state == "closed":
            return None
        else:
            state, field = "plain", field + char
    return None if state == "quoted" else records


def check_file(text: str | None) -> dict:
    records = split_csv(text or "")
    null_stats = dict.fromkeys(["missing_names", "n_columns", "n_records"])
    if records == []:
        return {"status": "empty", **null_stats}
    if records is None or max(map(len, records)) > len(records[0]):
        return {"status": "malformed", **null_stats}
    columns = _normalise_header(records[0])
    missing = ",".join(sorted(set(TRANSACTION_COLUMNS) - set(columns)))
    status = "missing_columns" if missing else "ok"
    return {
        "status": "duplicate_header" if len(set(columns)) < len(columns) else status,
        "missing_names": missing,
        "n_columns": len(columns),
        "n_records": len(records) - 1,
    }


def parse_typed_records(text: str) -> pd.DataFrame:
    header, *records = split_csv(text)
    raw_rows = [
        dict(zip(_normalise_header(header), record, strict=False)) for record in records
    ]
    rows = [
        [_parse_value(name, record.get(name)) for name in TEXT_COLUMNS]
        for record in raw_rows
    ]
    dtypes = dict.fromkeys(NUMERIC_COLUMNS, float) | {
        "transactiondate": "datetime64[us]"
    }
    df = pd.DataFrame(rows, columns=TEXT_COLUMNS).astype(dtypes)
    return df.assign(record_no=range(1, len(rows) + 1))


def filter_valid_rows(df: pd.DataFrame) -> pd.DataFrame:
    non_null_df = df.dropna(subset=["accountid", "transactiondate"])
    return non_null_df[np.isfinite(non_null_df.transactionamount)]


def cleaned(records_df: pd.DataFrame) -> pd.DataFrame:
    df = filter_valid_rows(records_df)
    medians = {name: df[name].dropna().quantile(0.5) for name in IMPUTED_COLUMNS}
    df = df.fillna(medians).drop_duplicates("transactionid")
    amounts = df.groupby("accountid").transactionamount
    zscores = (df.transactionamount - amounts.transform("mean")) / amounts.transform(
        "std"
    )
    return df.assign(
        transactiontype=[text and text.strip().title() for text in df.transactiontype],
        amount_zscore=zscores.where(amounts.transform("nunique") > 1, 0.0),
    )


def velocity(df: pd.DataFrame, order_by: list[str]) -> pd.DataFrame:
    """Add rolling 7-day count and spend per account, ignoring rows later in ``order_by`` order."""
    sorted_df = df.sort_values(order_by, na_position="first")
    seen, counts, spends = [], [], []
    for row in sorted_df.itertuples():
        seen.append(row)
        window_amounts = [
            other.transactionamount
            for other in seen
            if other.accountid == row.accountid
            and timedelta(0)
            <= row.transactiondate - other.transactiondate
            < timedelta(days=7)
        ]
        counts.append(len(window_amounts))
        spends.append(math.fsum(window_amounts))
    return sorted_df.assign(rolling_tx_count_7d=counts, rolling_spend_7d=spends)


def cutoff(scores: pd.Series, contamination: float) -> float:
    ordered = np.sort(scores)
    lower, remainder = divmod(round(contamination * 100) * (len(ordered) - 1), 100)
    return (
        ordered[lower]
        + (ordered[lower + (remainder > 0)] - ordered[lower]) * remainder / 100
    )


def assign_risk_levels(
    df: pd.DataFrame, score_cutoff: float, threshold: float = 3.0
) -> pd.DataFrame:
    forest_flag = (df.raw_score < score_cutoff).astype(int)
    zscore_flag = (df.amount_zscore.abs() > threshold + 1e-9).astype(int)
    return df.assign(
        if_score=df.raw_score - score_cutoff,
        if_flag=forest_flag,
        zscore_flag=zscore_flag,
        combined_flag=forest_flag | zscore_flag,
        risk_level=(forest_flag + zscore_flag).map(
            {0: "Normal", 1: "Medium", 2: "High"}
        ),
    )


def average_path_length(n: int) -> float:
    return 2 * (math.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else n - 1


def scores_from_nodes(nodes: pd.DataFrame, points: pd.DataFrame) -> np.ndarray:
    """Compute raw scores by traversing a saved node table, one row and one tree at a time."""
    nodes_by_id = {(node.tree_id, node.node_id): node for node in nodes.itertuples()}
    roots = [node for node in nodes_by_id.values() if node.node_id == 0]

    def path_length(node, point: dict) -> float:
        while node.feature is not None:
            child_id = (
                node.left_id if point[node.feature] <= node.threshold else node.right_id
            )
            node = nodes_by_id[node.tree_id, child_id]
        return node.depth + average_path_length(node.n_rows)

    mean_lengths = [
        np.mean([path_length(root, point) for root in roots])
        for point in points.to_dict("records")
    ]
    return -(2 ** (-np.array(mean_lengths) / average_path_length(roots[0].n_rows)))


def large_forest_scores(
    train: pd.DataFrame, points: pd.DataFrame | None = None
) -> np.ndarray:
    """Compute raw scores with a standard isolation forest large enough for negligible variance."""
    rng = np.random.default_rng(0)
    n_trees = 500
    sample_size = min(256, len(train))
    train_points, points = train.to_numpy(float), (
        train if points is None else points
    ).to_numpy(float)
    path_length_sums = np.zeros(len(points))

    def grow_tree(sample: np.ndarray, indices: np.ndarray, depth: int) -> None:
        low, high = sample.min(axis=0), sample.max(axis=0)
        splittable_features = np.flatnonzero(low < high)
        if len(splittable_features) == 0 or depth == math.ceil(math.log2(sample_size)):
            path_length_sums[indices] += depth + average_path_length(len(sample))
            return
        feature = splittable_features[rng.integers(len(splittable_features))]
        threshold = rng.uniform(low[feature], high[feature])
        sample_left = sample[:, feature] <= threshold
        points_left = points[indices, feature] <= threshold
        grow_tree(sample[sample_left], indices[points_left], depth + 1)
        grow_tree(sample[~sample_left], indices[~points_left], depth + 1)

    for _ in range(n_trees):
        grow_tree(
            rng.choice(train_points, sample_size, replace=False),
            np.arange(len(points)),
            0,
        )
    return -(2 ** (-path_length_sums / n_trees / average_path_length(sample_size)))


def density(scores: pd.Series) -> pd.DataFrame:
    bandwidth = scores.std() * len(scores) ** -0.2
    x = np.linspace(scores.min() - 3 * bandwidth, scores.max() + 3 * bandwidth, 200)
    kernels = np.exp(-(((x[:, None] - scores.to_numpy()) / bandwidth) ** 2) / 2)
    densities = kernels.mean(axis=1) / bandwidth / math.sqrt(2 * math.pi)
    kde_df = pd.DataFrame({"point_no": range(200), "x": x, "density": densities})
    return kde_df.assign(n_rows=len(scores), bandwidth=bandwidth)


def logistic_scores(
    train: pd.DataFrame, labels: pd.Series, points: pd.DataFrame
) -> pd.Series:
    """Fit a logistic regression with Newton's method and return log-odds without the intercept."""
    features = train.assign(intercept=1.0).to_numpy(float)
    weights = np.zeros(features.shape[1])
    for _ in range(25):
        probs = np.exp(-np.logaddexp(0, -features @ weights))
        hessian = features.T @ (features * (probs * (1 - probs))[:, None])
        weights += (
            np.linalg.pinv(hessian) @ features.T @ (labels.to_numpy(float) - probs)
        )
    return points @ weights[:-1]


def auc(scores: pd.Series, labels: pd.Series) -> float:
    return np.mean(scores[labels].to_numpy()[:, None] > scores[~labels].to_numpy())


def _normalise_header(header: list[str]) -> list[str]:
    return [name.strip().lower().replace(" ", "_") for name in header]


def _parse_value(column: str, text: str | None):
    if text is None or text in MISSING_MARKERS:
        return None
    try:
        if column in NUMERIC_COLUMNS:
            has_valid_chars = text.isascii() and "_" not in text
            return (
                float(text) if has_valid_chars and math.isfinite(float(text)) else None
            )
        if column == "transactiondate":
            return (
                datetime.fromisoformat(text)
                if re.fullmatch(r"\S{10} \S{8}", text)
                else None
            )
    except ValueError:
        return None
    return text
