"""Single-node reference implementations for logic with no SQL equivalent: raw file parsing and the elastic net."""

import csv
import io
import json
import math
import re
from collections.abc import Iterator, Sequence
from datetime import date

import numpy as np
import pandas as pd
import pyarrow.parquet as pq


def read_raw_files(data_dir: str, table: str) -> list[tuple[int, str]]:
    return [
        (row["file_id"], row["body"])
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    ]


def parse_number(value) -> float | None:
    if type(value) not in (int, float, str) or not re.fullmatch(
        r"[-+.eE0-9\s]+", str(value), re.ASCII
    ):
        return None
    try:
        return float(value) if math.isfinite(float(value)) else None
    except ValueError:
        return None


def parse_integer(value) -> int | None:
    is_int64 = (
        re.fullmatch(r"[-+]?[0-9]+", str(value)) and -(2**63) <= int(value) < 2**63
    )
    return int(value) if is_int64 else None


def parse_date(text: str | None) -> date | None:
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", text or "", re.ASCII)
            else None
        )
    except ValueError:
        return None


def safe_divide(price, area) -> float | None:
    price = parse_number(price)
    area = parse_number(area)
    return parse_number(price / area) if price is not None and area else None


def parse_record_month(record: dict) -> date | None:
    year = parse_number(record.get("ano"))
    month = parse_number(record.get("mes"))
    year = 1970 if year is None else int(year)
    month = 1 if month is None else int(month)
    return (
        date(year, month, 1)
        if 1 <= month <= 12 and (1677, 10) <= (year, month) <= (2262, 4)
        else None
    )


def scalar_to_string(value) -> str | None:
    if value is None or isinstance(value, (dict, list)):
        return None
    return value if isinstance(value, str) else json.dumps(value)


def parse_json_objects(body: str) -> list[dict] | None:
    try:
        document = json.loads(body, parse_constant=int)
    except ValueError:
        return None
    objects = document if isinstance(document, list) else [document]
    return objects if all(isinstance(item, dict) for item in objects) else None


def iter_json_listings(data_dir: str) -> Iterator[tuple[int, int, dict]]:
    for file_id, body in read_raw_files(data_dir, "listing_files"):
        for position, record in enumerate(parse_json_objects(body) or []):
            yield file_id, position, record


def parse_csv_records(body: str) -> tuple[list[str] | None, list[dict | None]]:
    """Return the header and the records keyed by column name. A record with more fields than the header is None."""
    buffer = io.StringIO(body.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}"), newline="")
    header, *records = [fields for fields in csv.reader(buffer) if fields] or [None]
    return header, [
        (
            {name: value or None for name, value in reversed(list(zip(header, fields)))}
            if len(fields) <= len(header)
            else None
        )
        for fields in records
    ]


def fit_elastic_net(
    x: np.ndarray, z: np.ndarray, alpha: float = 0.01, l1_ratio: float = 0.2
):
    """Fit by accelerated proximal gradient descent and return the intercept, weights and objective value."""
    l1, l2 = alpha * l1_ratio, alpha * (1 - l1_ratio)
    centered = x - x.mean(axis=0)
    hessian = centered.T @ centered / len(x) + l2 * np.eye(x.shape[1])
    target_covariance = centered.T @ (z - z.mean()) / len(x)
    lipschitz = np.linalg.eigvalsh(hessian)[-1]
    momentum = (1 - math.sqrt(l2 / lipschitz)) / (1 + math.sqrt(l2 / lipschitz))
    weights = lookahead = np.zeros(x.shape[1])
    for _ in range(math.ceil(60 * math.sqrt(lipschitz / l2))):
        prox_input = lookahead - (hessian @ lookahead - target_covariance) / lipschitz
        new_weights = np.sign(prox_input) * np.maximum(
            np.abs(prox_input) - l1 / lipschitz, 0
        )
        weights, lookahead = new_weights, new_weights + momentum * (
            new_weights - weights
        )
    intercept = z.mean() - x.mean(axis=0) @ weights
    loss = np.mean((z - intercept - x @ weights) ** 2) / 2
    return (
        intercept,
        weights,
        loss + l1 * np.abs(weights).sum() + l2 * weights @ weights / 2,
    )


class LinearModel:
    """Elastic net on ln(1 + y) with median/IQR scaling. Quartiles come from ``scaled_by`` if given, else ``train``."""

    def __init__(
        self, train: pd.DataFrame, features: Sequence[str], scaled_by=None, **penalty
    ):
        self.features = list(features)
        quartiles = (train if scaled_by is None else scaled_by)[self.features].quantile(
            [0.25, 0.5, 0.75]
        )
        self.medians = quartiles.loc[0.5]
        self.ranges = (quartiles.loc[0.75] - quartiles.loc[0.25]).replace(0.0, 1.0)
        fit = fit_elastic_net(
            self._scaled(train), np.log1p(train.y.to_numpy()), **penalty
        )
        self.intercept, self.weights, self.objective = fit

    def predict(self, df: pd.DataFrame) -> np.ndarray:
        return np.expm1(self.intercept + self._scaled(df) @ self.weights)

    def _scaled(self, df: pd.DataFrame) -> np.ndarray:
        return (
            (df[self.features].fillna(self.medians) - self.medians) / self.ranges
        ).to_numpy()


def absolute_percentage_errors(actual, predicted, epsilon: float = 1e-8):
    return 100 * np.abs(actual - predicted) / np.maximum(np.abs(actual), epsilon)


def mape(actual, predicted) -> float:
    return float(np.mean(absolute_percentage_errors(actual, predicted, 2.0**-52)))


def mae(actual, predicted) -> float:
    return float(np.mean(np.abs(actual - predicted)))
