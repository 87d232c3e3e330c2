"""Naive single-machine reference implementations of the numeric routines, used to verify the Spark jobs."""

from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from blotter.queries.shared_sql import gap_free_series
from tests.support import run_sql

HOLDOUT_START = pd.Timestamp("2024-01-01")


def to_sorted_pandas(df: DataFrame, *sort_cols: str) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas, sorted by the given columns."""
    pdf = df.toArrow().to_pandas(date_as_object=False)
    return pdf.sort_values(list(sort_cols), ignore_index=True) if sort_cols else pdf


def sql_to_pandas(data_dir: str, sql: str) -> pd.DataFrame:
    """Run a DuckDB query and return the result as a pandas DataFrame."""
    return run_sql(data_dir, sql).to_pandas(date_as_object=False)


def load_daily_series(data_dir: str, key: str) -> dict[str, pd.Series]:
    """Return the gap-filled daily totals for each value of `key`."""
    pdf = sql_to_pandas(
        data_dir, f"SELECT * FROM {gap_free_series(key)} ORDER BY fecha"
    )
    return {name: group.set_index("fecha").total for name, group in pdf.groupby(key)}


def rmse(errors) -> float:
    """Return the root mean squared error."""
    return float(np.sqrt(np.mean(np.square(errors))))


def build_lag_features(totals: pd.Series) -> pd.DataFrame:
    """Build an intercept and the 16 standard lag, rolling and calendar features for each day after the first 30."""
    windows = np.lib.stride_tricks.sliding_window_view(totals.to_numpy(float), 30)[:-1]
    days = totals.index[30:]
    columns = [
        np.ones(len(days)),
        *(windows[:, -lag] for lag in (1, 2, 3, 4, 5, 6, 7, 14, 30)),
    ]
    columns += [
        windows[:, -7:].mean(1),
        windows[:, -7:].std(1, ddof=1),
        windows.mean(1),
    ]
    columns += [(days.dayofweek + 1) % 7 + 1, days.day, days.month, days.dayofweek >= 5]
    return pd.DataFrame(np.column_stack(columns), days)


def fit_min_norm_least_squares(features: pd.DataFrame, totals: pd.Series) -> np.ndarray:
    """Return the minimum-norm least-squares coefficients."""
    return np.linalg.pinv(features.to_numpy(), 1e-10) @ totals[features.index].to_numpy(
        float
    )


def forward_pass(
    weights: pd.DataFrame, network_name: str, inputs: list[np.ndarray]
) -> dict[int, np.ndarray]:
    """Run a forward pass through a saved three-layer network, one weight at a time."""
    activations = defaultdict(float, enumerate(inputs))
    for layer in (1, 2, 3):
        sums = defaultdict(float)
        for row in weights[
            (weights.network_name == network_name) & (weights.layer_no == layer)
        ].itertuples():
            sums[row.to_unit] += row.weight * (
                1 if row.from_unit == -1 else activations[row.from_unit]
            )
        activations = (
            sums
            if layer == 3
            else defaultdict(
                float, {unit: np.maximum(x, 0) for unit, x in sums.items()}
            )
        )
    return activations


def logistic_probabilities(
    inputs: np.ndarray, labels: np.ndarray, is_train: np.ndarray
) -> np.ndarray:
    """Fit unpenalised logistic regression with an intercept by Newton's method, and return every row's probability."""
    design_matrix = np.column_stack([np.ones(len(inputs)), inputs]).astype(float)
    x_train = design_matrix[is_train]
    coefficients = np.zeros(design_matrix.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x_train @ coefficients))
        coefficients += (
            np.linalg.pinv((x_train.T * p * (1 - p)) @ x_train)
            @ x_train.T
            @ (labels[is_train] - p)
        )
    return 1 / (1 + np.exp(-design_matrix @ coefficients))


def pairwise_auc(labels: pd.Series, scores: pd.Series) -> float:
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    score_diffs = np.subtract.outer(
        scores[labels == 1].to_numpy(), scores[labels == 0].to_numpy()
    )
    return float((np.sign(score_diffs).mean() + 1) / 2)
