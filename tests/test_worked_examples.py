"""Test report queries on small datasets with hand-calculated results."""

import datetime as dt

import numpy as np
import pytest

from blotter.queries import evaluation, experiments, summaries
from tests.odd_tables import write_data_dir
from tests.support import assert_rows

# Pairs of true and predicted class.
OUTCOMES = [(0, 0), (0, 0), (0, 0), (0, 1), (1, 1), (1, 0), (2, 1)]

# Case counts by (latitude, longitude). The corner points set the grid bounds so that each cell is one degree wide.
COUNTS_BY_LOCATION = {
    (0, 0): 1,
    (50, 50): 1,
    (10.5, 10.5): 3,
    (11.5, 11.5): 2,
    (30.5, 30.5): 4,
}


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory) -> str:
    scores = [
        {
            "score_id": score_id,
            "model_name": "mlp",
            "true_class": label,
            "probabilities": list(np.eye(3)[pred]),
        }
        for score_id, (label, pred) in enumerate(OUTCOMES)
    ]
    locations = [
        location for location, n in COUNTS_BY_LOCATION.items() for _ in range(n)
    ]
    base_case = {"fecha_hecho": dt.date(2024, 1, 1), "categoria_delito": "theft"}
    cases = [
        base_case | {"carpeta_id": i, "latitud": lat, "longitud": lon}
        for i, (lat, lon) in enumerate(locations)
    ]
    epoch_losses = [{"loss": 0.0, "val_loss": loss} for loss in [5, 3, *[4] * 11, 1, 2]]
    runs = [
        {"run_id": i, "model_name": name, "epoch_losses": epoch_losses}
        for i, name in enumerate(["mlp", "lstm"])
    ]
    tables = {"class_scores": scores, "case_files": cases, "model_runs": runs}
    return write_data_dir(tmp_path_factory.mktemp("examples"), tables)


def test_class_report(spark, example_dir):
    expected = [
        ("0", 3 / 4, 3 / 4, 3 / 4, 4),
        ("1", 1 / 3, 1 / 2, 2 / 5, 2),
        ("2", 0.0, 0.0, 0.0, 1),
        ("micro", 4 / 7, 4 / 7, 4 / 7, 7),
        ("macro", 13 / 36, 5 / 12, 23 / 60, 7),
        ("weighted", 11 / 21, 4 / 7, 19 / 35, 7),
    ]
    assert_rows(
        evaluation.class_report(spark, example_dir).drop("model_name"), expected
    )


def test_confusion_matrix(spark, example_dir):
    counts = [[3, 1, 0], [1, 1, 0], [0, 1, 0]]
    expected = [
        (label, pred, n, n / sum(row))
        for label, row in enumerate(counts)
        for pred, n in enumerate(row)
    ]
    assert_rows(
        evaluation.confusion_matrix(spark, example_dir).drop("model_name"), expected
    )


def test_hotspots_rank_first_by_count_including_adjacent_cells(spark, example_dir):
    expected = [
        (1, 10, 10, 3, 5),
        (2, 11, 11, 2, 5),
        (3, 30, 30, 4, 4),
        (4, 0, 0, 1, 1),
        (5, 49, 49, 1, 1),
    ]
    assert_rows(
        summaries.hotspot_cells(spark, example_dir).drop("categoria_delito"), expected
    )


def test_higher_early_stopping_patience_reaches_lower_val_loss(spark, example_dir):
    columns = [
        "model_name",
        "n_rounds",
        "stop_round",
        "best_round",
        "best_val_loss",
        "rounds_wasted",
    ]
    summary_df = experiments.training_curve_summary(spark, example_dir).select(*columns)
    assert_rows(summary_df, [("mlp", 15, 12, 2, 3.0, 3), ("lstm", 15, 15, 14, 1.0, 0)])
