"""Queries over the training runs and network weights logged by external studies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from blotter.operators import runs, weights
from blotter.operators.splits import split_into_time_batches
from blotter.sources.csv_files import write_csv
from blotter.sources.run_store import RunStore
from blotter.sources.tables import load_table
from blotter.workspace import scratch_path


def run_store_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert all runs into the run store in batches and return the latest run per study and model.

    A failed run is also kept, with `n_metrics` = 0, so an older successful run never masks the failure.
    """
    store = RunStore(spark, f"{out_dir or scratch_path(spark, 'run-store')}/runs")
    for batch in split_into_time_batches(
        load_table(spark, data_dir, "model_runs"), "finished_at"
    ):
        store.log(batch)
    return runs.run_overview(store.load())


def model_leaderboard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each study's latest run of the five known models, with task, main metric and model size.

    The table is exported to CSV and read back. Models missing from a study have no row.
    """
    leaderboard = runs.leaderboard(load_table(spark, data_dir, "model_runs"))
    return write_csv(
        leaderboard, f"{out_dir or scratch_path(spark, 'leaderboard')}/leaderboard"
    )


def task_comparison_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model metrics and sizes within each study and task (classification or forecasting).

    A failed run keeps its row with null metrics; there is no fallback to an earlier run.
    """
    return runs.task_tables(load_table(spark, data_dir, "model_runs"))


def best_model_per_task(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each study's best model for classification, forecasting and anomaly detection.

    Only the latest runs with a finite metric are eligible; `n_candidates` shows whether there were alternatives.
    """
    return runs.best_models(load_table(spark, data_dir, "model_runs"))


def challenger_comparison(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare each study's `gru` with its `lstm` baseline by percentage change in error and size.

    The verdict is `better`, `lower_error`, `smaller` or `worse`. The table is exported to CSV and
    read back.
    """
    comparison = runs.compare_models(
        load_table(spark, data_dir, "model_runs"), base="lstm", challenger="gru"
    )
    return write_csv(
        comparison, f"{out_dir or scratch_path(spark, 'challengers')}/comparison"
    )


def training_curve_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate early stopping on each loss history and return the best epoch and the number of wasted epochs.

    Patience is 15 epochs for forecasting models and 10 for all others.
    """
    patience = when(col("model_name").isin("lstm", "gru"), 15).otherwise(10)
    return runs.replay_early_stopping(
        load_table(spark, data_dir, "model_runs"), patience
    )


def network_input_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored network's top 20 inputs by mean absolute first-layer weight."""
    return weights.input_importance(load_table(spark, data_dir, "network_weights"))


def network_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the layers, inputs, biases and parameters of each stored network."""
    return weights.network_sizes(load_table(spark, data_dir, "network_weights"))
