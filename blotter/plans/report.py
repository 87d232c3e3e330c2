"""Operational forecast report: citywide time series diagnostics, model accuracy and the forecast."""

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from blotter.models.mllib import (
    BoostingSettings,
    top_features,
    predict,
    tree_importances,
)
from blotter.models.pooled import recursive_forecast
from blotter.operators import diagnostics, distributions
from blotter.operators.holidays import flag_holidays
from blotter.operators.ordering import take_ordered
from blotter.operators.regression_metrics import regression_metrics, with_residual
from blotter.operators.series import (
    DAY,
    REPORT_FEATURES,
    TOTAL,
    append_forecast,
    future_days,
    moving_average,
    build_supervised_frame,
)
from blotter.operators.splits import (
    FUTURE,
    HOLDOUT_START,
    SPLIT,
    TEST,
    TRAIN,
    in_split,
    split_at_date,
)
from blotter.plans.cases import city_series
from blotter.sources import files
from blotter.sources.tables import write_table, write_tables
from blotter.workspace import run_concurrently, materialize

RECENT_DAYS = 100


def write_report(
    cases: DataFrame,
    rules: DataFrame,
    out_dir: str,
    cutoff: dt.date = HOLDOUT_START,
    trees: int = BoostingSettings.n_rounds,
) -> DataFrame:
    """Write `report.md` and its chart tables, and return the test predictions and the 12-day forecast.

    The model is trained only on dates before `cutoff`, so the reported accuracy is measured on held-out data.
    Holidays are known in advance, so the forecast uses them as a feature. Training with the tuned number of
    `trees` takes minutes regardless of the input size; use fewer for a quick draft.
    """
    spark = cases.sparkSession
    series = materialize(city_series(cases))
    history = flag_holidays(series, rules).drop("n_rules")
    dataset = materialize(
        split_at_date(build_supervised_frame(history, [], REPORT_FEATURES), cutoff)
    )
    model, _ = run_concurrently(
        spark,
        lambda: BoostingSettings(n_rounds=trees).fit(
            dataset.filter(in_split(TRAIN)), REPORT_FEATURES.names, TOTAL
        ),
        lambda: _write_diagnostics(series, out_dir),
    )

    calendar = materialize(
        flag_holidays(future_days(series), rules).select(DAY, "is_holiday")
    )
    future = recursive_forecast(
        model, series, [], REPORT_FEATURES, calendar=calendar
    ).join(calendar, DAY)
    combined = append_forecast(
        predict(model, dataset.filter(in_split(TEST))),
        future.withColumn(SPLIT, lit(FUTURE)),
    )
    predictions = with_residual(
        combined.select(DAY, SPLIT, "is_holiday", TOTAL, "prediction"), TOTAL
    )
    predictions = write_table(predictions, f"{out_dir}/predictions")
    forecast = predictions.filter(in_split(FUTURE)).select(
        DAY, "is_holiday", "prediction"
    )
    tables = write_tables(
        out_dir,
        metrics=regression_metrics(predictions, TOTAL),
        residual_histogram=distributions.histogram(predictions, "residual"),
        residual_density=distributions.density_curve(predictions, "residual"),
        importances=top_features(tree_importances(spark, {"boosted": model})),
        outlook=append_forecast(
            take_ordered(series, [DAY], RECENT_DAYS, last=True),
            forecast.drop("is_holiday"),
        ),
    )

    gain_importances = tables["importances"].filter("measure = 'gain'").drop("measure")
    sections = {
        "Forecast": forecast.orderBy(DAY),
        "Accuracy on the test days": tables["metrics"].select(
            "n", "r2", "mae", "rmse", "mape"
        ),
        "Features by error reduction": gain_importances.orderBy("rank_no"),
    }
    rendered = run_concurrently(
        spark, *(partial(_markdown_section, *section) for section in sections.items())
    )
    files.write_text(
        spark, f"{out_dir}/report.md", "\n".join(["# Daily case forecast\n", *rendered])
    )
    return predictions


def _write_diagnostics(series: DataFrame, out_dir: str) -> None:
    write_tables(
        out_dir,
        series=moving_average(series),
        weekly_decomposition=diagnostics.decompose(series, period=7),
        decomposition=diagnostics.decompose(series, period=365),
        autocorrelation=diagnostics.acf(series),
        partial_autocorrelation=diagnostics.pacf(series),
    )


def _markdown_section(title: str, table: DataFrame) -> str:
    """Render a Markdown heading and table. Rows are collected to the driver, so `table` must be small."""
    body = [
        [f"{value:.4f}" if isinstance(value, float) else str(value) for value in row]
        for row in table.collect()
    ]
    lines = [table.columns, ["---"] * len(table.columns), *body]
    return f"## {title}\n\n" + "".join(f"| {' | '.join(cells)} |\n" for cells in lines)
