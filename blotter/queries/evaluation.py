"""Evaluation queries for external classifiers and forecasting models."""

from pyspark.sql import DataFrame, SparkSession

from blotter.operators import class_metrics, distributions, regression_metrics
from blotter.plans.issued import AREA, AREA_DAY, history_and_forecast, score_forecasts
from blotter.sources.tables import load_cases, load_table
from blotter.workspace import materialize

BY_MODEL = ("model_name",)


def _load_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return class_metrics.filter_valid_scores(
        load_table(spark, data_dir, "class_scores")
    )


def _load_scored_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_forecasts(
        load_table(spark, data_dir, "issued_forecasts"), load_cases(spark, data_dir)
    )


def _load_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        _load_scored_forecasts(spark, data_dir).select(*BY_MODEL, "residual")
    )


def classifier_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, top-3 accuracy and log loss for each classifier.

    Like the other classifier queries, this excludes examples whose probabilities are not all finite or have no
    entry for the true class.
    """
    return class_metrics.classifier_metrics(_load_scores(spark, data_dir), BY_MODEL)


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 for each classifier's ten most frequent classes.

    Includes micro, macro and weighted averages. A macro average well below the weighted average indicates that
    the model performs worse on minority classes.
    """
    return class_metrics.class_report(
        class_metrics.outcome_counts(_load_scores(spark, data_dir), BY_MODEL), BY_MODEL
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each classifier's ten most frequent classes.

    Predictions of rarer classes are excluded before `row_share` is computed, so use `class_report` for true
    recall.
    """
    return class_metrics.confusion_matrix(
        class_metrics.outcome_counts(_load_scores(spark, data_dir), BY_MODEL), BY_MODEL
    )


def one_vs_rest_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact one-vs-rest ROC AUC for each classifier and class.

    `auc` ranks by probability, while `hard_auc` uses only the predicted class. The difference is the potential
    gain from threshold tuning.
    """
    return class_metrics.one_vs_rest_auc(_load_scores(spark, data_dir), BY_MODEL)


def history_with_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last 30 days and the 12-day `gru` forecast for each neighbourhood with forecasts, for plotting."""
    return history_and_forecast(
        load_table(spark, data_dir, "issued_forecasts"),
        load_cases(spark, data_dir),
        "gru",
    )


def forecast_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join daily actuals with the predictions and errors of `lstm` and `gru`, where both have a prediction.

    Like the other forecast queries, this uses each model's most recently issued finite prediction, for past
    dates only.
    """
    return regression_metrics.align_predictions(
        _load_scored_forecasts(spark, data_dir), AREA_DAY, ["lstm", "gru"]
    )


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, MSE, RMSE, R² and MAPE per model and neighbourhood.

    MAPE excludes days with zero cases, so interpret it alongside `n_zero_actuals`.
    """
    return regression_metrics.regression_metrics(
        _load_scored_forecasts(spark, data_dir), "actual", by=[*BY_MODEL, AREA]
    )


def residual_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the bias and spread of each model's residuals. A positive mean indicates underprediction."""
    return regression_metrics.residual_summary(
        _load_scored_forecasts(spark, data_dir), "actual", by=BY_MODEL
    )


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's residuals in 50 equal-width bins from min to max, to show skew and heavy tails."""
    return distributions.histogram(
        _load_residuals(spark, data_dir), "residual", keys=BY_MODEL
    )


def residual_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a Gaussian kernel density estimate of each model's residuals at 200 points, for chart overlays."""
    return distributions.density_curve(
        _load_residuals(spark, data_dir), "residual", keys=BY_MODEL
    )


def ensemble_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the error of the ensemble mean with the mean error of its members, per neighbourhood and day.

    The difference is the gain from averaging when the models' errors have opposite signs.
    """
    return regression_metrics.ensemble_errors(
        _load_scored_forecasts(spark, data_dir), AREA_DAY
    )
