"""Training, persistence and inspection of MLlib classifiers and regressors with preset hyperparameters."""

import re
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain

from pyspark.ml import Model, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import StandardScaler, VectorAssembler, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, get, zeroifnull

from blotter.errors import NoTrainingDataError
from blotter.operators.ordering import top_n_per_group
from blotter.operators.splits import SEED
from blotter.sources.tables import create_dataframe
from blotter.workspace import run_concurrently, get_shared_dir

REGRESSORS = {
    "linear": partial(LinearRegression, solver="normal"),
    "forest": partial(
        RandomForestRegressor, numTrees=50, maxDepth=5, minInstancesPerNode=5, seed=SEED
    ),
    "boosted": partial(
        GBTRegressor, maxIter=30, maxDepth=3, subsamplingRate=0.8, seed=SEED
    ),
}

CLASSIFIERS = {
    "logistic": partial(LogisticRegression, maxIter=200),
    "forest": partial(
        RandomForestClassifier,
        numTrees=20,
        maxDepth=7,
        minInstancesPerNode=5,
        featureSubsetStrategy="0.6",
        seed=SEED,
    ),
}

_RAW = "_raw_inputs"
_SCALED = "_scaled_inputs"
_INPUTS = "_inputs"

# MLlib does not regularise leaf values, so hundreds of deep trees with small leaves would overfit to individual days.
_MIN_ROWS_PER_LEAF = 50


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for squared-error gradient-boosted trees. Defaults are tuned for a city's daily case counts."""

    n_rounds: int = 800
    max_depth: int = 6
    learning_rate: float = 0.02
    row_sample: float = 0.6
    column_sample: float = 0.9

    def fit(
        self, train_df: DataFrame, features: Sequence[str], label: str
    ) -> PipelineModel:
        """Fit the model. MLlib runs one job per tree level, so training time scales with rounds times depth."""
        # MLlib interprets "1" as one feature and "1.0" as all features.
        sampling_params = {
            "subsamplingRate": self.row_sample,
            "featureSubsetStrategy": str(float(self.column_sample)),
        }
        params = {
            "maxIter": self.n_rounds,
            "maxDepth": self.max_depth,
            "stepSize": self.learning_rate,
        }
        return fit_regressor(
            train_df,
            features,
            label,
            "boosted",
            minInstancesPerNode=_MIN_ROWS_PER_LEAF,
            **params,
            **sampling_params
        )


def _fit_scaling(train_df: DataFrame, numeric_cols: Sequence[str]) -> list[Transformer]:
    if train_df.isEmpty():
        raise NoTrainingDataError("There are no train rows to learn from")
    # Boosting truncates its lineage with reliable checkpoints, but only if the session has a checkpoint directory.
    get_shared_dir(train_df.sparkSession)
    assembler = VectorAssembler(inputCols=list(numeric_cols), outputCol=_RAW)
    return [
        assembler,
        StandardScaler(inputCol=_RAW, outputCol=_SCALED, withMean=True).fit(
            assembler.transform(train_df)
        ),
    ]


def fit_regressor(
    train_df: DataFrame, features: Sequence[str], label: str, kind: str, **overrides
) -> PipelineModel:
    """Fit one of `REGRESSORS` on features standardised with the training set statistics."""
    return fit_regressors(train_df, {kind: features}, label, **overrides)[kind]


def fit_regressors(
    train_df: DataFrame, features: Mapping[str, Sequence[str]], label: str, **overrides
) -> dict[str, PipelineModel]:
    """Fit several `REGRESSORS` concurrently, each on its own feature list, with a shared scaler."""
    feature_cols = list(
        dict.fromkeys(chain(*sorted(features.values(), key=len, reverse=True)))
    )
    scaling_stages = _fit_scaling(train_df, feature_cols)

    def fit_pipeline(kind: str) -> PipelineModel:
        stages = list(scaling_stages)
        if list(features[kind]) != feature_cols:
            indices = [feature_cols.index(name) for name in features[kind]]
            stages.append(
                VectorSlicer(inputCol=_SCALED, outputCol=_INPUTS, indices=indices)
            )
        estimator = REGRESSORS[kind](
            featuresCol=stages[-1].getOutputCol(), labelCol=label, **overrides
        )
        return Pipeline(stages=[*stages, estimator]).fit(train_df)

    models = run_concurrently(
        train_df.sparkSession, *(partial(fit_pipeline, kind) for kind in features)
    )
    return dict(zip(features, models, strict=True))


def fit_classifier(
    train_df: DataFrame,
    numeric_cols: Sequence[str],
    label: str,
    kind: str,
    indicator_cols: Sequence[str] = (),
    **overrides
) -> PipelineModel:
    """Fit one of `CLASSIFIERS` on standardised `numeric_cols` and the unscaled vectors in `indicator_cols`."""
    stages = _fit_scaling(train_df, numeric_cols)
    if indicator_cols:
        stages.append(
            VectorAssembler(inputCols=[_SCALED, *indicator_cols], outputCol=_INPUTS)
        )
    estimator = CLASSIFIERS[kind](
        featuresCol=stages[-1].getOutputCol(), labelCol=label, **overrides
    )
    return Pipeline(stages=[*stages, estimator]).fit(train_df)


def predict(
    model: PipelineModel, df: DataFrame, output_col: str = "prediction"
) -> DataFrame:
    """Add a regressor's prediction as `output_col`, dropping the intermediate pipeline columns."""
    return model.transform(df).select(*df.columns, col("prediction").alias(output_col))


def predict_probability(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add a binary classifier's positive-class `probability` and a `prediction` that is 1 if it exceeds 0.5."""
    # The probability vector has no entry for label 1 if that label was absent from the training data.
    positive_probability = zeroifnull(get(vector_to_array("probability"), 1))
    scored_df = model.transform(df).select(
        *df.columns, positive_probability.alias("probability")
    )
    return scored_df.withColumn("prediction", (col("probability") > 0.5).cast("int"))


def save_model(model: PipelineModel, path: str) -> None:
    """Save a fitted pipeline, including its scaler, overwriting `path`."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    """Load a pipeline saved by `save_model`."""
    return PipelineModel.load(path)


def parameter_count(model: Model) -> int:
    """Count a tree model's nodes, or a linear model's coefficients plus its intercept."""
    if hasattr(model, "coefficients"):
        return len(model.coefficients) + 1
    return model.totalNumNodes if hasattr(model, "totalNumNodes") else model.numNodes


def model_sizes(spark: SparkSession, models: Mapping[str, PipelineModel]) -> DataFrame:
    """Return one row per model with its `parameter_count`."""
    rows = [(name, parameter_count(model.stages[-1])) for name, model in models.items()]
    return create_dataframe(spark, rows, "model_name string, num_parameters long")


def errors_by_round(model: PipelineModel, df: DataFrame) -> list[float]:
    """Return the mean squared error on `df` after each boosting round."""
    *feature_stages, gbt_model = model.stages
    return gbt_model.evaluateEachIteration(
        PipelineModel(feature_stages).transform(df), "squared"
    )


def is_tree_model(model: PipelineModel) -> bool:
    """Return whether the model is a random forest or gradient-boosted trees."""
    return hasattr(model.stages[-1], "featureImportances")


def tree_importances(
    spark: SparkSession, models: Mapping[str, PipelineModel]
) -> DataFrame:
    """Return each feature's `importance` by two measures: normalised `gain` and number of `splits`."""
    rows = []
    for name, model in models.items():
        ensemble = model.stages[-1]
        gains = ensemble.featureImportances
        split_counts = Counter(
            re.findall(r"If \(feature (\d+) ", ensemble.toDebugString)
        )
        for index, feature in enumerate(model.stages[0].getInputCols()):
            rows.append((name, "gain", feature, gains[index]))
            rows.append((name, "splits", feature, split_counts[str(index)]))
    return create_dataframe(
        spark,
        rows,
        "model_name string, measure string, feature string, importance double",
    )


def top_features(
    importances_df: DataFrame, group_cols: Sequence[str] = (), top_n: int = 15
) -> DataFrame:
    """Return the `top_n` most important features for each group and importance measure."""
    ranked_df = top_n_per_group(
        importances_df, [desc("importance"), "feature"], top_n, [*group_cols, "measure"]
    )
    return ranked_df.select(*group_cols, "measure", "rank_no", "feature", "importance")
