"""Predict whether a taxi trip gets a high tip. The fare and tip amounts are never used as features."""

from functools import partial, reduce
from itertools import product

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    desc_nulls_last,
    floor,
    inline,
    lit,
    struct,
    when,
)

from blotter.functions.calendar import calendar_parts
from blotter.functions.numeric import is_finite, percent, ratio_label, unit_hash
from blotter.models.mllib import fit_classifier, predict_probability
from blotter.operators.class_metrics import accuracy, roc_auc
from blotter.operators.encoding import assemble_features, fit_vocabulary, one_hot
from blotter.operators.joins import attach
from blotter.operators.ranking import count_by, value_counts
from blotter.operators.scaling import zscore
from blotter.operators.selection import drop_null_rows
from blotter.operators.splits import SEED, SPLIT, TEST, TRAIN, in_split, random_split
from blotter.sources.tables import write_table, write_tables
from blotter.workspace import run_concurrently, materialize

TRIP_ID = "trip_id"
PICKUP = "tpep_pickup_datetime"
HIGH_TIP = "high_tip"
NUMERIC_FEATURES = ("trip_distance", "passenger_count", "trip_duration")
TIME_FEATURES = ("hour", "day")

# Candidate name -> MLlib preset. `one_hot` treats the time features as categorical, the others as numeric.
CANDIDATE_MODELS = {"logistic": "logistic", "one_hot": "logistic", "forest": "forest"}


def prepare_trip_features(trips: DataFrame) -> DataFrame:
    """Keep trips with complete features and add the pickup `hour` and `day` of the week (Sunday = 1)."""
    parts = calendar_parts(PICKUP)
    complete = drop_null_rows(trips, [PICKUP, *NUMERIC_FEATURES]).filter(
        is_finite("trip_distance")
    )
    return complete.select(
        TRIP_ID,
        HIGH_TIP,
        *NUMERIC_FEATURES,
        parts["hour"].alias("hour"),
        parts["weekday"].alias("day"),
    )


def _with_time_indicators(trips: DataFrame, train_trips: DataFrame) -> DataFrame:
    vocabulary = materialize(
        fit_vocabulary(value_counts(train_trips, TIME_FEATURES), frequent_first=True)
    )
    return assemble_features(
        one_hot(trips, vocabulary, TIME_FEATURES),
        [f"{name}_indicators" for name in TIME_FEATURES],
        "time_indicators",
    )


def feature_vectors(trips: DataFrame) -> DataFrame:
    """Assemble each trip's standardised numeric features and one-hot pickup hour and weekday into one array."""
    prepared = prepare_trip_features(trips)
    encoded = _with_time_indicators(zscore(prepared, NUMERIC_FEATURES), prepared)
    return assemble_features(encoded, [*NUMERIC_FEATURES, "time_indicators"]).select(
        TRIP_ID, "hour_index", "day_index", "features"
    )


def label_balance(
    trips: DataFrame, thresholds_pct: tuple[int, ...] = (20, 10)
) -> DataFrame:
    """Return the class distribution for each high-tip threshold, given as a percentage of the fare."""
    labels = [
        struct(
            lit(threshold).alias("threshold_pct"),
            ratio_label("tip_amount", "fare_amount", threshold / 100).alias(
                "tip_label"
            ),
        )
        for threshold in thresholds_pct
    ]
    counts = count_by(
        trips.select(inline(array(*labels))), "threshold_pct", "tip_label"
    )
    return counts.withColumn(
        "pct", percent("n", F.sum("n").over(Window.partitionBy("threshold_pct")))
    )


def _labelled_examples(trips: DataFrame) -> DataFrame:
    return materialize(
        random_split(
            prepare_trip_features(trips).filter(col(HIGH_TIP).isin(0, 1)), TRIP_ID
        )
    )


def _fit_and_score(candidate: str, examples: DataFrame, is_train: Column) -> DataFrame:
    """Fit one of `CANDIDATE_MODELS`, including scaling and encoding, on the training rows and score all examples."""
    numeric_cols = [*NUMERIC_FEATURES, *TIME_FEATURES]
    indicator_cols = []
    inputs = examples
    if candidate == "one_hot":
        numeric_cols = list(NUMERIC_FEATURES)
        indicator_cols = ["time_indicators"]
        inputs = _with_time_indicators(examples, examples.filter(is_train))
        inputs = inputs.withColumn(
            "time_indicators", array_to_vector("time_indicators")
        )
    model = fit_classifier(
        inputs.filter(is_train),
        numeric_cols,
        HIGH_TIP,
        CANDIDATE_MODELS[candidate],
        indicator_cols,
    )
    return predict_probability(model, inputs)


def _test_metrics(scored: DataFrame) -> DataFrame:
    test_scores = scored.filter(in_split(TEST))
    auc = roc_auc(test_scores, HIGH_TIP, "probability").toDF("test_auc")
    return attach(accuracy(test_scores, HIGH_TIP).toDF("test_accuracy"), auc)


def classify_tips(
    trips: DataFrame, out_dir: str, candidate: str = "logistic"
) -> DataFrame:
    """Fit one of `CANDIDATE_MODELS` on 70% of the labelled trips and return all scores with test accuracy and AUC.

    Writes the `scores`, `metrics` and `trips_per_label` (class counts per split) tables.
    """
    scores = _fit_and_score(candidate, _labelled_examples(trips), in_split(TRAIN))
    scored = write_table(
        scores.select(TRIP_ID, SPLIT, HIGH_TIP, "probability", "prediction"),
        f"{out_dir}/scores",
    )
    reports = write_tables(
        out_dir,
        trips_per_label=count_by(scored, SPLIT, HIGH_TIP),
        metrics=_test_metrics(scored),
    )
    return attach(scored, reports["metrics"])


def select_by_cross_validation(
    trips: DataFrame, out_dir: str, n_folds: int = 3
) -> DataFrame:
    """Select the candidate with the best mean AUC across training folds, refit it, and score the test set.

    Writes each candidate's `fold_auc` and the best model's test `metrics`.
    """
    # Use a different seed from the train/test split, whose seed gives all training rows low hash values.
    fold = when(
        in_split(TRAIN), floor(unit_hash(TRIP_ID, SEED + 1) * n_folds).cast("int")
    )
    examples = _labelled_examples(trips).withColumn("fold_no", fold)
    key_cols = [TRIP_ID, HIGH_TIP, SPLIT, "fold_no"]

    def score_fold(candidate: str, fold_no: int) -> DataFrame:
        scored = _fit_and_score(candidate, examples, col("fold_no") != fold_no).filter(
            col("fold_no") == fold_no
        )
        return materialize(
            scored.select(*key_cols, lit(candidate).alias("candidate"), "probability")
        )

    tasks = [
        partial(score_fold, *args) for args in product(CANDIDATE_MODELS, range(n_folds))
    ]
    scores = reduce(DataFrame.union, run_concurrently(trips.sparkSession, *tasks))
    fold_auc = write_table(
        roc_auc(scores, HIGH_TIP, "probability", ["candidate", "fold_no"]),
        f"{out_dir}/fold_auc",
    )
    mean_auc = fold_auc.groupBy("candidate").agg(avg("auc").alias("auc"))
    best_candidate, cv_auc = mean_auc.orderBy(
        desc_nulls_last("auc"), "candidate"
    ).first()

    test_scores = materialize(
        _fit_and_score(best_candidate, examples, in_split(TRAIN)).filter(in_split(TEST))
    )
    write_table(_test_metrics(test_scores), f"{out_dir}/metrics")
    cv_scores = (
        scores.groupBy(*key_cols)
        .pivot("candidate", list(CANDIDATE_MODELS))
        .max("probability")
    )
    result = cv_scores.unionByName(
        test_scores.select(*key_cols, col("probability").alias("test_probability")),
        True,
    )
    best_model_cols = [
        lit(best_candidate).alias("best_model"),
        lit(cv_auc).cast("double").alias("cv_auc"),
    ]
    return result.select(*cv_scores.columns, *best_model_cols, "test_probability")
