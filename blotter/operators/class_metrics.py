"""Classification metrics. The multiclass operators expect a `true_class` column and a `probabilities` array."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_size,
    avg,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    get,
    greatest,
    inline,
    lit,
    log,
    map_from_entries,
    posexplode,
    signum,
    size,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from blotter.functions.arrays import all_finite, argmax
from blotter.functions.columns import alias_columns
from blotter.operators.joins import attach
from blotter.operators.ordering import top_n_per_group, running_totals
from blotter.operators.ranking import frequency_order, count_by
from blotter.workspace import materialize

TRUE = "true_class"
PREDICTED = "predicted_class"
PROBABILITIES = "probabilities"
MIN_PROBABILITY = 1e-7


def filter_valid_scores(scores_df: DataFrame) -> DataFrame:
    """Keep rows whose probabilities are all finite and whose true class is a valid index into them."""
    return scores_df.filter(
        col(TRUE).between(0, array_size(PROBABILITIES) - 1) & all_finite(PROBABILITIES)
    )


def fraction_where(condition: Column) -> Column:
    """Return an aggregate expression for the fraction of rows that satisfy `condition`."""
    return avg(condition.cast("int"))


def accuracy(
    df: DataFrame,
    label_col: str,
    prediction_col: str = "prediction",
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute the fraction of correct predictions in each group."""
    return df.groupBy(*group_cols).agg(
        fraction_where(col(prediction_col) == col(label_col)).alias("accuracy")
    )


def classifier_metrics(
    scores_df: DataFrame, group_cols: Sequence[str] = (), k: int = 3
) -> DataFrame:
    """Compute accuracy, top-`k` accuracy (ties favour the true class) and log loss."""
    true_class_probability = col("_own")
    n_ranked_higher = size(
        F.filter(
            PROBABILITIES, lambda probability: probability > true_class_probability
        )
    )
    return (
        scores_df.withColumn("_own", get(PROBABILITIES, TRUE))
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("n"),
            fraction_where(argmax(PROBABILITIES) == col(TRUE)).alias("accuracy"),
            fraction_where(n_ranked_higher < k).alias(f"top{k}_accuracy"),
            avg(-log(greatest(true_class_probability, lit(MIN_PROBABILITY)))).alias(
                "log_loss"
            ),
        )
    )


def outcome_counts(scores_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Materialize the row count `n` per true and predicted class. This small table is the input to the reports below."""
    return materialize(
        count_by(scores_df, *group_cols, TRUE, argmax(PROBABILITIES).alias(PREDICTED))
    )


def _top_class_outcomes(
    outcomes_df: DataFrame, group_cols: Sequence[str], top_n: int
) -> DataFrame:
    """Cross-tabulate the `top_n` most frequent classes, with each cell's count `n` and its true class's `support`."""
    support_df = outcomes_df.groupBy(*group_cols, TRUE).agg(F.sum("n").alias("n"))
    top_classes_df = (
        top_n_per_group(support_df, frequency_order(TRUE), top_n, group_cols)
        .groupBy(*group_cols)
        .agg(collect_list(TRUE).alias("classes"))
    )
    filtered_df = attach(outcomes_df, top_classes_df, group_cols).filter(
        array_contains("classes", col(TRUE))
    )
    map_entry = when(array_contains("classes", col(PREDICTED)), struct(PREDICTED, "n"))
    matrix_df = filtered_df.groupBy(*group_cols, TRUE, "classes").agg(
        F.sum("n").alias("support"),
        map_from_entries(collect_list(map_entry)).alias("predicted"),
    )
    count = zeroifnull(try_element_at("predicted", col(PREDICTED)))
    return matrix_df.withColumn(PREDICTED, explode("classes")).select(
        *group_cols, TRUE, PREDICTED, count.alias("n"), "support"
    )


def confusion_matrix(
    outcomes_df: DataFrame, group_cols: Sequence[str] = (), top_n: int = 10
) -> DataFrame:
    """Compute raw and row-normalised counts for the `top_n` most frequent classes, excluding all other predictions."""
    row_total = F.sum("n").over(Window.partitionBy(*group_cols, TRUE))
    return (
        _top_class_outcomes(outcomes_df, group_cols, top_n)
        .drop("support")
        .withColumn("row_share", try_divide("n", row_total))
    )


def _precision_recall_f1(
    true_positives: Column, predicted_positives: Column, support: Column
) -> dict[str, Column]:
    ratios = {
        "precision_score": (true_positives, predicted_positives),
        "recall_score": (true_positives, support),
        "f1_score": (2 * true_positives, predicted_positives + support),
    }
    return {name: zeroifnull(try_divide(*ratio)) for name, ratio in ratios.items()}


def class_report(
    outcomes_df: DataFrame, group_cols: Sequence[str] = (), top_n: int = 10
) -> DataFrame:
    """Compute per-class and averaged precision, recall and F1 on the rows of the `top_n` most frequent classes."""
    on_diagonal = col(TRUE) == col(PREDICTED)
    counts_df = (
        _top_class_outcomes(outcomes_df, group_cols, top_n)
        .groupBy(*group_cols, PREDICTED)
        .agg(
            F.sum(when(on_diagonal, col("n"))).alias("hits"),
            F.sum("n").alias("predicted"),
            F.sum(when(on_diagonal, col("support"))).alias("support"),
        )
    )
    count_cols = [col("hits"), col("predicted"), col("support")]
    class_metrics = _precision_recall_f1(*count_cols)
    support = col("support")
    averages = {
        "micro": _precision_recall_f1(*map(F.sum, count_cols)),
        "macro": {name: avg(metric) for name, metric in class_metrics.items()},
        "weighted": {
            name: F.sum(metric * support) / F.sum(support)
            for name, metric in class_metrics.items()
        },
    }

    def build_row(
        name: Column, metrics: dict[str, Column], row_support: Column
    ) -> Column:
        return struct(
            name.alias("row_name"),
            *alias_columns(metrics),
            row_support.alias("support"),
        )

    class_rows = collect_list(
        build_row(col(PREDICTED).cast("string"), class_metrics, support)
    )
    average_rows = array(
        *[
            build_row(lit(name), metrics, F.sum(support))
            for name, metrics in averages.items()
        ]
    )
    report_df = counts_df.groupBy(*group_cols).agg(
        concat(class_rows, average_rows).alias("lines")
    )
    return report_df.select(*group_cols, inline("lines")).filter(support.isNotNull())


def _concordant_pair_counts(
    scores_df: DataFrame, is_positive: Column, score_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Count the `positives`, `negatives` and concordant pairs (`wins`) for each distinct score.

    A pair is concordant if the positive scores higher than the negative; ties count as half. Running totals
    count all pairs without a cross join.
    """
    counts_df = scores_df.groupBy(*group_cols, score_col).agg(
        count_if(is_positive).alias("positives"),
        count_if(~is_positive).alias("negatives"),
    )
    cumulative_df = running_totals(
        counts_df, [score_col], {"negatives": col("negatives")}, group_cols
    )
    return cumulative_df.withColumn(
        "wins", col("positives") * (col("running_negatives") - col("negatives") / 2)
    )


def roc_auc(
    df: DataFrame, label_col: str, score_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact area under the ROC curve for a 0/1 label. The result is null unless both labels occur."""
    pair_counts_df = _concordant_pair_counts(
        df.dropna(subset=[label_col, score_col]),
        col(label_col) == 1,
        score_col,
        group_cols,
    )
    n_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return pair_counts_df.groupBy(*group_cols).agg(
        try_divide(F.sum("wins"), n_pairs).alias("auc")
    )


def one_vs_rest_auc(scores_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute each observed class's exact one-vs-rest `auc` from probabilities and `hard_auc` from predicted labels.

    A row whose probability array is too short to include a class scores 0 for that class.
    """
    class_keys = [*group_cols, "class_no"]
    exploded_df = scores_df.select(
        *group_cols, TRUE, posexplode(PROBABILITIES).alias("class_no", "score")
    )
    pair_counts_df = _concordant_pair_counts(
        exploded_df, col(TRUE) == col("class_no"), "score", class_keys
    )
    # When the negative scores 0, the sign of the positive's score makes the pair concordant, tied or discordant.
    concordant_vs_zero = col("positives") * (signum("score") + 1) / 2
    pair_totals_df = pair_counts_df.groupBy(*class_keys).agg(
        F.sum("wins").alias("wins"),
        F.sum(concordant_vs_zero).alias("wins_over_zero"),
        F.sum("negatives").alias("listed_negatives"),
    )

    class_stats_df = attach(
        _one_vs_rest_counts(outcome_counts(scores_df, group_cols), group_cols),
        pair_totals_df,
        class_keys,
    )
    positives = col("n_positive")
    negatives = col("n_rows") - col("n_positive")
    concordant_pairs = col("wins") + col("wins_over_zero") * (
        negatives - col("listed_negatives")
    )
    return class_stats_df.select(
        *class_keys,
        positives,
        negatives.alias("n_negative"),
        try_divide(concordant_pairs / positives, negatives).alias("auc"),
        (
            (1 + col("hits") / positives - try_divide("false_alarms", negatives)) / 2
        ).alias("hard_auc"),
    )


def _one_vs_rest_counts(outcomes_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return each observed class's support, true positives and false positives, plus its group's total row count."""
    is_actual = col(TRUE) == col("class_no")
    is_predicted = col(PREDICTED) == col("class_no")
    conditions = {
        "n_positive": is_actual,
        "hits": is_actual & is_predicted,
        "false_alarms": ~is_actual & is_predicted,
    }
    exploded_df = outcomes_df.withColumn(
        "class_no", explode(array_distinct(array(TRUE, PREDICTED)))
    )
    counts_df = exploded_df.groupBy(*group_cols, "class_no").agg(
        *[
            F.sum(col("n") * condition.cast("int")).alias(name)
            for name, condition in conditions.items()
        ]
    )
    # Each window partition has one row per class, so its size is bounded by the length of a probability array.
    return counts_df.filter("n_positive > 0").withColumn(
        "n_rows", F.sum("n_positive").over(Window.partitionBy(*group_cols))
    )
