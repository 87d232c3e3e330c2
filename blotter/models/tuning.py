"""Parallel random search (Bergstra and Bengio, 2012) over the hyperparameters of MLlib's gradient-boosted trees."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import astuple, replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, var_pop

from blotter.errors import NoTrainingDataError
from blotter.models.mllib import BoostingSettings, errors_by_round
from blotter.operators.splits import SEED, TEST, TRAIN, in_split
from blotter.sources.schemas import DOUBLE, INT, build_schema
from blotter.sources.tables import create_dataframe, write_table
from blotter.workspace import run_concurrently

# The search space; the learning rate is sampled log-uniformly.
TREE_COUNTS = range(100, 1000, 20)
DEPTHS = range(3, 10)
LEARNING_RATES = (0.005, 0.3)
SUBSAMPLE_RANGE = (0.6, 1.0)

_TRIAL_SCHEMA = build_schema(
    trial_no=INT,
    n_rounds=INT,
    max_depth=INT,
    learning_rate=DOUBLE,
    row_sample=DOUBLE,
    column_sample=DOUBLE,
    r2=DOUBLE,
)


def sample_hyperparameters(
    n_fits: int = 20, trials_per_fit: int = 5, seed: int = SEED
) -> list[BoostingSettings]:
    """Sample `n_fits` groups of candidates, varying only the tree count within a group. Deterministic for a given seed."""
    rng, candidates = np.random.default_rng(seed), []
    for _ in range(n_fits):
        base_params = BoostingSettings(
            max_depth=int(rng.choice(DEPTHS)),
            learning_rate=float(np.exp(rng.uniform(*np.log(LEARNING_RATES)))),
            row_sample=rng.uniform(*SUBSAMPLE_RANGE),
            column_sample=rng.uniform(*SUBSAMPLE_RANGE),
        )
        candidates += [
            replace(base_params, n_rounds=int(n))
            for n in rng.choice(TREE_COUNTS, trials_per_fit, False)
        ]
    return candidates


def run_trials(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    candidates: Sequence[BoostingSettings],
    log_path: str,
    score_on: str = TEST,
) -> tuple[DataFrame, BoostingSettings]:
    """Fit each candidate on the training split and score it by R-squared on the `score_on` split.

    Returns the trial results and the best candidate. Trials that differ only in tree count reuse the fit with the most
    trees. Their results are written under `log_path` as soon as that fit finishes, so a long search can be monitored.
    """
    spark = df.sparkSession
    eval_df = df.filter(in_split(score_on))
    (variance,) = eval_df.agg(var_pop(label)).first()
    if not variance:
        raise NoTrainingDataError(
            f"The {score_on} rows do not vary, so they cannot tell trials apart"
        )
    trial_groups = defaultdict(dict)
    for trial_no, params in enumerate(candidates, 1):
        trial_groups[replace(params, n_rounds=0)][trial_no] = params

    def run_trial_group(trials: dict[int, BoostingSettings]) -> None:
        max_rounds_params = max(trials.values(), key=lambda params: params.n_rounds)
        mse_by_round = errors_by_round(
            max_rounds_params.fit(df.filter(in_split(TRAIN)), features, label), eval_df
        )
        rows = [
            (n, *astuple(params), 1 - mse_by_round[params.n_rounds - 1] / variance)
            for n, params in trials.items()
        ]
        write_table(
            create_dataframe(spark, rows, _TRIAL_SCHEMA).coalesce(1),
            f"{log_path}/first_trial={min(trials)}",
        )

    run_concurrently(
        spark, *(partial(run_trial_group, trials) for trials in trial_groups.values())
    )
    partition_paths = [
        f"{log_path}/first_trial={min(trials)}" for trials in trial_groups.values()
    ]
    trials_df = spark.read.schema(_TRIAL_SCHEMA).parquet(*partition_paths)
    best_trial_no = trials_df.orderBy(desc("r2"), "trial_no").first().trial_no
    return (
        trials_df.withColumn("is_best", col("trial_no") == best_trial_no),
        candidates[best_trial_no - 1],
    )
