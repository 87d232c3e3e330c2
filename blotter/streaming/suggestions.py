"""Streaming inference that suggests an offence type for each incoming case using a saved classifier."""

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from blotter.errors import NoTrainingDataError
from blotter.functions.arrays import argmax
from blotter.models.mllib import CLASSIFIERS
from blotter.operators.class_metrics import PREDICTED, PROBABILITIES, TRUE
from blotter.operators.lookup import cluster_by_id, get_new_records
from blotter.operators.splits import TRAIN
from blotter.plans.cases import is_usable
from blotter.plans.preparation import ModelDataset, prepare_dataset
from blotter.sources import files
from blotter.sources.batched import BatchedTable
from blotter.sources.schemas import BOOLEAN, CASE_ID, DOUBLE, LONG, TEXT, build_schema
from blotter.streaming.arrivals import start_job
from blotter.workspace import limit_partition_rows, materialize

# MLlib's random forest caches over 200 bytes per training row, many times the on-disk size used to plan input splits.
TRAIN_ROWS_PER_TASK = 1_000_000


class OffenceSuggestionScorer:
    """Scores each incoming case once, using only the saved model, encoding tables and statistics.

    A case with no date or location is recorded as unscored. `has_unseen` flags a category, borough or office
    that the model has not seen before.
    """

    _SCHEMA = build_schema(
        carpeta_id=LONG,
        is_scored=BOOLEAN,
        has_unseen=BOOLEAN,
        predicted_offence=TEXT,
        probabilities=ArrayType(DOUBLE),
    )

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        self._out_dir = out_dir
        self._model_path = f"{out_dir}/model"
        self._dataset = ModelDataset(spark, f"{out_dir}/dataset")
        self._table = BatchedTable(spark, f"{out_dir}/suggestions", self._SCHEMA)

    def learn(self, cases: DataFrame) -> None:
        """Fit and save a random forest on the training split of `cases`, unless a saved model already exists."""
        if files.is_complete(cases.sparkSession, self._model_path):
            return
        train_df = prepare_dataset(cases, self._dataset.path).examples(TRAIN)
        if train_df.isEmpty():
            raise NoTrainingDataError("There are no train rows to learn from")
        # Set the class count in the label metadata so classes absent from the training split still get a probability.
        meta = {
            "ml_attr": {
                "type": "nominal",
                "num_vals": max(self._dataset.n_classes(), 2),
            }
        }
        train_df = limit_partition_rows(train_df, CASE_ID, TRAIN_ROWS_PER_TASK)
        inputs = train_df.select(
            array_to_vector("features").alias("vector"),
            col(TRUE).alias("label", metadata=meta),
        )
        CLASSIFIERS["forest"](featuresCol="vector").fit(
            inputs
        ).write().overwrite().save(self._model_path)
        files.write_text(cases.sparkSession, f"{self._model_path}/_SUCCESS", "")

    def start(self, cases: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the streaming query on `cases`. Call `learn` first."""
        model = RandomForestClassificationModel.load(self._model_path)
        n_classes = self._dataset.n_classes()

        def score_batch(batch_df: DataFrame, _batch_id: int) -> None:
            new_cases = materialize(
                get_new_records(batch_df, self._table.read(), CASE_ID)
            )
            outputs = model.transform(
                self._dataset.encode(new_cases).withColumn(
                    "vector", array_to_vector("features")
                )
            )
            scored = outputs.withColumn(
                PROBABILITIES, F.slice(vector_to_array("probability"), 1, n_classes)
            )
            predictions = scored.withColumn(PREDICTED, argmax(PROBABILITIES))
            decoded = self._dataset.name_offences(
                predictions, PREDICTED, "predicted_offence"
            )
            combined = decoded.unionByName(
                new_cases.filter(~is_usable().eqNullSafe(True)).select(CASE_ID), True
            )
            suggestions = combined.withColumn(
                "is_scored", isnotnull(PROBABILITIES)
            ).select(*self._SCHEMA.names)
            self._table.append(cluster_by_id(materialize(suggestions), CASE_ID))

        return start_job(cases, "append", score_batch, self._out_dir, every)

    def read(self) -> DataFrame:
        """Return the suggestions written so far."""
        return self._table.read()
