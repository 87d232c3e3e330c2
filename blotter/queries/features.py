"""Feature engineering queries for cases and taxi trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from blotter.operators import encoding, spatial
from blotter.operators.class_metrics import TRUE
from blotter.operators.ranking import value_counts
from blotter.plans import preparation, tips
from blotter.plans.cases import filter_usable_cases
from blotter.plans.features import DENSITY, FEATURES, LABEL, CaseEncoder
from blotter.sources.schemas import CASE_ID, LATITUDE, LONGITUDE, OFFENCE, TYPED_BOROUGH
from blotter.sources.tables import load_cases, load_table
from blotter.workspace import materialize, scratch_path


def event_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the 20 features and the encoded offence label for each usable case."""
    usable_cases = filter_usable_cases(load_cases(spark, data_dir))
    encoder = CaseEncoder.fit(usable_cases, out_dir or scratch_path(spark, "encoder"))
    return encoder.transform(usable_cases).select(CASE_ID, *FEATURES, LABEL)


def location_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each usable case's grid cell (right-closed bins) and frequency-encoded borough."""
    usable_cases = filter_usable_cases(load_cases(spark, data_dir))
    binned = spatial.with_cells(usable_cases, LATITUDE, LONGITUDE, closed="right")
    encoded = encoding.frequency_encode(binned, TYPED_BOROUGH, DENSITY)
    return encoded.select(CASE_ID, *spatial.CELL, DENSITY, f"{DENSITY}_norm")


def label_vocabulary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the label encoding vocabularies for offence, category, borough and office."""
    return preparation.store_vocabulary(
        load_cases(spark, data_dir), out_dir or scratch_path(spark, "vocabulary")
    )


def one_hot_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each usable case's offence as a class index and a one-hot array with no category dropped."""
    usable_cases = filter_usable_cases(load_cases(spark, data_dir))
    vocabulary = materialize(
        encoding.fit_vocabulary(value_counts(usable_cases, [OFFENCE]))
    )
    return encoding.one_hot(
        usable_cases, vocabulary, [OFFENCE], drop_last=False
    ).select(
        CASE_ID,
        col(f"{OFFENCE}_index").alias(TRUE),
        col(f"{OFFENCE}_indicators").alias("indicators"),
    )


def prepare_model_dataset(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split, scale and write the dataset for the classifiers and the anomaly model, and return its examples."""
    dataset = preparation.prepare_dataset(
        load_cases(spark, data_dir), out_dir or scratch_path(spark, "dataset")
    )
    return dataset.examples().drop(LATITUDE, LONGITUDE)


def daily_category_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export usable case counts per day and offence category to CSV for the sequence forecasting models."""
    cases = load_cases(spark, data_dir)
    return preparation.export_daily_categories(
        cases, out_dir or scratch_path(spark, "categories")
    )


def spatial_density_grid(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return usable case counts on a 50 by 50 spatial grid."""
    return preparation.store_density_grid(
        load_cases(spark, data_dir), out_dir or scratch_path(spark, "grid")
    )


def trip_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each trip's standardised numeric features and one-hot pickup hour and weekday into one array."""
    return tips.feature_vectors(load_table(spark, data_dir, "taxi_trips"))


def tip_label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class distribution when a high tip is defined as more than 20%, or more than 10%, of the fare."""
    return tips.label_balance(load_table(spark, data_dir, "taxi_trips"))
