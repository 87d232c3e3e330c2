"""Incrementally update stored cases and counts as cases are added, corrected and withdrawn.

The latest revision of a case is chosen by timestamp, then by revision ID. Both stores retain it, even for withdrawn
cases, so batches may overlap, be replayed or arrive out of order. Write volume is proportional to the batch size.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, when, zeroifnull

from blotter.operators.lookup import cluster_by_id, lookup_by_ids
from blotter.operators.ordering import deduplicate, get_latest_records
from blotter.operators.selection import drop_null_rows
from blotter.operators.series import DAY, TOTAL, daily_counts
from blotter.sources.batched import BATCH, BatchedTable
from blotter.sources.schemas import (
    BOOLEAN,
    BOROUGH,
    CASE_FILES,
    CASE_ID,
    DATE,
    INT,
    LONG,
    EVENT_DATE,
    OPENED_DATE,
    PARTITION_YEAR,
    TEXT,
    TIMESTAMP,
    build_schema,
)
from blotter.sources.tables import with_partition_year
from blotter.workspace import materialize

REVISION_ORDER = ("revised_at", "revision_id")
_REVISION_SCHEMA = build_schema(
    revision_id=LONG, revised_at=TIMESTAMP, withdrawn=BOOLEAN
)


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision of each case."""
    return get_latest_records(revisions, [CASE_ID], REVISION_ORDER)


def _as_initial_revisions(cases: DataFrame) -> DataFrame:
    """Convert cases to initial revisions with a null ID and timestamp, so any real revision supersedes them."""
    null_columns = {
        field.name: lit(None).cast(field.dataType) for field in _REVISION_SCHEMA
    }
    return cases.withColumns(null_columns | {"withdrawn": lit(False)})


class CaseStore:
    """One row per case, stored as a snapshot plus revision batches, each partitioned by the year the case opened."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = build_schema(
            CASE_FILES, build_schema(anio_parte=INT), _REVISION_SCHEMA
        )
        self._table = BatchedTable(
            spark, path, schema, [CASE_ID], REVISION_ORDER, [PARTITION_YEAR]
        )

    def create(self, cases: DataFrame) -> None:
        """Initialise the store from a case table, deduplicating by case ID."""
        self._table.overwrite(
            _as_initial_revisions(
                with_partition_year(deduplicate(cases, [CASE_ID]), OPENED_DATE)
            )
        )

    def merge(self, revisions: DataFrame) -> None:
        """Upsert and soft-delete cases by appending the batch's latest revisions to their current year partitions."""
        self._table.append(
            with_partition_year(get_latest_revisions(revisions), OPENED_DATE)
        )

    def compact(self) -> None:
        """Rewrite the store without superseded rows, so that a read is a plain scan."""
        self._table.compact()

    def read(self) -> DataFrame:
        """Return the cases that are not withdrawn, each with its latest revision ID."""
        return (
            self._table.read().filter("NOT withdrawn").drop("revised_at", "withdrawn")
        )


class DailyCountStore:
    """Case counts per borough and day in `<path>/counts`: initial (`n_before`) and revised (`n_after`).

    `<path>/placements` is clustered by case ID and holds each case's borough and day, plus the previous values if
    revised. Each count records the last placement batch it includes, so no batch is double-counted or skipped.
    """

    _CELL = (BOROUGH, DAY)

    def __init__(self, spark: SparkSession, path: str) -> None:
        key_schema = build_schema(alcaldia_catalogo=TEXT, fecha=DATE)
        counts_schema = build_schema(
            key_schema, n_before=LONG, n_after=LONG, counted_through=LONG
        )
        placements_schema = build_schema(
            _REVISION_SCHEMA, carpeta_id=LONG, place=key_schema, place_left=key_schema
        )
        self._counts = BatchedTable(spark, f"{path}/counts", counts_schema, self._CELL)
        self._placements = BatchedTable(
            spark, f"{path}/placements", placements_schema, [CASE_ID], REVISION_ORDER
        )

    def create(self, cases: DataFrame) -> None:
        """Initialise the placements and counts from the deduplicated cases."""
        placements = self._placed(
            _as_initial_revisions(cases.select(CASE_ID, BOROUGH, EVENT_DATE).distinct())
        )
        null_place = lit(None).cast(placements.schema["place"].dataType)
        self._placements.overwrite(
            cluster_by_id(placements, CASE_ID).withColumn("place_left", null_place)
        )
        stored = drop_null_rows(self._placements.versions().select("place.*", BATCH))
        initial_columns = {
            "n_before": col(TOTAL),
            "n_after": col(TOTAL),
            "counted_through": col(BATCH),
        }
        self._counts.overwrite(
            daily_counts(stored, DAY, [BOROUGH, BATCH]).withColumns(initial_columns)
        )

    def refresh(self, revisions: DataFrame) -> None:
        """Record each revised case's previous and new borough and day, then upsert the affected counts."""
        updates = materialize(get_latest_revisions(self._placed(revisions)))
        stored = self._placements.resolve(
            lookup_by_ids(self._placements.versions(), updates, CASE_ID)
        )
        prior = stored.select(
            CASE_ID,
            col("place").alias("place_left"),
            struct(*REVISION_ORDER).alias("applied"),
        )
        is_new = isnull("applied") | (struct(*REVISION_ORDER) > col("applied"))
        self._placements.append(
            updates.join(prior, CASE_ID, "left")
            .filter(is_new)
            .sortWithinPartitions(CASE_ID)
        )
        self._count_new_moves()

    def compact(self) -> None:
        """Compact the batches of both tables into snapshots."""
        self._count_new_moves()
        self._counts.compact()
        self._placements.overwrite(cluster_by_id(self._placements.read(), CASE_ID))

    def read(self) -> DataFrame:
        """Return the counts per borough and day where the initial or revised count is positive."""
        return (
            self._counts.read()
            .filter("n_before > 0 OR n_after > 0")
            .drop("counted_through")
        )

    @staticmethod
    def _placed(revisions: DataFrame) -> DataFrame:
        place = when(~col("withdrawn"), struct(BOROUGH, col(EVENT_DATE).alias(DAY)))
        return revisions.select(CASE_ID, *_REVISION_SCHEMA.names, place.alias("place"))

    def _count_new_moves(self) -> None:
        (last_counted_batch,) = (
            self._counts.versions().agg(zeroifnull(F.max("counted_through"))).first()
        )
        changes = self._placements.changes().filter(col(BATCH) > last_counted_batch)
        deltas = changes.selectExpr(
            BATCH, "stack(2, place, 1L, place_left, -1L) AS (cell, step)"
        )
        deltas_and_counts = drop_null_rows(
            deltas.select("cell.*", BATCH, "step")
        ).unionByName(self.read(), True)
        initial, current, delta = (
            zeroifnull(F.sum(name)) for name in ("n_before", "n_after", "step")
        )
        updated_counts = deltas_and_counts.groupBy(*self._CELL).agg(
            initial.alias("n_before"),
            (current + delta).alias("n_after"),
            F.max(BATCH).alias("counted_through"),
        )
        self._counts.append(updated_counts.filter("counted_through IS NOT NULL"))
