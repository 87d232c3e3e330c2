"""Streaming jobs. Each writes to its own directory, is launched with `start` and exposes its table via `read`."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, grouping, max_by, when, year
from pyspark.sql.streaming import StreamingQuery

from blotter.operators.lookup import cluster_by_id, get_new_records
from blotter.operators.outliers import iqr_fences
from blotter.operators.selection import drop_null_rows, filter_since_year
from blotter.operators.series import DAY, TOTAL, daily_counts
from blotter.operators.splits import HOLDOUT_START
from blotter.plans.cases import FIRST_YEAR
from blotter.sources import files
from blotter.sources.batched import BatchedTable
from blotter.sources.schemas import (
    BOROUGH,
    CASE_FILES,
    CASE_ID,
    CATEGORY,
    DATE,
    DOUBLE,
    INT,
    LONG,
    EVENT_DATE,
    OFFENCE,
    OPENED_DATE,
    PARTITION_YEAR,
    TEXT,
    build_schema,
)
from blotter.sources.tables import read_parquet, with_partition_year, write_table
from blotter.streaming.arrivals import start_job
from blotter.workspace import materialize

# Count tables are compacted into a single snapshot after this many batches.
BATCHES_PER_SNAPSHOT = 20


class CaseIngest:
    """Appends incoming cases exactly once to a table partitioned by year.

    Each batch is deduplicated against the target table. Duplicates are therefore dropped however late they
    arrive, without unbounded streaming state, and replaying a batch after a restart is idempotent.
    Files are sorted by case ID, so a batch reads only the files near its own ID range.
    """

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        self._out_dir = out_dir
        schema = build_schema(CASE_FILES, anio_parte=INT)
        self._table = BatchedTable(
            spark, f"{out_dir}/cases", schema, partition_by=[PARTITION_YEAR]
        )

    def start(self, cases: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the streaming query on `cases`."""
        return start_job(
            with_partition_year(cases, OPENED_DATE),
            "append",
            self._append_unseen,
            self._out_dir,
            every,
        )

    def read(self) -> DataFrame:
        """Return the ingested cases."""
        return self._table.read()

    def compact(self) -> None:
        """Compact the batches into one snapshot for faster listing and lookups. Call only while the job is stopped."""
        self._table.overwrite(cluster_by_id(self.read(), CASE_ID, [PARTITION_YEAR]))

    def _append_unseen(self, batch_df: DataFrame, _batch_id: int) -> None:
        self._table.append(
            cluster_by_id(
                get_new_records(batch_df, self.read(), CASE_ID),
                CASE_ID,
                [PARTITION_YEAR],
            )
        )


class DailyCounts:
    """Maintains case counts per day and offence category. Late-arriving cases update the count for their event date."""

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        schema = build_schema(fecha=DATE, categoria_delito=TEXT, total=LONG)
        self._out_dir = out_dir
        self._table = BatchedTable(spark, f"{out_dir}/counts", schema, [DAY, CATEGORY])

    def start(self, cases: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the streaming query on `cases`."""
        counts = daily_counts(
            filter_since_year(cases, "anio_hecho", FIRST_YEAR), EVENT_DATE, [CATEGORY]
        )
        return start_job(counts, "update", self._upsert, self._out_dir, every)

    def read(self) -> DataFrame:
        """Return the current counts."""
        return self._table.read()

    def _upsert(self, changed: DataFrame, _batch_id: int) -> None:
        self._table.append(changed.hint("rebalance"))
        self._table.compact(BATCHES_PER_SNAPSHOT)


class AnomalyAlerts:
    """Raises one alert per borough and day as soon as the count of opened cases exceeds the borough's IQR fence."""

    _SCHEMA = build_schema(
        alcaldia_catalogo=TEXT,
        fecha=DATE,
        n=LONG,
        upper_fence=DOUBLE,
        raised_in_batch=LONG,
    )

    def __init__(
        self, spark: SparkSession, out_dir: str, live_from: dt.date = HOLDOUT_START
    ) -> None:
        self._spark = spark
        self._out_dir = out_dir
        self._live_from = live_from
        self._fences_path = f"{out_dir}/fences"
        self._table = BatchedTable(
            spark, f"{out_dir}/alerts", self._SCHEMA, [BOROUGH, DAY]
        )

    def learn(self, cases: DataFrame) -> None:
        """Compute and save each borough's upper fence from daily counts before `live_from`, unless already saved."""
        if not files.is_complete(self._spark, self._fences_path):
            history = self._daily(cases.filter(col(OPENED_DATE) < self._live_from))
            write_table(
                iqr_fences(history, TOTAL, [BOROUGH]).drop("lower_fence"),
                self._fences_path,
            )

    def start(self, cases: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the streaming query on `cases`. Call `learn` first."""
        live_counts = self._daily(
            cases.filter(col(OPENED_DATE) >= self._live_from)
        ).withColumnRenamed(TOTAL, "n")
        return start_job(
            live_counts, "update", self._raise_alerts, self._out_dir, every
        )

    def read(self) -> DataFrame:
        """Return the alerts, each with the day's latest count and the ID of the batch that raised it."""
        return self._table.read()

    @staticmethod
    def _daily(cases: DataFrame) -> DataFrame:
        return daily_counts(drop_null_rows(cases, [BOROUGH]), OPENED_DATE, [BOROUGH])

    def _raise_alerts(self, changed: DataFrame, batch_id: int) -> None:
        outliers = changed.join(
            read_parquet(self._spark, self._fences_path), BOROUGH
        ).filter("n > upper_fence")
        alerts = materialize(outliers).join(
            self.read().select(BOROUGH, DAY, "raised_in_batch"), [BOROUGH, DAY], "left"
        )
        self._table.append(alerts.fillna({"raised_in_batch": batch_id}))
        self._table.compact(BATCHES_PER_SNAPSHOT)


class DashboardTotals:
    """Publishes summary metrics for each borough after every batch.

    Structured Streaming does not support exact distinct counts, so the state holds one aggregate per borough,
    offence and year, and the metrics are rolled up from those aggregates.
    """

    _SCHEMA = build_schema(
        alcaldia_catalogo=TEXT,
        total=LONG,
        n_offences=LONG,
        first_opened=DATE,
        last_opened=DATE,
        latest_year_n=LONG,
        mean_per_day=DOUBLE,
    )

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        self._out_dir, self._table = out_dir, BatchedTable(
            spark, f"{out_dir}/figures", self._SCHEMA
        )

    def start(self, cases: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the streaming query on `cases`."""
        aggregates = cases.groupBy(
            BOROUGH, OFFENCE, year(OPENED_DATE).alias("anio")
        ).agg(
            count("*").alias("n"),
            F.min(OPENED_DATE).alias("first_opened"),
            F.max(OPENED_DATE).alias("last_opened"),
        )
        return start_job(aggregates, "complete", self._publish, self._out_dir, every)

    def read(self) -> DataFrame:
        """Return the latest fully published metrics."""
        return self._table.read()

    def _publish(self, aggregates: DataFrame, _batch_id: int) -> None:
        subtotals = aggregates.groupingSets(
            [[BOROUGH, "anio"], [BOROUGH, OFFENCE]], BOROUGH, "anio", OFFENCE
        ).agg(
            (grouping("anio") == 0).alias("is_year"),
            F.sum("n").alias("n"),
            F.min("first_opened").alias("first_opened"),
            F.max("last_opened").alias("last_opened"),
        )
        total = F.sum(when(col("is_year"), col("n")))
        n_years = F.max("anio") - F.min("anio") + 1
        metrics = subtotals.groupBy(BOROUGH).agg(
            total.alias("total"),
            count_if(~col("is_year")).alias("n_offences"),
            F.min("first_opened").alias("first_opened"),
            F.max("last_opened").alias("last_opened"),
            max_by("n", "anio").alias("latest_year_n"),
            (total / (365 * n_years)).alias("mean_per_day"),
        )
        self._table.overwrite(metrics)
