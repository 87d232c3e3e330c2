"""Merge-on-read tables in plain Parquet, where the cost of an update is proportional to the batch size.

Each batch is written once to its own numbered directory and is committed when Spark writes the success marker.
Batches are immutable, so readers always see a consistent table, even during a write or after an interrupted one. A
table consists of its latest snapshot and the change batches after it. Only one writer at a time is supported.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from blotter.operators.joins import split_by_keys
from blotter.operators.ordering import get_latest_records
from blotter.sources import files
from blotter.sources.schemas import LONG, build_schema
from blotter.sources.tables import create_dataframe, write_table

BATCH = "batch"
_SNAPSHOTS, _CHANGES = "snapshots", "changes"


class BatchedTable:
    """A table with the given `schema`, where each batch is partitioned by `partition_by`.

    With `keys`, rows are upserted: the row with the highest `order` values is kept for each key, with ties broken by
    the latest batch. Key matching is null-safe. Without keys, changes are append-only.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str] = (),
        order: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self._keys = keys
        self._order = order
        self._partition_by = partition_by
        self._own_folders: dict[int, str] = {}

    def append(self, rows: DataFrame) -> None:
        """Append a change batch without reading or rewriting existing rows."""
        self._write(_CHANGES, rows)

    def overwrite(self, rows: DataFrame) -> None:
        """Replace the table's contents with `rows` by writing a new snapshot.

        The previous version stays on disk for active readers. Older directories are deleted if this instance wrote
        them; those from earlier runs are left to the directory's retention policy.
        """
        previous_snapshot_id = max(self._complete(_SNAPSHOTS), default=0)
        self._write(_SNAPSHOTS, rows)
        for batch_id in [
            batch_id
            for batch_id in self._own_folders
            if batch_id < previous_snapshot_id
        ]:
            files.remove_own_folder(self.spark, self._own_folders.pop(batch_id))

    def compact(self, min_change_batches: int = 1) -> None:
        """Compact the table into a new snapshot if it has at least `min_change_batches` change batches."""
        if len(self._current()[1]) >= min_change_batches:
            self.overwrite(self.read())

    def versions(self) -> DataFrame:
        """Return all rows of the latest snapshot and later changes, including superseded ones, with their `batch` ID."""
        return self._scan(*self._current())

    def changes(self) -> DataFrame:
        """Return the rows written since the latest snapshot, with their `batch` ID."""
        return self._scan([], self._current()[1])

    def read(self) -> DataFrame:
        """Return the current rows. Almost all snapshot rows with unchanged keys avoid the shuffle."""
        snapshot_ids, change_ids = self._current()
        if not (self._keys and change_ids):
            return self._scan(snapshot_ids, change_ids).drop(BATCH)
        snapshot_df = self._scan(snapshot_ids, [])
        changes_df = self._scan([], change_ids)
        if not snapshot_ids:
            return self.resolve(changes_df)
        unchanged_df, matched_df = split_by_keys(snapshot_df, changes_df, self._keys)
        return unchanged_df.drop(BATCH).unionByName(
            self.resolve(matched_df.unionByName(changes_df))
        )

    def resolve(self, versions: DataFrame) -> DataFrame:
        """Deduplicate `versions`, keeping the latest record for each key."""
        return get_latest_records(versions, self._keys, [*self._order, BATCH]).drop(
            BATCH
        )

    def _folder(self, kind: str, batch_id: int) -> str:
        return f"{self.path}/{kind}/{BATCH}={batch_id}"

    def _begun(self, kind: str) -> list[int]:
        names = files.list_folder(self.spark, f"{self.path}/{kind}")
        return sorted(
            int(name.partition("=")[2])
            for name in names
            if name.startswith(f"{BATCH}=")
        )

    def _complete(self, kind: str, after: int = 0) -> list[int]:
        return [
            n
            for n in self._begun(kind)
            if n > after and files.is_complete(self.spark, self._folder(kind, n))
        ]

    def _current(self) -> tuple[list[int], list[int]]:
        snapshot_ids = self._complete(_SNAPSHOTS)[-1:]
        return snapshot_ids, self._complete(
            _CHANGES, after=max(snapshot_ids, default=0)
        )

    def _scan(self, snapshot_ids: list[int], change_ids: list[int]) -> DataFrame:
        schema = build_schema(self.schema, **{BATCH: LONG})
        df = create_dataframe(self.spark, [], schema)
        for kind, batch_ids in ((_SNAPSHOTS, snapshot_ids), (_CHANGES, change_ids)):
            if batch_ids:
                reader = self.spark.read.schema(schema).option(
                    "basePath", f"{self.path}/{kind}"
                )
                df = df.unionByName(
                    reader.parquet(
                        *(self._folder(kind, batch_id) for batch_id in batch_ids)
                    )
                )
        return df

    def _write(self, kind: str, rows: DataFrame) -> None:
        batch_id = max([0, *self._begun(_SNAPSHOTS), *self._begun(_CHANGES)]) + 1
        write_table(
            rows.select(*self.schema.names),
            self._folder(kind, batch_id),
            self._partition_by,
        )
        self._own_folders[batch_id] = self._folder(kind, batch_id)
