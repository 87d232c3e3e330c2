"""How rows reach the NumPy code of a task: in Arrow slices of bounded size, or as whole bounded groups."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, make_valid_utf8, nullif
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from blotter.functions.columns import ColumnLike, column
from blotter.llm.ragged import chunk_by_size, run_offsets
from blotter.workspace import repartition_by_keys

SLICE_BYTES = 1 << 20


def sanitize_text(text: ColumnLike) -> Column:
    """A text as the operators read it: null is empty, and bytes that are not UTF-8 become U+FFFD."""
    return coalesce(make_valid_utf8(column(text).cast("string")), lit(""))


def slice_batch(
    batch: pa.RecordBatch, slice_bytes: int = SLICE_BYTES, places: Sequence[int] = (-1,)
) -> Iterator[pa.RecordBatch]:
    """Cut a batch between rows, into slices of about `slice_bytes`. A row's size is its first value at `places`."""
    sizes = (
        pc.coalesce(*(pc.binary_length(batch.columns[place]) for place in places))
        .fill_null(0)
        .to_numpy()
    )
    return (batch[rows] for rows in chunk_by_size(sizes, slice_bytes))


def map_batches(
    df: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: StructType | str,
) -> DataFrame:
    """`mapInArrow` for a function that yields plain sequences of columns, which are cast to `schema`."""
    struct = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()
    arrow_schema = to_arrow_schema(struct)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = compute(batch for batch in batches if batch.num_rows)
        yield from (
            pa.RecordBatch.from_arrays(list(columns), schema=arrow_schema)
            for columns in results
        )
        _release_freed_memory()

    return df.mapInArrow(run, struct)


def _release_freed_memory() -> None:
    """A worker outlives its task, and the allocators of Arrow and NumPy would hold on to what the task has freed."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def get_passthrough_columns(
    df: DataFrame, keep: Sequence[str] | None, added: Iterable[str]
) -> list[str]:
    """The columns named in `keep`, by default all, without those that an added column replaces."""
    replaced = {name.lower() for name in added}
    return [
        name
        for name in (df.columns if keep is None else keep)
        if name.lower() not in replaced
    ]


def map_column(
    df: DataFrame,
    source: Column,
    compute: Callable[[pa.Array], Sequence],
    schema: str,
    keep: Sequence[str] | None = None,
    slice_bytes: int = SLICE_BYTES,
    made_from: str | None = None,
) -> DataFrame:
    """The `keep` columns, then the columns of `schema` that `compute` derives from a text or binary `source`.

    A `source` that is never null may name the column it is `made_from`. If that is kept, a value that the two have in
    common travels to the task only once.
    """
    added = StructType.fromDDL(schema)
    names, places = get_passthrough_columns(df, keep, added.names), [-1]
    if (
        made_from in names
        and len(
            {field.dataType for field in df.select(column(made_from), source).schema}
        )
        == 1
    ):
        source, places = nullif(source, column(made_from)), [-1, names.index(made_from)]
    rows = df.select(*map(column, names), source)

    def derive(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for part in slice_batch(batch, slice_bytes, places):
                yield [
                    *part.columns[:-1],
                    *compute(pc.coalesce(*(part.columns[place] for place in places))),
                ]

    # mapInArrow cannot take a column whose name has a dot.
    renamed = rows.toDF(*(f"_{position}" for position in range(len(rows.columns))))
    return map_batches(
        renamed, derive, StructType([*rows.schema.fields[:-1], *added.fields])
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    compute: Callable[[pa.RecordBatch, np.ndarray], Sequence],
    schema: StructType | str,
    slice_bytes: int = 4 * SLICE_BYTES,
) -> DataFrame:
    """Call `compute(rows, offsets)` on many whole groups at once, each sorted by `order`.

    It suits millions of small groups, for which a call per group costs more than the work. The keys are integers
    that are never null, and the caller bounds the size of a group.
    """

    def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        unfinished = None
        for batch in batches:
            rows = (
                batch if unfinished is None else pa.concat_batches([unfinished, batch])
            )
            offsets = run_offsets(*(rows[key].to_numpy() for key in keys))[:-1]
            group_bytes = np.add.reduceat(_row_bytes(rows), offsets)[:-1]
            for groups in chunk_by_size(group_bytes, slice_bytes):
                edges = offsets[groups.start : groups.stop + 1]
                yield compute(rows[edges[0] : edges[-1]], edges - edges[0])
            unfinished = rows[offsets[-1] :]
        if unfinished is not None:
            yield compute(unfinished, np.array([0, unfinished.num_rows]))

    return map_batches(
        repartition_by_keys(df, keys).sortWithinPartitions(*keys, *order),
        whole_groups,
        schema,
    )


def _row_bytes(rows: pa.RecordBatch) -> np.ndarray:
    """The size of each row: exact for its strings, and the column's average for its other values."""
    sizes = np.zeros(rows.num_rows, np.int64)
    for values in rows.columns:
        is_string = values.type in (
            pa.string(),
            pa.binary(),
            pa.large_string(),
            pa.large_binary(),
        )
        sizes += (
            pc.binary_length(values).fill_null(0).to_numpy()
            if is_string
            else values.nbytes // len(values)
        )
    return sizes
