"""Helpers for running NumPy and Arrow code on bounded-size batches inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES = 1 << 20

Columns = Sequence[np.ndarray | pa.Array | Sequence]


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD in a text column."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit("")).alias(
        column
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_arrow_columns(
    df: DataFrame,
    input_columns: Sequence[Column | str],
    func: Callable[..., Columns],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to Arrow arrays, one output row per input row.

    Only ``input_columns`` are sent to the Python worker. The first one determines the batch size.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in split_batches(
            map(pa.RecordBatch.from_struct_array, arrays), batch_bytes
        ):
            yield _to_record_batch(func(*batch.columns), arrow_schema).to_struct_array()
        _release_memory()

    # Mark as nondeterministic so that a filter on an output column does not evaluate the UDF twice.
    udf = F.arrow_udf(process_batches, spark_schema).asNondeterministic()
    temp_column = unique_column_name(df, "_computed")
    computed_df = df.withColumn(temp_column, udf(F.struct(*input_columns)))
    return computed_df.withColumns(
        {name: F.col(temp_column)[name] for name in spark_schema.names}
    ).drop(temp_column)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields plain columns, casting them to ``schema``."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        )
        _release_memory()

    return df.mapInArrow(process_batches, spark_schema)


def flat_map(
    df: DataFrame,
    func: Callable[..., Columns],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Flat-map ``func`` over the columns of ``df``, in batches sized by the first column."""
    return map_batches(
        df,
        lambda batches: (func(*b.columns) for b in split_batches(batches, batch_bytes)),
        schema,
    )


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Repartition by an integer key and call ``func`` on sorted batches of complete groups.

    Unlike ``applyInArrow``, this makes one call per batch rather than per group. The caller must
    ensure that group sizes are bounded.
    """

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffered = []
        for batch in batches:
            keys = batch[key].to_numpy()
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            if last_group_start or (
                buffered and buffered[-1][key][0].as_py() != keys[-1]
            ):
                yield from func(
                    pa.concat_batches([*buffered, batch.slice(0, last_group_start)])
                )
                buffered = []
            buffered.append(batch.slice(last_group_start))
        if buffered:
            yield from func(pa.concat_batches(buffered))

    return map_batches(
        df.repartition(key).sortWithinPartitions(key), process_groups, schema
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices whose first column holds at most ``batch_bytes`` bytes or elements, plus one row."""
    for batch in batches:
        first_column = batch.column(0)
        length_fn = (
            pc.list_value_length
            if pa.types.is_nested(first_column.type)
            else pc.binary_length
        )
        sizes = length_fn(first_column).fill_null(0).to_numpy()
        for start, end in pairwise(
            find_run_boundaries(sizes_to_offsets(sizes)[:-1] // batch_bytes)
        ):
            yield batch.slice(start, end - start)


def _release_memory() -> None:
    """Return unused memory to the OS. Workers outlive tasks and would otherwise retain peak memory while idle."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        values.cast(dtype) if isinstance(values, pa.Array) else pa.array(values, dtype)
        for values, dtype in zip(columns, arrow_schema.types, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)


def rows_to_columns(rows: Sequence[Sequence], num_columns: int) -> Columns:
    """Transpose rows into columns, returning ``num_columns`` empty columns if there are no rows."""
    return list(zip(*rows, strict=True)) or [()] * num_columns


def to_numpy_columns(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Return the named columns of a batch as NumPy arrays."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the end index of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def expand_sizes_to_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given list sizes, return each flattened element's parent index and its position within that list."""
    parent_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - sizes_to_offsets(sizes)[parent_indices],
    )


def binary_slices(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the slices of ``data`` between consecutive ``offsets`` as a zero-copy binary array."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of an array of non-null strings."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
