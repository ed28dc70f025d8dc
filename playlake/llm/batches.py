"""Helpers for applying vectorized functions to a DataFrame's Arrow batches in bounded memory."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

Columns = Mapping[str, Sequence]

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Vectorized code uses tens of bytes per byte of text, and is fastest when that working set fits in the CPU cache.
_BATCH_BYTES = "1m"

MAX_BROADCAST_BYTES = 32 * 2**20


class _PickledByValue:
    """Unpickles to the wrapped value. A plain broadcast pickles classes by reference, and tasks cannot import them."""

    def __init__(self, value: object):
        self.payload = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self.payload,)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model or vocabulary to all tasks, after checking that it is within `MAX_BROADCAST_BYTES`."""
    pickled = _PickledByValue(model)
    if len(pickled.payload) > MAX_BROADCAST_BYTES:
        raise ValueError(
            f"{len(pickled.payload)} bytes are too many to broadcast; the limit is {MAX_BROADCAST_BYTES}"
        )
    return spark.sparkContext.broadcast(pickled)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Apply `func` to each partition's non-empty batches. It must yield mappings of column names to values.

    Sets a small Arrow batch size on the session unless one is already configured.
    """
    conf = df.sparkSession.conf
    if conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        conf.set(_ARROW_BATCH_BYTES_KEY, _BATCH_BYTES)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield from pa.table(dict(columns), schema=arrow_schema).to_batches()

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: StructType | str
) -> DataFrame:
    """Apply `func` to each non-empty Arrow batch."""
    return map_partitions(df, lambda batches: map(func, batches), schema)


def append_batch_columns(
    df: DataFrame,
    keep_cols: Sequence[str],
    func: Callable[[pa.RecordBatch], Columns],
    added_schema: str,
) -> DataFrame:
    """Select `keep_cols` and append the columns that `func` computes per batch, as declared in `added_schema`."""
    keep_fields = [StructField(name, df.schema[name].dataType) for name in keep_cols]
    schema = StructType([*keep_fields, *StructType.fromDDL(added_schema)])
    return map_batches(
        df,
        lambda batch: {**{name: batch[name] for name in keep_cols}, **func(batch)},
        schema,
    )


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.Table], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Apply `func` to each group. The caller must bound group sizes, and `key` must be a non-null numeric column.

    Groups are sliced from sorted partitions, which is far cheaper than `applyInArrow` for many small groups.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for group in _iter_sorted_groups(batches, key):
            yield from func(group)

    return map_partitions(
        df.repartition(key).sortWithinPartitions(key), process_partition, schema
    )


def equal_key_slices(
    batch: pa.RecordBatch, key: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield a (key value, slice) pair for each run of consecutive rows with the same `key`."""
    keys = batch[key].to_numpy()
    boundaries = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
    return (
        (int(keys[start]), batch.slice(start, end - start))
        for start, end in zip(boundaries, boundaries[1:])
    )


def list_column(values: np.ndarray | pa.Array, lengths: Sequence[int]) -> pa.ListArray:
    """Split `values` into consecutive lists of the given `lengths`."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), pa.array(values)
    )


def _iter_sorted_groups(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.Table]:
    current_key, buffer = None, []
    for batch in batches:
        for key_value, rows in equal_key_slices(batch, key):
            if buffer and key_value != current_key:
                yield pa.Table.from_batches(buffer)
                buffer = []
            current_key = key_value
            buffer.append(rows)
    if buffer:
        yield pa.Table.from_batches(buffer)
