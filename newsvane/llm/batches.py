"""Helpers for running NumPy code on executors in size-bounded chunks.

Spark's default Arrow batch size suits narrow rows. With full documents, a batch reaches tens of MB
and a task holds several times that. The first operator to run therefore lowers the batch size
limit, unless it is already configured on the session.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from newsvane.llm.documents import get_non_conflicting_columns
from newsvane.session import shuffle_partitions

CHUNK_BYTES = 1 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# One sequence of values per column, in schema order.
Columns = Sequence[Sequence]


def runs(sizes: Sequence[int], limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size exceeds ``limit`` by less than their last item."""
    sizes = np.asarray(sizes, np.int64)
    yield from iter_equal_runs((np.cumsum(sizes) - sizes) // limit)


def iter_equal_runs(values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal values."""
    if len(values):
        boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
        yield from (
            slice(*bounds)
            for bounds in pairwise([0, *boundaries.tolist(), len(values)])
        )


def list_column(lists: Sequence[np.ndarray]) -> pa.ListArray:
    """Build an Arrow list column from one or more NumPy arrays."""
    offsets = np.cumsum([0, *map(len, lists)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(lists))


def decoded(texts: pa.Array) -> list[str]:
    """Decode UTF-8 values, mapping nulls to empty strings and invalid bytes to U+FFFD."""
    return [(text or b"").decode(errors="replace") for text in texts.to_pylist()]


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 4 * CHUNK_BYTES)


def _pieces(values: pa.Array) -> Iterator[slice]:
    if pa.types.is_struct(values.type):
        return _pieces(values.field(0))
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return runs(length_fn(values).fill_null(0).to_numpy(), CHUNK_BYTES)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def add_columns(
    df: DataFrame, input_col: Column, func: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to chunks of ``input_col``.

    ``func`` must produce one output row per input row. Only ``input_col`` is serialized to Python;
    the other columns stay in the JVM and can be pruned. ``input_col`` must be binary, an array, or
    a struct whose first field is one of those types.
    """
    _limit_arrow_batch_size(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @arrow_udf(spark_schema)
    def process_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for chunk_slice in _pieces(values):
                yield _to_record_batch(
                    func(values[chunk_slice]), arrow_schema
                ).to_struct_array()

    # Wrap the UDF in a generator so Spark does not re-evaluate it for each filter on its output.
    output_cols = inline(array(process_chunks(input_col)))
    return df.select(*get_non_conflicting_columns(df, spark_schema.names), output_cols)


def map_chunks(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition, passed in chunks with ``text`` as UTF-8 bytes."""
    _limit_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[chunk_slice]
            for batch in batches
            for chunk_slice in _pieces(batch["text"])
        )
        return (_to_record_batch(columns, arrow_schema) for columns in func(chunks))

    encoded_df = df.withColumn("text", col("text").cast("binary"))
    return encoded_df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group of rows sharing ``key``. The caller must bound the group size.

    Unlike ``applyInArrow``, this sends many groups per Arrow batch, which suits small groups.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, current_key = [], None
        for batch in batches:
            keys, results = batch[key].to_numpy(), []
            for group_slice in iter_equal_runs(keys):
                if buffer and keys[group_slice.start] != current_key:
                    results.append(
                        _to_record_batch(func(pa.concat_batches(buffer)), arrow_schema)
                    )
                    buffer = []
                buffer.append(batch[group_slice])
                current_key = keys[group_slice.start]
            if results:
                yield pa.concat_batches(results)
        if buffer:
            yield _to_record_batch(func(pa.concat_batches(buffer)), arrow_schema)

    partitioned_df = df.repartition(shuffle_partitions(df.sparkSession), key)
    return partitioned_df.sortWithinPartitions(key).mapInArrow(process_groups, schema)
