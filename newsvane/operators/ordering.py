"""Global row numbering without shuffling all rows into a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id, spark_partition_id

from newsvane.functions.columns import ColumnOrName, collection_literal
from newsvane.storage.scratch import materialize

RANGE_ID = "_range"

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def partition_by_range(df: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Range-partition by ``order`` into roughly equal partitions, numbered in ``RANGE_ID``.

    The range boundaries are sampled and differ between executions of the plan. Materialize the
    result before reusing it.
    """
    return df.repartitionByRange(*order).withColumn(RANGE_ID, spark_partition_id())


def with_position(
    df: DataFrame, order: Sequence[ColumnOrName], output_col: str = "position"
) -> DataFrame:
    """Add a zero-based global row number by ``order``, which must have no ties.

    Each range partition is sorted and numbered independently, then offset by the row counts of
    the preceding ones. Only these counts are collected. The result is read from a scratch table.
    """
    row_index = monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    partitioned = materialize(
        partition_by_range(df, order)
        .sortWithinPartitions(*order)
        .withColumn(output_col, row_index)
    )
    sizes = dict(partitioned.groupBy(RANGE_ID).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    offset = collection_literal(list(offsets), "array<bigint>")[col(RANGE_ID)]
    return partitioned.withColumn(output_col, col(output_col) + offset).drop(RANGE_ID)
