"""Salted joins for skewed join keys."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from newsvane.functions.columns import quoted
from newsvane.session import shuffle_partitions

SAMPLE_FRACTION = 0.01
# Salt a key if its estimated row count reaches both this threshold and half a partition.
MIN_HOT_ROWS = 400
# Cap on salted keys. Any key beyond the cap has less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 1000


def _salt_counts_by_key(df: DataFrame, key: str) -> dict[int, int]:
    """Map each hot key's hash to its salt count, targeting a tenth of a partition per salt."""
    sample_counts = df.sample(SAMPLE_FRACTION, seed=0).rollup(xxhash64(key)).count()
    top_counts = dict(sample_counts.orderBy(desc("count")).take(MAX_HOT_KEYS + 1))
    partition_size = top_counts.pop(None, 0) / shuffle_partitions(df.sparkSession)
    threshold = max(SAMPLE_FRACTION * MIN_HOT_ROWS, partition_size / 2)
    return {
        h: math.ceil(10 * n / partition_size)
        for h, n in top_counts.items()
        if n >= threshold
    }


def join_salted(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join to a table with few rows per ``key``, salting hot keys to reduce skew.

    Hot keys are detected by sampling, so ``df`` should be stored or cached. Its rows must differ in
    another column to get different salts. The sample affects only partitioning, never the result.
    """
    if not (salt_counts := _salt_counts_by_key(df, key)):
        return df.join(lookup_df, key, how)
    key_hash = f"xxhash64({quoted(key)})"
    is_hot = f"{key_hash} IN ({', '.join(f'{h}L' for h in salt_counts)})"
    salt_count_map = f"map({', '.join(f'{h}L, {n}' for h, n in salt_counts.items())})"
    n_salts = expr(f"if({is_hot}, {salt_count_map}[{key_hash}], 1)")
    # Spark cannot hash maps, so cast columns that contain one to string.
    hash_cols = [
        col(quoted(c)).cast("string") if "map<" in t else quoted(c)
        for c, t in df.dtypes
    ]
    salted = df.withColumn("_salt", pmod(F.hash(*hash_cols), n_salts))
    replicated = lookup_df.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")
