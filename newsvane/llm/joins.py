"""Join utilities that keep the cost per executor bounded regardless of data skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    length,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from newsvane.operators.skew import join_salted

MAX_BROADCAST_BYTES = 32 << 20
BLOOM_FILTER_SLOTS = 1 << 22


def broadcast_or_salted_join(
    rows: DataFrame, side: DataFrame, key: str, side_bytes: int, how: str = "inner"
) -> DataFrame:
    """Use a broadcast join if ``side`` is small enough; otherwise salt the hot join keys."""
    if side_bytes <= MAX_BROADCAST_BYTES:
        return rows.join(broadcast(side), key, how)
    return join_salted(rows, side, key, how)


def apply_bloom_filter(
    rows: DataFrame, build_side: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Prefilter ``rows`` for a join with ``build_side`` without shuffling them or losing a match.

    Uses a Bloom filter with one hash function. At most ``BLOOM_FILTER_SLOTS`` slot ids are
    broadcast, and the false positive rate grows with the number of keys in ``build_side``.
    """
    slot = pmod(xxhash64(*join_keys), lit(BLOOM_FILTER_SLOTS)).alias("_slot")
    occupied_slots = broadcast(build_side.select(slot).distinct())
    return (
        rows.select("*", slot).join(occupied_slots, "_slot", "left_semi").drop("_slot")
    )


def find_frequency_cutoff(df: DataFrame, count_col: str, max_rows: int) -> int:
    """Return the smallest power-of-two cutoff that keeps at most ``max_rows`` rows.

    A row is kept if ``count_col`` is at least the cutoff. Counts must be positive.
    """
    bit_length = length(F.bin(count_col)).alias("digits")
    total_rows = 0
    for n_bits, n_rows in sorted(
        df.groupBy(bit_length).count().collect(), reverse=True
    ):
        total_rows += n_rows
        if total_rows > max_rows:
            return 1 << n_bits
    return 1


def assign_tiles(
    group_col: str, is_host: Column, host_blocks: Column, visitor_blocks: Column
) -> Column:
    """Explode each row into its ``tile`` ids so that a large group is compared block by block.

    Each side of the join (hosts and visitors) is hash-partitioned into blocks by ``node``. A tile
    holds one block from each side, so every host-visitor pair in a group is in exactly one tile.
    """
    block = pmod(xxhash64("node"), when(is_host, host_blocks).otherwise(visitor_blocks))
    n_other_blocks = when(is_host, visitor_blocks).otherwise(host_blocks).cast("long")

    def compute_tile_id(other_block: Column) -> Column:
        host_tile = xxhash64(group_col, block, other_block)
        visitor_tile = xxhash64(group_col, other_block, block)
        return when(is_host, host_tile).otherwise(visitor_tile)

    return explode(
        transform(sequence(lit(0).cast("long"), n_other_blocks - 1), compute_tile_id)
    ).alias("tile")
