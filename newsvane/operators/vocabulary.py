"""Token lookups against a vocabulary table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    get,
    monotonically_increasing_id,
    posexplode,
    struct,
    transform,
)

from newsvane.functions.columns import collection_literal
from newsvane.operators.skew import join_salted
from newsvane.storage.scratch import materialize

MAX_INLINE_ENTRIES = 50_000


class Vocabulary:
    """A lookup table keyed by a unique ``token`` column; the other columns form the token's entry.

    Tables with up to ``max_inline`` entries are inlined in the query plan as a literal. Lookups are
    then column expressions, which avoids a shuffle and skew from frequent tokens. Larger tables
    return the same entries through a join that salts the frequent tokens.
    """

    def __init__(self, table: DataFrame, max_inline: int = MAX_INLINE_ENTRIES) -> None:
        value_cols = [name for name in table.columns if name != "token"]
        self._table = table.select("token", struct(*value_cols).alias("_entry"))
        entries = self._table.select(F.hash("token"), "*").take(max_inline + 1)
        self._buckets = (
            self._hash_buckets(entries) if len(entries) <= max_inline else None
        )

    def look_up(self, df: DataFrame, tokens_col: str, output_col: str) -> DataFrame:
        """Add ``output_col``, an array with the entry (or null) of each token in ``tokens_col``."""
        if self._buckets is not None:
            return df.withColumn(output_col, transform(tokens_col, self._inline_entry))
        return self._join_entries(df, tokens_col, output_col)

    def entry(self, token: str) -> dict:
        """Return the entry for ``token``, or an empty dict if it is out of vocabulary."""
        if self._buckets is not None:
            return next((b[token] for b in self._buckets if b and token in b), {})
        row = self._table.filter(col("token") == token).select("_entry.*").first()
        return row.asDict() if row else {}

    def entries_of(self, tokens: DataFrame) -> DataFrame:
        """Add ``_entry`` to materialized rows with a left join on ``token``, salting hot keys."""
        return join_salted(tokens, self._table, "token", "left")

    @staticmethod
    def _hash_buckets(entries: list[Row]) -> list[dict | None]:
        # Spark map lookups are linear scans, so hash the entries into many small maps.
        buckets = [{} for _ in range(1 << len(entries).bit_length())]
        for token_hash, token, entry in entries:
            fields = {
                name: value
                for name, value in entry.asDict().items()
                if value is not None
            }
            buckets[token_hash % len(buckets)][token] = fields
        return [bucket or None for bucket in buckets]

    def _inline_entry(self, token: Column) -> Column:
        entry_type = self._table.schema["_entry"].dataType.simpleString()
        buckets = collection_literal(self._buckets, f"array<map<string, {entry_type}>>")
        return get(buckets, F.hash(token).bitwiseAND(len(self._buckets) - 1))[token]

    def _join_entries(
        self, df: DataFrame, tokens_col: str, output_col: str
    ) -> DataFrame:
        df = materialize(df.withColumn("_row", monotonically_increasing_id()))
        exploded_tokens = df.select(
            "_row", posexplode(tokens_col).alias("_place", "token")
        )
        entries = (
            self.entries_of(exploded_tokens)
            .groupBy("_row")
            .agg(
                expr("sort_array(collect_list(struct(_place, _entry)))._entry").alias(
                    output_col
                )
            )
        )
        joined = df.join(entries, "_row", "left").drop("_row")
        return joined.withColumn(output_col, coalesce(output_col, array()))
