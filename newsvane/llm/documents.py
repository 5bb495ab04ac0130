"""Helpers for keying the documents of a corpus and joining results back to them."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, to_json, xxhash64

from newsvane.functions.columns import quoted
from newsvane.operators.relational import require_columns, top_per_group

# Ids may be null or duplicated, so documents use a composite key of id and text hash.
KEY_COLUMNS = ["id", "text_hash"]
# Replaces null ids, which therefore sort last.
NULL_ID_SENTINEL = 2**63 - 1


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def _key_columns() -> list[Column]:
    doc_id = coalesce(col("doc_id").cast("long"), lit(NULL_ID_SENTINEL))
    return [doc_id.alias("id"), xxhash64(text_or_empty()).alias("text_hash")]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Return non-null ``(id, text_hash, text)`` for every row."""
    require_columns(docs, "doc_id", "text")
    return docs.select(*_key_columns(), text_or_empty().alias("text"))


def get_non_conflicting_columns(df: DataFrame, reserved: Iterable[str]) -> list[str]:
    """Return the quoted names of the columns not in ``reserved``, ignoring case."""
    reserved = {name.lower() for name in reserved}
    return [quoted(name) for name in df.columns if name.lower() not in reserved]


def _select_key_with_aliases(
    docs: DataFrame, names: list[str]
) -> tuple[DataFrame, list[str]]:
    """Select the key and the given columns, aliasing the latter to avoid name collisions.

    Also returns the SQL expressions that restore the original names.
    """
    aliased_cols = [col(name).alias(f"_{i}") for i, name in enumerate(names)]
    restore_exprs = [f"_{i} AS {name}" for i, name in enumerate(names)]
    return docs.select(*_key_columns(), *aliased_cols), restore_exprs


def join_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``results``, which must be unique on ``KEY_COLUMNS``, to the documents."""
    result_cols = [name for name in results.columns if name not in KEY_COLUMNS]
    keyed_docs, restore_exprs = _select_key_with_aliases(
        docs, get_non_conflicting_columns(docs, result_cols)
    )
    return keyed_docs.join(results, KEY_COLUMNS, "left").selectExpr(
        *restore_exprs, *result_cols
    )


def exclude_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti join the documents with ``keys`` on ``KEY_COLUMNS``, preserving all columns."""
    keyed_docs, restore_exprs = _select_key_with_aliases(
        docs, get_non_conflicting_columns(docs, ())
    )
    return keyed_docs.join(keys, KEY_COLUMNS, "left_anti").selectExpr(*restore_exprs)


def deduplicate_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one document for each key in ``keys``, preserving all columns.

    Rows with the same key share an id and text; a hash of their other columns breaks the tie.
    """
    non_text_cols = get_non_conflicting_columns(docs, ["text"])
    keyed_docs, restore_exprs = _select_key_with_aliases(
        docs, get_non_conflicting_columns(docs, ())
    )
    tiebreak_cols = [
        f"_{i}" for i, name in enumerate(docs.columns) if quoted(name) in non_text_cols
    ]
    hashed = keyed_docs.withColumn("draw", xxhash64(to_json(struct(*tiebreak_cols))))
    deduplicated = top_per_group(hashed, KEY_COLUMNS, ["draw"], 1)
    return deduplicated.join(keys, KEY_COLUMNS, "left_semi").selectExpr(*restore_exprs)
