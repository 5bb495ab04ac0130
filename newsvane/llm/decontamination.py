"""Detect benchmark passages in a corpus with a positional inverted index, entirely in Spark SQL.

The index is partitioned by document, so building it needs no shuffle and frequent words do not
become hot keys. Each window (n-gram) of a benchmark item is looked up rarest term first: that
term's postings give the candidate start positions, the second rarest term prunes nearly all of
them, and postings of frequent terms are joined only for the remaining candidates.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    greatest,
    inline,
    lit,
    posexplode,
    regexp_extract_all,
    transform,
    translate,
    when,
    xxhash64,
)

from newsvane.llm.documents import (
    KEY_COLUMNS,
    join_results,
    select_keyed_texts,
    text_or_empty,
    exclude_keys,
)
from newsvane.llm.joins import broadcast_or_salted_join, apply_bloom_filter
from newsvane.operators.relational import require_columns
from newsvane.storage.scratch import materialize, stores_result

# Matches anything except non-alphanumeric ASCII. Java checks individually listed characters
# against a bit set, which is more than twice as fast as checking them against ranges.
WORD = (
    "[^"
    + "".join(f"\\x{code:02x}" for code in range(128) if not chr(code).isalnum())
    + "]++"
)
# Window offsets are packed into one 64-bit mask, as is each block of 64 document positions.
MAX_WIDTH = 62

_MATCH_COLUMNS = [*KEY_COLUMNS, "window", "width", "start"]


def _words() -> Column:
    lowered = translate(text_or_empty(), ascii_uppercase, ascii_lowercase)
    return regexp_extract_all(lowered, lit(WORD), 0)


def build_index(docs: DataFrame) -> DataFrame:
    """Return a ``(term, id, text_hash, pos)`` posting per word. Persist for repeated searches."""
    words = select_keyed_texts(docs).select(
        *KEY_COLUMNS, posexplode(_words()).alias("pos", "word")
    )
    return words.select(xxhash64("word").alias("term"), *KEY_COLUMNS, "pos")


def build_item_windows(items: DataFrame, width: int) -> DataFrame:
    """Return ``(item_id, window, terms)`` for each sliding window of ``width`` words.

    An item with fewer words yields a single window containing all of them.
    """
    if not 1 <= width <= MAX_WIDTH:
        raise ValueError(f"width must be from 1 to {MAX_WIDTH}")
    require_columns(items, "item_id", "text")
    terms = transform(_words(), lambda word: xxhash64(word))
    starts = f"sequence(1, greatest(size(terms) - {width} + 1, 1))"
    return (
        items.select("item_id", terms.alias("terms"))
        .filter("size(terms) > 0")
        .selectExpr(
            "item_id",
            f"explode(transform({starts}, s -> slice(terms, s, {width}))) terms",
        )
        .selectExpr("item_id", "xxhash64(terms) AS window", "terms")
        .distinct()
    )


def _estimate_window_bytes(windows: DataFrame) -> int:
    return windows.selectExpr("coalesce(sum(64 + 48 * size(terms)), 0)").first()[0]


def _build_search_plans(postings: DataFrame, windows: DataFrame) -> DataFrame:
    """Return each distinct window's ``terms`` and offsets, by ascending corpus frequency."""
    term_offsets = windows.select(
        "window", posexplode("terms").alias("offset", "term")
    ).distinct()
    frequencies = (
        apply_bloom_filter(postings, term_offsets, ["term"]).groupBy("term").count()
    )
    return (
        term_offsets.join(frequencies, "term", "left")
        .groupBy("window")
        .agg(expr("array_sort(collect_list(struct(count, offset, term))) AS terms"))
        .filter("terms[0].count IS NOT NULL")
        .selectExpr("window", "size(terms) AS width", "terms")
    )


def _probe_postings(probes: DataFrame, postings: DataFrame, slop: int) -> DataFrame:
    """Keep rows whose ``term`` occurs within ``slop`` of ``start + offset``, adding ``distance``.

    Postings are joined as bit masks of 64 positions, so the cost per row does not depend on how
    often a document repeats the word.
    """
    masks = postings.groupBy(*KEY_COLUMNS, "term", expr("pos >> 6 AS block")).agg(
        expr("bit_or(1L << (pos & 63)) AS mask")
    )
    blocks = f"explode(sequence((start + offset - {slop}) >> 6, (start + offset + {slop}) >> 6))"
    distance_cases = " ".join(
        f"WHEN (pos + {shift}) >> 6 = block AND bit_get(mask, (pos + {shift}) & 63) = 1 "
        f"THEN {abs(shift)}"
        for shift in sorted(range(-slop, slop + 1), key=abs)
    )
    return (
        probes.selectExpr("*", f"{blocks} AS block")
        .join(masks, [*KEY_COLUMNS, "term", "block"])
        .selectExpr("*", "start + offset AS pos")
        .selectExpr(*_MATCH_COLUMNS, "offset", f"CASE {distance_cases} END AS distance")
        .filter("distance IS NOT NULL")
    )


def find_matches(postings: DataFrame, windows: DataFrame, slop: int = 0) -> DataFrame:
    """Search materialized postings for materialized windows.

    Returns ``(id, text_hash, window, width, start, exact)``. A window matches at ``start`` if its
    rarest word is at its expected position and every other word is within ``slop`` positions of
    its own. The match is ``exact`` if every word is at its expected position.
    """
    window_bytes = _estimate_window_bytes(windows)
    plans = materialize(_build_search_plans(postings, windows))
    rarest_terms = plans.selectExpr(
        "window",
        "width",
        "terms[0].term AS term",
        "terms[0].offset AS offset",
        "terms[least(1, width - 1)] AS second",
    )
    starts = broadcast_or_salted_join(
        postings, rarest_terms, "term", window_bytes
    ).selectExpr(
        *KEY_COLUMNS,
        "window",
        "width",
        "pos - offset AS start",
        "second.term",
        "second.offset",
    )
    second_postings = apply_bloom_filter(
        postings, rarest_terms.select("second.term"), ["term"]
    )
    candidates = materialize(
        _probe_postings(starts, second_postings, slop)
        .select(*_MATCH_COLUMNS)
        .distinct()
    )

    term_offsets = plans.select("window", inline("terms")).drop("count")
    candidate_postings = apply_bloom_filter(
        apply_bloom_filter(postings, candidates, KEY_COLUMNS), term_offsets, ["term"]
    )
    return (
        _probe_postings(
            broadcast_or_salted_join(candidates, term_offsets, "window", window_bytes),
            candidate_postings,
            slop,
        )
        .groupBy(*_MATCH_COLUMNS)
        .agg(
            expr("bit_count(bit_or(1L << offset)) AS n_found"),
            expr("bit_count(bit_or(if(distance = 0, 1L << offset, 0L))) AS n_in_place"),
        )
        .filter("n_found = width")
        .selectExpr(*_MATCH_COLUMNS, "n_in_place = width AS exact")
    )


def _compute_coverage(matches: DataFrame) -> DataFrame:
    """Count each document's inexact matches and the words covered by its exact matches."""
    doc_window = Window.partitionBy(*KEY_COLUMNS).orderBy("start", "width", "window")
    end = when(col("exact"), col("start") + col("width"))
    prev_max_end = F.max(end).over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_words = greatest(end - greatest("start", prev_max_end), lit(0))
    return (
        matches.withColumn("new_words", new_words)
        .groupBy(*KEY_COLUMNS)
        .agg(
            F.sum("new_words").alias("n_hit"),
            expr("count_if(NOT exact) AS n_near_matches"),
        )
    )


@stores_result
def _compute_overlap_by_key(
    docs: DataFrame, items: DataFrame, width: int, slop: int
) -> DataFrame:
    postings = materialize(build_index(docs))
    windows = materialize(build_item_windows(items, width))
    matches = materialize(find_matches(postings, windows, slop))
    exact_matches = matches.filter("exact").select(*KEY_COLUMNS, "window")
    item_ids = (
        broadcast_or_salted_join(
            exact_matches,
            windows.drop("terms"),
            "window",
            _estimate_window_bytes(windows),
        )
        .groupBy(*KEY_COLUMNS)
        .agg(expr("array_sort(collect_set(item_id)) AS item_ids"))
    )
    word_counts = postings.groupBy(*KEY_COLUMNS).agg(expr("max(pos) + 1L AS n_words"))
    return word_counts.join(_compute_coverage(matches), KEY_COLUMNS, "left").join(
        item_ids, KEY_COLUMNS, "left"
    )


def mark_contamination(
    docs: DataFrame, items: DataFrame, width: int = 10, slop: int = 2
) -> DataFrame:
    """Annotate each document with its overlap with the benchmark ``items`` (``item_id``, ``text``).

    Adds ``n_words``, ``n_hit`` (words covered by an exact window match), ``contaminated``
    (``n_hit > 0``), ``item_ids`` (the sorted, distinct, non-null ids of those windows' items)
    and ``n_near_matches`` (proximity matches that are not exact). Items without words match
    nothing; a match with an item whose id is null still counts as contamination.
    """
    results = _compute_overlap_by_key(docs, items, width, slop)
    counts = {
        name: coalesce(name, lit(0)) for name in ("n_words", "n_hit", "n_near_matches")
    }
    contamination_cols = {
        "item_ids": coalesce("item_ids", array()),
        "contaminated": counts["n_hit"] > 0,
    }
    return join_results(docs, results).withColumns(counts | contamination_cols)


@stores_result
def _find_contaminated_keys(docs: DataFrame, items: DataFrame, width: int) -> DataFrame:
    postings = materialize(build_index(docs))
    windows = materialize(build_item_windows(items, width))
    return find_matches(postings, windows).select(*KEY_COLUMNS).distinct()


def drop_contaminated(docs: DataFrame, items: DataFrame, width: int = 10) -> DataFrame:
    """Drop documents that contain an exact match of any window, preserving the input columns."""
    return exclude_keys(docs, _find_contaminated_keys(docs, items, width))
