"""Extract the main text of web pages using per-host wrapper induction.

Wrapper induction does not shuffle the raw HTML. Each page is reduced to a compact structure of
labels and text fingerprints. A host's distinct label trees are aligned into one template, in
stages with bounded group sizes, and Spark then aggregates the content of each slot over all pages.
Every page and every text is counted, and a host of any size is distributed across many tasks.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    lower,
    map_from_entries,
    regexp_extract,
    struct,
    xxhash64,
)

from newsvane.llm.batches import Columns, add_columns, decoded, map_groups
from newsvane.llm.documents import get_non_conflicting_columns, text_or_empty
from newsvane.llm.dom import parse_page
from newsvane.llm.joins import broadcast_or_salted_join
from newsvane.llm.wrappers import (
    CONSTANT_SHARE,
    Slot,
    apply_wrapper,
    merge_wrappers,
    map_nodes_to_slots,
    remove_paths,
)
from newsvane.operators.relational import require_columns
from newsvane.operators.skew import join_salted
from newsvane.storage.scratch import materialize, stores_result

# The arrays have one entry for each node of the tree.
_PAGE_STRUCTURE_SCHEMA = (
    "tree string, n_chars array<long>, link_chars array<long>, texts array<array<long>>"
)


def _extract_host() -> Column:
    host = regexp_extract(
        lower("url"), r"^\s*(?:[a-z]+:)?//(?:[^/?#@]*@)?([^/?#:\s]*)", 1
    )
    return coalesce(host, lit("")).alias("host")


def _join_materialized(
    rows: DataFrame,
    lookup: DataFrame,
    join_key: str,
    row_bytes: str,
    how: str = "inner",
) -> DataFrame:
    lookup_bytes = lookup.selectExpr(f"sum(64 + {row_bytes})").first()[0]
    return broadcast_or_salted_join(rows, lookup, join_key, lookup_bytes or 0, how)


def _with_wrappers(
    rows: DataFrame, wrappers: DataFrame, how: str = "inner"
) -> DataFrame:
    row_bytes = "octet_length(host) + octet_length(wrapper)"
    return _join_materialized(
        rows, wrappers.select("host", "wrapper"), "host", row_bytes, how
    )


def _parse_page_structures(sources: pa.Array) -> Columns:
    pages = [Slot.of_page(parse_page(html)) for html in decoded(sources)]
    nodes = [page.paths() for page in pages]
    return (
        [page.bare().to_json() for page in pages],
        [[node.n_chars for node in page] for page in nodes],
        [[node.link_chars for node in page] for page in nodes],
        [[sorted(node.texts) for node in page] for page in nodes],
    )


def _extract_paths(trees: pa.Array) -> Columns:
    return [
        [list(set(Slot.from_json(tree).paths().values())) for tree in trees.to_pylist()]
    ]


def _prune_trees(rows: pa.StructArray) -> Columns:
    pairs = zip(rows.field(0).to_pylist(), rows.field(1).to_pylist(), strict=True)
    return [
        [remove_paths(tree, set(paths)) if paths else tree for tree, paths in pairs]
    ]


def _drop_single_page_nodes(trees: DataFrame) -> DataFrame:
    """Prune nodes that occur on only one page of a host, returning ``(host, wrapper)``.

    Such a node's slot would hold only that page's content, so pruning it does not change the
    extracted text. It also keeps page-specific ids from making the wrapper grow with the site.
    """
    single_page_paths = (
        add_columns(trees, col("tree"), _extract_paths, "paths array<long>")
        .select("host", "tree_id", "n_pages", explode("paths").alias("path"))
        .groupBy("host", "path")
        .agg(F.sum("n_pages").alias("n_pages"), F.min("tree_id").alias("tree_id"))
        .filter("n_pages = 1")
        .groupBy("tree_id")
        .agg(collect_list("path").alias("lone"))
    )
    trees_with_paths = trees.join(single_page_paths, "tree_id", "left")
    pruned = add_columns(
        trees_with_paths, struct("tree", "lone"), _prune_trees, "wrapper string"
    )
    return pruned.select("host", "wrapper").distinct()


def _merge_group(group: pa.RecordBatch) -> Columns:
    merged = merge_wrappers(group["wrapper"].to_pylist())
    return group["host"][:1], group["n_trees"][:1], [merged]


def _align_host_trees(trees: DataFrame, group_size: int) -> DataFrame:
    """Align each host's trees into one ``(host, wrapper)`` template without slot statistics."""
    pruned = materialize(_drop_single_page_nodes(trees))
    tree_counts = pruned.groupBy("host").agg(count("*").alias("n_trees"))
    max_trees = tree_counts.selectExpr("coalesce(max(n_trees), 0)").first()[0]

    templates = join_salted(pruned, tree_counts, "host")
    trees_per_group = 1
    while trees_per_group < max_trees:
        trees_per_group *= group_size
        group = f"xxhash64(host, pmod(xxhash64(wrapper), ceil(n_trees / {trees_per_group}))) AS `group`"
        schema = "host string, n_trees long, wrapper string"
        templates = map_groups(
            templates.selectExpr("*", group), "group", _merge_group, schema
        )
    return templates.select("host", "wrapper")


def _slots(rows: pa.StructArray) -> Columns:
    trees = map(Slot.from_json, rows.field(0).to_pylist())
    sources = rows.field(1).to_pylist()
    templates = {}
    for source in set(sources):
        template = Slot.from_json(source)
        templates[source] = template, {
            slot: i for i, slot in enumerate(template.paths())
        }
    return [
        [
            map_nodes_to_slots(t, *templates[source])
            for t, source in zip(trees, sources, strict=True)
        ]
    ]


def _count_slots(nodes: DataFrame) -> DataFrame:
    """Return ``(host, counts)`` with each slot's totals and texts that reach ``CONSTANT_SHARE``."""
    nodes = nodes.withColumn("slot_id", xxhash64("host", "slot"))
    sums = (F.sum(name).alias(name) for name in ("n_chars", "link_chars"))
    totals = nodes.groupBy("host", "slot", "slot_id").agg(
        count("*").alias("n_pages"), *sums
    )
    totals = materialize(totals)
    texts = nodes.select("slot_id", explode("texts").alias("text"))
    repeated = materialize(texts.groupBy("slot_id", "text").count().filter("count > 1"))
    constants = (
        _join_materialized(
            repeated, totals.select("slot_id", "n_pages"), "slot_id", "16"
        )
        .filter(col("count") >= CONSTANT_SHARE * col("n_pages"))
        .groupBy("slot_id")
        .agg(map_from_entries(collect_list(struct("text", "count"))).alias("texts"))
    )
    counts = collect_list(struct("slot", "n_pages", "n_chars", "link_chars", "texts"))
    return (
        totals.join(constants, "slot_id", "left")
        .groupBy("host")
        .agg(counts.alias("counts"))
    )


def _populate_wrappers(rows: pa.StructArray) -> Columns:
    wrappers = list(map(Slot.from_json, rows.field(0).to_pylist()))
    for wrapper, slot_stats in zip(wrappers, rows.field(1).to_pylist(), strict=True):
        slots = list(wrapper.paths())
        for stats in slot_stats:
            slot = slots[stats["slot"]]
            slot.n_pages, slot.texts = stats["n_pages"], Counter(
                dict(stats["texts"] or [])
            )
            slot.n_chars, slot.link_chars = stats["n_chars"], stats["link_chars"]
    return [wrapper.n_pages for wrapper in wrappers], [
        wrapper.to_json() for wrapper in wrappers
    ]


@stores_result
def induce_wrappers(pages: DataFrame, group_size: int = 256) -> DataFrame:
    """Return ``(host, n_pages, wrapper)`` for each host with at least two distinct pages.

    Pages are deduplicated so that a repeated article is not mistaken for template text. Each task
    aligns about ``group_size`` trees at a time.
    """
    require_columns(pages, "url", "html")
    if group_size < 2:
        raise ValueError("group_size must be at least 2")
    pages_with_host = pages.select(_extract_host(), "html").filter("host != ''")
    structures = add_columns(
        pages_with_host,
        text_or_empty("html").cast("binary"),
        _parse_page_structures,
        _PAGE_STRUCTURE_SCHEMA,
    )
    structures = (
        structures.drop("html")
        .distinct()
        .withColumn("tree_id", xxhash64("host", "tree"))
    )
    structures = materialize(structures)
    trees = structures.groupBy("host", "tree_id", "tree").agg(
        count("*").alias("n_pages")
    )
    trees = materialize(trees)
    templates = materialize(_align_host_trees(trees, group_size))

    tree_slots = _with_wrappers(trees, templates)
    tree_slots = add_columns(
        tree_slots, struct("tree", "wrapper"), _slots, "slot array<int>"
    )
    tree_slots = materialize(tree_slots.select("tree_id", "slot"))
    nodes = _join_materialized(
        structures.drop("tree"), tree_slots, "tree_id", "4 * size(slot)"
    )
    nodes = nodes.select(
        "host", inline(arrays_zip("slot", "n_chars", "link_chars", "texts"))
    )
    templates_with_counts = templates.join(
        _count_slots(nodes.filter("slot IS NOT NULL")), "host"
    )
    schema = "n_pages long, wrapper string"
    wrappers = add_columns(
        templates_with_counts, struct("wrapper", "counts"), _populate_wrappers, schema
    )
    return wrappers.select("host", "n_pages", "wrapper").filter("n_pages > 1")


def _apply_wrappers(rows: pa.StructArray) -> Columns:
    pages = map(parse_page, decoded(rows.field(0)))
    wrappers = rows.field(1).to_pylist()
    parsed = {source: Slot.from_json(source) for source in set(wrappers) - {None}}
    return [list(map(apply_wrapper, pages, map(parsed.get, wrappers)))]


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Add the article's ``text`` to rows of ``url`` and ``html``, one block per line.

    Character references are decoded, and whitespace within a block is collapsed. Null HTML yields
    an empty string. ``wrappers`` may be a stored result of ``induce_wrappers``, for instance from
    an earlier crawl. Pages without a host or a wrapper are extracted from their structure alone.
    """
    require_columns(pages, "url", "html")
    wrappers = induce_wrappers(pages) if wrappers is None else wrappers
    rows = pages.select(
        struct(*get_non_conflicting_columns(pages, ["text"])).alias("page"),
        _extract_host(),
    )
    rows = _with_wrappers(rows, wrappers, "left")
    input_col = struct(text_or_empty("page.html").cast("binary"), "wrapper")
    return add_columns(rows, input_col, _apply_wrappers, "text string").select(
        "page.*", "text"
    )
