"""Group near-duplicate documents using an exact Jaccard similarity join on word shingles.

Documents that share a prefix signature (see ``prefixes``) form a candidate bucket, and every edge
is verified against both full shingle sets. Only connected components are needed, so buckets are
not expanded into all pairs. Exact duplicates collapse into one node. Every other member is first
compared with a pivot, which resolves a large near-duplicate cluster in linear time, and only then
are the remaining cross-component candidates verified. Before any text is fetched, a bitmap of a
few bits per shingle prunes most false positives, with no false negatives. See Sandes et al.,
"Bitmap Filter: Speeding up Exact Set Similarity Joins with Bitwise Operations" (2020).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pandas.util import hash_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
)

from newsvane.llm.batches import Columns, list_column, map_groups, map_chunks
from newsvane.llm.components import (
    find_connected_components,
    with_component_ids,
    with_roots,
)
from newsvane.llm.documents import (
    KEY_COLUMNS,
    NULL_ID_SENTINEL,
    join_results,
    deduplicate_by_key,
    select_keyed_texts,
)
from newsvane.llm.joins import find_frequency_cutoff, apply_bloom_filter, assign_tiles
from newsvane.llm.prefixes import PrefixScheme
from newsvane.llm.words import hash_ngrams, rebatch_arrays, hash_words
from newsvane.operators.skew import join_salted
from newsvane.storage.scratch import materialize, stores_result
from newsvane.storage.tables import empty_table

MAX_ORDERED_TOKENS = 1 << 20
_SHINGLES_PER_COUNT = 1 << 21
_SINGLE_SIGNATURES_PER_SLICE = 1 << 16
# Maximum length, in 64-bit words, of a bitmap small enough to attach to each index entry.
_SHORT_BITMAP = 32
# Pivot rounds repeat while they make progress and more than this many pairs remain per entry.
_PAIRS_PER_ENTRY = 1000


@dataclass(frozen=True)
class JaccardSettings:
    """Similarity criteria and tuning parameters for the Jaccard join.

    Only ``width`` (words per shingle) and ``threshold`` affect the result. Shingles seen at least
    roughly ``frequent_from`` times are indexed ``combination`` at a time. A task compares blocks
    of about ``block_size`` documents and holds about ``block_shingles`` shingles in memory.
    """

    width: int = 5
    threshold: float = 0.75
    combination: int = 2
    frequent_from: int = 32
    block_size: int = 256
    block_shingles: int = 1 << 21

    def __post_init__(self) -> None:
        if not (self.width >= 1 and 0 < self.threshold <= 1 and self.combination >= 2):
            raise ValueError("need width >= 1, 0 < threshold <= 1 and combination >= 2")

    @property
    def exact_threshold(self) -> Fraction:
        """The threshold as an exact fraction, without floating-point representation error."""
        return Fraction(self.threshold).limit_denominator(10_000)


def hash_shingles(text: bytes, width: int) -> np.ndarray:
    """Return sorted, distinct shingle hashes. A text under ``width`` words is a single shingle."""
    word_hashes = hash_words(text.lower())
    if not len(word_hashes):
        return word_hashes
    shingles = np.sort(hash_ngrams(word_hashes, min(width, len(word_hashes))))
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]


def _build_bitmap(shingles: np.ndarray) -> np.ndarray:
    """Build a bitmap of 2-4 bits per shingle, each the parity of the shingles that hash to it."""
    n_bits = max(64, 2 << len(shingles).bit_length())
    parities = np.bincount(shingles & (n_bits - 1), minlength=n_bits) & 1
    return np.packbits(parities.astype(bool)).view(np.int64)


def _build_prefix_scheme(texts: DataFrame, settings: JaccardSettings) -> PrefixScheme:
    """Build a prefix scheme that orders shingles by approximate corpus frequency.

    Each task emits only the shingles that repeat within a batch, so the vast majority, which
    occur once in the corpus, are never shuffled.
    """

    def count_repeated_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        shingle_sets = (
            hash_shingles(t, settings.width)
            for b in batches
            for t in b["text"].to_pylist()
        )
        for shingles in rebatch_arrays(shingle_sets, _SHINGLES_PER_COUNT):
            shingles.sort()
            duplicates = shingles[1:][shingles[1:] == shingles[:-1]]
            tokens, duplicate_counts = np.unique(duplicates, return_counts=True)
            yield tokens, duplicate_counts + 1

    counts = map_chunks(
        texts.select("text"), count_repeated_shingles, "token long, n long"
    )
    counts = materialize(counts.groupBy("token").agg(F.sum("n").alias("n")))
    frequent = counts.where(
        col("n") >= find_frequency_cutoff(counts, "n", MAX_ORDERED_TOKENS)
    )
    tokens, counts = (
        column.to_numpy() for column in frequent.toArrow().sort_by("token").columns
    )
    return PrefixScheme(
        settings.exact_threshold,
        settings.combination,
        settings.frequent_from,
        tokens,
        counts,
    )


def _build_profiles(texts: DataFrame, scheme: PrefixScheme, width: int) -> DataFrame:
    """Compute each row's ``node`` id and its shingle set's size, digest, bitmap and signatures."""

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            shingle_sets = [
                hash_shingles(text, width) for text in batch["text"].to_pylist()
            ]
            signatures, reaches, n_single = zip(
                *map(scheme.signatures, shingle_sets), strict=True
            )
            scalars = (
                list(map(len, shingle_sets)),
                list(map(xxhash.xxh3_128_digest, shingle_sets)),
                n_single,
            )
            arrays = map(
                list_column,
                (signatures, reaches, list(map(_build_bitmap, shingle_sets))),
            )
            yield *batch.select(KEY_COLUMNS).columns, *scalars, *arrays

    schema = (
        "id long, text_hash long, size long, digest binary, n_single int, "
        "signatures array<long>, reaches array<int>, bitmap array<long>"
    )
    profiles = map_chunks(texts, profile_batches, schema)
    return materialize(profiles.withColumn("node", monotonically_increasing_id()))


def _find_shared_single_signatures(profiles: DataFrame) -> DataFrame:
    """Return ``(node, bucket, reach)`` for single-token signatures shared by multiple nodes.

    Nearly all signatures are unique, so to minimize shuffle size they are packed into arrays and
    truncated to a slice id plus 32 bits. Collisions only add candidates. Near duplicates share many
    rare tokens, so the bucket id is a hash of its members, which deduplicates identical buckets.
    Buckets stay small, because a token with a large bucket would be classified as frequent.
    """
    n_slices = (
        profiles.agg(F.sum("n_single")).first()[0] or 0
    ) // _SINGLE_SIGNATURES_PER_SLICE + 1

    def pack_by_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, reaches = (
                batch[name].flatten().to_numpy() for name in ("tokens", "reaches")
            )
            nodes = np.repeat(batch["node"].to_numpy(), batch["tokens"].value_lengths())
            slices = (tokens >> 32) % n_slices
            order = np.argsort(slices, kind="stable")
            slice_ids, sizes = np.unique(slices, return_counts=True)
            offsets = np.cumsum([0, *sizes], dtype=np.int32)
            values = tokens.astype(np.int32), nodes, reaches
            arrays = [
                pa.ListArray.from_arrays(offsets, column[order]) for column in values
            ]
            yield pa.record_batch(
                [slice_ids, *arrays], ["slice", "tokens", "nodes", "reaches"]
            )

    def find_shared_buckets(batch: pa.RecordBatch) -> Columns:
        tokens, nodes, reaches = (
            column.flatten().to_numpy() for column in batch.columns[1:]
        )
        _, buckets, sizes = np.unique(tokens, return_inverse=True, return_counts=True)
        shared_idx = np.flatnonzero(sizes[buckets] > 1)
        bucket_ids = np.zeros(len(sizes), np.int64)
        np.add.at(
            bucket_ids,
            buckets[shared_idx],
            hash_array(nodes[shared_idx]).view(np.int64),
        )
        return nodes[shared_idx], bucket_ids[buckets[shared_idx]], reaches[shared_idx]

    single_signatures = profiles.selectExpr(
        "node",
        "slice(signatures, 1, n_single) AS tokens",
        "slice(reaches, 1, n_single) AS reaches",
    )
    schema = "slice long, tokens array<int>, nodes array<long>, reaches array<int>"
    packed = single_signatures.mapInArrow(pack_by_slice, schema)
    return map_groups(
        packed, "slice", find_shared_buckets, "node long, bucket long, reach int"
    )


def _build_inverted_index(profiles: DataFrame, nodes: DataFrame) -> DataFrame:
    """Build the inverted index ``(bucket, node, reach, size)`` with one node per distinct set."""
    explode_sql = "posexplode(slice(signatures, n_single + 1, size(signatures))) AS (place, bucket)"
    return (
        profiles.selectExpr("*", explode_sql)
        .selectExpr("node", "bucket", "reaches[n_single + place] AS reach")
        .unionByName(_find_shared_single_signatures(profiles))
        .join(nodes.select("node", "size"), "node")
        .groupBy("node", "size", "bucket")
        .agg(F.max("reach").alias("reach"))
    )


def _filter_unresolved_entries(entries: DataFrame, roots: DataFrame) -> DataFrame:
    """Return index entries that could still merge two components, with their bucket statistics.

    ``main`` is the bucket's largest component and ``n_others`` counts the entries outside it.
    ``pivot`` is the member with the fewest rarer tokens, so likely the most similar to the rest.
    """
    entries_with_roots = with_roots(
        entries.select("bucket", "node", "reach", "size"), roots
    )
    component_stats = entries_with_roots.groupBy("bucket", "root").agg(
        expr("count(*) AS n"),
        expr("min(size) AS least_size"),
        expr("max(reach) AS most_reach"),
        expr("max(struct(reach / size AS ease, node, root, size, reach)) AS pivot"),
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        expr("sum(n) AS n_entries"),
        expr("sum(n) - max(n) AS n_others"),
        expr("max(struct(n, root)).root AS main"),
        expr("min(least_size) AS least_size"),
        expr("max(most_reach) AS most_reach"),
        expr("max(pivot) AS pivot"),
    )
    enriched = join_salted(
        entries_with_roots, bucket_stats.where("n_others > 0"), "bucket"
    )
    return enriched.where("reach >= least_size AND size <= most_reach")


def _generate_pivot_pairs(entries: DataFrame) -> DataFrame:
    """Pair each node (``visitor``) with its bucket pivots (``host``) and their root and size."""
    return (
        entries.where(
            "root != pivot.root AND size <= pivot.reach AND pivot.size <= reach"
        )
        .selectExpr("node AS visitor", "pivot.node AS host", "pivot.root", "pivot.size")
        .distinct()
    )


def _build_bitmap_filter_sql(threshold: Fraction) -> str:
    """Build a SQL predicate that checks whether ``v`` and ``h`` could meet the threshold.

    Each differing bit implies an unshared shingle. A bitmap twice as long as the other is
    XOR-folded in half first. Pairs with a null bitmap always pass.
    """
    n = "least(size(v.bitmap), size(h.bitmap))"
    folded = [
        f"{side}.bitmap[i] ^ coalesce(get({side}.bitmap, i + {n}), 0)" for side in "vh"
    ]
    popcount = f"bit_count({' ^ '.join(folded)})"
    hamming_distance = (
        f"aggregate(sequence(0, {n} - 1), 0L, (total, i) -> total + {popcount})"
    )
    numer, denom = threshold.as_integer_ratio()
    return (
        f"v.bitmap IS NULL OR h.bitmap IS NULL OR size(v.bitmap) + size(h.bitmap) > 3 * {n} "
        f"OR {denom + numer} * {hamming_distance} <= {denom - numer} * (v.size + h.size)"
    )


def _generate_remaining_pairs(
    entries: DataFrame, members: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Generate all cross-component candidate pairs. A bucket's largest component is host-only."""
    short_bitmaps = members.where(f"size(bitmap) <= {_SHORT_BITMAP}").select(
        "node", "bitmap"
    )
    entries = entries.join(short_bitmaps, "node", "left")
    n_blocks = [
        ceil(col(name) / settings.block_size) for name in ("n_entries", "n_others")
    ]
    member = struct("node", "root", "size", "reach", "main", "bitmap")
    hosts = entries.select(
        assign_tiles("bucket", lit(True), *n_blocks), member.alias("h")
    )
    non_main = entries.where("root != main")
    visitors = non_main.select(
        assign_tiles("bucket", lit(False), *n_blocks), member.alias("v")
    )
    pair_filter = "(h.root = h.main OR h.root < v.root) AND v.size <= h.reach AND h.size <= v.reach"
    return (
        visitors.join(hosts, "tile")
        .where(
            f"{pair_filter} AND ({_build_bitmap_filter_sql(settings.exact_threshold)})"
        )
        .selectExpr("v.node AS visitor", "h.node AS host", "h.root", "h.size")
        .distinct()
    )


def _filter_pairs_by_bitmap(
    pairs: DataFrame, members: DataFrame, threshold: Fraction
) -> DataFrame:
    """Keep the candidate pairs that pass the bitmap filter, using bitmaps of any length."""

    def select_bitmaps(side: str) -> DataFrame:
        return members.selectExpr(
            f"node AS {side}", f"struct(size, bitmap) AS {side[0]}"
        )

    return (
        join_salted(materialize(pairs), select_bitmaps("host"), "host")
        .join(select_bitmaps("visitor"), "visitor")
        .where(_build_bitmap_filter_sql(threshold))
        .select(*pairs.columns)
    )


def _build_comparison_requests(
    pairs: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Return ``(tile, node, hosts)``: each node's tiles and the hosts to compare it with in each.

    Hosts in the same component share tiles, so a text is shuffled once per tile, not once per pair.
    """
    block_counts = (
        pairs.groupBy("root", "host", "size")
        .count()
        .groupBy("root")
        .agg(
            ceil(F.sum("size") / settings.block_shingles).alias("host_blocks"),
            ceil(F.max("count") / settings.block_size).alias("visitor_blocks"),
        )
    )
    block_ids_sql = (
        "pmod(xxhash64(host), host_blocks), pmod(xxhash64(visitor), visitor_blocks)"
    )
    return (
        join_salted(pairs, block_counts, "root")
        .withColumn("tile", expr(f"xxhash64(root, {block_ids_sql})"))
        .selectExpr("tile", "stack(2, visitor, host, host, NULL) AS (node, h)")
        .groupBy("tile", "node", expr("h IS NULL AS is_host"))
        .agg(collect_list("h").alias("hosts"))
    )


def _verify_candidates(
    requests: DataFrame, texts: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Return ``(node, parent)`` edges for similar pairs; one per visitor and tile is sufficient."""
    width, (numer, denom) = settings.width, settings.exact_threshold.as_integer_ratio()

    def meets_threshold(left: np.ndarray, right: np.ndarray) -> bool:
        merged = np.sort(np.concatenate([left, right]))
        intersection_size = np.count_nonzero(merged[1:] == merged[:-1])
        return denom * intersection_size >= numer * (len(merged) - intersection_size)

    def verify_tile(tile: pa.RecordBatch) -> Columns:
        nodes = tile["node"].to_pylist()
        is_host = np.array(tile["is_host"])
        host_shingles, edges = {}, []
        for row_idx in np.argsort(~is_host):
            shingles = hash_shingles(tile["text"][row_idx].as_py(), width)
            if is_host[row_idx]:
                host_shingles[nodes[row_idx]] = shingles
            for host in tile["hosts"][row_idx].as_py():
                if meets_threshold(shingles, host_shingles[host]):
                    edges.append((nodes[row_idx], host))
                    break
        return list(map(max, edges)), list(map(min, edges))

    candidate_texts = apply_bloom_filter(texts, requests, KEY_COLUMNS).dropDuplicates(
        KEY_COLUMNS
    )
    requests_with_text = requests.join(
        candidate_texts.withColumn("text", col("text").cast("binary")), KEY_COLUMNS
    ).drop(*KEY_COLUMNS)
    return map_groups(requests_with_text, "tile", verify_tile, "node long, parent long")


def _link_similar_nodes(
    texts: DataFrame, profiles: DataFrame, nodes: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Return ``(node, root)`` for nodes linked, directly or transitively, to a smaller node id."""
    roots = empty_table(texts.sparkSession, "node long, root long")
    entries = materialize(
        _filter_unresolved_entries(
            materialize(_build_inverted_index(profiles, nodes)), roots
        )
    )
    if entries.isEmpty():
        return roots
    members = profiles.join(entries, "node", "left_semi").select(
        *KEY_COLUMNS, "node", "size", "bitmap"
    )
    members = materialize(members)

    def merge_components(pairs: DataFrame) -> DataFrame:
        pairs = materialize(
            _filter_pairs_by_bitmap(pairs, members, settings.exact_threshold)
        )
        requests = _build_comparison_requests(pairs, settings).join(
            members.select(*KEY_COLUMNS, "node"), "node"
        )
        return find_connected_components(
            _verify_candidates(materialize(requests), texts, settings).union(roots)
        )

    prev_n_pairs = float("inf")
    while True:
        roots = merge_components(_generate_pivot_pairs(entries))
        entries = materialize(_filter_unresolved_entries(entries, roots))
        n_entries, n_pairs = entries.selectExpr(
            "count(*)", "sum(double(n_others))"
        ).first()
        if not n_entries:
            return roots
        if n_pairs <= _PAIRS_PER_ENTRY * n_entries or n_pairs > prev_n_pairs / 2:
            return merge_components(
                _generate_remaining_pairs(entries, members, settings)
            )
        prev_n_pairs = n_pairs


@stores_result
def near_duplicate_groups(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and ``is_first`` for each document key."""
    texts = select_keyed_texts(docs)
    profiles = _build_profiles(
        texts, _build_prefix_scheme(texts, settings), settings.width
    )
    nodes = materialize(
        profiles.where("size > 0")
        .groupBy("digest", "size")
        .agg(F.min("node").alias("node"), F.min(struct(*KEY_COLUMNS)).alias("least_id"))
    )
    components = with_component_ids(
        nodes, _link_similar_nodes(texts, profiles, nodes, settings)
    )
    members = profiles.select(*KEY_COLUMNS, "size", "digest")
    return (
        join_salted(
            members, components.select("digest", "component_id"), "digest", "left"
        )
        .select(
            *KEY_COLUMNS,
            "size",
            coalesce("component_id", struct(*KEY_COLUMNS)).alias("first"),
        )
        .groupBy(*KEY_COLUMNS)
        .agg(
            expr("min(size) AS n_shingles"),
            expr(f"nullif(min(first.id), {NULL_ID_SENTINEL}) AS component_id"),
            expr("bool_or(first = struct(id, text_hash)) AS is_first"),
        )
    )


def group_near_duplicates(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the minimum ``doc_id`` in the connected component.

    Text is split on ASCII whitespace, with A-Z lowercased. Two rows are linked if the Jaccard
    similarity of their shingle sets meets the threshold; a text with no words is never linked.
    Matching uses only the text, regardless of duplicate or null ids, and ``component_id`` is null
    only if every id in the group is null.
    """
    return join_results(docs, near_duplicate_groups(docs, settings).drop("is_first"))


def drop_near_duplicates(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Keep the row with the smallest id in each ``group_near_duplicates`` group.

    Ties on id are broken by the text hash, then by a hash of the remaining columns.
    """
    canonical_keys = (
        near_duplicate_groups(docs, settings).where("is_first").select(*KEY_COLUMNS)
    )
    return deduplicate_by_key(docs, canonical_keys)
