"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Identical shingle sets are deduplicated, with the smallest document id as the representative.
2. PartEnum signatures are shuffled. Sets that share a signature join the candidate group of the one with the smallest
   fingerprint, the *hub*. Any two similar sets thus share a group, without materialising all candidate pairs.
3. Each candidate group's texts are co-located in *tiles* of bounded size and compared exactly.
4. When clustering, a group too large for one tile is first compared with its hub. Only members left outside the
   group's largest component are then compared with all others, so a huge cluster of near-duplicates takes linear work.
5. Common boilerplate can fill a candidate group with false positives. Their signatures matched by chance, so they are
   recomputed under a new PartEnum partition for as long as that sufficiently reduces the number of candidates.

Shingles are compared as 64-bit hashes and whole sets as 128-bit fingerprints.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.cluster import write_staging_table, get_shuffle_parallelism
from tidegauge.llm.arrays import hash_to_bucket, count_occurrences, runs, mix64
from tidegauge.llm.batches import (
    binary_column,
    flatten_binary_column,
    map_texts,
    temp_column_name,
)
from tidegauge.llm.components import connected_components
from tidegauge.llm.partenum import intersection_sizes, shingle_sets, compute_signatures
from tidegauge.llm.selective_join import selective_join
from tidegauge.operators.lookup import broadcast_if_small, join_lookup

_SIGNATURES_AT_ONCE = 1 << 20
_CROWD = 32
_CROWDED = np.uint64(1)
_DOCUMENT_LOAD = 512
_MOST_OPEN_BLOCKS, _WORTHWHILE_SHARE = 8, 0.8
_LINKS_AT_ONCE = 1 << 16


class SimilarityConfig(NamedTuple):
    """Two documents match if their sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    ``block_load`` limits the shingles per block, with an overhead of 512 per document; a tile holds up to two blocks.
    It does not affect results.
    """

    width: int = 5
    threshold: float = 0.8
    block_load: int = 1 << 19

    def ratio(self) -> Fraction:
        if self.width < 1 or self.block_load < 1 or not 0.001 <= self.threshold <= 1:
            raise ValueError(
                "width and block_load must be 1 or more, and the threshold lie between 0.001 and 1"
            )
        return Fraction(self.threshold).limit_denominator(10_000)


def _fingerprint_shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """Return ``doc_id, n_shingles`` per row, plus the set's fingerprint split into ``member`` and ``check``."""

    def fingerprint_batches(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            sets = shingle_sets(batch["text"], width)
            yield batch["doc_id"], sets.sizes, sets.fingerprints(0), sets.fingerprints(
                1
            )

    return write_staging_table(
        map_texts(
            docs,
            fingerprint_batches,
            "doc_id bigint, n_shingles bigint, member bigint, check bigint",
        ),
        "sets",
    )


def _bucket_signatures(
    signatures: np.ndarray, members: np.ndarray, buckets: int
) -> tuple:
    """Pack signatures and their set fingerprints into one row per bucket.

    Locally frequent signatures are flagged as hot and salted to avoid skew. One entry stays in the unsalted bucket.
    """
    signatures = signatures & ~_CROWDED
    counts, is_representative = count_occurrences(signatures)
    bucket_ids = hash_to_bucket(signatures, buckets)
    is_hot = counts >= _CROWD
    salted_indices = np.flatnonzero(is_hot & ~is_representative)
    bucket_ids[salted_indices] = hash_to_bucket(
        mix64(signatures[salted_indices] + members[:1].view(np.uint64)), buckets
    )
    signatures[is_hot] |= _CROWDED

    order = np.argsort(bucket_ids.astype(np.min_scalar_type(buckets)), kind="stable")
    starts, _ = runs(bucket_ids[order])
    offsets = np.append(starts, len(order))
    return (
        bucket_ids[order[starts]],
        binary_column(signatures[order], offsets),
        binary_column(members[order], offsets),
    )


def _find_hubs(bucket: pa.Table) -> pa.Table:
    """Return ``hub, member`` rows for a bucket's shared signatures, or ``signature, member`` rows for hot ones."""
    signatures = flatten_binary_column(bucket["signatures"], np.uint64)[0]
    members = flatten_binary_column(bucket["members"], np.int64)[0]
    order = np.argsort(signatures)
    signatures = signatures[order]
    members = members[order]
    starts, lengths = runs(signatures | _CROWDED)
    is_hot = np.repeat(signatures[starts + lengths - 1] & _CROWDED > 0, lengths)
    hubs = np.repeat(np.minimum.reduceat(members, starts), lengths)

    pair_indices = np.flatnonzero((members != hubs) & ~is_hot)
    pairs = pa.table(
        {"hub": hubs[pair_indices], "member": members[pair_indices]}
    ).group_by(["hub", "member"], use_threads=False)
    hot_members = pa.table(
        {
            "member": members[is_hot],
            "signature": (signatures[is_hot] | _CROWDED).view(np.int64),
        }
    )
    return pa.concat_tables(
        [pairs.aggregate([]), hot_members], promote_options="default"
    )


def _build_candidate_groups(
    docs: DataFrame,
    distinct_sets: DataFrame,
    similarity: SimilarityConfig,
    seed: int = 0,
) -> DataFrame:
    """Return ``hub, doc_id, is_hub, load`` for each representative in each of its candidate groups."""
    width = similarity.width
    threshold = similarity.ratio()
    n_shingles, n_sets = distinct_sets.agg(
        F.zeroifnull(F.sum("n_shingles")), F.count("*")
    ).first()
    estimated_signatures = int(3 * (n_shingles * (1 - threshold) / threshold + n_sets))
    n_buckets = max(
        2 * estimated_signatures // _SIGNATURES_AT_ONCE,
        4 * get_shuffle_parallelism(docs.sparkSession),
    )

    def generate_signatures(batches: Iterator[pa.RecordBatch]):
        signatures = []
        members = []
        seen = np.empty(0, np.int64)
        for batch in batches:
            sets = shingle_sets(batch["text"], width)
            fingerprints = sets.fingerprints(0)
            is_new = count_occurrences(fingerprints)[1] & ~np.isin(fingerprints, seen)
            batch_signatures, set_indices = compute_signatures(
                sets.select(is_new), threshold, seed
            )
            signatures.append(batch_signatures)
            members.append(fingerprints[is_new][set_indices])
            seen = np.append(seen, fingerprints[is_new])
            if sum(map(len, signatures)) >= _SIGNATURES_AT_ONCE:
                yield _bucket_signatures(
                    np.concatenate(signatures), np.concatenate(members), n_buckets
                )
                signatures, members, seen = [], [], seen[:0]
        if signatures:
            yield _bucket_signatures(
                np.concatenate(signatures), np.concatenate(members), n_buckets
            )

    packed = map_texts(
        docs.select("text"),
        generate_signatures,
        "bucket bigint, signatures binary, members binary",
    )
    matches = packed.groupBy("bucket").applyInArrow(
        _find_hubs, "hub bigint, member bigint, signature bigint"
    )
    matches = write_staging_table(matches, "shared-signatures")
    hot_members = matches.filter("hub IS NULL").drop("hub")
    hot_hubs = write_staging_table(
        hot_members.groupBy("signature").agg(F.min("member").alias("hub")),
        "crowded-signatures",
    )
    pairs = matches.filter("hub IS NOT NULL").unionByName(
        join_lookup(hot_members, hot_hubs, ["signature"], "inner")
    )

    members = pairs.select(
        "hub", F.explode(F.array("hub", "member")).alias("member")
    ).distinct()
    columns = (F.col("hub") == F.col("member")).alias("is_hub"), (
        F.col("n_shingles") + _DOCUMENT_LOAD
    ).alias("load")
    return write_staging_table(
        members.join(distinct_sets, "member").select("hub", "doc_id", *columns),
        "circles",
    )


def _block_count(load: Column, similarity: SimilarityConfig) -> Column:
    return F.ceil(load / similarity.block_load).cast("int")


def _block_id(blocks: Column | str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), blocks).cast("int")


def _hub_tiles(candidate_groups: DataFrame, large_groups: DataFrame) -> DataFrame:
    """Return ``doc_id, hub, low, high`` with one tile per block, replicating the hub to every tile of its group."""
    members = join_lookup(candidate_groups, large_groups, ["hub"]).fillna({"blocks": 1})
    block_ids = F.when(
        F.col("is_hub"), F.sequence(F.lit(0), F.col("blocks") - 1)
    ).otherwise(F.array(_block_id("blocks")))
    return members.select(
        "doc_id", "hub", F.explode(block_ids).alias("low")
    ).withColumn("high", F.col("low"))


def _unresolved_groups(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return members of groups not fully ``settled``, with unresolved (``open``) and total (``blocks``) block counts."""
    unresolved_load = F.sum(F.when(~F.col("settled"), F.col("load")))
    unresolved_blocks = _block_count(unresolved_load, similarity)
    resolved_blocks = _block_count(F.sum("load") - unresolved_load, similarity)
    block_counts = members.groupBy("hub").agg(
        unresolved_blocks.alias("open"),
        (unresolved_blocks + resolved_blocks).alias("blocks"),
    )
    return join_lookup(
        members,
        write_staging_table(block_counts.filter("open > 0"), "open-circles"),
        ["hub"],
        "inner",
    )


def _unresolved_tiles(members: DataFrame) -> DataFrame:
    """Return ``doc_id, hub, low, high`` for tiles covering each pair in a group, unless both are ``settled``."""
    is_resolved = F.col("settled")
    n_blocks = F.col("blocks")
    first_resolved = F.col("open")
    own_block = F.when(
        is_resolved, first_resolved + _block_id(n_blocks - first_resolved)
    ).otherwise(_block_id(first_resolved))
    other_blocks = F.sequence(
        F.lit(0), F.when(is_resolved, first_resolved).otherwise(n_blocks) - 1
    )
    block_pairs = (
        members.withColumn("own", own_block)
        .withColumn("other", F.explode(other_blocks))
        .filter("own != other OR blocks = 1")
    )
    return block_pairs.select(
        "doc_id",
        "hub",
        F.least("own", "other").alias("low"),
        F.greatest("own", "other").alias("high"),
    )


def _spanning_edges(ids: np.ndarray, linked: np.ndarray, *_) -> tuple[np.ndarray, ...]:
    """Return edges from the first document of each connected component in the tile to its other documents."""
    roots = np.arange(len(ids))
    unvisited = linked.sum(axis=1) > 1
    for root in np.flatnonzero(unvisited).tolist():
        frontier = [root] if unvisited[root] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(linked[frontier].any(axis=0) & unvisited)
    is_non_root = ids[roots] != ids
    return ids[roots[is_non_root]], ids[is_non_root]


def _all_edges(
    ids: np.ndarray, linked: np.ndarray, shared: np.ndarray, either: np.ndarray
) -> tuple[np.ndarray, ...]:
    left, right = np.nonzero(linked & (ids[:, None] < ids))
    return ids[left], ids[right], shared[left, right] / either[left, right]


def _compare(
    docs: DataFrame,
    tiles: DataFrame,
    similarity: SimilarityConfig,
    report: Callable,
    schema: str,
) -> DataFrame:
    """Repartition texts by tile, compare each tile's texts exactly, and return the edges built by ``report``."""
    width = similarity.width
    threshold = similarity.ratio()
    tile_columns = ["hub", "low", "high"]

    def iter_members(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            tile_keys = zip(*(batch[name].to_numpy().tolist() for name in tile_columns))
            yield from zip(
                tile_keys,
                batch["doc_id"].to_numpy().tolist(),
                shingle_sets(batch["text"], width).split(),
            )

    def compare_tiles(batches: Iterator[pa.RecordBatch]):
        edge_buffer, buffer_size = [], 0
        for _, rows in groupby(iter_members(batches), itemgetter(0)):
            doc_shingles = {
                (doc_id, int(hashes.sum())): hashes
                for _, doc_id, hashes in rows
                if len(hashes)
            }
            if len(doc_shingles) < 2:
                continue
            overlaps = intersection_sizes(list(doc_shingles.values()))
            union_sizes = overlaps.diagonal()[:, None] + overlaps.diagonal() - overlaps
            adjacency = overlaps * np.int64(
                threshold.denominator
            ) >= union_sizes * np.int64(threshold.numerator)
            edge_buffer.append(
                report(
                    np.array([doc_id for doc_id, _ in doc_shingles]),
                    adjacency,
                    overlaps,
                    union_sizes,
                )
            )
            buffer_size += len(edge_buffer[-1][0]) + 1
            if buffer_size >= _LINKS_AT_ONCE:
                yield [np.concatenate(column) for column in zip(*edge_buffer)]
                edge_buffer, buffer_size = [], 0
        if edge_buffer:
            yield [np.concatenate(column) for column in zip(*edge_buffer)]

    texts = selective_join(docs, tiles, "doc_id", "inner")
    return map_texts(
        texts.repartition(*tile_columns).sortWithinPartitions(*tile_columns, "doc_id"),
        compare_tiles,
        schema,
    )


def _find_components(
    docs: DataFrame,
    distinct_sets: DataFrame,
    known_edges: DataFrame,
    similarity: SimilarityConfig,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id, component`` for each document connected to a smaller id by known or newly found edges."""

    def merge_components(existing_edges: DataFrame, tiles: DataFrame) -> DataFrame:
        new_edges = _compare(
            docs, tiles, similarity, _spanning_edges, "doc_id bigint, other_id bigint"
        )
        return connected_components(existing_edges.union(new_edges)).withColumnRenamed(
            "node", "doc_id"
        )

    candidate_groups = _build_candidate_groups(docs, distinct_sets, similarity, seed)
    block_counts = candidate_groups.groupBy("hub").agg(
        _block_count(F.sum("load"), similarity).alias("blocks")
    )
    large_groups = write_staging_table(
        block_counts.filter("blocks > 1"), "large-circles"
    )
    components = merge_components(
        known_edges,
        write_staging_table(_hub_tiles(candidate_groups, large_groups), "tiles"),
    )
    if large_groups.isEmpty():
        return components

    labelled = join_lookup(candidate_groups, large_groups, ["hub"], "left_semi").join(
        components, "doc_id", "left"
    )
    labelled = write_staging_table(
        labelled.withColumn("component", F.coalesce("component", "doc_id")),
        "large-circle-members",
    )
    loads = labelled.groupBy("hub", "component").agg(F.sum("load").alias("load"))
    largest_components = loads.groupBy("hub").agg(
        F.max(F.struct("load", "component"))["component"].alias("main")
    )
    members = join_lookup(
        labelled, write_staging_table(largest_components, "main-groups"), ["hub"]
    )
    unresolved = _unresolved_groups(
        members.withColumn("settled", F.expr("component = main")), similarity
    )
    max_unresolved_blocks, n_remaining = unresolved.agg(
        F.max("open"), F.count_distinct("doc_id")
    ).first()
    if not n_remaining:
        return components
    if (
        max_unresolved_blocks <= _MOST_OPEN_BLOCKS
        or n_remaining
        >= _WORTHWHILE_SHARE * distinct_sets.select("doc_id").distinct().count()
    ):
        return merge_components(
            components, write_staging_table(_unresolved_tiles(unresolved), "tiles")
        )
    ids = write_staging_table(unresolved.select("doc_id").distinct(), "unsettled-ids")
    remaining = (
        write_staging_table(selective_join(df, ids, "doc_id", "left_semi"), "unsettled")
        for df in (docs, distinct_sets)
    )
    return _find_components(*remaining, components, similarity, seed + 1)


def _split_exact_duplicates(fingerprints: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the row with the smallest id for each distinct set, and ``doc_id, original_id`` for its duplicates."""
    valid_sets = fingerprints.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    dedup_keys = ["member", "check", "n_shingles"]
    deduplicated = valid_sets.groupBy(*dedup_keys).agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
    )
    distinct_sets = write_staging_table(deduplicated, "distinct-sets")
    duplicated_sets = distinct_sets.filter("copies > 1").select(
        *dedup_keys, F.col("doc_id").alias("original_id")
    )
    duplicates = join_lookup(valid_sets, duplicated_sets, dedup_keys, "inner").filter(
        "doc_id != original_id"
    )
    return distinct_sets, duplicates.select("doc_id", "original_id")


def find_similar_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id`` per row, labelling each connected component with its smallest id.

    The full text is tokenised on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle width forms
    one shingle. A null or blank text has no shingles and matches nothing. The similarity threshold is inclusive.
    Rows that share an id each produce an output row, and all their matches count for that id.
    A row with a null id matches nothing and has a null component. Other columns are ignored.
    """
    similarity.ratio()
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    fingerprints = _fingerprint_shingle_sets(docs, similarity.width)
    distinct_sets, duplicates = _split_exact_duplicates(fingerprints)
    components = _find_components(docs, distinct_sets, duplicates, similarity)
    labelled = fingerprints.join(broadcast_if_small(components), "doc_id", "left")
    return labelled.select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return similar distinct sets (``doc_id, other_id, similarity``) and exact duplicates (``doc_id, original_id``).

    Each set is identified by its smallest document id, and ``doc_id`` is the smaller id of a pair. Nulls, blank texts
    and duplicate ids are handled as in :func:`find_similar_groups`. A cluster of n near-duplicates produces up to
    n * n / 2 pairs, so prefer that function when group membership is enough.
    """
    similarity.ratio()
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    distinct_sets, duplicates = _split_exact_duplicates(
        _fingerprint_shingle_sets(docs, similarity.width)
    )
    members = _build_candidate_groups(docs, distinct_sets, similarity).withColumn(
        "settled", F.lit(False)
    )
    tiles = write_staging_table(
        _unresolved_tiles(_unresolved_groups(members, similarity)), "tiles"
    )
    edges = _compare(
        docs,
        tiles,
        similarity,
        _all_edges,
        "doc_id bigint, other_id bigint, similarity double",
    )
    return edges.distinct(), duplicates.distinct()


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each group from :func:`find_similar_groups`, preserving all columns.

    If several rows share that id, only one is kept. All rows with a null id are kept.
    """
    is_representative = F.col("doc_id") == F.col("component_id")
    by_id = (
        find_similar_groups(docs, similarity)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id", is_representative.alias("stays"))
        .count()
    )
    duplicate_ids = write_staging_table(
        by_id.filter("NOT stays OR count > 1"), "surplus-ids"
    )
    join_key = temp_column_name("id")
    keyed_docs = docs.withColumn(join_key, F.col("doc_id").cast("long"))
    unique_docs = selective_join(
        keyed_docs,
        duplicate_ids.select(F.col("doc_id").alias(join_key)),
        join_key,
        "left_anti",
    ).drop(join_key)
    tied_ids = duplicate_ids.filter("stays").select(F.col("doc_id").alias(join_key))
    if tied_ids.isEmpty():
        return unique_docs
    tied_docs = selective_join(keyed_docs, tied_ids, join_key, "left_semi").drop(
        join_key
    )
    by_id = tied_docs.select("doc_id", F.struct("*").alias("row")).groupBy("doc_id")
    deduplicated = by_id.agg(F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row"))
    return unique_docs.union(deduplicated.select("row.*"))
