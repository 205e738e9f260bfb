"""Approximate nearest neighbour search by cosine similarity, using multiprobe cross-polytope LSH with exact reranking.

Vectors are DataFrames with ``vec_id`` and ``embedding`` columns. Rows with a null id are excluded, as are vectors that
are null, empty, all zero or contain a null or non-finite component. Shorter vectors are zero-padded. For duplicate ids,
the nearest row is used. Other columns are ignored, and an empty table yields no neighbours.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidegauge.cluster import write_staging_table
from tidegauge.functions.common import is_finite
from tidegauge.llm.arrays import list_parent_indices, positions_in_list, runs
from tidegauge.llm.batches import map_batches
from tidegauge.llm.cross_polytope import CrossPolytopeLSH
from tidegauge.llm.sampling import sample_by_lowest_hash
from tidegauge.operators.lookup import broadcast_if_small, join_lookup

_MAX_BATCH_VECTORS = 1024
_MAX_BATCH_CELLS = 1 << 20
_ROUNDING_TOLERANCE = 1e-9
_MATCHES_SCHEMA = "query_id bigint, vec_id bigint, score double"


class VectorIndex(NamedTuple):
    """LSH index of ``size`` vectors. ``rows`` has ``vec_id, embedding, buckets``, with one bucket per hash table."""

    rows: DataFrame
    size: int
    family: CrossPolytopeLSH


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    all_finite = F.forall(
        "embedding", lambda value: F.coalesce(is_finite(value), F.lit(False))
    )
    is_valid = (
        F.isnotnull("vec_id")
        & all_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return vectors.select(F.col("vec_id").cast("long"), "embedding").filter(is_valid)


def _to_scaled_matrix(column: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Return a float64 matrix with each vector scaled by a power of two, keeping cosines exact and squares finite."""
    embeddings = (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    sizes = embeddings.value_lengths().to_numpy()
    if sizes.max(initial=0) > dimension:
        raise ValueError(
            f"a query has {sizes.max()} components, but the index has {dimension}"
        )
    matrix = np.zeros((len(sizes), dimension))
    matrix[list_parent_indices(sizes), positions_in_list(sizes)] = (
        embeddings.flatten().to_numpy()
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _split_batches(
    batches: Iterator[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, max_rows)
        for batch in batches
        for start in range(0, len(batch), max_rows)
    )


def _with_buckets(
    vectors: DataFrame, family: CrossPolytopeLSH, probes: int
) -> DataFrame:
    batch_size = max(
        min(_MAX_BATCH_VECTORS, _MAX_BATCH_CELLS // (probes * family.tables)), 1
    )

    def hash_vectors(batches: Iterator[pa.RecordBatch]):
        for batch in _split_batches(batches, batch_size):
            buckets = family.probes(
                _to_scaled_matrix(batch["embedding"], family.dimension), probes
            )
            bucket_lists = pa.FixedSizeListArray.from_arrays(
                buckets.ravel(), buckets[0].size
            )
            yield batch["vec_id"], batch["embedding"], bucket_lists

    embedding_type = vectors.schema["embedding"].dataType.simpleString()
    return map_batches(
        vectors,
        hash_vectors,
        f"vec_id bigint, embedding {embedding_type}, buckets array<bigint>",
    )


def build_index(
    vectors: DataFrame, tables: int = 8, bucket_rows: int = 512, seed: int = 0
) -> VectorIndex:
    """Build an LSH index with ``tables`` hash tables, sized for an average of ``bucket_rows`` vectors per bucket."""
    if tables < 1 or bucket_rows < 1:
        raise ValueError("tables and bucket_rows must be 1 or more")
    vectors = _filter_valid_vectors(vectors)
    size, dimension = vectors.agg(F.count("*"), F.max(F.size("embedding"))).first()
    family = CrossPolytopeLSH(
        dimension or 1, tables, (size // bucket_rows).bit_length(), seed
    )
    return VectorIndex(
        write_staging_table(_with_buckets(vectors, family, 1), "vector-index"),
        size,
        family,
    )


def _rerank(
    queries: pa.Table, candidates: pa.Table, k: int, dimension: int
) -> pa.Table:
    """Return the ``k`` nearest ids in ``candidates`` for each query.

    A matrix product selects a shortlist. Its rounding depends on a vector's position in the matrix, so shortlisted
    pairs are rescored individually to give each pair the same score in every task.
    """
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = candidates["vec_id"].to_numpy()
    left = _to_scaled_matrix(queries["embedding"], dimension)
    right = _to_scaled_matrix(candidates["embedding"], dimension)
    left_norms = np.sqrt((left * left).sum(axis=1))
    right_norms = np.sqrt((right * right).sum(axis=1))
    approx_scores = (left / left_norms[:, None]) @ (right / right_norms[:, None]).T
    approx_scores[query_ids[:, None] == vec_ids] = -np.inf
    shortlist_size = min(k + len(vec_ids) - len(np.unique(vec_ids)), len(vec_ids))
    cutoff = (
        np.partition(approx_scores, -shortlist_size, axis=1)[:, [-shortlist_size]]
        if approx_scores.size
        else -1
    )
    query_idx, vec_idx = np.nonzero(
        approx_scores >= np.maximum(cutoff, -1) - _ROUNDING_TOLERANCE
    )

    scores = np.empty(len(query_idx))
    chunk_size = max(_MAX_BATCH_CELLS // dimension, 1)
    for chunk in (
        slice(start, start + chunk_size)
        for start in range(0, len(query_idx), chunk_size)
    ):
        scores[chunk] = (left[query_idx[chunk]] * right[vec_idx[chunk]]).sum(axis=1)
    scores /= left_norms[query_idx] * right_norms[vec_idx]
    return _top_k_per_query(
        pa.table(
            {
                "query_id": query_ids[query_idx],
                "vec_id": vec_ids[vec_idx],
                "score": scores,
            }
        ),
        k,
    )


def _top_k_per_query(pairs: pa.Table, k: int) -> pa.Table:
    best = pairs.group_by(["query_id", "vec_id"], use_threads=False).aggregate(
        [("score", "max")]
    )
    best = best.rename_columns({"score_max": "score"}).select(pairs.column_names)
    best = best.sort_by(
        [("query_id", "ascending"), ("score", "descending"), ("vec_id", "ascending")]
    )
    return best.filter(positions_in_list(runs(best["query_id"].to_numpy())[1]) < k)


def _rank_matches(matches: DataFrame, k: int) -> DataFrame:
    best = matches.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        best.withColumn("rank", rank)
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _match_buckets(
    probes: DataFrame, rows: DataFrame, k: int, dimension: int, tile_rows: int
) -> DataFrame:
    """Find the top matches per bucket. Skewed buckets are salted on both sides into tiles of about ``tile_rows``."""
    probes, rows = (
        df.select("vec_id", "embedding", F.explode("buckets").alias("bucket"))
        for df in (probes, rows)
    )

    def count_splits(is_probe: bool) -> Column:
        return F.greatest(
            F.ceil(F.count_if(F.col("is_probe") == is_probe) / tile_rows), F.lit(1)
        )

    combined = probes.select("bucket", F.lit(True).alias("is_probe")).union(
        rows.select("bucket", F.lit(False))
    )
    split_counts = combined.groupBy("bucket").agg(
        count_splits(True).alias("probe_part"), count_splits(False).alias("row_part")
    )
    skewed_buckets = write_staging_table(
        split_counts.filter("probe_part > 1 OR row_part > 1"), "crowded-buckets"
    )

    def group_by_tile(df: DataFrame, salt_col: str, other_salt_col: str):
        with_splits = join_lookup(df, skewed_buckets, ["bucket"]).fillna(
            {salt_col: 1, other_salt_col: 1}
        )
        salted = with_splits.withColumn(
            salt_col, F.pmod(F.xxhash64("vec_id"), salt_col)
        )
        replicated = salted.withColumn(
            other_salt_col, F.explode(F.sequence(F.lit(0), F.col(other_salt_col) - 1))
        )
        return replicated.groupBy("bucket", "probe_part", "row_part")

    cogrouped = group_by_tile(probes, "probe_part", "row_part").cogroup(
        group_by_tile(rows, "row_part", "probe_part")
    )
    return cogrouped.applyInArrow(
        lambda queries, candidates: _rerank(queries, candidates, k, dimension),
        _MATCHES_SCHEMA,
    )


def exact_neighbours(
    index: VectorIndex, queries: DataFrame, k: int = 5, tile_rows: int = 1024
) -> DataFrame:
    """Find exact neighbours by tiled brute-force search. The output schema matches :func:`search`."""
    queries, rows = (
        df.withColumn("buckets", F.array(F.lit(0)))
        for df in (_filter_valid_vectors(queries), index.rows)
    )
    return _rank_matches(
        _match_buckets(queries, rows, k, index.family.dimension, tile_rows), k
    )


def probes_for_recall(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    recall: float,
    sample_size: int = 256,
) -> int:
    """Return the minimum probes per table that reach the target ``recall`` at ``k`` on ``sample_size`` queries.

    Queries are sampled by hash, and their exact neighbours are computed in a single pass over the index.
    """
    family = index.family
    sample = sample_by_lowest_hash(
        _filter_valid_vectors(queries), F.xxhash64("vec_id", "embedding"), sample_size
    ).toArrow()
    sample = sample.take(np.unique(sample["vec_id"].to_numpy(), return_index=True)[1])

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_k = []
        for batch in _split_batches(batches, 4 * _MAX_BATCH_VECTORS):
            top_k = [
                _top_k_per_query(
                    pa.concat_tables(
                        [*top_k, _rerank(sample, pa.table(batch), k, family.dimension)]
                    ),
                    k,
                )
            ]
        return iter(top_k[0].to_batches() if top_k else [])

    ground_truth = _rank_matches(
        index.rows.drop("buckets").mapInArrow(search_partition, _MATCHES_SCHEMA), k
    )
    with_buckets = (
        index.rows.join(F.broadcast(ground_truth), "vec_id")
        .groupBy("query_id", "vec_id")
        .agg(F.min("buckets"))
    )
    if not (pairs := with_buckets.collect()):
        return 1
    query_idx = np.searchsorted(
        sample["vec_id"].to_numpy(), [pair[0] for pair in pairs]
    )
    target_buckets = np.array([pair[2] for pair in pairs])
    vectors = _to_scaled_matrix(sample["embedding"], family.dimension)

    probes_needed = np.full(len(pairs), np.inf)
    depth = 16
    while (
        min_probes := np.quantile(probes_needed, recall, method="inverted_cdf")
    ) == np.inf:
        missed = np.flatnonzero(probes_needed == np.inf)
        for chunk in np.array_split(
            missed,
            min(
                len(missed) * depth * family.tables // _MAX_BATCH_CELLS + 1, len(missed)
            ),
        ):
            hits = (
                family.probes(vectors[query_idx[chunk]], depth)
                == target_buckets[chunk, :, None]
            ).any(axis=1)
            probes_needed[chunk] = np.where(
                hits.any(axis=1), hits.argmax(axis=1) + 1, np.inf
            )
        depth *= 4
    return int(min_probes)


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 5,
    recall: float = 0.97,
    probes: int | None = None,
    tile_rows: int = 1024,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's ``k`` approximate neighbours, excluding its own id.

    ``score`` is the double-precision cosine similarity of the original vectors. Ranks start at 1, with ties broken by
    the smaller id. Each query searches ``probes`` buckets per table; by default, this is tuned to reach ``recall``.
    Queries with fewer than ``k`` matches fall back to exact search.
    """
    if (
        k < 1
        or not 0 < recall <= 1
        or tile_rows < 1
        or (probes is not None and probes < 1)
    ):
        raise ValueError(
            "k, probes and tile_rows must be 1 or more, and recall above 0 and at most 1"
        )
    queries = queries.filter(F.lit(index.size > 0))
    probes = probes or probes_for_recall(index, queries, k, recall)
    hashed_queries = write_staging_table(
        _with_buckets(_filter_valid_vectors(queries), index.family, probes), "probes"
    )
    matches = write_staging_table(
        _rank_matches(
            _match_buckets(
                hashed_queries, index.rows, k, index.family.dimension, tile_rows
            ),
            k,
        ),
        "neighbours",
    )

    complete_ids = broadcast_if_small(
        matches.filter(F.col("rank") == k).select("query_id")
    )
    fallback_queries = hashed_queries.join(
        complete_ids.withColumnRenamed("query_id", "vec_id"), "vec_id", "left_anti"
    )
    if fallback_queries.isEmpty():
        return matches
    return matches.join(complete_ids, "query_id", "left_semi").unionByName(
        exact_neighbours(index, fallback_queries, k, tile_rows)
    )
