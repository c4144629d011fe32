"""Approximate nearest neighbour search by inner product, using a permutation index.

Each vector is represented by a permutation (its nearest pivots in order) and added to the posting
lists of the first few. A query probes the posting lists of its own nearest pivots, computes
Spearman's footrule distance to each posting, and reranks all candidates within a radius by exact
inner product (after Amato and Savino, "Approximate similarity search using inverted files", 2008).

Posting lists and candidate lists are never truncated. The probe count and radius are tuned to a
target recall against a brute-force search over all rows for a sample of the queries.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hoplake.llm.batches import positions_within_runs
from hoplake.operators.ranking import top_per_group
from hoplake.scratch import materialize, scratch_folder, scratch_scope

_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_COGROUP_KEYS = ("pivot", "shard", "party")
_MAX_MATRIX_CELLS = 2**20
_BLOCK_BYTES = 32 * 2**20
# The permutation dominates the size of a posting, so pivot ids are stored as int16.
_MAX_PIVOTS = 2**15


@dataclass(frozen=True)
class PermutationIndex:
    """Index whose ``entries`` hold each ``vec_id``, ``vector`` and pivot permutation ``order``."""

    pivots: np.ndarray
    entries: DataFrame
    order_length: int
    files_per_vector: int
    neighbours: int

    @property
    def row_bytes(self) -> int:
        """Bytes of task memory used by one vector and its permutation."""
        return 8 * self.pivots.shape[1] + 4 * self.order_length


class SearchParams(NamedTuple):
    """The number of posting lists to probe (``files``), footrule radius and measured recall."""

    files: int
    radius: int
    recall: float


def build_index(
    vectors: DataFrame,
    neighbours: int = 20,
    order_length: int = 128,
    files_per_vector: int = 6,
    max_pivots: int = 16_384,
    vec_id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> PermutationIndex:
    """Index all valid vectors for searches that return ``neighbours`` results per query.

    Samples 2 * sqrt(n) of the n distinct vectors as pivots, up to ``max_pivots``. A row is skipped
    if its id is null, or its vector is null, zero or has a null or non-finite component. Shorter
    vectors are zero-padded, and rows are deduplicated. Ties go to the smaller id, so only the
    smallest ``neighbours`` + 1 ids of each distinct vector need to be indexed.
    """
    if max_pivots > _MAX_PIVOTS:
        raise ValueError(f"an index has at most {_MAX_PIVOTS} pivots")
    valid_vectors = _filter_valid_vectors(vectors, vec_id_col, vector_col)
    folder = scratch_folder(vectors.sparkSession, "index")
    with scratch_scope(vectors.sparkSession):
        ranked = materialize(
            top_per_group(valid_vectors, ["vector"], ["vec_id"], neighbours + 1)
        )
        distinct_vectors = ranked.where("rank_no = 1")
        vector_count, dim = distinct_vectors.agg(
            F.count("*"), F.max(F.size("vector"))
        ).first()
        pivot_count = min(math.ceil(2 * math.sqrt(vector_count)), max_pivots)
        sample = (
            distinct_vectors.orderBy(F.xxhash64("vector")).limit(pivot_count).toArrow()
        )
        pivots = _normalize_vectors(_to_padded_matrix(sample["vector"], dim or 1))
        order_length = min(order_length, len(pivots))
        permutation = _pivot_permutation(ranked, pivots, order_length).alias("order")
        entries = materialize(ranked.select("vec_id", "vector", permutation), folder)
    return PermutationIndex(pivots, entries, order_length, files_per_vector, neighbours)


def tune_search_params(
    index: PermutationIndex,
    queries: DataFrame,
    target_recall: float = 0.96,
    sample_size: int = 200,
    vec_id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> SearchParams:
    """Find the smallest probe count and radius that reach ``target_recall`` on a query sample.

    The allowed recall loss is split evenly between the probe count and the radius.
    """
    valid_queries = _filter_valid_vectors(queries, vec_id_col, vector_col)
    distinct_queries = valid_queries.groupBy("vector").agg(
        F.min("vec_id").alias("vec_id")
    )
    sample = (
        distinct_queries.orderBy(F.xxhash64("vec_id", "vector"))
        .limit(sample_size)
        .toArrow()
    )
    query_ids = sample["vec_id"].to_numpy()
    query_vectors = _to_padded_matrix(sample["vector"], index.pivots.shape[1])
    ground_truth = _brute_force_search(index, query_ids, query_vectors).toArrow()
    if not len(ground_truth):
        return SearchParams(len(index.pivots), index.order_length**2, 1.0)

    query_perms = _nearest_pivots(query_vectors, index.pivots, len(index.pivots))
    neighbour_perms = _to_padded_matrix(
        ground_truth["order"], index.order_length, np.int32
    )
    ranks = np.argsort(query_perms)[
        ground_truth["query"].to_numpy()[:, None], neighbour_perms
    ]
    required_probes = ranks[:, : index.files_per_vector].min(1) + 1
    rank_diffs = np.minimum(ranks, index.order_length) - np.arange(index.order_length)
    required_params = np.column_stack([required_probes, np.abs(rank_diffs).sum(1)])
    thresholds = np.quantile(
        required_params, (1 + target_recall) / 2, axis=0, method="higher"
    )
    return SearchParams(
        *map(int, thresholds), float((required_params <= thresholds).all(1).mean())
    )


def search(
    index: PermutationIndex,
    queries: DataFrame,
    params: SearchParams,
    block_rows: int | None = None,
    vec_id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and exact ``score`` of valid queries' neighbours.

    A query never matches its own id. Queries with too few results under ``params`` are retried
    exhaustively, so each gets the full count, or all other rows if there are fewer. Postings and
    queries are cogrouped in blocks of about ``block_rows``, which doesn't affect the result. Each
    side is replicated once per block of the other, so by default a block is as large as 32 MB.
    """
    block_rows = block_rows or math.ceil(_BLOCK_BYTES / index.row_bytes)
    valid_queries = materialize(
        _filter_valid_vectors(queries, vec_id_col, vector_col).withColumnRenamed(
            "vec_id", "query_id"
        )
    )
    matches = materialize(
        _probe_posting_lists(index, valid_queries, params, block_rows)
    )
    complete_ids = matches.where(F.col("rank") == index.neighbours).select("query_id")
    incomplete_queries = materialize(
        valid_queries.join(complete_ids, "query_id", "left_anti")
    )
    if incomplete_queries.isEmpty():
        return matches
    exhaustive_params = SearchParams(len(index.pivots), index.order_length**2, 1.0)
    retry_matches = _probe_posting_lists(
        index, incomplete_queries, exhaustive_params, block_rows
    )
    return matches.join(incomplete_queries, "query_id", "left_anti").unionByName(
        retry_matches
    )


def _probe_posting_lists(
    index: PermutationIndex, queries: DataFrame, params: SearchParams, block_rows: int
) -> DataFrame:
    """Search each posting block (``shard``) with each query block (``party``) to avoid hot keys."""
    permutation = _pivot_permutation(
        queries, index.pivots, max(index.order_length, params.files)
    )
    probes = _assign_posting_lists(
        materialize(queries.withColumn("order", permutation)), params.files
    )
    probes = probes.withColumn("order", F.slice("order", 1, index.order_length))
    postings = _assign_posting_lists(index.entries, index.files_per_vector)

    def count_blocks(df: DataFrame, block_col: str) -> DataFrame:
        return df.groupBy("pivot").agg(
            F.ceil(F.count("*") / block_rows).alias(f"{block_col}_count")
        )

    # Safe to broadcast: one row per pivot, so at most ``max_pivots`` rows.
    block_counts = count_blocks(postings, "shard").join(
        count_blocks(probes, "party"), "pivot"
    )
    block_counts = F.broadcast(materialize(block_counts))

    def group_by_block_pair(
        df: DataFrame, id_col: str, block_col: str, other_block_col: str
    ) -> GroupedData:
        return (
            df.join(block_counts, "pivot")
            .withColumn(
                block_col,
                F.pmod(F.xxhash64(id_col, "vector"), F.col(f"{block_col}_count")),
            )
            .withColumn(
                other_block_col,
                F.explode(F.sequence(F.lit(0), F.col(f"{other_block_col}_count") - 1)),
            )
            .select(*_COGROUP_KEYS, id_col, "vector", "order")
            .groupBy(*_COGROUP_KEYS)
        )

    rerank = _make_reranker(
        *index.pivots.shape, index.order_length, params.radius, index.neighbours
    )
    matches = (
        group_by_block_pair(postings, "vec_id", "shard", "party")
        .cogroup(group_by_block_pair(probes, "query_id", "party", "shard"))
        .applyInArrow(rerank, from_arrow_schema(_MATCH_SCHEMA))
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    ranked = top_per_group(
        matches, ["query_id"], [F.desc("score"), "vec_id"], index.neighbours
    )
    return ranked.select("query_id", F.col("rank_no").alias("rank"), "vec_id", "score")


def _make_reranker(
    pivot_count: int, dim: int, order_length: int, radius: int, k: int
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build a function that returns each query's top ``k`` postings within the footrule radius."""

    def rerank(postings: pa.Table, queries: pa.Table) -> pa.Table:
        ids = postings["vec_id"].to_numpy()
        vectors = _to_padded_matrix(postings["vector"], dim)
        posting_perms = _to_padded_matrix(postings["order"], order_length, np.int32)
        matches = []
        for batch in queries.to_batches(
            max(_MAX_MATRIX_CELLS // max(len(ids), pivot_count), 1)
        ):
            query_ids = batch["query_id"].to_numpy()
            query_vectors = _to_padded_matrix(batch["vector"], dim)
            query_perms = _to_padded_matrix(batch["order"], order_length, np.int32)
            is_candidate = (
                _footrule_distances(query_perms, posting_perms, pivot_count) <= radius
            )
            query_idx, vector_idx = np.nonzero(
                is_candidate & (query_ids[:, None] != ids)
            )
            scores = _inner_products(query_vectors, query_idx, vectors, vector_idx)
            candidates = pa.record_batch(
                [query_ids[query_idx], ids[vector_idx], scores], _MATCH_SCHEMA
            )
            matches.append(
                candidates.take(_top_k_per_query(query_idx, scores, ids[vector_idx], k))
            )
        return pa.Table.from_batches(matches, _MATCH_SCHEMA)

    return rerank


def _brute_force_search(
    index: PermutationIndex, query_ids: np.ndarray, query_vectors: np.ndarray
) -> DataFrame:
    """Return a few queries' exact neighbours with their ``order``, keyed by ``query`` position."""
    k = index.neighbours

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["vec_id"].to_numpy()
            is_not_self = query_ids[:, None] != ids
            scores = np.where(
                is_not_self,
                query_vectors
                @ _to_padded_matrix(batch["vector"], query_vectors.shape[1]).T,
                -np.inf,
            )
            kth_scores = np.sort(scores)[:, -k:][:, :1]
            query_idx, vector_idx = np.nonzero(is_not_self & (scores >= kth_scores))
            top_k = _top_k_per_query(
                query_idx, scores[query_idx, vector_idx], ids[vector_idx], k
            )
            matches = batch.select(["vec_id", "order"]).take(vector_idx[top_k])
            matches = matches.append_column("query", pa.array(query_idx[top_k]))
            yield matches.append_column(
                "score", pa.array(scores[query_idx, vector_idx][top_k])
            )

    schema = "vec_id long, order array<short>, query long, score double"
    candidates = index.entries.mapInArrow(scan, schema)
    return top_per_group(candidates, ["query"], [F.desc("score"), "vec_id"], k)


def _filter_valid_vectors(df: DataFrame, vec_id_col: str, vector_col: str) -> DataFrame:
    vectors = df.select(
        F.col(vec_id_col).cast("long").alias("vec_id"),
        F.col(vector_col).alias("vector"),
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("vector", lambda value: value != 0)
    return vectors.where(
        F.col("vec_id").isNotNull() & is_finite & is_nonzero
    ).distinct()


def _assign_posting_lists(df: DataFrame, list_count: int) -> DataFrame:
    return df.withColumn("pivot", F.explode(F.slice("order", 1, list_count)))


def _pivot_permutation(df: DataFrame, pivots: np.ndarray, length: int) -> Column:
    broadcast_pivots = df.sparkSession.sparkContext.broadcast(pivots)

    @F.arrow_udf("array<short>")
    def nearest_pivots(vectors: pa.Array) -> pa.Array:
        perms = _nearest_pivots(
            _to_padded_matrix(vectors, broadcast_pivots.value.shape[1]),
            broadcast_pivots.value,
            length,
        )
        offsets = np.arange(len(vectors) + 1, dtype=np.int32) * perms.shape[1]
        return pa.ListArray.from_arrays(offsets, perms.ravel())

    return nearest_pivots("vector")


def _nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, length: int) -> np.ndarray:
    perms = []
    for chunk in np.array_split(
        vectors, len(vectors) * len(pivots) // _MAX_MATRIX_CELLS + 1
    ):
        distances = -_normalize_vectors(chunk) @ pivots.T
        nearest = np.argpartition(distances, length - 1)[:, :length]
        sort_idx = np.argsort(np.take_along_axis(distances, nearest, 1))
        perms.append(np.take_along_axis(nearest, sort_idx, 1).astype(np.int16))
    return np.vstack(perms)


def _footrule_distances(
    query_perms: np.ndarray, posting_perms: np.ndarray, pivot_count: int
) -> np.ndarray:
    """Return a query-by-posting matrix of absolute rank differences, summed over posting pivots.

    A pivot missing from the query's permutation is ranked just past its end.
    """
    query_count, length = query_perms.shape
    query_ranks = np.full(
        (pivot_count, query_count), length, np.min_scalar_type(-(length**2) - 1)
    )
    query_ranks[query_perms, np.arange(query_count)[:, None]] = np.arange(length)
    distances = np.zeros((len(posting_perms), query_count), query_ranks.dtype)
    for rank, pivots in enumerate(posting_perms.T):
        distances += np.abs(query_ranks.take(pivots, axis=0) - rank)
    return distances.T


def _inner_products(
    left: np.ndarray, left_idx: np.ndarray, right: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute inner products pair by pair, so that identical vectors tie exactly across blocks."""
    chunks = np.array_split(
        np.arange(len(left_idx)), len(left_idx) * left.shape[1] // _MAX_MATRIX_CELLS + 1
    )
    return np.concatenate(
        [(left[left_idx[chunk]] * right[right_idx[chunk]]).sum(1) for chunk in chunks]
    )


def _top_k_per_query(
    query_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int
) -> np.ndarray:
    return np.lexsort((ids, -scores, query_idx))[
        positions_within_runs(np.bincount(query_idx)) < k
    ]


def _to_padded_matrix(
    lists: pa.Array | pa.ChunkedArray, width: int, dtype: type = np.float64
) -> np.ndarray:
    """Stack lists as rows, zero-padded or cut to ``width`` (the excess would multiply zeros)."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    lengths = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lists), lengths.max(initial=width)), dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix[:, :width]


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    norms = np.hypot.reduce(vectors, axis=1, keepdims=True, initial=0)
    return vectors / np.where(norms > 0, norms, 1)
