"""Tests comparing the permutation index with brute-force nearest neighbour search."""

import math
from collections import defaultdict

import numpy as np
import pytest

from hoplake.llm import queries
from hoplake.llm.neighbours import SearchParams, build_index, search, tune_search_params
from tests.llm.corpus import read_parquet_rows, table, add_conflicting_columns

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>"


def find_exact_neighbours(vectors, query_id, k=20):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float64)
    scores = (matrix * np.array(vectors[query_id])).sum(1)
    return [ids[i] for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:k]


def collect_validated_neighbours(result_df, vectors):
    """Validate ranks, ordering and scores, then return the neighbour IDs for each query."""
    neighbours = defaultdict(list)
    for row in sorted(result_df.collect()):
        neighbours[row.query_id].append(row)
        expected_score = math.fsum(
            a * b for a, b in zip(vectors[row.query_id], vectors[row.vec_id])
        )
        assert row.rank == len(neighbours[row.query_id])
        assert row.score == pytest.approx(expected_score, rel=1e-12, abs=1e-14)
    assert all(
        rows == sorted(rows, key=lambda x: (-x.score, x.vec_id))
        for rows in neighbours.values()
    )
    return {
        query_id: [row.vec_id for row in rows] for query_id, rows in neighbours.items()
    }


def compute_recall(neighbours, vectors):
    assert all(len(ids) == 20 for ids in neighbours.values())
    return np.mean(
        [
            len({*ids} & {*find_exact_neighbours(vectors, x)}) / 20
            for x, ids in neighbours.items()
        ]
    )


def test_nearest_vectors_query_meets_recall_target(spark, large_sample_dir):
    vectors = {
        x["vec_id"]: x["embedding"]
        for x in read_parquet_rows(large_sample_dir, "embeddings")
    }
    neighbours = collect_validated_neighbours(
        queries.nearest_vectors(spark, large_sample_dir), vectors
    )
    assert set(neighbours) == {vec_id for vec_id in vectors if vec_id % 20 == 0}
    assert compute_recall(neighbours, vectors) >= 0.93


def test_probes_few_files_for_clusters_with_varying_norms_and_duplicates(
    spark, as_if_large
):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(30, 16))[rng.integers(30, size=6000)]
    points = rng.normal(centres, 0.2)
    points *= rng.uniform(0.9, 1.1, (6000, 1)) / np.linalg.norm(
        points, axis=1, keepdims=True
    )
    points[::3] = points[0]
    vectors = dict(enumerate(points.astype(np.float32).tolist()))
    vectors_df = table(spark, vectors.items(), EMBEDDING_SCHEMA)
    index = build_index(vectors_df)
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    params = tune_search_params(index, queries_df, sample_size=100)
    neighbours = collect_validated_neighbours(
        search(index, queries_df, params, block_rows=64), vectors
    )
    assert params.files < len(index.pivots) / 10
    assert compute_recall(neighbours, vectors) >= 0.93
    assert neighbours[3000] == find_exact_neighbours(vectors, 3000)


def test_handles_invalid_vectors_ties_duplicates_and_too_few_candidates(spark):
    vectors = {
        0: [1, 0],
        1: [2, 0],
        2: [2, 0],
        -20: [-1, 0],
        4: [0, 3],
        5: [2, 0],
        6: [0.5, 0],
    }
    invalid = [None, [], [0, -0.0], [1, None], [math.nan, 1], [1, -math.inf]]
    embeddings = [
        *(vectors | {6: [0.5]}).items(),
        (1, [2, 0]),
        (None, [9, 9]),
        *enumerate(invalid, 40),
    ]
    embeddings = add_conflicting_columns(
        table(spark, embeddings, EMBEDDING_SCHEMA),
        "vector",
        "order",
        "rank_no",
        "score",
    )
    index = build_index(embeddings)
    expected = {
        query_id: find_exact_neighbours(vectors, query_id) for query_id in vectors
    }
    assert (
        collect_validated_neighbours(
            search(index, embeddings, SearchParams(1, 0, 0.0)), vectors
        )
        == expected
    )


def test_rejects_max_pivots_beyond_int16_range(spark):
    with pytest.raises(ValueError, match="at most 32768 pivots"):
        build_index(table(spark, [], EMBEDDING_SCHEMA), max_pivots=40_000)


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_row_input_has_no_neighbours(spark, rows):
    vectors_df = table(spark, rows, EMBEDDING_SCHEMA)
    index = build_index(vectors_df)
    assert (
        search(index, vectors_df, tune_search_params(index, vectors_df)).collect() == []
    )
