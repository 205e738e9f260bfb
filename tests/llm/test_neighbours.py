import numpy as np
import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, make_df, to_sorted_tuples
from tidegauge.llm.cross_polytope import CrossPolytopeLSH, hadamard
from tidegauge.llm.neighbours import build_index, exact_neighbours, search

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force(vectors: dict[int, np.ndarray], query_ids, k: int = 5) -> list[tuple]:
    unit_vectors = {
        vec_id: np.array(vector) / np.linalg.norm(vector)
        for vec_id, vector in vectors.items()
    }
    results = []
    for query_id in query_ids:
        ranked = sorted(
            (-round(unit_vectors[query_id] @ vector, 13), vec_id)
            for vec_id, vector in unit_vectors.items()
            if vec_id != query_id
        )
        results += [
            (query_id, rank + 1, vec_id, -float(score))
            for rank, (score, vec_id) in enumerate(ranked[:k])
        ]
    return results


def compute_recall(actual: list[tuple], expected: list[tuple]) -> float:
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_fast_transform_matches_hadamard_matrix():
    signs = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]
    assert hadamard(np.eye(16)) == pytest.approx(np.array(signs) / 4)


def test_probes_start_at_query_bucket_and_visit_every_bucket_once():
    lsh = CrossPolytopeLSH(6, tables=2, bits=10, seed=0)
    vectors = np.random.default_rng(17).normal(size=(20, 6))
    all_probes = lsh.probes(vectors, 5000)
    assert (np.sort(all_probes.reshape(20, -1)) == np.arange(2 * 1024)).all()
    assert (lsh.probes(4 * vectors, 1) == all_probes[:, :, :1]).all()
    assert (lsh.probes(vectors, 9) == all_probes[:, :, :9]).all()


def test_recall_is_high_and_skewed_bucket_loses_no_neighbours(spark):
    rng = np.random.default_rng(18)
    vectors = dict(
        enumerate(rng.normal(size=(3000, 24)) * rng.uniform(0.1, 9, (3000, 1)))
    )
    vectors |= {vec_id: vectors[0] for vec_id in range(0, 3000, 3)}
    vectors_df = make_df(
        spark,
        VECTORS_SCHEMA,
        [(vec_id, vector.tolist()) for vec_id, vector in vectors.items()],
    )
    index = build_index(vectors_df, bucket_rows=16)
    queries = vectors_df.filter("vec_id % 25 = 0")
    expected = brute_force(vectors, range(0, 3000, 25))

    actual = to_sorted_tuples(search(index, queries, tile_rows=32))

    assert (
        len(actual) == len(expected)
        and compute_recall(actual, [row for row in expected if row[0] % 3]) >= 0.9
    )
    assert_same_rows(
        [row for row in actual if row[0] % 3 == 0],
        [row for row in expected if row[0] % 3 == 0],
    )
    assert_same_rows(exact_neighbours(index, queries, tile_rows=100), expected)


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (1, [-2.0]),
        (2, [0.0, 1e300]),
        (3, [0.0, -1e-300]),
        (4, [3.0, 4.0]),
        (4, [3.0, 4.0]),
    ]
    vectors = with_conflicting_columns(
        make_df(
            spark,
            VECTORS_SCHEMA,
            [*rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)],
        ),
        "score buckets",
    )
    expected = brute_force(
        {0: [1, 0], 1: [-1, 0], 2: [0, 1], 3: [0, -1], 4: [3, 4]}, range(5)
    )
    assert_same_rows(search(build_index(vectors), vectors), expected)


def test_empty_index_returns_no_neighbours(spark):
    assert (
        search(
            build_index(make_df(spark, VECTORS_SCHEMA, [])),
            make_df(spark, VECTORS_SCHEMA, [(0, [1.0, 2.0])]),
        ).collect()
        == []
    )
