import math

import numpy as np
import pytest

from runsieve.llm.neighbours import (
    Quantizer,
    build_index,
    select_candidates,
    find_nearest_neighbours,
)
from runsieve.sources.tables import create_local_df
from tests.llm.corpus import with_clashing_columns
from tests.support import assert_same_rows

SCHEMA = "vec_id bigint, embedding array<float>"


def test_distance_estimates_are_unbiased_with_calibrated_errors():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(2000, 48))
    queries = rng.normal(size=(20, 48))
    quantizer = Quantizer(
        np.full(48, 0.2), np.linalg.qr(rng.normal(size=(256, 48))).Q.T
    )
    codes, z_scores = quantizer.encode(vectors), []
    assert codes.words.shape == (2000, 4)
    for query, *projection in zip(queries, *quantizer.directions(queries)):
        estimates, std_errors = codes.squared_distances(*projection)
        exact = np.square(vectors - query).sum(axis=1)
        z_scores.append((estimates - exact) / std_errors)
        assert np.mean(estimates - 2.5 * std_errors <= np.sort(exact)[9]) < 0.15
    assert np.mean(z_scores) == pytest.approx(0, abs=0.1)
    assert np.std(z_scores) == pytest.approx(1, abs=0.1)


def test_recall_across_multiple_tiles_against_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 32)) * rng.uniform(0.5, 2, (3000, 1)) + 3
    vectors[::3] = vectors[0] + rng.normal(0, 0.01, (1000, 32))
    vectors = vectors.astype(np.float32).astype(np.float64)
    df = create_local_df(spark, enumerate(vectors.tolist()), SCHEMA)
    neighbours = find_nearest_neighbours(
        build_index(df), df.filter("vec_id % 5 = 0"), tile_bytes=2**17
    )
    neighbours = np.array(sorted(neighbours.collect())).reshape(600, 10, 4)

    hits = 0
    for query_id, (_, ranks, ids, scores) in zip(
        range(0, 3000, 5), neighbours.transpose(0, 2, 1)
    ):
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        assert ranks.tolist() == list(range(1, 11)) and (np.diff(scores) >= 0).all()
        assert scores == pytest.approx(distances[ids.astype(int)], rel=1e-12)
        hits += np.isin(ids, np.argsort(distances)[1:11]).sum()
    assert hits / 6000 >= 0.99


def test_select_candidates_prunes_duplicate_vectors_to_smallest_ids():
    ids = np.array([*range(1000, 0, -1), 1, 1, 2000, -3])
    vectors = np.array([[1.0, 2.0]] * 1002 + [[2.0, 1.0]] * 2)
    assert sorted(ids[select_candidates(ids, vectors, k=2)]) == [
        -3,
        1,
        1,
        1,
        2,
        3,
        2000,
    ]


def test_breaks_ties_by_smallest_id_and_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0],
    ]
    rows = [
        *((vec_id, [1.0, 1.0]) for vec_id in range(60, 10, -1)),
        *[(5, [4.0, 5.0])] * 2,
        (6, [4.0, 6.0]),
        (7, [3e38, 3e38]),
        (None, [1.0, 1.0]),
        *((-i, vector) for i, vector in enumerate(invalid_vectors)),
    ]
    df = with_clashing_columns(create_local_df(spark, rows, SCHEMA))
    index = build_index(df)
    neighbours = find_nearest_neighbours(
        index, df.filter("vec_id <= 6 OR vec_id = 12"), k=2
    )
    expected = [(5, 1, 6, 1.0), (5, 2, 11, 5.0), (6, 1, 5, 1.0), (6, 2, 5, 1.0)]
    assert_same_rows(neighbours, [*expected, (12, 1, 11, 0.0), (12, 2, 13, 0.0)])
    assert find_nearest_neighbours(index, df.filter("vec_id = 6"), k=100).count() == 53
    assert find_nearest_neighbours(index, df.limit(0)).count() == 0
