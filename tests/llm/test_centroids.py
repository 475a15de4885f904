"""Clusters with updated dot products against distances computed anew. The vectors are made up for these tests."""

import hashlib

import numpy as np
import pytest

from marketroad.llm import centroids

SIZE, CLUSTERS, ROUNDS = 6, 7, 4
SCHEMA = "id long, v array<double>, cluster string, vector int"


def expected(rows):
    """(id, cluster, squared distance) of each vector and the centroids, all distances computed in each round."""
    kept = [(i, [int(np.floor(256 * x)) for x in v]) for i, v in rows]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"3:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centres = [v for _, v in order[:CLUSTERS]]
    for done in range(ROUNDS + 1):
        near = [min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centres)) for _, v in kept]
        for k in range(len(centres) if done < ROUNDS else 0):
            own = [v for (_, v), (_, c) in zip(kept, near) if c == k]
            if own:
                centres[k] = [sum(column) // len(own) for column in zip(*own)]
    return [(i, k, distance) for (i, _), (distance, k) in zip(kept, near)], centres


def run(spark, rows):
    df = spark.createDataFrame([(i, v, "kept", 1) for i, v in rows], SCHEMA).repartition(3)
    found, centres = centroids.cluster_vectors(df, "id", "v", SIZE, clusters=CLUSTERS, rounds=ROUNDS, seed=3)
    return [tuple(row) for row in found.collect()], centres.tolist()


def in_order(rows):
    return sorted(rows, key=str)


def test_equal_to_all_distances(spark):
    rng = np.random.default_rng(1)
    rows = [(int(i), v.tolist()) for i, v in enumerate(rng.normal(size=(300, SIZE)) + rng.integers(0, 4, (300, 1)) * 2)]
    rows += [(1, rows[1][1]), (1, rows[2][1]), (None, rows[3][1]), (900, [0.0] * SIZE), (901, [-1000.5] * SIZE)]
    found, centres = run(spark, rows)
    near, direct = expected(rows)
    assert in_order(found) == in_order(near)
    assert centres == direct


def test_unusable_vectors_are_left_out(spark):
    good = [(i, [float(i)] * SIZE) for i in range(4)]  # fewer than the clusters
    bad = [None, [], [1.0], [1.0] * (SIZE + 1), [None] + [1.0] * (SIZE - 1), [float("nan")] * SIZE, [float("inf")] * SIZE, [1e30] * SIZE]
    found, centres = run(spark, good + [(100 + i, v) for i, v in enumerate(bad)])
    assert in_order(found) == in_order(expected(good)[0])
    assert len(centres) == 4


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_nothing_to_cluster(spark, rows):
    assert run(spark, rows) == ([], [])
