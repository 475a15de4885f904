"""Centroid clustering in exact integer arithmetic, with stored dot products.

Every vector keeps its dot product with every centroid. When the centroids
move, a product changes only by the components in which its centroid moved, so
each round adds those changes and looks for the nearest centroid anew. As all
numbers are integers, the stored products never drift.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketroad.llm.arrow import map_batches
from marketroad.session import remove_own_folder, run_dir

SIZE = 64
SCALE = 256
CLUSTERS = 40
ROUNDS = 5
SEED = 2
#: Scaled components below this in size keep squared distances of 64 components within 64 bits.
LARGEST = 1 << 27


def scaled_vectors(vectors: DataFrame, id_col: str, vector_col: str, size: int = SIZE, scale: int = SCALE) -> DataFrame:
    """``id_col`` and ``vector``, the components times ``scale`` rounded down to integers.

    Left out are vectors that don't have exactly ``size`` components or have one
    that is NULL, not finite or too large for exact distances.
    """
    numbers = F.transform(F.col(f"`{vector_col}`"), lambda x: F.floor(x.cast("double") * scale))
    fits = F.forall(
        F.col(f"`{vector_col}`"),
        lambda x: F.coalesce(~F.isnan(x) & (F.abs(x.cast("double")) < LARGEST / scale), F.lit(False)),
    )
    kept = vectors.where((F.size(f"`{vector_col}`") == size) & fits)
    return kept.select(F.col(f"`{id_col}`"), numbers.cast("array<int>").alias("vector"))


def first_centroids(vectors: DataFrame, id_col: str, clusters: int = CLUSTERS, seed: int = SEED) -> np.ndarray:
    """The vectors whose ids have the smallest hashes, in the order of their hashes."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(f"`{id_col}`").cast("string"), F.lit(""))), 256)
    rows = vectors.select(order.alias("h"), "vector").orderBy("h", "vector").limit(clusters).collect()
    return np.array([row["vector"] for row in rows], np.int64)


def _matrix(column: pa.Array, rows: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(rows, -1).astype(np.int64)


def _assigned(vectors: DataFrame, centroids: np.ndarray, moves: np.ndarray, id_col: str) -> DataFrame:
    """``vectors`` with their ``products`` after ``moves``, and the nearest of ``centroids``."""
    norms = (centroids**2).sum(1)
    moved = [np.flatnonzero(move) for move in moves]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            x = _matrix(batch.column(1), batch.num_rows)
            if batch.num_columns > 2:
                products = _matrix(batch.column(2), batch.num_rows)
            else:
                products = np.zeros((len(x), len(centroids)), np.int64)
            for c, at in enumerate(moved):
                if len(at):
                    products[:, c] += x[:, at] @ moves[c, at]
            distances = (x**2).sum(1)[:, None] - 2 * products + norms
            nearest = distances.argmin(1)  # the first of equally near ones
            edges = pa.array(np.arange(len(x) + 1, dtype=np.int32) * len(centroids))
            yield [
                batch.column(0), batch.column(1), pa.ListArray.from_arrays(edges, pa.array(products.ravel())),
                nearest, distances[np.arange(len(x)), nearest],
            ]

    kind = vectors.schema[id_col].dataType.simpleString()
    return map_batches(vectors, run, f"`{id_col}` {kind}, vector array<int>, products array<long>, cluster int, distance long")


def cluster_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    size: int = SIZE,
    scale: int = SCALE,
    clusters: int = CLUSTERS,
    rounds: int = ROUNDS,
    seed: int = SEED,
) -> tuple[DataFrame, np.ndarray]:
    """The nearest centroid of every vector, and the centroids, after ``rounds`` moves.

    Returns ``id_col``, ``cluster`` and ``distance`` (squared, in scaled units)
    for each vector that :func:`scaled_vectors` keeps. A centroid moves to the
    mean of its vectors, rounded down in each component; one without vectors
    stays. With fewer vectors than ``clusters`` there are fewer centroids, and
    none for an empty table. Vectors with equal or NULL ids are vectors of their own.
    """
    spark = vectors.sparkSession
    folder = run_dir(spark, "clusters")
    table = os.path.join(folder, "vectors")
    scaled_vectors(vectors, id_col, vector_col, size, scale).write.parquet(table)
    centroids = first_centroids(spark.read.parquet(table), id_col, clusters, seed)
    if not len(centroids):
        kind = vectors.schema[id_col].dataType.simpleString()
        return spark.createDataFrame([], f"`{id_col}` {kind}, cluster int, distance long"), centroids
    moves = centroids
    for done in range(rounds + 1):
        state = os.path.join(folder, f"round-{done}")
        _assigned(spark.read.parquet(table), centroids, moves, id_col).write.parquet(state)
        remove_own_folder(spark, table)  # its vectors went on into the new table
        table = state
        if done < rounds:
            sums = [F.sum(F.col("vector")[i].cast("long")).alias(f"s{i}") for i in range(size)]
            rows = spark.read.parquet(table).groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), *sums)
            new = centroids.copy()
            for row in rows.collect():  # one row for each centroid
                new[row["cluster"]] = [row[f"s{i}"] // row["n"] for i in range(size)]
            centroids, moves = new, new - centroids
    return spark.read.parquet(table).select(f"`{id_col}`", "cluster", "distance"), centroids
