"""Exact k-means over integer vectors that evaluates few distances.

Every vector keeps, for each centroid, the distance it had when it was last
measured and the round of that measurement.  Since then the centroid has moved,
and the old distance less the norm of its whole displacement is a lower bound of
the new one.  The history of all centroids is kept, so the displacement is
measured directly between the two rounds; going back and forth cancels out, where
a sum of the steps would only grow.  A centroid whose bound is not above the
distance to the vector's own centroid is measured anew, exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.texts import stored

#: Vectors measured at once inside a task.
BLOCK = 2048
#: Added to every bound that decides against a measurement, for the rounding of square roots.
MARGIN = 1e-3
_STATE = "id bigint, vector array<bigint>, cluster int, distance bigint, lower array<int>, measured array<tinyint>"


def _numbers(values: np.ndarray) -> np.ndarray:
    """Integers in a form whose products and sums over a vector are exact: floats where they fit, else Python's."""
    largest = max(1, int(np.abs(values).max(initial=0)))
    return values.astype(np.float64 if values.shape[-1] * (2 * largest) ** 2 < 1 << 53 else object)


def measure(vectors: np.ndarray, cluster: np.ndarray, lower: np.ndarray, measured: np.ndarray, history: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Nearest centroid of the last round of ``history`` and squared distance to it, for each vector.

    ``lower`` and ``measured`` (one column a centroid) are brought up to date
    where something was measured; the third value is the number of distances
    evaluated.  Ties go to the smaller centroid number.
    """
    now, rows = len(history) - 1, np.arange(len(vectors))
    both = _numbers(np.concatenate((history[-1], vectors)))
    centroids, points = both[:history.shape[1]], both[history.shape[1]:]

    def squared(of: np.ndarray, to: np.ndarray) -> np.ndarray:
        apart = points[of] - centroids[to]
        return (apart * apart).sum(axis=1)

    moved = np.sqrt(((history[-1].astype(np.float64) - history) ** 2).sum(axis=2))
    own = squared(rows, cluster)
    bounds = lower - moved[measured, np.arange(history.shape[1])]
    wanted = bounds <= np.sqrt(own.astype(np.float64))[:, None] + MARGIN
    wanted[rows, cluster] = False
    of, to = np.nonzero(wanted)
    found = np.full(wanted.shape, np.inf, dtype=own.dtype)
    found[rows, cluster] = own
    found[of, to] = squared(of, to)
    wanted[rows, cluster] = True
    lower[wanted] = np.floor(np.sqrt(found[wanted].astype(np.float64)) * (1 - 1e-12))
    measured[wanted] = now
    nearest = found.argmin(axis=1)
    return nearest, found[rows, nearest], int(wanted.sum())


def cluster_vectors(vectors: DataFrame, start: Callable[[DataFrame], DataFrame], rounds: int, id_col: str = "vec_id",
                    vector_col: str = "vector") -> tuple[DataFrame, np.ndarray]:
    """Assign every vector to a centroid after ``rounds`` rounds of assignment and update.

    ``vector_col`` holds integers, all rows equally many; ``start`` picks the rows
    that are the first centroids, in order.  After each assignment a centroid
    becomes the rounded-down mean of its vectors; one without vectors stays.

    Returns one row for each input row (``id_col``, ``cluster``, ``distance``, the
    squared one) and the final centroids.  Repeated rows and rows without an id
    are vectors like any other.  An empty table gives no rows and no centroids.
    Other columns are not read.  Only centroids and their sums reach the driver.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    first = [r["vector"] for r in start(vectors).select(F.col(vector_col).alias("vector")).collect()]
    if not first:
        return rows.select(F.col("id").alias(id_col), F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance")).limit(0), np.zeros((0, 0), dtype=np.int64)
    history, k = np.array([first], dtype=np.int64), len(first)
    state = rows.select("id", "vector", F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance"),
                        F.array_repeat(F.lit(-1), k).alias("lower"), F.array_repeat(F.lit(0).cast("tinyint"), k).alias("measured"))
    for r in range(rounds + 1):
        state = stored(state.mapInArrow(_assigned(history), _STATE), f"assigned-{r}")
        if r < rounds:
            history = np.concatenate((history, _means(state, history[-1])[None]))
    return state.select(F.col("id").alias(id_col), "cluster", "distance"), history[-1]


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _assigned(history: np.ndarray):
    k, width = history.shape[1:]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), BLOCK):
                batch = whole.slice(at, BLOCK)
                lower, measured = _matrix(batch["lower"], k).copy(), _matrix(batch["measured"], k).copy()
                cluster, distance, _ = measure(_matrix(batch["vector"], width), batch["cluster"].to_numpy(), lower, measured, history)
                lists = [pa.ListArray.from_arrays(pa.array(np.arange(0, x.size + 1, k, dtype=np.int32)), pa.array(x.ravel())) for x in (lower, measured)]
                yield pa.RecordBatch.from_arrays([batch["id"], batch["vector"], pa.array(cluster.astype(np.int32)),
                                                  pa.array([int(d) for d in distance], pa.int64()), *lists],
                                                 ["id", "vector", "cluster", "distance", "lower", "measured"])

    return assign


def _means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The rounded-down means of all clusters; each task adds up its own vectors first."""
    k, width = centroids.shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes = np.zeros((k, width), dtype=np.int64), np.zeros(k, dtype=np.int64)
        for batch in batches:
            cluster = batch["cluster"].to_numpy()
            np.add.at(sums, cluster, _matrix(batch["vector"], width))
            sizes += np.bincount(cluster, minlength=k)
        place = np.arange(k * (width + 1))
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(np.column_stack((sizes, sums)).ravel())], ["place", "part"])

    parts = state.select("cluster", "vector").mapInArrow(summed, "place bigint, part bigint")
    totals = parts.groupBy("place").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total")).collect()
    table = np.zeros(k * (width + 1), dtype=object)
    for row in totals:
        table[row["place"]] = int(row["total"])
    table = table.reshape(k, width + 1)
    full = table[:, 0] > 0
    means = centroids.copy()
    means[full] = table[full, 1:] // table[full, :1]
    return means
