"""Exact top-k by dot product that stops before all candidates are scored.

No dot product is larger than the product of the two vectors' lengths.  Every
block of queries therefore reads the candidates from the longest vector to the
shortest, and a query is finished once its k-th best score is above all that
the next candidate could reach.  Candidates arrive in sorted batches, so a task
holds one block of queries, their exclusions and one batch, however many
candidates there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.hashing import hash_block

QUERY_BLOCK = 4096
#: Candidates scored between two looks at the bound.
STEP = 128
QUERY, EXCLUSION, CANDIDATE = range(3)
SCHEMA = "qid bigint, position int, cid bigint, score double, n_scored bigint"


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


class _Search:
    """The best candidates so far of one block of queries."""

    def __init__(self, k: int, digits: int) -> None:
        self.k, self.digits = k, digits
        self.queries: list[pd.DataFrame] = []
        self.exclusions: list[pd.DataFrame] = []
        self.ids: np.ndarray | None = None

    def _start(self) -> None:
        queries = pd.concat(self.queries)
        self.ids, self.vectors = queries["id"].to_numpy(), _matrix(queries["vec"])
        self.lengths = np.linalg.norm(self.vectors, axis=1)
        n = len(self.ids)
        self.scores = np.full((n, self.k), -np.inf)
        self.found = np.full((n, self.k), np.iinfo(np.int64).max)
        self.n_scored = np.zeros(n, dtype=np.int64)
        self.open = np.arange(n)
        pairs = pd.concat(self.exclusions) if self.exclusions else pd.DataFrame({"id": [], "other": []}, dtype=np.int64)
        row = pd.Index(self.ids).get_indexer(pairs["id"])
        other = pairs["other"].to_numpy()[row >= 0]
        order = np.argsort(other, kind="stable")
        self.excluded, self.excluded_row = other[order], row[row >= 0][order]

    def add(self, kind: int, rows: pd.DataFrame) -> None:
        """Take in rows of one kind: all queries come first, then exclusions, then candidates, longest first."""
        if kind == QUERY:
            self.queries.append(rows)
        elif kind == EXCLUSION:
            self.exclusions.append(rows)
        elif self.queries:
            if self.ids is None:
                self._start()
            for at in range(0, len(rows), STEP):
                best_left = rows["length"].iloc[at]
                # Closer scores may be equal once rounded, and then the smaller id wins.
                self.open = self.open[self.scores[self.open, -1] - self.lengths[self.open] * best_left <= 2 * 10.0 ** -self.digits]
                if not self.open.size:
                    return
                self._score(rows.iloc[at:at + STEP])

    def _score(self, rows: pd.DataFrame) -> None:
        ids = rows["id"].to_numpy()
        scores = self.vectors[self.open] @ _matrix(rows["vec"]).T
        self.n_scored[self.open] += len(ids)
        low, high = (np.searchsorted(self.excluded, ids, side=s) for s in ("left", "right"))
        row_of = np.full(len(self.ids), -1)
        row_of[self.open] = np.arange(len(self.open))
        for column in np.flatnonzero(high > low):
            hit = row_of[self.excluded_row[low[column]:high[column]]]
            scores[hit[hit >= 0], column] = -np.inf
        # Only queries with a candidate that reaches their list are sorted again.
        reached = scores.max(axis=1) >= self.scores[self.open, -1] - 10.0 ** -self.digits
        of = self.open[reached]
        scores = np.hstack((self.scores[of], scores[reached]))
        found = np.hstack((self.found[of], np.broadcast_to(ids, (len(of), len(ids)))))
        order = np.lexsort((found, -np.round(scores, self.digits)), axis=1)[:, :self.k]
        self.scores[of] = np.take_along_axis(scores, order, axis=1)
        self.found[of] = np.take_along_axis(found, order, axis=1)

    def result(self) -> pd.DataFrame:
        if self.ids is None:
            return pd.DataFrame({"qid": [], "position": [], "cid": [], "score": [], "n_scored": []})
        row, column = np.nonzero(np.isfinite(self.scores))
        return pd.DataFrame({"qid": self.ids[row], "position": column + 1, "cid": self.found[row, column],
                             "score": self.scores[row, column], "n_scored": self.n_scored[row]})


def bounded_top_k_dot(queries: DataFrame, candidates: DataFrame, k: int, exclude: DataFrame | None = None,
                      digits: int = 9, query_block: int = QUERY_BLOCK) -> DataFrame:
    """For every query, the k candidates with the largest dot product, and how many were scored to find them.

    ``queries`` and ``candidates`` have columns ``(id bigint, vec array)``, each
    id once; ``exclude`` has ``(id, other)`` pairs that must not be listed.
    Returns ``(qid, position, cid, score, n_scored)``.  Scores that are equal
    when rounded to ``digits`` decimals are ties, which the smaller id wins.
    Rows without a vector take no part, and a query without candidates has no rows.
    """
    vec = F.col("vec").cast("array<double>").alias("vec")
    q = queries.where("vec IS NOT NULL").select(F.col("id").cast("bigint").alias("id"), vec)
    c = candidates.where("vec IS NOT NULL").select(F.col("id").cast("bigint").alias("id"), vec)
    n = q.count()
    parallel = max(1, queries.sparkSession.sparkContext.defaultParallelism)
    blocks = max(1, math.ceil(n / query_block), min(2 * parallel, math.ceil(n / 256)))
    length = F.sqrt(F.aggregate("vec", F.lit(0.0), lambda total, x: total + x * x))
    # Unused ids hold 0, never NULL: a NULL would turn the column into floats and round 64-bit ids.
    zero = F.lit(0).cast("bigint").alias("other")
    rows = q.select(hash_block("id", blocks).alias("block"), F.lit(QUERY).alias("kind"), F.lit(0.0).alias("length"), "id", zero, "vec")
    if exclude is not None:
        rows = rows.union(exclude.where("id IS NOT NULL AND other IS NOT NULL").select(
            hash_block("id", blocks), F.lit(EXCLUSION), F.lit(0.0), F.col("id").cast("bigint"), F.col("other").cast("bigint"),
            F.lit(None).cast("array<double>")))
    rows = rows.union(c.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))), F.lit(CANDIDATE), length, "id", zero, "vec"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, search = None, None
        for batch in batches:
            for (own, kind), part in batch.groupby(["block", "kind"], sort=True):
                if own != block:
                    if search is not None:
                        yield search.result()
                    block, search = own, _Search(k, digits)
                search.add(kind, part)
        if search is not None:
            yield search.result()

    # A stated number of partitions: the rows are few but each block is much work, so small ones must not be merged.
    return rows.repartition(blocks, "block").sortWithinPartitions("block", "kind", F.desc("length"), "id").mapInPandas(run, SCHEMA)
