"""MLlib ALS with 64-bit ids: index translation, fitting, scoring and factor tables.

MLlib's ALS needs 32-bit ids, so ratings are translated through a dense id
map (see :func:`reelrank.plans.factor_tables.build_id_map`) and factors are
translated back.  Seeds and block counts are always pinned so a fit is
reproducible.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.session import ensure_checkpoint_dir

#: Blocks that members and movies are each divided into, which is how many tasks a fit can use.  Raise it with the
#: cluster; a fit is reproducible for one value.
BLOCKS_CONF = "spark.reelrank.als.blocks"


def blocks(spark: SparkSession) -> int:
    return int(spark.conf.get(BLOCKS_CONF, "10"))


def side_map(id_map: DataFrame, side: str, id_col: str, idx_col: str) -> DataFrame:
    return id_map.where(F.col("side") == side).select(F.col("id").alias(id_col), F.col("idx").alias(idx_col))


def to_indexed(df: DataFrame, id_map: DataFrame, user_col: str = "user_id", item_col: str = "movie_id") -> DataFrame:
    """Add ``u`` and ``i`` (32-bit indexes) to rows keyed by 64-bit member and movie ids."""
    return (df.join(side_map(id_map, "user", user_col, "u"), user_col)
            .join(side_map(id_map, "movie", item_col, "i"), item_col))


def fit_als(indexed: DataFrame, rank: int, max_iter: int = 5, reg: float = 0.1, seed: int = 42,
            implicit: bool = False, alpha: float = 1.0, rating_col: str = "rating",
            nonnegative: bool = False) -> ALSModel:
    """Fit ALS on ``(u, i, rating)``; λ is scaled by each id's rating count, as MLlib does."""
    ensure_checkpoint_dir(indexed.sparkSession)
    n_blocks = blocks(indexed.sparkSession)
    als = ALS(rank=rank, maxIter=max_iter, regParam=reg, seed=seed, implicitPrefs=implicit, alpha=alpha,
              userCol="u", itemCol="i", ratingCol=rating_col, coldStartStrategy="nan",
              numUserBlocks=n_blocks, numItemBlocks=n_blocks, nonnegative=nonnegative, checkpointInterval=10)
    return als.fit(indexed.select("u", "i", rating_col))


def predict(model: ALSModel, indexed: DataFrame) -> DataFrame:
    """Add ``prediction`` (the factor dot product); NaN where member or movie has no factors."""
    return model.transform(indexed)


def user_factor_table(model: ALSModel, id_map: DataFrame) -> DataFrame:
    """(user_id, vec) for every member with factors."""
    m = side_map(id_map, "user", "user_id", "id")
    return model.userFactors.join(m, "id").select("user_id", F.col("features").alias("vec"))


def item_factor_table(model: ALSModel, id_map: DataFrame) -> DataFrame:
    """(movie_id, vec) for every movie with factors."""
    m = side_map(id_map, "movie", "movie_id", "id")
    return model.itemFactors.join(m, "id").select("movie_id", F.col("features").alias("vec"))
