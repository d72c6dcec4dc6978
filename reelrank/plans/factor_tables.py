"""Matrix factorisation written as table jobs: id maps, fold-in, scoring and fixed-start sweeps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators.factors import solve_side, stand_in_movie_factors
from reelrank.operators.splits import TEST, TRAIN
from reelrank.operators.topk import global_row_number
from reelrank.plans.common_sql import CURRENT_RATINGS_CTE, with_ctes
from reelrank.plans.inputs import Inputs
from reelrank.plans.splits import SPLIT_CTE, split_table
from reelrank.session import ensure_checkpoint_dir

INT32_MAX = 2**31 - 1


def dense_ids(ids: DataFrame, col: str) -> DataFrame:
    """(col, idx): distinct ids numbered 0, 1, ... in id order, checked to fit 32 bits."""
    distinct = ids.select(col).where(F.col(col).isNotNull()).distinct()
    numbered = global_row_number(distinct, [F.col(col).asc()], "idx", start=0)
    idx = F.when(F.col("idx") <= INT32_MAX, F.col("idx").cast("int")).otherwise(
        F.raise_error(F.lit("id map exceeds 32-bit indexes")).cast("int"))
    return numbered.select(col, idx.alias("idx"))


def build_id_map(current: DataFrame) -> DataFrame:
    """(side, id, idx) for members ('user') and movies ('movie') of ``current``, in one sort.

    Both sides are numbered together in (side, id) order; subtracting each
    side's first number (a two-row aggregate, broadcast) restarts them at 0.
    """
    movies = current.select(F.lit("movie").alias("side"), F.col("movie_id").alias("id"))
    users = current.select(F.lit("user").alias("side"), F.col("user_id").alias("id"))
    ids = movies.unionByName(users).where(F.col("id").isNotNull()).distinct()
    numbered = global_row_number(ids, [F.col("side").asc(), F.col("id").asc()], "_n", start=0)
    first = numbered.groupBy("side").agg(F.min("_n").alias("_first"))
    rel = F.col("_n") - F.col("_first")
    idx = F.when(rel <= INT32_MAX, rel.cast("int")).otherwise(
        F.raise_error(F.lit("id map exceeds 32-bit indexes")).cast("int"))
    return numbered.join(F.broadcast(first), "side").select("side", "id", idx.alias("idx"))


def id_map_table(inp: Inputs) -> DataFrame:
    """The id map of the current ratings, stored once; fits and the translation of their results read it."""
    return inp.built_from("ratings", "id_map", lambda: build_id_map(inp.current))


def dense_id_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 32-bit indexes for member and movie ids of current ratings.

    Factorisation needs 32-bit ids; the stored map translates inputs and
    results in both directions.
    """
    return id_map_table(Inputs(spark, data_dir))


DENSE_ID_MAPPING_SQL = with_ctes(CURRENT_RATINGS_CTE, body="""
SELECT 'user' AS side, user_id AS id, CAST(row_number() OVER (ORDER BY user_id) - 1 AS INTEGER) AS idx
FROM (SELECT DISTINCT user_id FROM current_ratings)
UNION ALL
SELECT 'movie', movie_id, CAST(row_number() OVER (ORDER BY movie_id) - 1 AS INTEGER)
FROM (SELECT DISTINCT movie_id FROM current_ratings)""")


def _train(inp: Inputs, seed: int = 42) -> DataFrame:
    return split_table(inp, seed).where(F.col("split") == TRAIN).select("user_id", "movie_id", "rating")


def fold_in_user_factors(spark: SparkSession, data_dir: str, reg: float = 0.1, seed: int = 42) -> DataFrame:
    """One ALS half-step: member factors solved with the rank-2 stand-in movie factors fixed."""
    train = _train(Inputs(spark, data_dir), seed)
    fixed = stand_in_movie_factors(train)
    return solve_side(train, fixed, "user_id", "movie_id", reg, 2).select("user_id", "n_ratings", "f0", "f1")


STAND_IN_CTE = """
stand_in AS (SELECT DISTINCT movie_id, 1.0 AS y0, (((movie_id % 7) + 7) % 7 - 3) / 3.0 AS y1
             FROM split_ratings WHERE split = 'train'),
user_normal AS (
  SELECT s.user_id, count(*) AS n, sum(y0 * y0) + 0.1 * count(*) AS a, sum(y0 * y1) AS b,
         sum(y1 * y1) + 0.1 * count(*) AS d, sum(rating * y0) AS p, sum(rating * y1) AS q
  FROM split_ratings s JOIN stand_in m ON s.movie_id = m.movie_id WHERE s.split = 'train' GROUP BY s.user_id),
user_factors AS (
  SELECT user_id, n AS n_ratings, (d * p - b * q) / (a * d - b * b) AS f0, (a * q - b * p) / (a * d - b * b) AS f1
  FROM user_normal)"""

FOLD_IN_USER_FACTORS_SQL = with_ctes(CURRENT_RATINGS_CTE, SPLIT_CTE, STAND_IN_CTE,
                                     body="SELECT * FROM user_factors")


def predict_from_factors(spark: SparkSession, data_dir: str, reg: float = 0.1, seed: int = 42) -> DataFrame:
    """Test ratings scored by the folded-in member factors and the stand-in movie factors.

    Members without factors are left out (an inner join), never given NaN.
    """
    inp = Inputs(spark, data_dir)
    split = split_table(inp, seed)
    train = split.where(F.col("split") == TRAIN).select("user_id", "movie_id", "rating")
    users = solve_side(train, stand_in_movie_factors(train), "user_id", "movie_id", reg, 2)
    test = split.where(F.col("split") == TEST).select("user_id", "movie_id", "rating")
    y1 = (F.pmod(F.col("movie_id"), F.lit(7)) - 3) / F.lit(3.0)
    pred = test.join(users.select("user_id", "f0", "f1"), "user_id").withColumn(
        "prediction", F.col("f0") * F.lit(1.0) + F.col("f1") * y1)
    return pred.select("user_id", "movie_id", "rating", "prediction",
                       ((F.col("rating") - F.col("prediction")) ** 2).alias("squared_error"))


PREDICT_FROM_FACTORS_SQL = with_ctes(CURRENT_RATINGS_CTE, SPLIT_CTE, STAND_IN_CTE, body="""
SELECT t.user_id, t.movie_id, t.rating,
       u.f0 * 1.0 + u.f1 * ((((t.movie_id % 7) + 7) % 7 - 3) / 3.0) AS prediction,
       (t.rating - (u.f0 * 1.0 + u.f1 * ((((t.movie_id % 7) + 7) % 7 - 3) / 3.0))) ** 2 AS squared_error
FROM split_ratings t JOIN user_factors u ON t.user_id = u.user_id WHERE t.split = 'test'""")


def als_sweeps_from_fixed_start(spark: SparkSession, data_dir: str, sweeps: int = 3, reg: float = 0.1,
                                seed: int = 42) -> DataFrame:
    """Full rank-2 ALS sweeps from the stand-in movie factors: members, then movies, ``sweeps`` times.

    Each half-step's factors are checkpointed to the shared checkpoint folder,
    which cuts the lineage so a lost executor recomputes one half-step, not
    the whole chain.
    """
    ensure_checkpoint_dir(spark)
    train = _train(Inputs(spark, data_dir), seed).checkpoint(eager=True)
    movies = stand_in_movie_factors(train)
    users = None
    for _ in range(sweeps):
        users = solve_side(train, movies, "user_id", "movie_id", reg, 2).select("user_id", "f0", "f1")
        users = users.checkpoint(eager=True)
        movies = solve_side(train, users, "movie_id", "user_id", reg, 2).select("movie_id", "f0", "f1")
        movies = movies.checkpoint(eager=True)
    return (users.select(F.lit("user").alias("side"), F.col("user_id").alias("id"), "f0", "f1")
            .unionByName(movies.select(F.lit("movie").alias("side"), F.col("movie_id").alias("id"), "f0", "f1")))


def _solve_sql(name: str, id_col: str, other_col: str, fixed: str) -> str:
    return f"""
{name} AS (
  SELECT {id_col} AS id, (d * p - b * q) / (a * d - b * b) AS f0, (a * q - b * p) / (a * d - b * b) AS f1 FROM (
    SELECT t.{id_col}, sum(x.f0 * x.f0) + 0.1 * count(*) AS a, sum(x.f0 * x.f1) AS b,
           sum(x.f1 * x.f1) + 0.1 * count(*) AS d, sum(t.rating * x.f0) AS p, sum(t.rating * x.f1) AS q
    FROM split_ratings t JOIN {fixed} x ON t.{other_col} = x.id WHERE t.split = 'train' GROUP BY t.{id_col}))"""


def _sweeps_sql(sweeps: int) -> str:
    ctes = [CURRENT_RATINGS_CTE, SPLIT_CTE, """
movies_0 AS (SELECT DISTINCT movie_id AS id, 1.0 AS f0, (((movie_id % 7) + 7) % 7 - 3) / 3.0 AS f1
             FROM split_ratings WHERE split = 'train')"""]
    for s in range(1, sweeps + 1):
        ctes.append(_solve_sql(f"users_{s}", "user_id", "movie_id", f"movies_{s - 1}"))
        ctes.append(_solve_sql(f"movies_{s}", "movie_id", "user_id", f"users_{s}"))
    return with_ctes(*ctes, body=f"""
SELECT 'user' AS side, id, f0, f1 FROM users_{sweeps}
UNION ALL SELECT 'movie', id, f0, f1 FROM movies_{sweeps}""")


ALS_SWEEPS_FROM_FIXED_START_SQL = _sweeps_sql(3)
