"""Load, validation and reconciliation jobs over the raw rating and catalogue tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions import ratings as R
from reelrank.functions.calendar import seconds_between, utc_date
from reelrank.operators import cleaning
from reelrank.operators.topk import top_k
from reelrank.plans.common_sql import CATALOGUE_CTE, CURRENT_RATINGS_CTE, with_ctes
from reelrank.plans.inputs import Inputs
from reelrank.storage import save_table


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current ratings: valid rows only, the latest per member and movie.

    This is the stored table that every rating analysis reads.
    """
    return Inputs(spark, data_dir).current


CLEAN_RATINGS_SQL = with_ctes(CURRENT_RATINGS_CTE, body="SELECT * FROM current_ratings")


def rating_quarantine(spark: SparkSession, data_dir: str, write: bool = True) -> DataFrame:
    """Every raw rating row that breaks a rule, with the first broken rule as ``reason``."""
    bad = cleaning.quarantine(Inputs(spark, data_dir).ratings)
    return save_table(bad, "rating_quarantine") if write else bad


RATING_QUARANTINE_SQL = """
SELECT user_id, movie_id, rating, rated_at, ingested_at,
  CASE WHEN movie_id IS NULL THEN 'null_movie'
       WHEN rated_at IS NULL THEN 'null_time'
       WHEN rating IS NULL THEN 'null_rating'
       WHEN isnan(rating) THEN 'nan_rating'
       WHEN rating < 0.5 OR rating > 5.0 THEN 'out_of_range'
       WHEN rating * 2 <> floor(rating * 2) THEN 'off_grid' END AS reason
FROM ratings
WHERE movie_id IS NULL OR rated_at IS NULL OR rating IS NULL OR isnan(rating)
   OR rating < 0.5 OR rating > 5.0 OR rating * 2 <> floor(rating * 2)
"""


def ingest_movie_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per movie: trimmed title, release year, genre list; the stored table that other jobs read."""
    return Inputs(spark, data_dir).catalogue


INGEST_MOVIE_CATALOGUE_SQL = with_ctes(CATALOGUE_CTE, body="SELECT * FROM catalogue")


def find_movies_by_title(spark: SparkSession, data_dir: str, title: str | None = None) -> DataFrame:
    """Catalogue movies whose title equals ``title`` exactly (case-sensitive, no normalisation).

    Without ``title``, looks up the title of the smallest movie id, the spot
    check that titles survive parsing intact.
    """
    cat = Inputs(spark, data_dir).catalogue
    if title is not None:
        return cat.where(F.col("title") == F.lit(title)).select("movie_id", "title", "release_year")
    wanted = cat.orderBy("movie_id").limit(1).select(F.col("title").alias("_wanted"))
    return (cat.join(F.broadcast(wanted), F.col("title") == F.col("_wanted"))
            .select("movie_id", "title", "release_year"))


FIND_MOVIES_BY_TITLE_SQL = with_ctes(CATALOGUE_CTE, body="""
SELECT movie_id, title, release_year FROM catalogue
WHERE title = (SELECT title FROM catalogue ORDER BY movie_id LIMIT 1)""")


def _first_rating_row(ratings: DataFrame) -> DataFrame:
    """(U, M, R) of the row with the smallest user, then movie, then earliest time."""
    return (ratings.where(F.col("movie_id").isNotNull() & F.col("rating").isNotNull())
            .orderBy(F.col("user_id").asc(), F.col("movie_id").asc(), F.col("rated_at").asc_nulls_last())
            .limit(1)
            .select(F.col("user_id").alias("_u"), F.col("movie_id").alias("_m"), F.col("rating").alias("_r")))


def find_ratings(spark: SparkSession, data_dir: str, user_id: int | None = None,
                 movie_id: int | None = None, rating: float | None = None) -> DataFrame:
    """Raw rating rows matching a member, a movie and a rating value; duplicates each appear."""
    ratings = Inputs(spark, data_dir).ratings
    if user_id is not None and movie_id is not None and rating is not None:
        return ratings.where((F.col("user_id") == user_id) & (F.col("movie_id") == movie_id)
                             & (F.col("rating") == rating))
    key = _first_rating_row(ratings)
    cond = ((F.col("user_id") == F.col("_u")) & (F.col("movie_id") == F.col("_m"))
            & (F.col("rating") == F.col("_r")))
    return ratings.join(F.broadcast(key), cond).select(*cleaning.RATING_COLUMNS)


FIND_RATINGS_SQL = """
WITH key AS (SELECT user_id AS u, movie_id AS m, rating AS r FROM ratings
             WHERE movie_id IS NOT NULL AND rating IS NOT NULL
             ORDER BY user_id, movie_id, rated_at NULLS LAST LIMIT 1)
SELECT user_id, movie_id, rating, rated_at, ingested_at
FROM ratings JOIN key ON user_id = u AND movie_id = m AND rating = r
"""


def catalogue_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` catalogue movies by id, numbered 1..n (a fused sort-and-limit)."""
    cat = Inputs(spark, data_dir).catalogue
    return top_k(cat, [F.col("movie_id")], n).select("position", "movie_id", "title", "genres")


CATALOGUE_PREVIEW_SQL = with_ctes(CATALOGUE_CTE, body="""
SELECT CAST(row_number() OVER (ORDER BY movie_id) AS INTEGER) AS position, movie_id, title, genres
FROM catalogue ORDER BY movie_id LIMIT 20""")


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie ids with current ratings that appear in no revision of the catalogue export."""
    inp = Inputs(spark, data_dir)
    known = inp.movies.select("movie_id").where(F.col("movie_id").isNotNull())
    return (inp.current.join(known, "movie_id", "left_anti")
            .groupBy("movie_id")
            .agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating"),
                 F.min("rated_at").alias("first_rated_at"), F.max("rated_at").alias("last_rated_at")))


ORPHAN_RATINGS_SQL = with_ctes(CURRENT_RATINGS_CTE, body="""
SELECT movie_id, count(*) AS n_ratings, avg(rating) AS avg_rating,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM current_ratings
WHERE movie_id NOT IN (SELECT movie_id FROM movies WHERE movie_id IS NOT NULL)
GROUP BY movie_id""")


def rating_duplicates_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member-movie pairs delivered more than once: exact redeliveries versus re-ratings.

    Two aggregations: identical rows collapse first (with their multiplicity),
    then each pair is summarised from its distinct rows.
    """
    ratings = Inputs(spark, data_dir).ratings.where(F.col("movie_id").isNotNull())
    distinct_rows = (ratings.groupBy(*cleaning.RATING_COLUMNS)
                     .agg(F.count(F.lit(1)).alias("_copies")))
    r = F.col("rating")
    clean_rating = F.when(r.isNotNull() & ~F.isnan(r), r)
    return (distinct_rows.groupBy("user_id", "movie_id")
            .agg(F.sum("_copies").alias("n_rows"),
                 F.count(F.lit(1)).alias("n_distinct_rows"),
                 F.count_distinct(clean_rating).alias("n_distinct_ratings"),
                 F.min("rated_at").alias("first_rated_at"),
                 F.max("rated_at").alias("last_rated_at"))
            .where(F.col("n_rows") > 1)
            .withColumn("n_rows", F.col("n_rows").cast("bigint")))


RATING_DUPLICATES_REPORT_SQL = """
SELECT user_id, movie_id, count(*) AS n_rows,
       count(DISTINCT (user_id, movie_id, rating, rated_at, ingested_at)) AS n_distinct_rows,
       count(DISTINCT rating) FILTER (WHERE NOT isnan(rating)) AS n_distinct_ratings,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM ratings WHERE movie_id IS NOT NULL
GROUP BY user_id, movie_id HAVING count(*) > 1
"""


def member_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members who never rated ('silent') and raters absent from the member snapshot ('unknown_member')."""
    inp = Inputs(spark, data_dir)
    raters = inp.current.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_ratings"))
    listed = inp.members.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_member_rows"))
    both = raters.join(listed, "user_id", "full_outer")
    status = (F.when(F.col("n_ratings").isNotNull() & F.col("n_member_rows").isNotNull(), "active")
              .when(F.col("n_member_rows").isNotNull(), "silent")
              .otherwise("unknown_member"))
    return both.select("user_id", status.alias("status"),
                       F.coalesce("n_ratings", F.lit(0)).cast("bigint").alias("n_ratings"),
                       F.coalesce("n_member_rows", F.lit(0)).cast("bigint").alias("n_member_rows"))


MEMBER_RECONCILIATION_SQL = with_ctes(CURRENT_RATINGS_CTE, body="""
, raters AS (SELECT user_id, count(*) AS n FROM current_ratings GROUP BY user_id),
listed AS (SELECT user_id, count(*) AS n FROM members GROUP BY user_id)
SELECT coalesce(r.user_id, l.user_id) AS user_id,
       CASE WHEN r.user_id IS NOT NULL AND l.user_id IS NOT NULL THEN 'active'
            WHEN l.user_id IS NOT NULL THEN 'silent' ELSE 'unknown_member' END AS status,
       coalesce(r.n, 0) AS n_ratings, coalesce(l.n, 0) AS n_member_rows
FROM raters r FULL OUTER JOIN listed l ON r.user_id = l.user_id""")


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily lateness of rating and event delivery, including clock-skewed rows."""
    inp = Inputs(spark, data_dir)
    ratings = inp.ratings.select(F.lit("ratings").alias("source"), F.col("ingested_at").alias("arrival"),
                                 F.col("rated_at").alias("happened"))
    events = inp.raw_events.select(F.lit("watch_events").alias("source"),
                                   F.col("received_at").alias("arrival"),
                                   F.col("event_at").alias("happened"))
    both = ratings.unionByName(events)
    delay = seconds_between("arrival", "happened")
    late = F.col("arrival") > F.col("happened") + F.expr("INTERVAL 1 HOUR")
    return (both.withColumn("day", utc_date("arrival"))
            .groupBy("source", "day")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(late).alias("n_late"),
                 F.count_if(F.col("happened") > F.col("arrival")).alias("n_future"),
                 F.max(delay).alias("max_delay_seconds")))


LATE_ARRIVAL_REPORT_SQL = """
WITH both_sources AS (
  SELECT 'ratings' AS source, ingested_at AS arrival, rated_at AS happened FROM ratings
  UNION ALL
  SELECT 'watch_events', received_at, event_at FROM watch_events)
SELECT source, CAST(timezone('UTC', arrival) AS DATE) AS day, count(*) AS n_rows,
       count(*) FILTER (WHERE arrival > happened + INTERVAL 1 HOUR) AS n_late,
       count(*) FILTER (WHERE happened > arrival) AS n_future,
       max(CAST(floor((epoch_us(arrival) - epoch_us(happened)) / 1000000.0) AS BIGINT)) AS max_delay_seconds
FROM both_sources GROUP BY 1, 2
"""


def quality_report(spark: SparkSession, data_dir: str, title: str | None = None,
                   rating_key: tuple[int, int, float] | None = None, current: DataFrame | None = None,
                   expected_ratings: int | None = None, expected_movies: int | None = None) -> DataFrame:
    """The load checks as rows ``(check_name, observed, expected, passed)``.

    ``current`` is the table of current ratings to reconcile (by default it is
    derived from the raw ratings).  Its rows are counted apart from the raw rows
    that a later or equal one supersedes, so a row lost on the way shows.  Expected
    totals of the two raw tables add a check each.
    """
    inp = Inputs(spark, data_dir)
    ratings = inp.ratings
    if rating_key is None:
        key = _first_rating_row(ratings)
    else:
        key = spark.createDataFrame([rating_key], "_u bigint, _m bigint, _r double")
    if title is None:
        wanted = inp.catalogue.orderBy("movie_id").limit(1).select(F.col("title").alias("_t"))
    else:
        wanted = spark.createDataFrame([(title,)], "_t string")

    match = ((F.col("user_id") == F.col("_u")) & (F.col("movie_id") == F.col("_m"))
             & (F.col("rating") == F.col("_r")))
    rating_counts = (ratings.join(F.broadcast(key), F.lit(True), "left")
                     .agg(F.count(F.lit(1)).alias("n_input"),
                          F.count_if(R.is_valid()).alias("n_valid"),
                          F.count_if(~R.is_valid()).alias("n_quarantined"),
                          F.count_distinct(F.when(R.is_valid(), F.struct("user_id", "movie_id"))).alias("n_pairs"),
                          F.count_if(F.coalesce(match, F.lit(False))).alias("n_rating_match")))
    current_rows = (inp.current if current is None else current).agg(F.count(F.lit(1)).alias("n_current"))
    movie_ids = inp.movies.agg(F.count_distinct("movie_id").alias("n_ids"), F.count(F.lit(1)).alias("n_movie_rows"))
    cat_counts = (inp.catalogue.join(F.broadcast(wanted), F.lit(True), "left")
                  .agg(F.count(F.lit(1)).alias("n_catalogue"),
                       F.count_if(F.coalesce(F.col("title") == F.col("_t"), F.lit(False)))
                       .alias("n_title_match")))
    one = _one_row(rating_counts, current_rows, movie_ids, cat_counts)
    superseded = F.col("n_valid") - F.col("n_pairs")
    totals = [F.struct(F.lit(name).alias("check_name"), F.col(observed).alias("observed"),
                       F.lit(expected).cast("bigint").alias("expected"))
              for name, observed, expected in (("ratings_total", "n_input", expected_ratings),
                                               ("movies_total", "n_movie_rows", expected_movies)) if expected is not None]
    checks = F.array(
        *totals,
        F.struct(F.lit("ratings_reconciled").alias("check_name"),
                 (F.col("n_current") + F.col("n_quarantined") + superseded).alias("observed"),
                 F.col("n_input").alias("expected")),
        F.struct(F.lit("catalogue_ids").alias("check_name"), F.col("n_catalogue").alias("observed"),
                 F.col("n_ids").alias("expected")),
        F.struct(F.lit("title_once").alias("check_name"), F.col("n_title_match").alias("observed"),
                 F.lit(1).cast("bigint").alias("expected")),
        F.struct(F.lit("rating_once").alias("check_name"), F.col("n_rating_match").alias("observed"),
                 F.lit(1).cast("bigint").alias("expected")),
    )
    rows = one.select(F.inline(checks))
    return rows.select("check_name", F.col("observed").cast("bigint"), F.col("expected").cast("bigint"),
                       (F.col("observed") == F.col("expected")).alias("passed"))


def _one_row(*aggregates: DataFrame) -> DataFrame:
    """Combine one-row aggregates of bigint metrics into a single row.

    The metrics are stacked as (name, value) rows and folded back with a
    single global aggregate, so no join between the aggregates is needed.
    """
    names = [c for df in aggregates for c in df.columns]
    stacked = None
    for df in aggregates:
        long = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("name"),
                                                     F.col(c).cast("bigint").alias("value"))
                                            for c in df.columns])))
        stacked = long if stacked is None else stacked.unionByName(long)
    return stacked.agg(*[F.max(F.when(F.col("name") == n, F.col("value"))).alias(n) for n in names])


def load_quality_report(spark: SparkSession, data_dir: str, fail_on_error: bool = True, title: str | None = None,
                        rating_key: tuple[int, int, float] | None = None, **expected) -> DataFrame:
    """Write the load-check report, then fail the run if any check failed.

    The report is written first, so a failed run still leaves the evidence.
    ``expected`` takes the other parameters of :func:`quality_report`.
    """
    report = save_table(quality_report(spark, data_dir, title, rating_key, **expected), "load_quality_report")
    if fail_on_error:
        failed = report.where(~F.col("passed")).select("check_name").limit(10).collect()
        if failed:
            raise RuntimeError("load checks failed: " + ", ".join(r.check_name for r in failed))
    return report


LOAD_QUALITY_REPORT_SQL = with_ctes(CURRENT_RATINGS_CTE, CATALOGUE_CTE, body="""
, key AS (SELECT user_id AS u, movie_id AS m, rating AS r FROM ratings
          WHERE movie_id IS NOT NULL AND rating IS NOT NULL
          ORDER BY user_id, movie_id, rated_at NULLS LAST LIMIT 1),
wanted AS (SELECT title AS t FROM catalogue ORDER BY movie_id LIMIT 1),
counts AS (
  SELECT (SELECT count(*) FROM ratings) AS n_input,
         (SELECT count(*) FROM valid_ratings) AS n_valid,
         (SELECT count(*) FROM current_ratings) AS n_current,
         (SELECT count(*) FROM ratings) - (SELECT count(*) FROM valid_ratings) AS n_quarantined,
         (SELECT count(*) FROM catalogue) AS n_catalogue,
         (SELECT count(DISTINCT movie_id) FROM movies) AS n_ids,
         (SELECT count(*) FROM catalogue, wanted WHERE title = t) AS n_title,
         (SELECT count(*) FROM ratings, key WHERE user_id = u AND movie_id = m AND rating = r) AS n_rating)
SELECT check_name, observed, expected, observed = expected AS passed FROM (
  SELECT 'ratings_reconciled' AS check_name, n_current + n_quarantined + (n_valid - n_current) AS observed, n_input AS expected FROM counts
  UNION ALL SELECT 'catalogue_ids', n_catalogue, n_ids FROM counts
  UNION ALL SELECT 'title_once', n_title, 1 FROM counts
  UNION ALL SELECT 'rating_once', n_rating, 1 FROM counts)""")
