"""DuckDB SQL fragments for the cleaned inputs, shared by the job specifications.

``CURRENT_RATINGS_CTE`` and ``CATALOGUE_CTE`` state clean_ratings and the
catalogue reduction; the job specifications start with them.
"""

CURRENT_RATINGS_CTE = """
valid_ratings AS (
  SELECT user_id, movie_id, rating, rated_at, ingested_at FROM ratings
  WHERE movie_id IS NOT NULL AND rated_at IS NOT NULL AND rating IS NOT NULL
    AND NOT isnan(rating) AND rating >= 0.5 AND rating <= 5.0 AND rating * 2 = floor(rating * 2)
),
current_ratings AS (
  SELECT user_id, movie_id, rating, rated_at, ingested_at FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                                 ORDER BY rated_at DESC, ingested_at DESC, rating DESC) AS rn
    FROM valid_ratings) WHERE rn = 1
)"""

CATALOGUE_CTE = """
latest_movies AS (
  SELECT movie_id, trim(title) AS title, genres, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY updated_at DESC, title, genres) AS rn
    FROM movies WHERE movie_id IS NOT NULL) WHERE rn = 1
),
catalogue AS (
  SELECT movie_id, title,
         CASE WHEN regexp_matches(title, '\\(([0-9]{4})\\)$')
              THEN CAST(regexp_extract(title, '\\(([0-9]{4})\\)$', 1) AS INTEGER) END AS release_year,
         coalesce(list_filter(list_transform(string_split(genres, '|'), lambda x: lower(trim(x))),
                              lambda x, i: x <> '' AND list_position(list_transform(string_split(genres, '|'), lambda y: lower(trim(y))), x) = i),
                  []::VARCHAR[]) AS genres,
         updated_at
  FROM latest_movies
),
catalogue_genres AS (
  SELECT movie_id, unnest(genres) AS genre FROM catalogue
)"""


def with_ctes(*ctes: str, body: str) -> str:
    return "WITH " + ",".join(ctes) + "\n" + body
