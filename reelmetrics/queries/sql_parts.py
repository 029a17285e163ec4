"""DuckDB SQL fragments shared by the reference queries."""


def round_sql(expr: str, decimals: int = 2) -> str:
    """Build SQL that rounds a double's shortest decimal representation half up, matching Spark."""
    return f"round(({expr})::VARCHAR::DECIMAL(38, 20), {decimals})::DOUBLE"


def is_blank_sql(expr: str) -> str:
    """Build a SQL predicate that checks whether a string is null, empty or only spaces."""
    return f"(coalesce(trim({expr}, ' '), '') = '')"


GENRE_ROWS = """(
    SELECT * FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies)
    WHERE genre <> ''
)"""

DISTINCT_MOVIE_GENRES = (
    f"(SELECT DISTINCT * FROM {GENRE_ROWS} WHERE movie_id IS NOT NULL)"
)

TITLES = r"""(
    SELECT movie_id, min(title) AS title,
           try_cast(regexp_extract(min(title), '\(([0-9]{4})\) *$', 1) AS INTEGER) AS release_year
    FROM movies WHERE movie_id IS NOT NULL GROUP BY movie_id
)"""

DISTINCT_MOVIE_TAGS = """(
    SELECT DISTINCT movie_id, tag FROM movie_tags WHERE movie_id IS NOT NULL AND tag <> ''
)"""

RATINGS_WITH_IDS = (
    "(SELECT * FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL)"
)

LIKES = f"(SELECT DISTINCT user_id, movie_id FROM {RATINGS_WITH_IDS} WHERE rating >= 4)"

MOVIE_STATS = f"""(
    SELECT movie_id, count(*) AS rating_count, avg(rating::DOUBLE) AS mean_rating,
           {round_sql("avg(rating::DOUBLE)")} AS avg_rating
    FROM ratings GROUP BY movie_id
)"""

VALID_EVENTS = """(
    SELECT DISTINCT *, make_timestamp(epoch_us(rated_at))::DATE AS rating_day
    FROM rating_events
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rated_at IS NOT NULL
      AND rating BETWEEN 0 AND 5
)"""

LATEST_EVENTS = f"""(
    SELECT * FROM {VALID_EVENTS}
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY rated_at DESC, event_id DESC) = 1
)"""
