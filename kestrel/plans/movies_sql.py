"""Expected-result SQL (DuckDB dialect) stating what the film-table jobs return."""

_ITEMS = """
SELECT movie_id, movie_title, audience_rating,
       CAST(unnest(range(1, len(coalesce(string_split(genre, ', '), [NULL::VARCHAR])) + 1)) AS INTEGER)
         AS position,
       unnest(coalesce(string_split(genre, ', '), [NULL::VARCHAR])) AS item
FROM movies
"""

MOVIE_GENRE_ROWS_SQL = f"""
SELECT movie_id, position, item AS genre FROM ({_ITEMS})
"""

MOVIE_GENRE_TARGET_ENCODING_SQL = f"""
WITH r AS (SELECT * FROM ({_ITEMS}) WHERE audience_rating IS NOT NULL),
g AS (SELECT item, avg(audience_rating) AS gm FROM r WHERE item IS NOT NULL GROUP BY item),
t AS (SELECT r.movie_title, avg(g.gm) AS genre_rating FROM r LEFT JOIN g USING (item) GROUP BY r.movie_title)
SELECT m.movie_id, m.movie_title, t.genre_rating
FROM movies m LEFT JOIN t USING (movie_title) WHERE m.audience_rating IS NOT NULL
"""

MOVIE_ENTITY_COLLAPSE_SQL = """
SELECT movie_title, movie_info, critics_consensus, rating, directors, writers, "cast", studio_name,
       tomatometer_status, count(*) AS movies, avg(runtime_in_minutes) AS runtime_in_minutes,
       avg(tomatometer_rating) AS tomatometer_rating, avg(tomatometer_count) AS tomatometer_count,
       avg(audience_rating) AS audience_rating
FROM movies
WHERE movie_title IS NOT NULL AND movie_info IS NOT NULL AND critics_consensus IS NOT NULL AND rating IS NOT NULL
  AND directors IS NOT NULL AND writers IS NOT NULL AND "cast" IS NOT NULL AND studio_name IS NOT NULL
  AND tomatometer_status IS NOT NULL
GROUP BY ALL
"""

RUNTIME_BINS_SQL = """
SELECT movie_id, runtime_in_minutes,
       CASE WHEN runtime_in_minutes > 0 AND runtime_in_minutes <= 90 THEN 'short'
            WHEN runtime_in_minutes > 90 AND runtime_in_minutes <= 150 THEN 'medium'
            WHEN runtime_in_minutes > 150 AND runtime_in_minutes <= 300 THEN 'long' END AS runtime_binned
FROM movies
"""


def _mode_of(col: str) -> str:
    return (f"SELECT '{col}' AS column_name, "
            f"(SELECT \"{col}\" FROM movies WHERE \"{col}\" IS NOT NULL GROUP BY 1 "
            f"ORDER BY count(*) DESC, \"{col}\" LIMIT 1) AS mode, "
            f"coalesce((SELECT count(*) FROM movies WHERE \"{col}\" IS NOT NULL GROUP BY \"{col}\" "
            f"ORDER BY count(*) DESC LIMIT 1), 0) AS frequency")


MOVIE_COLUMN_MODES_SQL = "\nUNION ALL\n".join(
    _mode_of(c) for c in
    ["movie_title", "genre", "directors", "writers", "cast", "studio_name", "rating", "tomatometer_status"]
)


def _mode_value(col: str) -> str:
    return (f"(SELECT \"{col}\" FROM movies WHERE \"{col}\" IS NOT NULL GROUP BY 1 "
            f"ORDER BY count(*) DESC, \"{col}\" LIMIT 1)")


MOVIE_FILL_MISSING_SQL = f"""
SELECT movie_id,
       coalesce(movie_title, {_mode_value('movie_title')}) AS movie_title,
       coalesce(critics_consensus, 'Unknown') AS critics_consensus,
       coalesce(genre, {_mode_value('genre')}) AS genre,
       coalesce(directors, {_mode_value('directors')}) AS directors,
       coalesce(writers, {_mode_value('writers')}) AS writers,
       coalesce("cast", {_mode_value('cast')}) AS "cast",
       coalesce(studio_name, {_mode_value('studio_name')}) AS studio_name,
       coalesce(runtime_in_minutes, (SELECT avg(runtime_in_minutes) FROM movies)) AS runtime_in_minutes
FROM movies
"""

MOVIE_ONE_HOT_CATEGORIES_SQL = f"""
WITH f AS (
  SELECT movie_id, 'tomatometer_status' AS feature, coalesce(tomatometer_status, 'Unknown') AS v FROM movies
  UNION ALL
  SELECT movie_id, 'runtime_binned', coalesce(runtime_binned, 'Unknown') FROM ({RUNTIME_BINS_SQL})
),
c AS (SELECT DISTINCT feature, v AS category FROM f)
SELECT f.movie_id, f.feature, c.category, CASE WHEN f.v = c.category THEN 1.0 ELSE 0.0 END AS value
FROM f JOIN c USING (feature)
"""

_H = "CAST(('0x' || substr(md5({seed} || ':' || CAST({key} AS VARCHAR)), 1, 15)) AS BIGINT)"

MOVIE_TRAIN_TEST_SPLIT_SQL = f"""
WITH r AS (SELECT movie_id, {_H.format(seed="'42'", key='movie_id')} AS h FROM movies
           WHERE audience_rating IS NOT NULL),
k AS (SELECT row_number() OVER (ORDER BY h, movie_id) AS rk, movie_id, count(*) OVER () AS n FROM r)
SELECT movie_id, CASE WHEN rk <= ceil(n * 3 / 10.0) THEN 'test' ELSE 'train' END AS split FROM k
"""

MOVIE_HEAD_TAIL_SQL = """
SELECT * FROM (
  SELECT 'head' AS "end", CAST(row_number() OVER (ORDER BY movie_id) AS INTEGER) AS rank,
         movie_id, movie_title, audience_rating FROM movies ORDER BY movie_id LIMIT 5)
UNION ALL
SELECT * FROM (
  SELECT 'tail', CAST(row_number() OVER (ORDER BY movie_id DESC) AS INTEGER),
         movie_id, movie_title, audience_rating FROM movies ORDER BY movie_id DESC LIMIT 5)
"""

_COLS = ["movie_id", "movie_title", "movie_info", "critics_consensus", "rating", "genre", "directors", "writers",
         "cast", "in_theaters_date", "on_streaming_date", "runtime_in_minutes", "studio_name",
         "tomatometer_status", "tomatometer_rating", "tomatometer_count", "audience_rating"]
_DOUBLES = {"runtime_in_minutes", "tomatometer_rating", "tomatometer_count", "audience_rating"}


def _missing(c: str) -> str:
    return f'("{c}" IS NULL OR isnan("{c}"))' if c in _DOUBLES else f'("{c}" IS NULL)'


MOVIE_NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_missing(c)}) AS null_count, "
    f"count(*) FILTER (WHERE {_missing(c)}) / count(*) AS null_fraction FROM movies"
    for c in _COLS
)

MOVIE_NULL_MAP_SQL = "WITH b AS (SELECT *, CAST(floor((row_number() OVER (ORDER BY movie_id) - 1) * 20 / " \
    "(count(*) OVER ())) + 1 AS INTEGER) AS block FROM movies)\n" + "\nUNION ALL\n".join(
    f"SELECT block, '{c}' AS column_name, count(*) AS rows, avg(CASE WHEN {_missing(c)} THEN 1.0 ELSE 0.0 END) "
    f"AS missing_fraction FROM b GROUP BY block"
    for c in _COLS
)

_NUM = ["runtime_in_minutes", "tomatometer_rating", "tomatometer_count", "audience_rating"]

MOVIE_DESCRIBE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, "
    f"CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS std, min({c}) AS min, "
    f"quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, quantile_cont({c}, 0.75) AS q75, "
    f"max({c}) AS max FROM movies"
    for c in _NUM
)


def _hist(col: str, bins: int = 20) -> str:
    return f"""SELECT '{col}' AS column_name, CAST(k AS INTEGER) AS bin,
  lo + (k - 1) * ((hi - lo) / {bins}.0) AS bin_lower, lo + k * ((hi - lo) / {bins}.0) AS bin_upper,
  (SELECT count(*) FROM movies WHERE {col} IS NOT NULL AND
     (CASE WHEN hi = lo THEN {bins} ELSE least(floor(({col} - lo) / ((hi - lo) / {bins}.0)) + 1, {bins}) END) = k)
    AS count
FROM (SELECT min({col}) AS lo, max({col}) AS hi FROM movies), range(1, {bins + 1}) t(k)"""


MOVIE_HISTOGRAMS_SQL = "\nUNION ALL\n".join(
    _hist(c) for c in ["audience_rating", "tomatometer_rating", "runtime_in_minutes"]
)

AUDIENCE_RATING_DENSITY_SQL = """
WITH v AS (SELECT audience_rating AS v FROM movies WHERE audience_rating IS NOT NULL),
s AS (SELECT count(*) AS n, stddev_samp(v) * pow(count(*), -0.2) AS h, min(v) AS lo, max(v) AS hi FROM v),
g AS (SELECT CAST(i AS INTEGER) AS point, lo + i * (hi - lo) / 199.0 AS x, h, n FROM s, range(0, 200) t(i))
SELECT point, x,
       CASE WHEN h > 0 THEN sum(exp(-pow((x - v) / h, 2) / 2) / (h * sqrt(2 * pi()))) / n END AS density
FROM g, v GROUP BY point, x, h, n
"""

RATING_BOX_STATS_SQL = """
WITH v AS (SELECT tomatometer_status, audience_rating AS v FROM movies WHERE audience_rating IS NOT NULL),
q AS (SELECT tomatometer_status, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM v GROUP BY 1),
w AS (SELECT q.*, q3 - q1 AS iqr,
             (SELECT min(v) FROM v WHERE v.tomatometer_status IS NOT DISTINCT FROM q.tomatometer_status
                AND v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
             (SELECT max(v) FROM v WHERE v.tomatometer_status IS NOT DISTINCT FROM q.tomatometer_status
                AND v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker FROM q)
SELECT tomatometer_status, n, q1, median, q3, lower_whisker, upper_whisker,
       (SELECT count(*) FROM v WHERE v.tomatometer_status IS NOT DISTINCT FROM w.tomatometer_status
          AND (v < lower_whisker OR v > upper_whisker)) AS outlier_count
FROM w
"""

RATING_SCATTER_GRID_SQL = """
WITH v AS (SELECT tomatometer_rating AS x, audience_rating AS y FROM movies
           WHERE tomatometer_rating IS NOT NULL AND audience_rating IS NOT NULL),
b AS (SELECT min(x) AS xl, max(x) AS xh, min(y) AS yl, max(y) AS yh FROM v)
SELECT CAST(CASE WHEN xh = xl THEN 20 ELSE least(floor((x - xl) / ((xh - xl) / 20.0)) + 1, 20) END AS INTEGER) AS x_bin,
       CAST(CASE WHEN yh = yl THEN 20 ELSE least(floor((y - yl) / ((yh - yl) / 20.0)) + 1, 20) END AS INTEGER) AS y_bin,
       count(*) AS count
FROM v, b GROUP BY ALL
"""

MOVIE_CORRELATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{a}' AS column_a, '{b}' AS column_b, regr_count({b}, {a}) AS n, "
    f"CASE WHEN regr_count({b}, {a}) >= 2 AND regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0 "
    f"THEN greatest(least(regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})), 1.0), -1.0) END AS r "
    f"FROM movies"
    for a in _NUM for b in _NUM
)

RATING_BY_RELEASE_YEAR_SQL = """
SELECT CAST(year(CAST(try_strptime(trim(in_theaters_date), '%Y-%m-%d') AS DATE)) AS INTEGER) AS release_year,
       count(*) AS movies, avg(audience_rating) AS mean_audience_rating
FROM movies
WHERE audience_rating IS NOT NULL
  AND regexp_full_match(trim(in_theaters_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND try_strptime(trim(in_theaters_date), '%Y-%m-%d') IS NOT NULL
GROUP BY 1
"""

STUDIO_SCORECARD_SQL = """
SELECT studio_name, count(*) AS movies, avg(tomatometer_rating) AS mean_critic_rating,
       avg(audience_rating) AS mean_audience_rating,
       avg(CASE WHEN tomatometer_status IN ('Fresh', 'Certified Fresh') THEN 1.0 ELSE 0.0 END) AS fresh_share
FROM movies WHERE studio_name IS NOT NULL GROUP BY studio_name
"""

MOVIE_PEOPLE_HISTORY_SQL = """
WITH m AS (SELECT *, CASE WHEN regexp_full_match(in_theaters_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                          THEN CAST(try_strptime(in_theaters_date, '%Y-%m-%d') AS DATE) END AS released FROM movies),
r AS (SELECT movie_id, 'directors' AS role, directors AS names, released, audience_rating FROM m
      UNION ALL SELECT movie_id, 'writers', writers, released, audience_rating FROM m
      UNION ALL SELECT movie_id, 'cast', "cast", released, audience_rating FROM m),
c AS (SELECT DISTINCT * FROM (SELECT movie_id, role, released, audience_rating, unnest(string_split(names, ', ')) AS name FROM r) WHERE name <> ''),
p AS (SELECT a.movie_id, role, count(*) AS earlier_credits, avg(b.audience_rating) AS earlier_rating
      FROM c a JOIN c b USING (role, name) WHERE b.released < a.released AND b.audience_rating IS NOT NULL GROUP BY ALL)
SELECT movie_id, role, coalesce(earlier_credits, 0) AS earlier_credits, earlier_rating FROM r LEFT JOIN p USING (movie_id, role)
"""
