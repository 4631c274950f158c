import pytest
from pyspark.sql import functions as F

from kestrel.plans import movies, movies_sql
from tests.compare import assert_same
from tests.conftest import duck_for

CASES = [
    ("movie_genre_rows", movies.run_movie_genre_rows, movies_sql.MOVIE_GENRE_ROWS_SQL, False),
    ("movie_genre_target_encoding", movies.run_movie_genre_target_encoding,
     movies_sql.MOVIE_GENRE_TARGET_ENCODING_SQL, False),
    ("movie_entity_collapse", movies.run_movie_entity_collapse, movies_sql.MOVIE_ENTITY_COLLAPSE_SQL, False),
    ("runtime_bins", movies.run_runtime_bins, movies_sql.RUNTIME_BINS_SQL, False),
    ("movie_column_modes", movies.run_movie_column_modes, movies_sql.MOVIE_COLUMN_MODES_SQL, False),
    ("movie_fill_missing", movies.run_movie_fill_missing, movies_sql.MOVIE_FILL_MISSING_SQL, False),
    ("movie_one_hot_categories", movies.run_movie_one_hot_categories,
     movies_sql.MOVIE_ONE_HOT_CATEGORIES_SQL, False),
    ("movie_train_test_split", movies.run_movie_train_test_split, movies_sql.MOVIE_TRAIN_TEST_SPLIT_SQL, False),
    ("movie_head_tail", movies.run_movie_head_tail, movies_sql.MOVIE_HEAD_TAIL_SQL, False),
    ("movie_null_counts", movies.run_movie_null_counts, movies_sql.MOVIE_NULL_COUNTS_SQL, False),
    ("movie_null_map", movies.run_movie_null_map, movies_sql.MOVIE_NULL_MAP_SQL, False),
    ("movie_describe", movies.run_movie_describe, movies_sql.MOVIE_DESCRIBE_SQL, False),
    ("movie_histograms", movies.run_movie_histograms, movies_sql.MOVIE_HISTOGRAMS_SQL, False),
    ("audience_rating_density", movies.run_audience_rating_density, movies_sql.AUDIENCE_RATING_DENSITY_SQL, False),
    ("rating_box_stats", movies.run_rating_box_stats, movies_sql.RATING_BOX_STATS_SQL, False),
    ("rating_scatter_grid", movies.run_rating_scatter_grid, movies_sql.RATING_SCATTER_GRID_SQL, False),
    ("movie_correlations", movies.run_movie_correlations, movies_sql.MOVIE_CORRELATIONS_SQL, False),
    ("rating_by_release_year", movies.run_rating_by_release_year, movies_sql.RATING_BY_RELEASE_YEAR_SQL, False),
    ("studio_scorecard", movies.run_studio_scorecard, movies_sql.STUDIO_SCORECARD_SQL, False),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_movies_match_sql(spark, sf_dir, duck, name, job, sql, ordered):
    assert_same(job(spark, sf_dir), duck, sql, ordered=ordered)


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_movies_match_sql_on_odd_rows(spark, odd_dir, name, job, sql, ordered):
    assert_same(job(spark, odd_dir), duck_for(odd_dir), sql, ordered=ordered)


def _brute_polarity(text, lexicon):
    import re

    if text is None:
        return 0.0
    toks = re.findall(r"[^\W\d_]+", text.lower())
    scores = []
    for i, t in enumerate(toks):
        if t in lexicon:
            v = lexicon[t]
            scores.append(-0.5 * v if i > 0 and toks[i - 1] == "not" else v)
    return sum(scores) / len(scores) if scores else 0.0


def test_consensus_polarity_matches_brute_force(spark):
    texts = ["Not good, but GREAT fun.", "not not bad", None, "", "dull dull brilliant", "nothing here",
             "Café was not boring", "good-bad"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "movie_id long, critics_consensus string")
    got = {r[0]: r[1] for r in df.select("movie_id", movies.consensus_polarity("critics_consensus")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == pytest.approx(_brute_polarity(t, movies.DEFAULT_LEXICON)), t


def test_runtime_band_edges(spark):
    df = spark.createDataFrame([(0.0,), (90.0,), (150.0,), (300.0,), (301.0,), (None,), (0.5,)], "r double")
    got = [r[0] for r in df.select(movies.runtime_binned("r")).collect()]
    assert got == [None, "short", "medium", "long", None, None, "short"]


def test_genre_encoding_example(spark):
    df = spark.createDataFrame(
        [(1, "A", "x, y", 80.0), (2, "B", "x", 40.0)], "movie_id long, movie_title string, genre string, "
        "audience_rating double")
    got = {r.movie_id: r.genre_rating for r in movies.genre_target_encoding(df).collect()}
    assert got == {1: pytest.approx(70.0), 2: pytest.approx(60.0)}


def test_movie_features_one_row_per_entity(spark, sf_dir):
    feats = movies.run_movie_features(spark, sf_dir)
    keys = movies.ENTITY_KEYS
    assert feats.count() == feats.select(*keys).distinct().count()
    assert feats.where(F.col("audience_rating").isNull()).count() == 0
