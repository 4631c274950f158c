"""Film table: profiling, cleaning and feature engineering for the audience
rating regression.

Everything here is native column expressions, hash aggregates and joins:
token scoring uses higher-order array functions on each row, genre encoding is
an explode plus two aggregates, modes are hash aggregates, and quantiles come
from the size-checked exact quantile operator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions import parse_iso_date
from kestrel.operators import profile
from kestrel.operators.ranking import hash_holdout
from kestrel.operators.relational import attach_scalar
from kestrel.sources.tables import read_table

NUMERIC = ["runtime_in_minutes", "tomatometer_rating", "tomatometer_count", "audience_rating"]
TEXT_MODE_COLUMNS = [
    "movie_title", "genre", "directors", "writers", "cast", "studio_name", "rating", "tomatometer_status",
]
PEOPLE_ROLES = ["directors", "writers", "cast"]
FILL_MODE_COLUMNS = ["movie_title", "genre", "directors", "writers", "cast", "studio_name"]
ENTITY_KEYS = [
    "movie_title", "movie_info", "critics_consensus", "rating", "directors", "writers", "cast", "studio_name",
    "tomatometer_status",
]

# Word scores for critic-consensus polarity: a small built-in lexicon.
DEFAULT_LEXICON = {
    "good": 0.7, "great": 0.8, "brilliant": 0.9, "moving": 0.5, "funny": 0.25,
    "bad": -0.7, "dull": -0.5, "tedious": -0.6, "weak": -0.4, "boring": -0.8,
}
NEGATOR = "not"

# Runtime bands in minutes: (lower exclusive, upper inclusive, label).
RUNTIME_BANDS = [(0, 90, "short"), (90, 150, "medium"), (150, 300, "long")]


# ---------------------------------------------------------------- column-level features


def runtime_binned(col: str | Column = "runtime_in_minutes") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    out = None
    for lo, hi, label in RUNTIME_BANDS:
        cond = (c > lo) & (c <= hi)
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out


def consensus_polarity(text: str | Column, lexicon: dict[str, float] | None = None) -> Column:
    """Mean lexicon score of the letter-run tokens of a text; a token right after
    the negator scores -0.5 times its value; 0 when nothing matches or text is NULL."""
    lex = lexicon or DEFAULT_LEXICON
    t = F.col(text) if isinstance(text, str) else text
    table = F.create_map(*[x for k, v in lex.items() for x in (F.lit(k), F.lit(float(v)))])
    tokens = F.coalesce(F.regexp_extract_all(F.lower(t), F.lit(r"\p{L}+"), 0), F.array().cast("array<string>"))
    # Each token meets the one before it; the last "before" has no token and scores nothing.
    scores = F.zip_with(
        tokens, F.concat(F.array(F.lit("")), tokens),
        lambda tok, before: F.try_element_at(table, tok) * F.when(before == NEGATOR, -0.5).otherwise(1.0),
    )
    found = F.filter(scores, lambda s: s.isNotNull())
    total = F.aggregate(found, F.lit(0.0), lambda acc, s: acc + s)
    return F.when(F.size(found) > 0, total / F.size(found)).otherwise(F.lit(0.0))


def genre_items(movies: DataFrame, cols: list[str]) -> DataFrame:
    """One row per movie and comma-and-space separated genre item, 1-based
    position; a NULL genre keeps one row with a NULL item at position 1."""
    return movies.select(*cols, F.posexplode_outer(F.split(F.col("genre"), ", ")).alias("_pos", "item")).select(
        *cols, F.coalesce(F.col("_pos") + 1, F.lit(1)).cast("int").alias("position"), "item"
    )


def genre_means(rows: DataFrame, target: str = "audience_rating") -> DataFrame:
    """Mean target per genre item over (movie, item) rows."""
    return rows.where(F.col("item").isNotNull()).groupBy("item").agg(F.avg(target).alias("genre_mean"))


def title_genre_rating(rows: DataFrame, means: DataFrame) -> DataFrame:
    """Per title: mean of genre_mean over all genre rows of all movies with that
    title (NULLs ignored).  Rows are first folded to (title, item) counts so the
    join with the genre means sees each pair once."""
    pairs = rows.groupBy("movie_title", "item").agg(F.count(F.lit(1)).alias("_k"))
    valued = pairs.join(means, "item", "left")
    return valued.groupBy("movie_title").agg(
        F.try_divide(
            F.sum(F.col("genre_mean") * F.col("_k")),
            F.sum(F.when(F.col("genre_mean").isNotNull(), F.col("_k"))).cast("double"),
        ).alias("genre_rating")
    )


def genre_target_encoding(movies: DataFrame) -> DataFrame:
    rated = movies.where(F.col("audience_rating").isNotNull())
    rows = genre_items(rated, ["movie_id", "movie_title", "audience_rating"])
    per_title = title_genre_rating(rows, genre_means(rows))
    return rated.select("movie_id", "movie_title").join(per_title, "movie_title", "left").select(
        "movie_id", "movie_title", "genre_rating"
    )


def people_history(movies: DataFrame) -> DataFrame:
    """Per film and role (directors, writers, cast): how many credits its people had in the same role in films released
    before it, and the mean audience rating over those credits (null without any).

    Each person's rated credits are first summed per day, so the running sums of a person with very many films stay short.
    """
    released = F.when(F.col("in_theaters_date") == F.trim("in_theaters_date"), parse_iso_date("in_theaters_date"))
    names = [F.struct(F.lit(role).alias("role"), F.array_distinct(F.filter(F.split(F.col(role), ", "), lambda n: n != "")).alias("names")) for role in PEOPLE_ROLES]
    roles = movies.select("movie_id", "audience_rating", released.alias("released"), F.inline(F.array(*names)))
    credits = roles.where("released IS NOT NULL").select("movie_id", "role", "audience_rating", "released", F.explode("names").alias("name"))
    days = credits.groupBy("role", "name", "released").agg(F.count("audience_rating").alias("rated"), F.sum("audience_rating").alias("ratings"))
    earlier = Window.partitionBy("role", "name").orderBy("released").rowsBetween(Window.unboundedPreceding, -1)
    known = days.select("role", "name", "released", F.sum("rated").over(earlier).alias("rated"), F.sum("ratings").over(earlier).alias("ratings")).where("rated > 0")
    sums = credits.select("movie_id", "role", "name", "released").join(known, ["role", "name", "released"]).groupBy("movie_id", "role").agg(
        F.sum("rated").alias("rated"), F.sum("ratings").alias("ratings"))
    return roles.select("movie_id", "role").join(sums, ["movie_id", "role"], "left").select(
        "movie_id", "role", F.coalesce("rated", F.lit(0)).alias("earlier_credits"), (F.col("ratings") / F.col("rated")).alias("earlier_rating"))


def modes_row(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row holding each column's mode, under the column's own name."""
    m = profile.column_modes(df, cols)
    return m.groupBy().pivot("column_name", cols).agg(F.first("mode"))


def fill_missing(movies: DataFrame) -> DataFrame:
    """critics_consensus to 'Unknown', text columns to their mode, runtime to its mean."""
    modes = modes_row(movies, FILL_MODE_COLUMNS).select(*[F.col(c).alias(f"_mode_{c}") for c in FILL_MODE_COLUMNS])
    mean = movies.agg(F.avg("runtime_in_minutes").alias("_mean_runtime"))
    j = attach_scalar(attach_scalar(movies, modes), mean)
    return j.select(
        "movie_id",
        F.coalesce(F.col("movie_title"), F.col("_mode_movie_title")).alias("movie_title"),
        F.coalesce(F.col("critics_consensus"), F.lit("Unknown")).alias("critics_consensus"),
        *[F.coalesce(F.col(c), F.col(f"_mode_{c}")).alias(c) for c in FILL_MODE_COLUMNS[1:]],
        F.coalesce(F.col("runtime_in_minutes"), F.col("_mean_runtime")).alias("runtime_in_minutes"),
    )


def one_hot_long(movies: DataFrame) -> DataFrame:
    """Indicator rows for critic status and runtime band, NULL read as 'Unknown'."""
    feats = movies.select(
        "movie_id",
        F.coalesce(F.col("tomatometer_status"), F.lit("Unknown")).alias("tomatometer_status"),
        F.coalesce(runtime_binned(), F.lit("Unknown")).alias("runtime_binned"),
    )
    cats = feats.agg(
        F.array_sort(F.collect_set("tomatometer_status")).alias("_c1"),
        F.array_sort(F.collect_set("runtime_binned")).alias("_c2"),
    )
    j = attach_scalar(feats, cats)
    entries = F.concat(
        F.transform(F.col("_c1"), lambda c: F.struct(
            F.lit("tomatometer_status").alias("feature"), c.alias("category"),
            F.when(F.col("tomatometer_status") == c, 1.0).otherwise(0.0).alias("value"))),
        F.transform(F.col("_c2"), lambda c: F.struct(
            F.lit("runtime_binned").alias("feature"), c.alias("category"),
            F.when(F.col("runtime_binned") == c, 1.0).otherwise(0.0).alias("value"))),
    )
    return j.select("movie_id", F.explode(entries).alias("e")).select("movie_id", "e.*")


def entity_collapse(movies: DataFrame) -> DataFrame:
    """One row per distinct entity key combination (no NULL keys), with means."""
    keyed = movies.dropna(subset=ENTITY_KEYS)
    return keyed.groupBy(*ENTITY_KEYS).agg(
        F.count(F.lit(1)).alias("movies"),
        *[F.avg(c).alias(c) for c in NUMERIC],
    )


def movie_features(movies: DataFrame, lexicon: dict[str, float] | None = None) -> DataFrame:
    """The whole cleaning chain over rated movies, ending per entity in six
    numeric features (runtime, critic rating and count, genre rating, consensus
    sentiment, runtime x genre rating), two categorical ones (critic status,
    runtime band) and the mean audience rating as the target.

    Genre encoding and the fills are fitted on all rated movies, as an
    exploratory feature table; model training refits them on its train rows.
    """
    rated = movies.where(F.col("audience_rating").isNotNull())
    filled = fill_missing(rated).join(
        rated.select("movie_id", "movie_info", "rating", "tomatometer_status", "tomatometer_rating",
                     "tomatometer_count", "audience_rating"),
        "movie_id",
    )
    encoded = filled.join(genre_target_encoding(rated).drop("movie_title"), "movie_id")
    collapsed = encoded.dropna(subset=ENTITY_KEYS).groupBy(*ENTITY_KEYS).agg(
        F.count(F.lit(1)).alias("movies"),
        F.avg("runtime_in_minutes").alias("runtime_in_minutes"),
        F.avg("tomatometer_rating").alias("tomatometer_rating"),
        F.avg("tomatometer_count").alias("tomatometer_count"),
        F.avg("genre_rating").alias("genre_rating"),
        F.avg("audience_rating").alias("audience_rating"),
    )
    return collapsed.select(
        *ENTITY_KEYS,
        "movies",
        "runtime_in_minutes",
        "tomatometer_rating",
        "tomatometer_count",
        "genre_rating",
        consensus_polarity("critics_consensus", lexicon).alias("critics_sentiment"),
        (F.col("runtime_in_minutes") * F.col("genre_rating")).alias("runtime_x_genre_rating"),
        runtime_binned().alias("runtime_binned"),
        "audience_rating",
    )


def head_tail(movies: DataFrame, n: int = 5) -> DataFrame:
    cols = ["movie_id", "movie_title", "audience_rating"]
    from pyspark.sql import Window

    head = movies.select(*cols).orderBy("movie_id").limit(n).withColumn("end", F.lit("head")).withColumn(
        "rank", F.row_number().over(Window.orderBy("movie_id"))
    )
    tail = movies.select(*cols).orderBy(F.col("movie_id").desc()).limit(n).withColumn(
        "end", F.lit("tail")
    ).withColumn("rank", F.row_number().over(Window.orderBy(F.col("movie_id").desc())))
    return head.unionByName(tail).select("end", F.col("rank").cast("int"), *cols)


def rating_by_release_year(movies: DataFrame) -> DataFrame:
    year = F.year(parse_iso_date("in_theaters_date")).cast("int")
    return (
        movies.where(F.col("audience_rating").isNotNull())
        .select(year.alias("release_year"), "audience_rating")
        .where(F.col("release_year").isNotNull())
        .groupBy("release_year")
        .agg(F.count(F.lit(1)).alias("movies"), F.avg("audience_rating").alias("mean_audience_rating"))
        .orderBy("release_year")
    )


def train_test_split(movies: DataFrame, seed: int = 42, test_fraction: float = 0.3) -> DataFrame:
    rated = movies.where(F.col("audience_rating").isNotNull()).select("movie_id")
    return hash_holdout(rated, "movie_id", seed, test_fraction)


def studio_scorecard(movies: DataFrame) -> DataFrame:
    """Per studio (named ones only): films, mean critic and audience ratings
    over non-NULL values, and the share of films rated Fresh or Certified Fresh."""
    fresh = F.col("tomatometer_status").isin("Fresh", "Certified Fresh").cast("double")
    return movies.where(F.col("studio_name").isNotNull()).groupBy("studio_name").agg(
        F.count(F.lit(1)).alias("movies"),
        F.avg("tomatometer_rating").alias("mean_critic_rating"),
        F.avg("audience_rating").alias("mean_audience_rating"),
        F.avg(F.coalesce(fresh, F.lit(0.0))).alias("fresh_share"),
    )


# ---------------------------------------------------------------- jobs over a table folder


def _movies(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "movies")


def run_movie_entity_collapse(spark: SparkSession, root: str) -> DataFrame:
    return entity_collapse(_movies(spark, root))


def run_movie_genre_rows(spark: SparkSession, root: str) -> DataFrame:
    return genre_items(_movies(spark, root), ["movie_id"]).withColumnRenamed("item", "genre")


def run_movie_genre_target_encoding(spark: SparkSession, root: str) -> DataFrame:
    return genre_target_encoding(_movies(spark, root))


def run_consensus_sentiment(spark: SparkSession, root: str) -> DataFrame:
    m = _movies(spark, root)
    return m.select("movie_id", consensus_polarity("critics_consensus").alias("critics_sentiment"))


def run_runtime_bins(spark: SparkSession, root: str) -> DataFrame:
    m = _movies(spark, root)
    return m.select("movie_id", "runtime_in_minutes", runtime_binned().alias("runtime_binned"))


def run_movie_column_modes(spark: SparkSession, root: str) -> DataFrame:
    return profile.column_modes(_movies(spark, root), TEXT_MODE_COLUMNS)


def run_movie_fill_missing(spark: SparkSession, root: str) -> DataFrame:
    return fill_missing(_movies(spark, root))


def run_movie_one_hot_categories(spark: SparkSession, root: str) -> DataFrame:
    return one_hot_long(_movies(spark, root))


def run_movie_features(spark: SparkSession, root: str) -> DataFrame:
    return movie_features(_movies(spark, root))


def run_movie_train_test_split(spark: SparkSession, root: str) -> DataFrame:
    return train_test_split(_movies(spark, root))


def run_movie_head_tail(spark: SparkSession, root: str) -> DataFrame:
    return head_tail(_movies(spark, root))


def run_movie_table_profile(spark: SparkSession, root: str) -> DataFrame:
    return profile.table_profile(_movies(spark, root))


def run_movie_null_counts(spark: SparkSession, root: str) -> DataFrame:
    return profile.null_counts(_movies(spark, root))


def run_movie_null_map(spark: SparkSession, root: str) -> DataFrame:
    return profile.null_map(_movies(spark, root), "movie_id")


def run_movie_describe(spark: SparkSession, root: str) -> DataFrame:
    return profile.describe(_movies(spark, root), NUMERIC)


def run_movie_histograms(spark: SparkSession, root: str) -> DataFrame:
    return profile.histogram(
        _movies(spark, root), ["audience_rating", "tomatometer_rating", "runtime_in_minutes"], bins=20
    )


def run_audience_rating_density(spark: SparkSession, root: str) -> DataFrame:
    return profile.kernel_density(_movies(spark, root), "audience_rating", points=200)


def run_rating_box_stats(spark: SparkSession, root: str) -> DataFrame:
    return profile.box_stats(_movies(spark, root), "tomatometer_status", "audience_rating")


def run_rating_scatter_grid(spark: SparkSession, root: str) -> DataFrame:
    return profile.grid_counts(_movies(spark, root), "tomatometer_rating", "audience_rating", bins=20)


def run_movie_correlations(spark: SparkSession, root: str) -> DataFrame:
    return profile.correlation_matrix(_movies(spark, root), NUMERIC)


def run_rating_by_release_year(spark: SparkSession, root: str) -> DataFrame:
    return rating_by_release_year(_movies(spark, root))


def run_studio_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return studio_scorecard(_movies(spark, root))


def run_movie_people_history(spark: SparkSession, root: str) -> DataFrame:
    return people_history(read_table(spark, root, "movies"))
