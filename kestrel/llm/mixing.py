"""Mix sources to target weights with a curriculum that changes over training time.

Each source has a weight at the start and at the end of training and moves
between them in a straight line.  The integral of its weight sets how many
words it supplies in all.  Its documents stand in a fixed random order, one
pass after another, and its cumulative demand, inverted, gives the training
time at which each of them is due.  Sorted by that time, the sources mix in
the proportions of their weights at every point of the training.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.operators.ranking import HASH_BITS, hash_rank
from kestrel.sources.tables import read_table

#: Weights at the start and the end of training for the first, second and third source, then again from the first.
SCHEDULE = ((6.0, 4.0), (1.5, 2.5), (0.5, 1.5))
WORD = r"[^\x20\x09-\x0D]+"
BUCKET_BITS = 12


def _pick(values: list[float], place: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), (place % len(values) + 1).cast("int"))


def source_targets(totals: DataFrame, schedule: tuple[tuple[float, float], ...], passes: float, limit: float) -> DataFrame:
    """Words that each source supplies: columns of `totals` (key, source_size) and begin, end, target.

    `passes` times all words are shared in proportion to the sources' integrated weights.  A source's target stops
    at `limit` times its size; the excess goes to the others by weight until none is above.  There is one row per source.
    """
    by_name = Window.orderBy("key")
    weighted = (
        totals.withColumn("place", F.row_number().over(by_name) - 1)
        .withColumn("begin", _pick([a for a, _ in schedule], F.col("place")))
        .withColumn("end", _pick([b for _, b in schedule], F.col("place")))
        .withColumn("weight", (F.col("begin") + F.col("end")) / 2)
        .withColumn("most", F.col("source_size") * F.lit(float(limit)))
    )
    # Filling sources in the order of most / weight: the words per unit of weight once the earlier ones are full.
    filling = Window.orderBy(F.col("most") / F.col("weight"), "key")
    everything = Window.partitionBy()
    level = (
        (F.sum("source_size").over(everything) * F.lit(float(passes)) - (F.sum("most").over(filling) - F.col("most")))
        / (F.sum("weight").over(everything) - (F.sum("weight").over(filling) - F.col("weight")))
    )
    return (
        weighted.withColumn("level", level).withColumn("level", F.max("level").over(everything))
        .select("key", "source_size", "begin", "end", F.least("most", F.col("level") * F.col("weight")).alias("target"))
    )


def curriculum(
    docs: DataFrame, schedule: tuple[tuple[float, float], ...] = SCHEDULE, passes: float = 1.5, limit: int = 2, seed: int = 17
) -> DataFrame:
    """`docs` with the training times at which each document is due.

    Adds size (words), source_size, target (both in words, of the document's source) and positions: the times from
    0 to 1 at which the document is read, none if the mix leaves it out and at most `limit`.  Columns of these names are
    replaced.  Schedules go to the sources in the code-point order of their names, a null source last.

    The result depends only on the rows and the seed.  A document is taken whole if its middle lies within its
    source's target.  Null and blank texts have size 0 and count as read where they stand.  Repeated rows are rows of
    their own.  An empty table gives an empty one.
    """
    mark = "mix_"
    while any(c.startswith(mark) for c in docs.columns):
        mark = "_" + mark
    key, size, order, bucket = (mark + n for n in ("key", "size", "order", "bucket"))
    rows = (
        docs.withColumn(key, F.coalesce(F.concat(F.lit("0"), F.col("source").cast("string")), F.lit("1")))
        .withColumn(size, F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))
        .withColumn(order, F.xxhash64(F.lit(seed), "doc_id", "text"))
        .withColumn(bucket, F.shiftrightunsigned(order, 64 - BUCKET_BITS))
    )
    # A source's order is cut into buckets by the first bits of the hash, so no task sees a whole source.
    buckets = rows.groupBy(F.col(key).alias("key"), F.col(bucket).alias("bucket")).agg(F.sum(size).alias("words"))
    before = F.sum("words").over(Window.partitionBy("key").orderBy("bucket")) - F.col("words")
    totals = buckets.groupBy("key").agg(F.sum("words").alias("source_size"))
    places = buckets.withColumn("before", before).join(source_targets(totals, schedule, passes, limit), "key").select(
        F.col("key").alias(key), F.col("bucket").alias(bucket),
        *[F.col(c).alias(mark + c) for c in ("before", "source_size", "begin", "end", "target")])
    inside = F.sum(size).over(Window.partitionBy(key, bucket).orderBy(order, "doc_id").rowsBetween(Window.unboundedPreceding, -1))
    begin, end, target, source_size = (F.col(mark + c) for c in ("begin", "end", "target", "source_size"))

    def due(read: Column) -> Column:
        """The time t at which the integral of begin + (end - begin) t reaches this share of the whole."""
        share = read / target
        return share * (begin + end) / (begin + F.sqrt(begin * begin + (end * end - begin * begin) * share))

    placed = (
        rows.withColumn(mark + "inside", F.coalesce(inside, F.lit(0))).join(places, [key, bucket])
        .withColumn(mark + "start", F.col(mark + "before") + F.col(mark + "inside") + F.col(size) / 2)
    )
    reads = F.transform(F.sequence(F.lit(0), F.lit(limit - 1)), lambda n: F.col(mark + "start") + n * source_size)
    positions = F.transform(F.filter(reads, lambda read: read < target), due)
    added = {"size": F.col(size), "source_size": source_size, "target": target, "positions": positions}
    return placed.select(*[c for c in docs.columns if c not in added], *[v.alias(n) for n, v in added.items()])


def training_places(placed: DataFrame) -> DataFrame:
    """The rows of `curriculum` with places: where each reading of the document stands in the training order of all sources, from 1.

    Readings that are due at the same time follow each other by doc_id.  Documents that the mix leaves out have no places.
    """
    readings = (
        placed.select(F.struct(*placed.columns).alias("whole"), F.monotonically_increasing_id().alias("row"))
        .select("row", "whole", F.explode_outer("whole.positions").alias("position"))
        .withColumn("read", F.col("position").isNotNull())
        # Documents that are left out are spread, so that no task gets them all.
        .withColumn("due", F.least(F.floor(F.col("position") * F.lit(float(1 << HASH_BITS))), F.lit((1 << HASH_BITS) - 1)))
        .withColumn("due", F.when(F.col("read"), F.col("due")).otherwise(F.pmod(F.xxhash64("row"), F.lit(1 << HASH_BITS))))
        .withColumn("tie", F.col("whole.doc_id"))
    )
    ranked = hash_rank(readings.drop("position"), "due", "tie", ["read"], "place")
    together = ranked.groupBy("row").agg(F.first("whole").alias("whole"), F.array_sort(F.collect_list(F.when(F.col("read"), F.col("place")))).alias("places"))
    return together.select("whole.*", "places")


def run_curriculum(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes from each document of the corpus, repeats counted, and where in the training order it reads them."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", "text")
    mix = training_places(curriculum(docs).drop("source", "text"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("places")).alias("taken"), "places")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix in training order, as often as they are read, with the columns of `docs`."""
    whole = F.struct(*docs.columns).alias("whole")
    placed = curriculum(docs.select("doc_id", "source", "text", whole), **options)
    return placed.select("whole", F.explode("positions").alias("position")).orderBy("position").select("whole.*")
