"""Delete repeated runs of lines with a suffix array over line ids.

Every line that is not blank becomes an id, and a document a sequence of ids.
Prefix doubling sorts all suffixes by their first 1, 2, 4, ... lines: the
rank of 2n lines is the sort position of the pair (rank of the first n,
rank of the next n).  Suffixes that share a prefix lie next to each other in
this order, an interval of common prefix.  A run of lines repeats if its interval holds
several places; the first place keeps it and the others lose it.

A run counts from `min_words` words on, which bounds the depth: each longer
repeat is the union of its shortest runs of that many words, taken from every
start and towards every end.  Lines and prefixes that occur once cannot be part of a
repeat and leave the sort at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
DOC = ["id", "content"]


def _ranks(pairs: DataFrame, parts: list[str]) -> DataFrame:
    """Sort the distinct values of `parts` that occur more than once; `rank` keeps their order."""
    repeated = pairs.groupBy(*parts).agg(F.count("*").alias("size")).where("size > 1").drop("size")
    return repeated.orderBy(*parts).withColumn("rank", F.monotonically_increasing_id()).checkpoint()


def _runs(lines: DataFrame, min_words: int) -> DataFrame:
    """The shortest runs of at least `min_words` words, from every line on and up to every line: start, length."""
    doc = Window.partitionBy(*DOC)
    sums = lines.withColumn("after", F.sum("words").over(doc.orderBy("place"))).withColumn("before", F.col("after") - F.col("words"))
    counted = (
        sums.withColumn("total", F.sum("words").over(doc))
        .withColumn("onward", F.count("*").over(doc.orderBy("before").rangeBetween(Window.currentRow, min_words - 1)))
        .withColumn("backward", F.count("*").over(doc.orderBy("after").rangeBetween(1 - min_words, Window.currentRow)))
    )
    found = counted.select(*DOC, F.explode(F.array(
        F.when(F.col("total") - F.col("before") >= min_words, F.struct(F.col("place").alias("start"), F.col("onward").alias("length"))),
        F.when(F.col("after") >= min_words, F.struct((F.col("place") - F.col("backward") + 1).alias("start"), F.col("backward").alias("length"))),
    )).alias("run"))
    return found.where("run IS NOT NULL").select(*DOC, "run.start", "run.length").distinct()


def repeated_runs(lines: DataFrame, min_words: int) -> DataFrame:
    """Later copies of repeated runs: id, content, start, length, in places of `lines`.

    `lines` has id and content (which name a document), place (from 0 in each), words, id_a and id_b (which name the line).
    """
    names = _ranks(lines, ["id_a", "id_b"])
    level = lines.join(names, ["id_a", "id_b"]).select(*DOC, "place", "rank").checkpoint()
    # Runs with a line that occurs once cannot repeat.
    runs = _runs(lines, min_words).join(level.select(*DOC, F.col("place").alias("start")), [*DOC, "start"]).checkpoint()
    longest = runs.agg(F.max("length")).first()[0] or 0
    later, depth = None, 1
    while depth <= longest:
        ranks = level.select(*DOC, F.col("place").alias("start"), F.col("rank").alias("head"))
        tails = level.select(*DOC, F.col("place").alias("tail_start"), F.col("rank").alias("tail"))
        # Two overlapping prefixes of `depth` lines name the interval of suffixes that share `length` lines.
        named = (
            runs.where(F.col("length").between(depth, 2 * depth - 1)).join(ranks, [*DOC, "start"])
            .withColumn("tail_start", F.col("start") + F.col("length") - depth).join(tails, [*DOC, "tail_start"])
            .select(*DOC, "start", "length", "head", "tail")
        )
        place = F.struct(*DOC, "start")
        first = named.groupBy("length", "head", "tail").agg(F.min(place).alias("first"), F.count("*").alias("size")).where("size > 1")
        copies = named.join(first, ["length", "head", "tail"]).where(place != F.col("first")).select(*DOC, "start", "length")
        later = copies if later is None else later.unionByName(copies)
        if 2 * depth <= longest:
            nexts = level.select(*DOC, (F.col("place") - depth).alias("place"), F.col("rank").alias("second"))
            pairs = level.withColumnRenamed("rank", "first").join(nexts, [*DOC, "place"])
            level = pairs.join(_ranks(pairs, ["first", "second"]), ["first", "second"]).select(*DOC, "place", "rank").checkpoint()
        depth *= 2
    return later if later is not None else runs.where("false")


def remove_repeated_lines(docs: DataFrame, min_words: int = 25) -> DataFrame:
    """Delete every later copy of a run of whole lines that has at least `min_words` words in all.

    Returns one row per row of `docs`: doc_id, text (without the deleted lines), lines, lines_removed.  The first copy, by
    doc_id and then by place in the text, stays; it may be in the same document.  Runs ignore blank lines between their
    lines, and blank lines are never deleted.  Lines are compared exactly.

    A null text stays null, with 0 lines.  Rows that are equal in doc_id and text count as one document and get the same
    text.  Documents without a doc_id come after all others.  Other columns of `docs` are not read.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = rows.withColumn("id", F.coalesce("doc_id", F.lit(2**63 - 1))).withColumn("content", F.xxhash64("text"))
    numbered = F.transform(F.split("text", "\n"), lambda line, at: F.struct(at.alias("at"), line.alias("line")))
    filled = F.filter(numbered, lambda item: item["line"].rlike(WORD))
    lines = (
        rows.select(*DOC, F.posexplode(filled).alias("place", "item"))
        .select(*DOC, F.col("place").cast("long").alias("place"), "item.at",
                F.regexp_count("item.line", F.lit(WORD)).cast("long").alias("words"),
                F.xxhash64("item.line").alias("id_a"), F.xxhash64(F.lit(1), "item.line").alias("id_b"))
        .repartition(*DOC).distinct().checkpoint()
    )
    gone = (
        repeated_runs(lines, min_words)
        .select(*DOC, F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("place")).distinct()
        .join(lines, [*DOC, "place"]).select(*DOC, F.floor(F.col("at") / 64).cast("int").alias("word"), (F.col("at") % 64).alias("bit"))
    )
    # Deleted lines as a bit map, 64 lines to a number, so that long texts are rebuilt in one pass.
    maps = (
        gone.groupBy(*DOC, "word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"), F.count("*").alias("removed"))
        .groupBy(*DOC).agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("bits"),
                           F.max("word").alias("last"), F.sum("removed").alias("removed"))
        .select(*DOC, "removed", F.transform(F.sequence(F.lit(0), "last"), lambda w: F.coalesce(F.col("bits")[w], F.lit(0))).alias("bits"))
    )
    stays = F.filter(F.split("text", "\n"), lambda _, at: F.coalesce(
        F.getbit(F.get("bits", F.floor(at / 64).cast("int")), at % 64), F.lit(0)) == 0)
    return rows.join(maps, DOC, "left").select(
        "doc_id", F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(stays, "\n")).alias("text"),
        F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("lines"),
        F.coalesce("removed", F.lit(0)).alias("lines_removed"))


def run_remove_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """The corpus without later copies of passages that repeat within or across documents."""
    return remove_repeated_lines(read_table(spark, root, "documents"))
