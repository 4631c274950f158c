"""Exact, repeatable ranking of rows by a hash, without a global single-task sort.

A plain ``row_number()`` over the whole table runs in one task.  Here the hash
space is cut into 2^16 equal prefix buckets: one small aggregate counts rows per
bucket, a window over those few counts gives each bucket's offset, and rows are
numbered only inside their own bucket.  The global rank is offset + in-bucket
number, so the work spreads over up to 65,536 independent groups while the
result is exactly that of one global sort by (hash, tie-break).
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PREFIX_BITS = 16
HASH_BITS = 60


def _fraction(value: float | str) -> Fraction:
    return Fraction(str(value)).limit_denominator(10**9)


def ceil_fraction(n: Column, fraction: float | str) -> Column:
    """ceil(fraction x n) in exact integer arithmetic (0.3 x 10 is 3, not 4)."""
    q = _fraction(fraction)
    return F.floor((n * F.lit(q.numerator) + F.lit(q.denominator - 1)) / F.lit(q.denominator)).cast("long")


def floor_fraction(n: Column, fraction: float | str) -> Column:
    q = _fraction(fraction)
    return F.floor(n * F.lit(q.numerator) / F.lit(q.denominator)).cast("long")


def remainder_fraction(n: Column, fraction: float | str) -> Column:
    """Numerator of the fractional part of fraction x n, over the fraction's denominator."""
    q = _fraction(fraction)
    return F.pmod(n * F.lit(q.numerator), F.lit(q.denominator))


def hash_rank(
    df: DataFrame,
    hash_col: str,
    tie_col: str,
    group_cols: tuple[str, ...] | list[str] = (),
    rank_col: str = "hash_rank",
    size_col: str | None = None,
) -> DataFrame:
    """Add the 1-based rank of every row within its group, ordered by (hash, tie).

    ``hash_col`` must hold values in [0, 2^60), as ``split_hash`` produces.  The
    group columns should have few values (classes of a label): the per-bucket
    counts table has at most groups x 65,536 rows and is broadcast.
    """
    groups = list(group_cols)
    bucket = F.shiftright(F.col(hash_col), HASH_BITS - PREFIX_BITS)
    x = df.withColumn("_bucket", bucket)
    counts = x.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_bucket_rows"))
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_bucket_rows").over(before), F.lit(0)))
    if size_col:
        offsets = offsets.withColumn(size_col, F.sum("_bucket_rows").over(Window.partitionBy(*groups)))
    offsets = offsets.drop("_bucket_rows")
    within = Window.partitionBy(*groups, "_bucket").orderBy(F.col(hash_col), F.col(tie_col))
    ranked = x.withColumn("_in_bucket", F.row_number().over(within))
    renamed = offsets.select(
        *[F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)],
        F.col("_bucket").alias("_ob"), *[c for c in offsets.columns if c not in groups and c != "_bucket"],
    )
    cond = F.col("_bucket") == F.col("_ob")
    for i, g in enumerate(groups):
        cond = cond & F.col(g).eqNullSafe(F.col(f"_g{i}"))
    out = ranked.join(F.broadcast(renamed), cond).drop("_ob", *[f"_g{i}" for i in range(len(groups))])
    return out.withColumn(rank_col, (F.col("_offset") + F.col("_in_bucket")).cast("long")).drop(
        "_bucket", "_offset", "_in_bucket"
    )


def hash_holdout(
    df: DataFrame,
    key_col: str,
    seed: int | str,
    test_fraction: float,
    split_col: str = "split",
) -> DataFrame:
    """Plain hold-out: the ceil(fraction x n) rows with the smallest seeded key hash
    (ties by smaller key) are 'test', the rest 'train'."""
    from kestrel.functions import split_hash

    h = df.withColumn("_h", split_hash(seed, key_col))
    ranked = hash_rank(h, "_h", key_col, rank_col="_rank", size_col="_n")
    is_test = F.col("_rank") <= ceil_fraction(F.col("_n"), test_fraction)
    return ranked.withColumn(split_col, F.when(is_test, "test").otherwise("train")).drop("_h", "_rank", "_n")


def stratified_holdout(
    df: DataFrame,
    key_col: str,
    label_col: str,
    seed: int | str,
    test_fraction: float,
    split_col: str = "split",
) -> DataFrame:
    """Hold-out that keeps class proportions.

    The test size is T = ceil(fraction x n).  Class c first gets floor(fraction x
    n_c) places; the T minus their sum places left go one each to the classes with
    the largest fractional part of fraction x n_c, ties to the smaller class value.
    Within a class the rows with the smallest seeded key hash are chosen.
    """
    from kestrel.functions import split_hash

    h = df.withColumn("_h", split_hash(seed, key_col))
    ranked = hash_rank(h, "_h", key_col, group_cols=[label_col], rank_col="_rank")
    classes = df.groupBy(label_col).agg(F.count(F.lit(1)).alias("_nc"))
    everything = Window.partitionBy()
    by_remainder = Window.orderBy(F.col("_rem").desc(), F.col(label_col).asc_nulls_first())
    quotas = (
        classes.withColumn("_floor", floor_fraction(F.col("_nc"), test_fraction))
        .withColumn("_rem", remainder_fraction(F.col("_nc"), test_fraction))
        .withColumn("_total", ceil_fraction(F.sum("_nc").over(everything), test_fraction))
        .withColumn("_left", F.col("_total") - F.sum("_floor").over(everything))
        .withColumn("_order", F.row_number().over(by_remainder))
        .withColumn("_quota", F.col("_floor") + F.when(F.col("_order") <= F.col("_left"), 1).otherwise(0))
        .select(label_col, "_quota")
    )
    quotas = quotas.withColumnRenamed(label_col, "_label")
    out = ranked.join(F.broadcast(quotas), F.col(label_col).eqNullSafe(F.col("_label")), "left")
    is_test = F.col("_rank") <= F.col("_quota")
    return out.select(*df.columns, F.when(is_test, "test").otherwise("train").alias(split_col))


def hash_folds(df: DataFrame, key_col: str, seed: int | str, folds: int = 5, fold_col: str = "fold") -> DataFrame:
    """Deal rows into folds 1..k by their rank under the seeded key hash:
    rank 1 goes to fold 1, rank 2 to fold 2, ..., rank k + 1 to fold 1 again."""
    from kestrel.functions import split_hash

    h = df.withColumn("_h", split_hash(seed, key_col))
    ranked = hash_rank(h, "_h", key_col, rank_col="_rank")
    return ranked.withColumn(fold_col, (F.pmod(F.col("_rank") - 1, F.lit(folds)) + 1).cast("int")).drop(
        "_h", "_rank"
    )


def ordered_rank(
    df: DataFrame,
    order_col: str,
    tie_col: str,
    rank_col: str = "rank",
    buckets: int = 256,
) -> DataFrame:
    """Add the exact 1-based rank of every row ordered by (order_col, tie_col).

    Approximate quantiles of the order key (a fixed-size summary of ``buckets``
    numbers, the only thing brought to the driver) cut the key range into
    buckets; rows are numbered inside their bucket and shifted by the row count
    of all earlier buckets.  Equal keys always share a bucket, so the ranks are
    exact, and no step sorts the whole table in one task.
    """
    probs = [i / buckets for i in range(1, buckets)]
    row = df.agg(F.percentile_approx(F.col(order_col).cast("double"), probs, 10000).alias("s")).first()
    splits = sorted(set(v for v in (row["s"] or []) if v is not None))
    bound = F.array(*[F.lit(float(v)) for v in splits]) if splits else F.array().cast("array<double>")
    key = F.col(order_col).cast("double")
    x = df.withColumn("_bucket", F.size(F.filter(bound, lambda s: s <= key)))
    counts = x.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_bucket_rows"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_bucket_rows").over(before), F.lit(0))).drop(
        "_bucket_rows"
    )
    within = Window.partitionBy("_bucket").orderBy(F.col(order_col), F.col(tie_col))
    ranked = x.withColumn("_in_bucket", F.row_number().over(within))
    out = ranked.join(F.broadcast(offsets), "_bucket")
    return out.withColumn(rank_col, (F.col("_offset") + F.col("_in_bucket")).cast("long")).drop(
        "_bucket", "_offset", "_in_bucket"
    )
