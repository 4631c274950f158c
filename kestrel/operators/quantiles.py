"""Exact quantiles (linear interpolation between order statistics) without
holding a column's values in one aggregation buffer.

Spark's exact ``percentile`` keeps a value-to-count map per group, which grows
with the number of distinct values.  Here:

1. a fixed-size sketch per group gives, a little below and above each wanted
   quantile, two values that surely have it between them;
2. one aggregate counts the rows of each value between these, and all rows in
   each gap between them as one, so next to nothing of a group is left;
3. running counts over what is left tell which values have the wanted ranks.

The result equals pandas/numpy "linear" quantiles at position p x (n - 1).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, cols: list[str], how: str = "inner") -> DataFrame:
    """Join on columns that may hold NULL (a NULL group is a group)."""
    if not cols:
        return left.crossJoin(right) if how == "inner" else left.join(right, how=how)
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in cols else F.col(c) for c in right.columns])
    cond = None
    for c in cols:
        eq = F.col(c).eqNullSafe(F.col(f"_r_{c}"))
        cond = eq if cond is None else cond & eq
    out = left.join(renamed, cond, how)
    return out if how in ("left_semi", "left_anti") else out.drop(*[f"_r_{c}" for c in cols])


def exact_quantiles(
    df: DataFrame, value_col: str, group_cols: list[str], probs: list[float], out_col: str = "quantiles", accuracy: int = 10_000,
    few_groups: bool = False,
) -> DataFrame:
    """One row per group: ``n`` and an array of the requested quantiles (NULL
    values ignored; groups without values are absent).

    ``accuracy`` is that of the sketch; about 20 / ``accuracy`` of a group's rows are looked at for each quantile.
    With ``few_groups``, for a number of groups with a fixed bound, the sketches are sent to all tasks."""
    vals = df.select(*group_cols, F.col(value_col).cast("double").alias("_v")).where(
        F.col("_v").isNotNull() & ~F.isnan("_v")
    )
    # The sketch may be one rank in `accuracy` off; ten leave room for its merging.  In small groups, rounding can leave a
    # wanted rank just outside: then it is the first or last one of a gap.
    around = [min(max(p + side * 10 / accuracy, 0.0), 1.0) for side in (-1, 1) for p in probs]
    bounds = vals.groupBy(*group_cols).agg(F.count("*").alias("_n"), F.percentile_approx("_v", around, accuracy).alias("_bounds"))
    v, low, high = F.col("_v"), F.slice("_bounds", 1, len(probs)), F.slice("_bounds", len(probs) + 1, len(probs))
    near = F.exists(F.arrays_zip(low.alias("low"), high.alias("high")), lambda b: v.between(b["low"], b["high"]))
    gap = F.size(F.filter(high, lambda h: h < v))
    left = (
        join_null_safe(vals, F.broadcast(bounds) if few_groups else bounds, group_cols)
        .groupBy(*group_cols, "_n", F.when(near, v).alias("_value"), F.when(~near, gap).alias("_gap"))
        .agg(F.count("*").alias("_rows"), F.min("_v").alias("_first"), F.max("_v").alias("_last"))
        .withColumn("_end", F.sum("_rows").over(Window.partitionBy(*group_cols).orderBy("_first")))
    )

    def at_rank(rank):
        here = (rank <= F.col("_end")) & (rank > F.col("_end") - F.col("_rows"))
        return F.max(F.when(here, F.when(rank == F.col("_end"), F.col("_last")).otherwise(F.col("_first"))))

    places = [F.lit(float(p)) * (F.col("_n") - 1) for p in probs]
    found = left.groupBy(*group_cols, "_n").agg(
        *[at_rank(F.floor(p) + 1).alias(f"_low{i}") for i, p in enumerate(places)],
        *[at_rank(F.ceil(p) + 1).alias(f"_high{i}") for i, p in enumerate(places)])
    values = [F.col(f"_low{i}") + (F.col(f"_high{i}") - F.col(f"_low{i}")) * (p - F.floor(p)) for i, p in enumerate(places)]
    return found.select(*group_cols, F.col("_n").alias("n"), F.array(*values).alias(out_col))
