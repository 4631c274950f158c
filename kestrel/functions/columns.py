"""Scalar column functions shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text shapes accepted for calendar dates.
_DMY = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$"
_YMD = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_date(c: str | Column) -> Column:
    """``yyyy-MM-dd`` text to a date; anything else (junk, impossible dates) to NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(_YMD), F.try_to_date(t, "yyyy-MM-dd"))


def parse_day_month_year_or_iso(c: str | Column) -> Column:
    """Trimmed ``dd-MM-yyyy`` or ``yyyy-MM-dd`` text to a date, else NULL.

    Impossible dates such as 31-02-2023 or 00-00-0000 give NULL rather than an
    error, whatever the session's ANSI setting.
    """
    t = F.trim(_col(c))
    return (
        F.when(t.rlike(_DMY), F.try_to_date(t, "dd-MM-yyyy"))
        .when(t.rlike(_YMD), F.try_to_date(t, "yyyy-MM-dd"))
    )


def split_hash(seed: int | str, key: str | Column, *more: str | Column) -> Column:
    """Seeded, partitioning-independent hash used to choose hold-out rows.

    The value is the first 15 hex digits of MD5 over ``seed:key[:more...]``, read
    as a non-negative 60-bit integer.  It depends only on the key, so splits are
    the same however the table is partitioned or ordered.
    """
    parts = [F.lit(f"{seed}")]
    for k in (key, *more):
        parts += [F.lit(":"), _col(k).cast("string")]
    digest = F.md5(F.concat(*parts))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def round_half_up(c: str | Column, scale: int = 0) -> Column:
    """Round halves away from zero (2.5 becomes 3), unlike banker's rounding."""
    return F.round(_col(c), scale)


def truncate_text(c: str | Column, n: int = 150, marker: str = "...") -> Column:
    """Keep text of at most n code points; longer text keeps n - 1 and gains the marker."""
    x = _col(c)
    return F.when(F.char_length(x) > n, F.concat(F.substring(x, 1, n - 1), F.lit(marker))).otherwise(x)


def first_non_empty(*cols: str | Column) -> Column:
    """The first value that is neither NULL nor empty text."""
    return F.coalesce(*[F.nullif(_col(c), F.lit("")) for c in cols])


def decide_class(scores: str | Column) -> Column:
    """0-based index of the first largest score in an array."""
    a = _col(scores)
    return (F.array_position(a, F.array_max(a)) - 1).cast("int")
