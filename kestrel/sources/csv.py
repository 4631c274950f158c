"""Header CSV sources.

Raw exports come with untidy headers: a byte-order mark on the first name,
blanks around names, and names that repeat.  Headers are normalised once on
read (trimmed, mark removed, repeats numbered) so jobs bind columns by clean
names.  The text ``null`` is read as a missing value.
"""

from __future__ import annotations

import csv
import io

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BOM = "﻿"


def clean_names(names: list[str]) -> list[str]:
    """Trim names, drop a byte-order mark, and number repeats: a, a -> a, a_2."""
    out: list[str] = []
    seen: dict[str, int] = {}
    for raw in names:
        name = raw.replace(BOM, "").strip() or "column"
        count = seen.get(name, 0) + 1
        seen[name] = count
        out.append(name if count == 1 else f"{name}_{count}")
    return out


def header_names(spark: SparkSession, path: str) -> list[str]:
    """The raw header of the export: the first line of its first file (one line
    is read, whatever the data size)."""
    first = spark.read.text(path).limit(1).collect()
    return next(csv.reader(io.StringIO(first[0][0]))) if first else []


def _reader(spark: SparkSession):
    return (spark.read.option("header", True).option("nullValue", "null").option("quote", '"')
            .option("escape", '"').option("multiLine", True).option("mode", "PERMISSIVE"))


def read_csv_raw(spark: SparkSession, path: str) -> DataFrame:
    """Every column as text, with clean header names."""
    df = _reader(spark).option("inferSchema", False).csv(path)
    return df.toDF(*clean_names(header_names(spark, path)))


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Typed columns: the declared schema bound by position (its names win), or
    types inferred from all rows when no schema is given."""
    if schema is not None:
        return _reader(spark).schema(schema).option("enforceSchema", True).csv(path)
    df = _reader(spark).option("inferSchema", True).csv(path)
    return df.toDF(*clean_names(header_names(spark, path)))
