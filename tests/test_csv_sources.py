import os
import tempfile

from pyspark.sql import types as T

from kestrel.sources.csv import clean_names, read_csv_raw, read_csv_typed


def _write(text):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "export.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


# Made-up export with a byte-order mark, padded and repeated header names,
# a quoted comma, a quoted line break and the text null for a missing value.
EXPORT = ("﻿product_id, title, price, title\n"
          "1,\"Round, black\",1500,a\n"
          "2,null,2000,\"two\nlines\"\n")


def test_clean_names():
    assert clean_names(["﻿id", " title", "title ", "", ""]) == ["id", "title", "title_2", "column", "column_2"]


def test_raw_read_keeps_text(spark):
    df = read_csv_raw(spark, _write(EXPORT))
    assert df.columns == ["product_id", "title", "price", "title_2"]
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [("1", "Round, black", "1500", "a"), ("2", None, "2000", "two\nlines")]
    assert all(f.dataType == T.StringType() for f in df.schema.fields)


def test_typed_read_with_declared_schema(spark):
    schema = T.StructType([T.StructField("product_id", T.LongType()), T.StructField("title", T.StringType()),
                           T.StructField("price", T.LongType()), T.StructField("note", T.StringType())])
    df = read_csv_typed(spark, _write(EXPORT), schema)
    assert sorted((r.product_id, r.title, r.price) for r in df.collect()) == [(1, "Round, black", 1500), (2, None, 2000)]


def test_typed_read_infers(spark):
    df = read_csv_typed(spark, _write(EXPORT))
    assert df.columns == ["product_id", "title", "price", "title_2"]
    assert df.schema["price"].dataType in (T.IntegerType(), T.LongType())
