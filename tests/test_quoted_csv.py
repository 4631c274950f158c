"""Parallel CSV reading against Python's csv module.  All records are made up for the tests."""

import csv
import random

from pyspark.sql import types as T

from kestrel.sources.quoted_csv import read_quoted_csv

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("note", T.StringType())])


def write(path, records):
    def cell(value):
        text = "" if value is None else str(value)
        return '"' + text.replace('"', '""') + '"' if value == "" or any(c in text for c in ',"\n\r') else text

    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("id,text,note\n" + "".join(",".join(map(cell, r)) + "\n" for r in records))


def test_many_tasks_read_one_file(spark, tmp_path):
    rng = random.Random(2)
    parts = ["a,b", '"', "\n", "\r\n", " x ", "null", "é日", '""', "plain words", "\n\n", ","]
    records = [(i, rng.choice([None, "", "".join(rng.choices(parts, k=rng.randint(1, 30)))]), rng.choice([None, "", "null", "n"])) for i in range(800)]
    records[400] = (400, "long\nvalue, " * 3000, '"')
    for name, part in (("a.csv", records[:600]), ("b.csv", records[600:]), ("empty.csv", [])):
        write(tmp_path / name, part)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        df = read_quoted_csv(spark, str(tmp_path), SCHEMA)
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 20
        got = sorted(map(tuple, df.collect()))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert got == records
    with open(tmp_path / "a.csv", encoding="utf-8", newline="") as f:
        assert [(int(i), t, n) for i, t, n in list(csv.reader(f))[1:]] == [(i, t or "", n or "") for i, t, n in got[:600]]


def test_short_long_and_wrong_records(spark, tmp_path):
    (tmp_path / "x.csv").write_text("id,text,note\n1,a\nx,b,c,d\n\n3,\"last, without a line break\",")
    assert sorted(map(tuple, read_quoted_csv(spark, str(tmp_path / "x.csv"), SCHEMA).collect()), key=str) == [
        (1, "a", None), (3, "last, without a line break", None), (None, "b", "c")]
