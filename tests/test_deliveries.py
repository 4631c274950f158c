"""Jobs over delivered files, typed forms, late sales and catalogue pages, against plain Python or SQL.

Files, forms and pages with given values are made up for the tests."""

import base64
import csv
import io
import math
import os
import re
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from kestrel.plans import  retail_sql
from kestrel.sources import product_files
from kestrel.streaming import retail_load, sales_mart
from tests.test_repeated_runs import put

@pytest.fixture()
def fresh_root():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def same(one, other):
    assert one.columns == other.columns
    assert sorted(map(str, one.collect())) == sorted(map(str, other.collect()))


def test_daily_sales_after_several_loads(spark, small_dir, fresh_root):
    shutil.copy(os.path.join(small_dir, "products.parquet"), fresh_root)
    rows = pq.read_table(os.path.join(small_dir, "transactions.parquet"))
    half = rows.num_rows // 2
    put(fresh_root, "transactions", "a.parquet", rows.slice(half))
    assert sales_mart.run_daily_sales_mart(spark, fresh_root).count()
    put(fresh_root, "transactions", "b.parquet", rows.slice(0, half))
    # The load ran, but the job stopped before it added the lines to the daily table.
    retail_load.load_transactions(spark, fresh_root).createOrReplaceTempView("clean")
    spark.read.parquet(os.path.join(small_dir, "products.parquet")).createOrReplaceTempView("products")
    got = sales_mart.run_daily_sales_mart(spark, fresh_root)
    same(got, spark.sql(retail_sql.DAILY_SALES_SQL))
    same(sales_mart.run_daily_sales_mart(spark, fresh_root), got)
    same(sales_mart.run_daily_sales_mart(spark, small_dir), got)


@pytest.mark.parametrize("scale", ["small_dir", "odd_dir"])
def test_product_files_match_a_plain_reader(spark, scale, request):
    root = request.getfixturevalue(scale)
    current = {}
    for row in sorted(pq.read_table(os.path.join(root, "dataset_files.parquet")).to_pylist(), key=lambda r: (r["modified_at"], r["file_id"])):
        current[row["path"]] = row
    assert {r.file_id for r in product_files.run_dataset_manifest(spark, root).collect()} == {r["file_id"] for r in current.values()}
    want, bad = {}, 0
    for row in sorted(current.values(), key=lambda r: (r["modified_at"], r["file_id"])):
        if not row["path"].endswith(".csv"):
            continue
        head, *records = [r for r in csv.reader(io.StringIO(row["content"].lstrip("﻿"), newline="")) if r]
        head = [h.strip().replace("productKeys", "product_keys") for h in head]
        for values in records:
            record = {k: None if v in ("", "null") else v for k, v in zip(head, values)}
            if len(values) == len(head) and all(re.fullmatch("[0-9]+", record[c] or "") for c in product_files.NUMBERS):
                record |= {c: int(record[c]) for c in product_files.NUMBERS} | {"file_id": row["file_id"]}
                want[record["product_id"]] = record
            else:
                bad += 1
    got = {r.product_id: r.asDict() for r in product_files.run_product_files_load(spark, root).collect()}
    assert got == want and want
    assert product_files.read_product_files(spark.read.parquet(os.path.join(root, "dataset_files.parquet")))[1].count() == bad


def test_product_file_oddities(spark):
    names = "product_id,title,url,brand,price,frame_size,frame_width,model_no,productKeys,warranty,cost_of_product"
    files = [(1, "a/x.csv", names + '\n7,"a ""b"",\nc",u,null,5,,w,m,",k",n,3\n8,short\n9,t,u,b,5.5,s,w,m,k,n,3\n'), (2, "a/y.csv", "product_id\n1\n"),
             (3, "a/z.csv", ""), (4, "a/note.txt", "text"), (5, "a/head.csv", names)]
    frame = spark.createDataFrame(files, "file_id long, path string, content string").selectExpr("*", "TIMESTAMP_NTZ'2024-01-01' AS modified_at")
    products, quarantine = product_files.read_product_files(frame)
    assert [tuple(r) for r in products.collect()] == [(7, 'a "b",\nc', "u", None, 5, None, "w", "m", ",k", "n", 3, 1)]
    assert {tuple(r) for r in quarantine.collect()} == {
        (1, 2, "wrong_value_count"), (1, 3, "bad_number"), (2, None, "missing_column"), (3, None, "missing_column")}
