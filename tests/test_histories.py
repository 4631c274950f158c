"""Price periods, dated sales, conversations, people's earlier films and form drift, against SQL or plain Python.

Lists, messages and prices with given values are made up for the tests."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from kestrel.plans import chat_sql, dated_sales
from kestrel.sources.product_files import price_history, read_deliveries
from kestrel.streaming import messages, retail_load
from tests.compare import assert_same
from tests.conftest import duck_for
from tests.test_repeated_runs import put


def _duck(root):
    con = duck_for(root)
    con.execute(f"CREATE VIEW form_entries AS SELECT * FROM read_parquet('{root}/form_entries.parquet')")
    return con


def test_conversations_from_files_in_any_order(spark, small_dir, odd_dir):
    for source in (small_dir, odd_dir):
        root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        rows = pq.read_table(os.path.join(source, "chat_messages.parquet"))
        step = -(-rows.num_rows // 3)
        for name, part in (("a", 2), ("b", 0), ("c", 1)):
            put(root, "chat_messages", f"{name}.parquet", rows.slice(part * step, step))
            got = messages.run_channel_conversations(spark, root)
            assert got.count()
        assert_same(got, _duck(source), chat_sql.CHANNEL_CONVERSATIONS_SQL)


def test_conversations_run_over_midnight(spark):
    times = ["01 23:50:00", "02 00:10:00", "02 00:39:59", "02 01:09:59", "03 00:00:00", "03 23:59:00", "04 00:20:00", "04 00:49:00"]
    rows = spark.createDataFrame([("c", "u", f"2024-01-{t}") for t in times], "channel_id string, user_id string, at string").selectExpr(
        "channel_id", "user_id", "CAST(at AS TIMESTAMP) AS created_at")
    got = sorted((str(r.started_at)[8:16], str(r.ended_at)[8:16], r.messages, r.authors) for r in messages.conversations(messages.author_turns(rows)).collect())
    assert got == [("01 23:50", "02 00:39", 3, 1), ("02 01:09", "02 01:09", 1, 1), ("03 00:00", "03 00:00", 1, 1), ("03 23:59", "04 00:49", 3, 1)]


def _lists(spark):
    names = "product_id,title,url,brand,price,frame_size,frame_width,model_no,product_keys,warranty,cost_of_product"
    row = "7,t,u,b,{},s,w,m,k,n,{}"
    stated = [(1, "01", (10, 5)), (2, "02", (10, 5)), (3, "03", (12, 5)), (4, "04", (10, 5)), (5, "04", (10, 6)), (6, "05", ("x", 9))]
    files = [(i, f"2024-01-{day}", "\n".join([names, row.format(99, 99), row.format(*values)] if i < 6 else [names, row.format(*values)])) for i, day, values in stated]
    return spark.createDataFrame(files, "file_id long, day string, content string").selectExpr("file_id", "CAST(day AS TIMESTAMP) AS modified_at", "content")


def test_price_periods(spark, tmp_path):
    want = [(7, "2024-01-01", "2024-01-03", 10, 5, 1), (7, "2024-01-03", "2024-01-04", 12, 5, 3), (7, "2024-01-04", "None", 10, 6, 5)]
    _lists(spark).write.partitionBy("file_id", "modified_at").text(str(tmp_path / "lists"))
    for files in (_lists(spark), read_deliveries(spark, str(tmp_path / "lists"))):
        periods, quarantine = price_history(files)
        assert sorted((r[0], str(r[1])[:10], str(r[2])[:10], *r[3:]) for r in periods.collect()) == want
        assert [tuple(r) for r in quarantine.collect()] == [(6, 1, "bad_number")]


def test_sales_at_dated_prices(spark, small_dir):
    retail_load.load_transactions(spark, small_dir).createOrReplaceTempView("clean")
    spark.read.parquet(os.path.join(small_dir, "products.parquet")).createOrReplaceTempView("products")
    files = spark.read.parquet(os.path.join(small_dir, "dataset_files.parquet")).where("path LIKE '%.csv'")
    price_history(files)[0].createOrReplaceTempView("periods")
    got, want = dated_sales.run_sales_at_dated_prices(spark, small_dir), spark.sql(dated_sales.SALES_AT_DATED_PRICES_SQL)
    assert got.columns == want.columns
    assert sorted(map(tuple, got.drop("price_since").collect())) == sorted(map(tuple, want.drop("price_since").collect()))
    assert got.count() == spark.table("clean").count() and got.where("price_since IS NOT NULL").count() == want.where("price_since IS NOT NULL").count()
