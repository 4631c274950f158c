"""Jobs that run again: files in any order, changed tables, inputs with like names, empty tables.

Messages, channels, sales and pages with given values are made up for the tests."""

import os
import shutil
import tempfile

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from kestrel.plans import chat, retail
from kestrel.session import output_path
from kestrel.streaming import messages, retail_load
from tests.compare import assert_same
from tests.test_streaming import ACTIVE_SQL, HOURLY_SQL


def put(root, table, name, rows):
    folder = os.path.join(root, f"{table}.parquet")
    os.makedirs(folder, exist_ok=True)
    pq.write_table(rows, os.path.join(folder, name))


@pytest.fixture()
def fresh_root():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_message_files_in_any_order(spark, odd_dir, fresh_root):
    rows = pq.read_table(os.path.join(odd_dir, "chat_messages.parquet"))
    step = -(-rows.num_rows // 4)
    for name, part in (("a", 3), ("b", 0), ("c", 2), ("d", 1)):
        put(fresh_root, "chat_messages", f"{name}.parquet", rows.slice(part * step, step))
        messages.ingest_messages(spark, fresh_root)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW chat_messages AS SELECT * FROM read_parquet('{odd_dir}/chat_messages.parquet')")
    assert_same(messages.ingest_messages(spark, fresh_root), con, "SELECT DISTINCT * FROM chat_messages")
    assert_same(messages.active_users_windows(spark, fresh_root), con, ACTIVE_SQL)
    assert_same(messages.channel_hourly_activity(spark, fresh_root), con, HOURLY_SQL)


def test_redelivered_messages_without_an_arrival_time(spark, small_dir, fresh_root):
    rows = pq.read_table(os.path.join(small_dir, "chat_messages.parquet")).slice(0, 5)
    rows = rows.set_column(rows.column_names.index("received_at"), "received_at", pa.nulls(5, pa.timestamp("us")))
    for name in ("a", "b"):
        put(fresh_root, "chat_messages", f"{name}.parquet", rows)
        assert messages.ingest_messages(spark, fresh_root).count() == len(set(rows.column("message_id").to_pylist()))


def test_feed_follows_changed_channels(spark, small_dir, fresh_root):
    channels = pq.read_table(os.path.join(small_dir, "chat_channels.parquet"))
    put(fresh_root, "chat_messages", "a.parquet", pq.read_table(os.path.join(small_dir, "chat_messages.parquet")))
    put(fresh_root, "chat_channels", "a.parquet", channels.slice(0, channels.num_rows // 2))
    before = messages.message_feed(spark, fresh_root).count()
    put(fresh_root, "chat_channels", "b.parquet", channels.slice(channels.num_rows // 2))
    after = messages.message_feed(spark, fresh_root)
    assert before < after.count()
    assert sorted(map(str, after.collect())) == sorted(map(str, messages.message_feed(spark, small_dir).collect()))


def test_inputs_with_the_same_last_names_have_their_own_outputs(spark):
    assert output_path(spark, "/a/x/data", "m") != output_path(spark, "/b/x/data", "m")
    assert output_path(spark, "/a/x/data/", "m") == output_path(spark, "file:/a/x/data", "m").replace("file:_", "")


def test_sales_load_goes_on_after_a_batch_without_invalid_rows(spark, small_dir, fresh_root):
    shutil.copy(os.path.join(small_dir, "products.parquet"), fresh_root)
    valid = retail_load.load_transactions(spark, small_dir).select("transaction_id")
    ids = {r[0] for r in valid.collect()}
    rows = pq.read_table(os.path.join(small_dir, "transactions.parquet"))
    clean = [i in ids for i in rows["transaction_id"].to_pylist()]
    put(fresh_root, "transactions", "a.parquet", rows.filter(clean))
    assert retail_load.load_transactions(spark, fresh_root).count() == len(ids)
    put(fresh_root, "transactions", "b.parquet", rows)
    assert retail_load.load_transactions(spark, fresh_root).count() == len(ids)


def test_totals_of_no_sales(spark):
    tx = spark.createDataFrame([], "transaction_id long, store_id long, product_id long, quantity long")
    products = spark.createDataFrame([], "product_id long, price long, cost_of_product long")
    assert [tuple(r) for r in retail.gross_profit(tx, products).collect()] == [(None, None, None)]
    assert [tuple(r) for r in retail.net_profit(tx, products).collect()] == [(None, None, None, None)]
    assert [tuple(r)[1:] for r in retail.profit_shares(tx, products).collect()] == [(None, None, None)] * 3


def test_search_for_a_long_name(spark):
    users = spark.createDataFrame([("u1", "Wolfeschlegelstein Hausen"), ("u2", "x")], "user_id string, name string")
    channels = spark.createDataFrame([], "channel_id string, channel_type string, name string, members array<string>")
    typed = [(" wolfeschlegelstein", 1), ("WOLFESCHLEGELSTEIN HAU", 1), ("hausen", 1), ("hausen w", 0), (" ", 0), (None, 0)]
    for text, hits in typed:
        searches = spark.createDataFrame([("u2", text)], "viewer_id string, prefix string")
        assert chat.search_autocomplete(searches, channels, users).count() == hits, text
