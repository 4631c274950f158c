import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from kestrel.plans import chat_sql
from kestrel.streaming import messages, retail_load
from tests.compare import assert_same


def _split_copy(src_root, table, parts, dest_root, upto):
    """Copy a table as `parts` files in its row order; only the first `upto` parts."""
    t = pq.read_table(os.path.join(src_root, f"{table}.parquet"))
    folder = os.path.join(dest_root, f"{table}.parquet")
    os.makedirs(folder, exist_ok=True)
    step = -(-t.num_rows // parts)
    for i in range(upto):
        pq.write_table(t.slice(i * step, step), os.path.join(folder, f"part-{i:04d}.parquet"))


def _copy_tables(src, dest, names):
    for n in names:
        shutil.copy(os.path.join(src, f"{n}.parquet"), os.path.join(dest, f"{n}.parquet"))


@pytest.fixture()
def fresh_root():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_message_ingest_equals_distinct_rows(spark, sf_dir, duck):
    got = messages.ingest_messages(spark, sf_dir)
    assert_same(got, duck, "SELECT DISTINCT * FROM chat_messages")


def test_message_ingest_restart_neither_loses_nor_doubles(spark, sf_dir, duck, fresh_root):
    _split_copy(sf_dir, "chat_messages", 4, fresh_root, 2)
    first = messages.ingest_messages(spark, fresh_root, max_files_per_trigger=1).count()
    _split_copy(sf_dir, "chat_messages", 4, fresh_root, 4)
    got = messages.ingest_messages(spark, fresh_root, max_files_per_trigger=1)
    assert 0 < first < got.count()
    assert_same(got, duck, "SELECT DISTINCT * FROM chat_messages")


def test_message_feed_matches_sql(spark, sf_dir, duck):
    sql = f"""
        WITH m AS (SELECT DISTINCT * FROM chat_messages), s AS ({chat_sql.CHANNEL_MEMBERSHIPS_SQL})
        SELECT m.message_id, s.user_id AS recipient_id, m.channel_id, coalesce(m.parent_id, m.message_id) AS thread_id,
               m.created_at FROM m JOIN s USING (channel_id)"""
    assert_same(messages.message_feed(spark, sf_dir), duck, sql)


ACTIVE_SQL = """
WITH m AS (SELECT DISTINCT *, time_bucket(INTERVAL 10 MINUTE, created_at) AS ws FROM chat_messages)
SELECT channel_id, ws AS window_start, ws + INTERVAL 10 MINUTE AS window_end, count(DISTINCT user_id) AS active_users,
       CASE count(DISTINCT user_id) WHEN 0 THEN 'none' WHEN 1 THEN 'one' ELSE 'many' END AS label
FROM m WHERE received_at <= ws + INTERVAL 20 MINUTE GROUP BY channel_id, ws
"""


def test_active_users_windows_match_sql(spark, sf_dir, duck):
    assert_same(messages.active_users_windows(spark, sf_dir), duck, ACTIVE_SQL)


def test_active_users_windows_restart(spark, sf_dir, duck, fresh_root):
    _split_copy(sf_dir, "chat_messages", 3, fresh_root, 1)
    messages.active_users_windows(spark, fresh_root, max_files_per_trigger=1).count()
    _split_copy(sf_dir, "chat_messages", 3, fresh_root, 3)
    assert_same(messages.active_users_windows(spark, fresh_root, max_files_per_trigger=1), duck, ACTIVE_SQL)


HOURLY_SQL = """
SELECT channel_id, date_trunc('hour', created_at) AS hour, count(*) AS messages, count(DISTINCT user_id) AS authors,
       sum(len(attachment_urls)) AS attachments, count(parent_id) AS replies
FROM (SELECT DISTINCT * FROM chat_messages) GROUP BY 1, 2
"""


def test_hourly_activity_with_late_updates(spark, sf_dir, duck, fresh_root):
    _split_copy(sf_dir, "chat_messages", 4, fresh_root, 2)
    messages.channel_hourly_activity(spark, fresh_root, max_files_per_trigger=1).count()
    _split_copy(sf_dir, "chat_messages", 4, fresh_root, 4)
    assert_same(messages.channel_hourly_activity(spark, fresh_root, max_files_per_trigger=1), duck, HOURLY_SQL)


LOAD_SQL = """
WITH d AS (SELECT DISTINCT * FROM transactions),
v AS (SELECT d.*, CASE
        WHEN regexp_full_match(trim(order_date), '[0-9]{2}-[0-9]{2}-[0-9]{4}')
          THEN CAST(try_strptime(trim(order_date), '%d-%m-%Y') AS DATE)
        WHEN regexp_full_match(trim(order_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
          THEN CAST(try_strptime(trim(order_date), '%Y-%m-%d') AS DATE) END AS dt
      FROM d WHERE product_id IN (SELECT product_id FROM products) AND quantity >= 0)
SELECT transaction_id, store_id, product_id, quantity, dt AS order_date, CAST(year(dt) AS INTEGER) AS order_year,
       CASE lower(trim(payment_method)) WHEN 'upi' THEN 'UPI' WHEN 'credit card' THEN 'Credit Card'
         WHEN 'debit card' THEN 'Debit Card' WHEN 'cash' THEN 'Cash' WHEN 'net banking' THEN 'Net Banking'
         WHEN 'wallet' THEN 'Wallet' END AS payment_method, loaded_at
FROM v WHERE dt IS NOT NULL
"""


def test_retail_load_restart_equals_one_run(spark, sf_dir, duck, fresh_root):
    _copy_tables(sf_dir, fresh_root, ["products"])
    _split_copy(sf_dir, "transactions", 5, fresh_root, 2)
    target = os.path.join(fresh_root, "out")
    retail_load.load_transactions(spark, fresh_root, target, max_files_per_trigger=1).count()
    _split_copy(sf_dir, "transactions", 5, fresh_root, 5)
    got = retail_load.load_transactions(spark, fresh_root, target, max_files_per_trigger=1)
    assert_same(got, duck, LOAD_SQL)
    q = retail_load.quarantined(spark, fresh_root, target)
    total = duck.execute("SELECT count(*) FROM (SELECT DISTINCT * FROM transactions)").fetchone()[0]
    assert got.count() + q.count() == total
    assert q.where("reason IS NULL").count() == 0


def test_channel_upsert_restart_equals_rebuild(spark, sf_dir, duck, fresh_root):
    from kestrel.plans import chat_sql
    from kestrel.streaming import channels

    _split_copy(sf_dir, "chat_channels", 4, fresh_root, 2)
    target = os.path.join(fresh_root, "out")
    channels.upsert_channels(spark, fresh_root, target, max_files_per_trigger=1).count()
    _split_copy(sf_dir, "chat_channels", 4, fresh_root, 4)
    got = channels.upsert_channels(spark, fresh_root, target, max_files_per_trigger=1)
    assert_same(got, duck, chat_sql.CHANNEL_SNAPSHOT_SQL)
    again = channels.upsert_channels(spark, fresh_root, target, max_files_per_trigger=1)
    assert_same(again, duck, chat_sql.CHANNEL_SNAPSHOT_SQL)
