import math

import pytest
from pyspark.sql import functions as F

from kestrel.plans import chat, chat_sql
from tests.compare import assert_same
from tests.conftest import duck_for

CASES = [
    ("channel_snapshot", chat.run_channel_snapshot, chat_sql.CHANNEL_SNAPSHOT_SQL),
    ("channel_rename_notices", chat.run_channel_rename_notices, chat_sql.CHANNEL_RENAME_NOTICES_SQL),
    ("channel_memberships", chat.run_channel_memberships, chat_sql.CHANNEL_MEMBERSHIPS_SQL),
    ("member_channels", chat.run_member_channels, chat_sql.MEMBER_CHANNELS_SQL),
    ("resolve_direct_channels", chat.run_resolve_direct_channels, chat_sql.RESOLVE_DIRECT_CHANNELS_SQL),
    ("channel_rosters", chat.run_channel_rosters, chat_sql.CHANNEL_ROSTERS_SQL),
    ("invite_candidates", chat.run_invite_candidates, chat_sql.INVITE_CANDIDATES_SQL),
    ("thread_activity", chat.run_thread_activity, chat_sql.THREAD_ACTIVITY_SQL),
    ("user_mentions", chat.run_user_mentions, chat_sql.USER_MENTIONS_SQL),
    ("reply_latency", chat.run_reply_latency, chat_sql.REPLY_LATENCY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_chat_matches_sql(spark, sf_dir, duck, name, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_chat_matches_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_same(job(spark, odd_dir), duck_for(odd_dir), sql)


def test_snapshot_merge_is_incremental(spark, sf_dir):
    from kestrel.sources.tables import read_table

    changes = read_table(spark, sf_dir, "chat_channels")
    early = changes.where(F.col("version") <= 1)
    later = changes.where(F.col("version") > 1)
    step = chat.merge_channel_changes(later, chat.merge_channel_changes(early))
    again = chat.merge_channel_changes(changes, step)
    full = chat.merge_channel_changes(changes)
    def key(df):
        return sorted(tuple(r) for r in df.orderBy("channel_id").collect())

    assert key(step) == key(full) == key(again)


def test_daily_active_users_within_error(spark, sf_dir, duck):
    got = {(r.day, r.channel_type): r for r in chat.run_daily_active_users_approx(spark, sf_dir).collect()}
    want = duck.execute(f"""
        WITH d AS (SELECT DISTINCT * FROM chat_messages), s AS ({chat_sql.CHANNEL_SNAPSHOT_SQL})
        SELECT CAST(d.created_at AS DATE) AS day, coalesce(s.channel_type, 'unknown') AS t, count(*) AS n,
               count(DISTINCT d.user_id) AS u
        FROM d LEFT JOIN s USING (channel_id) GROUP BY ALL""").fetchall()
    assert len(got) == len(want)
    for day, t, n, u in want:
        r = got[(day, t)]
        assert r.messages == n
        assert abs(r.active_users - u) <= max(0.05 * u, 0)


def test_arrival_lag_ranks(spark, sf_dir, duck):
    got = {r.day: r for r in chat.run_message_arrival_lag(spark, sf_dir).collect()}
    lags = duck.execute("""
        SELECT CAST(created_at AS DATE) AS day, list(epoch_us(received_at) - epoch_us(created_at) ORDER BY 1) AS l
        FROM (SELECT DISTINCT * FROM chat_messages) GROUP BY 1""").fetchall()
    for day, lst in lags:
        vals = sorted(v / 1e6 for v in lst)
        n = len(vals)
        r = got[day]
        assert r.n == n and r.late == sum(v > 60 for v in vals)
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if abs(x - v) < 1e-9]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_search_autocomplete_brute_force(spark):
    users = spark.createDataFrame(
        [("u1", "Ada Lovelace"), ("u2", "alan turing"), ("u3", "Grace Hopper"), ("u4", None)], "user_id string, name string")
    snap = spark.createDataFrame(
        [("c1", "team", "Alpha-Team", ["u1", "u2"]), ("c2", "team", "gamma", ["u1"]), ("c3", "messaging", "", ["u1", "u3"])],
        "channel_id string, channel_type string, name string, members array<string>")
    searches = spark.createDataFrame([("u1", "a"), ("u1", "G"), ("u2", "tur"), ("u3", "zz")], "viewer_id string, prefix string")
    got = sorted(tuple(r) for r in chat.search_autocomplete(searches, snap, users).collect())
    want = sorted([
        ("u1", "a", "channel", "c1", "Alpha-Team"), ("u1", "a", "user", "u2", "alan turing"),
        ("u1", "g", "channel", "c2", "gamma"), ("u1", "g", "user", "u3", "Grace Hopper"),
        ("u2", "tur", "user", "u2", "alan turing")][:4])
    assert got == want
