"""Expected-result SQL (DuckDB dialect) stating what the chat-table jobs return."""

_SNAPSHOT = """
SELECT channel_id, s.t AS channel_type, s.n AS name, s.m AS members,
       CAST(len(list_distinct(list_filter(s.m, lambda x: x IS NOT NULL))) AS INTEGER) AS member_count,
       v AS version, s.u AS updated_at, c AS created_at
FROM (SELECT channel_id, arg_max({'t': channel_type, 'n': name, 'm': members, 'u': updated_at}, version) AS s,
             max(version) AS v, min(updated_at) AS c
      FROM (SELECT DISTINCT * FROM chat_channels) GROUP BY channel_id)
"""

CHANNEL_SNAPSHOT_SQL = _SNAPSHOT

CHANNEL_RENAME_NOTICES_SQL = """
WITH d AS (SELECT DISTINCT channel_id, version, name, updated_at FROM chat_channels),
l AS (SELECT *, lag(name) OVER w AS old_name, lag(version) OVER w AS pv FROM d
      WINDOW w AS (PARTITION BY channel_id ORDER BY version))
SELECT channel_id, version, old_name, name AS new_name, updated_at FROM l
WHERE pv IS NOT NULL AND name IS DISTINCT FROM old_name
"""

_MEMBERSHIPS = f"""
SELECT DISTINCT channel_id, unnest(members) AS user_id, channel_type FROM ({_SNAPSHOT})
"""

CHANNEL_MEMBERSHIPS_SQL = f"SELECT * FROM ({_MEMBERSHIPS}) WHERE user_id IS NOT NULL"

MEMBER_CHANNELS_SQL = f"""
SELECT m.user_id, m.channel_type, m.channel_id, s.name
FROM ({_MEMBERSHIPS}) m JOIN chat_users u USING (user_id) JOIN ({_SNAPSHOT}) s USING (channel_id)
WHERE m.channel_type IN ('team', 'messaging')
"""

RESOLVE_DIRECT_CHANNELS_SQL = f"""
WITH p AS (SELECT channel_id, list_sort(list_distinct(list_filter(members, lambda x: x IS NOT NULL))) AS m
           FROM ({_SNAPSHOT}) WHERE channel_type = 'messaging')
SELECT m[1] AS user_a, m[2] AS user_b, min(channel_id) AS channel_id, count(*) AS channels
FROM p WHERE len(m) = 2 GROUP BY 1, 2
"""

CHANNEL_ROSTERS_SQL = f"""
WITH m AS (SELECT * FROM ({_MEMBERSHIPS}) WHERE user_id IS NOT NULL),
n AS (SELECT m.channel_id, m.user_id, u.name FROM m JOIN chat_users u USING (user_id)),
o AS (SELECT m.channel_id, m.user_id,
             list(n.name ORDER BY n.name, n.user_id) FILTER (WHERE n.user_id IS NOT NULL) AS names
      FROM m LEFT JOIN n ON n.channel_id = m.channel_id AND n.user_id <> m.user_id
      GROUP BY m.channel_id, m.user_id)
SELECT channel_id, user_id, coalesce(names, []) AS other_names, names[1] AS first_other_name,
       CAST(len(coalesce(names, [])) AS INTEGER) AS other_count,
       CAST(greatest(len(coalesce(names, [])) - 3, 0) AS INTEGER) AS overflow
FROM o
"""

INVITE_CANDIDATES_SQL = """
WITH f AS (SELECT user_id, name, row_number() OVER (ORDER BY user_id) AS r FROM chat_users ORDER BY user_id LIMIT 9)
SELECT v.user_id AS viewer_id,
       CAST(row_number() OVER (PARTITION BY v.user_id ORDER BY f.r) AS INTEGER) AS rank,
       f.user_id, f.name
FROM chat_users v JOIN f ON f.user_id <> v.user_id
QUALIFY rank <= 8
"""

THREAD_ACTIVITY_SQL = """
SELECT coalesce(parent_id, message_id) AS thread_id, count(*) AS messages, count(parent_id) AS replies,
       min(created_at) AS first_at, max(created_at) AS last_at
FROM (SELECT DISTINCT * FROM chat_messages) GROUP BY 1
"""

USER_MENTIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM chat_messages),
e AS (SELECT DISTINCT message_id, channel_id, created_at, unnest(mentioned_users) AS user_id FROM d)
SELECT user_id, count(*) AS mentions, count(DISTINCT channel_id) AS channels, max(created_at) AS last_mentioned_at
FROM e WHERE user_id IS NOT NULL GROUP BY user_id
"""

REPLY_LATENCY_SQL = """
WITH d AS (SELECT DISTINCT * FROM chat_messages),
r AS (SELECT parent_id, count(*) AS replies, min(created_at) AS first_reply_at FROM d
      WHERE parent_id IS NOT NULL GROUP BY parent_id)
SELECT m.message_id AS thread_id, m.channel_id, m.created_at AS root_at, r.first_reply_at, r.replies,
       (epoch_us(r.first_reply_at) - epoch_us(m.created_at)) / 1e6 AS latency_seconds
FROM d m JOIN r ON r.parent_id = m.message_id WHERE m.parent_id IS NULL
"""

CHANNEL_CONVERSATIONS_SQL = """
WITH m AS (SELECT DISTINCT message_id, channel_id, user_id, created_at FROM chat_messages),
s AS (SELECT *, coalesce(created_at - lag(created_at) OVER w >= INTERVAL 30 MINUTES, true) AS opens
      FROM m WINDOW w AS (PARTITION BY channel_id ORDER BY created_at, message_id)),
c AS (SELECT *, sum(CAST(opens AS INTEGER)) OVER (PARTITION BY channel_id ORDER BY created_at, message_id) AS number FROM s)
SELECT channel_id, min(created_at) AS started_at, max(created_at) AS ended_at, count(*) AS messages, count(DISTINCT user_id) AS authors
FROM c GROUP BY channel_id, number
"""
