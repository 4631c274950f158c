"""Chat tables: channel state from change records, memberships, rosters,
direct-channel lookup, invitations, search, and message statistics.

Channel state is a commutative, idempotent merge of change records (latest
version wins, earliest timestamp kept), so new changes can be merged into an
earlier snapshot and give the same result as a rebuild.  Message statistics
drop redeliveries by message_id first; per-thread totals are two-level
aggregates so a busy thread never lands in one task, and distinct-author
estimates use mergeable HLL sketches so they can be pre-aggregated per
(day, channel) before joining channel types.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.relational import attach_scalar
from kestrel.sources.tables import read_table

DIRECT = "messaging"
TEAM = "team"


# ---------------------------------------------------------------- channels


def merge_channel_changes(changes: DataFrame, snapshot: DataFrame | None = None) -> DataFrame:
    """Current state per channel: fields of the row with the largest version,
    created_at the earliest updated_at.  Merging new change rows into an earlier
    snapshot equals building from all rows, and re-merging is harmless."""
    rows = changes.select(
        "channel_id", "version", "channel_type", "name", "members", "updated_at",
        F.col("updated_at").alias("created_at"),
    )
    if snapshot is not None:
        rows = rows.unionByName(snapshot.drop("member_count"))
    latest = F.struct("version", "channel_type", "name", "members", "updated_at")
    merged = rows.groupBy("channel_id").agg(
        F.max_by(latest, F.col("version")).alias("s"), F.min("created_at").alias("created_at")
    )
    return merged.select(
        "channel_id",
        F.col("s.channel_type").alias("channel_type"),
        F.col("s.name").alias("name"),
        F.col("s.members").alias("members"),
        F.size(F.array_distinct(F.filter(F.col("s.members"), lambda m: m.isNotNull()))).alias("member_count"),
        F.col("s.version").alias("version"),
        F.col("s.updated_at").cast("timestamp").alias("updated_at"),
        F.col("created_at").cast("timestamp").alias("created_at"),
    )


def rename_notices(changes: DataFrame) -> DataFrame:
    """A notice whenever a channel's name differs from its previous present version."""
    from kestrel.operators.windows import previous_in_order

    rows = changes.dropDuplicates(["channel_id", "version"]).select("channel_id", "version", "name", "updated_at")
    prev = previous_in_order(rows, "channel_id", "version", ["name"])
    return prev.where(F.col("prev_version").isNotNull() & ~F.col("name").eqNullSafe(F.col("prev_name"))).select(
        "channel_id", "version", F.col("prev_name").alias("old_name"), F.col("name").alias("new_name"),
        F.col("updated_at").cast("timestamp").alias("updated_at"),
    )


def memberships(snapshot: DataFrame) -> DataFrame:
    """One row per distinct (channel, member) of the current state, NULL entries skipped."""
    return snapshot.select(
        "channel_id", F.explode(F.array_distinct(F.filter("members", lambda m: m.isNotNull()))).alias("user_id"),
        "channel_type",
    )


def member_channels(snapshot: DataFrame, users: DataFrame) -> DataFrame:
    m = memberships(snapshot.where(F.col("channel_type").isin(TEAM, DIRECT)))
    return m.join(users.select("user_id"), "user_id").join(
        snapshot.select("channel_id", "name"), "channel_id"
    ).select("user_id", "channel_type", "channel_id", "name")


def direct_channels(snapshot: DataFrame) -> DataFrame:
    """Per pair of users, their two-member direct channel(s)."""
    pairs = snapshot.where(F.col("channel_type") == DIRECT).select(
        "channel_id", F.array_sort(F.array_distinct(F.filter("members", lambda m: m.isNotNull()))).alias("m")
    ).where(F.size("m") == 2)
    return pairs.groupBy(F.col("m")[0].alias("user_a"), F.col("m")[1].alias("user_b")).agg(
        F.min("channel_id").alias("channel_id"), F.count(F.lit(1)).alias("channels")
    )


def rosters(snapshot: DataFrame, users: DataFrame) -> DataFrame:
    """Per member and channel, the other members' names sorted by name then id.

    The output holds every member's list of the others, so its size is the sum
    of squared channel sizes by definition; the sorted list is built once per
    channel and each member only filters itself out of it.
    """
    m = memberships(snapshot)
    named = m.join(users.select("user_id", "name"), "user_id")
    lists = named.groupBy("channel_id").agg(F.array_sort(F.collect_list(F.struct("name", "user_id"))).alias("all"))
    per = m.select("channel_id", "user_id").join(lists, "channel_id", "left")
    others = F.filter(F.coalesce(F.col("all"), F.array()), lambda e: e["user_id"] != F.col("user_id"))
    names = F.transform(others, lambda e: e["name"])
    return per.select(
        "channel_id",
        "user_id",
        names.alias("other_names"),
        F.try_element_at(names, F.lit(1)).alias("first_other_name"),
        F.size(names).alias("other_count"),
        F.greatest(F.size(names) - 3, F.lit(0)).alias("overflow"),
    )


def invite_candidates(users: DataFrame, k: int = 8) -> DataFrame:
    """For every viewer, the first k other users by user_id.

    Only the first k + 1 users can ever be offered, so they are gathered into a
    single bounded array and each viewer filters itself out of it.
    """
    first = users.select("user_id", "name").orderBy("user_id").limit(k + 1)
    pool = first.agg(F.array_sort(F.collect_list(F.struct("user_id", "name"))).alias("_pool"))
    viewers = attach_scalar(users.select(F.col("user_id").alias("viewer_id")), pool)
    picked = F.slice(F.filter("_pool", lambda e: e["user_id"] != F.col("viewer_id")), 1, k)
    return viewers.select("viewer_id", F.posexplode(picked).alias("_pos", "c")).select(
        "viewer_id", (F.col("_pos") + 1).cast("int").alias("rank"), F.col("c.user_id").alias("user_id"),
        F.col("c.name").alias("name"),
    )


def _name_words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: F.length(w) > 0)


def _beginnings(text: Column) -> Column:
    """Every beginning, of any length, of a name read from each of its words on, in small letters."""
    words = _name_words(text)
    rests = F.transform(words, lambda w, i: F.array_join(F.slice(words, i + 1, F.size(words)), " "))
    per_word = F.transform(rests, lambda r: F.transform(F.sequence(F.lit(1), F.length(r)), lambda n: F.substring(r, F.lit(1), n)))
    return F.array_distinct(F.flatten(per_word))


def search_autocomplete(searches: DataFrame, snapshot: DataFrame, users: DataFrame) -> DataFrame:
    """For each (viewer_id, prefix): the viewer's team channels and the other
    users with a name word starting with the prefix, whatever its length or case.

    Names are indexed by their beginnings, and the searches meet the index
    through equi-joins, never through pairs of users.
    """
    q = searches.select("viewer_id", F.array_join(_name_words(F.col("prefix")), " ").alias("prefix")).where(F.length("prefix") > 0).distinct()
    user_index = users.select("user_id", "name", F.explode(_beginnings(F.col("name"))).alias("prefix"))
    user_hits = q.join(user_index, "prefix").where(F.col("user_id") != F.col("viewer_id")).select(
        "viewer_id", "prefix", F.lit("user").alias("kind"), F.col("user_id").alias("id"), "name"
    )
    team = snapshot.where(F.col("channel_type") == TEAM)
    chan_index = team.select(
        "channel_id", "name", F.explode(_beginnings(F.col("name"))).alias("prefix")
    )
    mine = memberships(team).select(F.col("user_id").alias("viewer_id"), "channel_id")
    chan_hits = q.join(mine, "viewer_id").join(chan_index, ["channel_id", "prefix"]).select(
        "viewer_id", "prefix", F.lit("channel").alias("kind"), F.col("channel_id").alias("id"), "name"
    )
    return chan_hits.unionByName(user_hits)


# ---------------------------------------------------------------- messages


def distinct_messages(messages: DataFrame) -> DataFrame:
    """Drop redeliveries: rows equal in message_id are exact copies."""
    return messages.dropDuplicates(["message_id"])


def thread_activity(messages: DataFrame) -> DataFrame:
    """Per thread: message and reply counts and first and last time.

    Two aggregation levels keep a busy thread from landing in one task: the
    de-duplication is shuffled on (thread, message), which spreads any thread
    across tasks, and the per-thread totals are partial aggregates, so a hot
    thread sends one partial row per task.  Fixed-width aggregates keep both
    levels hash aggregates.
    """
    m = messages.select(
        F.coalesce("parent_id", "message_id").alias("thread_id"), "message_id",
        F.col("parent_id").isNotNull().cast("int").alias("is_reply"), "created_at",
    )
    once = m.groupBy("thread_id", "message_id").agg(
        F.max("is_reply").alias("is_reply"), F.min("created_at").alias("created_at")
    )
    return once.groupBy("thread_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("is_reply").cast("long").alias("replies"),
        F.min("created_at").cast("timestamp").alias("first_at"),
        F.max("created_at").cast("timestamp").alias("last_at"),
    )


def user_mentions(messages: DataFrame) -> DataFrame:
    m = distinct_messages(messages.select("message_id", "channel_id", "mentioned_users", "created_at"))
    hits = m.select(
        "message_id", "channel_id", "created_at",
        F.explode(F.array_distinct(F.filter("mentioned_users", lambda u: u.isNotNull()))).alias("user_id"),
    )
    return hits.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("mentions"),
        F.count_distinct("channel_id").alias("channels"),
        F.max("created_at").cast("timestamp").alias("last_mentioned_at"),
    )


def daily_active_users(messages: DataFrame, snapshot: DataFrame, lg_k: int = 14) -> DataFrame:
    """Exact messages and approximate distinct authors per day and channel type.

    Authors are summarised per (day, channel) as HLL sketches (relative error
    about 0.8% at lg_k 14), the small per-channel table is joined to channel
    types, and sketches are unioned per type.
    """
    m = distinct_messages(messages.select("message_id", "channel_id", "user_id", "created_at"))
    per_channel = m.groupBy(F.to_date("created_at").alias("day"), "channel_id").agg(
        F.count(F.lit(1)).alias("messages"), F.hll_sketch_agg("user_id", lg_k).alias("sk")
    )
    typed = per_channel.join(snapshot.select("channel_id", "channel_type"), "channel_id", "left").withColumn(
        "channel_type", F.coalesce("channel_type", F.lit("unknown"))
    )
    return typed.groupBy("day", "channel_type").agg(
        F.sum("messages").alias("messages"), F.hll_union_agg("sk").alias("u")
    ).select("day", "channel_type", "messages", F.hll_sketch_estimate("u").alias("active_users"))


def arrival_lag(messages: DataFrame, late_seconds: int = 60, accuracy: int = 10000) -> DataFrame:
    """Per day of created_at: exact counts and approximate lag percentiles (seconds)."""
    m = distinct_messages(messages.select("message_id", "created_at", "received_at"))
    lag = (F.unix_micros(F.col("received_at").cast("timestamp")) - F.unix_micros(F.col("created_at").cast("timestamp"))) / 1e6
    return m.select(F.to_date("created_at").alias("day"), lag.alias("lag")).groupBy("day").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("lag") > late_seconds).alias("late"),
        F.percentile_approx("lag", [0.5, 0.95, 0.99], accuracy).alias("_q"),
    ).select("day", "n", "late", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99"))


def reply_latency(messages: DataFrame) -> DataFrame:
    """Per root message (no parent) that has replies: its channel, time, first
    direct reply, reply count, and the seconds until that first reply.

    Replies are summarised per parent with partial aggregation, so a very busy
    thread adds one partial row per task; the join then meets one row per root.
    """
    m = distinct_messages(messages.select("message_id", "channel_id", "parent_id", "created_at"))
    replies = m.where(F.col("parent_id").isNotNull()).groupBy(F.col("parent_id").alias("thread_id")).agg(
        F.count(F.lit(1)).alias("replies"), F.min("created_at").alias("first_reply_at")
    )
    roots = m.where(F.col("parent_id").isNull()).select(
        F.col("message_id").alias("thread_id"), "channel_id", F.col("created_at").alias("root_at")
    )
    def ts(c: str) -> Column:
        return F.unix_micros(F.col(c).cast("timestamp"))

    return roots.join(replies, "thread_id").select(
        "thread_id", "channel_id", F.col("root_at").cast("timestamp").alias("root_at"),
        F.col("first_reply_at").cast("timestamp").alias("first_reply_at"), "replies",
        ((ts("first_reply_at") - ts("root_at")) / 1e6).alias("latency_seconds"),
    )


# ---------------------------------------------------------------- jobs over a table folder


def _snapshot(spark: SparkSession, root: str) -> DataFrame:
    return merge_channel_changes(read_table(spark, root, "chat_channels"))


def run_channel_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return _snapshot(spark, root)


def run_channel_rename_notices(spark: SparkSession, root: str) -> DataFrame:
    return rename_notices(read_table(spark, root, "chat_channels"))


def run_channel_memberships(spark: SparkSession, root: str) -> DataFrame:
    return memberships(_snapshot(spark, root))


def run_member_channels(spark: SparkSession, root: str) -> DataFrame:
    return member_channels(_snapshot(spark, root), read_table(spark, root, "chat_users"))


def run_resolve_direct_channels(spark: SparkSession, root: str) -> DataFrame:
    return direct_channels(_snapshot(spark, root))


def run_channel_rosters(spark: SparkSession, root: str) -> DataFrame:
    return rosters(_snapshot(spark, root), read_table(spark, root, "chat_users"))


def run_invite_candidates(spark: SparkSession, root: str) -> DataFrame:
    return invite_candidates(read_table(spark, root, "chat_users"))


def run_thread_activity(spark: SparkSession, root: str) -> DataFrame:
    return thread_activity(read_table(spark, root, "chat_messages"))


def run_user_mentions(spark: SparkSession, root: str) -> DataFrame:
    return user_mentions(read_table(spark, root, "chat_messages"))


def run_daily_active_users_approx(spark: SparkSession, root: str) -> DataFrame:
    return daily_active_users(read_table(spark, root, "chat_messages"), _snapshot(spark, root))


def run_message_arrival_lag(spark: SparkSession, root: str) -> DataFrame:
    return arrival_lag(read_table(spark, root, "chat_messages"))


def run_reply_latency(spark: SparkSession, root: str) -> DataFrame:
    return reply_latency(read_table(spark, root, "chat_messages"))


def run_channel_search_autocomplete(spark: SparkSession, root: str) -> DataFrame:
    """What each search typed into the search box offers to its viewer."""
    searches = read_table(spark, root, "chat_searches").select(F.col("user_id").alias("viewer_id"), F.col("typed_text").alias("prefix"))
    return search_autocomplete(searches, merge_channel_changes(read_table(spark, root, "chat_channels")), read_table(spark, root, "chat_users"))
