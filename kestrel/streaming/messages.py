"""Live chat message streams: ingest without redeliveries, per-member feed,
windowed active users, and hourly channel activity.

One stream keeps the message table.  Each micro-batch drops the messages that
the table already holds; a redelivery is an exact copy, received_at included,
so only the table's partitions for the batch's arrival days are read.  Files may come in any
order and messages may be late by any time: nothing depends on a watermark.

The other jobs bring this table up to date first.  Windows, hours and conversations keep a small summary of each batch,
which adds up with those of other batches: a run reads only the messages that are new, and late ones
correct earlier results.  The feed is derived from the whole table, as channels change their members.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.plans import chat
from kestrel.session import output_path
from kestrel.sources.tables import read_table
from kestrel.streaming.runner import on_days, read_batches, reduce_batches, run_batches, stream_table, write_batch

MESSAGE_COLUMNS = [
    "message_id", "channel_id", "user_id", "text", "parent_id", "mentioned_users", "attachment_urls", "created_at",
    "received_at",
]

MESSAGE_SCHEMA = (
    "message_id string, channel_id string, user_id string, text string, parent_id string, mentioned_users array<string>, "
    "attachment_urls array<string>, created_at timestamp, received_at timestamp, received_on date"
)

WINDOW_SCHEMA = "channel_id string, w struct<start: timestamp, end: timestamp>, user_id string"
HOUR_SCHEMA = "channel_id string, hour timestamp, user_id string, messages long, attachments long, replies long"
TURN_SCHEMA = "channel_id string, user_id string, day date, first_at long, last_at long, messages long"

# Part of every checkpoint and table path: bump it when a table changes shape,
# so a new plan never resumes from an incompatible checkpoint.
STATE_VERSION = "v3"

WINDOW = "10 minutes"
LATENESS_MINUTES = 10
# A pause that ends a conversation.
PAUSE_MICROS = 30 * 60_000_000


def as_delivered(messages: DataFrame) -> DataFrame:
    return messages.select(
        *[F.col(c).cast("timestamp").alias(c) if c in ("created_at", "received_at") else F.col(c)
          for c in MESSAGE_COLUMNS]
    )


def feed_rows(messages: DataFrame, members: DataFrame) -> DataFrame:
    """One row per message and member of its channel."""
    return messages.join(members.select("channel_id", F.col("user_id").alias("recipient_id")), "channel_id").select(
        "message_id", "recipient_id", "channel_id", F.coalesce("parent_id", "message_id").alias("thread_id"),
        "created_at",
    )


def counted_for_window(messages: DataFrame, lateness_minutes: int = LATENESS_MINUTES) -> DataFrame:
    """Attach the 10-minute window and keep messages received no later than the
    window end plus the allowed lateness.  The rule depends only on the row, so
    the order in which files come in does not matter."""
    w = messages.withColumn("w", F.window("created_at", WINDOW))
    limit = F.col("w.end") + F.expr(f"INTERVAL {lateness_minutes} MINUTES")
    return w.where(F.col("received_at") <= limit)


def active_users(counted: DataFrame) -> DataFrame:
    agg = counted.groupBy("channel_id", "w").agg(F.count_distinct("user_id").alias("active_users"))
    label = F.when(F.col("active_users") == 0, "none").when(F.col("active_users") == 1, "one").otherwise("many")
    return agg.select(
        "channel_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "active_users",
        label.alias("label"),
    )


def author_hours(messages: DataFrame) -> DataFrame:
    """Messages, attachments and replies per channel, hour and author."""
    return messages.groupBy("channel_id", F.date_trunc("hour", "created_at").alias("hour"), "user_id").agg(
        F.count("*").alias("messages"), F.sum(F.greatest(F.size("attachment_urls"), F.lit(0))).alias("attachments"),
        F.count("parent_id").alias("replies"),
    )


def hourly_activity(hours: DataFrame) -> DataFrame:
    """Messages, authors, attachments and replies per channel and hour, from the authors' hours of any number of batches."""
    return hours.groupBy("channel_id", "hour").agg(
        F.sum("messages").alias("messages"), F.count_distinct("user_id").alias("authors"),
        F.sum("attachments").alias("attachments"), F.sum("replies").alias("replies"),
    )


def author_turns(messages: DataFrame) -> DataFrame:
    """Runs of messages of one author, channel and day without a pause, as times in microseconds."""
    at = F.unix_micros("created_at")
    order = Window.partitionBy("channel_id", "user_id", "day").orderBy("at")
    timed = messages.select("channel_id", "user_id", F.to_date("created_at").alias("day"), at.alias("at"))
    opens = timed.withColumn("opens", F.coalesce(F.col("at") - F.lag("at").over(order) >= PAUSE_MICROS, F.lit(True)).cast("int"))
    return opens.withColumn("turn", F.sum("opens").over(order)).groupBy("channel_id", "user_id", "day", "turn").agg(
        F.min("at").alias("first_at"), F.max("at").alias("last_at"), F.count("*").alias("messages")).drop("turn")


def conversations(turns: DataFrame) -> DataFrame:
    """Conversations of each channel, which a pause of half an hour ends, from the authors' turns of any number of batches.

    Turns are put together within a day first.  Then one row for each day tells whether the day's first conversation
    goes on with one of an earlier day, so no window holds more than a channel's turns of a day or its days.
    """
    order = Window.partitionBy("channel_id", "day").orderBy("first_at")
    silent_since = F.max("last_at").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("first_at") - silent_since >= PAUSE_MICROS, F.lit(True))
    rows = turns.withColumn("opened", F.when(opens, F.col("first_at"))).withColumn(
        "opened", F.max("opened").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    days = Window.partitionBy("channel_id").orderBy("day")
    edges = rows.groupBy("channel_id", "day").agg(F.min("first_at").alias("day_first"), F.max("last_at").alias("day_last"), F.max("opened").alias("last_opened"))
    edges = edges.withColumn("goes_on", F.coalesce(F.col("day_first") - F.lag("day_last").over(days) < PAUSE_MICROS, F.lit(False)))
    own = F.when(~F.col("goes_on") | (F.col("last_opened") > F.col("day_first")), F.col("last_opened"))
    edges = edges.withColumn("last_began", F.last(own, ignorenulls=True).over(days.rowsBetween(Window.unboundedPreceding, 0)))
    edges = edges.select("channel_id", "day", "day_first", F.when(F.col("goes_on"), F.lag("last_began").over(days)).otherwise(F.col("day_first")).alias("day_began"))
    began = F.when(F.col("opened") == F.col("day_first"), F.col("day_began")).otherwise(F.col("opened"))
    return rows.join(edges, ["channel_id", "day"]).groupBy("channel_id", F.timestamp_micros(began).alias("started_at")).agg(
        F.timestamp_micros(F.max("last_at")).alias("ended_at"), F.sum("messages").alias("messages"), F.count_distinct("user_id").alias("authors"))


# ---------------------------------------------------------------- restartable jobs


def ingest_messages(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append every distinct delivered message to the message table; resumes
    from its checkpoint after a stop."""
    base = output_path(spark, root, "streams", STATE_VERSION, "messages")
    table = f"{base}/table"

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = as_delivered(batch).dropDuplicates(["message_id"]).withColumn("received_on", F.to_date("received_at"))
        held = read_batches(spark, table, MESSAGE_SCHEMA)
        if held is not None:
            days = [row[0] for row in new.select("received_on").distinct().collect()]
            earlier = held.where((F.col("batch") < batch_id) & on_days("received_on", days)).select("message_id")
            new = new.join(earlier, "message_id", "left_anti")
        write_batch(new, table, batch_id, ["received_on"], "message_id")

    run_batches(stream_table(spark, root, "chat_messages", max_files_per_trigger), f"{base}/_checkpoint", handle)
    messages = read_batches(spark, table, MESSAGE_SCHEMA)
    if messages is None:
        messages = as_delivered(read_table(spark, root, "chat_messages")).limit(0)
    return messages.select(*MESSAGE_COLUMNS)


def message_feed(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Deliveries of all messages to the present members of their channels."""
    from kestrel.streaming.channels import upsert_channels

    members = chat.memberships(upsert_channels(spark, root))
    return feed_rows(ingest_messages(spark, root, max_files_per_trigger), members)


def _summaries(spark: SparkSession, root: str, max_files: int | None, name: str, schema: str, reduce) -> DataFrame:
    """Take in new messages and return the summaries of all batches, of which only new ones are made."""
    ingest_messages(spark, root, max_files)
    base = output_path(spark, root, "streams", STATE_VERSION, "messages")
    return reduce_batches(spark, f"{base}/table", MESSAGE_SCHEMA, f"{base}/{name}", schema, reduce)


def active_users_windows(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    def reduce(new: DataFrame) -> DataFrame:
        return counted_for_window(new).select("channel_id", F.struct("w.start", "w.end").alias("w"), "user_id").distinct()

    return active_users(_summaries(spark, root, max_files_per_trigger, "author_windows", WINDOW_SCHEMA, reduce))


def channel_hourly_activity(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return hourly_activity(_summaries(spark, root, max_files_per_trigger, "author_hours", HOUR_SCHEMA, author_hours))


def channel_conversations(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return conversations(_summaries(spark, root, max_files_per_trigger, "author_turns", TURN_SCHEMA, author_turns))


def run_message_ingest(spark: SparkSession, root: str) -> DataFrame:
    return ingest_messages(spark, root)


def run_message_feed(spark: SparkSession, root: str) -> DataFrame:
    return message_feed(spark, root)


def run_active_users_windows(spark: SparkSession, root: str) -> DataFrame:
    return active_users_windows(spark, root)


def run_channel_hourly_activity(spark: SparkSession, root: str) -> DataFrame:
    return channel_hourly_activity(spark, root)


def run_channel_conversations(spark: SparkSession, root: str) -> DataFrame:
    return channel_conversations(spark, root)
