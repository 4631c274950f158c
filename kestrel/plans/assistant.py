"""Voice-assistant routing: each user utterance to an intent by keyword."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.sources.tables import read_table

WAKE_WORD = "helper"

# Intent rules in priority order: (keyword found anywhere in the command, intent).
INTENT_RULES = [
    ("play", "play"),
    ("time", "time"),
    ("who the heck is", "person"),
    ("date", "date"),
    ("are u single", "single"),
    ("joke", "joke"),
]
FALLBACK = "fallback"
# Intents whose argument is the command with the keyword deleted.
WITH_ARGUMENT = {"play", "person"}


def command(text: str | Column = "text") -> Column:
    """Lower-cased text with every wake word deleted; not trimmed."""
    t = F.col(text) if isinstance(text, str) else text
    return F.replace(F.lower(t), F.lit(WAKE_WORD), F.lit(""))


def route(utterances: DataFrame, text: str = "text") -> DataFrame:
    cmd = command(text)
    intent = None
    argument = None
    for keyword, name in INTENT_RULES:
        hit = F.contains(cmd, F.lit(keyword))
        intent = F.when(hit, F.lit(name)) if intent is None else intent.when(hit, F.lit(name))
    intent = intent.otherwise(F.lit(FALLBACK))
    for keyword, name in INTENT_RULES:
        if name in WITH_ARGUMENT:
            arg = F.when(F.col("intent") == name, F.replace(F.col("_cmd"), F.lit(keyword), F.lit("")))
            argument = arg if argument is None else F.coalesce(argument, arg)
    staged = utterances.withColumn("_cmd", cmd).withColumn("intent", intent)
    return staged.withColumn("argument", argument).drop("_cmd")


def run_utterance_intents(spark: SparkSession, root: str) -> DataFrame:
    turns = read_table(spark, root, "conversations").where(F.col("role") == "user")
    return route(turns.select("conv_id", "turn", "text")).select("conv_id", "turn", "text", "intent", "argument")
