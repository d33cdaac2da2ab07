"""Chat-log activity by time of day, and the conversations in it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The only accepted time format: yyyy-MM-dd HH:mm:ss.
TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# Four-hour bands by first hour; hours 22, 23, 0 and 1, and unreadable times, fall in '22-02'.
DAYPART_BANDS = [(2, "02-06"), (6, "06-10"), (10, "10-14"), (14, "14-18"), (18, "18-22")]
NIGHT_BAND = "22-02"


def message_hour(text: Column) -> Column:
    """Hour of a ``yyyy-MM-dd HH:mm:ss`` time text; NULL for any other form or an invalid time."""
    valid = text.rlike(TIME_TEXT) & text.try_cast("timestamp_ntz").isNotNull()
    return F.when(valid, F.substring(text, 12, 2).cast("int"))


def daypart(hour: Column) -> Column:
    """Band label of an hour; NULL hours fall in the night band."""
    expr = None
    for start, label in DAYPART_BANDS:
        cond = hour.between(start, start + 3)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(NIGHT_BAND))


def activity_by_daypart(messages: DataFrame, ts: str = "str_time") -> DataFrame:
    """Number of messages in each four-hour band that has any."""
    return (messages.select(daypart(message_hour(F.col(ts))).alias("time_slot"))
            .groupBy("time_slot").agg(F.count(F.lit(1)).alias("chat_count")))


def activity_in_hours(messages: DataFrame, ts: str = "str_time", lo: int = 2, hi: int = 5) -> DataFrame:
    """All messages whose readable time has an hour from ``lo`` to ``hi``."""
    return messages.where(message_hour(F.col(ts)).between(lo, hi))


# A silence longer than this many seconds ends a conversation.
CONVERSATION_GAP = 14_400


def chat_conversations(messages: DataFrame, gap: int = CONVERSATION_GAP) -> DataFrame:
    """The chat history with each partner, cut into conversations wherever nobody wrote for more than ``gap`` seconds.

    Messages with the same ``local_id`` count once; those without a readable ``create_time`` are left out. Time is cut into
    spans as long as the gap: messages of one span always belong together, so they are aggregated first, on every task. Only
    these spans, few for even the busiest partner, are then put in order and joined into conversations.
    """
    digits = F.col("create_time").rlike(r"^[0-9]+\z")
    read = (messages.select("talker_id", "local_id", "is_sender", F.when(digits, F.col("create_time").try_cast("bigint")).alias("_time"))
            .where(F.col("_time").isNotNull()).dropDuplicates(["local_id"]))
    spans = read.groupBy("talker_id", F.floor(F.col("_time") / gap).alias("_span")).agg(
        F.min("_time").alias("_start"), F.max("_time").alias("_end"),
        F.min(F.struct("_time", "local_id", "is_sender")).alias("_first"),
        F.count(F.when(F.col("is_sender"), 1)).alias("_sent"), F.count(F.when(~F.col("is_sender"), 1)).alias("_received"))
    in_order = Window.partitionBy("talker_id").orderBy("_start")
    opens = F.coalesce((F.col("_start") - F.lag("_end").over(in_order) > gap).cast("int"), F.lit(1))
    numbered = spans.withColumn("_opens", opens).withColumn("_number", F.sum("_opens").over(in_order))
    return numbered.groupBy("talker_id", "_number").agg(
        F.min("_start").alias("start_time"), F.max("_end").alias("end_time"),
        F.min("_first")["is_sender"].alias("opened_by_owner"),
        F.sum("_sent").alias("sent_count"), F.sum("_received").alias("received_count")).drop("_number")
