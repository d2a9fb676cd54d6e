"""Streaming jobs on bucket write notifications. Duplicates are dropped; late events are counted."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lag, lit, pmod, unix_micros

from photomill.defaults import TRAIN_FOLDER
from photomill.functions.paths import depth, parent_folder, parent_label, top_folder
from photomill.functions.reporting import sum_or_zero, utc_day
from photomill.operators.class_balance import class_counts_with_mean
from photomill.streaming.base import UpsertJob, deduplicate_stream

LATENESS_THRESHOLD = timedelta(hours=1)
SESSION_GAP = timedelta(minutes=30)

_MICROSECOND = timedelta(microseconds=1)


class ClassBalance(UpsertJob):
    """Counts the distinct objects directly under each class folder of the training set."""

    fields = "label string, n_objects bigint"
    keys = ("label",)

    def __init__(self, spark: SparkSession, uri: str, classes: DataFrame):
        super().__init__(spark, uri)
        self.classes = classes

    def changed_rows(self, stream: DataFrame) -> DataFrame:
        in_class_dir = (top_folder("object_key") == TRAIN_FOLDER) & (
            depth("object_key") == 2
        )
        objects = deduplicate_stream(
            stream.filter(in_class_dir).select("object_key"), "object_key"
        )
        return objects.groupBy(parent_label("object_key").alias("label")).agg(
            count("*").alias("n_objects")
        )

    def result(self) -> DataFrame:
        return class_counts_with_mean(
            super().result(), self.classes, "n_objects", "mean_objects"
        )


class DailyVolume(UpsertJob):
    """Aggregates writes, bytes and late notifications by UTC write date and top-level folder."""

    fields = "write_day date, top_folder string, n_writes bigint, total_bytes bigint, n_late bigint"
    keys = ("write_day", "top_folder")

    def changed_rows(self, stream: DataFrame) -> DataFrame:
        delay = unix_micros("received_at") - unix_micros("last_modified")
        day = utc_day("last_modified")
        folder = top_folder("object_key")
        return (
            deduplicate_stream(stream, "write_id")
            .groupBy(day.alias("write_day"), folder.alias("top_folder"))
            .agg(
                count("*").alias("n_writes"),
                sum_or_zero("size_bytes").alias("total_bytes"),
                count_if(delay > LATENESS_THRESHOLD // _MICROSECOND).alias("n_late"),
            )
        )


class SyncSessions(UpsertJob):
    """Sessionizes writes per folder. A gap longer than `SESSION_GAP` starts a new session.

    The stream aggregates by folder and slot, a tumbling window of length `SESSION_GAP`. Writes in
    one slot always share a session, so reads only need to merge adjacent slots. A late write
    updates a single slot, and each folder has at most 48 rows per day regardless of write volume.
    """

    fields = (
        "folder string, slot bigint, first_write timestamp, last_write timestamp, "
        "n_writes bigint, total_bytes bigint"
    )
    keys = ("folder", "slot")

    def changed_rows(self, stream: DataFrame) -> DataFrame:
        slot_size = lit(SESSION_GAP // _MICROSECOND)
        event_time = unix_micros("last_modified")
        slot_start = event_time - pmod(event_time, slot_size)
        return (
            deduplicate_stream(stream, "write_id")
            .groupBy(
                parent_folder("object_key").alias("folder"), slot_start.alias("slot")
            )
            .agg(
                F.min("last_modified").alias("first_write"),
                F.max("last_modified").alias("last_write"),
                count("*").alias("n_writes"),
                sum_or_zero("size_bytes").alias("total_bytes"),
            )
        )

    def result(self) -> DataFrame:
        slots = super().result()
        window = Window.partitionBy("folder").orderBy("slot")
        gap = unix_micros("first_write") - unix_micros(lag("last_write").over(window))
        return (
            slots.withColumn("after_pause", gap > SESSION_GAP // _MICROSECOND)
            .withColumn("session", count_if("after_pause").over(window))
            .groupBy("folder", "session")
            .agg(
                F.min("first_write").alias("first_write"),
                F.max("last_write").alias("last_write"),
                F.sum("n_writes").alias("n_writes"),
                F.sum("total_bytes").alias("total_bytes"),
            )
            .drop("session")
        )
