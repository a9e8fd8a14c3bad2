"""Streaming jobs that monitor the sales feed."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import hours_interval, timestamp_ntz_literal
from tillbook.functions.values import any_null
from tillbook.operators.joins import lookup_salted
from tillbook.schemas import RAW_SALES_KEY
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import read_matching_rows
from tillbook.streaming.feeds import FeedJob, first_deliveries, is_late
from tillbook.streaming.job import Writers, create_foreach_batch_writer

PERIOD, PERIOD_STEP = "24 hours", "6 hours"
# Stores report weekly, so a store is inactive after a week plus one day without a message.
INACTIVITY_THRESHOLD_HOURS = 192
# The date comes first because Spark's Parquet data skipping works on DATE but not TIMESTAMP_NTZ.
_ACTIVITY_SESSION_KEY = ["last_day", "last_heard", "store"]


class FeedHealth(FeedJob):
    """Tracks volume, lateness and data quality counts over sliding 24-hour arrival-time windows.

    `messages` counts distinct messages; all other metrics count deliveries.
    """

    TABLES = ("raw_stores",)

    def __init__(self, messages: DataFrame, raw_stores: DataFrame, output_dir: str):
        super().__init__(messages.sparkSession, output_dir)
        self.periods = self.table("feed_health", ["period_start"])
        self._messages = messages
        self._stores = (
            raw_stores.select("store").distinct().withColumn("is_known", F.lit(True))
        )

    def writers(self) -> Writers:
        flags = {
            "late": is_late(),
            "null_keys": any_null(RAW_SALES_KEY),
            "unknown_stores": F.isnotnull("store") & F.isnull("is_known"),
            "negative_amounts": F.col("weekly_sales") < 0,
        }
        deliveries = lookup_salted(
            self._messages, self._stores, ["store"], "message_id"
        ).select(
            "received_at",
            F.lit(True).alias("deliveries"),
            *(flag.alias(name) for name, flag in flags.items()),
        )
        # Streaming aggregations do not support exact distinct counts. Duplicates share the same
        # arrival time, so deduplicating first gives an exact count per window.
        unique_messages = first_deliveries(
            self._messages.select("message_id", "received_at")
        )
        events = deliveries.unionByName(
            unique_messages.select("received_at", F.lit(True).alias("messages")),
            allowMissingColumns=True,
        )
        metric_cols = ["deliveries", "messages", *flags]
        window_counts = (
            events.groupBy(F.window("received_at", PERIOD, PERIOD_STEP))
            .agg(*(F.count_if(name).alias(name) for name in metric_cols))
            .select(F.col("window.start").alias("period_start"), *metric_cols)
        )
        return {
            "health": create_foreach_batch_writer(
                window_counts, self.periods.upsert, "update"
            )
        }

    def read(self) -> DataFrame:
        return self.periods.read()


class StoreSilences(FeedJob):
    """Records an alert for every gap of more than eight days in a store's messages.

    State is stored as activity sessions per store, so it grows with the number of alerts rather
    than messages. Each batch updates the sessions of the stores it contains and raises alerts that
    become due as feed time advances. A late message that merges two sessions deletes the alert
    between them.
    """

    def __init__(self, messages: DataFrame, output_dir: str):
        super().__init__(messages.sparkSession, output_dir)
        self.clock = self.table("feed_time")
        self.stretches = self.table(
            "store_activity", _ACTIVITY_SESSION_KEY, store="store"
        )
        self.alerts = self.table("store_silences", ["store", "last_heard"])
        self._messages = messages

    def writers(self) -> Writers:
        return {
            "silences": create_foreach_batch_writer(self._messages, self._raise_alerts)
        }

    def read(self) -> DataFrame:
        return self.alerts.read()

    def _raise_alerts(self, batch_df: DataFrame, batch_id: int) -> None:
        # The inactivity threshold exceeds a day, so a store's same-day messages share a session.
        daily_activity = batch_df.groupBy(
            "store", F.to_date("received_at").alias("day")
        ).agg(
            F.min("received_at").alias("first_heard"),
            F.max("received_at").alias("last_heard"),
        )
        activity = materialize(daily_activity.drop("day"))
        self.clock.append(
            activity.agg(F.max("last_heard").alias("feed_time")), batch_id
        )
        previous_cutoff = self._due_until(batch_id)
        current_cutoff = self._due_until(batch_id + 1)
        was_due, is_due = (
            F.col("last_heard") < cutoff for cutoff in (previous_cutoff, current_cutoff)
        )

        activity = activity.filter(F.isnotnull("store"))
        old_sessions = _sessionize_activity(activity).limit(0)
        if self.stretches.exists(before=batch_id):
            old_sessions = materialize(
                read_matching_rows(self.stretches, activity, ["store"], before=batch_id)
            )
        new_sessions = materialize(
            _sessionize_activity(
                activity.unionByName(old_sessions.select(*activity.columns))
            )
        )
        stale_sessions = old_sessions.join(
            new_sessions, _ACTIVITY_SESSION_KEY, "left_anti"
        )
        upserted_sessions = self.stretches.upsert(
            new_sessions.subtract(old_sessions), batch_id, stale_sessions
        )
        in_date_range = F.col("last_day").between(
            F.to_date(previous_cutoff), F.to_date(current_cutoff)
        )
        newly_due_sessions = self.stretches.read(in_date_range & is_due & ~was_due)
        alerts = (
            upserted_sessions.filter(was_due)
            .unionByName(newly_due_sessions)
            .drop("first_heard", "last_day")
        )
        self.alerts.upsert(alerts, batch_id, stale_sessions.filter(was_due))

    def _due_until(self, batch_id: int) -> Column:
        """Return the inactivity cutoff based on the batches before `batch_id`.

        An alert is due for every session that ended before the cutoff.
        """
        feed_time = None
        if self.clock.exists(before=batch_id):
            feed_time = (
                self.clock.read(before=batch_id).agg(F.max("feed_time")).first()[0]
            )
        return (
            timestamp_ntz_literal(feed_time)
            - hours_interval(INACTIVITY_THRESHOLD_HOURS)
            if feed_time
            else timestamp_ntz_literal(datetime.min)
        )


def _sessionize_activity(activity: DataFrame) -> DataFrame:
    """Merge each store's activity intervals into sessions and add the next session's start time.

    A gap longer than the inactivity threshold starts a new session.
    """
    store_window = Window.partitionBy("store").orderBy("first_heard", "last_heard")
    previous_max_end = F.max("last_heard").over(
        store_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        activity.withColumn(
            "resumes",
            F.col("first_heard")
            > previous_max_end + hours_interval(INACTIVITY_THRESHOLD_HOURS),
        )
        .withColumn("stretch", F.count_if("resumes").over(store_window))
        .groupBy("store", "stretch")
        .agg(
            F.min("first_heard").alias("first_heard"),
            F.max("last_heard").alias("last_heard"),
        )
        .withColumn("resumed_at", F.lead("first_heard").over(store_window))
        .withColumn("last_day", F.to_date("last_heard"))
        .drop("stretch")
    )
