"""Streaming jobs that incrementally update mart tables between batch builds."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import date_id
from tillbook.functions.values import any_null
from tillbook.operators.joins import join_salted, union_with_label
from tillbook.operators.screening import latest_per_key
from tillbook.plans.staging import stage_table
from tillbook.schemas import (
    CELL_KEY,
    CONDITIONS,
    FACT_KEY,
    PAIR_KEY,
    STORE_KEY,
    STORE_WEEK_ID_KEY,
    STORE_WEEK_KEY,
)
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import Table, read_matching_rows
from tillbook.streaming.feeds import MESSAGE_ORDER, FeedJob, winning_messages
from tillbook.streaming.job import Writers, create_foreach_batch_writer


class StoreDimUpdates(FeedJob):
    """Applies store type and size updates to a copy of the store dimension (SCD Type 1).

    `source_updated_at` is the applied message's timestamp, or null if the row was never updated.
    """

    FEEDS = ("store_feed",)
    TABLES = ("mart_store_dim",)

    def __init__(self, messages: DataFrame, store_dim: DataFrame, output: str):
        super().__init__(messages.sparkSession, output)
        self.stores = self.table("latest_stores", STORE_KEY)
        self.dimension = self.table("live_store_dim", PAIR_KEY, store="store_id")
        self._messages = messages
        self._store_dim = store_dim

    def prepare(self) -> None:
        if not self.dimension.exists():
            null_updated_at = (
                F.lit(None).cast("timestamp_ntz").alias("source_updated_at")
            )
            self.dimension.replace(
                self._store_dim.drop("update_date").select("*", null_updated_at)
            )

    def writers(self) -> Writers:
        latest_messages = winning_messages(stage_table(self._messages), STORE_KEY)
        return {
            "store_dim": create_foreach_batch_writer(
                latest_messages, self._overwrite, "update"
            )
        }

    def read(self) -> DataFrame:
        return self.dimension.read()

    def _overwrite(self, batch: DataFrame, batch_id: int) -> None:
        stores = self.stores.upsert(batch, batch_id)
        existing = read_matching_rows(self.dimension, stores, STORE_KEY)
        store_depts = existing.select(*PAIR_KEY, "insert_date")
        store_updates = stores.withColumnRenamed("updated_at", "source_updated_at")
        updated = join_salted(store_depts, store_updates, STORE_KEY, F.col("dept_id"))
        # Offset by one because commit 0 holds the initial load.
        self.dimension.upsert(updated.select(*existing.columns), batch_id + 1)


class StoreWeekTotals(FeedJob):
    """Maintains sales totals per store and week, with corrections replacing earlier amounts.

    The latest amount for each department is stored, and each batch re-aggregates only the
    affected store-weeks.
    """

    TABLES = ("mart_store_dim",)

    def __init__(self, messages: DataFrame, store_dim: DataFrame, output: str):
        super().__init__(messages.sparkSession, output)
        self.amounts = self.table(
            "latest_amounts", ["store_date", *PAIR_KEY], store="store_id"
        )
        self.totals = self.table("store_week_totals", STORE_WEEK_KEY)
        self._messages = messages
        self._store_dim = store_dim

    @cached_property
    def types(self) -> Table:
        """Store type lookup table, rebuilt from the dimension once per job run."""
        store_types = self.table("store_types", STORE_KEY, store="store_id")
        max_store_type = F.max("store_type").alias("store_type")
        store_types.replace(self._store_dim.groupBy("store_id").agg(max_store_type))
        return store_types

    def writers(self) -> Writers:
        latest_messages = winning_messages(
            stage_table(self._messages).drop("is_holiday"), CELL_KEY
        )
        return {
            "totals": create_foreach_batch_writer(
                latest_messages, self._add_up, "update"
            )
        }

    def read(self) -> DataFrame:
        return self.totals.read()

    def _add_up(self, batch: DataFrame, batch_id: int) -> None:
        changes = self.amounts.upsert(batch.select(*CELL_KEY, "weekly_sales"), batch_id)
        totals = (
            read_matching_rows(self.amounts, changes, STORE_WEEK_KEY)
            .groupBy(*STORE_WEEK_KEY)
            .agg(
                F.count("*").alias("departments"),
                F.sum("weekly_sales").alias("weekly_sales"),
            )
            .join(
                read_matching_rows(self.types, changes, STORE_KEY), "store_id", "left"
            )
            .select(*STORE_WEEK_KEY, "store_type", "departments", "weekly_sales")
        )
        self.totals.upsert(totals, batch_id)


class EnrichedFacts(FeedJob):
    """Maintains sales facts enriched with weekly features, regardless of arrival or update order.

    A stream-stream join cannot retract emitted rows. Instead, both feeds are unioned into one query
    that selects the latest message per key, and each batch upserts the facts whose sales amount or
    features were updated.
    """

    FEEDS = ("sales_feed", "feature_feed")

    def __init__(self, sales: DataFrame, features: DataFrame, output: str):
        super().__init__(sales.sparkSession, output)
        self.winners = self.table(
            "latest_messages", ["date_id", "feed", *PAIR_KEY], "store_id"
        )
        self.facts = self.table("enriched_facts", FACT_KEY)
        self._feeds = {
            "sales": stage_table(sales).filter(~any_null(CELL_KEY)),
            "features": stage_table(features).filter(~any_null(STORE_WEEK_KEY)),
        }

    def writers(self) -> Writers:
        messages = union_with_label(self._feeds, "feed").select(
            "feed",
            *PAIR_KEY,
            date_id("store_date").alias("date_id"),
            F.col("weekly_sales").alias("store_weekly_sales"),
            *CONDITIONS,
            *MESSAGE_ORDER,
        )
        latest_messages = latest_per_key(messages, ["feed", *FACT_KEY], MESSAGE_ORDER)
        return {
            "facts": create_foreach_batch_writer(
                latest_messages, self._enrich, "update"
            )
        }

    def read(self) -> DataFrame:
        return self.facts.read()

    def _enrich(self, batch: DataFrame, batch_id: int) -> None:
        is_sale = F.col("feed") == "sales"
        sales_cols = [*FACT_KEY, "store_weekly_sales"]
        join_keys = list(STORE_WEEK_ID_KEY)
        changes = self.winners.upsert(batch, batch_id)
        affected = materialize(read_matching_rows(self.winners, changes, join_keys))
        feature_updates = changes.filter(~is_sale)
        sales_to_refresh = affected.filter(is_sale).join(
            feature_updates, join_keys, "left_semi"
        )
        sales_only_updates = changes.filter(is_sale).join(
            feature_updates, join_keys, "left_anti"
        )
        sales = sales_to_refresh.unionByName(sales_only_updates).select(*sales_cols)
        has_conditions = F.lit(True).alias("has_conditions")
        features = affected.filter(~is_sale).select(
            *join_keys, has_conditions, *CONDITIONS
        )
        facts = sales.join(features, join_keys, "left").fillna(
            {"has_conditions": False}
        )
        self.facts.upsert(
            facts.select(*sales_cols, "has_conditions", *CONDITIONS), batch_id
        )
