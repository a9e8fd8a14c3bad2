"""Jobs that maintain SCD Type 2 history from a feed, effective-dated by the sender's timestamp."""

from pyspark.sql import DataFrame

from tillbook.functions.values import any_null
from tillbook.operators.versions import versions_from_changes
from tillbook.plans.staging import stage_table
from tillbook.schemas import RAW_SALES_KEY
from tillbook.sources.tables import Table, read_matching_rows
from tillbook.streaming.feeds import MESSAGE_ORDER, FeedJob
from tillbook.streaming.job import Writers, create_foreach_batch_writer


class _FeedHistoryJob(FeedJob):
    """Maintains history of the `TRACKED` columns per key. `KEYS` must start with the store column.

    A late message can split a version or turn a previously unchanged resend into a change. Every
    message is therefore logged, and each batch rebuilds the versions of only the affected keys.
    """

    KEYS: tuple[str, ...]
    TRACKED: tuple[str, ...]

    def __init__(self, messages: DataFrame, output_dir: str):
        super().__init__(messages.sparkSession, output_dir)
        self.log = self.table("messages", self.KEYS[::-1], store=self.KEYS[0])
        self.history = Table(
            self.spark, f"{output_dir}/versions", self.KEYS, has_hot_keys=True
        )
        self._messages = messages

    def writers(self) -> Writers:
        valid_df = self._messages.filter(~any_null(self.KEYS))
        projected_df = valid_df.select(*self.KEYS, *self.TRACKED, *MESSAGE_ORDER)
        return {"versions": create_foreach_batch_writer(projected_df, self._revise)}

    def read(self) -> DataFrame:
        return self.history.read()

    def _revise(self, batch_df: DataFrame, batch_id: int) -> None:
        new_messages = self.log.append(batch_df.distinct(), batch_id)
        messages = read_matching_rows(self.log, new_messages, self.KEYS)
        versions = versions_from_changes(
            messages, self.KEYS, self.TRACKED, *MESSAGE_ORDER
        )
        self.history.upsert(versions, batch_id)


class SalesVersions(_FeedHistoryJob):
    """Maintains the version history of each weekly sales amount."""

    KEYS = RAW_SALES_KEY
    TRACKED = ("weekly_sales",)


class StoreVersions(_FeedHistoryJob):
    """Maintains the history of store type and size, which the store dimension overwrites."""

    FEEDS = ("store_feed",)
    KEYS = ("store_id",)
    TRACKED = ("store_type", "store_size")

    def __init__(self, messages: DataFrame, output_dir: str):
        super().__init__(stage_table(messages), output_dir)
