"""Jobs that load the sales feed into tables: one row per message, or the latest row per key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.values import any_null
from tillbook.operators.screening import (
    NULL_KEY,
    accepted,
    get_rejected_rows,
    validate_keys,
)
from tillbook.plans.staging import stage_table
from tillbook.schemas import RAW_SALES, RAW_SALES_KEY
from tillbook.session import cached
from tillbook.sources.scratch import materialize
from tillbook.streaming.feeds import (
    FeedJob,
    first_deliveries,
    is_late,
    winning_messages,
)
from tillbook.streaming.job import Writers, create_foreach_batch_writer


class SalesIngest(FeedJob):
    """Deduplicates sales messages and appends them to a staging table.

    Messages with a null key go to `quarantine/sales_feed`.
    """

    def __init__(self, messages: DataFrame, output_dir: str):
        super().__init__(messages.sparkSession, output_dir)
        self.staged = self.table("staged_sales")
        self.quarantine = self.table("quarantine/sales_feed")
        self._messages = messages

    def writers(self) -> Writers:
        return {
            "ingest": create_foreach_batch_writer(
                first_deliveries(self._messages), self._append
            )
        }

    def read(self) -> DataFrame:
        return self.staged.read()

    def _append(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df = batch_df.filter(~any_null(RAW_SALES_KEY))
        staged_df = stage_table(
            valid_df.withColumn("is_late", is_late()).drop("received_at")
        )
        with cached(batch_df):
            self.staged.append(staged_df, batch_id)
            self.quarantine.append(_get_null_key_messages(batch_df), batch_id)


class SalesUpsert(FeedJob):
    """Maintains the latest sales row per key by upserting new weeks and corrections.

    The table is seeded from the validated `raw_sales`, and any message takes precedence over a
    seed row. Rejected rows and messages with a null key go to `quarantine/`.
    """

    TABLES = ("raw_sales",)

    def __init__(self, messages: DataFrame, raw_sales: DataFrame, output_dir: str):
        super().__init__(messages.sparkSession, output_dir)
        self.sales = self.table("current_sales", RAW_SALES_KEY)
        self.quarantine = self.table("quarantine/sales_feed")
        self._messages = messages
        self._raw_sales = raw_sales

    def prepare(self) -> None:
        if not self.sales.exists():
            validation_results = materialize(
                validate_keys(self._raw_sales, RAW_SALES_KEY)
            )
            rejected_df = get_rejected_rows(
                self._raw_sales, RAW_SALES_KEY, validation_results
            )
            self.table("quarantine/raw_sales").replace(rejected_df)
            null_message_id = F.lit(None).cast("bigint")
            self.sales.replace(
                accepted(validation_results).withColumn("message_id", null_message_id)
            )

    def writers(self) -> Writers:
        latest_messages = winning_messages(self._messages, RAW_SALES_KEY)
        return {
            "upsert": create_foreach_batch_writer(
                latest_messages, self._upsert, "update"
            ),
            "quarantine": create_foreach_batch_writer(
                _get_null_key_messages(self._messages), self.quarantine.append
            ),
        }

    def read(self) -> DataFrame:
        return self.sales.read()

    def _upsert(self, latest_messages: DataFrame, batch_id: int) -> None:
        # Offset the batch ID by one because the initial load is write number 0.
        self.sales.upsert(
            latest_messages.select(*RAW_SALES.names, "message_id"), batch_id + 1
        )


def _get_null_key_messages(messages: DataFrame) -> DataFrame:
    return messages.filter(any_null(RAW_SALES_KEY)).withColumn(
        "reason", F.lit(NULL_KEY)
    )
