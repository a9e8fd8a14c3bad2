"""Staging layer: map the raw extract to the warehouse's column names without dropping rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.values import normalize_code
from tillbook.schemas import CELL_KEY, STORE_KEY, STORE_WEEK_KEY
from tillbook.sources.tables import scan_source

STAGED_NAMES = {
    "store": "store_id",
    "dept": "dept_id",
    "date": "store_date",
    "type": "store_type",
    "size": "store_size",
    "temperature": "store_temperature",
    "isholiday": "is_holiday",
}
STAGED_KEYS = {"stores": STORE_KEY, "sales": CELL_KEY, "features": STORE_WEEK_KEY}


def stage_table(raw_df: DataFrame) -> DataFrame:
    """Standardize the column names and normalize the store types of any raw table or feed.

    This is idempotent: an already staged table is unchanged.
    """
    staged_df = raw_df.withColumnsRenamed(STAGED_NAMES)
    if "store_type" in staged_df.columns:
        return staged_df.withColumn("store_type", normalize_code("store_type"))
    return staged_df


def read_staged(
    spark: SparkSession, data_dir: str, table: str, verify: bool = False
) -> DataFrame:
    """Read and stage the raw `stores`, `sales` or `features` table in `data_dir`."""
    return stage_table(scan_source(spark, data_dir, f"raw_{table}", verify))


@dataclass(frozen=True)
class Extract:
    """The three staged tables of one full extract."""

    stores: DataFrame
    sales: DataFrame
    features: DataFrame

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, verify: bool = False
    ) -> "Extract":
        """Read and stage the raw tables in `data_dir`. If `verify` is set, fail on schema drift."""
        return cls(
            *(read_staged(spark, data_dir, table, verify) for table in STAGED_KEYS)
        )

    def views(self) -> dict[str, DataFrame]:
        """Return the staged tables keyed by SQL view name."""
        return {
            "stg_stores": self.stores,
            "stg_sales": self.sales,
            "stg_features": self.features,
        }
