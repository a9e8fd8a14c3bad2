"""Declared schemas and keys of every table that Tillbook reads by name."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)
# Holds any tracked fact value losslessly, for outputs that combine values from different columns.
FACT_VALUE_SUPERTYPE = DecimalType(23, 7)

STORE_TYPES = ("A", "B", "C")
HOLIDAY_FLAGS = ("Y", "N")

MARKDOWNS = ("markdown1", "markdown2", "markdown3", "markdown4", "markdown5")
# These have store-week grain. They repeat on each department's fact row and must not be summed.
CONDITIONS = ("fuel_price", "store_temperature", "unemployment", "cpi", *MARKDOWNS)
# SCD Type 2 tracked columns: a change in any of them creates a new fact version.
FACT_VALUES = ("store_size", "store_weekly_sales", *CONDITIONS)

RAW_STORE_KEY = ("store",)
RAW_SALES_KEY = ("store", "dept", "date")
RAW_FEATURE_KEY = ("store", "date")
STORE_KEY = ("store_id",)
PAIR_KEY = ("store_id", "dept_id")
FACT_KEY = ("store_id", "dept_id", "date_id")
CELL_KEY = ("store_id", "dept_id", "store_date")
STORE_WEEK_KEY = ("store_id", "store_date")
STORE_WEEK_ID_KEY = ("store_id", "date_id")


def struct(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _column_types(schema: StructType) -> dict[str, DataType]:
    return {field.name: field.dataType for field in schema}


def _feed_schema(raw_schema: StructType) -> StructType:
    return struct(
        message_id=LongType(),
        **_column_types(raw_schema),
        updated_at=TimestampNTZType(),
        received_at=TimestampNTZType(),
    )


_MARKDOWN_TYPES = dict.fromkeys(MARKDOWNS, MONEY)
_AUDIT_TYPES = {"insert_date": TimestampNTZType(), "update_date": TimestampNTZType()}

RAW_STORES = struct(store=LongType(), type=StringType(), size=IntegerType())
RAW_SALES = struct(
    store=LongType(),
    dept=LongType(),
    date=DateType(),
    weekly_sales=MONEY,
    isholiday=BooleanType(),
)
RAW_FEATURES = struct(
    store=LongType(),
    date=DateType(),
    temperature=DecimalType(6, 2),
    fuel_price=DecimalType(6, 3),
    **_MARKDOWN_TYPES,
    cpi=DecimalType(12, 7),
    unemployment=DecimalType(6, 3),
    isholiday=BooleanType(),
)
DATE_DIM = struct(
    date_id=LongType(), store_date=DateType(), isholiday=StringType(), **_AUDIT_TYPES
)
STORE_DIM = struct(
    store_id=LongType(),
    dept_id=LongType(),
    store_type=StringType(),
    store_size=IntegerType(),
    **_AUDIT_TYPES,
)
FACT_HISTORY = struct(
    store_id=LongType(),
    dept_id=LongType(),
    date_id=LongType(),
    store_size=IntegerType(),
    store_weekly_sales=MONEY,
    fuel_price=DecimalType(6, 3),
    store_temperature=DecimalType(6, 2),
    unemployment=DecimalType(6, 3),
    cpi=DecimalType(12, 7),
    **_MARKDOWN_TYPES,
    **_AUDIT_TYPES,
    vrsn_start_date=TimestampNTZType(),
    vrsn_end_date=TimestampNTZType(),
)

SCHEMAS = {
    "raw_stores": RAW_STORES,
    "raw_sales": RAW_SALES,
    "raw_features": RAW_FEATURES,
    "landing_lines": struct(
        file_name=StringType(), line_no=LongType(), line_text=StringType()
    ),
    "mart_date_dim": DATE_DIM,
    "mart_store_dim": STORE_DIM,
    "mart_fact_history": FACT_HISTORY,
    "store_feed": _feed_schema(RAW_STORES),
    "sales_feed": _feed_schema(RAW_SALES),
    "feature_feed": _feed_schema(RAW_FEATURES),
}

KEYS = {
    "raw_stores": RAW_STORE_KEY,
    "raw_sales": RAW_SALES_KEY,
    "raw_features": RAW_FEATURE_KEY,
    "landing_lines": ("file_name", "line_no"),
    "mart_date_dim": ("date_id",),
    "mart_store_dim": PAIR_KEY,
    "mart_fact_history": (*FACT_KEY, "vrsn_start_date"),
    "store_feed": ("message_id",),
    "sales_feed": ("message_id",),
    "feature_feed": ("message_id",),
}
