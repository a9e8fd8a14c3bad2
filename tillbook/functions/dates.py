"""Date and TIMESTAMP_NTZ expressions, all independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

CALENDAR_COLUMNS = ("sales_year", "sales_month", "week_of_year")


def timestamp_ntz_literal(value: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal. Plain `F.lit` would shift it by the local time zone."""
    if value.tzinfo is not None:
        raise ValueError(
            f"warehouse timestamps carry no time zone, got {value.isoformat()}"
        )
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def format_timestamp(timestamp: str) -> Column:
    """Format a timestamp as yyyy-MM-dd HH:mm:ss. `date_format` would shift times in DST gaps."""
    return F.substring_index(F.col(timestamp).cast("string"), ".", 1)


def hours_interval(hours: int) -> Column:
    """Return an interval of exactly the given number of hours."""
    return F.make_dt_interval(hours=F.lit(hours))


def date_id(date: Column | str) -> Column:
    """Convert a date to a YYYYMMDD integer, so facts get their date key without a lookup."""
    return (
        F.year(date).cast("bigint") * 10000 + F.month(date) * 100 + F.dayofmonth(date)
    )


def parse_date_key(key: str) -> Column:
    """Parse a YYYYMMDD key into a date, or null if it is invalid."""
    return F.try_to_date(F.col(key).cast("string"), "yyyyMMdd")


def calendar_columns(date: str) -> list[Column]:
    """Return the calendar year, month and ISO week. 2021-01-01 is year 2021 but week 53."""
    extractors = F.year, F.month, F.weekofyear
    return [
        fn(date).alias(name)
        for fn, name in zip(extractors, CALENDAR_COLUMNS, strict=True)
    ]
