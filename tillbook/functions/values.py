"""Null-aware arithmetic and comparison, and normalization of codes and flags."""

from collections.abc import Iterable
from functools import reduce
from operator import add, and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stored holiday flag values that are parsed as true.
HOLIDAY_TRUE_VALUES = ("Y", "TRUE", "T", "1")


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Return false if there are none."""
    return reduce(or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Return true if there are none."""
    return reduce(and_, conditions, F.lit(True))


def any_null(columns: Iterable[str]) -> Column:
    """Return true if any of the named columns is null."""
    return any_of(F.isnull(name) for name in columns)


def sum_non_null(columns: Iterable[Column | str]) -> Column:
    """Sum a row's non-null values. Return null, not zero, if all of them are null."""
    values = list(columns)
    total = reduce(add, (F.coalesce(value, F.lit(0)) for value in values))
    return F.when(F.coalesce(*values).isNotNull(), total)


def sum_or_zero(value: Column | str) -> Column:
    """Sum a group's values, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def divide_if_positive(numerator: Column, denominator: Column) -> Column:
    """Divide by a positive denominator, else return null. Growth on net returns is misleading."""
    return F.when(denominator > 0, safe_divide(numerator, denominator))


def is_constant(column: str) -> Column:
    """Return true if a group has a single distinct value, counting null as a value."""
    non_nulls = F.count(column)
    return (non_nulls == 0) | (
        (non_nulls == F.count("*")) & (F.min(column) == F.max(column))
    )


def normalize_code(text: Column | str) -> Column:
    """Trim and uppercase text. The collation makes the result independent of the JVM locale."""
    return F.upper(F.collate(F.trim(text), "UNICODE")).cast("string")


def to_yn_flag(flag: Column) -> Column:
    """Map true to Y, and false or null to N."""
    return F.when(flag, "Y").otherwise("N")


def parse_holiday_flag(flag: str) -> Column:
    """Return true for any of `HOLIDAY_TRUE_VALUES`, ignoring case and surrounding whitespace."""
    pattern = rf"(?iU)\A\s*(?:{'|'.join(HOLIDAY_TRUE_VALUES)})\s*\z"
    return F.coalesce(F.col(flag).cast("string").rlike(pattern), F.lit(False))
