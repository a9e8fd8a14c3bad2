"""Strict parsing for the CSV dialect of landing files.

Fields are comma-separated, may be double-quoted, and are never trimmed. Empty fields and `NA` are
null. Spark's CSV reader is too lenient for monetary values: it rounds extra decimal places, drops
thousands separators and tolerates stray quotes. It is used here only to split fields. Each field
is then validated against its declared type, so invalid amounts are quarantined rather than coerced.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    StructType,
)

NULL_TEXT = "NA"
HEADER_LINE = "repeated_header"

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_SPLIT_OPTIONS = {"escape": '"', "nullValue": NULL_TEXT, "emptyValue": NULL_TEXT}


def is_header(line: Column, schema: StructType) -> Column:
    """Return whether the line matches the schema's comma-separated column names, ignoring case."""
    return line.rlike(rf"(?i)\A{re.escape(','.join(schema.names))}\z")


def parse_lines(df: DataFrame, text_col: str, schema: StructType) -> DataFrame:
    """Parse `text_col` into the schema's columns and record each line's first error in `defect`.

    `defect` is null for a well-formed line. Otherwise it is `empty_line`, `stray_quote`,
    `wrong_field_count`, `repeated_header` or `bad_<column>`.
    """
    line = F.col(text_col)
    raw_schema = ", ".join(f"`{name}` string" for name in schema.names)
    is_parseable = line.rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(schema) - 1}}}\z"
    )
    fields = {name: F.col(f"_fields.{name}") for name in schema.names}
    structure_error = (
        F.when(line == "", "empty_line")
        .when(
            line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"),
            "wrong_field_count",
        )
        .otherwise("stray_quote")
    )
    value_error = F.coalesce(
        *(
            F.when(raw.isNotNull() & F.isnull(name), f"bad_{name}")
            for name, raw in fields.items()
        )
    )
    defect = (
        F.when(F.isnull("_fields"), structure_error)
        .when(is_header(line, schema), HEADER_LINE)
        .otherwise(value_error)
    )
    return (
        df.withColumn(
            "_fields",
            F.when(is_parseable, F.from_csv(line, raw_schema, _SPLIT_OPTIONS)),
        )
        .withColumns({f.name: _parse_field(fields[f.name], f.dataType) for f in schema})
        .withColumn("defect", defect)
        .drop("_fields")
    )


def _parse_field(field: Column, data_type: DataType) -> Column:
    """Cast a field, or return null. The regex checks syntax; the cast checks ranges and dates."""
    if isinstance(data_type, StringType):
        return field
    return F.when(
        field.rlike(rf"\A{_pattern_for_type(data_type)}\z"), field.try_cast(data_type)
    )


def _pattern_for_type(data_type: DataType) -> str:
    match data_type:
        case DecimalType(scale=scale) if scale > 0:
            return rf"-?[0-9]+(?:\.[0-9]{{1,{scale}}})?"
        case IntegralType() | DecimalType():
            return "-?[0-9]+"
        case DateType():
            return "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
        case BooleanType():
            return "(?i:true|false)"
    raise TypeError(
        f"landed files cannot hold a column of type {data_type.simpleString()}"
    )
