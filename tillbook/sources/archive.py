"""Restore the original CSV files from a delivery archived as a table of lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unpack(lines: DataFrame, kind: str, landing_dir: str) -> None:
    """Write the files of one kind from rows of `file_name`, 1-based `line_no` and `line_text`.

    Lines are range-partitioned, so a large file is written in parallel as multiple part files. Each
    file goes directly to the partition directory `<kind>_=<name>`, which loaders read as is.
    """
    lines = lines.filter(F.col("file_name").startswith(f"{kind}_"))
    partition_col = f"{kind}_"
    # Add a blank first line where it is missing, so the next line is not treated as the header.
    missing_headers = (
        lines.groupBy("file_name")
        .agg(F.bool_or(F.col("line_no") == 1).alias("has_first"))
        .filter(~F.col("has_first"))
        .select("file_name", F.lit(1).alias("line_no"))
    )
    sort_keys = [partition_col, F.col("line_no") != 1, "line_no"]
    (
        lines.unionByName(missing_headers, allowMissingColumns=True)
        .withColumn(partition_col, _escape_file_name(F.col("file_name")))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select(partition_col, _sanitize_line(F.col("line_text")).alias("value"))
        .write.mode("append")
        .partitionBy(partition_col)
        .text(landing_dir)
    )


def archived_name(landed_name: Column) -> Column:
    """Decode a landing file's name back to its original name in the archive."""
    return F.url_decode(F.translate(F.substring_index(landed_name, "=", -1), "~", "%"))


def _escape_file_name(file_name: Column) -> Column:
    """Escape path-unsafe characters as ~XX to prevent path traversal."""
    escaped = F.replace(F.url_encode(file_name), F.lit("*"), F.lit("%2A"))
    return F.translate(escaped, "%", "~")


def _sanitize_line(text: Column) -> Column:
    """Ensure an archived line is written as a single line and a malformed one stays malformed.

    Text readers split on line breaks and strip a leading byte order mark. Affected lines have their
    breaks escaped and are prefixed with a stray quote, so that they are quarantined intact.
    """
    escaped = F.regexp_replace(F.regexp_replace(text, "\r", r"\\r"), "\n", r"\\n")
    is_malformed = text.rlike(r"[\r\n]|\A\x{FEFF}")
    return F.coalesce(
        F.when(is_malformed, F.concat(F.lit('damaged"'), escaped)), text, F.lit("")
    )
