"""Join and union helpers."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.values import all_of
from tillbook.session import shuffle_partitions

MAX_BROADCAST_ROWS = 1_000_000
# Broadcast row limit for lookups with several columns or a composite key.
MAX_COUNTED_ROWS = 500_000
NUM_SALTS = 32
MAX_HOT_KEYS = 10_000
ROWS_PER_SALT = 500
# Salts are hash-partitioned, so several per task are needed to balance the load.
_SALTS_PER_TASK = 4
_TASK_COUNT_UPPER_BOUND = 1_000_000
_BITMAP_WORDS = 2**20


def union_all(frames: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=fill_missing), frames
    )


def union_with_label(
    frames: Mapping[str, DataFrame], label_col: str = "table_name"
) -> DataFrame:
    """Union named DataFrames, adding the name as the first column. Missing columns are null."""
    labelled = (
        df.select(F.lit(name).alias(label_col), "*") for name, df in frames.items()
    )
    return union_all(labelled, fill_missing=True)


def concat_columns(*frames: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    combined = union_all(frames, fill_missing=True)
    return combined.agg(*(F.max(name).alias(name) for name in combined.columns))


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a null-safe inner or left equi-join, keeping the join keys from `left`."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def prepare_for_skew_join(summary: DataFrame) -> DataFrame:
    """Prepare an aggregate to be joined on its grouping keys to a possibly skewed DataFrame.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from
    a shuffle. An aggregate would keep its partitioning and prevent that. This coalesce merges no
    partitions and moves no data; it only clears the plan's output partitioning. A small side is
    still broadcast.
    """
    return summary.coalesce(_TASK_COUNT_UPPER_BOUND)


def lookup_salted(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Left join to a narrow lookup table, handling skew without adaptive query execution (AQE).

    Stateful streams run without AQE. The lookup table is counted and broadcast if it is small.
    Otherwise each key is salted into `NUM_SALTS` buckets by a hash of the `salt_by` column.
    """
    if lookup.count() <= max_broadcast_rows:
        return df.join(F.broadcast(lookup), list(keys), "left")
    salted_df = df.withColumn("_salt", F.pmod(F.hash(salt_by), F.lit(NUM_SALTS)))
    salted_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALTS - 1)))
    )
    return salted_df.join(salted_lookup, [*keys, "_salt"], "left").drop("_salt")


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: Column,
    how: str = "inner",
    null_safe: bool = False,
    keys_of: DataFrame | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti equi-join that detects and salts the hot keys of `df`.

    Each of the `MAX_HOT_KEYS` most frequent keys gets one salt per `ROWS_PER_SALT` rows, up to
    enough to cover all tasks. Salts are assigned by a hash of `salt_by`, and only the `lookup` rows
    for hot keys are replicated. Any other key has less than `1 / MAX_HOT_KEYS` of the rows.

    Pass `keys_of` to count the keys from a cheaper DataFrame, and `weight` to name a column with
    the number of rows each row represents. Counting is skipped if Spark broadcasts `lookup`, since
    nothing is shuffled.
    """
    join = join_null_safe if null_safe else type(df).join
    if is_broadcastable(lookup):
        return join(df, lookup, list(keys), how)
    key_hash = F.xxhash64(
        *(F.col(name).cast(df.schema[name].dataType) for name in keys)
    )
    hot_keys = F.broadcast(
        (df if keys_of is None else keys_of)
        .groupBy(key_hash.alias("_hot_key"))
        .agg(F.ceil(F.sum(weight or F.lit(1)) / ROWS_PER_SALT).alias("_salts"))
        .filter(F.col("_salts") > 1)
        .orderBy(F.desc("_salts"), "_hot_key")
        .limit(MAX_HOT_KEYS)
    )
    max_salts = _SALTS_PER_TASK * shuffle_partitions(df.sparkSession)
    num_salts = F.least(F.coalesce("_salts", F.lit(1)), F.lit(max_salts))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        joined = side.join(hot_keys, key_hash == F.col("_hot_key"), "left")
        return joined.withColumn("_salt", salt).drop("_hot_key", "_salts")

    salted_df = add_salt(df, F.pmod(F.xxhash64(salt_by), num_salts))
    salted_lookup = add_salt(lookup, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return join(
        salted_df, prepare_for_skew_join(salted_lookup), [*keys, "_salt"], how
    ).drop("_salt")


def join_broadcast_or_salted(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: Column,
    how: str = "inner",
) -> DataFrame:
    """Use a broadcast join if `lookup` has few rows, otherwise `join_salted`.

    `lookup` should be narrow and cheap to count.
    """
    if not is_broadcastable(lookup) and are_few(df.sparkSession, lookup.count()):
        return df.join(F.broadcast(lookup), list(keys), how)
    return join_salted(df, lookup, keys, salt_by, how)


def split_by_key_bitmap(
    df: DataFrame, other: DataFrame, keys: Sequence[Column | str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into definite non-matches and possible matches in `other`.

    The keys of `other` are hashed into a broadcast bitmap of bounded size, as in a Bloom filter.
    The possible matches include every null-safe match, plus false positives that need an exact
    check afterwards. All rows with the same key end up in the same output.
    """
    types = (field.dataType for field in df.select(*keys).schema)
    columns = (F.col(key) if isinstance(key, str) else key for key in keys)
    key_hash = F.xxhash64(
        *(column.cast(dtype) for column, dtype in zip(columns, types, strict=True))
    )
    word = F.pmod(F.shiftright(key_hash, 6), _BITMAP_WORDS)
    bit = F.pmod(key_hash, 64).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)
    bitmap = other.groupBy(word.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    joined = df.join(F.broadcast(bitmap), word == F.col("_word"), "left")
    is_set = F.coalesce("_bits", F.lit(0)).bitwiseAND(mask) != 0
    return joined.filter(~is_set).select(*df.columns), joined.filter(is_set).select(
        *df.columns
    )


def densify(df: DataFrame, domain: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join `domain` to `df`: missing keys get nulls and keys outside `domain` are dropped."""
    return domain.join(df, list(keys), "left")


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the session's broadcast join threshold."""
    limit = _broadcast_limit(df.sparkSession)
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= limit
    )


def are_few(spark: SparkSession, row_count: int) -> bool:
    """Return whether `row_count` narrow rows can be broadcast. False if broadcasts are disabled."""
    return row_count <= MAX_COUNTED_ROWS and _broadcast_limit(spark) >= 0


def _broadcast_limit(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
