"""As-of (point-in-time) join: match each event to the state in effect at its event time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.values import any_null
from tillbook.operators.groups import Groups, apply_by_group_size


def as_of_join(
    events: DataFrame,
    states: DataFrame,
    join_keys: Sequence[str],
    time_col: str,
    row_id_col: str,
    output_col: str = "state",
) -> DataFrame:
    """Add the latest matching state at or before each event's time as the struct `output_col`.

    Both inputs must contain `join_keys`, `time_col` and `row_id_col`. Ties on time are broken by
    the highest row ID. Null keys and null times never match. Identical rows are deduplicated.

    Events and states are unioned into one timeline per key and the state is forward-filled, so
    the work is linear in the number of events and states per key.
    """
    common_cols = [*join_keys, time_col, row_id_col]
    order_by = [time_col, "_is_event", row_id_col]
    timeline = (
        states.filter(~any_null([*join_keys, time_col]))
        .select(
            *common_cols, F.lit(False).alias("_is_event"), F.struct("*").alias("_state")
        )
        .unionByName(
            events.withColumn("_is_event", F.lit(True)), allowMissingColumns=True
        )
    )

    def attach_latest_state(df: DataFrame, groups: Groups) -> DataFrame:
        filled = groups.carry_forward(
            df.distinct(), order_by, **{output_col: F.col("_state")}
        )
        return filled.filter("_is_event").select(*events.columns, output_col)

    return apply_by_group_size(timeline, join_keys, attach_latest_state)
