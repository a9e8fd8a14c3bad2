from datetime import datetime, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import row_multiset, create_df, physical_plan, rows
from tillbook.operators.scd import (
    DIFFERS,
    OUTCOME,
    outcome_counts,
    scd1_changes,
    scd1_merge,
    scd2_snapshot,
    with_audit_columns,
)
from tillbook.operators.screening import (
    accepted,
    latest_per_key,
    get_rejected_rows,
    validate_keys,
)

SOURCE_SCHEMA = "k int, a int, b int"
DIMENSION_SCHEMA = (
    f"{SOURCE_SCHEMA}, insert_date timestamp_ntz, update_date timestamp_ntz"
)
HISTORY_SCHEMA = (
    f"{DIMENSION_SCHEMA}, vrsn_start_date timestamp_ntz, vrsn_end_date timestamp_ntz"
)
T0, T1, T2 = (f"2024-01-0{day} 00:00:00" for day in (1, 2, 3))
OPEN_END_DATE = "9999-12-31 00:00:00"
CHANGE_METADATA_COLUMNS = OUTCOME, DIFFERS


def snapshot(history_df, source_df, run_time):
    return scd2_snapshot(
        history_df, source_df, ["k"], ["a", "b"], datetime.fromisoformat(run_time)
    )


def test_key_validation_deduplicates_and_rejects_conflicting_or_null_keys(spark):
    raw_df = create_df(
        spark,
        SOURCE_SCHEMA,
        (1, 5, None),
        (1, 5, None),
        (2, 5, None),
        (2, 5, 0),
        (None, 1, 1),
    )
    validation_df = validate_keys(raw_df, ["k"])
    assert rows(accepted(validation_df)) == row_multiset((1, 5, None))
    assert rows(get_rejected_rows(raw_df, ["k"], validation_df)) == row_multiset(
        (2, 5, None, "conflicting_rows"),
        (2, 5, 0, "conflicting_rows"),
        (None, 1, 1, "null_key"),
    )


def test_latest_per_key_returns_entire_row_including_nulls(spark):
    raw_df = create_df(spark, SOURCE_SCHEMA, (1, 1, 9), (1, 2, None))
    assert rows(latest_per_key(raw_df, ["k"], ["a"])) == row_multiset((1, 2, None))


def test_scd1_merge_outcomes(spark):
    target_df = create_df(
        spark,
        DIMENSION_SCHEMA,
        (1, 5, None, T0, T0),
        (2, 5, None, T0, T0),
        (3, 5, 5, T0, T1),
    )
    source_df = create_df(
        spark, SOURCE_SCHEMA, (1, 5, None), (2, None, 5), (4, None, None)
    )
    merged_df = scd1_merge(
        target_df, source_df, ["k"], ["a", "b"], datetime.fromisoformat(T2)
    )
    assert rows(merged_df) == row_multiset(
        (1, 5, None, T0, T0, "unchanged", False),
        (2, None, 5, T0, T2, "changed", True),
        (3, 5, 5, T0, T1, "kept", False),
        (4, None, None, T2, T2, "inserted", True),
    )
    assert rows(
        scd1_changes(target_df, source_df, ["k"], ["a", "b"]), "k"
    ) == row_multiset((2,), (4,))


def test_scd2_closes_all_current_versions_of_changed_key(spark):
    history_df = create_df(
        spark,
        HISTORY_SCHEMA,
        (1, 5, 5, T0, T0, T0, OPEN_END_DATE),
        (1, 6, 5, T1, T1, T1, OPEN_END_DATE),
        (2, 5, 5, T0, T0, T0, OPEN_END_DATE),
        (2, 5, 5, T1, T1, T1, OPEN_END_DATE),
        (3, 5, 5, T0, T0, T0, T1),
    )
    merged_df = snapshot(
        history_df, create_df(spark, SOURCE_SCHEMA, (1, 6, 5), (2, 5, 5), (3, 5, 5)), T2
    )
    assert rows(merged_df.drop(*CHANGE_METADATA_COLUMNS)) == row_multiset(
        (1, 5, 5, T0, T2, T0, T2),
        (1, 6, 5, T1, T2, T1, T2),
        (1, 6, 5, T2, T2, T2, OPEN_END_DATE),
        (2, 5, 5, T0, T0, T0, OPEN_END_DATE),
        (2, 5, 5, T1, T1, T1, OPEN_END_DATE),
        (3, 5, 5, T0, T1, T0, T1),
        (3, 5, 5, T2, T2, T2, OPEN_END_DATE),
    )
    assert rows(merged_df.agg(*outcome_counts())) == row_multiset((1, 1, 1, 0, 7))
    assert rows(merged_df.filter(DIFFERS).drop(*CHANGE_METADATA_COLUMNS)) == rows(
        merged_df.drop(*CHANGE_METADATA_COLUMNS)
    ) - rows(history_df)


def test_scd2_rerun_overwrites_version_with_same_run_time(spark):
    history_df = create_df(
        spark,
        HISTORY_SCHEMA,
        (1, 4, 4, T0, T1, T0, T1),
        (1, 5, 5, T1, T1, T1, OPEN_END_DATE),
    )
    assert rows(
        snapshot(history_df, create_df(spark, SOURCE_SCHEMA, (1, 6, 6)), T1).drop(
            *CHANGE_METADATA_COLUMNS
        )
    ) == row_multiset((1, 4, 4, T0, T1, T0, T1), (1, 6, 6, T1, T1, T1, OPEN_END_DATE))


def test_scd2_uses_single_shuffle(spark):
    history_df = create_df(
        spark,
        HISTORY_SCHEMA,
        (1, 5, 5, T0, T0, T0, OPEN_END_DATE),
        (2, 5, 5, T0, T0, T0, T1),
    )
    merged_df = snapshot(history_df, create_df(spark, SOURCE_SCHEMA, (1, 6, 5)), T2)
    assert physical_plan(merged_df).count("Exchange") == 1


values = st.sampled_from([None, 0, 1])
extracts = st.dictionaries(st.integers(1, 6), st.tuples(values, values), min_size=3)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(loads=st.tuples(extracts, extracts, extracts))
def test_scd2_matches_row_by_row_reference_implementation(spark, loads):
    expected, history_df = [], None
    for run_time, batch in zip((T0, T1, T2), loads, strict=True):
        current_by_key = {row[0]: row for row in expected if row[-1] == OPEN_END_DATE}
        for key, tracked_values in batch.items():
            previous = current_by_key.get(key)
            if previous is None or previous[1:3] != tracked_values:
                expected.append(
                    (key, *tracked_values, run_time, run_time, run_time, OPEN_END_DATE)
                )
                if previous:
                    expected[expected.index(previous)] = (
                        *previous[:4],
                        run_time,
                        previous[5],
                        run_time,
                    )
        source_df = create_df(
            spark,
            SOURCE_SCHEMA,
            *((key, *tracked_values) for key, tracked_values in batch.items()),
        )
        actual = rows(
            snapshot(history_df, source_df, run_time).drop(*CHANGE_METADATA_COLUMNS)
        )
        assert actual == row_multiset(*expected)
        history_df = create_df(spark, HISTORY_SCHEMA, *actual)


def test_rejects_timezone_aware_run_time(spark):
    with pytest.raises(ValueError, match="no time zone"):
        with_audit_columns(create_df(spark, SOURCE_SCHEMA), datetime.now(timezone.utc))
