import heapq
import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_ROWS, documents, preserves_conflicting_columns
from tillbook.llm.sharding import assign_shards, allocate_to_least_loaded, write_shards


def reference_shard_loads(sizes, num_shards):
    heap = [(0, shard) for shard in range(num_shards)]
    for size in sorted(sizes, reverse=True):
        load, shard = heap[0]
        heapq.heapreplace(heap, (load + size, shard))
    return Counter({shard: load for load, shard in heap})


def shard_by_text(docs, num_shards):
    return assign_shards(docs, num_shards, F.col("text"), F.octet_length("text"))


def assert_valid_shard_assignment(assigned_rows, num_shards):
    groups = defaultdict(list)
    loads = Counter()
    slots = defaultdict(list)
    for row in assigned_rows:
        groups[row.text].append(row)
        loads[row.shard] += len((row.text or "").encode())
        slots[row.shard].append(row.slot)
    sizes = [len((text or "").encode()) * len(rows) for text, rows in groups.items()]
    assert loads == reference_shard_loads(sizes, num_shards)
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    for rows in groups.values():
        assert len({row.shard for row in rows}) == 1
        assert (
            max(row.slot for row in rows) - min(row.slot for row in rows)
            == len(rows) - 1
        )


@settings(deadline=None, max_examples=300)
@given(
    st.dictionaries(st.integers(0, 500), st.integers(1, 200), max_size=8),
    st.integers(1, 9),
)
def test_bulk_allocation_matches_greedy_reference(counts, num_shards):
    sizes = sorted(counts, reverse=True)
    loads = Counter()
    for size, allocation in zip(
        sizes,
        allocate_to_least_loaded(sizes, [counts[size] for size in sizes], num_shards),
    ):
        assert sum(allocation.values()) == counts[size]
        loads.update(
            {shard: size * num_groups for shard, num_groups in allocation.items()}
        )
    assert loads == reference_shard_loads(Counter(counts).elements(), num_shards)


def test_skewed_group_is_assigned_to_single_shard(spark):
    rng = random.Random(0)
    rows = [
        (n, "hot" if n % 3 == 0 else str(n % 700) * rng.randint(1, 9))
        for n in range(3000)
    ]
    result = shard_by_text(documents(spark, rows), 8).collect()
    assert sorted((row.doc_id, row.text) for row in result) == rows
    assert_valid_shard_assignment(result, 8)
    assert sorted(shard_by_text(documents(spark, rows[::-1]), 8).collect()) == sorted(
        result
    )


def test_write_shards_round_trips_edge_case_rows(spark, out):
    docs = documents(spark, EDGE_CASE_ROWS, clash=True).withColumn(
        "Slot", F.lit("replaced")
    )
    write_shards(shard_by_text(docs, 3), out)
    result = spark.read.parquet(out).collect()
    assert Counter((row.doc_id, row.text) for row in result) == Counter(EDGE_CASE_ROWS)
    assert preserves_conflicting_columns(result)
    assert_valid_shard_assignment(result, 3)


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert shard_by_text(documents(spark, []), 8).collect() == []
    with pytest.raises(ValueError):
        shard_by_text(documents(spark, []), 0)
