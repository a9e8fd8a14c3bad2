"""Size-balanced sharding using longest-processing-time (LPT) scheduling.

Groups of co-located rows are assigned, largest first, to the least-loaded shard. Equal-sized groups
are interchangeable, so the heap only needs the group count per size. Non-negative integers that sum
to T have fewer than sqrt(2 T) + 1 distinct values, which bounds the data collected to the driver.
Spark ranks the groups and looks up their shards, giving the same loads as sequential assignment.
"""

import heapq
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.frames import (
    long_array,
    with_global_position,
    settle,
    unpack_row,
    wrap,
)
from tillbook.llm.words import offsets
from tillbook.operators.joins import join_salted


def assign_shards(
    df: DataFrame, num_shards: int, group: Column, size: Column
) -> DataFrame:
    """Assign each row a zero-based `shard` and a zero-based `slot`, its position in that shard.

    Rows with the same `group` share a shard and have consecutive slots; nulls form one group. A
    null or negative `size` counts as 0. Duplicate rows each get a slot. Ties are broken by group,
    then by row hash. Existing `shard` and `slot` columns are overwritten. Empty input returns no
    rows. All input columns are shuffled by the sort, so drop unneeded ones first.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    row_size = F.greatest(size.cast("long"), F.lit(0))
    group_key = F.struct(group.alias("key"))
    row_id = F.monotonically_increasing_id()
    sized = settle(wrap(df, group=group_key, size=row_size, serial=row_id))
    group_sizes = sized.groupBy("group").agg(F.sum("size").alias("size"))
    groups = with_global_position(
        group_sizes, F.desc("size"), "group"
    ).withColumnRenamed("position", "rank")
    rank_ranges = F.filter(
        "turns", lambda rank_range: rank_range["until"] > F.col("rank")
    )
    group_shards = join_salted(
        groups, _build_shard_schedule(groups, num_shards), ["size"], F.col("rank")
    ).select("group", "rank", rank_ranges[0]["shard"].alias("shard"))
    assigned = join_salted(sized, group_shards, ["group"], F.col("serial")).drop(
        "group", "size"
    )
    with_tiebreaker = assigned.withColumn(
        "tie", F.xxhash64(F.col("row").cast("string"))
    )
    ordered = with_global_position(with_tiebreaker, "shard", "rank", "tie", "serial")
    counts = dict(ordered.groupBy("shard").count().collect())
    starts = long_array(offsets([counts.get(shard, 0) for shard in range(num_shards)]))
    return unpack_row(
        ordered, shard=F.col("shard"), slot=F.col("position") - starts[F.col("shard")]
    )


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write rows to a new directory as Parquet, partitioned by `shard` and sorted by `slot`."""
    assigned.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def allocate_to_least_loaded(
    sizes: Sequence[int], counts: Sequence[int], num_shards: int
) -> Iterator[dict[int, int]]:
    """For each size, yield group counts by shard, assigning each group to the least-loaded shard.

    Shards within one group's size of the minimum load are filled round-robin, so whole rounds are
    allocated at once until those shards reach the load of the next one on the heap.
    """
    heap = [(0, shard) for shard in range(num_shards)]
    for size, remaining in zip(sizes, counts):
        allocation: dict[int, int] = {}
        while remaining:
            candidates = [heapq.heappop(heap)]
            min_load, min_shard = candidates[0]
            while (
                heap
                and len(candidates) < remaining
                and heap[0] < (min_load + size, min_shard)
            ):
                candidates.append(heapq.heappop(heap))
            rounds = remaining // len(candidates)
            if heap and size:
                rounds = min(rounds, max(1, (heap[0][0] - candidates[-1][0]) // size))
            for load, shard in candidates:
                heapq.heappush(heap, (load + rounds * size, shard))
                allocation[shard] = allocation.get(shard, 0) + rounds
            remaining -= rounds * len(candidates)
        yield allocation


def _build_shard_schedule(groups: DataFrame, num_shards: int) -> DataFrame:
    """Map each group size to its shards, each with the exclusive end of its rank range."""
    sizes = groups.groupBy("size").count().toArrow().sort_by([("size", "descending")])
    shard_ids = []
    group_counts = []
    ranges_per_size = []
    for allocation in allocate_to_least_loaded(
        sizes["size"].to_pylist(), sizes["count"].to_pylist(), num_shards
    ):
        shard_ids += allocation
        group_counts += allocation.values()
        ranges_per_size.append(len(allocation))
    fields = [pa.array(shard_ids, pa.int32()), pa.array(offsets(group_counts)[1:])]
    rank_ranges = pa.ListArray.from_arrays(
        offsets(ranges_per_size), pa.StructArray.from_arrays(fields, ["shard", "until"])
    )
    return groups.sparkSession.createDataFrame(
        pa.table({"size": sizes["size"], "turns": rank_ranges})
    )
