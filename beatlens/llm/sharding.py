"""Minimax range partitioning of ordered, indivisible groups into shards, in Spark SQL.

The minimum feasible capacity is found by binary search with a greedy check. The greedy pass needs
exact group boundaries only at shard boundaries, so it runs on a summary of key ranges, and Spark
refines only the ranges that contain a shard boundary. The result matches a pass over all groups.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatlens.llm.frames import number_rows, unwrap_columns, wrap_columns
from beatlens.runtime import materialize
from beatlens.sources.tables import write_table

# Maximum number of ranges that one refinement pass adds to the summary per shard.
SPLITS_PER_RANGE = 512
MAX_SHARDS = 1024


class KeyRange(NamedTuple):
    """Total size and row count for keys ``low`` through ``high``. Both keys exist in the data."""

    low: int
    high: int
    size: int
    rows: int

    def ignored_bits(self, num_splits: int) -> int:
        """Return how many low-order key bits to drop to get at most ``num_splits`` + 1 subranges.

        Each shard boundary shifts slightly as earlier ones become exact, so a range is either
        resolved into individual groups or split into subranges wide enough to absorb that shift.
        """
        if self.rows <= num_splits:
            return 0
        num_splits = min(num_splits, 4 * self.rows // num_splits)
        return max((self.high - self.low).bit_length() - num_splits.bit_length() + 1, 0)


def text_key(text: Column) -> Column:
    """Hash text to a group key that colocates identical texts and orders groups pseudorandomly.

    Null is treated as an empty string.
    """
    return F.xxhash64(F.coalesce(text, F.lit("")))


def text_size(text: Column) -> Column:
    """Return the size of a text in UTF-8 bytes, plus one for its terminator."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def shard_documents(docs: DataFrame, num_shards: int) -> DataFrame:
    """Apply ``assign_shards`` to documents, balancing by bytes and colocating identical texts."""
    return assign_shards(
        docs, num_shards, text_key(F.col("text")), text_size(F.col("text"))
    )


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write the rows as a table partitioned by ``shard`` and return that table."""
    return write_table(sharded, path, partition_by=["shard"])


def assign_shards(
    df: DataFrame, num_shards: int, key: Column, size: Column, id_column: str = "doc_id"
) -> DataFrame:
    """Add ``shard`` and ``slot`` columns, minimizing the size of the largest shard.

    Rows with the same integer ``key`` form a group that is never split, and each shard is a range
    of keys. Slots number a shard's rows consecutively from 0, in a deterministic pseudorandom order
    based on key and id. An oversized group gets its own shard, and the other groups are balanced
    across the remaining shards. If there are too few groups, the last shards stay empty.

    A null key or size counts as 0. Duplicate rows and rows with a null id each get their own slot.
    """
    if not 1 <= num_shards <= MAX_SHARDS:
        raise ValueError(f"shards must be from 1 to {MAX_SHARDS}")
    key, size = (F.coalesce(column.cast("long"), F.lit(0)) for column in (key, size))
    materialized = materialize(
        wrap_columns(df, key=key, size=size, id=F.col(id_column))
    )
    # Checkpoints don't support column pruning, so give the search its own with just key and size.
    boundaries = find_shard_boundaries(
        materialize(materialized.select("key", "size")), num_shards
    )[1:]
    sharded = materialized.withColumn("shard", _bisect_bounds(F.col("key"), boundaries))
    numbered = number_rows(sharded, "slot", "shard", ["key", "id"], restart=True)
    return unwrap_columns(numbered, "shard", "slot")


def find_shard_boundaries(
    df: DataFrame, num_shards: int, num_splits: int = SPLITS_PER_RANGE
) -> list[int]:
    """Return the smallest ``key`` of each non-empty shard at the minimum feasible capacity.

    Ranges with multiple groups are assumed to be splittable anywhere, which gives a lower bound on
    the capacity. Once no boundary relies on that assumption, the capacity is feasible and therefore
    optimal.
    """
    full_range = KeyRange(*df.agg(*_key_range_aggregates()).first())
    if not full_range.size:
        return []
    ranges = [full_range]
    while True:
        ends = list(accumulate(key_range.size for key_range in ranges))
        starts = _greedy_shard_starts(
            ranges, ends, _min_feasible_capacity(ranges, ends, num_shards), num_shards
        )
        start_indices = [
            bisect_right(ends, start) for start in starts if start < ends[-1]
        ]
        unresolved = sorted(
            {ranges[i] for i in start_indices if ranges[i].low < ranges[i].high}
        )
        if not unresolved:
            return [ranges[i].low for i in start_indices]
        replaced = set(unresolved)
        ranges = sorted(
            [r for r in ranges if r not in replaced]
            + _split_ranges(df, unresolved, num_splits)
        )


def _min_feasible_capacity(
    ranges: Sequence[KeyRange], ends: Sequence[int], num_shards: int
) -> int:
    def is_feasible(capacity: int) -> bool:
        return _greedy_shard_starts(ranges, ends, capacity, num_shards)[-1] == ends[-1]

    return bisect_left(range(ends[-1] + 1), True, key=is_feasible)


def _greedy_shard_starts(
    ranges: Sequence[KeyRange], ends: Sequence[int], capacity: int, num_shards: int
) -> list[int]:
    """Fill shards greedily and return the cumulative size at each shard's start and at the end."""
    starts = [0]
    while len(starts) <= num_shards and starts[-1] < ends[-1]:
        limit = min(starts[-1] + capacity, ends[-1])
        split_index = bisect_right(ends, limit)
        if (
            split_index < len(ranges)
            and ranges[split_index].low == ranges[split_index].high
        ):
            limit = ends[split_index] - ranges[split_index].size
        starts.append(max(limit, ends[bisect_right(ends, starts[-1])]))
    return starts


def _split_ranges(
    df: DataFrame, ranges: Sequence[KeyRange], num_splits: int
) -> list[KeyRange]:
    """Split each of the sorted ranges into at most ``num_splits`` + 1 subranges."""
    key = F.col("key")
    shifts = [key_range.ignored_bits(num_splits) for key_range in ranges]
    upper_bounds = F.array(
        *(F.lit(key_range.high).cast("long") for key_range in ranges)
    )
    range_index = F.col("index")
    summary = (
        df.withColumn(
            "index", _bisect_bounds(key, [key_range.low for key_range in ranges]) - 1
        )
        .filter(key <= F.get(upper_bounds, range_index))
        .groupBy(
            "index",
            F.call_function("shiftright", key, F.get(F.lit(shifts), range_index)),
        )
        .agg(*_key_range_aggregates())
    )
    return [KeyRange(*row) for row in summary.select(*KeyRange._fields).collect()]


def _key_range_aggregates() -> list[Column]:
    aggregates = F.min("key"), F.max("key"), F.sum("size"), F.count("*")
    return [
        agg.alias(name) for agg, name in zip(aggregates, KeyRange._fields, strict=True)
    ]


def _bisect_bounds(key: Column, bounds: Sequence[int], offset: int = 0) -> Column:
    """Build a binary search expression that counts the sorted bounds at or below ``key``."""
    if not bounds:
        return F.lit(offset)
    mid = len(bounds) // 2
    lower = _bisect_bounds(key, bounds[:mid], offset)
    upper = _bisect_bounds(key, bounds[mid + 1 :], offset + mid + 1)
    return F.when(key < bounds[mid], lower).otherwise(upper)
