"""Find duplicate keys in a corpus and the first occurrence of each.

An occurrence has a key (``key`` and ``check``, up to 128 bits) and a location (``doc``,
``variant``, ``position``). Duplicates are marked map-side before the shuffle. Only the first local
occurrence of a key goes to that key's bucket; the rest are partitioned by document to avoid skew.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from beatlens.llm.parcels import Records, ShuffleRoute, take
from beatlens.llm.words import (
    combine_hashes,
    mix64,
    segment_ids_and_positions,
    run_starts,
)

ALONE, FIRST, LATER = range(3)
LOCATION_COLUMNS = ("doc", "variant", "position")
OCCURRENCE_LAYOUT = {
    "key": np.uint64,
    "check": np.uint64,
    "doc": np.int64,
    "variant": np.int64,
    "position": np.int32,
    "state": np.int8,
}
# Adds ``anchor``, the smallest ``doc`` seen so far for the occurrence's key.
ANCHORED_OCCURRENCE_LAYOUT = {**OCCURRENCE_LAYOUT, "anchor": np.int64}


class RunLengthRoute(ShuffleRoute):
    """A shuffle route that run-length encodes occurrences as each run's first record and a count.

    Within a run, ``key`` and ``position`` increase by one per record; other columns are constant.
    """

    def __init__(self, spark: SparkSession, buckets: int):
        super().__init__(spark, {**OCCURRENCE_LAYOUT, "count": np.int32}, buckets)

    def send(self, records: Records, buckets: np.ndarray) -> pa.Table:
        starts = run_starts(
            buckets, *_advance_along_runs(records, -np.arange(len(buckets))).values()
        )
        runs = take(records, starts) | {"count": np.diff(starts, append=len(buckets))}
        return super().send(runs, buckets[starts])

    def receive(self, packed_runs: pa.Table) -> Records:
        runs = super().receive(packed_runs)
        run_ids, offsets = segment_ids_and_positions(runs.pop("count"))
        return _advance_along_runs(take(runs, run_ids), offsets)


def pack_occurrences(
    route: ShuffleRoute, occurrences: Records, together: int = 1
) -> pa.Table:
    """Pack occurrences for the shuffle. Missing ``OCCURRENCE_LAYOUT`` columns default to zero.

    Keys are assigned to buckets in ranges of ``together`` consecutive values.
    """
    size = len(occurrences["key"])
    records = {
        name: np.zeros(size, dtype) for name, dtype in OCCURRENCE_LAYOUT.items()
    } | occurrences
    _update_states(records)
    hashes = mix64(records["key"] // together)
    duplicates = np.flatnonzero(records["state"] == LATER)
    hashes[duplicates] = combine_hashes(
        records["doc"][duplicates], records["variant"][duplicates]
    )
    return route.send(records, route.bucket_of(hashes))


def find_repeats(records: Records) -> Records:
    """Return a bucket's occurrences whose key also occurs elsewhere, as ``FIRST`` or ``LATER``."""
    _update_states(records)
    return take(records, np.flatnonzero(records["state"] != ALONE))


def _advance_along_runs(records: Records, offsets: np.ndarray) -> Records:
    """Return the records with ``key`` and ``position`` shifted by ``offsets``."""
    columns = ("key", "position")
    return records | {
        name: records[name] + offsets.astype(OCCURRENCE_LAYOUT[name])
        for name in columns
    }


def _update_states(records: Records) -> None:
    """Mark the duplicates among these records in place, never downgrading an existing state."""
    rows, starts = _group_equal_keys(records["key"], records["check"])
    sizes = np.diff(starts, append=len(rows))

    def group_minimum(values: np.ndarray) -> np.ndarray:
        return np.repeat(np.minimum.reduceat(values, starts), sizes)

    is_first = np.ones(len(rows), bool)
    for name in LOCATION_COLUMNS:
        values = records[name][rows]
        is_first &= values == group_minimum(
            np.where(is_first, values, np.iinfo(values.dtype).max)
        )
    local_states = np.where(
        is_first, np.where(group_minimum(is_first), ALONE, FIRST), LATER
    )
    records["state"][rows] = np.maximum(records["state"][rows], local_states)
    if "anchor" in records:
        records["anchor"][rows] = group_minimum(records["anchor"][rows])


def _group_equal_keys(
    keys: np.ndarray, checks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of possible duplicates, grouped by key, and each group's offset."""
    order = np.argsort(keys)
    equals_previous = np.zeros(len(keys) + 1, bool)
    equals_previous[1:-1] = np.diff(keys[order]) == 0
    rows = order[equals_previous[:-1] | equals_previous[1:]]
    starts = run_starts(keys[rows], checks[rows])
    if len(starts) > len(rows) - equals_previous.sum():
        # Distinct keys collide on their first 64 bits, so fall back to the slower 128-bit sort.
        rows = rows[np.lexsort((checks[rows], keys[rows]))]
        starts = run_starts(keys[rows], checks[rows])
    return rows, starts
