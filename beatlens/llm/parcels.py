"""Batched shuffle for workloads with one small record per word of a corpus.

Per-row shuffle overhead is several times the size of a word, so records are batched into parcels.
A parcel is a compressed columnar batch of all the records from one sender to one bucket. Spark
groups the parcels by bucket.
"""

import math
from collections.abc import Callable, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData, SparkSession

from beatlens.llm.words import lengths_to_offsets, run_starts

Records = dict[str, np.ndarray]
Layout = Mapping[str, type[np.number]]

PARCEL_SCHEMA = "bucket long, size long, parcel binary"
BUCKET_SETTING = "spark.beatlens.bucketRecords"
DEFAULT_BUCKET_RECORDS = 1_000_000
FAN_OUT_SETTING = "spark.beatlens.maxFanOut"
DEFAULT_FAN_OUT = 512
SIZE_BYTES = 4


def take(records: Records, indices: np.ndarray | slice) -> Records:
    return {name: column[indices] for name, column in records.items()}


def pack_records(records: Records, layout: Layout, offsets: list[int]) -> list[bytes]:
    """Serialize the records into one parcel per range between consecutive ``offsets``.

    Columns are split into byte planes. Unused high-order planes are omitted and the rest are
    compressed separately, so small-valued, constant and sorted columns take very little space.
    """
    byte_widths, planes = [], []
    for name, dtype in layout.items():
        column = np.ascontiguousarray(records[name], dtype)
        max_value = int(column.view(f"u{column.itemsize}").max(initial=0))
        byte_widths.append(math.ceil(max_value.bit_length() / 8))
        planes.extend(
            column.view(np.uint8)
            .reshape(-1, column.itemsize)[:, : byte_widths[-1]]
            .T.copy()
        )
    compressor = zstandard.ZstdCompressor(level=1)
    parcels = []
    for start, end in pairwise(offsets):
        stream = compressor.compressobj(size=(end - start) * len(planes))
        parts = [(end - start).to_bytes(SIZE_BYTES), bytes(byte_widths)]
        for plane in planes:
            parts.append(stream.compress(plane[start:end]))
            parts.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
        parcels.append(b"".join([*parts, stream.flush()]))
    return parcels


def unpack_records(parcels: list[bytes], layout: Layout) -> Records:
    """Deserialize the parcels and concatenate their records."""
    offsets = lengths_to_offsets(
        [int.from_bytes(parcel[:SIZE_BYTES]) for parcel in parcels]
    ).tolist()
    records = {name: np.zeros(offsets[-1], dtype) for name, dtype in layout.items()}
    byte_views = [
        column.view(np.uint8).reshape(-1, column.itemsize)
        for column in records.values()
    ]
    header_size = SIZE_BYTES + len(layout)
    decompressor = zstandard.ZstdDecompressor()
    for parcel, (start, end) in zip(parcels, pairwise(offsets), strict=True):
        byte_widths = parcel[SIZE_BYTES:header_size]
        planes = np.frombuffer(decompressor.decompress(parcel[header_size:]), np.uint8)
        planes = planes.reshape(sum(byte_widths), end - start)
        for byte_view, width in zip(byte_views, byte_widths, strict=True):
            byte_view[start:end, :width], planes = planes[:width].T, planes[width:]
    return records


def bucket_count(spark: SparkSession, num_records: int) -> int:
    """Return a bucket count that uses every core and lets each bucket fit in a task's memory."""
    capacity = int(spark.conf.get(BUCKET_SETTING, str(DEFAULT_BUCKET_RECORDS)))
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(16 * num_records / capacity)
    )
    return max(1, parallelism, math.ceil(num_records / capacity))


class ShuffleRoute:
    """A multi-stage shuffle of records with a fixed layout into at least ``buckets`` buckets.

    If every sender wrote to every bucket, parcels would shrink to single records on a large corpus.
    Each sender therefore emits at most ``spark.beatlens.maxFanOut`` parcels, and each stage
    resolves one more digit of the bucket id, as in a radix sort. At the default fan-out, three
    stages can address 134 million buckets.
    """

    def __init__(self, spark: SparkSession, layout: Layout, buckets: int):
        max_fan_out = int(spark.conf.get(FAN_OUT_SETTING, str(DEFAULT_FAN_OUT)))
        num_stages = max(1, math.ceil(math.log(buckets, max_fan_out)))
        radix = math.ceil(buckets ** (1 / num_stages))
        self.buckets = radix**num_stages
        self._strides = [radix**digit for digit in reversed(range(num_stages))]
        self._layout = {**layout, "onward": np.int64}

    def bucket_of(self, hashes: np.ndarray) -> np.ndarray:
        """Map 64-bit hashes to bucket ids by splitting the hash range evenly."""
        return (((hashes >> 32) * np.uint64(self.buckets)) >> 32).view(np.int64)

    def send(self, records: Records, buckets: np.ndarray) -> pa.Table:
        """Pack the records into ``PARCEL_SCHEMA`` rows for the first shuffle stage."""
        return self._parcels(
            records, buckets, self._strides[0], sender=int(buckets.sum())
        )

    def process(
        self, parcels: DataFrame, func: Callable[[Records], pa.Table], schema: str
    ) -> DataFrame:
        """Shuffle the parcels and apply ``func`` to the records of each bucket."""
        return self.deliver(parcels).applyInArrow(
            lambda group: func(self.receive(group)), schema
        )

    def deliver(self, parcels: DataFrame) -> GroupedData:
        """Run any intermediate shuffle stages and group the parcels by destination bucket."""
        for prev_stride, stride in pairwise(self._strides):
            parcels = self._relay(parcels, prev_stride, stride)
        return parcels.groupBy("bucket")

    def receive(self, parcels: pa.Table) -> Records:
        """Unpack the records of one group from ``deliver``, in no particular order."""
        records = unpack_records(parcels["parcel"].to_pylist(), self._layout)
        del records["onward"]
        return records

    def _relay(self, parcels: DataFrame, prev_stride: int, stride: int) -> DataFrame:
        def rebucket(group: pa.Table) -> pa.Table:
            bucket = group["bucket"][0].as_py()
            records = unpack_records(group["parcel"].to_pylist(), self._layout)
            return self._parcels(
                records,
                bucket - bucket % prev_stride + records["onward"],
                stride,
                bucket,
            )

        return parcels.groupBy("bucket").applyInArrow(rebucket, PARCEL_SCHEMA)

    def _parcels(
        self, records: Records, buckets: np.ndarray, stride: int, sender: int
    ) -> pa.Table:
        order = np.argsort(
            buckets.astype(np.min_scalar_type(self.buckets)), kind="stable"
        )
        prefixes, remainders = np.divmod(buckets[order], stride)
        starts = run_starts(prefixes)
        offsets = [*starts.tolist(), len(order)]
        parcels = pack_records(
            {**take(records, order), "onward": remainders}, self._layout, offsets
        )
        return pa.table(
            {
                "bucket": pa.array(
                    prefixes[starts] * stride + sender % stride, pa.int64()
                ),
                "size": pa.array(np.diff(offsets), pa.int64()),
                "parcel": pa.array(parcels, pa.binary()),
            }
        )
