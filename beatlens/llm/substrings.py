"""Substring deduplication by prefix doubling (Karp, Miller and Rosenberg, 1972).

A window of words can repeat only if both of its halves do. All short windows are compared once.
Those that repeat are combined into windows of twice the length, with fingerprints derived from
their halves, until no candidates remain. Only the first level reads the text or visits every word.

A repeated window is rekeyed by the location of its first occurrence. The windows of a copied
passage therefore have consecutive keys, which later levels run-length encode for the shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatlens.llm.frames import has_unique_ids, add_document_keys, unwrap_columns
from beatlens.llm.occurrences import (
    ALONE,
    FIRST,
    LATER,
    OCCURRENCE_LAYOUT,
    RunLengthRoute,
    find_repeats,
    pack_occurrences,
)
from beatlens.llm.parcels import (
    PARCEL_SCHEMA,
    Records,
    ShuffleRoute,
    bucket_count,
    take,
)
from beatlens.llm.words import (
    chunk_bounds,
    combine_hashes,
    mix64,
    run_starts,
    split_words,
    text_chunks,
    window_hashes,
)
from beatlens.operators.joins import salted_join, union_tables
from beatlens.runtime import Checkpoint, materialize, repartition_if_small

# Shorter windows repeat by chance too often to be useful for pruning.
MIN_LEVEL_LENGTH = 4
# The first level shuffles one key per word, so keep keys short. A hash collision there only adds a
# candidate: a false removal would require all other parts of the two windows to match as well.
SEED_KEY_BITS = 48
TYPICAL_WORD_BYTES = 6
# Number of consecutive keys that share a bucket, capped so a long passage still spans many buckets.
MAX_RUN_LENGTH = 64
# Sentinel for a window that occurs more than once within a single sender.
FREQUENT = -1
LEVEL_SCHEMA = (
    f"{PARCEL_SCHEMA}, survivors long, doc long, variant long, spans array<array<int>>"
)


def remove_repeated_substrings(
    docs: DataFrame, window: int = 20, max_length: int | None = None
) -> DataFrame:
    """Remove from ``text`` every word covered by a window that duplicates an earlier window.

    A window is ``window`` consecutive words of the original input, compared without normalization.
    Earlier means a smaller ``doc_id``, or an earlier start in the same document. Every row is
    returned with ``n_words`` (before removal), ``n_removed``, ``removed_spans`` (half-open word
    ranges) and ``longest_repeat``: the largest of ``window``, twice that, and so on, at which any
    window of the document also occurs elsewhere, or 0. ``max_length`` stops the doubling early,
    which caps ``longest_repeat`` and affects nothing else.

    Null, empty and short texts are returned unchanged, and long texts are not truncated. Null ids
    sort last. Rows with the same id and text are treated as one document and get the same result.
    Different texts with the same id are ordered by their hash. Windows are compared by 128-bit
    fingerprints.
    """
    if window < 1 or (max_length is not None and max_length < window):
        raise ValueError("window must be positive and at most max_length")
    keyed_docs = add_document_keys(docs, has_unique_ids(docs))
    texts = keyed_docs.selectExpr("doc", "variant", "row_text AS text")
    doc_repeats = (
        union_tables(*_levels(texts, window, max_length))
        .groupBy("doc", "variant")
        .agg(
            F.max("length").alias("length"),
            F.first("spans", ignorenulls=True).alias("spans"),
        )
    )
    remove_spans_udf = F.arrow_udf(_remove_spans, "text string, n_words long")
    annotated = salted_join(keyed_docs, doc_repeats, ["doc", "variant"], "left").select(
        "*",
        F.coalesce("spans", F.array()).alias("removed_spans"),
        F.coalesce("length", F.lit(0)).alias("longest_repeat"),
    )
    results = annotated.select(
        "*",
        F.inline(F.array(remove_spans_udf("row_text", "removed_spans"))),
        F.expr(
            "aggregate(removed_spans, 0L, (n, span) -> n + span[1] - span[0]) AS n_removed"
        ),
    )
    return unwrap_columns(
        results, "text", "n_words", "n_removed", "removed_spans", "longest_repeat"
    )


def level_lengths(window: int) -> Iterator[int]:
    """Yield window lengths indefinitely, including ``window``, each at most twice the previous."""
    lengths = [window]
    while (half := (lengths[-1] + 1) // 2) >= MIN_LEVEL_LENGTH:
        lengths.append(half)
    yield from reversed(lengths)
    while True:
        window *= 2
        yield window


def _levels(
    texts: DataFrame, window: int, max_length: int | None
) -> Iterator[DataFrame]:
    """For each level from ``window`` up, yield the documents with a repeat of that length."""
    spark = texts.sparkSession
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_candidates = text_bytes // TYPICAL_WORD_BYTES
    num_buckets = bucket_count(spark, num_candidates)
    route = ShuffleRoute(spark, OCCURRENCE_LAYOUT, num_buckets)
    doc_route = RunLengthRoute(spark, num_buckets)
    # Sort the input so that a retried task reads the same chunks and emits the same parcels.
    sorted_texts = repartition_if_small(texts).sortWithinPartitions("doc", "variant")
    seed_windows = partial(_seed_windows, route, window)
    candidates = sorted_texts.mapInArrow(seed_windows, PARCEL_SCHEMA)
    prev_checkpoint = None

    for length, next_length in pairwise(level_lengths(window)):
        next_route = RunLengthRoute(spark, bucket_count(spark, num_candidates))
        is_last = max_length is not None and next_length > max_length
        level = _DoublingLevel(
            length, None if is_last else next_length, window, doc_route, next_route
        )
        repeats = route.process(candidates, level.keep_repeats, PARCEL_SCHEMA)
        extended = doc_route.process(repeats, level.extend, LEVEL_SCHEMA)
        checkpoint = Checkpoint(extended, survivors=F.sum("survivors"))
        if prev_checkpoint:
            prev_checkpoint.discard()
        num_candidates = checkpoint.measured["survivors"]
        route = next_route
        prev_checkpoint = checkpoint
        candidates = checkpoint.rows.filter("parcel IS NOT NULL").select(
            "bucket", "parcel"
        )
        if length >= window or not num_candidates:
            doc_repeats = checkpoint.rows.filter("doc IS NOT NULL").select(
                "doc", "variant", "spans"
            )
            yield materialize(
                doc_repeats.withColumn("length", F.lit(length).cast("long"))
            )
        if not num_candidates:
            checkpoint.discard()
            return


def _seed_windows(
    route: ShuffleRoute, window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    length = next(level_lengths(window))
    for chunk in text_chunks(batches):
        doc_keys = chunk["doc"].to_numpy()
        variants = chunk["variant"].to_numpy()
        distinct_indices = run_starts(doc_keys, variants)
        words = split_words(chunk["text"].take(distinct_indices))
        word_hashes = words.hashes()
        fingerprints, doc_indices, positions = window_hashes(
            word_hashes, words.counts, length
        )
        windows = {
            "key": fingerprints >> (64 - SEED_KEY_BITS),
            "doc": doc_keys[distinct_indices][doc_indices],
            "variant": variants[distinct_indices][doc_indices],
            "position": positions.astype(np.int32),
        }
        if length == window:
            check_hashes, _, _ = window_hashes(mix64(word_hashes), words.counts, length)
            windows |= {"key": fingerprints, "check": check_hashes}
        yield from pack_occurrences(route, windows).to_batches()


@dataclass(frozen=True)
class _DoublingLevel:
    """One doubling level: group candidates by fingerprint, then group the repeats by document."""

    length: int
    doubled: int | None
    window: int
    home: ShuffleRoute
    onward: ShuffleRoute

    def keep_repeats(self, candidates: Records) -> pa.Table:
        # Identical windows all get their group's minimum anchor: a row index, or FREQUENT.
        candidates["anchor"] = np.arange(len(candidates["key"]), dtype=np.int32)
        candidates["anchor"][candidates["state"] != ALONE] = FREQUENT
        repeats = find_repeats(candidates)
        candidates.clear()
        self._rename(repeats, repeats.pop("anchor"))
        doc_buckets = self.home.bucket_of(
            combine_hashes(repeats["doc"], repeats["variant"])
        )
        return self.home.send(repeats, doc_buckets)

    def extend(self, repeats: Records) -> pa.Table:
        """Return the union of new candidate parcels, the candidate count and per-document results."""
        locations = _sort_by_location(repeats)
        doc_repeats = self._findings(repeats, locations)
        candidates = self._candidates(repeats, locations)
        repeats.clear()
        parcels = pack_occurrences(self.onward, candidates, together=MAX_RUN_LENGTH)
        candidate_count = pa.table({"survivors": [len(candidates["key"])]})
        return pa.concat_tables(
            [parcels, candidate_count, doc_repeats], promote_options="default"
        )

    def _rename(self, repeats: Records, group_ids: np.ndarray) -> None:
        """Rekey each group by its first occurrence: end position as ``key``, document as ``check``.

        A frequent window is spread over several buckets, which cannot agree on its first
        occurrence. Its key remains a hash, which also avoids the skew of sending a common passage's
        windows to a single bucket.
        """
        keys = repeats["key"]
        checks = repeats["check"]
        is_frequent = group_ids == FREQUENT
        first_indices = np.flatnonzero(~is_frequent & (repeats["state"] == FIRST))
        first_index_by_group = np.zeros(group_ids.max(initial=0) + 1, np.int32)
        first_index_by_group[group_ids[first_indices]] = first_indices
        source_indices = first_index_by_group[group_ids[~is_frequent]]
        keys[~is_frequent] = repeats["position"][source_indices] + self.length
        checks[~is_frequent] = (
            repeats["doc"][source_indices] ^ repeats["variant"][source_indices]
        )
        if self.length > next(level_lengths(self.window)):
            keys[is_frequent] = combine_hashes(keys[is_frequent], checks[is_frequent])
        checks[is_frequent] = 0

    def _candidates(self, repeats: Records, places: np.ndarray) -> Records:
        left = right = np.arange(0)
        if self.doubled:
            # A longer window can repeat only if every shorter window inside it does.
            offset = self.doubled - self.length
            left = np.flatnonzero(places[offset:] - places[:-offset] == offset)
            right = left + offset
        keys, checks = repeats["key"], repeats["check"]
        windows = {name: repeats[name][left] for name in ("doc", "variant", "position")}
        # The pair hash is constant along a copied passage, so consecutive keys stay consecutive.
        pair_hashes = combine_hashes(
            checks[left], combine_hashes(checks[right], keys[right] - keys[left])
        )
        windows["key"], windows["check"] = keys[left] + pair_hashes, checks[left]
        if self.doubled == self.window:
            windows["check"] = combine_hashes(checks[left], pair_hashes)
        return windows

    def _findings(self, repeats: Records, places: np.ndarray) -> pa.Table:
        doc_starts = (
            run_starts(places >> 32) if self.length >= self.window else np.arange(0)
        )
        spans = pa.nulls(len(doc_starts), pa.list_(pa.list_(pa.int32())))
        if self.length == self.window:
            spans = _merge_window_spans(
                places[repeats["state"] == LATER], self.window, len(doc_starts)
            )
        doc_keys = {name: repeats[name][doc_starts] for name in ("doc", "variant")}
        return pa.table({**doc_keys, "spans": spans})


def _sort_by_location(repeats: Records) -> np.ndarray:
    """Sort and deduplicate the records in place by location, and return the locations.

    A location packs the document index into the high 32 bits and the position into the low 32.
    """
    doc_indices = (
        pa.array(combine_hashes(repeats["doc"], repeats["variant"]))
        .dictionary_encode()
        .indices
    )
    locations = doc_indices.to_numpy().astype(np.int64) << 32 | repeats["position"]
    order = np.argsort(locations)
    order = order[run_starts(locations[order])]
    repeats.update(take(repeats, order))
    return locations[order]


def _merge_window_spans(places: np.ndarray, length: int, documents: int) -> pa.Array:
    """Merge the windows at the sorted (document, position) locations into spans per document."""
    is_boundary = np.ones(len(places) + 1, bool)
    is_boundary[1:-1] = np.diff(places) > length
    starts = places[is_boundary[:-1]]
    ends = places[is_boundary[1:]] + length
    endpoints = np.column_stack([starts, ends]).ravel().astype(np.int32)
    spans = pa.ListArray.from_arrays(np.arange(0, len(endpoints) + 1, 2), endpoints)
    return pa.ListArray.from_arrays(
        np.searchsorted(starts >> 32, np.arange(documents + 1)), spans
    )


def _remove_spans(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for texts, spans in batches:
        for start, end in chunk_bounds(texts):
            words = split_words(texts[start:end])
            output_texts = texts[start:end].cast(pa.binary()).to_pylist()
            for i, removed_spans in enumerate(spans[start:end].to_pylist()):
                if removed_spans:
                    output_texts[i] = words.text_without(i, removed_spans)
            columns = [
                pa.array(output_texts, pa.binary()).view(pa.string()),
                pa.array(words.counts),
            ]
            yield pa.StructArray.from_arrays(columns, ["text", "n_words"])
