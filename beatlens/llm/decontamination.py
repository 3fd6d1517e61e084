"""Finding and removing benchmark passages with a suffix automaton of the test items.

Each corpus partition is streamed through the broadcast automaton, so matching needs no shuffle.
"""

from collections.abc import Iterator, Sequence
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatlens.llm.automaton import SEPARATOR_TOKEN, ROOT, SuffixAutomaton
from beatlens.llm.frames import transform_texts, unwrap_columns, wrap_columns
from beatlens.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    chunk_bounds,
    lengths_to_offsets,
    segment_ids_and_positions,
    run_starts,
    split_words,
)
from beatlens.runtime import Checkpoint, repartition_if_small

FINDING_TYPE = (
    "struct<n_words:long, longest_match:long, hit_spans:array<array<long>>, items:array<string>,"
    " cut_text:string>"
)
FINDING_ARROW_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "longest_match": pa.int64(),
        "hit_spans": pa.list_(pa.list_(pa.int64())),
        "items": pa.list_(pa.string()),
        "cut_text": pa.string(),
    }
)
RESULT_COLUMNS = (
    "n_words",
    "n_hit",
    "longest_match",
    "hit_spans",
    "items",
    "contaminated",
    "clean_text",
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    max_hit_percent: float = 5,
    automaton_bytes: int = 4 << 20,
    automata_per_pass: int = 4,
) -> DataFrame:
    """Flag the words of each ``text`` that overlap the ``benchmark`` (``item_id``, ``text``).

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. A word is a
    hit if it lies in a match of at least ``window`` words, or of an entire shorter item. Adds
    ``n_words``, ``n_hit``, ``longest_match`` (in words; 0 without a hit), ``hit_spans`` (half-open
    ranges of word indices), ``items`` (the matched ids, sorted as strings), ``contaminated`` (hits
    cover ``max_hit_percent`` or more) and ``clean_text`` (the text with the spans removed).

    Tasks build one automaton per roughly ``automaton_bytes`` of the benchmark, each about ten times
    the size of its input. At most ``automata_per_pass`` are broadcast at a time, so by default one
    pass over the documents covers 16 MiB of items. Neither limit affects the results.

    Null and empty texts have no words, in either input. Items without an id cause hits but are not
    listed. Document rows are processed independently, so duplicates and null ids pass through.
    """
    if min(window, automaton_bytes, automata_per_pass) < 1:
        raise ValueError(
            "window, automaton_bytes and automata_per_pass must be positive"
        )
    df = wrap_columns(
        repartition_if_small(docs), finding=F.lit(None).cast(FINDING_TYPE)
    )
    checkpoint = None
    index_batches = _broadcast_index_batches(
        benchmark, window, automaton_bytes, automata_per_pass
    )
    for pass_number, indexes in enumerate(index_batches):
        if pass_number:
            previous, checkpoint = checkpoint, Checkpoint(df)
            df = checkpoint.rows
            if previous:
                previous.discard()
        scan_udf = _make_scan_udf(indexes)
        finding = F.explode(F.array(scan_udf(F.make_valid_utf8("row_text"), "finding")))
        df = df.withColumn("finding", finding)
    meets_threshold = 100 * F.col("n_hit") >= max_hit_percent * F.col("n_words")
    results = (
        df.select("*", "finding.*")
        .withColumn(
            "n_hit",
            F.expr("aggregate(hit_spans, 0L, (n, span) -> n + span[1] - span[0])"),
        )
        .withColumn("contaminated", (F.col("n_hit") > 0) & meets_threshold)
        .withColumn("clean_text", F.coalesce("cut_text", "row_text"))
    )
    return unwrap_columns(results, *RESULT_COLUMNS)


def decontaminate(docs: DataFrame, benchmark: DataFrame, **options: float) -> DataFrame:
    """Drop contaminated documents and remove matched spans from the ``text`` of the others.

    ``options`` are passed to ``find_contamination``. No column is added, and ``n_chars`` is updated.
    """

    def remove_contamination(texts: DataFrame) -> DataFrame:
        flagged = find_contamination(texts, benchmark, **options)
        return flagged.filter("NOT contaminated").withColumn(
            "text", F.col("clean_text")
        )

    return transform_texts(docs, remove_contamination)


class Hits(NamedTuple):
    """The benchmark matches in one text: word spans, longest match length and item ids."""

    text: int
    spans: list[list[int]]
    longest_match: int
    items: list[str]


class BenchmarkIndex:
    """A suffix automaton of benchmark items that maps each window to the items containing it."""

    def __init__(self, items: pa.Table, window: int):
        words = split_words(items["text"].combine_chunks(), ALPHANUMERIC)
        sequences = (
            codes.tolist() for codes in np.split(words.codes, words.offsets[1:])
        )
        self._ids = items["item_id"].combine_chunks()
        self._vocabulary = words.vocabulary
        self._window = window
        self._shortest = words.counts[words.counts > 0].min(initial=window)
        self._automaton = automaton = SuffixAutomaton(sequences)

        # Longer matches are represented by the state of their last window.
        links = automaton.links
        num_states = len(automaton.links)
        window_state = np.where(
            automaton.lengths[links] >= window, links, np.arange(num_states)
        )
        while ((ancestors := window_state[window_state]) != window_state).any():
            window_state = ancestors
        self._window_state = window_state.astype(np.int32)

        states, lengths = automaton.matches(
            np.insert(words.codes, words.offsets[1:], SEPARATOR_TOKEN)
        )
        item_indices, _ = segment_ids_and_positions(words.counts + 1)
        is_window_end = lengths >= words.counts.clip(1, window)[item_indices]
        pairs = np.sort((window_state[states] << 32 | item_indices)[is_window_end])
        pairs = pairs[run_starts(pairs)]
        item_counts = np.bincount(pairs >> 32, minlength=num_states)
        self._is_window = item_counts > 0
        self._owners = pa.ListArray.from_arrays(
            lengths_to_offsets(item_counts), pairs.astype(np.int32)
        )

    def hits(self, words: TokenizedTexts) -> Iterator[Hits]:
        """Yield the hits of each text that has at least one match."""
        word_positions, tokens = self._known_runs(words)
        states, lengths = self._automaton.matches(tokens)
        hit_positions, states, sizes = self._windows_ending(states, lengths)
        text_indices = (
            np.searchsorted(words.offsets, word_positions[hit_positions], "right") - 1
        )
        ends = word_positions[hit_positions] + 1 - words.offsets[text_indices]
        spans = np.column_stack([ends - sizes, ends])
        for start, end in pairwise([*run_starts(text_indices), len(text_indices)]):
            item_indices = (
                self._owners.take(np.unique(states[start:end])).flatten().unique()
            )
            item_ids = self._ids.take(item_indices).drop_null().to_pylist()
            longest_match = int(lengths[hit_positions[start:end]].max())
            yield Hits(
                int(text_indices[start]),
                spans[start:end].tolist(),
                longest_match,
                item_ids,
            )

    def _known_runs(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and tokens of candidate word runs, with a separator after each run.

        An out-of-vocabulary word resets the automaton, so only long runs of known words can match.
        """
        code_to_token = (
            pc.index_in(words.vocabulary, self._vocabulary)
            .fill_null(SEPARATOR_TOKEN)
            .to_numpy()
        )
        tokens = code_to_token[words.codes]
        text_indices = np.repeat(np.arange(len(words.counts)), words.counts)
        starts = run_starts(tokens != SEPARATOR_TOKEN, text_indices)
        sizes = np.diff(starts, append=len(tokens))
        is_candidate = (tokens[starts] != SEPARATOR_TOKEN) & (sizes >= self._shortest)
        positions = np.flatnonzero(np.repeat(is_candidate, sizes))
        ends = np.cumsum(sizes[is_candidate])
        return np.insert(positions, ends, 0), np.insert(
            tokens[positions], ends, SEPARATOR_TOKEN
        )

    def _windows_ending(self, states: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the position, state and size of every window that ends a match, sorted by position."""
        positions = np.flatnonzero(lengths >= self._shortest)
        states = self._window_state[states[positions]]
        matches = [np.empty((3, 0), np.int64)]
        while len(positions):
            sizes = np.minimum(self._automaton.lengths[states], self._window)
            is_complete = self._is_window[states] & (sizes <= lengths[positions])
            matches.append(
                np.stack(
                    [positions[is_complete], states[is_complete], sizes[is_complete]]
                )
            )
            states = self._automaton.links[states]
            positions = positions[states != ROOT]
            states = states[states != ROOT]
        windows = np.hstack(matches)
        return windows[:, np.argsort(windows[0])]


def _broadcast_index_batches(
    benchmark: DataFrame, window: int, index_bytes: int, batch_size: int
) -> Iterator[Broadcast]:
    """Build pickled benchmark indexes on the executors and broadcast ``batch_size`` at a time."""

    def build_index(items: pa.Table) -> pa.Table:
        return pa.table({"index": [cloudpickle.dumps(BenchmarkIndex(items, window))]})

    text = F.make_valid_utf8("text").alias("text")
    items = benchmark.select(F.col("item_id").cast("string"), text).distinct()
    checkpoint = Checkpoint(
        items, size=F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    )
    num_shards = (checkpoint.measured["size"] or 0) // index_bytes + 1
    sharded = checkpoint.rows.withColumn(
        "part", F.pmod(F.xxhash64("item_id", "text"), num_shards)
    )
    for first_shard in range(0, num_shards, batch_size):
        batch = sharded.filter(
            F.col("part").between(first_shard, first_shard + batch_size - 1)
        )
        # An explicit partition count stops AQE from coalescing these small but expensive groups.
        groups = batch.repartition(min(num_shards, batch_size), "part").groupBy("part")
        index_rows = groups.applyInArrow(build_index, "index binary").collect()
        yield benchmark.sparkSession.sparkContext.broadcast(
            [row["index"] for row in index_rows]
        )
    checkpoint.discard()


def _make_scan_udf(pickled_indexes: Broadcast):
    """Create a UDF that scans a text and updates its finding from previous passes."""

    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        indexes = list(map(cloudpickle.loads, pickled_indexes.value))
        for texts, previous_findings in batches:
            for start, end in chunk_bounds(texts):
                yield _update_findings(
                    indexes, texts[start:end], previous_findings[start:end].to_pylist()
                )

    return F.arrow_udf(scan, FINDING_TYPE)


def _update_findings(
    indexes: Sequence[BenchmarkIndex],
    texts: pa.Array,
    previous_findings: list[dict | None],
) -> pa.Array:
    words = split_words(texts, ALPHANUMERIC)
    findings = [
        finding or {"n_words": count, "longest_match": 0, "hit_spans": [], "items": []}
        for finding, count in zip(previous_findings, words.counts.tolist(), strict=True)
    ]
    for hits in chain.from_iterable(index.hits(words) for index in indexes):
        finding = findings[hits.text]
        finding["longest_match"] = max(finding["longest_match"], hits.longest_match)
        finding["hit_spans"] = _merge_spans(finding["hit_spans"] + hits.spans)
        finding["items"] = sorted({*finding["items"], *hits.items})
        finding["cut_text"] = words.text_without(
            hits.text, finding["hit_spans"]
        ).decode()
    return pa.array(findings, FINDING_ARROW_TYPE)


def _merge_spans(spans: list[list[int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged
