"""Splitting and hashing the words of many texts at once, inside a task."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
CHUNK_BYTES = 4 << 20
SPACE = 0x20

# Byte translations that define a word: whatever becomes a space separates words.
VERBATIM = bytes(SPACE if 0x09 <= byte <= 0x0D else byte for byte in range(256))
LOWER_CASE = VERBATIM.lower()
ALPHANUMERIC = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else SPACE for byte in LOWER_CASE
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of several texts, in order. Text ``i`` has words ``offsets[i]:offsets[i + 1]``.

    ``codes`` index the distinct words in ``vocabulary``. ``starts`` are byte positions in ``data``,
    the unchanged texts end to end, which ``text_bounds`` divides.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray
    data: bytes
    starts: np.ndarray
    text_bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def vocabulary_hashes(self) -> np.ndarray:
        spellings = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, spellings), np.uint64, len(spellings)
        )

    def hashes(self) -> np.ndarray:
        return self.vocabulary_hashes()[self.codes]

    def text_without(self, text: int, spans: Iterable[Sequence[int]]) -> bytes:
        """A text less its ordered, half-open spans of words and the separators that follow them."""
        first, last = self.text_bounds[text : text + 2]
        starts = np.append(
            self.starts[self.offsets[text] : self.offsets[text + 1]], last
        )
        edges = [first, *(starts[word] for span in spans for word in span), last]
        kept = b"".join(
            self.data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)
        )
        return kept.rstrip() if edges[-2] == last else kept


def split_words(texts: pa.Array, alphabet: bytes = VERBATIM) -> TokenizedTexts:
    """The words of the texts under one of the byte translations above. Null has none."""
    data, bounds = utf8_bytes(texts)
    folded = np.frombuffer(data.translate(alphabet), np.uint8)
    inside = folded != SPACE
    continued = np.zeros(len(folded) + 1, bool)
    continued[1:-1] = inside[:-1] & inside[1:]
    continued[bounds] = False
    starts = np.flatnonzero(inside & ~continued[:-1])
    ends = np.flatnonzero(inside & ~continued[1:]) + 1
    encoded = binary_array(
        folded[inside], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    offsets = np.searchsorted(starts, bounds)
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), offsets, data, starts, bounds
    )


def utf8_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """The texts end to end, and the positions that divide them. Null is empty."""
    values = texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
    return b"".join(values), lengths_to_offsets(
        np.fromiter(map(len, values), np.int64, len(values))
    )


def binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """The stretches of ``data`` between consecutive byte offsets, without copying."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def chunk_bounds(
    texts: pa.Array, limit: int = CHUNK_BYTES
) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts with about ``limit`` bytes, which bound a task's working memory."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return pairwise(
        [*run_starts(lengths_to_offsets(sizes)[:-1] // limit).tolist(), len(texts)]
    )


def text_chunks(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The batches, cut by the size of their ``text`` column."""
    for batch in batches:
        for start, end in chunk_bounds(batch["text"], limit):
            yield batch[start:end]


def lengths_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where consecutive stretches of these lengths start, followed by their end."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def segment_ids_and_positions(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element of consecutive stretches: its stretch, and its position in it."""
    owners = np.repeat(np.arange(len(counts)), counts)
    return owners, np.arange(len(owners)) - lengths_to_offsets(counts)[owners]


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """The rows at which any of the columns changes its value, the first row included."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changed)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    values = values.view(np.uint64)
    values = (values ^ (values >> 30)) * MIX_MULTIPLIER_1
    values = (values ^ (values >> 27)) * MIX_MULTIPLIER_2
    return values ^ (values >> 31)


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The hashes of ordered pairs. With either member known, a hash determines the other."""
    return mix64(first.view(np.uint64) * GOLDEN_RATIO_64 + second.view(np.uint64))


def window_hashes(
    values: np.ndarray, counts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, stretch and position of every window of ``length`` values within one stretch."""
    owners, positions = segment_ids_and_positions(np.maximum(counts - length + 1, 0))
    hashes = values[: max(len(values) - length + 1, 0)]
    for step in range(1, length):
        hashes = combine_hashes(hashes, values[step : step + len(hashes)])
    return hashes[lengths_to_offsets(counts)[owners] + positions], owners, positions
