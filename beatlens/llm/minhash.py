"""Shingle sets, b-bit MinHash signatures (Li and Konig, 2010) and their multi-index keys.

By the pigeonhole principle, two signatures that differ in fewer than ``chunks * (errors + 1)``
values have a chunk that differs in at most ``errors`` (Norouzi, Punjani and Fleet, 2012). Each
chunk is indexed once for every way of masking that many values, so such signatures share a key.
"""

import math
from dataclasses import dataclass
from itertools import combinations, pairwise
from typing import Self

import numpy as np
import pyarrow as pa

from beatlens.llm.words import (
    LOWER_CASE,
    combine_hashes,
    mix64,
    lengths_to_offsets,
    run_starts,
    split_words,
    window_hashes,
)

CHUNKS_PER_WORD = 8
MAX_CHUNKS = 32


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets.

    A text shorter than ``shingle_words`` yields a single shingle; one with no words yields none.
    """
    words = split_words(texts, LOWER_CASE)
    pad_counts = np.where(
        words.counts > 0, np.maximum(shingle_words - words.counts, 0), 0
    )
    padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], pad_counts), 0)
    shingles, text_ids, _ = window_hashes(
        padded, words.counts + pad_counts, shingle_words
    )
    for start, end in pairwise([*run_starts(text_ids).tolist(), len(text_ids)]):
        shingles[start:end].sort()
    distinct = run_starts(text_ids, shingles)
    return shingles[distinct], lengths_to_offsets(
        np.bincount(text_ids[distinct], minlength=len(texts))
    )


@dataclass(frozen=True)
class SignatureScheme:
    """A signature layout of ``chunks * chunk_values`` MinHash values, truncated to ``bits`` bits.

    A signature is stored as ``bits`` bit planes with one byte per chunk, so the differing values of
    two signatures are the set bits in the OR of their planes' XOR.
    """

    chunks: int = 24
    chunk_values: int = 6
    errors: int = 1
    bits: int = 8

    def __post_init__(self) -> None:
        if (
            self.chunks % CHUNKS_PER_WORD
            or not 0 <= self.errors < self.chunk_values <= 8
        ):
            raise ValueError(
                "expected a multiple of 8 chunks with up to 8 values and fewer errors"
            )
        if not 1 <= self.bits <= 8:
            raise ValueError("bits must be from 1 to 8")

    @classmethod
    def for_similarity(cls, similarity: float, max_miss_rate: float = 2e-4) -> Self:
        """Return the most selective scheme that meets ``max_miss_rate`` at this similarity."""
        for values in range(8, 1, -1):
            for chunks in range(CHUNKS_PER_WORD, MAX_CHUNKS + 1, CHUNKS_PER_WORD):
                if (scheme := cls(chunks, values)).miss_probability(
                    similarity
                ) <= max_miss_rate:
                    return scheme
        raise ValueError(f"no signature separates a similarity as low as {similarity}")

    @property
    def radius(self) -> int:
        """The maximum Hamming distance at which two signatures are guaranteed to share a key."""
        return self.chunks * (self.errors + 1) - 1

    @property
    def blanks(self) -> np.ndarray:
        """Bit masks for every combination of ``errors`` positions in a chunk."""
        subsets = combinations(range(self.chunk_values), self.errors)
        return np.array(
            [sum(1 << position for position in subset) for subset in subsets], np.uint8
        )

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that a pair with this Jaccard similarity is outside the radius."""
        num_hashes = self.chunks * self.chunk_values
        p_diff = (1 - similarity) * (1 - 2.0**-self.bits)
        return sum(
            math.comb(num_hashes, distance)
            * p_diff**distance
            * (1 - p_diff) ** (num_hashes - distance)
            for distance in range(self.radius + 1, num_hashes + 1)
        )

    def sign(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each shingle set's signature as a row of 64-bit words. Empty sets get zeros."""
        num_hashes = self.chunks * self.chunk_values
        non_empty = np.flatnonzero(np.diff(offsets))
        starts = offsets[non_empty]
        shingles32 = shingles.astype(np.uint32)
        minhashes = np.zeros((num_hashes, len(offsets) - 1), np.uint64)
        for row, multiplier in enumerate(
            mix64(np.arange(1, num_hashes + 1)).astype(np.uint32) | 1
        ):
            minhashes[row, non_empty] = np.minimum.reduceat(
                shingles32 * multiplier, starts
            )
        values = (
            mix64(minhashes)
            .astype(np.uint8)
            .T.reshape(-1, 1, self.chunks, self.chunk_values)
        )
        planes = values >> np.arange(self.bits, dtype=np.uint8)[:, None, None] & 1
        packed = np.ascontiguousarray(np.packbits(planes, axis=-1, bitorder="little"))
        return packed.reshape(-1, self.bits * self.chunks).view(np.int64)

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return a row of index keys per signature, with one column (probe) per chunk and mask."""
        planes = signatures.view(np.uint8).reshape(-1, self.bits, self.chunks)
        masked = np.zeros((len(planes), self.chunks, len(self.blanks), 8), np.uint8)
        masked[..., : self.bits] = (
            planes.transpose(0, 2, 1)[:, :, None] & ~self.blanks[:, None]
        )
        packed = masked.view(np.uint64).reshape(len(planes), -1)
        return combine_hashes(np.arange(packed.shape[1]), packed)

    def close_pairs(
        self, left: np.ndarray, right: np.ndarray, probe: int
    ) -> np.ndarray:
        """Return a boolean matrix of pairs within the radius that share no key before ``probe``."""
        left, right = (
            s.view(np.uint64).reshape(len(s), self.bits, -1) for s in (left, right)
        )
        diff_bits = np.zeros((left.shape[2], len(left), len(right)), np.uint64)
        for plane, word in np.ndindex(left.shape[1:]):
            diff_bits[word] |= left[:, plane, word, None] ^ right[:, plane, word].copy()
        is_close = (
            np.bitwise_count(diff_bits).sum(axis=0, dtype=np.uint16) <= self.radius
        )

        covers = np.arange(256, dtype=np.uint8)[:, None] & ~self.blanks == 0
        chunk, mask_idx = divmod(probe, len(self.blanks))
        patterns = np.ascontiguousarray(diff_bits[:, is_close].T).view(np.uint8)
        prior_match = (np.bitwise_count(patterns[:, :chunk]) <= self.errors).any(axis=1)
        is_close[is_close] = ~prior_match & (
            covers.argmax(axis=1)[patterns[:, chunk]] == mask_idx
        )
        return is_close
