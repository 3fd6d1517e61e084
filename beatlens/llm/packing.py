"""Power-of-two decomposition of tokenised documents (Pouransari et al., 2024).

Each document is split according to the binary representation of its length. Every piece becomes a
training sequence, bucketed by length, so no padding is needed and no sequence spans documents.
"""

import os
import re
from collections.abc import Iterator
from functools import partial
from itertools import chain
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from beatlens.llm.frames import number_rows
from beatlens.llm.words import (
    SPACE,
    binary_array,
    lengths_to_offsets,
    segment_ids_and_positions,
    text_chunks,
    utf8_bytes,
)
from beatlens.runtime import materialize, repartition_if_small
from beatlens.sources.tables import write_table

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, token_ids binary"
TOKEN_DTYPE = np.dtype("<u4")
ENCODING_CHUNK_BYTES = 8 << 20
WORD_CACHE_SIZE = 1_000_000
WORDS_PER_CALL = 1000

# UTF-8 byte lookup tables. Whitespace starts with a byte <= 0x20 or one of these four lead bytes.
BYTE_VALUES = np.arange(256)
STARTS_VISIBLE_CHAR = (BYTE_VALUES > SPACE) & ~np.isin(
    BYTE_VALUES, [0xC2, 0xE1, 0xE2, 0xE3]
)
IS_ASCII_VISIBLE = (BYTE_VALUES > SPACE) & (BYTE_VALUES < 0x7F)
IS_ASCII_LETTER = np.isin(BYTE_VALUES, list(ascii_letters.encode()))


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    max_length: int = 2048,
    end_id: int = 1,
) -> DataFrame:
    """Build training sequences with ``tokenize_into_pieces`` and ``assign_sequence_ids``."""
    return assign_sequence_ids(
        tokenize_into_pieces(docs, tokenizer_path, max_length, end_id)
    )


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    max_length: int = 2048,
    end_id: int = 1,
) -> DataFrame:
    """Tokenise each ``text``, append ``end_id`` and split the token ids into pieces, longest first.

    Returns one row per piece: ``doc_id``, ``start``, ``length`` (a power of two up to
    ``max_length``), ``doc_tokens`` and ``token_ids`` (little-endian uint32). The tokenizer is a
    byte-level BPE file, by default ``byte_bpe_50k.json`` under ``$TOKENIZER_DIR``.

    Null or empty text yields only ``end_id``. Every row is packed without truncation, including
    duplicate rows and rows with a null id. Other columns are ignored.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("max_length must be a power of two")
    path = tokenizer_path or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY
    )
    tokenize = partial(
        _tokenize_and_split,
        WordCachingEncoder(Tokenizer.from_file(path)),
        max_length,
        end_id,
    )
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "make_valid_utf8(text) AS text")
    return repartition_if_small(texts).mapInArrow(tokenize, PIECE_SCHEMA)


def assign_sequence_ids(pieces: DataFrame) -> DataFrame:
    """Add a consecutive, zero-based ``sequence_id``, with one contiguous range per length bucket.

    Buckets are ordered by ascending length, and sequences within each are shuffled reproducibly.
    """
    return number_rows(
        materialize(pieces), "sequence_id", "length", pieces.columns, restart=False
    )


def write_buckets(sequences: DataFrame, path: str) -> DataFrame:
    """Write packed sequences to a table partitioned by ``length`` and return the table."""
    return write_table(sequences, path, partition_by=["length"])


class WordCachingEncoder:
    """Wraps a byte-level BPE tokenizer with a cache so each distinct word is encoded only once.

    BPE merges never cross the offsets from ``find_word_boundaries``, so the spans between them can
    be encoded independently. Each task caches its first ``WORD_CACHE_SIZE`` distinct words.
    """

    def __init__(self, tokenizer: Tokenizer):
        pre_tokenizer = tokenizer.pre_tokenizer
        is_byte_level = isinstance(pre_tokenizer, ByteLevel) and pre_tokenizer.use_regex
        if (
            not is_byte_level
            or pre_tokenizer.add_prefix_space
            or tokenizer.normalizer is not None
        ):
            raise ValueError(
                "expected a byte-level BPE tokenizer that leaves the text unchanged"
            )
        for token in tokenizer.get_added_tokens_decoder().values():
            if token.lstrip or token.rstrip or re.search(r"[^!-~]|[.,]", token.content):
                raise ValueError(
                    f"the added token {token.content!r} could span several words"
                )
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._words = pa.array([], pa.large_binary())
        self._ids = self._encode_each(self._words)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat array with per-text offsets."""
        data, text_offsets = utf8_bytes(texts)
        word_offsets = find_word_boundaries(data, text_offsets)
        words = binary_array(data, word_offsets).dictionary_encode()
        encoded = self._recall_or_encode(words.dictionary).take(words.indices)
        return (
            encoded.values.to_numpy(),
            encoded.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
        )

    def _recall_or_encode(self, words: pa.Array) -> pa.LargeListArray:
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        new_words = words.take(cache_misses)
        ids = pa.concat_arrays([self._ids, self._encode_each(new_words)])
        if len(self._words) < WORD_CACHE_SIZE:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return ids.take(cache_indices)

    def _encode_each(self, words: pa.Array) -> pa.LargeListArray:
        word_strings = (
            words.view(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        )
        encode = partial(
            self._tokenizer.encode_batch_fast,
            is_pretokenized=True,
            add_special_tokens=False,
        )
        id_batches = (
            encode([word_strings[start : start + WORDS_PER_CALL]])[0].ids
            for start in range(0, len(word_strings), WORDS_PER_CALL)
        )
        ids = np.fromiter(chain.from_iterable(id_batches), TOKEN_DTYPE)
        word_offsets = lengths_to_offsets(pc.binary_length(words).to_numpy())
        offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), word_offsets
        )
        return pa.LargeListArray.from_arrays(offsets, ids)


def find_word_boundaries(data: bytes, text_offsets: np.ndarray) -> np.ndarray:
    """Return the text offsets plus byte offsets where byte-level pre-tokenisation always splits.

    Splits occur before a space followed by a visible character, between a letter and a full stop or
    comma, and after a single newline between visible characters.
    """
    values = np.frombuffer(data, np.uint8)
    spaces, newlines, periods, commas = (
        np.flatnonzero(values[1:-1] == byte) + 1 for byte in b" \n.,"
    )
    is_boundary = np.zeros(len(values) + 1, bool)
    is_boundary[spaces] = STARTS_VISIBLE_CHAR[values[spaces + 1]]
    for punctuation in (periods, commas):
        is_boundary[punctuation] = IS_ASCII_LETTER[values[punctuation - 1]]
    is_boundary[newlines + 1] |= (
        IS_ASCII_VISIBLE[values[newlines - 1]]
        & STARTS_VISIBLE_CHAR[values[newlines + 1]]
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def power_of_two_pieces(
    token_counts: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's document index and length, in order, given per-document token counts."""
    lengths = max_length >> np.arange(max_length.bit_length())
    piece_counts = token_counts[:, None] // lengths
    piece_counts[:, 1:] %= 2
    flat_indices, _ = segment_ids_and_positions(piece_counts.ravel())
    return flat_indices // len(lengths), lengths[flat_indices % len(lengths)]


def _tokenize_and_split(
    encoder: WordCachingEncoder,
    max_length: int,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches, ENCODING_CHUNK_BYTES):
        ids, offsets = encoder.encode(chunk["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        token_counts = np.diff(offsets) + 1
        doc_indices, lengths = power_of_two_pieces(token_counts, max_length)
        piece_offsets = lengths_to_offsets(lengths)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(doc_indices),
                "start": piece_offsets[:-1]
                - lengths_to_offsets(token_counts)[doc_indices],
                "length": lengths,
                "doc_tokens": token_counts[doc_indices],
                "token_ids": binary_array(
                    ids, piece_offsets * TOKEN_DTYPE.itemsize
                ).cast(pa.binary()),
            }
        )
