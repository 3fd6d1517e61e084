import os
import zlib
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from beatlens.llm import queries
from beatlens.llm.packing import (
    DEFAULT_VOCABULARY,
    WordCachingEncoder,
    power_of_two_pieces,
    pack_documents,
    tokenize_into_pieces,
    write_buckets,
)
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, documents, generate_text

FRAGMENTS = [
    *"ab1.,'é \n\t\x1c\x85\u00a0\u2003\u3000😀",
    "'s",
    "'ll",
    "  ",
    "<|endoftext|>",
]


def get_vocabulary_path(name: str = DEFAULT_VOCABULARY) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(get_vocabulary_path())


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return WordCachingEncoder(tokenizer)


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1, max_size=4)
)
def test_word_caching_encoder_matches_tokenizer(tokenizer, encoder, texts):
    token_ids, offsets = encoder.encode(pa.array(texts))
    actual = [token_ids[start:end].tolist() for start, end in pairwise(offsets)]
    assert actual == [encode_token_ids(tokenizer, text) for text in texts]


def test_piece_lengths_follow_binary_decomposition():
    doc_indices, lengths = power_of_two_pieces(np.array([21, 8, 1]), max_length=8)
    assert list(zip(doc_indices, lengths)) == [
        (0, 8),
        (0, 8),
        (0, 4),
        (0, 1),
        (1, 8),
        (2, 1),
    ]


def test_written_sequences_reconstruct_all_documents(spark, rng, tokenizer, tmp_path):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(rng, 60_000)]
    docs_df = documents(spark, texts).withColumns(
        {"length": F.lit("mine"), "cell": F.lit(None)}
    )
    sequences = write_buckets(pack_documents(docs_df), str(tmp_path)).collect()
    tokens_by_doc = defaultdict(list)
    for row in sorted(sequences, key=lambda row: row.start):
        assert row.start == len(tokens_by_doc[row.doc_id])
        assert (
            row.length.bit_count() == 1
            and len(row.token_ids) == 4 * row.length <= 4 * 2048
        )
        tokens_by_doc[row.doc_id] += np.frombuffer(row.token_ids, "<u4").tolist()
    assert tokens_by_doc == {
        doc_id: [*encode_token_ids(tokenizer, text), 1]
        for doc_id, text in enumerate(texts)
    }
    sorted_sequences = sorted(sequences, key=lambda row: row.sequence_id)
    assert [row.sequence_id for row in sorted_sequences] == list(range(len(sequences)))
    assert [row.length for row in sorted_sequences] == sorted(
        row.length for row in sequences
    )


def test_sequence_ids_are_partition_independent_with_null_and_duplicate_doc_ids(spark):
    docs_df = spark.createDataFrame(
        [(None, "a b"), (4, "c"), (4, "c"), (4, None)], DOCUMENT_SCHEMA
    )
    expected, actual = (
        sorted(pack_documents(docs_df.repartition(n)).collect(), key=str)
        for n in (1, 11)
    )
    assert expected == actual
    assert sorted(row.sequence_id for row in expected) == list(range(5))


def test_empty_table(spark):
    assert pack_documents(documents(spark, [])).collect() == []


def test_rejects_invalid_settings(spark):
    with pytest.raises(ValueError, match="power of two"):
        tokenize_into_pieces(documents(spark, []), max_length=1000)
    with pytest.raises(ValueError, match="byte-level"):
        tokenize_into_pieces(
            documents(spark, []), get_vocabulary_path("word_bpe_49k.json")
        )


def test_query_checksums(spark, folder, tokenizer):
    docs = queries.read_corpus_table(spark, folder, "documents").collect()
    tokens_by_doc = {
        row.doc_id: np.array([*encode_token_ids(tokenizer, row.text), 1], "<u4")
        for row in docs
    }
    sequences = queries.packed_sequences(spark, folder).collect()
    assert sum(row.length for row in sequences) == sum(map(len, tokens_by_doc.values()))
    for row in sequences:
        assert row.ids_crc32 == zlib.crc32(
            tokens_by_doc[row.doc_id][row.start : row.start + row.length]
        )
        assert (row.doc_tokens, row.offset) == (len(tokens_by_doc[row.doc_id]), 0)
