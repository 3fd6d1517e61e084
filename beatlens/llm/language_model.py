"""Scoring documents with an n-gram model smoothed by deleted interpolation.

The model is never collected or pruned. Documents are encoded in blocks; each block shuffles its
distinct n-grams and local counts to the buckets that sum them, and receives the corpus counts back.
A frequent n-gram therefore costs one record per block. See ``interpolation`` for the mixture.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatlens.functions.columns import is_true
from beatlens.llm.interpolation import (
    ESTIMATES_SCHEMA,
    NgramEstimates,
    InterpolationMixture,
    fit_mixture,
)
from beatlens.llm.parcels import (
    PARCEL_SCHEMA,
    Records,
    ShuffleRoute,
    bucket_count,
    pack_records,
    take,
    unpack_records,
)
from beatlens.llm.words import (
    LOWER_CASE,
    combine_hashes,
    lengths_to_offsets,
    split_words,
    text_chunks,
)
from beatlens.operators.joins import union_tables
from beatlens.runtime import Checkpoint, repartition_if_small

# Retained and deleted documents both contribute to the counts. The deleted split is also used to
# tune the mixture weights, by predicting it from the retained split alone.
RETAINED, DELETED, HELD_OUT = range(3)
END_CODE = 0
END_HASH, START_HASH = np.uint64(1), np.uint64(2)

BLOCK_SCHEMA = (
    "ordinal long, doc_ids array<long>, roles array<tinyint>, lengths array<long>,"
    " vocabulary binary, codes binary, tokens array<long>, documents array<long>"
)
SCORE_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,"
    " base_score double, score double"
)
CODE_LAYOUT = {"code": np.int32}
ADDRESS_LAYOUT = {"order": np.int8, "index": np.int32}
REQUEST_LAYOUT = {
    **ADDRESS_LAYOUT,
    "block": np.int64,
    "key": np.uint64,
    "count": np.int32,
    "deleted": np.int32,
}
REPLY_LAYOUT = {**ADDRESS_LAYOUT, "count": np.int64, "deleted": np.int64}


def score_documents(
    docs: DataFrame, held_out: Column, order: int = 3, deleted_share: float = 0.1
) -> DataFrame:
    """Train on the rows that are not ``held_out``, and score every row's full ``text``.

    Tokens are the words, with A-Z lowercased, plus an end token. Returns ``doc_id``, ``held_out``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (the log10
    probability under add-one unigrams) and ``score`` (the same under the interpolated model of
    n-grams up to ``order``). The weights are tuned on ``deleted_share`` of the training texts,
    chosen by hash so that duplicates land in the same split; the final counts include them.

    A null or empty text has only the end token. A null ``held_out`` is false. Duplicate rows and
    rows without an id are counted and scored like any other. Without training rows every score is 0.
    Words and n-grams are identified by 64-bit hashes. Other columns are ignored.
    """
    if order < 1:
        raise ValueError("order must be positive")
    in_deleted_split = F.xxhash64("text") / 2.0**64 + 0.5 < deleted_share
    role = (
        F.when(is_true(held_out), HELD_OUT)
        .when(in_deleted_split, DELETED)
        .otherwise(RETAINED)
    )
    texts = docs.select(
        F.col("doc_id").cast("long"), "text", role.cast("tinyint").alias("role")
    )
    corpus = _CountedCorpus(texts, order)

    compute_estimates = partial(_compute_deleted_estimates, order, corpus.retained)
    estimates = Checkpoint(corpus.map_blocks(compute_estimates, ESTIMATES_SCHEMA))
    mixture = fit_mixture(estimates.rows, order, floor=1 / (corpus.word_types + 1))
    estimates.discard()
    score_block = partial(_score_block, mixture, corpus.training, corpus.word_types)
    return corpus.map_blocks(score_block, SCORE_SCHEMA)


@dataclass(frozen=True)
class _CorpusTotals:
    tokens: int
    documents: int


@dataclass(frozen=True)
class _TokenBlock:
    """A batch of documents stored as one flat array of token hashes."""

    doc_ids: pa.Array
    roles: np.ndarray
    lengths: np.ndarray
    tokens: np.ndarray

    @classmethod
    def read(cls, row: pa.Table | pa.RecordBatch) -> Self:
        vocabulary = np.frombuffer(row["vocabulary"][0].as_py(), np.uint64)
        codes = unpack_records(row["codes"].to_pylist(), CODE_LAYOUT)["code"]
        roles, lengths = (
            row[name][0].values.to_numpy() for name in ("roles", "lengths")
        )
        return cls(row["doc_ids"][0].values, roles, lengths, vocabulary[codes])

    def only(self, role: int) -> Self:
        mask = self.roles == role
        tokens = self.tokens[np.repeat(mask, self.lengths)]
        return _TokenBlock(
            self.doc_ids.filter(mask), self.roles[mask], self.lengths[mask], tokens
        )

    def previous(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag ``values`` by one token within each document, using ``fill_value`` for the first."""
        shifted = np.roll(values, 1)
        shifted[lengths_to_offsets(self.lengths)[:-1]] = fill_value
        return shifted

    def grams(self) -> Iterator[np.ndarray]:
        """Yield the hashes of the n-grams that end at each token, for n = 1, 2, and so on."""
        keys = self.tokens
        while True:
            yield keys
            keys = combine_hashes(self.previous(keys, START_HASH), self.tokens)

    def counts(self, replies: Records, order: int) -> list[np.ndarray]:
        """Return each token's corpus n-gram count per order, given one reply per distinct n-gram."""
        counts = []
        for n, keys in enumerate(islice(self.grams(), order), 1):
            reply_indices = np.flatnonzero(replies["order"] == n)
            counts_by_key = replies["count"][
                reply_indices[
                    np.argsort(replies["index"][reply_indices], kind="stable")
                ]
            ]
            counts.append(counts_by_key[np.unique(keys, return_inverse=True)[1]])
        return counts

    def estimates(
        self, counts: list[np.ndarray], totals: _CorpusTotals
    ) -> NgramEstimates:
        # Only the end token has no successor, so a context's count equals its count as an n-gram.
        context_counts = [
            self.previous(lower_order, totals.documents) for lower_order in counts[:-1]
        ]
        return NgramEstimates.from_counts(
            counts, [np.full(len(self.tokens), totals.tokens), *context_counts]
        )


class _CountedCorpus:
    """The checkpointed blocks of a corpus, and the training count of every n-gram in each block."""

    def __init__(self, texts: DataFrame, order: int):
        spark = texts.sparkSession
        encoded = repartition_if_small(texts).mapInArrow(_encode_blocks, BLOCK_SCHEMA)
        totals_by_role = {
            name: F.array(
                *(F.sum(F.col(name)[role]) for role in (RETAINED, DELETED, HELD_OUT))
            )
            for name in ("tokens", "documents")
        }
        checkpoint = Checkpoint(
            encoded.withColumn("task", F.spark_partition_id()),
            shape=F.array(F.max("task") + 1, F.max("ordinal") + 1),
            **totals_by_role,
        )
        token_counts, doc_counts = (
            [n or 0 for n in checkpoint.measured[name]] for name in totals_by_role
        )
        self.retained = _CorpusTotals(token_counts[RETAINED], doc_counts[RETAINED])
        self.training = _CorpusTotals(
            sum(token_counts[:HELD_OUT]), sum(doc_counts[:HELD_OUT])
        )
        num_tasks, blocks_per_task = (n or 1 for n in checkpoint.measured["shape"])
        self._blocks = checkpoint.rows.withColumn(
            "block", F.col("ordinal") * num_tasks + F.col("task")
        )

        request_route = ShuffleRoute(
            spark, REQUEST_LAYOUT, bucket_count(spark, sum(token_counts))
        )
        self._back = ShuffleRoute(spark, REPLY_LAYOUT, num_tasks * blocks_per_task)
        replies = []
        # Process one order at a time, highest first, to minimise peak disk usage.
        for n in range(order, 0, -1):
            requests = self._blocks.mapInArrow(
                partial(_request_counts, request_route, n), PARCEL_SCHEMA
            )
            sum_counts = partial(_sum_counts, self._back)
            aggregated = request_route.process(
                requests, sum_counts, f"{PARCEL_SCHEMA}, types long"
            )
            replies.append(Checkpoint(aggregated, types=F.sum("types")))
        self.word_types = replies[-1].measured["types"] or 0
        self._replies = union_tables(*(reply.rows.drop("types") for reply in replies))

    def map_blocks(
        self, func: Callable[[_TokenBlock, Records], pa.Table], schema: str
    ) -> DataFrame:
        reply_route = self._back

        def process_block(block: pa.Table, replies: pa.Table) -> pa.Table:
            return func(_TokenBlock.read(block), reply_route.receive(replies))

        replies = reply_route.deliver(self._replies)
        return (
            self._blocks.groupBy("block")
            .cogroup(replies)
            .applyInArrow(process_block, schema)
        )


def _encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def to_list_array(values: pa.Array | np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays([0, len(values)], values)

    for ordinal, chunk in enumerate(text_chunks(batches)):
        words = split_words(chunk["text"], LOWER_CASE)
        codes = np.insert(words.codes + 1, words.offsets[1:], END_CODE)
        roles = chunk["role"].to_numpy()
        lengths = words.counts + 1
        yield pa.record_batch(
            {
                "ordinal": [ordinal],
                "doc_ids": to_list_array(chunk["doc_id"]),
                "roles": to_list_array(roles),
                "lengths": to_list_array(lengths),
                "vocabulary": [
                    np.insert(words.vocabulary_hashes(), END_CODE, END_HASH).tobytes()
                ],
                "codes": pack_records({"code": codes}, CODE_LAYOUT, [0, len(codes)]),
                "tokens": to_list_array(
                    np.bincount(roles, lengths, HELD_OUT + 1).astype(np.int64)
                ),
                "documents": to_list_array(np.bincount(roles, minlength=HELD_OUT + 1)),
            }
        )


def _request_counts(
    route: ShuffleRoute, order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        block = _TokenBlock.read(row)
        keys, inverse = np.unique(
            next(islice(block.grams(), order - 1, None)), return_inverse=True
        )
        roles = np.repeat(block.roles, block.lengths)
        requests = {
            "order": np.full(len(keys), order, np.int8),
            "index": np.arange(len(keys), dtype=np.int32),
            "block": np.full(len(keys), row["block"][0].as_py()),
            "key": keys,
            "count": np.bincount(inverse[roles != HELD_OUT], minlength=len(keys)),
            "deleted": np.bincount(inverse[roles == DELETED], minlength=len(keys)),
        }
        yield from route.send(requests, route.bucket_of(keys)).to_batches()


def _sum_counts(back: ShuffleRoute, requests: Records) -> pa.Table:
    """Reply with a bucket's summed counts. The first row also has its distinct training n-gram count."""
    _, inverse = np.unique(requests["key"], return_inverse=True)
    train_counts, deleted_counts = (
        np.bincount(inverse, requests[name]) for name in ("count", "deleted")
    )
    replies = {
        **{name: requests[name] for name in ADDRESS_LAYOUT},
        "count": train_counts[inverse],
        "deleted": np.where(requests["deleted"] > 0, deleted_counts[inverse], 0),
    }
    packed_replies = back.send(replies, requests["block"])
    distinct_counts = np.where(
        np.arange(len(packed_replies)) == 0, np.count_nonzero(train_counts), 0
    )
    return packed_replies.append_column("types", pa.array(distinct_counts))


def _compute_deleted_estimates(
    order: int, retained: _CorpusTotals, block: _TokenBlock, replies: Records
) -> pa.Table:
    """Compute n-gram estimates for a block's deleted split using only the retained split's counts."""
    block = block.only(DELETED)
    replies = take(replies, replies["deleted"] > 0)
    replies["count"] -= replies["deleted"]
    return block.estimates(block.counts(replies, order), retained).to_table()


def _score_block(
    mixture: InterpolationMixture,
    training: _CorpusTotals,
    word_types: int,
    block: _TokenBlock,
    replies: Records,
) -> pa.Table:
    counts = block.counts(replies, mixture.order)
    add_one_probs = (counts[0] + 1) / (training.tokens + word_types + 1)
    interpolated_probs = mixture.probabilities(block.estimates(counts, training))
    sum_per_document = partial(
        np.add.reduceat, indices=lengths_to_offsets(block.lengths)[:-1]
    )
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "held_out": block.roles == HELD_OUT,
            "n_tokens": block.lengths,
            "n_known": sum_per_document(counts[0] > 0, dtype=np.int64),
            "train_tokens": np.full(len(block.lengths), training.tokens),
            "base_score": sum_per_document(np.log10(add_one_probs)),
            "score": sum_per_document(np.log10(interpolated_probs)),
        }
    )
