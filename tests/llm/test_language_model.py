import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from beatlens.llm import queries
from beatlens.llm.interpolation import NgramEstimates, fit_mixture
from beatlens.llm.language_model import score_documents
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    lower,
    generate_text,
    words,
)


def events(texts, order):
    """For each token, yield the n-grams of length 1 to ``order`` that end at it."""
    for text in texts:
        tokens = [*[("start",)] * order, *words(lower(text)), ("end",)]
        for i in range(order, len(tokens)):
            yield [tuple(tokens[i - n : i + 1]) for n in range(order)]


class ReferenceModel:
    def __init__(self, texts, order):
        ngrams = [ngram for event in events(texts, order) for ngram in event]
        self.grams = Counter(ngrams)
        self.contexts = Counter(ngram[:-1] for ngram in ngrams)

    def parts(self, event, weights, floor):
        """Yield weighted estimates by (order, bucket), highest order first, then the floor term."""
        remaining_weight = 1.0
        for ngram in reversed(event):
            if context_count := self.contexts[ngram[:-1]]:
                key = len(ngram), context_count.bit_length()
                yield key, remaining_weight * weights[key] * self.grams[
                    ngram
                ] / context_count
                remaining_weight *= 1 - weights[key]
        yield None, remaining_weight * floor


def compute_reference_weights(train_texts, validation_texts, order, floor):
    def run_m_step(selected_counts, reached_counts):
        weights = {(n, 0): 0.5 for n in range(1, order + 1)}
        for n in range(1, order + 1):
            for b in range(1, 64):
                weights[n, b] = (selected_counts[n, b] + weights[n, b - 1]) / (
                    reached_counts[n, b] + 1
                )
        return weights

    model = ReferenceModel(train_texts, order)
    token_events = list(events(validation_texts, order))
    weights, history = run_m_step(Counter(), Counter()), [-math.inf]
    while len(history) < 2 or history[-1] - history[-2] >= 1e-3:
        selected_counts, reached_counts, log_likelihood = Counter(), Counter(), 0
        for event in token_events:
            components = list(model.parts(event, weights, floor))
            remaining = total = sum(probability for _, probability in components)
            log_likelihood += math.log10(total)
            for key, probability in components:
                selected_counts[key] += probability / total
                reached_counts[key] += remaining / total
                remaining -= probability
        weights = run_m_step(selected_counts, reached_counts)
        history.append(log_likelihood / len(token_events))
    return weights


@pytest.mark.parametrize("order", [1, 3])
def test_scores_match_reference_implementation(spark, rng, crowded, order):
    phrases = [generate_text(rng, 4, vocabulary=150) for _ in range(60)]
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(rng.choices(phrases, k=8)) + f" rare{n}" for n in range(120)),
    ]
    docs = documents(spark, texts)
    rows = collect_sorted(
        score_documents(docs, F.expr("doc_id % 5 = 0"), order, deleted_share=0.5)
    )

    training = (
        docs.filter("doc_id % 5 != 0").select("text", F.xxhash64("text") < 0).collect()
    )
    model = ReferenceModel([text for text, _ in training], order)
    n_tokens = model.contexts[()]
    vocab_size = sum(len(ngram) == 1 for ngram in model.grams)
    splits = (
        [text for text, is_validation in training if is_validation == flag]
        for flag in (False, True)
    )
    weights = compute_reference_weights(*splits, order, 1 / (vocab_size + 1))
    for row, text in zip(rows, texts, strict=True):
        token_events = list(events([text], order))
        counts = [model.grams[event[0]] for event in token_events]
        probabilities = [
            sum(p for _, p in model.parts(e, weights, 1 / (vocab_size + 1)))
            for e in token_events
        ]
        base_score = sum(
            math.log10((count + 1) / (n_tokens + vocab_size + 1)) for count in counts
        )
        assert tuple(row[1:5]) == (
            row.doc_id % 5 == 0,
            len(counts),
            sum(map(bool, counts)),
            n_tokens,
        )
        assert row.base_score == pytest.approx(base_score)
        assert row.score == pytest.approx(sum(map(math.log10, probabilities)), rel=1e-5)


def test_expectation_maximisation_recovers_a_known_weight(spark):
    # The estimate always predicts one of ten words. A weight of 0.6 implies 64% token accuracy.
    is_correct = (np.arange(10_000) < 6400).astype(int)
    estimates = NgramEstimates.from_counts([5 * is_correct], [np.full(10_000, 5)])
    estimates_df = spark.createDataFrame(estimates.to_table())
    mixture = fit_mixture(estimates_df, order=1, floor=0.1, tolerance=1e-7)
    assert mixture.weights[0, 3] == pytest.approx(0.6, abs=1e-3)
    assert mixture.weights[0, 0] == 0


def test_null_ids_duplicate_rows_and_very_long_text(spark, rng):
    rows = [(None, "a b"), (1, "a"), (1, "a"), (2, generate_text(rng, 700_000))]
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA).withColumn(
        "role", F.lit("mine")
    )
    scored = collect_sorted(score_documents(docs, F.col("doc_id") == 1))
    expected = [
        (1, True, 2, 2),
        (1, True, 2, 2),
        (2, False, 700_001, 700_001),
        (None, False, 3, 3),
    ]
    assert [tuple(row[:4]) for row in scored] == expected
    assert all(
        row.train_tokens == 700_004 and -math.inf < row.score < 0 for row in scored
    )


def test_empty_training_set(spark):
    assert score_documents(documents(spark, []), F.lit(False)).collect() == []
    row = score_documents(documents(spark, ["a b"]), F.lit(True)).first()
    assert tuple(row) == (0, True, 3, 0, 0, 0.0, 0.0)


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, folder):
    scores = queries.language_model_scores(spark, folder).filter("held_out").collect()
    assert sum(row.score for row in scores) > sum(row.base_score for row in scores)
