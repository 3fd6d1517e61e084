import hashlib
from collections import Counter
from itertools import islice

import numpy as np
import pytest
from pyspark.sql import functions as F

from beatlens.llm import queries, substrings
from beatlens.llm.occurrences import OCCURRENCE_LAYOUT, RunLengthRoute
from beatlens.llm.parcels import BUCKET_SETTING
from beatlens.llm.substrings import level_lengths, remove_repeated_substrings
from beatlens.runtime import Checkpoint
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    mutate_text,
    generate_text,
    words,
)


def build_word_windows(text, length):
    tokens = words(text)
    return [
        tuple(tokens[start : start + length])
        for start in range(len(tokens) - length + 1)
    ]


def compute_expected_retained_words(texts, length):
    seen = set()
    for text in texts:
        removed_positions = set()
        for start, window in enumerate(build_word_windows(text, length)):
            if window in seen:
                removed_positions.update(range(start, start + length))
            seen.add(window)
        yield [word for i, word in enumerate(words(text)) if i not in removed_positions]


def compute_longest_repeats(texts, length):
    longest_repeats = [0] * len(texts)
    while counts := Counter(
        window for text in texts for window in build_word_windows(text, length)
    ):
        for i, text in enumerate(texts):
            if any(counts[window] > 1 for window in build_word_windows(text, length)):
                longest_repeats[i] = length
        length *= 2
    return longest_repeats


def test_level_lengths_include_window_size():
    assert list(islice(level_lengths(20), 5)) == [5, 10, 20, 40, 80]
    assert list(islice(level_lengths(50), 6)) == [4, 7, 13, 25, 50, 100]


def test_doubling_matches_brute_force_at_every_level(spark, rng, crowded):
    passage = generate_text(rng, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, 150, vocabulary=2) for _ in range(8)),
    ]
    for n in range(20):
        texts.append(
            f"{generate_text(rng, 15)}\n{mutate_text(rng, passage, n % 4)}\t{generate_text(rng, n)}"
        )
    rows = collect_sorted(
        remove_repeated_substrings(documents(spark, texts), window=13)
    )
    assert [words(row.text) for row in rows] == list(
        compute_expected_retained_words(texts, 13)
    )
    assert [row.n_words for row in rows] == [len(words(text)) for text in texts]
    assert all(row.n_words - row.n_removed == len(words(row.text)) for row in rows)
    assert [row.longest_repeat for row in rows] == compute_longest_repeats(texts, 13)
    assert all(row.text == text for row, text in zip(rows, texts) if not row.n_removed)


@pytest.mark.parametrize("window", [1, 5])
def test_single_level_windows_match_brute_force(spark, rng, window):
    texts = [generate_text(rng, 40, vocabulary=3) for _ in range(6)]
    rows = collect_sorted(
        remove_repeated_substrings(documents(spark, texts), window, max_length=window)
    )
    assert [words(row.text) for row in rows] == list(
        compute_expected_retained_words(texts, window)
    )


def test_removes_repeat_at_end_of_very_long_text(spark, rng):
    passage = generate_text(rng, 25)
    filler = generate_text(rng, 800_000)
    row = remove_repeated_substrings(
        documents(spark, [f"{passage} {filler} {passage}"]), max_length=20
    ).first()
    assert row.removed_spans == [[800_025, 800_050]]
    assert row.text == f"{passage} {filler}"


def test_handles_edge_case_ids_and_column_name_collisions(spark):
    rows = [
        (None, "a b c d"),
        (-5, "a b c x"),
        (-5, "a b c x"),
        (2, "p q r"),
        (2, "z a b c\nd e"),
    ]
    extra_columns = {
        name: F.lit("mine") for name in ("doc", "spans", "row_text", "n_words", "a.b")
    }
    docs_df = spark.createDataFrame(rows, DOCUMENT_SCHEMA).withColumns(extra_columns)
    result = remove_repeated_substrings(docs_df, window=3).collect()
    expected = [
        (None, ""),
        (-5, "a b c x"),
        (-5, "a b c x"),
        (2, "p q r"),
        (2, "z d e"),
    ]
    assert Counter((row.doc_id, row.text) for row in result) == Counter(expected)
    assert {(row.doc, row.spans, row.row_text, row["a.b"]) for row in result} == {
        ("mine",) * 4
    }
    assert sorted(row.n_words for row in result) == [3, 4, 4, 4, 6]


@pytest.fixture
def sent(monkeypatch) -> list[dict]:
    """Capture the record and byte counts that each level outputs to the next level's shuffle."""
    level_metrics = []

    def checkpoint_with_size_metrics(df, **metrics):
        size_metrics = {"records": F.sum("size"), "bytes": F.sum(F.length("parcel"))}
        checkpoint = Checkpoint(df, **metrics, **size_metrics)
        level_metrics.append(checkpoint.measured)
        return checkpoint

    monkeypatch.setattr(substrings, "Checkpoint", checkpoint_with_size_metrics)
    return level_metrics


def test_duplicate_passage_is_run_length_encoded_for_shuffle(
    spark, rng, settings, sent
):
    settings({BUCKET_SETTING: "100000"})
    passage = generate_text(rng, 20_000)
    docs_df = documents(spark, [passage, f"{generate_text(rng, 7)} {passage}"])
    rows = collect_sorted(remove_repeated_substrings(docs_df, max_length=80))
    assert [(row.n_removed, row.longest_repeat) for row in rows] == [
        (0, 80),
        (20_000, 80),
    ]
    assert len(sent) == 5
    for metrics in sent[1:-1]:
        assert metrics["records"] < 1_000
        assert metrics["bytes"] < 40_000


def test_run_length_encoding_round_trips_occurrences(spark):
    records = {name: np.zeros(24, dtype) for name, dtype in OCCURRENCE_LAYOUT.items()}
    records["key"] = np.arange(-2, 22).astype(np.uint64)
    records["position"] = np.arange(24, dtype=np.int32)
    for i, column in enumerate(records.values(), 1):
        column[3 * i :] += 1
    route = RunLengthRoute(spark, 2)
    batches = route.send(records, np.arange(24) // 21)
    assert batches["size"].to_pylist() == [7, 1]
    np.testing.assert_equal(route.receive(batches), records)


@pytest.mark.parametrize("unique_ids", [True, False])
def test_rare_and_common_passages_with_edge_case_rows_match_brute_force(
    spark, rng, crowded, unique_ids
):
    source_words = generate_text(rng, 300).split()
    common_passage = generate_text(rng, 45)
    texts = ["a " * 90 + " ".join(source_words), *EDGE_CASE_TEXTS]
    for _ in range(25):
        excerpts = (
            source_words[start : start + rng.randrange(3, 50)]
            for start in rng.sample(range(300), 2)
        )
        texts.append(
            " ".join(
                [
                    *map(" ".join, excerpts),
                    mutate_text(rng, common_passage, rng.randrange(2)),
                ]
            )
        )
    texts.append(texts[-1])
    ids = [*range(len(texts) - 1), None]
    rows = list(zip(ids, texts))
    rows += [] if unique_ids else rows[::3]
    result = remove_repeated_substrings(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    ).collect()
    expected = dict(
        zip(
            ids,
            zip(
                compute_expected_retained_words(texts, 20),
                compute_longest_repeats(texts, 20),
            ),
        )
    )
    assert Counter(row.doc_id for row in result) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in result:
        assert (words(row.text), row.longest_repeat) == expected[row.doc_id]


def test_empty_table(spark):
    assert remove_repeated_substrings(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, folder):
    texts = [
        row.text
        for row in collect_sorted(queries.read_corpus_table(spark, folder, "documents"))
    ]
    retained_texts = (
        " ".join(tokens).encode()
        for tokens in compute_expected_retained_words(texts, 20)
    )
    expected = [hashlib.sha256(text).hexdigest() for text in retained_texts]
    rows = collect_sorted(queries.repeated_passages(spark, folder))
    assert [row.kept_sha256 for row in rows] == expected
