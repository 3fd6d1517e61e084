import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from beatlens.llm import queries
from beatlens.llm.automaton import LANE_TOKENS, SuffixAutomaton
from beatlens.llm.decontamination import decontaminate, find_contamination
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    lower,
    generate_text,
)

ITEM_SCHEMA = "item_id long, text string"
TOKEN_LISTS = st.lists(st.integers(0, 2), max_size=12)


def tokens(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def expected_hits(texts, items, window):
    ids_by_ngram = defaultdict(set)
    for item_id, item in items:
        item = tokens(item)
        for i in range(max(len(item) - window, 0) + bool(item)):
            ids_by_ngram[tuple(item[i : i + window])].add(str(item_id))
    ngram_sizes = set(map(len, ids_by_ngram))
    for doc_tokens in map(tokens, texts):
        hit_positions, matched_ids = set(), set()
        for size in ngram_sizes:
            for i in range(len(doc_tokens) - size + 1):
                if (ngram := tuple(doc_tokens[i : i + size])) in ids_by_ngram:
                    hit_positions.update(range(i, i + size))
                    matched_ids |= ids_by_ngram[ngram]
        clean_tokens = [
            word for i, word in enumerate(doc_tokens) if i not in hit_positions
        ]
        yield len(doc_tokens), len(hit_positions), sorted(matched_ids), clean_tokens


@settings(deadline=None, max_examples=300)
@given(st.lists(TOKEN_LISTS, max_size=4), TOKEN_LISTS, st.sampled_from([1, 15]))
def test_automaton_tracks_the_longest_match(sequences, phrase, repeats):
    stream = phrase * repeats
    substrings = {
        tuple(s[a:b]) for s in sequences for b in range(len(s) + 1) for a in range(b)
    } | {()}
    expected_lengths = [
        max(
            end - start
            for start in range(end + 1)
            if tuple(stream[start:end]) in substrings
        )
        for end in range(1, len(stream) + 1)
    ]
    automaton = SuffixAutomaton(sequences)
    assert automaton.matches(np.array(stream))[1].tolist() == expected_lengths
    assert len(automaton.lengths) <= 2 * sum(map(len, sequences)) + 1


def test_automaton_matches_across_lane_boundaries(rng):
    item = [rng.randrange(3) for _ in range(10 * LANE_TOKENS)]
    _, lengths = SuffixAutomaton([item]).matches(np.array([9, *item, 9, *item[5:]]))
    assert lengths.tolist() == [*range(len(item) + 1), *range(len(item) - 4)]


def test_multiple_automata_scan_documents_once(spark, folder, executed_plans):
    docs, items = (
        queries.read_corpus_table(spark, folder, t) for t in ("documents", "benchmark")
    )
    actual = []
    plans = executed_plans(
        lambda: actual.extend(
            collect_sorted(find_contamination(docs, items, 13, 5, 2000, 1000))
        )
    )
    assert actual == collect_sorted(find_contamination(docs, items))
    assert sum("ArrowEvalPython" in plan for plan in plans) == 1


@pytest.mark.parametrize("limits", [(1 << 20, 1), (250, 1), (250, 3), (250, 8)])
def test_hits_match_brute_force_with_one_or_more_automata(spark, rng, limits):
    items = [
        (n, generate_text(rng, rng.randrange(3, 16), vocabulary=4)) for n in range(25)
    ]
    items += [
        items[0],
        (30, items[1][1]),
        (31, None),
        (32, "?!"),
        (33, "É"),
        (34, "two-words"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            generate_text(rng, 60, vocabulary=5).replace(" w1", ",W1")
            for _ in range(60)
        ),
    ]
    benchmark = spark.createDataFrame(items, ITEM_SCHEMA)
    result = find_contamination(documents(spark, texts), benchmark, 5, 5, *limits)
    actual = [
        (r.n_words, r.n_hit, r["items"], tokens(r.clean_text))
        for r in collect_sorted(result)
    ]
    assert actual == list(expected_hits(texts, items, 5))


def test_coverage_threshold_is_inclusive_and_long_texts_are_not_truncated(spark, rng):
    item = generate_text(rng, 20)
    short_prefix = " ".join(item.split()[:12])
    texts = [f"{generate_text(rng, n)} {item}" for n in (380, 381, 800_000)] + [
        short_prefix
    ]
    benchmark = spark.createDataFrame([(None, item)], ITEM_SCHEMA)
    rows = collect_sorted(find_contamination(documents(spark, texts), benchmark))
    actual = [
        (row.n_hit, row.longest_match, row.contaminated, row["items"]) for row in rows
    ]
    assert actual == [(20, 20, True, []), *[(20, 20, False, [])] * 2, (0, 0, False, [])]


def test_decontaminate_drops_trims_or_preserves_documents_by_overlap(spark, rng):
    item = generate_text(rng, 15)
    prefix = generate_text(rng, 200)
    suffix = generate_text(rng, 200)
    clean_rows = [
        (None, " as  it was\n", 3, "mine"),
        (2, None, None, None),
        (2, None, None, None),
    ]
    rows = [
        *clean_rows,
        (3, item.upper(), 0, "mine"),
        (4, f"{prefix}\n{item}. {suffix}", 0, "mine"),
    ]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, n_chars long, n_hit string"
    )
    actual = decontaminate(
        docs, spark.createDataFrame([(1, item)], ITEM_SCHEMA)
    ).collect()
    clean_text = f"{prefix}\n{suffix}"
    assert Counter(map(tuple, actual)) == Counter(
        [*clean_rows, (4, clean_text, len(clean_text), "mine")]
    )


def test_empty_tables(spark):
    empty_benchmark, benchmark = (
        spark.createDataFrame(items, ITEM_SCHEMA) for items in ([], [(1, "a")])
    )
    assert find_contamination(documents(spark, []), benchmark).collect() == []
    row = find_contamination(documents(spark, ["a b"]), empty_benchmark).first()
    assert (row.n_words, row.n_hit, row.contaminated, row.clean_text) == (
        2,
        0,
        False,
        "a b",
    )


def test_query_matches_brute_force(spark, folder):
    docs, items = (
        queries.read_corpus_table(spark, folder, t) for t in ("documents", "benchmark")
    )
    rows = collect_sorted(queries.benchmark_overlap(spark, folder))
    items = items.collect()
    assert any(row.contaminated for row in rows)
    expected = expected_hits([doc.text for doc in collect_sorted(docs)], items, 13)
    for row, (n_words, n_hit, matched_ids, _) in zip(rows, expected, strict=True):
        digest = hashlib.sha256(",".join(matched_ids).encode()).hexdigest()
        contaminated = n_hit > 0 and 20 * n_hit >= n_words
        assert tuple(row[1:6]) == (
            n_words,
            n_hit,
            len(matched_ids),
            digest,
            contaminated,
        )
