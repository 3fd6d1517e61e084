from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from beatlens.llm import near_duplicates, queries
from beatlens.llm.components import EDGE_SCHEMA, connected_components
from beatlens.llm.minhash import SignatureScheme, shingle_sets
from beatlens.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    lower,
    mutate_text,
    generate_text,
    words,
)


def build_shingles(text, size):
    tokens = words(lower(text))
    return {
        tuple(tokens[i : i + size]) for i in range(max(len(tokens) - size, 0) + 1)
    } - {()}


def label_connected_components(n_nodes, edges):
    labels = list(range(n_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = (
            [low if label == high else label for label in labels]
            if low < high
            else labels
        )
    return labels


def compute_expected_groups(texts, shingle_size):
    doc_shingles = [build_shingles(text, shingle_size) for text in texts]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(doc_shingles), 2)
        if a and 5 * min(len(a), len(b)) >= 4 * max(len(a), len(b))
        if 9 * len(a & b) >= 4 * (len(a) + len(b))
    ]
    labels = label_connected_components(len(texts), edges)
    return [
        (i, len(doc_shingles[i]), label, label == i) for i, label in enumerate(labels)
    ]


def collect_duplicate_groups(docs, shingle_size):
    return [
        tuple(row)
        for row in collect_sorted(
            near_duplicate_groups(docs, SimilarityConfig(shingle_size))
        )
    ]


def generate_near_duplicate_texts(rng):
    """Generate a large cluster spanning the similarity threshold, an edit chain and exact copies."""
    base = generate_text(rng, 120)
    chain = [generate_text(rng, 100)]
    for _ in range(15):
        chain.append(mutate_text(rng, chain[-1], 4))
    texts = [mutate_text(rng, base, rng.randrange(1, 10)) for _ in range(200)]
    texts += (
        chain
        + [generate_text(rng, 50)] * 60
        + [generate_text(rng, 60) for _ in range(30)]
        + 2 * EDGE_CASE_TEXTS
    )
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "scheme", [SignatureScheme(), SignatureScheme(8, 8, errors=2, bits=2)]
)
def test_pairs_within_radius_share_a_key_and_are_reported_once(rng, scheme):
    base = generate_text(rng, 100)
    texts = pa.array(
        [mutate_text(rng, base, n_replacements) for n_replacements in range(40)]
    )
    signatures = scheme.sign(*shingle_sets(texts, 1))
    bit_planes = np.unpackbits(signatures.view(np.uint8), axis=1).reshape(
        len(texts), scheme.bits, -1
    )
    within_radius = (bit_planes[:, None] != bit_planes).any(axis=2).sum(
        axis=2
    ) <= scheme.radius
    match_counts = sum(
        (keys[:, None] == keys) & scheme.close_pairs(signatures, signatures, probe)
        for probe, keys in enumerate(scheme.keys(signatures).T)
    )
    assert 0.1 < within_radius.mean() < 0.9
    assert (match_counts == within_radius).all()


def test_signature_distances_match_assumed_binomial_distribution(rng):
    scheme = SignatureScheme.for_similarity(0.8)
    texts = [generate_text(rng, 90, vocabulary=10**9) for _ in range(1500)]
    mutated = [mutate_text(rng, text, 10) for text in texts]
    left, right = (
        scheme.sign(*shingle_sets(pa.array(batch), 1)) for batch in (texts, mutated)
    )
    mismatches = np.bitwise_or.reduce(
        (left ^ right).reshape(len(texts), scheme.bits, -1), axis=1
    )
    distances = np.bitwise_count(mismatches.view(np.uint64)).sum(axis=1)
    assert scheme == SignatureScheme()
    assert distances.mean() == pytest.approx(144 * 0.2, abs=0.6)
    assert distances.std() == pytest.approx((144 * 0.2 * 0.8) ** 0.5, abs=0.4)


def test_groups_match_brute_force(spark, rng, crowded):
    texts = generate_near_duplicate_texts(rng)
    assert collect_duplicate_groups(
        documents(spark, texts), 2
    ) == compute_expected_groups(texts, 2)


def test_tiled_comparison_finds_all_groups_without_anchor_candidates(
    spark, rng, monkeypatch
):
    empty_candidates = spark.createDataFrame([], near_duplicates.CANDIDATE_SCHEMA)
    monkeypatch.setattr(near_duplicates, "_anchor_trials", lambda *_: empty_candidates)
    monkeypatch.setattr(near_duplicates, "TILE_WEIGHT", 50)
    texts = generate_near_duplicate_texts(rng)
    assert collect_duplicate_groups(
        documents(spark, texts), 2
    ) == compute_expected_groups(texts, 2)


def test_similarity_threshold_is_inclusive_and_long_texts_are_not_truncated(spark, rng):
    prefix = generate_text(rng, 100_000)
    suffix = generate_text(rng, 100_000)
    texts = ["a b c d e", "A B c d", "p q r s t u v w x", "p q r s t u v"]
    texts += [f"{prefix} {suffix}", prefix, mutate_text(rng, f"{prefix} {suffix}", 500)]
    assert [row[2] for row in collect_duplicate_groups(documents(spark, texts), 1)] == [
        0,
        0,
        2,
        3,
        4,
        5,
        4,
    ]


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark, rng):
    text_a, text_b, text_c = (generate_text(rng, 200) for _ in range(3))
    rows = [
        (None, text_a),
        (9, text_a),
        (9, text_a),
        (9, text_b),
        (12, mutate_text(rng, text_b, 1)),
        (None, text_c),
    ]
    rows += [(20, None), (21, None)]
    extra_columns = {name: F.lit("mine") for name in ("doc", "kept", "node")}
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA).withColumns(extra_columns)
    actual = [tuple(row) for row in drop_near_duplicates(docs).collect()]
    expected = [(9, text_a), (9, text_b), (None, text_c), (20, None), (21, None)]
    assert sorted(actual, key=str) == sorted(
        ((*row, *["mine"] * 3) for row in expected), key=str
    )


def test_empty_table(spark):
    assert collect_duplicate_groups(documents(spark, []), 2) == []


def test_connected_components_of_path_and_star_graphs_across_tasks(spark, rng):
    path = rng.sample(range(200), 200)
    edges = [*zip(path, path[1:]), *((399, leaf) for leaf in range(200, 399))]
    result = connected_components(
        spark.createDataFrame(edges, EDGE_SCHEMA), edges_per_task=60
    )
    expected = [
        pair
        for pair in enumerate(label_connected_components(400, edges))
        if pair[0] != pair[1]
    ]
    assert sorted(map(tuple, result.collect())) == expected


def test_query_matches_brute_force(spark, folder):
    texts = [
        row.text
        for row in collect_sorted(queries.read_corpus_table(spark, folder, "documents"))
    ]
    rows = collect_sorted(queries.near_duplicate_components(spark, folder))
    assert list(map(tuple, rows)) == compute_expected_groups(texts, 2)
