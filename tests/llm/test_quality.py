import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from beatlens.llm import queries
from beatlens.llm.quality import filter_quality, fit_quality_cutoffs, evaluate_quality
from beatlens.llm.thresholds import (
    FalseRejectionGuarantee,
    CutoffRule,
    apply_cutoffs,
    binomial_upper_bound,
    calibrate,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_text,
    words,
)

LABEL_SCHEMA = "doc_id long, quality int"
LABELLED_SCHEMA = "stratum string, good boolean, x double"
UPPER_BOUND_RULE = CutoffRule("high", "x", "above", (0.99, 0.97, 0.95, 0.92, 0.89, 0.8))


def base_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_signals_match_brute_force_and_base_rules_apply_without_labels(spark, rng):
    texts = [
        *EDGE_CASE_TEXTS,
        "<a> | #1 & 5% *$",
        generate_text(rng, 49),
        generate_text(rng, 50),
    ]
    texts += [generate_text(rng, 200_000, vocabulary=80)]
    texts += [generate_text(rng, 80, vocab_size) for vocab_size in range(2, 12)]
    docs_df = documents(spark, texts).withColumn("lang", F.lit(None))
    rows = collect_sorted(
        evaluate_quality(docs_df, spark.createDataFrame([], LABEL_SCHEMA))
    )
    assert [tuple(row[1:6]) for row in rows] == list(map(base_counts, texts))
    for row in rows:
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert row.kept == (not row.base_failed)


def test_upper_bound_inverts_exact_binomial_tail(spark):
    cases_df = spark.createDataFrame(
        [(0, 59), (1, 10), (7, 500), (99, 100), (5, 5)], "k long, n long"
    )
    for k, n, bound in cases_df.select(
        "*", binomial_upper_bound(cases_df.k, cases_df.n, 0.01)
    ).collect():
        tail = sum(
            math.comb(n, i) * bound**i * (1 - bound) ** (n - i) for i in range(k + 1)
        )
        assert (bound == 1) if k == n else (tail == pytest.approx(0.01, rel=1e-6))


def test_false_rejection_guarantee_holds_jointly_across_strata(spark, rng):
    rows = [(f"s{n}", True, rng.random()) for n in range(40) for _ in range(400)]
    rows += [
        (f"s{n}", False, rng.uniform(0.8, 1)) for n in range(40) for _ in range(200)
    ]
    guarantee = FalseRejectionGuarantee(max_false_rejection=0.1, rejection_cost=0)
    strata = calibrate(
        spark.createDataFrame(rows, LABELLED_SCHEMA), [UPPER_BOUND_RULE], guarantee
    ).collect()
    assert len(strata) == 40
    assert all(
        1 - row.cutoffs["high"] <= row.false_rejection_bound <= 0.1 for row in strata
    )


def test_calibration_pools_small_strata_and_applies_bonferroni_correction(spark):
    stratum_sizes = {"big": 200, "thin": 40, None: 40}
    rows = [
        (stratum, True, 0.1)
        for stratum, size in stratum_sizes.items()
        for _ in range(size)
    ]
    rows += [("big", False, 0.98), ("thin", False, 0.9)]
    calibration_df = calibrate(
        spark.createDataFrame(rows, LABELLED_SCHEMA), [UPPER_BOUND_RULE]
    )
    actual = {row.stratum: tuple(row[1:]) for row in calibration_df.collect()}
    assert actual == {
        "big": (200, {"high": 0.97}, pytest.approx(1 - (0.05 / 12) ** (1 / 200))),
        None: (80, {"high": 0.89}, pytest.approx(1 - (0.05 / 12) ** (1 / 80))),
    }
    cases = [
        ("big", True, 0.97),
        ("big", False, 0.975),
        ("new", False, 0.9),
        (None, True, None),
    ]
    evaluated_df = apply_cutoffs(
        spark.createDataFrame(cases, LABELLED_SCHEMA),
        [UPPER_BOUND_RULE],
        calibration_df,
    )
    assert [row.good == (not row.failed_rules) for row in evaluated_df.collect()] == [
        True
    ] * 4


@pytest.mark.parametrize(
    ("good", "active"), [(20, set()), (70, {"high"}), (300, {"high", "low"})]
)
def test_false_rejection_budget_is_allocated_to_rules_by_net_gain(spark, good, active):
    rows = [("s", True, 0.5)] * good + [("s", False, 1.0)] * 5 + [("s", False, 0.0)] * 3
    rules = [CutoffRule("low", "x", "below", (0.1,)), UPPER_BOUND_RULE]
    calibration_df = calibrate(spark.createDataFrame(rows, LABELLED_SCHEMA), rules)
    assert set(calibration_df.first().cutoffs) == active


def test_filter_preserves_rows_with_edge_case_ids_labels_and_column_names(spark, rng):
    noisy_text = generate_text(rng, 60).replace(" ", " | ")
    rows = [(n, generate_text(rng, 60), "en", "mine") for n in [*range(100), None, 5]]
    rows += [
        rows[0],
        (100, noisy_text, "en", "mine"),
        (5, noisy_text, "en", "mine"),
        (101, None, None, None),
    ]
    docs_df = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, kept string"
    )
    labels = [(n, 1) for n in range(100) if n != 5] + [
        (100, 0),
        (100, 0),
        (None, 0),
        (7, None),
    ]
    cutoffs = fit_quality_cutoffs(docs_df, spark.createDataFrame(labels, LABEL_SCHEMA))
    assert Counter(map(tuple, filter_quality(docs_df, cutoffs).collect())) == Counter(
        rows[:103]
    )


def test_empty_table(spark):
    docs_df = documents(spark, []).withColumn("lang", F.lit("en"))
    assert (
        evaluate_quality(
            docs_df, spark.createDataFrame([(1, 1)], LABEL_SCHEMA)
        ).collect()
        == []
    )


def test_verdicts_match_holdout_labels(spark, folder):
    docs_df, labels_df = (
        queries.read_corpus_table(spark, folder, name)
        for name in ("documents", "labels")
    )
    verdicts_df = evaluate_quality(docs_df, labels_df.filter("doc_id % 4 != 0")).filter(
        "NOT base_failed"
    )
    holdout_rows = verdicts_df.join(
        labels_df.filter("doc_id % 4 = 0"), "doc_id"
    ).collect()
    assert {(row.quality, row.kept) for row in holdout_rows} == {(1, True), (0, False)}
