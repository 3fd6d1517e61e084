"""Tests for the rate, outcome, model, peer and concentration operators."""

import random
from itertools import accumulate, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from beatlens.functions.ratios import Ratio
from beatlens.operators import concentration, models, outcomes, peers, rates
from tests.support import make_df, rows, values

FACTORS = {"sex": ("female", "male"), "age": ("old", "young", "child")}


def make_outcomes_df(*groups):
    """Return a list of (*keys, hit) event tuples expanded from (*keys, hits, total) groups."""
    return [(*keys, i < hits) for *keys, hits, total in groups for i in range(total)]


def test_one_in_n_rounds_half_to_even():
    shares_df = rates.add_share_of_total(make_df("n int", [14, 10, 11, 0]), "n")
    assert values(shares_df, "one_in", "n") == [None, 4, 3, 2]


def test_population_denominator_includes_strata_without_events():
    events_df = make_df(
        "ethnic string, age string", [("a", "young")] * 10 + [("b", "young"), ("z", "")]
    )
    strata = [
        ("a", "young", 1000.0),
        ("a", "old", 1000.0),
        ("b", "young", 5.0),
        ("b", "old", None),
    ]
    population_df = make_df("ethnic string, age string, people double", strata)
    result_df = rates.compute_population_rates(
        events_df, population_df, ["ethnic", "age"], report_by=["ethnic"]
    )
    assert rows(result_df) == [("a", 10, 2000, 5), ("b", 1, None, None)]


def test_relative_rates():
    records = [
        ("young", "w", 2, 1000.0, 2.0),
        ("young", "b", 8, 1000.0, 8.0),
        ("old", "b", 0, 0.0),
    ]
    rates_df = make_df(
        "age string, ethnic string, events int, people double, rate double", records
    )
    compared_df = rates.compare_to_overall(rates_df)
    assert rows(compared_df, "relative_rate", "above_overall") == [
        (0.4, False),
        (1.6, True),
        (None, False),
    ]
    ratios_df = rates.compare_to_reference(rates_df.fillna(3.0), "ethnic", "w", ["age"])
    assert rows(ratios_df, "age", "rate_ratio") == [
        ("old", None),
        ("young", 1),
        ("young", 4),
    ]


def test_consensus_prefers_unanimous_group_over_more_specific_majority():
    top_groups_by_region = {
        "broad": [("m", "young")] * 3 + [("m", "old")],
        "exact": [("m", "young")] * 4,
        "most": [("m", "young")] * 3 + [("f", "old")],
        "split": [("m", "young"), ("m", "old"), ("f", "old"), ("f", "young")],
        "thin": [("m", "young")] * 3 + [None],
        "void": [None] * 4,
    }
    records = [
        (region, kind, *stratum, float(stratum == top_group))
        for region, top_groups in top_groups_by_region.items()
        for kind, top_group in enumerate(top_groups)
        for stratum in product("fm", ("old", "young"))
    ]
    rates_df = make_df(
        "region string, kind int, sex string, age string, rate double", records
    )
    result_df = rates.find_top_group_consensus(
        rates_df, "kind", [["sex", "age"], ["sex"]], ["region"]
    )
    assert rows(result_df) == [
        ("broad", "all", "m", None, 4),
        ("exact", "all", "m", "young", 4),
        ("most", "most", "m", "young", 3),
        ("split", "none", None, None, None),
        ("thin", "most", "m", "young", 3),
        ("void", "none", None, None, None),
    ]


def test_null_outcomes_are_excluded_or_counted_as_negative():
    events_df = make_df(
        "kind string, hit boolean", zip("aabc", [True, None, False, None])
    )
    assert values(
        outcomes.hit_rate(events_df, "hit", ["kind"]), "hit_rate", "kind"
    ) == [1, 0, None]
    null_as_negative_df = outcomes.hit_rate(events_df, "hit", ["kind"], "negative")
    assert values(null_as_negative_df, "hit_rate", "kind") == [0.5, 0, 0]


def test_most_common_outcome_accounts_for_unlisted_categories():
    records = [
        ("a", "fine"),
        ("a", "fine"),
        ("b", "fine"),
        ("b", "arrest"),
        *[(None, "arrest")] * 3,
    ]
    pairs_df = make_df(
        "kind string, outcome string", product("abc", ["arrest", "fine"])
    )
    distribution_df = outcomes.outcome_distribution(
        make_df("kind string, outcome string", records), *pairs_df.columns, pairs_df
    )
    assert rows(
        distribution_df.filter("commonest"),
        "kind",
        "outcome",
        "share",
        "highest",
        "lowest",
    ) == [
        ("a", "arrest", 0, False, True),
        ("b", "arrest", 0.5, True, False),
        ("c", "arrest", None, False, False),
    ]
    implausible_df = outcomes.find_implausible_pairs(
        distribution_df, make_df("outcome string", ["fine", "fine"]), "n", minimum=2
    )
    assert rows(implausible_df, "kind", "n") == [("a", 2)]


def test_log_rate_model_returns_null_for_non_estimable_statistics():
    strata = list(product(*FACTORS.values()))
    noisy_rates = [1.0, 3.0, 2.5, 9.0, 31.0, 17.0]
    region_rates = {
        "empty": [0.0] * 6,
        "exact": [1.0, 3.0, 2.0, 10.0, 30.0, 20.0],
        "no children": [1.0, 3.0, 0.0, 9.0, 31.0, None],
        "noisy": noisy_rates,
    }
    records = [
        (name, *stratum, rate)
        for name in region_rates
        for stratum, rate in zip(strata, region_rates[name])
    ]
    rates_df = make_df("region string, sex string, age string, rate double", records)
    fit_df = models.log_rate_model(rates_df, "rate", FACTORS, ["region"]).filter(
        "term = 'male'"
    )

    design = np.array(
        [[1, sex == "male", age == "young", age == "child"] for sex, age in strata]
    )
    estimates, (rss,), *_ = np.linalg.lstsq(design, np.log(noisy_rates))
    std_error = np.sqrt(rss / 2 * np.linalg.inv(design.T @ design)[1, 1])
    t = estimates[1] / std_error
    assert rows(fit_df.drop("term")) == [
        ("empty", 0, None, None, None),
        pytest.approx(("exact", 6, np.log(10), None, None)),
        ("no children", 4, None, None, None),
        pytest.approx(
            ("noisy", 6, estimates[1], std_error, 1 - t / np.sqrt(2 + t * t))
        ),
    ]


def test_dominant_terms():
    terms = [
        ("intercept", 9.0, 0.0),
        ("male", 2.0, 0.01),
        ("young", 3.0, 0.2),
        ("child", 1.0, 0.0),
    ]
    terms_df = make_df(
        "term string, estimate double, p_value double", [*terms, ("Black", 1.0, 0.0)]
    )
    assert rows(models.find_dominant_terms(terms_df, ["Black"])) == [(1.0, ["male"])]


def test_outcome_gap_model():
    events = make_outcomes_df(
        ("close", "w", 30, 100),
        ("close", "b", 10, 50),
        ("no baseline", "b", 1, 2),
        ("no variation", "w", 0, 5),
        ("no variation", "b", 5, 5),
        ("tiny gap", "w", 5000, 10000),
        ("tiny gap", "b", 5300, 10000),
        ("wide", "w", 10, 100),
        ("wide", "b", 50, 100),
    )
    events_df = make_df(
        "kind string, ethnic string, hit boolean", [*events, ("close", "b", None)]
    )
    gaps_df = models.fit_outcome_gap_model(events_df, "hit", "ethnic", "w", ["kind"])
    assert rows(gaps_df, "kind", "risk_difference", "std_error", "significant") == [
        pytest.approx(("close", -0.1, 0.076671, False), abs=1e-6),
        ("no baseline", None, None, False),
        ("no variation", 1, None, False),
        pytest.approx(("tiny gap", 0.03, 0.007065, False), abs=1e-6),
        pytest.approx(("wide", 0.4, 0.058603, True), abs=1e-6),
    ]


def test_logistic_model_recovers_true_odds_ratios():
    odds_ratios = {"female": 1, "male": 2, "old": 1, "young": 3, "child": 4}
    hits_by_stratum = {
        (sex, age): odds_ratios[sex] * odds_ratios[age]
        for sex, age in product(*FACTORS.values())
    }
    groups = [(*stratum, hits, hits + 5) for stratum, hits in hits_by_stratum.items()]
    invalid_records = [("other", "old", True), ("male", "old", None)]
    events_df = make_df(
        "sex string, age string, hit boolean",
        make_outcomes_df(*groups) + invalid_records,
    )
    fit_df = models.fit_logistic_model(events_df, "hit", FACTORS)
    assert dict(rows(fit_df, "term", "odds_ratio")) == pytest.approx(
        {"intercept": 0.2, "male": 2, "young": 3, "child": 4}
    )
    assert all(
        hits == pytest.approx(fitted)
        for hits, fitted in rows(fit_df, "hits", "expected_hits")
    )

    separated_fit_df = models.fit_logistic_model(
        events_df.filter("hit OR age != 'child'"), "hit", FACTORS
    )
    assert rows(separated_fit_df, "odds_ratio", "expected_hits") == [(None, None)] * 4


def test_benchmark_gap_categories_include_upper_bound():
    records = [(hits, 1000) for hits in (500, 510, 511, 525, 526, 550, 551, 449)] + [
        (0, 0)
    ]
    counts_df = make_df("hits int, known int", records)
    compared_df = peers.compare_to_benchmark(
        counts_df, Ratio("hits", "known"), F.col("hits") == 500
    )
    assert dict(rows(compared_df, "hits", "comparison")) == {
        0: None,
        449: "lower",
        500: None,
        510: "about the same",
        511: "marginally higher",
        525: "marginally higher",
        526: "slightly higher",
        550: "slightly higher",
        551: "higher",
    }


def test_peer_range_excludes_current_row():
    counts_df = make_df(
        "kind string, n int", [("a", 1), ("a", 4), ("a", 9), ("a", 9), ("b", 2)]
    )
    assert rows(
        peers.add_peer_range(counts_df, "n", ["kind"]), "n", "peer_min", "peer_max"
    ) == [
        (1, 4, 9),
        (2, None, None),
        (4, 1, 9),
        (9, 1, 9),
        (9, 1, 9),
    ]
    medians_df = peers.add_peer_median(counts_df, "n", "middle", ["kind"])
    assert rows(medians_df.filter("above_median"), "n", "middle") == [(9, 6.5)] * 2


def test_rank_areas():
    events_df = make_df("area string", ["a", "a", "b", "b", None])
    areas_df = make_df(
        "area string, people double", [("a", 100.0), ("b", 10.0), ("c", None)]
    )
    ranked_df = peers.rank_areas(events_df, areas_df, "area")
    assert rows(ranked_df, "area", "rate", "count_position", "rank_highest") == [
        ("a", 20, 1, 2),
        ("b", 200, 2, 1),
        ("c", None, 3, None),
    ]


def test_exactly_half_is_in_majority_but_not_tipping_point():
    counts_df = make_df("area string, n bigint", zip("abcd", [5, 3, 2, 0]))
    flagged_df = concentration.flag_majority_areas(counts_df, "area", "n")
    assert values(flagged_df, "in_majority", "area") == [True, False, False, False]
    assert values(flagged_df, "tipping_point", "area") == [False, True, False, False]
    assert rows(
        concentration.compute_concentration(
            counts_df, counts_df.select("area"), "area", "n"
        )
    ) == [(0.5,)]


@pytest.mark.parametrize("share", [0.5, 0.75])
def test_concentration_matches_sort_based_reference(share):
    rng = random.Random(6)
    groups = [
        [rng.choice([0, 0, 1, 1, 2, 7]) for _ in range(8)] for _ in range(150)
    ] + [[0] * 8]
    records = [
        (key, *pair)
        for key, group in enumerate(groups)
        for pair in enumerate([*group, 9])
    ]
    counts_df = make_df("key int, area int, n bigint", records)
    universe_df = make_df("area int", range(8))
    result_df = concentration.compute_concentration(
        counts_df, universe_df, "area", "n", share, ["key"]
    )

    def compute_expected_concentration(group):
        running_totals = accumulate(sorted(group, reverse=True))
        return (1 + sum(total <= share * sum(group) for total in running_totals)) / 8

    expected = [
        (key, compute_expected_concentration(group))
        for key, group in enumerate(groups)
        if any(group)
    ]
    assert rows(result_df) == expected


def test_deprivation_denominator_includes_unranked_areas():
    counts_df = make_df(
        "area string, n bigint", [("a", 1), ("b", 2), ("c", 3), (None, 4)]
    )
    ranks_df = make_df("area string, bucket int", [("a", 50), ("b", 51)])
    assert rows(concentration.deprivation_share(counts_df, ranks_df, "area", "n")) == [
        (10, 1, 0.1)
    ]


def test_compare_peaks_to_areas_matches_brute_force():
    ward_counts = [0, 1, 1, 1, 2, 2, 5, 9]
    borough_counts = {"x": 3, "y": 12, "z": 3, "empty": 0}
    result_df = concentration.compare_peaks_to_areas(
        make_df("n bigint", range(25)),
        make_df("n bigint", ward_counts),
        make_df("borough string, n bigint", borough_counts.items()),
        "borough",
        "n",
    )
    assert rows(result_df) == [
        (
            peak,
            sorted(name for name, n in borough_counts.items() if 0 < n < peak),
            sum(0 < total < peak for total in accumulate(ward_counts)),
        )
        for peak in range(25)
    ]
