"""Test jobs on small synthetic datasets against hand-calculated results."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from beatlens.plans import anomalies, objects, outcomes, places
from beatlens.plans.study import StoredStudy
from beatlens.sources.inputs import Inputs
from tests.support import make_df, rows

REGION = "North Division"
REGION_FILTER = f"region_name = '{REGION}'"
SCHEMA = "region_name string, category string, month_start date, hit boolean"


@pytest.fixture
def study_of(spark, study, input_folder):
    """Return a 2021 study factory taking (region, category, month, hits, misses, unknown outcomes)."""
    single_region_lookup = study.inputs.read("borough_regions").withColumn(
        "region_name", F.lit(REGION)
    )
    inputs = Inputs(spark, input_folder, borough_regions=single_region_lookup)

    def make_study(*outcome_counts) -> StoredStudy:
        searches = [
            (
                region,
                category,
                month if isinstance(month, date) else date(2021, month, 1),
                hit,
            )
            for region, category, month, *counts in outcome_counts
            for hit, count in zip((True, False, None), counts)
            for _ in range(count)
        ]
        searches_df = make_df(SCHEMA, searches).selectExpr(
            "*",
            "regexp_replace(category, ' s[0-9]+', '') object_group",
            "'' object_of_search",
        )
        return StoredStudy(inputs, searches_df, date(2021, 12, 1))

    return make_study


def test_monthly_hit_rates_count_unknown_outcomes_as_misses_and_aggregate_citywide(
    spark, study_of
):
    region_counts = (REGION, "drugs", 10, 1, 1, 2), (REGION, "drugs", 12, 0, 3)
    study = study_of(*region_counts, (None, None, 10, 4))
    series = outcomes.monthly_hit_rate_series(spark, study)
    monthly_rates = [row[2:] for row in rows(series.filter(REGION_FILTER))]
    assert monthly_rates == [(4, 1, 0.25), (0, 0, None), (3, 0, 0)]
    assert rows(series.filter("region_name = 'Citywide'"))[0][2:] == (8, 5, 0.625)


def test_median_hit_rates_are_ranked_and_classified_as_exact_fractions(spark, study_of):
    # The mean of 1/10 and 2/10 equals 3/20, though not in floating point. The citywide drugs rate of
    # 4/40 is exactly 0.05 lower, which still counts as only a slight difference.
    study = study_of(
        (REGION, "drugs", 1, 1, 9),
        (REGION, "drugs", 2, 2, 8, 5),
        (None, "drugs", 2, 1, 19),
        (REGION, "firearms", 3, 3, 17),
        (REGION, "weapons s1", 4, 0, 2),
        (REGION, "weapons s60", 4, 0, 0, 7),
    )
    ranking = outcomes.regional_hit_rate_ranking(spark, study)
    assert [row[1:] for row in rows(ranking.filter(REGION_FILTER))] == [
        ("drugs", 2, 0.15, 1, 0.1, "slightly higher"),
        ("firearms", 1, 0.15, 1, 0.15, "about the same"),
        ("stolen goods", 0, None, None, None, None),
        ("weapons s1", 1, 0.0, 3, 0.0, "about the same"),
        ("weapons s60", 0, None, None, None, None),
    ]


def test_index_trends_are_scale_invariant_and_start_at_first_search(spark, study_of):
    base_counts = {"firearms": 1, "drugs": 3}
    rising_counts = [
        (REGION, category, m, n * m)
        for m in range(1, 13)
        for category, n in base_counts.items()
    ]
    trends = objects.object_index_trends(
        spark, study_of(*rising_counts, (REGION, "weapons s1", 2, 7))
    )
    assert [row[1:] for row in rows(trends.filter(REGION_FILTER).drop("p_value"))] == [
        ("drugs", date(2021, 1, 1), 3, 1.0, "rising", 1),
        ("firearms", date(2021, 1, 1), 1, 1.0, "rising", 2),
        ("stolen goods", None, None, None, "flat", None),
        ("weapons", date(2021, 2, 1), 7, -4.5 / 143, "flat", 3),
    ]


def test_regional_charts_start_in_june_2018_and_exclude_anomalies_from_smoothing(
    spark, study_of
):
    months = [
        date(year, month, 1) for year in range(2018, 2022) for month in range(1, 13)
    ]
    spike, dip = date(2019, 9, 1), date(2020, 4, 1)
    weapons_counts = [
        (REGION, "weapons s1", month, {spike: 90, dip: 0}.get(month, 8))
        for month in months
    ]
    study = study_of(
        *weapons_counts,
        *((REGION, "drugs", month, n) for n, month in enumerate(months)),
    )

    index_series = objects.regional_object_index_series(spark, study).filter(
        "object_group = 'drugs'"
    )
    index_values = rows(
        index_series.filter(REGION_FILTER), "month_start", "index_value"
    )
    assert index_values[:2] == [(date(2018, 6, 1), 1.0), (date(2018, 7, 1), 1.2)]

    curves = rows(anomalies.regional_smooth_curves(spark, study).filter(REGION_FILTER))
    actual = {(name, month): values for _, name, month, _, *values in curves}
    assert len(actual) == 6 * len(months[5:])
    for n, month in enumerate(months[5:], 5):
        # Months differ in length, so a constant monthly increase is only roughly linear in days.
        assert actual["drugs", month] == [None, False, pytest.approx(n, abs=0.07)]
        expected_anomalies = {spike: [82, True, None], dip: [-8, True, None]}
        assert actual["weapons s1", month] == pytest.approx(
            expected_anomalies.get(month, [0, False, 8])
        )


def test_distinct_estimates_are_within_tolerance_beyond_sketch_capacity(spark, study):
    searches = spark.range(300_000).selectExpr(
        "'E09' AS borough_code",
        "make_date(2020 + id % 2, 1, 1) AS month_start",
        "double(id % 99999) AS longitude",
        "0D AS latitude",
    )
    actual = rows(
        places.approx_distinct_locations(
            spark, StoredStudy(study.inputs, searches, None)
        )
    )
    estimates = {row[-1] for row in actual}
    assert estimates != {99_999} and all(abs(n / 99_999 - 1) < 0.05 for n in estimates)
