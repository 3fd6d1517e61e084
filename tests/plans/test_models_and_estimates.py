"""Test jobs that have no SQL equivalent against reference calculations and expected invariants."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from beatlens.operators.spatial.projection import project
from beatlens.plans import anomalies, disparity, maps, outcomes, places
from beatlens.plans.study import Study
from beatlens.plans.terms import CATEGORIES, MINORITY_GROUPS, STRATA
from tests.support import make_df, rows


@pytest.fixture(scope="module")
def table(expected):
    return lambda name: expected[name].to_pandas()


def fit_local_regression(x, y, x0: float, radius: float) -> float:
    distance = np.abs(x - x0)
    weights = np.where(distance < radius, (1 - (distance / radius) ** 3) ** 3, 0)
    return np.polyfit(x - x0, y, 2, w=np.sqrt(weights))[-1]


def one_hot_encode(data: pd.DataFrame, factors: dict) -> pd.DataFrame:
    terms = {
        level: data[name] == level
        for name, levels in factors.items()
        for level in levels[1:]
    }
    return pd.DataFrame({"intercept": True, **terms}).astype(float)


@pytest.mark.parametrize(
    ("job", "counted", "period", "cycle"),
    [
        (anomalies.monthly_anomalies, "monthly_search_series", "month_start", 12),
        (anomalies.weekly_region_anomalies, "weekly_region_counts", "week_start", 13),
    ],
)
def test_anomalies_are_consistent_with_decomposition(
    spark, study, table, job, counted, period, cycle
):
    actual = job(spark, study).toPandas().sort_values(["region_name", period])
    counts = table(counted).sort_values(["region_name", period])
    assert list(actual.observed) == list(counts.searches)
    for _, series in actual.groupby("region_name"):
        assert np.allclose(
            series.season + series.trend + series.remainder, series.observed
        )
        assert list(series.season[cycle:]) == list(series.season[:-cycle])
        q1, q3 = series.remainder.quantile([0.25, 0.75])
        assert np.allclose(series.lower_fence, q1 - 3 * (q3 - q1))
        assert np.allclose(series.upper_fence, q3 + 3 * (q3 - q1))
        is_outlier = ~series.remainder.between(series.lower_fence, series.upper_fence)
        assert is_outlier[series.anomaly].all()
        assert series.anomaly.sum() == min(is_outlier.sum(), len(series) // 5)


def test_spike_is_flagged_and_excluded_from_curves(spark, study):
    spike_records = study.records.where(
        "searched_at BETWEEN '2020-02-03' AND '2020-02-26'"
    )
    copies = spike_records.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(400)))
    ).drop("copy")
    spike_study = Study(study.inputs, study.records.union(copies))
    in_february = "month_start = '2020-02-01'"
    flags = anomalies.monthly_anomalies(spark, spike_study).where(in_february)
    assert rows(flags, "anomaly") == [(True,)] * 13
    summary = anomalies.weapons_anomaly_summary(spark, spike_study).where(in_february)
    assert (
        rows(summary, "anomaly_kind", "timing", "top_spike")
        == [("high", "past", True)] * 2
    )

    curves = anomalies.weapons_curves_without_anomalies(spark, spike_study)
    assert rows(curves.where(in_february), "left_out", "smooth") == [(True, None)] * 2
    for _, inliers in curves.where("NOT left_out").toPandas().groupby("category"):
        days = np.array([month.toordinal() for month in inliers.month_start], float)
        radii = [np.sort(np.abs(days - day))[3 * len(days) // 4 - 1] for day in days]
        expected = [
            fit_local_regression(days, inliers.observed, *window)
            for window in zip(days, radii)
        ]
        assert list(inliers.smooth) == pytest.approx(expected)


def test_regions_are_analysed_independently(spark, study):
    regional = anomalies.regional_weapons_anomalies(spark, study)
    in_region = F.col("region_name") == regional.first().region_name
    region_searches = (
        study.searches("region_name")
        .where(in_region)
        .withColumn("outcome", F.lit("arrest"))
    )
    region_study = Study(study.inputs, region_searches.select(*study.records.columns))
    expected = rows(anomalies.weapons_anomaly_summary(spark, region_study))
    assert rows(regional.where(in_region).drop("region_name")) == expected


def test_trend_features(spark, study, table):
    components = (
        anomalies.monthly_anomalies(spark, study).toPandas().sort_values("month_start")
    )
    counts = table("monthly_search_series").sort_values("month_start")
    for region, *features, trend_label in rows(anomalies.trend_features(spark, study)):
        regional = components[components.region_name == region]
        series = counts[counts.region_name == region]
        strength = max(
            0,
            1 - regional.remainder.var() / (regional.trend + regional.remainder).var(),
        )
        steps = np.arange(len(regional)) - (len(regional) - 1) / 2
        linearity = regional.trend @ steps / np.linalg.norm(steps)
        change = series.rolling_difference.iloc[-1]
        growth = series.relative_change[-24:].median()
        assert features == pytest.approx(
            [strength, linearity, change, growth, 12 * growth]
        )
        agreement = "consistent" if change * linearity > 0 else "contrary"
        assert trend_label == (agreement if strength > 0.5 else "no trend")


def test_volume_hit_rate_curve(spark, study, table):
    weeks = table("weekly_volume_hit_rates")
    actual = rows(outcomes.volume_yield_curve(spark, study))
    weeks_per_volume = weeks.groupby(["category", "searches"]).size()
    assert {row[:2]: row[2] for row in actual} == dict(weeks_per_volume)
    for category, volume, _, fitted, lower, upper in actual:
        category_weeks = weeks[weeks.category == category]
        radius = 2 * np.abs(category_weeks.searches - volume).max()
        assert fitted == pytest.approx(
            fit_local_regression(
                category_weeks.searches, category_weeks.hit_rate, volume, radius
            )
        )
        assert lower < fitted and upper - fitted == pytest.approx(fitted - lower)


def test_log_rate_model_and_dominant_terms(spark, study, table):
    regional = table("regional_disparity_rates").query("region_name != 'Citywide'")
    rates = pd.concat(
        [regional, table("disparity_rates").assign(region_name="Citywide")]
    )
    fits = (
        disparity.log_rate_model(spark, study)
        .toPandas()
        .set_index(["region_name", "term"])
    )
    dominant_by_region = {
        row[0]: row[1:4] for row in rows(disparity.dominant_rate_terms(spark, study))
    }
    for region, strata in rates.query("search_rate > 0").groupby("region_name"):
        design = one_hot_encode(strata, STRATA)
        estimates, (rss,), *_ = np.linalg.lstsq(design, np.log(strata.search_rate))
        std_errors = np.sqrt(
            rss / (len(strata) - 8) * np.linalg.inv(design.T @ design).diagonal()
        )
        fit = fits.loc[region].loc[design.columns]
        assert set(fit.strata) == {len(strata)}
        assert np.allclose(fit.estimate, estimates) and np.allclose(
            fit.std_error, std_errors
        )

        largest = fit.estimate[MINORITY_GROUPS].max()
        dominant_terms = (
            fit[1:]
            .query("estimate > 0 and estimate > @largest and p_value < 0.05")
            .index
        )
        assert dominant_by_region[region] == (
            pytest.approx(largest),
            len(dominant_terms),
            "male" in dominant_terms,
        )


def test_adjacent_age_bands_are_merged_into_one_label():
    expected_labels = {
        "25-34 male 10-17 18-24": "under 35",
        "18-24 10-17": "under 25",
        "18-24 25-34": "18-34",
        "25-34 10-17": "10-17 and 25-34",
        "18-24": "18-24",
        "male": None,
    }
    terms = [(key, term, 2.0, 0.0) for key in expected_labels for term in key.split()]
    terms += [(key, "Black", 1.0, 0.0) for key in expected_labels]
    fits = make_df(
        "region_name string, term string, estimate double, p_value double", terms
    )
    descriptions = disparity.describe_dominant_terms(fits)
    assert dict(rows(descriptions, "region_name", "dominant_ages")) == expected_labels


def test_outcome_odds_maximise_likelihood(spark, study, table):
    factors = {**STRATA, "category": CATEGORIES}
    searches = (
        table("prepare_searches").rename(columns={"gender": "sex"}).dropna(subset="hit")
    )
    searches = searches[searches[list(factors)].isin(factors).all(axis=1)]
    searches = searches[searches.search_type != "Vehicle search"]
    design = one_hot_encode(searches, factors)
    hits = searches.hit.astype(float)
    fit = (
        outcomes.outcome_odds_model(spark, study)
        .toPandas()
        .set_index("term")
        .loc[design.columns]
    )
    probabilities = 1 / (1 + np.exp(-design @ np.log(fit.odds_ratio)))
    assert np.allclose((hits - probabilities) @ design, 0, atol=1e-6)
    assert list(fit.searches) == list(design.sum())
    assert (
        list(fit.hits) == list(hits @ design) == pytest.approx(list(fit.expected_hits))
    )


def test_grid_cells(spark, study, table):
    cells = maps.hex_grid_cells(spark, study)
    reprojected = project(cells, into=("east", "north")).toPandas()
    assert (
        np.hypot(
            reprojected.x - reprojected.east, reprojected.y - reprojected.north
        ).max()
        < 0.01
    )
    grids = {
        250: "kernel_density_surface",
        750: "city_hotspots",
        1000: "hex_counts_latest_month",
    }
    for size, name in grids.items():
        actual = reprojected[reprojected.cell_size == size]
        expected = table(name)
        assert sorted(zip(actual.q, actual.r)) == sorted(zip(expected.q, expected.r))


def test_clipped_cells_preserve_city_area_and_centroid(spark, study, table):
    cells = maps.clip_grid_to_city(spark, study).toPandas()
    shapes = table("area_shape_metrics")
    city = shapes[shapes.area_code.isin(table("city_boroughs").borough_code)]
    assert cells.inside_m2.between(0, 750**2 * math.sqrt(3) / 2 + 1e-3).all()
    assert cells.inside_m2.sum() == pytest.approx(city.area_m2.sum(), abs=1)
    for axis in ("centroid_x", "centroid_y"):
        moment = (cells.inside_m2 * cells[axis]).sum()
        assert moment == pytest.approx(city.area_m2 @ city[axis], rel=1e-9)


def test_approx_distinct_locations_are_within_tolerance(spark, study, table):
    located = table("locate_searches").dropna(subset="borough_code")
    located = located.assign(year=located.searched_at.dt.year.astype(str))
    located = pd.concat([located, located.assign(year="all")])
    located = pd.concat([located, located.assign(borough_code="Citywide")])
    actual = rows(places.approx_distinct_locations(spark, study))
    for row, (key, group) in zip(
        actual, located.groupby(["borough_code", "year"]), strict=True
    ):
        exact_count = len(set(zip(group.longitude, group.latitude)))
        assert row == (*key, len(group), pytest.approx(exact_count, rel=0.05, abs=2))


def test_duplicate_records_do_not_change_distinct_estimates(spark, study, monkeypatch):
    monkeypatch.setattr(places, "SKETCH_BITS", 5)
    duplicated_study = Study(
        study.inputs, study.records.union(study.records).repartition(5)
    )
    baseline, with_duplicates = (
        places.approx_distinct_locations(spark, data)
        for data in (study, duplicated_study)
    )
    assert rows(baseline.drop("searches")) == rows(with_duplicates.drop("searches"))


def test_approx_ward_week_quantiles_are_within_tolerance(spark, study, table):
    searches = table("placed_searches")
    weeks = [day.isocalendar()[:2] for day in searches.utc_day]
    counts = (
        searches.assign(week=weeks).groupby(["category", "ward_code", "week"]).size()
    )
    actual = rows(places.approx_ward_week_quantiles(spark, study))
    assert [row[0] for row in actual] == list(CATEGORIES)
    for category, ward_weeks, max_count, *estimates in actual:
        category_counts = counts[category]
        assert (ward_weeks, max_count) == (len(category_counts), category_counts.max())
        for quantile, estimate in zip((0.025, 0.5, 0.975), estimates):
            assert (
                (category_counts < estimate).mean() - 0.005
                <= quantile
                <= (category_counts <= estimate).mean() + 0.005
            )
