"""Spatial clustering of searches: density surfaces, hotspot detection and labelling."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatlens.operators.aggregation import count_by
from beatlens.operators.joins import join_group_summary, cross_join_levels
from beatlens.operators.spatial.hexgrid import CELL_KEY, count_points_per_cell
from beatlens.operators.spatial.hotspots import (
    detect_hotspots,
    kernel_density,
    label_hotspots,
)
from beatlens.operators.spatial.projection import project
from beatlens.operators.spatial.proximity import join_nearest_feature
from beatlens.operators.spatial.zones import label_connected_zones
from beatlens.plans.geography import BOROUGH, REGION
from beatlens.plans.lookups import station_places
from beatlens.plans.maps import HOTSPOT_CELLS, OVERVIEW_CELLS, STREET_CELLS
from beatlens.plans.records import COORDINATE_COLUMNS
from beatlens.plans.study import StudySource, Study, count_searches
from beatlens.plans.terms import CATEGORIES
from beatlens.runtime import run_concurrently, materialize, once

CITY_HOTSPOTS_NAMED = 12
REGION_HOTSPOTS_NAMED = 10
REGION_HOTSPOT_PERCENTILE = 0.5
LABEL_COLUMNS = (
    "hotspot_number",
    *CELL_KEY,
    "density",
    "station_id",
    "place_name",
    "label",
)


def nearest_station(spark: SparkSession, data: StudySource) -> DataFrame:
    """Join each search location in the city to its nearest station."""
    study = Study.open(spark, data)
    locations, stations = run_concurrently(
        spark,
        lambda: materialize(count_searches_by_location(study.searches(BOROUGH))),
        lambda: get_station_points(study),
    )
    joined = join_nearest_feature(locations, stations, "station_id")
    return joined.drop("x", "y").withColumnRenamed("distance", "distance_m")


def hex_counts_latest_month(spark: SparkSession, data: StudySource) -> DataFrame:
    """Count the latest month's searches per 1 km hex cell for the monthly map."""
    study = Study.open(spark, data)
    searches, grid = run_concurrently(
        spark,
        lambda: study.last_month_searches(BOROUGH),
        lambda: study.geography.city_grid(OVERVIEW_CELLS),
    )
    locations = count_searches_by_location(searches)
    cells = count_points_per_cell(
        locations, grid, OVERVIEW_CELLS, weight="searches", into="searches"
    )
    return cells.drop("x", "y")


def kernel_density_surface(spark: SparkSession, data: StudySource) -> DataFrame:
    """Estimate the kernel density of report-year searches on a street-scale city grid."""
    study = Study.open(spark, data)
    searches, grid = _load_searches_and_grid(
        study, study.geography.city_grid, STREET_CELLS
    )
    surface = kernel_density(
        count_searches_by_location(searches), grid, STREET_CELLS, weight="searches"
    )
    return surface.select(*CELL_KEY, "density")


def city_hotspots(spark: SparkSession, data: StudySource) -> DataFrame:
    """Return each cell's search count, density and Gi* score, flagging significant hotspots."""
    return _select_report_columns(_city_hotspot_cells(Study.open(spark, data)))


def hotspots_by_category(spark: SparkSession, data: StudySource) -> DataFrame:
    """Detect hotspots separately for each of the five main search categories."""
    study = Study.open(spark, data)
    searches, grid = _load_searches_and_grid(
        study, study.geography.city_grid, HOTSPOT_CELLS
    )
    locations = count_searches_by_location(
        searches.dropna(subset=["category"]), "category"
    )
    grids = cross_join_levels(grid, category=CATEGORIES)
    cells = detect_hotspots(
        locations, grids, HOTSPOT_CELLS, ["category"], weight="searches"
    )
    return _select_report_columns(cells, "category")


def regional_hotspots(spark: SparkSession, data: StudySource) -> DataFrame:
    """Detect street-scale hotspots in each region, relative to that region's baseline."""
    return _select_report_columns(
        _region_hotspot_cells(Study.open(spark, data)), REGION
    )


def label_city_hotspots(spark: SparkSession, data: StudySource) -> DataFrame:
    """Label the city's top 12 hotspots by nearest station."""
    study = Study.open(spark, data)
    labelled = label_hotspots(
        _city_hotspot_cells(study),
        get_station_points(study),
        "station_id",
        "place_name",
        k=CITY_HOTSPOTS_NAMED,
    )
    return labelled.select(*LABEL_COLUMNS)


def label_regional_hotspots(spark: SparkSession, data: StudySource) -> DataFrame:
    """Label each region's top 10 hotspots by nearest station."""
    study = Study.open(spark, data)
    labelled = label_hotspots(
        _region_hotspot_cells(study),
        get_station_points(study),
        "station_id",
        "place_name",
        by=[REGION],
        k=REGION_HOTSPOTS_NAMED,
        min_percentile=REGION_HOTSPOT_PERCENTILE,
    )
    return labelled.select(REGION, *LABEL_COLUMNS)


def hotspot_zones(spark: SparkSession, data: StudySource) -> DataFrame:
    """Merge each region's adjacent hotspot cells into zones and aggregate searches per zone."""
    cells = _region_hotspot_cells(Study.open(spark, data))
    zones = (
        label_connected_zones(cells.filter("significant"), [REGION])
        .groupBy(REGION, "zone_q", "zone_r")
        .agg(
            F.count("*").alias("cells"),
            F.sum("events").alias("searches"),
            F.max("density").alias("peak_density"),
        )
    )
    region_totals = count_by(cells, [REGION], "region_searches", weight="events")
    share = F.try_divide("searches", "region_searches")
    return join_group_summary(zones, region_totals, [REGION]).select(
        *zones.columns, share.alias("share")
    )


def _load_searches_and_grid(
    study: Study, build_grid: Callable[[int], DataFrame], size: int
) -> list[DataFrame]:
    return run_concurrently(
        study.spark, lambda: study.year_searches(BOROUGH), lambda: build_grid(size)
    )


def count_searches_by_location(searches: DataFrame, *keys: str) -> DataFrame:
    """Count searches per city location before projecting, to avoid projecting duplicate points."""
    city_searches = searches.filter(F.col(BOROUGH).isNotNull())
    return project(count_searches(city_searches, *COORDINATE_COLUMNS, *keys))


def get_station_points(study: Study) -> DataFrame:
    """Return stations with their place names and projected coordinates in metres."""
    return project(station_places(study)).drop(*COORDINATE_COLUMNS)


@once
def _city_hotspot_cells(study: Study) -> DataFrame:
    searches, grid = _load_searches_and_grid(
        study, study.geography.city_grid, HOTSPOT_CELLS
    )
    return detect_hotspots(
        count_searches_by_location(searches), grid, HOTSPOT_CELLS, weight="searches"
    )


@once
def _region_hotspot_cells(study: Study) -> DataFrame:
    searches, grids = _load_searches_and_grid(
        study, study.geography.region_grids, STREET_CELLS
    )
    return detect_hotspots(
        count_searches_by_location(searches),
        grids,
        STREET_CELLS,
        [REGION],
        weight="searches",
    )


def _select_report_columns(cells: DataFrame, *keys: str) -> DataFrame:
    searches = F.col("events").alias("searches")
    return cells.select(
        *keys, *CELL_KEY, searches, "density", "z_score", "p_value", "significant"
    )
