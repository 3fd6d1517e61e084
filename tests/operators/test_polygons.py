import math
import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from beatlens.operators.joins import BROADCAST_LIMIT_SETTING
from beatlens.operators.spatial import shapes
from beatlens.operators.spatial.containment import (
    AreaIndex,
    Layer,
    Tiling,
    assign_area,
    find_containing_areas,
    geofence,
)
from beatlens.operators.spatial.overlay import find_intersecting_polygons
from beatlens.operators.spatial.projection import project, unproject
from tests.operators.geometry import (
    EDGE_CASE_AREAS,
    make_box,
    make_edges_df,
    holds,
    shapes_intersect,
    make_ring,
    make_star_ring,
)
from tests.support import get_final_plan, make_df, rows, values

# Half-unit spacing puts many points on vertices, on edges, and at the same y as a vertex.
LATTICE = [(x / 2, y / 2) for x, y in product(range(-14, 31), range(-12, 19))]
INVALID_POINTS = [
    (None, 4.0),
    (4.0, None),
    (math.nan, 4.0),
    (4.0, math.inf),
    (-1e300, 4.0),
]
TILINGS = [
    Tiling(*size)
    for size in [(1 / 64, 0.5), (0.07, 0.3), (0.5, 0.5), (1.7, 0.3), (99, 99)]
]


def make_points_df(points):
    return make_df(
        "id int, x double, y double", [(i, *point) for i, point in enumerate(points)]
    )


def find_first_containing_area(areas, point):
    return min(
        (name for name, shape in areas.items() if holds(shape, point)), default=None
    )


@pytest.mark.parametrize("tiling", TILINGS)
def test_assign_area_handles_boundaries_holes_and_invalid_points(tiling):
    points_df = make_points_df(LATTICE + LATTICE[:50] + INVALID_POINTS)
    area_index = AreaIndex.build(
        Layer(make_edges_df(EDGE_CASE_AREAS), ["area"], tiling)
    )
    expected = [
        find_first_containing_area(EDGE_CASE_AREAS, point)
        for point in LATTICE + LATTICE[:50]
    ]
    assert (
        values(assign_area(points_df, area_index, "x", "y"), "area", "id")
        == expected + [None] * 5
    )


def test_assign_area_handles_overlapping_irregular_areas_without_broadcast(settings):
    settings({BROADCAST_LIMIT_SETTING: "0"})
    rng = random.Random(7)
    areas = {
        f"area {i}": [[make_star_ring(rng, 3.0 * i, rng.uniform(-2, 2), 4)]]
        for i in range(5)
    }
    points = [(rng.uniform(-4, 16), rng.uniform(-6, 6)) for _ in range(800)]
    points_df = make_points_df(points)
    area_index = AreaIndex.build(Layer.of(make_edges_df(areas), ["area"]))
    assigned_df = assign_area(points_df, area_index, "x", "y")
    assert values(assigned_df, "area", "id") == [
        find_first_containing_area(areas, point) for point in points
    ]
    assert "SortMergeJoin [strip_x" in get_final_plan(assigned_df)


def test_find_containing_areas_returns_all_matches():
    layer = Layer(make_edges_df(EDGE_CASE_AREAS), ["area"], Tiling(1.7, 0.3))
    result_df = find_containing_areas(
        make_df("x double, y double", LATTICE + INVALID_POINTS), layer
    )
    assert rows(result_df) == sorted(
        (*point, name)
        for point in LATTICE
        for name, shape in EDGE_CASE_AREAS.items()
        if holds(shape, point)
    )


def test_geofence_filters_only_applicable_rows():
    records = [
        (True, 4.0, 4.0),
        (True, 6.0, 6.0),
        (True, None, None),
        (False, None, None),
        (None,),
    ]
    points_df = make_df("roaming boolean, x double, y double", records)
    area_index = AreaIndex.build(Layer.of(make_edges_df(EDGE_CASE_AREAS), ["area"]))
    filtered_df = geofence(points_df, area_index, "x", "y", applies_to=F.col("roaming"))
    assert rows(filtered_df) == [
        (False, None, None),
        (True, 4.0, 4.0),
        (None, None, None),
    ]
    assert "hashpartitioning" not in get_final_plan(filtered_df)
    assert geofence(points_df, area_index, "x", "y").count() == 1


def test_assign_area_returns_null_for_empty_layer():
    points_df = make_points_df([(1.0, 1.0)])
    area_index = AreaIndex.build(Layer.of(make_edges_df({}), ["area"]))
    assert values(assign_area(points_df, area_index, "x", "y"), "area") == [None]


def test_find_intersecting_polygons():
    rng = random.Random(8)
    other_shapes = {
        "in the lake": [[make_box(5.5, 5.5, 6.5, 6.5)]],
        "on the shore": [[make_ring((5, 6), (6, 5.5), (6, 6.5))]],
        "one corner": [[make_box(-1, 8, 0, 9)]],
        "in line but apart": [[make_box(15, 0, 16, 8)]],
        "wholly inside": [[make_box(3.5, 0.2, 4, 0.4)]],
        "around everything": [[make_box(-20, -20, 20, 20)]],
        "a frame": [[make_box(-20, -20, 20, 20), make_box(-19, -19, 19, 19)]],
        "second part inside": [[make_box(30, 30, 31, 31)], [make_box(1.5, 1.5, 2, 2)]],
        "crossing only": [[make_box(3.6, -3, 3.7, 12)]],
    }
    for i in range(25):
        other_shapes[f"star {i}"] = [
            [make_star_ring(rng, rng.uniform(-7, 16), rng.uniform(-6, 10), 2, 7)]
        ]
    left_layer = Layer(make_edges_df(other_shapes, "other"), ["other"], Tiling(2, 1))
    result_df = find_intersecting_polygons(
        left_layer, Layer.of(make_edges_df(EDGE_CASE_AREAS), ["area"])
    )
    assert rows(result_df) == sorted(
        (other, area)
        for other, area in product(other_shapes, EDGE_CASE_AREAS)
        if shapes_intersect(other_shapes[other], EDGE_CASE_AREAS[area])
    )


def test_polygon_metrics():
    metrics_df = shapes.compute_polygon_metrics(
        make_edges_df(EDGE_CASE_AREAS, "name"), ["name"]
    )
    assert rows(metrics_df) == [
        pytest.approx(("a concave", 32, 61 / 6, 4, 8, 0, 14, 8)),
        pytest.approx(("b ring", 56, 4, 4, 0, 0, 8, 8)),
        pytest.approx(("c enclave", 4, 2, 2, 1, 1, 3, 3)),
        pytest.approx(("d islands", 25, (608 / 3 - 30) / 25, 1.6, -6, -5, 14, 8)),
    ]


def test_dissolve_removes_internal_boundaries_and_filled_holes():
    edges_df = make_edges_df(EDGE_CASE_AREAS, "name").withColumn("region", F.lit("all"))
    outline_df = shapes.dissolve(edges_df, ["region"])
    island_perimeter = math.hypot(3, 3) + math.hypot(2, 4) + math.hypot(5, 1)
    assert rows(
        shapes.compute_dissolved_metrics(edges_df, outline_df, "name", ["region"])
    ) == [pytest.approx(("all", 4, 117, -6, -5, 14, 8, 44 + 8 + island_perimeter))]
    points_df = make_points_df(LATTICE)
    inside_df = geofence(
        points_df, AreaIndex.build(Layer.of(outline_df, ["region"])), "x", "y"
    )
    assert rows(inside_df, "x", "y") == [
        p for p in LATTICE if find_first_containing_area(EDGE_CASE_AREAS, p)
    ]


def test_project_handles_known_point_and_invalid_coordinates():
    coordinates = [
        (0.0, 52.6),
        (52.6, 0.0),
        (0.0, 61.1),
        (None, 52.6),
        (math.nan, 52.6),
    ]
    actual = rows(
        project(make_df("longitude double, latitude double", coordinates)), "x", "y"
    )
    assert actual == [
        pytest.approx((535551.77, 302123.49), abs=0.006),
        *[(None, None)] * 4,
    ]


def test_projection_round_trip():
    positions = list(
        product(range(200_000, 600_001, 50_000), range(0, 1_000_001, 100_000))
    )
    round_trip_df = project(
        unproject(make_df("x double, y double", positions)), into=("east", "north")
    )
    assert (
        max(math.hypot(x - e, y - n) for x, y, _, _, e, n in rows(round_trip_df)) < 0.01
    )
