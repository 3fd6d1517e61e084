import math
import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from beatlens.functions.hexagons import offsets_within
from beatlens.operators.spatial import hexgrid, hotspots, proximity, zones
from tests.operators.geometry import (
    make_box,
    compute_cell_centre,
    clip,
    make_edges_df,
    make_hexagon,
    compute_moments,
    make_ring,
    make_star_ring,
)
from tests.support import get_final_plan, make_df, rows, values

CELL_SIZE = 10.0
NEARBY_CELLS = list(product(range(-14, 15), range(-10, 11)))
# The sliver polygon's short edge lies along this cell's eastern edge, so the overlap has zero area.
TOUCHED_CELL = (-12, 8)


@pytest.fixture(scope="module")
def areas():
    rng = random.Random(9)
    return {
        "lakeland": [
            [make_star_ring(rng, 3, -4, 70), make_star_ring(rng, 4, -3, 22, 9)]
        ],
        "speck and sliver": [
            [make_box(80.5, 1, 81, 2)],
            [make_ring((-75, 71), (72, 79), (-75, 71.2))],
        ],
        "west": [[make_box(-93, -31, -81.3, 12)]],
        "next door": [[make_box(-81.3, -31, -72, 12)[::-1]]],
    }


@pytest.fixture(scope="module")
def remainders(areas):
    """Return the clipped area and moments of each cell that overlaps an area."""
    moments_by_cell = {
        cell: sum(
            np.array(compute_moments(clip(ring, make_hexagon(*cell, CELL_SIZE))))
            * (-1 if ring_index else 1)
            for shape in areas.values()
            for polygon in shape
            for ring_index, ring in enumerate(polygon)
        )
        for cell in NEARBY_CELLS
    }
    return {
        cell: moments for cell, moments in moments_by_cell.items() if moments[0] > 1e-9
    }


def generate_points(seed: int, count: int, std_dev: float) -> list[tuple[float, float]]:
    rng = random.Random(seed)
    return [(rng.gauss(0, std_dev), rng.gauss(0, std_dev)) for _ in range(count)]


def make_grid_df(cells):
    return make_df(
        "q int, r int, x double, y double",
        [(*c, *compute_cell_centre(*c, CELL_SIZE)) for c in cells],
    )


def test_hex_grid_contains_exactly_the_intersecting_cells(areas, remainders):
    cells = rows(hexgrid.build_hex_grid(make_edges_df(areas), CELL_SIZE), "q", "r")
    assert cells == [TOUCHED_CELL, *sorted(remainders)]


def test_clip_grid_matches_per_ring_clipping(areas, remainders):
    touched_row, *clipped_rows = rows(
        hexgrid.clip_grid(make_edges_df(areas), "area", CELL_SIZE)
    )
    assert touched_row == (*TOUCHED_CELL, 0, None, None)
    assert clipped_rows == [
        pytest.approx((*cell, area, x / area, y / area), abs=1e-5)
        for cell, (area, x, y) in sorted(remainders.items())
    ]


def test_assign_hex_cell_uses_nearest_centre_and_breaks_ties_by_lowest_key():
    points = generate_points(10, 400, 20) + [(5.0, 0.0), (-5.0, 1.0), (0.0, 0.0)]
    assert rows(
        hexgrid.assign_hex_cell(make_df("x double, y double", points), CELL_SIZE)
    ) == [
        (
            *point,
            *min(
                NEARBY_CELLS,
                key=lambda cell: math.dist(
                    point, compute_cell_centre(*cell, CELL_SIZE)
                ),
            ),
        )
        for point in sorted(points)
    ]


def test_hex_counts_keep_empty_cells():
    points_df = make_df(
        "x double, y double", [(1.0, 1.0), (1.0, 1.0), (99.0, 0.0), (None, None)]
    )
    counts_df = hexgrid.count_points_per_cell(
        points_df, make_grid_df([(0, 0), (1, 0)]), CELL_SIZE
    )
    assert values(counts_df, "n", "q") == [2, 0]


@pytest.mark.parametrize("bandwidth", [4.0, 15.0, 33.0])
def test_kernel_density_sums_all_points_within_bandwidth(bandwidth):
    points = generate_points(11, 200, 15) + [(3.0, 3.0)] * 100
    cells = offsets_within(5)
    points_df = make_df("x double, y double", [*points, (None, 1.0), (math.nan, 1.0)])
    density_df = hotspots.kernel_density(
        points_df, make_grid_df(cells), CELL_SIZE, bandwidth
    )

    def compute_density(cell):
        distances = (
            math.dist(point, compute_cell_centre(*cell, CELL_SIZE)) / bandwidth
            for point in points
        )
        return sum((1 - d * d) ** 2 for d in distances if d < 1)

    assert rows(density_df, "q", "r", "density") == [
        pytest.approx((*c, compute_density(c))) for c in cells
    ]


def test_getis_ord():
    first_ring = offsets_within(1)
    peak_cells = [
        ("peak", *c, 10 if c == (0, 0) else 4 * (c in first_ring))
        for c in offsets_within(2)
    ]
    uniform_cells = [("level", *cell, 3) for cell in offsets_within(2)]
    small_grid_cells = [("tiny", *cell, abs(cell[0])) for cell in first_ring]
    cells_df = make_df(
        "map string, q int, r int, n int", peak_cells + uniform_cells + small_grid_cells
    )

    def get_centre_scores(**options):
        scores_df = hotspots.getis_ord(cells_df, "n", ["map"], **options)
        return rows(scores_df.filter("q = 0 AND r = 0"), "map", "z_score", "p_value")

    assert get_centre_scores() == [
        ("level", None, None),
        pytest.approx(("peak", 3.726999, 0.000194), abs=1e-6),
        ("tiny", None, None),
    ]
    assert get_centre_scores(p_adjust="bonferroni")[1][2] == pytest.approx(
        7 * 0.000194, abs=1e-5
    )


def test_synthetic_clusters_are_detected_and_labelled_once():
    cluster_points = [(x - 40, y) for x, y in generate_points(12, 300, 4)] + [
        (50.0, 35.0)
    ] * 200
    points_df = make_df(
        "x double, y double", cluster_points + generate_points(13, 300, 60)
    )
    cells_df = hotspots.detect_hotspots(
        points_df, make_grid_df(NEARBY_CELLS), CELL_SIZE
    )
    places_df = make_df(
        "id int, name string, x double, y double",
        [(1, "West", -45.0, 0.0), (2, "East", 55.0, 30.0), (3, "Quiet", 0.0, -80.0)],
    )
    labelled_df = hotspots.label_hotspots(cells_df, places_df, "id", "name")
    assert rows(labelled_df, "label", "q", "r") == [
        ("1st. West", -4, 0),
        ("2nd. East", 3, 4),
    ]


def test_nearest_feature_has_no_distance_limit():
    sites = generate_points(14, 60, 5) + [
        (900.0, 900.0),
        (1.0, 1.0),
        (1.0, 1.0),
        (40.0, 2.0),
        (40.0, -2.0),
    ]
    points = (
        generate_points(15, 200, 30) + [(1.0, 1.0)] * 3 + [(40.0, 0.0), (-1e5, 3e4)]
    )
    features_df = make_df(
        "id int, x double, y double", [(i, *site) for i, site in enumerate(sites)]
    )
    result_df = proximity.join_nearest_feature(
        make_df("x double, y double", [*points, (None, 0.0)]), features_df, "id"
    )
    expected = [
        (*point, *min((math.dist(point, site), i) for i, site in enumerate(sites)))
        for point in sorted(points)
    ]
    assert rows(result_df, "x", "y", "distance", "id") == [
        *map(pytest.approx, expected),
        (None, 0.0, None, None),
    ]


@pytest.mark.parametrize("cluster_radius", [100, 5, 0.001])
def test_nearest_candidates_are_bounded_for_clustered_features(cluster_radius):
    sites = generate_points(17, 600, cluster_radius)
    points = generate_points(18, 3000, 100)
    pairs_df = proximity.find_nearest_candidates(
        *(make_df("x double, y double", p) for p in (points, sites))
    )
    candidates = {}
    for x, y, candidate in rows(
        pairs_df.selectExpr("x", "y", "array(other.x, other.y)")
    ):
        candidates.setdefault((x, y), []).append(tuple(candidate))
    assert max(map(len, candidates.values())) <= proximity.MAX_CANDIDATES
    for point in points:
        assert (
            sites[np.hypot(*(np.array(sites) - point).T).argmin()] in candidates[point]
        )


@pytest.mark.parametrize(
    ("sites", "expected"), [([], (None, None)), ([(7, 30.0, 40.0)], (7, 50))]
)
def test_nearest_feature_with_zero_or_one_feature(sites, expected):
    points_df = make_df("x double, y double", [(0.0, 0.0)])
    result_df = proximity.join_nearest_feature(
        points_df, make_df("id int, x double, y double", sites), "id"
    )
    assert rows(result_df, "id", "distance") == [expected]


def test_find_neighbors_within_radius():
    points = generate_points(16, 80, 10) + [(0.0, 0.0), (3.0, 4.0)]
    points_df = make_df(
        "id int, x double, y double", [(i, *point) for i, point in enumerate(points)]
    )
    pairs_df = proximity.find_neighbors_within_radius(
        points_df, ["id"], 5.0, include_self=False
    )
    assert rows(pairs_df, "id", "neighbour_id") == [
        (i, j)
        for i, j in product(range(len(points)), repeat=2)
        if i != j and math.dist(points[i], points[j]) <= 5
    ]
    assert "NestedLoop" not in get_final_plan(pairs_df)


def flood_fill(cells: set) -> dict:
    zone_by_cell = {}
    for start in sorted(cells):
        stack = [start]
        while stack:
            q, r = cell = stack.pop()
            if cell in cells and cell not in zone_by_cell:
                zone_by_cell[cell] = start
                stack += [(q + dq, r + dr) for dq, dr in offsets_within(1)]
    return zone_by_cell


@pytest.mark.parametrize("block_bits", [2, 8])
def test_connected_zones_span_block_boundaries(block_bits):
    rng = random.Random(17)
    even_row_cells = {(q, r) for q in range(-150, 150) for r in range(0, 10, 2)}
    maps = {
        "patchy": {
            cell for cell in product(range(-20, 20), repeat=2) if rng.random() < 0.45
        },
        "snake": even_row_cells | {(149, 1), (-150, 3), (149, 5), (-150, 7)},
        None: {(0, 0), (1, 1), (2, 0)},
    }
    cells_df = make_df(
        "map string, q int, r int", [(name, *c) for name in maps for c in maps[name]]
    )
    actual = rows(zones.label_connected_zones(cells_df, ["map"], block_bits))
    for name, cells in maps.items():
        assert {row[1:3]: row[3:] for row in actual if row[0] == name} == flood_fill(
            cells
        )


def test_connected_zones_with_isolated_cells_and_empty_input():
    cells_df = make_df("q int, r int", [(0, 0), (5, -5)])
    assert rows(zones.label_connected_zones(cells_df)) == [(0, 0, 0, 0), (5, -5, 5, -5)]
    assert zones.label_connected_zones(cells_df.filter(F.lit(False))).isEmpty()
