"""The city's boroughs, police regions, wards and neighbourhoods."""

from collections.abc import Collection
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatlens.operators.joins import join_dimension, build_level_table
from beatlens.operators.spatial.containment import (
    AreaIndex,
    Layer,
    Tiling,
    build_strip_index,
)
from beatlens.operators.spatial.hexgrid import build_hex_grid
from beatlens.operators.spatial.overlay import find_intersecting_polygons
from beatlens.operators.spatial.projection import project_edges
from beatlens.operators.spatial.shapes import extract_edges
from beatlens.plans.terms import CITYWIDE
from beatlens.runtime import run_concurrently, once
from beatlens.sources.geojson import parse_shape
from beatlens.sources.inputs import Inputs
from beatlens.sources.shelf import TableBuilder, TableCache

CITY_CODE_PREFIX = "E09"

# Area columns assigned to each search. Requesting the region also adds the borough.
BOROUGH, REGION = "borough_code", "region_name"
WARD = "ward_code"
NEIGHBOURHOOD = "neighbourhood_code"
ALL_AREA_LEVELS = (REGION, WARD, NEIGHBOURHOOD)

# Tile sizes in degrees: about 500 by 200 metres for overlays, and 35 by 55 for spatial indexes.
JOIN_TILES = Tiling(1 / 128, 1 / 512)
INDEX_TILES = Tiling(1 / 2048, 1 / 2048)
AREA_LEVEL_SOURCES = {
    BOROUGH: ("area_boundaries",),
    REGION: ("area_boundaries", "borough_regions"),
    WARD: ("area_boundaries", "ward_lookup"),
    NEIGHBOURHOOD: ("area_boundaries",),
}


class Geography:
    """Area layers and their derived tables, built lazily and cached in ``shelf``.

    Pass ``shapes`` to use already parsed layers instead of the ``area_boundaries`` input.
    """

    def __init__(
        self,
        inputs: Inputs,
        shapes: DataFrame | None = None,
        shelf: TableCache | None = None,
    ):
        self._inputs = inputs
        self._shapes = shapes
        self._shelf = shelf or TableCache()
        # Extract edges directly from the inputs so index builds don't block on area table writes.
        self._source = self if shelf is None else Geography(inputs, shapes)

    @property
    def borough_regions(self) -> DataFrame:
        return self._copy("borough_regions")

    @property
    def boroughs(self) -> DataFrame:
        """The boroughs that make up the city."""
        return self._areas("borough").filter(_is_in_city())

    @property
    def wards(self) -> DataFrame:
        """The wards that the lookup maps to a city borough, joined to that borough."""
        ward_lookup = self._copy("ward_lookup").filter(_is_in_city()).drop("ward_name")
        return join_dimension(
            self._areas("ward"), ward_lookup, [WARD], matched_only=True
        )

    @property
    def neighbourhoods(self) -> DataFrame:
        """All neighbourhoods, including those outside the city."""
        return self._areas("neighbourhood")

    @property
    def regions(self) -> DataFrame:
        """The names of the police regions with at least one borough."""
        return self.with_region(self.boroughs).select(REGION).dropna().distinct()

    @property
    def regions_and_city(self) -> DataFrame:
        return self.regions.union(
            build_level_table(self._inputs.spark, region_name=[CITYWIDE])
        )

    def scope(self, *by: str) -> DataFrame:
        """Return the reporting areas: each region if ``by`` includes ``REGION``, else the city."""
        return self.regions if REGION in by else build_level_table(self._inputs.spark)

    def with_region(self, areas: DataFrame) -> DataFrame:
        """Join the region on ``borough_name``. Unmatched boroughs get a null region."""
        return join_dimension(areas, self.borough_regions, ["borough_name"])

    @once
    def layer(self, area_level: str) -> Layer:
        """Return the polygon layer, in degrees, used to assign ``area_level`` to searches."""
        source = self._source
        if area_level == REGION:
            areas = source.with_region(source.boroughs)
            keys = [BOROUGH, REGION]
        elif area_level == BOROUGH:
            areas, keys = source.boroughs, [BOROUGH]
        elif area_level == WARD:
            areas, keys = source.wards, [WARD]
        elif area_level == NEIGHBOURHOOD:
            areas = source.neighbourhoods
            keys = [NEIGHBOURHOOD]
        else:
            raise ValueError(f"searches cannot be placed by {area_level!r}")
        return Layer(extract_edges(areas, keys), keys, JOIN_TILES)

    @once
    def index(self, area_level: str) -> AreaIndex:
        """Return the spatial index for point-in-polygon lookups at ``area_level``."""
        strips = self._derived(
            "index",
            area_level,
            lambda: build_strip_index(
                replace(self.layer(area_level), tiling=INDEX_TILES)
            ),
        )
        return AreaIndex.of(strips, INDEX_TILES)

    def edges_in_metres(self, area_level: str) -> DataFrame:
        return self._derived(
            "metre_edges",
            area_level,
            lambda: project_edges(self.layer(area_level).edges),
        )

    def neighbourhoods_meeting(self, area_level: str) -> DataFrame:
        """Return intersecting neighbourhood-borough pairs with the keys of ``area_level``."""

        def build_overlay() -> DataFrame:
            layer_loaders = (
                partial(self._stored_layer, level)
                for level in (NEIGHBOURHOOD, area_level)
            )
            return find_intersecting_polygons(
                *run_concurrently(self._inputs.spark, *layer_loaders)
            )

        return self._derived("neighbourhoods", area_level, build_overlay)

    @property
    def city_neighbourhoods(self) -> DataFrame:
        """The codes of the neighbourhoods that intersect the city."""
        return self.neighbourhoods_meeting(BOROUGH).select(NEIGHBOURHOOD).distinct()

    def city_grid(self, cell_size: int) -> DataFrame:
        """Return the hex cells that intersect the city."""
        return self._derived(
            f"grid_{cell_size}",
            BOROUGH,
            lambda: build_hex_grid(self.edges_in_metres(BOROUGH), cell_size),
        )

    def region_grids(self, cell_size: int) -> DataFrame:
        """Return each region's hex cells. A boundary cell belongs to every region it intersects."""

        def build_grids() -> DataFrame:
            edges = self.edges_in_metres(REGION).filter(F.col(REGION).isNotNull())
            return build_hex_grid(edges, cell_size, [REGION])

        return self._derived(f"grid_{cell_size}", REGION, build_grids)

    def _stored_layer(self, area_level: str) -> Layer:
        layer = self.layer(area_level)
        return replace(
            layer, edges=self._derived("edges", area_level, lambda: layer.edges)
        )

    def _derived(
        self, table_prefix: str, area_level: str, builder: TableBuilder
    ) -> DataFrame:
        return self._shelf.get(
            f"maps/{table_prefix}_by_{area_level}",
            AREA_LEVEL_SOURCES[area_level],
            builder,
            costly=True,
        )

    def _copy(self, table_name: str) -> DataFrame:
        return self._shelf.get(
            table_name, [table_name], lambda: self._inputs.read(table_name)
        )

    def _areas(self, layer_name: str) -> DataFrame:
        """Return the code, name and ``shape`` of a layer's areas, inside or outside the city."""

        def parse_areas() -> DataFrame:
            areas = self._shapes
            if areas is None:
                boundaries = self._inputs.read("area_boundaries")
                areas = boundaries.withColumn("shape", parse_shape("geojson"))
            alias_exprs = (
                f"area_code AS {layer_name}_code",
                f"area_name AS {layer_name}_name",
            )
            return areas.filter(F.col("layer_name") == layer_name).selectExpr(
                *alias_exprs, "shape"
            )

        return self._shelf.get(f"maps/{layer_name}s", ["area_boundaries"], parse_areas)


def get_city_boundary_level(places: Collection[str]) -> str:
    """Return the area level that defines the city boundary.

    The region layer includes every borough, so it is reused when already requested.
    """
    return REGION if REGION in places else BOROUGH


def _is_in_city() -> Column:
    return F.col(BOROUGH).startswith(CITY_CODE_PREFIX)
