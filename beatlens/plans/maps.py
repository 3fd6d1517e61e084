"""Jobs that prepare spatial data: area layers, projections, outlines and grids."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatlens.operators.aggregation import count_by
from beatlens.operators.joins import union_tables
from beatlens.operators.spatial.hexgrid import CELL_KEY, clip_grid, build_hex_grid
from beatlens.operators.spatial.hotspots import NEIGHBOUR_RADIUS
from beatlens.operators.spatial.projection import project, project_edges, unproject
from beatlens.operators.spatial.proximity import find_neighbors_within_radius
from beatlens.operators.spatial.shapes import (
    BOUNDS_AGGREGATES,
    describe_shapes,
    dissolve,
    compute_dissolved_metrics,
    compute_polygon_metrics,
    extract_edges,
)
from beatlens.plans.geography import BOROUGH, NEIGHBOURHOOD, REGION, Geography
from beatlens.plans.records import COORDINATE_COLUMNS
from beatlens.plans.study import StudySource, Study
from beatlens.plans.terms import CITYWIDE
from beatlens.runtime import resolve_output_folder, repartition_if_small
from beatlens.sources.csv_files import read_lookup
from beatlens.sources.geojson import parse_shape, read_geojson
from beatlens.sources.inputs import SCHEMAS, Inputs
from beatlens.sources.tables import write_table

# Distance between cell centres, in metres, for each map type.
STREET_CELLS = 250
HOTSPOT_CELLS = 750
OVERVIEW_CELLS = 1000


def load_area_layers(
    spark: SparkSession,
    data: str,
    layer_files: Mapping[str, str],
    ward_lookup_file: str,
    output: str | None = None,
) -> DataFrame:
    """Load published boundary files and write the city's areas with their parents and geometries.

    ``layer_files`` maps the ``borough``, ``ward`` and ``neighbourhood`` layers to GeoJSON paths,
    and ``ward_lookup_file`` is a CSV path. Returns the written areas without the ``shape`` column.
    """
    shapes = [
        read_geojson(spark, path, "area_code string, area_name string").withColumn(
            "layer_name", F.lit(layer)
        )
        for layer, path in layer_files.items()
    ]
    ward_lookup = read_lookup(spark, ward_lookup_file, SCHEMAS["ward_lookup"])
    geography = Geography(
        Inputs(spark, data, ward_lookup=ward_lookup), union_tables(*shapes)
    )
    layers = {
        "borough": geography.with_region(geography.boroughs),
        "ward": geography.with_region(geography.wards),
        "neighbourhood": geography.neighbourhoods,
    }
    areas = union_tables(
        *(
            layer_df.selectExpr(
                f"{layer}_code AS area_code",
                f"'{layer}' AS layer_name",
                f"{layer}_name AS area_name",
                "*",
            )
            for layer, layer_df in layers.items()
        )
    ).select(
        "area_code", "layer_name", "area_name", BOROUGH, "borough_name", REGION, "shape"
    )
    written_areas = write_table(
        describe_shapes(areas), f"{resolve_output_folder(spark, output)}/areas"
    )
    return written_areas.drop("shape")


def project_search_points(spark: SparkSession, data: StudySource) -> DataFrame:
    """Count raw records per location and add national grid coordinates in metres."""
    raw_records = Study.open(spark, data).inputs.read("search_records")
    geocoded = raw_records.filter(
        F.col("longitude").isNotNull() & F.col("latitude").isNotNull()
    )
    return project(count_by(geocoded, COORDINATE_COLUMNS, "records"))


def area_shape_metrics(spark: SparkSession, data: StudySource) -> DataFrame:
    """Compute each boundary's area, centroid and bounding box in projected coordinates (metres)."""
    keys = ["area_code", "layer_name"]
    boundaries = repartition_if_small(
        Study.open(spark, data).inputs.read("area_boundaries"), *keys
    )
    edges = project_edges(
        extract_edges(boundaries.withColumn("shape", parse_shape("geojson")), keys)
    )
    return compute_polygon_metrics(edges, keys).withColumnRenamed("area", "area_m2")


def dissolve_regions(
    spark: SparkSession, data: StudySource, output: str | None = None
) -> DataFrame:
    """Dissolve boroughs into police region and citywide outlines and return their shape metrics.

    The outlines are written to ``region_outlines`` as edges in metres, for use in a ``Layer``.
    """
    edges = Study.open(spark, data).geography.edges_in_metres(REGION)
    member_edges = edges.withColumn(REGION, F.explode(F.array(REGION, F.lit(CITYWIDE))))
    member_edges = member_edges.dropna(subset=[REGION])
    outlines = write_table(
        dissolve(member_edges, [REGION]),
        f"{resolve_output_folder(spark, output)}/region_outlines",
    )
    return compute_dissolved_metrics(member_edges, outlines, BOROUGH, [REGION]).select(
        REGION,
        F.col("members").cast("int").alias("boroughs"),
        F.col("area").alias("area_m2"),
        F.col("perimeter").alias("outline_m"),
        *BOUNDS_AGGREGATES,
    )


def neighbourhood_borough_pairs(spark: SparkSession, data: StudySource) -> DataFrame:
    """Pair each neighbourhood with every city borough it intersects, even at a single point."""
    pairs = Study.open(spark, data).geography.neighbourhoods_meeting(BOROUGH)
    borough_count = F.count("*").over(Window.partitionBy(NEIGHBOURHOOD)).cast("int")
    return pairs.withColumn("boroughs_met", borough_count)


def hex_grid_cells(spark: SparkSession, data: StudySource) -> DataFrame:
    """Build the city's three hex grids, with cell centres in both metres and degrees."""
    edges = Study.open(spark, data).geography.edges_in_metres(BOROUGH)
    grids = [
        build_hex_grid(edges, size).select(F.lit(size).alias("cell_size"), "*")
        for size in (STREET_CELLS, HOTSPOT_CELLS, OVERVIEW_CELLS)
    ]
    return unproject(union_tables(*grids))


def clip_grid_to_city(spark: SparkSession, data: StudySource) -> DataFrame:
    """Clip the hotspot grid to the city boundary and return each cell's area and centroid."""
    edges = Study.open(spark, data).geography.edges_in_metres(BOROUGH)
    return clip_grid(edges, BOROUGH, HOTSPOT_CELLS).withColumnRenamed(
        "inside_area", "inside_m2"
    )


def hex_neighbour_graph(spark: SparkSession, data: StudySource) -> DataFrame:
    """Build the hotspot grid's adjacency graph, with self-loops, for local spatial statistics."""
    grid = Study.open(spark, data).geography.city_grid(HOTSPOT_CELLS)
    pairs = find_neighbors_within_radius(
        grid, CELL_KEY, NEIGHBOUR_RADIUS * HOTSPOT_CELLS
    )
    neighbour_count = F.count("*").over(Window.partitionBy(*CELL_KEY)).cast("int")
    return pairs.withColumnRenamed("distance", "distance_m").withColumn(
        "neighbours", neighbour_count
    )
