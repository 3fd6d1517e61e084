"""Reader for GeoJSON polygon layers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatlens.functions.columns import ColumnLike, as_column

# A shape is a list of polygons, each a list of closed rings of [x, y], exterior ring first.
POLYGON_TYPE = "array<array<array<double>>>"
SHAPE_TYPE = f"array<{POLYGON_TYPE}>"


def parse_shape(geometry: ColumnLike) -> Column:
    """Parse a GeoJSON Polygon or MultiPolygon. A Polygon becomes a single-element array."""

    def parse_coordinates(data_type: str) -> Column:
        return F.from_json(geometry, f"coordinates {data_type}", {"mode": "FAILFAST"})[
            "coordinates"
        ]

    is_multipolygon = as_column(geometry).contains('"MultiPolygon"')
    return F.when(is_multipolygon, parse_coordinates(SHAPE_TYPE)).otherwise(
        F.array(parse_coordinates(POLYGON_TYPE))
    )


def read_geojson(spark: SparkSession, path: str, properties_schema: str) -> DataFrame:
    """Read the feature collections in a file or folder, returning one row per feature.

    ``properties_schema`` declares the attributes to keep; the geometry is returned as ``shape``.
    Each file is loaded whole by one task, so split very large layers into multiple files.
    """
    schema = f"features array<struct<properties struct<{properties_schema}>, geometry string>>"
    collections_df = spark.read.json(path, schema, multiLine=True, mode="FAILFAST")
    features_df = collections_df.select(F.inline("features"))
    return features_df.select("properties.*", parse_shape("geometry").alias("shape"))
