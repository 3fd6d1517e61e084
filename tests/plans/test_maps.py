import json

from beatlens.operators.spatial.containment import AreaIndex, Layer, assign_area
from beatlens.operators.spatial.projection import project
from beatlens.plans import maps
from beatlens.plans.geography import REGION
from beatlens.sources.tables import read_table
from tests.operators.geometry import make_box
from tests.support import make_df, rows


def test_loads_layers_from_files_with_parent_areas(spark, tmp_path):
    # A synthetic city with one borough, plus a county that is not part of it.
    layers = {
        "borough": {"E091": "Town", "E071": "County"},
        "ward": {"W1": "Inside", "W2": "Outside", "W3": "Unlisted"},
        "neighbourhood": {"N1": "Anywhere"},
    }
    square = {"type": "Polygon", "coordinates": [make_box(0, 52, 1, 53)]}
    for layer, areas in layers.items():
        features = [
            {"properties": {"area_code": code, "area_name": name}, "geometry": square}
            for code, name in areas.items()
        ]
        (tmp_path / layer).write_text(json.dumps({"features": features}))
    lookup_path = tmp_path / "wards.csv"
    lookup_path.write_text(
        "ward_code,ward_name,borough_code,borough_name\nW1,Old name,E091,Town\nW2,Far,E071,County\n"
    )
    regions = make_df("borough_name string, region_name string", [("Town", "North")])
    regions.write.parquet(f"{tmp_path}/borough_regions.parquet")

    layer_paths = {layer: str(tmp_path / layer) for layer in layers}
    areas = maps.load_area_layers(
        spark, str(tmp_path), layer_paths, str(lookup_path), str(tmp_path)
    )
    assert rows(areas) == [
        ("E091", "borough", "Town", "E091", "Town", "North", 1, 0, 4),
        ("N1", "neighbourhood", "Anywhere", None, None, None, 1, 0, 4),
        ("W1", "ward", "Inside", "E091", "Town", "North", 1, 0, 4),
    ]
    assert (
        rows(read_table(spark, f"{tmp_path}/areas"), "shape")
        == [([square["coordinates"]],)] * 3
    )


def test_stored_outlines_assign_searches_to_their_regions(spark, study, tmp_path):
    maps.dissolve_regions(spark, study, str(tmp_path))
    outlines = read_table(spark, f"{tmp_path}/region_outlines").withColumnRenamed(
        REGION, "merged"
    )
    index = AreaIndex.build(
        Layer.of(outlines.filter("merged != 'Citywide'"), ["merged"])
    )

    vertices = study.geography.layer(REGION).edges.selectExpr(
        "x1 AS longitude", "y1 AS latitude"
    )
    non_vertex_searches = study.year_searches(REGION).join(
        vertices, vertices.columns, "left_anti"
    )
    assigned = assign_area(project(non_vertex_searches), index, "x", "y")
    region_pairs = rows(assigned.select(REGION, "merged").distinct())
    assert region_pairs == [
        (name, name) for (name,) in rows(study.geography.regions)
    ] + [(None, None)]
