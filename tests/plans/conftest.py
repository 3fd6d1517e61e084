import json
import math
import random
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from beatlens.plans.catalogue import JOBS
from beatlens.plans.study import Study
from beatlens.sources.inputs import SCHEMAS
from tests.support import ExpectedTables, utc

NULLABLE_COLUMNS = {
    "deprivation_scores": ["imd_score"],
    "historical_searches": ["searches", "reason_for_search_arrest"],
    "population_projections": ["y2022"],
    "stations": ["station_name"],
    "ward_crime": ["ward_name", "minor_text", "x202203"],
}


def generate_edge_case_records(
    records: pa.Table, boundaries: pa.Table, rng: random.Random
) -> pa.Table:
    """Return copies of sampled records with null, invalid or boundary values substituted."""
    overrides = [{name: None} for name in records.schema.names[1:]]
    overrides += [{"latitude": math.nan}, {"longitude": math.inf}, {"longitude": -0.0}]
    overrides += [
        {"gender": ""},
        {"outcome": "ARREST"},
        {"source_path": "metropolitan/btp.csv"},
    ]
    timestamps = [
        "2017-12-31T23:59:59",
        "2018-01-01T00:00",
        "2021-03-31T23:59:59",
        "2021-04-01T00:00",
    ]
    overrides += [{"searched_at": utc(timestamp)} for timestamp in timestamps]
    for geojson in rng.sample(boundaries["geojson"].to_pylist(), 20):
        coordinates = json.loads(geojson)["coordinates"]
        while isinstance(coordinates[0], list):
            coordinates = coordinates[0]
        overrides.append({"longitude": coordinates[0], "latitude": coordinates[1]})
    sampled_rows = records.take(rng.sample(range(len(records)), 8)).to_pylist()
    return pa.Table.from_pylist(
        [row | override for row in sampled_rows for override in overrides],
        records.schema,
    )


@pytest.fixture(scope="session")
def input_folder(data_root, tmp_path_factory):
    """Write the sf0.01 tables to a temporary folder, injecting edge-case rows and random nulls."""
    folder = tmp_path_factory.mktemp("inputs")
    rng = random.Random(18)
    tables = {
        name: pq.read_table(data_root / "sf0.01" / f"{name}.parquet")
        for name in SCHEMAS
    }
    edge_cases = generate_edge_case_records(
        tables["search_records"], tables["area_boundaries"], rng
    )
    tables["search_records"] = pa.concat_tables(
        [tables["search_records"], edge_cases, edge_cases]
    )
    for name, table in tables.items():
        for column in NULLABLE_COLUMNS.get(name, []):
            values_with_nulls = [
                value if rng.random() > 0.03 else None
                for value in table[column].to_pylist()
            ]
            field = table.schema.field(column)
            table = table.set_column(
                table.schema.names.index(column), field, [values_with_nulls]
            )
        pq.write_table(table, folder / f"{name}.parquet")
    return folder


@pytest.fixture(scope="session")
def study(spark, input_folder):
    return Study.open(spark, input_folder)


@pytest.fixture(scope="session")
def result(spark, study):
    """Return a function that runs a job by name, memoized because several tests use each result."""
    return cache(lambda name: JOBS[name](spark, study))


@pytest.fixture(scope="session")
def expected(input_folder):
    return ExpectedTables(input_folder)
