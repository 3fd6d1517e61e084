"""Helpers for building test DataFrames and comparing results."""

import io
import zipfile
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from beatlens.plans import sql
from beatlens.sources.inputs import SCHEMAS


def make_df(schema_ddl: str, records) -> DataFrame:
    """Create a DataFrame from tuples or dicts, or from bare values for a single-column schema."""
    schema = StructType.fromDDL(schema_ddl)

    def as_dict(record) -> dict:
        if isinstance(record, dict):
            return record
        return dict(zip(schema.names, record if len(schema) > 1 else [record]))

    table = pa.Table.from_pylist(
        [as_dict(record) for record in records], to_arrow_schema(schema)
    )
    return SparkSession.active().createDataFrame(table, schema)


def rows(df: DataFrame, *columns) -> list[tuple]:
    """Collect rows as sorted tuples, nulls last. Timestamps are in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    records = zip(*(column.to_pylist() for column in table.columns))
    return sorted(records, key=lambda row: [(value is None, value) for value in row])


def values(df: DataFrame, column, order_by: str | None = None) -> list:
    """Collect one column's values, sorted by ``order_by`` if given."""
    return (
        (df.orderBy(order_by) if order_by else df)
        .select(column)
        .toArrow()[0]
        .to_pylist()
    )


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_raw_records_df(months: int, copies: int) -> DataFrame:
    """Generate ``copies`` identical valid search records per month from 2019, in time order."""
    base_record = {
        "source_path": "metropolitan-stop-and-search.csv",
        "search_type": "Person search",
        "latitude": 52.669,
        "longitude": -0.155,
    }
    timestamps = [
        utc(f"{2019 + month // 12}-{month % 12 + 1:02}-15") for month in range(months)
    ]
    records = [
        base_record | {"searched_at": ts} for ts in timestamps for _ in range(copies)
    ]
    return make_df(SCHEMAS["search_records"], records)


def make_zip_bytes(
    members: dict[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for path, content in members.items():
            archive.writestr(path, content)
    return buffer.getvalue()


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def connect_duckdb(folder: Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with each input table registered as a view."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table_name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{folder}/{table_name}.parquet'"
        )
    return connection


class ExpectedTables:
    """Cached results of the library's DuckDB queries over one input folder."""

    def __init__(self, folder: Path):
        self._connection = connect_duckdb(folder)

    def __getitem__(self, name: str) -> pa.Table:
        return self.query(f"FROM {name}", uses=name)

    def query(self, statement: str, uses: str) -> pa.Table:
        for name, definition in sql.resolve_dependencies(f"-- uses: {uses}").items():
            self._connection.execute(
                f"CREATE TABLE IF NOT EXISTS {name} AS\n{definition}"
            )
        return self._connection.sql(statement).to_arrow_table()


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order, with a 1e-7 float tolerance."""
    expected_table = expected.toArrow() if isinstance(expected, DataFrame) else expected
    actual_table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert list(zip(actual_table.schema.names, actual_table.schema.types)) == list(
        zip(expected_table.schema.names, expected_table.schema.types)
    )
    fields_floats_last = sorted(
        actual_table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    pd.testing.assert_frame_equal(
        actual_table.sort_by(sort_keys).to_pandas(),
        expected_table.sort_by(sort_keys).to_pandas(),
        rtol=1e-7,
        atol=1e-7,
    )


def fail_first_task_attempt(df):
    """Wrap a DataFrame so that each task's first attempt fails after emitting all its rows."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_partitions).mapInArrow(yield_then_fail, df.schema)
