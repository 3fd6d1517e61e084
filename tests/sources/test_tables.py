import shutil

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from beatlens.sources.folders import Folder
from beatlens.sources.inputs import Inputs
from beatlens.sources.tables import (
    Target,
    read_table,
    get_table_location,
    get_table_metadata,
    get_table_version,
    write_routed_tables,
    write_table,
)
from tests.support import make_df, rows


def test_second_write_overwrites_first(spark, tmp_path):
    write_table(spark.range(5), str(tmp_path), notes={"run": 1})
    assert rows(write_table(spark.range(2), str(tmp_path), notes={"run": 2})) == [
        (0,),
        (1,),
    ]
    assert rows(read_table(spark, str(tmp_path))) == [(0,), (1,)]
    assert get_table_metadata(spark, str(tmp_path)) == {"run": 2}


def test_failed_write_is_not_visible_to_readers(spark, tmp_path):
    failing_df = spark.range(80).selectExpr(
        "if(id < 79, id, raise_error('lost')) AS id"
    )
    with pytest.raises(PySparkException):
        write_table(failing_df, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path))
    write_table(spark.range(1), str(tmp_path))
    with pytest.raises(PySparkException):
        write_table(failing_df, str(tmp_path))
    assert rows(read_table(spark, str(tmp_path))) == [(0,)]


def test_write_preserves_unrelated_files(spark, tmp_path):
    folder = tmp_path / "odd [name] {1,2} é%20"
    folder.mkdir()
    (folder / "notes.txt").write_text("keep me")
    for row_count in (3, 1):
        write_table(spark.range(row_count), str(folder))
    assert rows(read_table(spark, str(folder))) == [(0,)]
    assert (folder / "notes.txt").read_text() == "keep me"


@pytest.mark.parametrize("records", [[("007", 1), (None, 2)], []])
def test_partitioned_write_preserves_types_and_column_order(tmp_path, records):
    df = make_df("code string, n int", records)
    stored_df = write_table(df, str(tmp_path), partition_by=["code"])
    assert (stored_df.dtypes, rows(stored_df)) == (df.dtypes, records)


def test_routed_write_populates_multiple_tables(spark, tmp_path):
    targets = {name: Target(f"{tmp_path}/{name}", ["n"]) for name in "abc"}

    def read_target_rows():
        return [rows(read_table(spark, target.path)) for target in targets.values()]

    df = make_df(
        "to string, n int", [("a", 1), ("b", 2), ("c", 3), ("stray", 4), (None, 5)]
    )
    write_routed_tables(df, F.col("to"), targets)
    assert read_target_rows() == [[(1,)], [(2,)], [(3,)]]
    write_routed_tables(
        df.filter("n = 3"), F.lit("b"), {name: targets[name] for name in "ab"}
    )
    assert read_target_rows() == [[], [(3,)], [(3,)]]


@pytest.mark.parametrize(
    "parts", [3, 40], ids=["few partitions", "more than open files"]
)
def test_routed_write_plan_has_no_sort(
    spark, default_writers, executed_plans, tmp_path, parts
):
    records = [(n % 2 == 1, n % parts or None, n) for n in range(120)] * 2
    df = make_df("odd boolean, part int, n int", records).coalesce(1)
    targets = {is_odd: Target(f"{tmp_path}/{is_odd}") for is_odd in (False, True)}
    plans = "".join(
        executed_plans(lambda: write_routed_tables(df, F.col("odd"), targets, ["part"]))
    )
    assert "WriteFiles" in plans and "Sort" not in plans
    assert spark.conf.get(default_writers, None) is None
    for is_odd, target in targets.items():
        assert rows(read_table(spark, target.path)) == rows(
            df.filter(F.col("odd") == is_odd)
        )


def test_fingerprint_changes_when_input_files_change(spark, tmp_path):
    inputs = Inputs(spark, tmp_path)
    path = f"{tmp_path}/stations.parquet"
    spark.range(1).write.parquet(path)
    initial_fingerprint = inputs.fingerprint("stations")
    assert inputs.fingerprint("stations") == initial_fingerprint
    spark.range(1).write.parquet(path, mode="append")
    assert inputs.fingerprint("stations") != initial_fingerprint
    assert (
        Inputs(spark, tmp_path, stations=spark.range(1)).fingerprint("stations") is None
    )


def test_latest_version_lookup_uses_logarithmic_existence_checks(
    spark, tmp_path, monkeypatch
):
    write_table(spark.range(3), str(tmp_path))
    for version in range(2, 1001):
        marker_dir = tmp_path / "_published"
        shutil.copy(marker_dir / "00000001.json", marker_dir / f"{version:08d}.json")
    write_table(spark.range(1), str(tmp_path))
    assert rows(spark.read.parquet(get_table_location(spark, str(tmp_path)))) == [(0,)]

    calls, original_holds = [], Folder.holds
    monkeypatch.setattr(
        Folder, "holds", lambda *args: calls.append(args) or original_holds(*args)
    )
    assert get_table_version(spark, str(tmp_path)) == 1001
    assert len(calls) <= 21
