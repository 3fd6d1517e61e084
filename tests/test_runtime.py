import time
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from beatlens import runtime


def make_fake_session(master: str, conf: dict) -> SimpleNamespace:
    """Create a fake SparkSession, since tests cannot start a real one on a cluster."""
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda folder: setattr(context, "folder", folder)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_requires_configured_shared_folder():
    cluster_session = make_fake_session(
        "yarn", {runtime.CHECKPOINT_SETTING: "hdfs:///shared/"}
    )
    assert runtime.resolve_output_folder(cluster_session).startswith(
        "hdfs:///shared/beatlens-"
    )
    with pytest.raises(ValueError, match=runtime.CHECKPOINT_SETTING):
        runtime.get_shared_folder(make_fake_session("yarn", {}))


def test_local_folder_fallback_requires_local_mode(monkeypatch):
    monkeypatch.delenv(runtime.LOCAL_FOLDER_VARIABLE, raising=False)
    local_session = make_fake_session(
        "local[2]", {"spark.sql.warehouse.dir": "/warehouse"}
    )
    assert runtime.get_shared_folder(local_session) == "/warehouse"
    assert runtime.resolve_output_folder(
        local_session
    ) != runtime.resolve_output_folder(local_session)
    monkeypatch.setenv(runtime.LOCAL_FOLDER_VARIABLE, "/scratch")
    assert runtime.get_shared_folder(make_fake_session("local", {})) == "/scratch"
    with pytest.raises(ValueError, match=runtime.CHECKPOINT_SETTING):
        runtime.get_shared_folder(make_fake_session("local-cluster[2,1,1024]", {}))


def test_checkpoint_discard_deletes_only_its_own_files(spark):
    def list_checkpoint_paths() -> set[Path]:
        return set(Path(urlsplit(spark.sparkContext.getCheckpointDir()).path).iterdir())

    retained_checkpoint = runtime.Checkpoint(
        spark.range(100).repartition(3), total=F.sum("id")
    )
    initial_paths = list_checkpoint_paths()
    temp_checkpoint = runtime.Checkpoint(retained_checkpoint.rows.distinct())
    assert (
        temp_checkpoint.rows.count() == 100 and list_checkpoint_paths() - initial_paths
    )
    temp_checkpoint.discard()
    assert not list_checkpoint_paths() - initial_paths
    assert (retained_checkpoint.rows.count(), retained_checkpoint.measured) == (
        100,
        {"total": 4950},
    )


def test_with_settings_does_not_modify_original_session(spark):
    configured_df = runtime.with_settings(
        spark.range(3), {"spark.sql.shuffle.partitions": "2"}
    )
    assert configured_df.sparkSession.conf.get("spark.sql.shuffle.partitions") == "2"
    assert (
        configured_df.sparkSession.conf.get("spark.sql.session.timeZone")
        == "Pacific/Auckland"
    )
    assert (configured_df.count(), spark.conf.get("spark.sql.shuffle.partitions")) == (
        3,
        "8",
    )


@pytest.mark.parametrize(("count", "highest"), [(10, 9), (0, None)])
def test_materialize_returns_rows_and_metrics(spark, count, highest):
    df = spark.range(10).filter(F.col("id") < count).distinct()
    materialized_df, metrics = runtime.materialize_with_metrics(
        df, count=F.count("*"), highest=F.max("id")
    )
    assert metrics == {"count": count, "highest": highest}
    assert materialized_df.count() == count


def test_concurrent_callers_compute_once_per_key(spark):
    calls, owner = [], SimpleNamespace()

    @runtime.once
    def slow_compute(_, key):
        calls.append(key)
        time.sleep(0.2)
        return key

    actions = [lambda key=key: slow_compute(owner, key) for key in "abab"]
    assert runtime.run_concurrently(spark, *actions) == list("abab")
    assert sorted(calls) == ["a", "b"]


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, lambda: 1, lambda: 1 / 0)
