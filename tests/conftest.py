import os
from pathlib import Path

import pytest

from beatlens.runtime import get_session

RECENT_QUERIES = 300


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    # Retry failed tasks once to mimic a cluster. The time zone is deliberately far from UTC.
    session = get_session(
        "local[*, 2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def default_writers(spark, settings):
    """Use Spark's default partition writer config, as in a session created outside the library."""
    key = "spark.sql.maxConcurrentOutputFileWriters"
    settings({key: "0"})
    spark.conf.unset(key)
    return key


@pytest.fixture
def executed_plans(spark, settings):
    """Return a function that captures all physical plans an action runs, including checkpoints."""
    settings(
        {
            "spark.sql.maxMetadataStringLength": "10000",
            "spark.sql.ui.explainMode": "simple",
        }
    )

    def get_recent_queries() -> dict[int, object]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        store = spark._jsparkSession.sharedState().statusStore()
        offset = max(store.executionsCount() - RECENT_QUERIES, 0)
        queries = store.executionsList(offset, RECENT_QUERIES)
        return {
            query.executionId(): query
            for query in map(queries.apply, range(queries.size()))
        }

    def capture_plans(action) -> list[str]:
        last_id = max(get_recent_queries(), default=-1)
        action()
        return [
            query.physicalPlanDescription()
            for query_id, query in get_recent_queries().items()
            if query_id > last_id
        ]

    return capture_plans
