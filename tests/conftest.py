from __future__ import annotations

import pytest

from rosterfeed import Sources, StoredTable, build_session
from rosterfeed.operators.placement import HOT_KEY_SETTING, SPREAD, TOGETHER
from rosterfeed.sources.scratch import scratch_scope
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    DATA_SETS,
    EDGE_CASE_HOT_KEY_ROWS,
    data_set,
    settings,
    write_tables,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "rosterfeed-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "4g",
            # The tests run thousands of tiny jobs, so C2 JIT compilation costs more than it saves.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    with scratch_scope(session):
        yield session


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=0)
    )


@pytest.fixture
def hot_keys(spark):
    with settings(spark, {HOT_KEY_SETTING: EDGE_CASE_HOT_KEY_ROWS}):
        yield


@pytest.fixture(params=DATA_SETS)
def data_dir(request, spark, odd_folder):
    with data_set(spark, request.param, odd_folder) as folder:
        yield folder


@pytest.fixture(params=[TOGETHER, SPREAD], ids=["together", "spread"])
def placement(request):
    return request.param


@pytest.fixture
def make_sources(spark, tmp_path_factory):
    def _make_sources(**tables):
        return Sources.from_folder(
            spark, write_tables(tmp_path_factory.mktemp("sources"), tables)
        )

    return _make_sources


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "table"))
