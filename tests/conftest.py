from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from galewire.operators.sizing import BROADCAST_BYTES_CONF, TASK_EDGES_CONF
from galewire.session import build_session
from galewire.sources.tables import Sources
from tests import made_up
from tests.expected import Expected


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a session in a non-UTC time zone to expose time zone assumptions. Tasks get one retry."""
    conf = {
        "spark.driver.memory": "4g",
        "spark.default.parallelism": "2",
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session("local[*,2]", conf)


@pytest.fixture(scope="session")
def made_up_dir(tmp_path_factory) -> str:
    return made_up.write_tables(
        made_up.generate_source_tables(), tmp_path_factory.mktemp("made_up")
    )


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sources(spark, made_up_dir) -> Sources:
    return Sources(spark, made_up_dir)


@pytest.fixture(scope="session")
def expected(made_up_dir) -> Expected:
    return Expected(made_up_dir)


@pytest.fixture
def settings(spark) -> Iterator[Callable[[dict], None]]:
    """Override session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(overrides: dict) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def no_broadcast(settings) -> None:
    """Disable broadcasting so that every join runs as if both sides were large."""
    settings({BROADCAST_BYTES_CONF: 0, "spark.sql.autoBroadcastJoinThreshold": -1})


@pytest.fixture
def small_tasks(settings) -> None:
    """Lower the per-task edge limit so that a small graph does not fit in one task."""
    settings({TASK_EDGES_CONF: 60})


@pytest.fixture
def large_inputs(monkeypatch) -> None:
    """Set the small-input threshold to zero so that every input is treated as large."""
    monkeypatch.setattr("galewire.operators.sizing._SMALL_BYTES", 0)
