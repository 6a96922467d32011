from __future__ import annotations

import os
from pathlib import Path

import pytest

from twinslot.operators.ordered_groups import MIN_BLOCK_ROWS_SETTING
from twinslot.session import build_session
from twinslot.store import Store


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        # Retry failed tasks, as a cluster would.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a non-UTC zone with daylight saving to expose time zone dependencies.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def setting(spark):
    """Override Spark session config for one test."""
    original_values = {}

    def set_conf(name: str, value: object) -> None:
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in reversed(original_values.items()):
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def shared(setting, tmp_path_factory) -> Path:
    """An empty ``spark.checkpoint.dir`` of one test's own."""
    checkpoint_dir = tmp_path_factory.mktemp("shared")
    setting("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    setting("spark.checkpoint.dir", checkpoint_dir)
    return checkpoint_dir


@pytest.fixture
def tiny_blocks(setting):
    """Lower the minimum block size so that small groups are treated as too large for one task."""
    setting(MIN_BLOCK_ROWS_SETTING, 3)
