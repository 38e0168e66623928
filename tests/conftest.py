from __future__ import annotations

import os

import pytest

from glyphline.session import build_session
from glyphline.sources.registry import Registry
from glyphline.sources.streams import Scope
from tests import odd_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "tests",
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "2g",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            # The data spans a DST transition in this zone, which checks that results are time zone independent.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.ui.retainedExecutions": "5",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return odd_tables.write_tables(
        tmp_path_factory.mktemp("odd"), odd_tables.build_tables()
    )


@pytest.fixture
def scope(spark, tmp_path) -> Scope:
    return Scope(spark, str(tmp_path / "streams"), "site")


@pytest.fixture
def registry(spark, tmp_path) -> Registry:
    return Registry(spark, str(tmp_path / "registry"))
