import os
from pathlib import Path

import pytest

from routerisk.operators.lookup import BROADCAST_LIMIT_SETTING
from routerisk.session import build_session
from routerisk.sources.folders import Folder
from tests.support import session_settings, write_tables
from tests.unruly import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": 8,
        "spark.driver.memory": "6g",
        "spark.log.level": "ERROR",
        # Let micro-batches reuse generated code, since codegen dominates their runtime on small datasets.
        "spark.sql.artifact.isolation.enabled": "false",
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def month_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def unruly_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("unruly"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path / "output"))


@pytest.fixture
def as_if_large(spark):
    """Disable broadcasts and partition coalescing so that small datasets exercise the large-data code paths."""
    settings = {
        BROADCAST_LIMIT_SETTING: -1,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.shuffle.partitions": 4,
    }
    with session_settings(spark, settings):
        yield
