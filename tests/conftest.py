from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests import datasets
from yardbook.session import build_session
from yardbook.warehouse.store import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(spark_dir / "shared"),
            "spark.sql.warehouse.dir": str(spark_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            # Lets sessions and streams share their compiled plans.
            "spark.sql.artifact.isolation.enabled": "false",
            # Use a large, fractional-hour UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def rough_dir(sample_dir, tmp_path_factory) -> str:
    return datasets.write_dirty_copy(sample_dir, tmp_path_factory.mktemp("rough"))


@pytest.fixture(scope="session")
def tangled_dir(sample_dir, tmp_path_factory) -> str:
    return datasets.write_edge_case_data(sample_dir, tmp_path_factory.mktemp("tangled"))


@pytest.fixture(scope="session")
def empty_dir(sample_dir, tmp_path_factory) -> str:
    return datasets.write_empty_copy(sample_dir, tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse")).create()
