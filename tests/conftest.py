"""Shared pytest fixtures for the Spark session and test data directories."""

import os
from contextlib import contextmanager

import pytest

from firmledger.filesystem import Folder
from firmledger.plans.warehouse import Warehouse
from firmledger.runtime import build_session
from firmledger.sources.tables import RELEASES_DIR
from tests.awkward import generate_edge_case_inputs
from tests.builders import write_inputs


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_tasks(settings):
    """Disable partition coalescing and auto-broadcast joins so small inputs run as on a cluster."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def inputs(tmp_path_factory):
    """Return a factory that writes rows to a new data directory. Omitted tables are empty."""
    return lambda **tables: write_inputs(tmp_path_factory.mktemp("data"), tables)


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_inputs(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def stopped_at(monkeypatch):
    """Return a context manager that interrupts a table's commit and asserts that the job fails."""

    @contextmanager
    def inject_failure(table: str, after: bool = False):
        original_create_text = Folder.create_text

        def failing_create_text(folder: Folder, name: str, text: str) -> None:
            is_target = folder.path.endswith(f"/{table}/{RELEASES_DIR}")
            if after or not is_target:
                original_create_text(folder, name, text)
            if is_target:
                raise InterruptedError("stopped by the test")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Folder, "create_text", failing_create_text)
            yield

    return inject_failure
