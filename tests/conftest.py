"""The shared session and the data folders. `TEST_DATA_DIR` names the folder with sf0.001, sf0.01 and sf0.1."""

import os
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import generate_edge_case_tables, write_table
from tillwind.operators.skew import MIN_HOT_ROWS_CONF_KEY
from tillwind.session import build_session
from tillwind.sources.files import Folder
from tillwind.sources.tables import SCHEMAS


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session in a time zone with daylight saving; results must not depend on the time zone."""
    base_dir = tmp_path_factory.mktemp("spark")
    fast_startup_opts = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    )
    session = build_session(
        "local[8]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"{fast_startup_opts} -Dderby.system.home={base_dir}",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Toronto",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_data(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("odd")
    for name, rows in generate_edge_case_tables().items():
        write_table(data_dir, name, rows)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_data(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        write_table(data_dir, name, [])
    return str(data_dir)


@contextmanager
def large_scale_plans(spark: SparkSession) -> Iterator[None]:
    """Force large-table plans on small data: salt hot keys and disable auto broadcast and partition coalescing."""
    settings = {
        MIN_HOT_ROWS_CONF_KEY: "1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


@pytest.fixture
def at_scale(spark: SparkSession) -> Iterator[None]:
    with large_scale_plans(spark):
        yield


@pytest.fixture
def stop_before(
    monkeypatch: pytest.MonkeyPatch,
) -> Callable[[str, int], AbstractContextManager]:
    """Provide a context manager that fails a job after it writes the data for a table's n-th commit, before committing."""

    @contextmanager
    def fail_before_commit(table: str, commit: int) -> Iterator[None]:
        original_create_text = Folder.create_text

        def create_text_or_fail(folder: Folder, name: str, text: str) -> None:
            if folder.path.endswith(table) and name == f"commits/{commit:08d}.json":
                raise OSError("stopped by the test")
            original_create_text(folder, name, text)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Folder, "create_text", create_text_or_fail)
            yield

    return fail_before_commit
