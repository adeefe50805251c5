import itertools
import os
from pathlib import Path

import pytest

from casetide.session import create_session
from casetide.storage.files import Folder
from tests import awkward

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark():
    settings = {
        # Retry a failed task once, since tasks are also retried on a cluster.
        "spark.master": "local[*,2]",
        "spark.driver.memory": "6g",
        # Short queries finish before the optimising JIT compiler would pay off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = create_session("casetide-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return awkward.write_tables(
        tmp_path_factory.mktemp("empty"), days=20, keep_rows=False
    )


@pytest.fixture
def stop_before_publishing(monkeypatch):
    """Inject a one-time job failure after a table's files are written but before they are published."""

    def inject_failure(table: str, passes: int = 0) -> None:
        original_move = Folder.move
        call_counter = itertools.count()

        def failing_move(folder, name, destination, *args, **kwargs):
            if destination.path.endswith(f"/{table}") and next(call_counter) == passes:
                raise InterruptedError(f"stopped before publishing {table}")
            original_move(folder, name, destination, *args, **kwargs)

        monkeypatch.setattr(Folder, "move", failing_move)

    return inject_failure


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
