import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings

from ledgerloom import Warehouse, build_session
from ledgerloom.session import TASK_ROWS_SETTING
from ledgerloom.sources.feeds import read_feed
from ledgerloom.sources.files import FileSystem
from tests.awkward_data import generate_edge_case_tables
from tests.builders import Stop, make_df, write_tables

# Each example runs a Spark job over many rows, so a few examples are enough and shrinking would be too slow.
settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session", autouse=True)
def spark():
    """Create a local Spark session that retries failed tasks, as a cluster would."""
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.enabled": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward():
    return generate_edge_case_tables(seed=7)


@pytest.fixture(scope="session")
def awkward_dir(awkward, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward)


@pytest.fixture
def setting(spark, request):
    """Return a function that sets a Spark config value for the duration of one test."""

    def set_conf(name, value):
        spark.conf.set(name, value)
        request.addfinalizer(lambda: spark.conf.unset(name))

    return set_conf


@pytest.fixture
def tiny_tasks(setting):
    """Lower the rows-per-task limit so that small inputs exercise the large-input code paths."""
    setting(TASK_ROWS_SETTING, "8")


@pytest.fixture
def no_broadcasts(setting):
    """Disable automatic broadcast joins so that small inputs use the same join strategies as large ones."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture(params=["usual tasks", "tiny tasks"])
def any_task_size(request):
    """Run a test against both the small-input and large-input code paths."""
    if request.param == "tiny tasks":
        request.getfixturevalue("tiny_tasks")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends rows to a feed as a new file and returns the feed as a streaming DataFrame."""

    def append_to_feed(table, rows):
        feed_dir = str(tmp_path / table.name)
        make_df(table, rows).coalesce(1).write.parquet(feed_dir, mode="append")
        return read_feed(spark, feed_dir, table)

    return append_to_feed


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Return a function that makes the n-th subsequent commit fail once, after its data has been written."""

    def inject_failure(commit_number):
        original_publish = FileSystem.publish_text
        commit_counter = iter(range(1, 10_000))

        def publish_or_fail(fs, path, text):
            if next(commit_counter) == commit_number:
                raise Stop
            original_publish(fs, path, text)

        monkeypatch.setattr(FileSystem, "publish_text", publish_or_fail)

    return inject_failure
